"""Topic sources and keyed JSON sinks."""
