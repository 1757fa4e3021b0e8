"""Column-level helpers: JSON decoding and printing, strict date-times."""
