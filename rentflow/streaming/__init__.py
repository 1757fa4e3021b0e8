"""The reservation flow as a checkpointed Structured Streaming job, and replay of stored history."""
