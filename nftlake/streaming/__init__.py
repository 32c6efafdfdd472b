"""Incremental jobs on Structured Streaming (file sources, foreachBatch sinks, checkpointed state)."""
