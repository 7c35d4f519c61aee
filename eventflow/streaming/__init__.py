"""Structured Streaming: keyed state operators and checkpointed end-to-end jobs."""
