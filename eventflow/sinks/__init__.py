"""Sinks: text and bucketed files, per-key folders, size-rolled parts, Kafka and search indexes."""
