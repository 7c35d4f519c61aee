"""Readers: Parquet tables with declared schemas, text lines, sockets, Kafka and literal rows."""
