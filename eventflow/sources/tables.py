"""The project's input tables, read by name from a base folder with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: declared schemas of the raw inputs (all times are UTC instants)
SCHEMAS: dict[str, str] = {
    "event_feed": "feed_id BIGINT, arrived_at TIMESTAMP, channel STRING, line STRING",
    "topic_records": ("topic STRING, msg_partition INT, msg_offset BIGINT, ts TIMESTAMP, "
                      "key BINARY, value BINARY"),
    "text_lines": "line_id BIGINT, path STRING, line_no INT, line STRING",
    "pair_lines": "seq BIGINT, sent_at TIMESTAMP, line STRING",
    "cell_mutations": ("mutation_id BIGINT, row_key STRING, family STRING, qualifier STRING, "
                       "kind STRING, value BINARY, version BIGINT"),
    "account_requests": ("request_id BIGINT, received_at TIMESTAMP, name STRING, "
                         "credential STRING, op INT"),
    "mood_messages": "message_id BIGINT, sent_at TIMESTAMP, actor STRING, event STRING",
    "code_catalog": "code STRING, kind STRING, zone STRING, watched BOOLEAN",
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema (if it has one)."""
    r = spark.read
    if name in SCHEMAS:
        r = r.schema(schema(name))
    return r.parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream with its declared schema.

    ``max_files`` bounds each micro-batch (``maxFilesPerTrigger``), which also
    bounds the memory that per-key state updates need.
    """
    r = spark.readStream.schema(schema(name))
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(path)


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` from ``base`` as a stream; it may be one file or a folder of files."""
    # a stream refuses the plain path of a single file, but takes a pattern that matches it
    return read_table_stream(spark, os.path.join(base, f"{{{name}}}.parquet"), name, max_files)
