"""Line readers: text files, sockets and Kafka topics, plus literal rows for side inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def from_rows(spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str, seq: str = "seq") -> DataFrame:
    """Literal rows as a table in list order, numbered from 1 in ``seq`` (side inputs, fixtures)."""
    s = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    out = StructType([StructField(seq, LongType(), False), *s.fields])
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], out)


def read_lines(spark: SparkSession, path: str, stream: bool = False, max_files: int | None = None) -> DataFrame:
    """One row per line of the text files under ``path``: ``(line)``; a stream with ``stream=True``."""
    if stream:
        r = spark.readStream
        if max_files:
            r = r.option("maxFilesPerTrigger", str(max_files))
        return r.text(path).select(F.col("value").alias("line"))
    return spark.read.text(path).select(F.col("value").alias("line"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket as a stream of ``(line)``.

    A socket cannot replay, so a restarted query loses what was sent while it
    was down; archive the lines first and count from the archive when that
    matters.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
            .select(F.col("value").alias("line")))


def kafka_lines(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                stream: bool = True) -> DataFrame:
    """A Kafka topic's values decoded as UTF-8 lines, with partition, offset and broker time.

    Keys are ignored; invalid byte sequences become U+FFFD.
    """
    from eventflow.sinks.connectors import kafka_lines as decode_records, read_kafka
    return decode_records(read_kafka(spark, servers, topic, starting, stream))


def records_as_lines(df: DataFrame) -> DataFrame:
    """Message-bus records (the ``topic_records`` layout) as ``(line, partition, offset, timestamp)``."""
    return df.select(F.make_valid_utf8(F.col("value").cast("string")).alias("line"),
                     F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("offset"),
                     F.col("ts").alias("timestamp"))
