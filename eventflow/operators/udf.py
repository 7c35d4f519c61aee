"""The caller's own logic: row maps with per-task set-up, flat maps, per-window functions,
per-task writers, console output and literal rows.

These run Python inside tasks over Arrow batches; use them only for logic the
built-in expressions cannot state.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventflow.session import ship_package
from eventflow.sources.lines import from_rows

__all__ = ["from_rows", "rich_map", "flat_map", "group_apply", "window_apply", "custom_sink", "PartFileWriter",
           "console_lines", "print_rows"]


def _schema(s) -> StructType:
    return s if isinstance(s, StructType) else StructType.fromDDL(s)


def to_batch(rows: list[dict], schema: StructType) -> pa.RecordBatch:
    """Rows as an Arrow batch: integers stay exact beside nulls, and missing fields are null."""
    fields = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array([r.get(f.name) for r in rows], f.type) for f in fields], schema=fields)


def rich_map(df: DataFrame, fn: Callable[[dict, object], dict], schema, open_fn: Callable[[], object] | None = None,
             close_fn: Callable[[object], None] | None = None) -> DataFrame:
    """One row in, one row out with per-task set-up and tear-down.

    ``open_fn()`` runs once per task and returns a context handed to every
    ``fn(row, ctx)``; ``close_fn(ctx)`` runs when the task ends, also on error.
    """
    s = _schema(schema)

    def part(batches):
        ctx = open_fn() if open_fn else None
        try:
            for batch in batches:
                yield to_batch([fn(row, ctx) for row in batch.to_pylist()], s)
        finally:
            if close_fn:
                close_fn(ctx)

    ship_package(df.sparkSession)
    return df.mapInArrow(part, s)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema) -> DataFrame:
    """One row in, any number of rows out."""
    s = _schema(schema)

    def part(batches):
        for batch in batches:
            yield to_batch([out for row in batch.to_pylist() for out in fn(row)], s)

    ship_package(df.sparkSession)
    return df.mapInArrow(part, s)


def group_apply(df: DataFrame, keys: Sequence[str], order: Sequence[str], fn: Callable[[tuple, Iterator[dict]], Iterable[dict]],
                schema) -> DataFrame:
    """Run ``fn(key, rows)`` once per key with all its rows in ``order``, as an iterator of dicts.

    Rows are read as ``fn`` asks for them, so a key may have more of them than memory holds.
    """
    s = _schema(schema)
    name = itemgetter(*keys) if len(keys) > 1 else lambda row: (row[keys[0]],)

    def part(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (out for key, own in groupby(rows, name) for out in fn(key, own))
        while made := list(islice(results, 1000)):
            yield to_batch(made, s)

    ship_package(df.sparkSession)
    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(part, s)


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size: str, fn: Callable[[tuple, Iterator[dict]], Iterable[dict]], schema,
                 order: Sequence[str] = ()) -> DataFrame:
    """Run ``fn((*key, window_start, window_end), rows)`` once per key and time window, with all its rows.

    Rows come in the order of ``ts`` and then ``order``, one at a time, so the size of a window is no
    limit.  Counts, sums, first and last belong in built-in aggregates, which also split a hot key.
    """
    w = F.window(F.col(ts), size)
    d = df.withColumn("window_start", w["start"]).withColumn("window_end", w["end"])
    return group_apply(d, [*keys, "window_start", "window_end"], [ts, *order], fn, schema)


def custom_sink(df: DataFrame, open_fn: Callable[..., object], write_fn: Callable[[object, dict], None],
                close_fn: Callable[[object, BaseException | None], None], epoch: int | None = None) -> None:
    """Hand rows to a per-task writer: ``open(partition_id)`` (or ``open(partition_id, epoch)``
    when an epoch such as a micro-batch id is given), ``write(ctx, row)`` per row, then
    ``close(ctx, error)``, where ``error`` is the exception that stopped the task, if any.
    """
    cols = df.columns

    def part(rows):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        ctx = open_fn(pid) if epoch is None else open_fn(pid, epoch)
        err = None
        try:
            for r in rows:
                write_fn(ctx, {c: r[c] for c in cols})
        except BaseException as e:
            err = e
            raise
        finally:
            close_fn(ctx, err)

    ship_package(df.sparkSession)
    df.foreachPartition(part)


class PartFileWriter:
    """A per-task writer of text lines that publishes its file only when the task succeeds.

    Lines go to a hidden in-progress file unique to the attempt; on success it
    is renamed to a file named after the partition (and the epoch, for
    micro-batches), on failure it is removed.  A retried or speculative attempt
    of the same partition, or a replayed micro-batch, therefore replaces the
    same file with the same lines instead of adding a copy, and the hidden
    files of a lost attempt are ignored by readers.  ``folder`` is
    any URI Arrow's file systems understand (local, HDFS, S3...).
    """

    def __init__(self, folder: str, field: str):
        self.folder, self.field = folder, field

    def open(self, partition: int, epoch: int | None = None):
        from pyarrow import fs as pafs
        filesystem, root = pafs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(root, recursive=True)
        name = f"part-{partition:05d}.txt" if epoch is None else f"part-{epoch:08d}-{partition:05d}.txt"
        tmp = f"{root}/.{name}.{uuid.uuid4().hex}.inprogress"
        return {"fs": filesystem, "tmp": tmp, "final": f"{root}/{name}",
                "out": filesystem.open_output_stream(tmp)}

    def write(self, ctx, row: dict) -> None:
        v = row[self.field]
        ctx["out"].write((("" if v is None else str(v)) + "\n").encode("utf-8"))

    def close(self, ctx, error) -> None:
        ctx["out"].close()
        if error is None:
            ctx["fs"].move(ctx["tmp"], ctx["final"])
        else:
            ctx["fs"].delete_file(ctx["tmp"])


def console_lines(df: DataFrame, sep: str = " | ", name: str = "text") -> DataFrame:
    """Each row as the text line a console sink prints (nulls shown as ``null``)."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    return df.select(F.concat_ws(sep, *parts).alias(name))


def print_rows(df: DataFrame, n: int = 20, checkpoint: str | None = None):
    """Print rows to standard output: ``show(n)`` for tables, a console sink for streams."""
    if df.isStreaming:
        w = df.writeStream.format("console").option("numRows", str(n)).option("truncate", "false")
        if checkpoint:
            w = w.option("checkpointLocation", checkpoint)
        return w.start()
    df.show(n, truncate=False)
    return None
