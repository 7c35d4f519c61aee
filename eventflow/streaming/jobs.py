"""Checkpointed streaming jobs: each takes input, output and checkpoint paths and returns the
running ``StreamingQuery``.

Inputs are folders of Parquet files with the tables' declared schemas, read
with a per-trigger file limit; outputs are file sinks, whose commit log makes
every micro-batch visible exactly once, also across restarts on the same
checkpoint.  With ``available_now=True`` a job processes what is there and
stops, which is how backfills and tests run them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.parse import TIME_FORMAT, parse_events, split_pairs
from eventflow.functions.text import tokenize_words
from eventflow.operators.running import running_count
from eventflow.operators.windows import duration_ms, late_events
from eventflow.session import ensure_utc
from eventflow.sinks.files import keyed_lines, part_table, with_parts, write_parts
from eventflow.sources.tables import read_table_stream
from eventflow.storage import delete_folder
from eventflow.streaming.state import first_seen_stream, running_count_stream, running_sum_stream

#: the checkpoint interval of the continuous jobs
CHECKPOINT_INTERVAL = "1 second"


def run_checkpointed(df: DataFrame, path: str | None, checkpoint: str, fmt: str = "parquet",
                     mode: str = "append", interval: str = CHECKPOINT_INTERVAL, available_now: bool = False,
                     partition_by: list[str] | None = None, options: dict | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Start ``df`` as a query that checkpoints its offsets and state every ``interval``."""
    w = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    if path is not None:
        w = w.option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def run_window_summary(spark: SparkSession, source: str, output: str, checkpoint: str, size: str = "3 seconds",
                       delay: str = "10 seconds", quarantine: str | None = None, max_files: int | None = None,
                       available_now: bool = False) -> list[StreamingQuery]:
    """Stream the feed folder ``source`` into per-code, per-window summaries at ``output``.

    A row is late, and left out, by the same record-by-record rule as in
    ``late_events``, however the feed is cut into micro-batches: the largest
    event time and the open windows are carried from one batch to the next.  A
    window is written once, when the watermark passes its end, to the folder
    of that batch; a batch that is replayed after a stop writes the same again.

    Unparseable lines never stop the job: they are left out, or written to
    ``quarantine`` with their reason when that path is given (a second query
    with its own checkpoint under ``checkpoint``).
    """
    ensure_utc(spark)
    parsed = parse_events(read_table_stream(spark, source, "event_feed", max_files), "line")
    size_ms, delay_ms = duration_ms(size), duration_ms(delay)
    state, window = f"{checkpoint}/windows/batch_id=", ["code", "window_start_ms"]
    last_ms = F.col("window_start_ms") + (size_ms - 1)
    made: list[int] = []

    def each(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        newest = own.read.parquet(f"{state}{batch_id - 1}/newest").first()["newest"] if batch_id else 0
        kept = late_events(batch, "ts_ms", "feed_id", size, delay).where(~F.col("is_late") & (last_ms > newest - delay_ms))
        windows = kept.select(*window, F.lit(1).cast("long").alias("n"), F.col("ts_ms").alias("first"), F.col("ts_ms").alias("last"))
        if batch_id:
            windows = windows.unionByName(own.read.parquet(f"{state}{batch_id - 1}/open").where("not closed").drop("closed"))
        newest = max(newest, batch.agg(F.max("ts_ms")).first()[0] or 0)
        merged = windows.groupBy(*window).agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
        merged.withColumn("closed", last_ms <= newest - delay_ms).write.mode("overwrite").parquet(f"{state}{batch_id}/open")
        own.range(1).select(F.lit(newest).cast("long").alias("newest")).write.mode("overwrite").parquet(f"{state}{batch_id}/newest")

        text = lambda ms: F.date_format(F.timestamp_millis(ms), TIME_FORMAT)
        own.read.parquet(f"{state}{batch_id}/open").where("closed").select(
            "code", "n", text(F.col("first")).alias("first_ts"), text(F.col("last")).alias("last_ts"),
            text(F.col("window_start_ms")).alias("window_start"), text(last_ms + 1).alias("window_end"),
        ).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        made.append(batch_id)
        if len(made) > 2:  # only the batch before the current one is ever read again
            delete_folder(own, f"{state}{made.pop(0)}")

    ok = parsed.where(F.col("status") == "ok").select("feed_id", "code", "ts_ms")
    w = ok.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint}/summary")
    queries = [(w.trigger(availableNow=True) if available_now else w.trigger(processingTime=CHECKPOINT_INTERVAL)).start()]
    if quarantine:
        bad = parsed.where(F.col("status") == "bad").select("feed_id", "channel", "line", "reason")
        queries.append(run_checkpointed(bad, quarantine, f"{checkpoint}/quarantine", available_now=available_now))
    return queries


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Every word occurrence with the word's count so far: ``(line_id, pos, word, n)``."""
    words = tokenize_words(lines.select("line_id", "line"), "line").select(
        "line_id", F.col("pos").cast("int").alias("pos"), "word")
    return running_count_stream(words, ["word"], ["line_id", "pos"], "n").select("line_id", "pos", "word", "n")


def run_word_count(spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None,
                   available_now: bool = False) -> StreamingQuery:
    """Stream the text-lines folder ``source`` into running word counts at ``output``."""
    ensure_utc(spark)
    lines = read_table_stream(spark, source, "text_lines", max_files)
    return run_checkpointed(word_count_stream(lines), output, checkpoint, available_now=available_now)


def run_keyed_totals(spark: SparkSession, source: str, output: str, checkpoint: str, quarantine: str | None = None,
                     max_files: int | None = None, available_now: bool = False) -> list[StreamingQuery]:
    """Stream pair lines into seeded running totals per key, written as ``key,total`` text lines.

    Lines without a key or an integer amount go to ``quarantine`` when given.
    """
    ensure_utc(spark)
    pairs = split_pairs(read_table_stream(spark, source, "pair_lines", max_files), "line")
    good = pairs.where(F.col("amount").isNotNull()).select("seq", "key", "amount")
    totals = running_sum_stream(good, ["key"], ["seq"], "amount", "total", seeded_first=1)
    text = totals.select(F.concat_ws(",", "key", F.col("total").cast("string")).alias("value"))
    queries = [run_checkpointed(text, output, f"{checkpoint}/totals", fmt="text", available_now=available_now)]
    if quarantine:
        bad = pairs.where(F.col("amount").isNull()).select("seq", "line", "status")
        queries.append(run_checkpointed(bad, quarantine, f"{checkpoint}/quarantine", available_now=available_now))
    return queries


def run_code_files(spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None,
                   available_now: bool = False) -> StreamingQuery:
    """Stream each valid event's time text into the folder of its code (``code=<code>``)."""
    ensure_utc(spark)
    parsed = parse_events(read_table_stream(spark, source, "event_feed", max_files), "line")
    return stream_by_key(parsed.where(F.col("status") == "ok"), output, checkpoint, "code", "time_text", available_now)


class BatchState:
    """A table that each micro-batch leaves for the next one, in a folder of its own.

    It carries what a stateful operator can't keep without bringing everything to one task,
    such as a total over all rows.  A batch that is replayed after a stop reads the same
    table again and replaces its own.
    """

    def __init__(self, path: str):
        self._path, self._made = f"{path}/batch_id=", []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """What the batch before this one left; ``None`` for the first."""
        return spark.read.parquet(f"{self._path}{batch_id - 1}") if batch_id else None

    def leave(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write this batch's table and read it back."""
        df.write.mode("overwrite").parquet(f"{self._path}{batch_id}")
        self._made.append(batch_id)
        if len(self._made) > 2:  # only the batch before the current one is ever read again
            delete_folder(df.sparkSession, f"{self._path}{self._made.pop(0)}")
        return df.sparkSession.read.parquet(f"{self._path}{batch_id}")


def _each_batch(df: DataFrame, each, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=CHECKPOINT_INTERVAL)).start()


def run_archive(df: DataFrame, output: str, checkpoint: str, bucket, order, max_bytes: int, line: str = "line",
                index: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Archive ``line`` as text under ``bucket=<name>/part=<number>/batch_id=<batch>``, rolled by size.

    Parts are numbered as by ``roll_by_size``, however the stream is cut into
    micro-batches: the open part of each bucket and its bytes are carried on.  A part
    holds at most ``max_bytes`` and one line; a part that is open over several
    batches has a file from each.  ``order`` is a whole number that rises along a
    bucket's lines.  Each bucket that ever had a line keeps one small row of state.

    A batch's offsets are in the checkpoint before its files appear, and they
    appear together when its write commits.  A batch that is replayed after a stop
    replaces its own files, so no line is lost or repeated.  ``index`` names a
    folder for a Parquet table of ``bucket, order, part``, which tells where each line is.
    """
    lines = df.select(bucket.alias("bucket"), order.alias("order"), F.col(line).alias("value"))
    state = BatchState(f"{checkpoint}/parts")

    def each(batch: DataFrame, batch_id: int) -> None:
        opened = state.before(batch.sparkSession, batch_id)
        table = state.leave(part_table(batch, ["bucket"], "order", "value", max_bytes, opened), batch_id)
        placed = with_parts(batch, table, ["bucket"], "order")
        if index:
            placed.select("bucket", "order", "part").write.mode("overwrite").parquet(f"{index}/batch_id={batch_id}")
        write_parts(placed.withColumn("batch_id", F.lit(batch_id)), output, ["bucket", "part", "batch_id"], "value", "order", "replace")

    return _each_batch(lines, each, f"{checkpoint}/archive", available_now)


def run_running_distinct(df: DataFrame, keys: list[str], order: str, output: str, checkpoint: str, first_name: str = "first_seq",
                         name: str = "n", available_now: bool = False) -> StreamingQuery:
    """Number keys 1, 2, 3... in the order in which a stream first shows them: ``(keys, first_seq, n)``.

    The state store tells which keys are new, each where its own state lies.  Only the new ones are
    numbered, with a parallel count that goes on from the total of earlier batches.  Each batch's keys are in
    ``output/batch_id=<batch>``, which a replay replaces.
    """
    fresh, total = BatchState(f"{checkpoint}/new"), BatchState(f"{checkpoint}/total")

    def each(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        before = total.before(own, batch_id)
        known = before.first()["n"] if before else 0
        new = fresh.leave(batch, batch_id)  # the keys' state is updated once
        numbered = running_count(new, [], [order, *keys], name).withColumn(name, F.col(name) + known)
        numbered.select(*keys, F.col(order).alias(first_name), name).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        total.leave(own.range(1).select(F.lit(known + new.count()).cast("bigint").alias("n")), batch_id)

    return _each_batch(first_seen_stream(df, keys, [order]), each, f"{checkpoint}/keys", available_now)


def run_count_windows(df: DataFrame, order: str, value: str, output: str, checkpoint: str, size: int = 2, total: str = "total",
                      available_now: bool = False) -> StreamingQuery:
    """Sums over every ``size`` rows of a stream, without a key: ``(window_no, total)`` for each full window.

    The rows of a batch are numbered in parallel; what passes from batch to batch is its last
    window.  Each batch's windows are in ``output/batch_id=<batch>``, which a replay replaces.
    """
    state = BatchState(f"{checkpoint}/last")

    def each(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        before = state.before(own, batch_id)
        last = before.orderBy(F.desc("window_no")).first() if before else None
        # the next row belongs to the last window, or opens the one after it
        w, n, held = (0, 0, None) if last is None else (last["window_no"], last["_n"], last[total]) if last["_n"] < size else (last["window_no"] + 1, 0, None)
        sums = (running_count(batch, [], [order], "_r").groupBy(F.floor((F.col("_r") - 1 + n) / size).alias("window_no"))
                .agg(F.sum(value).alias(total), F.count(F.lit(1)).alias("_n")).withColumn("window_no", F.col("window_no") + w))
        carried = own.createDataFrame([(w, held, n)], sums.schema)
        made = state.leave(sums.unionByName(carried).groupBy("window_no").agg(F.sum(total).cast(sums.schema[total].dataType).alias(total), F.sum("_n").alias("_n")), batch_id)
        made.where(F.col("_n") == size).select("window_no", total).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return _each_batch(df.select(order, value), each, f"{checkpoint}/windows", available_now)


def run_metered(df: DataFrame, output: str, checkpoint: str, metrics: str, fmt: str = "parquet",
                available_now: bool = False) -> StreamingQuery:
    """Pass ``df`` through to ``output`` unchanged while recording each micro-batch's row count.

    Rows and counts are written per batch id, overwriting that batch's
    earlier attempt, so a batch replayed after a restart is written and
    counted once; :func:`metered_rows` totals the counts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import Observation
        obs = Observation(f"rows_{batch_id}")
        # rows are counted while they are written, in the same pass
        (batch.observe(obs, F.count(F.lit(1)).alias("rows"))
              .write.mode("overwrite").format(fmt).save(f"{output}/batch_id={batch_id}"))
        n = int(obs.get["rows"])
        batch.sparkSession.createDataFrame([(n,)], "rows long").write.mode("overwrite").parquet(
            f"{metrics}/batch_id={batch_id}")

    w = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=CHECKPOINT_INTERVAL)
    return w.start()


def metered_rows(spark: SparkSession, metrics: str) -> DataFrame:
    """Total rows recorded by :func:`run_metered`: one row, ``rows``."""
    return spark.read.parquet(metrics).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"))


def stream_by_key(df: DataFrame, output: str, checkpoint: str, key: str, value: str,
                  available_now: bool = False) -> StreamingQuery:
    """Streaming fan-out: each ``value`` as a text line in the folder of its ``key``.

    Files become visible only when their micro-batch commits, and a restart on
    the same checkpoint never writes a batch twice.
    """
    out = keyed_lines(df, key, value)
    return run_checkpointed(out, output, checkpoint, fmt="text", partition_by=[key], available_now=available_now)


def custom_sink_stream(df: DataFrame, checkpoint: str, open_fn, write_fn, close_fn,
                       available_now: bool = False) -> StreamingQuery:
    """Hand every micro-batch to a per-task writer: ``open(partition_id, batch_id)``, ``write``
    per row, ``close(ctx, error)``.  The batch id lets the writer name its output so that a
    replayed batch replaces, rather than repeats, what it wrote."""
    from eventflow.operators.udf import custom_sink

    def each(batch: DataFrame, batch_id: int) -> None:
        custom_sink(batch, open_fn, write_fn, close_fn, epoch=batch_id)

    w = df.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=CHECKPOINT_INTERVAL)
    return w.start()


def run_changelog(df: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write an update-mode aggregation as a changelog: each micro-batch's changed rows go to
    ``output/batch_id=<n>`` (a replayed batch overwrites its own folder).

    :func:`latest_rows` turns the changelog into the current table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    w = df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=CHECKPOINT_INTERVAL)
    return w.start()


def latest_rows(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The current table of a changelog written by :func:`run_changelog`: per key, the newest row."""
    log = spark.read.parquet(output)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*[F.col(c) for c in cols]), "batch_id")
    return log.groupBy(*keys).agg(newest.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def event_dedup_stream(parsed: DataFrame, delay: str | None = None) -> DataFrame:
    """Distinct events of a parsed feed stream: per (code, ts_ms), first arrival and copies so far.

    With ``delay`` the state of an event is dropped once the watermark on its
    time passes it (bounded state; a copy arriving later than that would start
    a new entry); without it every event is kept, which is exact.
    """
    ok = parsed.where(F.col("status") == "ok")
    if delay:
        ok = ok.withWatermark("ts", delay)
    keys = ["code", "ts_ms"] + (["ts"] if delay else [])
    out = ok.groupBy(*keys).agg(F.min("feed_id").alias("feed_id"), F.count(F.lit(1)).alias("copies"))
    return out.select("code", "ts_ms", "feed_id", "copies")


def run_event_dedup(spark: SparkSession, source: str, output: str, checkpoint: str, delay: str | None = None,
                    max_files: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Stream the feed folder ``source`` into a changelog of distinct events at ``output``."""
    ensure_utc(spark)
    parsed = parse_events(read_table_stream(spark, source, "event_feed", max_files), "line")
    return run_changelog(event_dedup_stream(parsed, delay), output, checkpoint, available_now)
