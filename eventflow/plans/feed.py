"""Jobs over the timed event feed (``event_feed``) and the code catalog."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from datetime import timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.parse import TIME_FORMAT, parse_events
from eventflow.operators.relational import count_rows, exact_quantiles, expect_values, key_by, with_broadcast_set
from eventflow.operators.running import sequence_rows
from eventflow.operators.scan import segment_starts
from eventflow.operators.udf import PartFileWriter, console_lines, custom_sink, rich_map, window_apply
from eventflow.operators.windows import late_events, watermark, window_summary
from eventflow.session import ensure_utc
from eventflow.sinks.files import read_by_key, roll_by_size, time_bucket, write_by_key, write_parts
from eventflow.storage import scratch_dir
from eventflow.sources.tables import read_table, read_table_stream, stream_table
from eventflow.streaming.jobs import run_archive, run_checkpointed
from eventflow.streaming.state import filter_stream, running_count_stream

#: window length and watermark delay of the event-time summary
WINDOW = "3 seconds"
DELAY = "10 seconds"
#: time after an alert during which a code raises no other, and how far feed rows may arrive out of order
ALERT_PAUSE_MS, ALERT_LAG = 600_000, "10 minutes"


def feed(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "event_feed")


def parsed_feed(spark: SparkSession, base: str) -> DataFrame:
    """Every feed row with ``status``, ``code``, ``ts``, ``ts_ms``, ``time_text`` and ``reason``."""
    return parse_events(feed(spark, base), "line")


def valid_events(spark: SparkSession, base: str) -> DataFrame:
    return parsed_feed(spark, base).where(F.col("status") == "ok")


def event_line_parse(spark: SparkSession, base: str) -> DataFrame:
    """Each raw feed line as ``(feed_id, status, code, ts, ts_ms)``; unparseable lines are ``bad``."""
    return parsed_feed(spark, base).select("feed_id", "status", "code", "ts", "ts_ms")


def bad_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine side of the parser: every bad line with its reason (``null``, ``fields``, ``time``)."""
    return (parsed_feed(spark, base).where(F.col("status") == "bad")
            .select("feed_id", "channel", "line", "reason"))


def arrival_time_text(spark: SparkSession, base: str) -> DataFrame:
    """Arrival and event time of each feed row as ``yyyy-MM-dd HH:mm:ss.SSS`` text (UTC)."""
    return parsed_feed(spark, base).select(
        "feed_id",
        F.date_format("arrived_at", TIME_FORMAT).alias("arrived_text"),
        F.date_format("ts", TIME_FORMAT).alias("event_text"),
    )


def watermark_trace(spark: SparkSession, base: str) -> DataFrame:
    """For each valid event in arrival order: the largest event time so far and the 10 s watermark."""
    ev = valid_events(spark, base).select("feed_id", "code", "ts_ms")
    ids = feed(spark, base).select("feed_id")
    return watermark(ev, "ts_ms", "feed_id", DELAY, stats_from=ids).select(
        "feed_id", "code", "ts_ms", "max_ts_ms", "watermark_ms")


def _audited(spark: SparkSession, base: str, extra=()) -> DataFrame:
    ev = valid_events(spark, base).select("feed_id", "code", "ts_ms", *extra)
    ids = feed(spark, base).select("feed_id")
    return late_events(ev, "ts_ms", "feed_id", WINDOW, DELAY, stats_from=ids)


def late_event_audit(spark: SparkSession, base: str) -> DataFrame:
    """Valid events a 3 s window under a 10 s watermark would drop as late (``is_late``)."""
    return _audited(spark, base).select(
        "feed_id", "code", "ts_ms", "window_start_ms", "watermark_ms", "is_late")


def event_window_summary(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: per code and 3 s event-time window, the kept events' count, first and last time.

    Rows a 10 s watermark (shared by all codes, in arrival order) would have
    dropped as late are left out; the remaining rows are summarised per window.
    """
    kept = _audited(spark, base, ["ts"]).where(~F.col("is_late"))
    return window_summary(kept, "code", "ts", WINDOW)


def event_window_counts_batch(spark: SparkSession, base: str) -> DataFrame:
    """The window summary over all valid events with no lateness rule, for backfills."""
    return window_summary(valid_events(spark, base), "code", "ts", WINDOW)


def late_rate_by_code_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per code and hour of event time: valid rows, late rows and the late share."""
    a = _audited(spark, base, ["ts"])
    return (a.groupBy("code", F.date_trunc("hour", "ts").alias("hour"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_late").alias("late"))
             .withColumn("late_share", F.col("late") / F.col("rows")))


def _lagged(spark: SparkSession, base: str) -> DataFrame:
    ev = valid_events(spark, base)
    return ev.withColumn("lag_ms", F.unix_millis("arrived_at") - F.col("ts_ms"))


def ingest_lag_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and arrival day: how far event time trails arrival time (min, max, mean)."""
    return (_lagged(spark, base)
            .groupBy("channel", F.to_date("arrived_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("lag_ms").alias("min_lag_ms"),
                 F.max("lag_ms").alias("max_lag_ms"), F.avg("lag_ms").alias("avg_lag_ms")))


def lag_quantiles_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Per channel: exact median, 95th and 99th percentile of ingest lag (value at rank ceil(q*n))."""
    return exact_quantiles(_lagged(spark, base), ["channel"], "lag_ms",
                           {"p50": 0.5, "p95": 0.95, "p99": 0.99}, count_name="rows")


def resent_line_audit(spark: SparkSession, base: str) -> DataFrame:
    """Lines received more than once: copies, first and last feed id, distinct channels.

    Lines can be kilobytes long and most are unique, so repeated lines are
    found in two steps: count a 64-bit hash and the byte length of every line
    (a few bytes per row cross the shuffle), keep the hashes seen twice or
    more, and only then bring those rows together by their exact text.  A hash
    collision can only add a candidate, never change a result: the final
    grouping is on the line itself.
    """
    f = feed(spark, base).where(F.col("line").isNotNull())
    sig = [F.xxhash64("line").alias("_h"), F.octet_length("line").alias("_len")]
    repeated = (f.select(*sig).groupBy("_h", "_len").agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") >= 2).select("_h", "_len"))
    candidates = f.select("*", *sig).join(repeated, ["_h", "_len"], "left_semi")
    return (candidates.groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("feed_id").alias("first_feed_id"),
                 F.max("feed_id").alias("last_feed_id"), F.count_distinct("channel").alias("channels"))
            .where(F.col("copies") >= 2))


def event_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct (code, event time): first arrival and number of copies."""
    return (valid_events(spark, base)
            .groupBy("code", "ts_ms")
            .agg(F.min("feed_id").alias("feed_id"), F.count(F.lit(1)).alias("copies")))


def catalog(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "code_catalog")


# --- catalog joins and set checks -------------------------------------------------------------

def watched_code_broadcast(spark: SparkSession, base: str) -> DataFrame:
    """Every catalog row with the whole sorted set of watched codes."""
    c = catalog(spark, base)
    return with_broadcast_set(c.select("code", "zone"), c.where(F.col("watched")), "code", "watched_codes")


def watched_code_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Watched codes never seen in the feed (``missing``) and seen codes not watched (``unexpected``)."""
    return expect_values(valid_events(spark, base), "code", catalog(spark, base).where(F.col("watched")), "code")


def once_in_pause(row: dict, state: tuple | None) -> tuple[bool, tuple | None]:
    """Keep a row unless the code's last alert is less than ``ALERT_PAUSE_MS`` old; the state is that alert's time."""
    at = row["arrived_at"].value // 1000
    keep = state is None or at - state[0] >= ALERT_PAUSE_MS * 1000
    return keep, (at,) if keep else state


def code_alerts(events: DataFrame, catalog: DataFrame, rule=once_in_pause, state_schema: str = "alerted_us bigint",
                expires=lambda state: state[0] // 1000 + ALERT_PAUSE_MS) -> DataFrame:
    """The events of watched codes for which ``rule`` raises an alert, from a stream of parsed events.

    ``rule(row, state) -> (alert, new_state)`` and ``expires`` are as in ``filter_stream``.
    """
    watched = catalog.where("watched").select("code", "zone").distinct()
    rows = events.where("status = 'ok'").join(watched, "code").select("feed_id", "code", "zone", "arrived_at", "ts")
    return filter_stream(rows, "code", ["feed_id"], rule, state_schema, "arrived_at", expires, ALERT_LAG)


def run_code_alerts(events: DataFrame, catalog: DataFrame, output: str, checkpoint: str, available_now: bool = False, **rule):
    """Write :func:`code_alerts` of a feed stream to ``output``; a restart goes on with every code's state."""
    ensure_utc(events.sparkSession)
    return run_checkpointed(code_alerts(parse_events(events, "line"), catalog, **rule), output, checkpoint, available_now=available_now)


def watched_code_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for events of watched codes, at most one per code in ten minutes, from the feed read as a stream."""
    out = scratch_dir(spark, "alerts")
    run_code_alerts(stream_table(spark, base, "event_feed"), read_table(spark, base, "code_catalog"), f"{out}/rows", f"{out}/checkpoint",
                    available_now=True).awaitTermination()
    return spark.read.parquet(f"{out}/rows")


def longest_silence(key: tuple, rows: Iterator[dict]) -> Iterator[dict]:
    """Events of one code and day, and the longest time in milliseconds without any; ``rows`` come by time."""
    code, start, end = key
    last = int(start.replace(tzinfo=timezone.utc).timestamp()) * 1000
    stop, events, longest = last + round((end - start).total_seconds() * 1000), 0, 0
    for row in rows:
        if row["ts_ms"] is not None:
            events, longest, last = events + 1, max(longest, row["ts_ms"] - last), row["ts_ms"]
    yield {"code": code, "day": start.date(), "events": events, "longest_silence_ms": max(longest, stop - last)}


def watched_code_silence(spark: SparkSession, base: str, rule: Callable[[tuple, Iterator[dict]], Iterable[dict]] = longest_silence) -> DataFrame:
    """Per watched code and day, its events and the longest stretch without any; ``rule`` sees all rows of one code and day.

    A day without events of the code has a single row, with a null ``ts_ms``.
    """
    events = valid_events(spark, base).select("code", "ts", "ts_ms")
    days = events.select(F.to_date("ts").cast("timestamp").alias("day")).agg(F.collect_set("day").alias("days"))
    codes = read_table(spark, base, "code_catalog").where("watched").select("code").distinct()
    # one row for each code and day makes sure that every day is seen
    every = codes.select("code", F.explode(days.scalar()).alias("ts"), F.lit(None).cast("bigint").alias("ts_ms"))
    rows = events.join(codes, "code", "left_semi").unionByName(every)
    return window_apply(rows, ["code"], "ts", "1 day", rule, "code string, day date, events bigint, longest_silence_ms bigint")


def zone_minute_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid events joined to the catalog: events and distinct codes per zone and minute."""
    ev = valid_events(spark, base).select("code", "ts")
    j = ev.join(catalog(spark, base).select("code", "zone"), "code", "inner")
    return (j.groupBy("zone", F.window("ts", "1 minute").start.alias("window_start"))
             .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("code").alias("codes")))


def unknown_code_report(spark: SparkSession, base: str) -> DataFrame:
    """Codes in valid lines the catalog does not know: events and first feed id."""
    ev = valid_events(spark, base).select("feed_id", "code")
    unknown = ev.join(catalog(spark, base).select("code"), "code", "left_anti")
    return unknown.groupBy("code").agg(F.count(F.lit(1)).alias("events"), F.min("feed_id").alias("first_feed_id"))


# --- running state, placement and metrics -----------------------------------------------------

def stateful_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Every feed row numbered from 1 within its channel, in feed order."""
    d = feed(spark, base).select("feed_id", "channel")
    return sequence_rows(d, ["feed_id"], ["channel"], "n", d.select("feed_id")).select("feed_id", "channel", "n")


def key_partitioning(spark: SparkSession, base: str, partitions: int = 16) -> DataFrame:
    """Valid events placed so that all rows of a code share one task: ``(feed_id, code, task)``."""
    d = key_by(valid_events(spark, base).select("feed_id", "code"), ["code"], partitions)
    return d.withColumn("task", F.spark_partition_id())


def feed_row_count_metric(spark: SparkSession, base: str) -> DataFrame:
    """Pass the whole feed to a sink unchanged while counting its rows; report the count."""
    observed, obs = count_rows(feed(spark, base), "rows")
    observed.write.format("noop").mode("overwrite").save()
    return spark.createDataFrame([(int(obs.get["rows"]),)], "rows bigint")


def console_rows(spark: SparkSession, base: str) -> DataFrame:
    """The feed as the text lines a console sink prints, one per row."""
    return console_lines(feed(spark, base).select("feed_id", "arrived_at", "channel", "line"))


def custom_row_map(spark: SparkSession, base: str) -> DataFrame:
    """A caller's row function with per-task set-up: each line's UTF-8 size and its code prefix."""
    import re


    def setup():
        return re.compile(r"^([a-z]+)-")

    def fn(row, pattern):
        line = row["line"]
        m = pattern.match(line) if line is not None else None
        return {"feed_id": row["feed_id"], "channel": row["channel"],
                "line_bytes": None if line is None else len(line.encode("utf-8", "surrogatepass")),
                "kind": m.group(1) if m else None}

    d = feed(spark, base).select("feed_id", "channel", "line")
    return rich_map(d, fn, "feed_id bigint, channel string, line_bytes int, kind string", setup)


def custom_sink_writer(spark: SparkSession, base: str) -> DataFrame:
    """Hand every feed line to a per-task file writer, then read the published lines back."""
    folder = scratch_dir(spark, "feed-lines")
    w = PartFileWriter(folder, "line")
    custom_sink(feed(spark, base).select("line").where(F.col("line").isNotNull()), w.open, w.write, w.close)
    return spark.read.text(folder).select(F.col("value").alias("line"))


# --- archives and per-key files ----------------------------------------------------------------

#: part limit of the per-channel size roll, and of the daily archive
CHANNEL_PART_BYTES = 1_048_576
DAILY_PART_BYTES = 104_857_600


def size_rolled_parts(spark: SparkSession, base: str) -> DataFrame:
    """Each channel's lines, in feed order, numbered into parts closing once over 1 MiB."""
    d = feed(spark, base).where(F.col("line").isNotNull()).select("feed_id", "channel", "line")
    return roll_by_size(d, "channel", "feed_id", "line", CHANNEL_PART_BYTES).select("feed_id", "channel", "part")


def feed_daily_archive(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Archive the feed as text files by arrival day, rolled at 100 MiB; returns every line with its day and part.

    The files stay if ``output`` names their folder.
    """
    run = scratch_dir(spark, "daily-archive")
    job = _archive_feed(stream_table(spark, base, "event_feed"), output or f"{run}/lines", f"{run}/checkpoint", f"{run}/index", True)
    job.awaitTermination()
    index = spark.read.parquet(f"{run}/index").select(F.col("order").alias("feed_id"), "bucket", "part")
    return index.join(feed(spark, base).select("feed_id", "line"), "feed_id")


def archive_bucket_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per daily archive bucket: lines, bytes (line plus newline) and parts."""
    d = feed(spark, base).where(F.col("line").isNotNull()).select("feed_id", time_bucket("arrived_at", "yyyy-MM-dd").alias("bucket"), "line")
    return roll_by_size(d, "bucket", "feed_id", "line", DAILY_PART_BYTES).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.count_distinct("part").alias("parts"))


def code_files(spark: SparkSession, base: str) -> DataFrame:
    """Batch run of the per-code fan-out: write each valid event time under its code, read back."""
    out = scratch_dir(spark, "code-files")
    write_by_key(valid_events(spark, base), out, "code", "time_text")
    return read_by_key(spark, out, "code", "value")


# --- job entry points ---------------------------------------------------------------------------

def split_feed(spark: SparkSession, base: str, main: str, quarantine: str, mode: str = "errorifexists") -> None:
    """Parse the feed once; valid events go to ``main`` and bad lines with their reason to
    ``quarantine`` (both Parquet).  A bad line never stops the job."""
    parsed = parsed_feed(spark, base)
    parsed.where(F.col("status") == "ok").select("feed_id", "arrived_at", "channel", "code", "ts", "ts_ms") \
        .write.mode(mode).parquet(main)
    parsed.where(F.col("status") == "bad").select("feed_id", "channel", "line", "reason") \
        .write.mode(mode).parquet(quarantine)


def write_rolled_parts(spark: SparkSession, base: str, output: str, mode: str = "errorifexists") -> None:
    """Write each channel's lines as ``channel=<c>/part=<n>`` folders rolled at 1 MiB, in feed order."""
    d = feed(spark, base).where(F.col("line").isNotNull()).select("feed_id", "channel", "line")
    write_parts(roll_by_size(d, "channel", "feed_id", "line", CHANNEL_PART_BYTES), output, ["channel", "part"], "line", "feed_id", mode)


def _archive_feed(lines: DataFrame, output: str, checkpoint: str, index: str | None, available_now: bool):
    ensure_utc(lines.sparkSession)
    return run_archive(lines.where(F.col("line").isNotNull()), output, checkpoint, time_bucket("arrived_at", "yyyy-MM-dd"), F.col("feed_id"),
                       DAILY_PART_BYTES, index=index, available_now=available_now)


def run_feed_archive(spark: SparkSession, source: str, output: str, checkpoint: str, index: str | None = None,
                     available_now: bool = False, max_files: int | None = None):
    """Stream every non-null feed line into text files by its arrival day (``bucket=yyyy-MM-dd``), rolled at 100 MiB."""
    return _archive_feed(read_table_stream(spark, source, "event_feed", max_files), output, checkpoint, index, available_now)


def run_sequence(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = False,
                 max_files: int | None = None):
    """Stream the feed, numbering every row from 1 within its channel; the counters are checkpointed."""
    ensure_utc(spark)
    d = read_table_stream(spark, source, "event_feed", max_files).select("feed_id", "channel")
    return run_checkpointed(running_count_stream(d, ["channel"], ["feed_id"], "n"), output, checkpoint,
                            available_now=available_now)


# --- lateness profile ----------------------------------------------------------------------------

def power_of_two_at_least(x):
    """The smallest power of two at or above positive ``x``, as a 64-bit integer.

    The floating-point ``log2`` can be off by one near exact powers of two;
    the two corrections undo that.
    """
    p = F.pow(F.lit(2.0), F.ceil(F.log2(x.cast("double")))).cast("long")
    return F.when(p < x, p * 2).when((p > 1) & (p / 2 >= x), (p / 2).cast("long")).otherwise(p)


def late_lag_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How far valid events trail the newest event time seen before them, per channel.

    ``behind_ms`` is the largest event time of earlier rows (in arrival order,
    across all channels) minus the row's own event time.  Rows are counted in
    power-of-two buckets: ``bucket_ms`` 0 holds rows at or ahead of the
    maximum, and bucket ``2^k`` holds rows up to ``2^k`` ms behind (more than
    ``2^(k-1)``).  ``late`` counts the rows the 3 s window / 10 s watermark rule
    drops.  Reading the cumulative share per bucket shows which delay would
    keep which share of events.
    """
    a = _audited(spark, base, ["channel"])
    behind = F.col("watermark_ms") + F.lit(10_000) - F.col("ts_ms")
    bucket = F.when(behind <= 0, F.lit(0).cast("long")).otherwise(power_of_two_at_least(behind))
    return (a.withColumn("bucket_ms", bucket)
             .groupBy("channel", "bucket_ms")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_late").alias("late")))


def code_burst_report(spark: SparkSession, base: str) -> DataFrame:
    """Runs of the same code in arrival order: how bursty each code is.

    Over valid events in feed order (all channels), a run is a maximal stretch
    of consecutive events with the same code.  Per code: ``runs``, ``bursts``
    (runs of two or more events), ``burst_rows`` (events inside bursts) and
    ``longest`` (the longest run).  Runs are segments of the block scan, so
    the global order never passes through one task.
    """
    ev = valid_events(spark, base).select("feed_id", "code")
    ids = feed(spark, base).select("feed_id")
    s = segment_starts(ev, [], "feed_id", ["feed_id"], "code", lambda prev, cur: ~prev.eqNullSafe(cur), "feed_id",
                       "_run", stats_from=ids)
    runs = s.groupBy("_run").agg(F.first("code").alias("code"), F.count(F.lit(1)).alias("_len"))
    return runs.groupBy("code").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("_len") >= 2).alias("bursts"),
        F.sum(F.when(F.col("_len") >= 2, F.col("_len")).otherwise(0)).alias("burst_rows"),
        F.max("_len").alias("longest"))
