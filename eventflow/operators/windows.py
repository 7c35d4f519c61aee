"""Event-time windows, the global watermark and the late-event rule.

Batch forms here compute exactly what a single stream task would have done
record by record: the watermark is the largest event time of *earlier* rows
(in arrival order, across all keys) minus the delay, and a row is late once
its own window has been closed by that watermark.  The streaming forms live in
``eventflow.streaming``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.parse import TIME_FORMAT
from eventflow.operators.scan import Running, running


def duration_ms(duration: str | int) -> int:
    """A duration such as ``"10 seconds"`` or ``3000`` (ms) in milliseconds."""
    if isinstance(duration, int):
        return duration
    n, unit = duration.split()
    unit = unit.rstrip("s").lower()
    scale = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}[unit]
    return int(float(n) * scale)


def window_start_ms(ts_ms, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` that holds ``ts_ms``."""
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return c - F.pmod(c, F.lit(size_ms))


def watermark(df: DataFrame, ts_ms: str, order: str, delay="10 seconds",
              max_name: str = "max_ts_ms", wm_name: str = "watermark_ms",
              stats_from: DataFrame | None = None) -> DataFrame:
    """Trace the watermark in arrival ``order`` across all keys (batch form).

    Adds ``max_ts_ms``, the largest ``ts_ms`` up to and including the row
    (never below 0) and ``watermark_ms``, the largest ``ts_ms`` of earlier rows
    (starting from 0) minus ``delay``.  Computed with the block prefix scan, so
    the whole table is never in one task.  ``stats_from`` is an optional
    cheaper frame holding the same ``order`` column, for the block statistics.
    """
    d = running(df, [], order, [order], [
        Running("_max_incl", F.col(ts_ms), "max", True),
        Running("_max_excl", F.col(ts_ms), "max", False),
    ], stats_from=stats_from)
    return (d.withColumn(max_name, F.greatest(F.lit(0).cast("long"), F.col("_max_incl")))
             .withColumn(wm_name, F.greatest(F.lit(0).cast("long"), F.coalesce(F.col("_max_excl"), F.lit(0)))
                         - F.lit(duration_ms(delay)))
             .drop("_max_incl", "_max_excl"))


def late_events(df: DataFrame, ts_ms: str, order: str, size="3 seconds", delay="10 seconds",
                stats_from: DataFrame | None = None) -> DataFrame:
    """Flag rows a windowed stream with no allowed lateness would drop (batch audit).

    Adds ``max_ts_ms``, ``watermark_ms``, ``window_start_ms`` and ``is_late``:
    true when the row's window ``[start, start + size)`` was already closed,
    i.e. ``start + size - 1 <= watermark``.  Being older than the watermark
    alone is not enough.
    """
    size_ms = duration_ms(size)
    d = watermark(df, ts_ms, order, delay, stats_from=stats_from)
    d = d.withColumn("window_start_ms", window_start_ms(ts_ms, size_ms))
    return d.withColumn("is_late", F.col("window_start_ms") + F.lit(size_ms - 1) <= F.col("watermark_ms"))


def window_summary(df: DataFrame, key: str, ts: str, size="3 seconds", key_name: str = "code") -> DataFrame:
    """Per key and epoch-aligned window of ``size``: count, first and last time and bounds, as text.

    Output: ``code, n, first_ts, last_ts, window_start, window_end`` with times
    as ``yyyy-MM-dd HH:mm:ss.SSS``.  Works on batch and on streams (with a
    watermark set on ``ts``, append mode).
    """
    g = df.groupBy(F.col(key).alias(key_name), F.window(F.col(ts), size).alias("w"))
    agg = g.agg(F.count(F.lit(1)).alias("n"), F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    return agg.select(
        key_name, "n",
        F.date_format("_first", TIME_FORMAT).alias("first_ts"),
        F.date_format("_last", TIME_FORMAT).alias("last_ts"),
        F.date_format("w.start", TIME_FORMAT).alias("window_start"),
        F.date_format("w.end", TIME_FORMAT).alias("window_end"),
    )


def window_sum(df: DataFrame, keys: Sequence[str], ts: str, value: str, size: str,
               slide: str | None = None, total: str = "total") -> DataFrame:
    """Sum ``value`` per key over tumbling (no ``slide``) or sliding event-time windows.

    Windows are epoch-aligned ``[start, end)``; only windows holding a row are
    emitted.  Output: ``keys, window_start, window_end, total``.  The same
    expression works on streams with a watermark on ``ts``.
    """
    w = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    return (df.groupBy(*keys, w.alias("w"))
              .agg(F.sum(value).alias(total))
              .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), total))


def tumbling_sum(df, keys, ts, value, size="30 seconds"):
    return window_sum(df, keys, ts, value, size)


def sliding_sum(df, keys, ts, value, size="30 seconds", slide="10 seconds"):
    return window_sum(df, keys, ts, value, size, slide)


def session_starts(df: DataFrame, keys: Sequence[str], ts: str, gap="30 seconds", start: str = "session_start",
                   stats_from: DataFrame | None = None) -> DataFrame:
    """Add each row's session start: sessions of a key close ``gap`` after their last row.

    A row opens a new session when it comes more than ``gap`` after the
    previous row of its key (rows exactly ``gap`` apart share a session).
    Sessions are segments of the block scan (:func:`scan.segment_starts`), so
    a hot key is spread over many tasks, also beside a few outlying times, and
    rows with equal times give the same result in any order.  ``stats_from`` is an optional cheaper frame with
    column ``ts`` for the block statistics.
    """
    from eventflow.operators.scan import segment_starts
    gap_us = duration_ms(gap) * 1000
    t = F.unix_micros(F.col(ts))
    base = df.withColumn("_t", t)
    times = stats_from.select(F.unix_micros(F.col(ts)).alias("_t")) if stats_from is not None else None
    s = segment_starts(base, keys, "_t", ["_t"], "_t", lambda prev, cur: cur - prev > gap_us, "_t", "_start",
                       stats_from=times, value_rises=True, uneven=True)
    return s.withColumn(start, F.timestamp_micros("_start")).drop("_t", "_start")


def session_sum(df: DataFrame, keys: Sequence[str], ts: str, value: str, gap="30 seconds") -> DataFrame:
    """Sum ``value`` per key over sessions that close ``gap`` after their last row.

    Rows exactly ``gap`` apart share a session.  Output: ``keys, session_start,
    session_end, n, total`` where ``session_end`` is the last row's time plus
    ``gap``.  On batch input the sessions come from :func:`session_starts`, so
    a hot key is never gathered in one task; on a stream Spark's
    ``session_window`` with a watermark gives the same sessions.
    """
    if df.isStreaming:
        sw = F.session_window(F.col(ts), gap)
        return (df.groupBy(*keys, sw.alias("s"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
                  .select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                          "n", "total"))
    s = session_starts(df, keys, ts, gap)
    return (s.groupBy(*keys, "session_start")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"), F.max(ts).alias("_last"))
             .select(*keys, "session_start", (F.col("_last") + F.expr(f"INTERVAL {duration_ms(gap)} MILLISECONDS"))
                     .alias("session_end"), "n", "total"))
