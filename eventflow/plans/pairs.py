"""Jobs over keyed amount lines (``pair_lines``): totals, running state, count and time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.parse import format_lines, split_pairs
from eventflow.operators import relational as rel, running as run
from eventflow.operators.windows import session_sum, window_sum
from eventflow.session import ensure_utc
from eventflow.sinks.files import read_by_key, write_by_key
from eventflow.storage import scratch_dir
from eventflow.sources.tables import read_table, read_table_stream
from eventflow.streaming.jobs import run_running_distinct


def pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every pair line with ``status``, ``key``, ``value`` and ``amount``."""
    ensure_utc(spark)
    return split_pairs(read_table(spark, base, "pair_lines"), "line")


def seqs(spark: SparkSession, base: str) -> DataFrame:
    """The raw ``seq`` column: a cheap source for the running operators' block statistics."""
    return read_table(spark, base, "pair_lines").select("seq")


def keyed(spark: SparkSession, base: str) -> DataFrame:
    """Lines that have a key (the amount may still be bad)."""
    return pairs(spark, base).where(F.col("key").isNotNull())


def amounts(spark: SparkSession, base: str) -> DataFrame:
    """Lines with a key and a valid 64-bit amount."""
    return pairs(spark, base).where(F.col("amount").isNotNull())


def pair_split(spark: SparkSession, base: str) -> DataFrame:
    """Each line as ``(seq, status, key, value, amount)``."""
    return pairs(spark, base).select("seq", "status", "key", "value", "amount")


def amount_totals_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Per key: number of valid amount lines and their 64-bit sum."""
    return (amounts(spark, base).groupBy("key")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")))


def key_running_total(spark: SparkSession, base: str) -> DataFrame:
    """For every amount line, its key's total so far, this line included."""
    d = amounts(spark, base).select("seq", "key", "amount")
    return run.running_sum(d, ["key"], ["seq"], "amount", "total", seqs(spark, base)).select("seq", "key", "total")


def keyed_amount_running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Seeded running total per key (first row emits 1) and its ``key,total`` text line."""
    d = amounts(spark, base).select("seq", "key", "amount")
    r = run.running_sum_seeded(d, ["key"], ["seq"], "amount", 1, "total", seqs(spark, base))
    return r.select("seq", "key", "amount", "total", format_lines(["key", "total"]).alias("line"))


def sorted_amounts(spark: SparkSession, base: str) -> DataFrame:
    """All amount lines in ascending amount, ties by ``seq``."""
    return rel.sort_rows(amounts(spark, base).select("seq", "key", "amount"), ["amount", "seq"])


def latest_max_amount_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Per key, the line with the largest amount; of equal amounts the later line."""
    d = amounts(spark, base).select("key", "seq", "amount", "line")
    return rel.top_row(d, "amount", "seq", ["key"]).select("key", "seq", "amount", "line")


def first_large_amount_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Per key, the amount of the first line over 1000, or 0 when there is none."""
    d = amounts(spark, base)
    return rel.first_match(d, F.col("amount") > 1000, "amount", "seq", F.lit(0).cast("long"), ["key"], "value")


def key_amount_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Amount lines below their key's exact 1st or above its exact 99th percentile."""
    d = amounts(spark, base).select("seq", "key", "amount")
    bounds = rel.exact_quantiles(d, ["key"], "amount", {"p01": 0.01, "p99": 0.99}).select("key", "p01", "p99")
    side = F.when(F.col("amount") < F.col("p01"), "low").when(F.col("amount") > F.col("p99"), "high")
    return (d.join(bounds, "key").withColumn("side", side).where(F.col("side").isNotNull())
            .select("seq", "key", "amount", "p01", "p99", "side"))


def keyed_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """The first line ever seen for each key."""
    d = keyed(spark, base).select("seq", "key", "line")
    return run.first_seen(d, ["key"], ["seq"]).select("seq", "key", "line")


def running_distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys numbered 1, 2, 3... in the order each is first seen."""
    d = keyed(spark, base).select("seq", "key")
    return run.running_distinct(d, ["key"], "seq", "first_seq", "n").select("key", "first_seq", "n")


def run_distinct_keys(spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None,
                      available_now: bool = False):
    """Stream the pair-lines folder ``source`` and number its keys in the order each is first seen, across restarts."""
    ensure_utc(spark)
    d = split_pairs(read_table_stream(spark, source, "pair_lines", max_files), "line").where(F.col("key").isNotNull())
    return run_running_distinct(d.select("seq", "key"), ["key"], "seq", output, checkpoint, available_now=available_now)


def key_occurrence_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Each keyed line's occurrence number within its key."""
    d = keyed(spark, base).select("seq", "key")
    return run.running_count(d, ["key"], ["seq"], "n", seqs(spark, base)).select("seq", "key", "n")


def count_window_sums(spark: SparkSession, base: str) -> DataFrame:
    """Per key, sums over full blocks of 100 amount lines."""
    d = amounts(spark, base).select("seq", "key", "amount")
    return run.count_window_tumbling(d, ["key"], ["seq"], "amount", 100, "total", seqs(spark, base)).select(
        "key", "window_no", "total")


def count_window_sliding_sums(spark: SparkSession, base: str) -> DataFrame:
    """Per key, at every 10th amount line, the sum of the last 100 (fewer at the start)."""
    d = amounts(spark, base).select("seq", "key", "amount")
    return run.count_window_sliding(d, ["key"], ["seq"], "amount", 100, 10, stats_from=seqs(spark, base)).select(
        "key", "window_no", "end_seq", "total")


def count_window_all_sums(spark: SparkSession, base: str) -> DataFrame:
    """Over all keys, sums of consecutive pairs of amount lines."""
    d = amounts(spark, base).select("seq", "amount")
    return run.count_window_all(d, ["seq"], "amount", 2, stats_from=seqs(spark, base)).select("window_no", "total")


def tumbling_amount_sums(spark: SparkSession, base: str) -> DataFrame:
    """Per key, amount sums over 30 s tumbling windows of ``sent_at``."""
    return window_sum(amounts(spark, base), ["key"], "sent_at", "amount", "30 seconds")


def sliding_amount_sums(spark: SparkSession, base: str) -> DataFrame:
    """Per key, amount sums over 30 s windows of ``sent_at`` starting every 10 s."""
    return window_sum(amounts(spark, base), ["key"], "sent_at", "amount", "30 seconds", "10 seconds")


def session_amount_sums(spark: SparkSession, base: str) -> DataFrame:
    """Per key, amount sums over sessions of ``sent_at`` that close 30 s after their last line."""
    return session_sum(amounts(spark, base), ["key"], "sent_at", "amount", "30 seconds")


def key_value_rows(spark: SparkSession, base: str) -> DataFrame:
    """Keyed lines as ``(key, value)``, the input of the per-key file fan-out."""
    return keyed(spark, base).select("key", "value")


def key_value_files(spark: SparkSession, base: str) -> DataFrame:
    """Write each keyed line's value into the folder of its key, then read the folders back."""
    out = scratch_dir(spark, "key-values")
    write_by_key(key_value_rows(spark, base), out, "key", "value")
    return read_by_key(spark, out, "key", "value")
