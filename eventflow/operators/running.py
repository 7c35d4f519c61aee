"""Per-record running state in batch: running totals, occurrence numbers, first-seen rows,
running distinct counts, sequence numbers and count windows.

All of them are expressed with the block prefix scan in ``scan.py`` or with
partial aggregates, never with a window that puts a whole key (or the whole
table) in one task.  ``order`` is a list of columns giving a total order; the
first one, numeric, is also the column the scan cuts into blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from eventflow.operators.scan import Running, running


def _first(order):
    return order[0] if isinstance(order, (list, tuple)) else order


def _list(order):
    return list(order) if isinstance(order, (list, tuple)) else [order]


def running_sum(df: DataFrame, keys: Sequence[str], order, value: str, name: str = "total",
                stats_from: DataFrame | None = None) -> DataFrame:
    """For every row, its key's sum of ``value`` over rows up to and including it.

    ``stats_from`` (here and below) is an optional cheaper frame holding the
    first order column, used only for the block statistics.
    """
    return running(df, keys, _first(order), _list(order), [Running(name, F.col(value), "sum")],
                   stats_from=stats_from)


def running_count(df: DataFrame, keys: Sequence[str], order, name: str = "n",
                  stats_from: DataFrame | None = None) -> DataFrame:
    """For every row, its occurrence number within its key, from 1."""
    return running(df, keys, _first(order), _list(order), [Running(name, F.lit(1), "count")], stats_from=stats_from)


def running_sum_seeded(df: DataFrame, keys: Sequence[str], order, value: str, first=1,
                       name: str = "total", stats_from: DataFrame | None = None) -> DataFrame:
    """Running sum whose first row per key *emits* ``first`` while storing its own value.

    Amounts 100, 1, 1, 100 give 1, 101, 102, 202.
    """
    d = running(df, keys, _first(order), _list(order), [
        Running(name, F.col(value), "sum"), Running("_rn", F.lit(1), "count")], stats_from=stats_from)
    return d.withColumn(name, F.when(F.col("_rn") == 1, F.lit(first).cast("long")).otherwise(F.col(name))).drop("_rn")


def first_seen(df: DataFrame, keys: Sequence[str], order) -> DataFrame:
    """Keep only the first row of each key in ``order`` (a partial aggregate: skew-safe)."""
    order = _list(order)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in rest]).alias("_row"))
    return (df.groupBy(*keys).agg(F.min(packed).alias("_m"))
              .select(*keys, *[F.col(f"_m._row.{c}").alias(c) for c in rest]))


def running_distinct(df: DataFrame, keys: Sequence[str], order, first_name: str = "first_seq",
                     name: str = "n") -> DataFrame:
    """Number keys 1, 2, 3... in the order each is first seen: ``(keys, first_seq, n)``.

    First occurrences come from a partial aggregate; numbering them is a global
    prefix count over the (much smaller) table of distinct keys.
    """
    o = _first(order)
    firsts = df.groupBy(*keys).agg(F.min(o).alias(first_name))
    return running(firsts, [], first_name, [first_name, *keys], [Running(name, F.lit(1), "count")])


def sequence_rows(df: DataFrame, order, shard: Sequence[str] = (), name: str = "n",
                  stats_from: DataFrame | None = None) -> DataFrame:
    """Number rows from 1 in ``order``, per ``shard`` (or over the whole table)."""
    return running_count(df, list(shard), order, name, stats_from)


def count_window_tumbling(df: DataFrame, keys: Sequence[str], order, value: str, size: int = 100,
                          total: str = "total", stats_from: DataFrame | None = None) -> DataFrame:
    """Per key, sums over consecutive blocks of ``size`` rows; a partial last block is not emitted.

    Output: ``keys, window_no, total`` with ``window_no`` from 0.
    """
    r = running_count(df, keys, order, "_r", stats_from)
    return (r.groupBy(*keys, ((F.col("_r") - 1) / F.lit(size)).cast("long").alias("window_no"))
             .agg(F.sum(value).alias(total), F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") == size).drop("_n"))


def count_window_sliding(df: DataFrame, keys: Sequence[str], order, value: str, size: int = 100,
                         slide: int = 10, total: str = "total", end_name: str = "end_seq",
                         stats_from: DataFrame | None = None) -> DataFrame:
    """Per key, at every ``slide``-th row, the sum over the last ``size`` rows (fewer at the start).

    Output: ``keys, window_no, end_seq, total`` with ``window_no = r / slide``.
    The window sum is a difference of running sums, ``S(r) - S(r - size)``,
    found by an equi-join on ``(key, r - size)``: no row-range window over a
    whole key.
    """
    if size % slide != 0:
        raise ValueError("size must be a multiple of slide")
    o = _first(order)
    # the running sum of a long key may leave 64 bits where every window fits
    whole = isinstance(df.schema[value].dataType, IntegralType)
    r = running(df, keys, o, _list(order), [
        Running("_r", F.lit(1), "count"), Running("_s", F.col(value).cast("decimal(38,0)") if whole else F.col(value), "sum")], stats_from=stats_from)
    ends = r.where(F.col("_r") % slide == 0).select(*keys, o, "_r", "_s")
    prev = ends.select(*[F.col(k).alias(f"_p{i}") for i, k in enumerate(keys)],
                       (F.col("_r") + size).alias("_pr"), F.col("_s").alias("_ps"))
    cond = [ends[k].eqNullSafe(prev[f"_p{i}"]) for i, k in enumerate(keys)] + [ends["_r"] == prev["_pr"]]
    j = ends.join(prev, cond, "left")
    window = F.col("_s") - F.coalesce(F.col("_ps"), F.lit(0))
    return j.select(*keys, (F.col("_r") / slide).cast("long").alias("window_no"), F.col(o).alias(end_name),
                    (window.cast("bigint") if whole else window).alias(total))


def count_window_all(df: DataFrame, order, value: str, size: int = 2, total: str = "total",
                     stats_from: DataFrame | None = None) -> DataFrame:
    """Count windows with no key: ``window_no, total`` over consecutive blocks of ``size`` rows."""
    return count_window_tumbling(df, [], order, value, size, total, stats_from)
