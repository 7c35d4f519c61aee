"""Relational helpers: projection, filters, recoding, keyed placement, broadcast side sets,
totals, row-count metrics, sorting, top rows, first matches, set checks and exact quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

#: largest side set, in bytes, that :func:`with_broadcast_set` will attach to every row
MAX_SIDE_SET_BYTES = 8_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, exprs: Mapping[str, object]) -> DataFrame:
    """``select`` by name: each output column is a column name, a Column or a literal."""
    cols = []
    for name, e in exprs.items():
        c = e if isinstance(e, Column) else (F.col(e) if isinstance(e, str) and e in df.columns else F.lit(e))
        cols.append(c.alias(name))
    return df.select(*cols)


def filter_rows(df: DataFrame, *conditions: Column) -> DataFrame:
    """Keep rows meeting every condition (chained filters are pushed down together)."""
    out = df
    for c in conditions:
        out = out.where(c)
    return out


def recode(col, cases: Sequence[tuple[Column, object]], default) -> Column:
    """First matching case wins, with a catch-all ``default``."""
    expr = None
    for cond, val in cases:
        v = val if isinstance(val, Column) else F.lit(val)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def key_by(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Bring all rows of a key to one task, optionally with a fixed task count.

    Keyed operators (``groupBy``, windows, state) do this on their own; use it
    only to fix the partition count or to share one exchange between steps.
    """
    cols = [F.col(k) for k in keys]
    return df.repartition(partitions, *cols) if partitions else df.repartition(*cols)


def with_broadcast_set(df: DataFrame, side: DataFrame, value: str, name: str,
                       max_bytes: int = MAX_SIDE_SET_BYTES) -> DataFrame:
    """Give every row of ``df`` the whole distinct ``side[value]`` set as a sorted array.

    The side set is reduced to one row, so the join adds no rows and an empty
    side gives ``[]``.  The set is measured before it is gathered: beyond
    ``max_bytes`` (its values as text, and 8 bytes for each) the query fails
    instead of flooding every task.
    """
    s = side.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    size = s.agg(F.coalesce(F.sum(F.octet_length(F.col("_v").cast("string")) + 8), F.lit(0)))
    fits = F.when(size.scalar() <= max_bytes, True).otherwise(
        F.raise_error(F.lit(f"side set larger than {max_bytes} bytes")).cast("boolean"))
    # scalar subqueries: computed once, then shipped to every task as constants
    return df.withColumn(name, s.where(fits).agg(F.sort_array(F.collect_list("_v"))).scalar())


def total(df: DataFrame, value: str, keys: Sequence[str] = (), name: str = "total") -> DataFrame:
    """Sum ``value`` per key (partial sums per task, merged after the shuffle)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def count_rows(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Count rows as they pass to whatever sink consumes the returned DataFrame.

    Returns ``(df, observation)``; read ``observation.get[name]`` once the
    action has run.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias(name)), obs


def sort_rows(df: DataFrame, cols: Sequence) -> DataFrame:
    """Ascending total sort that keeps duplicates (range-partitioned, then sorted per task)."""
    return df.orderBy(*[_col(c).asc() for c in cols])


def top_row(df: DataFrame, by: str, order: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per key, the row with the largest ``by``; of equal values the later row (``order``) wins."""
    rest = [c for c in df.columns if c not in keys]
    m = F.max(F.struct(F.col(by).alias("_by"), F.col(order).alias("_o"),
                       F.struct(*[F.col(c) for c in rest]).alias("_row")))
    return df.groupBy(*keys).agg(m.alias("_m")).select(*keys, *[F.col(f"_m._row.{c}").alias(c) for c in rest])


def first_match(df: DataFrame, condition: Column, value: str, order: str, default,
                keys: Sequence[str] = (), name: str = "value") -> DataFrame:
    """Per key, ``value`` of the first row (in ``order``) meeting ``condition``, else ``default``."""
    pick = F.min(F.when(condition, F.struct(F.col(order).alias("_o"), F.col(value).alias("_v"))))
    d = default if isinstance(default, Column) else F.lit(default)
    return df.groupBy(*keys).agg(F.coalesce(pick["_v"], d).alias(name))


def expect_values(df: DataFrame, col: str, expected: DataFrame, expected_col: str | None = None,
                  value: str = "value", problem: str = "problem") -> DataFrame:
    """Compare the distinct values of ``df[col]`` with an expected set.

    One row per expected value never seen (``missing``) and per seen value not
    expected (``unexpected``); no rows means the sets are equal.
    """
    seen = df.select(F.col(col).alias(value)).where(F.col(value).isNotNull()).distinct()
    exp = expected.select(F.col(expected_col or expected.columns[0]).alias(value)).distinct()
    missing = exp.join(seen, value, "left_anti").withColumn(problem, F.lit("missing"))
    unexpected = seen.join(exp, value, "left_anti").withColumn(problem, F.lit("unexpected"))
    return missing.unionByName(unexpected)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float],
                    count_name: str = "rows") -> DataFrame:
    """Exact per-key quantiles: the ``q`` quantile is the value at 1-based rank ``ceil(q * n)``.

    Rows are first reduced to a histogram of ``(key, value, count)`` with a
    partial aggregate; the cumulative count then runs over each key's
    histogram.  A key's task therefore holds one row per *distinct* value, a
    number bounded by the value domain (for millisecond lags, the span of lags
    seen) rather than by the number of rows, so it does not grow with the data.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy(*keys)
    w_cum = w_all.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    h = hist.withColumn("_n", F.sum("_c").over(w_all)).withColumn("_cum", F.sum("_c").over(w_cum))
    aggs = [F.first("_n").alias(count_name)]
    for name, q in quantiles.items():
        # the value whose cumulative count first reaches ceil(q * n)
        rank = F.ceil(F.lit(Decimal(str(q))) * F.col("_n"))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    return h.groupBy(*keys).agg(*aggs)
