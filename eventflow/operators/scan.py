"""Running (prefix) aggregates that stay parallel when a key or the whole table is one group.

A running total "per key, in order" is usually written as a window
``partitionBy(key).orderBy(order)``.  That moves every row of a key into one
task, and with no key at all it moves the whole table into one task.  Here the
order column is cut into *blocks* of contiguous values instead:

1. every row gets a block number that rises with the order column;
2. each (key, block) is reduced to one row (a small table, partial-aggregated);
3. a window over that small table gives each block its *carry-in*, the
   aggregate of all earlier blocks of the same key;
4. a window inside each (key, block) finishes the running value, which is
   merged with the carry-in.

No task ever holds more than one block of one key, so a key holding a third of
the input is spread over as many tasks as it has blocks.  Block numbers are a
pure function of the order value (computed against a min/max/count scalar
subquery), so they are the same in every branch of the plan and on every retry.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from eventflow.operators.udf import to_batch
from eventflow.session import ship_package

#: target rows per block when the order column is evenly spread
ROWS_PER_BLOCK = 1 << 20
#: hard upper bound on the number of blocks, which bounds the carry-in table
MAX_BLOCKS = 1 << 18
#: session setting that overrides ROWS_PER_BLOCK (smaller blocks: more, shorter tasks)
ROWS_PER_BLOCK_CONF = "eventflow.scan.rowsPerBlock"

BLOCK = "_blk"
KEY = "_key"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rows_per_block_for(df: DataFrame, rows_per_block: int | None = None) -> int:
    if rows_per_block:
        return rows_per_block
    return int(df.sparkSession.conf.get(ROWS_PER_BLOCK_CONF, str(ROWS_PER_BLOCK)))


def block_number(df: DataFrame, on, rows_per_block: int | None = None,
                 max_blocks: int = MAX_BLOCKS, stats_from: DataFrame | None = None) -> Column:
    """A non-decreasing block number for numeric column ``on`` of ``df``.

    The value range of ``on`` is cut into ``ceil(count / rows_per_block)``
    equal-width ranges, at least as many as the session's default parallelism
    (so small inputs still use every core) and at most ``max_blocks``.  The width comes from a
    scalar subquery, so the expression stays lazy and deterministic.  The
    subquery reads ``stats_from`` when given (a cheaper frame with the same
    column, such as the raw table before parsing), else ``df``.
    """
    rows_per_block = rows_per_block_for(df, rows_per_block)
    on = _col(on).cast("long")
    stats = (stats_from if stats_from is not None else df).agg(F.min(on).alias("lo"), F.max(on).alias("hi"), F.count(on).alias("n"))
    min_blocks = min(max_blocks, max(1, df.sparkSession.sparkContext.defaultParallelism))
    nblocks = F.least(F.lit(max_blocks).cast("long"),
                      F.greatest(F.lit(min_blocks).cast("long"), F.ceil(F.col("n") / F.lit(rows_per_block))))
    width = F.greatest(F.lit(1).cast("long"), F.ceil((F.col("hi") - F.col("lo") + 1) / nblocks))
    lo = stats.select(F.col("lo")).scalar()
    w = stats.select(width.alias("w")).scalar()
    return F.floor((on - lo) / w).cast("long")


#: Most blocks with even numbers of rows, and sampled values for each of them
MAX_EVEN_BLOCKS, SAMPLED = 1 << 16, 8


def with_even_blocks(df: DataFrame, on: str, stats_from: DataFrame | None = None) -> DataFrame:
    """``df`` plus block numbers like :func:`block_number`'s, for whole numbers that are spread unevenly, such as times.

    One time from another year would stretch equal ranges until one of them
    holds all other rows.  Here the borders are values of ``on`` from a random
    sample of a few rows for each block, at most half a million numbers.  They
    are read when this function is called, since a plan that sampled anew in each of its
    branches would get other blocks there.  Nulls go to the first block, and rows of one
    value to one block.
    """
    values = (stats_from if stats_from is not None else df).select(F.col(on).cast("long").alias("v")).where("v is not null")
    n = values.count()
    blocks = min(MAX_EVEN_BLOCKS, max(df.sparkSession.sparkContext.defaultParallelism, -(-n // rows_per_block_for(df))))
    sample = np.sort(values.sample(min(1.0, SAMPLED * blocks / max(1, n)), seed=1).toArrow()["v"].to_numpy())
    each = max(1, -(-len(sample) // blocks))
    borders = np.unique(sample[each::each]).tolist()
    if not borders:
        return df.withColumn(BLOCK, F.lit(0).cast("long"))
    # one constant array, in which a binary search finds how many borders lie at or below the value
    held = F.split(F.lit(",".join(map(str, borders))), ",").cast("array<bigint>")
    halves = F.lit([1 << k for k in reversed(range(len(borders).bit_length()))])
    block = F.aggregate(halves, F.lit(0), lambda at, half: F.when(F.get(held, at + half - 1) <= F.col(on), at + half).otherwise(at))
    return df.withColumn(BLOCK, block.cast("long"))


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``name`` = ``op`` of ``value`` over the key's rows so far.

    ``op`` is ``sum``, ``count``, ``max`` or ``min`` (``max``/``min`` accept
    structs, which gives "value of the latest row such that ...").  With
    ``inclusive=False`` the current row is left out (rows strictly before it).
    """

    name: str
    value: object
    op: str = "sum"
    inclusive: bool = True


_WITHIN = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_ACROSS = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _merge(op: str, carry: Column, within: Column) -> Column:
    if op == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
    if op == "sum":
        return F.when(carry.isNull() & within.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0)))
    if op == "max":
        return F.greatest(carry, within)
    return F.least(carry, within)


def running(df: DataFrame, keys: Sequence[str], block_on, order: Sequence, aggs: Sequence[Running],
            rows_per_block: int | None = None, max_blocks: int = MAX_BLOCKS,
            stats_from: DataFrame | None = None) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order`` using the block prefix scan.

    ``block_on`` is a numeric column that is non-decreasing in ``order`` (usually
    its first column); ``order`` must give a total order within each key.
    Null keys form their own group.  ``stats_from`` is passed to
    :func:`block_number`.

    The keys travel as one struct column: a struct is never null and compares
    its null fields as equal, so the carry-in join is a plain equi-join on
    ``(keys, block)`` and the row-level window reuses that join's partitioning
    instead of shuffling the rows a second time.
    """
    keys = list(keys)
    order_cols = [_col(c) for c in order]
    kcol = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    d = (df.withColumn(KEY, kcol)
           .withColumn(BLOCK, block_number(df, block_on, rows_per_block, max_blocks, stats_from)))
    part = [KEY, BLOCK]
    # partial sums may leave 64 bits where every total fits, so integers are added up as wide decimals
    whole = [a.op == "sum" and isinstance(df.select(_col(a.value)).schema[0].dataType, IntegralType) for a in aggs]
    values = [_col(a.value).cast("decimal(38,0)") if w else _col(a.value) for a, w in zip(aggs, whole)]

    per_block = d.groupBy(*part).agg(
        *[_WITHIN[a.op](v).alias(f"_b{i}") for i, (a, v) in enumerate(zip(aggs, values))])
    before = Window.partitionBy(KEY).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        *part, *[_ACROSS[a.op](F.col(f"_b{i}")).over(before).alias(f"_c{i}") for i, a in enumerate(aggs)])
    if not keys:
        # one row per block, at most max_blocks rows: a proven bound
        carry = F.broadcast(carry)
    joined = d.join(carry, part, "inner")

    w = Window.partitionBy(*part).orderBy(*order_cols)
    out = joined
    for i, a in enumerate(aggs):
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if a.inclusive else -1)
        merged = _merge(a.op, F.col(f"_c{i}"), _WITHIN[a.op](values[i]).over(frame))
        out = out.withColumn(a.name, merged.cast("bigint") if whole[i] else merged)
    return out.drop(KEY, BLOCK, *[f"_c{i}" for i in range(len(aggs))])


def row_numbers(df: DataFrame, keys: Sequence[str], block_on, order: Sequence, name: str = "n",
                rows_per_block: int | None = None) -> DataFrame:
    """``row_number()`` per key in order, computed with the block prefix scan."""
    return running(df, keys, block_on, order, [Running(name, F.lit(1), "count")], rows_per_block)


def segment_starts(df: DataFrame, keys: Sequence[str], block_on, order: Sequence, value,
                   opens, marker, name: str = "segment_start", stats_from: DataFrame | None = None,
                   value_rises: bool = False, uneven: bool = False) -> DataFrame:
    """Label each row with the start of its segment, per key in ``order``.

    A row opens a new segment when it is the key's first row or when
    ``opens(previous_value, value)`` is true, comparing its ``value`` with that
    of the row just before it.  Every row gets ``name``: the ``marker`` (a
    column that rises with ``order``, such as the order column itself) of the
    latest opening row at or before it.  Sessions (a gap larger than a limit)
    and runs of equal values are both segments.

    The rows cross one shuffle, by (key, block): inside each block ``lag``
    gives the previous row; each block is summarised by its first and last
    value and its latest opening after the first row; two windows over that
    small table carry the last value and the latest opening of the key's
    earlier blocks into each block.  A hot key is spread over its blocks.
    With ``value_rises`` (the value never falls along ``order``, as with a
    time that is itself the order) first and last values are plain minima and
    maxima, which aggregate without sorting.  ``uneven`` says
    that ``block_on`` (a column of whole numbers) may have outlying values; see :func:`with_even_blocks`.
    """
    keys = list(keys)
    order_cols = [_col(c) for c in order]
    kcol = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    v, m = _col(value), _col(marker)
    d = (with_even_blocks(df, block_on, stats_from) if uneven else
         df.withColumn(BLOCK, block_number(df, block_on, stats_from=stats_from)))
    d = d.withColumn(KEY, kcol).withColumn("_v", v).withColumn("_m", m)
    w = Window.partitionBy(KEY, BLOCK).orderBy(*order_cols)
    d = (d.withColumn("_pv", F.lag("_v").over(w))
          .withColumn("_has", F.lag(F.lit(True)).over(w).isNotNull()))
    d = d.withColumn("_inner", F.when(F.col("_has") & opens(F.col("_pv"), F.col("_v")), F.col("_m")))

    ordkey = F.struct(*order_cols)
    first_v = F.min("_v") if value_rises else F.min_by("_v", ordkey)
    last_v = F.max("_v") if value_rises else F.max_by("_v", ordkey)
    blocks = d.groupBy(KEY, BLOCK).agg(first_v.alias("_fv"), F.min("_m").alias("_fm"), last_v.alias("_lv"),
                                       F.max("_inner").alias("_in"))
    before = Window.partitionBy(KEY).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = F.max("_lv") if value_rises else F.max_by("_lv", BLOCK)
    blocks = (blocks.withColumn("_cv", carried.over(before))
                    .withColumn("_cn", F.count(F.lit(1)).over(before)))
    first_opens = (F.col("_cn") == 0) | opens(F.col("_cv"), F.col("_fv"))
    blocks = blocks.withColumn("_open", F.greatest(F.when(first_opens, F.col("_fm")), F.col("_in")))
    carry = blocks.select(KEY, BLOCK, "_cv", "_cn", F.max("_open").over(before).alias("_cs"))
    if not keys:
        # one row per block, at most MAX_BLOCKS rows: a proven bound
        carry = F.broadcast(carry)

    j = d.join(carry, [KEY, BLOCK], "inner")
    prev = F.when(F.col("_has"), F.col("_pv")).otherwise(F.col("_cv"))
    row_opens = (~F.col("_has") & (F.col("_cn") == 0)) | opens(prev, F.col("_v"))
    within = F.max(F.when(row_opens, F.col("_m"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (j.withColumn(name, F.greatest(F.col("_cs"), within))
             .drop(KEY, BLOCK, "_v", "_m", "_pv", "_has", "_inner", "_cv", "_cn", "_cs"))


def key_struct(keys: Sequence[str]) -> Column:
    """A block table's key: one struct, which is never null and compares its null fields as equal."""
    return F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("all"))


def chain_blocks(blocks: DataFrame, step: Callable[[object, dict], tuple[object, dict | None]], schema: StructType | str,
                 end: Callable[[object], dict] | None = None) -> DataFrame:
    """Hand what one block of a key leaves to the next one, for rules that no running aggregate states.

    ``blocks`` has a row for each (key, block), with whatever the rule needs to
    know about the block.  ``step(state, row) -> (state, out)`` sees a key's
    blocks in order; ``row`` maps columns to Arrow values, the first state is
    ``None``.  ``end(state)`` gives one more row for each key, with a null block.
    The result has the key, the block and the columns of ``schema``.

    Only this table passes through one task for each key.  The rows of a block then
    work from what its result says, in parallel.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    out_schema = StructType([blocks.schema[KEY], blocks.schema[BLOCK], *fields.fields])
    names = [c for c in blocks.columns if c != KEY]

    def walk(batches):
        key, state = None, None
        for batch in batches:
            out = []
            for i, k in enumerate(batch.column(KEY).to_pylist()):
                if k != key:
                    if end and key is not None:
                        out.append({KEY: key, **end(state)})
                    key, state = k, None
                row = {c: batch.column(c)[i] for c in names}
                state, made = step(state, row)
                if made is not None:
                    out.append({KEY: k, BLOCK: row[BLOCK].as_py(), **made})
            yield to_batch(out, out_schema)
        if end and key is not None:
            yield to_batch([{KEY: key, **end(state)}], out_schema)

    ship_package(blocks.sparkSession)
    return blocks.repartition(KEY).sortWithinPartitions(KEY, BLOCK).mapInArrow(walk, out_schema)
