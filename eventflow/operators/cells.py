"""A wide-column table held as a DataFrame of cells ``(row_key, family, qualifier, value, version)``.

Single-row client calls become bulk operations: a mutation log is applied in
one pass, lookups are joins and scans are filters on the cell table.  Each
cell keeps one version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.parse import decode_utf8
from eventflow.operators.scan import Running, running
from eventflow.operators.state import map_with_state
from eventflow.storage import write_scratch

CELL = ["row_key", "family", "qualifier"]
CELLS_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value BINARY, version BIGINT"


def cells_create(spark: SparkSession, name: str | None = None, families: Sequence[str] = ("basic",),
                 location: str | None = None) -> DataFrame:
    """Drop and recreate an empty cell table (a catalog table when ``name`` is given)."""
    empty = spark.createDataFrame([], CELLS_SCHEMA)
    if name:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        w = empty.write.mode("overwrite").partitionBy("family")
        if location:
            w = w.option("path", location)
        w.saveAsTable(name)
        return spark.table(name)
    return empty


def split_mutations(mutations: DataFrame, families: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a mutation log into ``(accepted, rejected)`` by family; rejected ones get a ``reason``."""
    known = F.col("family").isin(*families)
    ok = mutations.where(known)
    bad = mutations.where(~known | F.col("family").isNull()).withColumn("reason", F.lit("unknown family"))
    return ok, bad


def cells_apply(cells: DataFrame, mutations: DataFrame, order: str = "mutation_id") -> DataFrame:
    """Apply puts and single-cell deletes, in ``order``, to ``cells``; return the final cells.

    A put stores its value when the cell is absent or its version is at least
    the stored one; a delete removes the cell whatever its version.  Replayed
    in order, a cell's final content is therefore the put with the largest
    ``(version, order)`` among the puts after its last delete.  That is two
    partial aggregates and one join, so a hot cell is never gathered in one task.
    Existing ``cells`` count as puts that precede the whole log.
    """
    base = cells.select(*CELL, "value", "version", F.lit(None).cast("long").alias("_o"),
                        F.lit("put").alias("kind"))
    m = mutations.select(*CELL, "value", "version", F.col(order).cast("long").alias("_o"), "kind")
    allm = base.unionByName(m)
    last_delete = (allm.where(F.col("kind") == "delete").groupBy(*CELL)
                   .agg(F.max("_o").alias("_del")))
    puts = allm.where(F.col("kind") == "put")
    j = puts.join(last_delete, CELL, "left")
    alive = j.where(F.col("_del").isNull() | (F.coalesce(F.col("_o"), F.lit(-(2 ** 63))) > F.col("_del")))
    best = F.max(F.struct(F.col("version"), F.coalesce(F.col("_o"), F.lit(-(2 ** 63))).alias("_o"),
                          F.col("value")))
    return alive.groupBy(*CELL).agg(best.alias("_b")).select(
        *CELL, F.col("_b.value").alias("value"), F.col("_b.version").alias("version"))


def cells_history(mutations: DataFrame, order: str = "mutation_id") -> DataFrame:
    """Every put of a log with what became of it, under the rules of :func:`cells_apply`.

    Output: the cell, ``value, version, from_id`` (the put), ``stored`` (false if
    it was ignored as older), and for stored ones ``to_id, ended_by``: the next
    stored put or delete of the cell, null while the value is still there.
    Block scans keep a cell with many mutations spread over tasks.  Each scan reads its
    input several times, so it starts from a written table.
    """
    put, delete = F.col("kind") == "put", F.col("kind") == "delete"
    d = running(mutations.select(*CELL, "value", "version", "kind", order), CELL, order, [order],
                [Running("_deletes", F.when(delete, 1).otherwise(0), "sum")])
    d, _ = write_scratch(d, "cell-deletes")
    d = running(d, [*CELL, "_deletes"], order, [order], [Running("_newest", F.when(put, F.col("version")), "max", False)])
    d = d.withColumn("stored", put & F.coalesce(F.col("version") >= F.col("_newest"), F.lit(True)))
    ends = F.when(F.col("stored") | delete, F.struct(F.col(order).alias("id"), "kind"))
    d, _ = write_scratch(d.withColumn("_back", -F.col(order)), "cell-puts")
    d = running(d, CELL, "_back", ["_back"], [Running("_next", ends, "min", False)])
    return d.where(put).select(*CELL, "value", "version", F.col(order).alias("from_id"), "stored",
                               F.when(F.col("stored"), F.col("_next.id")).alias("to_id"),
                               F.when(F.col("stored"), F.col("_next.kind")).alias("ended_by"))


def newest_version(mutation: dict, held: dict | None) -> dict | None:
    """What a cell holds after a mutation: a put counts unless it is older than the value there; a delete clears it."""
    if mutation["kind"] == "delete":
        return None
    return held if held is not None and mutation["version"] < held["version"] else mutation


def cell_values(mutations: DataFrame, rule: Callable[[dict, dict | None], dict | None] = newest_version,
                order: str = "mutation_id") -> DataFrame:
    """Every value that a cell held, from which mutation until which: the cell, ``value, version, from_id, to_id, ended_by``.

    ``rule(mutation, held)`` gives what the cell holds after a mutation: ``held``
    itself if nothing changes, something new with a ``value`` and a ``version``, or
    ``None``, which clears the cell.  ``to_id`` and ``ended_by`` are null for a value that is still there.
    """
    def step(row, state):
        cell, at, held = state or ({c: row[c] for c in CELL}, None, None)
        new = rule(row, held)
        if new is held:
            return None, state
        return past(cell, at, held, row[order], row["kind"]), (None if new is None else (cell, row[order], new))

    def past(cell, at, held, to_id=None, ended_by=None):
        return held and {**cell, "value": held["value"], "version": held["version"], "from_id": at, "to_id": to_id, "ended_by": ended_by}

    schema = "row_key string, family string, qualifier string, value binary, version bigint, from_id bigint, to_id bigint, ended_by string"
    return map_with_state(mutations.select(*CELL, "value", "version", "kind", order), CELL, [order], step, schema, lambda state: past(*state))


def cells_put(cells: DataFrame, puts: DataFrame, order: str = "mutation_id") -> DataFrame:
    """Set cells from ``puts``: the newest version wins, a later put wins a tie."""
    return cells_apply(cells, puts.withColumn("kind", F.lit("put")), order)


def cells_delete(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove the named cells, keeping the other columns of each row."""
    return cells.join(deletes.select(*CELL).distinct(), CELL, "left_anti")


def cells_get(cells: DataFrame, keys: DataFrame, family: str, qualifier: str, value: str = "value") -> DataFrame:
    """Look up one column for each row key in ``keys``: ``(row_key, value as text)``, null if absent."""
    col = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select(
        "row_key", decode_utf8("value").alias(value))
    return keys.select("row_key").join(col, "row_key", "left")


def cells_scan(cells: DataFrame, family: str, qualifier: str, value: str = "value", ordered: bool = True) -> DataFrame:
    """Every row that has the column, as ``(row_key, value as text)``, in row-key order."""
    d = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select(
        "row_key", decode_utf8("value").alias(value))
    return d.orderBy("row_key") if ordered else d


def cells_pivot(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """One wide row per row key with a text column per known qualifier of ``family``."""
    d = cells.where((F.col("family") == family) & F.col("qualifier").isin(*qualifiers))
    return (d.groupBy("row_key").pivot("qualifier", list(qualifiers))
             .agg(F.max(decode_utf8("value"))).select("row_key", *qualifiers))
