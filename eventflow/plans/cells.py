"""Jobs over the wide-column mutation log (``cell_mutations``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import cells as C
from eventflow.session import ensure_utc
from eventflow.sources.tables import read_table

#: the column families the table is created with
FAMILIES = ["basic", "stats"]
#: the 'basic' qualifiers shown in a row snapshot
SNAPSHOT_QUALIFIERS = ["name", "email", "city", "score", "note"]


def mutations(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "cell_mutations")


def rejected_mutations(spark: SparkSession, base: str) -> DataFrame:
    """Mutations naming a family the table does not have, with the reason."""
    return C.split_mutations(mutations(spark, base), FAMILIES)[1]


def cell_table_apply(spark: SparkSession, base: str) -> DataFrame:
    """The final cells after applying the whole mutation log to a new, empty table."""
    ok, _ = C.split_mutations(mutations(spark, base), FAMILIES)
    empty = C.cells_create(spark)
    return C.cells_apply(empty, ok, "mutation_id")


def cell_lookup(spark: SparkSession, base: str) -> DataFrame:
    """``basic:name`` as text for every row key in the log (null when absent)."""
    keys = mutations(spark, base).select("row_key").distinct()
    return C.cells_get(cell_table_apply(spark, base), keys, "basic", "name")


def cell_column_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every row having ``basic:name``, in row-key order, value as text."""
    return C.cells_scan(cell_table_apply(spark, base), "basic", "name")


def cell_row_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """One wide row per row key with its known ``basic`` columns as text."""
    return C.cells_pivot(cell_table_apply(spark, base), "basic", SNAPSHOT_QUALIFIERS)


def cell_value_history(spark: SparkSession, base: str, rule: Callable[[dict, dict | None], dict | None] = C.newest_version) -> DataFrame:
    """Every value that each cell held, from which mutation until which; ``rule`` decides what a mutation changes."""
    ok, _ = C.split_mutations(mutations(spark, base), FAMILIES)
    return C.cell_values(ok, rule)


def cell_version_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Cells and versions that were put with different values, and the value that was kept."""
    ok, _ = C.split_mutations(mutations(spark, base), FAMILIES)
    kept = F.max(F.when(F.col("stored"), F.struct("from_id", "value")))
    found = C.cells_history(ok).groupBy(*C.CELL, "version").agg(
        F.count(F.lit(1)).alias("puts"), F.count_distinct(F.struct("value")).alias("distinct_values"), kept.alias("k"),
        F.max(F.col("stored") & F.col("to_id").isNull()).alias("current"))
    return found.where("distinct_values > 1").select(
        *C.CELL, "version", "puts", "distinct_values", F.col("k.from_id").alias("kept_id"),
        F.col("k.value").alias("kept_value"), "current")


def apply_mutation_log(spark: SparkSession, table: str, mutations_df: DataFrame, location: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Drop and recreate cell table ``table``, apply the mutation log, and write the final cells into it.

    Mutations naming an unknown family change nothing; they are written to
    ``quarantine`` (Parquet) when a path is given.
    """
    ok, bad = C.split_mutations(mutations_df, FAMILIES)
    if quarantine:
        bad.write.mode("overwrite").parquet(quarantine)
    cols = C.cells_create(spark, table, FAMILIES, location).columns
    final = C.cells_apply(C.cells_create(spark), ok, "mutation_id")
    final.select(*cols).write.insertInto(table, overwrite=True)
    return spark.table(table)


def write_cell_table(spark: SparkSession, base: str, table: str, location: str | None = None) -> DataFrame:
    """The mutation log of ``base`` applied to a freshly created ``table``."""
    return apply_mutation_log(spark, table, mutations(spark, base), location)
