"""Exact duplicates of whole texts by progressive refinement.

Documents are grouped by length, then by a hash of their first characters, and
only groups that still hold several documents are compared by a hash of the
whole text.  Every step is an aggregation over a few numbers for each
document, combined before the shuffle, so a group of any size stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.storage import write_scratch

#: Characters that the prefix hash covers.
PREFIX_CHARS = 256


def collapsed(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     digest: str | None = None) -> DataFrame:
    """Group documents whose texts are equal but for white space.

    Returns one row for each row of ``docs``: ``doc_id``, ``keep_id`` (the
    smallest id of its group), ``group_size`` and ``kept`` (whether it is that
    one).  Null texts count as empty, so they are duplicates of each other.
    Rows that repeat an id with the same text share its ``kept``.

    ``digest`` names a further column for the SHA-256 of each collapsed text.
    It needs every text in full, so the one pass that measures the texts makes
    it.  Without it, a second pass reads in full only the texts whose length
    and prefix are shared.
    """
    full = F.sha2(F.col("_text"), 256)
    measures = [F.length("_text").alias("_size"), F.xxhash64(F.substring("_text", 1, PREFIX_CHARS)).alias("_head")]
    texts = docs.select(F.col(doc_id).alias("doc_id"), collapsed(F.col(text)).alias("_text"))
    rows, _ = write_scratch(texts.select("doc_id", *measures, *([full.alias("_full")] if digest else [])), "text-sizes")

    sizes = rows.groupBy("_size").count().where("count > 1").select("_size")
    heads = (rows.join(sizes, "_size", "left_semi").groupBy("_head", "_size").count().where("count > 1")
             .select("_size", "_head"))
    if digest:
        compared = rows.join(heads, ["_size", "_head"], "left_semi").select("doc_id", "_size", "_full")
    else:
        crowded = texts.select("doc_id", "_text", *measures).join(heads, ["_size", "_head"], "left_semi")
        compared, _ = write_scratch(crowded.select("doc_id", "_size", full.alias("_full")), "text-hashes")

    # grouped by one key and joined on two, so that both sides are shuffled and Spark may split a hot group
    groups = (compared.groupBy("_full").agg(F.first("_size").alias("_size"), F.min("doc_id").alias("_first"),
                                            F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    if digest:
        found = rows.join(groups, ["_size", "_full"], "left")
    else:
        alone = rows.join(heads, ["_size", "_head"], "left_anti").select("doc_id", "_size", F.lit(None).alias("_full"))
        found = compared.unionByName(alone).join(groups, ["_size", "_full"], "left")
    keep = F.coalesce("_first", "doc_id")
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("_n", F.lit(1)).cast("bigint").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"),
                        *([F.col("_full").alias(digest)] if digest else []))
