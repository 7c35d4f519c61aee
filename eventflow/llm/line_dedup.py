"""Removing boilerplate lines: those that many different sites share.

How far a line spreads is counted with a HyperLogLog sketch of its sites.
Sketches are made before the shuffle and merged after it, so a line that
stands in every document costs no more than any other.  A sketch is an
estimate; lines close to a threshold are counted exactly.

How many sites make a line boilerplate depends on its length.  Different
writers come to the same two words, but not to the same long passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.storage import write_scratch

#: Relative error allowed for a sketch's estimate, over five standard deviations at 2^12 registers.
MARGIN = 0.1
#: Words up to which a line is short, and from which on it is a passage.
SHORT, PASSAGE = 3, 51


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def boilerplate_lines(docs: DataFrame, min_sites: int, site: str = "source", text: str = "text", doc_id: str = "doc_id",
                      short_sites: int | None = None, passage_sites: int | None = None) -> DataFrame:
    """Hashes of the lines that stand on at least ``min_sites`` different sites: ``line_hash, keeper``.

    ``short_sites`` and ``passage_sites`` are the numbers for lines of up to
    three and of over fifty words, by default the same.  A passage on fewer than
    ``min_sites`` sites is a repetition rather than boilerplate; ``keeper`` is
    the smallest id of its documents, and null for all other lines.  Blank lines
    are no boilerplate.  Documents without a site count as one site.
    """
    words = F.length("_line") - F.length(F.translate("_line", " ", "")) + 1
    needed = (F.when(words <= SHORT, short_sites or min_sites).when(words >= PASSAGE, passage_sites or min_sites)
              .otherwise(min_sites))
    lines = (docs.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("_site"), F.col(doc_id).alias("_doc"),
                         F.explode(_lines(F.col(text))).alias("_line"))
             .where(F.trim("_line") != "").select("_site", "_doc", F.xxhash64("_line").alias("line_hash"), needed.alias("_needed")))
    # as many sites need as many occurrences
    spread = (lines.groupBy("line_hash").agg(F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg("_site", 12).alias("_sites"),
                                             F.max("_needed").alias("_needed"), F.min("_doc").alias("_first"))
              .where(F.col("_n") >= F.col("_needed"))
              .select("line_hash", "_needed", "_first", F.hll_sketch_estimate("_sites").alias("_about"))
              .where(F.col("_about") >= F.col("_needed") * (1 - MARGIN)))
    spread, _ = write_scratch(spread, "line-spread")
    close = lambda limit: F.abs(F.col("_about") - limit) <= limit * MARGIN
    unsure = close(F.col("_needed")) | close(F.lit(min_sites))
    near = spread.where(unsure)
    counted = (lines.select("_site", "line_hash").join(near, "line_hash", "left_semi").distinct().groupBy("line_hash")
               .agg(F.count(F.lit(1)).alias("_about")))
    found = spread.where(~unsure).unionByName(near.drop("_about").join(counted, "line_hash"))
    return (found.where(F.col("_about") >= F.col("_needed"))
            .select("line_hash", F.when((F.col("_needed") < min_sites) & (F.col("_about") < min_sites), F.col("_first")).alias("keeper")))


def copied_documents(asked: DataFrame, lines: DataFrame, share: float) -> DataFrame:
    """Those of the documents ``asked`` that have ``share`` of their lines together in one other document: ``_doc``.

    ``lines`` has each document's lines: ``_doc, line_hash``.  Every
    line names the first and the last document that it stands in.  The one
    named most often by a document's lines is compared with it.
    """
    ends = lines.groupBy("line_hash").agg(F.min("_doc").alias("_low"), F.max("_doc").alias("_high")).where("_low != _high")
    named = (lines.join(asked, "_doc", "left_semi").join(ends, "line_hash")
             .select("_doc", F.explode(F.array("_low", "_high")).alias("_other")).where("_other != _doc")
             .groupBy("_doc", "_other").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("_doc").agg(F.max(F.struct("_n", "_other"))["_other"].alias("_other")))
    whole = lines.groupBy("_doc").agg(F.collect_set("line_hash").alias("_own"))
    others = whole.select(F.col("_doc").alias("_other"), F.col("_own").alias("_theirs"))
    return (named.join(whole, "_doc").join(others, "_other")
            .where(F.size(F.array_intersect("_own", "_theirs")) >= share * F.size("_own")).select("_doc"))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, short_sites: int = 20, passage_sites: int = 2,
                       max_share: float = 0.5, copied: float = 0.8,
                       doc_id: str = "doc_id", site: str = "source", text: str = "text", removed: str | None = None) -> DataFrame:
    """``docs`` without the lines that ``min_sites`` or more sites share.

    Lines of up to three words need ``short_sites``.  Passages of over fifty
    words need ``passage_sites``; on fewer than ``min_sites`` they stay in the
    document with the smallest id, so that no text is lost.  Every row stays, with its columns.  A document that would lose more than
    ``max_share`` of its characters may be a copy rather than a page with
    boilerplate.  If one other document has the share ``copied`` of its distinct
    lines, it keeps its text for the deduplication of documents to judge.  A
    null text stays null.  ``removed`` names a further column for the number of
    lines taken out.
    """
    shared, _ = write_scratch(boilerplate_lines(docs, min_sites, site, text, doc_id, short_sites, passage_sites), "boilerplate")
    lines = docs.select(F.col(doc_id).alias("_doc"), F.length(text).alias("_length"), F.explode(_lines(F.col(text))).alias("_line"))
    lines, _ = write_scratch(lines.where(F.trim("_line") != "").select(
        "_doc", "_length", F.xxhash64("_line").alias("line_hash"), (F.length("_line") + 1).alias("_size")), "lines")
    held, _ = write_scratch(
        lines.join(shared, "line_hash").where(~F.col("_doc").eqNullSafe(F.col("keeper")) | F.col("keeper").isNull()).groupBy("_doc").agg(
            F.collect_set("line_hash").alias("_shared"), (F.sum("_size") > max_share * F.max("_length")).alias("_most")),
        "shared-lines")
    copies = copied_documents(held.where("_most").select("_doc"), lines, copied)
    held = held.drop("_most").join(copies, "_doc", "left_anti")
    joined = docs.join(held, F.col(doc_id).eqNullSafe(F.col("_doc")), "left")
    rest = F.filter(_lines(F.col(text)), lambda line: ~F.array_contains("_shared", F.xxhash64(line)))
    result = joined.withColumn("_clean", F.when(F.col("_shared").isNotNull(), F.array_join(rest, "\n")))
    columns = [F.coalesce("_clean", F.col(text)).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns
               if c != removed]
    if removed:
        gone = F.size(_lines(F.col(text))) - F.size(rest)
        columns.append(F.when(F.col("_clean").isNotNull(), gone).otherwise(0).alias(removed))
    return result.select(*columns)
