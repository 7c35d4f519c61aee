"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.storage import drop_scratch, write_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``: the smallest node that can be reached.

    Alternates two steps until nothing changes.  The first connects each node's
    larger neighbours to its smallest one, the second its smaller ones.  Every
    step keeps components as they are and shortens their paths, so that a
    handful of rounds leave stars around the smallest nodes.  Duplicate edges
    and loops do no harm.
    """
    links, path = write_scratch(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                                .distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        links, written = write_scratch(small, "links")
        drop_scratch(path)
        path = written
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = links.select("v").distinct()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.select(F.col("v").alias("node"), F.col("v").alias("component"))))
