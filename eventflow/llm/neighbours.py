"""Nearest neighbours by a permutation index.

A vector is described by the order in which it sees a set of pivots, nearest
first.  Vectors that are close see them in nearly the same order.  Each pivot
has an inverted file of the vectors that list it, with its place in their
lists.  A query walks the files of its own pivots and adds up how far the
places differ (the footrule distance); the best of each block are then ranked
by their true cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.session import ship_package

#: Vectors and queries that meet in one task.
VECTOR_BLOCK, QUERY_BLOCK = 10_000, 10_000
#: Vectors that pivots are chosen from, and the cosine from which two are too alike to be both pivots.
PIVOT_SAMPLE, ALIKE = 4_000, 0.9


class PivotFiles:
    """Inverted files of a block of unit vectors: for each pivot, who lists it and in which place."""

    def __init__(self, units: np.ndarray, pivots: np.ndarray, listed: int):
        self.pivots, self.listed, self.size = pivots, min(listed, len(pivots)), len(units)
        order = self.order(units)
        by_pivot = np.argsort(order, axis=None, kind="stable")
        self._who, self._place = (by_pivot // self.listed).astype(np.int32), (by_pivot % self.listed).astype(np.int32)
        self._ends = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def order(self, units: np.ndarray) -> np.ndarray:
        """Each vector's nearest pivots, nearest first."""
        return np.argsort(-(units @ self.pivots.T), axis=1, kind="stable")[:, :self.listed]

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Footrule distance of every vector to a query's list, where a missing pivot stands behind the last.

        Every vector starts from the distance of a list without a common pivot.
        """
        n = self.listed
        total = np.full(self.size, n * (n + 1), dtype=np.int32)
        for place, pivot in enumerate(order):
            a, b = self._ends[pivot], self._ends[pivot + 1]
            where = self._place[a:b]
            total[self._who[a:b]] += np.abs(where - place) - (n - where) - (n - place)
        return total


def spread_pivots(units: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` unit vectors that are not alike, so that a large group of near copies gives one pivot.

    If there are fewer, the first of the others fill up the number.
    """
    closest = np.full(len(units), -1.0)
    chosen: list[int] = []
    for at, own in enumerate(units):
        if len(chosen) < n and closest[at] < ALIKE:
            chosen.append(at)
            closest = np.maximum(closest, units @ own)
    others = np.setdiff1d(np.arange(len(units)), chosen)
    return units[np.append(chosen, others[:n - len(chosen)]).astype(np.int64)]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, only finite components, not all of them zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 128, listed: int = 64,
                       reranked: float = 0.2, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query by cosine: ``query_id, rank, vec_id, score``.

    ``pivots`` vectors that differ from each other are chosen from a sample by
    a hash of the id; every vector is indexed.  Of each block, the share ``reranked`` with the least footrule
    distance is compared exactly, and so grows with the data.  Ties go to the
    smaller id.  Equal vectors are indexed once and listed by their smallest
    ids, so copies cost nothing.  Vectors are compared with those of the same length, and each length that
    occurs is searched by itself.  Vectors that are null, zero or not finite take no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = (vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(usable(F.col("v")) & F.col("id").isNotNull()))
    found = None
    for length, count in rows.groupBy(F.size("v").alias("n")).count().orderBy("n").collect():
        own = _search(rows.where(F.size("v") == length), count, k, pivots, listed, reranked)
        found = own if found is None else found.unionByName(own)
    return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double") if found is None else found


def _search(rows: DataFrame, count: int, k: int, pivots: int, listed: int, reranked: float) -> DataFrame:
    """The neighbours of the rows that ask (``asks``) among ``count`` vectors ``v`` of one length."""
    # a query needs k ids besides its own, so k + 1 of each group of equal vectors are enough
    first = Window.partitionBy("v").orderBy("id")
    classes = (rows.select("id", "v").withColumn("at", F.row_number().over(first)).where(F.col("at") <= k + 1)
               .groupBy("v").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    queries = rows.where("asks").select("id", "v").distinct()
    chosen = classes.select("v", F.xxhash64(F.col("ids")[0]).alias("h")).orderBy("h").limit(max(pivots, PIVOT_SAMPLE)).collect()
    points = np.array([r["v"] for r in chosen])
    points = spread_pivots(points / np.linalg.norm(points, axis=1)[:, None], pivots)

    blocks = -(-count // VECTOR_BLOCK)
    asked = max(1, -(-queries.count() // QUERY_BLOCK))
    left = classes.select("ids", "v", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(blocks)).cast("int").alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(asked - 1))).alias("part"))
    right = queries.select("id", "v", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           F.pmod(F.xxhash64("id"), F.lit(asked)).cast("int").alias("part"))

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def search(held: pa.Table, asking: pa.Table) -> pa.Table:
        out = {"query_id": [], "score": [], "ids": []}
        if held.num_rows and asking.num_rows:
            v, q = matrix(held["v"]), matrix(asking["v"])
            size = np.linalg.norm(v, axis=1)
            files = PivotFiles(v / size[:, None], points, listed)
            orders = files.order(q / np.linalg.norm(q, axis=1)[:, None])
            ids = held["ids"].to_pylist()
            smallest = np.array([i[0] for i in ids])
            n = min(len(v), max(20 * k, int(np.ceil(reranked * len(v)))))
            for query, own, order in zip(asking["id"].to_pylist(), q, orders):
                near = np.argpartition(files.footrule(order), n - 1)[:n]
                scores = (v[near] @ own) / (size[near] * np.linalg.norm(own))
                for at in np.lexsort((smallest[near], -scores))[:k + 1]:
                    out["query_id"].append(query)
                    out["score"].append(scores[at])
                    out["ids"].append(ids[near[at]])
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("score", pa.float64()), ("ids", pa.list_(pa.int64()))]))

    found = (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
             .applyInArrow(search, "query_id bigint, score double, ids array<bigint>"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
