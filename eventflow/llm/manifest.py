"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is hashed to a leaf.  The leaves of a group, in order, are the lowest
level of its tree: sixteen neighbours at a time become the hash of their
digests, until one node remains.  These nodes are the leaves of a tree over all
groups, whose top is the root of the dataset.  A row's proof is the digests
beside its path to the root.  Whoever holds the root can tell from a row and
its proof whether the row has changed.

A path crosses the whole tree, but no task has to.  Three levels at a time are
cut into superblocks of 4096 nodes.  On the way up, each superblock is reduced
to its top node, which leaves a table thousands of times smaller for the next three
levels.  On the way down, a superblock meets the proof of its top node and
extends it to its own nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventflow.session import ship_package
from eventflow.storage import write_scratch

#: Children of a node, levels and nodes of a superblock, and characters of a digest.
WIDTH, LEVELS = 16, 3
BLOCK = WIDTH ** LEVELS
DIGITS = 64

_OUTER = "places array<int>, siblings array<string>, subroot string, root string"


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values: each as its length in UTF-8 bytes, a colon and its text, and a null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(digest: str, places: Sequence[int], siblings: Sequence[str]) -> str:
    """The root that follows from a leaf: at each level, its place in the run and the other digests of that run."""
    for place, others in zip(places, siblings):
        digest = _hash(others[:DIGITS * place] + digest + others[DIGITS * place:])
    return digest


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``_place`` (from 0) in ``order`` within their ``_tree``, and the tree's ``_size``.

    The rows are dealt out by ranges of tree and order and written in order, so a
    large tree spans many tasks.  What remains to add up is one count for each
    tree and task.
    """
    placed, _ = write_scratch(nodes.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
                              .withColumn("_at", F.monotonically_increasing_id()), "tree-leaves")
    part = F.shiftright("_at", 33).alias("_part")  # the id's upper bits number the task, the others its rows
    counts = placed.groupBy("_tree", part).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_from"))
    tree = Window.partitionBy("_tree")
    before = F.sum("_n").over(tree.orderBy("_part")) - F.col("_n") - F.col("_from")
    shifts, _ = write_scratch(counts.select("_tree", "_part", before.alias("_shift"), F.sum("_n").over(tree).alias("_size")), "tree-sizes")
    return (placed.withColumn("_part", part).join(shifts, ["_tree", "_part"])
            .withColumn("_place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))


def block_tops(nodes: DataFrame) -> DataFrame:
    """The top node of every superblock, as the next table of nodes: ``_tree, _place, _digest, _size``."""
    # one shuffle by superblock serves all its levels
    level = nodes.select("_tree", F.floor(F.col("_place") / BLOCK).alias("_block"), "_place", "_digest", "_size").repartition("_tree", "_block")
    for k in range(LEVELS):
        run = F.transform(F.array_sort(F.collect_list(F.struct("_place", "_digest"))), lambda n: n["_digest"])
        level = (level.groupBy("_tree", "_block", "_size", F.floor(F.col("_place") / WIDTH).alias("_place"))
                 .agg(F.when(F.col("_size") > WIDTH ** k, F.sha2(F.array_join(run, ""), 256)).otherwise(F.min("_digest")).alias("_digest")))
    return level.select("_tree", F.col("_block").alias("_place"), "_digest", F.ceil(F.col("_size") / BLOCK).alias("_size"))


def _runs(digests: list[str], size: int) -> list[list[str]]:
    """For each level of a superblock, the joined digests of every run; ``size`` nodes are in the whole tree."""
    levels = []
    while size > 1 and len(levels) < LEVELS:
        levels.append(["".join(digests[i:i + WIDTH]) for i in range(0, len(digests), WIDTH)])
        digests, size = [_hash(run) for run in levels[-1]], -(-size // WIDTH)
    return levels


def _meet(nodes: DataFrame, outer: DataFrame, finish: Callable[[pd.DataFrame, list, dict], pd.DataFrame], schema: str | StructType) -> DataFrame:
    """Bring every superblock together with the proof of its top node.

    ``finish`` gets the nodes in order, for each of them the ``(places, siblings)``
    up to the root, and the outer row.
    """
    def together(inner: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        inner, up = inner.sort_values("_place", ignore_index=True), above.iloc[0]
        runs, paths = _runs(inner["_digest"].tolist(), int(inner["_size"].iat[0])), []
        for i in range(len(inner)):
            places, siblings = [], []
            for level in runs:
                i, place = divmod(i, WIDTH)
                places.append(place)
                siblings.append(level[i][:DIGITS * place] + level[i][DIGITS * (place + 1):])
            paths.append((places + list(up["places"]), siblings + list(up["siblings"])))
        return finish(inner, paths, up)

    ship_package(nodes.sparkSession)
    inner = nodes.withColumn("_block", F.floor(F.col("_place") / BLOCK))
    return inner.groupBy("_tree", "_block").cogroup(outer.groupBy("_tree", "_place")).applyInPandas(together, schema)


def _extended(inner: pd.DataFrame, paths: list, up: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"_tree": inner["_tree"], "_place": inner["_place"], "places": [p for p, _ in paths],
                         "siblings": [s for _, s in paths], "subroot": up["subroot"] or inner["_digest"], "root": up["root"]})


def _climb(nodes: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Reduce every tree to one node: for each three levels, the nodes that take part and the tops of their superblocks."""
    size, steps = nodes.agg(F.max("_size")).first()[0] or 0, []
    while True:
        tops, _ = write_scratch(block_tops(nodes), "tree-tops")
        steps.append((nodes, tops))
        size = -(-size // BLOCK)
        if size <= 1:
            return steps
        nodes = tops.where("_size > 1")


def _descend(steps: list[tuple[DataFrame, DataFrame]], outer: DataFrame) -> DataFrame:
    """The proof of every lowest superblock's top node; ``outer`` has that of every tree's."""
    found = None
    for k in reversed(range(len(steps))):
        ends = steps[k][1].where("_size = 1").select("_tree", "_place").join(outer, "_tree")
        here = ends if found is None else found.unionByName(ends)
        if k == 0:
            return here
        found, _ = write_scratch(_meet(steps[k][0], here, _extended, f"_tree string, _place bigint, {_OUTER}"), "tree-proofs")


def build_manifest(docs: DataFrame, columns: Sequence[str], order: str = "doc_id", group: str = "source",
                   found: Mapping[str, Column] | None = None, proofs: bool = False) -> DataFrame:
    """Hash every row into the dataset's tree and check each against the root.

    Returns one row for each row of ``docs``: ``order``, ``leaf``, ``subroot``
    (of its ``group``), ``root``, ``proof_sha256`` (of the digests beside its path, joined
    from the leaf upwards and left to right), ``folded_root`` and ``verified``.
    With ``proofs``, two further columns hold what :func:`fold` needs: ``places``
    and ``siblings``.

    ``found`` maps columns to the values that a later reader found in them.  The
    folded root is computed from these values and the original proof, so it
    differs from the root, and ``verified`` is false, where they have changed.

    Leaves stand in ascending ``order``, null first, and those with the same one
    by digest; groups in the order of their UTF-8 bytes, null first.  Repeated rows are leaves of
    their own.  A null differs from an empty text.  Only ``columns`` are hashed,
    and other columns play no part.  An empty table gives an empty result.
    """
    now = {c: F.col(c) for c in columns} | dict(found or {})
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # sorts null first, apart from empty names
    leaves, _ = write_scratch(docs.select(tree.alias("_tree"), F.col(order).alias("_order"), leaf_digest([F.col(c) for c in columns]).alias("_digest"),
                                          leaf_digest([now[c] for c in columns]).alias("_found")), "leaves")
    leaves = numbered(leaves, ["_order", "_digest", "_found"])
    steps = _climb(leaves)

    tops = None
    for _, t in steps:
        done = t.where("_size = 1").select(F.lit("").alias("_tree"), F.col("_tree").alias("_group"), "_digest")
        tops = done if tops is None else tops.unionByName(done)
    groups = numbered(tops, ["_group"])
    above = _climb(groups)
    root = above[-1][1].select("_tree", F.array().cast("array<int>").alias("places"), F.array().cast("array<string>").alias("siblings"),
                               F.lit("").alias("subroot"), F.col("_digest").alias("root"))

    def named(inner: pd.DataFrame, paths: list, up: pd.Series) -> pd.DataFrame:
        return _extended(inner, paths, up).assign(_tree=inner["_group"]).drop(columns="_place")

    outer, _ = write_scratch(_meet(groups, _descend(above, root), named, f"_tree string, {_OUTER}"), "group-proofs")

    def checked(inner: pd.DataFrame, paths: list, up: pd.Series) -> pd.DataFrame:
        folded = [fold(digest, *path) for digest, path in zip(inner["_found"], paths)]
        out = pd.DataFrame({order: inner["_order"], "leaf": inner["_digest"], "subroot": up["subroot"], "root": up["root"],
                            "proof_sha256": [_hash("".join(s)) for _, s in paths], "folded_root": folded,
                            "verified": [f == up["root"] for f in folded]})
        return out.assign(places=[p for p, _ in paths], siblings=[s for _, s in paths]) if proofs else out

    schema = StructType().add(order, docs.schema[order].dataType)
    schema = StructType(schema.fields + StructType.fromDDL(
        "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
        + ", places array<int>, siblings array<string>" * proofs).fields)
    return _meet(leaves, _descend(steps, outer), checked, schema)
