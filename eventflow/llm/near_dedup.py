"""Near-duplicate documents by their MinHash signatures.

A signature has the least value of each of many hash functions.  Two sets agree
in a least value with a probability equal to their similarity.  Three of them
make a coordinate: similar documents still agree in many, while documents that
merely share a passage or common words hardly ever do.

Documents are posted under each coordinate and value.  Two that are similar
agree in several coordinates, so each document may skip its most frequent
postings, and one with too few shared postings is left out.  The members of a
posting are linked where their signatures agree often enough, which gives
groups of candidates; within these, full sets are compared.

No step lists the pairs of a group.  A posting or a group of candidates gives
out only the links of a tree for each part that hangs together, and a document
that was reached already isn't compared again.  Large groups are dealt to cells
in which every two members meet once.  Equal sets count as one document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from eventflow.llm.components import connected_components
from eventflow.llm.words import TABLES, freeing
from eventflow.session import ship_package
from eventflow.storage import write_scratch

#: Coordinates of a signature, and the least values in each.
COORDINATES, WIDTH = 24, 3
MINIMA = COORDINATES * WIDTH
#: Chance that a link is missed because signatures agree less often than they should.
MISSED = 1e-6
#: Documents and characters of a block; a task compares two blocks at a time.
BLOCK_ROWS, BLOCK_CHARS = 1000, 8_000_000
#: Words whose hashes a process keeps.
WORD_LIMIT = 400_000
#: Multipliers and offsets of the hash functions.
_RANDOM = np.random.default_rng(20240301)
_A = _RANDOM.integers(1, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_B = _RANDOM.integers(0, 2**63, MINIMA, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``size`` words.

    Words are separated by ASCII white space and compared without regard to the
    case of A-Z.  A text with fewer words has one shingle, one without words none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    known = TABLES.setdefault("shingles", {})
    if len(known) > WORD_LIMIT:
        known.clear()
    for word in set(words).difference(known):
        known[word] = xxhash.xxh3_64_intdigest(word)
    hashes = np.array([known[w] for w in words], dtype=np.uint64)
    n = max(1, len(words) - size + 1)
    mixed = np.full(n, min(len(words), size), dtype=np.uint64)
    for k in range(min(len(words), size)):
        mixed = (mixed ^ hashes[k:k + n]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set, as 32-bit integers."""
    least = np.full(MINIMA, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(least, (_A[:, None] * shingles[None, at:at + 512] + _B[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def postings_of(least: np.ndarray) -> np.ndarray:
    """One 64-bit number for each coordinate and its values."""
    mixed = np.arange(1, COORDINATES + 1, dtype=np.uint64)
    for values in least.astype(np.uint64).reshape(COORDINATES, WIDTH).T:
        mixed = (mixed ^ values) * _MIX
        mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def least_matches(places: int, agreement: float) -> int:
    """The most places in which linked documents agree but for a chance of ``MISSED``; at least one."""
    fewer = 0.0
    for k in range(places):
        fewer += math.comb(places, k) * agreement ** k * (1 - agreement) ** (places - k)
        if fewer > MISSED:
            return max(1, k)
    return places


def _fingerprints(docs: DataFrame, size: int, doc_id: str, text: str) -> DataFrame:
    kind = dict(docs.dtypes)[doc_id]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signatures, postings = [], [], [], []
            for t in batch.column(1):
                shingles = shingle_set(t.as_py(), size)
                least = signature(shingles) if len(shingles) else None
                counts.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                # a byte of each value is enough to compare: chance agreement only adds candidates
                signatures.append(None if least is None else least.astype(np.uint8).tobytes())
                postings.append(None if least is None else postings_of(least))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(postings, pa.list_(pa.int64()))],
                names=["doc_id", "n", "key", "signature", "postings"])

    return docs.select(doc_id, text).mapInArrow(
        freeing(measure, keeps="shingles"), f"doc_id {kind}, n bigint, key binary, signature binary, postings array<bigint>")


def _cells(rows: DataFrame, group: str, blocks: Column, *columns: str) -> DataFrame:
    """``(cell, doc, *columns)``: each group cut into ``blocks``, with a cell for every two of them.

    Any two rows of a group meet in a cell, and no cell has more than two blocks.
    """
    own = F.pmod(F.xxhash64("doc"), F.col("_blocks"))
    dealt = (rows.withColumn("_blocks", F.ceil(blocks).cast("bigint")).withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1))))
    return dealt.select(F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("cell"), "doc", *columns)


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """Links that hold together what ``near`` links among items 0 to ``size``: an item and those first reached from it.

    ``near(i, others)`` tells which of the others are linked with ``i``.
    """
    links, left = [], np.arange(size)
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            i = reached.pop()
            hit = near(i, left)
            if hit.any():
                links.append((i, left[hit]))
                reached += left[hit].tolist()
                left = left[~hit]
    return links


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of each run of rows with the same first column."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        start = 0
        for end in np.flatnonzero(columns[0][1:] != columns[0][:-1]) + 1:
            yield [c[start:end] for c in columns]
            start = end
        held = [c[start:] for c in columns]
    if held is not None:
        yield held


def _links(cells: DataFrame, compare: Callable[..., Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """``(a, b)``: spanning links of each cell; ``compare`` makes ``near`` from the columns after ``cell`` and ``doc``."""
    kind = dict(cells.dtypes)["doc"]
    schema = pa.schema([(name, to_arrow_type(cells.schema["doc"].dataType)) for name in "ab"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for _, docs, *columns in _groups(batches):
            for i, others in spanning_links(len(docs), compare(*columns)) if len(docs) > 1 else ():
                a += [docs[i]] * len(others)
                b += docs[others].tolist()
            if len(a) >= 10_000:
                yield pa.RecordBatch.from_pydict({"a": a, "b": b}, schema)
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_pydict({"a": a, "b": b}, schema)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(freeing(link, keeps="shingles"), f"a {kind}, b {kind}")


def _shared_postings(classes: DataFrame, matches: int) -> DataFrame:
    """``(doc, posting, size)``: each class under its postings with other classes, but for the most frequent.

    Signatures that agree in ``matches`` coordinates still have one in common
    when each skips its ``matches - 1`` most frequent ones.
    """
    posts = classes.select("doc", F.explode("postings").alias("posting"))
    shared = posts.groupBy("posting").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    lists = (posts.join(shared, "posting").groupBy("doc")
             .agg(F.sort_array(F.collect_set(F.struct("size", "posting"))).alias("all"))
             .withColumn("places", F.size("all") - F.lit(matches - 1)).where("places > 0"))
    return lists.select("doc", F.explode(F.slice("all", F.lit(1), F.col("places"))).alias("p")).select("doc", "p.posting", "p.size")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that are linked by similar texts, directly or through others.

    Two documents are linked when the intersection of their sets of ``words``-word
    shingles is at least ``percent`` hundredths of the union.  Returns one row for
    each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id that can be reached) and ``kept`` (whether it is the row's own).

    Null, empty and blank texts have no shingles and are linked with nothing, and
    neither are rows without an id.  Rows that repeat an id with the same text
    share their result; different texts under one id are one document, linked
    by any of them.
    """
    ship_package(docs.sparkSession)
    similarity = percent / 100
    matches = least_matches(MINIMA, similarity)

    def by_signature(sizes: np.ndarray, signatures: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
        values = np.frombuffer(b"".join(signatures), dtype=np.uint8).reshape(-1, MINIMA)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            n = sizes[others]
            alike = (values[others] == values[i]).sum(axis=1) >= matches
            return alike & (100 * np.minimum(n, sizes[i]) >= percent * np.maximum(n, sizes[i]))
        return near

    def by_set(texts: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = [shingle_set(t, words) for t in texts]
        sizes = np.array([len(s) for s in sets])
        distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(numbers, np.cumsum(sizes)[:-1])
        held = np.zeros(len(distinct), dtype=np.int32)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            held[sets[i]] = 1
            starts = np.cumsum(sizes[others]) - sizes[others]
            both = np.add.reduceat(held[np.concatenate([sets[j] for j in others])], starts)
            held[sets[i]] = 0
            return 100 * both >= percent * (sizes[i] + sizes[others] - both)
        return near

    rows, _ = write_scratch(_fingerprints(docs, words, doc_id, text), "fingerprints")
    named = rows.where(F.col("doc_id").isNotNull() & (F.col("n") > 0))
    # a class is called by its smallest document
    classes, _ = write_scratch(named.groupBy("key").agg(F.min(F.struct("doc_id", "n", "signature", "postings")).alias("r"))
                               .select("key", F.col("r.doc_id").alias("doc"), F.col("r.n").alias("n"),
                                       F.col("r.signature").alias("signature"), F.col("r.postings").alias("postings")), "classes")

    posts = _shared_postings(classes, least_matches(COORDINATES, similarity ** WIDTH)).join(
        classes.select("doc", "n", "signature"), "doc")
    candidates = connected_components(_links(_cells(posts, "posting", F.col("size") / BLOCK_ROWS, "n", "signature"), by_signature))

    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    # the number of candidates grows with the documents, so they are never broadcast
    members, _ = write_scratch(texts.join(candidates.toDF("doc", "part").hint("merge"), "doc").distinct(), "candidates")
    sizes = members.groupBy("part").agg(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum(F.length("text")) / BLOCK_CHARS).alias("size"))
    parts = connected_components(_links(_cells(members.join(sizes, "part"), "part", F.col("size"), "text"), by_set))

    component = classes.join(parts.toDF("doc", "part"), "doc", "left").select("key", "n", F.coalesce("part", "doc").alias("component"))
    return (rows.join(component, ["key", "n"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
