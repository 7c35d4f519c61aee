"""Ranked lexical search that reads texts instead of an index.

A set of queries is small beside a corpus, so the queries are what gets
prepared: their terms become one Aho-Corasick automaton, which is sent to every
task.  One pass of it over a text counts every term of every query at once,
without splitting the text into words or keeping an inverted index.

Each term stands in the automaton between two guards, and everything in a text
that isn't part of a term becomes a guard, so only whole terms match.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventflow.session import ship_package
from eventflow.storage import write_scratch

#: Most pairs of an item and a term, and most items, in one automaton; more items take further passes.
MAX_PAIRS, MAX_ITEMS = 200_000, 20_000
#: Numbers that a task holds at once while it adds up scores.
MAX_NUMBERS = 2_000_000

#: Bytes of terms (ASCII letters in lower case, ASCII digits, all of UTF-8 beyond ASCII); any other becomes a guard.
_GUARDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def guarded(term_bytes: bytes) -> str:
    """Bytes as characters, one for each, with a guard at both ends."""
    return f" {term_bytes.decode('latin-1')} "


def _item_groups(items: DataFrame, item_id: str, text: str) -> Iterator[dict[object, set[bytes]]]:
    """The terms of every item, as many items at a time as one automaton takes."""
    group: dict[object, set[bytes]] = defaultdict(set)
    pairs, last = 0, None
    for key, data in items.select(F.col(item_id), F.col(text).cast("binary")).orderBy(item_id).toLocalIterator():
        if key != last and (pairs >= MAX_PAIRS or len(group) >= MAX_ITEMS):
            yield group
            group, pairs = defaultdict(set), 0
        before = len(group[key])
        group[key].update(bytes(data or b"").translate(_GUARDED).split())
        pairs, last = pairs + len(group[key]) - before, key
    yield group


def term_counts(docs: DataFrame, terms: list[bytes], doc_id: str, text: str) -> DataFrame:
    """``doc_id``, the number of all its terms ``n``, and which of ``terms`` each document holds (``term``) how often (``tf``)."""
    automaton = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        automaton.add_word(guarded(term), i)
    if terms:
        automaton.make_automaton()
    sent = docs.sparkSession.sparkContext.broadcast(automaton if terms else None)
    schema = StructType().add("doc_id", docs.schema[doc_id].dataType)
    schema = StructType(schema.fields + StructType.fromDDL("n bigint, term array<int>, tf array<bigint>").fields)
    fields = to_arrow_schema(schema)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for data in batch.column("_data").to_pylist():
                plain = (data or b"").translate(_GUARDED)
                sizes.append(len(plain.split()))
                found.append(Counter(map(itemgetter(1), sent.value.iter(guarded(plain)))) if sent.value else {})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([list(c) for c in found], fields.field("term").type),
                 pa.array([list(c.values()) for c in found], fields.field("tf").type)], schema=fields)

    ship_package(docs.sparkSession)
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("_data")).mapInArrow(counted, schema)


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each item; of equal ones, the smaller documents."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    first = np.searchsorted(item, item)
    top = np.arange(len(item)) - first < k
    return item[top], score[top], doc[top]


def _rank(counts: DataFrame, terms_of: list[list[int]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Every task's ``k`` best documents for each item: ``item`` (its place in ``terms_of``), ``doc_id``, ``score``."""
    pairs = np.array([(t, i) for i, terms in enumerate(terms_of) for t in terms], dtype=np.int64).reshape(-1, 2)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    starts = np.searchsorted(pairs[:, 0], np.arange(len(weights) + 1))
    n_items, sent = len(terms_of), counts.sparkSession.sparkContext.broadcast((pairs[:, 1], starts, weights))
    schema = StructType.fromDDL("item int").add("doc_id", counts.schema["doc_id"].dataType).add("score", "long")
    fields = to_arrow_schema(schema)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, starts, weights = sent.value
        best = None
        for batch in batches:
            sizes = batch.column("term").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(sizes)
            term, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("term", "tf"))
            m = 10 + 90 * batch.column("n").to_numpy() * n_docs // max(1, n_terms)
            ids = np.array(batch.column("doc_id").to_pylist())
            value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, sizes)))
            width = starts[term + 1] - starts[term]
            reach = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], ends])]
            low = 0
            while low < len(sizes):  # as many documents at once as the memory bound allows, one at least
                high = max(low + 1, min(low + MAX_NUMBERS // n_items, int(np.searchsorted(reach, reach[low] + MAX_NUMBERS, "right")) - 1))
                a, b = (ends[low - 1] if low else 0), ends[high - 1]
                w = width[a:b]
                at = np.repeat(starts[term[a:b]] - np.concatenate([[0], np.cumsum(w)[:-1]]), w) + np.arange(w.sum()) if b > a else np.empty(0, np.int64)
                doc = np.repeat(np.repeat(np.arange(high - low), sizes[low:high]), w)
                # sums of integers below 2^53 are exact in doubles
                total = np.bincount(doc * n_items + items[at], np.repeat(value[a:b], w), (high - low) * n_items)
                if best is not None:
                    full = np.bincount(best[0], minlength=n_items) >= k
                    least = np.full(n_items, np.inf)
                    np.minimum.at(least, best[0], best[1])
                    hit = np.flatnonzero((total > 0) & (total >= np.tile(np.where(full, least, 0), high - low)))
                else:
                    hit = np.flatnonzero(total > 0)
                new = hit % n_items, total[hit], ids[low + hit // n_items]
                best = _best(*(new if best is None else map(np.concatenate, zip(best, new))), k)
                low = high
        if best is not None:
            yield pa.RecordBatch.from_arrays([pa.array(x).cast(f.type) for x, f in zip((best[0], best[2], best[1].astype(np.int64)), fields)], schema=fields)

    return counts.where("doc_id is not null and size(term) > 0").mapInArrow(scored, schema)


def search_texts(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``.

    A term weighs more the fewer documents hold it, and counts less the longer a
    document is.  With ``N`` documents that hold any term, ``L`` terms in all of them and
    ``df`` documents with a term, its weight is ``floor(1000 ln((2N+2) / (2df+1)))``.
    A document of ``n`` terms, ``tf`` times this one, gets
    ``weight * (10^9 tf div (1000 tf + 8 m))`` for it, where
    ``m = 10 + 90 n N div L``.  All division is whole, so scores are exact and the
    same on every machine.  Equal scores rank by ``doc_id``.

    Items without a term and items that match nothing have no rows, nor have
    null or empty texts.  Rows that repeat an item's id add their terms to it.  Rows that repeat a document
    are ranked each.  A document without an id counts towards the frequencies
    but can't be a result.  Other columns play no part; an empty table on either side gives an
    empty result.

    The items' terms reach the driver up to ``MAX_PAIRS`` at a time; each such
    group takes one pass over the texts.
    """
    spark, ranked = docs.sparkSession, None
    id_type = items.schema[item_id].dataType
    for group in _item_groups(items, item_id, item_text):
        terms = sorted(set().union(*group.values()))
        place = {t: i for i, t in enumerate(terms)}
        # the weights need every document's terms, so the counts are kept for the second step
        counts, _ = write_scratch(term_counts(docs, terms, doc_id, text), "term-counts")
        n_docs, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = dict(counts.select(F.explode("term").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(terms))], dtype=np.int64)
        found = _rank(counts, [[place[t] for t in own] for own in group.values()], weights, n_docs, n_terms, k)
        names = spark.createDataFrame(list(enumerate(group)), StructType.fromDDL("item int").add("item_id", id_type))
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        top = top.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        ranked = top if ranked is None else ranked.unionByName(top)
    return ranked
