"""Quality rules for documents: measures of each text, and lines repeated all over a host.

A text can break a rule by itself, by being too short or by repeating itself.
What one text can't show is that its lines are a host's menus, notices and
footers.  The corpus can: every line is hashed without case, spacing and digits,
and the distinct texts that hold it are counted for each host.  Lines above the
limit are taken out, and a document with too little left is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventflow.session import ship_package
from eventflow.storage import write_scratch

#: Fewest words of a text, and the largest share of them, in percent, that may stand in repeated passages.
MIN_WORDS, MAX_REPEATED = 50, 50

_SPACES = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
#: Letters in lower case and every digit as 0, so that dates, counters and capitals don't tell lines apart.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz000000000")

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of three words that the text holds twice or more, the first time included."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    again = np.fromiter((times[r] > 1 for r in runs), dtype=bool, count=len(runs))
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[k:k + len(runs)] |= again
    return int(covered.sum())


def measure(data: bytes) -> tuple[tuple[int, ...], list[tuple[int, int, int]]]:
    """A text's measures in the order of ``MEASURES``, and ``(line number, words, hash)`` of each line with a word."""
    lines = data.split(b"\n")
    split = [line.split() for line in lines]
    words = list(chain.from_iterable(split))
    letters = data.translate(None, _SPACES)
    own = [line for line, w in zip(lines, split) if w]
    measures = (len(words), len(letters.decode(errors="replace")), len(letters) - len(letters.translate(None, _SYMBOLS)),
                len(own) - len(set(own)), repeated_words(words))
    return measures, [(i, len(w), xxhash.xxh3_64_intdigest(b" ".join(w).translate(_PLAIN)) - (1 << 63))
                      for i, w in enumerate(split) if w]


def judge_quality(docs: DataFrame, max_texts: int = 20, min_left: float = 0.5, doc_id: str = "doc_id", text: str = "text",
                  host: str = "source", cleaned: str | None = None) -> DataFrame:
    """Measure every document, take out its host's common lines and judge what is left.

    Returns one row for each row of ``docs``: ``doc_id``, the columns of
    ``MEASURES``, ``base_failed`` (fewer than 50 words, or more than half of them
    in repeated passages), ``words_left`` and ``kept``.  ``cleaned`` names a further
    column for the text without the lines taken out.

    A line is common if more than ``max_texts`` different texts of its host hold
    it.  Exact copies count as one text, so copying a document doesn't make its
    lines common.  One text of each host, that with the smallest hash, keeps the line, so nothing
    disappears from the corpus.  A document is rejected if less than ``min_left``
    of its words are left.

    A null text counts as empty and fails, with a null ``cleaned``.  Documents
    without a host share one.  Repeated rows are judged alike, other columns
    play no part, and an empty table gives an empty result.
    """
    id_type = docs.schema[doc_id].dataType
    read = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host"),
                       F.col(text).alias("_text"), F.col(text).cast("binary").alias("_data"))
    extra = StructType.fromDDL("_copy bigint, _lines array<struct<line int, words int, hash bigint>>")
    schema = StructType().add("doc_id", id_type).add("_host", "string").add("_text", "string")
    schema = StructType(schema.fields + StructType.fromDDL(MEASURES).fields + extra.fields)
    names, fields, keeps_text = StructType.fromDDL(MEASURES).names, to_arrow_schema(schema), cleaned is not None
    line_type = fields.field("_lines").type

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [x or b"" for x in batch.column("_data").to_pylist()]
            found = [measure(x) for x in data]
            sizes = np.cumsum([0, *(len(lines) for _, lines in found)])
            flat = np.array(list(chain.from_iterable(lines for _, lines in found)), dtype=np.int64).reshape(-1, 3)
            parts = [pa.array(flat[:, k].astype(kind)) for k, kind in enumerate((np.int32, np.int32, np.int64))]
            lines = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(parts, fields=list(line_type.value_type)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_host"),
                 batch.column("_text") if keeps_text else pa.nulls(len(data), pa.string()),
                 *(pa.array([m[k] for m, _ in found], pa.int64()) for k in range(len(names))),
                 pa.array([xxhash.xxh3_64_intdigest(x) - (1 << 63) for x in data], pa.int64()), lines.cast(line_type)], schema=fields)

    ship_package(docs.sparkSession)
    # a row's number is written with it, so it stays the same however often the table is read
    rows, _ = write_scratch(read.mapInArrow(measured, schema).withColumn("_row", F.monotonically_increasing_id()), "text-measures")

    lines = rows.select("_row", "_host", "_copy", F.inline("_lines"))
    common, _ = write_scratch(lines.groupBy("_host", "hash").agg(F.count_distinct("_copy").alias("_texts"), F.min("_copy").alias("_keeper"))
                              .where(F.col("_texts") > max_texts).select("_host", "hash", "_keeper"), "common-lines")
    gone = (lines.join(common, ["_host", "hash"]).where("_copy != _keeper").groupBy("_row")
            .agg(F.sum("words").alias("_gone"), *([F.collect_list("line").alias("_out")] if keeps_text else [])))
    judged = rows.drop("_lines", "_host", "_copy").join(gone, "_row", "left")
    left = F.col("n_words") - F.coalesce("_gone", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rest = F.filter(F.split("_text", "\n", -1), lambda _, i: ~F.array_contains("_out", i))
    text_left = F.when(F.col("_out").isNull(), F.col("_text")).otherwise(F.array_join(rest, "\n")) if keeps_text else None
    return judged.select("doc_id", *names, failed.alias("base_failed"), left.alias("words_left"),
                         (~failed & (left >= min_left * F.col("n_words"))).alias("kept"),
                         *([text_left.alias(cleaned)] if keeps_text else []))
