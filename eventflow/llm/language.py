"""The language of a text, and of each stretch of a text that mixes several.

For every language, the corpus gives the frequency of runs of one to four
characters within words, and the scripts that its letters come from.  A word's
script narrows the languages it may belong to; each of these scores it by its
runs.  Since neighbouring words mostly share a language, the best path through
the words pays a penalty for each switch (Viterbi), and its stretches are the
text's spans.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.words import WordRows, character_ngrams, freeing, words_of_text
from eventflow.session import ship_package

#: First code points of ranges of letters, and the script that each range belongs to.
SCRIPT_RANGES = (
    (0x0041, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Indic"), (0x0E00, "Thai"), (0x0E80, "Other"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Han"), (0xFB00, "Other"),
)
SCRIPTS = tuple(sorted({name for _, name in SCRIPT_RANGES}))
_STARTS = [start for start, _ in SCRIPT_RANGES]
_SCRIPT_OF = [SCRIPTS.index(name) for _, name in SCRIPT_RANGES]

RUNS = (1, 2, 3, 4)
BUCKETS = 1 << 14
#: A language uses a script if at least this share of its words does.
SCRIPT_SHARE = 0.01
#: Log score that a change of language costs, and that a word in a script foreign to a language costs.
SWITCH, FOREIGN = 6.0, 12.0


def script_of(word: str) -> int:
    """Number of the script of a word's first letter, -1 if it has none."""
    for c in word:
        if c.isalpha():
            return _SCRIPT_OF[max(0, bisect_right(_STARTS, ord(c)) - 1)]
    return -1


def count_features(labelled: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """``(lang, feature, n)``: how often each language's words have each run of characters and each script.

    Feature ``run * BUCKETS + bucket`` is a run of that length, and ``-1 - script`` a script.  Each task adds up
    its own texts, so what is shuffled doesn't grow with their length.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        size = (1 + max(RUNS)) * BUCKETS
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                words: dict[str, Counter] = {}
                for name, t in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    words.setdefault(name, Counter()).update(words_of_text(t))
                for name, seen in words.items():
                    own = total.setdefault(name, np.zeros(size + len(SCRIPTS)))
                    distinct, times = list(seen), np.array(list(seen.values()), dtype=np.float64)
                    for run in RUNS:
                        word, bucket = character_ngrams(distinct, run, BUCKETS)
                        own[run * BUCKETS:(run + 1) * BUCKETS] += np.bincount(bucket, times[word], BUCKETS)
                    scripts = np.array([script_of(w) for w in distinct], dtype=np.int64)
                    own[size:] += np.bincount(scripts[scripts >= 0], times[scripts >= 0], len(SCRIPTS))
        for name, own in total.items():
            held = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(held), pa.string()), pa.array(np.where(held < size, held, size - held - 1)),
                 pa.array(own[held].astype(np.int64))], names=["lang", "feature", "n"])

    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).cast("string"), text)
    return rows.mapInArrow(count, "lang string, feature bigint, n bigint").groupBy("lang", "feature").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Scores words for each language that the counts name."""

    def __init__(self, counts: list[tuple[str, int, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        n = len(self.languages)
        number = {lang: i for i, lang in enumerate(self.languages)}
        runs, scripts = np.zeros((1 + max(RUNS), BUCKETS, n)), np.zeros((len(SCRIPTS), n))
        for lang, feature, times in counts:
            if feature < 0:
                scripts[-1 - feature, number[lang]] = times
            else:
                runs[feature // BUCKETS, feature % BUCKETS, number[lang]] = times
        smooth = runs + 0.5
        self._runs = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)
        self._uses = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0))
        self._rows: WordRows | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_rows": None}

    def measure(self, words: list[str]) -> np.ndarray:
        """For each word: the log score of each language relative to the best, and whether it has letters."""
        out = np.zeros((len(words), len(self.languages) + 1), dtype=np.float32)
        script = np.array([script_of(w) for w in words])
        for run in RUNS:
            at, bucket = character_ngrams(words, run, BUCKETS)
            weight = run / sum(RUNS)  # overlapping runs repeat each other's evidence
            for k in range(len(self.languages)):
                out[:, k] += weight * np.bincount(at, self._runs[run, bucket, k], len(words))
        used = self._uses[np.maximum(script, 0)]
        out[:, :-1] -= np.where(used | ~used.any(axis=1, keepdims=True), 0, FOREIGN)
        out[:, :-1] -= out[:, :-1].max(axis=1, keepdims=True)
        out[script < 0] = 0
        out[:, -1] = script >= 0
        return out

    def spans(self, texts: list[str | None]) -> list[list[tuple[str, int, int]]]:
        """For each text, ``(language, words, words with letters)`` of each stretch, in order."""
        if self._rows is None:
            self._rows = WordRows(len(self.languages) + 1, self.measure)
        numbers = self._rows.numbers([words_of_text(t) for t in texts])
        out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        # texts of about the same length walk side by side
        order = sorted((i for i in range(len(texts)) if len(numbers[i])), key=lambda i: len(numbers[i]))
        while order:
            longest = len(numbers[order[-1]])
            group = [i for i in order[-256:] if 2 * len(numbers[i]) >= longest]
            del order[-len(group):]
            for i, path in zip(group, self._paths([numbers[i] for i in group], longest)):
                ends = np.r_[np.flatnonzero(path[1:] != path[:-1]) + 1, len(path)]
                letters = np.r_[0, np.cumsum(self._rows.table[numbers[i], -1])]
                start = 0
                for end in ends:
                    out[i].append((self.languages[path[start]], int(end - start), int(letters[end] - letters[start])))
                    start = end
        return out

    def _paths(self, numbers: list[np.ndarray], longest: int) -> list[np.ndarray]:
        """The best language for each word, given that each switch costs SWITCH."""
        n, k = len(numbers), len(self.languages)
        padded = np.zeros((longest, n), dtype=np.int64)
        for i, own in enumerate(numbers):
            padded[:len(own), i] = own
        score = np.zeros((n, k), dtype=np.float32)
        stays = np.empty((longest, n, k), dtype=bool)
        best = np.empty((longest, n), dtype=np.int16)
        table, every = self._rows.table[:, :k], np.arange(n)
        for t in range(longest):
            best[t] = score.argmax(axis=1)
            top = score[every, best[t]][:, None] - SWITCH
            stays[t] = score >= top
            score = np.maximum(score, top) + table[padded[t]]
            if t % 256 == 255:
                score -= score.max(axis=1, keepdims=True)
        path = np.empty((longest, n), dtype=np.int16)
        now = score.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            path[t] = now
            now = np.where(stays[t, every, now], now, best[t])
        return [path[:len(own), i] for i, own in enumerate(numbers)]


def train_languages(labelled: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel:
    """A model from all labelled texts.  The driver receives counts, at most a fixed number for each language."""
    return LanguageModel([tuple(r) for r in count_features(labelled, lang, text).collect()])


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text", spans: str = "lang_spans") -> DataFrame:
    """``docs`` with the stretches of each whole text in ``spans``: an array of ``lang``, ``words`` and ``letter_words``.

    Words are what white space separates; ``letter_words`` counts those with a
    letter.  Null and blank texts have no stretches, and neither has any text
    if the model knows no language.  A column already named ``spans`` is replaced.
    """
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    @F.pandas_udf("array<struct<lang:string,words:bigint,letter_words:bigint>>")
    @freeing
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = pickle.loads(held.value)
        for batch in batches:
            texts = batch.tolist()
            found = [s for at in range(0, len(texts), 1000) for s in (own.spans(texts[at:at + 1000]) if own.languages else [[]] * len(texts[at:at + 1000]))]
            yield pd.Series([[{"lang": a, "words": b, "letter_words": c} for a, b, c in s] for s in found], dtype=object)

    return docs.withColumn(spans, label(F.col(text)))
