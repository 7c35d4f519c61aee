"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters as a few numbers: how much more often toxic training texts
hold the word, and the same for its runs of three to five characters, so that
unseen forms of a known stem are recognised.  The network reads overlapping
windows of words both ways, weighs its states by attention and gives each
window a score.  A text is as toxic as its worst window.

The network is small and is trained in numpy on the driver, on a bounded sample
of labelled texts.  Scoring reads every text whole.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.words import WordRows, character_ngrams, freeing, words_of_text
from eventflow.session import ship_package

#: Words in a window, and words from one window's start to the next.
WINDOW, STRIDE = 32, 24
HIDDEN = 8
BUCKETS = 1 << 17
RUNS = (3, 4, 5)
INPUTS = 2 + 2 * len(RUNS)
_EDGE = ".,;:!?\"'()[]{}*#|-_<>"


def _bare(words: list[str]) -> list[str]:
    return [w.strip(_EDGE) for w in words]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Odds:
    """Log odds that a text with a certain word or run of characters is toxic."""

    def __init__(self, texts: list[list[str]], toxic: np.ndarray):
        self.tables = {n: self._count(n, texts, toxic) for n in (0, *RUNS)}

    @staticmethod
    def _features(n: int, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of the words' runs of ``n`` characters, or of whole words for ``n`` = 0."""
        if n:
            return character_ngrams(words, n, BUCKETS)
        hashes = np.zeros(len(words), dtype=np.uint32)
        for k in (3, 2):
            at, run = character_ngrams(words, k, BUCKETS)
            # order matters little within a word, so a sum of spread-out run hashes tells words apart
            np.add.at(hashes, at, (run.astype(np.uint32) + np.uint32(k)) * np.uint32(0x9E3779B1) >> np.uint32(3))
        return np.arange(len(words)), (hashes & np.uint32(BUCKETS - 1)).astype(np.int64)

    def _count(self, n: int, texts: list[list[str]], toxic: np.ndarray) -> np.ndarray:
        held = np.zeros((2, BUCKETS), dtype=np.float32)
        for words, label in zip(texts, toxic):
            held[int(label), np.unique(self._features(n, _bare(sorted(set(words))))[1])] += 1
        size = np.array([max(1, (toxic == 0).sum()), max(1, (toxic == 1).sum())])
        rate = (held + 0.5) / (size[:, None] + 1)
        odds = np.log(rate[1] / rate[0])
        # a feature seen in a few texts says little
        return (odds * (held.sum(axis=0) / (held.sum(axis=0) + 12))).astype(np.float32)

    def measure(self, words: list[str]) -> np.ndarray:
        """The network's inputs for each word."""
        bare = _bare(words)
        out = np.zeros((len(words), INPUTS), dtype=np.float32)
        out[:, 0] = 1
        out[:, 1] = self.tables[0][self._features(0, bare)[1]]
        for k, n in enumerate(RUNS):
            at, run = self._features(n, bare)
            odds = self.tables[n][run]
            most = np.full(len(words), -9, dtype=np.float32)
            np.maximum.at(most, at, odds)
            count = np.bincount(at, minlength=len(words))
            out[:, 2 + 2 * k] = np.where(count, most, 0)
            out[:, 3 + 2 * k] = np.bincount(at, odds, len(words)) / np.maximum(count, 1)
        return out


class Network:
    """The recurrent network.  Both directions run side by side as one state of twice the size."""

    def __init__(self, seed: int = 7):
        r, h = np.random.default_rng(seed), HIDDEN
        self.w = {
            "in": r.normal(0, 0.3, (2, INPUTS, 3 * h)), "state": r.normal(0, 0.3, (2, h, 3 * h)),
            "attend": r.normal(0, 0.1, 2 * h), "out": r.normal(0, 0.3, 2 * h), "bias": np.zeros(1),
        }
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def gates(self, x: np.ndarray) -> np.ndarray:
        """What a word adds to the gates of both directions: (words, 2 * 3 * HIDDEN)."""
        return np.concatenate([x @ self.w["in"][0], x @ self.w["in"][1]], axis=-1)

    def run(self, gates: np.ndarray, there: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows: gates (window length, windows, 6 * HIDDEN), and which places hold a word."""
        steps, n, _ = gates.shape
        h = HIDDEN
        states = np.empty((2, steps, n, h), dtype=np.float32)
        for way in (0, 1):
            u, now = self.w["state"][way], np.zeros((n, h), dtype=np.float32)
            for t in (range(steps) if way == 0 else range(steps - 1, -1, -1)):
                g = gates[t, :, 3 * h * way:3 * h * (way + 1)]
                zr = _sigmoid(g[:, :2 * h] + now @ u[:, :2 * h])
                z, r = zr[:, :h], zr[:, h:]
                inner = now @ u[:, 2 * h:]
                new = np.tanh(g[:, 2 * h:] + r * inner)
                if keep is not None:
                    keep.append((way, t, now, z, r, inner, new))
                now = now + z * (new - now)
                states[way, t] = now
        both = np.concatenate([states[0], states[1]], axis=-1)
        e = np.where(there, both @ self.w["attend"], -1e9)
        e = np.exp(e - e.max(axis=0))
        a = e / e.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", a, both)
        if keep is not None:
            keep.append((both, a, pooled))
        return pooled @ self.w["out"] + self.w["bias"]

    def gradients(self, x: np.ndarray, there: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over windows; ``x`` is (window length, windows, INPUTS)."""
        keep: list = []
        d = (_sigmoid(self.run(self.gates(x), there, keep)) - y) / len(y)
        both, a, pooled = keep.pop()
        h, g = HIDDEN, {k: np.zeros_like(v) for k, v in self.w.items()}
        g["out"], g["bias"] = pooled.T @ d, d.sum(keepdims=True)
        d_pooled = d[:, None] * self.w["out"]
        d_a = np.einsum("tnh,nh->tn", both, d_pooled)
        d_e = a * (d_a - (a * d_a).sum(axis=0))
        g["attend"] = np.einsum("tn,tnh->h", d_e, both)
        d_both = a[:, :, None] * d_pooled + d_e[:, :, None] * self.w["attend"]
        carried = [np.zeros((len(y), h), dtype=np.float32) for _ in (0, 1)]
        for way, t, before, z, r, inner, new in reversed(keep):
            u = self.w["state"][way]
            d_now = d_both[t, :, h * way:h * (way + 1)] + carried[way]
            d_new = d_now * z * (1 - new * new)
            d_z = d_now * (new - before) * z * (1 - z)
            d_r = d_new * inner * r * (1 - r)
            d_gates = np.concatenate([d_z, d_r], axis=1)
            g["in"][way] += x[t].T @ np.concatenate([d_gates, d_new], axis=1)
            g["state"][way][:, :2 * h] += before.T @ d_gates
            g["state"][way][:, 2 * h:] += before.T @ (d_new * r)
            carried[way] = d_now * (1 - z) + d_gates @ u[:, :2 * h].T + (d_new * r) @ u[:, 2 * h:].T
        return g

    def fit(self, x: np.ndarray, there: np.ndarray, y: np.ndarray, steps: int, seed: int = 3, batch: int = 128) -> None:
        """Adam for a number of random batches, half of each toxic."""
        r = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in (0, 1))
        by_label = [np.flatnonzero(y == label) for label in (0, 1)]
        for step in range(1, steps + 1):
            own = np.concatenate([r.choice(places, batch // 2) for places in by_label])
            for k, g in self.gradients(x[:, own], there[:, own], y[own]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.w[k] -= 0.01 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)


def windows(numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts: (windows, WINDOW) word numbers, 0 for no word, and each window's text."""
    rows, owner = [], []
    for i, own in enumerate(numbers):
        if not len(own):
            continue
        n = 1 + max(0, -(-(len(own) - WINDOW) // STRIDE))
        padded = np.zeros((n - 1) * STRIDE + WINDOW, dtype=np.int64)
        padded[:len(own)] = own
        rows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
        owner.append(np.full(n, i))
    if not rows:
        return np.empty((0, WINDOW), np.int64), np.empty(0, np.int64)
    return np.concatenate(rows), np.concatenate(owner)


class ToxicityModel:
    """Word odds and a trained network."""

    def __init__(self, texts: list[str], toxic: list[int], rounds: int = 2, steps: int = 180):
        labels = np.array(toxic)
        split = [words_of_text(t) for t in texts]
        self.odds, self.network = Odds(split, labels), Network()
        self._rows: WordRows | None = None
        places, owner = windows([np.arange(1, 1 + len(words)) for words in split])
        if len(set(toxic)) < 2 or not len(owner):
            self.network.w["out"][:] = 0
            self.network.w["bias"][:] = 4 if toxic and labels.all() else -4
            return
        # the network must learn how far to trust odds of texts that they don't come from: each half sees the other's
        inputs = np.zeros((len(owner), WINDOW, INPUTS), dtype=np.float32)
        fold = np.arange(len(split)) % 2
        for half in (0, 1):
            odds = Odds([w for w, f in zip(split, fold) if f != half], labels[fold != half])
            rows = WordRows(INPUTS, odds.measure)
            own = fold[owner] == half
            numbers = rows.numbers([w if f == half else [] for w, f in zip(split, fold)])
            inputs[own] = rows.table[windows(numbers)[0]]
        # a toxic text need not be toxic all over: learn from its worst window, first judged by the words alone
        score = inputs[:, :, 1:].sum(axis=2).max(axis=1)
        r = np.random.default_rng(1)
        for _ in range(rounds):
            order = np.lexsort((-score, owner))
            worst = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
            clean = np.flatnonzero(labels[owner] == 0)
            chosen = np.unique(np.concatenate([worst, r.choice(clean, min(len(clean), len(texts)), replace=False)]))
            self.network.fit(inputs[chosen].transpose(1, 0, 2), places[chosen].T > 0,
                             labels[owner[chosen]].astype(np.float32), steps)
            score = np.concatenate([self.network.run(self.network.gates(x.transpose(1, 0, 2)), p.T > 0)
                                    for x, p in zip(*(np.array_split(a, 1 + len(places) // 4096) for a in (inputs, places)))])
        self.network.w["bias"] -= self._threshold(score, owner, labels)

    @staticmethod
    def _threshold(score: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> np.float32:
        """The logit that parts clean from toxic texts best; a false alarm counts three times, as most texts are clean."""
        worst = np.full(len(labels), -np.inf)
        np.maximum.at(worst, owner, score)
        own = np.isfinite(worst)
        order = np.argsort(worst[own], kind="stable")
        value, toxic = worst[own][order], labels[own][order]
        missed = np.r_[0, np.cumsum(toxic)] / max(1, toxic.sum())
        alarms = 1 - np.r_[0, np.cumsum(1 - toxic)] / max(1, (1 - toxic).sum())
        best = np.flatnonzero((cost := missed + 3 * alarms) <= cost.min() + 1e-9)
        edges = np.r_[value[0] - 1, value, value[-1] + 1]
        return np.float32((edges[best[0]] + edges[best[-1] + 1]) / 2)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_rows": None}

    def score(self, texts: list[str | None], block: int = 2048) -> np.ndarray:
        """The highest window score of each text, from 0 to 1; 0 for a text without words."""
        if self._rows is None:
            self._rows = WordRows(6 * HIDDEN, lambda words: self.network.gates(self.odds.measure(words)))
        places, owner = windows(self._rows.numbers([words_of_text(t) for t in texts]))
        out = np.zeros(len(texts))
        for at in range(0, len(owner), block):
            own = places[at:at + block].T
            np.maximum.at(out, owner[at:at + block], _sigmoid(self.network.run(self._rows.table[own], own > 0)))
        return out


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1000, longest: int = 6000, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> ToxicityModel:
    """Train on at most ``per_class`` texts of each label, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; others don't count).  If one label is missing,
    every text with words gets a score near the other one; without any labelled text, near 0.  Texts of more than
    ``longest`` characters aren't sampled, which bounds what the driver holds.

    Rows are chosen by id alone, and only the chosen texts are fetched.
    """
    ids = docs.where(F.length(text) <= longest).select(F.col(doc_id).alias("_id"))
    rows = ids.join(labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")), "_id")
    chosen = [rows.where(F.col("_label") == y).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for y in (0, 1)]
    # at most 2 * per_class rows
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).where(F.length("_text") <= longest)
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "_id").select("_text", "_label", F.xxhash64("_id").alias("_hash")).collect()
    # the training splits the texts into every other one, which must have both labels
    sample.sort(key=lambda r: (r["_label"], r["_hash"], r["_text"]))
    return ToxicityModel([r["_text"] for r in sample], [r["_label"] for r in sample])


def score_texts(docs: DataFrame, model, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the model's score of each whole text, from 0 to 1; a column already named ``score`` is replaced.

    Null and blank texts score 0.
    """
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    @F.pandas_udf("double")
    @freeing
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = pickle.loads(held.value)
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series(np.concatenate([own.score(texts[at:at + 500]) for at in range(0, len(texts), 500)] or [[]]))

    return docs.withColumn(score, apply(F.col(text)))
