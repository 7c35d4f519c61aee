"""Numbers for words, computed once for each distinct word that a process meets."""

from __future__ import annotations

import gc
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash

#: Words that a process keeps for each model.
WORD_LIMIT = 600_000
_PRIME = np.uint32(0x01000193)


#: Tables that a process keeps for later tasks of the same step, by the step's name.
TABLES: dict[str, Any] = {}


def drop_tables(keeps: str | None = None) -> None:
    """Drop this process's tables but those of one step; tasks call it by name, as they would carry a copy of ``TABLES``."""
    for other in TABLES.keys() - {keeps}:
        del TABLES[other]


def freeing(task: Callable[..., Iterator], keeps: str | None = None) -> Callable[..., Iterator]:
    """Give a task's memory back when it ends, and before it starts the tables of other steps than ``keeps``.

    Spark keeps Python workers for the tasks of later stages.  What a task leaves to be collected some time would count
    against them.
    """
    @wraps(task)
    def run(batches):
        drop_tables(keeps)
        try:
            yield from task(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
    return run


def character_ngrams(words: list[str], n: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """``(word, bucket)`` of every run of ``n`` UTF-8 bytes, where a space marks both ends of a word.

    ``buckets`` is a power of two.  A word shorter than the run has none.
    """
    data = np.frombuffer(("\n" + "\n\n".join(f" {w} " for w in words) + "\n").encode(), dtype=np.uint8)
    breaks = data == 10
    size = len(data) - n + 1
    if not words or size <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    h = np.full(size, n, dtype=np.uint32)
    broken = np.zeros(size, dtype=bool)
    for k in range(n):
        h = (h ^ data[k:k + size]) * _PRIME
        broken |= breaks[k:k + size]
    h ^= h >> np.uint32(15)
    # two breaks stand between neighbouring words
    word = (np.cumsum(breaks)[:size] - 1) // 2
    return word[~broken], (h[~broken] & np.uint32(buckets - 1)).astype(np.int64)


class TokenTable:
    """Token ids of words met before, found by the words' 128-bit hashes.

    It takes some 50 bytes for each word, a quarter of what a dict of words takes.
    """

    def __init__(self, limit: int):
        self._limit = limit
        self.clear()

    def clear(self) -> None:
        # by ascending first half of the hash: both halves, and where the ids start and end
        self._first, self._second = np.empty(0, np.uint64), np.empty(0, np.uint64)
        self._spans = np.empty((0, 2), np.int64)
        self._ids = bytearray()

    def __len__(self) -> int:
        return len(self._first)

    def look_up(self, words: list[str], encode: Callable[[list[str]], Iterable[list[int]]]) -> dict[str, bytes]:
        """The ids of distinct words, as 32-bit numbers; ``encode`` gives those of new words."""
        if len(self) > self._limit:
            self.clear()
        hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(w.encode()) for w in words]), dtype=np.uint64).reshape(-1, 2)
        order = np.argsort(hashes[:, 0])
        first, second = hashes[order].T
        at = np.searchsorted(self._first, first)
        known = np.zeros(len(words), dtype=bool)
        inside = np.flatnonzero(at < len(self))
        known[inside] = (self._first[at[inside]] == first[inside]) & (self._second[at[inside]] == second[inside])
        spans = np.empty((len(words), 2), np.int64)
        spans[order[known]] = self._spans[at[known]]
        new, at = order[~known], at[~known]
        ids, ends = self._ids, [len(self._ids)]
        for ids_of in encode([words[i] for i in new.tolist()]):
            ids += array("I", ids_of).tobytes()
            ends.append(len(ids))
        spans[new] = np.array([ends[:-1], ends[1:]]).T
        self._first, self._second = np.insert(self._first, at, first[~known]), np.insert(self._second, at, second[~known])
        self._spans = np.insert(self._spans, at, spans[new], axis=0)
        held = bytes(ids)
        return {w: held[start:end] for w, start, end in zip(words, *spans.T.tolist())}


class WordRows:
    """A row of ``width`` numbers for each distinct word, made by ``measure`` for many new words at once."""

    def __init__(self, width: int, measure: Callable[[list[str]], np.ndarray]):
        self._measure, self._row = measure, {}
        # the system provides memory for rows only once they are filled
        self.table = np.zeros((WORD_LIMIT + WORD_LIMIT // 4, width), dtype=np.float32)

    def numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The table row of every word of each text; row 0 stands for no word."""
        row = self._row
        if len(row) > WORD_LIMIT:
            row.clear()
        new = list({w for words in texts for w in words if w not in row})
        if new:
            at = len(row) + 1
            if at + len(new) > len(self.table):
                grown = np.zeros((at + len(new), self.table.shape[1]), dtype=np.float32)
                grown[:at] = self.table[:at]
                self.table = grown
            self.table[at:at + len(new)] = self._measure(new)
            row.update(zip(new, range(at, at + len(new))))
        return [np.array([row[w] for w in words], dtype=np.int64) for words in texts]


def words_of_text(text: str | None) -> list[str]:
    """The lower-case words of a text, as white space separates them."""
    return (text or "").replace("\0", " ").lower().split()
