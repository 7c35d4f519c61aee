"""Packing tokenized documents into training windows of several lengths, without padding.

Documents are routed by length to tiers, whose windows are powers of two up to
the longest.  A document longer than the longest window first fills whole
windows of its own.  Each tier packs its documents; the gap that a document
leaves in its window is filled from the shorter tiers, the last filler being
cut to fit.  The few tokens left over at the end of a task go to windows of
smaller powers of two, so every window is full.  Windows are then dealt to
training steps so that the steps of a tier cost about the same attention work.

Each task packs the documents of its own partition in one pass, holding a
bounded pool of waiting pieces; nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from eventflow.llm.bpe import words_of
from eventflow.llm.words import TABLES, TokenTable, freeing
from eventflow.session import ship_package

#: Tokens of waiting pieces that a task gathers before it packs them.
POOL_TOKENS = 2_000_000
#: Words whose ids a process keeps.
WORD_LIMIT = 1_500_000
#: Characters of text tokenized at a time.
BATCH_CHARS = 2_000_000
#: New words given to the library at a time; its answers take many times their space.
BATCH_WORDS = 10_000


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file, asking the library only for words not seen before."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._known = TokenTable(WORD_LIMIT)

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        for at in range(0, len(words), BATCH_WORDS):
            for e in self._tokenizer.encode_batch_fast([w[1:] if w[:1] == "\0" else " " + w for w in words[at:at + BATCH_WORDS]],
                                                       add_special_tokens=False):
                yield e.ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as uint32; special tokens' strings count as ordinary text."""
        # a text's first word has no space before it, so it is kept apart by a leading NUL
        split = []
        for text in texts:
            words = words_of(text)
            words[0] = "\0" + words[0]
            split.append(words)
        known = self._known.look_up(list({w for words in split for w in words}), self._encode_words)
        return [np.frombuffer(b"".join([known[w] for w in words]), dtype="<u4") for words in split]


class Piece:
    """Neighbouring tokens of one document: its row's id and size, and where the tokens start."""

    __slots__ = ("doc", "total", "start", "tokens")

    def __init__(self, doc, total: int, start: int, tokens: np.ndarray):
        self.doc, self.total, self.start, self.tokens = doc, total, start, tokens

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """The first ``length`` tokens and the rest."""
        return (Piece(self.doc, self.total, self.start, self.tokens[:length]),
                Piece(self.doc, self.total, self.start + length, self.tokens[length:]))


class TierPacker:
    """Fills windows of the given lengths from a pool of pieces."""

    def __init__(self, tiers: tuple[int, ...]):
        if not tiers or any(t < 1 or t & (t - 1) for t in tiers):
            raise ValueError("window lengths must be powers of two")
        self.tiers = tuple(sorted(set(tiers)))
        self._waiting: dict[int, list[Piece]] = {t: [] for t in self.tiers}
        self.held = 0
        self.windows: list[list[Piece]] = []

    def _route(self, piece: Piece) -> None:
        n = len(piece.tokens)
        if n:
            self._waiting[next(t for t in self.tiers if n <= t)].append(piece)

    def add(self, doc, tokens: np.ndarray) -> None:
        """Take a document: whole windows of the longest tier at once, the rest into the pool."""
        longest, total = self.tiers[-1], len(tokens)
        whole = total - total % longest
        for start in range(0, whole, longest):
            self.windows.append([Piece(doc, total, start, tokens[start:start + longest])])
        self._route(Piece(doc, total, whole, tokens[whole:]))
        self.held += total - whole

    def _filler(self, gap: int, tier: int) -> Piece | None:
        """A piece for a gap: from the longest tier that fits it whole, else one to cut from the shortest above."""
        fitting = [t for t in self.tiers if t <= gap and t < tier and self._waiting[t]]
        above = [t for t in self.tiers if t > gap and t <= tier and self._waiting[t]]
        source = fitting[-1] if fitting else above[0] if above else None
        return self._waiting[source].pop() if source else None

    def pack(self) -> None:
        """Fill windows until a tier and those below it can fill no more; what is left waits on."""
        for tier in reversed(self.tiers):
            while self._waiting[tier]:
                window, gap = [], tier
                piece = self._waiting[tier].pop()
                while piece is not None:
                    if len(piece.tokens) > gap:
                        piece, rest = piece.cut(gap)
                        self._route(rest)
                    window.append(piece)
                    gap -= len(piece.tokens)
                    piece = self._filler(gap, tier) if gap else None
                if gap:
                    for piece in window:
                        self._route(piece)
                    self.held = sum(len(p.tokens) for q in self._waiting.values() for p in q)
                    return
                self.windows.append(window)
        self.held = 0

    def finish(self) -> None:
        """Pack what is left into ever shorter windows, so that none has a gap."""
        self.pack()
        left = [p for t in reversed(self.tiers) for p in self._waiting[t]]
        size = sum(len(p.tokens) for p in left)
        while size:
            gap = min(1 << (size.bit_length() - 1), self.tiers[-1])
            size -= gap
            window = []
            while gap:
                piece = left.pop()
                if len(piece.tokens) > gap:
                    piece, rest = piece.cut(gap)
                    left.append(rest)
                window.append(piece)
                gap -= len(piece.tokens)
            self.windows.append(window)
        self._waiting = {t: [] for t in self.tiers}
        self.held = 0


def balanced_steps(windows: list[list[Piece]], per_step: int) -> list[int]:
    """A step number for each window, so that steps of one window length cost about the same.

    Attention work grows with the square of a piece.  The windows of a length
    are sorted by work and dealt out to and fro over the steps.
    """
    lengths = np.array([sum(len(p.tokens) for p in w) for w in windows])
    work = np.array([sum(len(p.tokens) ** 2 for p in w) for w in windows])
    steps, first = np.empty(len(windows), dtype=np.int64), 0
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        own = own[np.argsort(-work[own], kind="stable")]
        n = -(-len(own) // per_step)
        turn, place = np.divmod(np.arange(len(own)), n)
        steps[own] = first + np.where(turn % 2 == 0, place, n - 1 - place)
        first += n
    return steps.tolist()


def pack_documents(docs: DataFrame, tokenizer_json: str, tiers: tuple[int, ...] = (128, 256, 512, 1024),
                   end_id: int = 0, windows_per_step: int = 64, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Tokenize and pack every document; one row for each piece.

    Each document is its token ids followed by ``end_id``; a null text counts
    as empty, and repeated rows are packed one by one.  Columns: ``doc_id``,
    ``start`` (the document's ids before the piece), ``length``, ``tokens``
    (the ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``
    (the window), ``offset`` (the piece's place in it), ``window`` (its length)
    and ``step_id`` (the training step the window is dealt to).

    ``tokenizer_json`` is the content of a ``tokenizers`` file, whose size is
    that of the vocabulary; it travels to the tasks as a broadcast.
    """
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = dict(docs.dtypes)[doc_id]
    columns = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset", "window", "step_id"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(held.value)
        packer = TierPacker(tiers)
        # window and step numbers are unique over all tasks
        base = TaskContext.get().partitionId() << 36
        sequence, step, id_type = base, base, pa.int64()

        def flush() -> pa.RecordBatch:
            nonlocal sequence, step
            windows, packer.windows = packer.windows, []
            steps = balanced_steps(windows, windows_per_step)
            rows = []
            for window, at in zip(windows, steps):
                offset, size = 0, sum(len(p.tokens) for p in window)
                for p in window:
                    rows.append((p.doc, p.start, len(p.tokens), p.tokens.tobytes(), p.total, sequence, offset,
                                 size, step + at))
                    offset += len(p.tokens)
                sequence += 1
            step += 1 + max(steps, default=0)
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                     pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)], names=columns)

        for batch in batches:
            id_type = batch.schema.field(0).type
            ids, texts, chars = [], [], 0
            for row, (i, t) in enumerate(zip(batch.column(0), batch.column(1)), 1):
                ids.append(i.as_py())
                texts.append(t.as_py() or "")
                chars += len(texts[-1])
                if chars >= BATCH_CHARS or row == batch.num_rows:
                    for i, tokens in zip(ids, tokenizer.encode(texts)):
                        packer.add(i, np.append(tokens, np.uint32(end_id)))
                    ids, texts, chars = [], [], 0
                    if packer.held >= POOL_TOKENS:
                        packer.pack()
                    if len(packer.windows) >= 16 * windows_per_step:
                        yield flush()
        packer.finish()
        if packer.windows:
            yield flush()

    return docs.select(doc_id, text).mapInArrow(
        freeing(pack, keeps="packing"), f"doc_id {kind}, start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, "
              "offset bigint, window int, step_id bigint")


def tokenizer_of(tokenizer_json: str) -> WordTokenizer:
    """The worker process's tokenizer for a file's content; it serves until a task of another step runs."""
    known = TABLES.setdefault("packing", {})
    if tokenizer_json not in known:
        known[tokenizer_json] = WordTokenizer(tokenizer_json)
    return known[tokenizer_json]
