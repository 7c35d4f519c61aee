"""Byte-level BPE as a finite-state transducer, and a streaming decoder.

Encoding.  A sequence of tokens is the BPE encoding of its bytes exactly when
every two neighbours are *compatible*: the merges, run over the bytes of both,
give back these two tokens.  So the last token is all the state that the
transducer needs, and its arcs read and give out the tokens that fit the last
one.  Arcs are tried from the longest token to the shortest.  As the bytes up to
any position have only one encoding, a position from which no arc led on is
never tried again, and the time stays in proportion to the text.

Decoding.  Tokens may end inside a character.  ``Utf8Decoder`` follows the
bytes with a state machine and gives out characters as soon as they are whole.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from eventflow.session import ship_package

#: The split pattern that belongs to the byte-level rank files; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words, or pieces of them, and token pairs that a process keeps; a full table is emptied and filled anew.
WORD_LIMIT, PAIR_LIMIT = 500_000, 600_000

#: A node of the trie is a dict from byte to node; this key holds the longest token that starts like the node's bytes.
_LONGEST = -1

_NO_RANK = 1 << 60


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from a rank file's content: base64 token, space, rank on each line."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in data.splitlines() if line)}


class Transducer:
    """Encodes byte strings by the merges that a table of ranks implies."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: b for b, i in ranks.items()}
        # the rank at which two neighbouring tokens are joined, for all pairs that make a token
        self._joined: dict[int, int] = {}
        # the two tokens whose merge makes each token, -1 for a single byte; filled in from the lowest rank
        self._left, self._right = [-1] * (max(ranks.values(), default=0) + 1), [-1] * (max(ranks.values(), default=0) + 1)
        self._pairs: dict[int, bool] = {}
        # the longest token that is a proper prefix of each token, or -1
        self._shorter = [-1] * len(self._left)
        self._most_bytes = max(map(len, ranks), default=0)
        self._root: dict = {_LONGEST: -1}
        for token, i in sorted(ranks.items(), key=lambda r: len(r[0])):
            node = self._root
            for b in token:
                # shorter tokens are in the trie already, so a new node takes over its parent's
                node = node.setdefault(b, {_LONGEST: node[_LONGEST]})
            self._shorter[i], node[_LONGEST] = node[_LONGEST], i
        for token, i in sorted(ranks.items(), key=lambda r: r[1]):
            self._take_apart(token, i)
        self._pairs.clear()

    def merge(self, data: bytes) -> list[bytes]:
        """Plain BPE: join the neighbours of lowest rank, the leftmost first, until none can be joined."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], _NO_RANK), i) for i in range(len(parts) - 1))
            if rank == _NO_RANK:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _take_apart(self, data: bytes, token: int) -> None:
        """Note all pairs of tokens that make ``token``, and the one pair that its own merge joins."""
        get = self.ranks.get
        pairs = [(left, right) for i in range(1, len(data))
                 if (left := get(data[:i])) is not None and (right := get(data[i:])) is not None]
        # both halves come before the token; of several such pairs, the merges of lower rank, the only ones known yet, leave one
        own = [pair for pair in pairs if max(pair) < token]
        if len(own) > 1:
            own = [pair for pair in own if self.compatible(*pair)]
        self._joined.update((left << 20 | right, token) for left, right in pairs)
        if own:
            self._left[token], self._right[token] = own[0]
        elif len(data) > 1:
            raise ValueError(f"token {token} can't be made by merges")

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves the border between two neighbouring tokens alone.

        Merges are undone from the last to the first.  At each moment the two
        parts that touch the border must not have been joined by a merge that
        was due while both were there.
        """
        key = left << 20 | right
        known = self._pairs.get(key)
        if known is not None:
            return known
        a, b = left, right
        joined, lefts, rights = self._joined, self._left, self._right
        # the merges that consumed a and b; until then they stood side by side
        a_used = b_used = _NO_RANK
        while True:
            border = joined.get(a << 20 | b)
            # of equal ranks the leftmost goes first: the border's merge lies right of a's own, left of b's own
            ok = border is None or border >= a_used or border > b_used
            a_half, b_half = rights[a], lefts[b]
            if not ok or a_half == b_half == -1:
                break
            # undo the later of the two merges; of equal ranks the right one came later
            if b_half < 0 or (a_half >= 0 and a > b):
                a_used, a = a, a_half
            else:
                b_used, b = b, b_half
        if len(self._pairs) >= PAIR_LIMIT:
            self._pairs.clear()
        self._pairs[key] = ok
        return ok

    def _longest(self, data: bytes, at: int) -> int:
        """The longest token that ``data`` holds at a position, or -1."""
        node = self._root
        for byte in data[at:at + self._most_bytes]:
            following = node.get(byte)
            if following is None:
                break
            node = following
        return node[_LONGEST]

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one piece of text."""
        pairs, shorter, bytes_of = self._pairs, self._shorter, self.bytes_of
        out: list[int] = []
        dead: set[int] = set()
        at, last, size = 0, -1, len(data)
        token = self._longest(data, 0)
        while at < size:
            while token >= 0:
                end = at + len(bytes_of[token])
                if end not in dead:
                    fits = last < 0 or pairs.get(last << 20 | token)
                    if fits is None:
                        fits = self.compatible(last, token)
                    if fits:
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at, last = end, token
                token = self._longest(data, at)
            elif out:  # no token leads on from here: take a shorter one before
                dead.add(at)
                token = out.pop()
                at -= len(bytes_of[token])
                last = out[-1] if out else -1
                token = shorter[token]
            else:
                raise ValueError("the table of ranks lacks a single byte")
        return out


#: A space beside other white space, and a space that has none: texts can be cut before the latter.
_LOOSE = re.compile(r" (?:\s|(?<=\s ))")
_CUT = re.compile(r"(?<=\S) (?=\S)")


def words_of(text: str) -> list[str]:
    """Cut a text before single spaces, where no match of the split pattern crosses.

    Each word but the first stands for itself with one space before it.
    """
    return _CUT.split(text) if _LOOSE.search(text) else text.split(" ")


class Known(dict):
    """What ``encode`` gives for each string, kept from the first time it is asked for unless the string is long."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, key: str) -> bytes:
        ids = self._encode(key)
        if len(key) < 64:
            self[key] = ids
        return ids


class Encoder:
    """Encodes texts by the split pattern, keeping the ids of words and of their pieces seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self._split = regex.compile(SPLIT_PATTERN)
        self._parts = Known(lambda piece: array("i", self.transducer.encode(piece.encode())).tobytes())
        self._words = Known(lambda word: self._pieces(" " + word))

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self._parts.__getitem__, self._split.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, as int32."""
        if not text:
            return np.empty(0, np.int32)
        first, *rest = words_of(text)
        for known in (self._words, self._parts):
            if len(known) > WORD_LIMIT:
                known.clear()
        return np.frombuffer(self._pieces(first) + b"".join(map(self._words.__getitem__, rest)), dtype=np.int32)


class Utf8Decoder:
    """Turns tokens into text, holding back the bytes of a character until it is whole.

    The state is the number of bytes that the open character still needs.  A
    byte that can't continue it is replaced by U+FFFD, as are bytes that start
    no character.
    """

    def __init__(self, bytes_of: dict[int, bytes]):
        self._bytes_of = bytes_of
        self._whole: dict[int, str | None] = {}
        self._held = bytearray()
        self._missing = 0

    def _text_of(self, token: int) -> str | None:
        """The token's text if it holds whole characters only."""
        try:
            text = self._bytes_of[token].decode()
        except UnicodeDecodeError:
            text = None
        self._whole[token] = text
        return text

    def _follow(self, data: bytes) -> str:
        out = []
        for byte in data:
            if self._missing and byte & 0xC0 == 0x80:
                self._held.append(byte)
                self._missing -= 1
                if not self._missing:
                    out.append(self._held.decode(errors="replace"))
                    self._held.clear()
                continue
            if self._missing:
                out.append(self.finish())
            need = 0 if byte < 0x80 else 1 if 0xC2 <= byte < 0xE0 else 2 if 0xE0 <= byte < 0xF0 else 3 if 0xF0 <= byte < 0xF5 else -1
            if need > 0:
                self._held.append(byte)
                self._missing = need
            else:
                out.append(chr(byte) if need == 0 else "�")
        return "".join(out)

    def feed(self, tokens: Iterable[int]) -> str:
        """The text that these tokens complete."""
        tokens = list(tokens)
        if not self._missing:
            try:  # mostly, tokens that come together are whole characters together
                return b"".join(map(self._bytes_of.__getitem__, tokens)).decode()
            except UnicodeDecodeError:
                pass
        whole, out = self._whole, []
        for token in tokens:
            text = whole[token] if token in whole else self._text_of(token)
            out.append(text if text is not None and not self._missing else self._follow(self._bytes_of[token]))
        return "".join(out)

    def finish(self) -> str:
        """End the text: an open character becomes U+FFFD."""
        left = "�" if self._missing else ""
        self._held.clear()
        self._missing = 0
        return left


_ENCODERS: dict[str, Encoder] = {}


def encoder_of(rank_file: bytes) -> Encoder:
    """The worker process's encoder for a rank file's content; its tables serve all later tasks."""
    key = hashlib.sha256(rank_file).hexdigest()
    if key not in _ENCODERS:
        gc.set_threshold(100_000, 50, 50)  # the tables hold many small objects that rarely become garbage
        _ENCODERS[key] = Encoder(parse_ranks(rank_file))
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids`` (array of int).

    A null or empty text has no tokens.  A column already named ``ids`` is
    replaced.  ``rank_file`` is the content of a rank file, whose size is that
    of the vocabulary; it travels to the tasks as a broadcast.
    """
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(rank_file)

    from pyspark.sql.functions import pandas_udf

    @pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(held.value)
        for batch in texts:
            yield pd.Series([encoder.encode(t or "") for t in batch], index=batch.index, dtype=object)

    return docs.withColumn(ids, encode(text))


def round_trip_digests(docs: DataFrame, rank_file: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text, decode its tokens again, and give digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``, one row for each
    row of ``docs``: SHA-256 of the decimal ids joined by one space, and of the
    decoded text in UTF-8.  A null text counts as empty.  Ids never leave the
    task, so a row stays small however long its text.
    """
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(rank_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(held.value)
        decoder = Utf8Decoder(encoder.transducer.bytes_of)
        names = [str(i) for i in range(1 + max(encoder.transducer.bytes_of, default=0))]
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            for t in batch.column(1):
                ids = encoder.encode(t.as_py() or "").tolist()
                counts.append(len(ids))
                id_digests.append(hashlib.sha256(" ".join([names[i] for i in ids]).encode()).hexdigest())
                decoded = decoder.feed(ids) + decoder.finish()
                text_digests.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
                 pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = dict(docs.dtypes)[doc_id]
    return docs.select(doc_id, text).mapInArrow(
        digest, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
