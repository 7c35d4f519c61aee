"""How likely texts are under language models of their corpus.

Two models judge the same words.  The first knows how often each word occurs in
all training texts.  The second is a small causal self-attention network over
subword ids.  It knows how often each id occurs in all training texts, and its
weights are trained on all of them: in every round each task trains on its share
of the texts, and the next round starts from the mean of the tasks' weights.  It reads windows that
overlap: half of each only gives context, so every token is scored once, with
its neighbours in view.  A word's probability is the equal mix of both models', the
second one's being the product over its subwords.

Texts are split into subwords once, for training and for scoring.  A word's first
subword is the only one that starts with a space, so subwords also tell words apart.

Word counts are gathered in two exchanges.  Texts are read in chunks, and a
chunk sends each of its distinct words once, however often it occurs.  The
counts over the corpus come back to the chunks that asked for them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.words import freeing
from eventflow.session import ship_package
from eventflow.storage import drop_scratch, write_scratch

#: Positions a window scores, and the positions before them that it sees.
SCORED, CONTEXT = 16, 16
SIZE = 16
#: Output classes: the most frequent ids have one each, the rest share the last ones by frequency.
CLASSES, SHARED = 128, 16
#: Inputs told apart; rarer ids share a few.
INPUTS, OTHERS = 4096, 64
#: Words of text that a chunk holds, and distinct words that a process keeps.
CHUNK_WORDS, WORD_LIMIT = 4_000_000, 1_500_000
#: Windows in a training step, and the steps that a round makes at least, however few texts there are.
BATCH, STEPS = 128, 150
#: Step size of each training round; a text takes part in one of them, or in all if there are few texts.
RATES = (0.01, 0.006, 0.003, 0.001)
#: Pieces in which the tasks' weights are averaged.
PIECES = 16
#: How far each scored position stands behind each seen one, and the positions that it may not see.
BACK = np.arange(CONTEXT, CONTEXT + SCORED)[:, None] - np.arange(CONTEXT + SCORED)
AHEAD, BACK = BACK < 0, np.maximum(BACK, 0)
#: Where each input's numbers stand among all inputs' numbers.
CELLS = np.arange((2 + INPUTS + OTHERS) * SIZE).reshape(-1, SIZE)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def _scatter(numbers: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    h = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHashes:
    """64-bit hashes of words, from their subword ids."""

    def __init__(self, vocabulary: int):
        self._of_id = _scatter(np.arange(1, vocabulary + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self._factor = np.empty(0, dtype=np.uint64)

    def __call__(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The hash of each word; ``starts`` says where in ``ids`` words start, the first at 0."""
        if not len(starts):
            return np.empty(0, np.uint64)
        lengths = np.diff(starts, append=len(ids))
        if lengths.max() > len(self._factor):
            self._factor = np.cumprod(np.full(2 * lengths.max(), 0x9E3779B97F4A7C15, dtype=np.uint64))
        place = np.arange(len(ids)) - np.repeat(starts, lengths)
        return _scatter(np.add.reduceat(self._of_id[ids] * self._factor[place], starts))


class Subwords:
    """Subword ids of words, asking the tokenizer only for words not seen before."""

    def __init__(self, tokenizer_json: str):
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self.vocabulary = self._tokenizer.get_vocab_size()
        #: The ids that start a word; the last id ends a text and counts as a word.
        self.starts = np.zeros(self.vocabulary, dtype=bool)
        self.starts[[i for token, i in self._tokenizer.get_vocab().items() if token.startswith("\u0120")] + [self.vocabulary - 1]] = True
        self.hash_of = WordHashes(self.vocabulary)
        self.forget()

    def forget(self) -> None:
        self._row: dict[bytes, int] = {}
        self._ids: list[bytes] = []
        self._hashes: list[np.ndarray] = []

    def _encode(self, words: list[bytes]) -> None:
        """Keep the ids and hashes of new words that the tokenizer may see in one text."""
        ids = np.array(self._tokenizer.encode_batch_fast([" " + b" ".join(words).decode()], add_special_tokens=False)[0].ids, dtype=np.uint16)
        at = np.flatnonzero(self.starts[ids])
        self._hashes.append(self.hash_of(ids, at))
        data, ends = ids.tobytes(), (2 * np.append(at, len(ids))).tolist()
        self._row.update(zip(words, range(len(self._ids), len(self._ids) + len(words))))
        self._ids += [data[start:end] for start, end in zip(ends, ends[1:])]

    def rows(self, texts: list[list[bytes]]) -> list[list[int]]:
        """A number for each word, by which ``ids`` knows it."""
        row = self._row
        together, alone = [], []
        for w in {w for words in texts for w in words if w not in row}:
            # the tokenizer joins a space to other white space before it, such as U+00A0
            (together if w.isascii() or len(w.decode().split()) == 1 else alone).append(w)
        for at in range(0, len(together), 1000):
            self._encode(together[at:at + 1000])
        for w in alone:
            self._encode([w])
        return [[row[w] for w in words] for words in texts]

    def __len__(self) -> int:
        return len(self._ids)

    def ids(self, rows: list[int]) -> np.ndarray:
        """The subword ids of words that follow each other."""
        known = self._ids
        return np.frombuffer(b"".join([known[r] for r in rows]), dtype=np.uint16)

    def hashes(self) -> np.ndarray:
        """The hashes of all words kept, by their numbers."""
        return np.concatenate([np.empty(0, np.uint64), *self._hashes])


class AttentionModel:
    """One layer of causal self-attention over the last words' subwords, predicting the next subword.

    A subword's probability is that of its class times its share of the class.
    How far back a subword stands enters as a learned offset for each distance.
    ``count`` has each id's occurrences in the corpus.  ``train`` improves the weights.
    """

    def __init__(self, count: np.ndarray, seed: int = 11):
        r = np.random.default_rng(seed)
        vocabulary = len(count)
        self.end = vocabulary - 1
        order = np.argsort(-count, kind="stable")
        # inputs: 0 is no token, 1 the start of a text
        self.input_of = np.empty(vocabulary, dtype=np.int64)
        self.input_of[order[:INPUTS]] = 2 + np.arange(min(INPUTS, vocabulary))
        self.input_of[order[INPUTS:]] = 2 + INPUTS + np.arange(max(0, vocabulary - INPUTS)) % OTHERS
        self.class_of = np.empty(vocabulary, dtype=np.int64)
        own = CLASSES - SHARED
        self.class_of[order[:own]] = np.arange(own)
        mass = np.cumsum(count[order[own:]] + 0.1)
        self.class_of[order[own:]] = own + np.minimum(SHARED - 1, (SHARED * mass / mass[-1]).astype(np.int64))
        share = (count + 0.1) / np.bincount(self.class_of, count + 0.1, CLASSES)[self.class_of]
        self.log_share = np.log(share).astype(np.float32)
        d = SIZE
        self.w = {k: r.normal(0, s, shape).astype(np.float32) for k, s, shape in (
            ("embed", 0.3, (2 + INPUTS + OTHERS, d)), ("query", 0.3, (d, d)), ("key", 0.3, (d, d)), ("value", 0.3, (d, d)),
            ("self", 0.3, (d, d)), ("far", 0.01, (SCORED + CONTEXT,)), ("hidden", 0.0, (d,)), ("out", 0.1, (d, CLASSES)))}
        self.w["bias"] = np.log(np.bincount(self.class_of, count + 0.1, CLASSES) / (count + 0.1).sum()).astype(np.float32)
        self.set_weights(self.weights())

    def train(self, blocks: Iterable[list[np.ndarray]], rate: float, repeats: int = 1, seed: int = 11) -> int:
        """Train on all windows of each block of texts, ``repeats`` times; returns the number of windows."""
        r = np.random.default_rng(seed)
        row = self.weights()
        self.set_weights(row)
        mean, square, change, root = (np.zeros_like(row) for _ in range(4))
        step = trained = 0
        for texts in blocks:
            seen, wanted, there = self.windows(texts)
            classes = self.class_of[wanted]
            trained += len(seen)
            for _ in range(repeats):
                for at in np.array_split(r.permutation(len(seen)), -(-len(seen) // BATCH) or 1):
                    step += 1
                    g = self._gradients(seen[at], classes[at], there[at])
                    # in place, as the weights are many for so few windows
                    mean += np.multiply(np.subtract(g, mean, out=change), np.float32(0.1), out=change)
                    square += np.multiply(np.subtract(np.multiply(g, g, out=g), square, out=g), np.float32(0.01), out=g)
                    np.sqrt(np.multiply(square, np.float32(1 / (1 - 0.99 ** step)), out=root), out=root)
                    root += np.float32(1e-6)
                    np.divide(np.multiply(mean, np.float32(rate / (1 - 0.9 ** step)), out=change), root, out=change)
                    row -= change
        self._prepare()
        return trained

    def weights(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([self.w[k].ravel() for k in self.w])

    def set_weights(self, row: np.ndarray) -> None:
        """Use the weights in ``row``, and any later change to them."""
        ends = np.cumsum([v.size for v in self.w.values()])
        self.w = {k: part.reshape(v.shape) for (k, v), part in zip(self.w.items(), np.split(row, ends[:-1]))}
        self._prepare()

    def _prepare(self) -> None:
        """What attention needs of each input, computed once: query and own part, key and value."""
        e, w = self.w["embed"], self.w
        self._asks = np.hstack([e @ w["query"], e @ w["self"] + w["hidden"]])
        self._gives = np.hstack([e @ w["key"], e @ w["value"]])

    def windows(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs (CONTEXT + SCORED), wanted ids (SCORED), and which of these exist, for every window."""
        seen, wanted, there = [], [], []
        for ids in texts:
            n = -(-(len(ids) + 1) // SCORED)
            inputs = np.zeros(CONTEXT + n * SCORED, dtype=np.int64)
            inputs[CONTEXT] = 1
            inputs[CONTEXT + 1:CONTEXT + 1 + len(ids)] = self.input_of[ids]
            next_ids = np.full(n * SCORED, self.end, dtype=np.int64)
            next_ids[:len(ids)] = ids
            seen.append(np.lib.stride_tricks.sliding_window_view(inputs, CONTEXT + SCORED)[::SCORED])
            wanted.append(next_ids.reshape(n, SCORED))
            there.append((np.arange(n * SCORED) <= len(ids)).reshape(n, SCORED))
        if not seen:
            return (np.empty((0, CONTEXT + SCORED), np.int64), np.empty((0, SCORED), np.int64),
                    np.empty((0, SCORED), bool))
        return tuple(np.concatenate(x) for x in (seen, wanted, there))

    def _attend(self, seen: np.ndarray, q: np.ndarray, k: np.ndarray) -> np.ndarray:
        e = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
        e *= np.float32(SIZE ** -0.5)
        e += self.w["far"][BACK]
        # within these bounds exponentials and their sums are finite and above zero
        np.exp(np.clip(e, -60, 60, out=e), out=e)
        e *= ~AHEAD
        part = np.flatnonzero((seen[:, 0] == 0) | (seen[:, -1] == 0))  # only a text's first and last windows have gaps
        e[part] *= (seen[part] != 0)[:, None, :]
        e /= (e.reshape(-1, CONTEXT + SCORED) @ np.ones(CONTEXT + SCORED, dtype=np.float32)).reshape(*e.shape[:2], 1)
        return e

    def score(self, texts: list[np.ndarray], block: int = 128) -> np.ndarray:
        """Log10 probability of every id, the texts one after the other, each with its end."""
        seen, wanted, there = self.windows(texts)
        out, ones = [], np.ones(CLASSES, dtype=np.float32)
        for at in range(0, len(seen), block):
            x, y = seen[at:at + block], wanted[at:at + block]
            asks, gives = self._asks.take(x[:, CONTEXT:], axis=0), self._gives.take(x, axis=0)
            a = self._attend(x, asks[..., :SIZE], gives[..., :SIZE])
            hidden = np.tanh(asks[..., SIZE:] + a @ gives[..., SIZE:]).reshape(-1, SIZE)
            logits = hidden @ self.w["out"]
            logits += self.w["bias"]
            chosen = logits[np.arange(len(logits)), self.class_of[y].ravel()]
            # hidden units lie between -1 and 1, so logits are small enough for a plain sum of exponentials
            np.exp(logits, out=logits)
            log_p = (chosen - np.log(logits @ ones)).reshape(y.shape) + self.log_share[y]
            out.append(log_p[there[at:at + block]])
        return np.concatenate(out or [np.empty(0)]) / np.log(10)

    def _gradients(self, x: np.ndarray, classes: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Gradients of the mean log loss over the windows' scored positions, in the order of ``weights``."""
        w, n = self.w, len(x)
        flat = lambda m: m.reshape(-1, m.shape[-1])
        asking, giving = np.hstack([w["query"], w["self"]]), np.hstack([w["key"], w["value"]])
        e_all = w["embed"].take(x, axis=0)
        e_last = np.ascontiguousarray(e_all[:, CONTEXT:])
        asks, gives = (flat(e_last) @ asking).reshape(n, SCORED, -1), (flat(e_all) @ giving).reshape(n, CONTEXT + SCORED, -1)
        q, k, v = asks[..., :SIZE], gives[..., :SIZE], gives[..., SIZE:]
        a = self._attend(x, q, k)
        mixed = a @ v
        hidden = flat(np.tanh(asks[..., SIZE:] + mixed + w["hidden"]))
        p = hidden @ w["out"]
        p += w["bias"]
        np.exp(p, out=p)
        share = (there.ravel() / there.sum()).astype(np.float32)
        p *= (share / (p @ np.ones(CLASSES, dtype=np.float32)))[:, None]
        p[np.arange(len(p)), classes.ravel()] -= share
        d_hidden = ((p @ w["out"].T) * (1 - hidden * hidden)).reshape(mixed.shape)
        d_e = d_hidden @ np.ascontiguousarray(v.transpose(0, 2, 1))
        d_e -= (d_hidden * mixed).sum(axis=2, keepdims=True)
        d_e *= a
        scale = np.float32(SIZE ** -0.5)
        d_asks = flat(np.concatenate([d_e @ k * scale, d_hidden], axis=2))
        d_gives = flat(np.concatenate([d_e.transpose(0, 2, 1) @ q * scale, a.transpose(0, 2, 1) @ d_hidden], axis=2))
        d_embed = (d_gives @ giving.T).reshape(e_all.shape)
        d_embed[:, CONTEXT:] += (d_asks @ asking.T).reshape(e_last.shape)
        of_asking, of_giving = flat(e_last).T @ d_asks, flat(e_all).T @ d_gives
        cells = CELLS.take(x, axis=0).ravel()
        g = {"embed": np.bincount(cells, d_embed.ravel(), w["embed"].size), "query": of_asking[:, :SIZE], "self": of_asking[:, SIZE:],
             "key": of_giving[:, :SIZE], "value": of_giving[:, SIZE:], "hidden": flat(d_hidden).sum(axis=0),
             "far": np.bincount(BACK.ravel(), d_e.sum(axis=0).ravel(), SCORED + CONTEXT), "out": (p.T @ hidden).T, "bias": np.ones(len(p), dtype=np.float32) @ p}
        return np.concatenate([g[k].ravel() for k in w], dtype=np.float32, casting="same_kind")


def encode_subwords(docs: DataFrame, tokenizer_json: str, texts: int = 500, text: str = "text", doc_id: str = "doc_id",
                    trains: Column | None = None) -> DataFrame:
    """Each text's subword ids as 16-bit numbers in ``ids``, and in ``round`` the training round that reads it.

    ``trains`` marks the training texts; without it all are.  After the texts of
    each ``chunk`` comes a row without ``ids`` for all of them: the hashes of
    their distinct words, and the words' ``times`` in training texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(tokenizer_json)
    kind = dict(docs.dtypes)[doc_id]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(held.value)
        end = subwords.hash_of(np.array([subwords.vocabulary - 1]), np.array([0]))
        task = TaskContext.get()
        chunk = task.partitionId() << 32 if task else 0
        size, ends, times, id_type = 0, 0, np.empty(0, np.int64), None
        names = ["chunk", "doc_id", "trains", "round", "ids", "hashes", "times"]

        def close() -> pa.RecordBatch:
            numbers = (np.append(subwords.hashes(), end).view(np.int64), np.append(times, ends))
            return pa.RecordBatch.from_arrays(
                [pa.array([chunk], pa.int64()), pa.nulls(1, id_type), pa.nulls(1, pa.bool_()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.binary()),
                 *(pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), pa.array(n, pa.int64())) for n in numbers)], names=names)

        for batch in batches:
            id_type = batch.schema.field(1).type
            for at in range(0, batch.num_rows, texts):
                part = batch.slice(at, texts)
                n = part.num_rows
                rows = subwords.rows([words_of(t) for t in part.column(0).to_pylist()])
                training = [r for r, t in zip(rows, part.column(2).to_pylist()) if t]
                found = np.bincount(np.array([w for r in training for w in r], dtype=np.int64), minlength=len(subwords))
                found[:len(times)] += times
                times, ends, size = found, ends + len(training), size + sum(map(len, rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, chunk), pa.int64()), part.column(1), part.column(2), part.column(3),
                     pa.array([subwords.ids(r).tobytes() for r in rows], pa.binary()),
                     pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int64()))], names=names)
                if size >= CHUNK_WORDS or len(subwords) > WORD_LIMIT:
                    yield close()
                    subwords.forget()
                    chunk, size, ends, times = chunk + 1, 0, 0, np.empty(0, np.int64)
        if id_type is not None:
            yield close()

    turn = F.pmod(F.xxhash64(doc_id, text), F.lit(len(RATES))).cast("int")
    marked = F.lit(True) if trains is None else F.coalesce(trains, F.lit(False))
    return docs.select(text, doc_id, marked.alias("trains"), turn.alias("round")).mapInArrow(
        freeing(encode), f"chunk bigint, doc_id {kind}, trains boolean, round int, ids binary, hashes array<bigint>, times array<bigint>")


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(ids, dtype=np.uint16) for ids in batch.column(0).to_pylist()]


def count_subwords(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each subword id occurs in all texts; every text ends with the last id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.concatenate([*_texts(batch), np.empty(0, np.uint16)]), minlength=vocabulary)
            total[-1] += batch.num_rows
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], names=["id", "n"])

    found = encoded.select("ids").mapInArrow(freeing(count), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(vocabulary, dtype=np.int64)
    total[found["id"].to_numpy()] = found["n"].to_numpy()
    return total


def train_round(encoded: DataFrame, model: AttentionModel, rate: float, repeats: int = 1) -> None:
    """Train ``model`` on all texts of ``encoded``: each task on its own, then the mean by their windows."""
    held = encoded.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(held.value)
        blocks = (_texts(batch.slice(at, 500)) for batch in batches for at in range(0, batch.num_rows, 500))
        trained = own.train(blocks, rate, repeats, TaskContext.get().partitionId())
        if trained:
            pieces = [p.tobytes() for p in np.array_split(own.weights(), PIECES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([trained] * PIECES, pa.int64()),
                                              pa.array(pieces, pa.binary())], names=["piece", "windows", "weights"])

    def average(found: pa.Table) -> pa.Table:
        rows = [np.frombuffer(w, dtype=np.float32) for w in found["weights"].to_pylist()]
        mean = np.average(rows, axis=0, weights=found["windows"].to_numpy()).astype(np.float32)
        return pa.table({"piece": found["piece"].slice(0, 1), "weights": pa.array([mean.tobytes()], pa.binary())})

    means = (encoded.select("ids").mapInArrow(freeing(train), "piece int, windows bigint, weights binary")
             .groupBy("piece").applyInArrow(average, "piece int, weights binary").collect())
    if means:
        model.set_weights(np.frombuffer(b"".join(m.weights for m in sorted(means)), dtype=np.float32))


def train_attention(docs: DataFrame, tokenizer_json: str, texts: int = 500, text: str = "text", doc_id: str = "doc_id",
                    encoded: DataFrame | None = None) -> AttentionModel:
    """Train a model on all subwords of all texts; ``texts`` of them are encoded at once.

    ``encoded`` is a written table from ``encode_subwords``, if there is one, whose training texts are ``docs``.
    """
    path = None
    if encoded is None:
        encoded, path = write_scratch(encode_subwords(docs, tokenizer_json, texts, text, doc_id), "subwords")
    encoded = encoded.where("ids is not null and trains")
    count = count_subwords(encoded, Subwords(tokenizer_json).vocabulary)
    model = AttentionModel(count)
    steps = max(1, int(count.sum()) // (SCORED * BATCH))
    for number, rate in enumerate(RATES):
        if steps < STEPS * len(RATES):  # few texts: each round reads all of them, as often as it takes
            train_round(encoded.coalesce(1), model, rate, -(-STEPS // steps))
        else:
            tasks = steps // len(RATES) // STEPS
            train_round(encoded.where(F.col("round") == number).coalesce(tasks), model, rate)
    if path:
        drop_scratch(path)
    return model


def score_documents(docs: DataFrame, trains: Column, model: AttentionModel, tokenizer_json: str, doc_id: str = "doc_id",
                    text: str = "text", encoded: DataFrame | None = None) -> DataFrame:
    """Score each whole text by both models; one row for each row of ``docs``.

    ``trains`` marks the texts whose words are counted.  Columns: ``doc_id``,
    ``trains``, ``n_tokens`` (words and one end), ``n_known`` (those that occur
    in training texts), ``train_tokens`` (all tokens there), ``base_score``
    (log10 probability by word counts, with one added to each), ``score``
    (the same by the mix of both models).  A null text is an end alone.
    ``encoded`` is a written table from ``encode_subwords`` for the same texts
    and ``trains``, if there is one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = dict(docs.dtypes)[doc_id]
    if encoded is None:
        encoded, _ = write_scratch(encode_subwords(docs, tokenizer_json, text=text, doc_id=doc_id, trains=trains), "subwords")
    held = spark.sparkContext.broadcast(pickle.dumps((model, Subwords(tokenizer_json).starts)))
    each = (encoded.where("hashes is not null").select("chunk", F.explode(F.arrays_zip("hashes", "times")).alias("w"))
            .select("chunk", F.col("w.hashes").alias("word"), F.col("w.times").alias("times")))
    same = Window.partitionBy("word")
    counted, _ = write_scratch(each.select("chunk", "word", "times", F.sum("times").over(same).alias("c"),
                                           F.min("chunk").over(same).alias("first")), "word-counts")
    totals = counted.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("n"),
                         F.count_if((F.col("first") == F.col("chunk")) & (F.col("c") > 0)).alias("v")).first()
    n, v = totals["n"], totals["v"]

    def add_up(texts: pa.Table, counts: pa.Table) -> pa.Table:
        own, starts = pickle.loads(held.value)
        hash_of, end = WordHashes(len(starts)), np.array([own.end], dtype=np.uint16)
        words = counts["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        words, c = words[order], counts["c"].to_numpy()[order]
        parts = []
        for at in range(0, len(texts), 200):
            ids = [np.frombuffer(i, dtype=np.uint16) for i in texts["ids"].slice(at, 200).to_pylist()]
            joined = np.concatenate([x for i in ids for x in (i, end)])
            first = np.flatnonzero(starts[joined])
            times = c[np.searchsorted(words, hash_of(joined, first))]
            by_count = np.log(times + 1.0) - np.log(n + v + 1.0)
            by_model = np.add.reduceat(own.score(ids), first) * np.log(10)
            # the words of each text, up to its end
            text_at = np.searchsorted(first, np.cumsum([0] + [len(i) + 1 for i in ids[:-1]]))
            parts.append([np.diff(text_at, append=len(first)), np.add.reduceat((times > 0).astype(np.int64), text_at),
                          np.add.reduceat(by_count, text_at) / np.log(10),
                          np.add.reduceat(np.logaddexp(by_count, by_model) - np.log(2), text_at) / np.log(10)])
        n_tokens, n_known, base, mixed = (np.concatenate(p) for p in zip(*parts)) if parts else [np.empty(0)] * 4
        return pa.table({
            "doc_id": texts["doc_id"], "trains": texts["trains"], "n_tokens": pa.array(n_tokens, pa.int64()),
            "n_known": pa.array(n_known, pa.int64()), "train_tokens": pa.array([n] * len(texts), pa.int64()),
            "base_score": pa.array(base, pa.float64()), "score": pa.array(mixed, pa.float64())})

    texts = encoded.where("ids is not null").select("chunk", "doc_id", "trains", "ids")
    return texts.groupBy("chunk").cogroup(counted.select("chunk", "word", "c").groupBy("chunk")).applyInArrow(
        add_up, f"doc_id {kind}, trains boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
