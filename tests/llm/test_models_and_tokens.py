"""Tokenizing, packing, credentials, search and the trained models, on small made-up rows."""

import math
import random
import re
import sys
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import functions as F

from eventflow.llm.bpe import SPLIT_PATTERN, Encoder, Utf8Decoder, encode_documents, parse_ranks
from eventflow.llm.credentials import find_credentials, mask_credentials
from eventflow.llm.language import label_languages, train_languages
from eventflow.llm.lm import Subwords, encode_subwords, score_documents, train_attention, words_of
from eventflow.llm.neighbours import nearest_neighbours
from eventflow.llm.packing import WordTokenizer, pack_documents, tokenizer_of
from eventflow.llm.queries import text_likelihoods, tokenizer_file
from eventflow.llm.toxicity import score_texts, train_toxicity
from eventflow.llm.words import TABLES, freeing

ODD = ["", None, " ", "  a  b ", "\n\nx\t", "café 中文 \U0001f389!", "it's 'll", "\x1c a\x85b", "a" * 3000, "<|endoftext|> x"]
SCHEMA = "doc_id bigint, text string, source string"


def texts_of(n, seed=0):
    rnd = random.Random(seed)
    parts = ["th", "e", "ing", " ", " ", "  ", "\n", "é", "12", "'s", "AA", "==", ".", "tion"]
    return ODD + ["".join(rnd.choices(parts, k=rnd.randint(1, 60))) for _ in range(n)]


def test_encoding_equals_plain_merging_and_decodes_back(spark):
    data = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = parse_ranks(data)
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, decoder = Encoder(ranks), Utf8Decoder({i: b for b, i in ranks.items()})
    for t in texts_of(2000):
        ids = encoder.encode(t or "").tolist()
        assert ids == known.encode_ordinary(t or "")
        assert "".join(decoder.feed([i]) for i in ids) + decoder.finish() == (t or "")
    assert decoder.feed([ranks[b"\xe4"], ranks[b"\xb8"], ranks[b"a"]]) == "�a"
    got = encode_documents(spark.createDataFrame([(1, "the ing", "s"), (2, None, "s")], SCHEMA), data).collect()
    assert {r.doc_id: r.token_ids for r in got} == {1: known.encode_ordinary("the ing"), 2: []}


def test_new_words_take_few_steps():
    data = tokenizer_file("byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(data), special_tokens={})
    encoder, calls = Encoder(parse_ranks(data)), []
    rnd = random.Random(4)
    text = " ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyzéñß", k=rnd.randint(4, 12))) for _ in range(3000))
    sys.setprofile(lambda frame, event, arg: calls.append(1) if event == "call" else None)
    try:
        ids = encoder.encode(text).tolist()
    finally:
        sys.setprofile(None)
    assert ids == known.encode_ordinary(text)
    assert len(calls) < 5 * len(ids)
    assert encoder.encode("a" * 100_000 + "b").tolist() == known.encode_ordinary("a" * 100_000 + "b")


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer
    content = tokenizer_file("byte_bpe_50k.json").decode()
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    rows = [(i, t, "s") for i, t in enumerate(texts_of(300) + ["word and more " * 2000])]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA), content).collect()
    by_doc, by_window = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_window.setdefault(p.sequence_id, []).append(p)
    for i, t, _ in rows:
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.tokens for p in own), dtype="<u4").tolist()
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
    for own in by_window.values():
        own.sort(key=lambda p: p.offset)
        size = sum(p.length for p in own)
        assert size == own[0].window <= 1024 and size & (size - 1) == 0
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
    assert pack_documents(spark.createDataFrame([], SCHEMA), content).count() == 0


def test_known_words_take_little_memory():
    tokenizer = WordTokenizer(tokenizer_file("byte_bpe_50k.json").decode())
    texts = [" ".join(f"w{i}x" for i in range(at, at + 1000)) for at in range(0, 60_000, 1000)]
    tracemalloc.start()
    try:
        first = tokenizer.encode(texts)[7].tolist()
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 100 * 60_000
    assert tokenizer.encode(texts[7:8] + ["w7001x new"])[0].tolist() == first


def test_tasks_drop_the_tables_of_other_steps():
    tokenizer = tokenizer_of(tokenizer_file("byte_bpe_50k.json").decode())
    # as Spark sends tasks to its workers
    sent = lambda **kept: cloudpickle.loads(cloudpickle.dumps(freeing(lambda batches: batches, **kept)))
    assert list(sent(keeps="packing")([1])) == [1]
    assert tokenizer_of(tokenizer_file("byte_bpe_50k.json").decode()) is tokenizer
    assert list(sent()([1])) == [1]
    assert not TABLES


def test_credentials_of_one_owner_are_live(spark):
    # made-up values in the shape of credentials
    example, own, lone = "hunter2hunter2", "s3cretValue99", "aB3dE5fG7hJ9kL1mN3pQ5r"
    rows = [(i, f"see Password = '{example}' ok", f"site{i}") for i in range(5)]
    rows += [(10, f"token:{own} and {lone} end", "site1"), (11, "secret=short AKIA" + "A1" * 8 + " " + "0f" * 16, None), (12, None, "x")]
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.spans] for r in find_credentials(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0] == [("assign", 4, 30, False)]
    assert got[10] == [("assign", 0, 19, True), ("lone", 24, 46, True)]
    assert got[11] == [("access", 13, 33, True), ("hex", 34, 66, True)] and got[12] == []
    masked = {r.doc_id: r.text for r in mask_credentials(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert masked[10] == "[credential] and [credential] end" and example in masked[0] and masked[12] is None


def test_neighbours_match_brute_force(spark):
    r = np.random.default_rng(4)
    v = r.normal(size=(600, 16)).astype(np.float32)
    v[100:140] = v[100]
    rows = [(i, [float(x) for x in own]) for i, own in enumerate(v)] + [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [1.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {}
    for x in nearest_neighbours(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append(x.vec_id)
    d = v.astype(float)
    d /= np.linalg.norm(d, axis=1)[:, None]
    hits = []
    for q in range(0, 600, 50):
        score = np.round(d @ d[q], 12)
        score[q] = -9
        hits.append(len(set(np.lexsort((np.arange(600), -score))[:5]) & set(got[q])) / 5)
    assert got[100] == [101, 102, 103, 104, 105]
    assert set(got) == set(range(0, 600, 50)) and np.mean(hits) >= 0.9


def test_neighbours_of_each_length(spark):
    rows = [(i, [float(i % 7 + 1), float(i % 5), 1.0][:2 + i % 2]) for i in range(30)] + [(30, [1.0]), (31, None), (32, [])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    want = {}
    for i, v in rows[:30:10] + rows[1:30:10]:
        near = sorted((-round(cosine(v, w), 9), j) for j, w in rows[:30] if j != i and len(w) == len(v))
        want[i] = [x for x, _ in near[:5]]
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 10 < 2).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(-round(r.score, 9))
    assert got == want


def test_neighbours_beside_a_large_group_of_near_copies(spark):
    r = np.random.default_rng(8)
    v = r.normal(size=(2000, 64))
    v = np.concatenate([v, v[7] + 0.05 * r.normal(size=(1000, 64))])
    df = spark.createDataFrame([(i, own.tolist()) for i, own in enumerate(v)], "vec_id bigint, embedding array<double>")
    got = {}
    for x in nearest_neighbours(df, F.col("vec_id") % 25 == 0).collect():
        got.setdefault(x.query_id, set()).add(x.vec_id)
    v /= np.linalg.norm(v, axis=1)[:, None]
    hits = {q: len(set(np.argsort(-(v @ v[q]))[:6]) - {q} & got[q]) / 5 for q in range(0, 3000, 25)}
    assert np.mean([h for q, h in hits.items() if q < 2000]) >= 0.9
    assert np.mean([h for q, h in hits.items() if q >= 2000]) >= 0.9


def test_languages_and_mixed_spans(spark):
    rnd = random.Random(2)
    stems = {"aa": ["kola", "miru", "tanek", "polo"], "bb": ["schw", "ungen", "fricht", "zurst"], "cc": ["мир", "дом"]}
    say = lambda lang, n: " ".join(rnd.choice(stems[lang]) + rnd.choice(stems[lang]) for _ in range(n))
    rows = [(i, say(lang, 40), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20)] + [(90, None, "aa"), (91, "x", None)]
    model = train_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    test = [(0, say("aa", 20) + " " + say("bb", 20)), (1, say("cc", 9)), (2, None), (3, "12 !!")]
    got = {r.doc_id: [(s.lang, s.words) for s in r.lang_spans] for r in label_languages(spark.createDataFrame(test, "doc_id bigint, text string"), model).collect()}
    assert got[0] == [("aa", 20), ("bb", 20)] and got[1] == [("cc", 9)] and got[2] == []


def test_toxicity_on_held_out_texts(spark):
    rnd = random.Random(3)
    words = [a + b for a in "bdfgklmn" for b in ("aru", "eno", "isto", "ulan", "oke")]
    # made-up insults
    rows = [(i, " ".join(rnd.choices(words, k=60) + ([rnd.choice(["grobzak", "grobzaks"])] if i % 2 else []) + rnd.choices(words, k=20)), i % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scored = score_texts(df.unionByName(spark.createDataFrame([(999, None, None)], df.schema)), train_toxicity(df.where("doc_id < 200"), df.select("doc_id", "toxic"))).collect()
    held = [r for r in scored if 200 <= r.doc_id < 300]
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in held]) >= 0.95
    assert [r.score for r in scored if r.doc_id == 999] == [0.0]


def test_likelihoods_match_plain_counts(spark):
    rows = [(i, t, "s") for i, t in enumerate(texts_of(150, 5))]
    df, content = spark.createDataFrame(rows, SCHEMA), tokenizer_file("byte_bpe_50k.json").decode()
    trains = F.col("doc_id") % 3 != 0
    got = {r.doc_id: r for r in score_documents(df, trains, train_attention(df.where(trains), content), content).collect()}
    words = {i: [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [None] for i, t, _ in rows}
    count = {}
    for i, own in words.items():
        for w in own if i % 3 else []:
            count[w] = count.get(w, 0) + 1
    n, v = sum(count.values()), len(count)
    for i, own in words.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in count for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((count.get(w, 0) + 1) / (n + v + 1)) for w in own))
        assert r.score <= 0


def test_likelihood_tasks_drop_the_tables_of_other_steps(spark, monkeypatch):
    df, tasks = spark.createDataFrame([(1, "the thing", "s")], SCHEMA), []
    given = type(df).mapInArrow
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, task, schema: tasks.append(task) or given(self, task, schema))
    encode_subwords(df, tokenizer_file("byte_bpe_50k.json").decode())
    TABLES["shingles"] = {b"thing": 1}
    assert list(tasks[0](iter([]))) == [] and not TABLES


def test_likelihoods_split_texts_into_subwords_once(spark, monkeypatch, tmp_path):
    rows = [(i, t, "s") for i, t in enumerate(texts_of(20, 6))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    kind, reading = type(spark.range(1)), []
    given = kind.mapInArrow
    monkeypatch.setattr(kind, "mapInArrow",
                        lambda self, task, schema: reading.append("text" in self.columns) or given(self, task, schema))
    assert text_likelihoods(spark, str(tmp_path)).count() == len(rows)
    assert sum(reading) == 1


def test_subwords_of_words_encoded_together():
    subwords = Subwords(tokenizer_file("byte_bpe_50k.json").decode())
    texts = [words_of(t) for t in [*texts_of(500, 7), "\u00a0 a\u00a0 b\u3000c \u2003\u2003 d", "\u0120x \u0120"]]
    rows = subwords.rows(texts)
    for words, own in zip(texts, rows):
        alone = [subwords._tokenizer.encode(" " + w.decode(), add_special_tokens=False).ids for w in words]
        assert [subwords.ids([r]).tolist() for r in own] == alone
    assert len(set(subwords.hashes().tolist())) == len(subwords) == len({w for words in texts for w in words})


def test_subwords_outside_the_sample_have_their_frequency(spark):
    content = tokenizer_file("byte_bpe_50k.json").decode()
    rows = [(i, "the thing", "s") for i in range(20)] + [(90, "zebra " * 3000, "s")]
    model = train_attention(spark.createDataFrame(rows, SCHEMA), content, texts=5)
    subwords = Subwords(content)
    often, never = (subwords.ids(subwords.rows([[w]])[0])[0] for w in (b"zebra", b"quantum"))
    share = lambda i: model.log_share[i] + model.w["bias"][model.class_of[i]]
    assert model.class_of[often] == 0 and share(often) > share(never) + 5


def test_attention_learns_from_every_text(spark):
    """One of many texts says what follows two words."""
    content = tokenizer_file("byte_bpe_50k.json").decode()
    rows = [(i, "quantum zebra table " * 600 if i == 7 else "table zebra thing quantum " * 2, "s") for i in range(3000)]
    model = train_attention(spark.createDataFrame(rows, SCHEMA), content, texts=5)
    subwords = Subwords(content)
    encode = lambda text: subwords.ids(subwords.rows([text.encode().split()])[0])
    scores = model.score([encode("quantum zebra table " * 3 + "quantum zebra")])
    assert scores[-1 - len(encode("zebra")):-1].sum() > -0.3
