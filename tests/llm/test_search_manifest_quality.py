"""Lexical search, the Merkle manifest and quality rules, against plain versions over small made-up documents."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventflow.llm import search
from eventflow.llm.manifest import build_manifest, fold
from eventflow.llm.quality import judge_quality, measure
from eventflow.llm.search import search_texts

#: The further columns have names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, source string, n int, _tree string, leaf string, rank int, kept string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, "x", "y", 2, "z") for i, t, s in rows], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(n=150, seed=3):
    rnd = random.Random(seed)
    words = ["the", "The", "of", "été", "naïve", "x1", "日本", "a\xa0b", "end.", "re-use"] + [f"w{i}" for i in range(60)]
    texts = [rnd.choice([" ", "\n", ", ", "  "]).join(rnd.choices(words, k=rnd.choice([1, 4, 40, 200]))) for _ in range(n)]
    return texts + ["", None, " \n", "...", texts[0], texts[0], "w1 " * 3000]


TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs, items, k):
    counts = [(i, Counter(TERM.findall(lower(t)))) for i, t, _ in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    terms_of = {}
    for item, text in items:
        terms_of.setdefault(item, set()).update(TERM.findall(lower(text)))
    found = []
    for item, terms in terms_of.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if t in c)
            if score and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("max_pairs", [200_000, 3])
def test_search_matches_plain_version(spark, monkeypatch, max_pairs):
    """Also when the items take several automata, and a task adds up few scores at a time."""
    monkeypatch.setattr(search, "MAX_PAIRS", max_pairs)
    docs = [(i, t, "s") for i, t in enumerate(made_up_texts())] + [(3, "w3 w4", "s"), (None, "w5 w5", "s")]
    items = [(1, "The W3, w4!"), (2, "été 日本 w59"), (3, ""), (4, None), (5, "absent"), (1, "w7")]
    got = search_texts(documents(spark, docs), spark.createDataFrame(items, "item_id int, text string"), k=4)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, 4)


def test_search_of_empty_tables(spark):
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search_texts(documents(spark, []), items).count() == 0
    assert search_texts(documents(spark, [(1, "a", "s")]), items.limit(0)).count() == 0


def plain_tree(nodes):
    """The levels below the top node, and that node."""
    levels = []
    while len(nodes) > 1:
        levels.append(nodes)
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return levels, nodes[0]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def beside(levels, i):
    for level in levels:
        run = i // 16 * 16
        yield i % 16, "".join(level[run:i] + level[i + 1:run + 16])
        i //= 16


def test_manifest_matches_plain_tree(spark):
    """One group needs a second superblock, whose lone leaf is hashed at each level."""
    rows = [(i, f"T{i}", "big") for i in range(4097)] + [(i, "é", f"g{i % 20}") for i in range(5000, 5040)]
    rows += [(1, None, None), (None, "N", "small"), (7, "twice", "small"), (7, "twice", "small"), (2, "", "")]
    docs = documents(spark, rows)
    found = build_manifest(docs, ["doc_id", "text"], found={"text": F.lower("text")}, proofs=True)
    got = sorted(((r.doc_id is not None, r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found.collect()), key=str)

    leaf = lambda i, t: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, t)))
    groups = {}
    for i, t, s in rows:
        groups.setdefault(s, []).append(((i is not None, i or 0), leaf(i, t), i, t))
    names = sorted(groups, key=lambda s: (s is not None, s or ""))
    trees = {s: plain_tree([x[1] for x in sorted(groups[s])]) for s in names}
    top, root = plain_tree([trees[s][1] for s in names])
    expected = []
    for place, s in enumerate(names):
        for k, (_, own, i, t) in enumerate(sorted(groups[s])):
            path = [*beside(trees[s][0], k), *beside(top, place)]
            expected.append((i is not None, i, own, trees[s][1], root, digest("".join(x for _, x in path)), t is None or t == t.lower()))
    assert got == sorted(expected, key=str)
    one = found.where("doc_id = 4096").first()
    assert fold(one.leaf, one.places, one.siblings) == one.root != one.folded_root


def test_manifest_of_one_row_and_of_none(spark):
    one = build_manifest(documents(spark, [(1, "a", "s")]), ["text"]).first()
    assert one.leaf == one.subroot == one.root == one.folded_root == digest("1:a") and one.proof_sha256 == digest("")
    assert build_manifest(documents(spark, []), ["text"]).count() == 0


def test_measures_match_plain_versions():
    for text in [*made_up_texts(40), "a b c a b c a", "x\x1fy <b> #1\n\n a \n a \na\n", "a a a a"]:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, r in enumerate(zip(words, words[1:], words[2:])) if runs[r] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert measure(text.encode())[0] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                             len(lines) - len(set(lines)), len(repeated))


def test_common_lines_go_and_depleted_documents_are_rejected(spark):
    line = lambda seed, n: " ".join(f"{seed}x{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(n))
    rows = [(i, f"{line('own' + chr(97 + i), 60)}\nHome | Page {i}\n", "site") for i in range(8)]
    rows += [(20 + i, f"{line('menu', 60)}\nsee {line('p' + chr(97 + i), 2)}", "site") for i in range(8)]  # little but a menu
    rows += [(40, f"{line('menu', 60)}\nsee", "other"), (41, f"{line('menu', 60)}\nsee", None)]  # common elsewhere only
    rows += [(50 + i, line("copied", 60), "site") for i in range(8)]  # one text, however many copies
    rows += [(60, "short", "site"), (61, None, "site"), (62, "", None), (63, "same words here " * 30, "site")]
    got = {r.doc_id: r for r in judge_quality(documents(spark, rows), max_texts=5, cleaned="clean").collect()}
    assert len(got) == len(rows)
    assert sum(got[i].words_left == 60 for i in range(8)) == 7 and all(got[i].kept for i in range(8))
    assert {got[i].clean for i in range(8)} >= {line("own" + chr(97 + i), 60) + "\n" for i in range(8) if got[i].words_left == 60}
    assert sum(got[20 + i].kept for i in range(8)) == 1  # the one text that keeps the menu
    assert all(got[i].kept and got[i].clean == t for i, t, _ in rows if 40 <= i < 60)
    assert all(got[i].base_failed and not got[i].kept for i in (60, 61, 62, 63)) and got[61].clean is None
    assert judge_quality(documents(spark, [])).count() == 0
