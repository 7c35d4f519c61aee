"""Exact and near duplicates and boilerplate lines, against brute force over small made-up documents."""

import random
import re

import pytest

from eventflow.llm.components import connected_components
from eventflow.llm.exact_dedup import exact_duplicates
from eventflow.llm.line_dedup import boilerplate_lines, remove_boilerplate
from eventflow.llm.near_dedup import near_duplicates

SCHEMA = "doc_id bigint, text string, source string, kept string, count int"


def documents(spark, rows):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, s, "x", 7) for i, t, s in rows], SCHEMA)


def made_up_copies(seed=5, n=60):
    """Random texts with near copies of every degree, exact copies and odd texts."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(n):
        base = [rnd.choice(words) for _ in range(rnd.choice([1, 2, 3, 5, 30, 120]))]
        rows.append(" ".join(base))
        for _ in range(rnd.randint(0, 4)):
            copy = list(base)
            for _ in range(rnd.randint(0, max(1, len(base) // 12))):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            rows.append(rnd.choice([" ", "\n", " \t"]).join(copy))
    rows += ["", None, " \n ", "One two", "one TWO", "one\x1ctwo", "É é", "é É", "x " * 5000]
    rnd.shuffle(rows)
    return [(i, t, f"site{i % 3}") for i, t in enumerate(rows)]


def brute_force_components(rows, size):
    sets = {}
    for i, t, _ in rows:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if x]
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    part = {i: i for i in sets}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                part[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(spark, size):
    rows = made_up_copies()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, rows), words=size).collect()}
    assert got == brute_force_components(rows, size)


def test_near_duplicates_of_one_large_group(spark):
    rnd = random.Random(1)
    base = [f"v{i}" for i in range(200)]
    rows = []
    for i in range(300):
        copy = list(base)
        for _ in range(rnd.randint(0, 6)):
            copy[rnd.randrange(200)] = f"new{rnd.randrange(10**6)}"
        rows.append((i, " ".join(copy), "a"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, rows), words=2).collect()}
    assert got == brute_force_components(rows, 2)


def test_near_duplicates_without_ids_or_rows(spark):
    rows = [(None, "a b c d e f", "s"), (None, "a b c d e f", "s"), (4, "a b c d e f", "s"), (4, "a b c d e f", "s")]
    got = near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True)] * 2 + [(4, 4, True)] * 2
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_paths_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (300, 200), (300, 250)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 200: 200, 250: 200, 300: 200}


@pytest.mark.parametrize("digest", [None, "text_sha256"])
def test_exact_duplicates_match_grouping(spark, digest):
    rows = made_up_copies(seed=9)
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    got = exact_duplicates(documents(spark, rows), digest=digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    assert len(got) == len(rows)


def test_exact_duplicates_share_prefix_and_length(spark):
    same = "p" * 300
    got = exact_duplicates(documents(spark, [(3, same + "a", "s"), (2, same + "b", "s"), (1, same + "a", "s"), (None, "q", "s")]))
    assert sorted((r.doc_id or 0, r.keep_id or 0) for r in got.collect()) == [(0, 0), (1, 1), (2, 2), (3, 1)]


def test_boilerplate_goes_from_pages_and_stays_in_copies(spark):
    shared = "All rights reserved here."
    own = [(i, f"Own sentence number {i} of this page is long.\n{shared}\n\nMore of page {i}.", f"site{i % 12}") for i in range(24)]
    rows = [*own, (90, shared, "site1"), (91, None, "site2"), (92, "", None), (93, f"{shared}\n{'other ' * 9}", None)]
    got = {r.doc_id: r for r in remove_boilerplate(documents(spark, rows), removed="gone").collect()}
    assert got[3].text == "Own sentence number 3 of this page is long.\n\nMore of page 3." and got[3].gone == 1
    assert got[90].text == shared and got[90].gone == 0
    assert got[91].text is None and got[92].text == "" and got[93].text == "other " * 9
    assert len(got) == len(rows) and got[3].kept == "x" and got[3]["count"] == 7


def test_boilerplate_goes_from_short_pages_that_are_no_copies(spark):
    shared = [f"Boilerplate line {k} of many different sites." for k in range(3)]
    rows = [(i, f"Page {i} says this.\n{shared[i % 3]}\nand that {i}.", f"site{i // 3 % 12}") for i in range(72)]
    rows += [(90, "\n".join(["Short.", *shared]), "site1"), (91, "\n".join(["a", "b", *shared]), "site1"),
             (92, "\n".join(["a", "c", *shared]), "site2")]
    got = {r.doc_id: (r.text, r.gone) for r in remove_boilerplate(documents(spark, rows), removed="gone").collect()}
    assert got[90] == ("Short.", 3)
    assert got[91] == (rows[-2][1], 0) and got[92] == (rows[-1][1], 0)


def test_sites_needed_depend_on_the_length_of_a_line(spark):
    passage = " ".join(f"word{k}" for k in range(60))
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(90))
    rows = [(i, f"{own(i)}\nYes.", f"site{i}") for i in range(15)]
    rows += [(i, f"{own(i)}\n{passage}\nend {i}", f"site{i}") for i in (20, 21, 22)]
    got = {r.doc_id: r.text for r in remove_boilerplate(documents(spark, rows)).collect()}
    assert got[3] == rows[3][1] and got[20] == rows[15][1]
    assert got[21] == f"{own(21)}\nend 21" and got[22] == f"{own(22)}\nend 22"


@pytest.mark.parametrize("sites, found", [(9, 0), (10, 1), (11, 1), (40, 1)])
def test_lines_near_the_threshold_are_counted_exactly(spark, sites, found):
    rows = [(i, "the same line\nown " + str(i), f"site{i % sites}") for i in range(80)]
    assert boilerplate_lines(documents(spark, rows), 10).count() == found
