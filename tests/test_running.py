import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventflow.operators import running as run
from eventflow.operators.scan import ROWS_PER_BLOCK_CONF, Running, running
from tests.conftest import rows


@pytest.fixture(params=[None, "3"], ids=["one-block", "tiny-blocks"])
def blocks(spark, request):
    """Run each test with the default block size and with blocks of about three rows."""
    if request.param:
        spark.conf.set(ROWS_PER_BLOCK_CONF, request.param)
    yield
    spark.conf.unset(ROWS_PER_BLOCK_CONF)


WORDS = ["foo", "bar", "foobar", "bar", "barfoo", "foobar", "foo", "fo"]


def words(spark):
    return spark.createDataFrame([(i + 1, w) for i, w in enumerate(WORDS)], "seq long, word string")


def test_occurrence_numbers(spark, blocks):
    got = rows(run.running_count(words(spark), ["word"], ["seq"]).orderBy("seq"), "n")
    assert [g[0] for g in got] == [1, 1, 1, 2, 1, 2, 2, 1]


def test_first_seen_and_running_distinct(spark, blocks):
    first = rows(run.first_seen(words(spark), ["word"], ["seq"]).orderBy("seq"), "word")
    assert [g[0] for g in first] == ["foo", "bar", "foobar", "barfoo", "fo"]
    nums = rows(run.running_distinct(words(spark), ["word"], "seq").orderBy("n"), "word", "n")
    assert nums == [("foo", 1), ("bar", 2), ("foobar", 3), ("barfoo", 4), ("fo", 5)]


def test_sequence_numbers(spark, blocks):
    got = rows(run.sequence_rows(words(spark), ["seq"]).orderBy("seq"), "n")
    assert [g[0] for g in got] == list(range(1, 9))


def amounts(spark, values, key="foo"):
    return spark.createDataFrame([(i + 1, key, v) for i, v in enumerate(values)], "seq long, key string, value long")


def test_running_and_seeded_sums(spark, blocks):
    df = amounts(spark, [100, 1, 1, 100])
    assert [r[0] for r in rows(run.running_sum(df, ["key"], ["seq"], "value").orderBy("seq"), "total")] == \
        [100, 101, 102, 202]
    assert [r[0] for r in rows(run.running_sum_seeded(df, ["key"], ["seq"], "value").orderBy("seq"), "total")] == \
        [1, 101, 102, 202]


def test_count_windows(spark, blocks):
    df = amounts(spark, list(range(1, 8)))
    assert rows(run.count_window_tumbling(df, ["key"], ["seq"], "value", 3).orderBy("window_no"),
                "window_no", "total") == [(0, 6), (1, 15)]
    assert [r[0] for r in rows(run.count_window_sliding(df, ["key"], ["seq"], "value", 4, 2).orderBy("window_no"),
                               "total")] == [3, 10, 18]
    nums = amounts(spark, [1, 2, 3, 4, 5])
    assert rows(run.count_window_all(nums, ["seq"], "value", 2).orderBy("window_no"), "total") == [(3,), (7,)]


def test_prefix_scan_matches_brute_force_with_hot_and_null_keys(spark, blocks):
    rnd = random.Random(7)
    data = []
    for i in range(400):
        # one key holds about a third of the rows; null keys form their own group
        k = "hot" if rnd.random() < 0.35 else rnd.choice(["a", "b", "c", None, ""])
        v = rnd.choice([None, rnd.randint(-50, 50)])
        data.append((rnd.randrange(10**12) * 1000 + i, k, v))
    df = spark.createDataFrame(data, "seq long, key string, v long")
    out = running(df, ["key"], "seq", ["seq"], [
        Running("s", F.col("v"), "sum"), Running("c", F.lit(1), "count"),
        Running("mx_before", F.col("v"), "max", False), Running("mn", F.col("v"), "min")])
    got = {r.seq: (r.s, r.c, r.mx_before, r.mn) for r in out.collect()}
    state = defaultdict(lambda: [None, 0, None, None])
    expect = {}
    for seq, k, v in sorted(data):
        s, c, mx, mn = state[k]
        before_max = mx
        if v is not None:
            s = v if s is None else s + v
            mx = v if mx is None else max(mx, v)
            mn = v if mn is None else min(mn, v)
        c += 1
        state[k] = [s, c, mx, mn]
        expect[seq] = (s, c, before_max, mn)
    assert got == expect


def test_global_scan_uses_bounded_broadcast_and_no_single_partition_window(spark):
    df = amounts(spark, list(range(50)))
    plan = run.sequence_rows(df, ["seq"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
    # the per-row window is partitioned by block, never by nothing
    assert "_blk" in plan


def test_runs_of_equal_values_match_brute_force(spark, blocks):
    from eventflow.operators.scan import segment_starts
    rnd = random.Random(29)
    data = [(i * 7 + rnd.randint(0, 6), rnd.choice(["a", "a", "b", "c", None])) for i in range(300)]
    df = spark.createDataFrame(data, "seq long, v string")
    out = segment_starts(df, [], "seq", ["seq"], "v", lambda p, c: ~p.eqNullSafe(c), "seq", "run")
    got = {r.seq: r.run for r in out.collect()}
    want, start, prev = {}, None, object()
    for seq, v in sorted(data):
        if v != prev:
            start = seq
        prev = v
        want[seq] = start
    assert got == want
