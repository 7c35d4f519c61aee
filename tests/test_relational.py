import random

from pyspark.sql import functions as F
from eventflow.operators import relational as rel
from tests.conftest import rows


def test_broadcast_set_keeps_row_count_and_sorts(spark):
    df = spark.createDataFrame([("a",), ("b",)], "value string")
    side = spark.createDataFrame([(3,), (1,), (2,), (2,), (None,)], "n int")
    got = rows(rel.with_broadcast_set(df, side, "n", "side").orderBy("value"))
    assert got == [("a", [1, 2, 3]), ("b", [1, 2, 3])]
    empty = side.where("false")
    assert rows(rel.with_broadcast_set(df, empty, "n", "side").orderBy("value"), "side") == [([],), ([],)]


def test_broadcast_set_refuses_an_oversized_side(spark):
    df = spark.createDataFrame([("a",)], "value string")
    side = spark.range(20).select(F.col("id").alias("n"))
    try:
        rel.with_broadcast_set(df, side, "n", "side", max_bytes=100).collect()
    except Exception as e:
        assert "side set larger" in str(e)
    else:
        raise AssertionError("oversized side set was broadcast")


def test_expect_values(spark):
    exp = spark.createDataFrame([(v,) for v in ["First", "Second", "FirstHello", "Firstworld"]], "value string")
    seen = spark.createDataFrame([(v,) for v in ["First", "Second", "FirstHello", "Firstworld", "First"]], "v string")
    assert rel.expect_values(seen, "v", exp).count() == 0
    odd = spark.createDataFrame([("First",), ("first",), (None,)], "v string")
    got = sorted(rows(rel.expect_values(odd, "v", exp)))
    assert got == [("FirstHello", "missing"), ("Firstworld", "missing"), ("Second", "missing"), ("first", "unexpected")]


def test_filters_recode_sort_top_and_first_match(spark):
    people = spark.createDataFrame([("Alice", 25), ("Bob", 32), ("Charlie", 32)], "name string, age int")
    assert [r[0] for r in rows(rel.filter_rows(people, F.col("age") > 25).orderBy("name"), "name")] == ["Bob", "Charlie"]
    assert rows(rel.filter_rows(people, F.col("age") > 25, F.col("name") == "Bob"), "name") == [("Bob",)]
    rec = people.select(rel.recode(None, [(F.col("age") > 30, "old"), (F.col("age") > 20, "young")], "none"))
    assert [r[0] for r in rec.collect()] == ["young", "old", "old"]
    nums = spark.createDataFrame([(v,) for v in [4, 5, 3, 1, 8, 6, 0, 3]], "value int")
    assert [r[0] for r in rows(rel.sort_rows(nums, ["value"]))] == [0, 1, 3, 3, 4, 5, 6, 8]
    oldest = spark.createDataFrame([(1, "li", 27), (2, "zhang", 29), (3, "wang", 29)], "seq long, name string, age int")
    assert rows(rel.top_row(oldest, "age", "seq"), "name") == [("wang",)]
    nm = spark.createDataFrame([(1, 1, "1"), (2, 2, "2")], "seq long, n int, text string")
    assert rows(rel.first_match(nm, F.col("n") > 3, "n", "seq", 0), "value") == [(0,)]
    assert rows(rel.first_match(nm, F.col("n") > 1, "n", "seq", 0), "value") == [(2,)]


def test_total_and_row_metric(spark):
    r = spark.range(1, 10001).select(F.col("id").alias("value"))
    assert rows(rel.total(r, "value")) == [(50005000,)]
    observed, obs = rel.count_rows(r, "rows")
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get["rows"] == 10000


def test_exact_quantiles_match_ranks(spark):
    rnd = random.Random(11)
    data = [(rnd.choice(["a", "b"]), rnd.randint(-5, 200)) for _ in range(777)]
    df = spark.createDataFrame(data, "k string, v long")
    got = {r.k: (r.rows, r.p50, r.p95, r.p99) for r in
           rel.exact_quantiles(df, ["k"], "v", {"p50": 0.5, "p95": 0.95, "p99": 0.99}).collect()}
    import math
    for k in ("a", "b"):
        vs = sorted(v for kk, v in data if kk == k)
        n = len(vs)
        want = tuple(vs[math.ceil(q * n) - 1] for q in (0.5, 0.95, 0.99))
        assert got[k] == (n, *want)
