"""Lines, numbers and JSON at the edges of what is accepted, with results written out by hand."""

import time

import pytest
from pyspark.sql import functions as F
from eventflow.functions.parse import strict_long, strict_time
from eventflow.functions.text import split_fields
from eventflow.operators.running import count_window_sliding, running_sum
from eventflow.operators.state import filter_with_state
from eventflow.operators.udf import rich_map

BIG = 9_007_199_254_740_993


@pytest.mark.parametrize("text, ok", [("2024-03-01 00:00:00.000", True), ("2024-03-01 00:00:00.000\r", False),
                                      ("2024-03-01 00:00:00.000\n", False)])
def test_times_end_where_the_text_ends(spark, text, ok):
    assert (spark.createDataFrame([(text,)], "t string").select(strict_time("t")).first()[0] is not None) == ok


@pytest.mark.parametrize("text, value", [("5", 5), ("5\r", None), ("5\n", None), ("-7", -7)])
def test_integers_end_where_the_text_ends(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(strict_long("t")).first()[0] == value


def test_spaces_before_a_carriage_return_split(spark):
    assert spark.createDataFrame([("foo \r",)], "t string").select(split_fields("t", " ")).first()[0] == ["foo", "\r"]


def test_a_million_spaces_split_quickly(spark):
    df = spark.range(1).select(F.concat(F.lit("a"), F.repeat(F.lit(" "), 1_000_000), F.lit("b  ")).alias("t"))
    start = time.perf_counter()
    assert df.select(F.size(split_fields("t", " "))).first()[0] == 1_000_001
    assert time.perf_counter() - start < 10


def test_sums_that_fit_survive_partial_sums_that_do_not(spark):
    rows = [(1, "k", -9 * 10**18), (2, "k", 6 * 10**18), (3, "k", 6 * 10**18)]
    df = spark.createDataFrame(rows, "seq bigint, key string, v bigint")
    got = running_sum(df, ["key"], "seq", "v").orderBy("seq").collect()
    assert [r[-1] for r in got] == [-9 * 10**18, -3 * 10**18, 3 * 10**18]


def test_sliding_windows_fit_though_the_whole_key_does_not(spark):
    rows = [(i, "k", 9 * 10**18 if i in (5, 205) else 0) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "seq bigint, key string, v bigint")
    assert max(r.total for r in count_window_sliding(df, ["key"], "seq", "v").collect()) == 9 * 10**18


def test_large_integers_beside_nulls_stay_exact(spark):
    df = spark.createDataFrame([(1, BIG), (2, None)], "i bigint, v bigint").coalesce(1)
    assert {r.i: r.v for r in rich_map(df, lambda row, _: row, df.schema).collect()} == {1: BIG, 2: None}


def test_null_keys_keep_their_state(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (7, 3), (7, 4)], "k bigint, i bigint")
    first = filter_with_state(df, ["k"], ["i"], lambda row, state: (state is None, True))
    assert sorted(r.i for r in first.collect()) == [1, 3]
