from pyspark.sql import functions as F

from eventflow.functions.text import ascii_words, split_fields, tokenize_spaces, tokenize_words, word_count
from tests.conftest import rows


def test_split_fields_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a,b,c",), (",b",), ("a,,c",), ("a,",), ("a",), ("",), (",,",), (None,)], "s string")
    got = [r[0] for r in df.select(split_fields("s", ",")).collect()]
    assert got == [["a", "b", "c"], ["", "b"], ["a", "", "c"], ["a"], ["a"], [""], [], None]


def test_space_tokens_keep_leading_and_inner_empty_tokens(spark):
    df = spark.createDataFrame([(1, " a  b "), (2, ""), (3, "  "), (4, "x\ty  Z")], "id long, line string")
    got = rows(tokenize_spaces(df, "line").orderBy("id", "pos"), "id", "pos", "word")
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 0, ""), (4, 0, "x\ty"), (4, 1, ""),
                   (4, 2, "Z")]


def test_ascii_words_split_on_everything_but_ascii_word_characters(spark):
    df = spark.createDataFrame([("Hi, hi_2 café!",), ("Привет мир",), ("ＡＢＣ x９y",), ("",), ("KKELVIN",)], "s string")
    got = [r[0] for r in df.select(ascii_words("s")).collect()]
    # the Kelvin sign is not an ASCII letter, so it separates words rather than folding to 'k'
    assert got == [["hi", "hi_2", "caf"], [], ["x", "y"], [], ["k", "elvin"]]


def test_word_positions_count_words_only(spark):
    df = spark.createDataFrame([(1, "--Foo  bar--"), (2, "!!")], "id long, line string")
    assert rows(tokenize_words(df, "line").orderBy("id", "pos"), "id", "pos", "word") == [(1, 0, "foo"), (1, 1, "bar")]


def test_word_count_over_literal_lines(spark):
    df = spark.createDataFrame([(x,) for x in ["hello world", "hi hello", "hello world", "hi hello", "hi hello"]],
                               "line string")
    got = dict(rows(word_count(df, "line", "spaces"), "word", "n"))
    assert got == {"hello": 5, "hi": 3, "world": 2}


def test_word_count_keeps_case_for_space_tokens(spark):
    df = spark.createDataFrame([("A a",), ("a ",)], "line string")
    assert dict(rows(word_count(df, "line", "spaces"), "word", "n")) == {"A": 1, "a": 2}
    assert dict(rows(word_count(df, "line", "words"), "word", "n")) == {"a": 3}
    assert df.select(F.lit(1)).count() == 2
