"""Jobs over lines of text files (``text_lines``): tokens, word counts and word statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import tokenize_spaces, tokenize_words, word_count
from eventflow.operators.running import running_count
from eventflow.operators.udf import flat_map
from eventflow.session import ensure_utc
from eventflow.sources.lines import read_lines
from eventflow.sources.tables import read_table
from eventflow.storage import write_scratch

#: the dated folder inside a file path
DAY_IN_PATH = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def lines(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "text_lines")


def space_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per single-space token of each line, case kept."""
    d = lines(spark, base).select("line_id", "line")
    return tokenize_spaces(d, "line").select("line_id", F.col("pos").cast("int").alias("pos"), "word")


def word_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per lower-cased ASCII word of each line."""
    d = lines(spark, base).select("line_id", "line")
    return tokenize_words(d, "line").select("line_id", F.col("pos").cast("int").alias("pos"), "word")


def text_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Batch word count of single-space tokens, case kept, the empty token included."""
    return space_tokens(spark, base).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def streaming_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the streaming word count: every word occurrence with its count so far.

    ``n`` is the word's occurrences in earlier lines plus this line up to this
    position; frequent words are spread over blocks of ``line_id`` by the
    prefix scan.
    """
    t = word_tokens(spark, base)
    ids = lines(spark, base).select("line_id")
    return running_count(t, ["word"], ["line_id", "pos"], "n", ids).select("line_id", "pos", "word", "n")


def top_words(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lower-cased ASCII words (ties by word), ranked from 1."""
    counts = word_tokens(spark, base).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    # at most k rows: numbering them needs no distributed scan
    from pyspark.sql import Window
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def _dated_words(spark: SparkSession, base: str) -> DataFrame:
    d = lines(spark, base).select("line_id", "line", F.regexp_extract("path", DAY_IN_PATH, 1).alias("_d"))
    d = d.withColumn("day", F.when(F.col("_d") != "", F.try_to_timestamp("_d", F.lit("yyyy-MM-dd")).cast("date"))).where(
        F.col("day").isNotNull())
    return tokenize_words(d, "line")


def word_count_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per day of the dated folder in the file path: occurrences of each word."""
    return _dated_words(spark, base).groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_words_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Per dated-folder day: estimated distinct words (HyperLogLog, 1% standard error)."""
    return (_dated_words(spark, base).groupBy("day")
            .agg(F.approx_count_distinct("word", 0.01).cast("double").alias("words_est")))


def word_file_index(spark: SparkSession, base: str) -> DataFrame:
    """A search index: for every word the files that hold it, weighted by how few do.  Written as a table."""
    d = lines(spark, base)
    held = tokenize_words(d.select("path", "line"), "line").groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    files = held.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = d.select("path").distinct().agg(F.count(F.lit(1))).scalar()
    index = held.join(files, "word").select("word", "path", "n", "files",
                                            (F.col("n") * F.ln(total / F.col("files"))).alias("weight"))
    return write_scratch(index, "word-index")[0]


def custom_flat_map(spark: SparkSession, base: str) -> DataFrame:
    """A caller's own one-to-many function: each line split at runs of Unicode white space."""

    def fn(row):
        line = row["line"] or ""
        return ({"line_id": row["line_id"], "pos": i, "token": t} for i, t in enumerate(line.split()))

    return flat_map(lines(spark, base).select("line_id", "line"), fn, "line_id bigint, pos int, token string")


def run_text_word_count(spark: SparkSession, source: str, output: str, mode: str = "errorifexists") -> DataFrame:
    """Batch word count job: read the text files under ``source``, count single-space tokens
    (case kept), and write ``(word, n)`` as Parquet to ``output``."""
    counts = word_count(read_lines(spark, source), "line", "spaces")
    counts.write.mode(mode).parquet(output)
    return spark.read.parquet(output)
