"""The operators of this package applied to whole tables, with production parameters.

Each function takes the session and the folder that holds the input tables.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.bpe import round_trip_digests
from eventflow.llm.credentials import find_credentials
from eventflow.llm.exact_dedup import exact_duplicates
from eventflow.llm.language import label_languages, train_languages
from eventflow.llm.line_dedup import remove_boilerplate
from eventflow.llm.lm import encode_subwords, score_documents, train_attention
from eventflow.llm.manifest import build_manifest
from eventflow.llm.near_dedup import near_duplicates
from eventflow.llm.neighbours import nearest_neighbours
from eventflow.llm.packing import pack_documents
from eventflow.llm.quality import judge_quality
from eventflow.llm.search import search_texts
from eventflow.llm.toxicity import score_texts, train_toxicity
from eventflow.sources.tables import read_table
from eventflow.storage import write_scratch


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def id_remainder(n: int) -> Column:
    """CRC-32 of the document id as text, modulo ``n``: splits documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document and decode it again, with digests of the ids and of the decoded text."""
    return round_trip_digests(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the document that stays of those with the same text."""
    return exact_duplicates(read_table(spark, base, "documents"), digest="text_sha256")


def documents_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Every document without boilerplate lines and repeated passages."""
    return remove_boilerplate(read_table(spark, base, "documents"), removed="lines_removed")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens packed into full windows of up to 1024; one row for each piece."""
    pieces = pack_documents(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json").decode())
    return pieces.withColumn("tokens", F.crc32("tokens")).withColumnRenamed("tokens", "ids_crc32")


def credential_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds credentials: counts and spans, with a digest of those found by pattern alone."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "source")
    found = find_credentials(docs.withColumn("repository", F.col("doc_id")), repository="repository").drop("text")
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"),
                        of_kind("hex").alias("n_hex"),
                        F.sha2(named(F.filter("spans", lambda s: s["kind"] != "lone")), 256).alias("base_sha256"),
                        named(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the group of near copies it belongs to, by two-word shingles."""
    return near_duplicates(read_table(spark, base, "documents"), words=2)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity; labels of one fold in five are held out of the training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").select("doc_id", "toxic")
    model = train_toxicity(docs.where(id_remainder(5) != 0), labels)
    return score_texts(docs, model).select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score",
                                           (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's main language and the share of its words in it; one fold in four is held out of the training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    model = train_languages(docs.where(id_remainder(4) != 2))
    found = label_languages(docs.drop("lang"), model).select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), F.col("lang_spans").alias("spans"))
    words = lambda spans: F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["letter_words"])
    by_lang = F.transform(F.array_distinct(F.col("spans.lang")), lambda lang: F.struct(
        words(F.filter("spans", lambda s: s["lang"] == lang)).alias("n"), lang.alias("lang")))
    top = found.withColumn("all", words(F.col("spans"))).withColumn("top", F.array_max(by_lang))
    known = F.coalesce(F.col("all") > 0, F.lit(False))
    return top.select("doc_id", "held_out", F.when(known, F.col("top.lang")).otherwise("und").alias("lang_pred"),
                      F.when(known, F.col("top.n") / F.col("all")).otherwise(0.0).alias("score"), "spans")


def text_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Every document's log10 probability by word counts and by the language model; one fold in seven is held out."""
    docs, tokenizer = read_table(spark, base, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json").decode()
    trains = id_remainder(7) != 2
    encoded, _ = write_scratch(encode_subwords(docs, tokenizer, trains=trains), "subwords")
    model = train_attention(docs.where(trains), tokenizer, encoded=encoded)
    scored = score_documents(docs, trains, model, tokenizer, encoded=encoded)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality measures, and whether it stays once its source's common lines are gone."""
    return judge_quality(read_table(spark, base, "documents"))


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in the dataset's Merkle tree, checked after one document in five was put in lower case."""
    docs = read_table(spark, base, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(id_remainder(5) == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    return build_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], found={"text": changed})


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_texts(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
