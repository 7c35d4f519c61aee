"""The corpus pipeline: from raw documents to packed training windows.

Each stage takes the session, the documents that the stage before it kept and
the folder of input tables.  All but the last return documents with the same
columns; what a stage returns is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.llm.credentials import mask_credentials
from eventflow.llm.line_dedup import remove_boilerplate
from eventflow.llm.near_dedup import near_duplicates
from eventflow.llm.packing import pack_documents
from eventflow.llm.queries import tokenizer_file
from eventflow.llm.toxicity import score_texts, train_toxicity
from eventflow.sources.tables import read_table
from eventflow.storage import write_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model, trained on all labels, scores under one half."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = train_toxicity(docs, labels)
    return score_texts(docs, model, score="_score").where("_score < 0.5").drop("_score")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out boilerplate lines and repeated passages; every document stays."""
    return remove_boilerplate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mask_live_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that few owners have; every document stays."""
    return mask_credentials(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into full windows."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_copies),
    ("credentials", mask_live_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = write_scratch(stage(spark, docs, sf_dir), name)
    return docs
