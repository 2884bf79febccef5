"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``folder`` holds the label table, and
returns what it keeps; the next stage reads that back from Parquet.  Every column stays
as it is, whatever its name, but for ``text`` and ``n_chars``.  Rows that repeat an id, or have none, are documents of their own.
An empty table stays empty through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tekflow.llm import queries
from tekflow.llm.mixing import mixed_texts
from tekflow.llm.packing import pack_documents
from tekflow.llm.quality_rules import judge_documents
from tekflow.llm.secret_scan import hide_secrets
from tekflow.llm.simhash import keep_one_of_each
from tekflow.llm.tables import keep_columns, read
from tekflow.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the base rules or the learned rules reject, null and empty texts among them."""
    labels = read(spark, folder, "labels")
    return keep_columns(docs, lambda rows: judge_documents(rows, labels).where("kept"), "doc_id", "text")


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    return hide_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out and repeat documents until the sources have their target weights."""
    return mixed_texts(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    return pack_documents(docs, queries.tokenizer_file(), queries.END_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of ``folder`` through all stages."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline/{name}")
    return docs
