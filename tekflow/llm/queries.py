"""The jobs of this package over a folder of tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tekflow.llm.mixing import mix_sources
from tekflow.llm.packing import pack_documents
from tekflow.llm.passage_dedup import cut_repeats
from tekflow.llm.phrase_fingerprint import compare_with_edits
from tekflow.llm.quality_rules import judge_documents
from tekflow.llm.secret_scan import BASE_RULES, find_secrets
from tekflow.llm.simhash import near_duplicates
from tekflow.llm.tables import read
from tekflow.llm.token_files import read_token_files, write_token_files
from tekflow.llm.top_scores import highest_scores
from tekflow.llm.url_filter import judge_urls

END_ID = 2
SHINGLE_WORDS = 3
MAX_BITS = 2
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def tokenizer_file() -> str:
    """The tokenizer of the training runs, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each run of a document's token ids lies in the training sequences."""
    docs = read(spark, folder, "documents")
    return pack_documents(docs, tokenizer_file(), END_ID, keep_ids=False).drop("ids")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and report what they hold, as read back."""
    files = write_token_files(read(spark, folder, "documents"), tokenizer_file(), END_ID)
    return read_token_files(spark, files, keep_ids=False).drop("ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    groups = near_duplicates(read(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    judged = judge_documents(docs, read(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The places of secrets in every document, with a digest of those that the base rules find."""
    found = find_secrets(read(spark, folder, "documents"))
    base = [r.kind for r in BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(listed(of_kind(*base)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike the fingerprints of each document, its edited text and the next document are."""
    return compare_with_edits(read(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages that repeat earlier text out of all documents: the digest and length of what stays, and what went."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    cleaned = cut_repeats(docs)
    return cleaned.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.length("text").alias("n_chars"), "removed")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl may keep, by host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors that score highest for every twentieth vector."""
    return highest_scores(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)
