"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.llm import (
    benchmark_search,
    byte_pairs,
    entropy_model,
    jaccard_join,
    language_network,
    line_dedup,
    personal_data,
    quality_rules,
    suffix_levels,
    token_transducer,
    tokenizer_alignment,
    url_filter,
)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(parts: int, key: str = "doc_id"):
    """A row's part of `parts`, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string")) % parts


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_transducer.count_tokens(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def judge_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it reads like its language."""
    return quality_rules.judge_quality(read(spark, root, "documents"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document comes from benchmark items."""
    return benchmark_search.contamination_report(read(spark, root, "documents"), read(spark, root, "benchmark"))


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page may be used, by URL rules and the links between hosts."""
    return url_filter.judge_urls(read(spark, root, "pages"))


def identify_document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from training."""
    docs = read(spark, root, "documents")
    held_out = fold(3) == 1
    network = language_network.train_network(docs, ~held_out)
    named = language_network.identify_language(docs.withColumn("held_out", held_out), network, keep=["doc_id", "held_out"])
    return named.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out from training."""
    return entropy_model.score_texts(read(spark, root, "documents"), fold(7) != 2)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids and decoded text of every document, as counts and digests."""
    return byte_pairs.encode_texts(read(spark, root, "documents"), vocabulary("word_bpe_49k.json"))


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose three-word shingles agree to nine tenths."""
    return jaccard_join.link_similar(read(spark, root, "documents"), words=3, percent=90)


def remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return line_dedup.without_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur elsewhere."""
    return suffix_levels.remove_recurring(read(spark, root, "documents"))


def align_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary cover each other in every document."""
    return tokenizer_alignment.align_tokenizers(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def find_document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return personal_data.find_personal_data(read(spark, root, "documents"))
