"""Corpus jobs over a folder of tables: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.llm import (
    decontamination,
    exact_dedup,
    language_id,
    lm_scoring,
    near_duplicates,
    packing,
    prefix_encoding,
    repeats,
    token_counts,
    toxicity,
)
from scoreline.session import read_table


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark items."""
    return decontamination.mark_contaminated(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document."""
    return token_counts.document_token_counts(read_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.document_toxicity(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return packing.packed_documents(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document."""
    return language_id.document_languages(read_table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred earlier."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, and how many it is linked to."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a language model learned from six in seven of them."""
    return lm_scoring.score_documents(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of every document, and of the text that they decode to."""
    return prefix_encoding.document_encodings(read_table(spark, tables_dir, "documents"))
