"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and keeps the columns of documents,
but for the last, which returns the place of every piece in its sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.decontamination import mark_contaminated
from scoreline.llm.exact_dedup import drop_copies
from scoreline.llm.language_id import identify_languages
from scoreline.llm.near_duplicates import near_duplicates
from scoreline.llm.packing import packed_documents
from scoreline.llm.shared import without, written
from scoreline.session import read_table


def drop_foreign(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those that fit no language of the corpus."""
    return without(docs, lambda rows: identify_languages(rows, rows).where("rejected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of documents with equal texts."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates."""
    return without(docs, lambda rows: near_duplicates(rows).where(F.col("class_id") != F.col("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return without(docs, lambda rows: mark_contaminated(rows, benchmark).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("language", drop_foreign),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), "pipeline")
    return docs
