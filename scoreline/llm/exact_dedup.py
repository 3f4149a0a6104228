"""Exact deduplication that no group of copies, however large, can slow down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.llm.shared import without

#: Salts over which the copies of one text are spread before the last merge.
SALTS = 16


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null is empty.

    Single spaces already are what they become, so the pattern leaves them out.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def distinct_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each different normalised text: digest, smallest key and number of copies.

    Copies are combined three times: in the task that reads them, then among
    tasks under a salt, then over all salts.  Each grouping compares the whole
    text besides its digest.  A text reaches the last merge at most once for
    each salt, whatever the number of its copies.
    """
    digest = F.sha2(F.col("content"), 256)
    rows = docs.select(F.col(key).alias("key"), normalized(F.col(text)).alias("content"))
    salted = (
        rows.select("key", "content", digest.alias("digest"), (F.spark_partition_id() % SALTS).alias("salt"))
        .groupBy("digest", "content", "salt")
        .agg(F.min("key").alias("keep"), F.count("*").alias("n"))
    )
    whole = salted.groupBy("digest", "content").agg(F.min("keep").alias("keep"), F.sum("n").alias("n"))
    # Different texts under one digest would be told apart above, but not by the digest alone below.
    return whole.groupBy("digest").agg(
        F.min("keep").alias("keep_id"), F.sum("n").alias("group_size"), F.count("*").alias("contents")
    ).select(
        "digest",
        F.when(F.col("contents") == 1, F.col("keep_id"))
        .otherwise(F.raise_error(F.concat(F.lit("different texts share the SHA-256 digest "), "digest")))
        .alias("keep_id"),
        "group_size",
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every document with the document that stands for its text.

    Returns doc_id, keep_id (smallest doc_id among equal texts), group_size,
    kept and text_sha256, one row for each row of `docs`.  A null text equals
    an empty one.  Of rows that repeat a doc_id and its text, all count as
    kept; `drop_copies` keeps one of them.
    """
    rows = docs.select("doc_id", F.sha2(normalized(F.col("text")), 256).alias("digest"))
    return rows.join(distinct_texts(docs), "digest").select(
        "doc_id", "keep_id", "group_size", F.equal_null("doc_id", "keep_id").alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without copies of an earlier text, all columns as they were.

    Different texts stay, also where they share a doc_id or have none.
    """
    return without(docs, lambda rows: mark_copies(rows).where(~F.col("kept")))
