"""Numbered pieces of a table: one committed folder for each micro-batch."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scoreline.sources.tables import commit, committed_folders, written_folder


def pieces(spark: SparkSession, warehouse: str) -> dict[int, str]:
    """Folder of every committed piece by its number, from 1."""
    return {int(name.split("_")[0]): f"{warehouse}/pieces/{name}" for name in committed_folders(spark, f"{warehouse}/pieces")}


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """A name for the running micro-batch that is the same when it is replayed, and for no other stream."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def store_piece(spark: SparkSession, warehouse: str, source: str, after: int, tables: Callable[[int], dict[str, DataFrame]]) -> int:
    """Write the tables of a micro-batch as one piece, numbered above ``after`` and all others; returns its number.

    ``source`` names the batch, and storing it again changes nothing.  A failed
    attempt leaves a folder without a commit marker, which nobody reads.
    """
    stored = pieces(spark, warehouse)
    for number, folder in stored.items():
        if folder.rsplit("/", 1)[-1].split("_")[1] == source:
            return number
    number = max([*stored, after]) + 1
    folder = written_folder(f"{warehouse}/pieces/{number:08d}_{source}_{uuid.uuid4().hex[:8]}")
    for name, table in tables(number).items():
        table.write.parquet(f"{folder}/{name}")
    commit(spark, folder)
    return number
