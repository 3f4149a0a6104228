"""What the operators share: intermediate tables and Python code on executors."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.session import shared_dir, ship_package

#: Bytes of text handled at once; a longer single text is a block of its own.
BLOCK_BYTES = 4 << 20
#: The same where a worker holds many numbers for each word, or large models beside the text.
SMALL_BLOCK_BYTES = 1 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared folder and read it back: its lineage ends there."""
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Return freed memory to the system; otherwise a worker keeps what its largest block took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_blocks(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """`mapInArrow` with this package importable on the executors.

    Workers outlive their tasks and wait beside those of later steps, so each
    task ends by releasing its memory.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return df.mapInArrow(run, schema)


def blocks_of(batch: pa.RecordBatch, sizes: pa.Array, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose rows have at most `most` of the given sizes (or one row)."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(first, last - first)
        first = last


def text_blocks(batch: pa.RecordBatch, column: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch that hold at most `most` bytes of text (or one row)."""
    return blocks_of(batch, pc.binary_length(batch.column(column)), most)


def small_or_shuffled(table: DataFrame, largest: int = 100_000) -> DataFrame:
    """A stored table marked for broadcast if it has at most `largest` rows; larger ones are joined by a shuffle."""
    return F.broadcast(table) if table.count() <= largest else table


def sample_of_each(rows: DataFrame, label: str, size: int, *key: str) -> DataFrame:
    """At most `size` rows of each label: those whose key has the smallest hashes, one for each key.

    Rows over a threshold, set by how many different keys a label has, are
    left out before any are ranked, so the rows to rank don't grow with the input.
    """
    marked = rows.where(F.col(label).isNotNull()).withColumn("_mark", F.xxhash64(*key))
    # the estimate is off by a few percent; twice the rows asked for leave room for it
    kinds = written(marked.groupBy(F.col(label).alias("_label")).agg(F.approx_count_distinct("_mark").alias("_kinds")), "labels")
    place = F.col("_mark") / F.lit(2.0**64) + 0.5
    few = marked.join(kinds, F.col(label) == F.col("_label")).where(place * F.col("_kinds") < 2 * size + 100)
    order = Window.partitionBy(label).orderBy("_mark")
    ranked = few.dropDuplicates([label, "_mark"]).withColumn("_nth", F.row_number().over(order))
    return ranked.where(F.col("_nth") <= size).select(rows.columns)


def without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents without those whose doc_id `find` returns for them, all columns as they were.

    Every row is decided on its own: where doc_ids repeat or are null, `find`
    gets the rows under stored unique ids instead, in the order of doc_id with
    nulls last.
    """
    def found(rows: DataFrame) -> DataFrame:
        # stored first: a short list is then broadcast by its known size, and no text is shuffled
        return written(find(rows).select(F.col("doc_id").alias("_gone_id")).distinct(), "gone")

    names = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    if names.where("n > 1 or doc_id is null").isEmpty():
        gone = found(docs)
        return docs.join(gone, docs["doc_id"] == gone["_gone_id"], "left_anti")
    # names that no column of the documents has
    place, row = ("_" * (1 + max(map(len, docs.columns))) + name for name in ("place", "row"))
    # the place in the input spreads the rows of one doc_id over all tasks of the sort
    placed = docs.withColumn(place, F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), place)
    rows = written(placed.withColumn(row, F.monotonically_increasing_id()).drop(place), "rows")
    gone = found(rows.drop("doc_id").withColumnRenamed(row, "doc_id"))
    return rows.join(gone, rows[row] == gone["_gone_id"], "left_anti").select(docs.columns)
