"""Best-fit packing of tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.shared import SMALL_BLOCK_BYTES, map_blocks, text_blocks, written
from scoreline.llm.subwords import word_encoder

END_ID = 0
PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"
)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Pieces of at most `capacity` tokens of every document, with their checksums.

    A document is its token ids and a closing END_ID.  Only a longer one is
    cut, and only its first piece may then be shorter than `capacity`.  `part`
    and `place` number the pieces of each length inside their task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, joins_spaces=True)
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for block in text_blocks(batch, most=SMALL_BLOCK_BYTES):
                ids, counts = encoder.ids(pc.fill_null(block.column("text"), ""))
                rows, at = [], 0
                for doc_id, n in zip(block.column("doc_id").to_pylist(), counts.tolist(), strict=True):
                    own = np.append(ids[at : at + n], END_ID).astype("<u4")
                    at += n
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(own[a:b].tobytes()), part, seen[b - a]))
                        seen[b - a] += 1
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], names=_NAMES
                )

    return map_blocks(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), cut, PIECES)


_NAMES = [x.split()[0] for x in PIECES.split(", ")]
_TYPES = [{"long": pa.int64(), "int": pa.int32()}[x.split()[1]] for x in PIECES.split(", ")]


def match_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over runs of equal lengths and equal gaps.

    `counts` has the number of pieces of each length.  Each step takes the
    longest pieces left and the run of smallest gaps that hold them, fills
    those gaps with as many of the pieces as fit, in order of rank, and files
    the gaps anew under what is left of them.  The work depends on the number
    of lengths, at most `capacity`, not on the number of pieces.

    Returns (length, first rank, pieces, first sequence, pieces for each
    sequence, offset) for every run that was placed.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    open_sizes, sequences, placed = 0, 0, []

    def file(size: int, first: int, n: int) -> None:
        nonlocal open_sizes
        if size and n:
            gaps[size].append((first, n))
            open_sizes |= 1 << size

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = open_sizes >> length
            if not fitting:
                new = -(-left // (capacity // length))
                file(capacity, sequences, new)
                sequences += new
                continue
            size = length + (fitting & -fitting).bit_length() - 1
            first, n = gaps[size].pop()
            if not gaps[size]:
                open_sizes &= ~(1 << size)
            each = min(size // length, left)
            filled = min(n, left // each)
            placed.append((length, rank, filled * each, first, each, capacity - size))
            file(size, first + filled, n - filled)
            file(size - each * length, first, filled)
            rank, left = rank + filled * each, left - filled * each
    return placed


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence and its offset there.

    Pieces are ranked among those of their length (counts of each task, summed
    in order of the tasks), `match_runs` pairs ranks with gaps, and a join on
    length and rank hands the places out.  Only the number of pieces of each
    length, at most `capacity` numbers, passes through the driver, and the
    runs that it returns are broadcast.
    """
    spark = pieces.sparkSession
    per_task = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_task.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = spark.createDataFrame(
        match_runs(counts, capacity),
        "length long, first_rank long, n long, first_sequence long, each long, run_offset long",
    )
    ranked = pieces.join(ranks, ["part", "length"]).withColumn("rank", F.col("earlier") + F.col("place"))
    nth = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(runs), "length")
        .where((nth >= 0) & (nth < F.col("n")))
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
            (F.col("run_offset") + nth % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack all documents into as few sequences of `capacity` tokens as best fit finds.

    A null text is an empty one and still has its closing id.  Repeated
    doc_ids are packed as separate documents.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(written(tokenized_pieces(docs, file, capacity), "pieces"), capacity)
