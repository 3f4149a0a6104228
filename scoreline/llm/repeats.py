"""Removal of long byte strings that occurred earlier in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.shared import map_blocks, text_blocks
from scoreline.llm.subwords import gather

LENGTH = 100
#: Bytes of the piece that stands for a string; equal strings have the same piece at the same place.
PIECE = 24
_PIECES = LENGTH - PIECE + 1
_FACTOR = 0x9E3779B97F4A7C15
_PLACE_BITS = 24
#: A run is shuffled as one number: its first place, then its length (at most _PIECES) in so many bits.
_RUN_BITS = 7
#: Bytes scanned at once, so that a place fits its bits.
_SCAN = 1 << 23


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of the `length` bytes from each place on, by doubling."""
    power, done, total = data.astype(np.uint64) + np.uint64(1), 0, np.zeros(0, dtype=np.uint64)
    size = 1
    while size <= length:
        if length & size:
            part = power[done : len(data) - size + 1]
            total = part.copy() if not done else total[: len(part)] * np.uint64(pow(_FACTOR, size, 2**64)) + part
            done += size
        if 2 * size <= length:
            power = power[: len(power) - size] * np.uint64(pow(_FACTOR, size, 2**64)) + power[size:]
        size *= 2
    return total


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(29))


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places whose strings are represented by one and the same piece.

    The piece of a string is the one of least hash in it, the first of equals.
    Returns the hash of each run's piece, its first place and its length.
    """
    found = []
    for at in range(0, max(0, len(data) - LENGTH + 1), _SCAN):
        part = data[at : at + _SCAN + LENGTH - 1]
        hashes = _mixed(_hashes(part, PIECE))
        low = np.uint64((1 << _PLACE_BITS) - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= _PIECES:
            least = np.minimum(least[: len(least) - width], least[width:])
            width *= 2
        least = np.minimum(least[: len(hashes) - _PIECES + 1], least[_PIECES - width :][: len(hashes) - _PIECES + 1])
        place = (least & low).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        found.append((hashes[place[first]].view(np.int64), first + at, np.diff(first, append=len(place))))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def find_anchors(docs: DataFrame) -> DataFrame:
    """piece, doc_id and run (place and length as one number) of every run of strings of every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                ids, rows = [], []
                for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text"), strict=True):
                    rows.append(anchors(np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)))
                    ids.append(np.full(len(rows[-1][0]), doc_id))
                piece, start, n = (np.concatenate(x) for x in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(piece), pa.array(np.concatenate(ids).astype(np.int64)), pa.array((start << _RUN_BITS) | n)],
                    names=["piece", "doc_id", "run"],
                )

    long_enough = docs.where(F.octet_length("text") >= LENGTH)
    return map_blocks(long_enough, scan, "piece long, doc_id long, run long")


def cut_out(docs: DataFrame) -> DataFrame:
    """The bytes of each run of strings in `runs`: piece, doc_id, start and strings."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                for doc_id, text, runs in zip(
                    block.column("doc_id").to_pylist(), block.column("text"), block.column("runs"), strict=True
                ):
                    data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                    piece, run = runs.values.field("piece"), runs.values.field("run").to_numpy()
                    start, sizes = run >> _RUN_BITS, (run & ((1 << _RUN_BITS) - 1)) + LENGTH - 1
                    taken = data[gather(start, sizes)]
                    offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32).tobytes())
                    strings = pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(taken.tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [piece, pa.array(np.full(len(sizes), doc_id)), pa.array(start.astype(np.int32)), strings],
                        names=["piece", "doc_id", "start", "strings"],
                    )

    return map_blocks(docs, cut, "piece long, doc_id long, start int, strings binary")


def find_repeats(strings: DataFrame) -> DataFrame:
    """Spans made of strings that occurred earlier: doc_id, start and end.

    Rows must arrive sorted by piece, doc_id and start: equal strings share
    their piece, and the first to arrive is the earliest.  Only the hashes of
    the last piece's strings are kept from one batch to the next.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            piece = batch.column("piece").to_numpy()
            sizes = pc.binary_length(batch.column("strings")).to_numpy().astype(np.int64)
            data = np.frombuffer(b"".join(batch.column("strings").to_pylist()), dtype=np.uint8)
            n = sizes - LENGTH + 1
            row = np.repeat(np.arange(len(n)), n)
            prints = _mixed(_hashes(data, LENGTH))[gather(np.cumsum(sizes) - sizes, n)]
            order = np.argsort(prints, kind="stable")
            again = np.zeros(len(prints), dtype=bool)
            again[order[1:]] = prints[order[1:]] == prints[order[:-1]]
            if last == piece[0]:
                again |= np.isin(prints, seen) & (piece[row] == last)
            ending = np.unique(prints[piece[row] == piece[-1]])
            seen = np.union1d(seen, ending) if last == piece[-1] else ending
            last = piece[-1]
            # runs of repeated strings inside one row
            opens = again.copy()
            opens[1:] &= ~(again[:-1] & (row[1:] == row[:-1]))
            closes = again.copy()
            closes[:-1] &= ~(again[1:] & (row[1:] == row[:-1]))
            a, b = np.flatnonzero(opens), np.flatnonzero(closes)
            of = row[a]
            start = batch.column("start").to_numpy()[of] - (np.cumsum(n) - n)[of]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of)), pa.array(start + a), pa.array(start + b + LENGTH)],
                names=["doc_id", "start", "end"],
            )

    return map_blocks(strings, find, "doc_id long, start long, end long")


def remove_spans(docs: DataFrame) -> DataFrame:
    """What is left of each text without its `spans`, with counts and digest."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                rows = []
                for text, spans in zip(block.column("text"), block.column("spans"), strict=True):
                    data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
                    change = np.zeros(len(data) + 1, dtype=np.int32)
                    if spans.is_valid:
                        np.add.at(change, spans.values.field("start").to_numpy(), 1)
                        np.add.at(change, spans.values.field("end").to_numpy(), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    kept = data[~gone].tobytes()
                    runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    rows.append((len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
                n_bytes, n_removed, n_spans, digest = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(n_bytes), pa.array(n_removed), pa.array(n_spans), pa.array(digest)],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
                )

    return map_blocks(docs, remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of LENGTH bytes that also starts earlier.

    Earlier is in a smaller doc_id or before it in the same text; strings never
    cross texts and are judged on the texts as given.  Every string is
    represented by one short piece of it, chosen by content alone.  Strings
    whose piece occurs once in the corpus cannot repeat; the others are cut
    out, brought together by piece and compared.

    Returns doc_id, n_bytes, n_removed, n_spans (unbroken removed runs) and
    kept_sha256.  A null text is empty.  Rows that repeat a doc_id count as
    one document that occurs twice.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # both joins below read the same shuffled texts
    known = docs.where(F.col("doc_id").isNotNull())
    uses = F.count("*").over(Window.partitionBy("piece"))
    repeated = find_anchors(known).withColumn("uses", uses).where("uses > 1")
    runs = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("piece", "run")).alias("runs"))
    strings = cut_out(known.join(runs, "doc_id").select("doc_id", "text", "runs"))
    spans = find_repeats(strings.repartition("piece").sortWithinPartitions("piece", "doc_id", "start"))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    found = known.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    nameless = docs.where(F.col("doc_id").isNull()).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return remove_spans(found.unionByName(nameless))
