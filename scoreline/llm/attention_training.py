"""Trains the attention model on every window of a corpus, in Spark tasks."""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.attention import CONTEXTS, WINDOW, AttentionModel, context_columns
from scoreline.llm.shared import map_blocks, text_blocks, written

#: Windows in a stored row, and in a step of the first training.
_ROW = 128
_FIRST_STEPS = 600
#: The corpus is learned in so many parts; after each, the models of all tasks are averaged.
_PARTS = 6
#: Rows that one task learns from; larger parts have more tasks.
_ROWS_A_TASK = 512
#: Windows in a step on the whole corpus.
_STEP = 384


def windows(docs: DataFrame, encode: Callable[[pa.Array], np.ndarray], end: int) -> DataFrame:
    """The subword ids of all texts, in rows of shuffled windows.

    `encode` lays the ids of a block of texts end to end, with `end` after each.

    Every id is once among the last WINDOW ids of a window.  The last window
    of a block of texts is filled up from the block's beginning.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(7)
        for batch in batches:
            for block in text_blocks(batch):
                ids = np.append(end, encode(block.column("text"))).astype(np.uint16)
                n = -(-(len(ids) - 1) // WINDOW)
                ids = np.resize(ids, n * WINDOW + 1)
                found = np.lib.stride_tricks.sliding_window_view(ids, WINDOW + 1)[::WINDOW][rng.permutation(n)]
                rows = [found[at : at + _ROW].tobytes() for at in range(0, n, _ROW)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["ids"])

    return map_blocks(docs.select("text"), cut, "ids binary")


def _read(rows: pa.Array) -> np.ndarray:
    """The windows of stored rows."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype=np.uint16).reshape(-1, WINDOW + 1).astype(np.int64)


def _count(stored: DataFrame, size: int, keys: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each key below `size` occurs, where `keys` gives those of an array of windows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), _ROW):
                np.add.at(total, keys(_read(batch.column("ids")[at : at + _ROW])), 1)
        key = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(total[key])], names=["key", "n"])

    found = map_blocks(stored, count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(size)
    result[found["key"].to_numpy()] = found["n"].to_numpy()
    return result


def _average(model: AttentionModel, part: DataFrame, tasks: int, rate: float) -> None:
    """Train a copy of the model in each task and take the average, weighted by windows."""
    shared = part.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = copy.copy(shared.value), 0
        own.p = {k: v.copy() for k, v in own.p.items()}

        def steps() -> Iterator[np.ndarray]:
            nonlocal n
            for batch in batches:
                for at in range(0, len(batch), _ROW):
                    found = _read(batch.column("ids")[at : at + _ROW])
                    n += len(found)
                    yield from np.array_split(found, -(-len(found) // _STEP))

        own.train(steps(), lambda step: rate * min(1.0, step / 20))
        if n:
            flat = np.concatenate([v.ravel() for v in own.p.values()]).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([flat], pa.binary()), pa.array([n])], names=["model", "n"])

    def add(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], a[1] + b[1]

    models = map_blocks(part.repartition(tasks), learn, "model binary, n long").rdd
    total, n = models.map(lambda r: (np.frombuffer(r["model"], dtype=np.float32) * float(r["n"]), r["n"])).treeAggregate((0.0, 0), add, add)
    shared.unpersist()
    at = 0
    for k, v in model.p.items() if n else ():
        model.p[k] = (total[at : at + v.size] / n).reshape(v.shape).astype(np.float32)
        at += v.size


def train(docs: DataFrame, encode: Callable[[pa.Array], np.ndarray], opens: np.ndarray, end: int) -> AttentionModel:
    """An attention model that has learned from every window of all texts.

    Counts of ids and their neighbours cover all texts.  A first training on
    some windows gives all tasks a common start; then each part of the corpus
    is learned by as many tasks as its size asks for.
    """
    stored = written(windows(docs, encode, end), "windows")
    size = len(opens)
    n = _count(stored, size, lambda w: w[:, 1:].ravel())
    if not n.any():
        n[end] = 1
    column = context_columns(n)

    def beside(w: np.ndarray) -> np.ndarray:
        before, after = w[:, :-1].ravel(), w[:, 1:].ravel()
        left, right = column[before], column[after]
        return np.concatenate([
            (after * 2 * CONTEXTS + left)[left >= 0], (before * 2 * CONTEXTS + CONTEXTS + right)[right >= 0]
        ])

    near = _count(stored, size * 2 * CONTEXTS, beside).reshape(size, -1).astype(np.float32)
    model = AttentionModel(n, near, opens)
    place = F.xxhash64("ids")
    first = [_read(pa.array([r["ids"]])) for r in stored.orderBy(place).limit(_FIRST_STEPS).collect()]
    if not first:
        return model
    model.train(
        (first[i % len(first)] for i in range(_FIRST_STEPS)),
        lambda step: 0.02 * min(1.0, step / 20) * (1 - step / (_FIRST_STEPS + 1)),
    )
    tasks = -(-stored.count() // (_PARTS * _ROWS_A_TASK))
    for part in range(_PARTS):
        _average(model, stored.where(F.pmod(place, F.lit(_PARTS)) == part), tasks, 0.004 * (1 - part / _PARTS))
    return model
