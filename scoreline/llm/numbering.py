"""Consecutive numbers for the rows of each group, however large a group is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.shared import map_blocks, written


def numbered(rows: DataFrame, group: str, *order: str | Column) -> DataFrame:
    """Number the rows of each group from 1 in the given order, as column `number` (written to the shared folder).

    Rows are sorted over all tasks, so a group may span many of them.  Each
    task numbers its own rows; a group that began in an earlier task goes on
    from the rows it has there.  Only one row for each task is broadcast.  A
    null group is a group, the first one.
    """
    kept = rows.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, read, last, in_last, first = TaskContext.get().partitionId(), 0, None, 0, True
        for batch in batches:
            if not len(batch):
                continue
            keys, places = batch.column(group), np.arange(len(batch))
            codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
            opens = np.diff(codes, prepend=-1) != 0
            opens[0] = read > 0 and keys[0].as_py() != last
            start = np.maximum.accumulate(np.where(opens, places, -1))
            own = np.where(start < 0, in_last + places, places - start) + 1
            in_first = first & (start < 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(own), pa.array(np.full(len(batch), task)), pa.array(read + places), pa.array(in_first)],
                names=[*kept, "number", "_task", "_at", "_in_first"],
            )
            read, last, in_last, first = read + len(batch), keys[-1].as_py(), int(own[-1]), bool(in_first[-1])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    ordered = rows.orderBy(F.asc_nulls_first(group), *order)
    own = written(map_blocks(ordered, number, f"{schema}, number long, _task long, _at long, _in_first boolean"), "numbered")
    # a group that goes on in a later task is the last one of every earlier task that has rows of it
    ends = own.groupBy("_task").agg(
        F.min_by(F.struct(F.col(group).alias("of")), "_at").alias("first"),
        F.max_by(F.struct(F.struct(F.col(group).alias("of")).alias("last"), "number"), "_at").alias("end"),
    )
    parts = ends.select("_task", F.inline(F.array(
        F.struct(F.col("first").alias("part"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("asks")),
        F.struct(F.col("end.last").alias("part"), F.col("end.number").alias("n"), F.lit(False).alias("asks")),
    )))
    before = Window.partitionBy("part").orderBy("_task", F.desc("asks")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.withColumn("earlier", F.sum("n").over(before)).where("asks and earlier > 0").select("_task", "earlier")
    return own.join(F.broadcast(earlier), "_task", "left").select(
        *kept, (F.col("number") + F.when(F.col("_in_first"), F.coalesce("earlier", F.lit(0))).otherwise(0)).alias("number")
    )
