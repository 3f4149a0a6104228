"""Keyed merges of reported rows into stored tables.

Three policies, all keyed and all ordered by arrival (``object_key``, ``pos``
and, for teams, ``side``):

* last write wins on every column, nulls included (matches);
* per column: last value for the name, last non-null value for optional
  attributes, else the stored value (teams);
* first write wins; stored rows never change (raw matches).

Each batch of reports is first reduced to one row per key.  The reduction is
an aggregate or a ``row_number() = 1`` filter, both of which Spark runs
partially before the shuffle, so a key reported in millions of documents
costs one row per map task on the wire rather than millions.  The reduced
batch is then joined once to the stored table on the key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("object_key", "pos")
TEAM_ATTRIBUTES = ("short_name", "tla", "crest")


def _ord(*cols: str):
    return F.struct(*[F.col(c) for c in cols])


def last_per_key(rows: DataFrame, key: str, order=ORDER) -> DataFrame:
    """The row with the greatest arrival order for each key."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def first_per_key(rows: DataFrame, key: str, order=ORDER) -> DataFrame:
    """The row with the smallest arrival order for each key."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def merge_matches(target: DataFrame, updates: DataFrame, columns: list[str],
                  run_ts: _dt.datetime) -> DataFrame:
    """Last-write-wins merge of flattened match rows into the stored match table.

    ``updates`` carries the payload ``columns`` plus ``object_key`` and ``pos``;
    the result has the payload columns plus created_at and updated_at.
    """
    stored = target.select("match_id", *[c for c in columns if c != "match_id"],
                           F.col("created_at").alias("_old_created"),
                           F.col("updated_at").alias("_old_updated"))
    payload = [c for c in columns if c != "match_id"]
    latest = last_per_key(updates.select("match_id", *payload, *ORDER), "match_id")
    t, u = stored.alias("t"), latest.alias("u")
    joined = t.join(u, F.col("t.match_id") == F.col("u.match_id"), "full_outer")
    touched = F.col("u.match_id").isNotNull()
    ts = F.lit(run_ts).cast("timestamp_ntz")
    out = [F.coalesce(F.col("u.match_id"), F.col("t.match_id")).alias("match_id")]
    out += [F.when(touched, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in payload]
    out += [
        F.when(F.col("t.match_id").isNotNull(), F.col("t._old_created")).otherwise(ts).alias("created_at"),
        F.when(touched, ts).otherwise(F.col("t._old_updated")).alias("updated_at"),
    ]
    return joined.select(*out)


def merge_teams(target: DataFrame, reports: DataFrame) -> DataFrame:
    """Per-column merge of team reports into the stored team table.

    ``reports`` has team_id, team_name, short_name, tla, crest, object_key, pos,
    side.  The name takes the last report (even a null one); each optional
    attribute takes the last non-null report, else the stored value.
    """
    order = _ord("object_key", "pos", "side")
    aggs = [F.max_by("team_name", order).alias("team_name")]
    for c in TEAM_ATTRIBUTES:
        aggs.append(F.max_by(F.when(F.col(c).isNotNull(), F.col(c)),
                             F.when(F.col(c).isNotNull(), order)).alias(c))
    latest = reports.groupBy("team_id").agg(*aggs)
    t, u = target.alias("t"), latest.alias("u")
    joined = t.join(u, F.col("t.team_id") == F.col("u.team_id"), "full_outer")
    reported = F.col("u.team_id").isNotNull()
    return joined.select(
        F.coalesce(F.col("u.team_id"), F.col("t.team_id")).alias("team_id"),
        F.when(reported, F.col("u.team_name")).otherwise(F.col("t.team_name")).alias("team_name"),
        *[F.coalesce(F.col(f"u.{c}"), F.col(f"t.{c}")).alias(c) for c in TEAM_ATTRIBUTES],
    )


def insert_first_seen(target: DataFrame, rows: DataFrame, key: str = "match_id") -> DataFrame:
    """Rows whose key is neither stored nor seen earlier in this batch.

    ``rows`` carries the arrival order; the first row per key is kept and keys
    already in ``target`` are dropped with an anti join on the key alone.
    """
    first = first_per_key(rows, key)
    return first.join(target.select(key), key, "left_anti")


def assign_dense_ids(spark, rows: DataFrame, start_id: int, order=ORDER, id_col: str = "id") -> DataFrame:
    """Number rows ``start_id + 1, start_id + 2, …`` in arrival order, without gaps.

    A global ``row_number()`` would run in one task.  Instead the rows are
    range-partitioned on the order and checkpointed, which fixes each
    partition's content and row order; a row's id is then the number of rows in
    earlier partitions (one small row per partition) plus its position within
    its own partition.
    """
    ordered = rows.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
    ordered = ordered.checkpoint(eager=True)
    positioned = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = positioned.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        id_col, F.lit(start_id).cast("long") + F.col("_before") + F.col("_local") + F.lit(1)
    ).drop("_part", "_local", "_before")
