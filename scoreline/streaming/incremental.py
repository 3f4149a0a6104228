"""Incremental loads with Structured Streaming.

Landed objects arrive as rows ``(object_key, landed_at, size_bytes, body)`` in
a landing table (Parquet files appended as objects land).  A file-source
stream with a checkpoint reads each landed file exactly once.

Precedence is by arrival order ``(object_key, pos)``, never by processing
order, so late objects (landed after objects with later keys) land correctly
and a replayed micro-batch changes nothing.  Rows of the initial tables carry
no order and lose to any report.

The silver load writes only what a micro-batch reports (see
``scoreline.streaming.silver_store``), and keeps the gold tables current by
taking back the old results of changed matches and adding the new ones.  The
raw load likewise writes only the matches of its micro-batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreline.operators import gold
from scoreline.operators.elements import raw_match_columns
from scoreline.operators.merge import assign_dense_ids, first_per_key
from scoreline.plans import raw as raw_plan
from scoreline.plans import silver as silver_plan
from scoreline.schemas import RAW_MATCHES, SNAPSHOT_SCHEMA
from scoreline.session import now_utc
from scoreline.sources.tables import is_published, publish, read_published
from scoreline.streaming import silver_store
from scoreline.streaming.pieces import batch_name, pieces, store_piece

TOTALS, COUNTED = "team_totals", "counted_pieces"
RAW = "raw_matches"


def landed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed objects from a landing table of Parquet files."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing_dir)


# ---------------------------------------------------------------- silver

def refresh_gold(spark: SparkSession, warehouse: str, piece: int, run_ts: _dt.datetime, idle_points: int = 1) -> None:
    """Bring both gold tables up to date with the silver tables as of ``piece``, in one version.

    Only the matches reported since the last version are read, as they were
    then and as they are now.  Everything is counted anew when there is no
    such version, or when compaction has merged pieces it had not counted.
    """
    root = f"{warehouse}/gold"
    counted = read_published(spark, root, COUNTED).first()["piece"] if is_published(spark, root) else -1
    if counted == piece:
        return
    if counted < silver_store.merged_through(spark, warehouse):
        totals = gold.team_totals(silver_store.silver_matches(spark, warehouse, piece))
    else:
        changed = silver_store.reported_matches(spark, warehouse, counted, piece)
        totals = gold.changed_totals(
            read_published(spark, root, TOTALS), silver_store.silver_matches(spark, warehouse, counted, changed),
            silver_store.silver_matches(spark, warehouse, piece, changed))
    totals = totals.persist()
    stats = gold.statistics_from_totals(silver_store.silver_teams(spark, warehouse), totals, idle_points)
    team_stats, table = gold.gold_tables_from(stats, run_ts)
    try:
        publish(spark, root, {
            "gold_team_stats": team_stats, "gold_league_standings": table, TOTALS: totals,
            COUNTED: spark.range(1).select(F.lit(piece).cast("long").alias("piece"))})
    finally:
        totals.unpersist()


def _silver_batch(warehouse: str, initial_matches: DataFrame, initial_teams: DataFrame,
                  with_gold: bool, idle_points: int):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark, run_ts = batch.sparkSession, now_utc()
        silver_store.start(spark, warehouse, initial_matches, initial_teams)
        source = batch_name(spark, batch_id)
        checked = silver_plan.checked_elements(batch.select("object_key", "landed_at", "body")).persist()
        try:
            # Quarantine: overwritten per batch, so a replay rewrites the same rows.
            silver_plan.rejects_from(checked).write.mode("overwrite").parquet(f"{warehouse}/_rejects/batch={source}")
            accepted = checked.where(F.col("is_object") & ~F.col("rejected"))
            piece = silver_store.add_piece(spark, warehouse, source, accepted, run_ts)
        finally:
            checked.unpersist()
        if with_gold:
            refresh_gold(spark, warehouse, piece, run_ts, idle_points)
    return process


def run_silver_stream(spark: SparkSession, landing_dir: str, warehouse: str, checkpoint: str,
                      initial_matches: DataFrame, initial_teams: DataFrame,
                      files_per_trigger: int | None = 1, with_gold: bool = False,
                      idle_points: int = 1) -> StreamingQuery:
    """Process every landed file not yet processed, then stop (``availableNow``).

    Progress lives in ``checkpoint``; running again reads only files landed
    since.  With ``with_gold`` both gold tables are brought up to date and
    published together after every micro-batch.
    """
    stream = landed_stream(spark, landing_dir, files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(_silver_batch(warehouse, initial_matches, initial_teams, with_gold, idle_points))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- raw

def add_raw_piece(spark: SparkSession, warehouse: str, source: str, rows: DataFrame, run_ts: _dt.datetime) -> int:
    """Store the first row of every match in a micro-batch that the initial table does not hold.

    Match ids seen for the first time get dense ids after the largest one.
    Only ids are read of what is stored already.
    """
    stored = read_published(spark, warehouse, RAW).select("match_id", "id")
    earlier = [f"{folder}/{RAW}" for folder in pieces(spark, warehouse).values()]
    given = spark.read.parquet(*earlier).where("id is not null").select("match_id", "id") if earlier else stored.limit(0)

    def table(_: int) -> dict[str, DataFrame]:
        first = first_per_key(rows.where(F.col("match_id").isNotNull()), "match_id")
        # the few ids of the batch meet the stored ones, so the stored side need not be shuffled
        of_batch = first.select("match_id")
        first = first.join(stored.join(of_batch, "match_id", "left_semi").select("match_id"), "match_id", "left_anti")
        known = given.join(of_batch, "match_id", "left_semi").select("match_id")
        start = stored.unionByName(given).agg(F.max("id")).first()[0] or 0
        new = assign_dense_ids(spark, first.join(known, "match_id", "left_anti"), int(start))
        again = first.join(known, "match_id", "left_semi").withColumn("id", F.lit(None).cast("long"))
        return {RAW: new.unionByName(again).withColumn("inserted_at", F.lit(run_ts).cast("timestamp_ntz"))}

    return store_piece(spark, warehouse, source, 0, table)


def raw_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """The raw table: initial rows as they were, and of all others the first by arrival, under the id first given."""
    initial = read_published(spark, warehouse, RAW)
    paths = [f"{folder}/{RAW}" for folder in pieces(spark, warehouse).values()]
    if not paths:
        return initial
    of_match = Window.partitionBy("match_id")
    rows = spark.read.parquet(*paths).withColumn("id", F.max("id").over(of_match))
    return initial.unionByName(first_per_key(rows, "match_id").select(*initial.columns))


def _raw_batch(warehouse: str, initial_raw: DataFrame):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark, source = batch.sparkSession, batch_name(batch.sparkSession, batch_id)
        if not is_published(spark, warehouse):
            publish(spark, warehouse, {RAW: initial_raw.select(*RAW_MATCHES.names)})
        checked = raw_plan.checked_elements(batch.select("object_key", "landed_at", "body")).persist()
        try:
            raw_plan.rejects_from(checked).write.mode("overwrite").parquet(f"{warehouse}/_rejects/batch={source}")
            rows = checked.where(~F.col("rejected")).select("object_key", "pos", *raw_match_columns(F.col("json"), F.col("m")))
            add_raw_piece(spark, warehouse, source, rows, now_utc())
        finally:
            checked.unpersist()
    return process


def run_raw_stream(spark: SparkSession, landing_dir: str, warehouse: str, checkpoint: str,
                   initial_raw: DataFrame, files_per_trigger: int | None = 1) -> StreamingQuery:
    """Streaming raw load over every landed file not yet processed (``availableNow``)."""
    stream = landed_stream(spark, landing_dir, files_per_trigger)
    query = (stream.writeStream.foreachBatch(_raw_batch(warehouse, initial_raw))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def gold_table(spark: SparkSession, warehouse: str, name: str = "gold_league_standings") -> DataFrame:
    return read_published(spark, f"{warehouse}/gold", name)
