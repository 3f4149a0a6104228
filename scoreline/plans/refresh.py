"""Batch refreshes: silver reload, raw load, gold rebuild, and the daily job.

Each layer is published as one version: silver teams and matches together,
both gold tables together.  A failure before the commit marker leaves the
earlier version readable.  Bad data never raises (it goes to ``rejects``);
infrastructure errors (unreadable storage, failed writes) do.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import gold
from scoreline.plans import raw as raw_plan
from scoreline.plans import silver as silver_plan
from scoreline.schemas import RAW_MATCHES
from scoreline.sources.tables import publish, read_published

log = logging.getLogger(__name__)


def reload_silver(spark: SparkSession, snapshots: DataFrame, stored_matches: DataFrame,
                  stored_teams: DataFrame, root: str, run_ts: _dt.datetime) -> str:
    """Merge every landed document into silver and publish teams, matches and rejects together."""
    load = silver_plan.load_silver(snapshots, stored_matches, stored_teams, run_ts)
    try:
        # Materialise the parsed elements once before the concurrent writes read them.
        load.checked.count()
        return publish(spark, root, {"silver_matches": load.matches, "silver_teams": load.teams,
                                     "rejects": load.rejects})
    finally:
        load.release()


def load_raw_table(spark: SparkSession, snapshots: DataFrame, root: str, run_ts: _dt.datetime,
                   initial: DataFrame | None = None) -> DataFrame:
    """Append the first-seen rows of new match ids to the raw table at ``root/raw_matches``.

    The table is created from ``initial`` (or empty) if it does not exist.
    Existing files are never rewritten: each load appends its new rows, and to
    ``root/rejects`` the rejected objects that are not there yet.  Returns the table.
    """
    table_path, rejects_path = f"{root}/raw_matches", f"{root}/rejects"
    if not _exists(spark, table_path):
        start = initial if initial is not None else spark.createDataFrame([], RAW_MATCHES)
        start.select(*[f.name for f in RAW_MATCHES.fields]).write.parquet(table_path)
    stored = spark.read.parquet(table_path)
    load = raw_plan.load_raw(spark, snapshots, stored, run_ts)
    load.new_rows.write.mode("append").parquet(table_path)
    rejects = load.rejects.withColumn("loaded_at", F.lit(run_ts).cast("timestamp_ntz"))
    if _exists(spark, rejects_path):
        rejects = rejects.join(spark.read.parquet(rejects_path).select("object_key", "rule"), ["object_key", "rule"], "left_anti")
    rejects.write.mode("append").parquet(rejects_path)
    return spark.read.parquet(table_path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def log_silver_counts(teams: DataFrame, matches: DataFrame) -> dict:
    """The counts logged before a gold rebuild: teams, finished matches, matches per competition.

    One aggregate over the match table gives both match counts (one row per
    competition comes back); the team count is a second, small job.
    """
    per_competition = matches.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("match_status") == gold.FINISHED).alias("finished")
    ).collect()
    finished = sum(r["finished"] for r in per_competition)
    n_teams = teams.count()
    log.info("silver teams: %d, finished matches: %d", n_teams, finished)
    for r in sorted(per_competition, key=lambda r: (r["competition_id"] is None, r["competition_id"] or 0)):
        log.info("competition %s: %d matches", r["competition_id"], r["n"])
    return {"teams": n_teams, "finished": finished,
            "per_competition": {r["competition_id"]: r["n"] for r in per_competition}}


def refresh_gold(spark: SparkSession, teams: DataFrame, matches: DataFrame, root: str,
                 run_ts: _dt.datetime, idle_points: int = 1) -> str:
    """Rebuild both gold tables from silver and publish them as one version."""
    per_team = gold.team_statistics(teams, matches, idle_points).persist()
    try:
        stats, table = gold.gold_tables_from(per_team, run_ts)
        folder = publish(spark, root, {"gold_team_stats": stats, "gold_league_standings": table})
    finally:
        per_team.unpersist()
    log.info("gold tables published at %s", folder)
    return folder


def refresh_all(spark: SparkSession, snapshots: DataFrame, stored_matches: DataFrame,
                stored_teams: DataFrame, silver_root: str, gold_root: str, run_ts: _dt.datetime,
                idle_points: int = 1) -> tuple[str, str]:
    """Reload silver from every landed document, then rebuild gold from the new silver."""
    silver_folder = reload_silver(spark, snapshots, stored_matches, stored_teams, silver_root, run_ts)
    teams = read_published(spark, silver_root, "silver_teams")
    matches = read_published(spark, silver_root, "silver_matches")
    log_silver_counts(teams, matches)
    gold_folder = refresh_gold(spark, teams, matches, gold_root, run_ts, idle_points)
    return silver_folder, gold_folder


def daily_refresh(spark: SparkSession, endpoints: DataFrame, bronze_root: str, silver_root: str,
                  gold_root: str, stored_matches: DataFrame, stored_teams: DataFrame,
                  run_ts: _dt.datetime, headers: dict[str, str] | None = None,
                  prefix: str = "bronze/matches") -> tuple[str, str]:
    """The daily job: fetch the feed, land it, reload silver from every landed document, rebuild gold.

    A failed fetch raises before anything is landed; a failed write leaves the
    earlier silver and gold versions readable.
    """
    from scoreline.sources import bronze
    from scoreline.sources.fetch import fetch_feeds

    responses = fetch_feeds(endpoints, headers).select(
        "body", "fetched_at", F.col("url").alias("source_key"))
    bronze.land_documents(responses, bronze_root, prefix)
    snapshots = bronze.read_objects(spark, bronze_root, prefix).select(
        "object_key", F.lit(None).cast("timestamp").alias("landed_at"), "body")
    return refresh_all(spark, snapshots, stored_matches, stored_teams, silver_root, gold_root, run_ts)
