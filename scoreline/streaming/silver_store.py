"""Current silver tables that grow by pieces: every micro-batch writes its own reports only.

Under the warehouse lie published versions of both silver tables (see
``scoreline.sources.tables``) and, in ``pieces``, one folder for each later
micro-batch with the last report of every match and team in it.  Readers merge
the newest version with the pieces it does not hold yet.  A row keeps the
arrival order of the report that set it, ``(object_key, pos)``, and a report
replaces it only if it comes later, so the order in which pieces are written
or read does not matter, and compaction changes no result, now or later.

``compact`` merges the pieces into a new version.  A version says up to which
piece it goes, so stopping at any point leaves complete tables.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.operators.elements import silver_match_columns, unpivot_teams
from scoreline.operators.merge import TEAM_ATTRIBUTES, last_per_key
from scoreline.schemas import SILVER_MATCHES, SILVER_TEAMS
from scoreline.sources.tables import (
    current_version,
    earlier_versions,
    is_published,
    publish,
    remove_written,
)
from scoreline.streaming.pieces import pieces, store_piece

log = logging.getLogger(__name__)

MATCHES, TEAMS, THROUGH = "silver_matches_state", "silver_teams_state", "merged_pieces"
_ORDER = "struct<object_key: string, pos: int>"
_TEAM_ORDER = "struct<object_key: string, pos: int, side: int>"
_ATTRIBUTES = ("team_name", *TEAM_ATTRIBUTES)
_PAYLOAD = [f.name for f in SILVER_MATCHES.fields if f.name not in ("match_id", "created_at", "updated_at")]


def start(spark: SparkSession, warehouse: str, matches: DataFrame, teams: DataFrame) -> None:
    """Publish the stored tables as the first version, unless there is one; their rows lose to any report."""
    if is_published(spark, warehouse):
        return
    publish(spark, warehouse, {
        MATCHES: matches.select(*SILVER_MATCHES.names, F.lit(None).cast(_ORDER).alias("_ord")),
        TEAMS: teams.select(*SILVER_TEAMS.names, *[F.lit(None).cast(_TEAM_ORDER).alias(f"_ord_{a}") for a in _ATTRIBUTES]),
        THROUGH: spark.range(1).select(F.lit(0).cast("long").alias("piece")),
    })


def merged_through(spark: SparkSession, warehouse: str) -> int:
    """Number of the last piece that the newest version holds."""
    return spark.read.parquet(f"{current_version(spark, warehouse)}/{THROUGH}").first()["piece"]


# ---------------------------------------------------------------- reports of a batch

def match_reports(accepted: DataFrame, run_ts: _dt.datetime, piece: int) -> DataFrame:
    """The last report of every match among accepted elements."""
    rows = accepted.select("object_key", "pos", *silver_match_columns(F.col("json"), F.col("m")))
    return last_per_key(rows, "match_id").select(
        "match_id", *_PAYLOAD, F.struct("object_key", "pos").alias("_ord"),
        F.lit(run_ts).cast("timestamp_ntz").alias("reported_at"), F.lit(piece).cast("long").alias("_piece"))


def _latest_attributes(rows: DataFrame, value: dict[str, Column], order: dict[str, Column]) -> DataFrame:
    return rows.groupBy("team_id").agg(
        *[F.max_by(value[a], order[a]).alias(a) for a in _ATTRIBUTES],
        *[F.max(order[a]).alias(f"_ord_{a}") for a in _ATTRIBUTES])


def team_reports(accepted: DataFrame) -> DataFrame:
    """For every reported team the last name and the last non-null optional attributes, each with its order."""
    at = F.struct("object_key", "pos", "side")
    order = {a: at if a == "team_name" else F.when(F.col(a).isNotNull(), at) for a in _ATTRIBUTES}
    return _latest_attributes(unpivot_teams(accepted), {a: F.col(a) for a in _ATTRIBUTES}, order)


def add_piece(spark: SparkSession, warehouse: str, source: str, accepted: DataFrame, run_ts: _dt.datetime) -> int:
    """Store what the accepted elements of a micro-batch report; see ``store_piece``."""
    return store_piece(spark, warehouse, source, merged_through(spark, warehouse), lambda number: {
        MATCHES: match_reports(accepted, run_ts, number), TEAMS: team_reports(accepted)})


# ---------------------------------------------------------------- merge on read

def merged_matches(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """Stored matches (with `_ord`) and the reports of any number of pieces as one row for each match.

    The stored side is neither shuffled nor sorted while the reports are small
    enough to broadcast.  A match not stored yet was created by the first
    piece that reports it.
    """
    of_match = Window.partitionBy("match_id")
    created = F.min(F.struct("_piece", "reported_at")).over(of_match)["reported_at"]
    latest = last_per_key(reports.withColumn("created_at", created), "match_id", ("_ord",)).drop("_piece")
    s, u = stored.alias("s"), latest.alias("u")
    same = F.col("s.match_id") == F.col("u.match_id")
    later = F.col("u.match_id").isNotNull() & (F.col("s._ord").isNull() | (F.col("u._ord") > F.col("s._ord")))

    def chosen(column: str, reported: str | None = None) -> Column:
        return F.when(later, F.col(f"u.{reported or column}")).otherwise(F.col(f"s.{column}")).alias(column)

    kept = s.join(u, same, "left").select(
        "s.match_id", *[chosen(c) for c in _PAYLOAD], "s.created_at", chosen("updated_at", "reported_at"), chosen("_ord"))
    known = stored.select("match_id").join(latest.select("match_id"), "match_id", "left_semi")
    new = latest.join(known, "match_id", "left_anti").withColumnRenamed("reported_at", "updated_at")
    return kept.unionByName(new)


def merged_teams(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """Stored teams and reported ones; each attribute is decided by its own order."""
    order = {a: F.col(f"_ord_{a}") for a in _ATTRIBUTES}
    latest = _latest_attributes(reports, {a: F.col(a) for a in _ATTRIBUTES}, order)
    s, u = stored.alias("s"), latest.alias("u")
    values, orders = [], []
    for a in _ATTRIBUTES:
        new, old = F.col(f"u._ord_{a}"), F.col(f"s._ord_{a}")
        later = new.isNotNull() & (old.isNull() | (new > old))
        values.append(F.when(later, F.col(f"u.{a}")).otherwise(F.col(f"s.{a}")).alias(a))
        orders.append(F.when(later, new).otherwise(old).alias(f"_ord_{a}"))
    return s.join(u, F.col("s.team_id") == F.col("u.team_id"), "full_outer").select(
        F.coalesce("s.team_id", "u.team_id").alias("team_id"), *values, *orders)


def _state(spark: SparkSession, warehouse: str, table: str, upto: int | None, only: DataFrame | None = None) -> DataFrame:
    version, through = current_version(spark, warehouse), merged_through(spark, warehouse)
    stored = spark.read.parquet(f"{version}/{table}")
    later = [f"{folder}/{table}" for n, folder in sorted(pieces(spark, warehouse).items())
             if n > through and (upto is None or n <= upto)]
    chosen = (lambda rows: rows.join(only, "match_id", "left_semi")) if only is not None else (lambda rows: rows)
    if not later:
        return chosen(stored)
    merge = merged_matches if table == MATCHES else merged_teams
    return merge(chosen(stored), chosen(spark.read.parquet(*later)))


def silver_matches(spark: SparkSession, warehouse: str, upto: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """The match table as of piece `upto` (default: now), or just the matches whose match_id is in `only`."""
    return _state(spark, warehouse, MATCHES, upto, only).select(*SILVER_MATCHES.names)


def silver_teams(spark: SparkSession, warehouse: str) -> DataFrame:
    """The team table."""
    return _state(spark, warehouse, TEAMS, None).select(*SILVER_TEAMS.names)


def reported_matches(spark: SparkSession, warehouse: str, after: int, upto: int) -> DataFrame:
    """Distinct match_ids that the pieces after one and up to another report."""
    paths = [f"{folder}/{MATCHES}" for n, folder in pieces(spark, warehouse).items() if after < n <= upto]
    return spark.read.parquet(*paths).select("match_id").distinct()


# ---------------------------------------------------------------- maintenance

def compact(spark: SparkSession, warehouse: str, keep_versions: int = 1) -> list[str]:
    """Merge all pieces into a new version and remove what no reader needs any more.

    The `keep_versions` versions before the newest one, and the pieces that
    complete them, stay for readers that have begun.  Of the rest, only
    folders that this application wrote are removed; the others are returned,
    for the storage's own clean-up.  Without new pieces no version is written.
    """
    last = max(pieces(spark, warehouse), default=0)
    if last > merged_through(spark, warehouse):
        publish(spark, warehouse, {
            MATCHES: _state(spark, warehouse, MATCHES, last), TEAMS: _state(spark, warehouse, TEAMS, last),
            THROUGH: spark.range(1).select(F.lit(last).cast("long").alias("piece")),
        })
    versions = earlier_versions(spark, warehouse)
    outdated = versions[: len(versions) - keep_versions]
    oldest = (versions[len(outdated):] or [current_version(spark, warehouse)])[0]
    needed_after = spark.read.parquet(f"{oldest}/{THROUGH}").first()["piece"]
    outdated += [folder for n, folder in pieces(spark, warehouse).items() if n <= needed_after]
    left = remove_written(spark, outdated)
    if left:
        log.info("%d outdated folders of other runs are left under %s", len(left), warehouse)
    return left
