"""Histories across feed documents: change logs, stale overwrites, name versions.

Every report of a match (or of a team) is ordered by arrival: object key,
then position (then side for teams).  Each history is an ordered scan per
key built on ``scoreline.operators.sequence``, which keeps a key that holds
most of the reports spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions.timestamps import iso_instant
from scoreline.operators import sequence


def landing_month() -> Column:
    """Start of the object key, up to the month where keys follow the landing pattern.

    A fixed-length start of a text never decreases along the order of the texts, whatever they are.
    """
    return F.substring("object_key", 1, len("bronze/matches/matches_yyyyMM"))


def match_change_log(elements: DataFrame) -> DataFrame:
    """Every report whose status or full-time score differs from the match's previous report.

    ``elements`` has object_key, pos, m.  Only integer ids count; null equals
    null and text is compared exactly.  Reports are scanned in arrival order
    per match with ``sequence`` so a match reported in most documents still
    spreads over many tasks.
    """
    reports = elements.where(F.col("m.id").isNotNull()).select(
        F.col("m.id").alias("match_id"), "object_key", "pos",
        F.col("m.status").alias("match_status"),
        F.col("m.score.fullTime.home").alias("full_time_home"),
        F.col("m.score.fullTime.away").alias("full_time_away"),
    )
    order = ["object_key", "pos"]
    values = ["match_status", "full_time_home", "full_time_away"]
    marked = sequence.with_changes(sequence.in_pieces(reports, landing_month()), "match_id", order, values)
    return marked.where(F.col("changed")).select(
        "match_id", F.col("changes").cast("int").alias("seq"), "object_key", "pos", "match_status",
        "full_time_home", "full_time_away",
        F.when(~F.col("first_in_key"), F.col("prev_match_status")).alias("prev_status"),
    )


def stale_overwrites(accepted: DataFrame) -> DataFrame:
    """Reports that win the last-write merge although an earlier report was newer.

    ``accepted`` holds in-scope elements of accepted documents (object_key,
    pos, m).  Elements whose lastUpdated is null or malformed are neither
    listed nor compared against.
    """
    rows = accepted.select(
        F.col("m.id").alias("match_id"), "object_key", "pos",
        iso_instant(F.col("m.lastUpdated")).alias("last_updated"),
    ).where(F.col("last_updated").isNotNull() & F.col("match_id").isNotNull())
    order = ["object_key", "pos"]
    marked = sequence.with_running(sequence.in_pieces(rows, landing_month()), "match_id", order,
                                   F.col("last_updated"), "newest_earlier", how="max", inclusive=False)
    return marked.where(F.col("last_updated") < F.col("newest_earlier")).select(
        "match_id", "object_key", "pos", "last_updated", "newest_earlier")


def team_name_history(team_reports: DataFrame) -> DataFrame:
    """One row per unbroken run of the same reported name of a team.

    ``team_reports`` has team_id, team_name, object_key, pos, side.  Names are
    compared exactly; a name that returns starts a new version.  The run
    numbering is an ordered scan per team (see ``sequence``), and each run is
    then a partial aggregate, so a team in every match stays parallel.
    """
    order = ["object_key", "pos", "side"]
    rows = team_reports.select("team_id", "team_name", *order)
    runs = sequence.with_changes(sequence.in_pieces(rows, landing_month()), "team_id", order, ["team_name"]) \
        .withColumnRenamed("changes", "version")
    ordering = F.struct(*order)
    return runs.groupBy("team_id", "version").agg(
        F.first("team_name").alias("team_name"),
        F.min_by("object_key", ordering).alias("first_object_key"),
        F.max_by("object_key", ordering).alias("last_object_key"),
        F.count(F.lit(1)).alias("n_reports"),
    ).select("team_id", F.col("version").cast("int").alias("version"), "team_name",
             "first_object_key", "last_object_key", F.col("n_reports").cast("long").alias("n_reports"))
