"""What was known before each match: form in the season, rest and earlier meetings of both teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.gold import FINISHED

_DAY = 86_400_000_000


def with_totals_before(rows: DataFrame, keys: list[str], sums: dict[str, str], latest: str | None = None) -> DataFrame:
    """Add sums over the rows with the same keys whose instant ``at`` (microseconds) is strictly earlier.

    ``sums`` maps new columns to the summed ones, whose nulls count as 0;
    ``latest`` names a column for the latest earlier instant that has a value.
    Null keys equal each other.  Histories are cut into days: each day starts
    with one row that carries the totals of all days before it, so keys with
    most of the rows are still worked on by many tasks.
    """
    rows = rows.withColumn("_day", F.floor(F.col("at") / _DAY))
    some = next(iter(sums.values()))
    stamped = {"_seen": F.when(F.col(some).isNotNull(), F.col("at"))}
    days = rows.withColumns(stamped).groupBy(*keys, "_day").agg(
        *[F.sum(c).alias(c) for c in sums.values()], F.max("_seen").alias("_seen"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        *keys, "_day", (F.col("_day") * _DAY - 1).alias("at"), F.lit(True).alias("_carried"),
        *[F.sum(c).over(earlier).alias(c) for c in sums.values()], F.max("_seen").over(earlier).alias("_seen"))
    before = Window.partitionBy(*keys, "_day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = {new: F.coalesce(F.sum(c).over(before), F.lit(0)) for new, c in sums.items()}
    if latest:
        found[latest] = F.max("_seen").over(before)
    every = rows.withColumns(stamped).unionByName(carried, allowMissingColumns=True)
    return every.select("*", *[c.alias(new) for new, c in found.items()]).where("_carried is null").drop("_day", "_seen", "_carried")


def match_preview(matches: DataFrame) -> DataFrame:
    """One row for each match and side with a team, from matches that kicked off strictly earlier.

    Only finished matches between two teams are history; missing scores are 0.
    played, points and goal_difference cover the match's own competition and
    season, rest_days and meetings all of them.
    """
    h, a = (F.coalesce(c, F.lit(0)) for c in ("full_time_home", "full_time_away"))
    past = (F.col("match_status") == FINISHED) & (F.col("home_team_id") != F.col("away_team_id"))

    def side(name: str, team: str, other: str, margin):
        return F.struct(F.lit(name).alias("side"), F.col(team).alias("team_id"), F.col(other).alias("other_id"), margin.alias("margin"))

    sides = matches.select(
        "match_id", "competition_id", "season_id", F.unix_micros("match_date").alias("at"), past.alias("past"),
        F.inline(F.array(side("home", "home_team_id", "away_team_id", h - a), side("away", "away_team_id", "home_team_id", a - h))),
    ).where("team_id is not null")
    margin = F.col("margin")
    rows = sides.withColumns({
        "n": F.when(F.col("past"), 1), "won": F.when(F.col("past"), (margin > 0).cast("int")),
        "got": F.when(F.col("past"), F.when(margin > 0, 3).when(margin == 0, 1).otherwise(0)), "ahead": F.when(F.col("past"), margin)})
    rows = with_totals_before(rows, ["team_id", "competition_id", "season_id"], {"played": "n", "points": "got", "goal_difference": "ahead"})
    rows = with_totals_before(rows, ["team_id"], {"all_played": "n"}, latest="last_at")
    rows = with_totals_before(rows, ["team_id", "other_id"], {"meetings": "n", "meetings_won": "won"})
    whole = {"rest_days": F.floor((F.col("at") - F.col("last_at")) / _DAY)} | {
        c: F.col(c) for c in ("played", "points", "goal_difference", "meetings", "meetings_won")}
    return rows.select("match_id", "side", "team_id", *[whole[c].cast("int").alias(c) for c in (
        "played", "points", "goal_difference", "rest_days", "meetings", "meetings_won")])
