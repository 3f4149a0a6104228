"""Team statistics and league tables from the stored team and match tables.

Only matches whose status is exactly ``FINISHED`` count.  Full-time scores
``h`` and ``a`` read null as 0, so a finished match without scores is a 0-0
draw.  A team meeting itself appears once per match, as home and away at
once: with unequal scores that is both a win and a loss.

The join "team is home or away" is written as an equi-join: each finished
match is exploded into its distinct team ids (``array_distinct`` keeps a
self-match once) and aggregated per team *before* meeting the team table, so
the shuffle carries one partial row per team and map task, whatever the
number of matches.  A disjunctive ``ON t IN (home, away)`` would plan as a
nested-loop join.

A team without finished matches gets zeros and, in the league table,
``idle_points`` points (1 by default: the stored tables have always given an
idle team a point; 0 gives the corrected table).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINISHED = "FINISHED"
LEAGUE_COMPETITION_ID = 2021
NAME_COLLATION = "UNICODE"


def finished(matches: DataFrame) -> DataFrame:
    """Stored matches whose status is exactly FINISHED (case-sensitive, untrimmed)."""
    return matches.where(F.col("match_status") == F.lit(FINISHED))


def _h() -> Column:
    return F.coalesce(F.col("full_time_home"), F.lit(0))


def _a() -> Column:
    return F.coalesce(F.col("full_time_away"), F.lit(0))


def side_scores(matches: DataFrame) -> DataFrame:
    """One row per finished match and side with a team: goals for/against, margin, outcome."""
    fin = finished(matches).select("match_id", "home_team_id", "away_team_id",
                                   _h().alias("h"), _a().alias("a"))
    sides = fin.select(
        "match_id", "h", "a",
        F.inline(F.array(
            F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id")),
            F.struct(F.lit("away").alias("side"), F.col("away_team_id").alias("team_id")),
        )),
    ).where(F.col("team_id").isNotNull())
    home = F.col("side") == "home"
    gf = F.when(home, F.col("h")).otherwise(F.col("a"))
    ga = F.when(home, F.col("a")).otherwise(F.col("h"))
    margin = gf - ga
    return sides.select(
        "match_id", "side", "team_id",
        gf.cast("int").alias("goals_for"), ga.cast("int").alias("goals_against"),
        margin.cast("int").alias("margin"),
        F.when(margin > 0, "W").when(margin == 0, "D").otherwise("L").alias("outcome"),
    )


def team_match_rows(matches: DataFrame) -> DataFrame:
    """One row per (team, finished match) it played; a self-match once.

    Columns: team_id, match_id, is_home, is_away, h, a.
    """
    fin = finished(matches).select("match_id", "home_team_id", "away_team_id",
                                   _h().alias("h"), _a().alias("a"))
    rows = fin.select(
        "*", F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id"),
    ).where(F.col("team_id").isNotNull())
    return rows.select(
        "team_id", "match_id",
        (F.col("team_id") == F.col("home_team_id")).alias("is_home"),
        (F.col("team_id") == F.col("away_team_id")).alias("is_away"),
        "h", "a",
    )


def join_team_matches(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Each team with every finished match it played; an idle team keeps one null row.

    The matches are inner-joined with the teams, so that a small team table can
    be broadcast, or the rows of a busy team split; idle teams are added after.
    """
    rows = team_match_rows(matches).select("team_id", "match_id", "is_home", "is_away")
    named = teams.select("team_id", "team_name")
    played = rows.join(named, "team_id").select("team_id", "team_name", "match_id", "is_home", "is_away")
    idle = named.join(rows.select("team_id").distinct(), "team_id", "left_anti")
    return played.unionByName(idle, allowMissingColumns=True)


def team_totals(matches: DataFrame) -> DataFrame:
    """Per team with at least one finished match: every statistic of the gold tables.

    Columns: team_id, matches_played, wins, losses, draws, total_goals_scored,
    total_goals_conceded, goal_difference, points (as LONG sums).
    """
    rows = team_match_rows(matches)
    home, away = F.col("is_home"), F.col("is_away")
    h, a = F.col("h"), F.col("a")
    win = (home & (h > a)) | (away & (a > h))
    loss = (home & (h < a)) | (away & (a < h))
    scored = F.when(home, h).otherwise(a)
    conceded = F.when(home, a).otherwise(h)
    return rows.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.count_if(win).alias("wins"),
        F.count_if(loss).alias("losses"),
        F.count_if(h == a).alias("draws"),
        F.sum(scored).alias("total_goals_scored"),
        F.sum(conceded).alias("total_goals_conceded"),
        F.sum(F.when(win, 3).when(h == a, 1).otherwise(0)).alias("points"),
    ).withColumn("goal_difference", F.col("total_goals_scored") - F.col("total_goals_conceded"))


def changed_totals(totals: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``team_totals`` brought up to date: the results in ``before`` are taken back, those in ``after`` added.

    Both hold the changed matches only, as they were and as they are now.  A
    team whose last finished match was taken back has no row.
    """
    sums = [c for c in totals.columns if c != "team_id"]
    taken_back = team_totals(before).select("team_id", *[(-F.col(c)).alias(c) for c in sums])
    every = totals.unionByName(team_totals(after)).unionByName(taken_back)
    return every.groupBy("team_id").agg(*[F.sum(c).alias(c) for c in sums]).where("matches_played > 0")


def team_statistics(teams: DataFrame, matches: DataFrame, idle_points: int = 1) -> DataFrame:
    """Every team of the team table with its totals; zeros (and idle points) when idle."""
    return statistics_from_totals(teams, team_totals(matches), idle_points)


def statistics_from_totals(teams: DataFrame, totals: DataFrame, idle_points: int = 1) -> DataFrame:
    """``team_statistics`` from ``team_totals``."""
    joined = teams.select("team_id", "team_name").join(totals, "team_id", "left")
    played = F.coalesce(F.col("matches_played"), F.lit(0))

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)

    def avg(c: str) -> Column:
        return F.when(played > 0, F.col(c) / played).otherwise(F.lit(0.0)).cast("double")

    return joined.select(
        "team_id", "team_name",
        played.cast("int").alias("matches_played"),
        zero("wins"), zero("losses"), zero("draws"),
        zero("total_goals_scored"), zero("total_goals_conceded"), zero("goal_difference"),
        avg("total_goals_scored").alias("avg_goals_scored"),
        avg("total_goals_conceded").alias("avg_goals_conceded"),
        F.when(F.col("matches_played").isNull(), F.lit(idle_points))
        .otherwise(F.col("points")).cast("int").alias("points"),
    )


def rank_order(name: str = "team_name", collation: str = NAME_COLLATION) -> list[Column]:
    """Points desc, goal difference desc, name by collation, then team id."""
    return [F.col("points").desc(), F.col("goal_difference").desc(),
            F.collate(F.col(name), collation).asc(), F.col("team_id").asc()]


def rank_teams(stats: DataFrame, partition_by: list[str] | None = None,
               collation: str = NAME_COLLATION) -> DataFrame:
    """Add ``rank`` 1..n without ties: points, goal difference, name, team id.

    Without ``partition_by`` this is one ordered window over one row per team
    (the team table is a small dimension); with it, one window per group.
    """
    w = Window.orderBy(*rank_order(collation=collation))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*rank_order(collation=collation))
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))


def gold_team_stats(teams: DataFrame, matches: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """The team statistics table."""
    stats = team_statistics(teams, matches)
    return stats.select(
        "team_id", "team_name", "matches_played", "wins", "losses", "draws",
        "total_goals_scored", "total_goals_conceded", "goal_difference",
        "avg_goals_scored", "avg_goals_conceded",
        F.lit(run_ts).cast("timestamp_ntz").alias("last_updated"),
    )


def league_table(stats: DataFrame, run_ts: _dt.datetime,
                 competition_id: int = LEAGUE_COMPETITION_ID) -> DataFrame:
    """The league table from team statistics: rank, points, difference, played."""
    ranked = rank_teams(stats)
    return ranked.select(
        F.lit(competition_id).cast("long").alias("competition_id"),
        "team_id", "team_name", "rank", "points", "goal_difference", "matches_played",
        F.lit(run_ts).cast("timestamp_ntz").alias("last_updated"),
    )


def gold_league_standings(teams: DataFrame, matches: DataFrame, run_ts: _dt.datetime,
                          idle_points: int = 1) -> DataFrame:
    """The pooled league table over every stored match."""
    return league_table(team_statistics(teams, matches, idle_points), run_ts)


def gold_tables(teams: DataFrame, matches: DataFrame, run_ts: _dt.datetime,
                idle_points: int = 1) -> tuple[DataFrame, DataFrame]:
    """Both gold tables from one shared per-team aggregate."""
    return gold_tables_from(team_statistics(teams, matches, idle_points), run_ts)


def gold_tables_from(stats: DataFrame, run_ts: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Both gold tables from per-team statistics (``team_statistics``)."""
    team_stats = stats.select(
        "team_id", "team_name", "matches_played", "wins", "losses", "draws",
        "total_goals_scored", "total_goals_conceded", "goal_difference",
        "avg_goals_scored", "avg_goals_conceded",
        F.lit(run_ts).cast("timestamp_ntz").alias("last_updated"),
    )
    return team_stats, league_table(stats, run_ts)


# ---------------------------------------------------------------- grouped tables

def standings_by_competition_season(teams: DataFrame, matches: DataFrame,
                                    idle_points: int = 1) -> DataFrame:
    """One league table per (competition_id, season_id); null ids form their own group.

    A group's teams are the known teams that appear in any of its matches.
    """
    keys = ["competition_id", "season_id"]
    members = matches.select(*keys, F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")) \
        .where(F.col("team_id").isNotNull()).distinct()
    members = members.join(teams.select("team_id", "team_name"), "team_id")
    rows = team_match_rows_grouped(matches, keys)
    totals = _grouped_totals(rows, keys)
    # Null-safe join on the group keys: a null competition or season is a group.
    m, t = members.alias("m"), totals.alias("t")
    cond = [F.col(f"m.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys] + [F.col("m.team_id") == F.col("t.team_id")]
    joined = m.join(t, cond, "left").select(
        *[F.col(f"m.{k}").alias(k) for k in keys], F.col("m.team_id").alias("team_id"), "m.team_name",
        F.coalesce(F.col("t.points"), F.lit(idle_points)).cast("int").alias("points"),
        F.coalesce(F.col("t.goal_difference"), F.lit(0)).cast("int").alias("goal_difference"),
        F.coalesce(F.col("t.matches_played"), F.lit(0)).cast("int").alias("matches_played"),
    )
    ranked = rank_teams(joined, partition_by=keys)
    return ranked.select(*keys, "team_id", "team_name", "rank", "points", "goal_difference", "matches_played")


def team_match_rows_grouped(matches: DataFrame, keys: list[str]) -> DataFrame:
    """``team_match_rows`` keeping extra grouping columns of the match."""
    fin = finished(matches).select(*keys, "match_id", "home_team_id", "away_team_id",
                                   _h().alias("h"), _a().alias("a"))
    rows = fin.select(
        "*", F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id"),
    ).where(F.col("team_id").isNotNull())
    return rows.select(
        *keys, "team_id", "match_id",
        (F.col("team_id") == F.col("home_team_id")).alias("is_home"),
        (F.col("team_id") == F.col("away_team_id")).alias("is_away"),
        "h", "a",
    )


def _grouped_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    home, away = F.col("is_home"), F.col("is_away")
    h, a = F.col("h"), F.col("a")
    win = (home & (h > a)) | (away & (a > h))
    scored = F.when(home, h).otherwise(a)
    conceded = F.when(home, a).otherwise(h)
    return rows.groupBy(*keys, "team_id").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum(F.when(win, 3).when(h == a, 1).otherwise(0)).alias("points"),
        F.sum(scored - conceded).alias("goal_difference"),
    )


def standings_by_matchday(teams: DataFrame, matches: DataFrame, idle_points: int = 1) -> DataFrame:
    """Cumulative league table after each matchday of each competition season.

    Only matches with a matchday count.  For each group, each of its matchdays
    ``d`` and each of its teams, totals cover finished matches with matchday
    <= d.  Per-matchday deltas are aggregated first, then the grid of
    (group, matchday) x (group, team) is built by an equi-join on the group and
    filled by a running sum per team; its size is the size of the output.
    """
    keys = ["competition_id", "season_id"]
    dated = matches.where(F.col("matchday").isNotNull())
    members = dated.select(*keys, F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")) \
        .where(F.col("team_id").isNotNull()).distinct() \
        .join(teams.select("team_id", "team_name"), "team_id")
    days = dated.select(*keys, "matchday").distinct()
    rows = team_match_rows_grouped(dated, keys + ["matchday"])
    deltas = _grouped_totals(rows, keys + ["matchday"])
    m, d = members.alias("m"), days.alias("d")
    grid = m.join(d, [F.col(f"m.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys]).select(
        *[F.col(f"m.{k}").alias(k) for k in keys], "m.team_id", "m.team_name", "d.matchday")
    g, x = grid.alias("g"), deltas.alias("x")
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"x.{k}")) for k in keys] + [
        F.col("g.team_id") == F.col("x.team_id"), F.col("g.matchday") == F.col("x.matchday")]
    filled = g.join(x, cond, "left").select(
        *[F.col(f"g.{k}").alias(k) for k in keys], F.col("g.team_id").alias("team_id"), "g.team_name",
        F.col("g.matchday").alias("matchday"),
        F.coalesce(F.col("x.matches_played"), F.lit(0)).alias("d_played"),
        F.coalesce(F.col("x.points"), F.lit(0)).alias("d_points"),
        F.coalesce(F.col("x.goal_difference"), F.lit(0)).alias("d_gd"),
    )
    running = Window.partitionBy(*keys, "team_id").orderBy("matchday") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = filled.select(
        *keys, "team_id", "team_name", "matchday",
        F.sum("d_played").over(running).alias("matches_played"),
        F.sum("d_points").over(running).alias("_points"),
        F.sum("d_gd").over(running).alias("goal_difference"),
    ).withColumn(
        "points", F.when(F.col("matches_played") == 0, F.lit(idle_points)).otherwise(F.col("_points"))
    )
    ranked = rank_teams(cum.select(
        *keys, "matchday", "team_id", "team_name",
        F.col("points").cast("int").alias("points"),
        F.col("goal_difference").cast("int").alias("goal_difference"),
        F.col("matches_played").cast("int").alias("matches_played"),
    ), partition_by=keys + ["matchday"])
    return ranked.select(*keys, "matchday", "team_id", "rank", "points", "goal_difference", "matches_played")


def team_form(teams: DataFrame, matches: DataFrame, size: int = 5) -> DataFrame:
    """Form after each finished match: the team's last ``size`` results, oldest first.

    One row per (team of the team table, finished match it played), in
    kick-off order (match id breaks ties).  ``form`` spells the outcomes
    (``W``, ``D``, ``L``), ``form_points`` and ``form_goal_difference`` sum
    them.  A team meeting itself is counted from its home side.  Built on a
    range-partitioned scan, so a team that plays in most matches is still
    spread over many tasks.
    """
    from scoreline.operators import sequence

    fin = finished(matches).select("match_id", "match_date", "home_team_id", "away_team_id",
                                   _h().alias("h"), _a().alias("a"))
    rows = fin.select("*", F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id")) \
        .where(F.col("team_id").isNotNull())
    home = F.col("team_id") == F.col("home_team_id")
    gd = F.when(home, F.col("h") - F.col("a")).otherwise(F.col("a") - F.col("h"))
    rows = rows.join(teams.select("team_id"), "team_id", "left_semi").select(
        "team_id", "match_id", "match_date",
        F.when(gd > 0, "W").when(gd == 0, "D").otherwise("L").alias("outcome"),
        F.when(gd > 0, 3).when(gd == 0, 1).otherwise(0).alias("points"),
        gd.cast("int").alias("gd"))
    order = ["match_date", "match_id"]
    trailed = sequence.with_trailing(sequence.in_pieces(rows, F.date_trunc("month", "match_date")), "team_id", order,
                                     ["outcome", "points", "gd"], size)
    return trailed.select(
        "team_id", "match_id", "match_date",
        F.array_join(F.transform("trail", lambda x: x["outcome"]), "").alias("form"),
        F.aggregate("trail", F.lit(0), lambda acc, x: acc + x["points"]).cast("int").alias("form_points"),
        F.aggregate("trail", F.lit(0), lambda acc, x: acc + x["gd"]).cast("int").alias("form_goal_difference"))


# ---------------------------------------------------------------- SQL statements
# What the statistics mean, one row per team and match, for DuckDB over the stored tables.

FINISHED_MATCHES_SQL = """
SELECT match_id, home_team_id, away_team_id, full_time_home, full_time_away
FROM silver_matches WHERE match_status = 'FINISHED'
"""

SIDE_SCORES_SQL = """
WITH f AS (
  SELECT match_id, home_team_id, away_team_id,
         COALESCE(full_time_home, 0) AS h, COALESCE(full_time_away, 0) AS a
  FROM silver_matches WHERE match_status = 'FINISHED'),
s AS (
  SELECT match_id, 'home' AS side, home_team_id AS team_id, h AS gf, a AS ga FROM f WHERE home_team_id IS NOT NULL
  UNION ALL
  SELECT match_id, 'away' AS side, away_team_id AS team_id, a AS gf, h AS ga FROM f WHERE away_team_id IS NOT NULL)
SELECT match_id, side, team_id, CAST(gf AS INTEGER) AS goals_for, CAST(ga AS INTEGER) AS goals_against,
       CAST(gf - ga AS INTEGER) AS margin,
       CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS outcome
FROM s
"""

_APPEARANCES = """
WITH sides AS (
  SELECT match_id, home_team_id, away_team_id, home_team_id AS team_id, 1 AS home,
         IFNULL(full_time_home, 0) AS gf, IFNULL(full_time_away, 0) AS ga
  FROM silver_matches WHERE match_status = 'FINISHED'
  UNION ALL
  SELECT match_id, home_team_id, away_team_id, away_team_id, 0, IFNULL(full_time_away, 0), IFNULL(full_time_home, 0)
  FROM silver_matches WHERE match_status = 'FINISHED'),
appearances AS (
  SELECT team_id, match_id, any_value(home_team_id) = team_id AS is_home, any_value(away_team_id) = team_id AS is_away,
         max(gf - ga) AS best, min(gf - ga) AS worst, arg_max(gf, home) AS scored, arg_max(ga, home) AS conceded
  FROM sides WHERE team_id IS NOT NULL GROUP BY team_id, match_id)
"""

TEAM_MATCH_PAIRS_SQL = _APPEARANCES + """
SELECT team_id, team_name, match_id, is_home, is_away FROM silver_teams LEFT JOIN appearances USING (team_id)
"""

MATCHES_PLAYED_SQL = _APPEARANCES + """
SELECT team_id, CAST((SELECT count(*) FROM appearances a WHERE a.team_id = t.team_id) AS INTEGER) AS matches_played
FROM silver_teams t
"""

WIN_LOSS_DRAW_SQL = _APPEARANCES + """
SELECT team_id, CAST(count_if(best > 0) AS INTEGER) AS wins, CAST(count_if(worst < 0) AS INTEGER) AS losses,
       CAST(count_if(best = 0 AND worst = 0) AS INTEGER) AS draws
FROM silver_teams LEFT JOIN appearances USING (team_id) GROUP BY team_id
"""

GOAL_TOTALS_SQL = _APPEARANCES + """
SELECT team_id, CAST(IFNULL(sum(scored), 0) AS INTEGER) AS total_goals_scored,
       CAST(IFNULL(sum(conceded), 0) AS INTEGER) AS total_goals_conceded,
       CAST(IFNULL(sum(scored - conceded), 0) AS INTEGER) AS goal_difference
FROM silver_teams LEFT JOIN appearances USING (team_id) GROUP BY team_id
"""

GOAL_AVERAGES_SQL = _APPEARANCES + """
SELECT team_id, IFNULL(avg(scored), 0.0) AS avg_goals_scored, IFNULL(avg(conceded), 0.0) AS avg_goals_conceded
FROM silver_teams LEFT JOIN appearances USING (team_id) GROUP BY team_id
"""

LEAGUE_POINTS_SQL = _APPEARANCES + """
SELECT team_id, CAST(IFNULL(sum(3 * (best > 0)::INT + (best = 0)::INT), 1) AS INTEGER) AS points
FROM silver_teams LEFT JOIN appearances USING (team_id) GROUP BY team_id
"""

HOME_AWAY_SPLIT_SQL = """
WITH f AS (
  SELECT match_id, home_team_id, away_team_id,
         COALESCE(full_time_home, 0) AS h, COALESCE(full_time_away, 0) AS a
  FROM silver_matches WHERE match_status = 'FINISHED'),
s AS (
  SELECT home_team_id AS team_id, 'home' AS venue, h AS gf, a AS ga FROM f
  UNION ALL
  SELECT away_team_id AS team_id, 'away' AS venue, a AS gf, h AS ga FROM f),
v AS (
  SELECT team_id, 'home' AS venue FROM silver_teams
  UNION ALL
  SELECT team_id, 'away' AS venue FROM silver_teams)
SELECT v.team_id, v.venue,
  CAST(COUNT(s.team_id) AS INTEGER) AS played,
  CAST(COUNT(s.team_id) FILTER (WHERE s.gf > s.ga) AS INTEGER) AS wins,
  CAST(COUNT(s.team_id) FILTER (WHERE s.gf = s.ga) AS INTEGER) AS draws,
  CAST(COUNT(s.team_id) FILTER (WHERE s.gf < s.ga) AS INTEGER) AS losses,
  CAST(COALESCE(SUM(s.gf), 0) AS INTEGER) AS goals_for,
  CAST(COALESCE(SUM(s.ga), 0) AS INTEGER) AS goals_against
FROM v LEFT JOIN s ON s.team_id = v.team_id AND s.venue = v.venue
GROUP BY v.team_id, v.venue
"""
