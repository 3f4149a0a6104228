"""Forecasts of matches still to be played, from the strength of every team in all results so far.

Home goals are Poisson with mean H * s(home) / s(away), away goals with mean
A * s(away) / s(home), where H and A are the mean goals of all results.  The
strengths maximise the likelihood of the results less half the sum of their
squared logarithms, which has exactly one maximum.

Spark first reduces all results to one row for each pair of teams that met:
the likelihood needs no more.  Then rounds of coordinate steps climb to the
maximum: the teams are cut into blocks of whole leagues, every task solves its
block by Newton's method with all other teams held still, and a search along
the joint step finds how far to go.  Leagues meet only in cups, so few rounds
are needed; teams that fit one block need a single one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.operators.gold import finished
from scoreline.session import ship_package, stored

#: Teams that one task solves for at once, about: leagues are kept whole.
BLOCK_TEAMS = 1000
#: Largest change of a log-strength at which the rounds end.
TOLERANCE = 1e-10
UPCOMING = ("SCHEDULED", "TIMED")
#: Parts of the joint step at which the search looks first.
_PARTS = [k / 8 for k in range(17)]


def results(matches: DataFrame) -> DataFrame:
    """Finished matches between two teams: competition_id, home, away and goals x and y (null is 0)."""
    return finished(matches).where("home_team_id <> away_team_id").select(
        "competition_id", F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away"),
        F.coalesce("full_time_home", F.lit(0)).alias("x"), F.coalesce("full_time_away", F.lit(0)).alias("y"))


def meetings(played: DataFrame, home_mean: float, away_mean: float) -> DataFrame:
    """What the likelihood needs of each ordered pair of teams that met: team, other, net, up and down.

    With d as the difference of their log-strengths, their results add
    net * d - up * exp(d) - down * exp(-d) to it.
    """
    sides = played.select(F.inline(F.array(
        F.struct(F.col("home").alias("team"), F.col("away").alias("other"), (F.col("x") - F.col("y")).alias("net"), F.lit(1).alias("at_home")),
        F.struct(F.col("away").alias("team"), F.col("home").alias("other"), (F.col("y") - F.col("x")).alias("net"), F.lit(0).alias("at_home")),
    )))
    home, away = F.sum("at_home"), F.count("*") - F.sum("at_home")
    return sides.groupBy("team", "other").agg(
        F.sum("net").cast("double").alias("net"), (home * home_mean + away * away_mean).alias("up"),
        (home * away_mean + away * home_mean).alias("down"))


def blocks(played: DataFrame) -> DataFrame:
    """Every team with its block; the teams that play most in one competition share it."""
    seen = played.select("competition_id", F.explode(F.array("home", "away")).alias("team"))
    league = stored(seen.groupBy("team", "competition_id").agg(F.count("*").alias("n")).groupBy("team").agg(
        F.max(F.struct("n", "competition_id"))["competition_id"].alias("league")), "team-leagues")
    return league.select("team", F.pmod(F.xxhash64("league"), F.lit(-(-league.count() // BLOCK_TEAMS))).alias("block"))


def _solve(rows: pd.DataFrame) -> pd.DataFrame:
    """The best log-strengths of one block's teams while all other teams keep theirs, as steps from the present ones."""
    teams, team = np.unique(rows["team"], return_inverse=True)
    other = np.minimum(np.searchsorted(teams, rows["other"]), len(teams) - 1)
    inside = teams[other] == rows["other"].to_numpy()
    net, up, down, fixed = (rows[c].to_numpy() for c in ("net", "up", "down", "theirs"))
    start = np.zeros(len(teams))
    start[team] = rows["own"]
    own = start.copy()
    for _ in range(500):
        apart = own[team] - np.where(inside, own[other], fixed)
        rise, fall = up * np.exp(apart), down * np.exp(-apart)
        slope = np.bincount(team, net - rise + fall, len(teams)) - own
        curve = np.diag(1 + np.bincount(team, rise + fall, len(teams)))
        np.subtract.at(curve, (team[inside], other[inside]), (rise + fall)[inside])
        step = np.linalg.solve(curve, slope)
        far = np.abs(step).max()
        own += step * min(1.0, 0.5 / max(far, 0.5))
        if far < TOLERANCE / 100:
            break
    return pd.DataFrame({"team": teams, "own": start, "step": own - start})


def _how_far(pairs: DataFrame, moved: DataFrame) -> float:
    """Where along the joint step the likelihood is highest, within the precision of a straight line between two parts."""
    other = moved.select(F.col("team").alias("other"), F.col("own").alias("theirs"), F.col("step").alias("their_step"))
    apart, pace = F.col("own") - F.col("theirs"), F.col("step") - F.col("their_step")

    def slope(part: float) -> Column:
        d = apart + part * pace
        return F.sum((F.col("net") - F.col("up") * F.exp(d) + F.col("down") * F.exp(-d)) * pace) / 2

    of_pairs = pairs.join(moved, "team").join(other, "other").agg(*[slope(p).alias(f"p{k}") for k, p in enumerate(_PARTS)]).first()
    held = moved.agg(F.sum(F.col("own") * F.col("step")), F.sum(F.col("step") * F.col("step"))).first()
    slopes = [s - held[0] - p * held[1] for s, p in zip(of_pairs, _PARTS, strict=True)]
    for k in range(1, len(_PARTS)):
        if slopes[k] <= 0:
            return _PARTS[k - 1] + (_PARTS[k] - _PARTS[k - 1]) * slopes[k - 1] / (slopes[k - 1] - slopes[k])
    return _PARTS[-1]


def log_strengths(pairs: DataFrame, in_blocks: DataFrame) -> DataFrame:
    """The log-strength of every team with results: team and own."""
    ship_package(pairs.sparkSession)
    pairs = stored(pairs.join(in_blocks, "team"), "team-pairs")
    now = in_blocks.select("team", F.lit(0.0).alias("own"))
    while True:
        other = now.select(F.col("team").alias("other"), F.col("own").alias("theirs"))
        moved = stored(pairs.join(now, "team").join(other, "other").groupBy("block").applyInPandas(
            _solve, "team long, own double, step double"), "strength-steps")
        if (moved.agg(F.max(F.abs("step"))).first()[0] or 0.0) <= TOLERANCE:
            return now
        part = _how_far(pairs, moved)
        now = moved.select("team", (F.col("own") + part * F.col("step")).alias("own"))


def outcome_chances(home_mean: Column, away_mean: Column) -> Column:
    """Chances that independent Poisson numbers of these means are in favour of home, equal, or of away.

    Adds up all scores that are not beyond the precision of a double.
    """
    most = F.greatest(home_mean, away_mean)
    upto = F.sequence(F.lit(0), F.ceil(most + 12 * F.sqrt(most) + 30).cast("int"))
    zero = F.lit(0.0)
    log = lambda mean: F.when(mean > 0, F.log(mean)).otherwise(-1e9)
    # at each number of goals: the log-chance of just that many, and the chance of fewer, on both sides
    start = F.struct((-home_mean).alias("x"), (-away_mean).alias("y"), zero.alias("fewer_x"), zero.alias("fewer_y"),
                     zero.alias("home"), zero.alias("draw"), zero.alias("away"))

    def add(s: Column, k: Column) -> Column:
        more = F.when(k > 0, F.log(k.cast("double"))).otherwise(0.0)
        x = s["x"] + F.when(k > 0, log(home_mean) - more).otherwise(0.0)
        y = s["y"] + F.when(k > 0, log(away_mean) - more).otherwise(0.0)
        return F.struct(
            x.alias("x"), y.alias("y"), (s["fewer_x"] + F.exp(x)).alias("fewer_x"), (s["fewer_y"] + F.exp(y)).alias("fewer_y"),
            (s["home"] + F.exp(x) * s["fewer_y"]).alias("home"), (s["draw"] + F.exp(x + y)).alias("draw"),
            (s["away"] + F.exp(y) * s["fewer_x"]).alias("away"))

    return F.aggregate(upto, start, add)


def forecast(matches: DataFrame, upcoming: DataFrame | None = None) -> DataFrame:
    """Expected goals and chances of home win, draw and away win.

    Learns from the finished matches of `matches`; forecasts `upcoming`, by
    default those of its matches that are scheduled or timed, where both teams
    are known and differ.  A team without results has strength 1.  Without any
    results there are no forecasts.
    """
    played = results(matches)
    home_mean, away_mean = played.agg(F.avg("x"), F.avg("y")).first()
    open_matches = upcoming if upcoming is not None else matches.where(F.col("match_status").isin(*UPCOMING))
    open_matches = open_matches.where("home_team_id <> away_team_id").select("match_id", "home_team_id", "away_team_id")
    if home_mean is None:
        open_matches, home_mean, away_mean = open_matches.limit(0), 0.0, 0.0
    strength = log_strengths(meetings(played, home_mean, away_mean), blocks(played))
    home = strength.select(F.col("team").alias("home_team_id"), F.col("own").alias("home"))
    away = strength.select(F.col("team").alias("away_team_id"), F.col("own").alias("away"))
    apart = F.coalesce("home", F.lit(0.0)) - F.coalesce("away", F.lit(0.0))
    means = open_matches.join(home, "home_team_id", "left").join(away, "away_team_id", "left").select(
        "match_id", (home_mean * F.exp(apart)).alias("home_goals"), (away_mean * F.exp(-apart)).alias("away_goals"))
    return means.withColumn("p", outcome_chances(F.col("home_goals"), F.col("away_goals"))).select(
        "match_id", "home_goals", "away_goals", F.col("p.home").alias("p_home"), F.col("p.draw").alias("p_draw"), F.col("p.away").alias("p_away"))
