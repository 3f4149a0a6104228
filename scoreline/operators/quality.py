"""Constraint checks.  Parquet enforces no key or not-null rule, so these are operators.

Each check returns the violating rows, labelled, rather than failing: the
loads use them to reject whole documents and to report why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.elements import has_date, in_scope


def not_null_violations(elements: DataFrame) -> DataFrame:
    """Candidate rows of a load that break a not-null rule.

    ``elements`` has object_key, pos, m and id_text (all documents, no
    rejection).  Rules: ``team_name`` (a reported side with a null name; side
    0 or 1), ``match_date`` (an in-scope element whose kick-off is missing,
    null or empty), ``raw_match_id`` (a dated element whose id is missing or
    null).  Columns: object_key, pos, rule, side.  One pass: each element is
    exploded into the rules it breaks.
    """
    m = F.col("m")
    scoped = in_scope(m, F.col("id_text"))

    def broken(condition: Column, rule: str, side: int | None = None) -> Column:
        return F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(side).cast("int").alias("side")))

    def nameless(team: Column) -> Column:
        return scoped & team["id"].isNotNull() & (team["id"] != 0) & team["name"].isNull()

    rules = F.array(
        broken(nameless(m["homeTeam"]), "team_name", 0),
        broken(nameless(m["awayTeam"]), "team_name", 1),
        broken(scoped & (m["utcDate"].isNull() | (m["utcDate"] == "")), "match_date"),
        broken(has_date(m) & m["id"].isNull() & F.col("id_text").isNull(), "raw_match_id"),
    )
    return elements.select("object_key", "pos", F.inline(F.array_compact(rules)))


def duplicate_keys(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by more than one row, and null keys.

    Columns: table_name, key_column, key_value (decimal text, null for null), n.
    The count is a partial aggregate, so a hot key costs one row per map task.
    """
    counted = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counted.where((F.col("n") > 1) | F.col(key).isNull()).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        F.col(key).cast("string").alias("key_value"), F.col("n").cast("long").alias("n"))


def foreign_key_violations(children: DataFrame, stored_teams: DataFrame) -> DataFrame:
    """Match sides whose team id is not null and absent from the team table the load produces.

    ``children`` has object_key, pos, m (in-scope elements, no rejection).
    The produced team table holds the stored teams plus every reported side
    whose id is usable (not null, not 0).  Every side with a non-zero id is
    therefore its own parent, and only sides with id 0 can lack one: those are
    anti-joined with the stored team ids.  One scan of the documents, and the
    join input is the (few) id-0 sides.
    """
    sides = children.select(
        "object_key", "pos",
        F.posexplode(F.array(F.col("m.homeTeam.id"), F.col("m.awayTeam.id"))).alias("side", "team_id"),
    ).where(F.col("team_id") == 0)
    return sides.join(stored_teams.select("team_id"), "team_id", "left_anti").select(
        "object_key", "pos", F.col("side").cast("int").alias("side"), "team_id")


__all__ = ["not_null_violations", "duplicate_keys", "foreign_key_violations"]


# ---------------------------------------------------------------- stored matches

#: Two matches of one team that kick off less than this many seconds apart contradict each other.
APART = 2 * 3600
_OPEN = ("SCHEDULED", "TIMED", "IN_PLAY", "PAUSED")
MATCH_RULES = ("winner_differs", "half_time_exceeds", "missing_score", "finished_before_kickoff", "result_overdue",
               "self_match", "team_double_booked")


def double_booked(matches: DataFrame) -> DataFrame:
    """match_id of every match that shares a team with another one less than APART seconds before or after.

    Of all kick-offs of a team, only the nearest before and after a match can
    decide, so a team's history is never paired with itself.  Histories are
    cut into days; what one day needs of the days around it is their last and
    first kick-off, so a team with most of the matches is still spread out.
    """
    sides = matches.select(
        "match_id", F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id"),
        F.unix_micros("match_date").alias("at")).where("team_id is not null and at is not null").withColumn(
        "day", F.floor(F.col("at") / 86_400_000_000))
    ends = sides.groupBy("team_id", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    # the edges of a day stand beside its own kick-offs as rows without a match
    around = ends.select("team_id", F.inline(F.array(
        F.struct((F.col("day") + 1).alias("day"), F.col("last").alias("at")),
        F.struct((F.col("day") - 1).alias("day"), F.col("first").alias("at")))))
    of_day = Window.partitionBy("team_id", "day").orderBy("at", "match_id")
    near = lambda other: F.coalesce(F.abs(F.col("at") - other) < APART * 1_000_000, F.lit(False))
    rows = sides.unionByName(around, allowMissingColumns=True)
    clashes = rows.select("match_id", (near(F.lag("at").over(of_day)) | near(F.lead("at").over(of_day))).alias("clash"))
    return clashes.where("clash and match_id is not null").select("match_id").distinct()


def match_violations(matches: DataFrame) -> DataFrame:
    """Every stored match whose values contradict each other or another match: match_id and rule.

    ``result_overdue`` measures against the table's latest update.  A null
    breaks a rule only where the rule is about a missing value.
    """
    h, a = F.col("full_time_home"), F.col("full_time_away")
    done = F.col("match_status") == "FINISHED"
    winner = F.when(h > a, "HOME_TEAM").when(h < a, "AWAY_TEAM").otherwise("DRAW")
    now = matches.agg(F.max("updated_at")).first()[0]
    overdue = F.col("match_date").cast("timestamp_ntz") < F.lit(now).cast("timestamp_ntz") - F.expr("INTERVAL 24 HOURS")
    flags = {
        "winner_differs": done & (F.col("duration") == "REGULAR") & h.isNotNull() & a.isNotNull() & ~F.col("winner").eqNullSafe(winner),
        "half_time_exceeds": F.coalesce(F.col("half_time_home") > h, F.lit(False)) | F.coalesce(F.col("half_time_away") > a, F.lit(False)),
        "missing_score": done & (h.isNull() | a.isNull()),
        "finished_before_kickoff": done & (F.col("last_updated") < F.col("match_date")),
        "result_overdue": F.col("match_status").isin(*_OPEN) & overdue,
        "self_match": F.col("home_team_id") == F.col("away_team_id"),
    }
    broken = F.array_compact(F.array(*[F.when(flag, F.lit(rule)) for rule, flag in flags.items()]))
    alone = matches.select("match_id", F.explode(broken).alias("rule"))
    return alone.unionByName(double_booked(matches).withColumn("rule", F.lit("team_double_booked")))


def violation_counts(violations: DataFrame) -> DataFrame:
    """Number of violations of each rule of ``match_violations``, zeros included: rule and n."""
    rules = violations.sparkSession.createDataFrame([(r,) for r in MATCH_RULES], "rule string")
    counts = violations.groupBy("rule").agg(F.count("*").alias("n"))
    return rules.join(counts, "rule", "left").select("rule", F.coalesce("n", F.lit(0)).alias("n"))
