"""Schemas of the feed documents and of the stored tables, plus their constraints.

Feed documents are schemaless JSON, so they are always read with the explicit,
all-nullable schemas below and never with inference: optional objects such as
``extraTime`` come and go between documents and inference would change the
column set from run to run.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One element of a document's ``matches`` array.  Every field is nullable.
# ``referees`` is kept as raw JSON text so that unknown referee fields survive;
# it is parsed a second time (it is small) where the first referee is needed.
MATCH_ELEMENT_DDL = (
    "id BIGINT, utcDate STRING, lastUpdated STRING, status STRING, matchday INT, stage STRING, "
    "area STRUCT<id: BIGINT, name: STRING>, "
    "competition STRUCT<id: BIGINT, code: STRING, name: STRING>, "
    "season STRUCT<id: BIGINT>, "
    "homeTeam STRUCT<id: BIGINT, name: STRING, shortName: STRING, tla: STRING, crest: STRING>, "
    "awayTeam STRUCT<id: BIGINT, name: STRING, shortName: STRING, tla: STRING, crest: STRING>, "
    "score STRUCT<winner: STRING, duration: STRING, "
    "fullTime: STRUCT<home: INT, away: INT>, halfTime: STRUCT<home: INT, away: INT>, "
    "extraTime: STRUCT<home: INT, away: INT>, penalties: STRUCT<home: INT, away: INT>>, "
    "referees STRING"
)

REFEREES_DDL = "ARRAY<STRUCT<id: BIGINT, name: STRING, nationality: STRING>>"

# Top-level fields of a match element that the tables model.
MODELLED_FIELDS = (
    "id", "utcDate", "lastUpdated", "status", "matchday", "stage", "area", "competition",
    "season", "homeTeam", "awayTeam", "score", "referees",
)

# Document level: the matches array with each element kept as JSON text, and a
# corrupt-record column that is set when the body is not a JSON object.
DOCUMENT_DDL = "matches ARRAY<STRING>, _corrupt STRING"

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("body", T.StringType()),
])

SILVER_TEAMS = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("tla", T.StringType()),
    T.StructField("crest", T.StringType()),
])

SILVER_MATCHES = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("competition_id", T.LongType()),
    T.StructField("season_id", T.LongType()),
    T.StructField("matchday", T.IntegerType()),
    T.StructField("stage", T.StringType()),
    T.StructField("area_id", T.LongType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("match_date", T.TimestampType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("match_status", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("full_time_home", T.IntegerType()),
    T.StructField("full_time_away", T.IntegerType()),
    T.StructField("half_time_home", T.IntegerType()),
    T.StructField("half_time_away", T.IntegerType()),
    T.StructField("extra_time_home", T.IntegerType()),
    T.StructField("extra_time_away", T.IntegerType()),
    T.StructField("penalties_home", T.IntegerType()),
    T.StructField("penalties_away", T.IntegerType()),
    T.StructField("home_team_id", T.LongType()),
    T.StructField("away_team_id", T.LongType()),
    T.StructField("referee_primary_id", T.LongType()),
    T.StructField("referee_primary_name", T.StringType()),
    T.StructField("referee_primary_nationality", T.StringType()),
    T.StructField("referees", T.StringType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

RAW_MATCHES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("competition_name", T.StringType()),
    T.StructField("home_team_name", T.StringType()),
    T.StructField("away_team_name", T.StringType()),
    T.StructField("match_date", T.TimestampNTZType()),
    T.StructField("match_status", T.StringType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("inserted_at", T.TimestampNTZType()),
])

GOLD_TEAM_STATS = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("matches_played", T.IntegerType()),
    T.StructField("wins", T.IntegerType()),
    T.StructField("losses", T.IntegerType()),
    T.StructField("draws", T.IntegerType()),
    T.StructField("total_goals_scored", T.IntegerType()),
    T.StructField("total_goals_conceded", T.IntegerType()),
    T.StructField("goal_difference", T.IntegerType()),
    T.StructField("avg_goals_scored", T.DoubleType()),
    T.StructField("avg_goals_conceded", T.DoubleType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

GOLD_LEAGUE_STANDINGS = T.StructType([
    T.StructField("competition_id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("goal_difference", T.IntegerType()),
    T.StructField("matches_played", T.IntegerType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

TABLE_SCHEMAS = {
    "silver_teams": SILVER_TEAMS,
    "silver_matches": SILVER_MATCHES,
    "raw_matches": RAW_MATCHES,
    "gold_team_stats": GOLD_TEAM_STATS,
    "gold_league_standings": GOLD_LEAGUE_STANDINGS,
}

# Keys (each a tuple of columns) and required columns of every table.  The
# constraint checks read these; Parquet itself enforces neither.
TABLE_KEYS = {
    "silver_teams": [("team_id",)],
    "silver_matches": [("match_id",)],
    "raw_matches": [("id",), ("match_id",)],
    "gold_team_stats": [("team_id",)],
    "gold_league_standings": [("competition_id", "team_id")],
}

TABLE_NOT_NULL = {
    "silver_teams": ["team_id", "team_name"],
    "silver_matches": ["match_id", "match_date"],
    "raw_matches": ["id", "match_id"],
    "gold_team_stats": ["team_id", "team_name"],
    "gold_league_standings": ["competition_id", "team_id", "team_name"],
}

# Foreign keys: (child table, child column, parent table, parent column).
TABLE_FOREIGN_KEYS = [
    ("silver_matches", "home_team_id", "silver_teams", "team_id"),
    ("silver_matches", "away_team_id", "silver_teams", "team_id"),
]


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as DDL text, e.g. for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
