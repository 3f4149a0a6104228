"""Team statistics and league tables: SQL statements on the stored tables, and a hand-built season."""

from __future__ import annotations

import datetime as dt

import pytest
from scoreline.operators import gold

RUN_TS = dt.datetime(2026, 1, 1)


# A hand-built season: names and clubs are made up for the test.
TEAMS = [(1, "Alder FC"), (2, "Birch United"), (3, "Cedar Town AFC"), (4, "Dune Rovers"),
         (5, "Fir Athletic"), (6, "Elm City")]
MATCH_COLUMNS = "match_id BIGINT, match_status STRING, home_team_id BIGINT, away_team_id BIGINT, " \
                "full_time_home INT, full_time_away INT, competition_id BIGINT, season_id BIGINT, matchday INT"
MATCHES = [
    (101, "FINISHED", 1, 2, 2, 1, 2021, 25, 1),
    (102, "FINISHED", 3, 4, 1, 1, 2021, 25, 1),
    (103, "TIMED", 5, 6, None, None, 2021, 25, 2),
    (104, "FINISHED", 2, 3, None, None, 2021, 25, 2),
    (105, "FINISHED", 4, 1, 0, 3, None, 25, 3),
    (106, "finished", 1, 2, 9, 0, 2021, 25, 3),
    (107, "FINISHED", None, 4, 5, 0, 2021, 25, 3),
]


def _frames(spark):
    teams = spark.createDataFrame(TEAMS, "team_id BIGINT, team_name STRING")
    matches = spark.createDataFrame(MATCHES, MATCH_COLUMNS)
    return teams, matches


def test_hand_built_league_table(spark):
    teams, matches = _frames(spark)
    table = gold.gold_league_standings(teams, matches, RUN_TS).orderBy("rank").collect()
    got = [(r["rank"], r["team_id"], r["matches_played"], r["goal_difference"], r["points"]) for r in table]
    # 106 is not FINISHED (lower case); 107's home side is unknown, so only the away side is credited.
    assert got == [
        (1, 1, 2, 4, 6),
        (2, 3, 2, 0, 2),
        (3, 6, 0, 0, 1),
        (4, 5, 0, 0, 1),
        (5, 2, 2, -1, 1),
        (6, 4, 3, -8, 1),
    ]
    assert all(r["competition_id"] == 2021 and r["last_updated"] == RUN_TS for r in table)
    corrected = gold.gold_league_standings(teams, matches, RUN_TS, idle_points=0).orderBy("rank").collect()
    assert [r["team_id"] for r in corrected] == [1, 3, 2, 4, 6, 5]


def test_hand_built_team_stats(spark):
    teams, matches = _frames(spark)
    rows = {r["team_id"]: r for r in gold.gold_team_stats(teams, matches, RUN_TS).collect()}
    alder = rows[1]
    assert (alder["matches_played"], alder["wins"], alder["losses"], alder["draws"]) == (2, 2, 0, 0)
    assert (alder["total_goals_scored"], alder["total_goals_conceded"]) == (5, 1)
    assert alder["avg_goals_scored"] == 2.5 and alder["avg_goals_conceded"] == 0.5
    assert rows[5]["draws"] == 0 and rows[5]["avg_goals_scored"] == 0.0
    assert (rows[2]["draws"], rows[2]["losses"]) == (1, 1)


def test_self_match_counts_once_as_win_and_loss(spark):
    teams = spark.createDataFrame([(7, "Solo")], "team_id BIGINT, team_name STRING")
    matches = spark.createDataFrame([(1, "FINISHED", 7, 7, 2, 1, 1, 1, 1)], MATCH_COLUMNS)
    r = gold.gold_team_stats(teams, matches, RUN_TS).first()
    assert (r["matches_played"], r["wins"], r["losses"], r["draws"]) == (1, 1, 1, 0)
    assert (r["total_goals_scored"], r["total_goals_conceded"]) == (2, 1)
    assert gold.team_statistics(teams, matches).first()["points"] == 3


def test_name_tie_break_uses_root_collation(spark):
    teams = spark.createDataFrame([(1, "AFC Zed"), (2, "Aber")], "team_id BIGINT, team_name STRING")
    matches = spark.createDataFrame([], MATCH_COLUMNS)
    ranked = gold.gold_league_standings(teams, matches, RUN_TS).orderBy("rank").collect()
    assert [r["team_name"] for r in ranked] == ["Aber", "AFC Zed"]


def test_standings_by_matchday_accumulate(spark):
    teams, matches = _frames(spark)
    rows = gold.standings_by_matchday(teams, matches).collect()
    by = {(r["matchday"], r["team_id"]): r for r in rows}
    assert by[(1, 1)]["points"] == 3 and by[(1, 1)]["rank"] == 1
    assert by[(1, 2)]["points"] == 0
    assert by[(1, 5)]["points"] == 1 and by[(1, 5)]["matches_played"] == 0
    assert by[(3, 4)]["matches_played"] == 2 and by[(3, 4)]["goal_difference"] == -5
    assert {r["matchday"] for r in rows} == {1, 2, 3}


def test_standings_by_group_keep_null_groups(spark):
    teams, matches = _frames(spark)
    rows = gold.standings_by_competition_season(teams, matches).collect()
    null_group = [r for r in rows if r["competition_id"] is None]
    assert {r["team_id"] for r in null_group} == {1, 4}
    assert {r["rank"] for r in null_group} == {1, 2}
