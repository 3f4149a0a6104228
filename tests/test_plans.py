"""Plan shapes that keep the jobs fast at scale."""

from __future__ import annotations

import re

import pytest

from scoreline import jobs
from scoreline.plans import raw as raw_plan
from scoreline.plans import silver as silver_plan

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
BAD_JOINS = ("NestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", ["league_table", "corrected_standings", "join_team_matches", "win_loss_draw",
                                  "standings_by_competition_season", "standings_by_matchday", "head_to_head",
                                  "team_form", "match_change_log", "upsert_matches", "upsert_teams",
                                  "check_foreign_key", "late_file_report"])
def test_no_pair_joins_and_no_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in BAD_JOINS), name
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("build", [silver_plan.accepted_elements, silver_plan.rejects,
                                   silver_plan.checked_elements, raw_plan.raw_rows, raw_plan.raw_rejects,
                                   raw_plan.checked_elements])
def test_each_document_is_parsed_once(spark, sf001, build):
    plan = _plan(build(jobs._read(spark, sf001, "feed_snapshots")))
    assert plan.count("StructField(matches,ArrayType") == 1
    assert plan.count("StructField(utcDate,StringType") == 1


@pytest.mark.parametrize("name", ["league_table", "head_to_head", "referee_workload", "competition_season_summary",
                                  "goal_quantiles", "approx_distinct_opponents", "raw_silver_reconcile"])
def test_reports_prune_json_and_push_filters(spark, sf001, name):
    text = _formatted(spark, getattr(jobs, name)(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and not any("raw_json" in s for s in schemas)


def test_finished_filter_reaches_the_scan(spark, sf001):
    text = _formatted(spark, jobs.league_table(spark, sf001))
    assert "EqualTo(match_status,FINISHED)" in text


def test_last_report_is_reduced_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.upsert_matches(spark, sf001))
    # A partial group limit sits below the exchange on the match id, a final one above it.
    assert plan.count("WindowGroupLimit") >= 2


def test_not_null_check_parses_each_document_once(spark, sf001):
    assert _plan(jobs.check_not_null(spark, sf001)).count("StructField(utcDate,StringType") == 1


def test_busy_teams_are_not_joined_from_the_outer_side(spark, sf001):
    plan = _plan(jobs.join_team_matches(spark, sf001))
    assert "LeftOuter" not in plan and "RightOuter" not in plan


def test_row_counts_equal_the_stored_tables(spark, sf001):
    teams = jobs._read(spark, sf001, "silver_teams").count()
    counts = {r["table_name"]: r["row_count"] for r in jobs.count_rows(spark, sf001).collect()}
    assert counts == {"silver_teams": teams, "gold_team_stats": teams, "gold_league_standings": teams}
