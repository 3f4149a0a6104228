"""The silver and raw loads against the plain-Python model, on whole stored tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

import feed_model as model
from scoreline import jobs
from scoreline.plans import refresh
from scoreline.session import fresh_dir

RUN_TS = dt.datetime(2026, 7, 1, 12, 0, 0)
FOLDERS = ["sf0.001", "sf0.1", "odd"]


def _folder(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _snapshots(spark, folder):
    rows = jobs._read(spark, folder, "feed_snapshots").select("object_key", "body").collect()
    return [(r["object_key"], r["body"]) for r in rows]


def _naive(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.replace(tzinfo=None)
    return value


@pytest.mark.parametrize("name", FOLDERS)
def test_silver_matches_equal_model(spark, data_root, name):
    folder = _folder(data_root, name)
    stored = [r.asDict() for r in jobs._read(spark, folder, "silver_matches").collect()]
    teams = [r.asDict() for r in jobs._read(spark, folder, "silver_teams").collect()]
    expected, _, touched = model.silver_load(_snapshots(spark, folder), stored, teams)
    got = {r["match_id"]: r.asDict() for r in jobs.silver_load_matches(spark, folder, RUN_TS).collect()}
    assert set(got) == set(expected)
    columns = [c for c in model.silver_row({}).keys()]
    for mid, row in expected.items():
        for c in columns:
            assert _naive(got[mid][c]) == _naive(row[c]), (mid, c)
        if mid in touched:
            assert got[mid]["updated_at"] == RUN_TS
            assert json.loads(got[mid]["raw_json"])["id"] == mid
            assert isinstance(json.loads(got[mid]["referees"]), list)
        else:
            assert got[mid]["updated_at"] == row["updated_at"]
        stored_row = next((s for s in stored if s["match_id"] == mid), None)
        assert got[mid]["created_at"] == (stored_row["created_at"] if stored_row else RUN_TS)


@pytest.mark.parametrize("name", FOLDERS)
def test_silver_teams_equal_model(spark, data_root, name):
    folder = _folder(data_root, name)
    stored_m = [r.asDict() for r in jobs._read(spark, folder, "silver_matches").collect()]
    stored_t = [r.asDict() for r in jobs._read(spark, folder, "silver_teams").collect()]
    _, expected, _ = model.silver_load(_snapshots(spark, folder), stored_m, stored_t)
    got = {r["team_id"]: r.asDict() for r in jobs.silver_load_teams(spark, folder, RUN_TS).collect()}
    assert got == expected


@pytest.mark.parametrize("name", FOLDERS)
def test_silver_rejects_equal_model(spark, data_root, name):
    folder = _folder(data_root, name)
    expected = model.silver_rejects(_snapshots(spark, folder))
    got = {(r["object_key"], r["rule"]): r["violations"] for r in jobs.silver_rejects(spark, folder).collect()}
    rejected_keys = {k for k, _ in got}
    assert got == {k: v for k, v in expected.items() if k[0] in rejected_keys}
    assert rejected_keys == {k for k, _ in expected}


@pytest.mark.parametrize("name", FOLDERS)
def test_raw_load_equal_model(spark, data_root, name):
    folder = _folder(data_root, name)
    stored = [r.asDict() for r in jobs._read(spark, folder, "raw_matches").collect()]
    expected, new_ids = model.raw_load(_snapshots(spark, folder), stored)
    got = {r["match_id"]: r.asDict() for r in jobs.raw_load(spark, folder, RUN_TS).collect()}
    assert set(got) == set(expected)
    for mid, row in expected.items():
        for c in ("id", "competition_name", "home_team_name", "away_team_name", "match_date", "match_status"):
            assert got[mid][c] == row[c], (mid, c)
    assert all(got[m]["inserted_at"] == RUN_TS for m in new_ids)
    ids = sorted(r["id"] for r in got.values())
    assert len(ids) == len(set(ids))


def test_replay_changes_only_update_times(spark, sf001):
    first = dt.datetime(2026, 7, 1)
    second = dt.datetime(2026, 7, 2)
    once = {r["match_id"]: r.asDict() for r in jobs.silver_load_matches(spark, sf001, first).collect()}
    twice = {r["match_id"]: r.asDict() for r in jobs.silver_replay(spark, sf001, first, second).collect()}
    assert set(once) == set(twice)
    for mid, row in twice.items():
        for c in ("match_status", "full_time_home", "full_time_away", "home_team_id", "away_team_id", "created_at"):
            assert row[c] == once[mid][c]
        assert row["updated_at"] in (second, once[mid]["updated_at"])
        if once[mid]["updated_at"] == first:
            assert row["updated_at"] == second


@pytest.mark.parametrize("name", FOLDERS)
def test_rejects_by_day_equal_model(spark, data_root, name):
    folder = _folder(data_root, name)
    rows = jobs._read(spark, folder, "feed_snapshots").select("object_key", "landed_at", "body").collect()
    day = {r["object_key"]: r["landed_at"].date() for r in rows}
    expected = {}
    for (key, rule), n in model.silver_rejects([(r["object_key"], r["body"]) for r in rows]).items():
        objects, violations = expected.get((day[key], rule), (0, 0))
        expected[(day[key], rule)] = (objects + 1, violations + n)
    got = {(r["day"], r["rule"]): (r["objects"], r["violations"]) for r in jobs.rejects_by_day(spark, folder).collect()}
    assert got == expected


def test_no_documents_is_a_no_op(spark, data_root):
    from scoreline.plans import raw as raw_plan
    from scoreline.plans import silver as silver_plan
    from scoreline.schemas import SNAPSHOT_SCHEMA

    folder = f"{data_root}/sf0.001"
    none = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    stored_m = jobs._read(spark, folder, "silver_matches")
    stored_t = jobs._read(spark, folder, "silver_teams")
    stored_r = jobs._read(spark, folder, "raw_matches")
    load = silver_plan.load_silver(none, stored_m, stored_t, RUN_TS)
    try:
        assert sorted(map(tuple, load.matches.collect())) == sorted(map(tuple, stored_m.collect()))
        assert sorted(map(tuple, load.teams.collect())) == sorted(map(tuple, stored_t.collect()))
        assert load.rejects.count() == 0
    finally:
        load.release()
    raw = raw_plan.load_raw(spark, none, stored_r, RUN_TS)
    assert raw.new_rows.count() == 0 and raw.rejects.count() == 0
    assert raw.table.count() == stored_r.count()


def test_a_repeated_raw_load_adds_nothing(spark, data_root):
    tables, root = f"{data_root}/sf0.001", fresh_dir(spark, "raw")
    snaps, before = jobs._read(spark, tables, "feed_snapshots"), jobs._read(spark, tables, "raw_matches")
    once = refresh.load_raw_table(spark, snaps, root, RUN_TS, before).count()
    rejected = spark.read.parquet(f"{root}/rejects").count()
    assert refresh.load_raw_table(spark, snaps, root, RUN_TS, before).count() == once > before.count()
    assert spark.read.parquet(f"{root}/rejects").count() == rejected > 0
