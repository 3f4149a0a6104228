"""Silver kept as pieces of micro-batches, gold kept current by differences, and the streaming raw merge."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from scoreline.operators import gold
from scoreline.plans import raw as raw_plan
from scoreline.plans import silver as silver_plan
from scoreline.schemas import RAW_MATCHES, SILVER_MATCHES, SILVER_TEAMS
from scoreline.session import fresh_dir
from scoreline.sources import tables
from scoreline.sources.tables import earlier_versions
from scoreline.streaming import incremental, pieces, silver_store


def _element(mid, status, home_goals, date="2025-08-15T19:00:00Z"):
    # A match element made up for the test.
    return {"id": mid, "utcDate": date, "status": status, "competition": {"id": 2021, "code": "PL"},
            "homeTeam": {"id": 1, "name": "Alder"}, "awayTeam": {"id": 2, "name": "Birch"},
            "score": {"fullTime": {"home": home_goals, "away": 0}}}


SNAPSHOTS = "object_key STRING, landed_at TIMESTAMP, body STRING"
TEAM = (1, "Stored", "St", None, None)


def _object(day: str, *elements):
    return (f"bronze/matches/matches_{day}T000000Z.json", dt.datetime(2025, 9, 1), json.dumps({"matches": elements}))


def _accepted(spark, *objects):
    return silver_plan.accepted_elements(spark.createDataFrame(list(objects), SNAPSHOTS))


@pytest.fixture
def warehouse(spark):
    folder = fresh_dir(spark, "warehouse")
    stored = spark.createDataFrame([(9, "FINISHED", dt.datetime(2024, 1, 1))], "match_id LONG, match_status STRING, created_at TIMESTAMP_NTZ")
    kept = stored.select(*[F.col(f.name) if f.name in stored.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER_MATCHES.fields])
    silver_store.start(spark, folder, kept, spark.createDataFrame([TEAM], SILVER_TEAMS))
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("compacted", [False, True])
def test_later_reports_replace_earlier_ones(spark, warehouse, compacted):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    silver_store.add_piece(spark, warehouse, "a-0", _accepted(
        spark, _object("20250901", _element(1, "TIMED", None), _element(2, "TIMED", None))), t1)
    if compacted:
        before = _rows(silver_store.silver_matches(spark, warehouse)), _rows(silver_store.silver_teams(spark, warehouse))
        silver_store.compact(spark, warehouse)
        silver_store.compact(spark, warehouse)
        assert before == (_rows(silver_store.silver_matches(spark, warehouse)), _rows(silver_store.silver_teams(spark, warehouse)))
        assert len(earlier_versions(spark, warehouse)) == 1
    late = {**_element(1, "FINISHED", 9), "homeTeam": {"id": 1, "name": "Old name", "tla": "OLD"}}
    silver_store.add_piece(spark, warehouse, "a-1", _accepted(
        spark, _object("20250902", _element(2, "FINISHED", 3), _element(3, "TIMED", None)), _object("20250831", late)), t2)
    found = {r["match_id"]: (r["match_status"], r["created_at"], r["updated_at"]) for r in silver_store.silver_matches(spark, warehouse).collect()}
    # The late object has an earlier key, so it does not overwrite match 1.
    assert found == {1: ("TIMED", t1, t1), 2: ("FINISHED", t1, t2), 3: ("TIMED", t2, t2), 9: ("FINISHED", dt.datetime(2024, 1, 1), None)}
    # Each attribute of a team has an order of its own: only the late object reports a code.
    assert _rows(silver_store.silver_teams(spark, warehouse)) == [(1, "Alder", "St", "OLD", None), (2, "Birch", None, None, None)]


def test_a_batch_that_failed_is_replayed_without_effect(spark, warehouse, monkeypatch):
    first = _accepted(spark, _object("20250901", _element(1, "TIMED", None)))
    committed = pieces.commit

    def fail(*_):
        raise OSError("made up: the storage is gone before the commit")

    monkeypatch.setattr(pieces, "commit", fail)
    with pytest.raises(OSError):
        silver_store.add_piece(spark, warehouse, "a-0", first, dt.datetime(2026, 1, 1))
    assert [r["match_id"] for r in silver_store.silver_matches(spark, warehouse).collect()] == [9]
    monkeypatch.setattr(pieces, "commit", committed)
    silver_store.add_piece(spark, warehouse, "a-0", first, dt.datetime(2026, 1, 2))
    once = _rows(silver_store.silver_matches(spark, warehouse))
    silver_store.add_piece(spark, warehouse, "a-0", first, dt.datetime(2026, 1, 3))
    assert _rows(silver_store.silver_matches(spark, warehouse)) == once and len(once) == 2


def test_gold_takes_back_old_results(spark, warehouse):
    steps = [
        [_object("20250901", _element(1, "FINISHED", 2), _element(2, "FINISHED", 0))],
        [_object("20250902", _element(1, "FINISHED", 0), _element(3, "FINISHED", 1))],  # a corrected result
        [_object("20250903", *[_element(m, "POSTPONED", None) for m in (1, 2, 3)])],  # no result is left
    ]
    for n, objects in enumerate(steps):
        piece = silver_store.add_piece(spark, warehouse, f"a-{n}", _accepted(spark, *objects), dt.datetime(2026, 1, 1))
        if n == 1:
            silver_store.compact(spark, warehouse)
        incremental.refresh_gold(spark, warehouse, piece, dt.datetime(2026, 1, 1))
        expected = gold.gold_tables(silver_store.silver_teams(spark, warehouse), silver_store.silver_matches(spark, warehouse), dt.datetime(2026, 1, 1))
        for name, table in zip(("gold_team_stats", "gold_league_standings"), expected, strict=True):
            assert _rows(incremental.gold_table(spark, warehouse, name)) == _rows(table)


def test_folders_of_other_runs_are_not_removed(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "_WRITTEN", set())
    for n in range(3):
        silver_store.add_piece(spark, warehouse, f"a-{n}", _accepted(spark, _object(f"2025090{n + 1}", _element(n, "TIMED", None))), dt.datetime(2026, 1, 1))
        left = silver_store.compact(spark, warehouse)
    assert [f.rsplit("/", 1)[-1] for f in left] == ["v=00000001"] and len(earlier_versions(spark, warehouse)) == 2


def test_raw_merge_keeps_ids(spark):
    run_ts, folder = dt.datetime(2026, 1, 1), fresh_dir(spark, "warehouse")
    first = _object("20250902", _element(1, "TIMED", None), _element(2, "TIMED", None), _element(99, "TIMED", None))
    late = _object("20250901", _element(1, "SCHEDULED", None), _element(4, "TIMED", None))
    stored = spark.createDataFrame([(7, 99, None, None, None, None, "FINISHED", "{}", run_ts)], RAW_MATCHES)
    tables.publish(spark, folder, {incremental.RAW: stored})
    for source, landed in (("a-0", first), ("a-1", late), ("a-1", late)):
        incremental.add_raw_piece(spark, folder, source, raw_plan.raw_rows(spark.createDataFrame([landed], SNAPSHOTS)), run_ts)
    found = {r["match_id"]: (r["id"], r["match_status"]) for r in incremental.raw_table(spark, folder).collect()}
    # Stored row kept; match 1 takes the earlier-keyed report but keeps its id; match 4 is new.
    assert found[99] == (7, "FINISHED")
    assert found[1] == (8, "SCHEDULED") and found[2] == (9, "TIMED") and found[4] == (10, "TIMED")
