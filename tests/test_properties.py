"""Generated feeds (made up for the test) against the row-by-row model of the loads."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import feed_model as model
from scoreline.plans import raw as raw_plan
from scoreline.plans import silver as silver_plan
from scoreline.schemas import RAW_MATCHES, SILVER_MATCHES, SILVER_TEAMS

RUN_TS = dt.datetime(2026, 1, 1)

ids = st.one_of(st.integers(1, 6), st.just(0), st.none(), st.just("5"))
team_ids = st.one_of(st.integers(1, 5), st.just(0), st.none())
names = st.one_of(st.sampled_from(["Alder FC", "alder fc", "Birch ", "Čedar"]), st.none(), st.just(""))
dates = st.one_of(st.sampled_from(["2025-08-15T19:00:00Z", "2025-08-16T12:30:00+02:00"]),
                  st.sampled_from(["", "TBD", "2025"]), st.none())
team = st.one_of(st.none(), st.fixed_dictionaries({"id": team_ids, "name": names, "tla": st.one_of(st.none(), st.just("ALD"))}))
competition = st.one_of(st.none(), st.fixed_dictionaries({
    "id": st.one_of(st.just(2021), st.just(2001), st.none()),
    "code": st.one_of(st.just("PL"), st.just("CL"), st.just("pl"), st.none()),
    "name": st.just("League")}))
element = st.fixed_dictionaries({
    "id": ids, "utcDate": dates, "status": st.sampled_from(["FINISHED", "TIMED", "finished"]),
    "competition": competition, "homeTeam": team, "awayTeam": team,
    "score": st.fixed_dictionaries({"fullTime": st.fixed_dictionaries({
        "home": st.one_of(st.none(), st.integers(0, 4)), "away": st.one_of(st.none(), st.integers(0, 4))})}),
})
body = st.one_of(
    st.lists(element, max_size=5).map(lambda ms: json.dumps({"matches": ms})),
    st.sampled_from(["{}", '{"matches": null}', '{"matches": [', "<html>", ""]),
)
feeds = st.lists(body, min_size=1, max_size=6)


def _snapshots(spark, bodies):
    rows = [(f"bronze/matches/matches_202509{i + 1:02d}T000000Z.json", dt.datetime(2025, 9, i + 1), b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "object_key STRING, landed_at TIMESTAMP, body STRING"), \
        [(k, b) for k, _, b in rows]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds)
def test_silver_load_matches_model(spark, bodies):
    snaps, pairs = _snapshots(spark, bodies)
    stored_m = spark.createDataFrame([], SILVER_MATCHES)
    stored_t = spark.createDataFrame([], SILVER_TEAMS)
    load = silver_plan.load_silver(snaps, stored_m, stored_t, RUN_TS)
    try:
        matches = {r["match_id"]: r.asDict() for r in load.matches.collect()}
        teams = {r["team_id"]: r.asDict() for r in load.teams.collect()}
        rejects = {(r["object_key"], r["rule"]): r["violations"] for r in load.rejects.collect()}
    finally:
        load.release()
    want_m, want_t, _ = model.silver_load(pairs, [], [])
    assert set(matches) == set(want_m)
    for mid, row in want_m.items():
        for c in ("match_status", "home_team_id", "away_team_id", "full_time_home", "full_time_away",
                  "competition_id", "match_date"):
            assert matches[mid][c] == row[c], (mid, c)
    assert teams == want_t
    rejected = {k for k, _ in model.silver_rejects(pairs)}
    want_rejects = {k: v for k, v in model.silver_rejects(pairs).items() if k[0] in rejected}
    assert rejects == want_rejects


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds)
def test_raw_load_model(spark, bodies):
    snaps, pairs = _snapshots(spark, bodies)
    load = raw_plan.load_raw(spark, snaps, spark.createDataFrame([], RAW_MATCHES), RUN_TS)
    got = {r["match_id"]: r.asDict() for r in load.table.collect()}
    want, order = model.raw_load(pairs, [])
    assert set(got) == set(want)
    for mid, row in want.items():
        for c in ("id", "home_team_name", "away_team_name", "match_date", "match_status", "competition_name"):
            assert got[mid][c] == row[c], (mid, c)
    assert [got[m]["id"] for m in order] == list(range(1, len(order) + 1))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from scoreline import jobs

    def snapshot():
        silver = {r["match_id"]: tuple(r[c] for c in ("match_status", "full_time_home", "home_team_id", "raw_json"))
                  for r in jobs.silver_load_matches(spark, sf001, RUN_TS).collect()}
        history = sorted(tuple(r) for r in jobs.match_change_log(spark, sf001).collect())
        ids = {r["match_id"]: r["id"] for r in jobs.surrogate_keys(spark, sf001).collect()}
        table = sorted(tuple(r) for r in jobs.league_table(spark, sf001, RUN_TS).collect())
        return silver, history, ids, table

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
