"""Reports and algorithms against brute-force versions over whole stored tables."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

import feed_model as model
from scoreline import jobs

FOLDERS = ["odd", "sf0.1"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _matches(spark, folder):
    return [r.asDict() for r in jobs._read(spark, folder, "silver_matches").collect()]


def _teams(spark, folder):
    return [r["team_id"] for r in jobs._read(spark, folder, "silver_teams").select("team_id").collect()]


def _snapshots(spark, folder):
    rows = jobs._read(spark, folder, "feed_snapshots").select("object_key", "landed_at", "body").collect()
    return sorted((r["object_key"], r["landed_at"], r["body"]) for r in rows)


def _reports(spark, folder):
    """(object_key, pos, element) for every element of every JSON-object document, in order."""
    out = []
    for key, _, body in _snapshots(spark, folder):
        doc = model.parse_body(body)
        for pos, m in enumerate(model.elements(doc)):
            out.append((key, pos, m if isinstance(m, dict) else {}))
    return out


def _finished_pairs(matches):
    for m in matches:
        if m["match_status"] != "FINISHED" or m["home_team_id"] is None or m["away_team_id"] is None:
            continue
        if m["home_team_id"] == m["away_team_id"]:
            continue
        yield m


def test_pagerank_equals_dense_power_iteration(spark, tables):
    teams = sorted(_teams(spark, tables))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    weight = np.zeros((n, n))
    for m in _finished_pairs(_matches(spark, tables)):
        h, a = m["full_time_home"] or 0, m["full_time_away"] or 0
        if h == a or m["home_team_id"] not in idx or m["away_team_id"] not in idx:
            continue
        loser, winner = (m["away_team_id"], m["home_team_id"]) if h > a else (m["home_team_id"], m["away_team_id"])
        weight[idx[loser], idx[winner]] += 1
    out = weight.sum(axis=1)
    rank = np.full(n, 1 / n)
    for _ in range(2000):
        spread = rank[out == 0].sum() / n
        flow = np.zeros(n)
        for i in np.nonzero(out)[0]:
            flow += rank[i] * weight[i] / out[i]
        rank = 0.15 / n + 0.85 * (flow + spread)
    got = {r["team_id"]: r for r in jobs.team_strength_rank(spark, tables).collect()}
    assert math.isclose(sum(r["score"] for r in got.values()), 1.0, rel_tol=1e-9)
    for t, i in idx.items():
        assert math.isclose(got[t]["score"], rank[i], rel_tol=1e-6)
    order = sorted(teams, key=lambda t: (-got[t]["score"], t))
    assert [got[t]["rank"] for t in order] == list(range(1, n + 1))


def test_components_equal_union_find(spark, tables):
    teams = _teams(spark, tables)
    parent = {t: t for t in teams}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m in _matches(spark, tables):
        a, b = m["home_team_id"], m["away_team_id"]
        if a is None or b is None or a not in parent or b not in parent:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for t in teams:
        groups[find(t)].append(t)
    got = {r["team_id"]: r for r in jobs.league_components(spark, tables).collect()}
    for members in groups.values():
        for t in members:
            assert got[t]["component_id"] == min(members)
            assert got[t]["component_size"] == len(members)


def test_opponents_within_bound(spark, tables):
    exact = defaultdict(set)
    for m in _matches(spark, tables):
        a, b = m["home_team_id"], m["away_team_id"]
        if a is not None and b is not None and a != b:
            exact[a].add(b)
            exact[b].add(a)
    got = {r["team_id"]: r["opponents"] for r in jobs.approx_distinct_opponents(spark, tables).collect()}
    for t in _teams(spark, tables):
        e = len(exact[t])
        if e <= 100:
            assert got[t] == e
        else:
            assert abs(got[t] - e) <= 0.05 * e + 1


def test_goal_quantiles_rank_error(spark, tables):
    values = defaultdict(list)
    for m in _matches(spark, tables):
        if m["match_status"] == "FINISHED":
            values[m["competition_id"]].append((m["full_time_home"] or 0) + (m["full_time_away"] or 0))
    got = {r["competition_id"]: r for r in jobs.goal_quantiles(spark, tables).collect()}
    assert set(got) == set(values)
    for c, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[c]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[c][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0)


def test_prediction_beats_majority_less_a_point(spark, tables):
    import datetime as dt

    cut = dt.datetime(2026, 1, 1)
    labelled = [m for m in _matches(spark, tables) if m["match_status"] == "FINISHED"
                and m["home_team_id"] is not None and m["away_team_id"] is not None]

    def label(m):
        h, a = m["full_time_home"] or 0, m["full_time_away"] or 0
        return "HOME_TEAM" if h > a else "DRAW" if h == a else "AWAY_TEAM"

    def naive(ts):
        return ts.replace(tzinfo=None) if ts.tzinfo else ts

    train = [label(m) for m in labelled if naive(m["match_date"]) < cut]
    test = {m["match_id"]: label(m) for m in labelled if naive(m["match_date"]) >= cut}
    majority = max(set(train), key=train.count)
    got = {r["match_id"]: r for r in jobs.result_prediction(spark, tables).collect()}
    assert set(got) == set(test)
    for r in got.values():
        assert math.isclose(r["p_home"] + r["p_draw"] + r["p_away"], 1.0, rel_tol=1e-9)
    accuracy = sum(got[k]["predicted"] == v for k, v in test.items()) / len(test)
    baseline = sum(v == majority for v in test.values()) / len(test)
    assert accuracy >= baseline - 0.01


def test_late_files_equal_pairwise_count(spark, tables):
    import re

    objs = [(k, la) for k, la, _ in _snapshots(spark, tables) if re.search(r"matches_\d{8}T\d{6}Z\.json$", k)]
    expected = {}
    for k, la in objs:
        n = sum(1 for k2, la2 in objs if k2 > k and la2 < la)
        if n:
            expected[k] = n
    got = {r["object_key"]: r["overtaken_by"] for r in jobs.late_file_report(spark, tables).collect()}
    assert got == expected


def test_most_reported(spark, tables):
    counts, objects = defaultdict(int), defaultdict(set)
    for key, _, m in _reports(spark, tables):
        if model.is_int(m.get("id")):
            counts[m["id"]] += 1
            objects[m["id"]].add(key)
    order = sorted(counts, key=lambda i: (-counts[i], i))[:100]
    got = jobs.most_reported_matches(spark, tables).orderBy("rank").collect()
    assert [(r["match_id"], r["reports"], r["n_objects"]) for r in got] == \
        [(i, counts[i], len(objects[i])) for i in order]


def test_change_log(spark, tables):
    last, seq, expected = {}, defaultdict(int), []
    for key, pos, m in _reports(spark, tables):
        if not model.is_int(m.get("id")):
            continue
        ft = model.obj(model.obj(m.get("score")).get("fullTime"))
        state = (m.get("status"), model.int_or_none(ft.get("home")), model.int_or_none(ft.get("away")))
        prev = last.get(m["id"])
        if prev is None or prev != state:
            seq[m["id"]] += 1
            expected.append((m["id"], seq[m["id"]], key, pos, *state, prev[0] if prev else None))
        last[m["id"]] = state
    got = [(r["match_id"], r["seq"], r["object_key"], r["pos"], r["match_status"], r["full_time_home"],
            r["full_time_away"], r["prev_status"]) for r in jobs.match_change_log(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_team_name_history_and_stale_overwrites(spark, tables):
    runs = defaultdict(list)
    newest, stale = {}, []
    for key, _, body in _snapshots(spark, tables):
        doc = model.parse_body(body)
        if model.silver_rejected(doc):
            continue
        for pos, m in enumerate(model.elements(doc)):
            if not isinstance(m, dict) or not model.in_scope(m):
                continue
            for side, name in ((0, "homeTeam"), (1, "awayTeam")):
                team = model.obj(m.get(name))
                if not team.get("id"):
                    continue
                history = runs[team["id"]]
                if history and history[-1][0] == team.get("name"):
                    history[-1][2] = key
                    history[-1][3] += 1
                else:
                    history.append([team.get("name"), key, key, 1])
            ts = model.instant(m.get("lastUpdated"))
            if ts is not None:
                if m["id"] in newest and ts < newest[m["id"]]:
                    stale.append((m["id"], key, pos, ts, newest[m["id"]]))
                newest[m["id"]] = max(ts, newest.get(m["id"], ts))
    expected = sorted((t, i + 1, *run) for t, h in runs.items() for i, run in enumerate(h))
    got = sorted((r["team_id"], r["version"], r["team_name"], r["first_object_key"], r["last_object_key"],
                  r["n_reports"]) for r in jobs.team_name_history(spark, tables).collect())
    assert got == [tuple(x) for x in expected]
    got_stale = sorted((r["match_id"], r["object_key"], r["pos"], r["last_updated"], r["newest_earlier"])
                       for r in jobs.stale_overwrites(spark, tables).collect())
    assert got_stale == sorted(stale)


def test_snapshot_coverage_and_unknown_fields(spark, tables):
    expected, fields = {}, defaultdict(lambda: [0, set()])
    modelled = {"id", "utcDate", "lastUpdated", "status", "matchday", "stage", "area", "competition",
                "season", "homeTeam", "awayTeam", "score", "referees"}
    for key, _, body in _snapshots(spark, tables):
        doc = model.parse_body(body)
        els = [m for m in model.elements(doc)]
        ids = {m.get("id") for m in els if isinstance(m, dict) and model.is_int(m.get("id"))}
        expected[key] = (len(els), sum(1 for m in els if isinstance(m, dict) and model.in_scope(m)), len(ids),
                         model.silver_rejected(doc))
        for m in els:
            for f in set(m) - modelled if isinstance(m, dict) else ():
                fields[f][0] += 1
                fields[f][1].add(key)
    got = {r["object_key"]: (r["n_elements"], r["n_in_scope"], r["n_distinct_matches"], r["rejected"])
           for r in jobs.snapshot_coverage(spark, tables).collect()}
    assert got == expected
    got_fields = {r["field"]: (r["n_elements"], r["n_objects"]) for r in jobs.unknown_field_report(spark, tables).collect()}
    assert got_fields == {f: (n, len(keys)) for f, (n, keys) in fields.items()}


def test_foreign_key_violations_equal_full_parent_check(spark, tables):
    stored = set(_teams(spark, tables))
    reported, sides = set(), []
    for key, _, body in _snapshots(spark, tables):
        for pos, m in enumerate(model.elements(model.parse_body(body))):
            if not isinstance(m, dict) or not model.in_scope(m):
                continue
            for side, name in ((0, "homeTeam"), (1, "awayTeam")):
                tid = model.obj(m.get(name)).get("id")
                if model.is_int(tid):
                    sides.append((key, pos, side, tid))
                    if tid != 0:
                        reported.add(tid)
    parent = stored | reported
    expected = sorted(s for s in sides if s[3] not in parent)
    got = sorted((r["object_key"], r["pos"], r["side"], r["team_id"]) for r in jobs.check_foreign_key(spark, tables).collect())
    assert got == expected


def test_team_form_equals_sliding_window(spark, tables):
    teams = set(_teams(spark, tables))
    per_team = defaultdict(list)
    for m in _matches(spark, tables):
        if m["match_status"] != "FINISHED":
            continue
        h, a = m["full_time_home"] or 0, m["full_time_away"] or 0
        for tid in {m["home_team_id"], m["away_team_id"]} - {None}:
            if tid not in teams:
                continue
            gd = h - a if tid == m["home_team_id"] else a - h
            per_team[tid].append((m["match_date"], m["match_id"], "W" if gd > 0 else "D" if gd == 0 else "L",
                                  3 if gd > 0 else 1 if gd == 0 else 0, gd))
    expected = {}
    for tid, games in per_team.items():
        games.sort(key=lambda g: (g[0], g[1]))
        for i, g in enumerate(games):
            window = games[max(0, i - 4): i + 1]
            expected[(tid, g[1])] = ("".join(x[2] for x in window), sum(x[3] for x in window), sum(x[4] for x in window))
    got = {(r["team_id"], r["match_id"]): (r["form"], r["form_points"], r["form_goal_difference"])
           for r in jobs.team_form(spark, tables).collect()}
    assert got == expected
