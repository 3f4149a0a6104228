"""Previews and rejection impact against row-by-row versions."""

from __future__ import annotations

import os

import duckdb
import feed_model as model
import pytest

from scoreline import jobs

PLAIN = """
WITH m AS (SELECT * FROM read_parquet('{table}')),
sides AS (
  SELECT match_id, 'home' AS side, home_team_id AS team, away_team_id AS other, competition_id AS c, season_id AS s, match_date AS at,
    match_status = 'FINISHED' AND home_team_id <> away_team_id AS past, coalesce(full_time_home, 0) - coalesce(full_time_away, 0) AS d FROM m
  UNION ALL
  SELECT match_id, 'away', away_team_id, home_team_id, competition_id, season_id, match_date,
    match_status = 'FINISHED' AND home_team_id <> away_team_id, coalesce(full_time_away, 0) - coalesce(full_time_home, 0) FROM m)
SELECT a.match_id, a.side, a.team,
  count(*) FILTER (own), coalesce(sum(CASE WHEN b.d > 0 THEN 3 WHEN b.d = 0 THEN 1 ELSE 0 END) FILTER (own), 0)::INT, coalesce(sum(b.d) FILTER (own), 0)::INT,
  (epoch_us(a.at) - max(epoch_us(b.at))) // 86400000000, count(*) FILTER (b.other = a.other), count(*) FILTER (b.other = a.other AND b.d > 0)
FROM sides a LEFT JOIN (SELECT * FROM sides WHERE past) b ON a.team = b.team AND b.at < a.at,
LATERAL (SELECT b.team IS NOT NULL AND a.c IS NOT DISTINCT FROM b.c AND a.s IS NOT DISTINCT FROM b.s AS own)
WHERE a.team IS NOT NULL GROUP BY a.match_id, a.side, a.team, a.at
"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_previews_equal_plain_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = duckdb.execute(PLAIN.format(table=f"{tables}/silver_matches.parquet")).fetchall()
    found = [tuple(r) for r in jobs.match_preview(spark, tables).collect()]
    assert set(found) == set(expected) and len(found) == len(expected) > 100


def test_impact_equals_a_replay_of_all_reports(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    accepted, lost = {}, {}
    snapshots = jobs._read(spark, tables, "feed_snapshots").orderBy("object_key").collect()
    for r in snapshots:
        doc = model.parse_body(r["body"])
        rejected = model.silver_rejected(doc)
        for pos, m in enumerate(model.elements(doc)):
            if not isinstance(m, dict) or not model.in_scope(m) or not model.is_int(m.get("id")):
                continue
            if rejected:
                _, _, _, n = lost.get(m["id"], (0, 0, 0, 0))
                lost[m["id"]] = (r["object_key"], pos, m.get("status"), n + 1)
            else:
                accepted[m["id"]] = m.get("status")
                lost.pop(m["id"], None)
    expected = {
        (i, key, pos, status, n, accepted.get(i), i in accepted, status == "FINISHED" and accepted.get(i) != "FINISHED")
        for i, (key, pos, status, n) in lost.items()
    }
    assert {tuple(r) for r in jobs.rejection_impact(spark, tables).collect()} == expected and expected
