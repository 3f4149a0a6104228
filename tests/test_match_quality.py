"""Quality rules of stored matches against SQL over the same table."""

from __future__ import annotations

import os

import duckdb
import pytest

from scoreline import jobs
from scoreline.operators.quality import MATCH_RULES, double_booked, violation_counts

PLAIN = """
WITH m AS (SELECT * FROM read_parquet('{table}')), done AS (SELECT * FROM m WHERE match_status = 'FINISHED')
SELECT match_id, 'winner_differs' AS rule FROM done
WHERE duration = 'REGULAR' AND full_time_home IS NOT NULL AND full_time_away IS NOT NULL AND winner IS DISTINCT FROM
  CASE sign(full_time_home - full_time_away) WHEN 1 THEN 'HOME_TEAM' WHEN -1 THEN 'AWAY_TEAM' ELSE 'DRAW' END
UNION ALL SELECT match_id, 'half_time_exceeds' FROM m WHERE half_time_home > full_time_home OR half_time_away > full_time_away
UNION ALL SELECT match_id, 'missing_score' FROM done WHERE full_time_home IS NULL OR full_time_away IS NULL
UNION ALL SELECT match_id, 'finished_before_kickoff' FROM done WHERE last_updated < match_date
UNION ALL SELECT match_id, 'result_overdue' FROM m WHERE match_status IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED')
  AND match_date AT TIME ZONE 'UTC' < (SELECT max(updated_at) FROM m) - INTERVAL 24 HOUR
UNION ALL SELECT match_id, 'self_match' FROM m WHERE home_team_id = away_team_id
UNION ALL SELECT DISTINCT a.match_id, 'team_double_booked' FROM m a JOIN m b ON a.match_id <> b.match_id
  AND abs(epoch_us(a.match_date) - epoch_us(b.match_date)) < 7200000000
  AND (a.home_team_id IN (b.home_team_id, b.away_team_id) OR a.away_team_id IN (b.home_team_id, b.away_team_id))
"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_violations_equal_plain_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    duck = duckdb.connect()
    duck.execute("SET TimeZone = 'UTC'")
    expected = sorted(duck.execute(PLAIN.format(table=f"{tables}/silver_matches.parquet")).fetchall())
    found = jobs.match_quality_checks(spark, tables)
    assert sorted(tuple(r) for r in found.collect()) == expected and expected
    counts = {r["rule"]: r["n"] for r in violation_counts(found).collect()}
    assert counts == {rule: sum(r == rule for _, r in expected) for rule in MATCH_RULES}


def test_only_other_matches_within_two_hours_clash(spark):
    # made-up kick-offs: around midnight, just two hours apart, at the same time, and a team that meets itself
    rows = [(1, 1, 2, "2025-08-01 23:30:00"), (2, 3, 1, "2025-08-02 01:29:59"), (3, 4, 5, "2025-08-01 12:00:00"), (4, 5, 6, "2025-08-01 14:00:00"),
            (5, 7, 8, "2025-08-01 12:00:00"), (6, 8, None, "2025-08-01 12:00:00"), (7, 9, 9, "2025-08-01 12:00:00"), (8, None, None, "2025-08-01 12:00:00")]
    frame = spark.createDataFrame(rows, "match_id long, home_team_id long, away_team_id long, kick_off string")
    found = double_booked(frame.selectExpr("*", "cast(kick_off as timestamp) as match_date"))
    assert sorted(r["match_id"] for r in found.collect()) == [1, 2, 5, 6]
