"""Match forecasts against a plain solution with all teams in memory."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from scoreline.operators import forecast

SCHEMA = ("match_id long, competition_id long, match_status string, home_team_id long, away_team_id long, "
          "full_time_home int, full_time_away int")


def _matches() -> list[tuple]:
    # made-up results: two leagues that meet in a cup, a pair that meets nobody else, and odd rows
    rng = random.Random(11)
    rows = []
    for league in (0, 1):
        for _ in range(60):
            a, b = rng.sample(range(league * 10, league * 10 + 6), 2)
            rows.append((league, "FINISHED", a, b, rng.randrange(5 + (a == 3) * 4), rng.choice([None, 0, 1, 2])))
    rows += [(9, "FINISHED", 2, 12, 4, 0), (9, "FINISHED", 13, 1, 1, 1), (None, "FINISHED", 30, 31, 7, 0)]
    rows += [(0, "FINISHED", 1, 1, 9, 0), (0, "FINISHED", None, 2, 9, 0), (0, "finished", 1, 2, 99, 0)]
    rows += [(0, s, a, b, None, None) for s, a, b in (
        ("TIMED", 1, 3), ("SCHEDULED", 12, 2), ("TIMED", 30, 99), ("TIMED", 98, 99), ("TIMED", 4, 4), ("TIMED", None, 4), ("POSTPONED", 1, 2))]
    return [(i, *r) for i, r in enumerate(rows)]


def _plain(rows: list[tuple]) -> dict[int, tuple]:
    played = [(h, a, x or 0, y or 0) for _, _, s, h, a, x, y in rows if s == "FINISHED" and h is not None and a is not None and h != a]
    teams = sorted({t for r in played for t in r[:2]})
    at = {t: i for i, t in enumerate(teams)}
    mean_x, mean_y = np.mean([r[2] for r in played]), np.mean([r[3] for r in played])
    own = np.zeros(len(teams))
    for _ in range(200):
        slope, curve = -own.copy(), np.eye(len(teams))
        for h, a, x, y in played:
            i, j = at[h], at[a]
            up, down = mean_x * math.exp(own[i] - own[j]), mean_y * math.exp(own[j] - own[i])
            slope[i] += x - y - up + down
            slope[j] -= x - y - up + down
            for p, q, sign in ((i, i, 1), (j, j, 1), (i, j, -1), (j, i, -1)):
                curve[p, q] += sign * (up + down)
        own += 0.5 * np.linalg.solve(curve, slope)
    found = {}
    for m, _, s, h, a, *_ in rows:
        if s in ("SCHEDULED", "TIMED") and h is not None and a is not None and h != a:
            d = sum(own[at[t]] * sign for t, sign in ((h, 1), (a, -1)) if t in at)
            means = mean_x * math.exp(d), mean_y * math.exp(-d)
            p = [[math.exp(-mean) * mean**k / math.factorial(k) for k in range(100)] for mean in means]
            p = np.outer(*p)
            found[m] = (*means, np.tril(p, -1).sum(), np.trace(p), np.triu(p, 1).sum())
    return found


@pytest.mark.parametrize("block", [1000, 4])
def test_forecasts_equal_the_plain_solution(spark, monkeypatch, block):
    monkeypatch.setattr(forecast, "BLOCK_TEAMS", block)
    rows = _matches()
    found = {r[0]: tuple(r)[1:] for r in forecast.forecast(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = _plain(rows)
    assert found.keys() == expected.keys() and len(found) == 4
    for m, values in expected.items():
        assert found[m] == pytest.approx(values, rel=1e-7) and sum(found[m][2:]) == pytest.approx(1, abs=1e-12)


def test_nothing_is_forecast_without_results(spark):
    rows = [r for r in _matches() if r[2] != "FINISHED"]
    assert forecast.forecast(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert forecast.forecast(spark.createDataFrame([], SCHEMA)).count() == 0
