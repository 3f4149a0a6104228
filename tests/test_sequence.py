"""Ordered scans within a key when one key holds most rows and spans many partitions."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreline.operators import sequence


def _rows():
    rng = random.Random(7)
    rows = []
    for key, n in ((1, 900), (2, 40), (3, 1), (4, 60)):
        for i in range(n):
            rows.append((key, f"k{rng.randint(0, 50):03d}", i, rng.choice([None, 1, 2, 3])))
    return rows


def test_previous_and_running_across_partitions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key INT, doc STRING, pos INT, v INT")
    order = ["doc", "pos"]
    ranged = sequence.in_pieces(df, F.substring("doc", 1, 3))
    parts = {r["_part"] for r in ranged.where("key = 1").select("_part").distinct().collect()}
    assert len(parts) > 2  # the hot key really spans several pieces
    total = sequence.with_running(ranged, "key", order, F.coalesce(F.col("v"), F.lit(0)), "run")
    peak = sequence.with_running(ranged, "key", order, F.col("v"), "peak", how="max", inclusive=False)
    got = {(r["key"], r["doc"], r["pos"]): r["run"] for r in total.collect()}
    got_peak = {(r["key"], r["doc"], r["pos"]): r["peak"] for r in peak.collect()}
    expected, expected_peak = {}, {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        run, best = 0, None
        for i, (k, doc, pos, v) in enumerate(seq):
            run += v or 0
            expected[(k, doc, pos)] = run
            expected_peak[(k, doc, pos)] = best
            if v is not None:
                best = v if best is None else max(best, v)
    assert got == expected
    assert got_peak == expected_peak
    marked = sequence.with_changes(ranged, "key", order, ["v"]).collect()
    want, count = {}, {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        n = 0
        for i, (k, doc, pos, v) in enumerate(seq):
            changed = i == 0 or v != seq[i - 1][3]
            n += changed
            want[(k, doc, pos)] = (seq[i - 1][3] if i else None, i == 0, changed, n)
    got_changes = {(r["key"], r["doc"], r["pos"]): (r["prev_v"], r["first_in_key"], r["changed"], r["changes"])
                   for r in marked}
    assert got_changes == want


def test_trailing_rows_across_partitions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key INT, doc STRING, pos INT, v INT")
    order = ["doc", "pos"]
    got = sequence.with_trailing(sequence.in_pieces(df, F.substring("doc", 1, 3)), "key", order, ["v"], 3)
    got = {(r["key"], r["doc"], r["pos"]): [(e["doc"], e["pos"], e["v"]) for e in r["trail"]] for r in got.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            expected[(r[0], r[1], r[2])] = [(x[1], x[2], x[3]) for x in seq[max(0, i - 2): i + 1]]
    assert got == expected


rows_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 30), st.one_of(st.none(), st.integers(0, 2))),
    min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy, st.integers(1, 6))
def test_scans_match_brute_force_for_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "key INT, pos INT, v INT")
    ranged = sequence.in_pieces(df, F.floor(F.col("pos") / parts))
    changes = {(r["key"], r["pos"]): (r["prev_v"], r["changed"], r["changes"])
               for r in sequence.with_changes(ranged, "key", ["pos"], ["v"]).collect()}
    trail = {(r["key"], r["pos"]): [e["v"] for e in r["trail"]]
             for r in sequence.with_trailing(ranged, "key", ["pos"], ["v"], 3).collect()}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        n = 0
        for i, (_, pos, v) in enumerate(seq):
            changed = i == 0 or v != seq[i - 1][2]
            n += changed
            assert changes[(key, pos)] == (seq[i - 1][2] if i else None, changed, n)
            assert trail[(key, pos)] == [x[2] for x in seq[max(0, i - 2): i + 1]]
