"""Parsing landed documents: scope, rules, timestamps, referees and JSON retention on odd inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from scoreline import jobs
from scoreline.functions.keys import key_time, snapshot_key
from scoreline.functions.referees import primary_referee, referees_json
from scoreline.functions.timestamps import iso_instant, iso_instant_ok, naive_datetime
from scoreline.operators import elements as el
from scoreline.operators.quality import not_null_violations
from scoreline.plans import raw as raw_plan
from scoreline.plans import silver as silver_plan
from scoreline.sources import bronze

# Documents made up for the test, covering the odd shapes a feed can land.
GOOD = {"id": 101, "utcDate": "2025-08-15T19:00:00Z", "lastUpdated": "2025-08-16T00:20:00Z",
        "status": "FINISHED", "matchday": 1, "stage": "REGULAR_SEASON",
        "area": {"id": 1, "name": "England"}, "competition": {"id": 2021, "code": "PL", "name": "League"},
        "season": {"id": 25},
        "homeTeam": {"id": 1, "name": "Alder FC", "shortName": "Alder", "tla": "ALD", "crest": "1.png"},
        "awayTeam": {"id": 2, "name": "Birch United", "shortName": None, "tla": "BIR", "crest": None},
        "score": {"winner": "HOME_TEAM", "duration": "REGULAR", "fullTime": {"home": 2, "away": 1},
                  "halfTime": {"home": 1, "away": 0}},
        "referees": [{"id": 7, "name": "R. One", "nationality": "England", "type": "REFEREE"}],
        "venue": "unmodelled"}


def variant(**changes):
    m = json.loads(json.dumps(GOOD))
    m.update(changes)
    return m


def docs(spark, *bodies):
    rows = [(f"bronze/matches/matches_202509{i + 1:02d}T020000Z.json", dt.datetime(2025, 9, i + 1), b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "object_key STRING, landed_at TIMESTAMP, body STRING")


def test_scope_by_code_or_id_and_truthy_id(spark):
    elements = [
        GOOD,
        variant(id=0),
        variant(id=None),
        variant(id="317045"),
        variant(id=""),
        variant(competition={"id": 2021, "code": None}),
        variant(competition={"id": None, "code": "PL"}),
        variant(competition={"id": 2001, "code": "pl"}),
        variant(competition=None),
    ]
    snaps = docs(spark, json.dumps({"matches": elements}))
    rows = el.elements(snaps).select(
        "pos", F.col("m.id").alias("match_id"),
        el.in_scope(F.col("m"), F.col("id_text")).alias("scope")).orderBy("pos").collect()
    assert [r["scope"] for r in rows] == [True, False, False, True, False, True, True, False, False]
    assert rows[3]["match_id"] is None


def test_document_rejection_rules(spark):
    bodies = [
        json.dumps({"matches": [GOOD]}),
        json.dumps({"matches": [GOOD, variant(id=5, utcDate="TBD")]}),
        json.dumps({"matches": [variant(id=6, utcDate=None)]}),
        json.dumps({"matches": [variant(id=7, homeTeam={"id": 0, "name": "Zero"})]}),
        json.dumps({"matches": [variant(id=8, awayTeam={"id": 9, "name": None})]}),
        json.dumps({"matches": [variant(id="8")]}),
        json.dumps({"matches": [variant(id=9, utcDate="TBD", competition={"id": 1, "code": "CL"})]}),
        '{"matches": [',
        "{}",
        json.dumps({"matches": None}),
        "",
    ]
    snaps = docs(spark, *bodies)
    rejects = {(r["object_key"].split("_")[1][6:8], r["rule"]): r["violations"]
               for r in silver_plan.rejects(snaps).collect()}
    assert rejects == {
        ("02", "bad_match_date"): 1, ("03", "null_match_date"): 1, ("04", "team_id_zero"): 1,
        ("05", "null_team_name"): 1, ("06", "bad_type"): 1, ("08", "corrupt"): 1, ("11", "corrupt"): 1,
    }
    checked = {r["object_key"].split("_")[1][6:8]: r["rejected"]
              for r in silver_plan.checked_documents(snaps).collect()}
    # An out-of-scope element never rejects its document; empty documents are accepted.
    assert [d for d, rejected in sorted(checked.items()) if not rejected] == ["01", "07", "09", "10"]
    assert silver_plan.accepted_elements(snaps).count() == 1


def test_raw_rules_skip_undated_and_reject_bad(spark):
    bodies = [
        json.dumps({"matches": [GOOD, variant(id=2, utcDate=None)]}),
        json.dumps({"matches": [variant(id=3, utcDate="")]}),
        json.dumps({"matches": [variant(id=None)]}),
        json.dumps({"matches": [variant(id=0, competition=None)]}),
    ]
    rows = raw_plan.raw_rows(docs(spark, *bodies)).orderBy("object_key", "pos").collect()
    assert [(r["match_id"], r["competition_name"]) for r in rows] == [(101, "League"), (0, None)]


@pytest.mark.parametrize("text, instant, ok, local", [
    ("2025-08-15T19:00:00Z", dt.datetime(2025, 8, 15, 19), True, dt.datetime(2025, 8, 15, 19)),
    ("2025-08-15T19:00:00+02:00", dt.datetime(2025, 8, 15, 17), True, dt.datetime(2025, 8, 15, 19)),
    ("2025-08-15T19:00:00.250Z", dt.datetime(2025, 8, 15, 19, 0, 0, 250000), True,
     dt.datetime(2025, 8, 15, 19, 0, 0, 250000)),
    ("2025-08-15T19:00:00", None, False, dt.datetime(2025, 8, 15, 19)),
    ("TBD", None, False, None),
    ("2025", None, False, None),
    ("2025-08-15", None, False, None),
    ("", None, True, None),
    (None, None, True, None),
])
def test_timestamp_parsing(spark, text, instant, ok, local):
    df = spark.createDataFrame([(text,)], "t STRING")
    r = df.select(iso_instant("t").alias("i"), iso_instant_ok("t").alias("ok"), naive_datetime("t").alias("n")).first()
    assert (r["i"], r["ok"], r["n"]) == (instant, ok, local)


def test_keys_sort_by_fetch_time(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 9, 7, 7, 20, 1, 999),)], "t TIMESTAMP")
    r = df.select(snapshot_key("t").alias("k")).first()
    assert r["k"] == "bronze/matches/matches_20250907T072001Z.json"
    back = spark.createDataFrame([(r["k"],), ("bronze/matches/_tmp.part",)], "k STRING") \
        .select(key_time("k").alias("t")).collect()
    assert back[0]["t"] == dt.datetime(2025, 9, 7, 7, 20, 1) and back[1]["t"] is None


def test_referees_and_retained_json(spark):
    bodies = [json.dumps({"matches": [GOOD, variant(referees=[]), variant(referees=None),
                                      {k: v for k, v in GOOD.items() if k != "referees"}]})]
    rows = el.elements(docs(spark, *bodies)).select(
        "pos", primary_referee(F.col("m.referees")).alias("ref"),
        referees_json(F.col("m.referees")).alias("refs"), "json").orderBy("pos").collect()
    assert rows[0]["ref"]["name"] == "R. One"
    assert json.loads(rows[0]["refs"])[0]["type"] == "REFEREE"
    assert [r["ref"] for r in rows[1:]] == [None, None, None]
    assert [json.loads(r["refs"]) for r in rows[1:]] == [[], [], []]
    assert json.loads(rows[0]["json"]) == GOOD


def test_scan_and_corrupt_cover_every_object(spark):
    bodies = ['{"matches": [{"id": 1}, {"id": 2}]}', "{}", '{"matches": null}', '{"a": 1, "a": 2}',
              '{"matches": [', "<html>502</html>", "", "  \n", "[1, 2]", '"text"', "null"]
    objects = spark.createDataFrame([(f"k{i:02d}", b) for i, b in enumerate(bodies)], "object_key STRING, body STRING")
    scanned = {r["object_key"]: (r["n_matches"], r["has_matches_key"]) for r in bronze.scan_documents(objects).collect()}
    corrupt = {r["object_key"]: r["reason"] for r in bronze.corrupt_documents(objects).collect()}
    assert scanned == {"k00": (2, True), "k01": (0, False), "k02": (0, True), "k03": (0, False)}
    assert corrupt == {"k04": "not_json", "k05": "not_json", "k06": "empty", "k07": "empty",
                       "k08": "not_object", "k09": "not_object", "k10": "not_object"}


def test_corrupt_objects_are_kept_with_their_bodies(spark, tmp_path):
    # made-up bodies: one cut off, one with text after the object, one good
    rows = [("a", '{"matches": ['), ("b", '{"matches": []} tail'), ("c", "{}")]
    objects = spark.createDataFrame(rows, "object_key STRING, body STRING")
    path = str(tmp_path / "rejects")
    kept = {tuple(r) for r in bronze.set_aside_corrupt(objects, path).collect()}
    assert kept == {("a", "not_json", rows[0][1]), ("b", "not_json", rows[1][1])}
    assert bronze.set_aside_corrupt(objects.where("object_key = 'c'"), path).count() == 2


def test_missing_names_dates_and_ids_are_found(spark):
    nameless = {"id": 9, "name": None}
    body = json.dumps({"matches": [
        GOOD, variant(awayTeam=nameless), variant(homeTeam=nameless, awayTeam=nameless, utcDate=""),
        variant(id=None), variant(utcDate=None), variant(homeTeam={"id": 0, "name": None}, awayTeam=None),
        variant(competition={"id": 5, "code": "XX"}, homeTeam=nameless), variant(homeTeam={"id": 3, "name": ""}),
    ]})
    found = not_null_violations(el.elements(docs(spark, body, "<html>"))).collect()
    pos = [r["pos"] for r in el.elements(docs(spark, body)).orderBy("pos").collect()]
    assert sorted((pos.index(r["pos"]), r["rule"], r["side"]) for r in found if r["rule"] == "team_name") == [
        (1, "team_name", 1), (2, "team_name", 0), (2, "team_name", 1)]
    assert sorted((pos.index(r["pos"]), r["rule"], r["side"]) for r in found if r["rule"] != "team_name") == [
        (2, "match_date", None), (3, "raw_match_id", None), (4, "match_date", None)]


def test_objects_round_trip_through_files(spark, tmp_path):
    bodies = [("bronze/matches/_tmp_x.json", "<html>"), ("bronze/matches/.hidden", "{}"),
              ("bronze/matches/sub/matches_20250101T000000Z.json", '{"matches": []}'),
              ("other/matches_1.json", "{}")]
    df = spark.createDataFrame(bodies, "object_key STRING, body STRING")
    root = str(tmp_path / "store")
    assert bronze.write_objects(df, root) == 4
    listed = sorted(r["object_key"] for r in bronze.list_objects(spark, root).collect())
    assert listed == sorted(k for k, _ in bodies if k.startswith("bronze/matches/"))
    read = {r["object_key"]: r["body"] for r in bronze.read_objects(spark, root).collect()}
    assert read == {k: b for k, b in bodies if k.startswith("bronze/matches/")}
    assert bronze.list_objects(spark, root, "missing/prefix").count() == 0


def test_a_body_is_written_before_the_next_is_taken(tmp_path):
    def documents():
        for i in range(3):
            yield f"bronze/{i}.json", "{}"
            assert (tmp_path / "bronze" / f"{i}.json").read_text() == "{}"

    assert sum(bronze._writer(str(tmp_path))(documents())) == 3


def test_landed_bodies_are_read_last_and_never_broadcast(spark, tmp_path):
    # payloads made up for the test; two of them share a second
    at = [dt.datetime(2026, 1, 1, 0, 0, s, us) for s, us in ((1, 0), (1, 5), (2, 0))]
    rows = [(f"k{i}", t, '{"matches": [%d]}' % i) for i, t in enumerate(at)]
    spark.createDataFrame(rows, "object_key STRING, landed_at TIMESTAMP, body STRING").write.parquet(f"{tmp_path}/feed_snapshots.parquet")
    landed = jobs.bronze_land(spark, str(tmp_path))
    plan = landed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("Join")
    assert sorted((r["source_key"], r["body"]) for r in landed.collect()) == [("k1", '{"matches": [1]}'), ("k2", '{"matches": [2]}')]


def test_text_after_the_document_is_not_a_document(spark):
    bodies = ['{"matches":[]}', ' {"a":1} \n', '{"matches":[]} garbage', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]',
              '{"a":1}}', "12", "12 abc", "null", "", "<html>"]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = rows.select("body", el.is_json_object("body").alias("o"), el.is_one_json_value("body").alias("v")).collect()
    assert [r["body"] for r in found if r["o"]] == bodies[:2]
    assert [r["body"] for r in found if r["v"]] == [*bodies[:2], "12", "null"]


def test_an_object_is_either_scanned_or_set_aside(spark):
    # made-up bodies with text after the object
    bodies = ['{"matches":[{"id":1}]}', '{"matches":[]} garbage', '{"matches":[]}{"matches":[]}', '{"matches": {"id": 1}}']
    objects = spark.createDataFrame(list(enumerate(bodies)), "object_key STRING, body STRING")
    scanned = {r["object_key"]: r["n_matches"] for r in bronze.scan_documents(objects).collect()}
    assert scanned == {"0": 1, "3": 0}
    assert {r["object_key"] for r in bronze.corrupt_documents(objects).collect()} == {"1", "2"}


def test_coverage_counts_what_the_filter_keeps(spark, tmp_path):
    ids = ['"0"', "0", '""', "null", "5"]
    elements = ",".join('{"id":%s,"competition":{"code":"PL"}}' % i for i in ids)
    landed = spark.createDataFrame([("k", dt.datetime(2026, 1, 1), '{"matches":[%s]}' % elements)], "object_key STRING, landed_at TIMESTAMP, body STRING")
    landed.write.parquet(f"{tmp_path}/feed_snapshots.parquet")
    covered = jobs.snapshot_coverage(spark, str(tmp_path)).first()
    assert covered["n_in_scope"] == jobs.filter_competition(spark, str(tmp_path)).count() == 2


def test_string_ids_count_unless_empty(spark):
    ids = ['"0"', '"null"', '"12"', '""', "0", "0.0", "null", "7", "false"]
    rows = spark.createDataFrame([('{"id":%s,"competition":{"code":"PL"}}' % i,) for i in ids], "json string")
    parsed = rows.select("json", F.from_json("json", el.MATCH_ELEMENT_DDL).alias("m"))
    kept = parsed.select(el.in_scope(F.col("m"), el.id_text(F.col("json"), F.col("m"))).alias("k")).collect()
    assert [i for i, r in zip(ids, kept, strict=True) if r["k"]] == ['"0"', '"null"', '"12"', "7"]
