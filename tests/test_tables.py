"""Stored tables: typed creation, reads by name, versioned publication."""

from __future__ import annotations

import pytest

from scoreline import jobs
from scoreline.sources import tables


def test_table_scan_follows_the_folder(spark, data_root):
    small = jobs.table_scan(spark, f"{data_root}/sf0.001").count()
    larger = jobs.table_scan(spark, f"{data_root}/sf0.01").count()
    assert small == jobs._read(spark, f"{data_root}/sf0.001", "silver_matches").count()
    assert larger == jobs._read(spark, f"{data_root}/sf0.01", "silver_matches").count()


def test_init_tables_is_idempotent_and_typed(spark, tmp_path):
    location = str(tmp_path / "catalog")
    first = {(r["table_name"], r["position"]): (r["column_name"], r["data_type"])
             for r in tables.init_tables(spark, "tables_test", location).collect()}
    spark.createDataFrame([(1, "A", None, None, None)], tables.TABLE_SCHEMAS["silver_teams"]) \
        .write.mode("append").insertInto("tables_test.silver_teams")
    again = {(r["table_name"], r["position"]): (r["column_name"], r["data_type"])
             for r in tables.init_tables(spark, "tables_test", location).collect()}
    assert first == again
    assert first[("gold_league_standings", 8)] == ("last_updated", "TIMESTAMP_NTZ")
    assert spark.table("tables_test.silver_teams").count() == 1
    assert tables.table_properties(spark, "tables_test.raw_matches")["keys"] == "id;match_id"


def test_publish_keeps_last_committed_version(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    one = spark.createDataFrame([(1,)], "x INT")
    tables.publish(spark, root, {"a": one, "b": one})
    two = spark.createDataFrame([(2,)], "x INT")
    tables.publish(spark, root, {"a": two, "b": two})
    assert tables.read_published(spark, root, "a").first()["x"] == 2
    broken = spark.createDataFrame([(3,)], "x INT").selectExpr("assert_true(x < 0) AS x")
    with pytest.raises(Exception):
        tables.publish(spark, root, {"a": spark.createDataFrame([(3,)], "x INT"), "b": broken})
    # The failed version has no commit marker: readers still see the second one.
    assert tables.read_published(spark, root, "a").first()["x"] == 2
    assert tables.read_published(spark, root, "b").first()["x"] == 2
