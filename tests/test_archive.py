"""The archive of landed documents: unchanged bytes, each object once, one month read alone."""

from __future__ import annotations

import datetime as dt

import pytest

from scoreline.sources import archive, bronze

# made-up bodies: empty, cut off, not JSON, with decomposed letters, trailing spaces and Windows line breaks
BODIES = ["", '{"matches": [', "<html>\r\n", "{}  \n", '{"a": "é"}', "{}", "{}"]


@pytest.fixture
def landed(spark, tmp_path):
    rows = [(f"bronze/matches/_{i}.part", b, dt.datetime(2025, 8 + i // 4, 31 if i == 0 else 1, 23, 59)) for i, b in enumerate(BODIES)]
    objects = spark.createDataFrame(rows, "object_key string, body string, landed_at timestamp")
    root = str(tmp_path / "objects")
    bronze.write_objects(objects, root)
    return objects, root, str(tmp_path / "archive")


def _held(spark, where, months=None):
    return sorted((r["object_key"], bytes(r["body"]).decode(), r["landed_month"], r["size_bytes"]) for r in archive.read_archive(spark, where, months).collect())


def test_every_run_adds_what_has_landed_since(spark, landed):
    objects, root, where = landed
    expected = sorted((r["object_key"], r["body"], f"{r['landed_at']:%Y-%m}", len(r["body"].encode())) for r in objects.collect())
    keys = objects.select("object_key", "landed_at")
    assert archive.pack_objects(keys.where("object_key < 'bronze/matches/_3'"), root, where) == 3
    assert archive.pack_objects(keys, root, where) == 4
    assert archive.pack_objects(keys.unionByName(keys), root, where) == 0
    assert _held(spark, where) == expected
    assert _held(spark, where, ["2025-09"]) == [r for r in expected if r[2] == "2025-09"]
    assert len(archive.month_folders(spark, where)[0]) == 2 < len(expected)


def test_a_failed_run_leaves_the_archive_as_it_was(spark, landed, monkeypatch):
    objects, root, where = landed
    keys = objects.select("object_key", "landed_at")
    archive.pack_objects(keys.where("object_key < 'bronze/matches/_2'"), root, where)
    before = _held(spark, where)
    read = archive.read_bytes
    calls = []

    def changed_later(chosen, at):
        calls.append(at)
        rows = read(chosen, at)
        return rows if len(calls) == 1 else rows.selectExpr("object_key", "cast('changed' as binary) as body")

    monkeypatch.setattr(archive, "read_bytes", changed_later)
    with pytest.raises(RuntimeError, match="differ"):
        archive.pack_objects(keys, root, where)
    assert _held(spark, where) == before
    monkeypatch.setattr(archive, "read_bytes", read)
    assert archive.pack_objects(keys, root, where) == 5 and len(_held(spark, where)) == 7
