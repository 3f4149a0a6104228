"""Fetching feeds on executors: bodies come back whole, and a failed request fails the job."""

from __future__ import annotations

import pytest

from scoreline.sources.fetch import fetch_feeds


def test_fetch_returns_bodies(spark, tmp_path):
    # Feed payloads made up for the test, served from files.
    paths = []
    for i in range(3):
        p = tmp_path / f"feed_{i}.json"
        p.write_text('{"matches": [{"id": %d}]}' % i, encoding="utf-8")
        paths.append((f"file://{p}",))
    got = fetch_feeds(spark.createDataFrame(paths, "url STRING")).collect()
    assert sorted(r["body"] for r in got) == ['{"matches": [{"id": %d}]}' % i for i in range(3)]
    assert all(r["status"] == 200 and r["fetched_at"] is not None for r in got)


def test_failed_request_fails_the_job(spark, tmp_path):
    missing = [(f"file://{tmp_path}/absent.json",)]
    with pytest.raises(Exception):
        fetch_feeds(spark.createDataFrame(missing, "url STRING")).collect()
