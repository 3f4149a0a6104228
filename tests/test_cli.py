"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

from scoreline.__main__ import available_jobs, main


def test_cli_writes_a_job_result(spark, sf001, tmp_path):
    assert "league_standings" in available_jobs() and "gold_refresh" in available_jobs()
    out = str(tmp_path / "table")
    assert main(["league_table", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == spark.read.parquet(f"{sf001}/silver_teams.parquet").count()
