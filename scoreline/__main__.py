"""Run one job from the command line.

    python -m scoreline JOB TABLES_DIR --master 'local[*]' [--out PATH] [--show N]

Under ``spark-submit`` (which sets the master), submit this file as the
application with the package on ``--py-files`` and leave ``--master`` out.

JOB is a function name in ``scoreline.jobs`` (``league_standings``,
``gold_refresh``, ``silver_load_matches``, ...).  With ``--out`` the result
is written as Parquet (overwriting that folder); otherwise the first rows are
shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from scoreline import jobs
from scoreline.session import build_session


def available_jobs() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scoreline", description="Run one scoreline job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("tables_dir", help="folder with feed_snapshots, silver_teams, silver_matches, raw_matches")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
