"""Fetching the match feed on the cluster.

A table of endpoints is fetched on the executors, one request per row; any
non-success status fails the task (and, after Spark's retries, the job),
because a partial feed must not be landed as if it were complete.
"""

from __future__ import annotations

import datetime as _dt
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from scoreline.session import ship_package

RESPONSE_SCHEMA = "url string, status int, body string, fetched_at timestamp"


class FeedError(RuntimeError):
    """A feed request answered with a non-success status."""


def _fetcher(headers: dict[str, str], timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url in batch["url"]:
                request = urllib.request.Request(url, headers=headers)
                with urllib.request.urlopen(request, timeout=timeout) as response:
                    status = getattr(response, "status", None) or 200
                    if not 200 <= status < 300:
                        raise FeedError(f"{url} answered {status}")
                    body = response.read().decode("utf-8")
                row = (url, status, body, _dt.datetime.now(_dt.timezone.utc))
                yield pd.DataFrame([row], columns=["url", "status", "body", "fetched_at"])
    return fetch


def fetch_feeds(endpoints: DataFrame, headers: dict[str, str] | None = None,
                timeout: float = 15.0) -> DataFrame:
    """Fetch each ``url`` of ``endpoints``; returns url, status, body and fetch time.

    ``headers`` (for example an API token read from the job's configuration)
    are sent with every request.  HTTP errors raise, failing the job.
    """
    ship_package(endpoints.sparkSession)
    return endpoints.select("url").mapInPandas(_fetcher(dict(headers or {}), timeout), RESPONSE_SCHEMA)
