"""Object keys of landed documents: ``<prefix>/matches_<yyyyMMdd'T'HHmmss'Z'>.json``.

The time in the key is the fetch time in UTC, so sorting keys as text sorts
documents by fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PREFIX = "bronze/matches"
KEY_TIME_FORMAT = "yyyyMMdd'T'HHmmss'Z'"
# A key that ends in the timestamped file name; group 1 is the time text.
KEY_TIME_PATTERN = r"matches_(\d{8}T\d{6}Z)\.json$"


def snapshot_key(fetched_at, prefix: str = DEFAULT_PREFIX) -> Column:
    """Key for a document fetched at the given instant (session time zone UTC)."""
    ts = F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at
    return F.concat(F.lit(prefix.rstrip("/") + "/matches_"), F.date_format(ts, KEY_TIME_FORMAT), F.lit(".json"))


def key_time(object_key) -> Column:
    """The UTC time encoded in a timestamped key, null for keys without one."""
    k = F.col(object_key) if isinstance(object_key, str) else object_key
    text = F.regexp_extract(k, KEY_TIME_PATTERN, 1)
    return F.when(k.rlike(KEY_TIME_PATTERN), F.try_to_timestamp(text, F.lit("yyyyMMdd'T'HHmmss'Z'")))
