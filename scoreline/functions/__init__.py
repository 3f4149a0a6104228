"""Column expressions: timestamp parsing, object keys and referee fields.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from scoreline.functions.keys import key_time, snapshot_key
from scoreline.functions.referees import primary_referee, referee_count, referees_json
from scoreline.functions.timestamps import iso_instant, iso_instant_ok, naive_datetime

__all__ = [
    "iso_instant", "iso_instant_ok", "naive_datetime", "snapshot_key", "key_time",
    "primary_referee", "referee_count", "referees_json",
]
