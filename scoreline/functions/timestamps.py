"""Parsing of the feed's ISO-8601 date-time texts.

Spark's string-to-timestamp cast is lenient (a bare ``2025`` parses), so each
parser first checks the shape of the text and only then casts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and time with optional fraction, then 'Z' or an offset: an instant.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
# Date and time with optional fraction; the zone part, if any, is group 2.
ISO_LOCAL_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(text) -> Column:
    """The instant written as ``YYYY-MM-DDTHH:MM:SS[.f](Z|±HH:MM)``, else null."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def iso_instant_ok(text) -> Column:
    """True when the text is null, empty, or a well-formed instant that parses."""
    t = _col(text)
    return F.when(t.isNull() | (t == ""), F.lit(True)).otherwise(iso_instant(t).isNotNull())


def naive_datetime(text) -> Column:
    """The written local date and time with any 'Z' or offset dropped, zone-less."""
    t = _col(text)
    local = F.regexp_extract(t, ISO_LOCAL_PATTERN, 1)
    return F.when(t.rlike(ISO_LOCAL_PATTERN), local.try_cast("timestamp_ntz"))
