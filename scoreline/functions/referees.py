"""Referee fields of a match element.

The element's ``referees`` value is carried as JSON text, so unknown referee
fields (such as the role) survive in the stored JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreline.schemas import REFEREES_DDL


def referees_json(referees_text) -> Column:
    """The referee list as JSON, ``[]`` when the key is missing or null."""
    t = F.col(referees_text) if isinstance(referees_text, str) else referees_text
    return F.coalesce(t, F.lit("[]"))


def _parsed(referees_text) -> Column:
    t = F.col(referees_text) if isinstance(referees_text, str) else referees_text
    return F.from_json(t, REFEREES_DDL)


def primary_referee(referees_text) -> Column:
    """Struct (id, name, nationality) of the first listed referee, whatever the role.

    ``get`` returns null for an empty list instead of failing under ANSI mode.
    """
    return F.get(_parsed(referees_text), 0)


def referee_count(referees_text) -> Column:
    """Length of the referee list, 0 when missing or null."""
    return F.coalesce(F.size(_parsed(referees_text)), F.lit(0))
