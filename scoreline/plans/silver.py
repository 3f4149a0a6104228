"""The match load: landed documents -> current-state team and match tables.

Steps, all set-based:

1. parse every document once (``parse_documents``);
2. decide per document whether it is rejected: not a JSON object, or any
   in-scope element breaks a rule.  The decision is an ``exists`` over the
   document's own parsed element array, so it needs neither a shuffle nor a
   join back to the elements;
3. explode the accepted documents' in-scope elements and flatten them;
4. merge into the stored match table (last report wins on every column) and
   the stored team table (name: last report; optional attributes: last
   non-null report);
5. list rejected documents with the rules they break, for quarantine.

Out-of-scope elements never reject anything.  ``lastUpdated`` is stored but
never compared: arrival order alone decides.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.elements import (
    MAIN_COMPETITION_CODE,
    MAIN_COMPETITION_ID,
    SILVER_RULES,
    explode_elements,
    in_scope,
    parse_documents,
    silver_match_columns,
    silver_rejected,
    silver_rule_flags,
    unpivot_teams,
)
from scoreline.operators.merge import merge_matches, merge_teams
from scoreline.schemas import SILVER_MATCHES

PAYLOAD_COLUMNS = [f.name for f in SILVER_MATCHES.fields if f.name not in ("created_at", "updated_at")]


@dataclass
class SilverLoad:
    """The outputs of one match load."""

    matches: DataFrame
    teams: DataFrame
    rejects: DataFrame
    accepted_elements: DataFrame
    checked: DataFrame

    def release(self) -> None:
        self.checked.unpersist()


def checked_documents(snapshots: DataFrame, code: str = MAIN_COMPETITION_CODE,
                     competition_id: int = MAIN_COMPETITION_ID) -> DataFrame:
    """Parsed documents with a ``rejected`` flag for the match load."""
    docs = parse_documents(snapshots)
    return docs.withColumn("rejected", silver_rejected(docs, code, competition_id))


def _scope(code: str, competition_id: int):
    return in_scope(F.col("m"), F.col("id_text"), code, competition_id)


def accepted_elements(snapshots: DataFrame, code: str = MAIN_COMPETITION_CODE,
                      competition_id: int = MAIN_COMPETITION_ID) -> DataFrame:
    """In-scope elements of documents the match load accepts (object_key, pos, json, m)."""
    docs = checked_documents(snapshots, code, competition_id)
    return explode_elements(docs, only=~F.col("rejected")).where(_scope(code, competition_id))


def checked_elements(snapshots: DataFrame, code: str = MAIN_COMPETITION_CODE,
                    competition_id: int = MAIN_COMPETITION_ID) -> DataFrame:
    """Everything the match load needs from one parse.

    In-scope elements of every JSON-object document with its ``rejected``
    flag, plus one row (pos null) per body that is not a JSON object.
    """
    docs = checked_documents(snapshots, code, competition_id)
    rows = explode_elements(docs, "is_object", "rejected", outer=True)
    return rows.where(~F.col("is_object") | _scope(code, competition_id))


def rejects_from(checked: DataFrame) -> DataFrame:
    """One row per (rejected object, rule broken) with the number of breaking elements.

    Bodies that are not JSON objects break ``corrupt`` once.  Only in-scope
    elements can break a rule; an element breaking two rules counts for both.
    One pass: each row yields the rules it breaks, then one count per rule.
    """
    flags = silver_rule_flags(F.col("m"))
    rules = F.when(~F.col("is_object"), F.array(F.lit("corrupt"))).otherwise(
        F.array(*[F.when(flags[r], F.lit(r)) for r in SILVER_RULES]))
    broken = checked.where(~F.col("is_object") | F.col("rejected")).select(
        "object_key", F.explode(rules).alias("rule")).where(F.col("rule").isNotNull())
    return broken.groupBy("object_key", "rule").agg(F.count(F.lit(1)).alias("violations"))


def rejects(snapshots: DataFrame, code: str = MAIN_COMPETITION_CODE,
            competition_id: int = MAIN_COMPETITION_ID) -> DataFrame:
    """Rejected documents with every rule broken and how many elements break it."""
    docs = checked_documents(snapshots, code, competition_id)
    rows = explode_elements(docs, "is_object", "rejected", only=F.col("rejected"), outer=True)
    return rejects_from(rows.where(~F.col("is_object") | _scope(code, competition_id)))


def load_silver(snapshots: DataFrame, stored_matches: DataFrame, stored_teams: DataFrame,
                run_ts: _dt.datetime, code: str = MAIN_COMPETITION_CODE,
                competition_id: int = MAIN_COMPETITION_ID, persist: bool = True) -> SilverLoad:
    """Merge every accepted document into the stored team and match tables.

    The documents are parsed once; the checked elements are persisted (memory,
    then disk) for the three outputs and recomputed from the scan if an
    executor holding them is lost.  Call ``release()`` on the result when done.
    """
    checked = checked_elements(snapshots, code, competition_id)
    if persist:
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    els = checked.where(F.col("is_object") & ~F.col("rejected"))
    match_rows = els.select("object_key", "pos", *silver_match_columns(F.col("json"), F.col("m")))
    matches = merge_matches(stored_matches, match_rows, PAYLOAD_COLUMNS, run_ts)
    teams = merge_teams(stored_teams, unpivot_teams(els))
    return SilverLoad(matches=matches.select(*[f.name for f in SILVER_MATCHES.fields]), teams=teams,
                      rejects=rejects_from(checked), accepted_elements=els, checked=checked)
