"""The raw load: first-seen record of every match, any competition.

Elements without a kick-off (``utcDate`` missing or null) are skipped and the
rest of their document is kept.  A document is rejected whole when its body is
not a JSON object, or a remaining element has a null or non-integer id or an
empty or malformed kick-off.  For each match id not stored yet, the first
remaining element of the accepted documents (by key, then position) gives the
row; stored rows never change.  New rows get dense surrogate ids after the
largest stored id, in order of first appearance.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.elements import (
    RAW_RULES,
    explode_elements,
    has_date,
    parse_documents,
    raw_match_columns,
    raw_rejected,
    raw_rule_flags,
)
from scoreline.operators.merge import assign_dense_ids, first_per_key, insert_first_seen
from scoreline.schemas import RAW_MATCHES
from scoreline.session import stored


@dataclass
class RawLoad:
    table: DataFrame
    new_rows: DataFrame
    rejects: DataFrame


def checked_documents(snapshots: DataFrame) -> DataFrame:
    docs = parse_documents(snapshots)
    return docs.withColumn("rejected", raw_rejected())


def raw_rows(snapshots: DataFrame) -> DataFrame:
    """Raw-shaped rows of dated elements of accepted documents, with object_key and pos.

    The document test is applied inside the explode so that the parse is not
    duplicated into a pushed-down filter.
    """
    els = explode_elements(checked_documents(snapshots), only=~F.col("rejected")).where(has_date(F.col("m")))
    return els.select("object_key", "pos", *raw_match_columns(F.col("json"), F.col("m")))


def raw_rejects(snapshots: DataFrame) -> DataFrame:
    """Rejected documents with each rule broken and the number of breaking elements."""
    rows = explode_elements(checked_documents(snapshots), "is_object", only=F.col("rejected"), outer=True)
    flags = raw_rule_flags(F.col("m"))
    rules = F.when(~F.col("is_object"), F.array(F.lit("corrupt"))).otherwise(
        F.when(F.col("pos").isNotNull() & has_date(F.col("m")),
               F.array(*[F.when(flags[r], F.lit(r)) for r in RAW_RULES])))
    broken = rows.select("object_key", F.explode(rules).alias("rule")).where(F.col("rule").isNotNull())
    return broken.groupBy("object_key", "rule").agg(F.count(F.lit(1)).alias("violations"))


def new_raw_rows(snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """First remaining element per match id not stored yet, with its arrival order."""
    return insert_first_seen(stored, raw_rows(snapshots), "match_id")


def checked_elements(snapshots: DataFrame) -> DataFrame:
    """Dated elements of every JSON-object document with its ``rejected`` flag, plus one
    row (pos null) per body that is not a JSON object: everything the raw load needs."""
    rows = explode_elements(checked_documents(snapshots), "is_object", "rejected", outer=True)
    return rows.where(~F.col("is_object") | (F.col("pos").isNotNull() & has_date(F.col("m"))))


def rejects_from(checked: DataFrame) -> DataFrame:
    flags = raw_rule_flags(F.col("m"))
    rules = F.when(~F.col("is_object"), F.array(F.lit("corrupt"))).otherwise(
        F.array(*[F.when(flags[r], F.lit(r)) for r in RAW_RULES]))
    broken = checked.where(F.col("rejected")).select("object_key", F.explode(rules).alias("rule")) \
        .where(F.col("rule").isNotNull())
    return broken.groupBy("object_key", "rule").agg(F.count(F.lit(1)).alias("violations"))


def load_raw(spark: SparkSession, snapshots: DataFrame, stored_rows: DataFrame,
             run_ts: _dt.datetime) -> RawLoad:
    """Stored rows unchanged plus dense-numbered first-seen rows of new match ids.

    A first pass keeps only ids, order and broken rules of all elements; the
    documents that hold the first report of a new match are then read again for
    its other columns.  Once most matches are stored, those are few.
    """
    flags = raw_rule_flags(F.col("m"))
    rules = F.when(~F.col("is_object"), F.array(F.lit("corrupt"))).otherwise(
        F.array_compact(F.array(*[F.when(flags[r], F.lit(r)) for r in RAW_RULES])))
    seen = stored(checked_elements(snapshots).select(
        "object_key", "pos", "rejected", F.col("m.id").alias("match_id"), rules.alias("rules")), "raw-reports")
    fresh = stored(insert_first_seen(stored_rows, seen.where("not rejected").select("match_id", "object_key", "pos")), "new-matches")
    holding = snapshots.join(fresh.select("object_key").distinct(), "object_key", "left_semi")
    rows = first_per_key(raw_rows(holding).join(fresh.select("object_key", "pos"), ["object_key", "pos"], "left_semi"), "match_id")
    start = stored_rows.agg(F.max("id")).first()[0] or 0
    numbered = assign_dense_ids(spark, rows, int(start))
    columns = [f.name for f in RAW_MATCHES.fields]
    new_rows = numbered.withColumn("inserted_at", F.lit(run_ts).cast("timestamp_ntz")).select(*columns)
    rejects = seen.where("rejected").select("object_key", F.explode("rules").alias("rule")).groupBy("object_key", "rule").agg(
        F.count(F.lit(1)).alias("violations"))
    return RawLoad(table=stored_rows.select(*columns).unionByName(new_rows), new_rows=new_rows, rejects=rejects)
