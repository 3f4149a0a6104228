"""From landed documents to match elements, and from elements to flat columns.

A landed document is one row ``(object_key, landed_at, body)``.  Parsing is
done in two steps, both with explicit schemas:

1. the body is parsed with ``matches ARRAY<STRING>`` plus a corrupt-record
   column, which keeps every element as compact JSON text (unknown fields and
   explicit nulls included) and tells JSON objects apart from junk;
2. each element text is parsed with the all-nullable match schema.

Step 2 happens inside ``transform`` over the array, so that document-level
decisions (does any in-scope element break a rule?) are taken within the
document's own row, without a shuffle or a join back to the elements.

Precedence between reports of the same match is arrival order: the object key
(keys sort by fetch time), then the position inside ``matches``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions.referees import primary_referee, referees_json
from scoreline.functions.timestamps import iso_instant, naive_datetime
from scoreline.schemas import DOCUMENT_DDL, MATCH_ELEMENT_DDL

# The main competition: the feed's code and id for it.
MAIN_COMPETITION_CODE = "PL"
MAIN_COMPETITION_ID = 2021

_DOCUMENT_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
MATCH_ELEMENT_STRUCT = f"STRUCT<{MATCH_ELEMENT_DDL}>"
# A JSON number equal to zero, in any spelling; such an id is falsy.
_ZERO_NUMBER = r"^-?(0+\.?0*|\.0+)([eE][-+]?[0-9]+)?$"


# ---------------------------------------------------------------- documents

def is_one_json_value(body: str) -> Column:
    """The whole text is a single JSON value.

    JSON functions stop after the first value and ignore what follows, so the
    text is tried as the only entry of an array and as the only field of an
    object: text after the value breaks at least one of them.
    """
    text = F.col(body)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    field = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))) == 1
    return F.coalesce(alone & field, F.lit(False))


def is_json_object(body: str) -> Column:
    """The whole text is a single JSON object."""
    return F.json_object_keys(body).isNotNull() & is_one_json_value(body)


def parse_documents(snapshots: DataFrame) -> DataFrame:
    """One row per landed object with ``is_object`` and the parsed element array.

    Columns: object_key, landed_at, is_object, and
    elements ARRAY<STRUCT<json STRING, m STRUCT<...>>> (null unless an array).
    """
    doc = F.from_json(F.col("body"), DOCUMENT_DDL, _DOCUMENT_OPTIONS)
    parsed = snapshots.select(
        "object_key", "landed_at", "body", doc.alias("_doc"))
    is_object = is_json_object("body")
    elements = F.transform(
        F.col("_doc.matches"),
        lambda j: F.struct(j.alias("json"), F.from_json(j, MATCH_ELEMENT_DDL).alias("m")),
    )
    return parsed.select(
        "object_key", "landed_at",
        is_object.alias("is_object"),
        F.when(is_object, elements).alias("elements"),
    )


def explode_elements(documents: DataFrame, *keep: str, only: Column | None = None,
                     outer: bool = False) -> DataFrame:
    """One row per element: object_key, pos, json, m, id_text, plus ``keep`` columns.

    Document-level columns in ``keep`` travel inside the exploded struct, and
    ``only`` (a document-level test) is applied inside the explode.  Filters
    on them therefore refer to the explode's output; a filter on a column of
    the document row itself would be pushed below the explode by the
    optimizer, which inlines the parse into it and parses twice.  With
    ``outer`` a document without elements keeps one row with null pos.
    """
    carried = F.transform(
        F.col("elements"),
        lambda x: F.struct(x["json"].alias("json"), x["m"].alias("m"),
                           *[F.col(k).alias(k) for k in keep], F.lit(False).alias("_empty")))
    if outer:
        # A document without elements still carries its own columns, in one marked row.
        marker = F.array(F.struct(F.lit(None).cast("string").alias("json"),
                                  F.lit(None).cast(MATCH_ELEMENT_STRUCT).alias("m"),
                                  *[F.col(k).alias(k) for k in keep], F.lit(True).alias("_empty")))
        carried = F.when(F.coalesce(F.size(carried), F.lit(0)) > 0, carried).otherwise(marker)
    array = carried if only is None else F.when(only, carried)
    exploded = documents.select("object_key", F.posexplode(array).alias("pos", "_el"))
    pos = F.when(~F.col("_el._empty"), F.col("pos").cast("int"))
    return exploded.select(
        "object_key", *[F.col(f"_el.{k}").alias(k) for k in keep], pos.alias("pos"),
        F.col("_el.json").alias("json"), F.col("_el.m").alias("m"),
    ).withColumn("id_text", id_text(F.col("json"), F.col("m")))


def elements(snapshots: DataFrame) -> DataFrame:
    """Every element of every landed JSON object, in document order."""
    return explode_elements(parse_documents(snapshots))


# ---------------------------------------------------------------- element tests

def id_text(json: Column, m: Column) -> Column:
    """The id as JSON text when it is neither missing, null nor a JSON integer; strings keep their quotes.

    Parsed only for elements whose integer id is null, which are rare.
    """
    value = F.nullif(F.to_json(F.try_variant_get(F.try_parse_json(json), "$.id", "variant")), F.lit("null"))
    return F.when(m["id"].isNull(), F.coalesce(value, F.from_json(json, "id STRING")["id"]))


def id_truthy(m: Column, text: Column) -> Column:
    """The id is present, not null and not zero; a non-empty string id counts."""
    text_truthy = (
        text.isNotNull() & (text != "") & (text != '""') & ~text.rlike(_ZERO_NUMBER)
        & ~text.isin("false", "null", "[]", "{}")
    )
    return F.coalesce(m["id"] != 0, text_truthy, F.lit(False))


def in_scope(m: Column, text: Column, code: str = MAIN_COMPETITION_CODE,
             competition_id: int = MAIN_COMPETITION_ID) -> Column:
    """Usable id and main competition by code (exact text) or by id."""
    by_code = F.coalesce(m["competition"]["code"] == F.lit(code), F.lit(False))
    by_id = F.coalesce(m["competition"]["id"] == F.lit(competition_id), F.lit(False))
    return id_truthy(m, text) & (by_code | by_id)


def has_date(m: Column) -> Column:
    """Raw path: the utcDate key is present with a non-null value."""
    return m["utcDate"].isNotNull()


def _side_zero(side: Column) -> Column:
    return F.coalesce(side["id"] == 0, F.lit(False))


def _side_unnamed(side: Column) -> Column:
    return F.coalesce((side["id"] != 0) & side["name"].isNull(), F.lit(False))


# Rules of the match load, each true when an in-scope element breaks it.
SILVER_RULES = ("null_match_date", "bad_match_date", "team_id_zero", "null_team_name", "bad_type")


def silver_rule_flags(m: Column) -> dict[str, Column]:
    """Rule name -> violation test for one in-scope element of the match load."""
    date = m["utcDate"]
    return {
        "null_match_date": date.isNull() | (date == ""),
        "bad_match_date": F.coalesce((date != "") & iso_instant(date).isNull(), F.lit(False)),
        "team_id_zero": _side_zero(m["homeTeam"]) | _side_zero(m["awayTeam"]),
        "null_team_name": _side_unnamed(m["homeTeam"]) | _side_unnamed(m["awayTeam"]),
        "bad_type": m["id"].isNull(),
    }


def silver_violates(m: Column) -> Column:
    flags = list(silver_rule_flags(m).values())
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


RAW_RULES = ("bad_id", "bad_match_date")


def raw_rule_flags(m: Column) -> dict[str, Column]:
    """Rule name -> violation test for one dated element of the raw load."""
    date = m["utcDate"]
    return {
        "bad_id": m["id"].isNull(),
        "bad_match_date": F.coalesce((date == "") | naive_datetime(date).isNull(), F.lit(False)),
    }


def raw_violates(m: Column) -> Column:
    flags = raw_rule_flags(m)
    return flags["bad_id"] | flags["bad_match_date"]


def _element_text(x: Column) -> Column:
    return id_text(x["json"], x["m"])


def silver_rejected(documents: DataFrame, code: str = MAIN_COMPETITION_CODE,
                    competition_id: int = MAIN_COMPETITION_ID) -> Column:
    """Document-level: not a JSON object, or an in-scope element breaks a rule."""
    bad = F.exists(
        F.col("elements"),
        lambda x: in_scope(x["m"], _element_text(x), code, competition_id) & silver_violates(x["m"]),
    )
    return ~F.col("is_object") | F.coalesce(bad, F.lit(False))


def raw_rejected() -> Column:
    """Document-level for the raw load: not an object, or a dated element is bad."""
    bad = F.exists(F.col("elements"), lambda x: has_date(x["m"]) & raw_violates(x["m"]))
    return ~F.col("is_object") | F.coalesce(bad, F.lit(False))


# ---------------------------------------------------------------- flattening

def match_columns(m: Column) -> list[Column]:
    """Competition, season, area, round, status and team ids, null-safe."""
    return [
        m["id"].alias("match_id"),
        m["competition"]["id"].alias("competition_id"),
        m["season"]["id"].alias("season_id"),
        m["matchday"].alias("matchday"),
        m["stage"].alias("stage"),
        m["area"]["id"].alias("area_id"),
        m["area"]["name"].alias("area_name"),
        m["status"].alias("match_status"),
        m["homeTeam"]["id"].alias("home_team_id"),
        m["awayTeam"]["id"].alias("away_team_id"),
    ]


def score_columns(m: Column) -> list[Column]:
    """Winner, duration and the eight goal columns; nulls stay null."""
    s = m["score"]
    cols = [s["winner"].alias("winner"), s["duration"].alias("duration")]
    for period, prefix in (("fullTime", "full_time"), ("halfTime", "half_time"),
                           ("extraTime", "extra_time"), ("penalties", "penalties")):
        cols.append(s[period]["home"].alias(f"{prefix}_home"))
        cols.append(s[period]["away"].alias(f"{prefix}_away"))
    return cols


def silver_match_columns(json: Column, m: Column) -> list[Column]:
    """All payload columns of a stored match, in table order, from one element."""
    ref = primary_referee(m["referees"])
    ids = match_columns(m)
    scores = score_columns(m)
    # ids: match, competition, season, matchday, stage, area id, area name, status, home, away
    # scores: winner, duration, then home/away of the four periods
    return [
        *ids[:7],
        iso_instant(m["utcDate"]).alias("match_date"),
        iso_instant(m["lastUpdated"]).alias("last_updated"),
        ids[7],
        *scores,
        ids[8], ids[9],
        ref["id"].alias("referee_primary_id"),
        ref["name"].alias("referee_primary_name"),
        ref["nationality"].alias("referee_primary_nationality"),
        referees_json(m["referees"]).alias("referees"),
        json.alias("raw_json"),
    ]


def raw_match_columns(json: Column, m: Column) -> list[Column]:
    """Denormalised raw row: id, names, naive kick-off, status and full JSON."""
    return [
        m["id"].alias("match_id"),
        m["competition"]["name"].alias("competition_name"),
        m["homeTeam"]["name"].alias("home_team_name"),
        m["awayTeam"]["name"].alias("away_team_name"),
        naive_datetime(m["utcDate"]).alias("match_date"),
        m["status"].alias("match_status"),
        json.alias("raw_json"),
    ]


def unpivot_teams(rows: DataFrame) -> DataFrame:
    """Home side (0) then away side (1) of each row with ``m``; sides without a usable id drop.

    Keeps object_key and pos; adds side, team_id, team_name, short_name, tla, crest.
    """
    sides = rows.select(
        "object_key", "pos",
        F.posexplode(F.array(F.col("m.homeTeam"), F.col("m.awayTeam"))).alias("side", "t"),
    )
    return sides.where(F.col("t").isNotNull() & F.col("t.id").isNotNull() & (F.col("t.id") != 0)).select(
        "object_key", "pos", F.col("side").cast("int").alias("side"),
        F.col("t.id").alias("team_id"), F.col("t.name").alias("team_name"),
        F.col("t.shortName").alias("short_name"), F.col("t.tla").alias("tla"),
        F.col("t.crest").alias("crest"),
    )
