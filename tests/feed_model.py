"""A plain-Python model of the feed loads, one document at a time, for comparison.

It walks documents in key order and elements in array order, the way a
row-by-row loader would, and applies the same rules as stated in the library
docstrings.  It is deliberately naive: quadratic scans and dictionaries.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ISO_INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
ISO_LOCAL = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$")


def parse_body(body):
    """The document if the body is a JSON object, else None."""
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    return doc if isinstance(doc, dict) else None


def elements(doc):
    ms = doc.get("matches") if doc else None
    return ms if isinstance(ms, list) else []


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def obj(v):
    return v if isinstance(v, dict) else {}


def int_or_none(v):
    return v if is_int(v) else None


def instant(text):
    if not isinstance(text, str) or not ISO_INSTANT.match(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def naive(text):
    if not isinstance(text, str):
        return None
    m = ISO_LOCAL.match(text)
    if not m:
        return None
    try:
        return dt.datetime.fromisoformat(m.group(1))
    except ValueError:
        return None


def in_scope(m, code="PL", competition_id=2021):
    comp = obj(m.get("competition"))
    return bool(m.get("id")) and (comp.get("code") == code or comp.get("id") == competition_id)


def silver_rules(m):
    """Rules an in-scope element breaks."""
    broken = set()
    date = m.get("utcDate")
    if date is None or date == "":
        broken.add("null_match_date")
    elif instant(date) is None:
        broken.add("bad_match_date")
    for side in ("homeTeam", "awayTeam"):
        team = obj(m.get(side))
        tid = team.get("id")
        if is_int(tid) and tid == 0:
            broken.add("team_id_zero")
        if is_int(tid) and tid != 0 and team.get("name") is None:
            broken.add("null_team_name")
    if not is_int(m.get("id")):
        broken.add("bad_type")
    return broken


def silver_rejected(doc):
    if doc is None:
        return True
    return any(in_scope(m) and silver_rules(m) for m in elements(doc) if isinstance(m, dict))


def silver_row(m):
    comp, season, area = obj(m.get("competition")), obj(m.get("season")), obj(m.get("area"))
    home, away, score = obj(m.get("homeTeam")), obj(m.get("awayTeam")), obj(m.get("score"))
    refs = m.get("referees")
    first = obj(refs[0]) if isinstance(refs, list) and refs else {}
    row = {
        "match_id": m.get("id"), "competition_id": int_or_none(comp.get("id")),
        "season_id": int_or_none(season.get("id")), "matchday": int_or_none(m.get("matchday")),
        "stage": m.get("stage"), "area_id": int_or_none(area.get("id")), "area_name": area.get("name"),
        "match_date": instant(m.get("utcDate")), "last_updated": instant(m.get("lastUpdated")),
        "match_status": m.get("status"), "winner": score.get("winner"), "duration": score.get("duration"),
        "home_team_id": int_or_none(home.get("id")), "away_team_id": int_or_none(away.get("id")),
        "referee_primary_id": int_or_none(first.get("id")), "referee_primary_name": first.get("name"),
        "referee_primary_nationality": first.get("nationality"),
    }
    for period, prefix in (("fullTime", "full_time"), ("halfTime", "half_time"),
                           ("extraTime", "extra_time"), ("penalties", "penalties")):
        p = obj(score.get(period))
        row[f"{prefix}_home"] = int_or_none(p.get("home"))
        row[f"{prefix}_away"] = int_or_none(p.get("away"))
    return row


def silver_load(snapshots, stored_matches, stored_teams):
    """(matches by id, teams by id, touched ids) after loading every document in key order."""
    matches = {r["match_id"]: dict(r) for r in stored_matches}
    teams = {r["team_id"]: dict(r) for r in stored_teams}
    touched = set()
    for key, body in sorted(snapshots):
        doc = parse_body(body)
        if silver_rejected(doc):
            continue
        for m in elements(doc):
            if not isinstance(m, dict) or not in_scope(m):
                continue
            for side in ("homeTeam", "awayTeam"):
                team = obj(m.get(side))
                tid = team.get("id")
                if not tid:
                    continue
                cur = teams.setdefault(tid, {"team_id": tid, "team_name": None, "short_name": None,
                                             "tla": None, "crest": None})
                cur["team_name"] = team.get("name")
                for src, dst in (("shortName", "short_name"), ("tla", "tla"), ("crest", "crest")):
                    if team.get(src) is not None:
                        cur[dst] = team.get(src)
            row = silver_row(m)
            matches[row["match_id"]] = {**matches.get(row["match_id"], {}), **row}
            touched.add(row["match_id"])
    return matches, teams, touched


def silver_rejects(snapshots):
    """{(object_key, rule): violations} for rejected documents."""
    out = {}
    for key, body in snapshots:
        doc = parse_body(body)
        if doc is None:
            out[(key, "corrupt")] = 1
            continue
        for m in elements(doc):
            if isinstance(m, dict) and in_scope(m):
                for rule in silver_rules(m):
                    out[(key, rule)] = out.get((key, rule), 0) + 1
    return out


def raw_load(snapshots, stored_raw):
    """(rows by match id, new ids in order) after the first-seen raw load."""
    rows = {r["match_id"]: dict(r) for r in stored_raw}
    next_id = max([r["id"] for r in stored_raw], default=0)
    new = []
    for key, body in sorted(snapshots):
        doc = parse_body(body)
        if doc is None:
            continue
        dated = [m for m in elements(doc) if isinstance(m, dict) and m.get("utcDate") is not None]
        if any(not is_int(m.get("id")) or m.get("utcDate") == "" or naive(m.get("utcDate")) is None
               for m in dated):
            continue
        for m in dated:
            if m["id"] in rows:
                continue
            next_id += 1
            rows[m["id"]] = {
                "id": next_id, "match_id": m["id"],
                "competition_name": obj(m.get("competition")).get("name"),
                "home_team_name": obj(m.get("homeTeam")).get("name"),
                "away_team_name": obj(m.get("awayTeam")).get("name"),
                "match_date": naive(m.get("utcDate")), "match_status": m.get("status"),
            }
            new.append(m["id"])
    return rows, new
