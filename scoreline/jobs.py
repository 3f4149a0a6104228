"""Jobs over a folder of stored tables, one per report or load.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds the landed
documents (``feed_snapshots.parquet``) and the stored tables
(``silver_teams``, ``silver_matches``, ``raw_matches``, each ``<name>.parquet``).
Jobs that write (loads, refreshes) write under the session's shared working
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
Everything else returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.keys import DEFAULT_PREFIX, snapshot_key
from scoreline.functions.referees import primary_referee, referee_count, referees_json
from scoreline.functions.timestamps import iso_instant, iso_instant_ok, naive_datetime
from scoreline.operators import elements as el
from scoreline.operators import gold, graph, history, preview, quality, reports
from scoreline.operators.forecast import forecast
from scoreline.operators.merge import assign_dense_ids, insert_first_seen, merge_matches, merge_teams
from scoreline.operators.prediction import predict_results
from scoreline.plans import raw as raw_plan
from scoreline.plans import refresh
from scoreline.plans import silver as silver_plan
from scoreline.session import fresh_dir, now_utc, read_table, stored
from scoreline.sources import bronze
from scoreline.sources.tables import init_tables, publish, read_published, register_parquet_table, scan_table

SNAPSHOTS = "feed_snapshots"
TEAMS = "silver_teams"
MATCHES = "silver_matches"
RAW = "raw_matches"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _run_ts(run_ts: _dt.datetime | None) -> _dt.datetime:
    return run_ts or now_utc()


def _elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return el.elements(_read(spark, tables_dir, SNAPSHOTS))


def _teams_matches(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read(spark, tables_dir, TEAMS), _read(spark, tables_dir, MATCHES)


# ---------------------------------------------------------------- elements

def explode_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match element of each landed document, with its full JSON."""
    return _elements(spark, tables_dir).select(
        "object_key", "pos", F.col("m.id").alias("match_id"), F.col("json").alias("match_json"))


def filter_competition(spark: SparkSession, tables_dir: str, code: str = el.MAIN_COMPETITION_CODE,
                       competition_id: int = el.MAIN_COMPETITION_ID) -> DataFrame:
    """Elements with a usable id that belong to the main competition (by code or id)."""
    els = _elements(spark, tables_dir)
    return els.where(el.in_scope(F.col("m"), F.col("id_text"), code, competition_id)).select(
        "object_key", "pos", F.col("m.id").alias("match_id"),
        F.col("m.competition.code").alias("competition_code"),
        F.col("m.competition.id").alias("competition_id"))


def filter_has_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw path: elements with a kick-off value; the rest of each document stays."""
    return _elements(spark, tables_dir).where(el.has_date(F.col("m"))).select(
        "object_key", "pos", F.col("m.id").alias("match_id"), F.col("m.utcDate").alias("utc_date"))


def flatten_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed competition, season, area, round, status and team-id columns per element."""
    return _elements(spark, tables_dir).select("object_key", "pos", *el.match_columns(F.col("m")))


def flatten_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner, duration and the eight goal columns per element; nulls stay null."""
    return _elements(spark, tables_dir).select("object_key", "pos", *el.score_columns(F.col("m")))


def unpivot_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home then away team of each in-scope element; sides without a usable id drop."""
    els = _elements(spark, tables_dir)
    scoped = els.where(el.in_scope(F.col("m"), F.col("id_text")))
    return el.unpivot_teams(scoped)


def project_raw_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denormalised raw row per element: names, naive kick-off, status and JSON."""
    return _elements(spark, tables_dir).select(
        "object_key", "pos", *el.raw_match_columns(F.col("json"), F.col("m")))


def parse_iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kick-off and last-update instants, telling null/empty apart from malformed."""
    m = F.col("m")
    return _elements(spark, tables_dir).select(
        "object_key", "pos",
        iso_instant(m["utcDate"]).alias("match_date"), iso_instant_ok(m["utcDate"]).alias("match_date_ok"),
        iso_instant(m["lastUpdated"]).alias("last_updated"),
        iso_instant_ok(m["lastUpdated"]).alias("last_updated_ok"))


def parse_naive_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-path kick-off: the written local date-time, offset dropped."""
    return _elements(spark, tables_dir).select(
        "object_key", "pos", naive_datetime(F.col("m.utcDate")).alias("match_date"))


def primary_referees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First listed referee of each element, and the number of referees."""
    ref = primary_referee(F.col("m.referees"))
    return _elements(spark, tables_dir).select(
        "object_key", "pos", ref["id"].alias("referee_primary_id"),
        ref["name"].alias("referee_primary_name"), ref["nationality"].alias("referee_primary_nationality"),
        referee_count(F.col("m.referees")).cast("int").alias("n_referees"))


def retain_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each element's full JSON and its referee list as JSON (``[]`` when absent)."""
    return _elements(spark, tables_dir).select(
        "object_key", "pos", referees_json(F.col("m.referees")).alias("referees"),
        F.col("json").alias("raw_json"))


def snapshot_keys(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The object key each landed document would get from its landing time."""
    return _read(spark, tables_dir, SNAPSHOTS).select(
        "object_key", snapshot_key("landed_at", prefix).alias("built_key"))


# ---------------------------------------------------------------- quality

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate rows of a load breaking a not-null rule."""
    return quality.not_null_violations(_elements(spark, tables_dir))


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held by more than one row (or null) in the stored tables."""
    teams, matches = _teams_matches(spark, tables_dir)
    raw = _read(spark, tables_dir, RAW)
    parts = [quality.duplicate_keys(teams, TEAMS, "team_id"),
             quality.duplicate_keys(matches, MATCHES, "match_id"),
             quality.duplicate_keys(raw, RAW, "id"),
             quality.duplicate_keys(raw, RAW, "match_id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope match sides whose team id is missing from the team table the load produces."""
    scoped = _in_scope_all(spark, tables_dir)
    return quality.foreign_key_violations(scoped, _read(spark, tables_dir, TEAMS))


def reject_bad_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope elements of documents the match load accepts."""
    acc = silver_plan.accepted_elements(_read(spark, tables_dir, SNAPSHOTS))
    return acc.select("object_key", "pos", F.col("m.id").alias("match_id"))


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected documents with every rule broken and how many elements break it."""
    return silver_plan.rejects(_read(spark, tables_dir, SNAPSHOTS))


def rejects_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed quality over time: per landing day (UTC) and rule, rejected objects and breaking elements."""
    snapshots = _read(spark, tables_dir, SNAPSHOTS)
    return reports.rejects_by_day(silver_plan.rejects(snapshots), snapshots)


# ---------------------------------------------------------------- merges

def _in_scope_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    els = _elements(spark, tables_dir)
    return els.where(el.in_scope(F.col("m"), F.col("id_text")))


def upsert_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column merge of every reported team row (no rejection) into the team table."""
    return merge_teams(_read(spark, tables_dir, TEAMS), el.unpivot_teams(_in_scope_all(spark, tables_dir)))


def upsert_matches(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Last-write-wins merge of every in-scope element (no rejection) into the match table."""
    scoped = _in_scope_all(spark, tables_dir).where(F.col("m.id").isNotNull())
    rows = scoped.select("object_key", "pos", *el.silver_match_columns(F.col("json"), F.col("m")))
    merged = merge_matches(_read(spark, tables_dir, MATCHES), rows, silver_plan.PAYLOAD_COLUMNS, _run_ts(run_ts))
    return merged.select("match_id", "competition_id", "season_id", "matchday", "stage", "match_date",
                         "last_updated", "match_status", "winner", "full_time_home", "full_time_away",
                         "home_team_id", "away_team_id")


def insert_raw_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-write-wins insert of dated elements (no rejection) into the raw table; new ids open."""
    els = _elements(spark, tables_dir).where(el.has_date(F.col("m")) & F.col("m.id").isNotNull())
    rows = els.select("object_key", "pos", *el.raw_match_columns(F.col("json"), F.col("m")))
    stored = _read(spark, tables_dir, RAW)
    fresh = insert_first_seen(stored, rows, "match_id").select(
        "match_id", F.lit(None).cast("long").alias("id"), "competition_name", "home_team_name",
        "away_team_name", "match_date", "match_status")
    return stored.select("match_id", "id", "competition_name", "home_team_name", "away_team_name",
                         "match_date", "match_status").unionByName(fresh)


def audit_timestamps(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Creation and update times after a match load with one run time."""
    load = silver_plan.load_silver(_read(spark, tables_dir, SNAPSHOTS), _read(spark, tables_dir, MATCHES),
                                   _read(spark, tables_dir, TEAMS), _run_ts(run_ts), persist=False)
    return load.matches.select("match_id", "created_at", "updated_at")


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense surrogate ids of the match ids a raw load adds, in order of first appearance."""
    stored = _read(spark, tables_dir, RAW)
    fresh = raw_plan.new_raw_rows(_read(spark, tables_dir, SNAPSHOTS), stored)
    start = stored.agg(F.max("id")).first()[0] or 0
    return assign_dense_ids(spark, fresh.select("match_id", "object_key", "pos"), int(start)) \
        .select("match_id", "id")


def silver_replay(spark: SparkSession, tables_dir: str, first_ts: _dt.datetime | None = None,
                  second_ts: _dt.datetime | None = None) -> DataFrame:
    """Load twice over the same documents; the second run changes only update times."""
    first_ts = _run_ts(first_ts)
    second_ts = second_ts or first_ts + _dt.timedelta(hours=1)
    root = silver_load(spark, tables_dir, first_ts)
    once_m = read_published(spark, root, MATCHES)
    once_t = read_published(spark, root, TEAMS)
    again = silver_plan.load_silver(_read(spark, tables_dir, SNAPSHOTS), once_m, once_t, second_ts)
    try:
        publish(spark, root, {MATCHES: again.matches, TEAMS: again.teams, "rejects": again.rejects})
    finally:
        again.release()
    return read_published(spark, root, MATCHES).select(
        "match_id", "match_status", "full_time_home", "full_time_away", "home_team_id", "away_team_id",
        "created_at", "updated_at")


# ---------------------------------------------------------------- loads

def silver_load(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None,
                warehouse: str | None = None) -> str:
    """Load every landed document into silver and publish both tables as one version.

    Returns the warehouse root; rejected documents are written in the same
    version as ``rejects``.
    """
    root = warehouse or fresh_dir(spark, "silver")
    refresh.reload_silver(spark, _read(spark, tables_dir, SNAPSHOTS), _read(spark, tables_dir, MATCHES),
                          _read(spark, tables_dir, TEAMS), root, _run_ts(run_ts))
    return root


def silver_load_matches(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Current-state match table after loading every landed document."""
    return read_published(spark, silver_load(spark, tables_dir, run_ts), MATCHES)


def silver_load_teams(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Team table after loading every landed document."""
    return read_published(spark, silver_load(spark, tables_dir, run_ts), TEAMS)


def raw_load(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """First-seen raw table after loading every landed document (new rows appended)."""
    root = fresh_dir(spark, "raw")
    return refresh.load_raw_table(spark, _read(spark, tables_dir, SNAPSHOTS), root, _run_ts(run_ts),
                                  initial=_read(spark, tables_dir, RAW))


def gold_refresh(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None,
                 idle_points: int = 1) -> DataFrame:
    """Reload silver from every landed document, then rebuild both gold tables."""
    silver_root, gold_root = fresh_dir(spark, "silver"), fresh_dir(spark, "gold")
    refresh.refresh_all(spark, _read(spark, tables_dir, SNAPSHOTS), _read(spark, tables_dir, MATCHES),
                        _read(spark, tables_dir, TEAMS), silver_root, gold_root, _run_ts(run_ts), idle_points)
    return read_published(spark, gold_root, "gold_league_standings")


def table_refresh(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Replace both gold tables together from the stored tables; returns team stats read back."""
    root = fresh_dir(spark, "gold")
    teams, matches = _teams_matches(spark, tables_dir)
    refresh.refresh_gold(spark, teams, matches, root, _run_ts(run_ts))
    return read_published(spark, root, "gold_team_stats")


def table_init(spark: SparkSession, tables_dir: str, database: str = "football") -> DataFrame:
    """Create the namespace and five typed tables (twice: the second run changes nothing)."""
    location = fresh_dir(spark, "catalog")
    given = {name: _read(spark, tables_dir, name).schema for name in (TEAMS, MATCHES, RAW)}
    init_tables(spark, database, location, given)
    return init_tables(spark, database, location, given)


def table_scan(spark: SparkSession, tables_dir: str, database: str = "football_stored") -> DataFrame:
    """Read the stored match table by name through the catalog."""
    register_parquet_table(spark, database, MATCHES, f"{tables_dir.rstrip('/')}/{MATCHES}.parquet")
    return scan_table(spark, f"`{database}`.`{MATCHES}`")


def bronze_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every stored payload as a timestamped document; returns the written keys read back."""
    root = fresh_dir(spark, "bronze")
    payloads = _read(spark, tables_dir, SNAPSHOTS).select(
        "body", F.col("landed_at").alias("fetched_at"), F.col("object_key").alias("source_key"))
    chosen = bronze.land_documents(payloads, root)
    written = bronze.list_objects(spark, root).join(chosen.select("object_key", "source_key"), "object_key")
    return bronze.read_texts(written, root).select("object_key", "source_key", "body")


# ---------------------------------------------------------------- gold and statistics

def filter_finished(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored matches whose status is exactly FINISHED, with their teams and scores."""
    return gold.finished(_read(spark, tables_dir, MATCHES)).select(
        "match_id", "home_team_id", "away_team_id", "full_time_home", "full_time_away")


def side_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One side's view of each finished match: goals for and against, margin, outcome."""
    return gold.side_scores(_read(spark, tables_dir, MATCHES))


def join_team_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team with every finished match it played; an idle team keeps one empty row."""
    return gold.join_team_matches(*_teams_matches(spark, tables_dir))


def _stats(spark: SparkSession, tables_dir: str, idle_points: int = 1) -> DataFrame:
    return gold.team_statistics(*_teams_matches(spark, tables_dir), idle_points=idle_points)


def matches_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished matches per team, zero for a team without any."""
    return _stats(spark, tables_dir).select("team_id", "matches_played")


def win_loss_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins, losses and draws per team from full-time scores (the stored winner is not used)."""
    return _stats(spark, tables_dir).select("team_id", "wins", "losses", "draws")


def goal_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals scored, conceded and their difference per team over finished matches."""
    return _stats(spark, tables_dir).select("team_id", "total_goals_scored", "total_goals_conceded",
                                            "goal_difference")


def goal_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean goals scored and conceded per finished match, 0.0 for idle teams."""
    return _stats(spark, tables_dir).select("team_id", "avg_goals_scored", "avg_goals_conceded")


def league_points(spark: SparkSession, tables_dir: str, idle_points: int = 1) -> DataFrame:
    """League points per team: 3 a win, 1 a draw, ``idle_points`` without finished matches."""
    return _stats(spark, tables_dir, idle_points).select("team_id", "points")


def rank_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank 1..n by points, goal difference, name (root collation), team id."""
    return gold.rank_teams(_stats(spark, tables_dir)).select("team_id", "rank")


def _refreshed_gold(spark: SparkSession, tables_dir: str, name: str, run_ts: _dt.datetime | None,
                    idle_points: int = 1) -> DataFrame:
    root = fresh_dir(spark, "gold")
    teams, matches = _teams_matches(spark, tables_dir)
    refresh.refresh_gold(spark, teams, matches, root, _run_ts(run_ts), idle_points)
    return read_published(spark, root, name)


def team_stats(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The team statistics table of the stored tables, written together with the league table."""
    return _refreshed_gold(spark, tables_dir, "gold_team_stats", run_ts)


def league_standings(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None,
                     idle_points: int = 1) -> DataFrame:
    """The pooled league table (idle teams get ``idle_points``), written together with team stats."""
    return _refreshed_gold(spark, tables_dir, "gold_league_standings", run_ts, idle_points)


def league_table(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The pooled league table computed without writing anything."""
    return gold.gold_league_standings(*_teams_matches(spark, tables_dir), _run_ts(run_ts))


def corrected_standings(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The league table without the idle-team point (computed, not written)."""
    return gold.gold_league_standings(*_teams_matches(spark, tables_dir), _run_ts(run_ts), idle_points=0)


def standings_by_competition_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One league table per competition and season."""
    return gold.standings_by_competition_season(*_teams_matches(spark, tables_dir))


def team_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's last five results after every finished match it played."""
    return gold.team_form(*_teams_matches(spark, tables_dir))


def standings_by_matchday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative league table after each matchday of each competition season."""
    return gold.standings_by_matchday(*_teams_matches(spark, tables_dir))


def home_away_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per team, home and away: played, results and goals."""
    teams, matches = _teams_matches(spark, tables_dir)
    return reports.home_away_split(teams, gold.side_scores(matches))


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the team table and of both gold tables computed from the stored tables."""
    teams, matches = _teams_matches(spark, tables_dir)
    stats, table = gold.gold_tables(teams, matches, now_utc())
    parts = [(TEAMS, teams), ("gold_team_stats", stats), ("gold_league_standings", table)]
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
              for n, df in parts]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def count_finished(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored matches with status FINISHED."""
    return reports.count_finished(_read(spark, tables_dir, MATCHES))


def count_by_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored matches per competition id, any status."""
    return reports.count_by_competition(_read(spark, tables_dir, MATCHES))


def competition_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per competition and season: matches, finished, missing scores, goals, results."""
    return reports.competition_season_summary(_read(spark, tables_dir, MATCHES))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record of every pair of teams that met in finished matches."""
    return reports.head_to_head(_read(spark, tables_dir, MATCHES))


def referee_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per primary referee and season, and how many finished."""
    return reports.referee_workload(_read(spark, tables_dir, MATCHES))


def goal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of goals per finished match, per competition."""
    return reports.goal_quantiles(_read(spark, tables_dir, MATCHES))


def approx_distinct_opponents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct opponents per team (mergeable sketches)."""
    return reports.approx_distinct_opponents(*_teams_matches(spark, tables_dir))


def raw_silver_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence, status and kick-off differences between the raw and the match table."""
    return reports.raw_silver_reconcile(_read(spark, tables_dir, RAW), _read(spark, tables_dir, MATCHES))


def team_strength_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of the who-beat-whom graph, ranked."""
    return graph.team_strength_rank(*_teams_matches(spark, tables_dir))


def league_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of teams linked by any stored match."""
    return graph.league_components(*_teams_matches(spark, tables_dir))


def result_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted result probabilities for finished matches from 2026 on."""
    return predict_results(_read(spark, tables_dir, MATCHES))


# ---------------------------------------------------------------- document reports

def snapshot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed object: elements, in-scope elements, distinct matches, rejected."""
    return reports.snapshot_coverage(el.parse_documents(_read(spark, tables_dir, SNAPSHOTS)))


def most_reported_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred matches reported most often across landed documents."""
    return reports.most_reported_matches(_elements(spark, tables_dir))


def unknown_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level element fields outside the modelled ones, with counts."""
    return reports.unknown_fields(_elements(spark, tables_dir))


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed objects overtaken by objects with later keys."""
    return reports.late_files(_read(spark, tables_dir, SNAPSHOTS))


def match_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report where a match's status or full-time score changed."""
    return history.match_change_log(_elements(spark, tables_dir))


def stale_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that win the last-write merge although an earlier report was newer."""
    return history.stale_overwrites(silver_plan.accepted_elements(_read(spark, tables_dir, SNAPSHOTS)))


def team_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned history of each team's reported name across accepted documents."""
    acc = silver_plan.accepted_elements(_read(spark, tables_dir, SNAPSHOTS))
    return history.team_name_history(el.unpivot_teams(acc))


def fixture_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected goals and chances of every match still to be played, from all results so far."""
    return forecast(_read(spark, tables_dir, MATCHES))


def match_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored match that breaks a data-quality rule; the number per rule is stored beside the list."""
    root = fresh_dir(spark, "quality")
    found = stored(quality.match_violations(_read(spark, tables_dir, MATCHES)), "quality-checks")
    publish(spark, root, {"match_violations": found, "violation_counts": quality.violation_counts(found)})
    return read_published(spark, root, "match_violations")


def match_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, rest and earlier meetings of both teams before every match."""
    return preview.match_preview(_read(spark, tables_dir, MATCHES))


def rejection_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches that the rejection of whole documents leaves outdated or out of the match table."""
    return reports.rejection_impact(silver_plan.checked_elements(_read(spark, tables_dir, SNAPSHOTS)))
