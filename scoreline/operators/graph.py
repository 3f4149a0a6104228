"""Graph views of the match table: connected leagues and a who-beat-whom ranking.

Nodes are teams.  The match table (which grows with the data) is reduced by
Spark to a weighted edge list with at most one row per team pair; the team
table is a fixed dimension, so both the edge list and the per-team state
stay small however many matches there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.operators.components import connected_components
from scoreline.operators.gold import finished
from scoreline.session import shared_dir

#: Steps of a ranking between two checkpoints; a multiple of short cycle lengths, so that swings cancel out.
STEPS_PER_BATCH = 12


def _links(matches: DataFrame) -> DataFrame:
    """Distinct undirected links (both directions) between two different known teams."""
    both = matches.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
                         & (F.col("home_team_id") != F.col("away_team_id")))
    pairs = both.select(F.least("home_team_id", "away_team_id").alias("a"),
                        F.greatest("home_team_id", "away_team_id").alias("b")).distinct()
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst")),
    )))


def league_components(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Connected components of the team graph; the id is the smallest team id in it."""
    found = connected_components(_links(matches))
    labels = teams.select("team_id").distinct().join(found, F.col("team_id") == F.col("node"), "left").select(
        "team_id", F.coalesce("component", "team_id").alias("component_id"))
    size = F.count(F.lit(1)).over(Window.partitionBy("component_id"))
    return labels.select("team_id", "component_id", size.cast("long").alias("component_size"))


def weighted_ranks(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """Stationary PageRank of the nodes (`node`) of a graph with edges `src`, `dst` and weight `w`.

    What a node without out-edges spreads is the same for all, as is the share
    every node starts with, so the ranks are in proportion to the solution of
    ``score = 1 + damping * (scores passed on)``, which needs no totals while
    it iterates.  Each batch of steps is a chain of joins, checkpointed at its
    end.  Gains soon shrink by a steady factor from batch to batch; what is
    still to come is added by it, until that no longer moves any estimate.
    Returns node and score; scores sum to 1.
    """
    shared_dir(nodes.sparkSession)
    given = Window.partitionBy("src")
    shares = edges.select("src", "dst", (F.col("w") * damping / F.sum("w").over(given)).alias("share")).checkpoint()
    base = nodes.select("node", F.lit(1.0).alias("score")).checkpoint()
    state = base.withColumns({"gain": F.lit(0.0), "estimate": F.lit(0.0)})
    moved = True
    while moved:
        scores = state.select("node", "score")
        for _ in range(STEPS_PER_BATCH):
            passed = shares.join(scores, F.col("src") == F.col("node")).select(
                F.col("dst").alias("node"), (F.col("share") * F.col("score")).alias("score"))
            scores = passed.unionByName(base).groupBy("node").agg(F.sum("score").alias("score"))
        before = state.select("node", F.col("score").alias("old"), F.col("gain").alias("old_gain"),
                              F.col("estimate").alias("old_estimate"))
        gain = F.greatest(F.col("score") - F.col("old"), F.lit(0.0))
        shrinks = F.col("gain") < F.col("old_gain")
        to_come = F.when(shrinks, F.col("gain") * F.col("gain") / (F.col("old_gain") - F.col("gain"))).otherwise(F.col("gain"))
        state = scores.join(before, "node").withColumn("gain", gain).withColumn(
            "estimate", F.col("score") + to_come).checkpoint()
        change = F.abs(F.col("estimate") - F.col("old_estimate"))
        moved = not state.where(change > tolerance * F.col("estimate")).isEmpty()
        state = state.select("node", "score", "gain", "estimate")
    total = state.agg(F.sum("estimate")).first()[0]
    return state.select("node", (F.col("estimate") / F.lit(total)).alias("score"))


def team_strength_rank(teams: DataFrame, matches: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank over loser -> winner edges of finished matches between different teams.

    All matches are first reduced to one weighted edge per (loser, winner)
    pair.  Edges whose ends are not known teams are left out.  Ties in score
    break on the team id.
    """
    fin = finished(matches).where(F.col("home_team_id") != F.col("away_team_id"))
    h = F.coalesce(F.col("full_time_home"), F.lit(0))
    a = F.coalesce(F.col("full_time_away"), F.lit(0))
    edges = fin.where(h != a).groupBy(
        F.when(h > a, F.col("away_team_id")).otherwise(F.col("home_team_id")).alias("src"),
        F.when(h > a, F.col("home_team_id")).otherwise(F.col("away_team_id")).alias("dst"),
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))
    nodes = teams.select(F.col("team_id").alias("node")).distinct()
    for end in ("src", "dst"):
        edges = edges.join(nodes, F.col(end) == F.col("node"), "left_semi")
    w = Window.orderBy(F.col("score").desc(), F.col("team_id").asc())
    return weighted_ranks(nodes, edges, damping).select(F.col("node").alias("team_id"), "score").withColumn(
        "rank", F.row_number().over(w).cast("int"))
