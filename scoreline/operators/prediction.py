"""Result prediction: home win, draw or away win from earlier results.

Features are built with Spark from results before a cut-off date only: each
team's points per game, goal difference per game and its rate of wins at the
venue it plays, plus the competition's home-win and draw rates.  For a
training match, its own result is left out of its teams' features
(leave-one-out), so the model learns how earlier form predicts a result
rather than memorising the result.  A multinomial logistic regression from
Spark ML is fitted on the first four fifths of the training period (by
kick-off); the last fifth checks it against always predicting the most common
result.  The validated model predicts; when it does not beat that baseline,
the class frequencies of the training period are used instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.gold import finished

LABELS = ("HOME_TEAM", "DRAW", "AWAY_TEAM")
CUTOFF = _dt.datetime(2026, 1, 1)
FEATURES = ["h_ppg", "h_gdpg", "h_venue_win", "a_ppg", "a_gdpg", "a_venue_win",
            "c_home_rate", "c_draw_rate", "ppg_diff"]


def labelled_matches(matches: DataFrame) -> DataFrame:
    """Finished matches with both teams known, labelled by full-time score (null as 0)."""
    fin = finished(matches).where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    h = F.coalesce(F.col("full_time_home"), F.lit(0))
    a = F.coalesce(F.col("full_time_away"), F.lit(0))
    return fin.select(
        "match_id", "match_date", "competition_id", "home_team_id", "away_team_id",
        h.alias("h"), a.alias("a"),
        F.when(h > a, 0.0).when(h == a, 1.0).otherwise(2.0).alias("label"))


def _team_form(train: DataFrame) -> DataFrame:
    """Per team and venue sums over training matches."""
    home = train.select(F.col("home_team_id").alias("team_id"), F.lit("home").alias("venue"),
                        F.when(F.col("h") > F.col("a"), 3).when(F.col("h") == F.col("a"), 1).otherwise(0).alias("pts"),
                        (F.col("h") - F.col("a")).alias("gd"), (F.col("h") > F.col("a")).cast("int").alias("win"))
    away = train.select(F.col("away_team_id").alias("team_id"), F.lit("away").alias("venue"),
                        F.when(F.col("a") > F.col("h"), 3).when(F.col("h") == F.col("a"), 1).otherwise(0).alias("pts"),
                        (F.col("a") - F.col("h")).alias("gd"), (F.col("a") > F.col("h")).cast("int").alias("win"))
    sides = home.unionByName(away)
    return sides.groupBy("team_id", "venue").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pts").alias("pts"), F.sum("gd").alias("gd"), F.sum("win").alias("wins"))


def _features(rows: DataFrame, form: DataFrame, comp: DataFrame, leave_out: bool) -> DataFrame:
    """Join team and competition form onto matches; optionally remove the match's own result."""
    h_pts = F.when(F.col("h") > F.col("a"), 3).when(F.col("h") == F.col("a"), 1).otherwise(0)
    a_pts = F.when(F.col("a") > F.col("h"), 3).when(F.col("h") == F.col("a"), 1).otherwise(0)
    sides = (
        ("h", "home_team_id", "home", h_pts, F.col("h") - F.col("a"), (F.col("h") > F.col("a")).cast("int")),
        ("a", "away_team_id", "away", a_pts, F.col("a") - F.col("h"), (F.col("a") > F.col("h")).cast("int")),
    )
    out = rows
    for prefix, team_col, venue, pts, gd, win in sides:
        per_team = form.groupBy("team_id").agg(
            F.sum("n").alias("n"), F.sum("pts").alias("pts"), F.sum("gd").alias("gd"),
            F.sum(F.when(F.col("venue") == venue, F.col("n"))).alias("vn"),
            F.sum(F.when(F.col("venue") == venue, F.col("wins"))).alias("vw"))
        per_team = per_team.select(*[F.col(c).alias(f"{prefix}_{c}") for c in per_team.columns])
        out = out.join(per_team, F.col(team_col) == F.col(f"{prefix}_team_id"), "left")
        own = 1 if leave_out else 0
        n = F.coalesce(F.col(f"{prefix}_n"), F.lit(0)) - own
        p = F.coalesce(F.col(f"{prefix}_pts"), F.lit(0)) - (pts if leave_out else 0)
        g = F.coalesce(F.col(f"{prefix}_gd"), F.lit(0)) - (gd if leave_out else 0)
        vn = F.coalesce(F.col(f"{prefix}_vn"), F.lit(0)) - own
        vw = F.coalesce(F.col(f"{prefix}_vw"), F.lit(0)) - (win if leave_out else 0)
        out = out.withColumn(f"{prefix}_ppg", F.when(n > 0, p / n).otherwise(F.lit(1.3))) \
            .withColumn(f"{prefix}_gdpg", F.when(n > 0, g / n).otherwise(F.lit(0.0))) \
            .withColumn(f"{prefix}_venue_win", F.when(vn > 0, vw / vn).otherwise(F.lit(0.4)))
    out = out.join(comp, out["competition_id"].eqNullSafe(comp["c_competition_id"]), "left")
    out = out.withColumn("c_home_rate", F.coalesce("c_home_rate", F.lit(0.45))) \
        .withColumn("c_draw_rate", F.coalesce("c_draw_rate", F.lit(0.25))) \
        .withColumn("ppg_diff", F.col("h_ppg") - F.col("a_ppg"))
    return out


def predict_results(matches: DataFrame, cutoff: _dt.datetime = CUTOFF) -> DataFrame:
    """Probabilities and predicted result for every labelled match from ``cutoff`` on."""
    labelled = labelled_matches(matches)
    cut = F.lit(cutoff).cast("timestamp")
    train = labelled.where(F.col("match_date") < cut).cache()
    test = labelled.where(F.col("match_date") >= cut)
    form = _team_form(train)
    comp = train.groupBy("competition_id").agg(
        F.avg((F.col("h") > F.col("a")).cast("double")).alias("c_home_rate"),
        F.avg((F.col("h") == F.col("a")).cast("double")).alias("c_draw_rate"),
    ).withColumnRenamed("competition_id", "c_competition_id")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train_x = assembler.transform(_features(train, form, comp, leave_out=True))
    test_x = assembler.transform(_features(test, form, comp, leave_out=False))

    priors = train.groupBy("label").count().collect()  # at most three rows
    total = sum(r["count"] for r in priors) or 1
    prior = {int(r["label"]): r["count"] / total for r in priors}
    majority = max(prior, key=prior.get) if prior else 0

    use_model = False
    model = None
    if len(prior) >= 2:
        # Hold out the last fifth of the training period to check the model, then fit it on all of it.
        times = train_x.select(F.unix_micros("match_date").alias("t"))
        q = times.approxQuantile("t", [0.8], 0.001)[0]
        fit_part = train_x.where(F.unix_micros("match_date") < q)
        hold = train_x.where(F.unix_micros("match_date") >= q)
        lr = LogisticRegression(family="multinomial", regParam=0.01, maxIter=100)
        if fit_part.limit(1).count() and hold.limit(1).count():
            trial = lr.fit(fit_part)
            scored = trial.transform(hold)
            acc, base = scored.agg(
                F.avg((F.col("prediction") == F.col("label")).cast("double")),
                F.avg((F.col("label") == F.lit(float(majority))).cast("double"))).first()
            use_model = (acc or 0.0) >= (base or 0.0)
            if use_model:
                model = lr.fit(train_x)

    if model is not None:
        scored = model.transform(test_x).withColumn("_p", vector_to_array("probability"))
        probs = [F.col("_p")[i] for i in range(3)]
    else:
        probs = [F.lit(float(prior.get(i, 0.0))) for i in range(3)]
        scored = test_x
    out = scored.select("match_id", probs[0].alias("p_home"), probs[1].alias("p_draw"), probs[2].alias("p_away"))
    best = F.when((F.col("p_home") >= F.col("p_draw")) & (F.col("p_home") >= F.col("p_away")), LABELS[0]) \
        .when(F.col("p_draw") >= F.col("p_away"), LABELS[1]).otherwise(LABELS[2])
    return out.select("match_id", best.alias("predicted"), "p_home", "p_draw", "p_away")
