"""Model-backed queries satisfy their laws and quality bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftbook.operators import models, rollups
from shiftbook.plans import learning
from shiftbook.plans.inputs import Inputs


def test_cluster_laws(spark, sf001):
    rows = learning.arrival_pattern_clusters(spark, sf001).collect()
    assert rows
    feats = ["arrival_h", "exit_h", "hours"]
    centres = {r.cluster: [r[f"center_{f}"] for f in feats] for r in rows}
    for c, centre in centres.items():
        members = [r for r in rows if r.cluster == c]
        for i, f in enumerate(feats):
            assert centre[i] == pytest.approx(sum(m[f] for m in members) / len(members), abs=1e-9)
    for r in rows:
        d = {c: sum((r[f] - centre[i]) ** 2 for i, f in enumerate(feats)) for c, centre in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
    distinct_points = {tuple(r[f] for f in feats) for r in rows}
    if len(distinct_points) >= 4:
        assert len(centres) == 4


def test_forecast_beats_last_month(spark, sf001):
    monthly = rollups.monthly_hours(Inputs(spark, sf001).daily).where(F.col("scope") == "all")
    mae, naive, n = models.forecast_backtest(monthly)
    assert n > 0 and mae <= naive
    out = learning.monthly_hours_forecast(spark, sf001)
    assert out.where(F.col("forecast_hours") < 0).count() == 0


def test_rejection_model_quality(spark, data_root):
    base = str(data_root / "sf0.1")
    features, verdicts = learning.rejection_inputs(spark, base)
    labelled = models.labelled_sessions(features, verdicts)
    model = models.fit_rejection_model(labelled)
    auc, pos, neg = models.holdout_auc(model, labelled)
    if pos >= 30 and neg >= 30:
        assert auc >= 0.70
    scored = models.score_unreviewed(model, features, verdicts)
    assert scored.where((F.col("p_rejected") < 0) | (F.col("p_rejected") > 1)).count() == 0
    reviewed = verdicts.select(F.col("record_id").alias("id"))
    assert scored.join(reviewed, "id").count() == 0


def test_rejection_without_reviews(spark, sf0001):
    features, verdicts = learning.rejection_inputs(spark, sf0001)
    none = verdicts.limit(0)
    model = models.fit_rejection_model(models.labelled_sessions(features, none))
    scored = models.score_unreviewed(model, features, none)
    assert {r.p_rejected for r in scored.select("p_rejected").distinct().collect()} == {0.5}


def test_imputation_and_anomalies(spark, sf001):
    imp = learning.missing_exit_imputation(spark, sf001)
    assert imp.where(F.col("imputed_exit_ts") <= F.col("enter_ts")).count() == 0
    scores = learning.session_anomaly_scores(spark, sf001)
    dated = Inputs(spark, sf001).completed.where(F.col("date").isNotNull()).count()
    assert scores.count() == dated
    assert scores.where(F.col("anomaly_score") < 0).count() == 0


def test_training_rows_are_derived_once(spark):
    """Made-up labelled sessions; counts how often their rows are computed."""
    derived = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            derived.add(len(batch))
            yield batch

    facts = [(F.col("id") % 7).cast("double").alias(name) for name in models.REJECTION_FEATURES]
    rows = spark.range(1, 100, 1, 2).select("id", (F.col("id") % 2).cast("double").alias("label"), *facts)
    models.fit_rejection_model(rows.mapInPandas(counted, rows.schema))
    assert derived.value == 99
