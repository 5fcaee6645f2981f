"""Model-backed queries: clusters, rejection scores, forecasts, imputations, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.operators import models, rollups
from shiftbook.operators.reviews import latest_verdicts
from shiftbook.operators.sessions import with_session_columns
from shiftbook.plans.inputs import Inputs


def arrival_pattern_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """People grouped into four working-pattern clusters by arrival, exit and day length."""
    return models.arrival_pattern_clusters(Inputs(spark, base_dir).bounds)


def rejection_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Session features of every current record, and the final verdict per reviewed id."""
    w = Inputs(spark, base_dir)
    features = models.session_features(with_session_columns(w.current_core))
    return features, latest_verdicts(w.reviews)


def review_rejection_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejection probability for every completed session that has not been reviewed."""
    features, verdicts = rejection_inputs(spark, base_dir)
    model = models.fit_rejection_model(models.labelled_sessions(features, verdicts))
    return models.score_unreviewed(model, features, verdicts)


def monthly_hours_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's forecast hours for the month after the last month with data."""
    daily = Inputs(spark, base_dir).daily
    monthly = rollups.monthly_hours(daily).where(F.col("scope") == "all")
    return models.monthly_hours_forecast(monthly, daily.select(F.max("date")).scalar())


def missing_exit_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated clock-out of completed sessions that have neither exit nor duration."""
    return models.missing_exit_imputation(Inputs(spark, base_dir).prepared)


def session_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unusual each completed session is for its person: length, start and weekday."""
    return models.session_anomaly_scores(Inputs(spark, base_dir).completed)
