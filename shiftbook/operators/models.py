"""Learned and statistical views of sessions: working-pattern clusters, a rejection model,
monthly forecasts, missing clock-out estimates and anomaly scores.

Training and scoring run on Spark (MLlib estimators or DataFrame aggregations). The only
values brought to the driver are the k cluster centres per k-means iteration (k rows).
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.formats import weekday_index
from shiftbook.functions.parsing import MS_PER_DAY, MS_PER_HOUR, is_plain_number
from shiftbook.operators.intervals import epoch_us, from_epoch_us
from shiftbook.operators.sessions import COMPLETED_STATUS, STARTED_STATUS
from shiftbook.plans.workspace import work_root

KEY = "subscriber_id"

# ------------------------------------------------------------------ clusters

PATTERN_FEATURES = ["arrival_h", "exit_h", "hours"]


def pattern_features(bounds: DataFrame, min_days: int = 20) -> DataFrame:
    """Per person with at least `min_days` worked days: mean first arrival, mean last exit
    (over days with an exit) and mean daily hours; people without any exit are left out."""
    return (
        bounds.groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("days"),
            (F.avg("first_arrival_minute") / 60).alias("arrival_h"),
            (F.avg("last_exit_minute") / 60).alias("exit_h"),
            F.avg("total_hours").alias("hours"),
        )
        .where((F.col("days") >= min_days) & F.col("exit_h").isNotNull())
        .drop("days")
    )


def _nearest(centres: list[list[float]]):
    dist = [
        sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(PATTERN_FEATURES)) for c in centres
    ]
    best = F.lit(0)
    best_d = dist[0]
    for j in range(1, len(dist)):
        closer = dist[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dist[j]).otherwise(best_d)
    return best, best_d


def arrival_pattern_clusters(bounds: DataFrame, k: int = 4, max_iter: int = 100, seed: int = 7) -> DataFrame:
    """k-means on the three pattern features, run until assignments stop changing.

    MLlib's k-means|| seeds the centres; Lloyd steps then run as DataFrame aggregations,
    re-seeding an empty cluster with the point farthest from its centre, so the result
    satisfies the converged k-means laws (centres are member means, members are nearest).
    """
    feats = pattern_features(bounds).cache()
    assembled = VectorAssembler(inputCols=PATTERN_FEATURES, outputCol="v").transform(feats)
    n_distinct = feats.select(*PATTERN_FEATURES).distinct().limit(k).count()
    k_eff = max(1, min(k, n_distinct))
    if n_distinct < 2:  # nobody, or people who are all alike
        means = feats.agg(*[F.avg(f).alias(f"center_{f}") for f in PATTERN_FEATURES])
        return feats.select(KEY, *PATTERN_FEATURES, F.lit(0).alias("cluster")).select(
            "*", *[means.select(f"center_{f}").scalar().alias(f"center_{f}") for f in PATTERN_FEATURES]
        )
    seeded = KMeans(k=k_eff, seed=seed, featuresCol="v", maxIter=5).fit(assembled)
    centres = [list(map(float, c)) for c in seeded.clusterCenters()]
    while len(centres) < k_eff:
        centres.append(list(centres[-1]))
    previous = None
    for _ in range(max_iter):
        cluster, d2 = _nearest(centres)
        labelled = feats.withColumn("cluster", cluster).withColumn("d2", d2)
        stats = {
            r["cluster"]: r
            for r in labelled.groupBy("cluster")
            .agg(*[F.avg(f).alias(f) for f in PATTERN_FEATURES], F.count(F.lit(1)).alias("n"))
            .collect()
        }
        new_centres = []
        for j in range(k_eff):
            if j in stats:
                new_centres.append([float(stats[j][f]) for f in PATTERN_FEATURES])
            else:
                far = labelled.orderBy(F.col("d2").desc(), F.col(KEY)).first()
                new_centres.append([float(far[f]) for f in PATTERN_FEATURES])
        if previous is not None and all(
            math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
            for c0, c1 in zip(new_centres, previous)
            for a, b in zip(c0, c1)
        ) and len(stats) == k_eff:
            centres = new_centres
            break
        previous = centres = new_centres
    else:
        raise RuntimeError(f"the clusters still change after {max_iter} steps")
    cluster, _ = _nearest(centres)
    labelled = feats.withColumn("cluster", cluster.cast("int"))
    centre_rows = labelled.groupBy("cluster").agg(
        *[F.avg(f).alias(f"center_{f}") for f in PATTERN_FEATURES]
    )
    return labelled.join(centre_rows, "cluster").select(
        KEY, *PATTERN_FEATURES, "cluster", *[f"center_{f}" for f in PATTERN_FEATURES]
    )


# ------------------------------------------------------------------ rejection model

REJECTION_FEATURES = [
    "duration_h",
    "no_exit",
    "no_enter",
    "over_14h",
    "over_24h",
    "non_positive",
    "exit_before_enter",
    "overnight",
    "supplied_missing",
    "supplied_unreadable",
    "supplied_off_times",
    "arrival_h",
    "weekend",
    "duration_unknown",
    "status_started",
    "status_other",
]


def _flag(condition):
    return F.coalesce(condition, F.lit(False)).cast("double")


def session_features(current_typed: DataFrame) -> DataFrame:
    """Numeric facts of each session (never its review) for the rejection model.

    `current_typed` is current records with the typed session columns added.
    """
    dur = F.col("duration_ms")
    span = F.timestamp_diff("MILLISECOND", F.col("enter_ts"), F.col("exit_ts"))
    return current_typed.select(
        "id",
        KEY,
        "status",
        "duration_ms",
        "date",
        F.coalesce(dur / MS_PER_HOUR, F.lit(0.0)).alias("duration_h"),
        _flag(F.col("exit_ts").isNull()).alias("no_exit"),
        _flag(F.col("enter_ts").isNull()).alias("no_enter"),
        _flag(dur > 14 * MS_PER_HOUR).alias("over_14h"),
        _flag(dur > MS_PER_DAY).alias("over_24h"),
        _flag(dur <= 0).alias("non_positive"),
        _flag(F.col("exit_ts") < F.col("enter_ts")).alias("exit_before_enter"),
        _flag(F.to_date("exit_ts") > F.to_date("enter_ts")).alias("overnight"),
        _flag(F.col("duration_minutes").isNull()).alias("supplied_missing"),
        _flag(F.col("duration_minutes").isNotNull() & ~is_plain_number("duration_minutes")).alias(
            "supplied_unreadable"
        ),
        _flag(F.abs(dur - span) > 10 * 60_000).alias("supplied_off_times"),
        F.coalesce(F.col("arrival_minute") / 60, F.lit(-1.0)).alias("arrival_h"),
        _flag(weekday_index("date") >= 5).alias("weekend"),
        _flag(dur.isNull()).alias("duration_unknown"),
        _flag(F.col("status") == STARTED_STATUS).alias("status_started"),
        _flag(~F.col("status").isin(STARTED_STATUS, COMPLETED_STATUS) | F.col("status").isNull()).alias(
            "status_other"
        ),
    )


HOLDOUT_MODULUS = 5


def _is_holdout(record_id):
    return F.pmod(record_id, F.lit(HOLDOUT_MODULUS)) == 0


def labelled_sessions(features: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Reviewed sessions with their features and label (1.0 when the verdict is rejected)."""
    labels = verdicts.select(
        F.col("record_id").alias("id"), (F.col("verdict") == "rejected").cast("double").alias("label")
    )
    return features.join(labels, "id")


def fit_rejection_model(labelled: DataFrame, seed: int = 11):
    """A random forest on the session facts, trained on the non-held-out reviews.

    Averaging many shallow trees keeps the ranking stable when rejections are rare. Without
    any review to learn from there is no model: None.
    """
    # The forest passes over its rows several times, so they are derived only once. A
    # checkpoint keeps their partitions and order, which its random draws depend on.
    work_root(labelled.sparkSession)
    train = labelled.where(~_is_holdout(F.col("id"))).select("label", *REJECTION_FEATURES).checkpoint()
    if train.isEmpty():
        return None
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=REJECTION_FEATURES, outputCol="features"),
            RandomForestClassifier(
                labelCol="label", featuresCol="features", numTrees=200, maxDepth=4, seed=seed
            ),
        ]
    )
    return pipeline.fit(train)


def rejection_probability(model, features: DataFrame) -> DataFrame:
    """The features with p_rejected, which is 0.5 throughout where there is no model."""
    if model is None:
        return features.withColumn("p_rejected", F.lit(0.5))
    scored = model.transform(features)
    return scored.withColumn("p_rejected", vector_to_array("probability")[1])


def holdout_auc(model, labelled: DataFrame) -> tuple[float | None, int, int]:
    """Area under the ROC curve on the held-out reviews, with their class counts."""
    held = rejection_probability(model, labelled.where(_is_holdout(F.col("id"))))
    counts = {r["label"]: r["n"] for r in held.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    pos, neg = int(counts.get(1.0, 0)), int(counts.get(0.0, 0))
    if pos == 0 or neg == 0:
        return None, pos, neg
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="p_rejected", labelCol="label", metricName="areaUnderROC"
    ).evaluate(held)
    return auc, pos, neg


def score_unreviewed(model, features: DataFrame, verdicts: DataFrame) -> DataFrame:
    """p_rejected for every completed session that has no review."""
    completed = features.where(
        (F.col("status") == COMPLETED_STATUS) & F.col("duration_ms").isNotNull()
    )
    unreviewed = completed.join(
        verdicts.select(F.col("record_id").alias("id")), "id", "left_anti"
    )
    return rejection_probability(model, unreviewed).select("id", KEY, "p_rejected")


# ------------------------------------------------------------------ forecast


def monthly_hours_forecast(monthly_all: DataFrame, horizon=None, history_months: int = 6) -> DataFrame:
    """Next month's hours per person: the lower of the last complete month and the level of
    the last three complete months.

    The target is the month after the latest month in the data. `horizon` (a date Column,
    the last worked date in the data) tells whether that latest month is complete; when it
    ends before the month does, the partial month is left out of the history rather than
    read as a collapse in hours. Months without work count as 0. Taking the lower of the
    two keeps the forecast from overshooting when work drops (leavers, short months).
    People qualify with work in one of the `history_months` months before the target.
    """
    latest = monthly_all.select(F.max("month")).scalar()
    target = F.add_months(latest, 1)
    if horizon is None:
        last_complete = latest
    else:
        last_complete = F.when(horizon < F.last_day(latest), F.add_months(latest, -1)).otherwise(latest)
    back = F.months_between(last_complete, F.col("month")).cast("int") + 1
    ahead = F.months_between(target, F.col("month")).cast("int")
    per_person = monthly_all.groupBy(KEY).agg(
        F.count(F.when((ahead >= 1) & (ahead <= history_months), F.lit(1))).alias("recent_months"),
        F.sum(F.when(back == 1, F.col("total_hours")).otherwise(0.0)).alias("last"),
        (F.sum(F.when((back >= 1) & (back <= 3), F.col("total_hours")).otherwise(0.0)) / 3).alias("level3"),
    )
    return per_person.where(F.col("recent_months") > 0).select(
        KEY,
        target.alias("target_month"),
        F.greatest(F.least("last", "level3"), F.lit(0.0)).alias("forecast_hours"),
    )


def forecast_backtest(monthly_all: DataFrame, months: int = 6) -> tuple[float, float, int]:
    """Mean absolute errors of the forecast and of "same as the month before", and their number.

    Each of the `months` months before the latest one is forecast from earlier months only,
    for people with work in one of the six months before it. The latest month itself may hold
    only its first days, so nothing is judged by it. A month without a row is 0 hours.
    """
    latest = monthly_all.agg(F.max("month")).first()[0]
    errors = None
    for back in range(1, months + 1):
        judged = F.add_months(F.lit(latest), -back)
        history = monthly_all.where(F.col("month") < judged)
        forecast = monthly_hours_forecast(history, F.date_sub(judged, 1))
        actual = monthly_all.where(F.col("month") == judged).select(KEY, F.col("total_hours").alias("actual"))
        before = history.where(F.col("month") == F.add_months(judged, -1)).select(
            KEY, F.col("total_hours").alias("before")
        )
        hours = forecast.join(actual, KEY, "left").join(before, KEY, "left").fillna(0.0, ["actual", "before"])
        found = hours.select(
            F.abs(F.col("forecast_hours") - F.col("actual")).alias("error"),
            F.abs(F.col("before") - F.col("actual")).alias("repeat_error"),
        )
        errors = found if errors is None else errors.unionByName(found)
    row = errors.agg(F.avg("error"), F.avg("repeat_error"), F.count("*")).first()
    return float(row[0] or 0.0), float(row[1] or 0.0), int(row[2])


# ------------------------------------------------------------------ missing clock-outs


def missing_exit_imputation(prepared: DataFrame) -> DataFrame:
    """Estimated clock-out for completed sessions with neither exit nor usable duration.

    The duration estimate is the person's median positive session length (under a day) on
    the same weekday, else the person's median, else everyone's; medians come from
    `percentile_approx`, a mergeable sketch, so a busy account is no hotter than others.
    """
    usable = prepared.where(
        (F.col("status") == COMPLETED_STATUS)
        & F.col("enter_ts").isNotNull()
        & (F.col("duration_ms") > 0)
        & (F.col("duration_ms") < MS_PER_DAY)
    ).withColumn("wd", weekday_index("date"))
    median = F.percentile_approx("duration_ms", 0.5, 1000)
    by_weekday = usable.groupBy(KEY, "wd").agg(median.alias("m_wd"))
    by_person = usable.groupBy(KEY).agg(median.alias("m_person"))
    overall = usable.select(median).scalar()
    todo = prepared.where(
        (F.col("status") == COMPLETED_STATUS)
        & F.col("duration_ms").isNull()
        & F.col("exit_ts").isNull()
        & F.col("enter_ts").isNotNull()
    ).withColumn("wd", weekday_index("date"))
    est = F.coalesce("m_wd", "m_person", overall)
    basis = (
        F.when(F.col("m_wd").isNotNull(), F.lit("person_weekday"))
        .when(F.col("m_person").isNotNull(), F.lit("person"))
        .otherwise(F.lit("everyone"))
    )
    return (
        todo.join(by_weekday, [KEY, "wd"], "left")
        .join(by_person, KEY, "left")
        .select(
            "id",
            KEY,
            "enter_ts",
            est.cast("bigint").alias("imputed_duration_ms"),
            from_epoch_us(epoch_us("enter_ts") + est.cast("bigint") * 1000).alias("imputed_exit_ts"),
            basis.alias("basis"),
        )
    )


# ------------------------------------------------------------------ anomaly scores


def session_anomaly_scores(completed: DataFrame) -> DataFrame:
    """How unusual each dated completed session is for its person.

    length_z and start_z are z-scores of the session's length and arrival minute against
    the person's own mean and standard deviation; weekday_share is the share of the
    person's sessions on that weekday. anomaly_score = |length_z| + |start_z| +
    3 * (1 - weekday_share). Per-person statistics are partial aggregations.
    """
    dated = completed.where(F.col("date").isNotNull()).withColumn("wd", weekday_index("date"))
    stats = dated.groupBy(KEY).agg(
        F.avg("duration_ms").alias("len_mean"),
        F.stddev_pop("duration_ms").alias("len_sd"),
        F.avg("arrival_minute").alias("start_mean"),
        F.stddev_pop("arrival_minute").alias("start_sd"),
        F.count(F.lit(1)).alias("n"),
    )
    per_weekday = dated.groupBy(KEY, "wd").agg(F.count(F.lit(1)).alias("n_wd"))

    def z(value: str, mean: str, sd: str):
        return F.when(F.col(sd) > 0, (F.col(value) - F.col(mean)) / F.col(sd)).otherwise(0.0)

    scored = (
        dated.join(stats, KEY)
        .join(per_weekday, [KEY, "wd"])
        .select(
            "id",
            KEY,
            "date",
            z("duration_ms", "len_mean", "len_sd").alias("length_z"),
            z("arrival_minute", "start_mean", "start_sd").alias("start_z"),
            (F.col("n_wd") / F.col("n")).alias("weekday_share"),
        )
    )
    return scored.withColumn(
        "anomaly_score",
        F.abs("length_z") + F.abs("start_z") + 3 * (1 - F.col("weekday_share")),
    )
