"""Manager reviews of sessions: the final verdict per session and review-aware hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.parsing import MS_PER_HOUR
from shiftbook.operators.daily import meets_target

KEY = "subscriber_id"
REJECTED = "rejected"


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """One row per record_id: the verdict of its latest review (greatest reviewed_at, then
    review_id), trimmed and lower-cased, with its review count and last review time."""
    order = F.struct(F.col("reviewed_at"), F.col("review_id"))
    return reviews.groupBy("record_id").agg(
        F.lower(F.trim(F.max_by("verdict", order))).alias("verdict"),
        F.count(F.lit(1)).alias("reviews"),
        F.max("reviewed_at").alias("last_reviewed_at"),
    )


def review_outcomes(reviews: DataFrame, prepared: DataFrame) -> DataFrame:
    """Per reviewed session: final verdict, number of reviews and the session's facts."""
    facts = prepared.select(F.col("id").alias("record_id"), KEY, "status", "duration_ms")
    return latest_verdicts(reviews).join(facts, "record_id", "left").select(
        "record_id", "verdict", "reviews", KEY, "status", "duration_ms"
    )


def approved_daily_hours(completed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Daily hours counting only sessions whose final review is not a rejection."""
    verdicts = latest_verdicts(reviews).select(F.col("record_id").alias("id"), "verdict")
    rejected = F.coalesce(F.col("verdict") == REJECTED, F.lit(False))
    rows = completed.where(F.col("date").isNotNull()).join(verdicts, "id", "left")
    days = rows.groupBy(KEY, "date").agg(
        F.count(F.when(~rejected, F.lit(1))).alias("sessions"),
        F.count(F.when(rejected, F.lit(1))).alias("rejected"),
        F.sum(F.when(~rejected, F.col("duration_ms"))).cast("bigint").alias("duration_ms"),
    )
    return days.where(F.col("sessions") > 0).select(
        KEY,
        "date",
        "sessions",
        "rejected",
        "duration_ms",
        (F.col("duration_ms") / MS_PER_HOUR).alias("total_hours"),
        meets_target(F.col("duration_ms")).alias("meets_9h"),
    )


def review_turnaround(reviews: DataFrame, prepared: DataFrame) -> DataFrame:
    """Per reviewer: reviews made and hours from the reviewed session's end to the review.

    A session's end is its exit time, or its enter time when there is no exit; reviews of
    sessions without either (or without a current record) count in `reviews` only.
    """
    ends = prepared.select(
        F.col("id").alias("record_id"), F.coalesce("exit_ts", "enter_ts").alias("session_end")
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("session_end"), F.col("reviewed_at")) / (
        MS_PER_HOUR * 1000
    )
    return (
        reviews.join(ends, "record_id", "left")
        .withColumn("wait_hours", hours)
        .groupBy("reviewer_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("wait_hours").alias("timed_reviews"),
            F.avg("wait_hours").alias("avg_wait_hours"),
            F.percentile_approx("wait_hours", 0.5, 10_000).alias("median_wait_hours"),
            F.max("wait_hours").alias("max_wait_hours"),
        )
    )
