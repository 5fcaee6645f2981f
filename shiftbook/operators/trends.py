"""Time-ordered views of the daily series: streaks, rolling windows, month changes,
overtime rankings, late arrivals and workforce totals per day.

Windows here are partitioned by person over *daily* rows, at most one per calendar day,
so a window partition is bounded by the calendar no matter how many sessions a person
(or a shared account) clocks. Rankings over all people of a month are done in two
phases with a salted partial top-k, so no single task sorts a whole month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.functions.parsing import MS_PER_HOUR
from shiftbook.operators.daily import target_ms

KEY = "subscriber_id"


def _epoch_day(date_col: str = "date"):
    return F.unix_date(F.col(date_col))


def target_streaks(daily: DataFrame) -> DataFrame:
    """Longest run of consecutive calendar days that all reach the target, per person."""
    met = daily.where(F.col("meets_9h")).select(KEY, "date")
    by_person = Window.partitionBy(KEY).orderBy("date")
    # Consecutive dates share date - row_number; any missing date starts a new island.
    islands = (
        met.withColumn("grp", _epoch_day() - F.row_number().over(by_person))
        .groupBy(KEY, "grp")
        .agg(
            F.count(F.lit(1)).cast("int").alias("length"),
            F.min("date").alias("start"),
            F.max("date").alias("end"),
        )
    )
    best = islands.groupBy(KEY).agg(
        F.max_by(
            F.struct("length", "start", "end"),
            F.struct(F.col("length"), -_epoch_day("start")),
        ).alias("b")
    )
    people = daily.select(KEY).distinct()
    return people.join(best, KEY, "left").select(
        KEY,
        F.coalesce(F.col("b.length"), F.lit(0)).alias("longest_streak"),
        F.col("b.start").alias("streak_start"),
        F.col("b.end").alias("streak_end"),
    )


def rolling_28_day_hours(daily: DataFrame, days: int = 28) -> DataFrame:
    """Per worked day, the person's totals over the trailing `days` calendar days."""
    w = Window.partitionBy(KEY).orderBy(_epoch_day()).rangeBetween(-(days - 1), 0)
    return daily.select(
        KEY,
        "date",
        F.count(F.lit(1)).over(w).cast("int").alias("window_days"),
        F.sum("duration_ms").over(w).cast("bigint").alias("window_ms"),
    ).withColumn("window_hours", F.col("window_ms") / MS_PER_HOUR)


def month_over_month_change(monthly_all: DataFrame) -> DataFrame:
    """Monthly hours next to the previous calendar month's hours (null when it had none)."""
    w = Window.partitionBy(KEY).orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_hours = F.lag("total_hours").over(w)
    adjacent = prev_month == F.add_months(F.col("month"), -1)
    return monthly_all.select(
        KEY, "month", "total_hours", F.when(adjacent, prev_hours).alias("prev_month_hours")
    ).withColumn("change_hours", F.col("total_hours") - F.col("prev_month_hours"))


def monthly_overtime_top10(daily: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The k people with the most overtime above the 9-hour day in each month.

    Ties rank by subscriber_id ascending. Phase one keeps a top-k per (month, salt bucket);
    phase two ranks at most k * salt_buckets candidates per month.
    """
    over = F.greatest(F.col("duration_ms") - F.lit(target_ms(9)), F.lit(0))
    per_month = daily.groupBy(KEY, F.trunc("date", "month").alias("month")).agg(
        F.sum(over).cast("bigint").alias("overtime_ms")
    )
    order = [F.col("overtime_ms").desc(), F.col(KEY).asc()]
    salted = per_month.withColumn("salt", F.pmod(F.xxhash64(KEY), F.lit(salt_buckets)))
    partial = salted.withColumn(
        "r", F.row_number().over(Window.partitionBy("month", "salt").orderBy(*order))
    ).where(F.col("r") <= k)
    ranked = partial.withColumn(
        "rank", F.row_number().over(Window.partitionBy("month").orderBy(*order))
    ).where(F.col("rank") <= k)
    return ranked.select(
        "month",
        F.col("rank").cast("int").alias("rank"),
        KEY,
        "overtime_ms",
        (F.col("overtime_ms") / MS_PER_HOUR).alias("overtime_hours"),
    )


def late_arrival_days(bounds: DataFrame, cutoff_minute: int = 600) -> DataFrame:
    """Per person and month, worked days whose first arrival is after the cutoff minute."""
    late = F.col("first_arrival_minute") > F.lit(cutoff_minute)
    return (
        bounds.groupBy(KEY, F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days_worked"),
            F.count(F.when(late, F.lit(1))).alias("late_days"),
        )
        .withColumn("late_share", F.col("late_days") / F.col("days_worked"))
    )


def daily_headcount(daily: DataFrame) -> DataFrame:
    """Workforce totals per calendar day."""
    return daily.groupBy("date").agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if("meets_9h").alias("people_met_9h"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        (F.sum("duration_ms") / MS_PER_HOUR).alias("total_hours"),
    )
