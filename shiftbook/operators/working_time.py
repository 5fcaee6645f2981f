"""Working-time rules: daily rest, the average week, the flextime account and payable hours.

Limits are judged on whole microseconds or milliseconds, never on rounded hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.functions.parsing import MS_PER_HOUR
from shiftbook.operators.intervals import (
    US_PER_HOUR,
    closed_intervals,
    from_epoch_us,
    joined_intervals,
)
from shiftbook.operators.joins import lookup_join
from shiftbook.operators.teams import personal_target_ms

KEY = "subscriber_id"
FIRST_MONDAY = "1970-01-05"


def short_rests(completed: DataFrame, rest_hours: int = 11, day_hours: int = 24) -> DataFrame:
    """Duties so long that less than `rest_hours` of rest are left within `day_hours`.

    Sessions less than `rest_hours` apart belong to one duty.
    """
    duties = joined_intervals(
        closed_intervals(completed, allow_empty=False), gap_us=rest_hours * US_PER_HOUR - 1
    )
    length = F.col("e") - F.col("s")
    return duties.where(length > (day_hours - rest_hours) * US_PER_HOUR).select(
        KEY,
        F.lit("daily_rest").alias("rule"),
        from_epoch_us(F.col("s")).alias("period_start"),
        from_epoch_us(F.col("e")).alias("period_end"),
        (length / US_PER_HOUR).alias("hours"),
    )


def long_average_weeks(daily: DataFrame, limit_hours: int = 48, weeks: int = 17) -> DataFrame:
    """Weeks (from Monday) with work in which the average over `weeks` weeks exceeds the limit.

    Weeks without work count as zero but need no rows: the window ranges over week numbers.
    """
    week = F.floor(F.datediff("date", F.lit(FIRST_MONDAY)) / 7).cast("int")
    worked = daily.groupBy(KEY, week.alias("week")).agg(F.sum("duration_ms").alias("ms"))
    span = Window.partitionBy(KEY).orderBy("week").rangeBetween(1 - weeks, 0)
    total = worked.withColumn("total", F.sum("ms").over(span))

    def monday(number):
        return F.date_add(F.lit(FIRST_MONDAY), number * 7).cast("timestamp_ntz")

    return total.where(F.col("total") > limit_hours * weeks * MS_PER_HOUR).select(
        KEY,
        F.lit("average_week").alias("rule"),
        monday(F.col("week") - (weeks - 1)).alias("period_start"),
        monday(F.col("week") + 1).alias("period_end"),
        (F.col("total") / weeks / MS_PER_HOUR).alias("hours"),
    )


def working_time_breaches(completed: DataFrame, daily: DataFrame) -> DataFrame:
    """Breaches of 11 hours' daily rest and of a 48-hour week on average."""
    return short_rests(completed).unionByName(long_average_weeks(daily))


def flextime_account(daily: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Monthly hours above or below the personal daily target, carried from month to month.

    Only days with work count. Today's target (9 hours when unset) applies to all months.
    """
    targets = subscribers.select(KEY, "target_hours")
    months = daily.groupBy(KEY, F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("days_worked"), F.sum("duration_ms").alias("ms")
    )
    balance = F.col("ms") - F.col("days_worked") * personal_target_ms()
    so_far = Window.partitionBy(KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        lookup_join(months, targets, KEY, "left")
        .select(KEY, "month", "days_worked", balance.alias("balance_ms"))
        .withColumn("account_ms", F.sum("balance_ms").over(so_far))
        .withColumn("account_hours", F.col("account_ms") / MS_PER_HOUR)
    )


def payable_hours(completed: DataFrame, night: tuple[int, int] = (23, 6)) -> DataFrame:
    """Hours per person and month from the clocked times, with their night and Sunday parts.

    Time that several sessions cover counts once. It is divided at midnight and so belongs to
    the day, and the month, on which it was worked. The night lasts from the first hour of
    `night` to the second one on the next day.
    """
    spans = joined_intervals(closed_intervals(completed, allow_empty=False), gap_us=0)
    us_per_day = 24 * US_PER_HOUR
    days = F.sequence(F.floor(F.col("s") / us_per_day), F.floor((F.col("e") - 1) / us_per_day))
    midnight = F.col("day") * us_per_day
    pieces = spans.select(KEY, "s", "e", F.explode(days).alias("day")).select(
        KEY,
        F.date_add(F.lit("1970-01-01"), F.col("day").cast("int")).alias("date"),
        F.greatest(F.lit(0), F.col("s") - midnight).alias("begin"),
        F.least(F.lit(us_per_day), F.col("e") - midnight).alias("end"),
    )
    evening, morning = (hour * US_PER_HOUR for hour in night)
    length = F.col("end") - F.col("begin")
    early = F.greatest(F.lit(0), F.least("end", F.lit(morning)) - F.col("begin"))
    late = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.lit(evening)))

    def hours(part):
        return F.sum(part) / US_PER_HOUR

    return pieces.groupBy(KEY, F.trunc("date", "month").alias("month")).agg(
        hours(length).alias("paid_hours"),
        hours(early + late).alias("night_hours"),
        hours(F.when(F.weekday("date") == 6, length).otherwise(0)).alias("sunday_hours"),
    )
