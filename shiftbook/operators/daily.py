"""The daily series: one row per person (or any key set) and worked calendar day.

A session is booked wholly on its enter date. Durations are summed as BIGINT
milliseconds and divided last, so float error can never flip the target flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.formats import clock_label, ms_to_hours, round_hours, weekday_name
from shiftbook.functions.parsing import MS_PER_HOUR
from shiftbook.operators.sessions import dated

DEFAULT_KEYS = ("subscriber_id",)
DEFAULT_TARGET_HOURS = 9
ALL_SCOPE = "all"

DAILY_COLUMNS = ["date", "year", "sessions", "duration_ms", "total_hours", "meets_9h"]


def target_ms(target_hours: float = DEFAULT_TARGET_HOURS) -> int:
    return int(round(target_hours * MS_PER_HOUR))


def meets_target(duration_ms: Column, target_hours: float = DEFAULT_TARGET_HOURS) -> Column:
    return duration_ms >= F.lit(target_ms(target_hours))


def with_day_figures(days: DataFrame) -> DataFrame:
    """Add what follows from a day's `date` and `duration_ms`: year, hours and target flag."""
    return (
        days.withColumn("year", F.year("date"))
        .withColumn("total_hours", ms_to_hours("duration_ms"))
        .withColumn("meets_9h", meets_target(F.col("duration_ms")))
    )


def daily_with_bounds(completed: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Daily totals plus each day's first arrival and last exit minute, in one aggregation.

    The exit bound is a clock time, so an overnight exit at 06:00 loses to 18:00.
    """
    return with_day_figures(
        dated(completed)
        .groupBy(*keys, "date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("duration_ms").cast("bigint").alias("duration_ms"),
            F.min("arrival_minute").alias("first_arrival_minute"),
            F.max("exit_minute").alias("last_exit_minute"),
        )
    )


def daily_hours(
    completed: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, bounds: DataFrame | None = None
) -> DataFrame:
    """Total worked hours per key and day, and whether the day reaches the 9-hour target."""
    days = bounds if bounds is not None else daily_with_bounds(completed, keys)
    return days.select(*keys, *DAILY_COLUMNS)


def daily_hours_pooled(completed: DataFrame) -> DataFrame:
    """Daily totals with every person pooled: one row per date."""
    return daily_hours(completed, keys=())


def days_below_target(daily: DataFrame) -> DataFrame:
    """Worked days that stay below the target (judged on the exact millisecond sum)."""
    return daily.where(~F.col("meets_9h"))


def scope_values(year: Column) -> Column:
    """The scopes a dated row belongs to: 'all' and its own four-digit year."""
    return F.array(F.lit(ALL_SCOPE), F.lpad(year.cast("string"), 4, "0"))


def with_scopes(df: DataFrame, year_col: str = "year") -> DataFrame:
    """Repeat each row for the all-years scope and for its own year scope."""
    return df.withColumn("scope", F.explode(scope_values(F.col(year_col))))


def day_details(
    bounds: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, carry: Sequence[str] = ()
) -> DataFrame:
    """Day records for reports, per scope: weekday, rounded hours, flag and clock labels.

    `carry` names extra columns of `bounds` to keep, such as the exact duration_ms.
    """
    return with_scopes(bounds).select(
        *keys,
        "scope",
        "date",
        "year",
        weekday_name("date").alias("weekday"),
        round_hours("total_hours").alias("total_hours"),
        "meets_9h",
        clock_label("first_arrival_minute", "N/A").alias("start_time"),
        clock_label("last_exit_minute", "N/A").alias("end_time"),
        *carry,
    )
