"""Rollups of the daily series: months, years, weekdays and the per-person summary.

Per-scope results come from one aggregation each: rows are tagged with their scopes
first, and fixed-width results (seven weekdays) are produced with conditional
aggregates and an `explode` afterwards, so no spine join or second shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.formats import (
    WEEKDAY_NAMES,
    date_label,
    hours_label,
    mean_clock_label,
    ms_to_hours,
    weekday_index,
)
from shiftbook.operators.daily import ALL_SCOPE, DEFAULT_KEYS, scope_values, with_scopes

Keys = Sequence[str]


def monthly_hours(daily: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Hours per person, scope and calendar month; a plain monthly sum."""
    per_month = daily.groupBy(*keys, F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days_worked"),
        F.sum("duration_ms").cast("bigint").alias("duration_ms"),
    )
    # A month lies in one year, so scoping after the aggregation only copies rows.
    return per_month.withColumn("scope", F.explode(scope_values(F.year("month")))).select(
        *keys,
        "scope",
        "month",
        "days_worked",
        "duration_ms",
        ms_to_hours("duration_ms").alias("total_hours"),
    )


def yearly_comparison(daily: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Per person and year: totals, day counts against the target and mean daily hours."""
    return (
        daily.groupBy(*keys, "year")
        .agg(
            F.sum("duration_ms").alias("ms"),
            F.count(F.lit(1)).alias("days_worked"),
            F.count_if("meets_9h").alias("days_met_9h"),
        )
        .select(
            *keys,
            F.col("year").cast("int").alias("year"),
            ms_to_hours("ms").alias("total_hours"),
            "days_worked",
            "days_met_9h",
            (F.col("days_worked") - F.col("days_met_9h")).alias("days_not_met_9h"),
            (ms_to_hours("ms") / F.col("days_worked")).alias("avg_daily_hours"),
        )
    )


def scope_pairs_rows(
    people: DataFrame, columns: dict[str, str], keys: Keys = DEFAULT_KEYS
) -> DataFrame:
    """One all-years row per person with the given typed null columns.

    Unioned into a scoped aggregation, it gives every person an 'all' group even when
    they have no worked day, without a join.
    """
    return people.select(
        *keys,
        F.lit(ALL_SCOPE).alias("scope"),
        *[F.lit(None).cast(t).alias(c) for c, t in columns.items()],
    )


def weekday_average(people: DataFrame, daily: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Mean daily total per weekday, Monday first, seven rows per person and scope."""
    scoped = with_scopes(daily).select(
        *keys, "scope", weekday_index("date").alias("widx"), "duration_ms"
    )
    rows = scoped.unionByName(
        scope_pairs_rows(people, {"widx": "int", "duration_ms": "bigint"}, keys)
    )
    aggs = []
    for i in range(7):
        hit = F.col("widx") == i
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"d{i}"))
        aggs.append(F.sum(F.when(hit, F.col("duration_ms"))).alias(f"m{i}"))
    grouped = rows.groupBy(*keys, "scope").agg(*aggs)
    week = F.array(
        *[
            F.struct(
                F.lit(i).alias("weekday_index"),
                F.lit(WEEKDAY_NAMES[i]).alias("weekday"),
                F.col(f"d{i}").alias("days"),
                F.try_divide(ms_to_hours(f"m{i}"), F.col(f"d{i}")).alias("avg_hours"),
            )
            for i in range(7)
        ]
    )
    return grouped.select(*keys, "scope", F.inline(week)).select(
        *keys, "scope", "weekday_index", "weekday", "days", "avg_hours"
    )


def overall_summary(people: DataFrame, bounds: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """One summary row per person over all years, with zero totals for people without work."""
    stats = bounds.groupBy(*keys).agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days_count"),
        F.count_if("meets_9h").alias("days_met_9h"),
        F.sum("duration_ms").alias("ms"),
        # Exact median over the person's days: at most one value per calendar day.
        F.median("duration_ms").alias("median_ms"),
        F.avg("first_arrival_minute").alias("arrival_minutes"),
        F.avg("last_exit_minute").alias("exit_minutes"),
    )
    # With keys, people without a worked day still get a row; pooled, the plain
    # aggregation already yields exactly one row, even on empty input.
    s = people.join(stats, list(keys), "left") if keys else stats
    days = F.coalesce(F.col("days_count"), F.lit(0)).cast("bigint")
    met = F.coalesce(F.col("days_met_9h"), F.lit(0)).cast("bigint")
    total = F.coalesce(ms_to_hours("ms"), F.lit(0.0))
    return s.select(
        *keys,
        "start_date",
        "end_date",
        days.alias("days_count"),
        met.alias("days_met_9h"),
        (days - met).alias("days_not_met_9h"),
        total.alias("total_hours"),
        F.coalesce(F.try_divide(ms_to_hours("ms"), F.col("days_count")), F.lit(0.0)).alias(
            "avg_daily_hours"
        ),
        F.coalesce(ms_to_hours("median_ms"), F.lit(0.0)).alias("median_daily_hours"),
        (F.col("arrival_minutes") / 60).alias("avg_arrival"),
        (F.col("exit_minutes") / 60).alias("avg_exit"),
        mean_clock_label("arrival_minutes").alias("avg_arrival_label"),
        mean_clock_label("exit_minutes").alias("avg_exit_label"),
    )


def summary_labels(summary: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Display labels of a summary row: hours with two decimals and a unit, ISO dates."""
    return summary.select(
        *keys,
        hours_label("total_hours").alias("total_label"),
        hours_label("avg_daily_hours").alias("avg_label"),
        hours_label("median_daily_hours").alias("median_label"),
        date_label("start_date").alias("start_label"),
        date_label("end_date").alias("end_label"),
    )


def weekly_hours(daily: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Hours per person and ISO week (weeks start on Monday), with target attainment.

    A week belongs to the year of its Monday; like months, weeks without work have no row.
    """
    week_start = F.date_sub(F.col("date"), F.weekday("date"))
    return (
        daily.groupBy(*keys, week_start.alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("days_worked"),
            F.count_if("meets_9h").alias("days_met_9h"),
            F.sum("duration_ms").cast("bigint").alias("duration_ms"),
        )
        .select(
            *keys,
            "week_start",
            "days_worked",
            "days_met_9h",
            "duration_ms",
            ms_to_hours("duration_ms").alias("total_hours"),
        )
    )
