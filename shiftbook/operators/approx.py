"""Approximate statistics that stay cheap for the whole workforce.

Quantiles use `percentile_approx` (a mergeable sketch, so partial aggregation works
and a hot key costs no more than any other); distinct counts use HyperLogLog sketches
that merge across teams, so the all-teams figure needs no second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.operators.teams import with_team

KEY = "subscriber_id"

# percentile_approx accuracy: rank error at most n / accuracy, well inside 1% of n.
QUANTILE_ACCURACY = 10_000

# HLL sketch size (log2 of buckets): relative standard error about 0.8%; in the sketch's
# exact list mode for small counts, so counts below 100 come out exact.
HLL_LG_K = 14


def approx_daily_hours_quantiles(daily: DataFrame, subscribers: DataFrame) -> DataFrame:
    """p10, p50 and p90 of daily hours per team and year, with the exact day count."""
    q = F.percentile_approx("total_hours", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        with_team(daily, subscribers)
        .groupBy("team_id", "year")
        .agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
        .select(
            "team_id",
            "year",
            "days",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
        )
    )


def approx_distinct_workers_monthly(daily: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Estimated distinct people with a worked day per month, per team and for everyone."""
    per_team = (
        with_team(daily, subscribers)
        .groupBy(F.trunc("date", "month").alias("month"), "team_id")
        .agg(F.hll_sketch_agg(KEY, HLL_LG_K).alias("sketch"))
    )
    teams = per_team.select(
        "month",
        "team_id",
        F.lit(False).alias("all_teams"),
        F.hll_sketch_estimate("sketch").alias("people"),
    )
    everyone = per_team.groupBy("month").agg(
        F.hll_union_agg("sketch", True).alias("sketch")
    ).select(
        "month",
        F.lit(None).cast("bigint").alias("team_id"),
        F.lit(True).alias("all_teams"),
        F.hll_sketch_estimate("sketch").alias("people"),
    )
    return teams.unionByName(everyone)


def approx_arrival_quartiles(completed: DataFrame) -> DataFrame:
    """Quartiles of session arrival minute per person, with the exact session count."""
    q = F.percentile_approx("arrival_minute", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        completed.where(F.col("arrival_minute").isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
        .select(
            KEY,
            "sessions",
            F.col("q")[0].cast("int").alias("q1"),
            F.col("q")[1].cast("int").alias("q2"),
            F.col("q")[2].cast("int").alias("q3"),
        )
    )
