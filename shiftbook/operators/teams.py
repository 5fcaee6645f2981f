"""Team rollups of the daily series and the team hierarchy.

A person's team comes from the people table by exact subscriber_id; people missing
there, or with a null team, form the group with a null team_id. The people table is
one row per person, so the lookup join never multiplies daily rows; it is broadcast only
when a bounded count proves it small (see `operators.joins`).
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.parsing import MS_PER_HOUR
from shiftbook.operators.categories import WEEKEND_DAYS
from shiftbook.operators.daily import DEFAULT_TARGET_HOURS
from shiftbook.operators.joins import lookup_join

KEY = "subscriber_id"


def with_team(daily: DataFrame, subscribers: DataFrame) -> DataFrame:
    teams = subscribers.select(KEY, F.col("team_id").cast("bigint").alias("team_id"))
    return lookup_join(daily, teams, KEY, "left")


def team_daily_hours(daily: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Hours per team and day with headcount and people reaching the target."""
    # daily has one row per person and day, so row counts are distinct people.
    return (
        with_team(daily, subscribers)
        .groupBy("team_id", "date")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.count_if("meets_9h").alias("people_met_9h"),
            F.sum("duration_ms").cast("bigint").alias("duration_ms"),
        )
        .withColumn("total_hours", F.col("duration_ms") / MS_PER_HOUR)
    )


def team_monthly_hours(daily: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Monthly hours, person-days, target attainment and mean day length per team."""
    return (
        with_team(daily, subscribers)
        .groupBy("team_id", F.trunc("date", "month").alias("month"))
        .agg(
            F.count_distinct(KEY).alias("people"),
            F.count(F.lit(1)).alias("days_worked"),
            F.count_if("meets_9h").alias("days_met_9h"),
            F.sum("duration_ms").alias("ms"),
        )
        .select(
            "team_id",
            "month",
            "people",
            "days_worked",
            "days_met_9h",
            (F.col("ms") / MS_PER_HOUR).alias("total_hours"),
            (F.col("ms") / MS_PER_HOUR / F.col("days_worked")).alias("avg_daily_hours"),
        )
    )


def weekend_share_by_team(daily: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per team and year, the share of person-days on Saturday or Sunday."""
    weekend = F.weekday("date").isin(*WEEKEND_DAYS)
    return (
        with_team(daily, subscribers)
        .groupBy("team_id", "year")
        .agg(
            F.count(F.lit(1)).alias("days_worked"),
            F.count(F.when(weekend, F.lit(1))).alias("weekend_days"),
            F.sum(F.when(weekend, F.col("duration_ms"))).alias("weekend_ms"),
        )
        .select(
            "team_id",
            "year",
            "days_worked",
            "weekend_days",
            (F.col("weekend_days") / F.col("days_worked")).alias("weekend_share"),
            (F.coalesce(F.col("weekend_ms"), F.lit(0)) / MS_PER_HOUR).alias("weekend_hours"),
        )
    )


def whole_ms(hours):
    """Hours as whole milliseconds: 8.8 h is exactly 31,680,000 ms, not a little more."""
    return F.round((F.col(hours) if isinstance(hours, str) else hours) * MS_PER_HOUR).cast("bigint")


def personal_target() -> Column:
    """The person's own daily target in hours; the default where it is unset or not finite."""
    hours = F.col("target_hours").cast("double")
    return F.when(F.abs(hours) < float("inf"), hours).otherwise(float(DEFAULT_TARGET_HOURS))


def personal_target_ms() -> Column:
    return whole_ms(personal_target())


def personal_target_attainment(daily: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per person and year, days reaching the person's own target (9 hours when unset)."""
    targets = subscribers.select(KEY, "target_hours")
    rows = lookup_join(daily, targets, KEY, "left").withColumn("target", personal_target())
    return (
        rows.groupBy(KEY, "year", "target")
        .agg(
            F.count(F.lit(1)).alias("days_worked"),
            F.count(F.when(F.col("duration_ms") >= whole_ms("target"), F.lit(1))).alias(
                "days_met_target"
            ),
        )
        .select(
            KEY,
            "year",
            F.col("target").alias("target_hours"),
            "days_worked",
            "days_met_target",
            (F.col("days_met_target") / F.col("days_worked")).alias("rate"),
        )
    )


def team_ancestors(teams: DataFrame, max_depth: int | None = None) -> DataFrame:
    """(team_id, ancestor_id) for every team and each team at or above it, itself included.

    Computed by repeated joins over the small teams table until no new pair appears; a
    team on a parent cycle stops the walk once every pair has been seen. Each step runs
    one small job to test for new pairs; the number of steps is the hierarchy depth.
    """
    known = teams.select(F.col("team_id").cast("bigint").alias("team_id")).distinct()
    parents = (
        teams.select(
            F.col("team_id").cast("bigint").alias("via"),
            F.col("parent_team_id").cast("bigint").alias("ancestor_id"),
        )
        .where(F.col("ancestor_id").isNotNull())
        .join(known.withColumnRenamed("team_id", "ancestor_id"), "ancestor_id")
    )
    closure = known.select("team_id", F.col("team_id").alias("ancestor_id"))
    frontier = closure
    for _ in itertools.count() if max_depth is None else range(max_depth):
        step = (
            frontier.withColumnRenamed("ancestor_id", "via")
            .join(parents, "via")
            .select("team_id", "ancestor_id")
        )
        new = step.subtract(closure).cache()
        if new.isEmpty():
            new.unpersist()
            break
        closure = closure.unionByName(new).distinct().cache()
        frontier = new
    return closure


def team_tree_hours(daily: DataFrame, subscribers: DataFrame, teams: DataFrame) -> DataFrame:
    """Yearly hours per team including every team below it."""
    ancestors = team_ancestors(teams)
    per_person_year = (
        with_team(daily, subscribers)
        .where(F.col("team_id").isNotNull())
        .groupBy("team_id", KEY, "year")
        .agg(F.sum("duration_ms").alias("ms"))
    )
    return (
        per_person_year.join(ancestors, "team_id")
        .groupBy(F.col("ancestor_id").alias("team_id"), "year")
        .agg(F.count_distinct(KEY).alias("people"), F.sum("ms").alias("ms"))
        .select("team_id", "year", "people", (F.col("ms") / MS_PER_HOUR).alias("total_hours"))
    )


def site_daily_hours(daily: DataFrame, subscribers: DataFrame, teams: DataFrame) -> DataFrame:
    """People, person-days meeting the target and hours per site and day.

    A person's site is their team's site, trimmed and lower-cased so spellings of one place
    meet; people without a team, with a team absent from the teams table or a team without
    a site form the group with a null site.
    """
    sites = teams.select(
        F.col("team_id").cast("bigint").alias("team_id"),
        F.lower(F.trim(F.col("site"))).alias("site"),
    )
    rows = lookup_join(with_team(daily, subscribers), sites, "team_id", "left")
    return (
        rows.groupBy("site", "date")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.count_if("meets_9h").alias("people_met_9h"),
            F.sum("duration_ms").cast("bigint").alias("duration_ms"),
        )
        .withColumn("total_hours", F.col("duration_ms") / MS_PER_HOUR)
    )


def team_overtime_monthly(daily: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per team and month, overtime above each person's own daily target.

    A day's overtime is max(0, duration_ms - target), the target being the person's
    target_hours (9 when unset or unknown). people counts persons with a worked day in the
    month, people_with_overtime those with any overtime, and overtime_share their ratio.
    """
    people = subscribers.select(KEY, F.col("team_id").cast("bigint").alias("team_id"), "target_hours")
    over = F.greatest(F.col("duration_ms") - personal_target_ms(), F.lit(0)).cast("double")
    per_person = (
        lookup_join(daily, people, KEY, "left")
        .groupBy("team_id", F.trunc("date", "month").alias("month"), KEY)
        .agg(F.sum(over).alias("overtime_ms"))
    )
    return (
        per_person.groupBy("team_id", "month")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.count(F.when(F.col("overtime_ms") > 0, F.lit(1))).alias("people_with_overtime"),
            F.sum("overtime_ms").alias("overtime_ms"),
        )
        .select(
            "team_id",
            "month",
            "people",
            "people_with_overtime",
            (F.col("people_with_overtime") / F.col("people")).alias("overtime_share"),
            (F.col("overtime_ms") / MS_PER_HOUR).alias("overtime_hours"),
        )
    )
