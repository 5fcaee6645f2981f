"""Forecast of how many people are clocked in at each site, by hour of the week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.operators.intervals import (
    US_PER_HOUR,
    closed_intervals,
    epoch_us,
    from_epoch_us,
    hour_slots,
)
from shiftbook.operators.joins import lookup_join

KEY = "subscriber_id"
HISTORY_WEEKS = 8
# Of the people present in each of the last weeks, so many lowest and highest counts are left out.
LEFT_OUT = 2
WEEK = dt.timedelta(days=7)


def person_sites(subscribers: DataFrame, teams: DataFrame) -> DataFrame:
    """subscriber_id and site: that of the team, trimmed and lower-cased; null when unknown or blank."""
    site = F.lower(F.trim("site"))
    sites = teams.select(
        F.col("team_id").cast("bigint").alias("team_id"), F.when(site != "", site).alias("site")
    )
    people = subscribers.select(KEY, F.col("team_id").cast("bigint").alias("team_id"))
    return lookup_join(people, sites, "team_id", "left").select(KEY, "site")


def people_present(completed: DataFrame, sites: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct people clocked in per site, date and hour, from `first` to `last`.

    Sessions are cut to these days before their hours are listed.
    """
    start = epoch_us(F.lit(first).cast("timestamp_ntz"))
    end = epoch_us(F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz"))
    inside = (
        closed_intervals(completed, allow_empty=False)
        .select(KEY, F.greatest("s", start).alias("s"), F.least("e", end).alias("e"))
        .where("s < e")
    )
    present = hour_slots(inside).distinct()
    slot = from_epoch_us(F.col("slot") * F.lit(US_PER_HOUR))
    return (
        lookup_join(present, sites, KEY, "left")
        .groupBy("site", "slot")
        .agg(F.count("*").alias("people"))
        .select("site", F.to_date(slot).alias("date"), F.hour(slot).alias("hour"), "people")
    )


def middle_mean(counts: Column, size: int, left_out: int) -> Column:
    """Mean of the middle of `size` values, of which `counts` lists those that aren't zero."""
    zeros = F.array_repeat(F.lit(0).cast("bigint"), size - F.size(counts))
    middle = F.slice(F.array_sort(F.concat(counts, zeros)), left_out + 1, size - 2 * left_out)
    return F.aggregate(middle, F.lit(0).cast("bigint"), lambda total, x: total + x) / (size - 2 * left_out)


def weekly_forecasts(present: DataFrame, last_days: list[dt.date]) -> DataFrame:
    """For each last day, the expected people in the week from the first Monday after it.

    Each hour of the week is judged by the same hour in the eight weeks that end with the last
    day: their mean without the two lowest and the two highest counts, so that neither a
    holiday nor a forgotten clock-out sways it. Sites with nobody present in that time have
    no rows, other sites one for every hour.
    """
    cases = F.array(*(F.lit(day) for day in last_days))
    known = present.withColumn("last_day", F.explode(cases)).where(
        (F.col("date") <= F.col("last_day"))
        & (F.col("date") > F.date_sub("last_day", 7 * HISTORY_WEEKS))
    )
    # A row without a count for each hour of the week, as only hours with people are listed.
    every_hour = known.select("last_day", "site").distinct().select(
        "last_day",
        "site",
        F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1))).alias("hour_of_week"),
        F.lit(None).cast("bigint").alias("people"),
    )
    hour_of_week = F.weekday("date") * 24 + F.col("hour")
    counts = known.select("last_day", "site", hour_of_week.alias("hour_of_week"), "people")
    # A group has at most one count for each week.
    expected = middle_mean(F.collect_list("people"), HISTORY_WEEKS, LEFT_OUT)
    date = F.date_add(F.next_day("last_day", "Mon"), F.floor(F.col("hour_of_week") / 24).cast("int"))
    return (
        counts.union(every_hour)
        .groupBy("last_day", "site", "hour_of_week")
        .agg(expected.alias("people"))
        .select("site", date.alias("date"), (F.col("hour_of_week") % 24).alias("hour"), "people")
    )


def staffing_forecast(completed: DataFrame, sites: DataFrame, last_day: dt.date) -> DataFrame:
    """The expected people per site and hour in the week from the first Monday after `last_day`."""
    first = last_day - HISTORY_WEEKS * WEEK + dt.timedelta(days=1)
    return weekly_forecasts(people_present(completed, sites, first, last_day), [last_day])


def forecast_errors(completed: DataFrame, sites: DataFrame, last_day: dt.date, weeks: int = 8) -> DataFrame:
    """Mean absolute errors in the last `weeks` whole weeks before `last_day`, as one row.

    Each week is forecast from earlier ones only. `error` is the forecast's, `repeat_error`
    that of expecting the week before again.
    """
    monday = last_day - dt.timedelta(days=last_day.weekday())
    sundays = [monday - k * WEEK - dt.timedelta(days=1) for k in range(1, weeks + 1)]
    present = people_present(completed, sites, sundays[-1] - HISTORY_WEEKS * WEEK, last_day)
    now = present.withColumnRenamed("people", "now")
    earlier = present.select("site", F.date_add("date", 7).alias("date"), "hour", F.col("people").alias("earlier"))
    place = F.xxhash64(F.coalesce("site", F.lit("")), F.col("site").isNull(), "date", "hour")
    judged = (
        weekly_forecasts(present, sundays)
        .withColumn("place", place)
        .join(now.select(place.alias("place"), "now"), "place", "left")
        .join(earlier.select(place.alias("place"), "earlier"), "place", "left")
        .fillna(0, ["now", "earlier"])
    )
    return judged.agg(
        F.avg(F.abs(F.col("people") - F.col("now"))).alias("error"),
        F.avg(F.abs(F.col("earlier") - F.col("now"))).alias("repeat_error"),
    )
