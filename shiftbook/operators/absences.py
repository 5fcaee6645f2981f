"""Absences: runs of working days on which an employee has no session.

Working days, Monday to Friday, are numbered without gaps across weekends. An absence is
then a jump between the numbers of two neighbouring days with work, so no row is ever made
for a day without any.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.operators.joins import lookup_join

KEY = "subscriber_id"
FIRST_MONDAY = dt.date(1970, 1, 5)
DAYS_A_WEEK = 5


def working_days_before(date: Column) -> Column:
    """Working days from FIRST_MONDAY up to the day before `date`; negative for earlier dates."""
    weeks = F.floor(F.datediff(date, F.lit(FIRST_MONDAY)) / 7)
    return (weeks * DAYS_A_WEEK + F.least(F.weekday(date), F.lit(DAYS_A_WEEK))).cast("int")


def working_day(number: Column) -> Column:
    """The date of a working day by its number, which `working_days_before` gives for it."""
    days = F.floor(number / DAYS_A_WEEK) * 7 + F.pmod(number, F.lit(DAYS_A_WEEK))
    return F.date_add(F.lit(FIRST_MONDAY), days.cast("int"))


def last_session_date(days: DataFrame, latest_landing: dt.datetime | None) -> dt.date | None:
    """The greatest `date` up to the day of the last landing, so that mistyped ones don't count."""
    if latest_landing is None:
        return None
    return days.where(F.col("date") <= F.lit(latest_landing.date())).agg(F.max("date")).first()[0]


def absence_periods(attended: DataFrame, subscribers: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Each employee's runs of working days without attendance.

    `attended` has subscriber_id and date, in any number. Someone is employed from hired_on to
    left_on, or to `last_day` if that is earlier or they haven't left. Weekends neither count
    nor end a run. Without a `last_day` nothing is known about attendance, and nobody is absent.
    """
    end = F.least(F.coalesce("left_on", F.lit(last_day)), F.lit(last_day))
    employed = subscribers.where(F.lit(last_day is not None)).select(
        KEY,
        working_days_before(F.col("hired_on")).alias("first"),
        working_days_before(F.date_add(end, 1)).alias("end"),
    )
    employed = employed.where(F.col("first") < F.col("end"))
    number = working_days_before(F.col("date"))
    days = attended.where(F.weekday("date") < DAYS_A_WEEK).select(KEY, number.alias("number")).distinct()
    worked = lookup_join(days, employed, KEY).where("number >= first AND number < end")
    # The day after the last one closes each person's series.
    marks = worked.select(KEY, "first", "number").union(employed.select(KEY, "first", "end"))
    before = F.lag("number").over(Window.partitionBy(KEY).orderBy("number"))
    gaps = marks.withColumn("from", F.coalesce(before + 1, F.col("first"))).where("from < number")
    return gaps.select(
        KEY,
        working_day(F.col("from")).alias("absent_from"),
        working_day(F.col("number") - 1).alias("absent_to"),
        (F.col("number") - F.col("from")).alias("working_days"),
    )
