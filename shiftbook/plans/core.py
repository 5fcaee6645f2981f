"""Core report queries: current versions, typed sessions and the daily series.

Each runner takes (spark, base_dir) and returns a lazy DataFrame. The *_SQL constants
state the same results in DuckDB SQL over the tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.operators import daily as daily_ops
from shiftbook.plans.inputs import Inputs
from shiftbook.plans.sql_parts import (
    BASE_CTES,
    CURRENT_RECORDS_CTE,
    DAILY_CTES,
    PEOPLE_CTE,
    clock_label_sql,
    weekday_name_sql,
    with_ctes,
)


def current_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of each session id: latest update wins, exact repeats collapse."""
    return Inputs(spark, base_dir).current


CURRENT_RECORDS_SQL = with_ctes(CURRENT_RECORDS_CTE) + "SELECT * FROM current_records"


def prepared_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed sessions: parsed times, duration in ms with fill from the times, date, minutes."""
    return Inputs(spark, base_dir).prepared


PREPARED_SESSIONS_SQL = with_ctes(*BASE_CTES[:2]) + "SELECT * FROM prepared_sessions"


def completed_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions that count as work: status exactly completed and a known duration."""
    return Inputs(spark, base_dir).completed


COMPLETED_SESSIONS_SQL = with_ctes(*BASE_CTES) + "SELECT * FROM completed_sessions"


def daily_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worked hours per person and day, and whether the day reaches the 9-hour target."""
    return Inputs(spark, base_dir).daily


DAILY_HOURS_SQL = with_ctes(*DAILY_CTES) + "SELECT * FROM daily_hours"


def daily_hours_pooled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals over everyone pooled, one row per date."""
    return daily_ops.daily_hours_pooled(Inputs(spark, base_dir).completed)


DAILY_HOURS_POOLED_SQL = with_ctes(*BASE_CTES) + """
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(duration_ms) AS BIGINT) AS duration_ms,
       CAST(sum(duration_ms) AS BIGINT) / 3600000 AS total_hours,
       sum(duration_ms) >= 32400000 AS meets_9h
FROM completed_sessions WHERE date IS NOT NULL GROUP BY date"""


def day_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report day records per scope, with weekday, rounded hours and clock labels."""
    return daily_ops.day_details(Inputs(spark, base_dir).bounds)


DAY_DETAILS_SQL = with_ctes(*DAILY_CTES) + f"""
SELECT subscriber_id, scope, date, year, {weekday_name_sql('date')} AS weekday,
       round_even(total_hours * 100, 0) / 100 AS total_hours, meets_9h,
       COALESCE({clock_label_sql('first_arrival_minute')}, 'N/A') AS start_time,
       COALESCE({clock_label_sql('last_exit_minute')}, 'N/A') AS end_time
FROM (SELECT *, 'all' AS scope FROM daily_bounds
      UNION ALL
      SELECT *, lpad(CAST(year AS VARCHAR), 4, '0') AS scope FROM daily_bounds) d"""


def days_below_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worked days below the 9-hour target."""
    return daily_ops.days_below_target(Inputs(spark, base_dir).daily)


DAYS_BELOW_TARGET_SQL = with_ctes(*DAILY_CTES) + "SELECT * FROM daily_hours WHERE NOT meets_9h"


def scoped_daily_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each daily row repeated for scope 'all' and for its own year."""
    return daily_ops.with_scopes(Inputs(spark, base_dir).daily)


SCOPED_DAILY_HOURS_SQL = with_ctes(*DAILY_CTES) + """
SELECT *, 'all' AS scope FROM daily_hours
UNION ALL
SELECT *, lpad(CAST(year AS VARCHAR), 4, '0') AS scope FROM daily_hours"""


def worked_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years with work per person, ascending, and the default report scope."""
    w = Inputs(spark, base_dir)
    return worked_years_of(w.people, w.daily)


def worked_years_of(people: DataFrame, daily: DataFrame) -> DataFrame:
    years = daily.groupBy("subscriber_id").agg(
        F.sort_array(F.collect_set("year")).alias("years"), F.max("year").alias("latest_year")
    )
    return people.join(years, "subscriber_id", "left").select(
        "subscriber_id",
        F.coalesce("years", F.array().cast("array<int>")).alias("years"),
        F.col("latest_year").cast("int").alias("latest_year"),
        F.coalesce(F.lpad(F.col("latest_year").cast("string"), 4, "0"), F.lit("all")).alias(
            "default_scope"
        ),
    )


WORKED_YEARS_SQL = with_ctes(*DAILY_CTES, PEOPLE_CTE) + """
SELECT p.subscriber_id,
       COALESCE(y.years, CAST([] AS INTEGER[])) AS years,
       y.latest_year,
       COALESCE(lpad(CAST(y.latest_year AS VARCHAR), 4, '0'), 'all') AS default_scope
FROM people p LEFT JOIN (
  SELECT subscriber_id, list_sort(list(DISTINCT year)) AS years, max(year) AS latest_year
  FROM daily_hours GROUP BY subscriber_id) y USING (subscriber_id)"""
