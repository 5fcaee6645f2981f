"""Report tables per scope: months, years, weekdays, categories, histograms and summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftbook.operators import categories as cat_ops
from shiftbook.operators import histograms as hist_ops
from shiftbook.operators import rollups
from shiftbook.plans.inputs import Inputs
from shiftbook.plans.sql_parts import DAILY_CTES, PEOPLE_CTE, clock_label_sql, weekday_name_sql, with_ctes

SCOPED_CTE = """scoped_daily AS (
  SELECT *, 'all' AS scope FROM daily_bounds
  UNION ALL
  SELECT *, lpad(CAST(year AS VARCHAR), 4, '0') AS scope FROM daily_bounds
),
pairs AS (
  SELECT subscriber_id, 'all' AS scope FROM people
  UNION
  SELECT DISTINCT subscriber_id, scope FROM scoped_daily
)"""

REPORT_CTES = DAILY_CTES + (PEOPLE_CTE, SCOPED_CTE)


def monthly_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours per person, scope and calendar month (a plain monthly sum)."""
    return rollups.monthly_hours(Inputs(spark, base_dir).daily)


MONTHLY_HOURS_SQL = with_ctes(*REPORT_CTES) + """
SELECT subscriber_id, scope, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS days_worked, CAST(sum(duration_ms) AS BIGINT) AS duration_ms,
       CAST(sum(duration_ms) AS BIGINT) / 3600000 AS total_hours
FROM scoped_daily GROUP BY ALL"""


def yearly_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person and year: hours, days worked, days meeting and missing the target."""
    return rollups.yearly_comparison(Inputs(spark, base_dir).daily)


YEARLY_COMPARISON_SQL = with_ctes(*REPORT_CTES) + """
SELECT subscriber_id, year, CAST(sum(duration_ms) AS BIGINT) / 3600000 AS total_hours,
       CAST(count(*) AS BIGINT) AS days_worked, CAST(count_if(meets_9h) AS BIGINT) AS days_met_9h,
       CAST(count(*) - count_if(meets_9h) AS BIGINT) AS days_not_met_9h,
       CAST(sum(duration_ms) AS BIGINT) / 3600000 / count(*) AS avg_daily_hours
FROM daily_hours GROUP BY subscriber_id, year"""


def weekday_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily total per weekday, Monday first, seven rows per person and scope."""
    w = Inputs(spark, base_dir)
    return rollups.weekday_average(w.people, w.daily)


WEEKDAY_AVERAGE_SQL = with_ctes(*REPORT_CTES) + f"""
SELECT p.subscriber_id, p.scope, CAST(w.i AS INTEGER) AS weekday_index,
       {weekday_name_sql("DATE '2024-01-01' + CAST(w.i AS INTEGER)")} AS weekday,
       CAST(count(d.date) AS BIGINT) AS days,
       CASE WHEN count(d.date) = 0 THEN NULL ELSE sum(d.total_hours) / count(d.date) END AS avg_hours
FROM pairs p CROSS JOIN range(7) w(i)
LEFT JOIN scoped_daily d
  ON d.subscriber_id = p.subscriber_id AND d.scope = p.scope AND isodow(d.date) - 1 = w.i
GROUP BY p.subscriber_id, p.scope, w.i"""


def overall_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per person over all years, zeros for people without work."""
    w = Inputs(spark, base_dir)
    return rollups.overall_summary(w.people, w.bounds)


OVERALL_SUMMARY_SQL = with_ctes(*REPORT_CTES) + f"""
, s AS (
  SELECT subscriber_id, min(date) AS start_date, max(date) AS end_date,
         count(*) AS days_count, count_if(meets_9h) AS met,
         sum(duration_ms) AS ms, quantile_cont(duration_ms, 0.5) AS median_ms,
         avg(first_arrival_minute) AS am, avg(last_exit_minute) AS em
  FROM daily_bounds GROUP BY subscriber_id)
SELECT p.subscriber_id, s.start_date, s.end_date,
       CAST(COALESCE(days_count, 0) AS BIGINT) AS days_count,
       CAST(COALESCE(met, 0) AS BIGINT) AS days_met_9h,
       CAST(COALESCE(days_count, 0) - COALESCE(met, 0) AS BIGINT) AS days_not_met_9h,
       COALESCE(CAST(ms AS BIGINT) / 3600000, 0.0) AS total_hours,
       COALESCE(CAST(ms AS BIGINT) / 3600000 / days_count, 0.0) AS avg_daily_hours,
       COALESCE(median_ms / 3600000, 0.0) AS median_daily_hours,
       am / 60 AS avg_arrival, em / 60 AS avg_exit,
       COALESCE({clock_label_sql('CAST(floor(am + 0.5) AS INTEGER)')}, 'N/A') AS avg_arrival_label,
       COALESCE({clock_label_sql('CAST(floor(em + 0.5) AS INTEGER)')}, 'N/A') AS avg_exit_label
FROM people p LEFT JOIN s USING (subscriber_id)"""


def summary_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display labels for each person's summary."""
    w = Inputs(spark, base_dir)
    return rollups.summary_labels(rollups.overall_summary(w.people, w.bounds))


def _hours_label_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN 'N/A' ELSE printf('%.2f h', round_even({x} * 100, 0) / 100) END"


SUMMARY_LABELS_SQL = f"""
SELECT subscriber_id, {_hours_label_sql('total_hours')} AS total_label,
       {_hours_label_sql('avg_daily_hours')} AS avg_label,
       {_hours_label_sql('median_daily_hours')} AS median_label,
       COALESCE(CAST(start_date AS VARCHAR), 'N/A') AS start_label,
       COALESCE(CAST(end_date AS VARCHAR), 'N/A') AS end_label
FROM ({OVERALL_SUMMARY_SQL}) o"""


def duration_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scoped worked day in every long-day and weekend category it belongs to."""
    return cat_ops.duration_categories(Inputs(spark, base_dir).bounds)


DAY_CATEGORY_CTE = f"""day_records AS (
  SELECT subscriber_id, scope, date, year, {weekday_name_sql('date')} AS weekday,
         round_even(total_hours * 100, 0) / 100 AS total_hours,
         COALESCE({clock_label_sql('first_arrival_minute')}, 'N/A') AS start_time,
         COALESCE({clock_label_sql('last_exit_minute')}, 'N/A') AS end_time, duration_ms
  FROM scoped_daily
),
day_categories AS (
  SELECT *, 'less_than_9h' AS category FROM day_records WHERE duration_ms < 32400000
  UNION ALL SELECT *, '9h_plus' FROM day_records WHERE duration_ms >= 32400000
  UNION ALL SELECT *, '10h_plus' FROM day_records WHERE duration_ms >= 36000000
  UNION ALL SELECT *, '11h_plus' FROM day_records WHERE duration_ms >= 39600000
  UNION ALL SELECT *, '12h_plus' FROM day_records WHERE duration_ms >= 43200000
  UNION ALL SELECT *, 'weekend_work' FROM day_records WHERE isodow(date) IN (6, 7)
),
category_names AS (
  SELECT * FROM (VALUES ('less_than_9h'), ('9h_plus'), ('10h_plus'), ('11h_plus'),
                        ('12h_plus'), ('weekend_work')) v(category)
)"""

DURATION_CATEGORIES_SQL = with_ctes(*REPORT_CTES, DAY_CATEGORY_CTE) + """
SELECT subscriber_id, scope, category, date, weekday, total_hours, start_time, end_time
FROM day_categories"""


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days per category for each person and scope, zero counts included."""
    w = Inputs(spark, base_dir)
    return cat_ops.category_counts(w.people, w.bounds)


CATEGORY_COUNTS_SQL = with_ctes(*REPORT_CTES, DAY_CATEGORY_CTE) + """
SELECT p.subscriber_id, p.scope, c.category, CAST(count(d.date) AS BIGINT) AS days
FROM pairs p CROSS JOIN category_names c
LEFT JOIN day_categories d
  ON d.subscriber_id = p.subscriber_id AND d.scope = p.scope AND d.category = c.category
GROUP BY ALL"""


def category_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's day records as one date-ordered list per person and scope."""
    w = Inputs(spark, base_dir)
    return cat_ops.category_lists(w.people, w.bounds)


CATEGORY_LISTS_SQL = with_ctes(*REPORT_CTES, DAY_CATEGORY_CTE) + """
SELECT p.subscriber_id, p.scope, c.category,
       COALESCE(list({'date': d.date, 'weekday': d.weekday, 'total_hours': d.total_hours,
                      'start_time': d.start_time, 'end_time': d.end_time, 'year': d.year}
                     ORDER BY d.date) FILTER (WHERE d.date IS NOT NULL), []) AS days
FROM pairs p CROSS JOIN category_names c
LEFT JOIN day_categories d
  ON d.subscriber_id = p.subscriber_id AND d.scope = p.scope AND d.category = c.category
GROUP BY ALL"""


def arrival_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed sessions per one-hour arrival bin, per person and scope."""
    w = Inputs(spark, base_dir)
    return hist_ops.arrival_histogram(w.people, w.completed)


def exit_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed sessions per one-hour exit bin, per person and scope."""
    w = Inputs(spark, base_dir)
    return hist_ops.exit_histogram(w.people, w.completed)


def _histogram_sql(minute: str) -> str:
    return with_ctes(*REPORT_CTES) + f"""
, hist_rows AS (
  SELECT subscriber_id, 'all' AS scope, {minute} AS m FROM completed_sessions WHERE {minute} IS NOT NULL
  UNION ALL
  SELECT subscriber_id, lpad(CAST(year(date) AS VARCHAR), 4, '0'), {minute}
  FROM completed_sessions WHERE date IS NOT NULL AND {minute} IS NOT NULL),
r0 AS (
  SELECT p.subscriber_id, p.scope, CAST(floor(min(h.m) / 60) AS INTEGER) AS lo0,
         CAST(ceil(max(h.m) / 60) AS INTEGER) AS hi0
  FROM pairs p LEFT JOIN hist_rows h USING (subscriber_id, scope) GROUP BY ALL),
r AS (
  SELECT subscriber_id, scope,
         CASE WHEN lo0 IS NULL THEN 0 WHEN lo0 = hi0 THEN greatest(lo0 - 1, 0) ELSE lo0 END AS lo,
         CASE WHEN hi0 IS NULL THEN 24 WHEN lo0 = hi0 THEN least(hi0 + 1, 24) ELSE hi0 END AS hi
  FROM r0),
bins AS (SELECT subscriber_id, scope, hi, unnest(range(lo, hi)) AS b FROM r)
SELECT bins.subscriber_id, bins.scope, CAST(b AS INTEGER) AS bin_start, CAST(b + 1 AS INTEGER) AS bin_end,
       CAST(count(h.m) AS BIGINT) AS sessions
FROM bins LEFT JOIN hist_rows h
  ON h.subscriber_id = bins.subscriber_id AND h.scope = bins.scope
 AND least(CAST(floor(h.m / 60) AS INTEGER), bins.hi - 1) = bins.b
GROUP BY ALL"""


ARRIVAL_HISTOGRAM_SQL = _histogram_sql("arrival_minute")
EXIT_HISTOGRAM_SQL = _histogram_sql("exit_minute")


def weekly_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours per person and ISO week, with days meeting the target."""
    return rollups.weekly_hours(Inputs(spark, base_dir).daily)


WEEKLY_HOURS_SQL = with_ctes(*REPORT_CTES) + """
SELECT subscriber_id, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS days_worked, CAST(count_if(meets_9h) AS BIGINT) AS days_met_9h,
       CAST(sum(duration_ms) AS BIGINT) AS duration_ms, CAST(sum(duration_ms) AS BIGINT) / 3600000 AS total_hours
FROM daily_hours GROUP BY ALL"""
