"""Quality, team, trend and review queries over the daily series and current sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.functions.parsing import PLAIN_NUMBER_PATTERN
from shiftbook.operators import quality, records, reviews, rollups, teams, trends
from shiftbook.plans.inputs import Inputs
from shiftbook.plans.workspace import VersionedTable, job_folder
from shiftbook.plans.sql_parts import (
    BASE_CTES,
    DAILY_CTES,
    elapsed_ms_sql,
    minutes_ms_sql,
    parse_wall_sql,
    with_ctes,
)

# ---------------------------------------------------------------- data quality


def record_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issue codes of each current record that has at least one.

    Flagged records, whole and with their issues, are written to a quarantine table (a new
    committed version per run); the returned rows are read back from it.
    """
    w = Inputs(spark, base_dir)
    flagged = quality.record_validation(w.current_core, w.subscribers)
    quarantined = w.current.join(flagged.select("id", "issues"), "id")
    table = VersionedTable(spark, job_folder(spark, "record_quarantine", base_dir))
    run = table.publish(quarantined)
    return table.read(run).select("id", "subscriber_id", "issues")


RECORD_VALIDATION_CTE = f"""record_validation AS (
  SELECT id, subscriber_id, issues FROM (
    SELECT c.id, c.subscriber_id, list_sort(list_filter([
      CASE WHEN c.enter_date_time IS NOT NULL AND p.enter_ts IS NULL THEN 'bad_enter' END,
      CASE WHEN c.enter_date_time IS NULL THEN 'no_enter' END,
      CASE WHEN c.duration_minutes IS NOT NULL
            AND NOT regexp_matches(trim(c.duration_minutes, ' '), '{PLAIN_NUMBER_PATTERN}')
           THEN 'bad_duration' END,
      CASE WHEN c.status IS NULL OR c.status NOT IN ('started', 'completed') THEN 'odd_status' END,
      CASE WHEN c.status = 'completed' AND p.exit_ts IS NULL THEN 'no_exit_completed' END,
      CASE WHEN p.exit_ts < p.enter_ts THEN 'exit_before_enter' END,
      CASE WHEN p.duration_ms > 86400000 THEN 'over_24h' END,
      CASE WHEN s.k IS NULL THEN 'unknown_subscriber' END], lambda x: x IS NOT NULL)) AS issues
    FROM current_records c JOIN prepared_sessions p USING (id)
    LEFT JOIN (SELECT DISTINCT subscriber_id AS k FROM subscribers) s ON s.k = c.subscriber_id) v
  WHERE len(issues) > 0
)"""

RECORD_VALIDATION_SQL = with_ctes(*BASE_CTES[:2], RECORD_VALIDATION_CTE) + """
SELECT * FROM record_validation"""


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and people affected by each issue, plus repeated landing rows."""
    w = Inputs(spark, base_dir)
    return quality.data_quality_report(
        quality.record_validation(w.current_core, w.subscribers), w.records
    )


LANDING_VERSIONS_CTE = """landing_versions AS (
  SELECT id, subscriber_id, enter_date_time, exit_date_time, duration_minutes, work_description,
         status, is_exact, created_at, updated_at, ingested_at, count(*) AS copies
  FROM attendance_records GROUP BY ALL
)"""

DATA_QUALITY_REPORT_SQL = with_ctes(*BASE_CTES[:2], RECORD_VALIDATION_CTE, LANDING_VERSIONS_CTE) + """
, multi AS (
  SELECT * FROM landing_versions WHERE id IN (SELECT id FROM landing_versions GROUP BY id HAVING count(*) >= 2))
SELECT * FROM (
  SELECT issue, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT subscriber_id) AS BIGINT) AS people
  FROM record_validation, unnest(issues) t(issue) GROUP BY issue
  UNION ALL
  SELECT 'exact_repeat', CAST(sum(copies - 1) AS BIGINT),
         CAST(count(DISTINCT CASE WHEN copies > 1 THEN subscriber_id END) AS BIGINT)
  FROM landing_versions
  UNION ALL
  SELECT 'multi_version', CAST(count(DISTINCT id) AS BIGINT), CAST(count(DISTINCT subscriber_id) AS BIGINT)
  FROM multi) r
WHERE records > 0"""


def version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id landed more than once: copies, distinct versions, statuses and landing span."""
    return records.version_history(Inputs(spark, base_dir).records)


VERSION_HISTORY_SQL = with_ctes(LANDING_VERSIONS_CTE) + """
SELECT id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
       COALESCE(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), []) AS statuses,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM landing_versions GROUP BY id HAVING sum(copies) >= 2"""


def orphan_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriber ids that clock sessions but are missing from the people table."""
    w = Inputs(spark, base_dir)
    return quality.orphan_subscribers(w.prepared, w.subscribers)


ORPHAN_SUBSCRIBERS_SQL = with_ctes(*BASE_CTES[:2]) + """
SELECT subscriber_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count_if(status = 'completed' AND duration_ms IS NOT NULL) AS BIGINT) AS completed,
       COALESCE(sum(duration_ms) FILTER (WHERE status = 'completed' AND duration_ms IS NOT NULL), 0)
         / 3600000 AS total_hours
FROM prepared_sessions p
WHERE NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.subscriber_id = p.subscriber_id)
GROUP BY subscriber_id"""


def sessions_outside_employment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed sessions dated before hire or after leaving."""
    w = Inputs(spark, base_dir)
    return quality.sessions_outside_employment(w.completed, w.subscribers)


SESSIONS_OUTSIDE_EMPLOYMENT_SQL = with_ctes(*BASE_CTES) + """
SELECT * FROM (
  SELECT c.id, c.subscriber_id, c.date,
         CASE WHEN c.date < s.hired_on THEN 'before_hire'
              WHEN s.left_on IS NOT NULL AND c.date > s.left_on THEN 'after_leaving' END AS side,
         c.duration_ms
  FROM completed_sessions c JOIN subscribers s USING (subscriber_id)
  WHERE c.date IS NOT NULL) x
WHERE side IS NOT NULL"""


def missing_exit_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person: how often completed sessions lack an exit, and open sessions."""
    return quality.missing_exit_rate(Inputs(spark, base_dir).prepared)


MISSING_EXIT_RATE_SQL = with_ctes(*BASE_CTES[:2]) + """
SELECT subscriber_id, CAST(completed AS BIGINT) AS completed, CAST(no_exit AS BIGINT) AS no_exit,
       CASE WHEN completed = 0 THEN NULL ELSE no_exit / completed END AS no_exit_share,
       CAST(open AS BIGINT) AS open
FROM (SELECT subscriber_id,
             count_if(status = 'completed' AND duration_ms IS NOT NULL) AS completed,
             count_if(status = 'completed' AND duration_ms IS NOT NULL AND exit_ts IS NULL) AS no_exit,
             count_if(status = 'started') AS open
      FROM prepared_sessions GROUP BY subscriber_id) x"""


def open_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions still open in their current version, with hours open as of the last landing."""
    w = Inputs(spark, base_dir)
    return quality.open_sessions(w.prepared, w.records)


OPEN_SESSIONS_SQL = with_ctes(*BASE_CTES[:2]) + """
SELECT id, subscriber_id, enter_ts,
       (epoch_us((SELECT max(ingested_at) FROM attendance_records)) - epoch_us(enter_ts)) / 3600000000.0
         AS open_hours
FROM prepared_sessions WHERE status = 'started'"""


def overnight_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed sessions ending on a later calendar date than they start."""
    return quality.overnight_sessions(Inputs(spark, base_dir).completed)


OVERNIGHT_SESSIONS_SQL = with_ctes(*BASE_CTES) + """
SELECT id, subscriber_id, enter_ts, exit_ts,
       CAST(CAST(exit_ts AS DATE) - CAST(enter_ts AS DATE) AS INTEGER) AS days_spanned, duration_ms
FROM completed_sessions
WHERE enter_ts IS NOT NULL AND exit_ts IS NOT NULL AND CAST(exit_ts AS DATE) > CAST(enter_ts AS DATE)"""

# ---------------------------------------------------------------- teams

TEAM_CTE = """team_days AS (
  SELECT d.*, CAST(s.team_id AS BIGINT) AS team_id
  FROM daily_hours d LEFT JOIN subscribers s USING (subscriber_id)
)"""


def team_daily_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours per team and day, with headcount and people reaching the target."""
    w = Inputs(spark, base_dir)
    return teams.team_daily_hours(w.daily, w.subscribers)


TEAM_DAILY_HOURS_SQL = with_ctes(*DAILY_CTES, TEAM_CTE) + """
SELECT team_id, date, CAST(count(DISTINCT subscriber_id) AS BIGINT) AS people,
       CAST(count_if(meets_9h) AS BIGINT) AS people_met_9h,
       CAST(sum(duration_ms) AS BIGINT) AS duration_ms, CAST(sum(duration_ms) AS BIGINT) / 3600000 AS total_hours
FROM team_days GROUP BY team_id, date"""


def team_monthly_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly hours, person-days, attainment and mean day length per team."""
    w = Inputs(spark, base_dir)
    return teams.team_monthly_hours(w.daily, w.subscribers)


TEAM_MONTHLY_HOURS_SQL = with_ctes(*DAILY_CTES, TEAM_CTE) + """
SELECT team_id, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(count(DISTINCT subscriber_id) AS BIGINT) AS people, CAST(count(*) AS BIGINT) AS days_worked,
       CAST(count_if(meets_9h) AS BIGINT) AS days_met_9h,
       CAST(sum(duration_ms) AS BIGINT) / 3600000 AS total_hours,
       CAST(sum(duration_ms) AS BIGINT) / 3600000 / count(*) AS avg_daily_hours
FROM team_days GROUP BY ALL"""


def weekend_share_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team and year, the share of person-days on a weekend."""
    w = Inputs(spark, base_dir)
    return teams.weekend_share_by_team(w.daily, w.subscribers)


WEEKEND_SHARE_BY_TEAM_SQL = with_ctes(*DAILY_CTES, TEAM_CTE) + """
SELECT team_id, year, CAST(count(*) AS BIGINT) AS days_worked,
       CAST(count_if(isodow(date) IN (6, 7)) AS BIGINT) AS weekend_days,
       count_if(isodow(date) IN (6, 7)) / count(*) AS weekend_share,
       COALESCE(sum(duration_ms) FILTER (WHERE isodow(date) IN (6, 7)), 0) / 3600000 AS weekend_hours
FROM team_days GROUP BY team_id, year"""


def personal_target_attainment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person and year, days reaching the person's own daily target."""
    w = Inputs(spark, base_dir)
    return teams.personal_target_attainment(w.daily, w.subscribers)


PERSONAL_TARGET_ATTAINMENT_SQL = with_ctes(*DAILY_CTES) + """
SELECT subscriber_id, year, target_hours, CAST(count(*) AS BIGINT) AS days_worked,
       CAST(count_if(duration_ms >= round(target_hours * 3600000)) AS BIGINT) AS days_met_target,
       count_if(duration_ms >= round(target_hours * 3600000)) / count(*) AS rate
FROM (SELECT d.*, COALESCE(CAST(s.target_hours AS DOUBLE), 9.0) AS target_hours
      FROM daily_hours d LEFT JOIN subscribers s USING (subscriber_id)) x
GROUP BY subscriber_id, year, target_hours"""


def team_tree_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly hours per team including every team below it."""
    w = Inputs(spark, base_dir)
    return teams.team_tree_hours(w.daily, w.subscribers, w.teams)


TEAM_TREE_HOURS_SQL = """
WITH RECURSIVE anc(team_id, ancestor_id) AS (
  SELECT CAST(team_id AS BIGINT), CAST(team_id AS BIGINT) FROM teams
  UNION
  SELECT a.team_id, CAST(t.parent_team_id AS BIGINT)
  FROM anc a JOIN teams t ON t.team_id = a.ancestor_id
  WHERE t.parent_team_id IS NOT NULL AND t.parent_team_id IN (SELECT team_id FROM teams)
),
""" + ",\n".join((*DAILY_CTES, TEAM_CTE)) + """
SELECT a.ancestor_id AS team_id, d.year, CAST(count(DISTINCT d.subscriber_id) AS BIGINT) AS people,
       CAST(sum(d.duration_ms) AS BIGINT) / 3600000 AS total_hours
FROM team_days d JOIN anc a ON a.team_id = d.team_id
GROUP BY a.ancestor_id, d.year"""


def daily_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workforce totals per calendar day."""
    return trends.daily_headcount(Inputs(spark, base_dir).daily)


DAILY_HEADCOUNT_SQL = with_ctes(*DAILY_CTES) + """
SELECT date, CAST(count(DISTINCT subscriber_id) AS BIGINT) AS people,
       CAST(count_if(meets_9h) AS BIGINT) AS people_met_9h, CAST(sum(sessions) AS BIGINT) AS sessions,
       CAST(sum(duration_ms) AS BIGINT) / 3600000 AS total_hours
FROM daily_hours GROUP BY date"""

# ---------------------------------------------------------------- trends


def target_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's longest run of consecutive days reaching the target."""
    return trends.target_streaks(Inputs(spark, base_dir).daily)


TARGET_STREAKS_SQL = with_ctes(*DAILY_CTES) + """
, islands AS (
  SELECT subscriber_id, count(*) AS len, min(date) AS s, max(date) AS e
  FROM (SELECT subscriber_id, date,
               date - CAST(row_number() OVER (PARTITION BY subscriber_id ORDER BY date) AS INTEGER) AS grp
        FROM daily_hours WHERE meets_9h) x
  GROUP BY subscriber_id, grp),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY len DESC, s) AS rn
                 FROM islands) y WHERE rn = 1)
SELECT p.subscriber_id, CAST(COALESCE(b.len, 0) AS INTEGER) AS longest_streak,
       b.s AS streak_start, b.e AS streak_end
FROM (SELECT DISTINCT subscriber_id FROM daily_hours) p LEFT JOIN best b USING (subscriber_id)"""


def rolling_28_day_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per worked day, the person's totals over the trailing 28 calendar days."""
    return trends.rolling_28_day_hours(Inputs(spark, base_dir).daily)


ROLLING_28_DAY_HOURS_SQL = with_ctes(*DAILY_CTES) + """
SELECT a.subscriber_id, a.date, CAST(count(*) AS INTEGER) AS window_days,
       CAST(sum(b.duration_ms) AS BIGINT) AS window_ms,
       CAST(sum(b.duration_ms) AS BIGINT) / 3600000 AS window_hours
FROM daily_hours a JOIN daily_hours b
  ON a.subscriber_id = b.subscriber_id AND b.date BETWEEN a.date - 27 AND a.date
GROUP BY a.subscriber_id, a.date"""


def month_over_month_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly hours next to the previous calendar month's hours and the change."""
    monthly = rollups.monthly_hours(Inputs(spark, base_dir).daily)
    return trends.month_over_month_change(monthly.where(F.col("scope") == "all"))


MONTH_OVER_MONTH_CHANGE_SQL = with_ctes(*DAILY_CTES) + """
, m AS (SELECT subscriber_id, CAST(date_trunc('month', date) AS DATE) AS month,
               CAST(sum(duration_ms) AS BIGINT) / 3600000 AS total_hours
        FROM daily_hours GROUP BY ALL)
SELECT a.subscriber_id, a.month, a.total_hours, b.total_hours AS prev_month_hours,
       a.total_hours - b.total_hours AS change_hours
FROM m a LEFT JOIN m b
  ON a.subscriber_id = b.subscriber_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""


def monthly_overtime_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten people with the most overtime in each month."""
    return trends.monthly_overtime_top10(Inputs(spark, base_dir).daily)


MONTHLY_OVERTIME_TOP10_SQL = with_ctes(*DAILY_CTES) + """
, o AS (SELECT subscriber_id, CAST(date_trunc('month', date) AS DATE) AS month,
               CAST(sum(greatest(duration_ms - 32400000, 0)) AS BIGINT) AS overtime_ms
        FROM daily_hours GROUP BY ALL)
SELECT month, CAST(rank AS INTEGER) AS rank, subscriber_id, overtime_ms, overtime_ms / 3600000 AS overtime_hours
FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY overtime_ms DESC, subscriber_id) AS rank FROM o) x
WHERE rank <= 10"""


def late_arrival_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person and month, worked days whose first arrival is after 10:00."""
    return trends.late_arrival_days(Inputs(spark, base_dir).bounds)


LATE_ARRIVAL_DAYS_SQL = with_ctes(*DAILY_CTES) + """
SELECT subscriber_id, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS days_worked,
       CAST(count_if(first_arrival_minute > 600) AS BIGINT) AS late_days,
       count_if(first_arrival_minute > 600) / count(*) AS late_share
FROM daily_bounds GROUP BY ALL"""

# ---------------------------------------------------------------- reviews

LATEST_VERDICT_CTE = """latest_verdicts AS (
  SELECT record_id, lower(trim(arg_max(verdict, (reviewed_at, review_id)))) AS verdict,
         CAST(count(*) AS BIGINT) AS reviews, max(reviewed_at) AS last_reviewed_at
  FROM session_reviews GROUP BY record_id
)"""


def review_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reviewed session: final verdict, number of reviews and session facts."""
    w = Inputs(spark, base_dir)
    return reviews.review_outcomes(w.reviews, w.prepared)


REVIEW_OUTCOMES_SQL = with_ctes(*BASE_CTES[:2], LATEST_VERDICT_CTE) + """
SELECT v.record_id, v.verdict, v.reviews, p.subscriber_id, p.status, p.duration_ms
FROM latest_verdicts v LEFT JOIN prepared_sessions p ON p.id = v.record_id"""


def approved_daily_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily hours counting only sessions not rejected in review."""
    w = Inputs(spark, base_dir)
    return reviews.approved_daily_hours(w.completed, w.reviews)


APPROVED_DAILY_HOURS_SQL = with_ctes(*BASE_CTES, LATEST_VERDICT_CTE) + """
SELECT * FROM (
  SELECT c.subscriber_id, c.date,
         CAST(count_if(COALESCE(v.verdict, '') <> 'rejected') AS BIGINT) AS sessions,
         CAST(count_if(COALESCE(v.verdict = 'rejected', false)) AS BIGINT) AS rejected,
         CAST(sum(c.duration_ms) FILTER (WHERE COALESCE(v.verdict, '') <> 'rejected') AS BIGINT) AS duration_ms,
         CAST(sum(c.duration_ms) FILTER (WHERE COALESCE(v.verdict, '') <> 'rejected') AS BIGINT) / 3600000 AS total_hours,
         sum(c.duration_ms) FILTER (WHERE COALESCE(v.verdict, '') <> 'rejected') >= 32400000 AS meets_9h
  FROM completed_sessions c LEFT JOIN latest_verdicts v ON v.record_id = c.id
  WHERE c.date IS NOT NULL GROUP BY c.subscriber_id, c.date) x
WHERE sessions > 0"""


def review_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reviewer: how long after a session's end its reviews come."""
    w = Inputs(spark, base_dir)
    return reviews.review_turnaround(w.reviews, w.prepared)


def site_daily_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours and headcount per site (trimmed, lower-cased) and day, for facility planning."""
    w = Inputs(spark, base_dir)
    return teams.site_daily_hours(w.daily, w.subscribers, w.teams)


SITE_DAILY_HOURS_SQL = with_ctes(*DAILY_CTES, TEAM_CTE) + """
SELECT lower(trim(t.site)) AS site, d.date, CAST(count(*) AS BIGINT) AS people,
       CAST(count_if(d.meets_9h) AS BIGINT) AS people_met_9h,
       CAST(sum(d.duration_ms) AS BIGINT) AS duration_ms,
       CAST(sum(d.duration_ms) AS BIGINT) / 3600000 AS total_hours
FROM team_days d LEFT JOIN teams t ON CAST(t.team_id AS BIGINT) = d.team_id
GROUP BY 1, 2"""


def team_overtime_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team and month, overtime above each person's own daily target."""
    w = Inputs(spark, base_dir)
    return teams.team_overtime_monthly(w.daily, w.subscribers)


TEAM_OVERTIME_MONTHLY_SQL = with_ctes(*DAILY_CTES) + """
, per_person AS (
  SELECT CAST(s.team_id AS BIGINT) AS team_id, CAST(date_trunc('month', d.date) AS DATE) AS month,
         d.subscriber_id,
         sum(greatest(d.duration_ms - round(COALESCE(CAST(s.target_hours AS DOUBLE), 9.0) * 3600000), 0.0)) AS overtime_ms
  FROM daily_hours d LEFT JOIN subscribers s USING (subscriber_id)
  GROUP BY ALL)
SELECT team_id, month, CAST(count(*) AS BIGINT) AS people,
       CAST(count_if(overtime_ms > 0) AS BIGINT) AS people_with_overtime,
       count_if(overtime_ms > 0) / count(*) AS overtime_share,
       sum(overtime_ms) / 3600000 AS overtime_hours
FROM per_person GROUP BY team_id, month"""


def late_corrections_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person and month, hours as reported a week after the month closed versus now."""
    return quality.late_corrections_impact(Inputs(spark, base_dir).records)


LATE_CORRECTIONS_IMPACT_SQL = with_ctes(*BASE_CTES[:2]) + f"""
, keyed AS (
  SELECT id, subscriber_id, CAST(date_trunc('month', date) AS DATE) AS month,
         CASE WHEN status = 'completed' AND duration_ms IS NOT NULL THEN duration_ms END AS ms_now,
         CAST(CAST(date_trunc('month', date) AS DATE) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP) AS cutoff
  FROM prepared_sessions WHERE date IS NOT NULL),
reported_versions AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (
             PARTITION BY a.id ORDER BY a.updated_at DESC, a.ingested_at DESC, a.status DESC NULLS LAST,
             a.duration_minutes DESC NULLS LAST, a.exit_date_time DESC NULLS LAST,
             a.enter_date_time DESC NULLS LAST, a.subscriber_id DESC NULLS LAST) AS rn
    FROM attendance_records a JOIN keyed k ON k.id = a.id
    WHERE a.ingested_at < k.cutoff) x
  WHERE rn = 1),
reported_typed AS (
  SELECT id, status, enter_ts,
         COALESCE(supplied_ms, CASE WHEN enter_ts IS NOT NULL AND exit_ts IS NOT NULL
                                    THEN {elapsed_ms_sql('enter_ts', 'exit_ts')} END) AS duration_ms
  FROM (SELECT id, status, {parse_wall_sql('enter_date_time')} AS enter_ts,
               {parse_wall_sql('exit_date_time')} AS exit_ts,
               {minutes_ms_sql('duration_minutes')} AS supplied_ms
        FROM reported_versions) p),
joined AS (
  SELECT k.subscriber_id, k.month, k.ms_now,
         CASE WHEN t.status = 'completed' AND t.duration_ms IS NOT NULL
               AND CAST(date_trunc('month', CAST(t.enter_ts AS DATE)) AS DATE) = k.month
              THEN t.duration_ms END AS ms_then
  FROM keyed k LEFT JOIN reported_typed t USING (id))
SELECT subscriber_id, month,
       COALESCE(sum(ms_then), 0) / 3600000 AS hours_reported,
       COALESCE(sum(ms_now), 0) / 3600000 AS hours_now,
       (COALESCE(sum(ms_now), 0) - COALESCE(sum(ms_then), 0)) / 3600000 AS change_hours,
       CAST(count(*) FILTER (WHERE ms_now IS DISTINCT FROM ms_then) AS BIGINT) AS changed_sessions
FROM joined GROUP BY subscriber_id, month"""
