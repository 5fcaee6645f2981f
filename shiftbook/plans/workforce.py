"""Queries for HR and planning: absences, working-time rules, pay, session history and staffing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.operators import absences, staffing, working_time
from shiftbook.operators.records import LANDING_COLUMNS, dated_versions
from shiftbook.operators.sessions import COMPLETED_STATUS
from shiftbook.plans.inputs import Inputs
from shiftbook.plans.sql_parts import BASE_CTES, DAILY_CTES, with_ctes
from shiftbook.plans.workspace import VersionedTable, job_folder, written_once
from shiftbook.sources import tables


def latest_landing(w: Inputs):
    return w.records.agg(F.max("ingested_at")).first()[0]


def absence_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's runs of working days without any clock-in."""
    w = Inputs(spark, base_dir)
    attended = written_once(w.prepared.select("subscriber_id", "date").where("date IS NOT NULL").distinct())
    last_day = absences.last_session_date(attended, latest_landing(w))
    return absences.absence_periods(attended, w.subscribers, last_day)


# Every working day is listed here, and days without work are grouped into islands.
ABSENCE_PERIODS_SQL = with_ctes(*BASE_CTES[:2]) + """
, last_day AS (
  SELECT max(date) AS last_day FROM prepared_sessions
  WHERE date <= (SELECT CAST(max(ingested_at) AS DATE) FROM attendance_records)),
calendar AS (
  SELECT subscriber_id, CAST(unnest(generate_series(hired_on, least(COALESCE(left_on, last_day), last_day),
                                                    INTERVAL 1 DAY)) AS DATE) AS date
  FROM subscribers, last_day),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY date) AS n
  FROM calendar WHERE isodow(date) <= 5),
absent AS (
  SELECT *, n - row_number() OVER (PARTITION BY subscriber_id ORDER BY date) AS island
  FROM numbered ANTI JOIN prepared_sessions USING (subscriber_id, date))
SELECT subscriber_id, min(date) AS absent_from, max(date) AS absent_to, CAST(count(*) AS INTEGER) AS working_days
FROM absent GROUP BY subscriber_id, island"""


def working_time_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breaches of 11 hours' daily rest and of a 48-hour week on average."""
    w = Inputs(spark, base_dir)
    return working_time.working_time_breaches(w.completed, w.daily)


WORKING_TIME_BREACHES_SQL = with_ctes(*DAILY_CTES) + """
, iv AS (
  SELECT *, max(exit_ts) OVER (PARTITION BY subscriber_id ORDER BY enter_ts, exit_ts, id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM completed_sessions WHERE exit_ts > enter_ts),
numbered AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR enter_ts >= reach + INTERVAL 11 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY subscriber_id ORDER BY enter_ts, exit_ts, id ROWS UNBOUNDED PRECEDING) AS duty
  FROM iv),
duties AS (
  SELECT subscriber_id, min(enter_ts) AS s, max(exit_ts) AS e FROM numbered GROUP BY subscriber_id, duty),
weeks AS (
  SELECT subscriber_id, CAST(date_trunc('week', date) AS DATE) AS monday, sum(duration_ms) AS ms
  FROM daily_hours GROUP BY ALL),
averages AS (
  SELECT a.subscriber_id, a.monday, sum(b.ms) AS ms
  FROM weeks a JOIN weeks b ON a.subscriber_id = b.subscriber_id AND b.monday BETWEEN a.monday - 112 AND a.monday
  GROUP BY ALL)
SELECT subscriber_id, 'daily_rest' AS rule, s AS period_start, e AS period_end,
       (epoch_us(e) - epoch_us(s)) / 3600000000 AS hours
FROM duties WHERE epoch_us(e) - epoch_us(s) > 13 * 3600000000
UNION ALL
SELECT subscriber_id, 'average_week', CAST(monday - 112 AS TIMESTAMP), CAST(monday + 7 AS TIMESTAMP),
       ms / 17 / 3600000
FROM averages WHERE ms > 2937600000  -- 17 weeks of 48 hours"""


def flextime_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly balance and running account of hours against the personal daily target."""
    w = Inputs(spark, base_dir)
    return working_time.flextime_account(w.daily, w.subscribers)


FLEXTIME_ACCOUNT_SQL = with_ctes(*DAILY_CTES) + """
, days AS (
  SELECT subscriber_id, CAST(date_trunc('month', date) AS DATE) AS month,
         duration_ms - CAST(round(CASE WHEN isfinite(target_hours) THEN target_hours ELSE 9 END * 3600000) AS BIGINT) AS ms
  FROM daily_hours LEFT JOIN subscribers USING (subscriber_id)),
months AS (
  SELECT subscriber_id, month, count(*) AS days_worked, CAST(sum(ms) AS BIGINT) AS balance_ms
  FROM days GROUP BY ALL),
accounts AS (
  SELECT a.subscriber_id, a.month, CAST(sum(b.balance_ms) AS BIGINT) AS account_ms
  FROM months a JOIN months b ON a.subscriber_id = b.subscriber_id AND b.month <= a.month
  GROUP BY ALL)
SELECT m.*, account_ms, account_ms / 3600000 AS account_hours
FROM months m JOIN accounts USING (subscriber_id, month)"""


def payroll_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payable hours per person and month, with night and Sunday hours.

    Completed sessions without two times in order can't be paid; they are published as the
    table `payroll_exceptions` in the work folder.
    """
    finished = written_once(Inputs(spark, base_dir).prepared.where(F.col("status") == COMPLETED_STATUS))
    payable = F.coalesce(F.col("exit_ts") > F.col("enter_ts"), F.lit(False))
    exceptions = VersionedTable(spark, job_folder(spark, "payroll_exceptions", base_dir))
    exceptions.publish(finished.where(~payable))
    return working_time.payable_hours(finished.where(payable))


PAYROLL_HOURS_SQL = with_ctes(*BASE_CTES) + """
, reached AS (
  SELECT *, max(exit_ts) OVER (PARTITION BY subscriber_id ORDER BY enter_ts, exit_ts, id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM completed_sessions WHERE exit_ts > enter_ts),
-- what a session adds to the time that earlier ones cover
added AS (
  SELECT subscriber_id, greatest(enter_ts, COALESCE(reach, enter_ts)) AS s, exit_ts AS e
  FROM reached WHERE reach IS NULL OR exit_ts > reach),
days AS (
  SELECT *, unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) AS d FROM added),
pieces AS (
  SELECT subscriber_id, CAST(d AS DATE) AS date, epoch_us(greatest(s, d)) - epoch_us(d) AS a,
         epoch_us(least(e, d + INTERVAL 1 DAY)) - epoch_us(d) AS b
  FROM days WHERE e > d)
SELECT subscriber_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(b - a) / 3600000000 AS paid_hours,
       sum(greatest(0, least(b, 21600000000) - a) + greatest(0, b - greatest(a, 82800000000))) / 3600000000 AS night_hours,
       sum(CASE WHEN isodow(date) = 7 THEN b - a ELSE 0 END) / 3600000000 AS sunday_hours
FROM pieces GROUP BY ALL"""


def session_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session's dated versions, kept as a table that later runs bring up to date.

    A later run reads only the rows that landed since the newest period began; what it reads
    again changes nothing. Without news the new version equals the last.
    """
    records = Inputs(spark, base_dir).records.select(*LANDING_COLUMNS)
    table = VersionedTable(spark, job_folder(spark, "session_history", base_dir, tables.ATTENDANCE_RECORDS))
    run = table.latest_run()
    if run is not None:
        known = table.read(run).withColumnRenamed("valid_from", "ingested_at").select(*LANDING_COLUMNS)
        newest = known.agg(F.max("ingested_at")).first()[0]
        if newest is not None:
            records = known.unionByName(records.where(F.col("ingested_at") >= F.lit(newest)))
    return table.read(table.publish(dated_versions(records)))


SESSION_HISTORY_SQL = """
WITH moments AS (SELECT DISTINCT id, ingested_at AS moment FROM attendance_records),
valid AS (
  SELECT m.moment, r.*
  FROM moments m JOIN attendance_records r ON r.id = m.id AND r.ingested_at <= m.moment
  QUALIFY row_number() OVER (
    PARTITION BY m.id, m.moment
    ORDER BY r.updated_at DESC, r.ingested_at DESC, status DESC NULLS LAST, duration_minutes DESC NULLS LAST,
             exit_date_time DESC NULLS LAST, enter_date_time DESC NULLS LAST, subscriber_id DESC NULLS LAST,
             created_at DESC NULLS LAST, is_exact DESC NULLS LAST, work_description DESC NULLS LAST) = 1),
texts AS (
  SELECT *, CAST(row(subscriber_id, enter_date_time, exit_date_time, duration_minutes, work_description,
                     status, is_exact, created_at, updated_at) AS VARCHAR) AS fields
  FROM valid),
changed AS (
  SELECT * FROM texts
  QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY id ORDER BY moment))
SELECT id, subscriber_id, enter_date_time, exit_date_time, duration_minutes, work_description, status, is_exact,
       created_at, updated_at, moment AS valid_from, lead(moment) OVER (PARTITION BY id ORDER BY moment) AS valid_to
FROM changed"""


def staffing_inputs(w: Inputs):
    """Completed sessions with both times, people's sites, and the last day with sessions."""
    sessions = written_once(w.completed.select("id", "subscriber_id", "date", "enter_ts", "exit_ts"))
    last_day = absences.last_session_date(sessions, latest_landing(w))
    return sessions, staffing.person_sites(w.subscribers, w.teams), last_day


def site_staffing_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """People expected at each site in every hour of the week after the last full one.

    Fails when no session has a usable date, as there is no week to forecast then.
    """
    sessions, sites, last_day = staffing_inputs(Inputs(spark, base_dir))
    if last_day is None:
        raise ValueError("no completed sessions to forecast from")
    return staffing.staffing_forecast(sessions, sites, last_day)
