"""Streaming and incremental jobs over the table folder, run to the end of the input.

Each runner streams its table from `base_dir` and keeps checkpoints and outputs in a
folder of the shared work area that is stable for that table folder, so calling it again
resumes from its checkpoint instead of reprocessing (and returns the same table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.plans.core import CURRENT_RECORDS_SQL, DAILY_HOURS_SQL
from shiftbook.plans.exports import EXPORT_PAGES_SCAN_SQL
from shiftbook.plans.inputs import Inputs
from shiftbook.plans.sql_parts import BASE_CTES, parse_wall_sql, with_ctes
from shiftbook.plans.workspace import job_folder
from shiftbook.sources import tables
from shiftbook.streaming import jobs
from shiftbook.streaming.incremental import DailyState, increment_cuts, refresh_from_landing


def _records_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.read_stream(
        spark, tables.stream_path(base_dir, tables.ATTENDANCE_RECORDS), tables.LANDING_SCHEMA_DDL
    )


def streaming_records_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-session table kept up to date from the landing stream."""
    root = job_folder(spark, "stream_current_sessions", base_dir, "attendance_records")
    return jobs.streaming_records_upsert(_records_stream(spark, base_dir), root)


def streaming_daily_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily hours maintained as record versions land, superseded versions retracted."""
    root = job_folder(spark, "stream_daily_hours", base_dir, "attendance_records")
    return jobs.streaming_daily_hours(_records_stream(spark, base_dir), root)


def streaming_open_session_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions left open 16 hours or more as of the end of the landing stream."""
    root = job_folder(spark, "stream_open_alerts", base_dir, "attendance_records")
    return jobs.streaming_open_session_alerts(_records_stream(spark, base_dir), root)


def streaming_late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record versions that landed more than seven days after their session ended."""
    root = job_folder(spark, "stream_late_records", base_dir, "attendance_records")
    return jobs.streaming_late_records(_records_stream(spark, base_dir), root)


def streaming_page_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export pages ingested as fetched: record rows out, malformed pages quarantined."""
    root = job_folder(spark, "stream_page_ingest", base_dir, "export_pages")
    pages = jobs.read_stream(
        spark, tables.stream_path(base_dir, tables.EXPORT_PAGES), tables.EXPORT_PAGES_SCHEMA_DDL
    )
    records, _quarantine = jobs.streaming_page_ingest(pages, root)
    return records


def streaming_monthly_hours_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly hours per person from the landing stream, finalised by an event-time watermark."""
    root = job_folder(spark, "stream_monthly_hours", base_dir, "attendance_records")
    return jobs.streaming_monthly_hours_watermark(_records_stream(spark, base_dir), root)


def streaming_review_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest review verdict per session, kept as reviews stream in."""
    root = job_folder(spark, "stream_review_verdicts", base_dir, "session_reviews")
    reviews = jobs.read_stream(
        spark, tables.stream_path(base_dir, tables.SESSION_REVIEWS), tables.REVIEWS_SCHEMA_DDL
    )
    return jobs.streaming_review_verdicts(reviews, root)


def ingest_rate_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing volume per hour of ingestion time, from the landing stream."""
    root = job_folder(spark, "stream_ingest_rate", base_dir, "attendance_records")
    return jobs.ingest_rate_hourly(_records_stream(spark, base_dir), root)


def incremental_report_refresh(spark: SparkSession, base_dir: str, parts: int = 3) -> DataFrame:
    """Refresh the daily table increment by increment and return it after the last one.

    The landing table is cut into `parts` increments by ingested_at; each refresh folds
    in the rows newer than the state's watermark and rewrites only the person-days they
    touch. A last refresh with no new rows changes nothing.
    """
    records = Inputs(spark, base_dir).records
    state = DailyState(spark, job_folder(spark, "incremental_daily", base_dir, "attendance_records"))
    for cut in increment_cuts(records, parts):
        bound = F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")
        refresh_from_landing(state, records.where(F.col("ingested_at") <= bound))
    refresh_from_landing(state, records)
    refresh_from_landing(state, records)
    return state.daily()


# Reference SQL (DuckDB) for the streams whose final result is fixed: the whole input
# processed once, whatever the batching.

STREAMING_OPEN_SESSION_ALERTS_SQL = (
    with_ctes(*BASE_CTES[:2])
    + """
SELECT * FROM (
  SELECT id, subscriber_id, enter_ts,
         (epoch_us((SELECT max(ingested_at) FROM attendance_records)) - epoch_us(enter_ts)) / 3600000000.0
           AS open_hours
  FROM prepared_sessions WHERE status = 'started' AND enter_ts IS NOT NULL) x
WHERE open_hours >= 16"""
)

STREAMING_LATE_RECORDS_SQL = f"""
SELECT id, subscriber_id, updated_at, ingested_at, lateness_us / 3600000000.0 AS lateness_hours
FROM (
  SELECT *, epoch_us(ingested_at) - epoch_us(COALESCE(exit_ts, enter_ts)) AS lateness_us
  FROM (SELECT *, {parse_wall_sql('enter_date_time')} AS enter_ts,
               {parse_wall_sql('exit_date_time')} AS exit_ts
        FROM (SELECT DISTINCT * FROM attendance_records) d) p
  WHERE COALESCE(exit_ts, enter_ts) IS NOT NULL) x
WHERE lateness_us > 604800000000"""

STREAMING_REVIEW_VERDICTS_SQL = """
SELECT record_id, lower(trim(arg_max(verdict, (reviewed_at, review_id)))) AS verdict,
       CAST(count(*) AS BIGINT) AS reviews, max(reviewed_at) AS last_reviewed_at
FROM session_reviews GROUP BY record_id"""

INGEST_RATE_HOURLY_SQL = f"""
SELECT date_trunc('hour', ingested_at) AS window_start, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT id) AS BIGINT) AS ids, CAST(count(DISTINCT subscriber_id) AS BIGINT) AS people,
       CAST(count_if(COALESCE(epoch_us(date_trunc('hour', ingested_at)) - epoch_us(enter_ts) > 604800000000, false))
            AS BIGINT) AS late_rows
FROM (SELECT *, {parse_wall_sql('enter_date_time')} AS enter_ts FROM attendance_records) r
GROUP BY 1"""

# After the whole stream, these equal their batch counterparts.
STREAMING_RECORDS_UPSERT_SQL = CURRENT_RECORDS_SQL
STREAMING_DAILY_HOURS_SQL = DAILY_HOURS_SQL
INCREMENTAL_REPORT_REFRESH_SQL = DAILY_HOURS_SQL
STREAMING_PAGE_INGEST_SQL = EXPORT_PAGES_SCAN_SQL
