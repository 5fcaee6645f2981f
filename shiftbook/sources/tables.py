"""Readers for the attendance tables.

Each table is a Parquet dataset `<base_dir>/<name>.parquet`. Readers return plain
DataFrames, so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ATTENDANCE_RECORDS = "attendance_records"
EXPORT_PAGES = "export_pages"
SUBSCRIBERS = "subscribers"
TEAMS = "teams"
SESSION_REVIEWS = "session_reviews"

# The ten fields of a source record, in export order.
RECORD_FIELDS = [
    "id",
    "subscriber_id",
    "enter_date_time",
    "exit_date_time",
    "duration_minutes",
    "work_description",
    "status",
    "is_exact",
    "created_at",
    "updated_at",
]

RECORD_SCHEMA_DDL = (
    "id BIGINT, subscriber_id STRING, enter_date_time STRING, exit_date_time STRING, "
    "duration_minutes STRING, work_description STRING, status STRING, is_exact STRING, "
    "created_at STRING, updated_at STRING"
)
LANDING_SCHEMA_DDL = RECORD_SCHEMA_DDL + ", ingested_at TIMESTAMP_NTZ"
EXPORT_PAGES_SCHEMA_DDL = (
    "page_id BIGINT, subscriber_id STRING, page_no INT, fetched_at TIMESTAMP_NTZ, body STRING"
)
REVIEWS_SCHEMA_DDL = (
    "review_id BIGINT, record_id BIGINT, reviewer_id STRING, reviewed_at TIMESTAMP_NTZ, "
    "verdict STRING, reason STRING"
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def attendance_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ATTENDANCE_RECORDS)


def export_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EXPORT_PAGES)


def subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SUBSCRIBERS)


def teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TEAMS)


def session_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SESSION_REVIEWS)


def stream_path(base_dir: str, name: str) -> str:
    """Path that a file stream source accepts for a table stored as one file or a folder.

    A file stream source needs a directory or a glob; bracketing the last letter turns a
    single-file table into a glob that matches exactly that file (or folder).
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
