"""Typed sessions: parse clock texts and durations, and keep the sessions that count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.parsing import (
    elapsed_ms,
    minute_of_day,
    minutes_text_to_ms,
    wall_time,
)

COMPLETED_STATUS = "completed"
STARTED_STATUS = "started"

SESSION_COLUMNS = [
    "id",
    "subscriber_id",
    "status",
    "enter_ts",
    "exit_ts",
    "duration_ms",
    "date",
    "arrival_minute",
    "exit_minute",
]


def with_session_columns(current: DataFrame) -> DataFrame:
    """Add the typed session columns to a frame of source records, keeping its columns.

    duration_ms is the supplied minutes when they are a finite plain number (a supplied
    value always wins, negatives included), else exit - enter when both times parse.
    """
    parsed = current.withColumns(
        {
            "enter_ts": wall_time("enter_date_time"),
            "exit_ts": wall_time("exit_date_time"),
            "_supplied_ms": minutes_text_to_ms("duration_minutes"),
        }
    )
    return parsed.withColumns(
        {
            "duration_ms": F.coalesce("_supplied_ms", elapsed_ms("enter_ts", "exit_ts")),
            "date": F.to_date("enter_ts"),
            "arrival_minute": minute_of_day("enter_ts"),
            "exit_minute": minute_of_day("exit_ts"),
        }
    ).drop("_supplied_ms")


def prepare_sessions(current: DataFrame) -> DataFrame:
    """Typed and derived columns for each current record."""
    return with_session_columns(current).select(*SESSION_COLUMNS)


def is_completed(status: str = COMPLETED_STATUS) -> Column:
    """Whether a prepared session has status exactly `status` and a known duration."""
    return (F.col("status") == F.lit(status)) & F.col("duration_ms").isNotNull()


def completed_sessions(prepared: DataFrame, status: str = COMPLETED_STATUS) -> DataFrame:
    """Sessions with status exactly `status` (case and blanks matter) and a known duration.

    Rows without a valid enter time stay: they still count in the all-years exit histogram.
    """
    return prepared.where(is_completed(status))


def dated(sessions: DataFrame) -> DataFrame:
    """Sessions that have an enter date, the ones that can be booked on a day."""
    return sessions.where(F.col("date").isNotNull())
