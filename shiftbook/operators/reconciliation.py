"""Compare landed sessions with the source's exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.operators.joins import lookup_join
from shiftbook.operators.records import SESSION_SOURCE_FIELDS, current_records
from shiftbook.operators.sessions import with_session_columns

COMPARED = ["duration_ms", "enter_ts", "exit_ts", "status", "subscriber_id"]
TO_RELOAD = ["missing", "stale"]


def compare_with_exports(records: DataFrame, exported: DataFrame) -> DataFrame:
    """One row per exported session: how its current landed version relates to it.

    `exported` has one record per id. state is "missing" when the id never landed, else
    "stale", "level" or "ahead" by updated_at (as text, a null being oldest). `changed` names
    the typed values that differ, so two spellings of one time are no change; it is null for
    missing sessions. duration_change_ms is the exported duration minus the landed one.
    `exported` keeps the exported record, for reloading.
    """
    # Only landed versions of exported ids are reduced to current ones.
    landed = lookup_join(records, exported.select("id"), "id", "left_semi")
    current = current_records(landed, payload=["updated_at", *SESSION_SOURCE_FIELDS])
    here = with_session_columns(current).select(
        "id", F.struct(*COMPARED, "updated_at").alias("here")
    )
    there = with_session_columns(exported).select(
        "id", F.struct(*COMPARED, "updated_at").alias("there"), F.struct(*exported.columns).alias("exported")
    )
    ours, theirs = F.col("here.updated_at"), F.col("there.updated_at")
    state = (
        F.when(F.col("here").isNull(), "missing")
        .when(ours.eqNullSafe(theirs), "level")
        .when(ours.isNull() | (ours < theirs), "stale")
        .otherwise("ahead")
    )
    differing = (
        F.when(~F.col(f"here.{name}").eqNullSafe(F.col(f"there.{name}")), name) for name in COMPARED
    )
    return there.join(here, "id", "left").select(
        "id",
        F.col("there.subscriber_id").alias("subscriber_id"),
        state.alias("state"),
        F.when(F.col("here").isNotNull(), F.array_compact(F.array(*differing))).alias("changed"),
        (F.col("there.duration_ms") - F.col("here.duration_ms")).alias("duration_change_ms"),
        "exported",
    )


def sessions_to_reload(compared: DataFrame) -> DataFrame:
    """The exported records of sessions that are missing or outdated here."""
    return compared.where(F.col("state").isin(TO_RELOAD)).select("exported.*")
