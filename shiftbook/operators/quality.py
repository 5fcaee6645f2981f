"""Data-quality checks on current records and sessions.

All checks are single-pass projections or aggregations. Lookups against the
people table go through `lookup_join`: broadcast when a bounded count proves the table
small, a shuffle join with adaptive skew splitting otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.functions.parsing import MS_PER_DAY, MS_PER_HOUR, is_plain_number
from shiftbook.operators.joins import lookup_join
from shiftbook.operators.records import LANDING_COLUMNS, SESSION_SOURCE_FIELDS, current_records
from shiftbook.operators.sessions import (
    COMPLETED_STATUS,
    STARTED_STATUS,
    prepare_sessions,
    with_session_columns,
)

KEY = "subscriber_id"

# Issue codes, in the order they are tested.
ISSUE_CODES = [
    "bad_enter",
    "no_enter",
    "bad_duration",
    "odd_status",
    "no_exit_completed",
    "exit_before_enter",
    "over_24h",
    "unknown_subscriber",
]


def record_validation(current: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One row per current record with at least one issue, issues sorted and distinct."""
    known = subscribers.select(F.col(KEY).alias("_known"), F.lit(True).alias("_is_known")).distinct()
    rows = lookup_join(
        with_session_columns(
            current.select("id", KEY, "enter_date_time", "exit_date_time", "duration_minutes", "status")
        ).withColumn("_known", F.col(KEY)),
        known,
        "_known",
        "left",
    )
    status = F.col("status")
    tests = {
        "bad_enter": F.col("enter_date_time").isNotNull() & F.col("enter_ts").isNull(),
        "no_enter": F.col("enter_date_time").isNull(),
        "bad_duration": F.col("duration_minutes").isNotNull()
        & ~is_plain_number("duration_minutes"),
        "odd_status": status.isNull() | ~status.isin(STARTED_STATUS, COMPLETED_STATUS),
        "no_exit_completed": (status == COMPLETED_STATUS) & F.col("exit_ts").isNull(),
        "exit_before_enter": F.col("exit_ts") < F.col("enter_ts"),
        "over_24h": F.col("duration_ms") > F.lit(MS_PER_DAY),
        "unknown_subscriber": F.col("_is_known").isNull(),
    }
    issues = F.sort_array(
        F.array_compact(F.array(*[F.when(tests[code], F.lit(code)) for code in ISSUE_CODES]))
    )
    return (
        rows.select("id", KEY, issues.alias("issues"))
        .where(F.size("issues") > 0)
    )


def data_quality_report(validation: DataFrame, records: DataFrame) -> DataFrame:
    """Records and people per issue, plus exact repeats and multi-version ids."""
    per_issue = (
        validation.select("id", KEY, F.explode("issues").alias("issue"))
        .groupBy("issue")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(KEY).alias("people"),
        )
    )
    versions = (
        records.select(*LANDING_COLUMNS)
        .repartition("id")
        .groupBy(*LANDING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    # Partitioned by id already, so counting versions per id adds no exchange.
    versions = versions.withColumn(
        "versions_of_id", F.count(F.lit(1)).over(Window.partitionBy("id"))
    )
    repeats = versions.agg(
        F.lit("exact_repeat").alias("issue"),
        F.sum(F.col("copies") - 1).alias("records"),
        F.count_distinct(F.when(F.col("copies") > 1, F.col(KEY))).alias("people"),
    )
    multi = versions.where(F.col("versions_of_id") >= 2).agg(
        F.lit("multi_version").alias("issue"),
        F.count_distinct("id").alias("records"),
        F.count_distinct(KEY).alias("people"),
    )
    return (
        per_issue.unionByName(repeats)
        .unionByName(multi)
        .select(
            "issue",
            F.col("records").cast("bigint").alias("records"),
            F.col("people").cast("bigint").alias("people"),
        )
        .where(F.col("records") > 0)
    )


def orphan_subscribers(prepared: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Subscriber ids with current records but no row in the people table."""
    known = subscribers.select(KEY).distinct()
    is_completed = (F.col("status") == COMPLETED_STATUS) & F.col("duration_ms").isNotNull()
    return (
        lookup_join(prepared, known, KEY, "left_anti")
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(is_completed, F.lit(1))).alias("completed"),
            F.coalesce(F.sum(F.when(is_completed, F.col("duration_ms"))), F.lit(0)).alias("ms"),
        )
        .select(KEY, "records", "completed", (F.col("ms") / MS_PER_HOUR).alias("total_hours"))
    )


def sessions_outside_employment(completed: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Completed sessions dated before hire or after leaving (the leaving day still counts)."""
    people = subscribers.select(KEY, "hired_on", "left_on")
    side = F.when(F.col("date") < F.col("hired_on"), F.lit("before_hire")).when(
        F.col("left_on").isNotNull() & (F.col("date") > F.col("left_on")), F.lit("after_leaving")
    )
    return (
        lookup_join(
            completed.where(F.col("date").isNotNull()).select("id", KEY, "date", "duration_ms"),
            people,
            KEY,
        )
        .select("id", KEY, "date", side.alias("side"), "duration_ms")
        .where(F.col("side").isNotNull())
    )


def missing_exit_rate(prepared: DataFrame) -> DataFrame:
    """Per person: completed sessions, those without a usable exit, and open sessions."""
    is_completed = (F.col("status") == COMPLETED_STATUS) & F.col("duration_ms").isNotNull()
    agg = prepared.groupBy(KEY).agg(
        F.count(F.when(is_completed, F.lit(1))).alias("completed"),
        F.count(F.when(is_completed & F.col("exit_ts").isNull(), F.lit(1))).alias("no_exit"),
        F.count(F.when(F.col("status") == STARTED_STATUS, F.lit(1))).alias("open"),
    )
    return agg.select(
        KEY,
        "completed",
        "no_exit",
        F.try_divide(F.col("no_exit"), F.col("completed")).alias("no_exit_share"),
        "open",
    )


def latest_landing(records: DataFrame):
    """The greatest ingested_at as a scalar-subquery Column (one tiny aggregate job)."""
    return records.select(F.max("ingested_at")).scalar()


def open_sessions(prepared: DataFrame, records: DataFrame) -> DataFrame:
    """Sessions whose current version is still started, with hours open as of the last landing."""
    as_of = latest_landing(records)
    hours = F.timestamp_diff("MICROSECOND", F.col("enter_ts"), as_of) / (MS_PER_HOUR * 1000)
    return prepared.where(F.col("status") == STARTED_STATUS).select(
        "id", KEY, "enter_ts", hours.alias("open_hours")
    )


def overnight_sessions(completed: DataFrame) -> DataFrame:
    """Completed sessions that end on a later calendar date than they start."""
    span = F.datediff(F.to_date("exit_ts"), F.to_date("enter_ts"))
    return completed.where(
        F.col("enter_ts").isNotNull() & F.col("exit_ts").isNotNull() & (span > 0)
    ).select("id", KEY, "enter_ts", "exit_ts", span.cast("int").alias("days_spanned"), "duration_ms")


def late_corrections_impact(records: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per person and month: hours as reported when the month closed versus hours now.

    A session belongs to the month of its current version's enter date. Its reported
    version is its newest version among those landed before the cut-off, `grace_days`
    after the month ends. Hours count a version that is completed with a duration and dated
    in that month. changed_sessions counts sessions whose counted milliseconds differ
    (including sessions that landed only after the cut-off, or stopped counting).
    """
    core = records.select(*LANDING_COLUMNS)
    now = prepare_sessions(current_records(core, payload=SESSION_SOURCE_FIELDS)).where(
        F.col("date").isNotNull()
    )
    counts = (F.col("status") == COMPLETED_STATUS) & F.col("duration_ms").isNotNull()
    keyed = now.select(
        "id",
        KEY,
        F.trunc("date", "month").alias("month"),
        F.when(counts, F.col("duration_ms")).alias("ms_now"),
    ).withColumn(
        "cutoff", F.date_add(F.add_months("month", 1), grace_days).cast("timestamp_ntz")
    )
    landed = core.join(keyed.select("id", "cutoff"), "id").where(
        F.col("ingested_at") < F.col("cutoff")
    )
    then = prepare_sessions(current_records(landed.drop("cutoff"), payload=SESSION_SOURCE_FIELDS))
    reported = then.select(
        "id",
        F.when(counts, F.col("duration_ms")).alias("ms_then"),
        F.trunc("date", "month").alias("month_then"),
    )
    joined = keyed.join(reported, "id", "left").withColumn(
        "ms_then", F.when(F.col("month_then") == F.col("month"), F.col("ms_then"))
    )
    return (
        joined.groupBy(KEY, "month")
        .agg(
            F.sum("ms_then").alias("ms_then"),
            F.sum("ms_now").alias("ms_now"),
            F.count(F.when(~F.col("ms_now").eqNullSafe(F.col("ms_then")), F.lit(1))).alias(
                "changed_sessions"
            ),
        )
        .select(
            KEY,
            "month",
            (F.coalesce(F.col("ms_then"), F.lit(0)) / MS_PER_HOUR).alias("hours_reported"),
            (F.coalesce(F.col("ms_now"), F.lit(0)) / MS_PER_HOUR).alias("hours_now"),
            (
                (F.coalesce(F.col("ms_now"), F.lit(0)) - F.coalesce(F.col("ms_then"), F.lit(0)))
                / MS_PER_HOUR
            ).alias("change_hours"),
            "changed_sessions",
        )
    )
