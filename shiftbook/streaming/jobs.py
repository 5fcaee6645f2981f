"""Structured Streaming jobs over the landing table, export pages and reviews.

Each job reads its table as a file stream, keeps progress in a checkpoint folder and
writes to an exactly-once file sink or through `foreachBatch` into an append-only log
whose readers are idempotent (latest row per key), so replaying a micro-batch after a
failure never doubles a row. `run_to_end` drains what is available and stops, which is
how a scheduled job (or a test) uses these streams; the same writers run continuously
with any other trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from shiftbook.plans.workspace import read_if_present
from shiftbook.functions.parsing import MS_PER_HOUR
from shiftbook.operators.intervals import epoch_us, from_epoch_us
from shiftbook.operators.records import LANDING_COLUMNS, current_records
from shiftbook.operators.reviews import latest_verdicts
from shiftbook.operators.sessions import (
    COMPLETED_STATUS,
    STARTED_STATUS,
    prepare_sessions,
    with_session_columns,
)
from shiftbook.sources import export_pages as pages_src
from shiftbook.sources.tables import LANDING_SCHEMA_DDL
from shiftbook.streaming.incremental import DailyState

KEY = "subscriber_id"
LATE_AFTER_MS = 7 * 24 * MS_PER_HOUR
OPEN_ALERT_HOURS = 16


def read_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, then stop; progress survives in `checkpoint`."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = query.start(path) if path else query.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows a stream has written to `path`; no rows (with `schema`) when none were written."""
    written = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if written is None else written


def as_event_time(ntz_col: str):
    """A TIMESTAMP with the same wall-clock reading, for watermarks (which need TIMESTAMP)."""
    return F.timestamp_micros(epoch_us(ntz_col))


# ------------------------------------------------------------------ current sessions


def _append_log(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


class CurrentVersionsLog:
    """The current version of every session id, kept as an append-only log.

    Each micro-batch appends its newest version per id under `batch_id=<n>`; every
    `snapshot_every` batches the whole current table is written as a snapshot with a
    commit marker. A read takes the newest committed snapshot plus the batches after it
    (partition-pruned), so its cost stays bounded. Replayed batches only repeat rows.
    """

    def __init__(self, spark: SparkSession, root: str, snapshot_every: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot_every = snapshot_every

    def _latest_snapshot(self) -> tuple[int, str] | None:
        rows = read_output(self.spark, f"{self.root}/_snapshots", "batch_id BIGINT, path STRING").collect()
        if not rows:
            return None
        best = max(rows, key=lambda r: (r["batch_id"], r["path"]))
        return best["batch_id"], best["path"]

    def append(self, batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.max("ingested_at").alias("max_ingested_at")).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "max_ingested_at"
        ).write.mode("append").parquet(f"{self.root}/_progress")
        current_records(batch.select(*LANDING_COLUMNS)).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        ).write.mode("append").partitionBy("batch_id").parquet(f"{self.root}/versions")
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            path = f"{self.root}/snapshots/batch={batch_id}-{uuid.uuid4().hex[:8]}"
            self.read().write.parquet(path)
            self.spark.range(1).select(
                F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(path).alias("path")
            ).coalesce(1).write.mode("append").parquet(f"{self.root}/_snapshots")

    def last_landing(self):
        """The greatest ingested_at of any row folded in so far, as a scalar Column."""
        progress = read_output(
            self.spark, f"{self.root}/_progress", "batch_id BIGINT, max_ingested_at TIMESTAMP_NTZ"
        )
        return progress.select(F.max("max_ingested_at")).scalar()

    def read(self) -> DataFrame:
        snap = self._latest_snapshot()
        log = read_output(
            self.spark, f"{self.root}/versions", LANDING_SCHEMA_DDL + ", batch_id BIGINT"
        )
        if snap is None:
            return current_records(log.drop("batch_id"))
        after = log.where(F.col("batch_id") > F.lit(snap[0])).drop("batch_id")
        base = self.spark.read.schema(LANDING_SCHEMA_DDL).parquet(snap[1])
        return current_records(base.unionByName(after))


def stream_current_versions(records_stream: DataFrame, root: str) -> CurrentVersionsLog:
    """Fold the landing stream into a CurrentVersionsLog under `root`."""
    log = CurrentVersionsLog(records_stream.sparkSession, root)
    writer = records_stream.select(*LANDING_COLUMNS).writeStream.foreachBatch(log.append)
    run_to_end(writer, f"{root}/_checkpoint")
    return log


def streaming_records_upsert(records_stream: DataFrame, root: str) -> DataFrame:
    """Maintain the current-session table from the landing stream and return it."""
    return stream_current_versions(records_stream, root).read()


def streaming_open_session_alerts(records_stream: DataFrame, root: str) -> DataFrame:
    """Sessions whose current version is started and open at least 16 hours at stream end."""
    log = stream_current_versions(records_stream, root)
    as_of = log.last_landing()
    current = prepare_sessions(log.read())
    hours = F.timestamp_diff("MICROSECOND", F.col("enter_ts"), as_of) / (MS_PER_HOUR * 1000)
    return (
        current.where((F.col("status") == STARTED_STATUS) & F.col("enter_ts").isNotNull())
        .select("id", KEY, "enter_ts", hours.alias("open_hours"))
        .where(F.col("open_hours") >= OPEN_ALERT_HOURS)
    )


# ------------------------------------------------------------------ daily hours


def streaming_daily_hours(records_stream: DataFrame, root: str) -> DataFrame:
    """Maintain daily hours per person as versions land, retracting superseded versions.

    Each micro-batch is one increment of a DailyState under its batch id, so a replayed
    batch is recognised as committed and skipped.
    """
    spark = records_stream.sparkSession
    state = DailyState(spark, f"{root}/state")

    def fold(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, seq=batch_id)

    run_to_end(records_stream.select(*LANDING_COLUMNS).writeStream.foreachBatch(fold), f"{root}/_checkpoint")
    return state.daily()


# ------------------------------------------------------------------ late records


def late_rows(records_stream: DataFrame) -> DataFrame:
    """Landing rows that arrived more than seven days after the session they describe ended."""
    typed = with_session_columns(records_stream.select(*LANDING_COLUMNS))
    anchor = F.coalesce(F.col("exit_ts"), F.col("enter_ts"))
    lateness_us = F.timestamp_diff("MICROSECOND", anchor, F.col("ingested_at"))
    return typed.where(anchor.isNotNull() & (lateness_us > F.lit(LATE_AFTER_MS * 1000))).select(
        *LANDING_COLUMNS, (lateness_us / (MS_PER_HOUR * 1000)).alias("lateness_hours")
    )


def streaming_late_records(records_stream: DataFrame, root: str) -> DataFrame:
    """Append late rows as they land and drop exact repeats on reading.

    Files may be read in any order, so no watermark on landing time is safe here.
    """
    late = late_rows(records_stream)
    run_to_end(late.writeStream.format("parquet"), f"{root}/_checkpoint", f"{root}/late")
    kept = read_output(records_stream.sparkSession, f"{root}/late", late.schema)
    return kept.dropDuplicates(LANDING_COLUMNS).select(
        "id", KEY, "updated_at", "ingested_at", "lateness_hours"
    )


# ------------------------------------------------------------------ export pages


def streaming_page_ingest(pages_stream: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Unnest well-formed pages and quarantine malformed ones, each page exactly once.

    Two file-sink queries over the same page stream, each with its own checkpoint: the
    file sink's commit log makes every page's output appear exactly once across restarts.
    """
    parsed = pages_src.parse_pages(pages_stream)
    records, bad = pages_src.page_records(parsed), pages_src.bad_pages(parsed)
    run_to_end(records.writeStream.format("parquet"), f"{root}/_checkpoint_records", f"{root}/records")
    run_to_end(bad.writeStream.format("parquet"), f"{root}/_checkpoint_quarantine", f"{root}/quarantine")
    spark = pages_stream.sparkSession
    return (
        read_output(spark, f"{root}/records", records.schema),
        read_output(spark, f"{root}/quarantine", bad.schema),
    )


# ------------------------------------------------------------------ monthly, watermarked


def streaming_monthly_hours_watermark(
    records_stream: DataFrame, root: str, lateness_days: int = 45
) -> DataFrame:
    """Monthly hours per person for closed months, from the sessions' current versions.

    A month closes once rows have landed `lateness_days` after its end. Landing time alone
    decides, so neither a mistyped clock-in date nor the order of files can close a month.
    A version that landed after its own month had closed comes too late and is dropped. A
    session that a correction moves to another month counts there only.
    """
    typed = with_session_columns(records_stream.select(*LANDING_COLUMNS))
    closes = F.date_add(F.last_day("date"), 1 + lateness_days).cast("timestamp_ntz")
    in_time = typed.where(F.col("date").isNotNull() & (F.col("ingested_at") < closes))
    log = stream_current_versions(in_time, root)
    done = with_session_columns(log.read()).where(
        (F.col("status") == COMPLETED_STATUS)
        & F.col("duration_ms").isNotNull()
        & (closes <= log.last_landing())
    )
    return (
        done.groupBy(KEY, F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("duration_ms").alias("duration_ms"))
        .withColumn("total_hours", F.col("duration_ms") / MS_PER_HOUR)
    )


# ------------------------------------------------------------------ reviews


def streaming_review_verdicts(reviews_stream: DataFrame, root: str) -> DataFrame:
    """Latest verdict per session as reviews arrive in any order.

    A streaming aggregation keeps, per record, the verdict of the greatest
    (reviewed_at, review_id) and the review count; each batch's updated rows are appended
    with the batch id, and readers take each record's row from the latest batch.
    """
    spark = reviews_stream.sparkSession
    updates = latest_verdicts(reviews_stream)
    writer = updates.writeStream.outputMode("update").foreachBatch(_append_log(f"{root}/updates"))
    run_to_end(writer, f"{root}/_checkpoint")
    logged = T.StructType(updates.schema.fields + [T.StructField("batch_id", T.LongType())])
    log = read_output(spark, f"{root}/updates", logged)
    return log.groupBy("record_id").agg(
        F.max_by(F.struct("verdict", "reviews", "last_reviewed_at"), "batch_id").alias("r")
    ).select(
        "record_id",
        F.col("r.verdict").alias("verdict"),
        F.col("r.reviews").cast("bigint").alias("reviews"),
        F.col("r.last_reviewed_at").alias("last_reviewed_at"),
    )


# ------------------------------------------------------------------ ingest monitoring


def _hour_of(ntz_col: str):
    """Start of the clock hour of a wall-clock timestamp, as TIMESTAMP_NTZ (zone-free)."""
    hour_us = 3_600_000_000
    return from_epoch_us(F.floor(epoch_us(ntz_col) / hour_us) * hour_us)


def ingest_rate_hourly(records_stream: DataFrame, root: str) -> DataFrame:
    """Rows, distinct sessions and people landed per hour of ingestion time.

    Exact distinct counts are not mergeable across micro-batches, so each batch appends
    its (hour, id) and (hour, person) pairs and its per-hour row counts, tagged with the
    batch id; the final figures deduplicate pairs and count each batch's counts once.
    """
    spark = records_stream.sparkSession
    typed = with_session_columns(records_stream.select(*LANDING_COLUMNS)).withColumn(
        "window_start", _hour_of("ingested_at")
    )
    late = F.timestamp_diff("MICROSECOND", F.col("enter_ts"), F.col("window_start")) > F.lit(
        LATE_AFTER_MS * 1000
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        batch.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(late, F.lit(1))).alias("late_rows")
        ).select(tag, "*").write.mode("append").parquet(f"{root}/counts")
        batch.select("window_start", "id").distinct().write.mode("append").parquet(f"{root}/ids")
        batch.select("window_start", KEY).distinct().write.mode("append").parquet(f"{root}/people")

    run_to_end(typed.writeStream.foreachBatch(fold), f"{root}/_checkpoint")
    counts = (
        read_output(
            spark,
            f"{root}/counts",
            "batch_id BIGINT, window_start TIMESTAMP_NTZ, rows BIGINT, late_rows BIGINT",
        )
        .dropDuplicates(["batch_id", "window_start"])
        .groupBy("window_start")
        .agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))
    )
    ids = read_output(spark, f"{root}/ids", "window_start TIMESTAMP_NTZ, id BIGINT").groupBy(
        "window_start"
    ).agg(
        F.count_distinct("id").alias("ids")
    )
    people = read_output(
        spark, f"{root}/people", "window_start TIMESTAMP_NTZ, subscriber_id STRING"
    ).groupBy("window_start").agg(
        F.count_distinct(KEY).alias("people")
    )
    return counts.join(ids, "window_start").join(people, "window_start").select(
        "window_start",
        F.col("rows").cast("bigint").alias("rows"),
        "ids",
        "people",
        F.col("late_rows").cast("bigint").alias("late_rows"),
    )
