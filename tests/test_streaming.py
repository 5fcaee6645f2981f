"""Streams over many micro-batches, with a restart part-way, equal their batch results."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shiftbook.plans import core
from shiftbook.plans.inputs import Inputs
from shiftbook.sources.tables import LANDING_SCHEMA_DDL, REVIEWS_SCHEMA_DDL
from shiftbook.streaming import incremental, jobs
from shiftbook.streaming.incremental import DailyState, refresh_from_landing


def _split(df, folder: Path, parts: int, order: str):
    """Write `df` once as `parts` range-partitioned files in `order`; one file per batch."""
    df.repartitionByRange(parts, order).write.parquet(str(folder))
    files = sorted(folder.glob("part-*.parquet"))
    paths = []
    for i, f in enumerate(files):
        p = folder.parent / f"{folder.name}-batch-{i:03d}"
        p.mkdir()
        (p / f.name).write_bytes(f.read_bytes())
        paths.append(p)
    return paths


def _same(a, b):
    cols = b.columns
    return a.select(*cols).exceptAll(b).count() == 0 and b.exceptAll(a.select(*cols)).count() == 0


@pytest.fixture()
def landing_parts(spark, sf001, scratch):
    records = Inputs(spark, sf001).records
    src = scratch / "parts"
    parts = _split(records, src, 6, "ingested_at")
    return src, parts


def _stage(parts, dest: Path, upto: int):
    """Expose the first `upto` batch files in the stream folder (files are copied once)."""
    dest.mkdir(parents=True, exist_ok=True)
    for p in parts[:upto]:
        for f in p.glob("*.parquet"):
            target = dest / f"{p.name}-{f.name}"
            if not target.exists():
                target.write_bytes(f.read_bytes())


def test_upsert_and_daily_survive_restart(spark, sf001, scratch, landing_parts):
    _, parts = landing_parts
    stream_dir = scratch / "stream"
    root = str(scratch / f"state-{uuid.uuid4().hex[:6]}")
    for upto in (2, len(parts)):
        _stage(parts, stream_dir, upto)
        s = jobs.read_stream(spark, str(stream_dir), LANDING_SCHEMA_DDL, max_files_per_trigger=1)
        upserted = jobs.streaming_records_upsert(s, root + "/upsert")
        s = jobs.read_stream(spark, str(stream_dir), LANDING_SCHEMA_DDL, max_files_per_trigger=1)
        daily = jobs.streaming_daily_hours(s, root + "/daily")
    assert _same(upserted, core.current_records(spark, sf001))
    assert _same(daily, core.daily_hours(spark, sf001))


def test_review_verdicts_any_order(spark, sf001, scratch):
    reviews = Inputs(spark, sf001).reviews
    parts = _split(reviews, scratch / "rev", 4, "review_id")
    stream_dir = scratch / "rev-stream"
    _stage(parts, stream_dir, len(parts))
    s = jobs.read_stream(spark, str(stream_dir), REVIEWS_SCHEMA_DDL, max_files_per_trigger=1)
    got = jobs.streaming_review_verdicts(s, str(scratch / "rev-state"))
    from shiftbook.operators.reviews import latest_verdicts

    assert _same(got, latest_verdicts(reviews))


def test_incremental_refresh_rerun_and_stop(spark, sf001, scratch):
    records = Inputs(spark, sf001).records
    state = DailyState(spark, str(scratch / "inc"))
    cut = records.select(F.percentile_approx("ingested_at", 0.5, 1000)).first()[0]
    first = records.where(F.col("ingested_at") <= F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"))
    assert refresh_from_landing(state, first)
    # A refresh that stopped before its commit: its files exist but nothing is committed.
    seq = state.next_seq()
    records.limit(5).write.parquet(str(scratch / "inc" / "sessions" / f"seq={seq}" / "attempt=stopped"))
    assert refresh_from_landing(state, records)
    assert not refresh_from_landing(state, records)
    assert _same(state.daily(), core.daily_hours(spark, sf001))


def test_snapshots_keep_reads_bounded_and_results_equal(spark, sf001, scratch):
    records = Inputs(spark, sf001).records
    state = DailyState(spark, str(scratch / "snap"), snapshot_every=2)
    cuts = records.select(F.percentile_approx("ingested_at", [0.2, 0.4, 0.6, 0.8], 1000)).first()[0]
    for cut in cuts:
        refresh_from_landing(state, records.where(F.col("ingested_at") <= F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")))
    refresh_from_landing(state, records)
    assert len(state._live_commits()) < len(state._commits())
    assert _same(state.daily(), core.daily_hours(spark, sf001))
    assert _same(state.current_sessions(), core.current_records(spark, sf001))


def test_current_versions_log_snapshots(spark, sf001, scratch, landing_parts):
    _, parts = landing_parts
    stream_dir = scratch / "snap-stream"
    _stage(parts, stream_dir, len(parts))
    s = jobs.read_stream(spark, str(stream_dir), LANDING_SCHEMA_DDL, max_files_per_trigger=1)
    log = jobs.CurrentVersionsLog(spark, str(scratch / "snap-log"), snapshot_every=2)
    jobs.run_to_end(s.writeStream.foreachBatch(log.append), str(scratch / "snap-log" / "_checkpoint"))
    assert log._latest_snapshot() is not None
    assert _same(log.read(), core.current_records(spark, sf001))
    latest = Inputs(spark, sf001).records.agg(F.max("ingested_at")).first()[0]
    assert spark.range(1).select(log.last_landing()).first()[0] == latest


def test_streams_over_an_empty_folder_return_no_rows(spark, scratch):
    empty = scratch / "empty-stream"
    empty.mkdir()

    def stream():
        return jobs.read_stream(spark, str(empty), LANDING_SCHEMA_DDL)

    assert jobs.streaming_records_upsert(stream(), str(scratch / "e1")).count() == 0
    assert jobs.streaming_open_session_alerts(stream(), str(scratch / "e2")).count() == 0
    assert jobs.streaming_late_records(stream(), str(scratch / "e3")).count() == 0
    assert jobs.streaming_monthly_hours_watermark(stream(), str(scratch / "e4")).count() == 0
    assert jobs.ingest_rate_hourly(stream(), str(scratch / "e5")).count() == 0
    assert jobs.streaming_daily_hours(stream(), str(scratch / "e6")).count() == 0
    reviews = jobs.read_stream(spark, str(empty), REVIEWS_SCHEMA_DDL)
    assert jobs.streaming_review_verdicts(reviews, str(scratch / "e7")).count() == 0


def _landed(spark, rows):
    """Made-up completed sessions of one hour: (id, person, day of January 2026, minutes)."""
    return spark.createDataFrame(
        [
            (i, p, f"2026-01-{d:02d} 09:00:00", None, m, None, "completed", "0", "c", f"u{n}", dt.datetime(2026, 2, n))
            for i, p, d, m, n in rows
        ],
        LANDING_SCHEMA_DDL,
    )


def test_first_increment_is_written_without_copies(spark, scratch):
    state = DailyState(spark, str(scratch / "first"))
    assert state.apply(_landed(spark, [(1, "A", 5, "60", 1), (2, "A", 5, "30", 1)]))
    assert not (scratch / "first" / "_stage").exists()
    assert [(r.sessions, r.duration_ms) for r in state.daily().collect()] == [(2, 5_400_000)]


def test_increment_reads_no_unchanged_session(spark, scratch, monkeypatch):
    state = DailyState(spark, str(scratch / "delta"))
    state.apply(_landed(spark, [(i, "A", 5, "60", 1) for i in range(1, 50)] + [(50, "B", 6, "60", 1)]))
    read = []
    parse = incremental.prepare_sessions
    monkeypatch.setattr(incremental, "prepare_sessions", lambda df: read.append(df.count()) or parse(df))
    # One session gets longer and one moves to another day, which empties its old one.
    state.apply(_landed(spark, [(1, "A", 5, "90", 2), (50, "B", 7, "60", 2)]))
    assert sum(read) == 4
    days = sorted((r.subscriber_id, r.date.day, r.sessions, r.duration_ms) for r in state.daily().collect())
    assert days == [("A", 5, 49, 49 * 3_600_000 + 1_800_000), ("B", 7, 1, 3_600_000)]


def test_an_increment_writes_as_many_files_whatever_months_it_spans(spark, scratch):
    state = DailyState(spark, str(scratch / "months"))
    rows = [
        # Made-up sessions of one hour, one a month.
        (m, "A", f"{2020 + m // 12}-{m % 12 + 1:02d}-05 09:00:00", None, "60", None, "completed", "0", "c", "u", dt.datetime(2026, 2, 1))
        for m in range(48)
    ]
    state.apply(spark.createDataFrame(rows, LANDING_SCHEMA_DDL).coalesce(1))
    assert len(list((scratch / "months" / "sessions").rglob("*.parquet"))) == 1
    assert state.daily().count() == 48
