"""Queries without reference SQL, checked against brute-force versions on the same rows."""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from shiftbook.operators import categories, models
from shiftbook.plans import insights, learning, report_job
from shiftbook.plans.inputs import Inputs
from shiftbook.plans.sql_parts import BASE_CTES, with_ctes
from shiftbook.sources.tables import LANDING_SCHEMA_DDL
from shiftbook.streaming import jobs


@pytest.fixture(scope="module")
def w(spark, sf001):
    return Inputs(spark, sf001)


def test_review_turnaround_matches_exact_figures(spark, sf001):
    got = {r.reviewer_id: r for r in insights.review_turnaround(spark, sf001).collect()}
    exact = duckdb_rows(
        with_ctes(*BASE_CTES[:2])
        + """
        SELECT r.reviewer_id, r.review_id,
               (epoch_us(r.reviewed_at) - epoch_us(COALESCE(p.exit_ts, p.enter_ts))) / 3600000000.0 AS h
        FROM session_reviews r LEFT JOIN prepared_sessions p ON p.id = r.record_id""",
        sf001,
    )
    for reviewer, g in exact.groupby("reviewer_id"):
        row = got[reviewer]
        hours = sorted(g["h"].dropna())
        assert row.reviews == len(g) and row.timed_reviews == len(hours)
        assert row.avg_wait_hours == pytest.approx(sum(hours) / len(hours), rel=1e-9)
        assert row.max_wait_hours == pytest.approx(max(hours), rel=1e-9)
        target = max(1, math.ceil(0.5 * len(hours)))
        ranks = [i + 1 for i, v in enumerate(hours) if abs(v - row.median_wait_hours) < 1e-9]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(hours) + 1e-9


def test_yearly_documents_agree_with_category_counts(spark, sf001, w):
    docs = report_job.yearly_stats(w.people, w.bounds).collect()
    counts = {
        (r.subscriber_id, r.scope, r.category): r.days
        for r in categories.category_counts(w.people, w.bounds).collect()
    }
    for doc in docs:
        years = [y.year for y in doc.yearly_stats]
        assert years == sorted(years)
        for y in doc.yearly_stats:
            cats = y.duration_categories.asDict()
            for name, days in cats.items():
                assert len(days) == counts[(doc.subscriber_id, str(y.year), name)]
            assert y.days_met_9h + y.days_not_met_9h == y.days_worked


def test_summary_document_matches_summary_rows(spark, sf001, w):
    from shiftbook.operators import rollups

    summary = {r.subscriber_id: r for r in rollups.overall_summary(w.people, w.bounds).collect()}
    for row in report_job.summary_documents(w.people, w.bounds).collect():
        doc = json.loads(row.document)
        s = summary[row.subscriber_id]
        assert doc["days_count"] == s.days_count
        assert doc["total_hours"] == pytest.approx(s.total_hours)
        assert doc["start_date"] == (s.start_date.isoformat() if s.start_date else None)
        assert set(doc["duration_categories"]) == set(categories.CATEGORIES)


def test_anomaly_scores_brute_force(spark, sf001, w):
    rows = w.completed.where(F.col("date").isNotNull()).select(
        "id", "subscriber_id", "date", "duration_ms", "arrival_minute"
    ).toPandas()
    rows["wd"] = pd.to_datetime(rows["date"]).dt.weekday
    by = rows.groupby("subscriber_id")
    rows["len_z"] = (rows["duration_ms"] - by["duration_ms"].transform("mean")) / by["duration_ms"].transform(
        lambda s: s.std(ddof=0)
    )
    rows["share"] = rows.groupby(["subscriber_id", "wd"])["id"].transform("count") / by["id"].transform("count")
    got = learning.session_anomaly_scores(spark, sf001).toPandas().set_index("id")
    exp = rows.set_index("id")
    assert len(got) == len(exp)
    joined = got.join(exp[["len_z", "share"]])
    assert (joined["length_z"] - joined["len_z"].fillna(0)).abs().max() < 1e-6
    assert (joined["weekday_share"] - joined["share"]).abs().max() < 1e-12


def test_exit_imputation_on_made_up_rows(spark):
    # Made-up sessions: person P has three Monday sessions of 8 h and one open Monday.
    rows = [
        (1, "P", "2026-01-05 09:00:00", "2026-01-05 17:00:00", None, "completed"),
        (2, "P", "2026-01-12 09:00:00", "2026-01-12 17:00:00", None, "completed"),
        (3, "P", "2026-01-19 09:00:00", "2026-01-19 17:00:00", None, "completed"),
        (4, "P", "2026-01-26 08:00:00", None, None, "completed"),
        (5, "Q", "2026-01-27 08:00:00", None, None, "completed"),
    ]
    full = [(i, s, e, x, d, None, st, "0", "x", "u", dt.datetime(2026, 2, 1)) for i, s, e, x, d, st in rows]
    from shiftbook.operators import records, sessions

    prepared = sessions.prepare_sessions(records.current_records(spark.createDataFrame(full, LANDING_SCHEMA_DDL)))
    got = {r.id: r for r in models.missing_exit_imputation(prepared).collect()}
    assert set(got) == {4, 5}
    assert got[4].basis == "person_weekday" and got[4].imputed_exit_ts == dt.datetime(2026, 1, 26, 16, 0)
    assert got[5].basis == "everyone" and got[5].imputed_duration_ms == 8 * 3_600_000


def _land(spark, stream_dir, name, rows):
    """Add one file of made-up landing rows to a stream's folder."""
    folder = stream_dir.parent / f"{name}-written"
    spark.createDataFrame(rows, LANDING_SCHEMA_DDL).coalesce(1).write.parquet(str(folder))
    stream_dir.mkdir(exist_ok=True)
    for f in folder.glob("*.parquet"):
        (stream_dir / f"{name}-{f.name}").write_bytes(f.read_bytes())


def _landed(i, enter, landed, minutes="60", updated="u"):
    return (i, "P", enter, None, minutes, None, "completed", "0", "x", updated, landed)


def test_months_close_by_landing_time(spark, scratch):
    day = dt.datetime
    root, folder = str(scratch / "months"), scratch / "stream"

    def run():
        stream = jobs.read_stream(spark, str(folder), LANDING_SCHEMA_DDL, max_files_per_trigger=1)
        out = jobs.streaming_monthly_hours_watermark(stream, root, lateness_days=30)
        return {r.month: (r.sessions, r.duration_ms) for r in out.collect()}

    _land(spark, folder, "b1", [
        _landed(1, "2026-01-10 09:00:00", day(2026, 1, 11)),
        _landed(2, "2026-01-12 09:00:00", day(2026, 1, 13)),
        _landed(3, "2099-01-10 09:00:00", day(2026, 1, 14)),  # a mistyped year closes nothing
    ])
    assert run() == {}
    _land(spark, folder, "b2", [
        _landed(2, "2026-02-12 09:00:00", day(2026, 2, 14), "120", "v"),  # moved to February
        _landed(4, "2026-03-10 09:00:00", day(2026, 4, 5)),
        _landed(5, "2026-01-20 09:00:00", day(2026, 4, 5)),  # too late for January
    ])
    _land(spark, folder, "b3", [_landed(6, "2026-02-20 09:00:00", day(2026, 2, 21))])  # read last
    assert run() == {dt.date(2026, 1, 1): (1, 3_600_000), dt.date(2026, 2, 1): (2, 10_800_000)}


def test_late_rows_read_out_of_landing_order(spark, scratch):
    root, folder = str(scratch / "late"), scratch / "stream"
    first = _landed(1, "2026-01-10 09:00:00", dt.datetime(2026, 3, 1, 12))
    _land(spark, folder, "b1", [first])
    stream = lambda: jobs.read_stream(spark, str(folder), LANDING_SCHEMA_DDL)
    assert jobs.streaming_late_records(stream(), root).count() == 1
    _land(spark, folder, "b2", [first, _landed(2, "2026-01-11 09:00:00", dt.datetime(2026, 3, 1, 9))])
    assert sorted(r.id for r in jobs.streaming_late_records(stream(), root).collect()) == [1, 2]


def test_a_half_written_marker_does_not_block(spark, scratch):
    from shiftbook.streaming.incremental import DailyState

    rows = [_landed(1, "2026-01-10 09:00:00", dt.datetime(2026, 1, 11))]
    state = DailyState(spark, str(scratch / "state"))
    (scratch / "state" / "_commits" / "commit=0-stopped" / "_temporary").mkdir(parents=True)
    state.apply(spark.createDataFrame(rows, LANDING_SCHEMA_DDL), seq=0)
    assert state.daily().count() == 1


def test_a_replaced_table_file_gets_a_new_work_folder(spark, scratch):
    from shiftbook.plans.workspace import job_folder

    (scratch / "t.parquet").write_bytes(b"one")
    before = job_folder(spark, "job", str(scratch), "t")
    assert job_folder(spark, "job", str(scratch), "t") == before
    (scratch / "t.parquet").write_bytes(b"another")
    assert job_folder(spark, "job", str(scratch), "t") != before


def test_personal_targets_are_whole_milliseconds(spark):
    from shiftbook.operators import teams

    targets = [("a", 8.8), ("b", 8.2), ("c", 8.05), ("d", 8.55)]
    people = spark.createDataFrame([(k, 1, t) for k, t in targets], "subscriber_id STRING, team_id BIGINT, target_hours DOUBLE")
    daily = spark.createDataFrame(
        [(k, dt.date(2026, 1, 5), 2026, round(t * 3_600_000)) for k, t in targets],
        "subscriber_id STRING, date DATE, year INT, duration_ms BIGINT",
    )
    assert all(r.rate == 1 for r in teams.personal_target_attainment(daily, people).collect())
    assert teams.team_overtime_monthly(daily, people).first().people_with_overtime == 0
