"""Sources and sinks: JSON export files, page parsing, the report job and its view."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shiftbook.plans import report_job
from shiftbook.sources.tables import EXPORT_PAGES_SCHEMA_DDL

# Made-up export records for the tests.
RECORD = {
    "id": 7, "subscriber_id": "900", "enter_date_time": "2026-02-11 07:48:10",
    "exit_date_time": "2026-02-11 15:20:40", "duration_minutes": 505, "work_description": None,
    "status": "completed", "is_exact": "0", "created_at": "2026-02-11 07:50:00",
    "updated_at": "2026-02-12 06:00:00", "break_minutes": 15,
}


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_report_job_runs_twice_and_serves_a_scope(spark, sf0001, scratch):
    records = spark.read.parquet(f"{sf0001}/attendance_records.parquet")
    root = str(scratch / "report")
    first = {(r.table_name, r.scope): r.row_count for r in report_job.build_report(records, root).collect()}
    second = {(r.table_name, r.scope): r.row_count for r in report_job.build_report(records, root).collect()}
    assert first == second and ("day_details", "all") in first
    person = report_job.busiest_person(records)
    view = report_job.person_scope_view(spark, root, person)
    rows = view.collect()
    assert rows and len({r.scope for r in rows}) == 1 and rows[0].scope != "all"
    assert [r.date for r in rows] == sorted(r.date for r in rows)
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()
    assert report_job.person_scope_view(spark, root, "no such person").count() == 0
    docs = spark.read.json(f"{root}/versions/{sorted(p.name for p in (scratch / 'report' / 'versions').iterdir())[-1]}/summary_documents")
    assert "yearly_stats" in docs.columns and "duration_categories" in docs.columns


def test_report_job_rejects_empty_input(spark, scratch):
    from shiftbook.sources.tables import LANDING_SCHEMA_DDL

    with pytest.raises(ValueError):
        report_job.build_report(spark.createDataFrame([], LANDING_SCHEMA_DDL), str(scratch / "empty"))
    assert not (scratch / "empty" / "_commits").exists()


def test_summary_document_has_explicit_nulls(spark):
    from shiftbook.operators import daily, records, sessions
    from shiftbook.sources.tables import LANDING_SCHEMA_DDL
    import datetime as dt

    # A made-up open session: the person has no worked day.
    rows = [(1, "Z", "2026-02-12 10:05:30", None, None, None, "started", "0", "x", "x", dt.datetime(2026, 2, 13))]
    recs = spark.createDataFrame(rows, LANDING_SCHEMA_DDL)
    current = records.current_records(recs)
    bounds = daily.daily_with_bounds(sessions.completed_sessions(sessions.prepare_sessions(current)))
    doc = json.loads(report_job.summary_documents(current.select("subscriber_id").distinct(), bounds).first().document)
    assert len(doc) == 12 and doc["start_date"] is None and doc["avg_exit"] is None
    assert doc["yearly_stats"] == [] and doc["duration_categories"]["weekend_work"] == []


def test_report_tables_equal_standalone_queries(spark, sf0001, scratch):
    from pathlib import Path

    from shiftbook.plans import core, reports

    records = spark.read.parquet(f"{sf0001}/attendance_records.parquet")
    root = scratch / "report-eq"
    report_job.build_report(records, str(root))
    run_dir = sorted((root / "versions").iterdir())[-1]
    standalone = {
        "daily_hours": core.scoped_daily_hours,
        "day_details": core.day_details,
        "monthly_hours": reports.monthly_hours,
        "weekday_average": reports.weekday_average,
        "arrival_histogram": reports.arrival_histogram,
        "exit_histogram": reports.exit_histogram,
        "duration_categories": reports.duration_categories,
        "category_counts": reports.category_counts,
        "yearly_comparison": reports.yearly_comparison,
        "overall_summary": reports.overall_summary,
    }
    for name, runner in standalone.items():
        expected = runner(spark, sf0001)
        written = spark.read.parquet(str(Path(run_dir) / name)).withColumn(
            "scope", F.col("scope").cast("string")
        )
        if "scope" not in expected.columns:
            expected = expected.withColumn("scope", F.lit("all"))
        written = written.select(*expected.columns)
        assert written.exceptAll(expected).count() == 0, name
        assert expected.exceptAll(written).count() == 0, name


def test_command_line_report(spark, sf0001, scratch, capsys):
    from shiftbook.__main__ import main

    main(["report", "--tables", sf0001, "--out", str(scratch / "cli-report")])
    lines = [l.split("\t") for l in capsys.readouterr().out.strip().splitlines()]
    assert ["day_details", "all"] in [l[:2] for l in lines]
    assert all(int(n) > 0 for _, _, n in lines)


def test_versioned_table_hides_uncommitted_runs(spark, scratch):
    from shiftbook.plans.workspace import VersionedTable

    table = VersionedTable(spark, str(scratch / "vt"))
    first = table.publish(spark.range(3))
    # A run that stopped after writing its files but before its commit marker.
    table.write(spark.range(100), "99999999999999999999-stopped")
    assert table.latest_run() == first and table.read().count() == 3
    second = table.publish(spark.range(5))
    assert table.latest_run() == second and table.read().count() == 5
    assert table.read(first).count() == 3
