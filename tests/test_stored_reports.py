"""Reports made from exported pages, and views of stored reports, on made-up people."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from shiftbook.operators.daily import with_day_figures
from shiftbook.plans import core, report_job, reports
from shiftbook.plans.inputs import Inputs
from shiftbook.plans.workspace import VersionedTable, job_folder
from shiftbook.sources.tables import EXPORT_PAGES_SCHEMA_DDL, LANDING_SCHEMA_DDL


def session(number, enter, hours, updated="2026-03-01 00:00:00", **more):
    """A made-up export record."""
    record = {"id": number, "enter_date_time": enter, "duration_minutes": hours * 60, "status": "completed"}
    return record | {"updated_at": updated} | more


def page(number, person, records, **layout):
    body = records if isinstance(records, str) else json.dumps({"data": records}, **layout)
    return number, person, number, dt.datetime(2026, 3, 2, number), body


def write_pages(spark, folder, pages):
    spark.createDataFrame(pages, EXPORT_PAGES_SCHEMA_DDL).write.parquet(f"{folder}/export_pages.parquet")


def write_landing(spark, folder, sessions, mode="errorifexists"):
    rows = [
        (i, who, enter, None, str(hours * 60), None, "completed", "0", "x", "x", dt.datetime(2026, 4, 1))
        for i, who, enter, hours in sessions
    ]
    frame = spark.createDataFrame(rows, LANDING_SCHEMA_DDL).coalesce(1)
    frame.write.mode(mode).parquet(f"{folder}/attendance_records.parquet")


def test_report_from_pages_counts_each_session_once(spark, scratch):
    nameless = {"enter_date_time": "2026-02-05 08:00:00", "duration_minutes": 60, "status": "completed"}
    first = [session(1, "2026-02-02 08:00:00", 9), session(2, "2026-02-03 08:00:00", 4), nameless, nameless]
    second = [session(2, "2026-02-03 08:00:00", 10, "2026-03-01 00:00:01", subscriber_id="P")]
    open_only = [{"id": 3, "subscriber_id": "R", "status": "started"}]
    pages = [page(1, "P", first), page(2, "Q", second), page(3, "P", '{"data": ['), page(4, "Q", open_only)]
    write_pages(spark, scratch / "a", pages)
    found = {r.subscriber_id: r for r in report_job.report_from_exports(spark, str(scratch / "a")).collect()}
    assert set(found) == {"P", "R"}
    assert (found["P"].days_count, found["P"].total_hours, found["P"].days_met_9h) == (3, 20.0, 2)
    assert found["R"].days_count == 0 and found["R"].start_date is None

    # The same records on pages of another layout, one of them fetched twice.
    again = [page(1, "P", first, indent=1), page(2, "P", first), page(3, "Q", second + open_only)]
    write_pages(spark, scratch / "b", again)
    other = report_job.report_from_exports(spark, str(scratch / "b")).collect()
    assert sorted(other) == sorted(found.values())

    written = report_job.latest_report(spark, job_folder(spark, "report_from_exports", str(scratch / "a")))
    aside = spark.read.parquet(f"{written}/{report_job.SET_ASIDE_FOLDER}").collect()
    assert [r.page_id for r in aside] == [3]
    assert spark.read.json(f"{written}/{report_job.SUMMARY_FOLDER}").count() == 2


def test_pages_without_records_leave_the_old_report(spark, scratch):
    root = str(scratch / "report")
    good = spark.createDataFrame([page(1, "P", [session(1, "2026-02-02 08:00:00", 9)])], EXPORT_PAGES_SCHEMA_DDL)
    written = report_job.build_report_from_pages(good, root)
    for bodies in ([], [page(1, "P", []), page(2, "P", "{}"), page(3, "P", "[]")]):
        with pytest.raises(ValueError, match="no attendance records"):
            report_job.build_report_from_pages(spark.createDataFrame(bodies, EXPORT_PAGES_SCHEMA_DDL), root)
    assert report_job.latest_report(spark, root) == written
    assert len(list((scratch / "report" / "versions").iterdir())) == 1


def test_year_reports_equal_the_separate_tables(spark, sf0001):
    found = report_job.person_year_report(spark, sf0001)
    lists = {
        (r.subscriber_id, r.scope, r.category): r.days for r in reports.category_lists(spark, sf0001).collect()
    }
    figures = {(r.subscriber_id, r.year): r for r in reports.yearly_comparison(spark, sf0001).collect()}
    latest = {r.subscriber_id: r.latest_year for r in core.worked_years(spark, sf0001).collect()}
    rows = found.collect()
    assert {r.subscriber_id: r.year for r in rows} == {k: v for k, v in latest.items() if v}
    for r in rows:
        expected = figures[r.subscriber_id, r.year]
        assert all(r[c] == expected[c] for c in expected.asDict())
        assert [e.category for e in r.duration_categories] == [
            "less_than_9h", "9h_plus", "10h_plus", "11h_plus", "12h_plus", "weekend_work",
        ]
        for entry in r.duration_categories:
            assert entry.days == lists[r.subscriber_id, f"{r.year:04d}", entry.category]
        assert sum(len(e.days) for e in r.duration_categories[:2]) == r.days_worked


def test_year_report_of_chosen_people_reads_one_year(spark, scratch):
    folder = str(scratch)
    write_landing(
        spark,
        folder,
        [(1, "P", "2024-05-06 08:00:00", 8), (2, "P", "2025-05-06 08:00:00", 12), (3, "Q", "2024-05-07 08:00:00", 9)],
    )
    view = report_job.person_year_report(spark, folder, persons=["P", "nobody"], year=2024)
    assert [(r.subscriber_id, r.total_hours) for r in view.collect()] == [("P", 8.0)]
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*scope[^]]*2024", plan)
    assert report_job.person_year_report(spark, folder, year=1999).isEmpty()
    assert {r.subscriber_id: r.year for r in report_job.person_year_report(spark, folder).collect()} == {
        "P": 2025,
        "Q": 2024,
    }


def test_views_never_serve_a_report_of_other_rows(spark, scratch):
    folder = str(scratch)
    store = VersionedTable(spark, job_folder(spark, "attendance_report", folder))
    write_landing(spark, folder, [(1, "P", "2024-05-06 08:00:00", 8)])
    assert [r.total_hours for r in report_job.person_year_report(spark, folder).collect()] == [8.0]
    report_job.person_scope_view_default(spark, folder).collect()
    assert len(store.committed_runs()) == 1
    write_landing(spark, folder, [(1, "Q", "2025-05-06 08:00:00", 7)], mode="overwrite")
    spark.catalog.clearCache()
    assert [r.subscriber_id for r in report_job.person_scope_view_default(spark, folder).collect()] == ["Q"]
    assert [r.total_hours for r in report_job.person_year_report(spark, folder).collect()] == [7.0]
    assert len(store.committed_runs()) == 2


def test_long_lists_are_not_moved_for_yearly_figures(spark, sf0001):
    """Category lists are collected by person, and no later shuffle carries them."""
    w, setting = Inputs(spark, sf0001), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as with many people
    try:
        plan = report_job.summary_structs(w.people, w.bounds)._jdf.queryExecution()
        text = spark._jvm.PythonSQLUtils.explainString(plan, "formatted")
    finally:
        spark.conf.set(setting, before)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", text)
    assert moved and not [columns for columns in moved if "duration_categories" in columns]


def test_summaries_of_odd_people(spark):
    """A person without work has empty lists; records without a person have none."""
    days = [("P", dt.date(2024, 5, 6), 9), ("P", dt.date(2025, 5, 10), 12), (None, dt.date(2025, 5, 7), 1)]
    bounds = with_day_figures(
        spark.createDataFrame(
            [(who, date, 1, hours * 3_600_000, 480, None) for who, date, hours in days],
            "subscriber_id STRING, date DATE, sessions BIGINT, duration_ms BIGINT, "
            "first_arrival_minute INT, last_exit_minute INT",
        )
    )
    people = spark.createDataFrame([("P",), ("Q",), (None,)], "subscriber_id STRING")
    found = {r.subscriber_id: r.summary for r in report_job.summary_structs(people, bounds).collect()}
    assert set(found) == {"P", "Q", None}
    years = [(y.year, y.days_worked, y.total_hours, y.days_met_9h) for y in found["P"].yearly_stats]
    assert years == [(2024, 1, 9.0, 1), (2025, 1, 12.0, 1)]
    assert [len(y.duration_categories["weekend_work"]) for y in found["P"].yearly_stats] == [0, 1]
    assert [d.year for d in found["P"].duration_categories["9h_plus"]] == [2024, 2025]
    assert found["Q"].yearly_stats == [] and found["Q"].duration_categories["9h_plus"] == []
    assert found[None].yearly_stats is None and found[None].duration_categories is None
    listed = {r.subscriber_id: len(r.yearly_stats) for r in report_job.yearly_stats(people, bounds).collect()}
    assert listed == {"P": 2, "Q": 0, None: 0}


def test_report_tables_are_written_without_sorting(spark, sf0001, scratch, monkeypatch):
    """While tables are written, each task may keep a file open per scope; later nothing is changed."""
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(setting, None)
    make = report_job.report_tables
    monkeypatch.setattr(
        report_job, "report_tables", lambda *a: seen.append(int(spark.conf.get(setting))) or make(*a)
    )
    report_job.build_report(Inputs(spark, sf0001).records, str(scratch / "report"))
    assert seen and min(seen) > 10
    assert spark.conf.get(setting, None) == before
