"""Hand-checked rows covering every exact-semantics rule of the report operators.

The rows below are made up for the tests: two people, A and B, with overnight, split,
negative, open, unparseable and wrongly cased sessions.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftbook.functions.formats import clock_label, hours_label, mean_clock_label, round_hours
from shiftbook.operators import categories, daily, histograms, records, rollups, sessions
from shiftbook.sources.tables import LANDING_SCHEMA_DDL

# id, subscriber_id, enter, exit, duration_minutes, status
EDGE_ROWS = [
    (1, "A", "2025-12-31 22:00:00", "2026-01-01 06:00:00", None, "completed"),
    (2, "A", "2026-01-05 09:00:00", "2026-01-05 13:00:00", "240", "completed"),
    (3, "A", "2026-01-05 14:00:00", "2026-01-05 19:00:00", "300", "completed"),
    (4, "A", "2026-01-06 09:00:00", "2026-01-06 17:59:50", "n/a", "completed"),
    (5, "A", "2026-01-21 08:12:00", "2026-01-21 16:54:00", "585", "completed"),
    (6, "A", "2026-01-22 10:05:30", None, None, "started"),
    (7, "A", "2026-01-10 00:30:00", "2026-01-10 12:30:00", "720", "completed"),
    (8, "A", "2026-01-11 10:00:00", None, "60", "completed"),
    (9, "A", "bad", "2026-01-12 15:10:00", "120", "completed"),
    (10, "A", "2026-01-13 09:00:00", None, None, "completed"),
    (11, "A", "2026-01-14 09:00:00", "2026-01-14 18:00:00", "540", "Completed"),
    (12, "A", "2026-03-02 10:00:00", "2026-03-02 09:00:00", None, "completed"),
    (13, "B", "2026-01-05 08:00:00", "2026-01-05 18:00:00", "600", "completed"),
]


def landing(spark, rows):
    full = [
        (i, s, e, x, d, None, st, "0", "2026-01-01 00:00:00", "2026-01-01 00:00:00",
         dt.datetime(2026, 4, 1, 0, 0, 0))
        for i, s, e, x, d, st in rows
    ]
    return spark.createDataFrame(full, LANDING_SCHEMA_DDL)


@pytest.fixture(scope="module")
def edge(spark):
    recs = landing(spark, EDGE_ROWS)
    current = records.current_records(recs)
    prepared = sessions.prepare_sessions(current)
    completed = sessions.completed_sessions(prepared)
    bounds = daily.daily_with_bounds(completed)
    people = current.select("subscriber_id").distinct()
    return {"completed": completed, "bounds": bounds, "people": people, "prepared": prepared}


def test_day_records(edge):
    got = {
        (r.subscriber_id, r.date.isoformat()): (r.weekday, r.total_hours, r.meets_9h, r.start_time, r.end_time)
        for r in daily.day_details(edge["bounds"]).where("scope = 'all'").collect()
    }
    assert got == {
        ("A", "2025-12-31"): ("Wednesday", 8.0, False, "10:00 PM", "6:00 AM"),
        ("A", "2026-01-05"): ("Monday", 9.0, True, "9:00 AM", "7:00 PM"),
        ("A", "2026-01-06"): ("Tuesday", 9.0, False, "9:00 AM", "5:59 PM"),
        ("A", "2026-01-21"): ("Wednesday", 9.75, True, "8:12 AM", "4:54 PM"),
        ("A", "2026-01-10"): ("Saturday", 12.0, True, "12:30 AM", "12:30 PM"),
        ("A", "2026-01-11"): ("Sunday", 1.0, False, "10:00 AM", "N/A"),
        ("A", "2026-03-02"): ("Monday", -1.0, False, "10:00 AM", "9:00 AM"),
        ("B", "2026-01-05"): ("Monday", 10.0, True, "8:00 AM", "6:00 PM"),
    }


def test_supplied_duration_wins_and_fill_keeps_seconds(edge):
    ms = {r.id: r.duration_ms for r in edge["prepared"].collect()}
    assert ms[5] == 585 * 60_000
    assert ms[4] == (8 * 3600 + 59 * 60 + 50) * 1000
    assert ms[12] == -3_600_000
    assert ms[10] is None


def test_pooled_day_spans_people(edge):
    pooled = daily.daily_with_bounds(edge["completed"], keys=())
    row = pooled.where(F.col("date") == dt.date(2026, 1, 5)).first()
    assert row.duration_ms == 19 * 3_600_000
    assert (row.first_arrival_minute, row.last_exit_minute) == (480, 1140)


def test_summary_for_a(edge):
    s = rollups.overall_summary(edge["people"], edge["bounds"]).where("subscriber_id = 'A'").first()
    assert (s.start_date, s.end_date) == (dt.date(2025, 12, 31), dt.date(2026, 3, 2))
    assert (s.days_count, s.days_met_9h, s.days_not_met_9h) == (7, 3, 4)
    assert s.total_hours == pytest.approx(47.747222, abs=1e-6)
    assert s.avg_daily_hours == pytest.approx(6.821032, abs=1e-6)
    assert s.median_daily_hours == pytest.approx(8.997222, abs=1e-6)
    assert s.avg_arrival == pytest.approx(9.814286, abs=1e-6)
    assert s.avg_exit == pytest.approx(13.563889, abs=1e-6)
    assert (s.avg_arrival_label, s.avg_exit_label) == ("9:49 AM", "1:34 PM")


def test_years_months_weekdays(edge):
    d = daily.daily_hours(None, bounds=edge["bounds"])
    years = {r.year: r for r in rollups.yearly_comparison(d).where("subscriber_id = 'A'").collect()}
    assert (years[2025].days_worked, years[2025].total_hours, years[2025].days_met_9h) == (1, 8.0, 0)
    assert years[2026].days_worked == 6 and years[2026].days_met_9h == 3
    assert years[2026].total_hours == pytest.approx(39.747222, abs=1e-6)
    assert years[2026].avg_daily_hours == pytest.approx(6.624537, abs=1e-6)
    months = {
        r.month.isoformat(): r.total_hours
        for r in rollups.monthly_hours(d).where("subscriber_id = 'A' AND scope = 'all'").collect()
    }
    assert months == pytest.approx({"2025-12-01": 8.0, "2026-01-01": 40.747222, "2026-03-01": -1.0}, abs=1e-6)
    week = rollups.weekday_average(edge["people"], d).where("subscriber_id = 'A' AND scope = 'all'")
    avgs = [r.avg_hours for r in week.orderBy("weekday_index").collect()]
    expected = [4.0, 8.997222, 8.875, None, None, 12.0, 1.0]
    assert [None if a is None else round(a, 6) for a in avgs] == expected


def test_category_counts(edge):
    counts = {
        r.category: r.days
        for r in categories.category_counts(edge["people"], edge["bounds"])
        .where("subscriber_id = 'A' AND scope = 'all'")
        .collect()
    }
    assert counts == {
        "less_than_9h": 4, "9h_plus": 3, "10h_plus": 1, "11h_plus": 1, "12h_plus": 1, "weekend_work": 2,
    }


def _bins(df, scope):
    rows = df.where(f"subscriber_id = 'A' AND scope = '{scope}'").orderBy("bin_start").collect()
    lo, hi = rows[0].bin_start, rows[-1].bin_end
    return (lo, hi), {r.bin_start: r.sessions for r in rows if r.sessions}


def test_histograms(edge):
    arr = histograms.arrival_histogram(edge["people"], edge["completed"])
    ext = histograms.exit_histogram(edge["people"], edge["completed"])
    assert _bins(arr, "all") == ((0, 22), {0: 1, 8: 1, 9: 2, 10: 2, 14: 1, 21: 1})
    assert _bins(arr, "2025") == ((21, 23), {22: 1})
    assert _bins(arr, "2026") == ((0, 14), {0: 1, 8: 1, 9: 2, 10: 2, 13: 1})
    assert _bins(ext, "all") == ((6, 19), {6: 1, 9: 1, 12: 1, 13: 1, 15: 1, 16: 1, 17: 1, 18: 1})
    assert _bins(ext, "2025") == ((5, 7), {6: 1})
    assert _bins(ext, "2026") == ((9, 19), {9: 1, 12: 1, 13: 1, 16: 1, 17: 1, 18: 1})


def test_open_session_alone_gives_zero_summary(spark):
    recs = landing(spark, [EDGE_ROWS[5]])
    current = records.current_records(recs)
    completed = sessions.completed_sessions(sessions.prepare_sessions(current))
    bounds = daily.daily_with_bounds(completed)
    people = current.select("subscriber_id").distinct()
    s = rollups.overall_summary(people, bounds).first()
    assert (s.days_count, s.total_hours, s.avg_daily_hours, s.median_daily_hours) == (0, 0.0, 0.0, 0.0)
    assert s.start_date is None and s.avg_arrival is None and s.avg_exit_label == "N/A"
    lists = categories.category_lists(people, bounds).collect()
    assert len(lists) == 6 and all(r.days == [] for r in lists)


def test_session_without_exit_gives_24_empty_exit_bins(spark):
    recs = landing(spark, [EDGE_ROWS[7]])
    current = records.current_records(recs)
    completed = sessions.completed_sessions(sessions.prepare_sessions(current))
    people = current.select("subscriber_id").distinct()
    rows = histograms.exit_histogram(people, completed).where("scope = 'all'").collect()
    assert len(rows) == 24 and sum(r.sessions for r in rows) == 0
    s = rollups.overall_summary(people, daily.daily_with_bounds(completed)).first()
    assert s.avg_exit is None


def test_integer_sums_reach_target(spark):
    rows = [
        (101, "C", "2026-02-02 08:00:00", None, "176", "completed"),
        (102, "C", "2026-02-02 12:00:00", None, "247", "completed"),
        (103, "C", "2026-02-02 17:00:00", None, "117", "completed"),
    ]
    completed = sessions.completed_sessions(
        sessions.prepare_sessions(records.current_records(landing(spark, rows)))
    )
    assert daily.daily_with_bounds(completed).first().meets_9h is True


def test_labels_and_rounding(spark):
    df = spark.createDataFrame([(599.7, 0.125, 1.015, 0, 1090)], "m double, a double, b double, t0 int, t1 int")
    r = df.select(
        mean_clock_label("m").alias("mean"),
        round_hours("a").alias("a"),
        round_hours("b").alias("b"),
        hours_label("b").alias("lb"),
        hours_label(F.lit(None).cast("double")).alias("ln"),
        clock_label("t0").alias("c0"),
        clock_label("t1").alias("c1"),
    ).first()
    assert (r.mean, r.a, r.b, r.lb, r.ln, r.c0, r.c1) == (
        "10:00 AM", 0.12, 1.01, "1.01 h", "N/A", "12:00 AM", "6:10 PM",
    )


def test_parsing_forms(spark):
    from shiftbook.functions.parsing import minutes_text_to_ms, wall_time

    texts = [
        ("2026-01-05T09:00:00", "2026-01-05 09:00:00"),
        ("2026-01-05 09:00:00+06:00", "2026-01-05 09:00:00"),
        (" 2026-01-05 09:00:00.5 ", "2026-01-05 09:00:00.5"),
        ("05/01/2026 09:00", None),
        ("0000-00-00 00:00:00", None),
        ("not recorded", None),
        ("", None),
        ("2026", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(wall_time("t").cast("string")).collect()]
    assert got == [e for _, e in texts]
    mins = [("300",), (" 12 ",), ("7.5",), ("-10",), ("NaN",), ("inf",), ("8h",), ("-",), ("n/a",), ("",)]
    ms = [r[0] for r in spark.createDataFrame(mins, "m string").select(minutes_text_to_ms("m")).collect()]
    assert ms == [18_000_000, 720_000, 450_000, -600_000, None, None, None, None, None, None]
