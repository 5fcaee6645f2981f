"""Absences, working-time rules, flextime, staffing and reconciliation, on made-up people."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shiftbook.operators import absences, reconciliation, records, staffing, working_time
from shiftbook.plans import workforce
from shiftbook.plans.inputs import Inputs
from shiftbook.sources.tables import LANDING_SCHEMA_DDL, RECORD_SCHEMA_DDL

D = dt.date


def test_working_days_are_numbered_without_gaps(spark):
    days = [(D(1969, 12, 20) + dt.timedelta(days=k),) for k in range(60)]
    frame = spark.createDataFrame(days, "date DATE")
    number = absences.working_days_before(frame["date"])
    rows = frame.select("date", number.alias("n"), absences.working_day(number).alias("back")).collect()
    weekdays = [r for r in rows if r.date.weekday() < 5]
    assert [r.n for r in weekdays] == list(range(weekdays[0].n, weekdays[0].n + len(weekdays)))
    assert all(r.back == r.date for r in weekdays)


def test_absences_of_odd_employees(spark):
    people = [
        ("never", D(2026, 3, 6), None),  # hired on a Friday
        ("left", D(2026, 3, 2), D(2026, 3, 3)),
        ("future", D(2026, 4, 1), None),
        ("weekend", D(2026, 3, 7), D(2026, 3, 8)),
        ("busy", D(2026, 3, 2), None),
    ]
    subscribers = spark.createDataFrame(people, "subscriber_id STRING, hired_on DATE, left_on DATE")
    worked = [("busy", D(2026, 3, d)) for d in (2, 2, 5, 7, 8, 10)] + [("stranger", D(2026, 3, 4)), ("busy", D(2031, 1, 1))]
    attended = spark.createDataFrame(worked, "subscriber_id STRING, date DATE")
    last = absences.last_session_date(attended, dt.datetime(2026, 3, 12))
    assert last == D(2026, 3, 10)
    found = {tuple(r) for r in absences.absence_periods(attended, subscribers, last).collect()}
    assert found == {
        ("never", D(2026, 3, 6), D(2026, 3, 10), 3),
        ("left", D(2026, 3, 2), D(2026, 3, 3), 2),
        ("busy", D(2026, 3, 3), D(2026, 3, 4), 2),
        ("busy", D(2026, 3, 6), D(2026, 3, 9), 2),
    }
    assert absences.absence_periods(attended, subscribers, None).isEmpty()


def completed(spark, rows):
    return spark.createDataFrame(
        [(i, who, dt.datetime.fromisoformat(s), dt.datetime.fromisoformat(e)) for i, (who, s, e) in enumerate(rows)],
        "id BIGINT, subscriber_id STRING, enter_ts TIMESTAMP_NTZ, exit_ts TIMESTAMP_NTZ",
    )


def test_rest_limits_are_exact(spark):
    rows = [
        ("ok", "2026-03-02 06:00:00", "2026-03-02 19:00:00"),  # 13 hours exactly
        ("ok", "2026-03-03 06:00:00", "2026-03-03 19:00:00"),  # 11 hours later exactly
        ("long", "2026-03-02 06:00:00", "2026-03-02 19:00:00.000001"),
        ("joined", "2026-03-02 06:00:00", "2026-03-02 12:00:00"),
        ("joined", "2026-03-02 22:59:59", "2026-03-03 01:00:00"),
    ]
    found = {(r.subscriber_id, r.period_end.day): r.hours for r in working_time.short_rests(completed(spark, rows)).collect()}
    assert found == {("long", 2): pytest.approx(13.0), ("joined", 3): 19.0}


def test_average_week_counts_empty_weeks(spark):
    hour = 3_600_000
    monday = D(2026, 1, 5)
    rows = [("edge", monday, 48 * 17 * hour), ("over", monday, 48 * 17 * hour), ("over", D(2026, 4, 27), 1)]
    rows += [("over", D(2026, 5, 4), hour)]  # 17 weeks later the first week is out of the average
    daily = spark.createDataFrame(rows, "subscriber_id STRING, date DATE, duration_ms BIGINT")
    found = working_time.long_average_weeks(daily).collect()
    assert [(r.subscriber_id, r.period_start, r.period_end) for r in found] == [
        ("over", dt.datetime(2026, 1, 5), dt.datetime(2026, 5, 4))
    ]


def test_flextime_carries_across_empty_months(spark):
    hour = 3_600_000
    rows = [("A", D(2026, 1, 5), 10 * hour), ("A", D(2026, 1, 6), 7 * hour), ("A", D(2026, 4, 1), 9 * hour)]
    rows += [("B", D(2026, 1, 5), 9 * hour), ("C", D(2026, 1, 5), 9 * hour)]
    daily = spark.createDataFrame(rows, "subscriber_id STRING, date DATE, duration_ms BIGINT")
    targets = [("A", 8.0), ("B", float("nan")), ("D", 1.0)]
    subscribers = spark.createDataFrame(targets, "subscriber_id STRING, target_hours DOUBLE")
    found = {(r.subscriber_id, r.month.month): (r.balance_ms, r.account_hours) for r in
             working_time.flextime_account(daily, subscribers).collect()}
    assert found == {("A", 1): (hour, 1.0), ("A", 4): (hour, 2.0), ("B", 1): (0, 0.0), ("C", 1): (0, 0.0)}


def test_no_minute_is_paid_twice(spark):
    rows = [
        ("P", "2026-02-28 22:00:00", "2026-03-01 07:00:00"),  # Saturday night into a Sunday and a month
        ("P", "2026-02-28 21:00:00", "2026-02-28 22:30:00"),
        ("P", "2026-03-01 06:30:00", "2026-03-01 06:45:00"),
        ("P", "2026-03-01 07:00:00", "2026-03-01 08:00:00"),
        ("Q", "2026-03-02 00:00:00", "2026-03-04 00:00:00"),
    ]
    found = {(r.subscriber_id, r.month.month): tuple(r)[2:] for r in working_time.payable_hours(completed(spark, rows)).collect()}
    assert found == {("P", 2): (3.0, 1.0, 0.0), ("P", 3): (8.0, 6.0, 8.0), ("Q", 3): (48.0, 14.0, 0.0)}


def test_history_grows_with_what_lands(spark, scratch):
    def landed(number, day, updated, minutes):
        return (number, "P", "e", None, minutes, None, "completed", "0", "x", updated, dt.datetime(2026, 4, day))

    rows = [
        [landed(1, 1, "b", "60"), landed(2, 1, "b", "5")],
        [landed(1, 2, "a", "90"), landed(1, 3, "b", "60"), landed(2, 3, "b", "6")],  # too old, repeated, newer
        [landed(1, 4, "c", "70"), landed(1, 5, "b", "60"), landed(2, 5, "b", "5"), landed(3, 5, "a", None)],
    ]
    for part in rows:
        frame = spark.createDataFrame(part, LANDING_SCHEMA_DDL).repartition(2)
        frame.write.mode("append").parquet(f"{scratch}/attendance_records.parquet")
        history = workforce.session_history(spark, str(scratch)).collect()
    found = sorted((r.id, r.valid_from.day, r.valid_to and r.valid_to.day, r.duration_minutes) for r in history)
    assert found == [(1, 1, 4, "60"), (1, 4, None, "70"), (2, 1, 3, "5"), (2, 3, 5, "6"), (2, 5, None, "5"), (3, 5, None, None)]


def test_forecast_of_a_steady_site(spark):
    rng = random.Random(5)
    rows = []
    for day in range(70):
        date = D(2026, 1, 5) + dt.timedelta(days=day)
        if date.weekday() < 5:
            people = 3 if rng.random() < 0.9 else 0
            rows += [(f"p{k}", f"{date} 08:00:00", f"{date} 10:30:00") for k in range(people)]
    rows.append(("nobody", "2026-03-10 23:30:00", "9999-12-31 00:30:00"))
    sites = spark.createDataFrame([(f"p{k}", "north") for k in range(3)], "subscriber_id STRING, site STRING")
    found = staffing.staffing_forecast(completed(spark, rows), sites, D(2026, 3, 12)).collect()
    north = {(r.date, r.hour): r.people for r in found if r.site == "north"}
    assert len(found) == 2 * 7 * 24 and len(north) == 7 * 24
    assert min(north)[0] == D(2026, 3, 16) and max(north)[0] == D(2026, 3, 22)
    assert north[D(2026, 3, 17), 8] == 3 and north[D(2026, 3, 17), 10] == 3 and north[D(2026, 3, 17), 11] == 0
    assert north[D(2026, 3, 21), 8] == 0


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    sessions, sites, last_day = workforce.staffing_inputs(Inputs(spark, sf001))
    errors = staffing.forecast_errors(sessions, sites, last_day).first()
    assert 0 < errors["error"] <= 0.9 * errors["repeat_error"]


def test_reconciliation_states(spark):
    def landed(number, updated, enter="2026-03-02 08:00:00", minutes="60"):
        return (number, "P", enter, None, minutes, None, "completed", "0", "x", updated, dt.datetime(2026, 4, 1))

    here = spark.createDataFrame(
        [landed(1, "b"), landed(2, "b"), landed(3, "b"), landed(3, "a"), landed(9, "b")], LANDING_SCHEMA_DDL
    )
    there = [
        (1, "P", "2026-03-02T08:00:00+06:00", None, " 60.0 ", None, "completed", "0", "x", "b"),
        (2, "Q", "2026-03-02 08:00:00", None, "n/a", None, "completed ", "0", "x", "c"),
        (3, "P", "2026-03-02 08:00:00", None, "90", None, "completed", "0", "x", None),
        (4, "P", "2026-03-02 08:00:00", None, "90", None, "completed", "0", "x", "a"),
    ]
    compared = reconciliation.compare_with_exports(here, spark.createDataFrame(there, RECORD_SCHEMA_DDL))
    found = {r.id: (r.subscriber_id, r.state, r.changed, r.duration_change_ms) for r in compared.collect()}
    assert found == {
        1: ("P", "level", [], 0),
        2: ("Q", "stale", ["duration_ms", "status", "subscriber_id"], None),
        3: ("P", "ahead", ["duration_ms"], 1_800_000),
        4: ("P", "missing", None, None),
    }
    assert {r.id for r in reconciliation.sessions_to_reload(compared).collect()} == {2, 4}
