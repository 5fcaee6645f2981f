"""Validation issue codes and quality counts on made-up landing rows."""

from __future__ import annotations

import datetime as dt

from shiftbook.operators import quality, records
from shiftbook.sources.tables import LANDING_SCHEMA_DDL

T0 = dt.datetime(2026, 2, 1, 8, 0)


def _row(i, person, enter, exit_, minutes, status, updated="2026-01-05 20:00:00", landed=T0, text=None):
    return (i, person, enter, exit_, minutes, text, status, "0", "2026-01-05 08:00:00", updated, landed)


ROWS = [
    _row(1, "A", "2026-01-05 09:00:00", "2026-01-05 17:00:00", "480", "completed"),  # clean
    _row(2, "A", "garbage", "2026-01-05 17:00:00", "480", "completed"),  # bad_enter
    _row(3, "A", None, None, "n/a", "started"),  # no_enter, bad_duration
    _row(4, "A", "2026-01-05 09:00:00", None, "60", "Completed"),  # odd_status
    _row(5, "A", "2026-01-05 09:00:00", None, "60", "completed"),  # no_exit_completed
    _row(6, "A", "2026-01-05 10:00:00", "2026-01-05 09:00:00", None, "completed"),  # exit_before_enter
    _row(7, "Z", "2026-01-05 09:00:00", "2026-01-07 09:00:00", None, "completed"),  # over_24h, unknown
    # Id 8 landed twice as an exact repeat and once more as a newer version.
    _row(8, "A", "2026-01-06 09:00:00", None, None, "started", updated="2026-01-06 09:00:00"),
    _row(8, "A", "2026-01-06 09:00:00", None, None, "started", updated="2026-01-06 09:00:00"),
    _row(8, "A", "2026-01-06 09:00:00", "2026-01-06 17:00:00", "480", "completed",
         landed=T0 + dt.timedelta(hours=1)),
]


def test_issue_codes(spark):
    recs = spark.createDataFrame(ROWS, LANDING_SCHEMA_DDL)
    people = spark.createDataFrame([("A",)], "subscriber_id string")
    got = {r.id: r.issues for r in quality.record_validation(records.current_records(recs), people).collect()}
    assert got == {
        2: ["bad_enter"],
        3: ["bad_duration", "no_enter"],
        4: ["odd_status"],
        5: ["no_exit_completed"],
        6: ["exit_before_enter"],
        7: ["over_24h", "unknown_subscriber"],
    }


def test_quality_report_counts(spark):
    recs = spark.createDataFrame(ROWS, LANDING_SCHEMA_DDL)
    people = spark.createDataFrame([("A",)], "subscriber_id string")
    validation = quality.record_validation(records.current_records(recs), people)
    got = {r.issue: (r.records, r.people) for r in quality.data_quality_report(validation, recs).collect()}
    assert got["exact_repeat"] == (1, 1)
    assert got["multi_version"] == (1, 1)
    assert got["unknown_subscriber"] == (1, 1) and got["odd_status"] == (1, 1)
    assert all(n > 0 for n, _ in got.values())
