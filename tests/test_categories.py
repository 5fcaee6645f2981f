"""Category thresholds are inclusive and judged on exact milliseconds (made-up days)."""

from __future__ import annotations

import datetime as dt

from shiftbook.operators import categories

H = 3_600_000


def test_thresholds(spark):
    days = [
        (dt.date(2026, 1, 5), 10 * H),  # Monday, exactly 10 h
        (dt.date(2026, 1, 6), 11 * H - 1),  # one millisecond short of 11 h
        (dt.date(2026, 1, 7), 9 * H - 1),  # shows 9.00 but is below target
        (dt.date(2026, 1, 10), 0),  # Saturday, zero hours
    ]
    rows = [("A", d, d.year, 1, ms, ms / H, ms >= 9 * H, 540, 1080) for d, ms in days]
    bounds = spark.createDataFrame(
        rows,
        "subscriber_id string, date date, year int, sessions bigint, duration_ms bigint, total_hours double, "
        "meets_9h boolean, first_arrival_minute int, last_exit_minute int",
    )
    got = {}
    for r in categories.duration_categories(bounds).where("scope = 'all'").collect():
        got.setdefault(r.date, set()).add(r.category)
    assert got == {
        dt.date(2026, 1, 5): {"9h_plus", "10h_plus"},
        dt.date(2026, 1, 6): {"9h_plus", "10h_plus"},
        dt.date(2026, 1, 7): {"less_than_9h"},
        dt.date(2026, 1, 10): {"less_than_9h", "weekend_work"},
    }
