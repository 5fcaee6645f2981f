"""Time-ordered views on a made-up daily series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shiftbook.operators import rollups, trends

H = 3_600_000


def _daily(spark, rows):
    data = [(p, d, d.year, 1, ms, ms / H, ms >= 9 * H) for p, d, ms in rows]
    return spark.createDataFrame(
        data,
        "subscriber_id string, date date, year int, sessions bigint, duration_ms bigint, "
        "total_hours double, meets_9h boolean",
    )


def d(day, month=1):
    return dt.date(2026, month, day)


def test_streaks_pick_the_earliest_longest_run(spark):
    rows = [("A", d(1), 9 * H), ("A", d(2), 10 * H), ("A", d(3), 8 * H),  # run of 2, broken
            ("A", d(5), 9 * H), ("A", d(6), 9 * H),  # another run of 2, later
            ("B", d(1), 1 * H)]  # no met day
    got = {r.subscriber_id: (r.longest_streak, r.streak_start, r.streak_end)
           for r in trends.target_streaks(_daily(spark, rows)).collect()}
    assert got == {"A": (2, d(1), d(2)), "B": (0, None, None)}


def test_rolling_window_is_by_calendar_date(spark):
    rows = [("A", d(1), 1 * H), ("A", d(28), 2 * H), ("A", d(29), 4 * H)]
    got = {r.date: (r.window_days, r.window_ms) for r in trends.rolling_28_day_hours(_daily(spark, rows)).collect()}
    assert got == {d(1): (1, H), d(28): (2, 3 * H), d(29): (2, 6 * H)}


def test_month_over_month_needs_the_adjacent_month(spark):
    rows = [("A", d(5, 1), 8 * H), ("A", d(5, 2), 6 * H), ("A", d(5, 4), 7 * H)]
    monthly = rollups.monthly_hours(_daily(spark, rows)).where(F.col("scope") == "all")
    got = {r.month: (r.prev_month_hours, r.change_hours) for r in trends.month_over_month_change(monthly).collect()}
    assert got == {d(1, 1): (None, None), d(1, 2): (8.0, -2.0), d(1, 4): (None, None)}


def test_top_overtime_ties_and_salting(spark):
    people = [f"p{i:02d}" for i in range(14)]
    rows = [(p, d(3), (9 + (i % 3)) * H) for i, p in enumerate(people)]
    got = trends.monthly_overtime_top10(_daily(spark, rows), k=10, salt_buckets=3).orderBy("rank").collect()
    expected = sorted(((i % 3), p) for i, p in enumerate(people))
    expected = [p for _, p in sorted(expected, key=lambda t: (-t[0], t[1]))][:10]
    assert [r.subscriber_id for r in got] == expected
    assert [r.rank for r in got] == list(range(1, 11))
