"""Worked years and the default report scope (made-up people and days)."""

from __future__ import annotations

import datetime as dt

from shiftbook.plans.core import worked_years_of


def test_default_scope_is_latest_year_or_all(spark):
    people = spark.createDataFrame([("A",), ("B",)], "subscriber_id string")
    daily = spark.createDataFrame(
        [("A", dt.date(2024, 3, 1), 2024), ("A", dt.date(2026, 1, 5), 2026), ("A", dt.date(2024, 5, 1), 2024)],
        "subscriber_id string, date date, year int",
    )
    got = {r.subscriber_id: (r.years, r.latest_year, r.default_scope) for r in worked_years_of(people, daily).collect()}
    assert got == {"A": ([2024, 2026], 2026, "2026"), "B": ([], None, "all")}
