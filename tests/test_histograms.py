"""Histogram ranges at their edges (made-up clock minutes)."""

from __future__ import annotations

import datetime as dt

from shiftbook.operators import histograms


def _bins(spark, minutes):
    rows = [("A", dt.date(2026, 1, 5), m) for m in minutes]
    completed = spark.createDataFrame(rows, "subscriber_id string, date date, arrival_minute int")
    people = spark.createDataFrame([("A",)], "subscriber_id string")
    out = histograms.arrival_histogram(people, completed).where("scope = 'all'").orderBy("bin_start").collect()
    return [(r.bin_start, r.bin_end, r.sessions) for r in out]


def test_all_at_midnight_widens_upward_only(spark):
    assert _bins(spark, [0, 0]) == [(0, 1, 2)]


def test_all_on_one_hour_widens_both_ways(spark):
    assert _bins(spark, [540, 540, 540]) == [(8, 9, 0), (9, 10, 3)]


def test_top_edge_lands_in_last_bin(spark):
    assert _bins(spark, [545, 600]) == [(9, 10, 2)]


def test_late_night_range(spark):
    assert _bins(spark, [1439, 1380]) == [(23, 24, 2)]
