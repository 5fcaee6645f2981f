"""Approximate statistics stay within their stated error against exact values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shiftbook.operators import approx
from shiftbook.operators.teams import with_team
from shiftbook.plans.inputs import Inputs


@pytest.fixture(scope="module")
def w(spark, sf001):
    return Inputs(spark, sf001)


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = 0.01 * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(slack, 0) + 1e-9


def test_daily_hours_quantiles(w):
    got = approx.approx_daily_hours_quantiles(w.daily, w.subscribers).collect()
    groups = {}
    for r in with_team(w.daily, w.subscribers).select("team_id", "year", "total_hours").collect():
        groups.setdefault((r.team_id, r.year), []).append(r.total_hours)
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.team_id, r.year)]
        assert r.days == len(vals)
        for q, v in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            assert _rank_ok(vals, v, q)


def test_distinct_workers(w):
    got = approx.approx_distinct_workers_monthly(w.daily, w.subscribers)
    exact_team = (
        with_team(w.daily, w.subscribers)
        .groupBy(F.trunc("date", "month").alias("month"), "team_id")
        .agg(F.count_distinct("subscriber_id").alias("exact"))
        .withColumn("all_teams", F.lit(False))
    )
    exact_all = (
        w.daily.groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.count_distinct("subscriber_id").alias("exact"))
        .withColumn("team_id", F.lit(None).cast("bigint"))
        .withColumn("all_teams", F.lit(True))
    )
    exact = exact_team.unionByName(exact_all)
    rows_got = {(r.month, r.team_id, r.all_teams): r.people for r in got.collect()}
    rows_exact = {(r.month, r.team_id, r.all_teams): r.exact for r in exact.collect()}
    assert rows_got.keys() == rows_exact.keys()
    for k, e in rows_exact.items():
        g = rows_got[k]
        assert (g == e) if e < 100 else abs(g - e) <= 0.05 * e


def test_arrival_quartiles(w):
    got = approx.approx_arrival_quartiles(w.completed).collect()
    groups = {}
    for r in w.completed.where(F.col("arrival_minute").isNotNull()).select("subscriber_id", "arrival_minute").collect():
        groups.setdefault(r.subscriber_id, []).append(r.arrival_minute)
    for r in got:
        vals = groups[r.subscriber_id]
        assert r.sessions == len(vals)
        for q, v in [(0.25, r.q1), (0.5, r.q2), (0.75, r.q3)]:
            assert _rank_ok(vals, v, q)
