"""Physical plans stay JVM-side and shuffle only where the keys change."""

from __future__ import annotations

import pytest

from shiftbook.plans import core, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "runner", [core.daily_hours, core.day_details, reports.category_lists, reports.arrival_histogram]
)
def test_no_python_in_plans(spark, sf001, runner):
    plan = _plan(runner(spark, sf001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_daily_needs_two_exchanges(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(core.daily_hours(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange to pick each id's current version, one to group person-days.
    assert plan.count("Exchange hashpartitioning") == 2


def test_scan_reads_only_session_fields(spark, sf001):
    plan = _plan(core.daily_hours(spark, sf001))
    assert "work_description" not in plan and "is_exact" not in plan


def test_session_time_zone_does_not_change_results(spark, sf001):
    before = core.daily_hours(spark, sf001).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = core.daily_hours(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(before) == sorted(after)
