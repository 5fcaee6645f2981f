"""Laws that tie the report tables together, checked on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftbook.operators import categories, daily, histograms, rollups
from shiftbook.plans.inputs import Inputs


@pytest.fixture(scope="module")
def w(spark, sf001):
    return Inputs(spark, sf001)


def _total(df, col="duration_ms"):
    return df.agg(F.sum(col)).first()[0]


def test_daily_monthly_yearly_totals_agree(w):
    d = w.daily
    monthly = rollups.monthly_hours(d).where("scope = 'all'")
    yearly = rollups.yearly_comparison(d)
    assert _total(d) == _total(monthly)
    assert _total(d, "total_hours") == pytest.approx(_total(yearly, "total_hours"), rel=1e-9)
    bad = yearly.where(F.col("days_met_9h") + F.col("days_not_met_9h") != F.col("days_worked"))
    assert bad.count() == 0


def test_category_laws(w):
    cats = categories.duration_categories(w.bounds)
    keyed = cats.select("subscriber_id", "scope", "date", "category")

    def days(c):
        return keyed.where(F.col("category") == c).drop("category")

    for inner, outer in [("12h_plus", "11h_plus"), ("11h_plus", "10h_plus"), ("10h_plus", "9h_plus")]:
        assert days(inner).exceptAll(days(outer)).count() == 0
    scoped_days = daily.with_scopes(w.daily).select("subscriber_id", "scope", "date")
    split = days("less_than_9h").unionByName(days("9h_plus"))
    assert split.exceptAll(scoped_days).count() == 0 and scoped_days.exceptAll(split).count() == 0


def test_histogram_bins_sum_to_sessions(w):
    hist = histograms.exit_histogram(w.people, w.completed).where("scope = 'all'")
    per_person = hist.groupBy("subscriber_id").agg(F.sum("sessions").alias("n"))
    expected = w.completed.where(F.col("exit_minute").isNotNull()).groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    assert per_person.join(expected, ["subscriber_id", "n"], "left_anti").where("n > 0").count() == 0
    assert expected.join(per_person, ["subscriber_id", "n"], "left_anti").count() == 0


def test_one_key_equals_pooled_on_its_rows(w):
    one = w.completed.where(F.col("subscriber_id") == "42")
    keyed = daily.daily_hours(one).drop("subscriber_id")
    pooled = daily.daily_hours_pooled(one)
    assert keyed.exceptAll(pooled).count() == 0 and pooled.exceptAll(keyed).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from shiftbook.operators import records, sessions

    raw = Inputs(spark, sf001).records
    a = daily.daily_hours(sessions.completed_sessions(sessions.prepare_sessions(records.current_records(raw))))
    b = daily.daily_hours(
        sessions.completed_sessions(
            sessions.prepare_sessions(records.current_records(raw.repartition(13, "ingested_at")))
        )
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pooled_reports_equal_one_persons_reports(w):
    """With keys=(), every report over one person's rows equals that person's report."""
    from shiftbook.operators import categories as cat_ops

    person = "42"
    mine = w.completed.where(F.col("subscriber_id") == person)
    people = w.people.where(F.col("subscriber_id") == person)
    bounds_k = daily.daily_with_bounds(mine)
    bounds_p = daily.daily_with_bounds(mine, keys=())
    daily_k = daily.daily_hours(None, bounds=bounds_k)
    daily_p = daily.daily_hours(None, keys=(), bounds=bounds_p)
    pairs = [
        (rollups.monthly_hours(daily_k), rollups.monthly_hours(daily_p, keys=())),
        (rollups.yearly_comparison(daily_k), rollups.yearly_comparison(daily_p, keys=())),
        (rollups.weekday_average(people, daily_k), rollups.weekday_average(people.select(), daily_p, keys=())),
        (rollups.overall_summary(people, bounds_k), rollups.overall_summary(people.select(), bounds_p, keys=())),
        (cat_ops.category_counts(people, bounds_k), cat_ops.category_counts(people.select(), bounds_p, keys=())),
        (histograms.exit_histogram(people, mine), histograms.exit_histogram(people.select(), mine, keys=())),
    ]
    for keyed, pooled in pairs:
        keyed = keyed.drop("subscriber_id")
        assert keyed.exceptAll(pooled).count() == 0 and pooled.exceptAll(keyed).count() == 0


def test_pooled_summary_on_empty_input_has_one_row(spark):
    from shiftbook.sources.tables import LANDING_SCHEMA_DDL
    from shiftbook.operators import records, sessions

    empty = spark.createDataFrame([], LANDING_SCHEMA_DDL)
    completed = sessions.completed_sessions(sessions.prepare_sessions(records.current_records(empty)))
    s = rollups.overall_summary(spark.range(1).select(), daily.daily_with_bounds(completed, keys=()), keys=())
    rows = s.collect()
    assert len(rows) == 1 and rows[0].days_count == 0 and rows[0].total_hours == 0.0
