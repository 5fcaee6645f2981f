"""Long-day and weekend categories of worked days, their counts and their day lists.

Categories overlap: a day is in exactly one of `less_than_9h` and `9h_plus`, in each of
`10h_plus` to `12h_plus` that it reaches, and in `weekend_work` on Saturday or Sunday.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.formats import clock_label, round_hours, weekday_name
from shiftbook.functions.parsing import MS_PER_HOUR
from shiftbook.operators.daily import ALL_SCOPE, DEFAULT_KEYS, day_details, scope_values, target_ms
from shiftbook.operators.rollups import scope_pairs_rows


# Category names in report order.
CATEGORIES = ["less_than_9h", "9h_plus", "10h_plus", "11h_plus", "12h_plus", "weekend_work"]

# Saturday and Sunday as weekday indexes (Monday is 0).
WEEKEND_DAYS = (5, 6)

DAY_RECORD_FIELDS = ["date", "weekday", "total_hours", "start_time", "end_time", "year"]


def category_conditions(duration_ms: Column, date: Column) -> dict[str, Column]:
    """Membership test of each category, on the exact millisecond sum of the day."""
    return {
        "less_than_9h": duration_ms < F.lit(target_ms(9)),
        "9h_plus": duration_ms >= F.lit(target_ms(9)),
        "10h_plus": duration_ms >= F.lit(10 * MS_PER_HOUR),
        "11h_plus": duration_ms >= F.lit(11 * MS_PER_HOUR),
        "12h_plus": duration_ms >= F.lit(12 * MS_PER_HOUR),
        "weekend_work": F.weekday(date).isin(*WEEKEND_DAYS),
    }


def scoped_day_records(bounds: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """day_details rows carrying the day's exact duration_ms for the category tests."""
    return day_details(bounds, keys, carry=("duration_ms",))


def duration_categories(bounds: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per scoped worked day and category it belongs to."""
    scoped = scoped_day_records(bounds, keys)
    conds = category_conditions(F.col("duration_ms"), F.col("date"))
    labels = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in conds.items()]))
    return scoped.select(
        *keys,
        "scope",
        F.explode(labels).alias("category"),
        "date",
        "weekday",
        "total_hours",
        "start_time",
        "end_time",
    )


def category_counts(
    people: DataFrame, bounds: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Days per category for each person and scope, zero counts included."""
    scoped = scoped_day_records(bounds, keys).select(*keys, "scope", "date", "duration_ms")
    rows = scoped.unionByName(
        scope_pairs_rows(people, {"date": "date", "duration_ms": "bigint"}, keys)
    )
    conds = category_conditions(F.col("duration_ms"), F.col("date"))
    grouped = rows.groupBy(*keys, "scope").agg(
        *[F.count(F.when(c, F.lit(1))).alias(f"c{i}") for i, c in enumerate(conds.values())]
    )
    counts = F.array(
        *[
            F.struct(F.lit(n).alias("category"), F.col(f"c{i}").alias("days"))
            for i, n in enumerate(CATEGORIES)
        ]
    )
    return grouped.select(*keys, "scope", F.inline(counts))


def category_list_columns(
    people: DataFrame, bounds: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Per person and scope, one column per category holding its date-ordered day records.

    A list holds at most one record per calendar day of the scope, so its size is bounded
    by the calendar, not by the number of sessions. Each day is collected once, as numbers;
    scopes, labels and categories are made from the collected days.
    """
    day = F.struct(
        "date", "year", "duration_ms", "total_hours", "first_arrival_minute", "last_exit_minute"
    ).alias("day")
    rows = bounds.select(*keys, day)
    nobody = F.lit(None).cast(rows.schema["day"].dataType).alias("day")
    collected = (
        rows.unionByName(people.select(*keys, nobody))
        .groupBy(*keys, F.lit(ALL_SCOPE).alias("all_scope"))
        .agg(F.sort_array(F.collect_list("day")).alias("days"))
    )

    def record(d: Column) -> Column:
        return F.struct(
            d["date"].alias("date"),
            weekday_name(d["date"]).alias("weekday"),
            round_hours(d["total_hours"]).alias("total_hours"),
            clock_label(d["first_arrival_minute"], "N/A").alias("start_time"),
            clock_label(d["last_exit_minute"], "N/A").alias("end_time"),
            d["year"].alias("year"),
            d["duration_ms"].alias("duration_ms"),
        )

    def year_scope(year: Column) -> Column:
        days = F.filter("days", lambda d: d["year"] == year)
        return F.struct(scope_values(year)[1].alias("scope"), days.alias("days"))

    years = F.array_distinct(F.transform("days", lambda d: d["year"]))
    everything = F.array(F.struct(F.col("all_scope").alias("scope"), "days"))
    scoped = collected.withColumn("days", F.transform("days", record)).select(
        *keys, F.inline(F.concat(everything, F.transform(years, year_scope)))
    )

    def members(name: str) -> Column:
        days = F.filter("days", lambda d: category_conditions(d["duration_ms"], d["date"])[name])
        return F.transform(days, lambda d: F.struct(*(d[c].alias(c) for c in DAY_RECORD_FIELDS)))

    return scoped.select(*keys, "scope", *(members(name).alias(name) for name in CATEGORIES))


def category_lists(
    people: DataFrame, bounds: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Each category's day records as one date-ordered list per person and scope."""
    grouped = category_list_columns(people, bounds, keys)
    lists = F.array(
        *[F.struct(F.lit(n).alias("category"), F.col(n).alias("days")) for n in CATEGORIES]
    )
    return grouped.select(*keys, "scope", F.inline(lists))
