"""One-hour arrival and exit histograms per person and scope over a data-driven range.

The range runs from floor(min) to ceil(max) of the clock values in hours; if those are
equal each side widens by one hour within 0..24, and no values give 0..24. The last bin
also holds a value equal to the top edge. Everything is one aggregation per
(person, scope) with 24 conditional hour counts, so no spine join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.operators.daily import ALL_SCOPE, DEFAULT_KEYS
from shiftbook.operators.rollups import scope_pairs_rows

HOURS = 24


def clock_histogram(
    people: DataFrame, completed: DataFrame, minute_col: str, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Sessions per one-hour bin of `minute_col` for every person and scope."""
    scopes = F.array_compact(
        F.array(F.lit(ALL_SCOPE), F.lpad(F.year("date").cast("string"), 4, "0"))
    )
    rows = completed.select(
        *keys, F.explode(scopes).alias("scope"), F.col(minute_col).alias("m")
    ).unionByName(scope_pairs_rows(people, {"m": "int"}, keys))
    hour = F.floor(F.col("m") / 60)
    grouped = rows.groupBy(*keys, "scope").agg(
        F.min("m").alias("lo_m"),
        F.max("m").alias("hi_m"),
        *[F.count(F.when(hour == h, F.lit(1))).alias(f"h{h}") for h in range(HOURS)],
    )
    lo0 = F.coalesce(F.floor(F.col("lo_m") / 60), F.lit(0)).cast("int")
    hi0 = F.coalesce(F.ceil(F.col("hi_m") / 60), F.lit(HOURS)).cast("int")
    same = lo0 == hi0
    ranged = grouped.select(
        *keys,
        "scope",
        F.when(same, F.greatest(lo0 - 1, F.lit(0))).otherwise(lo0).alias("lo"),
        F.when(same, F.least(hi0 + 1, F.lit(HOURS))).otherwise(hi0).alias("hi"),
        # Index h holds hour h; index 24 is always 0 so the top-edge fold can read it.
        F.array(*[F.col(f"h{h}") for h in range(HOURS)], F.lit(0).cast("bigint")).alias("c"),
    )
    b = F.col("bin_start")
    return ranged.select(
        *keys, "scope", F.explode(F.sequence("lo", F.col("hi") - 1)).alias("bin_start"), "hi", "c"
    ).select(
        *keys,
        "scope",
        b.cast("int").alias("bin_start"),
        (b + 1).cast("int").alias("bin_end"),
        (
            F.element_at("c", b + 1)
            + F.when(b == F.col("hi") - 1, F.element_at("c", F.col("hi") + 1)).otherwise(0)
        ).cast("bigint").alias("sessions"),
    )


def arrival_histogram(
    people: DataFrame, completed: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    return clock_histogram(people, completed, "arrival_minute", keys)


def exit_histogram(
    people: DataFrame, completed: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    return clock_histogram(people, completed, "exit_minute", keys)
