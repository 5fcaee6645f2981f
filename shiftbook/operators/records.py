"""Record versions: reduce landing rows to one current version per session id.

The landing table holds every version of a session as it arrived: the early `started`
snapshot, the `completed` one, later manual corrections and exact repeats of batches
loaded twice. All reductions here are aggregations by id (a `max` over one struct, or
`max_by`): each mapper keeps one candidate per id before the shuffle (partial
aggregation), and no id's versions are ever collected into a list. Text-valued buffers
make Spark use its sort-based aggregate, which spills to disk instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.sources.tables import RECORD_FIELDS

LANDING_COLUMNS = RECORD_FIELDS + ["ingested_at"]


# Fields the typed session columns are derived from.
SESSION_SOURCE_FIELDS = [
    "subscriber_id",
    "enter_date_time",
    "exit_date_time",
    "duration_minutes",
    "status",
]


# Winner order: latest update, then latest landing; rows that still tie are ranked by these
# fields (greatest first, a null below any value) so the pick is the same on every run.
VERSION_ORDER = [
    "updated_at",
    "ingested_at",
    "status",
    "duration_minutes",
    "exit_date_time",
    "enter_date_time",
    "subscriber_id",
    "created_at",
    "is_exact",
    "work_description",
]


def current_records(records: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One row per id: the version with the greatest updated_at (as text), then ingested_at.

    Values are copied unchanged; exact repeats are identical, so whichever wins is the same.
    `payload` limits the columns carried with the winner (default: all). The winner is the
    max of one struct whose leading fields are the order above, so no column is carried
    twice, and carrying only what a query needs keeps wide text such as work descriptions
    out of the shuffle. A pruned payload orders by the longest prefix of VERSION_ORDER it
    carries, which yields the same values for those columns as the full order does.
    """
    wanted = [c for c in LANDING_COLUMNS if c != "id" and (payload is None or c in payload)]
    fields = VERSION_ORDER[:2]
    for c in VERSION_ORDER[2:]:
        if c not in wanted:
            break
        fields.append(c)
    fields += [c for c in wanted if c not in fields]
    return (
        records.groupBy("id")
        .agg(F.max(F.struct(*fields)).alias("w"))
        .select("id", *[F.col(f"w.{c}").alias(c) for c in wanted])
    )


def version_history(records: DataFrame) -> DataFrame:
    """Per id landed more than once: rows, distinct versions, statuses and landing span."""
    # Grouping compares nulls as equal, so each group is one distinct version. Hashing on
    # id first lets both aggregations reuse one exchange instead of shuffling twice.
    per_version = (
        records.select(*LANDING_COLUMNS).repartition("id").groupBy(*LANDING_COLUMNS)
    ).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        per_version.groupBy("id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.sort_array(F.collect_set("status")).alias("statuses"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .where(F.col("rows") >= 2)
        .select(
            "id",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("versions").cast("bigint").alias("versions"),
            "statuses",
            "first_ingested",
            "last_ingested",
        )
    )


def dated_versions(landed: DataFrame) -> DataFrame:
    """Each session's history: its source columns with valid_from and valid_to.

    At any moment the valid version is the current one of what had landed by then. A version
    that lands after a newer update never becomes valid, and periods in which no source
    column changes are one. valid_to is null for the last period. The function also takes its
    own result, with valid_from as ingested_at, together with rows that landed later.
    """
    order = [c for c in VERSION_ORDER if c != "ingested_at"]
    best = landed.groupBy("id", "ingested_at").agg(F.max(F.struct(*order)).alias("version"))
    by_landing = Window.partitionBy("id").orderBy("ingested_at")
    newest_before = F.max("version.updated_at").over(by_landing.rowsBetween(Window.unboundedPreceding, -1))
    valid = best.withColumn("before", newest_before).where("before IS NULL OR version.updated_at >= before")
    changed = valid.withColumn("last", F.lag("version").over(by_landing)).where("NOT version <=> last")
    return changed.select(
        "id",
        *(F.col(f"version.{c}").alias(c) for c in RECORD_FIELDS if c != "id"),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(by_landing).alias("valid_to"),
    )


def newest_exports(page_records: DataFrame) -> DataFrame:
    """One row per id that the pages hold: its newest exported version.

    That has the greatest updated_at (as text, a null being oldest), then the latest
    fetched_at, the greatest page_id and the greatest record_pos. Records without an id are
    left out.
    """
    order = ["updated_at", "fetched_at", "page_id", "record_pos"]
    others = [c for c in RECORD_FIELDS if c not in ("id", "updated_at")]
    return (
        page_records.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct(*order, *others)).alias("w"))
        .select("id", *[F.col(f"w.{c}").alias(c) for c in RECORD_FIELDS if c != "id"])
    )


def exported_sessions(page_records: DataFrame) -> DataFrame:
    """The sessions that exported pages tell of, each once, however often it was fetched.

    Identified records count in their newest version, others as often as they differ.
    """
    nameless = page_records.where(F.col("id").isNull()).select(*RECORD_FIELDS).distinct()
    return newest_exports(page_records).select(*RECORD_FIELDS).unionByName(nameless)


def merge_versions(current: DataFrame, page_records: DataFrame) -> DataFrame:
    """Merge page records into a current-session table by id, newest version winning.

    `current` has the ten record fields; `page_records` has them plus `page_id` and
    `fetched_at`. The winner has the greatest updated_at (text; null is oldest); on equal
    updated_at a page record beats the landing record, then the latest fetched_at, then
    the greatest page_id. The merge is a pure function of its inputs, so re-running it
    gives the same table.
    """
    landing = current.select(
        *RECORD_FIELDS,
        F.lit(0).alias("_source_rank"),
        F.lit(None).cast("timestamp_ntz").alias("_fetched_at"),
        F.lit(None).cast("bigint").alias("_page_id"),
    )
    pages = page_records.where(F.col("id").isNotNull()).select(
        *RECORD_FIELDS,
        F.lit(1).alias("_source_rank"),
        F.col("fetched_at").alias("_fetched_at"),
        F.col("page_id").alias("_page_id"),
    )
    order = F.struct(
        F.col("updated_at").isNotNull(),
        F.col("updated_at"),
        F.col("_source_rank"),
        F.col("_fetched_at"),
        F.col("_page_id"),
        *[F.col(c) for c in VERSION_ORDER[2:] if c != "ingested_at"],
    )
    others = [c for c in RECORD_FIELDS if c != "id"]
    return (
        landing.unionByName(pages)
        .groupBy("id")
        .agg(F.max_by(F.struct(*others), order).alias("w"))
        .select("id", *[F.col(f"w.{c}").alias(c) for c in others])
    )
