"""The report job: records in, every report table per scope plus one JSON summary document
per person out, published as a new committed version of the report folder. Records come
from the landing table or straight from exported JSON pages.

Typed sessions are written once inside the run folder and read back, and so is the daily
series made from them. Each report table starts from that short lineage instead of deriving
current versions from the input again; a lost executor recomputes from those files.

The views at the end answer questions about people from a stored report. Its commit names
the state of the table that it was made from, so a view never serves a report of other rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.operators import categories as cat_ops
from shiftbook.operators import daily as daily_ops
from shiftbook.operators import histograms, rollups
from shiftbook.operators.records import (
    SESSION_SOURCE_FIELDS,
    current_records,
    exported_sessions,
)
from shiftbook.operators.sessions import completed_sessions, prepare_sessions
from shiftbook.plans.inputs import Inputs
from shiftbook.plans.workspace import VersionedTable, job_folder, new_run_id, table_state
from shiftbook.sources import tables
from shiftbook.sources.export_pages import bad_pages, page_records, parse_pages, require_rows

KEY = "subscriber_id"

# Report tables, each written partitioned by scope.
SCOPED_TABLES = [
    "daily_hours",
    "day_details",
    "monthly_hours",
    "weekday_average",
    "arrival_histogram",
    "exit_histogram",
    "duration_categories",
    "category_counts",
]
# Tables that exist for the all-years scope only.
ALL_SCOPE_TABLES = ["yearly_comparison", "overall_summary"]
SUMMARY_FOLDER = "summary_documents"
SET_ASIDE_FOLDER = "malformed_pages"


@contextmanager
def _open_file_per_scope(spark: SparkSession) -> Iterator[None]:
    """Let each task write its scopes side by side instead of sorting all its rows by scope.

    Scopes are years, so they are few. A task that meets more than 40, from mistyped dates,
    sorts its remaining rows.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "40")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def yearly_stats(people: DataFrame, bounds: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """Per person, the ascending list of yearly statistics, each with that year's category lists.

    `duration_categories` holds the category lists over all years. Other columns of `people`
    are kept.
    """
    lists = lists if lists is not None else cat_ops.category_list_columns(people, bounds)
    daily = daily_ops.daily_hours(None, bounds=bounds)
    figures = ["days_worked", "total_hours", "avg_daily_hours", "days_met_9h", "days_not_met_9h"]
    # The long lists are already dealt out by person. They stay where they are, and each
    # person's few figures move to them.
    years = (
        rollups.yearly_comparison(daily)
        .groupBy(KEY)
        .agg(F.map_from_entries(F.collect_list(F.struct("year", F.struct(*figures)))).alias("figures"))
    )
    year = F.col("scope").try_cast("int")  # null for all years
    categories = F.struct(*cat_ops.CATEGORIES)
    dated = F.struct(year.alias("year"), categories.alias("duration_categories"))
    per_person = lists.groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.when(year.isNotNull(), dated))).alias("years"),
        F.first(F.when(year.isNull(), categories), ignorenulls=True).alias("duration_categories"),
    )

    def entry(y: Column) -> Column:
        of_year = F.element_at("figures", y["year"])
        return F.struct(
            y["year"].alias("year"),
            *(of_year[name].alias(name) for name in figures),
            y["duration_categories"].alias("duration_categories"),
        )

    joined = people.join(per_person, KEY, "left").join(years, KEY, "left")
    listed = F.transform("years", entry)
    empty = F.array().cast(joined.select(listed.alias("listed")).schema["listed"].dataType)
    return joined.select(
        *people.columns, F.coalesce(listed, empty).alias("yearly_stats"), "duration_categories"
    )


def summary_structs(people: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per person, the twelve-field summary: overall figures, yearly list, category lists."""
    lists = cat_ops.category_list_columns(people, bounds)
    overall = rollups.overall_summary(people, bounds)
    # Records without a person have neither yearly statistics nor lists.
    yearly = F.when(F.col(KEY).isNotNull(), F.col("yearly_stats")).alias("yearly_stats")
    return yearly_stats(overall, bounds, lists).select(
        KEY,
        F.struct(
            "start_date",
            "end_date",
            "days_count",
            "total_hours",
            "avg_daily_hours",
            "median_daily_hours",
            "days_met_9h",
            "days_not_met_9h",
            "avg_arrival",
            "avg_exit",
            yearly,
            "duration_categories",
        ).alias("summary"),
    )


def summary_documents(people: DataFrame, bounds: DataFrame) -> DataFrame:
    """One JSON text per person: ISO dates, explicit nulls, nested yearly and category lists."""
    return summary_structs(people, bounds).select(
        KEY, F.to_json("summary", {"ignoreNullFields": "false"}).alias("document")
    )


def report_tables(people: DataFrame, bounds: DataFrame, minutes: DataFrame) -> dict[str, DataFrame]:
    """Every report table as a DataFrame with a `scope` column."""
    daily = daily_ops.daily_hours(None, bounds=bounds)
    all_scope = F.lit(daily_ops.ALL_SCOPE).alias("scope")
    return {
        "daily_hours": daily_ops.with_scopes(daily),
        "day_details": daily_ops.day_details(bounds),
        "monthly_hours": rollups.monthly_hours(daily),
        "weekday_average": rollups.weekday_average(people, daily),
        "arrival_histogram": histograms.arrival_histogram(people, minutes),
        "exit_histogram": histograms.exit_histogram(people, minutes),
        "duration_categories": cat_ops.duration_categories(bounds),
        "category_counts": cat_ops.category_counts(people, bounds),
        "yearly_comparison": rollups.yearly_comparison(daily).select("*", all_scope),
        "overall_summary": rollups.overall_summary(people, bounds).select("*", all_scope),
    }


def write_report(
    current: DataFrame, report_root: str, source: str | None = None, set_aside: DataFrame | None = None
) -> str:
    """Write a report of the current session versions and return its folder.

    The report is a new version under `report_root`, committed only after every table is
    written; readers see the previous version until then. `source` is the state of the
    input, for later readers, and `set_aside` lists input that couldn't be read.
    """
    spark = current.sparkSession
    store = VersionedTable(spark, report_root)
    run_id = new_run_id()
    run_dir = store.version_path(run_id)
    work = f"{run_dir}/_work"

    typed = prepare_sessions(current).drop("id", "enter_ts", "exit_ts")
    sessions = _materialise(typed, f"{work}/sessions")
    completed = completed_sessions(sessions)
    bounds = _materialise(daily_ops.daily_with_bounds(completed), f"{work}/daily_bounds")
    people = _materialise(sessions.select(KEY).distinct(), f"{work}/people")

    with _open_file_per_scope(spark):
        for name, table in report_tables(people, bounds, completed).items():
            table.write.mode("errorifexists").partitionBy("scope").parquet(f"{run_dir}/{name}")
    summary_structs(people, bounds).select(KEY, "summary.*").write.mode("errorifexists").option(
        "ignoreNullFields", "false"
    ).json(f"{run_dir}/{SUMMARY_FOLDER}")
    if set_aside is not None:
        set_aside.write.mode("errorifexists").parquet(f"{run_dir}/{SET_ASIDE_FOLDER}")
    store.commit(run_id, source)
    return run_dir


def build_report(records: DataFrame, report_root: str, source: str | None = None) -> DataFrame:
    """Run the report job over landing records; returns (table_name, scope, row_count).

    Fails on empty input before writing anything.
    """
    require_rows(records, "attendance records")
    current = current_records(records, payload=SESSION_SOURCE_FIELDS)
    return written_row_counts(records.sparkSession, write_report(current, report_root, source))


def build_report_from_pages(pages: DataFrame, report_root: str) -> str:
    """Run the report job over exported JSON pages and return the report's folder.

    A record that names no person belongs to the page's. A session counts once, in its
    newest version, however often and on whatever pages it was exported. Malformed pages
    are listed in the report's folder. Pages without any record are an error; an earlier
    report then stays as it was.
    """
    parsed = parse_pages(pages)
    records = page_records(parsed, keep_fetch=True, name_owner=True)
    require_rows(records, "attendance records")
    return write_report(exported_sessions(records), report_root, set_aside=bad_pages(parsed))


def written_row_counts(spark: SparkSession, run_dir: str) -> DataFrame:
    """(table_name, scope, row_count) read back from a written report version."""
    counts = [
        spark.read.parquet(f"{run_dir}/{name}")
        .groupBy(F.col("scope").cast("string").alias("scope"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "scope", "row_count")
        for name in SCOPED_TABLES + ALL_SCOPE_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def attendance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report job over the landing table, published under the shared work folder."""
    source = table_state(spark, base_dir, tables.ATTENDANCE_RECORDS)
    records = Inputs(spark, base_dir).records
    return build_report(records, job_folder(spark, "attendance_report", base_dir), source)


def report_from_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report job over the table of export pages; returns each person's overall summary."""
    pages = Inputs(spark, base_dir).export_pages
    written = build_report_from_pages(pages, job_folder(spark, "report_from_exports", base_dir))
    summary = spark.read.parquet(f"{written}/overall_summary")
    return summary.select(
        KEY,
        "start_date",
        "end_date",
        "days_count",
        "days_met_9h",
        "days_not_met_9h",
        "total_hours",
        "avg_daily_hours",
        "median_daily_hours",
        "avg_arrival",
        "avg_exit",
    )


def yearly_stats_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person, the nested yearly statistics list, each year with its six category lists."""
    w = Inputs(spark, base_dir)
    return yearly_stats(w.people, w.bounds).select(KEY, "yearly_stats")


def summary_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person, the summary serialised as one JSON document."""
    w = Inputs(spark, base_dir)
    return summary_documents(w.people, w.bounds)


def latest_report(spark: SparkSession, report_root: str) -> str:
    """The folder of the newest report under `report_root`."""
    store = VersionedTable(spark, report_root)
    run = store.latest_run()
    if run is None:
        raise FileNotFoundError(f"no committed report under {report_root}")
    return store.version_path(run)


def matching_report(spark: SparkSession, base_dir: str) -> str:
    """The folder of a report made from the landing table as it is now, built if there is none."""
    store = VersionedTable(spark, job_folder(spark, "attendance_report", base_dir))
    source = table_state(spark, base_dir, tables.ATTENDANCE_RECORDS)
    run = store.latest_run(source)
    if run is None:
        attendance_report(spark, base_dir)
        run = store.latest_run(source)
    if run is None:
        raise RuntimeError(f"{tables.ATTENDANCE_RECORDS} changed while its report was written")
    return store.version_path(run)


def scope_text(year: int) -> str:
    return f"{year:04d}"


def stored_table(spark: SparkSession, report: str, name: str, chosen: Column | None = None) -> DataFrame:
    """A table of a stored report; a condition on `scope` limits which files are read."""
    rows = spark.read.parquet(f"{report}/{name}")
    return rows if chosen is None else rows.where(chosen)


def scope_view(spark: SparkSession, report: str, person: str, scope: str | None = None) -> DataFrame:
    """One person's day records for a scope, by date, from the report in the folder `report`.

    Without a scope the person's default (latest worked year, else all) is used. Only the
    chosen scope's partition is read, and the person filter is pushed into the scan.
    """
    mine = F.col(KEY) == person
    if scope is None:
        latest = stored_table(spark, report, "yearly_comparison", mine).agg(F.max("year")).first()[0]
        scope = scope_text(latest) if latest is not None else daily_ops.ALL_SCOPE
    return (
        stored_table(spark, report, "day_details", (F.col("scope") == scope) & mine)
        .select(
            KEY,
            "scope",
            "date",
            "year",
            "weekday",
            "total_hours",
            "meets_9h",
            "start_time",
            "end_time",
        )
        .orderBy("date")
    )


def person_scope_view(
    spark: SparkSession, report_root: str, person: str, scope: str | None = None
) -> DataFrame:
    """`scope_view` of the newest report under `report_root`."""
    return scope_view(spark, latest_report(spark, report_root), person, scope)


def busiest_person(records: DataFrame) -> str:
    """The subscriber with the most landing rows (ties to the smallest id): a demo default."""
    row = (
        records.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(KEY))
        .first()
    )
    return row[0]


def person_scope_view_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """The busiest person's day records in their latest year, from the stored report."""
    report = matching_report(spark, base_dir)
    return scope_view(spark, report, busiest_person(Inputs(spark, base_dir).records))


def year_view(
    spark: SparkSession, report: str, persons: Sequence[str] | None = None, year: int | None = None
) -> DataFrame:
    """Yearly figures and category day lists of people, from the report in the folder `report`.

    `persons` are subscriber ids (everyone by default) and `year` defaults to the latest year
    in which each person worked. Who didn't work in the year has no row. Only the day records
    of years that are shown are read. A day has one record in each category it belongs to, so
    the lists are bounded by the calendar.
    """
    known = F.lit(True) if persons is None else F.col(KEY).isin(list(persons))
    figures = ["days_worked", "total_hours", "avg_daily_hours", "days_met_9h", "days_not_met_9h"]
    years = stored_table(spark, report, "yearly_comparison", known).select(KEY, "year", *figures)
    if year is None:
        latest = years.groupBy(KEY).agg(F.max(F.struct("year", *figures)).alias("latest"))
        years = latest.select(KEY, "latest.*")
        shown = [scope_text(r["year"]) for r in years.select("year").distinct().collect()]
    else:
        years, shown = years.where(F.col("year") == year), [scope_text(year)]

    days = stored_table(spark, report, "duration_categories", F.col("scope").isin(shown) & known)
    record = F.struct(*cat_ops.DAY_RECORD_FIELDS)
    lists = (
        days.withColumn("year", F.year("date"))
        # Other people's days of a shown year are left out before lists are made.
        .join(years.select(KEY, "year"), [KEY, "year"], "left_semi")
        .groupBy(KEY, "year")
        .agg(
            *(
                F.sort_array(F.collect_list(F.when(F.col("category") == name, record))).alias(name)
                for name in cat_ops.CATEGORIES
            )
        )
    )
    entries = F.array(
        *(F.struct(F.lit(name).alias("category"), F.col(name).alias("days")) for name in cat_ops.CATEGORIES)
    )
    return years.join(lists, [KEY, "year"]).select(
        KEY, "year", *figures, entries.alias("duration_categories")
    )


def person_year_report(
    spark: SparkSession, base_dir: str, persons: Sequence[str] | None = None, year: int | None = None
) -> DataFrame:
    """`year_view` of the landing table's report, which is built first unless it is up to date."""
    return year_view(spark, matching_report(spark, base_dir), persons, year)
