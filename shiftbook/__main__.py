"""Command line: run the report job over a table folder or exported JSON files.

    python -m shiftbook report --tables /data/attendance --out /shared/reports/attendance
    python -m shiftbook report --exports /data/exports --out /shared/reports/attendance

Writes every report table partitioned by scope and one JSON summary document per person
as a new committed version under --out, then prints the rows written per table and scope.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shiftbook.plans.report_job import (
    SET_ASIDE_FOLDER,
    build_report,
    build_report_from_pages,
    written_row_counts,
)
from shiftbook.sources import export_pages, tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shiftbook")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="write every report table and summary document")
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding attendance_records.parquet")
    source.add_argument("--exports", help="exported JSON file, or a folder of them")
    report.add_argument("--json-lines", action="store_true", help="exports hold one envelope per line")
    report.add_argument("--out", required=True, help="report folder (a new version is added)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("shiftbook-report").getOrCreate()
    if args.exports:
        pages = export_pages.file_pages(spark, args.exports, args.json_lines)
        written = build_report_from_pages(pages, args.out)
        counts = written_row_counts(spark, written)
        malformed = spark.read.parquet(f"{written}/{SET_ASIDE_FOLDER}").count()
        if malformed:
            print(f"{malformed} malformed exports set aside", file=sys.stderr)
    else:
        counts = build_report(tables.attendance_records(spark, args.tables), args.out)
    for row in counts.orderBy("table_name", "scope").collect():
        print(f"{row.table_name}\t{row.scope}\t{row.row_count}")


if __name__ == "__main__":
    main()
