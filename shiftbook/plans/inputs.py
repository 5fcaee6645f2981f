"""Shared, lazily built inputs of the report queries for one table folder.

Every query reads the landing tables and derives the same intermediate DataFrames
(current versions, typed sessions, completed sessions, the daily series). Building them
once per folder keeps the query plans identical across queries; nothing here runs a job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shiftbook.operators import daily as daily_ops
from shiftbook.operators import records as record_ops
from shiftbook.operators import sessions as session_ops
from shiftbook.sources import tables


class Inputs:
    """Lazily derived DataFrames over the tables in `base_dir`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @cached_property
    def records(self) -> DataFrame:
        return tables.attendance_records(self.spark, self.base_dir)

    @cached_property
    def subscribers(self) -> DataFrame:
        return tables.subscribers(self.spark, self.base_dir)

    @cached_property
    def teams(self) -> DataFrame:
        return tables.teams(self.spark, self.base_dir)

    @cached_property
    def reviews(self) -> DataFrame:
        return tables.session_reviews(self.spark, self.base_dir)

    @cached_property
    def export_pages(self) -> DataFrame:
        return tables.export_pages(self.spark, self.base_dir)

    @cached_property
    def current(self) -> DataFrame:
        return record_ops.current_records(self.records)

    @cached_property
    def current_core(self) -> DataFrame:
        """Current versions carrying only the fields sessions are derived from."""
        return record_ops.current_records(self.records, payload=record_ops.SESSION_SOURCE_FIELDS)

    @cached_property
    def prepared(self) -> DataFrame:
        return session_ops.prepare_sessions(self.current_core)

    @cached_property
    def completed(self) -> DataFrame:
        return session_ops.completed_sessions(self.prepared)

    @cached_property
    def bounds(self) -> DataFrame:
        """Daily totals with first arrival and last exit minutes."""
        return daily_ops.daily_with_bounds(self.completed)

    @cached_property
    def daily(self) -> DataFrame:
        return daily_ops.daily_hours(self.completed, bounds=self.bounds)

    @cached_property
    def people(self) -> DataFrame:
        """Distinct people with at least one current record."""
        return self.current_core.select("subscriber_id").distinct()
