"""Incremental maintenance of current sessions and daily hours from landed increments.

State lives in one folder as append-only delta logs plus commit markers:

- `sessions/seq=<n>/attempt=<a>`: the versions that an increment landed, as they came;
- `daily/seq=<n>/attempt=<a>`: sessions and duration of the rewritten person-days (no
  sessions when a day lost all its usable ones);
- `_commits/commit=<n>`: the attempt that counts and the last ingested_at it covers.

An increment touches the person-days of the old and the new current version of every id
it carries. Daily totals are exact sums, so such a day is brought up to date by taking off
what the old versions gave and adding what the new ones give; no other session is parsed.
Old versions are found by one join of the sessions log with the landed ids, which reads only
the columns that daily hours depend on. Readers take, per person-day, the row of the highest
committed sequence, so a refresh that stops before its commit marker leaves nothing visible
and is simply run again under the same sequence number.

Every `snapshot_every` increments the commit holds the whole state instead of a delta;
readers start at the newest snapshot, so the cost of a read stays bounded however long
the stream runs.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.plans.workspace import read_if_present
from shiftbook.operators.daily import DAILY_COLUMNS, with_day_figures
from shiftbook.operators.records import LANDING_COLUMNS, SESSION_SOURCE_FIELDS, current_records
from shiftbook.operators.sessions import dated, is_completed, prepare_sessions
from shiftbook.sources.tables import LANDING_SCHEMA_DDL

KEY = "subscriber_id"
# What decides between versions of a session and what they give to a day.
VERSION_FIELDS = [*SESSION_SOURCE_FIELDS, "updated_at", "ingested_at"]
DAILY_SCHEMA_DDL = "subscriber_id STRING, date DATE, sessions BIGINT, duration_ms BIGINT"
COMMITS_DDL = "seq BIGINT, attempt STRING, watermark TIMESTAMP_NTZ, snapshot BOOLEAN"


class DailyState:
    """Current sessions and the daily series, maintained increment by increment."""

    def __init__(self, spark: SparkSession, root: str, snapshot_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot_every = snapshot_every
        self._known_commits: list[tuple[int, str, object, bool]] | None = None

    # ------------------------------------------------------------ commits

    def _commit_rows(self) -> list[tuple[int, str, object, bool]]:
        """Commit markers (a handful of tiny rows), read once and refreshed after a commit.

        One state folder has one writer at a time, so the cached list stays current.
        """
        if self._known_commits is None:
            markers = read_if_present(self.spark, f"{self.root}/_commits", COMMITS_DDL)
            rows = markers.collect() if markers is not None else []
            # Of attempts that both committed a sequence number, any one is complete.
            by_seq = {r["seq"]: r for r in sorted(rows, key=lambda r: (r["seq"], r["attempt"]))}
            self._known_commits = [
                (r["seq"], r["attempt"], r["watermark"], bool(r["snapshot"])) for r in by_seq.values()
            ]
        return self._known_commits

    def _commits(self) -> list[tuple[int, str, object]]:
        return [(seq, att, mark) for seq, att, mark, _ in self._commit_rows()]

    def _live_commits(self) -> list[tuple[int, str, object]]:
        """Commits from the newest snapshot on: the only ones a reader needs."""
        rows = self._commit_rows()
        start = max((i for i, r in enumerate(rows) if r[3]), default=0)
        return [(seq, att, mark) for seq, att, mark, _ in rows[start:]]

    def committed_seqs(self) -> set[int]:
        return {seq for seq, _, _ in self._commits()}

    def watermark(self):
        """The greatest ingested_at covered by committed increments, or None."""
        marks = [w for _, _, w in self._commits() if w is not None]
        return max(marks) if marks else None

    def next_seq(self) -> int:
        seqs = self.committed_seqs()
        return max(seqs) + 1 if seqs else 0

    def _read_deltas(self, kind: str, schema: str) -> DataFrame | None:
        """Committed deltas since the newest snapshot, with their seq; None before the first."""
        frames = [
            self.spark.read.schema(schema)
            .parquet(f"{self.root}/{kind}/seq={seq}/attempt={att}")
            .withColumn("seq", F.lit(seq).cast("bigint"))
            for seq, att, _ in self._live_commits()
        ]
        return reduce(DataFrame.unionByName, frames) if frames else None

    # ------------------------------------------------------------ reads

    def current_sessions(self) -> DataFrame:
        """One landing row per id: its newest version over all committed increments."""
        log = self._read_deltas("sessions", LANDING_SCHEMA_DDL)
        return self.spark.createDataFrame([], LANDING_SCHEMA_DDL) if log is None else current_records(log)

    def daily(self) -> DataFrame:
        """The maintained daily table: the latest committed row per person-day, if not deleted."""
        log = self._read_deltas("daily", DAILY_SCHEMA_DDL)
        if log is None:
            log = self.spark.createDataFrame([], DAILY_SCHEMA_DDL + ", seq BIGINT")
        # Each number on its own, as a struct of them would have to be sorted to be aggregated.
        latest = log.groupBy(KEY, "date").agg(
            *(F.max_by(c, "seq").alias(c) for c in ("sessions", "duration_ms"))
        )
        return with_day_figures(latest.where(F.col("sessions") > 0)).select(KEY, *DAILY_COLUMNS)

    def _days_after(self, old: DataFrame | None, new: DataFrame, everything: bool) -> DataFrame:
        """The person-days of the `old` and `new` versions, after these replaced those.

        A day that loses its last usable session has none left. With `everything`, all other
        days are returned too, and emptied ones are not.
        """

        def booked(versions: DataFrame, sign: int) -> DataFrame:
            # Sessions that don't count are nulls here: a filter would parse every text twice.
            return prepare_sessions(versions).select(
                KEY,
                "date",
                F.when(is_completed(), F.lit(sign).cast("bigint")).alias("sessions"),
                F.when(is_completed(), F.col("duration_ms") * sign).alias("duration_ms"),
                F.lit(None).cast("bigint").alias("seq"),
            )

        # Changes have no sequence number; the days that they change have.
        parts = booked(new, 1)
        if old is not None:
            parts = parts.unionByName(booked(old, -1)).unionByName(self._read_deltas("daily", DAILY_SCHEMA_DDL))
        change = F.col("seq").isNull() & F.col("sessions").isNotNull()

        def total(column: str) -> Column:
            before = F.coalesce(F.max_by(column, "seq"), F.lit(0))
            return (before + F.coalesce(F.sum(F.when(change, F.col(column))), F.lit(0))).alias(column)

        days = parts.groupBy(KEY, "date").agg(
            total("sessions"), total("duration_ms"), F.max(change).alias("touched")
        )
        return dated(days).where(F.col("sessions") > 0 if everything else F.col("touched")).drop("touched")

    # ------------------------------------------------------------ writes

    def apply(self, increment: DataFrame, seq: int | None = None) -> bool:
        """Fold landed rows into the state under sequence `seq`; False when nothing to do.

        A sequence that is already committed is skipped, which makes replays harmless.
        """
        seq = self.next_seq() if seq is None else seq
        if seq in self.committed_seqs():
            return False
        inc = increment.select(*LANDING_COLUMNS)
        landed, mark = inc.agg(F.count(F.lit(1)), F.max("ingested_at")).first()
        if landed == 0:
            return False
        spark = self.spark
        attempt = uuid.uuid4().hex[:12]
        snapshot = self.snapshot_every > 0 and seq > 0 and seq % self.snapshot_every == 0
        log = self._read_deltas("sessions", LANDING_SCHEMA_DDL)
        sessions = f"{self.root}/sessions/seq={seq}/attempt={attempt}"
        if snapshot and log is not None:
            # The whole state after this increment: later reads start here.
            current_records(log.drop("seq").unionByName(inc)).write.parquet(sessions)
        else:
            inc.write.parquet(sessions)
            inc = spark.read.schema(LANDING_SCHEMA_DDL).parquet(sessions)
        old, landed_versions = None, inc.select("id", *VERSION_FIELDS)
        if log is not None:
            # The replaced versions are written once, as several steps need them.
            replaced = current_records(log.join(inc.select("id"), "id", "left_semi"), VERSION_FIELDS)
            stage = f"{self.root}/_stage/seq={seq}/attempt={attempt}"
            replaced.write.parquet(stage)
            old = spark.read.schema(replaced.schema).parquet(stage)
            landed_versions = landed_versions.unionByName(old)
        new = current_records(landed_versions, SESSION_SOURCE_FIELDS)
        rewritten = self._days_after(old, new, everything=snapshot)
        rewritten.write.parquet(f"{self.root}/daily/seq={seq}/attempt={attempt}")
        marker = spark.range(1).select(
            F.lit(seq).cast("bigint").alias("seq"),
            F.lit(attempt).alias("attempt"),
            F.lit(None if mark is None else mark.isoformat(sep=" ")).cast("timestamp_ntz").alias("watermark"),
            F.lit(snapshot).alias("snapshot"),
        )
        marker.coalesce(1).write.parquet(f"{self.root}/_commits/commit={seq}-{attempt}")
        self._known_commits = None
        return True


def refresh_from_landing(state: DailyState, records: DataFrame) -> bool:
    """Apply every landing row newer than the state's watermark as one increment."""
    mark = state.watermark()
    if mark is None:
        return state.apply(records)
    since = F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz")
    return state.apply(records.where(F.col("ingested_at") > since))


def increment_cuts(records: DataFrame, parts: int) -> list:
    """`parts - 1` ingested_at cut points that split the landing table into increments."""
    probs = [i / parts for i in range(1, parts)]
    cuts = records.select(
        F.percentile_approx("ingested_at", probs, 1000).alias("q")
    ).first()["q"]
    return sorted(set(cuts or []))
