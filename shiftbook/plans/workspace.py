"""Where jobs keep their outputs, and how a table version is published.

Outputs live under the shared folder the cluster names in `spark.checkpoint.dir`. A
published table is append-only: each run writes a new version folder and then a commit
marker; readers take the newest committed version. A run that stops part-way leaves an
uncommitted folder that no reader sees, so re-running is always safe, and no job ever
deletes what an earlier run wrote.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRODUCT_FOLDER = "shiftbook"
# Bumped whenever what a job keeps in its folder changes meaning (for example how the
# current version of a session is chosen), so a job never resumes from older state.
LAYOUT_VERSION = 8


def work_root(spark: SparkSession) -> str:
    """The shared work folder: `spark.checkpoint.dir`.

    Only a session on one machine may leave it unset and gets a fresh local folder. On a
    cluster every executor would write to a disk of its own, so there it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="shiftbook-work-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def dataset_key(base_dir: str) -> str:
    """A stable folder name for the outputs derived from one table folder."""
    name = os.path.basename(base_dir.rstrip("/")) or "tables"
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{name}-{digest}"


def job_folder(spark: SparkSession, job: str, base_dir: str, table: str | None = None) -> str:
    """Where a job keeps its outputs. With `table`, a replaced table file gets a new folder.

    Jobs that resume need that: what they kept describes the old file. A table stored as a
    folder only gains files, so its folder stays.
    """
    folder = f"{work_root(spark)}/{PRODUCT_FOLDER}/v{LAYOUT_VERSION}/{job}/{dataset_key(base_dir)}"
    if table is None:
        return folder
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    files = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")
    first = files.limit(2).collect()
    if len(first) == 1 and first[0]["path"].endswith(f"/{table}.parquet"):
        state = f"{first[0]['modificationTime']} {first[0]['length']}"
        return f"{folder}-{hashlib.sha1(state.encode()).hexdigest()[:10]}"
    return folder


def table_state(spark: SparkSession, base_dir: str, table: str) -> str:
    """A short text that changes when the files of a table do; no data is read for it."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{base_dir.rstrip('/')}/{table}.parquet")
        .select(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)").alias("file"))
    )
    count, total = files.agg(F.count("file"), F.sum("file")).first()
    return f"{count} {total}"


def written_once(df: DataFrame) -> DataFrame:
    """`df` written to the shared work folder and read back, for results that are used often."""
    path = f"{work_root(df.sparkSession)}/{PRODUCT_FOLDER}/intermediate/{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet rows under `path`, or None if it doesn't exist; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_run_id() -> str:
    """Sortable by start time, unique across concurrent runs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """An append-only table folder: `versions/<run>` plus commit markers in `_commits`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, run_id: str) -> str:
        return f"{self.root}/versions/{run_id}"

    def write(self, df: DataFrame, run_id: str, partition_by: list[str] | None = None) -> str:
        path = self.version_path(run_id)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(self, run_id: str, source: str | None = None) -> None:
        """Publish a version; `source` tells which state of the input it was made from."""
        marker = self.spark.range(1).select(
            F.lit(run_id).alias("run_id"),
            F.current_timestamp().alias("committed_at"),
            F.lit(source).cast("string").alias("source"),
        )
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits/run={run_id}")

    def publish(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        run_id = new_run_id()
        self.write(df, run_id, partition_by)
        self.commit(run_id)
        return run_id

    def committed_runs(self, source: str | None = None) -> list[str]:
        markers = read_if_present(self.spark, f"{self.root}/_commits", "run_id STRING, source STRING")
        if markers is None:
            return []
        if source is not None:
            markers = markers.where(F.col("source") == source)
        return sorted(r[0] for r in markers.select("run_id").distinct().collect())

    def latest_run(self, source: str | None = None) -> str | None:
        """The newest committed version, of those made from `source` if it is given."""
        runs = self.committed_runs(source)
        return runs[-1] if runs else None

    def read(self, run_id: str | None = None) -> DataFrame:
        run = run_id or self.latest_run()
        if run is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.version_path(run))
