"""Helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.plans.workspace import PRODUCT_FOLDER, work_root


def stored(df: DataFrame) -> DataFrame:
    """Write `df` once to the shared work folder and read it back.

    The result no longer depends on the executors that computed it, so a lost executor
    costs only a re-read, and every later use shares one computation.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/{PRODUCT_FOLDER}/text-work/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")


def benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")


def id_fold(column: str = "doc_id", folds: int = 5):
    """The cross-validation fold of a row: CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def text_slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into small ones, so a task holds few texts as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; a missing text counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]
