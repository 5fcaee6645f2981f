"""Remove passages of words that repeat, found by an anchor of half a window's length.

Each window is represented by one short run of words in it. Runs that occur once drop out,
and so does most text. Contexts that are equal around a run repeat wholly; where they
differ, their windows are compared at full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.common import stored
from shiftbook.llm.repeats import remove_repeats


def word_units(text: bytes):
    words = text.split()
    digest = xxhash.xxh64_intdigest
    return (
        len(words),
        lambda: np.array([digest(w) for w in words], np.uint64),
        lambda start, end: b" ".join(words[start:end]),
    )


def kept_words(text: bytes, removed: np.ndarray) -> tuple:
    words = text.split()
    kept = b" ".join([w for w, gone in zip(words, removed.tolist(), strict=True) if not gone])
    return len(words), int(removed.sum()), hashlib.sha256(kept).hexdigest()


def windows(contexts: DataFrame, length: int) -> DataFrame:
    """Each window of `length` words in the contexts, by a 128-bit hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, version, start, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = content.split(b" ")
                for k in range(len(words) - length + 1):
                    rows.append((xxhash.xxh3_128_digest(b" ".join(words[k : k + length])), doc_id, version, start + k))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.binary(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["content", "doc_id", "version", "start"],
            )

    return contexts.select("doc_id", "version", "start", "content").mapInArrow(
        cut, "content BINARY, doc_id BIGINT, version INT, start INT"
    )


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 after removing repeated word windows.

    A word goes if a window of `window` words that covers it also starts earlier. Windows
    are judged on the input. Texts with fewer words, empty and null texts lose nothing.
    Columns besides doc_id and text are ignored; see `remove_repeats` for odd ids.
    """

    def judge(contexts: DataFrame) -> DataFrame:
        found = stored(windows(contexts, window))
        first = found.groupBy("content").agg(
            F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("times")
        )
        return (
            found.join(first.where("times > 1"), "content")
            .where(F.struct("doc_id", "start") > F.col("first"))
            .select("doc_id", "version", "start", F.lit(window).alias("size"))
        )

    return remove_repeats(
        docs,
        word_units,
        window,
        max(1, window // 2),
        judge,
        kept_words,
        "n_words BIGINT, n_removed BIGINT, kept_sha256 STRING",
    )
