"""Word counts of a collection, and log-likelihoods that need the count of every word."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.common import text_slices, utf8_texts

# A word counts as common from this share of all words on, so at most 1 / COMMON_SHARE do.
COMMON_SHARE = 2e-6
FLUSH_AT = 200_000


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """word and how often it occurs in all of `docs`; counted within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            columns = [pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "count"])

        for batch in text_slices(batches):
            for text in utf8_texts(batch.column(0)):
                held.update(words_of(text))
            if len(held) >= FLUSH_AT:
                yield flushed()
                held.clear()
        yield flushed()

    counted = docs.select("text").mapInArrow(count, "word BINARY, count BIGINT")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))
