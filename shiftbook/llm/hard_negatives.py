"""Mine hard negatives: rows of another label that score a set share of a positive's score.

Vectors are scanned vertically. A task holds its rows as one column per dimension and reads
the columns in the order in which an anchor's components fall in size. After each few
columns, the least and greatest that the others can still add bound every row's final score.
Rows that can't reach the wanted scores drop out of the candidates, most of them early, and
only the rest get exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.common import stored

COLUMNS_A_STEP = 8
ROWS_A_BLOCK = 1 << 16
LARGEST = 1 << 26  # of a scaled component, so that scores of up to 2048 components fit a BIGINT


class ColumnBlock:
    """Rows of one task, with a column for each dimension and its least and greatest value."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, largest: float):
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        # Floating-point sums of whole numbers are exact below 2**53, and much faster.
        fast = float(np.abs(vectors).max(initial=0)) * largest * vectors.shape[1] < 2**52
        self.columns = np.ascontiguousarray(vectors[order].T, np.float64 if fast else np.int64)
        self.least = self.columns.min(axis=1, initial=0)
        self.greatest = self.columns.max(axis=1, initial=0)

    def same_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))


def scan(block: ColumnBlock, anchor: np.ndarray, rows: np.ndarray, bounds) -> tuple[np.ndarray, np.ndarray]:
    """Candidates among `rows` and their exact scores.

    `bounds` gets the least and greatest possible score of each candidate and returns the
    least and greatest score that is still wanted.
    """
    size = max(len(anchor), len(block.columns))
    query = np.zeros(size, block.columns.dtype)
    query[: len(anchor)] = anchor
    query = query[: len(block.columns)]
    order = np.argsort(-np.abs(query), kind="stable")
    low, high = query * block.least, query * block.greatest
    low, high = np.minimum(low, high)[order], np.maximum(low, high)[order]
    low_left = low.sum() - np.cumsum(low)
    high_left = high.sum() - np.cumsum(high)
    scores = np.zeros(len(rows), query.dtype)
    for start in range(0, len(order), COLUMNS_A_STEP):
        dims = order[start : start + COLUMNS_A_STEP]
        columns = block.columns[dims]
        scores = scores + query[dims] @ (columns if len(rows) == columns.shape[1] else columns[:, rows])
        last = min(start + COLUMNS_A_STEP, len(order)) - 1
        least, greatest = scores + low_left[last], scores + high_left[last]
        wanted = bounds(least, greatest)
        keep = (greatest >= wanted[0]) & (least <= wanted[1])
        if not keep.all():
            rows, scores = rows[keep], scores[keep]
        if not len(rows):
            break
    return rows, scores.astype(np.int64)


def kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def first_by_score(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def blocks(batches: Iterator[pa.RecordBatch], anchors: list) -> Iterator[ColumnBlock]:
    """The rows of a task in column blocks; shorter vectors count as ending in zeros."""
    largest = max((float(np.abs(vector).max(initial=0)) for _, _, vector in anchors), default=0.0)
    held: list[pa.RecordBatch] = []

    def block() -> ColumnBlock:
        table = pa.Table.from_batches(held).combine_chunks()
        vectors = table.column(2).combine_chunks()
        sizes = np.diff(vectors.offsets.to_numpy())
        values = vectors.flatten().to_numpy()
        width = max(1, int(sizes.max(initial=1)))
        if (sizes == width).all():
            dense = values.reshape(-1, width)
        else:
            dense = np.zeros((len(sizes), width), np.int64)
            dense[np.arange(width) < sizes[:, None]] = values
        return ColumnBlock(table.column(0).to_numpy(), table.column(1).to_numpy(), dense, largest)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_A_BLOCK:
            yield block()
            held = []
    if held:
        yield block()


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the components as whole numbers, of the rows that take part."""
    component = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / scale))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("label").cast("bigint").alias("label"),
        component.cast("array<bigint>").alias("embedding"),
    )


def best_positives(rows: DataFrame, anchors: list, count: int) -> DataFrame:
    """The `count` rows of each anchor's label with the highest scores: one row for each."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, shared.value):
            for anchor_id, label, anchor in shared.value:
                here = block.same_label(label)
                alike = np.arange(here.start, here.stop)
                alike = alike[block.ids[alike] != anchor_id]
                found, scores = scan(
                    block, anchor, alike, lambda least, _: (kth_largest(least, count), np.inf)
                )
                best = first_by_score(block.ids[found], scores, count)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(best), anchor_id)),
                        pa.array(block.ids[found[best]]),
                        pa.array(scores[best]),
                    ],
                    ["anchor_id", "positive_id", "positive_score"],
                )

    found = rows.mapInArrow(search, "anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def windowed_negatives(
    rows: DataFrame, anchors: list, windows: dict[int, np.ndarray], count: int
) -> DataFrame:
    """Per task, the first `count` rows of other labels in each score window of an anchor."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = shared.value
        for block in blocks(batches, anchors):
            everyone = np.arange(len(block.ids))
            for anchor_id, label, anchor in anchors:
                limits = windows.get(anchor_id)
                if limits is None:
                    continue

                def wanted(least: np.ndarray, greatest: np.ndarray, limits=limits) -> tuple[float, float]:
                    needs = []
                    for low, high in limits:
                        sure = least[(least >= low) & (greatest <= high)]
                        needs.append(max(low, kth_largest(sure, count)))
                    return min(needs), limits[:, 1].max()

                own = block.same_label(label)
                others = everyone if own.start == own.stop else np.delete(everyone, own)
                found, scores = scan(block, anchor, others, wanted)
                ids = block.ids[found]
                order = first_by_score(ids, scores, len(ids))
                ids, scores = ids[order], scores[order]
                kept = np.zeros(len(ids), bool)
                for low, high in limits:
                    kept[np.flatnonzero((scores >= low) & (scores <= high))[:count]] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(kept.sum(), anchor_id)), pa.array(ids[kept]), pa.array(scores[kept])],
                    ["anchor_id", "negative_id", "negative_score"],
                )

    return rows.mapInArrow(search, "anchor_id BIGINT, negative_id BIGINT, negative_score BIGINT")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    shares: tuple[int, int] = (30, 90),
    scale: int = 256,
    anchors_a_scan: int = 16_384,
) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    `vectors` has vec_id, label and embedding; `is_anchor` is a condition on vec_id. Components
    become floor(scale * x), and a score is the inner product with the anchor. The first
    `positives` other rows of an anchor's label are its positives, and the first `negatives`
    rows of other labels whose score is between `shares` percent of the positive's score are
    returned, ranked from 1. Higher scores come first, then smaller ids.

    Rows with a null id, label, vector or component take no part, nor do components that
    aren't finite or come to 2^26 or more when scaled. Vectors of different lengths compare as
    if the shorter ended in zeros. A row that repeats a vec_id takes part as often as it
    occurs, but is no positive of itself, and its least version alone is the anchor.
    Columns besides the three are ignored. All rows are scanned for `anchors_a_scan` anchors at a time,
    so what each task gets of them stays bounded.
    """
    rows = stored(whole_numbers(vectors, scale))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_A_BLOCK)
    asking = rows.where(is_anchor)
    scans = max(1, -(-asking.count() // anchors_a_scan))
    found = None
    for number in range(scans):
        mine = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(scans)) == number)
        first = mine.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("version"))
        anchors = [
            (r["vec_id"], r["label"], np.array(r["embedding"], np.int64))
            for r in first.select("vec_id", "version.*").toLocalIterator()
        ]
        best = stored(best_positives(rows.coalesce(tasks), anchors, positives))
        windows: dict[int, list] = {}
        for r in best.where("positive_score >= 0").toLocalIterator():
            score = r["positive_score"]
            windows.setdefault(r["anchor_id"], []).append((-(-score * shares[0] // 100), score * shares[1] // 100))
        limits = {anchor: np.array(pairs, np.int64) for anchor, pairs in windows.items()}
        near = windowed_negatives(rows.coalesce(tasks), anchors, limits, negatives)
        fits = (F.col("negative_score") * 100 >= F.col("positive_score") * shares[0]) & (
            F.col("negative_score") * 100 <= F.col("positive_score") * shares[1]
        )
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
        ranked = (
            near.join(best, "anchor_id")
            .where(fits)
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        )
        found = stored(ranked) if found is None else found.union(stored(ranked))
    return found
