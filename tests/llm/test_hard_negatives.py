"""Hard negatives of small made-up vectors against all inner products."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shiftbook.llm import hard_negatives as mining

DDL = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def all_products(rows, is_anchor, positives, negatives) -> Counter:
    usable = []
    for i, vector, label in rows:
        if None in (i, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable.append((i, label, [math.floor(256 * x) for x in vector]))
    found = Counter()
    for anchor in sorted({i for i, _, _ in usable if is_anchor(i)}):
        _, label, query = min(row for row in usable if row[0] == anchor)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), i, other) for i, other, v in usable if i != anchor
        )
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            found.update(
                (anchor, positive, k + 1, s[1], -score, -s[0]) for k, s in enumerate(fits[:negatives])
            )
    return found


def check(spark, rows, positives=5, negatives=10, **options):
    vectors = spark.createDataFrame(rows, DDL)
    found = mining.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives, negatives, **options)
    expected = all_products(rows, lambda i: i % 10 == 0, positives, negatives)
    assert Counter(map(tuple, found.collect())) == expected
    return expected


def made_up_vectors(count: int, size: int = 20, seed: int = 1) -> list[tuple]:
    dice = np.random.default_rng(seed)
    values = dice.normal(size=(count, size)) * np.geomspace(1, 0.01, size)
    return [(k, [float(x) for x in v], int(dice.integers(4))) for k, v in enumerate(values)]


def test_equals_all_products(spark):
    assert check(spark, made_up_vectors(400))
    assert check(spark, made_up_vectors(200, seed=2), positives=2, negatives=3, anchors_a_scan=7)


def test_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(mining, "ROWS_A_BLOCK", 50)
    assert check(spark, made_up_vectors(300, seed=3))


def test_ties_and_odd_rows(spark):
    ties = [(k, [1.0, float(k % 3)], k % 2) for k in range(40)]
    odd = [
        (50, None, 1), (51, [1.0, None], 1), (52, [float("nan"), 1.0], 0), (53, [float("inf"), 1.0], 0),
        (54, [1.0, 1.0], None), (60, [], 1), (61, [0.0, 0.0], 1), (62, [-1.0, -1.0], 0), (None, [1.0, 1.0], 1),
    ]
    assert check(spark, ties + odd)


def test_shorter_vectors_end_in_zeros(spark):
    rows = made_up_vectors(60, size=6, seed=4)
    short = [(k, v[: 2 + k % 5], label) for k, v, label in rows]
    padded = [(k, v + [0.0] * (6 - len(v)), label) for k, v, label in short]
    is_anchor = F.col("vec_id") % 10 == 0
    found = [
        sorted(map(tuple, mining.mine_hard_negatives(spark.createDataFrame(r, DDL), is_anchor).collect()))
        for r in (short, padded)
    ]
    assert found[0] and found[0] == found[1]


def test_large_components_stay_exact(spark):
    rows = [(k, [x * 30_000 for x in v], label) for k, v, label in made_up_vectors(60, size=8, seed=5)]
    assert check(spark, rows)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], DDL)
    assert mining.mine_hard_negatives(empty, F.lit(True)).count() == 0
    vectors = spark.createDataFrame(made_up_vectors(30), DDL).withColumns({"rank": F.lit(1), "anchor_id": F.lit(2)})
    assert mining.mine_hard_negatives(vectors, F.lit(True)).count() > 0
