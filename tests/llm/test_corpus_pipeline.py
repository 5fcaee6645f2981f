"""Each filtering stage decides by row, also where ids are shared or missing."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "amber basil cedar delta ember fjord grove heath inlet jetty knoll larch meadow north".split()
SCHEMA = "doc_id BIGINT, text STRING, n_chars BIGINT, toxic STRING, row_key STRING"


@pytest.fixture(scope="module")
def made_up():
    """Invented texts; "zurvling" stands for abuse."""
    chance = random.Random(3)
    return [" ".join(a + b for a, b in zip(chance.choices(WORDS, k=40), chance.choices(WORDS, k=40), strict=True)) for _ in range(300)]


def left(stage, spark, rows, folder):
    docs = spark.createDataFrame([(i, t, len(t), "clash", "kept") for i, t in rows], SCHEMA).repartition(3)
    kept = stage(spark, docs, str(folder))
    assert kept.columns == docs.columns and kept.where("row_key <> 'kept' OR toxic <> 'clash'").isEmpty()
    return sorted((r.doc_id or 0, r.text) for r in kept.collect())


def test_toxic_texts(spark, scratch, made_up):
    rows = [(k, t + " zurvling" * (k % 4 == 0)) for k, t in enumerate(made_up[:200], 1)]
    labels = [(k, int("zurvling" in t)) for k, t in rows]
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(f"{scratch}/labels.parquet")
    clean, toxic = made_up[200:203], [t + " zurvling" for t in made_up[203:205]]
    odd = [(900, clean[0]), (900, toxic[0]), (None, clean[1]), (None, toxic[1])]
    expected = [r for r in rows if "zurvling" not in r[1]] + [(900, clean[0]), (0, clean[1])]
    assert left(corpus_pipeline.drop_toxic, spark, rows + odd, scratch) == sorted(expected)


def test_near_copies(spark, scratch, made_up):
    a, b, c, d, e = made_up[:5]
    rows = [(1, a), (1, b), (2, a), (3, c), (3, c), (None, b), (None, d), (None, d), (None, e)]
    expected = [(1, a), (1, b), (3, c), (0, d), (0, e)]
    assert left(corpus_pipeline.drop_near_duplicates, spark, rows, scratch) == sorted(expected)


def test_leaks(spark, scratch, made_up):
    item, a, b, c, d = made_up[:5]
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, a), (1, f"{b} {item}"), (None, c), (None, f"{d} {item}")]
    assert left(corpus_pipeline.drop_leaks, spark, rows, scratch) == sorted([(1, a), (0, c)])
