"""Score whole documents with a recurrent language model and with plain word counts.

Word counts cover every training document, and so does the recurrent model. It is trained in
rounds: the training documents are dealt out over the rounds and, within each, over replicas
that learn side by side and whose weights are then averaged. The commonest words have a place
in the model; all other words belong to open classes by their ending, within which their
probability follows from their count. Common words are few by definition and go to every task;
the counts of rare words reach the documents by a join.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.common import stored, text_slices, utf8_texts
from shiftbook.llm.gated_network import GatedModel
from shiftbook.llm.word_counts import COMMON_SHARE, count_words, words_of

VOCABULARY = 4095
ENDINGS = 64
REPLICAS = 12  # at least
REPLICA_TOKENS = 4_000_000  # about as many in each round; more text means more replicas
ROUNDS = 2


def ending(word: bytes) -> int:
    """The open class of a word: its last two letters, stops aside."""
    return zlib.crc32(word.rstrip(b".,;:!?")[-2:]) % ENDINGS


def tokens_of(words: list[bytes], places: dict[bytes, int], closed: int) -> np.ndarray:
    """Model tokens of a text, the end included."""
    place = places.get
    found = [place(w) or closed + ending(w) for w in words]
    found.append(0)
    return np.array(found, np.int64)


def summed_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the average of all weights, by size, and the sum of the sizes."""
    total, size = 0.0, 0
    for batch in text_slices(batches, 1):
        row = batch.to_pylist()[0]
        total = total + np.frombuffer(row["weights"], np.float32).astype(np.float64) * row["size"]
        size += row["size"]
    if size:
        average = (total / size).astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [pa.array([average.tobytes()]), pa.array([size])], ["weights", "size"]
        )


def trained_model(training: DataFrame, places: dict[bytes, int], tokens: int) -> np.ndarray:
    """Weights after ROUNDS rounds, which together cover every training text once.

    `tokens` is about the number of tokens in the texts.
    """
    words = len(places)
    weights = GatedModel(words, ENDINGS).weights
    replicas = max(REPLICAS, -(-tokens // (ROUNDS * REPLICA_TOKENS)))
    dealt = training.withColumn("place", F.xxhash64("doc_id", "text"))
    for turn in range(ROUNDS):
        start = weights

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            model, texts, size, trained = GatedModel(words, ENDINGS, start.copy()), [], 0, 0
            for batch in text_slices(batches, 256):
                for text in utf8_texts(batch.column(0)):
                    texts.append(tokens_of(words_of(text), places, words + 1))
                    size += len(texts[-1])
                if size > 200_000:
                    model.train(texts)
                    trained += size
                    texts, size = [], 0
            if texts:
                model.train(texts)
                trained += size
            if trained:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([model.weights.tobytes()]), pa.array([trained])], ["weights", "size"]
                )

        learned = (
            dealt.where(F.pmod("place", F.lit(ROUNDS)) == turn)
            .repartition(replicas)
            .select("text")
            .mapInArrow(learn, "weights BINARY, size BIGINT")
            .repartition(math.isqrt(replicas))
            .mapInArrow(summed_weights, "weights BINARY, size BIGINT")
            .collect()  # few rows of fixed size, as each averages many replicas
        )
        if learned:
            weights = np.average(
                [np.frombuffer(r["weights"], np.float32) for r in learned],
                axis=0,
                weights=[r["size"] for r in learned],
            ).astype(np.float32)
    return weights


def score_documents(docs: DataFrame, is_training: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score (both log10).

    A token is a word or the end of a text. `base_score` sums the smoothed log10 share of
    each token among the training tokens; `score` is the log10 probability that the model
    gives to the whole text. Every text is scored whole; null and empty texts consist of
    their end alone. Rows that repeat a doc_id are scored one by one. Without training
    rows every word is unknown. Columns besides doc_id and text are ignored.
    """
    spark = docs.sparkSession
    training = docs.where(is_training)
    counts = stored(count_words(training))
    ends = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, kinds = words + ends, distinct + (ends > 0)
    divisor = math.log10(total + 0.5 * (kinds + 1))
    common = {
        bytes(r["word"]): r["count"]
        for r in counts.where(F.col("count") > COMMON_SHARE * words).collect()
    }  # at most 1 / COMMON_SHARE rows
    ranked = sorted(common, key=lambda w: (-common[w], w))[:VOCABULARY]
    places = {w: k + 1 for k, w in enumerate(ranked)}

    def open_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
        for batch in batches:
            for word, count in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if word not in places:
                    held[ending(word)] += count
                    seen[ending(word)] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(ENDINGS)), pa.array(held), pa.array(seen)],
            ["ending", "count", "kinds"],
        )

    sizes = np.full(ENDINGS, 0.5)  # of each open class, smoothed
    for r in (
        counts.select("word", "count")
        .mapInArrow(open_sizes, "ending BIGINT, count BIGINT, kinds BIGINT")
        .groupBy("ending")
        .agg(F.sum("count").alias("count"), F.sum("kinds").alias("kinds"))
        .collect()
    ):
        sizes[r["ending"]] += r["count"] + 0.5 * r["kinds"]
    class_logs = np.log10(sizes)
    weights = trained_model(training.select("doc_id", "text"), places, total)
    # By the number of a common word, 0 being the end of a text: its token in the model, its
    # log10(c + 0.5), and the log10 of its share of its open class, if it belongs to one.
    closed = len(places) + 1
    numbers = {w: k + 1 for k, w in enumerate(common)}
    tokens = np.array([0, *(places.get(w) or closed + ending(w) for w in common)])
    logs = np.log10(np.array([ends, *common.values()]) + 0.5)
    within = np.where(tokens < closed, 0, logs - class_logs[np.maximum(tokens - closed, 0)])
    shared = spark.sparkContext.broadcast((numbers, tokens, logs, within, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, tokens, logs, within, weights = shared.value
        model = GatedModel(closed - 1, ENDINGS, weights)
        for batch in text_slices(batches, 2048):
            texts, base, inside, known, sizes = [], [], [], [], []
            rare, times, bounds = [], [], [0]
            for text in utf8_texts(batch.column(1)):
                words = words_of(text)
                found = np.zeros(len(words) + 1, np.int64)
                found[:-1] = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
                missing = np.flatnonzero(found < 0)
                others = [words[k] for k in missing.tolist()]
                classes = np.array([ending(w) for w in others], np.int64)
                text_tokens = tokens[found]
                text_tokens[missing] = closed + classes
                texts.append(text_tokens)
                common_ones = found[found >= 0] if others else found
                base.append(logs[common_ones].sum())
                inside.append(within[common_ones].sum() - class_logs[classes].sum())
                known.append(len(common_ones) - (ends == 0))
                sizes.append(len(found))
                counted = Counter(others)
                rare += counted.keys()
                times += counted.values()
                bounds.append(len(rare))
            scores = model.score(texts) / math.log(10) + np.array(inside)
            pairs = pa.StructArray.from_arrays(
                [pa.array(rare, pa.binary()), pa.array(times, pa.int64())], ["word", "times"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(known, pa.int64()),
                    pa.array(base, pa.float64()),
                    pa.array(scores, pa.float64()),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs),
                ],
                ["doc_id", "n_tokens", "n_known", "base", "score", "rare"],
            )

    scored = stored(
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .mapInArrow(
            score,
            "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base DOUBLE, score DOUBLE, "
            "rare ARRAY<STRUCT<word:BINARY,times:BIGINT>>",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    seldom = counts.where(F.col("count") <= COMMON_SHARE * words)
    rest = (
        scored.select("row", F.inline("rare"))
        .join(seldom, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("more"),
            F.sum(F.when(F.col("count").isNotNull(), F.col("times"))).alias("found"),
        )
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * F.lit(divisor)).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
