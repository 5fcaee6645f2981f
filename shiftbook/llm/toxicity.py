"""Score documents for toxicity with a learned lexicon, misspellings and quotation.

The lexicon holds words and word beginnings that labelled toxic texts have and others lack.
Every word of every text runs through a Levenshtein automaton over that lexicon. A window
around each hit tells abuse from quotation: a term between quotation marks, or next to a
word of reporting, counts as quoted. Beginnings that are merely frequent in toxic texts form
a second, weaker list, of which it takes several hits. A logistic model weighs all of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.common import stored, text_slices
from shiftbook.llm.lexicon import EXACT, LexiconAutomaton

WORD = re.compile(r"\w+")
# An opening quotation mark stands before a word, a closing one after it, so that the
# apostrophe in "don't" is neither.
OPENING = re.compile(r"""(?<!\w)["'“„‘`](?=\w)|[«»](?=\s?\w)""")
CLOSING = {'"': r'"(?!\w)', "'": r"'(?!\w)", "“": "”", "„": "[“”]", "‘": r"’(?!\w)", "`": r"[`'](?!\w)", "«": "»", "»": "«"}
CLOSING = {mark: re.compile(r"(?<=[^\s])" + end if mark not in "«»" else end) for mark, end in CLOSING.items()}
REPORTING = frozenset("said says wrote called quote quoted quotes term word".split())
# Weights of log(1 + hits) before any label is seen: plain, misspelled, quoted plain, quoted
# misspelled, weak, weak in 100 words; and the constant.
PRIOR = np.array([4.0, 1.5, 0.5, 0.2, 0.5, 0.5, -3.0])
SHORTEST_STEM = 4
LONGEST_STEM = 7


def learned_lexicon(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Terms that toxic texts have far more often than others, and weak ones.

    `labelled` has the columns text and toxic. A term must occur in 3 texts and in 4 in
    100 toxic ones, and 20 times as often as in the rest; 5 times for the weak terms. A
    stem is chosen over the words that begin with it unless one word makes it up. As an
    average text has only so many words, terms in 4 of 100 texts are few at any size.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}

        def flushed() -> pa.RecordBatch:
            names = [*held[1], *(t for t in held[0] if t not in held[1])]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(names, pa.string()),
                    pa.array([held[1][t] for t in names], pa.int64()),
                    pa.array([held[0][t] for t in names], pa.int64()),
                ],
                ["term", "toxic", "clean"],
            )

        for batch in text_slices(batches):
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = set(WORD.findall((text or "").lower()))
                stems = {w[:k] + "*" for w in found for k in range(SHORTEST_STEM, min(len(w), LONGEST_STEM + 1))}
                held[toxic].update(w for w in found if len(w) >= SHORTEST_STEM)
                held[toxic].update(stems)
            if len(held[0]) + len(held[1]) > 300_000:
                yield flushed()
                held = {0: Counter(), 1: Counter()}
        yield flushed()

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    rate = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    chosen = (
        labelled.select("text", "toxic")
        .mapInArrow(terms, "term STRING, toxic BIGINT, clean BIGINT")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= max(3, 0.04 * toxic)) & (rate >= 5))
        .withColumn("strong", rate >= 20)
        .collect()
    )
    strong = {r["term"]: r["toxic"] for r in chosen if r["strong"]}
    weak = {r["term"]: r["toxic"] for r in chosen if not r["strong"]}
    return shortest_terms(strong), shortest_terms(weak)


def shortest_terms(counts: dict[str, int]) -> list[str]:
    """Terms without those that a shorter stem covers, most frequent first."""
    most: Counter[str] = Counter()  # texts with the most frequent whole word of each beginning
    for word in (t for t in counts if not t.endswith("*")):
        for k in range(SHORTEST_STEM, len(word) + 1):
            most[word[:k]] = max(most[word[:k]], counts[word])
    kept: set[str] = set()
    for term in sorted(counts, key=lambda t: (len(t.rstrip("*")), t)):
        bare = term.rstrip("*")
        shorter = [bare[:k] + "*" for k in range(SHORTEST_STEM, len(bare) + 1)]
        if any(s in kept for s in shorter):
            continue
        if term.endswith("*") and most[bare] >= 0.9 * counts[term]:
            continue  # one word makes up the stem
        kept.add(term)
    return sorted(kept, key=lambda t: (-counts[t], t))


def quoted(text: str, start: int, end: int, reach: int = 40) -> bool:
    """Whether a hit stands in quotation marks or next to a word of reporting."""
    begin = max(0, start - reach)
    for mark in OPENING.finditer(text, begin, end):
        closing = CLOSING[mark[0]].search(text, mark.end(), end + reach)
        if mark.start() < start and closing and closing.start() >= end:
            return True
    return any(w in REPORTING for w in WORD.findall(text[begin:start])[-3:])


WEAK = 4


def hit_counts(
    text: str, strong: LexiconAutomaton, weak: LexiconAutomaton, known: dict[str, int]
) -> list[int]:
    """Hits in a text: plain, misspelled, quoted plain, quoted misspelled, weak; and its words."""
    lowered = text.lower()
    words = WORD.findall(lowered)
    counts = [0, 0, 0, 0, 0, len(words)]
    hits = set()
    for word in words:
        kind = known.get(word)
        if kind is None:
            kind = strong.match(word)
            if kind != EXACT and weak.match(word) == EXACT:
                kind = WEAK
            if len(known) < 300_000:
                known[word] = kind
        if kind == WEAK:
            counts[4] += 1
        elif kind:
            hits.add(word)
    if hits:
        for found in re.finditer(r"\b(?:" + "|".join(map(re.escape, sorted(hits))) + r")\b", lowered):
            kind = known.get(found[0]) or strong.match(found[0])
            counts[(kind != EXACT) + 2 * quoted(lowered, *found.span())] += 1
    return counts


def count_hits(docs: DataFrame, lexicon: tuple[list[str], list[str]]) -> DataFrame:
    """doc_id and `hits`, the counts of `hit_counts`."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strong, weak = map(LexiconAutomaton, lexicon)
        known: dict[str, int] = {}
        for batch in text_slices(batches):
            counts = [hit_counts(t or "", strong, weak, known) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "hits"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan, "doc_id BIGINT, hits ARRAY<INT>"
    )


def fitted_weights(hits: np.ndarray, toxic: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards PRIOR where labels say little."""
    share = 100 * hits[:, 4] / np.maximum(1, hits[:, 5])
    inputs = np.column_stack([np.log1p(hits[:, :5]), np.log1p(share), np.ones(len(hits))])
    weights = PRIOR.copy()
    for _ in range(50):
        shares = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (shares - toxic) + strength * (weights - PRIOR)
        curve = (inputs.T * (shares * (1 - shares))) @ inputs + strength * np.eye(len(PRIOR))
        step = np.linalg.solve(curve, slope)
        weights = weights - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """text and toxic of about `sample` labelled documents, or of all if there are fewer.

    `labels` has doc_id and toxic (0 or 1; other rows are left out). They are chosen by a hash
    of their ids, before any text is read, so texts aren't shuffled to find them.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    )
    steps = 1 << 30
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < int(steps * share))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, labelled: DataFrame, tasks: int = 64) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) for every row of `docs`.

    Learns from `labelled` (text, toxic), over `tasks` tasks; `labelled_texts` chooses a
    bounded number of them. Equal texts count once, as toxic if any of them is labelled so,
    and rows without a label are left out. Null and empty texts get the score of a text
    without hits. Without labels nothing is toxic. Repeated rows are each scored. Long texts
    are scanned whole, one at a time. Columns besides doc_id and text are ignored.
    """
    labelled = (
        labelled.where("toxic IN (0, 1)")
        .select("text", F.col("toxic").cast("int").alias("toxic"))
        .groupBy(F.xxhash64("text").alias("place"))
        .agg(F.max(F.struct("toxic", "text")).alias("row"))
        .select("row.text", "row.toxic")
    )
    labelled = stored(labelled.repartition(tasks))
    lexicon = learned_lexicon(labelled)
    found = count_hits(labelled.select(F.col("toxic").alias("doc_id"), "text"), lexicon).collect()
    weights = fitted_weights(
        np.array([r["hits"] for r in found], float).reshape(-1, 6),
        np.array([r["doc_id"] for r in found], float),
    ).tolist()
    share = 100 * F.col("hits")[4] / F.greatest(F.lit(1), F.col("hits")[5])
    total = F.lit(weights[6]) + F.log1p(share) * F.lit(weights[5])
    for k in range(5):
        total = total + F.log1p(F.col("hits")[k]) * F.lit(weights[k])
    scored = count_hits(docs, lexicon).withColumn("score", 1 / (1 + F.exp(-total)))
    return scored.select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "hits"
    )
