"""Find benchmark items in documents, also when words were changed, added or left out.

Documents are compared with each item in windows of the item's size. Comparing edit
distances directly would cost far too much, so windows and items are embedded by random
walks (each reads a word, writes it, and moves on or not by a random bit that depends on
the word and the step). After few edits two walks soon write the same words at the same
steps, so the edit distance turns into a Hamming distance. Samples of a few steps then make
hash keys: equal keys make candidates. The sampling is repeated until an item at the limit
of allowed edits is found with the wanted probability, and each candidate's edit distance
is then computed exactly.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.common import text_slices

WORD = re.compile(r"\w+")
SEED = 11
WALKS = 4  # with random bits of their own, as one walk alone may drift off for long
SAMPLED_STEPS = 4
AGREEMENT = 0.42  # share of equal steps that walks at the edit limit have at least, usually
PAIRS = 1 << 20  # slots of the table of word pairs that items hold


def repeats_for(recall: float) -> int:
    """How many samplings find a pair with AGREEMENT equal steps with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT**SAMPLED_STEPS))


def steps_for(size: int) -> int:
    return max(1, 7 * size // 4)


def embed(words: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Random-walk embeddings of equally long word sequences: walk, step, sequence.

    `bits` holds random bits by step, walk and word. A walk reads each word for two
    steps on average. It stops early enough that few walks reach the end, where all of them
    would look alike.
    """
    count, size = words.shape
    steps = steps_for(size)
    padded = np.full((count, size + steps), -1, np.int32)
    padded[:, :size] = words
    padded = padded.ravel()
    slots = padded & 1023
    walks = bits.shape[1]
    at = np.tile(np.arange(count) * (size + steps), (walks, 1))
    walk = np.arange(walks)[:, None]
    out = np.empty((walks, steps, count), np.int32)
    for step in range(steps):
        out[:, step] = padded[at]
        at += bits[step, walk, slots[at]]
    return out


def edit_distance_within(item: list[int], text: np.ndarray) -> tuple[int, int]:
    """The least word edits from `item` to any part of `text`, and where that part ends."""
    count = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for word in item:
        below = row + 1
        below[1:] = np.minimum(below[1:], row[:-1] + (text != word))
        row = np.minimum.accumulate(below - count) + count
    end = int(row.argmin())
    return int(row[end]), end


class ItemIndex:
    """The items' words, word pairs and hash keys for each sampling."""

    def __init__(self, items: list[tuple[int, str]], similarity: float, recall: float):
        self.numbers: dict[str, int] = {}
        self.items: list[tuple[int, list[int]]] = []
        for item_id, text in items:
            words = WORD.findall((text or "").lower())
            if words:
                numbers = [self.numbers.setdefault(w, len(self.numbers)) for w in words]
                self.items.append((item_id, numbers))
        self.by_size: dict[int, list[int]] = defaultdict(list)
        for k, (_, words) in enumerate(self.items):
            self.by_size[len(words)].append(k)
        # Bit k of a pair's slot: an item of the k-th size (modulo 64) holds the pair.
        self.pairs = np.zeros(PAIRS, np.uint64)
        self.sizes = np.array(sorted(self.by_size), np.int64)
        self.edits = ((1 - similarity) * self.sizes + 1e-9).astype(np.int64)
        # Each edit breaks two word pairs at most, so windows with fewer can't match.
        self.needed = self.sizes - 1 - 2 * self.edits
        for k, size in enumerate(self.sizes.tolist()):
            for member in self.by_size[size]:
                slots = self.pair_slots(np.array(self.items[member][1]))
                self.pairs[slots] |= np.uint64(1 << k % 64)
        longest = max(self.by_size, default=1)
        random = np.random.default_rng(SEED)
        self.walks = random.integers(0, 2, (steps_for(longest), WALKS, 1024))
        self.samples: dict[int, np.ndarray] = {}
        # By size, all hash keys in order, and the item that each belongs to.
        self.known: dict[int, np.ndarray] = {}
        self.owners: dict[int, np.ndarray] = {}
        for size, members in self.by_size.items():
            repeats = -(-repeats_for(recall) // WALKS)
            self.samples[size] = random.integers(0, steps_for(size), (WALKS, repeats, SAMPLED_STEPS))
            keys = self.key_rows(np.array([self.items[k][1] for k in members]), size)
            order = np.argsort(keys, axis=None, kind="stable")
            self.known[size] = keys.ravel()[order]
            self.owners[size] = np.repeat(np.array(members, np.int32), keys.shape[1])[order]

    @staticmethod
    def pair_slots(words: np.ndarray) -> np.ndarray:
        return (words[:-1] * 7919 + words[1:] * 104729) % PAIRS

    def key_rows(self, words: np.ndarray, size: int) -> np.ndarray:
        """The hash keys of equally long word sequences, one column per sampling."""
        samples = self.samples[size]
        walks = embed(words, self.walks)
        keys = np.arange(samples[..., 0].size, dtype=np.uint64).reshape(*samples.shape[:2], 1)
        for k in range(SAMPLED_STEPS):
            sampled = walks[np.arange(WALKS)[:, None], samples[..., k]]
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + sampled.astype(np.uint64)
            keys = keys ^ (keys >> np.uint64(29))
        return keys.reshape(-1, len(words)).T

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Items in a text: item_id, first word, words in the item, edits."""
        found = WORD.findall(text.lower())
        words = np.fromiter(map(self.numbers.get, found, repeat(-1)), np.int64, len(found))
        if not len(words):
            return []
        both = np.flatnonzero((words[:-1] >= 0) & (words[1:] >= 0))
        masks = self.pairs[self.pair_slots(words)[both]]
        bits = np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        held = bits.sum(axis=0, dtype=np.int64)[np.arange(len(self.sizes)) % 64]
        best: dict[int, tuple[int, int]] = {}
        possible = (held >= self.needed) & (len(words) >= self.sizes - self.edits)
        for which in np.flatnonzero(possible).tolist():
            size, edits = int(self.sizes[which]), int(self.edits[which])
            padded = np.concatenate([words, np.full(max(0, size - len(words)), -1)])
            places = both[bits[:, which % 64] > 0]
            first = np.arange(len(padded) - size + 1)
            inside = np.searchsorted(places, first + size - 1) - np.searchsorted(places, first)
            starts = np.flatnonzero(inside >= self.needed[which])
            if not len(starts):
                continue
            for at in range(0, len(starts), 4096):
                part = starts[at : at + 4096]
                windows = np.lib.stride_tricks.sliding_window_view(padded, size)[part]
                keys = self.key_rows(windows, size)
                known, owners = self.known[size], self.owners[size]
                first_key = np.searchsorted(known, keys)
                equal = known[first_key.clip(max=len(known) - 1)] == keys
                begins, ends = first_key[equal], np.searchsorted(known, keys[equal], "right")
                candidates = {
                    (k, start)
                    for start, begin, end in zip(
                        part[np.nonzero(equal)[0]].tolist(), begins.tolist(), ends.tolist(), strict=True
                    )
                    for k in owners[begin:end].tolist()
                }
                # Windows of an item that lie close together are checked as one stretch.
                stretches: list[list[int]] = []
                for k, start in sorted(candidates):
                    if stretches and stretches[-1][0] == k and start - stretches[-1][2] <= size:
                        stretches[-1][2] = start
                    else:
                        stretches.append([k, start, start])
                for k, start, last in stretches:
                    if k in best and best[k][1] == 0:
                        continue
                    before = max(0, start - edits)
                    distance, end = edit_distance_within(
                        self.items[k][1], words[before : last + size + edits]
                    )
                    if distance <= edits and (k not in best or distance < best[k][1]):
                        best[k] = (max(0, before + end - size), distance)
        return [(self.items[k][0], at, len(self.items[k][1]), n) for k, (at, n) in sorted(best.items())]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    similarity: float = 0.8,
    recall: float = 0.99,
    block_bytes: int = 8_000_000,
) -> DataFrame:
    """One row per document and benchmark item in it: where, and with how many word edits.

    Columns: doc_id, item_id, first_word (about where the item starts), item_words, edits
    and similarity (1 - edits / item_words), which is at least `similarity`. Words are
    compared without case and punctuation. Null and empty texts and items match nothing;
    items with equal text are all reported. Rows that repeat a doc_id repeat their rows.
    Items go to every task in blocks of about `block_bytes` of text, one scan of the documents
    per block; an index takes up to some 20 times that in memory. Other columns are ignored.
    """
    given = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text IS NOT NULL")
    total = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    result = None
    for block in range(blocks):
        part = given.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = sorted((tuple(r) for r in part.collect()), key=lambda r: (r[0] is None, r))
        shared = docs.sparkSession.sparkContext.broadcast((rows, similarity, recall))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*shared.value)
            for batch in text_slices(batches):
                found = [
                    (doc_id, *leak)
                    for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for leak in (index.find(text) if text and index.items else [])
                ]
                columns = zip(*found, strict=True) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    ["doc_id", "item_id", "first_word", "item_words", "edits"],
                )

        leaks = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            search,
            "doc_id BIGINT, item_id BIGINT, first_word BIGINT, item_words BIGINT, edits BIGINT",
        )
        result = leaks if result is None else result.union(leaks)
    return result.withColumn("similarity", 1 - F.col("edits") / F.col("item_words"))
