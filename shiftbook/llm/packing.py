"""Pack tokenised documents into as few fixed-length training sequences as possible.

The packing is planned on piece counts per length, never on the pieces themselves, so the
plan has the same bounded size for a thousand documents or a trillion:

1. Large lengths are split into groups of equal cardinality and rounded up to the largest
   length of their group (linear grouping), which leaves few sizes.
2. Configurations of few sizes are optimised one after the other: each holds the largest
   size left and the combination of further sizes that fills the sequence best, and is
   used as often as the counts allow.
3. Actual lengths take the places of the rounded ones, which frees a little space.
4. Small pieces go best-fit into what is free, then into sequences of their own.

Spark ranks the pieces within their length and joins them with the plan.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.common import stored, text_slices

PIECES_DDL = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
)
SLOTS_DDL = (
    "length BIGINT, first_rank BIGINT, last_rank BIGINT, first_sequence BIGINT, offset BIGINT"
)
RANK_BUCKETS = 64

LATIN_WORD = re.compile(r"[a-zà-öø-ÿ]+")
# Control characters that Python counts as white space and the tokenizer does not.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordIds(dict):
    """Token ids of lower-case text without white space, as bytes; words are cached."""

    def __init__(self, path: str, limit: int = 500_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.limit = limit
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        shown = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}
        self.byte_letters = shown

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        bare = word.rstrip(".,")
        if bare != word and LATIN_WORD.fullmatch(bare):
            # The tokenizer splits here too, so "word" and "word." share a cache entry.
            return self[bare] + self[word[len(bare) :]]
        if LATIN_WORD.fullmatch(word):
            letters = word.encode().decode("latin-1").translate(self.byte_letters)
            ids = np.array([t.id for t in self.model.tokenize(letters)], dtype="<u4").tobytes()
        else:
            ids = self.encode(word)
        if len(self) < self.limit and len(word) < 64:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if SEPARATORS.search(text):
            return self.encode(text)
        # One letter at a time, as the tokenizer does: no special form at a word's end.
        lowered = text.replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, lowered.split()))


_word_ids: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The tokenizer of this worker process; its word cache lives as long as the process."""
    if path not in _word_ids:
        _word_ids[path] = WordIds(path)
    return _word_ids[path]


def token_pieces(
    docs: DataFrame, capacity: int, tokenizer_file: str, end_id: int = 0
) -> DataFrame:
    """Tokenise whole texts, append `end_id`, and cut what is longer than `capacity`.

    One row per piece: doc_id, piece, start, length and the CRC-32 of its ids. A null text
    counts as empty and gives one piece that holds `end_id` alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(os.path.expandvars(tokenizer_file))
        for batch in text_slices(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encoder.of_text(text or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names
            )

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES_DDL)


class Plan:
    """Runs of equal sequences, and which ranks of each length they hold at which offset."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.used: dict[int, int] = defaultdict(int)
        self.slots: list[tuple[int, int, int, int, int]] = []
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def place(self, length: int, count: int, first_sequence: int, offset: int) -> None:
        rank = self.used[length]
        self.slots.append((length, rank, rank + count - 1, first_sequence, offset))
        self.used[length] += count

    def open(self, count: int, lengths: list[int]) -> None:
        """Add `count` sequences that each hold these lengths."""
        offset = 0
        for length in lengths:
            self.place(length, count, self.sequences, offset)
            offset += length
        self.free[self.capacity - offset].append((self.sequences, count))
        self.sequences += count

    def fit(self, length: int, count: int) -> None:
        """Put `count` small pieces where the least space is left over."""
        while count:
            rooms = [room for room, runs in self.free.items() if room >= length and runs]
            if not rooms:
                self.free[self.capacity].append((self.sequences, -(-count * length // self.capacity)))
                self.sequences += self.free[self.capacity][-1][1]
                continue
            room = min(rooms)
            first, sequences = self.free[room].pop()
            each = min(room // length, count)
            taken = min(sequences, count // each)
            for k in range(each):
                self.place(length, taken, first, self.capacity - room + k * length)
            self.free[room - each * length].append((first, taken))
            if taken < sequences:
                self.free[room].append((first + taken, sequences - taken))
            count -= taken * each


def best_configuration(sizes: list[int], counts: list[int], capacity: int) -> dict[int, int]:
    """The largest size left plus the sizes that fill the rest of a sequence best."""
    largest = next(k for k, c in enumerate(counts) if c)
    room = capacity - sizes[largest]
    full = (1 << (room + 1)) - 1
    reachable = [(1, largest)]  # bit s is set if the sum s can be reached
    for k in range(largest, len(sizes)):
        available = counts[k] - (k == largest)
        for _ in range(min(available, room // sizes[k])):
            sums = reachable[-1][0]
            reachable.append((sums | (sums << sizes[k]) & full, k))
        if reachable[-1][0] >> room & 1:
            break
    chosen = {largest: 1}
    left = reachable[-1][0].bit_length() - 1
    for (before, _), (_, k) in zip(reachable[-2::-1], reachable[:0:-1], strict=True):
        if not before >> left & 1:
            chosen[k] = chosen.get(k, 0) + 1
            left -= sizes[k]
    return chosen


def plan_sequences(
    counts: dict[int, int], capacity: int, groups: int = 1024, small_share: int = 3
) -> Plan:
    """Plan sequences for `counts` pieces of each length; see the module's description."""
    plan = Plan(capacity)
    small = capacity // small_share
    large = sorted((n for n in counts if n > small), reverse=True)
    share = max(1, -(-sum(counts[n] for n in large) // groups))
    members: list[list[list[int]]] = [[]]  # of each group: [length, count], longest first
    held = 0
    for length in large:
        left = counts[length]
        while left:
            if held == share:
                members.append([])
                held = 0
            take = min(left, share - held)
            members[-1].append([length, take])
            held += take
            left -= take
    sizes = [runs[0][0] for runs in members if runs]
    remaining = [sum(c for _, c in runs) for runs in members if runs]
    while any(remaining):
        configuration = best_configuration(sizes, remaining, capacity)
        times = min(remaining[k] // n for k, n in configuration.items())
        places = [k for k, n in configuration.items() for _ in range(n)]
        for k, n in configuration.items():
            remaining[k] -= n * times
        while times:
            # Actual lengths in place of the rounded ones, as long as all stay the same.
            need: dict[int, int] = defaultdict(int)
            for k in places:
                need[k] += 1
            step = max(1, min([times, *(members[k][0][1] // n for k, n in need.items())]))
            lengths = []
            for k in places:
                run = members[k][0]
                lengths.append(run[0])
                run[1] -= step
                if not run[1]:
                    members[k].pop(0)
            plan.open(step, lengths)
            times -= step
    for length in sorted((n for n in counts if n <= small), reverse=True):
        plan.fit(length, counts[length])
    return plan


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str = "$TOKENIZER_DIR/word_bpe_49k.json",
    groups: int = 1024,
) -> DataFrame:
    """One row per piece with its sequence_id and its offset in that sequence.

    Null and empty texts hold one end token. Repeated rows are packed as often as they
    occur. An empty table gives an empty result. Columns besides doc_id and text are
    ignored.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, capacity, tokenizer_file))
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)).cast("int")
    pieces = pieces.withColumn("bucket", bucket)
    # At most capacity x RANK_BUCKETS rows, whatever the number of pieces.
    held = pieces.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket")
    starts = held.select(
        "length",
        "bucket",
        (F.sum("count").over(before) - F.col("count")).alias("bucket_start"),
    )
    totals = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_sequences(totals, capacity, groups)
    slots = spark.createDataFrame(plan.slots, SLOTS_DDL)
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["length", "bucket"])
        .withColumn("rank", F.col("bucket_start") + F.col("place"))
    )
    return (
        ranked.join(F.broadcast(slots), "length")
        .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
            "offset",
        )
    )
