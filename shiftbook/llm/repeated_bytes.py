"""Remove byte strings that repeat, found in suffix order.

Spark deals the contexts that may hold repeated strings out to shards, so that equal
strings always meet. Where too many contexts for one shard surround the same bytes, such as
a line that many documents share, their strings are grouped by hash instead. Each shard
sorts its suffixes by a difference cover: triples at two of three positions are sorted and
named, the names are sorted by recursion, the remaining suffixes are merged in, and
neighbours are then compared over the wanted length.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.common import stored
from shiftbook.llm.repeats import MIX, gram_hashes, remove_repeats

BYTE_HASHES = (np.arange(1, 257, dtype=np.uint64) * MIX) ^ (
    (np.arange(1, 257, dtype=np.uint64) * MIX) >> np.uint64(27)
) * MIX


def byte_units(text: bytes):
    return (
        len(text),
        lambda: BYTE_HASHES[np.frombuffer(text, np.uint8)],
        lambda start, end: text[start:end],
    )


def kept_bytes(text: bytes, removed: np.ndarray) -> tuple:
    kept = np.frombuffer(text, np.uint8)[~removed]
    runs = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
    return len(text), int(removed.sum()), runs, hashlib.sha256(kept.tobytes()).hexdigest()


def named(*columns: np.ndarray) -> np.ndarray:
    """Dense ranks, from 1, of the rows that the columns form.

    Columns are packed into one number, and ranked early only where it would overflow.
    """
    names, span = np.zeros(len(columns[0]), np.int64), 1
    for column in columns:
        values = int(column.max(initial=0)) + 1
        if span * values >= 2**63:
            names = np.unique(names, return_inverse=True)[1]
            span = len(names)
        names, span = names * values + column, span * values
    return np.unique(names, return_inverse=True)[1] + 1


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of `symbols` (positive integers) in sorted order."""
    count = len(symbols)
    if count < 3:
        return np.array(sorted(range(count), key=lambda k: symbols[k:].tolist()), np.int64)
    padded = np.concatenate([symbols, np.zeros(4, np.int64)])
    ones = np.arange(1, count + (count % 3 == 1), 3)
    twos = np.arange(2, count, 3)
    sampled = np.concatenate([ones, twos])
    names = named(padded[sampled], padded[sampled + 1], padded[sampled + 2])
    if names.max() < len(names):
        order = suffix_order(names)
        names = np.empty(len(names), np.int64)
        names[order] = np.arange(1, len(order) + 1)
    ranks = np.zeros(count + 4, np.int64)
    ranks[sampled] = names
    rest = np.arange(0, count, 3)
    base = len(names) + 2
    rest = rest[np.argsort(padded[rest] * base + ranks[rest + 1])]
    # No two names are equal now, so they are also places in the sorted order.
    ordered = np.empty(len(names), np.int64)
    ordered[names - 1] = sampled
    ones, twos = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    # A suffix of the rest is compared with one at 1 mod 3 by its symbol and the next
    # rank, and with one at 2 mod 3 by two symbols and the rank after them.
    below_ones = np.searchsorted(
        padded[ones] * base + ranks[ones + 1], padded[rest] * base + ranks[rest + 1]
    )
    pairs = named(
        padded[np.concatenate([twos, rest])], padded[np.concatenate([twos, rest]) + 1]
    )
    below_twos = np.searchsorted(
        pairs[: len(twos)] * base + ranks[twos + 2], pairs[len(twos) :] * base + ranks[rest + 2]
    )
    order = np.full(len(rest) + len(sampled), -1, np.int64)
    order[np.arange(len(rest)) + below_ones + below_twos] = rest
    order[order < 0] = ordered
    return order[order < count]


def possible_repeats(shard: pd.DataFrame, length: int) -> pd.DataFrame:
    """The shard's contexts, cut to the stretch that may hold repeated strings.

    Equal strings have equal hashes, so a string of `length` bytes whose hash occurs once in
    the shard can't repeat. It needs no sorting.
    """
    contents = shard["content"].tolist()
    sizes = np.array([len(c) for c in contents])
    text = np.frombuffer(b"\0".join(contents), np.uint8)
    # Strings inside one context only, by context and place.
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.cumsum(sizes + 1) - sizes - 1
    hashes = gram_hashes(BYTE_HASHES[text], length)[starts[row] + place]
    order = np.argsort(hashes)
    equal = np.diff(hashes[order]) == 0
    repeated = np.zeros(len(hashes), bool)
    repeated[order] = np.append(equal, False) | np.append(False, equal)
    if not repeated.any():
        return shard.head(0)
    row, place = row[repeated], place[repeated]
    rows, at = np.unique(row, return_index=True)
    first, last = place[at], place[np.append(at[1:], len(row)) - 1]
    spans = zip(rows.tolist(), first.tolist(), (last + length).tolist(), strict=True)
    return shard.iloc[rows].assign(
        start=shard["start"].to_numpy()[rows] + first, content=[contents[k][a:b] for k, a, b in spans]
    )


def earlier_strings(shard: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of strings of `length` bytes in a shard's contexts that also start earlier."""
    shard = possible_repeats(shard, length)
    if shard.empty:
        return shard[["doc_id", "version", "start"]].assign(size=shard["start"])
    contents = shard["content"].tolist()
    sizes = np.array([len(c) for c in contents])
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.frombuffer(b"\0".join(contents) + bytes(8), np.uint8)
    symbols = text[:-7].astype(np.int64) + 2
    symbols[starts + sizes] = 1
    order = suffix_order(symbols)
    row = np.repeat(np.arange(len(sizes)), sizes + 1)
    whole = np.arange(len(symbols)) - starts[row] <= sizes[row] - length
    order = order[whole[order]]
    eights = np.lib.stride_tricks.as_strided(text, (len(text) - 7, 8), (1, 1))
    eights = np.ascontiguousarray(eights).view(np.uint64).ravel()
    same = np.zeros(len(order), bool)
    same[1:] = True
    for at in [*range(0, length - 7, 8), length - 8]:
        part = eights[order + at]
        same[1:] &= part[1:] == part[:-1]
    classes = np.cumsum(~same)
    docs, versions = (shard[c].to_numpy()[row[order]] for c in ("doc_id", "version"))
    places = shard["start"].to_numpy()[row[order]] + order - starts[row[order]]
    ranked = np.lexsort((places, docs, classes))
    classes, docs, versions, places = (x[ranked] for x in (classes, docs, versions, places))
    # Rows that repeat a doc_id tie with the first and stay.
    lead = np.maximum.accumulate(
        np.where(np.diff(classes, prepend=-1) != 0, np.arange(len(classes)), 0)
    )
    later = (docs != docs[lead]) | (places != places[lead])
    docs, versions, places = docs[later], versions[later], places[later]
    ranked = np.lexsort((places, versions, docs))
    docs, versions, places = docs[ranked], versions[ranked], places[ranked]
    first = np.ones(len(docs), bool)
    first[1:] = (
        (docs[1:] != docs[:-1])
        | (versions[1:] != versions[:-1])
        | (places[1:] > places[:-1] + 1)
    )
    at = np.flatnonzero(first)
    end = np.append(at[1:], len(docs)) - 1 if len(at) else at
    return pd.DataFrame(
        {
            "doc_id": docs[at],
            "version": versions[at],
            "start": places[at],
            "size": places[end] - places[at] + length,
        }
    )


def split_contexts(
    contexts: DataFrame, shard_rows: int, broadcast_rows: int = 1_000_000
) -> tuple[DataFrame, DataFrame]:
    """Contexts with their shard, and those whose anchor has more than `shard_rows` contexts.

    The list of such anchors is broadcast up to `broadcast_rows` (8 bytes each).
    """
    shards = max(1, -(-contexts.count() // shard_rows))
    crowded = stored(contexts.groupBy("anchor").count().where(F.col("count") > shard_rows).select("anchor"))
    if crowded.count() <= broadcast_rows:
        crowded = F.broadcast(crowded)
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards))
    return (
        contexts.join(crowded, "anchor", "left_anti").withColumn("shard", shard),
        contexts.join(crowded, "anchor", "left_semi"),
    )


def later_strings(contexts: DataFrame, length: int) -> DataFrame:
    """Strings of `length` bytes in the contexts that also start earlier, found by hash."""
    places = F.explode(F.expr(f"sequence(0, octet_length(content) - {length})"))
    found = contexts.select("doc_id", "version", "start", "content", places.alias("at")).select(
        "doc_id",
        "version",
        (F.col("start") + F.col("at")).alias("start"),
        F.expr(f"unhex(md5(substring(content, at + 1, {length})))").alias("string"),
    )
    first = found.groupBy("string").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("times")
    )
    return (
        found.join(first.where("times > 1"), "string")
        .where(F.struct("doc_id", "start") > F.col("first"))
        .select("doc_id", "version", "start", F.lit(length).alias("size"))
    )


def remove_repeated_bytes(docs: DataFrame, length: int = 100, gram: int = 32, shard_rows: int = 4000) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 after removing repeated strings.

    A byte goes if a string of `length` bytes (8 at least) that covers it also starts
    earlier. Strings are judged on the input and never cross documents. Shorter, empty and
    null texts lose nothing. Columns besides doc_id and text are ignored; see
    `remove_repeats` for odd ids.
    """

    def judge(contexts: DataFrame) -> DataFrame:
        dealt, crowded = split_contexts(contexts, shard_rows)
        sorted_out = dealt.groupBy("shard").applyInPandas(
            lambda shard: earlier_strings(shard, length),
            "doc_id BIGINT, version INT, start INT, size INT",
        )
        return sorted_out.union(later_strings(crowded, length))

    return remove_repeats(
        docs,
        byte_units,
        length,
        gram,
        judge,
        kept_bytes,
        "n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept_sha256 STRING",
    )
