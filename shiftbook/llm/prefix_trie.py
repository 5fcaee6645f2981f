"""Find the beginnings that conversations share, as the nodes of a prefix trie.

A prefix is known by a 128-bit digest of its turns. Most prefixes belong to one conversation
alone. A count-min sketch of all digests proves that for nearly all of them: an estimate of
one can't be too low. Such tails become nodes where they are. Only prefixes that may be
shared are shuffled and grouped exactly.

No group is held as a list of its members. Each node is represented by its smallest
conversation, and each conversation represents the nodes from one depth on. That depth tells
what a conversation adds to every node above it, so sums over subtrees are plain sums over
members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.common import stored

TURNS_A_BLOCK = 1000  # a long conversation is split into blocks of this many turn numbers
SALTS = 32  # parts that the members of a popular prefix are dealt into
IDS_A_TEXT = 4096  # a text of ids covers this many consecutive ones
NODE = ["high", "low"]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), role and text of each turn, in order of `turn`.

    A null turn comes first; turns with the same number follow each other by role and text.
    Null roles and texts become empty. Rows without a conv_id belong to no conversation and
    are left out. The order within a conversation is found block by block, so one very long
    conversation spreads over many tasks.
    """
    block = F.coalesce(F.floor(F.col("turn") / TURNS_A_BLOCK), F.lit(-(2**62))).alias("block")
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        block,
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    skipped = rows.groupBy("conv_id", "block").agg(F.count("*").alias("turns")).select(
        "conv_id", "block", F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("skipped")
    )
    inside = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return (
        rows.withColumn("row", F.row_number().over(inside))
        .join(skipped, ["conv_id", "block"])
        .select("conv_id", (F.col("skipped") + F.col("row")).alias("place"), "role", "text")
    )


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0 (no turns) to all its turns.

    high and low are the prefix's digest, up_high and up_low that of the prefix one turn
    shorter; `rest` counts the text's bytes from this depth's turn on, `turns` all turns.
    """
    hashed = stored(
        ordered_turns(turns).select(
            "conv_id",
            F.floor(F.col("place") / TURNS_A_BLOCK).alias("block"),
            F.col("place").alias("depth"),
            F.xxhash64(F.lit(1), "place", "role", "text").alias("high"),
            F.xxhash64(F.lit(2), "place", "text", "role").alias("low"),
            F.octet_length("text").cast("bigint").alias("size"),
        )
    )
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("bigint")
    blocks = (
        hashed.groupBy("conv_id", "block")
        .agg(
            F.bit_xor("high").alias("high"),
            F.bit_xor("low").alias("low"),
            F.sum("size").alias("size"),
            F.max("depth").alias("turns"),
        )
        .select(
            "conv_id",
            "block",
            F.coalesce(F.bit_xor("high").over(earlier), none).alias("before_high"),
            F.coalesce(F.bit_xor("low").over(earlier), none).alias("before_low"),
            (F.sum("size").over(whole) - F.coalesce(F.sum("size").over(earlier), none)).alias("left"),
            F.max("turns").over(whole).alias("turns"),
        )
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    high = F.col("run_high").bitwiseXOR(F.col("before_high"))
    low = F.col("run_low").bitwiseXOR(F.col("before_low"))
    deep = (
        hashed.withColumns(
            {
                "run_high": F.bit_xor("high").over(so_far),
                "run_low": F.bit_xor("low").over(so_far),
                "run_size": F.sum("size").over(so_far) - F.col("size"),
            }
        )
        .join(blocks, ["conv_id", "block"])
        .select(
            "conv_id",
            "depth",
            "turns",
            high.alias("high"),
            low.alias("low"),
            high.bitwiseXOR(F.col("high")).alias("up_high"),
            low.bitwiseXOR(F.col("low")).alias("up_low"),
            (F.col("left") - F.col("run_size")).alias("rest"),
        )
    )
    lengths = hashed.groupBy("conv_id").agg(F.max("depth").alias("turns"), F.sum("size").alias("rest"))
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"))
    tops = (
        ids.union(lengths.select("conv_id"))
        .distinct()
        .join(lengths, "conv_id", "left")
        .select(
            "conv_id",
            none.alias("depth"),
            F.coalesce("turns", none).alias("turns"),
            none.alias("high"),
            none.alias("low"),
            F.lit(None).cast("bigint").alias("up_high"),
            F.lit(None).cast("bigint").alias("up_low"),
            F.coalesce("rest", none).alias("rest"),
        )
    )
    return deep.union(tops)


def cells_of(high: np.ndarray, low: np.ndarray, width: int) -> np.ndarray:
    """The two sketch cells of each digest, one in each row of the sketch."""
    mask = width - 1
    return np.stack([high & mask, (low & mask) + width])


def sketch_counts(digests: DataFrame, width: int, parts: int = 64) -> np.ndarray:
    """A count-min sketch of two rows and `width` cells each, with counts up to two.

    Each task sends every cell at most twice, and the cells are added up in `parts` ranges.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low = (column.to_numpy() for column in batch.columns)
            cells, counts = np.unique(cells_of(high, low, width), return_counts=True)
            bounds = np.searchsorted(cells, np.arange(parts + 1) * (2 * width // parts))
            cells = cells.astype(np.uint32)
            for part in np.flatnonzero(np.diff(bounds)).tolist():
                here = slice(bounds[part], bounds[part + 1])
                found = np.repeat(cells[here], np.minimum(counts[here], 2))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([found.tobytes()], pa.binary())],
                    ["part", "cells"],
                )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        size = 2 * width // parts
        for batch in batches:
            for part, cells in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                total = totals.setdefault(part, np.zeros(size, np.uint8))
                found = np.bincount(np.frombuffer(cells, np.uint32) - part * size, minlength=size)
                np.minimum(total + np.minimum(found, 2), 2, out=total, casting="unsafe")
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
            ["part", "cells"],
        )

    ddl = "part INT, cells BINARY"
    counted = digests.select(*NODE).mapInArrow(count, ddl).repartition(parts, "part").mapInArrow(add, ddl)
    counts = np.zeros((parts, 2 * width // parts), np.uint8)
    for row in counted.toLocalIterator():
        counts[row["part"]] = np.frombuffer(row["cells"], np.uint8)
    return counts.ravel()


def with_proof(found: DataFrame, counts: np.ndarray) -> DataFrame:
    """The prefixes with `alone` and `up_alone`: proven to belong to one conversation only."""
    width = len(counts) // 2
    shared = found.sparkSession.sparkContext.broadcast(counts)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [*batch.schema.names, "alone", "up_alone"]
            columns = list(batch.columns)
            for high, low in (("high", "low"), ("up_high", "up_low")):
                digests = (batch.column(name).fill_null(0).to_numpy() for name in (high, low))
                columns.append(pa.array(shared.value[cells_of(*digests, width)].min(axis=0) == 1))
            yield pa.RecordBatch.from_arrays(columns, names)

    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    return found.mapInArrow(estimate, f"{ddl}, alone BOOLEAN, up_alone BOOLEAN")


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conv_ids in ascending order, joined by commas.

    `ends` has the node's digest and one conv_id per row. Ids are joined in ranges first,
    and the ranges' texts are hashed one after the other, so memory doesn't grow with a node.
    """
    span = F.floor(F.col("conv_id") / IDS_A_TEXT)
    texts = ends.groupBy(*NODE, span.alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, hashlib.sha256()

        def finished() -> pa.RecordBatch:
            row = {"high": node[0], "low": node[1], "ends_sha256": sha.hexdigest()}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for high, low, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if node == (high, low):
                    sha.update(b",")
                else:
                    if node is not None:
                        yield finished()
                    node, sha = (high, low), hashlib.sha256()
                sha.update(ids.encode())
        if node is not None:
            yield finished()

    dealt = texts.repartition(*NODE).sortWithinPartitions(*NODE, "span").select(*NODE, "ids")
    return dealt.mapInArrow(digest, "high BIGINT, low BIGINT, ends_sha256 STRING")


def salt(conv_id: Column | str) -> Column:
    return F.pmod(F.xxhash64(conv_id), F.lit(SALTS))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = 1 << 25) -> DataFrame:
    """One row per distinct sequence of first turns that any conversation has.

    `turns` has conv_id, turn, role and text; see `ordered_turns` for nulls and ties. Ids in
    `conversations` (conv_id) without any turn belong to the root only. Repeated turn rows are
    turns of their own. Without conversations there are no nodes. Other columns are ignored.

    conv_id        the node's smallest conversation; null only for the parent of the root
    depth          turns in the sequence
    parent_conv_id smallest conversation of the node one turn shorter
    n_convs        conversations that begin with the sequence
    n_children     nodes one turn longer
    n_leaves       nodes without children in the subtree
    saved_tokens   bytes of last texts in the subtree that sharing saves
    ends_sha256    hash of the ids of the conversations that end here

    The sketch has two rows with up to `most_cells` bytes in each. Where it is too small
    for the input, more prefixes go the exact way; the result is the same.
    """
    ids = conversations if conversations is not None else turns.select("conv_id").limit(0)
    found = stored(prefixes(turns, ids))
    wanted = 4 * found.count()
    width = 1 << max(10, min(wanted, most_cells).bit_length() - 1)
    proven = stored(with_proof(found, sketch_counts(found, width)))
    alone = proven.where("alone")
    maybe = proven.where("NOT alone")

    member = F.struct("conv_id", "depth", "turns", "rest", "up_high", "up_low")
    parts = stored(
        maybe.groupBy(*NODE, salt("conv_id").alias("salt")).agg(
            F.count("*").alias("n_convs"), F.min(member).alias("first"), F.max("turns").alias("longest")
        )
    )
    nodes = stored(
        parts.groupBy(*NODE)
        .agg(F.sum("n_convs").alias("n_convs"), F.min("first").alias("first"), F.max("longest").alias("longest"))
        .select(*NODE, "n_convs", "longest", "first.*")
    )
    # From which depth on a conversation represents its nodes, and whether it ends in a leaf.
    own = (
        nodes.select("conv_id", "depth", "rest", (F.col("longest") == F.col("depth")).alias("leaf"))
        .union(alone.select("conv_id", "depth", "rest", F.col("turns") == F.col("depth")))
        .groupBy("conv_id")
        .agg(F.min("depth").alias("begins"), F.max("rest").alias("own"), F.max("leaf").alias("leaf"))
    )
    sums = (
        maybe.join(own, "conv_id", "left")
        .groupBy(*NODE)
        .agg(
            F.sum(F.greatest(F.col("rest") - F.coalesce("own", F.lit(0)), F.lit(0))).alias("saved_tokens"),
            F.count_if("leaf").alias("n_leaves"),
            F.count_if(F.col("begins") == F.col("depth") + 1).alias("branches"),
        )
    )
    ends = id_digests(maybe.where("depth = turns").select(*NODE, "conv_id"))
    no_end = F.sha2(F.lit("").cast("binary"), 256)
    exact = (
        nodes.join(sums, NODE)
        .join(ends, NODE, "left")
        .select(
            "conv_id",
            "depth",
            "up_high",
            "up_low",
            "n_convs",
            (F.col("branches") + (F.col("turns") > F.col("depth")).cast("int")).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", no_end).alias("ends_sha256"),
        )
    )
    ends_here = F.col("turns") == F.col("depth")
    tails = alone.select(
        "conv_id",
        "depth",
        "up_high",
        "up_low",
        F.lit(1).alias("n_convs"),
        F.when(ends_here, 0).otherwise(1).alias("n_children"),
        F.lit(1).alias("n_leaves"),
        F.lit(0).alias("saved_tokens"),
        F.when(ends_here, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(no_end).alias(
            "ends_sha256"
        ),
        "up_alone",
    )
    # Each part of a node's members gets the node's smallest member, and children ask their own part.
    smallest = parts.select(*NODE, "salt").join(nodes.select(*NODE, F.col("conv_id").alias("parent_conv_id")), NODE)
    smallest = smallest.select(F.col("high").alias("up_high"), F.col("low").alias("up_low"), "salt", "parent_conv_id")
    asking = exact.union(tails.where("NOT up_alone OR depth = 0").drop("up_alone"))
    attached = (
        asking.withColumn("salt", salt("conv_id"))
        .join(smallest, ["up_high", "up_low", "salt"], "left")
        # A parent that isn't found was proven to belong to this conversation alone.
        .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")))
    )
    local = tails.where("up_alone AND depth > 0").withColumn("parent_conv_id", F.col("conv_id"))
    columns = [
        *(F.col(c).cast("bigint").alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")),
        *(F.col(c).cast("bigint").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")),
        "ends_sha256",
    ]
    return attached.select(*columns).union(local.select(*columns))
