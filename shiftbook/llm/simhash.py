"""Near-duplicate documents: SimHash fingerprints linked through a vantage-point tree.

The tree's inner nodes send a fingerprint left or right by its Hamming distance to a
vantage point. Each level measures that distance on its own band of the 64 bits. Distances
on separate bands add up, so a search that crosses a boundary spends the margin from its
allowance of differing bits, and branches that would overspend are pruned (the triangle
inequality on each band). Shards are the tree's leaves. Every fingerprint lives in one
shard and is also sent, as a question, to the later shards within its allowance. Together
that finds every pair exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.common import stored, text_slices, utf8_texts
from shiftbook.llm.components import connected_components

SEED = 42
# The tree is fitted on this many fingerprints; every fingerprint is then searched.
TREE_SAMPLE = 20_000


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of the `width`-word shingles of a text, 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        return xxhash.xxh64_intdigest(joined, SEED)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces[: len(words) - width] + 1).tolist()]
    ends = [*spaces[width - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)], dtype="<u8"
    )
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, max(1, len(hashes) // 50_000)):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """doc_id and its 64-bit fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values = [fingerprint(t, width) for t in utf8_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))],
                ["doc_id", "bits"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        compute, "doc_id BIGINT, bits BIGINT"
    )


class VantageTree:
    """A complete binary tree; node k has the children 2k+1 (near) and 2k+2 (far).

    Bands have an odd number of bits, so that half of all random fingerprints are within half
    a band of any point. Nodes that get too little of the sample are split there.
    """

    FEW = 32

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels = levels
        self.points = np.zeros(2**levels - 1, np.uint64)
        self.radii = np.zeros(2**levels - 1, np.int64)
        width = 64 // max(1, levels)
        width -= width % 2 == 0
        self.bands = [
            np.uint64(sum(1 << b for b in range(k, k + levels * width, levels))) for k in range(levels)
        ]
        members = {0: sample}
        for node in range(2**levels - 1):
            here = members.pop(node)
            level = (node + 1).bit_length() - 1
            self.points[node] = here[0] if len(here) else self.points[(node - 1) // 2]
            distances = np.bitwise_count((here ^ self.points[node]) & self.bands[level])
            self.radii[node] = width // 2
            if len(here) >= self.FEW:
                # The boundary that splits the sample most evenly.
                sizes = np.cumsum(np.bincount(distances, minlength=2))
                self.radii[node] = int(np.argmin(np.abs(2 * sizes - len(here))))
            near = distances <= self.radii[node]
            members[2 * node + 1], members[2 * node + 2] = here[near], here[~near]

    def shards(self, values: np.ndarray, allowance: int) -> tuple[np.ndarray, ...]:
        """Row numbers, shards and whether the shard is the row's home."""
        rows = np.arange(len(values))
        nodes = np.zeros(len(values), np.int64)
        left = np.full(len(values), allowance)
        for level in range(self.levels):
            distance = np.bitwise_count(
                (values[rows] ^ self.points[nodes]) & self.bands[level]
            ).astype(np.int64)
            beyond = distance - self.radii[nodes]
            far = beyond > 0
            margin = np.where(far, beyond, 1 - beyond)
            cross = margin <= left
            own, other = 2 * nodes + 1 + far, 2 * nodes + 2 - far
            rows = np.concatenate([rows, rows[cross]])
            nodes = np.concatenate([own, other[cross]])
            left = np.concatenate([left, (left - margin)[cross]])
        home = np.zeros(len(values), np.int64)
        home[rows[: len(values)]] = nodes[: len(values)]
        later = nodes >= home[rows]
        return rows[later], nodes[later], (nodes == home[rows])[later]


def linked_rows(values: np.ndarray, home: np.ndarray, allowance: int) -> np.ndarray:
    """For each row the least row it is linked to, directly or through others.

    Compares the rows at home in a shard with all rows sent there, block by block.
    """
    roots = np.arange(len(values))
    residents = np.flatnonzero(home)
    block = max(1, 4_000_000 // max(1, len(values)))
    for start in range(0, len(residents), block):
        rows = residents[start : start + block]
        close = np.bitwise_count(values[rows, None] ^ values[None, :]) <= allowance
        for k in np.flatnonzero(close.sum(axis=1) > 1):
            joined = np.unique(roots[close[k]])
            if len(joined) > 1:
                roots[np.isin(roots, joined)] = joined[0]
    return roots


def near_duplicates(
    docs: DataFrame, width: int = 3, allowance: int = 2, shard_size: int = 3000
) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id.

    Fingerprints that differ in at most `allowance` bits are linked, and component_id is
    the least doc_id that links can reach, the document's own included. Null and empty
    texts have fingerprint zero and are linked like any other. Rows that repeat a doc_id
    share that document's component. A row without a doc_id keeps its fingerprint and
    gets the component of the documents that share it, or null if there is none. Other
    columns are ignored.
    """
    marked = stored(fingerprints(docs, width))
    distinct = stored(
        marked.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("least_id"))
    )
    total = distinct.count()
    levels = min(20, max(0, -(-total // shard_size) - 1).bit_length())
    sample = distinct.orderBy(F.xxhash64("bits")).limit(TREE_SAMPLE).select("bits").collect()
    tree = VantageTree(np.array([r[0] for r in sample], np.int64).view(np.uint64), levels)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, ids = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            rows, shards, home = tree.shards(bits.view(np.uint64), allowance)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (shards, bits[rows], ids[rows], home)],
                ["shard", "bits", "least_id", "home"],
            )

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        ids = shard["least_id"].to_numpy()
        roots = linked_rows(
            shard["bits"].to_numpy().view(np.uint64), shard["home"].to_numpy(), allowance
        )
        moved = roots != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[roots[moved]]})

    links = (
        distinct.mapInArrow(send, "shard BIGINT, bits BIGINT, least_id BIGINT, home BOOLEAN")
        .groupBy("shard")
        .applyInPandas(link, "a BIGINT, b BIGINT")
    )
    found = connected_components(links)
    classes = distinct.join(found, distinct["least_id"] == found["node"], "left").select(
        "bits", F.coalesce("component", "least_id").alias("component_id")
    )
    return marked.join(classes, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
