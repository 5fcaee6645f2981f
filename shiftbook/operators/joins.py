"""Joins of large session tables to per-person lookup tables.

A lookup side is broadcast only after a bounded count proves it small; past the bound the
join is a shuffle join, where adaptive execution splits a hot key (a shared account with a
large share of all sessions) across tasks instead of sending it to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 1M people at a few dozen bytes each: tens of megabytes per executor at most.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when `lookup` has at most `max_rows` rows; reads no more than max_rows + 1."""
    return lookup.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """`big` joined to `lookup`, broadcasting the lookup side only when it is proven small."""
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup
    return big.join(side, on, how)
