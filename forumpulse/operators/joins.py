"""Joins against lookup tables, broadcasting only behind a size check.

A stored lookup table (word vectors, say) is broadcast only when its row
count, measured before the join, is under a bound chosen for its row width.
Lookups derived inside a job are joined plainly: adaptive execution
measures them after their shuffle and broadcasts them only below its
threshold. Above the bound the join shuffles both sides; adaptive query
execution then splits skewed partitions of the big side, so a word that
makes up a large share of all tokens does not stall one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bounds for broadcasting: a vocabulary row is a short word (< ~100 bytes);
# a word-vector row carries 100 doubles (~1 KB in memory).
VOCAB_BROADCAST_ROWS = 2_000_000
VECTOR_BROADCAST_ROWS = 100_000


def join_lookup(
    big: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left_outer",
    max_broadcast_rows: int = VOCAB_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``lookup``, broadcasting ``lookup`` when it is proven small."""
    if lookup.count() <= max_broadcast_rows:
        return big.join(F.broadcast(lookup), on, how)
    return big.join(lookup, on, how)
