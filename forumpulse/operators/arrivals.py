"""First arrival of each post, the basis of every unique-post statistic.

A post is identified by (community, post_id) and may arrive many times. The
first arrival is the smallest (timestamp, partition, offset). Everything is
one grouped aggregate: ``count`` plus ``min`` of a struct led by the arrival
order, which carries the first arrival's other fields along. The aggregate
is computed partially on each map task before the shuffle, so a hot post
(a pinned post can be a large share of a topic) leaves each task as one row
and never piles up in a single reducer. Streams use the same expression as a
stateful aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("timestamp", "partition", "offset")
POST_KEY = ("community", "post_id")


def first_arrival_struct(carry: Sequence[str]) -> Column:
    """``min`` of (timestamp, partition, offset, *carry): the first arrival."""
    return F.min(F.struct(*[F.col(c) for c in (*ARRIVAL_ORDER, *carry)]))


def first_arrivals(
    df: DataFrame,
    carry: Sequence[str] = (),
    keys: Sequence[str] = POST_KEY,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: ``copies`` and the first arrival's order and carried fields.

    Output columns: keys, copies, first_timestamp, first_partition,
    first_offset, then ``first_<name>`` for each carried column, then any
    extra aggregates. A null key value forms one group of its own.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        first_arrival_struct(carry).alias("first"),
        *extra_aggs,
    )
    extra_names = [c for c in agg.columns if c not in (*keys, "copies", "first")]
    return agg.select(
        *keys,
        "copies",
        F.col("first.timestamp").alias("first_timestamp"),
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        *[F.col(f"first.{name}").alias(f"first_{name}") for name in carry],
        *extra_names,
    )
