"""Exact percentiles of large groups without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BITS = 16


def exact_percentiles(values: DataFrame, group: str, value: str, shares: Sequence[float]) -> DataFrame:
    """(group, share, value): the smallest value that at least ``share`` of the group's values don't exceed.

    ``value`` holds whole numbers from 0 on; nulls are left out. The digits of each
    percentile are found from the highest on: values are counted by their next
    digit (16 bits), so a task sees at most one count for each digit of a group.
    """
    rows = values.where(F.col(value).isNotNull()).select(group, F.col(value).cast("long").alias("_value"))
    rank = F.greatest(F.ceil(F.col("_n") * F.col("share")), F.lit(1)).cast("long")
    wanted = rows.groupBy(group).agg(F.count("*").alias("_n")).withColumn("share", F.explode(F.array(*[F.lit(float(s)) for s in shares])))
    wanted = wanted.select(group, "share", rank.alias("_rank"), F.lit(0).cast("long").alias("_found"))
    order = Window.partitionBy(group, "share").orderBy("_digits")
    for shift in (2 * _BITS, _BITS, 0):
        digits = F.shiftright("_value", shift)
        counts = rows.join(wanted, group)
        if shift < 2 * _BITS:
            counts = counts.where(F.shiftright("_value", shift + _BITS) == F.col("_found"))
        counts = counts.groupBy(group, "share", "_rank", digits.alias("_digits")).agg(F.count("*").alias("_n"))
        counts = counts.withColumn("_upto", F.sum("_n").over(order))
        reached = (F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_n") < F.col("_rank"))
        wanted = counts.where(reached).select(group, "share", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"), F.col("_digits").alias("_found"))
    return wanted.select(group, "share", F.col("_found").alias(value))
