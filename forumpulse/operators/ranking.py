"""Top-k with ties by competition rank (1, 2, 2, 4, ...)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, by: str, k: int, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows whose competition rank by ``by`` (highest first) is at most ``k``, with ``rank``.

    Within groups this is a ranked window filtered to ``rank <= k``; Spark
    limits each group before the shuffle (window group limit), so a group
    sends at most its local top rows. Over the whole table there is no
    single-partition window: the ``k`` largest values are found with a
    distributed top-k, every row at or above the k-th value is kept, and its
    rank is 1 plus the number of those values strictly above it.
    """
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.col(by).desc())
        return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
    if df.sparkSession.sparkContext.getCheckpointDir():
        # Both the top-k and the filter below read ``df``; a reliable
        # checkpoint in the shared folder computes it once and cuts lineage.
        df = df.checkpoint(eager=True)
    top = [r[0] for r in df.where(F.col(by).isNotNull()).select(by).orderBy(F.col(by).desc()).limit(k).collect()]
    if not top:
        return df.limit(0).withColumn("rank", F.lit(None).cast("int"))
    kept = df.where(F.col(by) >= F.lit(top[-1])) if len(top) == k else df.where(F.col(by).isNotNull())
    above = F.filter(F.array(*[F.lit(v) for v in top]), lambda v: v > F.col(by))
    return kept.withColumn("rank", (F.size(above) + 1).cast("int"))
