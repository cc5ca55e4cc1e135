"""Keyed running state written idempotently per micro-batch, and read back.

A stateful aggregate (one row per key: copies and the first arrival) runs in
update mode; Spark keeps it in the state store and checkpoints it with the
source offsets. Each micro-batch writes the rows it changed to its own
folder ``updates/batch_id=<n>``, overwriting that folder, so a retried batch
replaces its own output instead of counting twice. Because every row is the
key's cumulative value, the current state is the row of each key from the
latest batch. Compaction folds all batches up to some id into one snapshot;
readers then take that snapshot plus newer batches. A running stream compacts
its own output from time to time. It removes the batch folders and snapshots
that a newer snapshot replaced, but only those it wrote itself since it started,
and only after a while, so that readers who began with them can finish.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from forumpulse.sources.snapshots import latest_snapshot, write_snapshot
from forumpulse.sources.storage import finished_folders, remove_folder

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep stream state on local disk in RocksDB rather than on the JVM heap.

    Takes effect for queries started afterwards with a new checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


COMPACT_EVERY = 1000  # batches
GRACE_SECONDS = 3600.0


def start_keyed_state(
    state: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    keys: Sequence[str] = (),
    compact_every: int = COMPACT_EVERY,
    grace_seconds: float = GRACE_SECONDS,
) -> StreamingQuery:
    """Start writing the update-mode output of a streaming aggregate per batch.

    With ``keys``, every ``compact_every`` batches are folded into a snapshot, and
    what it replaces is removed ``grace_seconds`` later. No reader may take longer.
    """
    updates, schema, spark = f"{output}/updates", state.schema, state.sparkSession
    current: list[str] = []  # folders of this run that readers still start from
    replaced: list[tuple[float, str]] = []  # folders of this run, and since when a snapshot covers them

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{updates}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        current.append(path)
        if keys and len(current) > compact_every:
            snapshot = compact(spark, output, schema, keys)
            replaced.extend((time.monotonic(), old) for old in current)
            current[:] = [snapshot]
        while replaced and time.monotonic() - replaced[0][0] >= grace_seconds:
            remove_folder(spark, replaced.pop(0)[1])

    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_id", LongType())])


def _batches(spark: SparkSession, output: str) -> dict[int, str]:
    """Completely written batch folders by batch id; one that is still being written is left out."""
    return {int(path.rpartition("=")[2]): path for path in finished_folders(spark, f"{output}/updates")}


def _state(
    spark: SparkSession, output: str, schema: StructType, keys: Sequence[str]
) -> tuple[DataFrame, int | None]:
    """The latest row of every key, and the newest batch it covers (None before the first)."""
    snapshot = latest_snapshot(spark, f"{output}/compacted")
    parts = []
    through = None
    if snapshot is not None:
        compacted = spark.read.schema(_with_batch(schema)).parquet(snapshot)
        through = compacted.agg(F.max("batch_id")).first()[0]
        parts.append(compacted)
    newer = {k: path for k, path in _batches(spark, output).items() if through is None or k > through}
    if newer:
        reader = spark.read.schema(_with_batch(schema)).option("basePath", f"{output}/updates")
        parts.append(reader.parquet(*newer.values()))
    if not parts:
        return spark.createDataFrame([], schema), None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("s"))
    return latest.select(*keys, *[F.col(f"s.{v}").alias(v) for v in values]), max(newer, default=through)


def current_state(spark: SparkSession, output: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key: compacted snapshot plus newer, finished batch folders."""
    return _state(spark, output, schema, keys)[0]


def compact(spark: SparkSession, output: str, schema: StructType, keys: Sequence[str]) -> str:
    """Fold the current state into a new compacted snapshot; return its path.

    The snapshot records the newest finished batch it covers, so readers skip
    older batch folders and a batch still being written counts once it is
    finished. Nothing is deleted here.
    """
    state, through = _state(spark, output, schema, keys)
    return write_snapshot(state.withColumn("batch_id", F.lit(through).cast("long")), f"{output}/compacted")
