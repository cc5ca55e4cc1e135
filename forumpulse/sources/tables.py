"""Named Parquet tables in a folder, and a shared folder for job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


# Columns that identify a row of each landed table well enough to hash rows
# evenly over tasks (never a single hot key such as a community or post id).
SPREAD_KEYS = {
    "crawl_messages": ("partition", "offset"),
    "detected_messages": ("partition", "offset"),
    "submissions": ("id", "retrieved_at"),
    "train_posts": ("id",),
    "test_posts": ("id",),
}


def read_table(spark: SparkSession, folder: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder``; Parquet carries the schema.

    With ``spread_rows`` a text-heavy table is spread over the cluster's
    cores when the scan yields fewer splits than there are cores (see
    ``spread``); jobs that parse or clean every row ask for it.
    """
    df = spark.read.parquet(table_path(folder, name))
    keys = SPREAD_KEYS.get(name)
    return spread(df, *keys) if spread_rows and keys else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-repartition ``df`` over all cores when its scan has fewer splits.

    A table landed as a few large files with one row group each is read by
    a few tasks, which leaves per-row regular expressions and JSON parsing
    on a few cores. Large inputs already have many splits and pass through
    unchanged. Hashing on ``keys`` (rather than round-robin) keeps the
    placement of rows the same when a lost task is recomputed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    This is ``spark.checkpoint.dir`` as the session names it, falling back to
    the folder set with ``SparkContext.setCheckpointDir``. Jobs never fall
    back to a machine-local temporary folder: on a cluster every executor
    must reach what they write.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir to a folder every executor can reach"
    )


LEADERBOARD_SETTING = "spark.forumpulse.leaderboard"


def named_leaderboard(spark: SparkSession, leaderboard: str | None = None) -> str | None:
    """The leaderboard that offline runs append to and serving reads.

    It is ``leaderboard`` if given, else the session's setting
    ``spark.forumpulse.leaderboard``, else None.
    """
    return leaderboard or spark.conf.get(LEADERBOARD_SETTING, None)


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/forumpulse/{job}/{uuid.uuid4().hex}"
