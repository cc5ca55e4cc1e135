"""Tables rewritten as whole snapshots, so readers never see a partial write.

A snapshot table is a folder of ``snapshot=<n>`` sub-folders. A writer adds
the next snapshot next to the old ones; Spark's commit protocol writes
``_SUCCESS`` only when the snapshot is complete, and readers take the newest
complete snapshot. Old snapshots stay until an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.sources.storage import create_file, list_subdirs, path_exists

_PREFIX = "snapshot="


def _complete_snapshots(spark: SparkSession, root: str) -> list[int]:
    ids = []
    for name in list_subdirs(spark, root):
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            sid = int(name[len(_PREFIX):])
            if path_exists(spark, f"{root}/{name}/_SUCCESS"):
                ids.append(sid)
    return sorted(ids)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete snapshot under ``root``, or None."""
    ids = _complete_snapshots(spark, root)
    return f"{root}/{_PREFIX}{ids[-1]}" if ids else None


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next snapshot of the table at ``root``; return its path."""
    spark = df.sparkSession
    existing = [int(n[len(_PREFIX):]) for n in list_subdirs(spark, root)
                if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit()]
    path = f"{root}/{_PREFIX}{max(existing, default=0) + 1}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot of the table at ``root``."""
    path = latest_snapshot(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.parquet(path)


# Groups of tables that change together ---------------------------------------

_COMMITTED = "_COMMITTED"


def new_group(spark: SparkSession, root: str) -> str:
    """A folder under ``root`` for the next version of a group of tables, which readers don't see yet."""
    taken = [int(n[len(_PREFIX):]) for n in list_subdirs(spark, root) if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit()]
    return f"{root}/{_PREFIX}{max(taken, default=0) + 1}"


def commit_group(spark: SparkSession, folder: str) -> None:
    """Make ``folder`` the version that readers see, once all its tables are written."""
    create_file(spark, f"{folder}/{_COMMITTED}")


def latest_group(spark: SparkSession, root: str) -> str | None:
    """The newest committed version of the group of tables under ``root``, or None."""
    done = [int(n[len(_PREFIX):]) for n in list_subdirs(spark, root) if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit() and path_exists(spark, f"{root}/{n}/{_COMMITTED}")]
    return f"{root}/{_PREFIX}{max(done)}" if done else None
