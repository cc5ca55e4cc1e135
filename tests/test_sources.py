"""Table spreading, input fingerprints and snapshot tables."""

import os

from forumpulse.sources.snapshots import latest_snapshot, read_snapshot, write_snapshot
from forumpulse.sources.storage import fingerprint
from forumpulse.sources.tables import spread


def test_spread_only_touches_scans_with_few_splits(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    spread_out = spread(few, "id")
    assert spread_out.rdd.getNumPartitions() == cores
    assert sorted(r[0] for r in spread_out.collect()) == list(range(100))
    many = spark.range(100).repartition(cores * 2)
    assert spread(many, "id") is many


def test_fingerprint_follows_the_files(spark, scratch):
    path = f"{scratch}/table"
    spark.range(10).write.parquet(path)
    first = fingerprint(spark, [path])
    assert fingerprint(spark, [path]) == first
    spark.range(5).write.mode("append").parquet(path)
    assert fingerprint(spark, [path]) != first
    assert fingerprint(spark, [f"{scratch}/missing"]) != first


def test_readers_take_the_newest_complete_snapshot(spark, scratch):
    root = f"{scratch}/current"
    assert latest_snapshot(spark, root) is None
    write_snapshot(spark.range(3), root)
    second = write_snapshot(spark.range(7), root)
    assert second.endswith("snapshot=2") and read_snapshot(spark, root).count() == 7
    # A snapshot still being written has no _SUCCESS marker and is ignored.
    os.makedirs(f"{root}/snapshot=3")
    assert latest_snapshot(spark, root).endswith("snapshot=2")
    assert write_snapshot(spark.range(1), root).endswith("snapshot=4")
