"""Keeps nothing of posts that their authors, or moderators, took back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.operators.deletions import deleted_posts, messages_of, without_bodies, without_messages
from forumpulse.sources.snapshots import commit_group, latest_group, new_group
from forumpulse.sources.tables import new_workspace, read_table, table_path

PURGED = ("crawl_messages", "detected_messages", "submissions")


def purged_tables(spark: SparkSession, store: str) -> str | None:
    """The folder that holds the three tables of the last finished purge, for any job that takes a folder of tables."""
    return latest_group(spark, store)


def purge_deleted_posts(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Remove deleted posts from both topics and their earlier landings from ``submissions``.

    A post is deleted when its latest landing has the body ``[deleted]`` or
    ``[removed]``; it stays when a later landing has a body again. All its messages go,
    whatever their text. Messages without a readable community and post id stay.

    ``tables`` itself is left as it is: the three tables are rewritten together
    into the next group under ``store``, and readers (see ``purged_tables``) change to
    it only once all three are complete. Returns topic, partition,
    offset, community and post_id of each removed message.
    """
    folder = new_group(spark, store or f"{new_workspace(spark, 'purge_deleted_posts')}/tables")
    crawled, detected, submissions = (read_table(spark, tables, name) for name in PURGED)
    posts_path, removed_path = f"{folder}/deleted_posts", f"{folder}/removed_messages"
    deleted_posts(submissions).write.parquet(posts_path)
    posts = spark.read.parquet(posts_path)
    spread = [read_table(spark, tables, name, spread_rows=True) for name in PURGED[:2]]
    messages_of(posts, *spread).write.parquet(removed_path)
    removed = spark.read.parquet(removed_path)
    for name, rows in zip(PURGED, (without_messages(crawled, removed), without_messages(detected, removed), without_bodies(submissions, posts))):
        rows.write.parquet(table_path(folder, name))
    commit_group(spark, folder)
    return removed
