"""Decoding, preparing, quarantining and publishing messages in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.messages import encode_json
from forumpulse.operators.messages import decode_posts, prepare_posts, rejected_posts
from forumpulse.operators.submissions import crawler_posts
from forumpulse.sources.tables import new_workspace, read_table
from forumpulse.sources.topics import Topic, as_messages, read_topic, write_messages


def decode_crawl_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every crawl message decoded into the five post fields (nulls when malformed)."""
    decoded = decode_posts(read_table(spark, tables, "crawl_messages", spread_rows=True))
    return decoded.drop("timestamp")


def prepare_crawl_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Complete crawl messages with cleaned text and tokens."""
    return prepare_posts(read_table(spark, tables, "crawl_messages", spread_rows=True))


def reject_bad_messages(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Crawl messages the online job drops, with the reason, written to a quarantine table.

    The table holds the rejects of the whole topic history, so a re-run
    replaces it rather than adding the same rows again.
    """
    path = quarantine or f"{new_workspace(spark, 'reject_bad_messages')}/quarantine"
    rejected_posts(read_table(spark, tables, "crawl_messages", spread_rows=True)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def string_record(df: DataFrame):
    """One JSON object per row with every value as a string.

    Strings stay as they are, numbers take their shortest exact decimal
    form (NaN as "NaN"), and null becomes the empty string.
    """
    return encode_json(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])


def publish_table(df: DataFrame, sink: Topic) -> None:
    """Publish every row of ``df`` as one keyless JSON message of string values."""
    write_messages(as_messages(df.select(string_record(df).alias("value"))), sink)


def replay_test_set_messages(spark: SparkSession, tables: str, sink: Topic | None = None) -> DataFrame:
    """Publish every test row as a keyless JSON message of string values.

    Returns id and value, read back from the sink when it is a folder.
    """
    test = read_table(spark, tables, "test_posts")
    sink = sink or Topic.files(f"{new_workspace(spark, 'replay_test_set')}/messages")
    publish_table(test, sink)
    if sink.kind == "files":
        back = read_topic(spark, sink).select(F.col("value").cast("string").alias("value"))
        return back.select(F.get_json_object("value", "$.id").cast("long").alias("id"), "value")
    return test.select("id", string_record(test).alias("value"))


def collect_crawl_posts(spark: SparkSession, tables: str, sink: Topic | None = None) -> DataFrame:
    """Landed submissions of active watched communities as crawler post messages."""
    posts = crawler_posts(read_table(spark, tables, "submissions"), read_table(spark, tables, "watched_communities"))
    sink = sink or Topic.files(f"{new_workspace(spark, 'collect_crawl_posts')}/messages")
    write_messages(as_messages(posts), sink)
    if sink.kind == "files":
        # Read the published messages back, so the result is what consumers decode.
        return decode_posts(read_topic(spark, sink)).select(
            "community", "post_id", "text", "social_timestamp", "url"
        )
    return posts.drop("value")
