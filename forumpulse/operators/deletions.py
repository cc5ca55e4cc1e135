"""What remains of landed tables once posts that were deleted on the site are taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.operators.messages import decode_detections, decode_posts
from forumpulse.operators.submissions import DELETED, latest_landings

PLACE = ["topic", "partition", "offset"]


def deleted_posts(submissions: DataFrame) -> DataFrame:
    """(community, post_id, retrieved_at) of posts whose latest landing says that they were deleted."""
    return latest_landings(submissions).where("deleted").select("community", "post_id", "retrieved_at")


def messages_of(posts: DataFrame, crawled: DataFrame, detected: DataFrame) -> DataFrame:
    """Place, community and post_id of all messages of ``posts`` in both topics, once for each place."""
    found = []
    for messages, decode in ((crawled, decode_posts), (detected, decode_detections)):
        decoded = decode(messages, "topic").select(*PLACE, "community", "post_id")
        found.append(decoded.join(posts, ["community", "post_id"], "left_semi").select(*PLACE, "community", "post_id"))
    return found[0].unionByName(found[1]).dropDuplicates(PLACE)


def without_messages(messages: DataFrame, removed: DataFrame) -> DataFrame:
    """``messages`` except those at the places in ``removed``."""
    return messages.join(removed.select(*PLACE), PLACE, "left_anti").select(*messages.columns)


def without_bodies(submissions: DataFrame, posts: DataFrame) -> DataFrame:
    """``submissions`` where deleted ``posts`` keep only the landings that say so, of the latest time."""
    gone = posts.select(F.col("community").alias("_community"), F.col("post_id").alias("_post_id"), F.col("retrieved_at").alias("_latest"))
    same = (F.col("subreddit") == F.col("_community")) & (F.col("id") == F.col("_post_id"))
    stays = F.col("_latest").isNull() | ((F.col("retrieved_at") == F.col("_latest")) & F.coalesce(F.col("selftext").isin(*DELETED), F.lit(False)))
    return submissions.join(gone, same, "left").where(stays).select(*submissions.columns)
