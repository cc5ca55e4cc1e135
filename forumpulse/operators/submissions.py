"""Landed forum submissions: current versions and crawler messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.messages import encode_json

# Bodies that the site leaves where an author or moderator removed a post.
DELETED = ("[deleted]", "[removed]")
CURRENT_COLUMNS = ("id", "subreddit", "selftext", "score", "num_comments", "edited", "retrieved_at")


def merge_latest(landings: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One current row per id: the columns of the latest fetch and ``fetches``.

    ``current`` is an earlier result of this function; merging it with new
    landings gives the same rows as merging all landings at once, because
    ``fetches`` add up and the latest fetch wins either way. One partial
    aggregate per id, so an often re-fetched post costs one row per task.
    """
    rows = landings.select(*CURRENT_COLUMNS, F.lit(1).cast("long").alias("fetches"))
    if current is not None:
        rows = rows.unionByName(current.select(*CURRENT_COLUMNS, "fetches"))
    payload = F.struct(*[c for c in CURRENT_COLUMNS if c != "id"])
    agg = rows.groupBy("id").agg(
        F.max_by(payload, F.col("retrieved_at")).alias("latest"),
        F.sum("fetches").cast("long").alias("fetches"),
    )
    return agg.select("id", *[F.col(f"latest.{c}").alias(c) for c in CURRENT_COLUMNS if c != "id"], "fetches")


def latest_landings(submissions: DataFrame) -> DataFrame:
    """Per post: the time of its latest landing, and what the landings of that time say.

    Several rows may share that time: num_comments and url are then the
    greatest among them, and ``deleted`` is true if any says so.
    """
    per_time = submissions.groupBy(F.col("subreddit").alias("community"), F.col("id").alias("post_id"), "retrieved_at").agg(
        F.max("num_comments").alias("num_comments"), F.max("url").alias("url"), F.coalesce(F.bool_or(F.col("selftext").isin(*DELETED)), F.lit(False)).alias("deleted")
    )
    latest = per_time.groupBy("community", "post_id").agg(F.max(F.struct("retrieved_at", "num_comments", "url", "deleted")).alias("l"))
    return latest.select("community", "post_id", "l.*")


def unanswered(flagged: DataFrame, submissions: DataFrame) -> DataFrame:
    """``flagged`` posts (see ``stats.flagged_posts``) that had no comment and still stood when they last landed."""
    open_posts = latest_landings(submissions).where("num_comments = 0 and not deleted")
    return flagged.join(open_posts, ["community", "post_id"]).select("community", "post_id", F.col("first_timestamp").alias("flagged_at"), "url")


def crawler_posts(submissions: DataFrame, watched: DataFrame) -> DataFrame:
    """Submissions of active watched communities as the five post fields and a JSON value.

    Community names are matched ignoring case. The watch list is reduced to
    its distinct lower-case active names before the join.
    """
    active = (
        watched.where(F.col("active"))
        .select(F.lower("community").alias("_name"))
        .distinct()
    )
    kept = submissions.join(active, F.lower(submissions["subreddit"]) == active["_name"], "left_semi")
    posts = kept.select(
        F.col("subreddit").alias("community"),
        F.col("id").alias("post_id"),
        F.col("selftext").alias("text"),
        F.col("created_utc").cast("double").alias("social_timestamp"),
        "url",
    )
    value = encode_json(
        F.col("community").alias("subreddit"),
        F.col("post_id"),
        F.col("text"),
        F.col("social_timestamp"),
        F.col("url"),
    )
    return posts.withColumn("value", value)
