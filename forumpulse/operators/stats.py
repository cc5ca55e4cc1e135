"""Per-community statistics of the crawl and detection topics.

All statistics roll up from one compact row per post (see ``arrivals``):
counting repeats, distinct posts, flagged first arrivals and the average
length of first arrivals. Text is reduced to a word count on the map side,
so shuffles carry integers rather than post bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.text import count_words
from forumpulse.operators.arrivals import first_arrivals
from forumpulse.operators.messages import all_fields_present, decode_detections, decode_posts
from forumpulse.operators.percentiles import exact_percentiles
from forumpulse.operators.selection import monday


def crawl_post_state(messages: DataFrame) -> DataFrame:
    """Per crawled post: copies and the first arrival's position and word count."""
    posts = decode_posts(messages).where(F.col("community").isNotNull())
    return first_arrivals(posts.withColumn("words", count_words("text")), carry=["words"])


def detection_post_state(messages: DataFrame) -> DataFrame:
    """Per detected post: copies, first prediction and first word count."""
    dets = decode_detections(messages).where(F.col("community").isNotNull())
    return first_arrivals(dets.withColumn("words", count_words("text")), carry=["label_pred", "words"])


def feed_stats(post_state: DataFrame) -> DataFrame:
    """Per community: total_posts, unique_posts and avg_words of first arrivals."""
    return post_state.groupBy("community").agg(
        F.sum("copies").cast("long").alias("total_posts"),
        F.count(F.lit(1)).alias("unique_posts"),
        F.avg("first_words").alias("avg_words"),
    )


def detection_stats(post_state: DataFrame) -> DataFrame:
    """Per community: totals, distinct posts, distinct posts first flagged, avg words."""
    return post_state.groupBy("community").agg(
        F.sum("copies").cast("long").alias("total_posts"),
        F.count(F.lit(1)).alias("unique_posts"),
        F.count_if(F.col("first_label_pred") == 1.0).alias("unique_flagged"),
        F.avg("first_words").alias("avg_words"),
    )


def topic_freshness(messages: DataFrame) -> DataFrame:
    """Per topic: greatest broker timestamp and number of messages."""
    return messages.groupBy("topic").agg(
        F.max("timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).alias("messages"),
    )


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: count, offset range, missing offsets and time range."""
    agg = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
    return agg.select(
        "topic",
        "partition",
        "messages",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "min_timestamp",
        "max_timestamp",
    )


def approx_unique_posts(messages: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per community: exact message count and a HyperLogLog++ distinct-post estimate.

    The sketch has a fixed size per community whatever the topic size, and
    repeats of a post do not move it.
    """
    posts = decode_posts(messages).where(F.col("community").isNotNull())
    return posts.groupBy("community").agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.approx_count_distinct("post_id", rsd=relative_sd).alias("approx_unique_posts"),
    )


def edited_posts(messages: DataFrame) -> DataFrame:
    """Posts whose copies carry at least two distinct body texts.

    Texts are compared exactly. The first aggregate collapses repeated
    (post, text) pairs on the map side, so only distinct bodies travel.
    """
    posts = decode_posts(messages).where(
        F.col("community").isNotNull() & F.col("post_id").isNotNull() & F.col("text").isNotNull()
    )
    per_text = posts.groupBy("community", "post_id", "text").agg(F.count(F.lit(1)).alias("n"))
    per_post = per_text.groupBy("community", "post_id").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("distinct_texts"),
    )
    return per_post.where(F.col("distinct_texts") >= 2)


def unstable_predictions(messages: DataFrame) -> DataFrame:
    """Detected posts whose copies hold both 1.0 and 0.0 predictions."""
    dets = decode_detections(messages).where(
        F.col("community").isNotNull() & F.col("post_id").isNotNull() & F.col("label_pred").isNotNull()
    )
    state = first_arrivals(
        dets,
        carry=["label_pred"],
        extra_aggs=[
            F.count_if(F.col("label_pred") == 1.0).alias("flagged_copies"),
            F.count_if(F.col("label_pred") == 0.0).alias("clear_copies"),
        ],
    )
    return state.where((F.col("flagged_copies") > 0) & (F.col("clear_copies") > 0)).select(
        "community", "post_id", "copies", "flagged_copies", "first_label_pred"
    )


def flagged_posts(post_state: DataFrame) -> DataFrame:
    """Distinct detected posts whose first arrival was flagged as stress."""
    return post_state.where(F.col("first_label_pred") == 1.0).select(
        "community",
        "post_id",
        "copies",
        "first_timestamp",
        F.col("first_words").cast("int").alias("first_words"),
    )


def watch_coverage(messages: DataFrame, watched: DataFrame) -> DataFrame:
    """Crawled communities against the watch list, names compared in lower case.

    The crawl side is aggregated to one row per name before the join, so the
    join is between two small tables whatever the topic size.
    """
    posts = decode_posts(messages).where(F.col("community").isNotNull())
    crawled = posts.groupBy(F.lower("community").alias("community")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("post_id").alias("unique_posts"),
    )
    listed = watched.select(F.lower("community").alias("community"), "active").groupBy("community").agg(
        F.bool_or("active").alias("active")
    )
    joined = crawled.join(listed.withColumn("watched", F.lit(True)), "community", "full_outer")
    return joined.select(
        "community",
        F.coalesce("watched", F.lit(False)).alias("watched"),
        "active",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("unique_posts", F.lit(0)).cast("long").alias("unique_posts"),
    )


def undetected_posts(prepared_posts: DataFrame, detection_messages: DataFrame) -> DataFrame:
    """Per community: distinct crawled posts, how many were detected, how many not.

    Both sides are reduced to distinct keys first, so a post repeated many
    times is one row on each side of the join.
    """
    crawled = prepared_posts.select("community", "post_id").distinct()
    detected = (
        decode_detections(detection_messages)
        .where(F.col("community").isNotNull() & F.col("post_id").isNotNull())
        .select("community", "post_id")
        .distinct()
        .withColumn("seen", F.lit(1))
    )
    joined = crawled.join(detected, ["community", "post_id"], "left_outer")
    agg = joined.groupBy("community").agg(
        F.count(F.lit(1)).alias("crawled_posts"),
        F.count("seen").alias("detected_posts"),
    )
    return agg.withColumn("undetected_posts", F.col("crawled_posts") - F.col("detected_posts"))


def crawl_post_timing(messages: DataFrame) -> DataFrame:
    """Per crawled post: copies, first broker time and the first arrival's creation time."""
    posts = decode_posts(messages).where(F.col("community").isNotNull())
    return first_arrivals(posts, carry=["social_timestamp"])


def flag_rate_by_week(post_state: DataFrame) -> DataFrame:
    """Per ISO week of first arrival in UTC: distinct posts, flagged ones and the share flagged."""
    agg = post_state.groupBy(monday("first_timestamp").alias("week_start")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("first_label_pred") == 1.0).alias("flagged_posts"),
    )
    return agg.withColumn("flagged_pct", F.col("flagged_posts") * 100.0 / F.col("posts"))


def detection_delays(crawl_messages: DataFrame, detection_messages: DataFrame) -> DataFrame:
    """Per complete crawled post: microseconds from its first crawl to the first prediction at or after it.

    Null where no such prediction came. Crawled posts are reduced to one row
    before the join, and distinct broker times are all that is kept of
    predictions.
    """
    complete = decode_posts(crawl_messages).where(all_fields_present())
    crawled = complete.groupBy("community", "post_id").agg(F.min("timestamp").alias("crawled"))
    predicted = decode_detections(detection_messages).select("community", "post_id", F.col("timestamp").alias("predicted")).distinct()
    later = crawled.join(predicted, ["community", "post_id"]).where("predicted >= crawled")
    delays = later.groupBy("community", "post_id").agg(F.min(F.unix_micros("predicted") - F.unix_micros("crawled")).alias("delay"))
    return crawled.select("community", "post_id").join(delays, ["community", "post_id"], "left")


def detection_latency(delays: DataFrame) -> DataFrame:
    """Per community: crawled posts, those with a prediction, and the exact median and 95th percentile delay in seconds."""
    agg = delays.groupBy("community").agg(F.count(F.lit(1)).alias("crawled_posts"), F.count("delay").alias("predicted_posts"))
    marks = exact_percentiles(delays, "community", "delay", (0.5, 0.95)).groupBy("community").agg(
        F.max(F.when(F.col("share") == 0.5, F.col("delay") / 1e6)).alias("median_seconds"),
        F.max(F.when(F.col("share") == 0.95, F.col("delay") / 1e6)).alias("p95_seconds"),
    )
    return agg.join(marks, "community", "left")


def flag_rate_by_day(post_state: DataFrame) -> DataFrame:
    """Per community and UTC day of first arrival: distinct posts, flagged ones, share flagged.

    ``post_state`` is the per-post detection state; its first broker time
    decides the day.
    """
    # Days since the epoch in UTC, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("first_timestamp") / 86_400_000_000).cast("int"))
    agg = post_state.groupBy("community", day.alias("day")).agg(
        F.count(F.lit(1)).alias("unique_posts"),
        F.count_if(F.col("first_label_pred") == 1.0).alias("unique_flagged"),
    )
    return agg.withColumn("flagged_pct", F.col("unique_flagged") * 100.0 / F.col("unique_posts"))


def crawl_delay_stats(post_timing: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per community: how long after creation the crawler first delivered its posts.

    The delay of a post is its first broker time minus the creation time
    carried by that first message; posts without a creation time are counted
    but have no delay.
    """
    delay = F.unix_micros(F.col("first_timestamp")) / 1e6 - F.col("first_social_timestamp")
    return post_timing.withColumn("_delay", delay).groupBy("community").agg(
        F.count(F.lit(1)).alias("unique_posts"),
        F.count("_delay").alias("timed_posts"),
        F.avg("_delay").alias("avg_delay_s"),
        F.max("_delay").alias("max_delay_s"),
        F.count_if(F.col("_delay") > late_after_seconds).alias("late_posts"),
    )
