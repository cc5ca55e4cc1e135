"""Dashboard statistics over the crawl and detection topics, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.text import clean_text, tokenize
from forumpulse.operators import stats
from forumpulse.operators.arrivals import first_arrivals
from forumpulse.operators.corpus import remove_stop_words
from forumpulse.operators.messages import decode_detections, decode_posts, prepare_posts
from forumpulse.operators.ranking import top_k_with_ties
from forumpulse.operators.selection import winners_by_week
from forumpulse.operators.submissions import unanswered
from forumpulse.sources.tables import new_workspace, read_table


def _crawl(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "crawl_messages", spread_rows=True)


def _detected(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "detected_messages", spread_rows=True)


def _both_topics(spark: SparkSession, tables: str) -> DataFrame:
    # Only broker metadata is read, so the scans are not spread.
    crawl = read_table(spark, tables, "crawl_messages")
    return crawl.unionByName(read_table(spark, tables, "detected_messages"))


def first_seen(messages: DataFrame) -> DataFrame:
    """Per crawled post: copies and its first arrival with the raw text."""
    posts = decode_posts(messages).where(F.col("community").isNotNull())
    return first_arrivals(posts, carry=["text"]).select(
        "community", "post_id", "copies", "first_partition", "first_offset", "first_timestamp", "first_text"
    )


def first_seen_posts(spark: SparkSession, tables: str) -> DataFrame:
    """First arrival and copy count of every crawled post."""
    return first_seen(_crawl(spark, tables))


def crawl_feed_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per community: crawled messages, distinct posts and average first-arrival words."""
    return stats.feed_stats(stats.crawl_post_state(_crawl(spark, tables)))


def detection_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per community: detected messages, distinct posts, distinct flagged posts, average words."""
    return stats.detection_stats(stats.detection_post_state(_detected(spark, tables)))


def topic_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: latest broker time and message count."""
    return stats.topic_freshness(_both_topics(spark, tables))


def topic_partition_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: message count, offset range, missing offsets and time range."""
    return stats.partition_offsets(_both_topics(spark, tables))


def approx_unique_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Per community: message count and a bounded-memory distinct-post estimate."""
    return stats.approx_unique_posts(_crawl(spark, tables))


def most_reposted_posts(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Crawled posts ranked by copies, highest first, rank at most ``k`` with ties."""
    posts = decode_posts(_crawl(spark, tables)).where(F.col("community").isNotNull())
    copies = posts.groupBy("community", "post_id").agg(F.count(F.lit(1)).alias("copies"))
    return top_k_with_ties(copies, "copies", k).select("rank", "community", "post_id", "copies")


def top_terms_per_community(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-stop-word terms of each community's distinct posts."""
    firsts = first_seen(_crawl(spark, tables)).where(F.col("first_text").isNotNull())
    words = firsts.select("community", tokenize(clean_text("first_text"), lower_first=False).alias("words"))
    filtered = remove_stop_words(words, "words", "filtered")
    terms = filtered.select("community", F.explode("filtered").alias("term"))
    counts = terms.groupBy("community", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k_with_ties(counts, "occurrences", k, partition_by=["community"]).select(
        "community", "rank", "term", "occurrences"
    )


def edited_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Crawled posts whose copies carry more than one body text."""
    return stats.edited_posts(_crawl(spark, tables))


def unstable_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Detected posts whose copies were given both predictions."""
    return stats.unstable_predictions(_detected(spark, tables))


def flagged_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct detected posts first flagged as stress, with first arrival and copies."""
    return stats.flagged_posts(stats.detection_post_state(_detected(spark, tables)))


def unanswered_flagged_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Posts flagged as stress that nobody has answered yet, with their links."""
    return unanswered(flagged_posts(spark, tables), read_table(spark, tables, "submissions"))


def detection_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Per community: how long crawled posts wait for their first prediction."""
    return stats.detection_latency(stats.detection_delays(_crawl(spark, tables), _detected(spark, tables)))


def model_drift_by_week(spark: SparkSession, tables: str) -> DataFrame:
    """Per week: the share of new posts flagged, beside the accuracy of the model in service at its end."""
    path = new_workspace(spark, "model_drift_by_week")
    stats.flag_rate_by_week(stats.detection_post_state(_detected(spark, tables))).write.parquet(path)
    weeks = spark.read.parquet(path)
    served = winners_by_week(read_table(spark, tables, "model_evaluations"), weeks.select("week_start"))
    return weeks.join(served.withColumnRenamed("accuracy_pct", "heldout_accuracy_pct"), "week_start", "left")


def compact_post_state_batch(spark: SparkSession, tables: str) -> DataFrame:
    """One row per detected post: copies, first prediction, first words and position."""
    state = stats.detection_post_state(_detected(spark, tables))
    return state.select(
        "community",
        "post_id",
        "copies",
        "first_label_pred",
        F.col("first_words").cast("int").alias("first_words"),
        "first_partition",
        "first_offset",
    )


def undetected_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Per community: distinct crawled posts with and without a prediction."""
    return stats.undetected_posts(prepare_posts(_crawl(spark, tables)), _detected(spark, tables))


def community_watch_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Crawled communities against the watch list, ignoring case."""
    return stats.watch_coverage(_crawl(spark, tables), read_table(spark, tables, "watched_communities"))


def flag_rate_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per community and UTC day of first arrival: distinct detected posts and the share flagged."""
    return stats.flag_rate_by_day(stats.detection_post_state(_detected(spark, tables)))


def crawl_delay_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per community: delay between a post's creation and its first crawl message."""
    return stats.crawl_delay_stats(stats.crawl_post_timing(_crawl(spark, tables)))


def top_flagged_terms(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-stop-word terms of each community's posts first flagged as stress.

    Uses the text of each flagged post's first prediction message, which the
    online job has already cleaned; it is tokenised and stop words removed.
    """
    dets = decode_detections(_detected(spark, tables)).where(F.col("community").isNotNull())
    state = first_arrivals(dets, carry=["label_pred", "text"])
    flagged = state.where((F.col("first_label_pred") == 1.0) & F.col("first_text").isNotNull())
    words = flagged.select("community", tokenize("first_text").alias("words"))
    terms = remove_stop_words(words, "words", "filtered").select("community", F.explode("filtered").alias("term"))
    counts = terms.groupBy("community", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k_with_ties(counts, "occurrences", k, partition_by=["community"]).select(
        "community", "rank", "term", "occurrences"
    )
