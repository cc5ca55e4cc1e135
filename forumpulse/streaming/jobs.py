"""Streaming jobs: online detection, running statistics, preparation and mirroring.

Each ``start_*`` function builds and starts one streaming query from a
source topic and returns the ``StreamingQuery``; it runs until stopped and
resumes from its checkpoint. The ``(spark, tables)`` functions run the same
query over a landed topic with an ``availableNow`` trigger, wait for it to
finish, and return what a reader of its output sees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumpulse.operators import stats
from forumpulse.operators.arrivals import first_arrivals
from forumpulse.operators.messages import DETECTION_FIELDS, decode_detections, decode_posts, prepare_posts
from forumpulse.plans.serving import detections, prediction_messages, serving_model
from forumpulse.sources.snapshots import latest_snapshot
from forumpulse.sources.tables import new_workspace, table_path
from forumpulse.sources.topics import (
    MESSAGE_SCHEMA,
    Topic,
    message_stream_writer,
    read_topic,
    run_to_end,
    stream_topic,
)
from forumpulse.streaming.state import compact, current_state, start_keyed_state, use_rocksdb_state

ONE_SECOND = {"processingTime": "1 second"}
TO_END = {"availableNow": True}
POST_KEY = ["community", "post_id"]


def _crawl_topic(tables: str) -> Topic:
    return Topic.files(table_path(tables, "crawl_messages"))


def _detection_topic(tables: str) -> Topic:
    return Topic.files(table_path(tables, "detected_messages"))


# Online detection -----------------------------------------------------------

def prediction_records(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Keyless JSON prediction messages for each complete crawl message.

    Keys in order: label_pred, subreddit, post_id, text (cleaned) and
    social_timestamp. Stateless: no shuffle, every message answered once.
    """
    return prediction_messages(detections(model, messages))


def start_detection(
    spark: SparkSession,
    model: PipelineModel,
    source: Topic,
    sink: Topic,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score the crawl topic as it streams in and append predictions to ``sink``."""
    records = prediction_records(model, stream_topic(spark, source, max_files_per_trigger))
    writer = message_stream_writer(records, sink, checkpoint)
    return writer.trigger(**(trigger or ONE_SECOND)).start()


def read_predictions(spark: SparkSession, sink: Topic) -> DataFrame:
    """Prediction messages of a topic decoded to their five fields."""
    return decode_detections(read_topic(spark, sink)).select(*DETECTION_FIELDS)


def detect_crawl_stream(spark: SparkSession, tables: str, folder: str | None = None, leaderboard: str | None = None) -> DataFrame:
    """Run online detection over the whole crawl topic and return the predictions."""
    folder = folder or new_workspace(spark, "detect_crawl_stream")
    model, _ = serving_model(spark, tables, leaderboard)
    sink = Topic.files(f"{folder}/detections")
    query = start_detection(spark, model, _crawl_topic(tables), sink, f"{folder}/checkpoint", TO_END)
    run_to_end(query)
    return read_predictions(spark, sink)


# Stateless preparation and mirroring ----------------------------------------

def start_prepare(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Decode, filter, clean and tokenise crawl messages into a Parquet folder.

    The file sink commits each micro-batch once, so restarts neither lose
    nor duplicate rows.
    """
    prepared = prepare_posts(stream_topic(spark, source, max_files_per_trigger))
    writer = prepared.writeStream.outputMode("append").format("parquet").option("path", output)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or ONE_SECOND)).start()


def prepare_crawl_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Prepared crawl messages produced by the streaming preparation job."""
    folder = folder or new_workspace(spark, "prepare_crawl_stream")
    run_to_end(start_prepare(spark, _crawl_topic(tables), f"{folder}/prepared", f"{folder}/checkpoint", TO_END))
    return spark.read.parquet(f"{folder}/prepared")


def start_mirror(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land every message of a topic unchanged into a Parquet folder."""
    messages = stream_topic(spark, source, max_files_per_trigger).select(*MESSAGE_SCHEMA.fieldNames())
    writer = messages.writeStream.outputMode("append").format("parquet").option("path", output)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or ONE_SECOND)).start()


def mirror_crawl_topic(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The crawl topic as landed by the mirroring stream."""
    folder = folder or new_workspace(spark, "mirror_crawl_topic")
    run_to_end(start_mirror(spark, _crawl_topic(tables), f"{folder}/mirror", f"{folder}/checkpoint", TO_END))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{folder}/mirror")


# Running per-post state -----------------------------------------------------

def crawl_first_seen_state(messages: DataFrame) -> DataFrame:
    """Per crawled post: copies and first arrival with its raw text."""
    posts = decode_posts(messages).where(F.col("community").isNotNull())
    return first_arrivals(posts, carry=["text"])


def start_post_state(
    spark: SparkSession, state: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, keys: Sequence[str] = POST_KEY, **upkeep: float
) -> StreamingQuery:
    use_rocksdb_state(spark)
    return start_keyed_state(state, output, checkpoint, trigger, keys, **upkeep)


def _run_state(spark: SparkSession, state: DataFrame, folder: str, keys: Sequence[str] = POST_KEY, **upkeep: float) -> None:
    run_to_end(start_post_state(spark, state, f"{folder}/state", f"{folder}/checkpoint", TO_END, keys, **upkeep))


def start_running_feed_stats(
    spark: SparkSession, source: Topic, output: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-post crawl state for the feed statistics as the crawl topic streams in."""
    state = stats.crawl_post_state(stream_topic(spark, source, max_files_per_trigger))
    return start_post_state(spark, state, output, checkpoint, trigger)


def read_running_feed_stats(spark: SparkSession, output: str) -> DataFrame:
    """Current feed statistics from the output of ``start_running_feed_stats``."""
    schema = stats.crawl_post_state(spark.createDataFrame([], MESSAGE_SCHEMA)).schema
    return stats.feed_stats(current_state(spark, output, schema, POST_KEY))


def start_running_detection_stats(
    spark: SparkSession, source: Topic, output: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-post detection state for the detection statistics as predictions stream in."""
    state = stats.detection_post_state(stream_topic(spark, source, max_files_per_trigger))
    return start_post_state(spark, state, output, checkpoint, trigger)


def read_running_detection_stats(spark: SparkSession, output: str) -> DataFrame:
    """Current detection statistics from the output of ``start_running_detection_stats``."""
    schema = stats.detection_post_state(spark.createDataFrame([], MESSAGE_SCHEMA)).schema
    return stats.detection_stats(current_state(spark, output, schema, POST_KEY))


def compact_feed_state(spark: SparkSession, output: str) -> str:
    """Fold the batches of ``start_running_feed_stats`` into a snapshot; return its path."""
    schema = stats.crawl_post_state(spark.createDataFrame([], MESSAGE_SCHEMA)).schema
    return compact(spark, output, schema, POST_KEY)


def compact_detection_state(spark: SparkSession, output: str) -> str:
    """Fold the batches of ``start_running_detection_stats`` into a snapshot; return its path."""
    schema = stats.detection_post_state(spark.createDataFrame([], MESSAGE_SCHEMA)).schema
    return compact(spark, output, schema, POST_KEY)


def running_crawl_feed_stats(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Crawl feed statistics kept by a stream over the crawl topic."""
    folder = folder or new_workspace(spark, "running_crawl_feed_stats")
    query = start_running_feed_stats(spark, _crawl_topic(tables), f"{folder}/state", f"{folder}/checkpoint", TO_END)
    run_to_end(query)
    return read_running_feed_stats(spark, f"{folder}/state")


def running_detection_stats(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Detection statistics kept by a stream over the detection topic."""
    folder = folder or new_workspace(spark, "running_detection_stats")
    query = start_running_detection_stats(
        spark, _detection_topic(tables), f"{folder}/state", f"{folder}/checkpoint", TO_END
    )
    run_to_end(query)
    return read_running_detection_stats(spark, f"{folder}/state")


def stream_first_seen_posts(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """First arrival and copies of every crawled post, kept by a stream."""
    folder = folder or new_workspace(spark, "stream_first_seen_posts")
    state = crawl_first_seen_state(stream_topic(spark, _crawl_topic(tables)))
    _run_state(spark, state, folder)
    current = current_state(spark, f"{folder}/state", state.schema, POST_KEY)
    return current.select(
        "community", "post_id", "copies", "first_partition", "first_offset", "first_timestamp", "first_text"
    )


def compact_post_state(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Run the detection state stream, which replaces its batches by one snapshot per post."""
    folder = folder or new_workspace(spark, "compact_post_state")
    state = stats.detection_post_state(stream_topic(spark, _detection_topic(tables)))
    _run_state(spark, state, folder, compact_every=0, grace_seconds=0)
    compacted = spark.read.parquet(latest_snapshot(spark, f"{folder}/state/compacted") or compact_detection_state(spark, f"{folder}/state"))
    return compacted.select(
        "community",
        "post_id",
        "copies",
        "first_label_pred",
        F.col("first_words").cast("int").alias("first_words"),
        "first_partition",
        "first_offset",
    )


def stream_topic_freshness(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Latest broker time and message count per topic, kept by a stream over both topics."""
    folder = folder or new_workspace(spark, "stream_topic_freshness")
    both = stream_topic(spark, _crawl_topic(tables)).unionByName(stream_topic(spark, _detection_topic(tables)))
    state = stats.topic_freshness(both)
    _run_state(spark, state, folder, ["topic"])
    return current_state(spark, f"{folder}/state", state.schema, ["topic"])


# Alerts ------------------------------------------------------------------------

def start_stress_alerts(
    spark: SparkSession, source: Topic, output: str, checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append one alert per post to ``output`` as soon as a message flags it as stress, and never again.

    The checkpoint keeps the posts already alerted, without a time limit, so
    copies, replays and restarts raise nothing however late they come. The
    Parquet folder takes each micro-batch once.
    """
    use_rocksdb_state(spark)
    flagged = decode_detections(stream_topic(spark, source, max_files_per_trigger)).where(
        (F.col("label_pred") == 1.0) & F.col("community").isNotNull() & F.col("post_id").isNotNull()
    )
    alerts = flagged.select(*POST_KEY, "partition", "offset").dropDuplicates(POST_KEY)
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", output)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or ONE_SECOND)).start()


def stream_stress_alerts(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """One alert for each post that the detection topic ever flags, raised by a stream."""
    folder = folder or new_workspace(spark, "stream_stress_alerts")
    run_to_end(start_stress_alerts(spark, _detection_topic(tables), f"{folder}/alerts", f"{folder}/checkpoint", TO_END))
    return spark.read.schema("community string, post_id string, partition int, offset long").parquet(f"{folder}/alerts")
