"""Message topics: the crawl and detection topics, batch or streaming.

A topic is read either from a Kafka broker or from a folder of Parquet files
holding the same seven columns a Kafka source yields (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``).
The folder form is what landed topics, mirrors and tests use.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from forumpulse.sources.storage import is_file

MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``kind`` is ``"files"`` (Parquet with the message columns) or ``"kafka"``.
    For files, ``path`` is a folder or a single Parquet file. For Kafka,
    ``path`` is the topic name and ``options`` carries at least
    ``kafka.bootstrap.servers``.
    """

    kind: str
    path: str
    options: dict = field(default_factory=dict)

    @staticmethod
    def files(path: str, **options: str) -> "Topic":
        return Topic("files", path, dict(options))

    @staticmethod
    def kafka(topic: str, bootstrap_servers: str, **options: str) -> "Topic":
        opts = {"kafka.bootstrap.servers": bootstrap_servers, **options}
        return Topic("kafka", topic, opts)


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """The whole topic history as a batch DataFrame of message columns."""
    if topic.kind == "kafka":
        return (
            spark.read.format("kafka")
            .options(**topic.options)
            .option("subscribe", topic.path)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("failOnDataLoss", "false")
            .load()
        )
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic.path)


def stream_topic(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from its earliest message, tolerating lost offsets.

    A Kafka topic is read with at least as many tasks per micro-batch as the
    cluster has cores (``minPartitions``), so a topic with few partitions
    still spreads its per-message work.
    """
    if topic.kind == "kafka":
        opts = {"minPartitions": str(spark.sparkContext.defaultParallelism), **topic.options}
        return (
            spark.readStream.format("kafka")
            .options(**opts)
            .option("subscribe", topic.path)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
            .load()
        )
    # Files count however old they are; Spark would skip those far older than the newest.
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", "36500d").options(**topic.options)
    folder = topic.path
    if is_file(spark, folder):  # a stream reads folders, so a single file is picked by its name
        folder, name = os.path.split(folder)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder or ".")


def as_messages(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Keyless messages (``key`` null, ``value`` UTF-8 bytes) from a string column."""
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(value_col), "UTF-8").alias("value"),
    )


def write_messages(messages: DataFrame, topic: Topic) -> None:
    """Append keyless messages (``key``, ``value``) to a topic in one batch."""
    if topic.kind == "kafka":
        messages.write.format("kafka").options(**topic.options).option("topic", topic.path).save()
    else:
        messages.write.mode("append").parquet(topic.path)


def message_stream_writer(messages: DataFrame, topic: Topic, checkpoint: str) -> DataStreamWriter:
    """An append-mode stream writer of keyless messages to a topic or folder."""
    writer = messages.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if topic.kind == "kafka":
        return writer.format("kafka").options(**topic.options).option("topic", topic.path)
    return writer.format("parquet").option("path", topic.path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a stream started with an ``availableNow`` trigger to finish."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
