"""From labelled posts to statistics in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.functions.text import count_words
from forumpulse.operators import stats
from forumpulse.operators.arrivals import first_arrivals
from forumpulse.plans.serving import detections, prediction_messages, serving_model
from forumpulse.plans.training import train_and_select_model
from forumpulse.sources.tables import named_leaderboard, new_workspace, read_table
from forumpulse.sources.topics import Topic, write_messages


def retrain_and_detect(spark: SparkSession, tables: str, leaderboard: str | None = None, sink: Topic | None = None, **training) -> DataFrame:
    """Train and select a model, detect stress in the whole crawl topic with it, and report each community.

    The offline run (which takes ``training`` settings) appends to the leaderboard,
    and the model that serving then finds there scores every complete message.
    Predictions are appended to ``sink``. Without a winner nothing is detected and
    ``NoServingModel`` is raised.

    Returns community, total_posts (complete messages), unique_posts,
    unique_flagged and avg_words, the last two over first arrivals.
    """
    folder = new_workspace(spark, "retrain_and_detect")
    leaderboard = named_leaderboard(spark, leaderboard) or f"{folder}/leaderboard"
    train_and_select_model(spark, tables, leaderboard=leaderboard, folder=f"{folder}/training", **training)
    model, _ = serving_model(spark, tables, leaderboard)
    detections(model, read_table(spark, tables, "crawl_messages", spread_rows=True), "timestamp").write.parquet(f"{folder}/detections")
    scored = spark.read.parquet(f"{folder}/detections")
    write_messages(prediction_messages(scored), sink or Topic.files(f"{folder}/messages"))
    return stats.detection_stats(first_arrivals(scored.withColumn("words", count_words("text")), carry=["label_pred", "words"]))
