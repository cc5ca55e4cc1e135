"""Model choice and batch scoring with the serving model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.messages import encode_json
from forumpulse.functions.text import clean_text, tokenize
from forumpulse.operators.arrivals import first_arrivals
from forumpulse.operators.embedding import embed
from forumpulse.operators.messages import decode_detections, prepare_posts
from forumpulse.operators.models import load_model, score
from forumpulse.operators.selection import NoServingModel, current_winner, run_winners
from forumpulse.operators.submissions import merge_latest
from forumpulse.plans.monitoring import first_seen
from forumpulse.sources.snapshots import latest_snapshot, write_snapshot
from forumpulse.sources.storage import files_under, path_exists
from forumpulse.sources.tables import named_leaderboard, new_workspace, read_table, table_path
from forumpulse.sources.topics import Topic, as_messages, read_topic, write_messages


def evaluations(spark: SparkSession, tables: str, leaderboard: str | None = None) -> DataFrame:
    """What serving chooses from: the leaderboard (see ``named_leaderboard``), else the table ``model_evaluations``.

    A leaderboard that no offline run has written yet counts as absent.
    """
    board = named_leaderboard(spark, leaderboard)
    if board and path_exists(spark, board):
        return spark.read.parquet(board)
    return read_table(spark, tables, "model_evaluations")


def choose_best_model(spark: SparkSession, tables: str) -> DataFrame:
    """Per recorded run: the most accurate candidate above 0, ties to the earliest."""
    return run_winners(read_table(spark, tables, "model_evaluations"))


def serve_current_model(spark: SparkSession, tables: str, leaderboard: str | None = None) -> DataFrame:
    """The model that every serving job loads: the winner of the latest run that has one (zero or one row)."""
    return current_winner(evaluations(spark, tables, leaderboard))


def serving_model(spark: SparkSession, tables: str, leaderboard: str | None = None) -> tuple[PipelineModel, Row]:
    """Load the model that ``serve_current_model`` names, with its leaderboard row.

    Raises ``NoServingModel`` when no run has a winner, or when the winner's
    folder can't be reached: no other model takes its place.
    """
    winner = serve_current_model(spark, tables, leaderboard).first()
    if winner is None:
        raise NoServingModel("no recorded run has a candidate scoring above 0; nothing to serve")
    if not winner.model_path or not path_exists(spark, winner.model_path):
        raise NoServingModel(f"the model folder of run {winner.run_id}, {winner.model_path}, is missing")
    return load_model(winner.model_path), winner


def detections(model: PipelineModel, messages: DataFrame, *more: str) -> DataFrame:
    """Scored complete crawl messages: partition, offset, message columns ``more`` and the prediction record."""
    prepared = prepare_posts(messages, *more)
    scored = score(model, prepared.select("partition", "offset", *more, "community", "post_id", "clean_text", "words", "social_timestamp"))
    return scored.select(
        "partition",
        "offset",
        *more,
        "label_pred",
        "community",
        "post_id",
        F.col("clean_text").alias("text"),
        "social_timestamp",
    )


def prediction_messages(scored: DataFrame) -> DataFrame:
    """Keyless JSON messages for the detection topic from prediction records."""
    names = {"community": "subreddit"}
    fields = ("label_pred", "community", "post_id", "text", "social_timestamp")
    return as_messages(scored.select(encode_json(*[F.col(c).alias(names.get(c, c)) for c in fields]).alias("value")))


def backfill_detections(spark: SparkSession, tables: str, output: str | None = None, leaderboard: str | None = None) -> DataFrame:
    """Rescore the whole crawl topic with the serving model and store the predictions."""
    model, _ = serving_model(spark, tables, leaderboard)
    path = output or f"{new_workspace(spark, 'backfill_detections')}/detections"
    detections(model, read_table(spark, tables, "crawl_messages", spread_rows=True)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unanswered_posts(prepared: DataFrame, answered: DataFrame) -> DataFrame:
    """The first message of each prepared post whose community and post_id aren't in ``answered``.

    Copies are merged before the join, so a post that was crawled very often is
    one row there and doesn't pile up in one task.
    """
    posts = first_arrivals(prepared, carry=["clean_text", "social_timestamp"])
    return posts.join(answered.distinct(), ["community", "post_id"], "left_anti").select(
        "community",
        "post_id",
        F.col("first_clean_text").alias("text"),
        F.col("first_social_timestamp").alias("social_timestamp"),
        tokenize("first_clean_text", lower_first=False).alias("words"),
    )


def detect_missed_posts(spark: SparkSession, tables: str, sink: Topic | None = None, leaderboard: str | None = None) -> DataFrame:
    """Score the crawled posts that have no prediction, and publish what was missing.

    A post is missed when no message of the detection topic carries its community
    and id; messages that an earlier run put into ``sink`` count too, so a repeated
    run publishes nothing twice. The first complete message of each missed post is
    scored with the serving model. Returns community, post_id, text (cleaned),
    social_timestamp and label_pred.
    """
    model, _ = serving_model(spark, tables, leaderboard)
    folder = new_workspace(spark, "detect_missed_posts")
    answered = decode_detections(read_table(spark, tables, "detected_messages", spread_rows=True)).select("community", "post_id")
    if sink and (sink.kind == "kafka" or path_exists(spark, sink.path)):
        answered = answered.unionByName(decode_detections(read_topic(spark, sink)).select("community", "post_id"))
    prepared = prepare_posts(read_table(spark, tables, "crawl_messages", spread_rows=True), "timestamp")
    firsts = unanswered_posts(prepared, answered)
    # Stored first, so that what is published and what is returned are the same rows.
    score(model, firsts).drop("words").write.parquet(f"{folder}/predictions")
    found = spark.read.parquet(f"{folder}/predictions")
    write_messages(prediction_messages(found), sink or Topic.files(f"{folder}/messages"))
    return found


def latest_submissions(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Upsert landed submissions into a current table: one row per id, latest fetch wins.

    ``table`` is a snapshot table (see ``sources.snapshots``): the merge
    reads its newest snapshot, if any, and adds the next one. A snapshot also
    holds a row for each landed file it covers (``landed_file``), so each file
    counts once: a retried run adds nothing, and new files may join old ones
    in the same folder.
    """
    root = table or f"{new_workspace(spark, 'latest_submissions')}/current"
    path = latest_snapshot(spark, root)
    current = spark.read.parquet(path) if path else None
    landed = files_under(spark, table_path(tables, "submissions"))
    held = {r[0] for r in current.where("landed_file is not null").select("landed_file").collect()} if current else set()
    new = {name: file for name, file in landed.items() if name not in held}
    if new or not path:
        landings = spark.read.parquet(*new.values()) if new else read_table(spark, tables, "submissions")
        merged = merge_latest(landings, current.where("landed_file is null") if current else None)
        covered = spark.createDataFrame([(name,) for name in sorted(held | set(new))], "landed_file string")
        path = write_snapshot(merged.unionByName(covered, allowMissingColumns=True), root)
    return spark.read.parquet(path).where("landed_file is null").drop("landed_file")


def score_landed_submissions(spark: SparkSession, tables: str, output: str | None = None, leaderboard: str | None = None) -> DataFrame:
    """Score the latest version of every landed submission with the serving model."""
    model, _ = serving_model(spark, tables, leaderboard)
    current = merge_latest(read_table(spark, tables, "submissions")).where(F.col("selftext").isNotNull())
    prepared = current.select("id", "subreddit", clean_text("selftext").alias("clean_text")).withColumn(
        "words", tokenize("clean_text", lower_first=False)
    )
    scored = score(model, prepared).select("id", "subreddit", "clean_text", "label_pred")
    path = output or f"{new_workspace(spark, 'score_landed_submissions')}/predictions"
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def embed_crawl_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Document vectors of every distinct crawled post's first text, by a token join."""
    firsts = first_seen(read_table(spark, tables, "crawl_messages", spread_rows=True))
    docs = firsts.select("community", "post_id", tokenize(clean_text("first_text"), lower_first=False).alias("words"))
    return embed(docs, read_table(spark, tables, "word_vectors"), keys=["community", "post_id"])
