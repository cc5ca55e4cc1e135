"""From the offline run to serving, strict decoding, and safe retries."""

import pytest

from forumpulse.operators.messages import prepare_posts, rejected_posts
from forumpulse.operators.models import CANDIDATES
from forumpulse.operators.selection import NoServingModel
from forumpulse.plans import serving, training
from forumpulse.sources.tables import LEADERBOARD_SETTING


def test_messages_are_either_kept_or_rejected(spark):
    good = '{"subreddit": "a", "post_id": "b", "text": "c", "social_timestamp": 1.5, "url": "u"}'
    # Deliberately broken copies of a good message.
    values = [good, good + " x", good + "," + good, good.replace('"', "'"), good.replace('"c"', '"c\t"'), good[:-1] + ', "url": null}', good[:-5], "[]", None, good.replace('"u"', "null")]
    rows = [(0, i, None, None if v is None else v.encode()) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    assert [r["offset"] for r in prepare_posts(messages).collect()] == [0]
    reasons = {r["offset"]: r["reason"] for r in rejected_posts(messages).collect()}
    assert reasons == {**dict.fromkeys(range(1, 8), "not_json"), 8: "null_value", 9: "incomplete"}


@pytest.fixture()
def leaderboard(spark, scratch):
    spark.conf.set(LEADERBOARD_SETTING, f"{scratch}/leaderboard")
    yield f"{scratch}/leaderboard"
    spark.conf.unset(LEADERBOARD_SETTING)


def test_offline_winner_is_served_without_naming_paths(spark, small_tables, leaderboard):
    rows = [("good calm day", "0"), ("bad awful panic", "1")] * 20
    own = spark.createDataFrame(rows, "text string, label string")
    board = training.train_and_select_model(spark, small_tables, candidates=CANDIDATES[4:], labelled=(own, own), vectorSize=5, minCount=1)
    assert board.count() == 1
    assert serving.backfill_detections(spark, small_tables).count() > 0
    assert serving.score_landed_submissions(spark, small_tables).count() > 0
    # What is named as the current model is what these jobs load.
    named = serving.serve_current_model(spark, small_tables).first()
    assert named["run_id"] == board.first()["run_id"] and named["model_path"] == board.first()["model_path"]
    assert serving.serving_model(spark, small_tables)[1] == named


def test_new_files_join_old_landings_and_each_file_counts_once(spark, small_tables, scratch):
    rows = spark.read.parquet(f"{small_tables}/submissions.parquet")
    folder, table = f"{scratch}/tables/submissions.parquet", f"{scratch}/current"
    parts = rows.randomSplit([0.5, 0.5], seed=3)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)
        found = serving.latest_submissions(spark, f"{scratch}/tables", table)
    whole = serving.latest_submissions(spark, small_tables)
    assert sorted(found.select("id", "retrieved_at", "fetches").collect()) == sorted(whole.select("id", "retrieved_at", "fetches").collect())


def test_a_missing_model_is_an_error(spark, small_tables):
    with pytest.raises(NoServingModel):
        serving.serving_model(spark, small_tables, leaderboard=f"{small_tables}/model_evaluations.parquet")


def test_upserting_the_same_landings_twice_changes_nothing(spark, small_tables, scratch):
    first = serving.latest_submissions(spark, small_tables, f"{scratch}/current")
    again = serving.latest_submissions(spark, small_tables, f"{scratch}/current")
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))
