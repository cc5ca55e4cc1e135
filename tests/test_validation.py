"""Cross-validation, word weights, own CSV files, and the job from training to statistics."""

import os

import pytest
from pyspark.sql import functions as F

from forumpulse.operators.models import CANDIDATES, Candidate, load_model, multilayer_perceptron, score
from forumpulse.operators.selection import NoServingModel
from forumpulse.plans import corpus, messages, monitoring, retraining, serving, training
from forumpulse.sources.csv import write_csv
from forumpulse.sources.topics import Topic, read_topic
from forumpulse.operators.messages import decode_detections


def test_rows_of_a_post_share_a_fold_and_folds_are_even(spark, data_root):
    train = training.with_folds(corpus.split_of(corpus.prepared_corpus(spark, os.path.join(data_root, "sf0.1")), "train"))
    assert train.groupBy("post_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    sizes = [r["count"] for r in train.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and sum(sizes) >= 1000 and all(0.1 <= n / sum(sizes) <= 0.3 for n in sizes)


def test_each_training_row_is_predicted_once_and_only_the_winner_is_tested(spark, small_tables, scratch):
    board = training.cross_validate_and_select(spark, small_tables, candidates=CANDIDATES[3:], folder=scratch).collect()
    prepared = corpus.prepared_corpus(spark, small_tables)
    assert {r["total_rows"] for r in board} == {corpus.split_of(prepared, "train").count()}
    winner, = (r for r in board if r["is_winner"])
    assert winner["cv_accuracy_pct"] == max(r["cv_accuracy_pct"] for r in board)
    assert [r["test_accuracy_pct"] is None for r in board].count(False) == 1
    test = score(load_model(f"{scratch}/model"), corpus.split_of(prepared, "test"))
    right = test.where("label_pred = label").count() * 100 / test.count()
    assert winner["test_accuracy_pct"] == pytest.approx(right)


def test_word_weights_give_the_models_own_predictions(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    weights = {r["word"]: r for r in training.explain_stress_words(spark, tables).collect()}
    vocabulary = {r["word"]: r["occurrences"] for r in corpus.corpus_vocabulary(spark, tables).collect()}
    assert {w: r["occurrences"] for w, r in weights.items()} == vocabulary
    intercept, = {r["intercept"] for r in weights.values()}
    model = {r["id"]: r["label_pred"] for r in training.train_logistic_regression(spark, tables).collect()}
    for row in corpus.split_of(corpus.prepared_corpus(spark, tables), "test").collect():
        total = sum(weights[w]["weight"] for w in row["words"] if w in weights)
        raw = intercept + (total / len(row["words"]) if row["words"] else 0)
        assert abs(raw) < 1e-6 or (raw > 0) == (model[row["id"]] == 1)


def test_own_csv_files_need_only_text_and_label(spark, scratch):
    # Made up: words that give the label away, and rows that don't count.
    rows = [("good, calm\n\"day\"", "0"), ("bad awful panic", "1")] * 30 + [("", "1"), (None, "1"), ("good", None), ("bad", "2"), ("calm", " 1.0 ")]
    for name in ("train", "test"):
        write_csv(spark.createDataFrame(rows, "text string, label string"), f"{scratch}/{name}")
    own = [Candidate("network", 1, lambda: multilayer_perceptron(6, hidden=[4]))]
    row, = training.train_on_own_csv(spark, f"{scratch}/train", f"{scratch}/test", own, folder=f"{scratch}/run", vectorSize=6, minCount=2).collect()
    assert (row["train_rows"], row["total_rows"], row["vocabulary_size"]) == (62, 62, 5)  # good, calmday, bad, awful, panic
    assert row["is_winner"] and row["accuracy_pct"] > 90


def test_retraining_serves_its_own_winner(spark, small_tables, scratch):
    sink = Topic.files(f"{scratch}/detected")
    found = retraining.retrain_and_detect(spark, small_tables, f"{scratch}/board", sink, candidates=CANDIDATES[4:])
    kept = messages.prepare_crawl_messages(spark, small_tables)
    got, want = found.agg(F.sum("total_posts"), F.sum("unique_posts")).first(), (kept.count(), kept.select("community", "post_id").distinct().count())
    assert tuple(got) == want and read_topic(spark, sink).count() == kept.count()
    assert found.where("unique_flagged > unique_posts").isEmpty()
    assert serving.serve_current_model(spark, small_tables, f"{scratch}/board").count() == 1


def test_missed_posts_are_published_once(spark, small_tables, scratch):
    board, sink = f"{scratch}/board", Topic.files(f"{scratch}/detected")
    with pytest.raises(NoServingModel):
        serving.detect_missed_posts(spark, small_tables, sink)
    training.train_and_select_model(spark, small_tables, leaderboard=board, candidates=CANDIDATES[4:])
    found = serving.detect_missed_posts(spark, small_tables, sink, board)
    counts = {r["community"]: r["undetected_posts"] for r in monitoring.undetected_posts(spark, small_tables).collect() if r["undetected_posts"]}
    assert {r["community"]: r["count"] for r in found.groupBy("community").count().collect()} == counts
    assert decode_detections(read_topic(spark, sink)).select("community", "post_id").distinct().count() == found.count()
    assert serving.detect_missed_posts(spark, small_tables, sink, board).count() == 0


def test_copies_of_a_missed_post_are_merged_before_the_join(spark, capsys):
    # Made up: one post crawled very often, one rarely and one that was answered.
    rows = [("a", "often", i) for i in range(50)] + [("a", "rare", 3), ("a", "answered", 4)]
    crawled = spark.createDataFrame(rows, "community string, post_id string, offset long").selectExpr(
        "*", "0 AS partition", "timestamp_seconds(100 - offset) AS timestamp", "concat('text ', offset) AS clean_text", "1D AS social_timestamp"
    )
    found = serving.unanswered_posts(crawled, spark.createDataFrame([("a", "answered")] * 2, "community string, post_id string"))
    found.explain()
    joined = capsys.readouterr().out.split("LeftAnti")
    assert len(joined) == 2 and "min(struct(timestamp" in joined[1] and "min(struct(timestamp" not in joined[0]
    assert {(r["post_id"], r["text"], *r["words"]) for r in found.collect()} == {("often", "text 49", "text", "49"), ("rare", "text 3", "text", "3")}
