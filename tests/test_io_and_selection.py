"""CSV round trips, the current-submissions merge and model choice."""

import datetime as dt
import math

from pyspark.sql import Row

from forumpulse.operators.selection import accuracy, current_winner, mark_winners, run_winners
from forumpulse.operators.submissions import merge_latest
from forumpulse.sources.csv import read_csv, write_csv
from forumpulse.sources.snapshots import read_snapshot, write_snapshot

TRICKY = [
    (1, 'a, "quoted" text', 0.5),
    (2, "line\nfeed and\r\ncrlf and \r alone", float("nan")),
    (3, "  outer spaces\t", 1.0),
    (4, "", 2.0),
    (5, None, None),
    (6, "café ü \U0001f600 ​", -0.0),
    (7, '""', 3.0),
]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(TRICKY, "id long, text string, x double")
    write_csv(df, f"{scratch}/csv")
    write_csv(df, f"{scratch}/csv")  # overwrites
    back = {r["id"]: r for r in read_csv(spark, f"{scratch}/csv", df.schema).collect()}
    assert len(back) == len(TRICKY)
    for i, text, x in TRICKY:
        assert back[i]["text"] == text
        if x is None:
            assert back[i]["x"] is None
        elif math.isnan(x):
            assert math.isnan(back[i]["x"])
        else:
            assert back[i]["x"] == x


def test_merge_latest_is_idempotent_over_batches(spark, scratch):
    t = dt.datetime(2026, 3, 2)
    cols = "id string, subreddit string, selftext string, score long, num_comments long, edited double, retrieved_at timestamp"
    first = [("a", "s", "v1", 1, 0, None, t), ("a", "s", "v1", 1, 0, None, t), ("b", "s", None, -2, 1, None, t)]
    second = [("a", "s", "v2", 5, 2, 1.0, t + dt.timedelta(days=1)), ("c", "s", "", 0, 0, None, t)]
    once = merge_latest(spark.createDataFrame(first + second, cols))
    path = write_snapshot(merge_latest(spark.createDataFrame(first, cols)), f"{scratch}/current")
    twice = merge_latest(spark.createDataFrame(second, cols), read_snapshot(spark, f"{scratch}/current"))
    assert path.endswith("snapshot=1")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    a = once.where("id = 'a'").first()
    assert a["selftext"] == "v2" and a["fetches"] == 3


def _evals(spark, rows):
    return spark.createDataFrame(
        [Row(run_id=r, model=m, candidate_order=o, accuracy_pct=a, model_path=f"/m/{r}/{m}") for r, m, o, a in rows]
    )


def test_ties_go_to_the_earliest_candidate(spark):
    rows = [(1, "linear_svm", 1, 60.0), (1, "random_forest", 2, 70.0), (1, "logistic_regression", 3, 70.0),
            (1, "boosted_trees", 4, 65.0), (1, "decision_tree", 5, 50.0), (1, "random_forest", 2, 70.0)]
    assert [r["model"] for r in run_winners(_evals(spark, rows)).collect()] == ["random_forest"]


def test_runs_without_a_score_above_zero_have_no_winner(spark):
    rows = [(1, "linear_svm", 1, 0.0), (1, "random_forest", 2, None)]
    assert run_winners(_evals(spark, rows)).count() == 0
    assert current_winner(_evals(spark, rows)).count() == 0


def test_latest_run_is_served_even_if_an_older_one_scored_higher(spark):
    rows = [(1, "linear_svm", 1, 90.0), (2, "decision_tree", 5, 55.0), (3, "linear_svm", 1, 0.0)]
    w = current_winner(_evals(spark, rows)).collect()
    assert [(r["run_id"], r["model"]) for r in w] == [(2, "decision_tree")]


def test_accuracy_of_an_empty_set_is_null(spark):
    empty = spark.createDataFrame([], "label int, label_pred double")
    r = accuracy(empty).first()
    assert r["total_rows"] == 0 and r["matching_rows"] == 0 and r["accuracy_pct"] is None
    some = spark.createDataFrame([(1, 1.0), (0, 1.0), (0, 0.0), (1, 0.0)], "label int, label_pred double")
    assert accuracy(some).first()["accuracy_pct"] == 50.0


def test_leaderboard_marks_one_winner_or_none(spark):
    board = spark.createDataFrame(
        [(1, 1, 60.0), (1, 2, 70.0), (1, 3, 70.0), (2, 1, 0.0), (2, 2, None), (3, 4, 10.0)],
        "run_id long, candidate_order int, accuracy_pct double",
    )
    winners = sorted((r["run_id"], r["candidate_order"]) for r in mark_winners(board).where("is_winner").collect())
    assert winners == [(1, 2), (3, 4)]
