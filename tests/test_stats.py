"""Per-post state and per-community statistics on hand-made messages."""

import datetime as dt
import json

import pytest

from forumpulse.operators import stats
from forumpulse.operators.arrivals import first_arrivals
from forumpulse.operators.messages import decode_posts
from forumpulse.operators.ranking import top_k_with_ties
from forumpulse.sources.topics import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 2)

# order, community, post, text, prediction
DETECTIONS = [
    (1, "a", "p1", "one two three", 0.0),
    (2, "a", "p2", "one", 1.0),
    (3, "a", "p1", "now edited to five words", 1.0),
    (4, "b", "p1", "", 1.0),
]


def detection_messages(spark, rows, partitions=1):
    out = []
    for order, community, post, text, pred in rows:
        value = json.dumps({"label_pred": pred, "subreddit": community, "post_id": post, "text": text,
                            "social_timestamp": "1.7712083E9"})
        out.append((None, value.encode(), "detected-posts", order % partitions, order, T0 + dt.timedelta(seconds=order), 0))
    return spark.createDataFrame(out, MESSAGE_SCHEMA)


def test_detection_stats_fixture(spark):
    got = {r["community"]: r.asDict() for r in stats.detection_stats(stats.detection_post_state(detection_messages(spark, DETECTIONS))).collect()}
    assert got["a"] == {"community": "a", "total_posts": 3, "unique_posts": 2, "unique_flagged": 1, "avg_words": 2.0}
    assert got["b"] == {"community": "b", "total_posts": 1, "unique_posts": 1, "unique_flagged": 1, "avg_words": 0.0}


def test_first_arrival_uses_timestamp_then_partition_then_offset(spark):
    rows = [
        (None, b'{"subreddit":"a","post_id":"x","text":"late offset, early time"}', "t", 1, 50, T0, 0),
        (None, b'{"subreddit":"a","post_id":"x","text":"same time, higher partition"}', "t", 2, 1, T0, 0),
        (None, b'{"subreddit":"a","post_id":"x","text":"later"}', "t", 0, 1, T0 + dt.timedelta(hours=1), 0),
        (None, b'{"subreddit":"a","text":"no id one"}', "t", 0, 2, T0, 0),
        (None, b'{"subreddit":"a","text":"no id two"}', "t", 0, 3, T0, 0),
        (None, b'{"subreddit":"A","post_id":"x","text":"other case"}', "t", 0, 4, T0, 0),
    ]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {(r["community"], r["post_id"]): r for r in first_arrivals(decode_posts(df), carry=["text"]).collect()}
    assert got[("a", "x")]["copies"] == 3 and got[("a", "x")]["first_text"] == "late offset, early time"
    assert got[("a", None)]["copies"] == 2 and got[("a", None)]["first_offset"] == 2
    assert got[("A", "x")]["copies"] == 1


def test_hot_post_collapses_to_one_row_whatever_the_partitioning(spark):
    rows = [(i, "a", "hot", f"text {i}", float(i % 2)) for i in range(1, 400)] + [(400, "a", "cold", "x", 1.0)]
    base = stats.detection_post_state(detection_messages(spark, rows, partitions=3))
    for parts in (1, 7):
        state = stats.detection_post_state(detection_messages(spark, rows, partitions=3).repartition(parts))
        assert sorted(map(tuple, state.collect())) == sorted(map(tuple, base.collect()))
    hot = base.where("post_id = 'hot'").first()
    assert hot["copies"] == 399 and hot["first_words"] == 2 and hot["first_label_pred"] == 1.0


def brute_rank(values, k):
    ranked = []
    for key, v in values:
        rank = 1 + sum(1 for _, w in values if w > v)
        if rank <= k:
            ranked.append((rank, key, v))
    return sorted(ranked)


@pytest.mark.parametrize("values", [
    [(f"k{i}", c) for i, c in enumerate([5, 9, 9, 1, 3, 3, 3, 7, 2, 2, 2, 2, 8, 6, 4])],
    [(f"k{i}", 1) for i in range(25)],
    [("only", 4)],
])
def test_top_k_with_ties_matches_brute_force(spark, values):
    df = spark.createDataFrame(values, "key string, n long")
    got = sorted((r["rank"], r["key"], r["n"]) for r in top_k_with_ties(df, "n", 10).collect())
    assert got == brute_rank(values, 10)
    grouped = df.selectExpr("'g' AS g", "key", "n")
    got = sorted((r["rank"], r["key"], r["n"]) for r in top_k_with_ties(grouped, "n", 10, partition_by=["g"]).collect())
    assert got == brute_rank(values, 10)
