"""Streams over a topic split into several files: equal to batch, across restarts."""

import os
import datetime as dt
from collections import Counter
import json
import random

import pytest

from forumpulse.operators import stats
from forumpulse.operators.messages import prepare_posts
from forumpulse.plans.monitoring import first_seen
from forumpulse.plans.serving import detections
from forumpulse.sources.topics import MESSAGE_SCHEMA, Topic, read_topic, run_to_end, stream_topic
from forumpulse.streaming import jobs
from forumpulse.streaming.state import compact, current_state, start_keyed_state

T0 = dt.datetime(2026, 3, 2)


def crawl_rows(n=300, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        post = "hot" if i % 3 == 0 else f"p{rnd.randint(0, 40)}"
        community = rnd.choice(["AnxietyHelp", "anxietyhelp", "nightshiftlife"])
        body = {"subreddit": community, "post_id": post, "text": " ".join(["word"] * rnd.randint(0, 6)),
                "social_timestamp": 1.7e9 + i, "url": "https://example.org/x"}
        if i % 17 == 0:
            body.pop("url")
        if i % 23 == 0:
            body["post_id"] = None
        value = json.dumps(body).encode()
        if i % 29 == 0:
            value = b'{"subreddit": "trunc'
        # Some messages carry a broker time earlier than their neighbours.
        ts = T0 + dt.timedelta(seconds=i - (500 if i % 31 == 0 else 0))
        rows.append((None, value, "crawled-posts", i % 3, i, ts, 0))
    return rows


def write_topic_files(spark, folder, rows, files):
    size = (len(rows) + files - 1) // files
    for k in range(files):
        chunk = rows[k * size:(k + 1) * size]
        spark.createDataFrame(chunk, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return Topic.files(folder)


def run_state_in_two_starts(spark, make_state, topic, out, ckpt):
    # First start reads two files, then the job stops; the second start
    # resumes from the checkpoint and reads the rest.
    first = make_state(stream_topic(spark, topic, max_files_per_trigger=1))
    stop_after_batches(start_keyed_state(first, out, ckpt, {"processingTime": "0 seconds"}))
    second = make_state(stream_topic(spark, topic, max_files_per_trigger=2))
    run_to_end(start_keyed_state(second, out, ckpt, {"availableNow": True}))
    return first.schema


def _sorted(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.fixture()
def topic_folder(spark, scratch):
    rows = crawl_rows()
    src = f"{scratch}/topic"
    topic = write_topic_files(spark, src, rows, files=6)
    return topic, scratch


def test_running_feed_stats_equal_batch_across_a_restart(spark, topic_folder):
    topic, scratch = topic_folder
    schema = run_state_in_two_starts(spark, stats.crawl_post_state, topic, f"{scratch}/state", f"{scratch}/ckpt")
    running = stats.feed_stats(current_state(spark, f"{scratch}/state", schema, ["community", "post_id"]))
    batch = stats.feed_stats(stats.crawl_post_state(read_topic(spark, topic)))
    assert batch.count() == 3
    assert len([b for b in spark.read.parquet(f"{scratch}/state/updates").select("batch_id").distinct().collect()]) >= 2
    assert _sorted(running) == _sorted(batch)
    # Compaction keeps the answer and readers then skip the compacted batches.
    compact(spark, f"{scratch}/state", schema, ["community", "post_id"])
    after = stats.feed_stats(current_state(spark, f"{scratch}/state", schema, ["community", "post_id"]))
    assert _sorted(after) == _sorted(batch)


def test_first_seen_state_keeps_the_earliest_copy_across_batches(spark, topic_folder):
    topic, scratch = topic_folder
    schema = run_state_in_two_starts(spark, jobs.crawl_first_seen_state, topic, f"{scratch}/state", f"{scratch}/ckpt")
    cols = ["community", "post_id", "copies", "first_partition", "first_offset", "first_timestamp", "first_text"]
    running = current_state(spark, f"{scratch}/state", schema, ["community", "post_id"]).select(*cols)
    assert _sorted(running) == _sorted(first_seen(read_topic(spark, topic)).select(*cols))


def stop_after_batches(query, batches=2):
    while len([p for p in query.recentProgress if p["numInputRows"] > 0]) < batches:
        query.awaitTermination(0.2)
    query.stop()


def test_prepare_and_mirror_streams_neither_lose_nor_repeat_rows(spark, topic_folder):
    topic, scratch = topic_folder
    for start in (jobs.start_prepare, jobs.start_mirror):
        out, ckpt = f"{scratch}/{start.__name__}", f"{scratch}/{start.__name__}_ckpt"
        # Stopped after two files, then restarted from the checkpoint.
        stop_after_batches(start(spark, topic, out, ckpt, {"processingTime": "0 seconds"}, max_files_per_trigger=1))
        run_to_end(start(spark, topic, out, ckpt, {"availableNow": True}))
        run_to_end(start(spark, topic, out, ckpt, {"availableNow": True}))  # nothing new
    prepared = spark.read.parquet(f"{scratch}/start_prepare")
    assert prepared.count() > 200
    assert _sorted(prepared) == _sorted(prepare_posts(read_topic(spark, topic)).select(*prepared.columns))
    mirrored = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/start_mirror")
    assert mirrored.count() == read_topic(spark, topic).count() == 300
    assert mirrored.select("partition", "offset").distinct().count() == mirrored.count()


def test_stream_detection_equals_batch_scoring(spark, topic_folder, corpus_model):
    topic, scratch = topic_folder
    sink = Topic.files(f"{scratch}/detections")
    ckpt = f"{scratch}/det_ckpt"
    stop_after_batches(jobs.start_detection(spark, corpus_model, topic, sink, ckpt, {"processingTime": "0 seconds"},
                                            max_files_per_trigger=1))
    run_to_end(jobs.start_detection(spark, corpus_model, topic, sink, ckpt, {"availableNow": True}))
    streamed = jobs.read_predictions(spark, sink)
    batch = detections(corpus_model, read_topic(spark, topic)).drop("partition", "offset")
    assert streamed.count() > 200
    assert _sorted(streamed) == _sorted(batch.select(*streamed.columns))


@pytest.fixture(scope="module")
def corpus_model(spark):
    from forumpulse.operators.models import fit_model
    rows = [(i, i % 2, ["word", "calm" if i % 2 == 0 else "panic"]) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, label int, words array<string>")
    return fit_model("logistic_regression", df, vectorSize=5)


def test_public_running_feed_stats_survive_restart_and_compaction(spark, topic_folder):
    topic, scratch = topic_folder
    out, ckpt = f"{scratch}/feed", f"{scratch}/feed_ckpt"
    stop_after_batches(jobs.start_running_feed_stats(spark, topic, out, ckpt, {"processingTime": "0 seconds"},
                                                     max_files_per_trigger=1))
    run_to_end(jobs.start_running_feed_stats(spark, topic, out, ckpt, {"availableNow": True}))
    batch = stats.feed_stats(stats.crawl_post_state(read_topic(spark, topic)))
    assert _sorted(jobs.read_running_feed_stats(spark, out)) == _sorted(batch)
    jobs.compact_feed_state(spark, out)
    assert _sorted(jobs.read_running_feed_stats(spark, out)) == _sorted(batch)


def test_streams_read_folders_and_old_files(spark, small_tables, scratch):
    messages = spark.read.parquet(f"{small_tables}/crawl_messages.parquet")
    folder = f"{scratch}/tables/crawl_messages.parquet"
    messages.repartition(3).write.parquet(folder)
    old = sorted(name for name in os.listdir(folder) if name.endswith(".parquet"))[0]
    os.utime(f"{folder}/{old}", (1e9, 1e9))
    for job in (jobs.mirror_crawl_topic, jobs.prepare_crawl_stream):
        assert job(spark, f"{scratch}/tables").count() == job(spark, small_tables).count() > 0


def test_compaction_leaves_an_unfinished_batch_for_later(spark, scratch):
    schema = spark.range(0).selectExpr("id", "id as n").schema
    for batch, n in ((0, 1), (1, 2)):
        spark.range(4).selectExpr("id", f"cast({n} as bigint) as n").write.parquet(f"{scratch}/updates/batch_id={batch}")
    done = f"{scratch}/updates/batch_id=1/_SUCCESS"
    os.rename(done, f"{scratch}/marker")  # as if the second batch were still being written
    compact(spark, scratch, schema, ["id"])
    assert {r["n"] for r in current_state(spark, scratch, schema, ["id"]).collect()} == {1}
    os.rename(f"{scratch}/marker", done)
    assert {r["n"] for r in current_state(spark, scratch, schema, ["id"]).collect()} == {2}
