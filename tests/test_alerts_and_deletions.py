"""Alerts that are raised once, deletions that readers see whole, and upkeep of running state."""

import datetime as dt
import json
import random
import statistics

from forumpulse.operators import stats
from forumpulse.operators.percentiles import exact_percentiles
from forumpulse.plans import deletions, monitoring
from forumpulse.sources.snapshots import new_group
from forumpulse.sources.storage import list_subdirs
from forumpulse.sources.topics import MESSAGE_SCHEMA, Topic, read_topic, run_to_end, stream_topic
from forumpulse.streaming import jobs
from forumpulse.streaming.state import current_state, start_keyed_state
from tests.test_streaming import crawl_rows, stop_after_batches, write_topic_files

T0 = dt.datetime(2026, 3, 2)


def detections(n=240, seed=8):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        body = {"label_pred": float(rnd.random() < 0.3), "subreddit": rnd.choice(["a", "A", None]), "post_id": rnd.choice(["x", None, *map(str, range(40))]), "text": "t"}
        value = b"not json" if i % 19 == 0 else json.dumps(body).encode()
        rows.append((None, value, "detected-posts", i % 3, i, T0 + dt.timedelta(seconds=i), 0))
    return rows


def test_one_alert_a_post_across_restarts_replays_and_batch_sizes(spark, scratch):
    rows = detections()
    flagged = {}
    for r in rows:
        if r[1] != b"not json":
            body = json.loads(r[1])
            if body["label_pred"] == 1 and body["subreddit"] and body["post_id"]:
                flagged.setdefault((body["subreddit"], body["post_id"]), set()).add((r[3], r[4]))
    for size in (1, 3):
        out, ckpt = f"{scratch}/alerts{size}", f"{scratch}/ckpt{size}"
        topic = write_topic_files(spark, f"{scratch}/topic{size}", rows, files=6)
        stop_after_batches(jobs.start_stress_alerts(spark, topic, out, ckpt, {"processingTime": "0 seconds"}, max_files_per_trigger=size))
        early = spark.read.parquet(out).count()
        run_to_end(jobs.start_stress_alerts(spark, topic, out, ckpt, {"availableNow": True}))
        write_topic_files(spark, topic.path, rows, files=1)  # the whole topic once more
        run_to_end(jobs.start_stress_alerts(spark, topic, out, ckpt, {"availableNow": True}))
        alerts = spark.read.parquet(out).collect()
        assert 0 < early <= len(alerts) == len(flagged)
        assert all((a["partition"], a["offset"]) in flagged[a["community"], a["post_id"]] for a in alerts)


def test_alerts_hold_every_flagged_post(spark, small_tables):
    alerts = {(r["community"], r["post_id"]) for r in jobs.stream_stress_alerts(spark, small_tables).collect()}
    flagged = {(r["community"], r["post_id"]) for r in monitoring.flagged_posts(spark, small_tables).collect() if r["post_id"] is not None}
    assert flagged and flagged <= alerts


def test_a_second_purge_removes_nothing_and_readers_see_whole_versions(spark, small_tables, scratch):
    store = f"{scratch}/store"
    removed = deletions.purge_deleted_posts(spark, small_tables, store)
    assert removed.count() > 0
    before = deletions.purged_tables(spark, store)
    for topic in ("crawl_messages", "detected_messages"):
        old, new = (spark.read.parquet(f"{folder}/{topic}.parquet") for folder in (small_tables, before))
        gone = removed.join(old.select("topic").distinct(), "topic", "left_semi")
        assert new.columns == old.columns and new.count() + gone.count() == old.count()
    # A version that is only partly written stays out of sight.
    half = new_group(spark, store)
    spark.range(1).write.parquet(f"{half}/crawl_messages.parquet")
    assert deletions.purged_tables(spark, store) == before
    assert deletions.purge_deleted_posts(spark, before, store).count() == 0
    assert deletions.purged_tables(spark, store) not in (before, half)


def test_posts_with_a_newer_body_stay_and_earlier_bodies_of_deleted_ones_go(spark):
    from forumpulse.operators.deletions import deleted_posts, without_bodies

    day = [T0 + dt.timedelta(days=i) for i in range(3)]
    rows = [("a", "1", "body", day[0]), ("a", "1", "[deleted]", day[1]), ("a", "2", "[removed]", day[0]), ("a", "2", "body", day[2]),
            ("a", "3", "body", day[1]), ("a", "3", "[removed]", day[1]), ("A", "1", "body", day[0]), ("a", "4", None, day[0])]
    table = spark.createDataFrame([(*r, 0, "u") for r in rows], "subreddit string, id string, selftext string, retrieved_at timestamp, num_comments long, url string")
    posts = deleted_posts(table)
    assert {(r["community"], r["post_id"]) for r in posts.collect()} == {("a", "1"), ("a", "3")}
    left = [tuple(r)[:3] for r in without_bodies(table, posts).collect()]
    assert sorted(left, key=str) == sorted([r[:3] for r in rows if r[:3] not in {("a", "1", "body"), ("a", "3", "body")}], key=str)


def test_percentiles_are_exact(spark):
    rnd = random.Random(4)
    rows = [(g, rnd.choice([None, 0, 5, rnd.randrange(1 << 47), rnd.randrange(100)])) for g in "abc" for _ in range(rnd.randint(1, 300))]
    shares = (0.05, 0.5, 0.95, 1.0)
    found = {(r["g"], r["share"]): r["v"] for r in exact_percentiles(spark.createDataFrame(rows, "g string, v long"), "g", "v", shares).collect()}
    for g in "abc":
        values = sorted(v for k, v in rows if k == g and v is not None)
        for share in shares:
            assert found[g, share] == next(v for i, v in enumerate(values, 1) if i >= share * len(values))
    assert statistics.median_low(sorted(v for k, v in rows if k == "a" and v is not None)) == found["a", 0.5]


def test_a_running_stream_replaces_its_batches_while_readers_go_on(spark, scratch):
    topic = write_topic_files(spark, f"{scratch}/topic", crawl_rows(), files=6)
    out, keys = f"{scratch}/state", ["community", "post_id"]
    state = stats.crawl_post_state(stream_topic(spark, topic, max_files_per_trigger=1))
    # Replaced folders stay for the grace period, which outlasts this run.
    stop_after_batches(start_keyed_state(state, out, f"{scratch}/ckpt", {"processingTime": "0 seconds"}, keys, compact_every=1, grace_seconds=600), 3)
    reader = stats.feed_stats(current_state(spark, out, state.schema, keys))  # planned now, read after the removal below
    kept = set(list_subdirs(spark, f"{out}/updates"))
    assert len(kept) >= 3
    state = stats.crawl_post_state(stream_topic(spark, topic, max_files_per_trigger=1))
    run_to_end(start_keyed_state(state, out, f"{scratch}/ckpt", {"availableNow": True}, keys, compact_every=1, grace_seconds=0))
    assert reader.count() == 3
    left = set(list_subdirs(spark, f"{out}/updates"))
    assert kept <= left and len(left) < 6  # only folders of its own run are removed
    batch = stats.feed_stats(stats.crawl_post_state(read_topic(spark, topic)))
    assert sorted(stats.feed_stats(current_state(spark, out, state.schema, keys)).collect()) == sorted(batch.collect())
