"""Whole jobs over the small tables, compared with their reference SQL in DuckDB."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.ml.feature import StopWordsRemover

from forumpulse.plans import corpus, deletions, messages, monitoring, monitoring_sql, serving, serving_sql, text, text_sql
from forumpulse.streaming import jobs

TABLES = ("crawl_messages", "detected_messages", "submissions", "train_posts", "test_posts",
          "word_vectors", "model_evaluations", "watched_communities")

CASES = [
    (monitoring.first_seen_posts, monitoring_sql.FIRST_SEEN_POSTS),
    (monitoring.crawl_feed_stats, monitoring_sql.CRAWL_FEED_STATS),
    (monitoring.detection_stats, monitoring_sql.DETECTION_STATS),
    (monitoring.flagged_posts, monitoring_sql.FLAGGED_POSTS),
    (monitoring.unstable_predictions, monitoring_sql.UNSTABLE_PREDICTIONS),
    (monitoring.edited_posts, monitoring_sql.EDITED_POSTS),
    (monitoring.topic_freshness, monitoring_sql.TOPIC_FRESHNESS),
    (monitoring.topic_partition_offsets, monitoring_sql.TOPIC_PARTITION_OFFSETS),
    (monitoring.most_reposted_posts, monitoring_sql.MOST_REPOSTED_POSTS),
    (monitoring.community_watch_coverage, monitoring_sql.COMMUNITY_WATCH_COVERAGE),
    (monitoring.undetected_posts, monitoring_sql.UNDETECTED_POSTS),
    (monitoring.compact_post_state_batch, monitoring_sql.COMPACT_POST_STATE),
    (messages.decode_crawl_messages, monitoring_sql.DECODE_CRAWL_MESSAGES),
    (messages.reject_bad_messages, monitoring_sql.REJECT_BAD_MESSAGES),
    (messages.collect_crawl_posts, serving_sql.COLLECT_CRAWL_POSTS),
    (text.clean_post_text, text_sql.CLEAN_POST_TEXT),
    (text.tokenize_posts, text_sql.TOKENIZE_POSTS),
    (text.count_post_words, text_sql.COUNT_POST_WORDS),
    (text.parse_labels, text_sql.PARSE_LABELS),
    (text.drop_incomplete_rows, text_sql.DROP_INCOMPLETE_ROWS),
    (text.csv_round_trip, "SELECT * FROM train_posts"),
    (text.token_string_round_trip, text_sql.TOKEN_STRING_ROUND_TRIP),
    (corpus.label_balance, text_sql.LABEL_BALANCE),
    (corpus.corpus_vocabulary, text_sql.CORPUS_VOCABULARY),
    (corpus.test_vocabulary_coverage, text_sql.TEST_VOCABULARY_COVERAGE),
    (serving.choose_best_model, serving_sql.CHOOSE_BEST_MODEL),
    (serving.serve_current_model, serving_sql.SERVE_CURRENT_MODEL),
    (jobs.running_crawl_feed_stats, monitoring_sql.CRAWL_FEED_STATS),
    (jobs.running_detection_stats, monitoring_sql.DETECTION_STATS),
    (jobs.stream_first_seen_posts, monitoring_sql.FIRST_SEEN_POSTS),
    (jobs.compact_post_state, monitoring_sql.COMPACT_POST_STATE),
    (jobs.stream_topic_freshness, monitoring_sql.TOPIC_FRESHNESS),
    (jobs.mirror_crawl_topic, serving_sql.MIRROR_CRAWL_TOPIC),
    (messages.prepare_crawl_messages, monitoring_sql.PREPARE_CRAWL_MESSAGES),
    (jobs.prepare_crawl_stream, monitoring_sql.PREPARE_CRAWL_MESSAGES),
    (monitoring.top_terms_per_community, monitoring_sql.TOP_TERMS_PER_COMMUNITY),
    (serving.embed_crawl_posts, monitoring_sql.EMBED_CRAWL_POSTS),
    (corpus.embed_documents, text_sql.EMBED_DOCUMENTS),
    (text.remove_stop_words_job, text_sql.REMOVE_STOP_WORDS),
    (monitoring.flag_rate_by_day, monitoring_sql.FLAG_RATE_BY_DAY),
    (monitoring.crawl_delay_stats, monitoring_sql.CRAWL_DELAY_STATS),
    (monitoring.top_flagged_terms, monitoring_sql.TOP_FLAGGED_TERMS),
    (monitoring.unanswered_flagged_posts, monitoring_sql.UNANSWERED_FLAGGED_POSTS),
    (monitoring.detection_latency, monitoring_sql.DETECTION_LATENCY),
    (monitoring.model_drift_by_week, monitoring_sql.MODEL_DRIFT_BY_WEEK),
    (deletions.purge_deleted_posts, monitoring_sql.PURGE_DELETED_POSTS),
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(small_tables):
    return _duck(small_tables)


@pytest.fixture(scope="module")
def odd_tables(data_root):
    # A small copy of the tables with nulls, repeated rows and repeated keys.
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder


@pytest.fixture(scope="module")
def odd_duck(odd_tables):
    return _duck(odd_tables)


def _compare(df, con, sql):
    cols = df.columns
    sql = sql.replace("{stop_words}", text_sql.sql_list(StopWordsRemover.loadDefaultStopWords("english")))
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = Counter(tuple(_norm(dict(zip(names, r))[c]) for c in cols) for r in res.fetchall())
    assert sum(got.values()) > 0
    assert got == want


IDS = [f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_equals_reference_sql(spark, small_tables, duck, job, sql):
    _compare(job(spark, small_tables), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_equals_reference_sql_on_odd_tables(spark, odd_tables, odd_duck, job, sql):
    _compare(job(spark, odd_tables), odd_duck, sql)


def test_latest_submissions_keep_the_latest_fetch_and_count_all(spark, small_tables, duck):
    got = {r["id"]: (r["retrieved_at"].replace(tzinfo=None), r["fetches"])
           for r in serving.latest_submissions(spark, small_tables).collect()}
    want = {r[0]: (_norm(r[1]), r[2]) for r in duck.execute(
        "SELECT id, max(retrieved_at), CAST(count(*) AS BIGINT) FROM submissions GROUP BY id").fetchall()}
    assert got == want


def test_approximate_distinct_posts_stay_within_five_percent(spark, small_tables, duck):
    got = {r["community"]: (r["total_posts"], r["approx_unique_posts"])
           for r in monitoring.approx_unique_posts(spark, small_tables).collect()}
    sql = monitoring_sql.DECODE_CRAWL_MESSAGES
    want = {r[0]: (r[1], r[2]) for r in duck.execute(
        f"SELECT community, count(*), count(DISTINCT post_id) FROM ({sql}) WHERE community IS NOT NULL GROUP BY 1").fetchall()}
    assert got.keys() == want.keys()
    for c, (total, exact) in want.items():
        assert got[c][0] == total
        assert abs(got[c][1] - exact) <= 0.05 * exact


def test_replayed_messages_parse_back_to_the_rows(spark, small_tables, duck):
    import json

    out = messages.replay_test_set_messages(spark, small_tables).collect()
    rows = duck.execute("SELECT * FROM test_posts").fetchall()
    names = [d[0] for d in duck.execute("SELECT * FROM test_posts LIMIT 0").description]
    want = Counter()
    for r in rows:
        want[tuple("" if v is None else ("NaN" if isinstance(v, float) and math.isnan(v) else v) for v in r)] += 1
    got = Counter()
    for r in out:
        obj = json.loads(r["value"])
        assert list(obj) == names and all(isinstance(v, str) for v in obj.values())
        assert int(obj["id"]) == r["id"]
        back = []
        for name, v in zip(names, (obj[n] for n in names)):
            kind = type(next((row[names.index(name)] for row in rows if row[names.index(name)] is not None), ""))
            if v == "" or kind is str:
                back.append(v)
            elif kind is float:
                back.append("NaN" if v == "NaN" else float(v))
            else:
                back.append(int(v))
        got[tuple(back)] += 1
    assert got == want
