"""Label parsing, message decoding and the quarantine of bad messages."""

import datetime as dt
import json

from pyspark.sql import functions as F

from forumpulse.functions.labels import is_binary_label, parse_label
from forumpulse.operators.messages import decode_posts, prepare_posts, rejected_posts
from forumpulse.sources.topics import MESSAGE_SCHEMA


def test_parse_labels(spark):
    raw = ["0", "1", "1.0", "0.0", " 1 ", "2", "-1", "0.8", "x", "", None, "+1", ".0", "99999999999"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raw)], "i int, raw string")
    rows = df.orderBy("i").select(parse_label("raw").alias("l"), is_binary_label(parse_label("raw")).alias("k")).collect()
    assert [r["l"] for r in rows] == [0, 1, 1, 0, 1, 2, -1, None, None, None, None, 1, 0, None]
    assert [r["k"] for r in rows] == [True, True, True, True, True, False, False, False, False, False, False, True, True, False]


def _messages(spark, values):
    t0 = dt.datetime(2026, 3, 2)
    rows = [
        (None, v if v is None else v.encode("utf-8"), "crawled-posts", 0, i, t0 + dt.timedelta(seconds=i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _post(**fields):
    base = {"subreddit": "AnxietyHelp", "post_id": "p1", "text": "Hello", "social_timestamp": 1712345678.0, "url": "https://example.org/p1"}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


VALUES = [
    _post(),                                   # complete
    _post(title="t", score=3),                 # extra keys
    _post(text=""),                            # empty text, kept
    _post(social_timestamp="1712345678.5"),    # quoted number
    _post(url=...),                            # no url: dropped
    _post(text=None),                          # null text: dropped
    '{"subreddit": "AnxietyHelp", "post_id": "p',  # truncated
    "not json at all",
    "[1, 2]",
    None,
    _post(social_timestamp="soon"),            # not a number: dropped
    json.dumps({"subreddit": "Café", "post_id": "p2", "text": "naïve\r\n\t", "social_timestamp": 1.7E9, "url": "u"}, ensure_ascii=False),
]


def test_decode_posts(spark):
    rows = decode_posts(_messages(spark, VALUES)).orderBy("offset").collect()
    assert rows[0]["community"] == "AnxietyHelp" and rows[0]["social_timestamp"] == 1712345678.0
    assert rows[3]["social_timestamp"] == 1712345678.5
    assert rows[4]["url"] is None and rows[5]["text"] is None
    for r in rows[6:10]:
        assert all(r[f] is None for f in ("community", "post_id", "text", "social_timestamp", "url"))
    assert rows[10]["social_timestamp"] is None
    assert rows[11]["community"] == "Café" and rows[11]["text"] == "naïve\r\n\t"


def test_prepare_and_reject_partition_the_messages(spark):
    msgs = _messages(spark, VALUES)
    kept = {r["offset"] for r in prepare_posts(msgs).collect()}
    rejected = {r["offset"]: r["reason"] for r in rejected_posts(msgs).collect()}
    assert kept == {0, 1, 2, 3, 11}
    assert rejected == {4: "incomplete", 5: "incomplete", 6: "not_json", 7: "not_json", 8: "not_json",
                        9: "null_value", 10: "incomplete"}
    empty = prepare_posts(msgs).where(F.col("offset") == 2).first()
    assert empty["clean_text"] == "" and empty["words"] == []


def test_quarantine_is_replaced_on_a_rerun(spark, small_tables, scratch):
    from forumpulse.plans.messages import reject_bad_messages

    first = reject_bad_messages(spark, small_tables, quarantine=f"{scratch}/q").count()
    again = reject_bad_messages(spark, small_tables, quarantine=f"{scratch}/q").count()
    assert first == again > 0
