"""Decoded views of the two message topics."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.messages import (
    DETECTION_KEYS,
    POST_KEYS,
    as_text,
    is_object,
    parse_number,
    parsed_object,
    text_of,
)
from forumpulse.functions.text import clean_text, tokenize

POST_FIELDS = ("community", "post_id", "text", "social_timestamp", "url")
DETECTION_FIELDS = ("label_pred", "community", "post_id", "text", "social_timestamp")


def _parse_fields(messages: DataFrame, keys: tuple[str, ...], *more: str) -> DataFrame:
    """Each message with its parsed JSON object (null if it isn't one) and the text of every key."""
    # The generator keeps Catalyst from copying the parse into filters on the decoded fields.
    rows = messages.select("partition", "offset", "timestamp", *more, F.explode(F.array(parsed_object("value"))).alias("_object"))
    return rows.select("*", *[text_of("_object", k).alias(f"_{k}") for k in keys])


def decode_posts(messages: DataFrame, *more: str) -> DataFrame:
    """One row per crawl message: partition, offset, timestamp, columns ``more`` and the five post fields.

    Malformed values give nulls in every field rather than failing, so a
    bad message never stops a job or a stream.
    """
    raw = _parse_fields(messages, POST_KEYS, *more)
    return raw.select(
        "partition",
        "offset",
        "timestamp",
        *more,
        F.col("_subreddit").alias("community"),
        F.col("_post_id").alias("post_id"),
        F.col("_text").alias("text"),
        parse_number("_social_timestamp").alias("social_timestamp"),
        F.col("_url").alias("url"),
    )


def decode_detections(messages: DataFrame, *more: str) -> DataFrame:
    """One row per prediction message: partition, offset, timestamp, columns ``more`` and its fields."""
    raw = _parse_fields(messages, DETECTION_KEYS, *more)
    return raw.select(
        "partition",
        "offset",
        "timestamp",
        *more,
        parse_number("_label_pred").alias("label_pred"),
        F.col("_subreddit").alias("community"),
        F.col("_post_id").alias("post_id"),
        F.col("_text").alias("text"),
        parse_number("_social_timestamp").alias("social_timestamp"),
    )


def all_fields_present(cols=POST_FIELDS):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def prepare_posts(messages: DataFrame, *more: str) -> DataFrame:
    """Decode crawl messages, keep complete ones, clean and tokenise the text.

    A message is kept when all five fields are present, a missing url
    included. Stateless and shuffle-free, so it serves batch and streams.
    Message columns named in ``more`` are passed through after the place.
    """
    posts = decode_posts(messages, *[c for c in more if c != "timestamp"]).where(all_fields_present())
    return posts.select(
        "partition",
        "offset",
        *more,
        "community",
        "post_id",
        clean_text("text").alias("clean_text"),
        "social_timestamp",
        "url",
    ).select(
        "partition",
        "offset",
        *more,
        "community",
        "post_id",
        "clean_text",
        tokenize("clean_text", lower_first=False).alias("words"),
        "social_timestamp",
        "url",
    )


def rejected_posts(messages: DataFrame) -> DataFrame:
    """Crawl messages that ``prepare_posts`` drops, with the first reason that applies.

    Reasons: ``null_value``, ``not_json`` (not a valid JSON object) and
    ``incomplete`` (one of the five fields is null).
    """
    decoded = _parse_fields(messages, POST_KEYS, "value")
    present = [F.col(f"_{k}") for k in POST_KEYS if k != "social_timestamp"] + [parse_number("_social_timestamp")]
    complete = reduce(and_, (c.isNotNull() for c in present))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~is_object("_object"), F.lit("not_json"))
        .when(~complete, F.lit("incomplete"))
    )
    return decoded.select("partition", "offset", as_text("value").alias("value_text"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
