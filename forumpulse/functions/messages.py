"""JSON message payloads: decoding posts and predictions, encoding records.

Message values arrive as UTF-8 bytes and are parsed strictly. Numbers are
narrowed afterwards: a JSON number and a JSON string holding a decimal number
both become a double. A null value, invalid or truncated JSON and JSON that is
not an object give null in every field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text, optionally with an exponent: '1712.5', '1.7E9'.
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Keys of a crawled post message, in publishing order.
POST_KEYS = ("subreddit", "post_id", "text", "social_timestamp", "url")
# Keys of a prediction message, in publishing order.
DETECTION_KEYS = ("label_pred", "subreddit", "post_id", "text", "social_timestamp")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(value: Column | str) -> Column:
    """Message bytes decoded as UTF-8 (strings pass through)."""
    return _col(value).cast("string")


def parse_number(c: Column | str) -> Column:
    """A double from the raw text of a JSON number or numeric string, else null."""
    text = _col(c)
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def parsed_object(value: Column | str) -> Column:
    """The message's JSON as a variant; null unless the whole value is one valid JSON document.

    Text after the document, single quotes, raw control characters and
    repeated keys make it invalid.
    """
    # Inside brackets, whatever follows the document is an error or a second element.
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), as_text(value), F.lit("]"))), "$", "array<variant>")
    return F.transform(F.array(listed), lambda each: F.when(F.size(each) == 1, each[0]))[0]  # parses once


def text_of(parsed: Column | str, key: str) -> Column:
    """The value of ``key`` in a parsed object as text; null if there is none."""
    return F.try_variant_get(_col(parsed), f"$.{key}", "string")


def is_object(parsed: Column | str) -> Column:
    """True when a parsed value is a JSON object."""
    return F.try_variant_get(_col(parsed), "$", "map<string,variant>").isNotNull()


def encode_json(*cols: Column) -> Column:
    """One JSON object of the given named columns, in order, as a string.

    Null values are written as JSON null rather than dropped, so every key
    is present.
    """
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
