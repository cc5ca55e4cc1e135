"""Column expressions shared by batch and streaming jobs."""

from forumpulse.functions.labels import is_binary_label, parse_label
from forumpulse.functions.messages import encode_json, parse_number
from forumpulse.functions.text import (
    clean_text,
    count_words,
    fold_case,
    join_tokens,
    strip_bracketed,
    strip_digit_words,
    strip_newlines,
    strip_punctuation,
    strip_tags,
    strip_urls,
    tokenize,
)

__all__ = [
    "clean_text",
    "count_words",
    "encode_json",
    "fold_case",
    "is_binary_label",
    "join_tokens",
    "parse_label",
    "parse_number",
    "strip_bracketed",
    "strip_digit_words",
    "strip_newlines",
    "strip_punctuation",
    "strip_tags",
    "strip_urls",
    "tokenize",
]
