"""Parsing of raw class labels from the labelled corpus."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number whose fraction, if any, is all zeros: '1', '+0', '1.0', '.0'.
WHOLE_NUMBER = r"^[+-]?(?:[0-9]+(?:\.0*)?|\.0+)\z"


def parse_label(c: Column | str) -> Column:
    """Integer value of a label string, or null.

    Leading and trailing spaces are ignored. A whole decimal number gives its
    value; a fraction such as '0.8', any other text and null give null, and
    so do whole numbers outside the int range.
    """
    raw = F.col(c) if isinstance(c, str) else c
    text = F.trim(raw)
    value = text.try_cast("decimal(38,0)").try_cast("int")
    return F.when(text.rlike(WHOLE_NUMBER), value)


def is_binary_label(label: Column | str) -> Column:
    """True exactly when a parsed label is 0 or 1 (null gives false)."""
    c = F.col(label) if isinstance(label, str) else label
    return F.coalesce(c.isin(0, 1), F.lit(False))
