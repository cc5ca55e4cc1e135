"""Text rules for post bodies, as native Spark column expressions.

Every function maps a Column to a Column and runs inside Spark's JVM
expression engine, so the same code cleans a batch table or a stream and
stays inside whole-stage code generation. Patterns are Java regular
expressions, which is what ``regexp_replace`` and friends use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators that a Java "." refuses to cross: LF, CR, NEL, LS and PS.
_LINE_BREAKS = r"\n\r\u0085\u2028\u2029"

# The cleaning rules, applied in this order to lower-cased text. Each match is
# deleted; white space is never trimmed or collapsed.
BRACKETED = r"\[[^" + _LINE_BREAKS + r"]*?\]"  # shortest [...] inside one line
LINK = r"(?:https?://|www\.)\S+"  # a link, up to the next space, tab, LF, VT, FF or CR
TAG = r"<[^" + _LINE_BREAKS + r"]*?>+"  # shortest <...> inside one line, with any '>' after it
PUNCTUATION = r"\p{Punct}"  # the 32 ASCII punctuation marks, '_' included
LINE_FEED = r"\n"
# A whole run of ASCII letters and digits that holds a digit. The look-behind
# anchors the match at the start of the run and the possessive letter prefix
# fails fast on runs without a digit, so long words cost linear time.
DIGIT_WORD = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*"

CLEANING_RULES = (BRACKETED, LINK, TAG, PUNCTUATION, LINE_FEED, DIGIT_WORD)

# A token: a maximal run of ASCII letters, digits and '_' (Java's \w).
TOKEN = r"\w+"

# A word for counting: a maximal run of characters that are not white space,
# where white space is U+0009..U+000D, U+001C..U+0020, U+0085 and every
# Unicode space, line or paragraph separator. U+200B is not white space.
NON_SPACE_RUN = r"[^\x09-\x0D\x1C-\x20\x85\p{Z}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _delete(c: Column | str, pattern: str) -> Column:
    return F.regexp_replace(_col(c), F.lit(pattern), F.lit(""))


def fold_case(c: Column | str) -> Column:
    """Lower-case with the full Unicode mapping ('İ' gives 'i' and a combining dot)."""
    return F.lower(_col(c))


def strip_bracketed(c: Column | str) -> Column:
    """Delete each shortest [...] span inside one line."""
    return _delete(c, BRACKETED)


def strip_urls(c: Column | str) -> Column:
    """Delete each link from 'http://', 'https://' or 'www.' up to the next white space."""
    return _delete(c, LINK)


def strip_tags(c: Column | str) -> Column:
    """Delete each shortest <...> span inside one line, with any '>' right after it."""
    return _delete(c, TAG)


def strip_punctuation(c: Column | str) -> Column:
    """Delete the 32 ASCII punctuation marks."""
    return _delete(c, PUNCTUATION)


def strip_newlines(c: Column | str) -> Column:
    """Delete line feeds, which joins the words on either side."""
    return _delete(c, LINE_FEED)


def strip_digit_words(c: Column | str) -> Column:
    """Delete each whole run of ASCII letters and digits that holds a digit."""
    return _delete(c, DIGIT_WORD)


# The cleaning chain, in order.
CLEANING_STEPS = (fold_case, strip_bracketed, strip_urls, strip_tags, strip_punctuation, strip_newlines, strip_digit_words)


def clean_text(c: Column | str) -> Column:
    """Lower-case, then delete brackets, links, tags, punctuation, line feeds
    and digit words, in that order. Null stays null."""
    out = _col(c)
    for step in CLEANING_STEPS:
        out = step(out)
    return out


def tokenize(c: Column | str, lower_first: bool = True) -> Column:
    """Lower-case ASCII word tokens of a text, in order with repeats.

    Null or empty text gives an empty array; no token is ever empty. Text
    from ``clean_text`` is already lower case, and ``lower_first=False``
    skips lower-casing it again.
    """
    text = F.lower(_col(c)) if lower_first else _col(c)
    tokens = F.regexp_extract_all(text, F.lit(TOKEN), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def join_tokens(c: Column | str) -> Column:
    """Join a token array with single spaces; an empty array gives ''."""
    return F.coalesce(F.concat_ws(" ", _col(c)), F.lit(""))


def count_words(c: Column | str) -> Column:
    """Number of white-space separated words; null or empty text gives 0."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(NON_SPACE_RUN)), F.lit(0)).cast("int")
