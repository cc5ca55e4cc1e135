"""Replaces personal numbers, dates and addresses by pseudonyms of the same format.

A keyed Feistel permutation maps each valid value to another valid one, so
equal values stay equal in every document, and whoever has the key can map them
back. Numbers and dates that aren't valid are left alone.

Dates from 1900 to 2099 are read as year-month-day, day-month-year or
month-day-year, with ``-``, ``/`` or ``.`` between. Where both of the last two
would be valid, as in 04/05/1985, the day comes first. No date stands for itself.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forumpulse.sources.tables import read_table

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

# Runs of characters that numbers and dates are made of; only these are looked at closely.
_RUN = re.compile(r"[+\d][\d ().:/-]{5,}\d")
# Phone numbers: with a country code; 555-867-5309 and the like; and with a leading 0, as in 020 7946 0958.
# The last two need separators, since plain digits can be anything.
_ABROAD = r"\+\d{1,3} ?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|\+\d(?:[ ()/-]{0,2}\d){7,14}|\+(?=(?:\.?\d){9,15}(?!\d))\d{1,3}(?:\.\d+){2,}"
_TEN_DIGITS = r"(?:1[ .-]?)?\(?\d{3}(?:\) ?|[ .-])\d{3}[ .-]\d{4}"
_TRUNK = r"(?=\d{2,5}[ )./-])(?!\d\d[./-]\d\d[./-]\d\d(?:\d\d)?(?![\d./-]))0(?:[ )./-]{0,2}\d){8,10}"
_DATE = "|".join(rf"\d{{4}}{s}\d\d?{s}\d\d?|\d\d?{s}\d\d?{s}\d{{4}}" for s in ("-", "/", r"\."))
_COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
_NUMBER = re.compile(
    r"(?<![\w.+-])(?:(?P<ip>\d{1,3}(?:\.\d{1,3}){3})"
    rf"|(?P<date>{_DATE})"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})"
    rf"|(?P<phone>{_ABROAD}|{_TEN_DIGITS}|{_TRUNK})"
    r"|(?P<card>\d(?:[ -]?\d){12,18}))(?![\w-]|\.\d)"
)
_GOES_ON, _DIGITS = re.compile(r"[\w-]|\.\d"), re.compile(r"\d+")
_EMAIL = re.compile(r"(?<![\w.+-])(?P<email>[A-Za-z0-9._%+-]{1,64})@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed one-to-one mapping of the numbers below ``size``; ``back`` undoes it.

    A Feistel network permutes the smallest even number of bits that can hold
    them, again and again until the result is below ``size``.
    """
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = right, left
            mixed = blake2b(f"{kind}:{size}:{turn}:{right}".encode(), key=key).digest()
            left = left ^ int.from_bytes(mixed, "big") & mask
            if not back:
                left, right = right, left
        value = left << half | right
        if value < size:
            return value


def _check_digit(digits: str) -> int:
    return -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _is_card(digits: str) -> bool:
    return len(digits) >= 13 and digits[0] != "0" and _check_digit(digits[:-1]) == int(digits[-1])


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced one by one."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: next(new), text)


def _shape(day: date) -> tuple[bool, bool, bool]:
    """What a date keeps, so that its pseudonym has as many digits and is read in the same order."""
    return day.month > 9, day.day > 9, day.day > 12


@lru_cache
def _days(shape: tuple[bool, bool, bool]) -> list[int]:
    return [d for d in range(_FIRST_DAY, _LAST_DAY + 1) if _shape(date.fromordinal(d)) == shape]


def _other_date(text: str, key: bytes, back: bool) -> str | None:
    parts = re.split(r"\D", text)
    for order in ((0, 1, 2),) if len(parts[0]) == 4 else ((2, 1, 0), (2, 0, 1)):
        try:
            old = date(*(int(parts[i]) for i in order))
        except ValueError:
            continue
        if not _FIRST_DAY <= old.toordinal() <= _LAST_DAY:
            return None
        days = _days(_shape(old))
        # One step on a keyed circle through all days of this shape: none of them stays where it is.
        at = permute(bisect_left(days, old.toordinal()), len(days), key, "date")
        new = date.fromordinal(days[permute((at + (-1 if back else 1)) % len(days), len(days), key, "date", back=True)])
        for i, value in zip(order, (new.year, new.month, new.day)):
            parts[i] = f"{value:0{len(parts[i])}}"
        return _refill(text, "".join(parts))
    return None


def pseudonym(kind: str, text: str, key: bytes, back: bool = False) -> str | None:
    """What stands for ``text``, or None if it isn't a valid value of its kind."""
    digits = re.sub(r"\D", "", text)
    if kind == "card":
        if not _is_card(digits):
            return None
        low = 10 ** (len(digits) - 2)
        body = str(low + permute(int(digits[:-1]) - low, 9 * low, key, kind, back))
        return _refill(text, body + str(_check_digit(body)))
    if kind == "phone":  # the country stays, and so does a leading 0 or 1 that isn't part of the number
        kept = _COUNTRY.match(digits).end() if text[0] == "+" else len(digits) - 10 if re.fullmatch(_TEN_DIGITS, text) else 1
        own = digits[kept:]
        return _refill(text, digits[:kept] + f"{permute(int(own), 10 ** len(own), key, kind, back):0{len(own)}}")
    if kind == "ssn":
        return _refill(text, f"{permute(int(digits), 10**9, key, kind, back):09}")
    if kind == "ip":
        parts = list(map(int, text.split(".")))
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind, back).to_bytes(4, "big")))
    if kind == "date":
        return _other_date(text, key, back)
    # Of an address, letters become letters of the same case, and digits digits.
    sets = [next((s for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in s), c) for c in text]
    value, size = 0, 1
    for c, s in zip(text, sets):
        value, size = value * len(s) + s.index(c), size * len(s)
    if size == 1:
        return None
    value, out = permute(value, size, key, kind, back), []
    for s in reversed(sets):
        value, i = divmod(value, len(s))
        out.append(s[i])
    return "".join(reversed(out))


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[int, int, str]]:
    """Values of digits between ``start`` and ``end``, where a run of such characters lies.

    A card number can have other numbers before or after it. The longest valid
    one from each place counts.
    """
    while found := _NUMBER.search(text, start, end + 2):  # what follows the run tells whether a value ends there
        kind, (a, b) = found.lastgroup, found.span(found.lastgroup)
        if kind == "card":
            ends = (e for e in range(b, a + 12, -1) if text[e - 1].isdigit() and not _GOES_ON.match(text, e))
            b = next((e for e in ends if _is_card(re.sub(r"\D", "", text[a:e]))), None)
            if b is None:
                start = _DIGITS.match(text, a).end()
                continue
        yield a, b, kind
        start = b


def values(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of whatever may be a personal value, in order."""
    found = [n for run in _RUN.finditer(text) for n in _numbers(text, *run.span())]
    if "@" in text:
        found += [(*m.span("email"), "email") for m in _EMAIL.finditer(text)]
    at = 0
    for start, end, kind in sorted(found):
        if start >= at:
            yield start, end, kind
            at = end


def replace_values(text: str, key: bytes, back: bool = False, places: list[tuple[str, int, int]] | None = None) -> tuple[str, list[tuple[str, int, int]]]:
    """``text`` with its personal values replaced, and (kind, start, end) of each, which are the same before and after
    unless an address in numbers changes its length.

    To map pseudonyms ``back``, give the ``places`` that came with them: a new card number can by chance be valid
    together with a number beside it. Without ``places``, values are searched for.
    """
    out, at, found, length = [], 0, [], 0
    for start, end, kind in values(text) if places is None else [(a, b, kind) for kind, a, b in places]:
        new = pseudonym(kind, text[start:end], key, back)
        if new is not None:
            out += [text[at:start], new]
            length += start - at + len(new)
            found.append((kind, length - len(new), length))
            at = end
    return "".join([*out, text[at:]]), found


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Documents of ``docs`` (``doc_id``, ``text``) that hold personal values, with pseudonyms in their place.

    Returns doc_id, n_values, text (the whole new text) and found: kind and
    place of each pseudonym in it. Null and clean texts have no row; repeated rows keep their own.
    """

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, found = [], [], []
            for i, text in enumerate(batch.column(1)):
                new, places = replace_values(text.as_py() or "", key)
                if places:
                    ids.append(batch.column(0)[i].as_py())
                    texts.append(new)
                    found.append([dict(zip(("kind", "start", "end"), p)) for p in places])
            columns = [pa.array(ids, pa.int64()), pa.array(list(map(len, found)), pa.int64()), pa.array(texts, pa.string()), pa.array(found, _FOUND)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_values", "text", "found"])

    schema = "doc_id long, n_values long, text string, found array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", "text").mapInArrow(replace, schema)


def pseudonymize_documents(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """``pseudonymize`` for the whole table ``documents``.

    The secret ``key`` (up to 64 bytes) is by default that of the environment
    variable ``PSEUDONYM_KEY``. Without one, a new key is drawn: equal values are
    then linked within this result, but not with others, and nobody can map them back.
    """
    key = key or os.environb.get(b"PSEUDONYM_KEY") or os.urandom(32)
    return pseudonymize(read_table(spark, folder, "documents"), key)
