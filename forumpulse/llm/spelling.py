"""Groups spelling variants: words that differ by one letter point to their most frequent neighbour.

Two words differ by one inserted, deleted or replaced letter exactly if their
common prefix and common suffix together reach the longer one's length minus one.
That is tested for many pairs at a time, as arrays of code points.

Only words that can be such neighbours share a block. The one difference lies in
the first, middle or last third of the longer word, and all letters outside that
third are the same. So a word is filed under its letters outside each third, for
its own length and for a neighbour one letter longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.llm.components import written

LETTER = r"[a-zA-Z\x{C0}-\x{FF}]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_COUNT = 5, 3
BLOCK_WORDS = 4096  # larger groups are split into pairs of blocks
_PAIRS = 1 << 15  # compared at a time
_THIRDS = 3


def count_words(docs: DataFrame, length: int = LEAST_LENGTH, count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for the words of all texts with ``length`` letters that occur ``count`` times, or more; only A-Z are lower-cased."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{max(length, 1)},}}"), F.lit(0))).alias("word"))
    # ``lower`` is much faster than ``translate``, but changes accented letters too.
    ascii_only = F.octet_length("word") == F.char_length("word")
    word = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER))
    return found.select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= count)


def _common(codes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many letters, up to ``most``, are the same from places ``a`` and ``b`` on; backwards if ``step`` is -1."""
    n, same = np.zeros(len(a), np.int64), np.arange(len(a))
    for k in range(int(most.max(initial=0))):
        same = same[most[same] > k]
        same = same[codes[a[same] + k * step] == codes[b[same] + k * step]]
        if not len(same):
            break
        n[same] += 1
    return n


def near_pairs(words: pa.Array, group: np.ndarray, longest: np.ndarray, third: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (a, b) of different words of one ``group`` with a single difference, each pair once for all groups.

    Rows of a group follow each other. A pair counts in the group for the length
    of its longer word (``longest``) and the ``third`` that holds the difference.
    Where a group holds two blocks of a larger one, ``side`` tells them apart and
    only pairs across count; it is 0 in groups of one block.
    """
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    codes = codes.astype(np.uint8) if len(codes) and codes.max() < 256 else codes
    starts = np.cumsum(sizes) - sizes
    low, high = longest * third // _THIRDS, longest * (third + 1) // _THIRDS
    # Where that third has two letters or more, one difference leaves its first or its last letter the same.
    first = np.where(high - low < 2, 0, codes[starts + np.minimum(low, sizes - 1)])
    last = codes[starts + np.maximum(sizes - 1 - (longest - high), 0)]

    partners = np.searchsorted(group, group, "right") - np.arange(len(group)) - 1  # later rows of the same group
    before = np.cumsum(partners) - partners
    found, a = [], 0
    while a < len(sizes):
        to = max(a + 1, int(np.searchsorted(before, before[a] + _PAIRS)) - 1)
        x = np.repeat(np.arange(a, to), partners[a:to])
        y = np.arange(len(x)) + np.repeat(np.arange(a, to) + 1 - before[a:to] + before[a], partners[a:to])
        likely = np.flatnonzero((first[x] == first[y]) | (last[x] == last[y]))
        x, y = x[likely], y[likely]
        prefix = _common(codes, starts[x], starts[y], np.minimum(sizes[x], sizes[y]), 1)
        inside = (prefix >= low[x]) & (prefix < high[x]) & (np.maximum(sizes[x], sizes[y]) == longest[x]) & ((side[x] != side[y]) | (side[x] == 0))
        x, y, prefix = x[inside], y[inside], prefix[inside]
        suffix = _common(codes, starts[x] + sizes[x] - 1, starts[y] + sizes[y] - 1, np.minimum(sizes[x], sizes[y]), -1)
        near = prefix + suffix >= longest[x] - 1
        found.append((x[near], y[near]))
        a = to
    return tuple(np.concatenate(v) for v in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of each near pair, from rows sorted by group; a group may span batches."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        group, longest, third, side = (rows.column(c).to_numpy() for c in ("group", "longest", "third", "side"))
        group = np.cumsum(np.concatenate([[False], (group[1:] != group[:-1]) | (longest[1:] != longest[:-1]) | (third[1:] != third[:-1])]))
        words = rows.column("word").combine_chunks()
        words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
        a, b = near_pairs(words, group, longest.astype(np.int64), third.astype(np.int64), side)
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        return pa.RecordBatch.from_arrays([words.take(pa.array(a)), words.take(pa.array(b)), rows.column("n").combine_chunks().take(pa.array(b))], names=["word", "other", "other_n"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        group = rows.column("group").to_numpy()
        cut = int(np.flatnonzero(group != group[-1])[-1]) + 1 if len(group) and (group != group[-1]).any() else 0
        if cut:
            yield pairs(rows.slice(0, cut))
        held = rows.slice(cut)
    if held is not None and len(held):
        yield pairs(held)


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for all pairs of ``words`` (word, n) that differ by one letter, in both directions."""
    files = (
        "flatten(transform(array(char_length(word), char_length(word) + 1), m -> transform(array(0, 1, 2), t -> named_struct('longest', m, 'third', t, "
        f"'key', xxhash64(m, t, left(word, m * t div {_THIRDS}), right(word, m - m * (t + 1) div {_THIRDS}))))))"
    )
    filed = words.select("word", "n", F.expr(f"inline({files})"))
    filed = filed.withColumn("words", F.count("*").over(Window.partitionBy("key"))).where("words > 1")
    # A large group is dealt into blocks, and each pair of blocks is a group of its own.
    filed = filed.withColumn("blocks", F.ceil(F.col("words") / BLOCK_WORDS)).withColumn("own", F.expr("pmod(xxhash64(word), blocks)"))
    filed = filed.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("met") == F.col("own"), 0).when(F.col("own") < F.col("met"), 1).otherwise(2).cast("int")
    group = F.when(F.col("blocks") == 1, F.col("key")).otherwise(F.xxhash64("key", F.least("own", "met"), F.greatest("own", "met")))
    filed = filed.select("word", "n", "longest", "third", group.alias("group"), side.alias("side"))
    return filed.repartition("group").sortWithinPartitions("group", "longest", "third").mapInArrow(_near, "word string, other string, other_n long")


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, root), where roots that have a root themselves are followed to the last."""
    forms = written(forms, "spelling_roots")
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(onward, "root", "left_semi").isEmpty():
            return forms
        forms = written(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")


def spelling_variants(docs: DataFrame, length: int = LEAST_LENGTH, count: int = LEAST_COUNT, factor: int = 2) -> DataFrame:
    """Frequent words of ``docs`` (``text``) with the more common spelling that each is a variant of.

    Words are runs of letters, with A-Z in lower case; those with ``length``
    letters and ``count`` occurrences in all texts take part. A word's form is the
    most frequent word that differs from it by one letter (ties: the first in code-point order), if
    that occurs ``factor`` times as often or more. Null texts have no words,
    repeated rows count each time, and other columns are ignored.

    Returns word, form (null if none), root (the last form that forms lead to,
    or the word itself), n, n_near (how many words differ by one letter) and form_n.
    """
    words = written(count_words(docs, length, count), "spelling_words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    known = F.when(-F.col("best.n") >= factor * F.col("n"), F.col("best"))
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), known["other"].alias("form"), (-known["n"]).alias("form_n"))
    found = written(found, "spelling_forms")
    roots = follow(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
