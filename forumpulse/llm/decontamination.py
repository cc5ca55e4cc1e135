"""Finds passages of benchmark items in training documents, edited copies included.

1. All documents are searched for the word pairs of the items, and each pair's
   document count is summed.
2. The rarer pairs of each item are its seeds, so many that no copy similar
   enough can lack them all. Wherever a document holds a seed, Smith-Waterman
   alignment compares the words around it with the item's words.

Items travel to the executors in blocks of bounded size, one pass over the
documents for each block. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.llm.memory import releasing
from forumpulse.llm.word_hashes import U64, grams, words
from forumpulse.sources.tables import read_table

BLOCK_CHARS = 8_000_000
MATCH, MISMATCH, GAP = 2, -2, -2


@dataclass
class Items:
    """Word hashes of benchmark items, and the n-grams that stand for them.

    ``seeds`` are ascending n-gram hashes; ``owner`` and ``offset`` say which
    item each is from, and at which word. ``marked`` has True at the low bits of
    every seed, which rules out most n-grams at once.
    """

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    marked: np.ndarray

    def keep(self, kept: np.ndarray) -> "Items":
        seeds = self.seeds[kept]
        return Items(self.ids, self.words, seeds, self.owner[kept], self.offset[kept], _mark(seeds))

    def hits(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``found``, seed) for every n-gram in ``found`` that equals a seed."""
        at = np.flatnonzero(self.marked[found & U64(len(self.marked) - 1)])
        low, high = np.searchsorted(self.seeds, found[at]), np.searchsorted(self.seeds, found[at], "right")
        n = high - low
        return np.repeat(at, n), np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)


def _mark(seeds: np.ndarray) -> np.ndarray:
    marked = np.zeros(1 << 22, bool)
    marked[seeds & U64(len(marked) - 1)] = True
    return marked


def _run_length(size: int, least: float) -> int:
    """Words in a seed: two, or one where a single word of an item can be match enough."""
    return 2 if least * size > 1 else 1


def _fewest(lengths: np.ndarray, least: float) -> np.ndarray:
    """By how many words the matches of an accepted copy exceed its edits, at the least."""
    return np.ceil(least * lengths - 1e-9).astype(np.int64)


def _items(ids: list, texts: list, size: int, run: int) -> Items:
    column = pa.array(texts, pa.string())
    hashes = [h[a:b] for part in words(column) for h in [part.hashes()] for a, b in zip(part.bounds, part.bounds[1:])]
    found = [grams(h if len(h) >= size else h[:0], run) for h in hashes]
    owner = np.repeat(np.arange(len(found)), list(map(len, found)))
    offset = np.concatenate([np.arange(len(f)) for f in found] + [np.zeros(0, np.int64)])
    found = np.concatenate(found + [np.zeros(0, U64)])
    order = np.argsort(found, kind="stable")
    return Items(ids, hashes, found[order], owner[order], offset[order], _mark(found))


def _runs(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """(word hashes, n-grams, word bounds, first text); n-grams that cross a text's end are 0."""
    for run in words(column):
        hashes = run.hashes()
        found = np.append(grams(hashes, size), np.zeros(min(size - 1, len(hashes)), U64))
        inner = run.bounds[1:]
        for k in range(1, size):
            found[(inner - k)[inner - k >= 0]] = 0
        yield hashes, found, run.bounds, run.first


def _count(items, size: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.value.seeds), np.int64)
        for batch in batches:
            for _, found, bounds, _ in _runs(batch.column(0), size):
                at, seed = items.value.hits(found)
                once = np.unique((np.searchsorted(bounds, at, "right") << 32) | seed)
                np.add.at(total, once & 0xFFFFFFFF, 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["seed", "n"])

    return count


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman over words: each pair's best local score, and where it ends in the passage."""
    rows, width = max(map(len, items)), max(map(len, passages))
    a, b = np.zeros((len(items), rows), U64), np.ones((len(items), width), U64)
    for k, (x, y) in enumerate(zip(items, passages)):
        a[k, : len(x)], b[k, : len(y)] = x, y
    best, end = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    last, step = np.zeros((len(items), width + 1), np.int64), -GAP * np.arange(width + 1)
    for i in range(rows):
        now = np.zeros_like(last)
        now[:, 1:] = np.maximum(last[:, :-1] + np.where(a[:, i : i + 1] == b, MATCH, MISMATCH), last[:, 1:] + GAP)
        now = np.maximum(np.maximum.accumulate(np.maximum(now, 0) + step, 1) - step, 0)  # gaps in the item
        top = now.argmax(1)
        high = now[np.arange(len(now)), top]
        end, best = np.where(high > best, top, end), np.maximum(best, high)
        last = now
    return best, end


def _matches(items: Items, column: pa.Array, run: int, least: float) -> Iterator[tuple[int, int, float, int, int]]:
    """(text, item, similarity, first word, end word) for the best passage of each item in each text."""
    lengths = np.array(list(map(len, items.words)))
    shift = np.maximum(np.maximum(lengths // 2, lengths - _fewest(lengths, least)), 1)  # edits move a seed no further
    for hashes, found, bounds, first in _runs(column, run):
        at, seed = items.hits(found)
        if not len(at):
            continue
        owner = items.owner[seed]
        text = np.searchsorted(bounds, at, "right") - 1
        place = (at - items.offset[seed] - bounds[text]) // shift[owner]  # seeds of one copy agree on where it begins
        tried = np.unique(np.stack([text, owner, place], 1), axis=0)
        tried = tried[np.argsort(lengths[tried[:, 1]], kind="stable")]
        best: dict = {}
        for some in np.array_split(tried, -(-len(tried) // 256)):
            wanted = [items.words[k] for k in some[:, 1]]
            h = shift[some[:, 1]]
            a = np.maximum(bounds[some[:, 0]] + (some[:, 2] - 1) * h, bounds[some[:, 0]])
            b = np.minimum(a + 5 * h + 2, bounds[some[:, 0] + 1])
            passages = [hashes[x:y] for x, y in zip(a, b)]
            score, end = align(wanted, passages)
            for k in np.flatnonzero(score >= least * MATCH * np.array(list(map(len, wanted)))):
                back = align([wanted[k][::-1]], [passages[k][: end[k]][::-1]])[1][0]
                begin = a[k] - bounds[some[k, 0]]
                hit = (score[k] / (MATCH * len(wanted[k])), int(begin + end[k] - back), int(begin + end[k]))
                key = (first + int(some[k, 0]), int(some[k, 1]))
                best[key] = max(best.get(key, hit), hit)
        yield from ((*key, float(hit[0]), hit[1], hit[2]) for key, hit in sorted(best.items()))


def _blocks(docs: DataFrame, benchmark: DataFrame, size: int, least: float) -> Iterator:
    """Seeds of one block of items after the other, ready for the executors.

    An accepted copy of an item of ``n`` words has ``e`` edits and at least
    ``e + f`` matching words (``f`` from ``_fewest``). The edits part them into
    at most ``e + 1`` runs, so ``f - 1`` or more of the item's ``n - 1`` pairs
    survive, and any ``n - f + 1`` pairs include one of those. Pairs that no
    document holds may be among the seeds: the rest still suffice.
    """
    run = _run_length(size, least)
    benchmark = benchmark.select("item_id", "text").where("text is not null").distinct()
    n = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = n // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        items = _items([r["item_id"] for r in rows], [r["text"] for r in rows], size, run)
        if not len(items.seeds):
            continue
        context = docs.sparkSession.sparkContext
        counted = docs.select("text").mapInArrow(releasing(_count(context.broadcast(items), run)), "seed long, n long")
        seen = np.zeros(len(items.seeds), np.int64)
        for row in counted.groupBy("seed").agg(F.sum("n").alias("n")).collect():  # at most one row a seed
            seen[row["seed"]] = row["n"]
        order = np.lexsort((items.offset, seen, items.owner))
        owner = items.owner[order]
        rank = np.arange(len(order)) - np.searchsorted(owner, owner)
        kept = np.empty(len(order), bool)
        lengths = np.array(list(map(len, items.words)))
        kept[order] = rank < (lengths - _fewest(lengths, least) + 1)[owner]
        yield context.broadcast(items.keep(kept))


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 3, least: float = 0.5) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns a row for each document and item that align by ``least`` or more:
    doc_id, item_id, similarity (1 for an exact copy), first_word and end_word
    (the passage's place in the document, end exclusive). Words are compared
    with A-Z lower-cased. Null texts, and items of fewer than ``size`` words,
    match nothing. Repeated documents keep their own rows; repeated items count once.
    """
    run = _run_length(size, least)
    names = "doc_id long, item_id long, similarity double, first_word long, end_word long"

    def find(items) -> Callable:
        def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(_matches(items.value, batch.column(1), run, least))
                ids = [batch.column(0)[t].as_py() for t, *_ in found]
                columns = [ids, [items.value.ids[i] for _, i, *_ in found], *([f[k] for f in found] for k in (2, 3, 4))]
                types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "similarity", "first_word", "end_word"])

        return matches

    found = docs.sparkSession.createDataFrame([], names)
    for items in _blocks(docs, benchmark, size, least):
        found = found.union(docs.select("doc_id", "text").mapInArrow(releasing(find(items)), names))
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 3, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows that ``find_contamination`` reports, all columns kept."""
    schema, place, run = docs.schema, docs.columns.index("text"), _run_length(size, least)

    def drop(items) -> Callable:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, bool)
                kept[[t for t, *_ in _matches(items.value, batch.column(place), run, least)]] = False
                yield batch.filter(pa.array(kept))

        return clean

    for items in list(_blocks(docs, benchmark, size, least)):
        docs = docs.mapInArrow(releasing(drop(items)), schema)
    return docs


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """``find_contamination`` of the whole table ``documents`` by the table ``benchmark``."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
