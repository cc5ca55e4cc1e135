"""Token ids of documents in Re-Pair compressed files that decode from any position.

Documents are tokenised in document order and packed into shards of about
``shard_tokens`` ids. In each shard, frequent pairs of neighbouring ids are
replaced by new symbols again and again (Re-Pair). A shard is one Parquet row:

* ``part``, ``shard``: its place in document order,
* ``first``, ``n_tokens``: ids before it in its part, and its own ids,
* ``doc_ids``, ``doc_tokens``: its documents and how many ids each has,
* ``rules``: pairs of unsigned 32-bit symbols; rule ``i`` is symbol ``base + i``,
* ``lengths``: how many ids each rule stands for (unsigned 32 bits),
* ``symbols``: the compressed ids, unsigned 16 or 32 bits as ``width`` says.

The lengths tell where any id lies without decoding what comes before it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumpulse.llm.memory import release, releasing
from forumpulse.llm.word_hashes import slices
from forumpulse.sources.tables import new_workspace, read_table

SHARD_TOKENS = 1 << 20
MIN_COUNT = 32
SHARD_SCHEMA = (
    "part int, shard int, first long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "base long, rules binary, lengths binary, width int, symbols binary"
)
_SLICE = 8 << 20
_JOINED = 100
_TEXTS = 200
_COUNTER_BITS = 18

# Bytes that may follow a space at which a text is cut: printable ASCII, or the
# first byte of a character that is surely no white space.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
_SOLID[0xC3:0xE0] = True
# A text is also cut between a letter and one of these signs. Contractions and
# special tokens hold none of them.
_LETTER = np.zeros(256, bool)
_LETTER[0x61:0x7B] = True
_POINT = np.zeros(256, bool)
_POINT[list(b",.;:!?*&%#$")] = True


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct chunk of a slice of texts once.

    Byte-level BPE never merges across a space that starts a word, nor from a
    letter to a punctuation mark, so a text's ids are those of its chunks, one
    after the other. Chunks that start with a space go to the tokenizer joined,
    and the bytes of its tokens tell where each chunk ends.
    """

    def __init__(self, path: str):
        # A task has one core; threads of its own would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Each byte is one character of a token's name; special tokens are named by their text.
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(names.values()) + 1, np.int64)
        self.sizes[list(names.values())] = list(map(len, names))

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, bounds) for runs of texts; text ``i`` of a run has ``ids[bounds[i]:bounds[i + 1]]``."""
        for _, data, offsets in slices(column, _SLICE):
            yield self._slice(data, offsets)
            release()

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = np.zeros(len(data) + 1, bool)
        cut[: len(data) - 1] = (data[:-1] == 0x20) & _SOLID[data[1:]]
        cut[1 : len(data)] |= _LETTER[data[:-1]] & _POINT[data[1:]]
        cut[offsets] = True
        cut[-1] = False
        at = np.flatnonzero(cut)
        texts = np.searchsorted(at, offsets)
        coded = _strings(pa.large_string(), np.append(at, len(data)), data).dictionary_encode()
        del cut, at
        ids, place = self._ids(coded.dictionary)
        chunks = ids.take(pa.array(place.astype(np.int32)[coded.indices.to_numpy()]))
        ends, flat = _parts(chunks)
        return flat.view(np.uint32), ends[texts] // 4

    def _ids(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Ids of distinct chunks as bytes, and the place of each chunk among them."""
        ends, data = _parts(chunks)
        spaced = data[ends[:-1]] == 0x20
        ends, data = _parts(chunks.filter(pa.array(spaced)))
        joined = self._encode([data[ends[k] : ends[min(k + _JOINED, len(ends) - 1)]].tobytes().decode() for k in range(0, len(ends) - 1, _JOINED)])
        alone = self._encode(chunks.filter(pa.array(~spaced)).to_pylist())
        ids = np.concatenate([np.zeros(0, np.uint32), *joined, *alone])
        first = sum(map(len, joined))
        cuts = np.searchsorted(np.cumsum(self.sizes[ids[:first]]), ends[1:]) + 1
        bounds = np.concatenate([[0], cuts, first + np.cumsum([len(a) for a in alone], dtype=np.int64)])
        place = np.where(spaced, np.cumsum(spaced), len(cuts) + np.cumsum(~spaced)) - 1
        return _strings(pa.large_binary(), 4 * bounds, ids), place

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        # The tokenizer keeps far more than the ids of each token, so it gets few texts at a time.
        some = (texts[k : k + _TEXTS] for k in range(0, len(texts), _TEXTS))
        return [np.array(e.ids, np.uint32) for t in some for e in self.tokenizer.encode_batch_fast(t, add_special_tokens=False)]


def _strings(kind: pa.DataType, bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def _parts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds and bytes of an array of large strings that starts where its buffers do."""
    _, bounds, data = strings.buffers()
    bounds = np.frombuffer(bounds, np.int64)[: len(strings) + 1] if len(strings) else np.zeros(1, np.int64)
    return bounds, np.frombuffer(data, np.uint8)[: bounds[-1]] if bounds[-1] else np.zeros(0, np.uint8)


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker process, since reading its vocabulary takes a while."""
    return Encoder(path)


def compress(ids: np.ndarray, base: int, min_count: int = MIN_COUNT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, rules, lengths): ``ids`` with its frequent pairs replaced by symbols from ``base`` on.

    Each pass counts all neighbouring pairs, takes those about as frequent as
    the most frequent one, and replaces their occurrences from left to right.
    It ends when no pair occurs ``min_count`` times. All ids are below ``base``.
    """
    s, rules, lengths = ids.astype(np.uint32), [], [np.ones(0, np.int64)]
    size = np.ones(base, np.int64)
    least = None
    while len(s) > 1:
        # Pairs that share a counter only add candidates, which are then counted exactly.
        slot = (s[:-1] * np.uint32(0x9E3779B1) + s[1:] * np.uint32(0x85EBCA77)) >> np.uint32(32 - _COUNTER_BITS)
        counts = np.bincount(slot, minlength=1 << _COUNTER_BITS)
        top = counts.max()
        if top < min_count:
            break
        least = max(min_count, min(top, least or top) // 4)
        at = np.flatnonzero((counts >= least)[slot])
        pairs, which, n = np.unique(s[at].astype(np.int64) << 32 | s[at + 1], return_inverse=True, return_counts=True)
        kept = (n >= least)[which]
        at, which = at[kept], which[kept]
        if len(at):
            new = np.concatenate([[True], np.diff(at) > 1])  # of overlapping pairs, every other one stays
            run = np.flatnonzero(new)
            odd = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) & 1
            at, which = at[odd == 0], which[odd == 0]
            used, which = np.unique(which, return_inverse=True)
            left, right = pairs[used] >> 32, pairs[used] & 0xFFFFFFFF
            s[at] = len(size) + which
            s = np.delete(s, at + 1)
            rules.append(np.stack([left, right], 1))
            lengths.append(size[left] + size[right])
            size = np.concatenate([size, lengths[-1]])
        elif least == min_count:
            break
    return s, np.concatenate(rules) if rules else np.zeros((0, 2), np.int64), np.concatenate(lengths)


def expand(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (long := symbols >= base).any():
        ends = np.cumsum(long + 1)
        out = np.repeat(symbols, long + 1)
        pair = rules[symbols[long] - base]
        out[ends[long] - 2], out[ends[long] - 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def decode(row: dict, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard; only the symbols that cover them are expanded."""
    symbols = np.frombuffer(row["symbols"], f"<u{row['width']}").astype(np.int64)
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2).astype(np.int64)
    stop = row["n_tokens"] if stop is None else stop
    if start or stop < row["n_tokens"]:
        sizes = np.ones(len(symbols), np.int64)
        long = symbols >= row["base"]
        sizes[long] = np.frombuffer(row["lengths"], "<u4")[symbols[long] - row["base"]]
        ends = np.cumsum(sizes)
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = start - (ends[a - 1] if a else 0)
        return expand(symbols[a:b], row["base"], rules)[skipped : skipped + stop - start]
    return expand(symbols, row["base"], rules)


def _pack(tokenizer: str, end_id: int, shard_tokens: int, min_count: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        base = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        part, shard, first = TaskContext.get().partitionId(), 0, 0
        held, names, sizes, n = [], [], [], 0

        def row() -> pa.RecordBatch:
            symbols, rules, lengths = compress(np.concatenate(held), base, min_count)
            width = 2 if base + len(rules) <= 1 << 16 else 4
            out = [part, shard, first, n, names, sizes, base, rules.astype("<u4").tobytes(), lengths.astype("<u4").tobytes(), width, symbols.astype(f"<u{width}").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(out, _SHARD_TYPES)], names=_SHARD_NAMES)

        for batch in batches:
            doc_ids, at = batch.column(0).to_pylist(), 0
            for ids, bounds in encoder.encode(batch.column(1)):
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                a = 0
                while a < len(bounds) - 1:
                    b = min(len(bounds) - 1, max(a + 1, int(np.searchsorted(bounds, bounds[a] + shard_tokens - n, "right")) - 1))
                    held.append(ids[bounds[a] : bounds[b]])
                    names += doc_ids[at + a : at + b]
                    sizes += np.diff(bounds[a : b + 1]).tolist()
                    n += int(bounds[b] - bounds[a])
                    a = b
                    if n >= shard_tokens or a < len(bounds) - 1:
                        yield row()
                        first, shard = first + n, shard + 1
                        held, names, sizes, n = [], [], [], 0
                at += len(bounds) - 1
        if names:
            yield row()

    return pack


_SHARD_NAMES = [c.split()[0] for c in SHARD_SCHEMA.split(", ")]
_SHARD_TYPES = [{"int": pa.int32(), "long": pa.int64(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary()}[c.split()[1]] for c in SHARD_SCHEMA.split(", ")]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, shard_tokens: int = SHARD_TOKENS, min_count: int = MIN_COUNT
) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) and write its shards to ``path`` in ascending ``doc_id`` order.

    Every document ends with ``end_id``; a null text has that id alone. Null
    ids come first; rows that share an id follow each other and keep their own
    entries. Other columns are ignored. An empty table gives an empty folder of
    shards.
    """
    parts = max(1, docs.rdd.getNumPartitions())
    keys = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (
        docs.select("doc_id", "text")
        .repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(releasing(_pack(tokenizer, end_id, shard_tokens, min_count)), SHARD_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Shards under ``path`` with ``start``, the number of ids in all shards before."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # parts has one row for each task that wrote
    return shards.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("first")).drop("before")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode(row).astype("<u4")
            sizes = np.array(row["doc_tokens"], np.int64)
            ends = np.cumsum(sizes)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes), pa.array(crc, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode all shards under ``path``: each document's first position, length and checksum of its ids."""
    return read_token_files(spark, path).mapInArrow(releasing(_digests), "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and read back what they hold."""
    path = new_workspace(docs.sparkSession, "token_files")
    write_token_files(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_digests(docs.sparkSession, path)


def documents_as_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``tokenize_documents`` for the whole table ``documents``."""
    return tokenize_documents(read_table(spark, folder, "documents"))
