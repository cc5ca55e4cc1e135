"""Mixes documents of several sources into shuffled output shards at target weights.

Sizes are counted in words. Every source gets a target; its documents, in a
random but repeatable order, are taken from the start as often as it takes to
reach that. What a source gives is cut into blocks of ``block_words`` words. A
splitting tree deals the blocks: each node divides its blocks between two halves
of its shards, and how many of each source go left follows the multivariate
hypergeometric distribution, as if all blocks had been shuffled. A shard then
holds the next blocks of each source that no other shard has, shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumpulse.llm.components import written
from forumpulse.sources.tables import read_table

BLOCK_WORDS = 20_000
SHARD_WORDS = 4_000_000
MOST = 3  # times a document may be taken
_CHUNK = 4096


def _key(docs: DataFrame) -> Column:
    """Equal for equal documents, and random enough to order them by."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c in ("doc_id", "text", "source")])


def _with(rows: DataFrame, more: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with the other columns of ``more``, joined on ``keys``; null keys match."""
    more = more.select([F.col(c).alias(f"_{c}" if c in keys else c) for c in more.columns])
    match = reduce(and_, (rows[k].eqNullSafe(more[f"_{k}"]) for k in keys))
    return rows.join(more, match, how).drop(*(f"_{k}" for k in keys))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """(source, source_size, target) for ``sizes`` (source, source_size).

    Sources in ascending order, null last, have ``weights`` in turn and share the
    sum of all sizes by them. None gets more than ``MOST`` times its size; what
    is left over goes to the others by weight.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(place) - 1, F.lit(len(weights))).cast("int") + 1))
    # Sources that stop at their limit are those with the smallest limit a weight.
    rows = rows.withColumn("most", F.col("source_size") * float(MOST))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, every = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    total = F.sum("source_size").over(every)
    rows = rows.withColumn("level", (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    return rows.select("source", "source_size", F.least("most", F.max("level").over(every) * F.col("weight")).alias("target"))


def _draw(population: str, marked: str, n: str, chance: str) -> str:
    """SQL for a hypergeometric draw: how many of ``marked`` are among ``n`` of ``population``.

    ``chance``, from 0 to 1, is looked up in the distribution within nine
    standard deviations of the mean, where all but a part in 10**15 lies.
    """
    mean = f"({n} * {marked} / greatest({population}, 1L))"
    spread = f"(9 * sqrt({mean} * (1 - {marked} / greatest({population}, 1L))) + 9)"
    low = f"greatest(0L, {n} - ({population} - {marked}), cast({mean} - {spread} as bigint))"
    high = f"least({marked}, {n}, cast({mean} + {spread} as bigint))"
    ratio = f"(cast({marked} - x as double) * ({n} - x) / (cast(x + 1 as double) * ({population} - {marked} - {n} + x + 1)))"
    total = f"aggregate(sequence(r.low, r.high), named_struct('w', 1D, 'sum', 0D), (z, x) -> named_struct('w', z.w * {ratio}, 'sum', z.sum + z.w), z -> z.sum)"
    found = (
        f"aggregate(sequence(r.low, r.high), named_struct('w', 1D, 'sum', 0D, 'at', r.low), "
        f"(z, x) -> named_struct('w', z.w * {ratio}, 'sum', z.sum + z.w, 'at', if(z.sum + z.w < {chance} * total, x + 1, z.at)), z -> least(z.at, r.high))"
    )
    return f"transform(transform(array(named_struct('low', {low}, 'high', {high})), r -> named_struct('r', r, 'total', {total})), t -> transform(array(t.r), r -> transform(array(t.total), total -> {found})[0])[0])[0]"


def deal_blocks(quotas: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """(source, shard, first, blocks): which of its blocks each source gives to each shard.

    ``quotas`` has ``source`` and ``blocks``, its number of blocks. All of them
    are dealt, and shards differ by a few blocks at most.
    """
    source = F.struct(F.col("source"), F.col("blocks").cast("long").alias("blocks"))
    node = quotas.agg(F.sort_array(F.collect_list(source)).alias("quotas")).select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas")
    drawn = _draw("s.population", "q.blocks", "s.n", f"((xxhash64({seed}, low, high, q.source) & 4503599627370495) / 4503599627370496D)")
    left = (
        "aggregate(quotas, named_struct('population', total, 'n', total * (middle - low) div (high - low), 'left', cast(array() as array<bigint>)), "
        f"(s, q) -> transform(array({drawn}), d -> named_struct('population', s.population - q.blocks, 'n', s.n - d, 'left', concat(s.left, array(d))))[0], s -> s.left)"
    )
    part = "transform(quotas, (q, i) -> named_struct('source', q.source, 'blocks', {}))"
    for _ in range((shards - 1).bit_length()):
        node = node.withColumns({"middle": F.expr("(low + high) div 2").cast("int"), "total": F.expr("aggregate(quotas, 0L, (s, q) -> s + q.blocks)")})
        halves = (
            f"if(high - low = 1, array(named_struct('low', low, 'high', high, 'quotas', quotas)), transform(array({left}), l -> "
            f"array(named_struct('low', low, 'high', middle, 'quotas', {part.format('l[i]')}), named_struct('low', middle, 'high', high, 'quotas', {part.format('q.blocks - l[i]')})))[0])"
        )
        node = node.selectExpr(f"inline({halves})")
    rows = node.selectExpr("low as shard", "inline(quotas)")
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("source", "shard", F.coalesce(F.sum("blocks").over(before), F.lit(0)).alias("first"), "blocks").where("blocks > 0")


def _chunk() -> Column:
    """Which of its source's ``chunks`` a document with this ``key`` belongs to."""
    return F.floor((F.shiftrightunsigned("key", 33) * F.col("chunks")) / F.lit(1 << 31))


def _take(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """Each distinct document with how often it is taken, and each of these copies with its block and shard."""
    word = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = docs.select(_key(docs).alias("key"), "doc_id", "source", word.alias("size")).groupBy("key", "doc_id", "source", "size").agg(F.count("*").alias("n"))
    rows = written(rows, "mix_sizes")
    targets = written(source_targets(rows.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))), "mix_targets")
    chunks = rows.groupBy("source").agg(F.ceil(F.count("*") / _CHUNK).alias("chunks"))
    rows = _with(rows, chunks, ["source"])
    rows = rows.withColumn("chunk", _chunk())

    # Words before each document in its source's order: those of earlier chunks, and those within its own.
    words = F.col("size") * F.col("n")
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source", "chunk").agg(F.sum(words).alias("words")).select("source", "chunk", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "chunk").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum(words).over(within), F.lit(0)))
    rows = _with(rows, offsets, ["source", "chunk"]).withColumn("before", F.col("before") + F.col("offset"))

    rows = _with(rows, targets, ["source"]).drop("offset")
    full = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    # A row is taken once more if the rest of the target reaches its middle.
    rest = F.col("target") - full * F.col("source_size") - F.col("before")
    more = F.when(F.col("size") == 0, F.when(rest > 0, F.col("n")).otherwise(0)).otherwise(F.least("n", F.greatest(F.lit(0), F.ceil(rest / F.greatest("size", F.lit(1)) - 0.5))))
    rows = rows.withColumn("more", more).withColumn("share", F.when(F.col("more") > 0, F.col("more") / F.col("n")).otherwise(1.0))
    rows = rows.withColumn("copies", F.least(F.lit(MOST), full + (F.col("more") > 0).cast("int")).cast("int"))
    rows = written(rows, "mix_rows")

    block = F.floor((F.col("copy") * F.col("source_size") + F.col("before")) / block_words)
    copies = rows.where("copies > 0").select("key", "doc_id", "source", "chunk", "before", "source_size", "copies", "share", F.explode(F.expr("sequence(0, copies - 1)")).alias("copy")).withColumn("block", block)
    quotas = copies.groupBy("source").agg((F.max("block") + 1).alias("blocks"))
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    dealt = written(deal_blocks(quotas, max(1, round(total / shard_words))), "mix_blocks")
    dealt = dealt.select("source", "shard", F.explode(F.expr("sequence(first, first + blocks - 1)")).alias("block"))
    return rows, _with(copies, dealt, ["source", "block"])


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), **sizes: int) -> DataFrame:
    """What the mix takes of each distinct document of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns key, doc_id, source, size, source_size, target, shards (one
    output shard for each time the document is taken) and share. Null texts have no words
    and are taken as often as their source is used up. Where a source's target
    falls among repeated rows, only a ``share`` of them is taken the last time;
    it is 1 for all others. Null sources are one source.
    """
    rows, copies = _take(docs, weights, **sizes)
    shards = copies.groupBy("key", "doc_id").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    rows = _with(rows, shards, ["key", "doc_id"], "left")
    return rows.select("key", "doc_id", "source", "size", "source_size", "target", F.coalesce("shards", F.array().cast("array<int>")).alias("shards"), "share")


def _chance() -> Column:
    """A number from 0 to 1 for each row, spread evenly over rows that follow each other."""
    return F.pmod(F.pmod(F.monotonically_increasing_id(), F.lit(1 << 31)) * 1327217885, F.lit(1 << 31)) / float(1 << 31)


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), **sizes: int) -> DataFrame:
    """``docs`` as the mix takes them: a partition holds whole shards, each in random order. All columns are kept.

    A block is a run of documents that follow each other in their source's order.
    All tasks get the first and last document of each block, about one row for
    ``block_words`` words, so texts are shuffled once, to their shards.
    """
    rows, copies = _take(docs, weights, **sizes)
    place = F.struct("key", "doc_id")
    # Only the last document that a source gives can have a share below 1.
    share = F.when(F.col("copy") == F.col("copies") - 1, F.col("share")).otherwise(1.0)
    runs = copies.groupBy("source", "chunk", "copy", "block", "shard").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.min(share).alias("share"))
    chunks = rows.select("source", "chunks").distinct()
    taken = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), _key(docs).alias("key"), "doc_id", "source", _chance().alias("chance"))
    taken = _with(taken, F.broadcast(chunks), ["source"]).withColumn("chunk", _chunk())
    taken = _with(taken, F.broadcast(runs), ["source", "chunk"]).where((place >= F.col("first")) & ((place < F.col("last")) | (place == F.col("last")) & (F.col("chance") < F.col("share"))))
    return taken.select("_doc", "key", "copy", "shard").repartition("shard").sortWithinPartitions("shard", F.xxhash64("key", "copy")).select("_doc.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each row of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    found = _with(docs.select(_key(docs).alias("key"), "doc_id", _chance().alias("chance")), plan_mix(docs).drop("source"), ["key", "doc_id"])
    times = F.size("shards") - ((F.size("shards") > 0) & (F.col("chance") >= F.col("share"))).cast("int")
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), "shards")
