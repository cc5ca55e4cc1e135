"""A Merkle manifest of a table: one root for all rows, and a proof for each row.

Rows are leaves, SHA-256 digests of their columns. The leaves of each group (a
language, say) form a tree in ascending order of their ids, and the roots of
these trees form another. ``FANOUT`` neighbouring nodes have one parent.

Every tree is cut into aligned blocks of leaves. Blocks learn the tree above them
by a butterfly exchange: in each round, a block trades the node it stands under
with one block below each neighbouring node, and each of them hashes the parent
itself. After the last round every block knows its whole path to the root, and
nothing has to be sent back down.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.llm.components import written

FANOUT = 8
BLOCK_LEVELS = 4  # levels of a tree inside a block: it has up to FANOUT ** BLOCK_LEVELS leaves
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<place:int,run:array<string>>>"
_PATH_TYPE = pa.list_(pa.struct([("place", pa.int32()), ("run", pa.list_(pa.string()))]))


def leaf_digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of ``values``, each as its UTF-8 length, ``:`` and text; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _blocks(leaves: DataFrame, levels: int) -> DataFrame:
    """``leaves`` (tree, id, leaf, seen) in order, cut into aligned blocks: tree, block, blocks, items."""
    keys = ["tree", F.col("id").asc_nulls_first(), "leaf", "row"]
    rows = leaves.withColumn("row", F.monotonically_increasing_id())  # spreads rows that are repeated very often
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("row").withColumn("at", F.monotonically_increasing_id())
    rows = written(rows.withColumn("part", F.shiftright("at", 33)), "merkle_leaves")
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    every = Window.partitionBy("tree")
    before = every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    size = FANOUT**levels
    parts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.ceil(F.sum("n").over(every) / size).alias("blocks"))
    rows = rows.join(parts, ["tree", "part"]).withColumn("at", F.col("at") + F.col("shift"))
    items = F.sort_array(F.collect_list(F.struct("at", "id", "leaf", "seen"))).alias("items")
    return rows.groupBy("tree", F.floor(F.col("at") / size).alias("block"), "blocks").agg(items)


def _nodes(leaves: list[str], levels: int | None) -> list[list[str]]:
    """The leaves and the nodes above them: ``levels`` levels, or up to a single node if None."""
    out = [leaves]
    while len(out) <= levels if levels is not None else len(out[-1]) > 1:
        low = out[-1]
        out.append([sha256("".join(low[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(low), FANOUT)])
    return out


def _tops(levels: int):
    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree, block, blocks, items = batch.columns
            found = [_nodes([x["leaf"] for x in row.as_py()], levels if n.as_py() > 1 else None)[-1][0] for row, n in zip(items, blocks)]
            yield pa.RecordBatch.from_arrays([tree, block, blocks, pa.array(found, pa.string())], names=["tree", "block", "blocks", "node"])

    return tops


def exchange(tops: DataFrame, most: int) -> DataFrame:
    """The butterfly exchange over ``tops`` (tree, block, blocks, node), with up to ``most`` blocks in a tree.

    Returns tree, block, root and path: for each level above the block, the
    nodes that share a parent and the own place among them. Where the last node
    of a level has fewer blocks below it than others, these serve more partners.
    """
    rows = tops.withColumn("path", F.array().cast(_PATH))
    span = 1  # blocks below a node of this round
    while span < most:
        own = F.floor(F.col("block") / span)
        below = F.least(F.lit(span), F.col("blocks") - own * span)
        rows = rows.withColumns({"own": own, "slot": F.col("block") % span, "open": F.col("blocks") > span})
        partners = F.when(F.col("open"), F.sequence(F.col("slot"), F.lit(span - 1).cast("long"), below)).otherwise(F.array("slot"))
        group = Window.partitionBy("tree", F.floor(F.col("own") / FANOUT), "partner")
        met = rows.withColumn("partner", F.explode(partners)).withColumn("met", F.sort_array(F.collect_list(F.struct("own", "node")).over(group)))
        run = F.col("met.node")
        step = F.array(F.struct((F.col("own") % FANOUT).cast("int").alias("place"), run.alias("run")))
        rows = met.where("partner = slot").select(
            "tree", "block", "blocks",
            F.when(F.col("open"), F.sha2(F.array_join(run, ""), 256)).otherwise(F.col("node")).alias("node"),
            F.when(F.col("open"), F.concat("path", step)).otherwise(F.col("path")).alias("path"),
        )
        span *= FANOUT
    return rows.select("tree", "block", F.col("node").alias("root"), "path")


def _trees(leaves: DataFrame, levels: int) -> DataFrame:
    """Blocks of all trees over ``leaves`` with their paths: tree, block, blocks, items, root, path."""
    blocks = written(_blocks(leaves, levels), "merkle_blocks")
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    tops = written(blocks.select("tree", "block", "blocks", "items").mapInArrow(_tops(levels), "tree string, block long, blocks long, node string"), "merkle_tops")
    return blocks.join(exchange(tops, most), ["tree", "block"])


def _steps(nodes: list[list[str]], at: int) -> list[dict]:
    """The path of leaf ``at`` through the levels of its block."""
    out = []
    for level in nodes[:-1]:
        low = at // FANOUT * FANOUT
        out.append({"place": at - low, "run": level[low : low + FANOUT]})
        at //= FANOUT
    return out


def _paths(levels: int):
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                nodes = _nodes([x["leaf"] for x in row["items"]], levels if row["blocks"] > 1 else None)
                found = [_steps(nodes, i) + row["path"] for i in range(len(row["items"]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["id"] for x in row["items"]], pa.string()), pa.array([row["root"]] * len(found)), pa.array(found, _PATH_TYPE)], names=["tree", "top", "above"]
                )

    return paths


def manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, by: str = "lang", key: str = "doc_id", copy: str | None = None, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``docs``: one row for each block of a tree, with all that proves its rows.

    Rows are hashed by ``columns``; there is a tree for each value of ``by``, null
    first, ordered by ``key``. Rows that share a key are ordered by their
    digests, and repeated rows keep a leaf each. ``copy`` may name a struct column with
    the same ``columns``: the row as it was received elsewhere, which
    ``check_copies`` then compares with the proof. Other columns are ignored. An
    empty table has an empty manifest.

    Returns tree, block, blocks, items (at, id, leaf, seen: the digest of the copy
    where it differs), root and path of the tree, and top and above: the root of
    all trees and the tree's path to it.
    """
    leaf = leaf_digest(*[F.col(f"`{c}`") for c in columns])
    seen = leaf_digest(*[F.col(f"`{copy}`").getField(c) for c in columns]) if copy else F.lit(None).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{by}`").cast("string")), F.lit("-"))  # keeps the order, and null first
    leaves = docs.select(tree.alias("tree"), F.col(f"`{key}`").alias("id"), leaf.alias("leaf"), seen.alias("seen"))
    trees = written(_trees(leaves.withColumn("seen", F.when(F.col("seen") != F.col("leaf"), F.col("seen"))), levels), "merkle_trees")
    roots = trees.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("leaf"), F.lit(None).cast("string").alias("seen"))
    above = _trees(roots, levels).select("items", "blocks", "root", "path").mapInArrow(_paths(levels), f"tree string, top string, above {_PATH}")
    return trees.join(above, "tree")


def fold(digest: str, path: list[dict]) -> str:
    """The root that ``digest`` leads to along ``path``."""
    for step in path:
        run = step["run"]
        digest = sha256("".join([*run[: step["place"]], digest, *run[step["place"] + 1 :]]).encode()).hexdigest()
    return digest


def _check(levels: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                items, above = row["items"], row["path"] + row["above"]
                nodes = _nodes([x["leaf"] for x in items], levels if row["blocks"] > 1 else None)
                proofs, folded = [], []
                upper = "".join(d for s in above for i, d in enumerate(s["run"]) if i != s["place"])
                for i, item in enumerate(items):
                    steps = _steps(nodes, i)
                    own = "".join(d for s in steps for j, d in enumerate(s["run"]) if j != s["place"])
                    proofs.append(sha256((own + upper).encode()).hexdigest())
                    folded.append(fold(item["seen"] or item["leaf"], steps + above))
                n = len(items)
                values = [[x["id"] for x in items], [x["leaf"] for x in items], [row["root"]] * n, [row["top"]] * n, proofs, folded, [f == row["top"] for f in folded]]
                kinds = [batch.schema.field("items").type.value_type.field("id").type, *[pa.string()] * 5, pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds)], names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return check


def check_copies(found: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check each row's copy, or else the row itself, against a ``manifest`` made with the same ``levels``.

    Returns doc_id, leaf, subroot, root, proof_sha256 (the digest of all nodes
    of its proof, from the leaf upwards), folded_root (where the copy leads to
    along that proof) and verified: whether this is the root.
    """
    kind = found.schema["items"].dataType.elementType["id"].dataType.simpleString()
    schema = f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return found.select("items", "blocks", "root", "path", "top", "above").mapInArrow(_check(levels), schema)
