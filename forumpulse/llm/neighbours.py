"""Finds approximate nearest neighbours with a forest of random-projection trees.

Trees are built on a bounded sample of the vectors and split it by the plane
between two random members. Every vector is then filed under its leaf of each
tree. A query goes through all trees with one priority queue: whichever tree has
the branch that the query is closest to goes next. The vectors of the leaves it
reaches are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumpulse.llm.components import written
from forumpulse.sources.tables import read_table

SAMPLE = 20_000
TREES = 12
LEAF = 16
SEARCHED = 0.7
LEAST_SEARCHED = 200  # vectors for each neighbour wanted, which small tables need
BLOCK = 1024
_SLICE = 512


@dataclass
class Forest:
    """Nodes of all trees. ``child[i]`` are node i's sides; leaves have none and hold ``size`` vectors of the sample."""

    roots: list[int]
    normal: np.ndarray
    offset: np.ndarray
    child: np.ndarray
    size: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        at = np.tile(np.array(self.roots)[:, None], len(vectors))
        for own in at:  # tree by tree, so that the vectors stay in the processor's cache
            row = np.arange(len(vectors))
            while len(row := row[self.child[own[row], 0] >= 0]):
                node = own[row]
                some = vectors if len(row) == len(vectors) else vectors[row]
                side = np.einsum("ij,ij->i", some, self.normal[node]) > self.offset[node]
                own[row] = self.child[node, side.astype(int)]
        return at.T

    def search(self, vectors: np.ndarray, wanted: int) -> Iterator[list[int]]:
        """For each vector, the leaves near it, nearest first, until they hold ``wanted`` vectors of the sample."""
        # Python reads single items from lists much faster than from arrays.
        normal, offset, child, size = list(self.normal), self.offset.tolist(), self.child.tolist(), self.size.tolist()
        for vector in vectors:
            queue, found, n = [(0.0, root) for root in self.roots], [], 0
            while queue and n < wanted:
                far, node = heapq.heappop(queue)
                while child[node][0] >= 0:
                    margin = float(vector.dot(normal[node])) - offset[node]
                    near = margin > 0
                    heapq.heappush(queue, (max(far, abs(margin)), child[node][not near]))
                    node = child[node][near]
                found.append(node)
                n += size[node]
            yield found


def grow(sample: np.ndarray, trees: int = TREES, leaf: int = LEAF, seed: int = 1) -> Forest:
    """Build ``trees`` trees over ``sample``, whose leaves hold up to ``leaf`` of its vectors."""
    rng = np.random.default_rng(seed)
    normal, offset, child, size = [], [], [], []

    def node(rows: np.ndarray) -> int:
        at = len(child)
        normal.append(np.zeros(sample.shape[1]))
        offset.append(0.0)
        child.append([-1, -1])
        size.append(max(1, len(rows)))
        for _ in range(8 if len(rows) > leaf else 0):
            a, b = sample[rng.choice(rows, 2, replace=False)]
            across = a - b
            length = np.linalg.norm(across)
            if length:
                across = across / length
                far = sample[rows] @ across
                middle = float(np.median(far))
                right = far > middle
                if right.any():
                    normal[at], offset[at] = across, middle
                    child[at] = [node(rows[~right]), node(rows[right])]
                    break
        return at

    roots = [node(np.arange(len(sample))) for _ in range(trees)]
    return Forest(roots, np.array(normal), np.array(offset), np.array(child), np.array(size))


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _candidates(vectors: np.ndarray, asked: np.ndarray, reached: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(vector, query) of the ``reached`` pairs that can be among the query's ``k`` nearest of ``vectors``.

    One matrix product gives all squared distances, but rounded; pairs stay
    unless they are further than the k-th by more than rounding explains.
    """
    if len(vectors) <= k:
        return np.nonzero(reached)
    own, other = (vectors**2).sum(1), (asked**2).sum(1)
    far = own[:, None] + other - 2 * (vectors @ asked.T)
    slack = 1e-9 * (own.max() + other) + np.finfo(float).tiny
    limit = np.partition(np.where(reached, far, np.inf).T, k - 1)[:, k - 1] + slack
    return np.nonzero(reached & ~(far > limit))  # keeps pairs whose squares overflow


def _search(forest, wanted: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = list(forest.value.search(_vectors(batch.column(1)), wanted))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], names=["id", "embedding", "leaves"])

    return search


def _rank(forest, queries, k: int) -> Callable:
    """For each query, the ``k`` nearest of a task's vectors among those that share a leaf with it."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked, leaves = queries.value
        reached = np.zeros((len(forest.value.child), len(ids)), bool)
        for q, own in enumerate(leaves):
            reached[own, q] = True
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]  # query, vector, distance, key
        for batch in batches:
            names, vectors, keys = batch.column(0).to_numpy(), _vectors(batch.column(1)), batch.column(2).to_numpy()
            for at in range(0, len(vectors), _SLICE):
                some = vectors[at : at + _SLICE]
                row, query = _candidates(some, asked, np.logical_or.reduce([reached[x] for x in forest.value.leaves(some).T]), k)
                far = np.concatenate([np.sqrt(((some[row[i : i + 65536]] - asked[query[i : i + 65536]]) ** 2).sum(1)) for i in range(0, len(row), 65536)] or [np.zeros(0)])
                best = [np.concatenate(pair) for pair in zip(best, (query, names[at + row], far, keys[at + row]))]
                order = np.lexsort((best[1], best[2], best[0]))
                best = [x[order] for x in best]
                kept = np.arange(len(order)) - np.searchsorted(best[0], best[0]) < k
                best = [x[kept] for x in best]
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2]), pa.array(best[3])], names=["query_id", "id", "score", "key"])

    return rank


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, searched: float = SEARCHED) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` (both ``vec_id``, ``embedding``), by Euclidean distance.

    Returns query_id, rank, vec_id and score, the distance in double precision;
    equal distances go by ``vec_id``. A query doesn't find rows with its own
    ``vec_id``. Vectors that are null, all zero, or hold null or non-finite
    numbers take no part, nor do those without a ``vec_id`` or of another
    length than most. A query searches leaves until they hold ``searched`` times
    as many vectors as the sample, counted in every tree, and ``LEAST_SEARCHED`` for
    each neighbour; more finds more. Queries
    meet the vectors in blocks of about ``BLOCK``. Equal vectors are searched once, whatever their number.
    """
    usable = F.col("vec_id").isNotNull() & F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)")
    double = F.col("embedding").cast("array<double>").alias("embedding")
    rows = vectors.select("vec_id", double).where(usable)
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    names = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], names)
    same = F.size("embedding") == length["n"]

    # Of equal vectors, only the k + 1 smallest ids can be among the nearest.
    first = Window.partitionBy("embedding").orderBy("vec_id")
    rows = rows.where(same).withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    rows = rows.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids"))
    rows = written(rows.select(F.col("vec_ids")[0].alias("id"), "embedding", F.xxhash64("embedding").alias("key"), "vec_ids"), "vectors")
    asked = queries.select("vec_id", double).where(usable & same).distinct().withColumnRenamed("vec_id", "id")
    asked = written(asked, "vector_queries")

    sample = rows.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE).toPandas()["embedding"]
    forest = vectors.sparkSession.sparkContext.broadcast(grow(np.stack(sample)))
    wanted = max(round(searched * len(sample)), LEAST_SEARCHED * k)
    asked = written(asked.repartition("id").mapInArrow(_search(forest, wanted), "id long, embedding array<double>, leaves array<int>"), "vector_leaves")
    blocks = asked.count() // BLOCK + 1
    scored = vectors.sparkSession.createDataFrame([], "query_id long, id long, score double, key long")
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        if len(some):
            some = vectors.sparkSession.sparkContext.broadcast((some["id"].to_numpy(), np.stack(some["embedding"]), some["leaves"].tolist()))
            scored = scored.union(rows.select("id", "embedding", "key").mapInArrow(_rank(forest, some, k + 1), scored.schema))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1).join(rows.select("id", "key", "vec_ids"), ["id", "key"])
    best = best.select("query_id", "score", F.explode("vec_ids").alias("vec_id")).where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """Neighbours of each vector in ``embeddings`` whose id is divisible by ``every``, among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
