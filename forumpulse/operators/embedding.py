"""Document vectors: the average of a document's word vectors.

A document's vector is the sum of the vectors of its tokens found in the
word-vector table, divided by the number of all its tokens, unknown ones
included. Documents without tokens, or without a known token, get zeros.
This is what MLlib's ``Word2VecModel.transform`` computes; the table form
here works from a vector table of any size, because only the vectors that a
group of documents needs are sent to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from forumpulse.operators.joins import VECTOR_BROADCAST_ROWS, join_lookup
from forumpulse.sources.tables import new_workspace

# A group of documents holds about so many tokens; a document's vector takes as much memory as some more.
TOKENS_PER_GROUP = 1_000_000
TOKENS_PER_VECTOR = 50
_STEP = 1 << 14  # tokens whose vectors are added up at a time


def embed(
    docs: DataFrame,
    vectors: DataFrame,
    keys: Sequence[str],
    words_col: str = "words",
    dim: int = 100,
    max_broadcast_rows: int = VECTOR_BROADCAST_ROWS,
) -> DataFrame:
    """One row per document key: the keys and ``embedding`` (array of ``dim`` doubles).

    ``docs`` must hold one row per key. Documents are dealt into groups of
    bounded size, and each group gets the vector of each of its words once,
    however many of its documents have the word. So what is shuffled is the
    tokens and a small share of vectors, not a vector for every token.
    """
    keys = list(keys)
    path = new_workspace(docs.sparkSession, "embed")
    docs.select(*keys, F.col(words_col).alias("_words")).write.parquet(path)
    docs = docs.sparkSession.read.parquet(path)
    size = docs.agg(F.sum(F.greatest(F.size("_words"), F.lit(0)) + TOKENS_PER_VECTOR)).first()[0] or 0
    groups = max(-(-size // TOKENS_PER_GROUP), docs.sparkSession.sparkContext.defaultParallelism)
    docs = docs.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    needed = docs.select(F.col("_group").alias("_needed_by"), F.explode("_words").alias("word")).distinct()
    found = join_lookup(needed, vectors.select("word", "vector"), "word", "inner", max_broadcast_rows)
    schema = StructType([*docs.select(*keys).schema, StructField("embedding", ArrayType(DoubleType()))])
    return docs.groupBy("_group").cogroup(found.groupBy("_needed_by")).applyInArrow(_averages(keys, dim), schema)


def _averages(keys: list[str], dim: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def averages(docs: pa.Table, vectors: pa.Table) -> pa.Table:
        known = vectors.column("word").combine_chunks().dictionary_encode()
        values = np.zeros((len(known.dictionary), dim))
        np.add.at(values, known.indices.to_numpy(), pc.list_flatten(vectors.column("vector")).to_numpy().reshape(-1, dim))

        words = docs.column("_words").combine_chunks()
        places = pc.index_in(words.flatten(), value_set=known.dictionary)
        owners = pc.list_parent_indices(words).filter(places.is_valid()).to_numpy()
        places = places.drop_null().to_numpy()
        total = np.zeros((len(words), dim))
        for at in range(0, len(places), _STEP):
            some = owners[at : at + _STEP]
            starts = np.flatnonzero(np.diff(some, prepend=-1))
            total[some[starts]] += np.add.reduceat(values[places[at : at + _STEP]], starts)
        total /= np.maximum(pc.fill_null(pc.list_value_length(words), 0).to_numpy(), 1)[:, None]
        embedding = pa.ListArray.from_arrays(np.arange(0, total.size + 1, dim, dtype=np.int32), total.ravel())
        return docs.select(keys).append_column("embedding", embedding)

    return averages
