"""Finds licence phrases and notices in texts by diagonal voting.

A text and a template that share words do so along a diagonal: the place in the
text minus the place in the template stays the same. All rolling word n-grams of
all texts are joined with those of the templates, and each match votes for its
diagonal. Words that were added or left out move the rest to a neighbouring
diagonal, so neighbours are merged. A span counts once enough of the template's
words lie on it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumpulse.llm.components import written
from forumpulse.llm.license_notices import NOTICES, PHRASES
from forumpulse.llm.word_hashes import grams, words
from forumpulse.sources.tables import read_table

PHRASE_GRAM, NOTICE_GRAM = 2, 4  # words in an n-gram
LEAST = 0.7  # share of a notice's words that a span must hold
SHIFT = 3  # words added or left out between merged diagonals
MOST_GRAMS = 1 << 20  # template n-grams that are sent to all tasks; more are joined by a shuffle

# Words are made of letters, digits and all characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[0x30:0x3A] = _BETWEEN[0x41:0x5B] = _BETWEEN[0x61:0x7B] = _BETWEEN[0x80:] = False

_TEMPLATE = "gram long, template string, label string, words int, size int, whole boolean, position int"


def template_grams(phrases: Mapping[str, str], notices: Mapping[str, str]) -> list[tuple]:
    """A row for each n-gram of the templates. Phrases have two words or more, notices four or more."""
    rows = []
    for whole, size, templates in ((True, PHRASE_GRAM, {p: (p, label) for p, label in phrases.items()}), (False, NOTICE_GRAM, {n: (t, n) for n, t in notices.items()})):
        for name, (text, label) in templates.items():
            run = next(words(pa.array([text]), space=_BETWEEN))
            found = grams(run.hashes(), size).astype(np.int64).tolist()
            if not found:
                raise ValueError(f"template {name!r} has fewer than {size} words")
            rows += [(gram, name, label, len(run.starts), size, whole, i) for i, gram in enumerate(found)]
    return rows


def _rolling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text a row with its number of words, and a row for each of its n-grams."""
    for batch in batches:
        ids, kind = batch.column(0).to_numpy(), batch.column(1).type
        for run in words(batch.column(2), space=_BETWEEN):
            sizes, hashes = np.diff(run.bounds), run.hashes()
            n = len(sizes)
            own = ids[run.first : run.first + n]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), batch.column(1).slice(run.first, n), pa.array(sizes, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())], names=_ROLLING
            )
            text = np.repeat(np.arange(n), sizes)
            place = np.arange(len(text)) - np.repeat(run.bounds[:-1], sizes)
            for size in (PHRASE_GRAM, NOTICE_GRAM):
                found = grams(hashes, size).astype(np.int64)
                inside = place[: len(found)] + size <= sizes[text[: len(found)]]
                found = found[inside]
                nulls = [pa.nulls(len(found), kind), pa.nulls(len(found), pa.int64())]
                columns = [pa.array(own[text[: len(inside)][inside]]), *nulls, pa.array(place[: len(inside)][inside], pa.int32()), pa.array(found)]
                yield pa.RecordBatch.from_arrays(columns, names=_ROLLING)


_ROLLING = ["row", "doc_id", "n_words", "place", "gram"]


def find_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, least: float = LEAST) -> DataFrame:
    """Licence phrases and notices in each row of ``docs`` (``doc_id``, ``text``).

    ``phrases`` map short names to labels; they count where all their words follow each
    other. ``notices`` map labels to longer texts, which may differ in some words.
    A-Z and a-z are the same, and other columns are ignored.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (the first and last word at which one starts, from 0, else null),
    base_labels (of phrases), labels (all; both sorted and joined by commas) and
    score, the largest share of a phrase or notice that was found. Null and empty texts have no
    words and no labels. Repeated rows keep a row each.
    """
    spark = docs.sparkSession
    rows = template_grams(phrases, notices)
    templates = spark.createDataFrame(rows, _TEMPLATE)
    if len(rows) <= MOST_GRAMS:
        templates = F.broadcast(templates)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rolling = texts.mapInArrow(_rolling, f"row long, doc_id {kind}, n_words long, place int, gram long")
    # Written once, so that rows keep their numbers whatever is lost later.
    hits = written(rolling.join(templates, "gram", "left").where("n_words is not null or template is not null").drop("gram"), "license_hits")

    template = ["row", "template", "label", "words", "size", "whole"]
    diagonals = hits.where("template is not null").groupBy(*template, (F.col("place") - F.col("position")).alias("diagonal")).agg(F.collect_set("position").alias("positions"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("whole") | (F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order), F.lit(SHIFT + 1)) > SHIFT)
    spans = diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
    spans = spans.groupBy(*template, "span").agg(F.min("diagonal").alias("start"), F.flatten(F.collect_list("positions")).alias("positions"))
    held = F.expr("size(array_distinct(flatten(transform(positions, p -> sequence(p, p + size - 1)))))") / F.col("words")
    spans = spans.withColumn("held", held).where(F.col("held") >= F.when(F.col("whole"), 1.0).otherwise(least))

    phrase = F.when(F.col("whole"), F.col("start")).cast("long")
    found = spans.groupBy("row").agg(
        F.count(phrase).alias("n_base"),
        F.min(phrase).alias("first_word"),
        F.max(phrase).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("whole"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("held").alias("score"),
    )
    every = hits.where("n_words is not null").select("row", "doc_id", "n_words").join(found, "row", "left").drop("row")
    return every.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """``find_licenses`` for the whole table ``documents``."""
    return find_licenses(read_table(spark, folder, "documents"))
