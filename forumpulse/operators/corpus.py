"""The labelled corpus: validation, preparation and descriptive tables."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.labels import is_binary_label, parse_label
from forumpulse.functions.text import clean_text, join_tokens, tokenize

PREPARED_COLUMNS = ("split", "id", "subreddit", "post_id", "label", "clean_text", "words", "filtered")


def with_parsed_label(df: DataFrame, raw: str = "label") -> DataFrame:
    """Add ``label_raw``, the parsed ``label`` and ``kept`` (label is 0 or 1)."""
    return df.withColumn("label_raw", F.col(raw)).withColumn("label", parse_label("label_raw")).withColumn(
        "kept", is_binary_label("label")
    )


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column, or a NaN in any floating column.

    ``subset`` limits the check to some columns, which lets Catalyst prune
    the others from the scan.
    """
    return df.na.drop(how="any", subset=subset)


def remove_stop_words(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Remove Spark's default English stop words, ignoring case, keeping order and repeats."""
    remover = StopWordsRemover(
        inputCol=input_col,
        outputCol=output_col,
        stopWords=StopWordsRemover.loadDefaultStopWords("english"),
        caseSensitive=False,
        locale="en_US",
    )
    return remover.transform(df)


# Columns that name a row, and the type of each where a corpus lacks it.
OPTIONAL = (("id", "long"), ("subreddit", "string"), ("post_id", "string"))


def prepare_corpus(raw: DataFrame, split: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Prepared rows of one raw labelled table.

    Rows with a null or NaN anywhere (the raw label string included) are
    dropped first, then rows whose label is not 0 or 1. The text is cleaned
    and tokenised; ``filtered`` holds the tokens without stop words.
    Only ``text`` and ``label`` are needed; ids are null where ``raw`` has none.
    Duplicate rows stay duplicated. Columns named in ``keep`` are passed
    through after the prepared columns.
    """
    complete = drop_incomplete(raw)
    labelled = complete.withColumn("label", parse_label("label")).where(is_binary_label("label"))
    prepared = labelled.select(
        F.lit(split).alias("split"),
        *[c if c in raw.columns else F.lit(None).cast(t).alias(c) for c, t in OPTIONAL],
        "label",
        clean_text("text").alias("clean_text"),
        *keep,
    ).withColumn("words", tokenize("clean_text", lower_first=False))
    return remove_stop_words(prepared, "words", "filtered").select(*PREPARED_COLUMNS, *keep)


def flatten_tokens(df: DataFrame, columns: tuple[str, ...] = ("words", "filtered")) -> DataFrame:
    """Replace token arrays with space-joined strings (``<name>_str``) for text storage."""
    out = df
    for c in columns:
        out = out.withColumn(f"{c}_str", join_tokens(c)).drop(c)
    return out


def restore_tokens(df: DataFrame, column: str = "words_str", output: str = "words") -> DataFrame:
    """Rebuild a token array from its space-joined string; null or empty gives []."""
    return df.withColumn(output, tokenize(F.coalesce(F.col(column), F.lit(""))))


def label_balance(prepared: DataFrame) -> DataFrame:
    """Per split: rows, positives, negatives and the majority-class rate in percent."""
    agg = prepared.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    return agg.withColumn(
        "majority_rate",
        F.try_divide(F.greatest("positives", "negatives") * F.lit(100.0), F.col("rows")),
    )


def vocabulary(prepared: DataFrame, words_col: str = "words") -> DataFrame:
    """Per distinct token: total occurrences and number of rows containing it.

    Every token is emitted once for ``occurrences`` and every distinct token
    of a row once for ``documents``; one grouped aggregate sums both. The
    aggregate is partial per task, so very common words never pile up in a
    single reducer.
    """
    occurrences = prepared.select(
        F.explode(words_col).alias("word"), F.lit(1).alias("occ"), F.lit(0).alias("doc")
    )
    documents = prepared.select(
        F.explode(F.array_distinct(words_col)).alias("word"), F.lit(0).alias("occ"), F.lit(1).alias("doc")
    )
    return occurrences.unionByName(documents).groupBy("word").agg(
        F.sum("occ").cast("long").alias("occurrences"),
        F.sum("doc").cast("long").alias("documents"),
    )


def vocabulary_coverage(prepared_test: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per prepared test row: tokens, known tokens (in ``vocab``) and unknown ones.

    Rows that share an id are copies, so coverage is computed once per id and
    joined back. Tokens are first counted per (id, word), so a repeated word
    meets the vocabulary once per row.
    """
    per_id = prepared_test.select("id", "words").dropDuplicates(["id"])
    counts = per_id.select("id", F.explode("words").alias("word")).groupBy("id", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    # The vocabulary is derived from the training rows, so its size is known
    # only once it is computed: adaptive execution measures it after its
    # shuffle and broadcasts it only below its threshold.
    known_words = vocab.select("word").distinct().withColumn("known", F.lit(True))
    known = counts.join(known_words, "word", "inner")
    per_id_known = known.groupBy("id").agg(F.sum("n").cast("int").alias("known_tokens"))
    out = prepared_test.select("id", F.size("words").alias("tokens")).join(per_id_known, "id", "left_outer")
    known_tokens = F.coalesce("known_tokens", F.lit(0))
    return out.select(
        "id",
        "tokens",
        known_tokens.cast("int").alias("known_tokens"),
        (F.col("tokens") - known_tokens).cast("int").alias("unknown_tokens"),
    )
