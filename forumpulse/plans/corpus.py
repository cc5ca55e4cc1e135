"""Jobs over the prepared labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.operators.corpus import label_balance as balance_of
from forumpulse.operators.corpus import prepare_corpus, vocabulary, vocabulary_coverage
from forumpulse.operators.embedding import embed
from forumpulse.sources.tables import new_workspace, read_table


def prepared_corpus(
    spark: SparkSession, tables: str, folder: str | None = None, labelled: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Prepare train_posts and test_posts, store them, and return the stored rows.

    ``labelled`` replaces the two tables by training and test rows of your own,
    from CSV for instance, which need only ``text`` and ``label``.

    The table is written once, partitioned by ``split``, so later readers of
    one split prune the other and never recompute the text rules.
    """
    path = folder or f"{new_workspace(spark, 'prepared_corpus')}/prepared"
    raw = labelled or [read_table(spark, tables, f"{s}_posts", spread_rows=True) for s in ("train", "test")]
    train, test = (prepare_corpus(rows, split) for rows, split in zip(raw, ("train", "test")))
    train.unionByName(test).write.mode("overwrite").partitionBy("split").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("split", *[c for c in stored.columns if c != "split"])


def split_of(prepared: DataFrame, split: str) -> DataFrame:
    return prepared.where(F.col("split") == split)


def prepare_labelled_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Prepared train and test rows: binary labels, cleaned text, tokens, filtered tokens."""
    return prepared_corpus(spark, tables)


def label_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Per split: rows, positives, negatives and the majority-class rate."""
    splits = [prepare_corpus(read_table(spark, tables, f"{s}_posts"), s) for s in ("train", "test")]
    return balance_of(splits[0].unionByName(splits[1]))


def corpus_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Token frequencies of the prepared training rows."""
    return vocabulary(split_of(prepared_corpus(spark, tables), "train"))


def test_vocabulary_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per prepared test row: tokens and how many the training vocabulary knows."""
    prepared = prepared_corpus(spark, tables)
    vocab = vocabulary(split_of(prepared, "train"))
    return vocabulary_coverage(split_of(prepared, "test"), vocab)


def embed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per prepared test row: the average of its word vectors from ``word_vectors``.

    Rows that share an id are copies, so each id is embedded once and the
    vector is joined back to every copy.
    """
    test = split_of(prepared_corpus(spark, tables), "test")
    vectors = read_table(spark, tables, "word_vectors")
    per_id = embed(test.select("id", "words").dropDuplicates(["id"]), vectors, keys=["id"])
    return test.select("id").join(per_id, "id", "left_outer")
