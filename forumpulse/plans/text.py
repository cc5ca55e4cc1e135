"""Text jobs over landed submissions and the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.labels import is_binary_label, parse_label
from forumpulse.functions.text import clean_text, count_words, tokenize
from forumpulse.operators.corpus import drop_incomplete, flatten_tokens, remove_stop_words, restore_tokens
from forumpulse.plans.corpus import prepared_corpus
from forumpulse.sources.csv import read_csv, write_csv
from forumpulse.sources.tables import new_workspace, read_table


def clean_post_text(spark: SparkSession, tables: str) -> DataFrame:
    """Every submission's body cleaned by the fixed rule chain (null stays null)."""
    subs = read_table(spark, tables, "submissions", spread_rows=True)
    return subs.select("id", "retrieved_at", clean_text("selftext").alias("clean_text"))


def tokenize_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Every submission's cleaned body split into lower-case ASCII word tokens."""
    subs = read_table(spark, tables, "submissions", spread_rows=True)
    return subs.select("id", "retrieved_at", tokenize(clean_text("selftext"), lower_first=False).alias("words"))


def remove_stop_words_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every submission's tokens without English stop words, order and repeats kept."""
    words = tokenize_posts(spark, tables)
    return remove_stop_words(words, "words", "filtered").select("id", "retrieved_at", "filtered")


def count_post_words(spark: SparkSession, tables: str) -> DataFrame:
    """Every submission's number of white-space separated words in the raw body."""
    subs = read_table(spark, tables, "submissions", spread_rows=True)
    return subs.select("id", "retrieved_at", count_words("selftext").alias("n_words"))


def parse_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Every training row's raw label, its integer value and whether it is usable."""
    train = read_table(spark, tables, "train_posts")
    label = parse_label("label")
    return train.select(
        "id", F.col("label").alias("label_raw"), label.alias("label"), is_binary_label(label).alias("kept")
    )


def drop_incomplete_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows without a null in any column or a NaN in any double column."""
    return drop_incomplete(read_table(spark, tables, "train_posts"))


def csv_round_trip(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write the training rows to a headed CSV folder and read them back typed."""
    train = read_table(spark, tables, "train_posts")
    path = folder or f"{new_workspace(spark, 'csv_round_trip')}/train_posts_csv"
    write_csv(train, path)
    return read_csv(spark, path, schema=train.schema)


def token_string_round_trip(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Prepared tokens flattened to text, stored as CSV, read back and re-tokenised."""
    prepared = prepared_corpus(spark, tables)
    flat = flatten_tokens(prepared.select("id", "words"), ("words",))
    path = folder or f"{new_workspace(spark, 'token_string_round_trip')}/words_csv"
    write_csv(flat, path)
    back = read_csv(spark, path, schema="id long, words_str string")
    return restore_tokens(back, "words_str", "restored")
