"""Offline training: word vectors, the five candidates, evaluation and selection.

An offline run prepares both corpora once, learns word vectors once, fits
every candidate on the same cached training vectors, saves each as a
two-stage model, scores the test rows of all five in one job and appends a
leaderboard row per candidate with the winner marked.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.operators.corpus import vocabulary
from forumpulse.operators.models import (
    CANDIDATES,
    Candidate,
    cached_training_set,
    fit_two_stage,
    fit_word_vectors,
    load_model,
    load_word_vectors,
    save_model,
    score,
    training_features,
    vectors_table,
    word_weights,
)
from forumpulse.operators.selection import NoServingModel, accuracy, mark_winners
from forumpulse.plans.corpus import prepared_corpus, split_of
from forumpulse.sources.csv import read_csv
from forumpulse.sources.storage import path_exists
from forumpulse.sources.tables import named_leaderboard, new_workspace, read_table, table_path

log = logging.getLogger(__name__)

LEADERBOARD_COLUMNS = (
    "run_id", "model", "candidate_order", "total_rows", "matching_rows", "accuracy_pct", "model_path", "is_winner",
)


@dataclass
class PreparedRun:
    """Prepared corpora and fitted word vectors shared by the fits of one run."""

    folder: str
    train: DataFrame
    test: DataFrame
    word_vectors: Word2VecModel
    word_vectors_path: str


def start_run(
    spark: SparkSession, tables: str, folder: str | None = None, labelled: tuple[DataFrame, DataFrame] | None = None, **word_vector_overrides
) -> PreparedRun:
    """Prepare and store both corpora, fit word vectors on the training rows and save them."""
    folder = folder or new_workspace(spark, "training")
    prepared = prepared_corpus(spark, tables, f"{folder}/prepared", labelled)
    train, test = split_of(prepared, "train"), split_of(prepared, "test")
    w2v = fit_word_vectors(train, **word_vector_overrides)
    path = save_model(w2v, f"{folder}/word_vectors")
    return PreparedRun(folder, train, test, w2v, path)


def _fit_cached(name: str, run: PreparedRun):
    # Iterative learners pass over their input many times; cache the
    # training vectors so each pass does not recompute them.
    with cached_training_set(training_features(run.word_vectors, run.train)) as features:
        return fit_two_stage(name, run.word_vectors, features)


def train_word_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Learn word vectors on the prepared training tokens, save them, and list them.

    The listed vectors are read back from the saved model.
    """
    run = start_run(spark, tables)
    return vectors_table(load_word_vectors(run.word_vectors_path))


def train_word_vectors_at_scale(spark: SparkSession, tables: str, min_count: int = 5, partitions: int | None = None) -> DataFrame:
    """Word vectors for a large corpus: rare words dropped, training spread over tasks."""
    partitions = partitions or max(1, spark.sparkContext.defaultParallelism)
    run = start_run(spark, tables, minCount=min_count, numPartitions=partitions, maxIter=2)
    return vectors_table(load_word_vectors(run.word_vectors_path))


def train_candidate(spark: SparkSession, tables: str, name: str, model_path: str | None = None) -> tuple[DataFrame, str]:
    """Fit candidate ``name``, save it with the word vectors, and predict the test rows.

    Returns the predictions (id, label, label_pred) and the model's path.
    """
    run = start_run(spark, tables)
    model = _fit_cached(name, run)
    path = save_model(model, model_path or f"{run.folder}/models/{name}")
    preds = score(model, run.test.select("id", "label", "words")).select("id", "label", "label_pred")
    return preds, path


def train_linear_svm(spark: SparkSession, tables: str) -> DataFrame:
    """Linear SVM on averaged word vectors: test-row predictions."""
    return train_candidate(spark, tables, "linear_svm")[0]


def train_random_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Random forest on averaged word vectors: test-row predictions."""
    return train_candidate(spark, tables, "random_forest")[0]


def train_logistic_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic regression on averaged word vectors: test-row predictions."""
    return train_candidate(spark, tables, "logistic_regression")[0]


def train_boosted_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Gradient-boosted trees on averaged word vectors: test-row predictions."""
    return train_candidate(spark, tables, "boosted_trees")[0]


def train_decision_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Decision tree on averaged word vectors: test-row predictions."""
    return train_candidate(spark, tables, "decision_tree")[0]


def _next_run_id(spark: SparkSession, tables: str | None, leaderboard: str) -> int:
    ids = spark.createDataFrame([], "run_id long")
    if tables and path_exists(spark, table_path(tables, "model_evaluations")):
        ids = read_table(spark, tables, "model_evaluations").select("run_id")
    if path_exists(spark, leaderboard):
        ids = ids.unionByName(spark.read.parquet(leaderboard).select("run_id"))
    latest = ids.agg(F.max("run_id")).first()[0]
    return (latest or 0) + 1


def fit_candidates(
    word_vectors: Word2VecModel, train: DataFrame, candidates: Sequence[Candidate], folder: str | None = None, parallelism: int = len(CANDIDATES)
) -> list[tuple[Candidate, PipelineModel, str | None]]:
    """Fit ``candidates`` side by side on the same document vectors; save each under ``folder`` if given.

    A candidate that fails is logged and left out.
    """
    fitted = []
    with cached_training_set(training_features(word_vectors, train)) as features:
        # The candidates are independent; fitting them from a thread pool lets
        # their (often small) jobs run side by side on the cluster.
        def fit_and_save(cand):
            model = PipelineModel(stages=[word_vectors, cand.make().fit(features)])
            return model, save_model(model, f"{folder}/{cand.name}") if folder else None

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = [(cand, pool.submit(fit_and_save, cand)) for cand in candidates]
            for cand, future in futures:
                try:
                    fitted.append((cand, *future.result()))
                except Exception:
                    log.exception("candidate %s failed to fit; it is left out", cand.name)
    return fitted


def candidate_predictions(fitted: Sequence[tuple[Candidate, PipelineModel, str | None]], features: DataFrame) -> DataFrame:
    """Predictions of all ``fitted`` candidates for the same document vectors, one row for each candidate and document."""
    return reduce(DataFrame.unionByName, (
        score(PipelineModel(stages=model.stages[1:]), features).select(
            F.lit(cand.name).alias("model"), F.lit(cand.order).alias("candidate_order"), F.lit(path).alias("model_path"), "label", "label_pred"
        )
        for cand, model, path in fitted
    ))


def select_model(run: PreparedRun, run_id: int, leaderboard: str, candidates: Sequence[Candidate] = CANDIDATES, parallelism: int = len(CANDIDATES)) -> DataFrame:
    """Fit and evaluate ``candidates`` on a prepared run and append their rows, the winner marked, to ``leaderboard``.

    Returns the run's rows. Raises ``NoServingModel`` after recording them when no candidate scores above 0.
    """
    spark = run.train.sparkSession
    fitted = fit_candidates(run.word_vectors, run.train, candidates, f"{run.folder}/models/run={run_id}", parallelism)
    if not fitted:
        raise NoServingModel(f"run {run_id}: no candidate could be fitted")
    test = training_features(run.word_vectors, run.test).persist(StorageLevel.MEMORY_AND_DISK)
    acc = accuracy(candidate_predictions(fitted, test), by=["model", "candidate_order", "model_path"])
    rows = mark_winners(acc.withColumn("run_id", F.lit(run_id).cast("long"))).select(*LEADERBOARD_COLUMNS)
    rows.write.mode("append").parquet(leaderboard)
    test.unpersist()
    result = spark.read.parquet(leaderboard).where(F.col("run_id") == run_id)
    if result.where(F.col("is_winner")).isEmpty():
        raise NoServingModel(f"run {run_id}: no candidate scored above 0; nothing to serve")
    return result


def train_and_select_model(
    spark: SparkSession,
    tables: str,
    run_id: int | None = None,
    leaderboard: str | None = None,
    folder: str | None = None,
    parallelism: int = len(CANDIDATES),
    candidates: Sequence[Candidate] = CANDIDATES,
    labelled: tuple[DataFrame, DataFrame] | None = None,
    **word_vector_overrides,
) -> DataFrame:
    """The offline run: fit and evaluate the candidates and mark the winner.

    ``candidates`` may hold any MLlib classifiers, ``labelled`` training and
    test rows of your own (``text`` and ``label`` are enough), and further
    settings go to the word vectors. Appends one leaderboard row per candidate
    that fitted and returns the run's rows. The leaderboard is the one that
    serving reads (see ``named_leaderboard``); a run without one keeps its rows
    in its own folder. Raises ``NoServingModel`` after recording the rows when
    no candidate scores above 0.
    """
    run = start_run(spark, tables, folder, labelled, **word_vector_overrides)
    leaderboard = named_leaderboard(spark, leaderboard) or f"{run.folder}/leaderboard"
    run_id = run_id if run_id is not None else _next_run_id(spark, tables, leaderboard)
    return select_model(run, run_id, leaderboard, candidates, parallelism)


OWN_ROWS = "text string, label string"


def train_on_own_csv(
    spark: SparkSession, train_csv: str, test_csv: str, candidates: Sequence[Candidate] = CANDIDATES, leaderboard: str | None = None, folder: str | None = None, **word_vector_overrides
) -> DataFrame:
    """The offline run on headed CSV folders that hold only ``text`` and ``label``.

    Returns one row for each candidate: model, candidate_order, train_rows (labelled 0
    or 1 and with a text), vocabulary_size (words with a vector), total_rows,
    matching_rows, accuracy_pct and is_winner. The models are saved, and named
    by the leaderboard, as in ``train_and_select_model``.
    """
    labelled = tuple(read_csv(spark, path, OWN_ROWS) for path in (train_csv, test_csv))
    run = start_run(spark, "", folder, labelled, **word_vector_overrides)
    leaderboard = named_leaderboard(spark, leaderboard) or f"{run.folder}/leaderboard"
    board = select_model(run, _next_run_id(spark, None, leaderboard), leaderboard, candidates)
    counts = F.lit(run.train.count()).alias("train_rows"), F.lit(run.word_vectors.getVectors().count()).alias("vocabulary_size")
    return board.select("model", "candidate_order", *counts, "total_rows", "matching_rows", "accuracy_pct", "is_winner")


FOLDS = 5


def with_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``rows`` with their ``fold``: rows of one post share it, and so do rows of one text where posts have no id."""
    key = F.coalesce(F.col("post_id"), F.col("id").cast("string"), F.col("clean_text"))
    return rows.withColumn("fold", F.pmod(F.xxhash64(key), F.lit(folds)).cast("int"))


def _each_fold(train: DataFrame, folds: int, learn: Callable[[DataFrame, DataFrame, int], DataFrame]) -> DataFrame:
    """Union of ``learn(rows of all other folds, rows of the fold, its number)``, folds side by side.

    A fold without rows, or whose rows are all there are, is skipped.
    """
    rows = with_folds(train, folds).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    used = [k for k in sorted(sizes) if len(sizes) > 1]
    if not used:
        raise ValueError("cross-validation needs rows of two posts or more")
    with ThreadPoolExecutor(max_workers=len(used)) as pool:
        parts = list(pool.map(lambda k: learn(rows.where(F.col("fold") != k), rows.where(F.col("fold") == k), k), used))
    rows.unpersist()
    return reduce(DataFrame.unionByName, parts)


def cross_validate_and_select(spark: SparkSession, tables: str, folds: int = FOLDS, candidates: Sequence[Candidate] = CANDIDATES, folder: str | None = None) -> DataFrame:
    """Choose a classifier by cross-validation on the training rows, and measure only the winner on the test rows.

    Every training row is predicted once, by candidates whose word vectors and
    classifier learned from the other folds. The winner (highest accuracy above
    0, ties to the earliest candidate) learns again from all training rows and is
    saved under ``folder``/model. Without a winner no test row is looked at.
    """
    folder = folder or new_workspace(spark, "cross_validation")
    prepared = prepared_corpus(spark, tables, f"{folder}/prepared")

    def learn(others: DataFrame, fold: DataFrame, k: int) -> DataFrame:
        vectors = fit_word_vectors(others)
        fitted = fit_candidates(vectors, others, candidates)
        path = f"{folder}/predictions/fold={k}"
        candidate_predictions(fitted, training_features(vectors, fold)).write.parquet(path)
        return spark.read.parquet(path)

    predictions = _each_fold(split_of(prepared, "train"), folds, learn)
    board = mark_winners(accuracy(predictions, by=["model", "candidate_order"]).withColumn("run_id", F.lit(0)))
    board.write.parquet(f"{folder}/candidates")
    board = spark.read.parquet(f"{folder}/candidates")
    winner, tested = board.where("is_winner").first(), None
    if winner:
        # The only place where test rows are read.
        chosen = next(c for c in candidates if c.name == winner["model"])
        train = split_of(prepared, "train")
        (_, model, _), = fit_candidates(vectors := fit_word_vectors(train), train, [chosen])
        save_model(model, f"{folder}/model")
        tested = accuracy(candidate_predictions([(chosen, model, None)], training_features(vectors, split_of(prepared, "test")))).first()["accuracy_pct"]
    return board.select(
        "model", "candidate_order", "total_rows", "matching_rows", F.col("accuracy_pct").alias("cv_accuracy_pct"), "is_winner",
        F.when(F.col("is_winner"), F.lit(tested).cast("double")).alias("test_accuracy_pct"),
    )


def explain_stress_words(spark: SparkSession, tables: str) -> DataFrame:
    """The logistic regression on averaged word vectors as one weight for each training word.

    A post's raw score is ``intercept`` plus the sum of its tokens' weights
    divided by the number of all its tokens; above 0 it is flagged.
    """
    run = start_run(spark, tables)
    weights = word_weights(_fit_cached("logistic_regression", run))
    return vocabulary(run.train).select("word", "occurrences").join(weights, "word")


def evaluate_saved_model(spark: SparkSession, tables: str, model_path: str) -> DataFrame:
    """Reload a saved two-stage model and report its accuracy on the prepared test rows."""
    test = split_of(prepared_corpus(spark, tables), "test")
    preds = score(load_model(model_path), test.select("label", "words"))
    return accuracy(preds).select(F.lit(model_path).alias("model_path"), "total_rows", "matching_rows", "accuracy_pct")


def model_round_trip(spark: SparkSession, tables: str, model_path: str, name: str = "logistic_regression") -> DataFrame:
    """Fit a candidate, save it over ``model_path``, reload it, and score the test rows with both.

    Returns id, label_pred_before (model in memory) and label_pred_after
    (reloaded model), one row per prepared test row.
    """
    run = start_run(spark, tables)
    model = _fit_cached(name, run)
    save_model(model, model_path)
    reloaded = load_model(model_path)
    before = score(model, run.test.select("id", "words")).withColumnRenamed("label_pred", "label_pred_before")
    after = score(reloaded, before).withColumnRenamed("label_pred", "label_pred_after")
    return after.select("id", "label_pred_before", "label_pred_after")
