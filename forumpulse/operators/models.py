"""Word vectors, the five candidate classifiers and two-stage scoring models.

A serving model is an MLlib ``PipelineModel`` of two stages: the fitted
``Word2VecModel`` (tokens -> averaged document vector) and a fitted
classifier (vector -> ``label_pred``). Scoring only needs a ``words`` column,
so batch tables and streams are scored the same way. Word vectors are
learned once per run and shared by all candidates; document vectors of the
training rows are computed once and cached for the five fits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42
FEATURES = "features"
PREDICTION = "label_pred"

# Word-vector settings of the offline run: skip-gram, 100 dimensions, every
# word kept, window 5, one pass, step 0.025, sentences cut at 1000 tokens.
WORD_VECTOR_SETTINGS = dict(
    vectorSize=100,
    minCount=1,
    windowSize=5,
    maxIter=1,
    stepSize=0.025,
    maxSentenceLength=1000,
    seed=SEED,
)
# A task learns from about so many words; fewer would make the tasks' vectors, which are averaged, worse.
WORDS_PER_TASK = 1_000_000


def word_vectors_estimator(input_col: str = "words", **overrides) -> Word2Vec:
    """A skip-gram ``Word2Vec`` with the offline settings, overridable."""
    params = {**WORD_VECTOR_SETTINGS, **overrides}
    return Word2Vec(inputCol=input_col, outputCol=FEATURES, **params)


def fit_word_vectors(train: DataFrame, input_col: str = "words", **overrides) -> Word2VecModel:
    """Fit word vectors on the token arrays of ``train`` (one sentence per row).

    MLlib keeps the vocabulary on the driver and trains ``numPartitions``
    model shards: by default as many as the number of words calls for, up to
    the cluster's parallelism. For large corpora raise ``minCount``, which
    bounds the vocabulary.
    """
    if "numPartitions" not in overrides:
        n = train.agg(F.sum(F.greatest(F.size(input_col), F.lit(0)))).first()[0] or 0
        overrides["numPartitions"] = max(1, min(-(-n // WORDS_PER_TASK), train.sparkSession.sparkContext.defaultParallelism))
    return word_vectors_estimator(input_col, **overrides).fit(train.select(input_col))


def vectors_table(model: Word2VecModel) -> DataFrame:
    """The learned vectors as (word string, vector array<double>)."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def word_weights(model: PipelineModel) -> DataFrame:
    """(word, weight, intercept) of a two-stage model whose classifier is linear.

    Averaging and the classifier are both linear, so a word's part in the raw
    score is its vector times the coefficients.
    """
    coefficients = F.array(*[F.lit(float(c)) for c in model.stages[1].coefficients])
    weight = F.aggregate(F.zip_with("vector", coefficients, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    return vectors_table(model.stages[0]).select("word", weight.alias("weight"), F.lit(float(model.stages[1].intercept)).alias("intercept"))


def _linear_svm(**overrides):
    # Hinge loss, at most 100 iterations, no regularisation, tolerance 1e-6,
    # threshold 0 on the margin, standardised features, with intercept.
    params = dict(maxIter=100, regParam=0.0, tol=1e-6, threshold=0.0, standardization=True, fitIntercept=True)
    return LinearSVC(featuresCol=FEATURES, labelCol="label", predictionCol=PREDICTION, **{**params, **overrides})


def _random_forest(**overrides):
    # 20 bootstrapped trees, depth 5, 32 bins, Gini, square-root feature subsets.
    params = dict(numTrees=20, maxDepth=5, maxBins=32, impurity="gini", featureSubsetStrategy="sqrt",
                  bootstrap=True, seed=SEED)
    return RandomForestClassifier(featuresCol=FEATURES, labelCol="label", predictionCol=PREDICTION,
                                  **{**params, **overrides})


def _logistic_regression(**overrides):
    # Binomial, at most 100 iterations, no regularisation, tolerance 1e-6,
    # standardised features, with intercept, threshold 0.5.
    params = dict(family="binomial", maxIter=100, regParam=0.0, tol=1e-6, standardization=True,
                  fitIntercept=True, threshold=0.5)
    return LogisticRegression(featuresCol=FEATURES, labelCol="label", predictionCol=PREDICTION,
                              **{**params, **overrides})


def _boosted_trees(**overrides):
    # 20 rounds, depth 5, 32 bins, step 0.1, logistic loss, no subsampling.
    params = dict(maxIter=20, maxDepth=5, maxBins=32, stepSize=0.1, lossType="logistic",
                  subsamplingRate=1.0, seed=SEED)
    return GBTClassifier(featuresCol=FEATURES, labelCol="label", predictionCol=PREDICTION, **{**params, **overrides})


def _decision_tree(**overrides):
    # One tree, depth 5, 32 bins, Gini, at least one row per leaf.
    params = dict(maxDepth=5, maxBins=32, impurity="gini", minInstancesPerNode=1, seed=SEED)
    return DecisionTreeClassifier(featuresCol=FEATURES, labelCol="label", predictionCol=PREDICTION,
                                  **{**params, **overrides})


def multilayer_perceptron(inputs: int, hidden: Sequence[int] = (16,), **overrides):
    """A neural network on document vectors of ``inputs`` values with ``hidden`` layers, for a candidate of your own."""
    params = dict(layers=[inputs, *hidden, 2], maxIter=100, seed=SEED)
    return MultilayerPerceptronClassifier(featuresCol=FEATURES, labelCol="label", predictionCol=PREDICTION, **{**params, **overrides})


@dataclass(frozen=True)
class Candidate:
    name: str
    order: int
    make: Callable[..., object]


# The candidates of an offline run, in their fixed order; ties in accuracy go
# to the earlier one.
CANDIDATES = (
    Candidate("linear_svm", 1, _linear_svm),
    Candidate("random_forest", 2, _random_forest),
    Candidate("logistic_regression", 3, _logistic_regression),
    Candidate("boosted_trees", 4, _boosted_trees),
    Candidate("decision_tree", 5, _decision_tree),
)


def candidate(name: str) -> Candidate:
    for c in CANDIDATES:
        if c.name == name:
            return c
    raise KeyError(f"unknown classifier {name!r}; expected one of {[c.name for c in CANDIDATES]}")


def fit_linear_svm(features: DataFrame, **overrides):
    """Fit the linear SVM on (features, label) rows; settings overridable."""
    return _linear_svm(**overrides).fit(features)


def fit_random_forest(features: DataFrame, **overrides):
    """Fit the random forest on (features, label) rows; settings overridable."""
    return _random_forest(**overrides).fit(features)


def fit_logistic(features: DataFrame, **overrides):
    """Fit the logistic regression on (features, label) rows; settings overridable."""
    return _logistic_regression(**overrides).fit(features)


def fit_boosted_trees(features: DataFrame, **overrides):
    """Fit the gradient-boosted trees on (features, label) rows; settings overridable."""
    return _boosted_trees(**overrides).fit(features)


def fit_decision_tree(features: DataFrame, **overrides):
    """Fit the decision tree on (features, label) rows; settings overridable."""
    return _decision_tree(**overrides).fit(features)


def training_features(word_vectors: Word2VecModel, train: DataFrame) -> DataFrame:
    """Document vectors and labels of the training rows, as classifiers read them."""
    return word_vectors.transform(train.select("words", F.col("label").cast("double").alias("label"))).select(
        FEATURES, "label"
    )


# Rows of training vectors per partition: about 100 MB of 100-double vectors.
TRAINING_ROWS_PER_PARTITION = 100_000


@contextmanager
def cached_training_set(features: DataFrame) -> Iterator[DataFrame]:
    """Cache training vectors for iterative learners, sized to their row count.

    Each learner pass is a distributed job over these rows; caching avoids
    recomputing the vectors per pass, and coalescing a small set to few
    partitions avoids paying many tasks per pass. Large sets keep one
    partition per ``TRAINING_ROWS_PER_PARTITION`` rows.
    """
    cached = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = cached.count()
        wanted = max(1, -(-rows // TRAINING_ROWS_PER_PARTITION))
        yield cached.coalesce(wanted) if cached.rdd.getNumPartitions() > wanted else cached
    finally:
        cached.unpersist()


def fit_two_stage(name: str, word_vectors: Word2VecModel, features: DataFrame, **overrides) -> PipelineModel:
    """Fit candidate ``name`` on precomputed features; return [vectors, classifier]."""
    classifier = candidate(name).make(**overrides).fit(features)
    return PipelineModel(stages=[word_vectors, classifier])


def fit_model(name: str, train: DataFrame, **word_vector_overrides) -> PipelineModel:
    """Fit word vectors and candidate ``name`` on prepared training rows."""
    w2v = fit_word_vectors(train, **word_vector_overrides)
    with cached_training_set(training_features(w2v, train)) as features:
        return fit_two_stage(name, w2v, features)


def save_model(model: PipelineModel | Word2VecModel, path: str) -> str:
    """Save a model, overwriting what is at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a two-stage model saved by ``save_model``."""
    return PipelineModel.load(path)


def load_word_vectors(path: str) -> Word2VecModel:
    return Word2VecModel.load(path)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``label_pred`` (1.0 or 0.0) from the model; needs a ``words`` column.

    Intermediate columns (document vector, raw scores, probabilities) are
    dropped; scoring never assumes a probability column, which the linear
    SVM does not have.
    """
    cols = df.columns
    scored = model.transform(df)
    return scored.select(*cols, F.col(PREDICTION).cast("double").alias(PREDICTION))
