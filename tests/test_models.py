"""Word vectors, the five classifiers, saving and loading, and document vectors."""

import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from forumpulse.operators import models
from forumpulse.operators.embedding import embed
from forumpulse.operators.models import (
    CANDIDATES,
    fit_two_stage,
    fit_word_vectors,
    load_model,
    save_model,
    score,
    training_features,
    vectors_table,
)
from forumpulse.operators.selection import accuracy

STRESS = "panic deadline overwhelmed exhausted anxious worried cry scared lonely broke".split()
CALM = "garden sunny picnic relaxed music coffee friends laugh beach holiday".split()
FILLER = "the a and today really about with some very just".split()


def separable_corpus(spark, n=200, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = i % 2
        own = STRESS if label else CALM
        words = [rnd.choice(own) for _ in range(6)] + [rnd.choice(FILLER) for _ in range(4)]
        rnd.shuffle(words)
        rows.append((i, label, words))
    return spark.createDataFrame(rows, "id long, label int, words array<string>")


@pytest.fixture(scope="module")
def corpus(spark):
    df = separable_corpus(spark)
    train = df.where("id % 4 != 0")
    test = df.where("id % 4 = 0")
    w2v = fit_word_vectors(train, vectorSize=20)
    return train, test, w2v


def test_vocabulary_is_exact_and_from_training_rows_only(spark, corpus):
    train, _, w2v = corpus
    vocab = {r["word"] for r in vectors_table(w2v).collect()}
    words = {w for r in train.collect() for w in r["words"]}
    assert vocab == words
    vectors = vectors_table(w2v).collect()
    assert all(len(r["vector"]) == 20 for r in vectors)


@pytest.mark.parametrize("name", [c.name for c in CANDIDATES])
def test_each_classifier_learns_a_separable_corpus(spark, corpus, name):
    train, test, w2v = corpus
    model = fit_two_stage(name, w2v, training_features(w2v, train))
    acc = accuracy(score(model, test)).first()["accuracy_pct"]
    assert acc >= 90.0, (name, acc)


def test_saved_model_scores_identically_after_reload(spark, corpus, scratch):
    train, test, w2v = corpus
    model = fit_two_stage("logistic_regression", w2v, training_features(w2v, train))
    path = f"{scratch}/model"
    save_model(fit_two_stage("decision_tree", w2v, training_features(w2v, train)), path)
    save_model(model, path)  # overwrites the older model
    before = score(model, test).withColumnRenamed("label_pred", "before")
    both = score(load_model(path), before).collect()
    assert all(r["before"] == r["label_pred"] for r in both)


def test_table_embedding_equals_the_word_vector_model(spark, corpus):
    train, test, w2v = corpus
    docs = test.unionByName(
        spark.createDataFrame([(9001, 0, []), (9002, 1, ["unknownword", "another"]), (9003, 0, ["panic", "zzz", "panic"])],
                              "id long, label int, words array<string>")
    )
    expected = {r["id"]: r["v"] for r in w2v.copy().setOutputCol("f").transform(docs).select("id", vector_to_array("f").alias("v")).collect()}
    for rows in (100_000, 0):  # broadcast lookup, then a shuffled join
        got = {r["id"]: r["embedding"] for r in embed(docs, vectors_table(w2v), ["id"], dim=20, max_broadcast_rows=rows).collect()}
        assert got.keys() == expected.keys()
        for k, v in expected.items():
            assert got[k] == pytest.approx(list(v), abs=1e-6)
    assert got[9001] == [0.0] * 20 and got[9002] == [0.0] * 20


def test_table_embedding_shuffles_no_vector_for_each_token(spark, corpus, capsys):
    _, test, w2v = corpus
    embed(test, vectors_table(w2v), ["id"], dim=20).explain()
    plan = capsys.readouterr().out
    assert "CoGroupsInArrow" in plan and "ObjectHashAggregate" not in plan  # such an aggregate holds, and spills, vectors


def test_scoring_needs_no_probability_column(spark, corpus):
    train, test, w2v = corpus
    svm = fit_two_stage("linear_svm", w2v, training_features(w2v, train))
    out = score(svm, test.select("id", "words"))
    assert out.columns == ["id", "words", "label_pred"]
    assert {r["label_pred"] for r in out.collect()} <= {0.0, 1.0}
    assert out.where(F.col("label_pred").isNull()).count() == 0


def test_each_candidate_can_be_fitted_alone_with_overrides(spark, corpus):
    from forumpulse.operators import models

    train, test, w2v = corpus
    feats = training_features(w2v, train)
    tree = models.fit_decision_tree(feats, maxDepth=2)
    assert tree.getOrDefault("maxDepth") == 2
    svm = models.fit_linear_svm(feats, maxIter=5)
    assert svm.getOrDefault("maxIter") == 5
    assert models.fit_logistic(feats, maxIter=5).getOrDefault("maxIter") == 5
    assert models.fit_random_forest(feats, numTrees=3).getNumTrees == 3
    assert models.fit_boosted_trees(feats, maxIter=3).getNumTrees == 3


def test_word_vectors_of_more_words_train_in_more_tasks(spark, monkeypatch):
    train = separable_corpus(spark, 20)  # 200 words
    assert fit_word_vectors(train, vectorSize=5).getNumPartitions() == 1
    monkeypatch.setattr(models, "WORDS_PER_TASK", 101)
    assert fit_word_vectors(train, vectorSize=5).getNumPartitions() == 2
    assert fit_word_vectors(train, vectorSize=5, numPartitions=3).getNumPartitions() == 3
