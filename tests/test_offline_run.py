"""The offline run on the largest tables: every candidate beats the majority class."""

import os

from forumpulse.plans import corpus, training


def test_candidates_beat_the_majority_rate_on_held_out_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    balance = {r["split"]: r for r in corpus.label_balance(spark, tables).collect()}
    assert balance["train"]["rows"] >= 1000
    board = training.train_and_select_model(spark, tables, run_id=1).collect()
    assert sorted(r["candidate_order"] for r in board) == [1, 2, 3, 4, 5]
    assert sum(r["is_winner"] for r in board) == 1
    for r in board:
        assert r["total_rows"] == balance["test"]["rows"]
        assert r["accuracy_pct"] > balance["test"]["majority_rate"], r["model"]
    best = max(board, key=lambda r: (r["accuracy_pct"], -r["candidate_order"]))
    assert best["is_winner"]


def test_word_vector_vocabularies_are_exact(spark, small_tables):
    vocab = {r["word"]: r["occurrences"] for r in corpus.corpus_vocabulary(spark, small_tables).collect()}
    full = training.train_word_vectors(spark, small_tables).collect()
    assert {r["word"] for r in full} == set(vocab)
    assert all(len(r["vector"]) == 100 and all(abs(x) < 1e6 for x in r["vector"]) for r in full)
    at_scale = {r["word"] for r in training.train_word_vectors_at_scale(spark, small_tables).collect()}
    assert at_scale == {w for w, n in vocab.items() if n >= 5}


def test_saved_model_evaluates_like_the_model_in_memory(spark, small_tables):
    from forumpulse.operators.models import load_model, vectors_table
    from forumpulse.operators.selection import accuracy

    preds, path = training.train_candidate(spark, small_tables, "logistic_regression")
    in_memory = accuracy(preds).first()
    saved = training.evaluate_saved_model(spark, small_tables, path).first()
    assert saved["model_path"] == path
    assert (saved["total_rows"], saved["matching_rows"]) == (in_memory["total_rows"], in_memory["matching_rows"])
    # The reloaded word vectors equal the saved ones word for word.
    reloaded = {r["word"]: r["vector"] for r in vectors_table(load_model(path).stages[0]).collect()}
    run_vectors = {r["word"]: r["vector"] for r in training.train_word_vectors(spark, small_tables).collect()}
    assert reloaded == run_vectors
