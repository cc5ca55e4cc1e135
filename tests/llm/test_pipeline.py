"""The whole document pipeline, from end to end."""

import zlib

import numpy as np

import corpus_pipeline
from forumpulse.llm.toxicity import fit_toxicity, score_toxicity


def test_pipeline_keeps_clean_documents_and_ends_in_token_files(spark, scratch):
    # Made up: "vile" marks toxic texts, documents 20 to 29 copy others, and 30 quotes the benchmark.
    words = [f"w{i}" for i in range(400)]
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(words, 60)) for _ in range(120)]
    texts[20:30] = [t + " end" for t in texts[10:20]]
    item = " ".join(rng.choice(words, 40))
    texts[30] += " " + item
    toxic = set(range(60, 120, 2))
    texts = [" ".join(w if i % 3 else "vile" for i, w in enumerate(t.split())) if d in toxic else t for d, t in enumerate(texts)]
    docs = [(d, t, "en", f"s{d % 3}", len(t)) for d, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(d, 1, int(d in toxic)) for d in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    ids = {r["doc_id"] for r in found}
    assert not ids & (toxic | set(range(20, 31)))
    assert len(ids) > 40  # the mix takes some sources whole and part of others
    starts = sorted((r["start"], r["n_tokens"]) for r in found)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))


def test_repeated_rows_push_no_document_out_of_training(spark):
    docs = [(i, "awful mean words" if i % 2 else "calm kind words") for i in range(40)]  # made up
    texts = spark.createDataFrame(docs + [docs[zlib.crc32(b"x") % 40]] * 500, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    scores = score_toxicity(spark.createDataFrame(docs, texts.schema), fit_toxicity(texts, labels, sample=40)).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in scores)
