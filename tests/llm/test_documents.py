"""Corpus operators on small tables that the tests make up, against brute-force versions."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumpulse.llm import decontamination, mixing, token_files
from forumpulse.llm.word_hashes import words

ODD = [None, "", "  \t\n", "one", "a b c d e", "A B c D e", "x" * 3000, "<|endoftext|> a  b\n c", "é\u00a0è ,. 's don't 12#3"]


def texts(seed, n=60):
    """Random texts, and copies of them with a few words changed."""
    rng = random.Random(seed)
    out = [" ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 90))) for _ in range(n)]
    for text in out[: n // 2]:
        some = text.split()
        for _ in range(rng.randint(0, 3)):
            some[rng.randrange(len(some))] = "new"
        out.append(" ".join(some))
    return out


def table(spark, values):
    # An extra column whose name an operator uses itself.
    return spark.createDataFrame([(i, t, f"s{len(t or '') % 3}", "k") for i, t in values], "doc_id long, text string, source string, key string")


@pytest.fixture(scope="module")
def docs(spark):
    values = list(enumerate(texts(1) + ODD))
    return table(spark, [*values, values[3], (None, "one two three four five six")])


def test_words_match_their_definition():
    column = pa.array(texts(2, 9) + ODD)
    for limit in (7, 1 << 20):
        found = [bytes(run.data[a:b]) for run in words(column, limit) for a, b in zip(run.starts, run.ends)]
        assert found == [w.encode() for t in column.to_pylist() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]


def gram_set(text):
    some = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(some[i : i + 5]) for i in range(max(1, len(some) - 4))) if some else frozenset()


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/shards", path, shard_tokens=500, min_count=4)
    direct = Tokenizer.from_file(path)
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    want, at = [], 0
    for r in rows:
        ids = np.array(direct.encode(r["text"] or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((r["doc_id"], at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_files.token_digests(spark, f"{scratch}/shards").collect()), key=lambda r: r[1]) == want
    for row in spark.read.parquet(f"{scratch}/shards").collect():
        whole = token_files.decode(row)
        for start in range(0, row["n_tokens"], 97):
            assert (token_files.decode(row, start, min(start + 60, row["n_tokens"])) == whole[start : start + 60]).all()


def test_contaminated_documents_are_found_and_clean_ones_stay(spark, docs):
    rng = random.Random(3)
    item = [f"w{rng.randrange(500)}" for _ in range(40)]
    edited = [w if i % 9 else "other" for i, w in enumerate(item)]
    more = [(900, "q r s " + " ".join(item) + " t u"), (901, " ".join(["p"] * 50 + edited)), (902, " ".join(item[:9]))]
    all_docs = docs.union(table(spark, more))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, ""), (4, "w1 w2")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_contamination(all_docs, benchmark).collect()}
    assert set(found) == {(900, 1), (901, 1)}
    assert (found[900, 1]["similarity"], found[900, 1]["first_word"], found[900, 1]["end_word"]) == (1.0, 3, 43)
    kept = decontamination.remove_contaminated(all_docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == all_docs.count() - 2


def best_alignment(item, text):
    """Plain Smith-Waterman over words: the best local score as a share of the item's own."""
    last, best = [0] * (len(text) + 1), 0
    for a in item:
        now = [0]
        for j, b in enumerate(text):
            now.append(max(0, last[j] + (2 if a == b else -2), last[j + 1] - 2, now[j] - 2))
        last, best = now, max(best, *now)
    return best / (2 * len(item))


@pytest.mark.parametrize("least", [0.5, 0.3])
def test_edited_copies_equal_plain_alignment(spark, least):
    rng = random.Random(5)
    items = [[f"w{rng.randrange(300)}" for _ in range(n)] for n in (3, 8, 15, 24, 37, 59)]
    copies = []
    for item in items:
        for k in range(2, 8):  # every k-th word changed, dropped, or followed by a new one
            copies.append([f"new{i}" if i % k == k - 1 else w for i, w in enumerate(item)])
            copies.append([w for i, w in enumerate(item) if i % k != k - 1])
            copies.append([v for i, w in enumerate(item) for v in ([w, f"new{i}"] if i % k == k - 1 else [w])])
    docs = [[f"p{rng.randrange(99)}" for _ in range(rng.randrange(80))] + c + ["q"] * rng.randrange(80) for c in copies]
    want = {(d, i): s for d, text in enumerate(docs) for i, item in enumerate(items) if (s := best_alignment(item, text)) >= least}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontamination.find_contamination(table(spark, [(d, " ".join(w)) for d, w in enumerate(docs)]), benchmark, least=least)
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found.collect()} == pytest.approx(want)


def test_mix_comes_near_its_targets(spark):
    values = [(i, " ".join(["w"] * (i % 40)), None if i % 7 == 0 else "s" + "aaab"[i % 4]) for i in range(3000)]
    docs = spark.createDataFrame(values, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs, block_words=200, shard_words=9000).toPandas()
    sums = plan.assign(taken=plan["size"] * plan["shards"].map(len)).groupby("source", dropna=False).agg({"size": "sum", "taken": "sum", "target": "first"})
    assert (abs(sums["taken"] - sums["target"]) <= 40).all() and (sums["target"] <= 3 * sums["size"]).all()
    assert abs(sums["target"].sum() - sums["size"].sum()) < 1
    taken = mixing.mix(docs, block_words=200, shard_words=9000)
    assert taken.columns == docs.columns and taken.count() == plan["shards"].map(len).sum()
    assert plan["shards"].map(len).max() <= 3


def test_repeated_rows_are_taken_one_by_one(spark):
    # One source is a single row a hundred times over, the other has as many words in different rows.
    values = [(1, " ".join(["w"] * 100), "a")] * 100 + [(i, " ".join(["w"] * 10), "b") for i in range(2, 1002)]
    docs = spark.createDataFrame(values, "doc_id long, text string, source string").repartition(3, "text", "doc_id")
    words = {r["source"]: r["n"] for r in mixing.mix(docs).groupBy("source").agg(F.sum(F.regexp_count("text", F.lit("w"))).alias("n")).collect()}
    assert abs(words["a"] - 20_000 * 5 / 7) <= 300 and abs(words["b"] - 20_000 * 2 / 7) <= 10


def shuffles_of(df, column, capsys):
    """How many shuffles in the plan of ``df`` carry ``column``."""
    capsys.readouterr()
    df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput \[\d+\]: \[[^\n]*\b{column}#", capsys.readouterr().out))


@pytest.fixture()
def no_small_tables(spark):
    """Joins shuffle both sides, as they do with large tables, unless the code says otherwise."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_mix_shuffles_texts_once_and_follows_its_plan(spark, monkeypatch, capsys, no_small_tables):
    monkeypatch.setattr(mixing, "_CHUNK", 90)  # several chunks for each source
    values = [(None if i == 5 else i, " ".join(["w"] * (i % 40)), None if i % 7 == 0 else "s" + "aaab"[i % 4], "k") for i in range(1500)]
    docs = spark.createDataFrame(values, "doc_id long, text string, source string, key string")
    taken = mixing.mix(docs, block_words=200, shard_words=4000)
    assert shuffles_of(taken, "_doc", capsys) == 1
    shards = {r["doc_id"]: r["shards"] for r in mixing.plan_mix(docs, block_words=200, shard_words=4000).collect()}
    assert Counter(r["doc_id"] for r in taken.collect()) == Counter(d for d, s in shards.items() for _ in s)


def test_every_block_is_dealt_once(spark):
    quotas = spark.createDataFrame([(None, 70), ("a", 500), ("b", 3)], "source string, blocks long")
    rows = mixing.deal_blocks(quotas, 7).collect()
    for source, n in ((None, 70), ("a", 500), ("b", 3)):
        assert sorted(b for r in rows if r["source"] == source for b in range(r["first"], r["first"] + r["blocks"])) == list(range(n))
    sizes = [sum(r["blocks"] for r in rows if r["shard"] == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 3
