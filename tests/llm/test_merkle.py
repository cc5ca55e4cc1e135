"""The Merkle manifest against trees built in plain Python."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from forumpulse.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, at long"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    texts = [None if v is None else str(v) for v in row[:5]]
    return digest("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def climb(nodes):
    """The root over ``nodes``, and each one's siblings from the bottom up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            low = place // 8 * 8
            proofs[i].append((nodes[low:place], nodes[place + 1 : low + 8]))
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        at = [a // 8 for a in at]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        group = sorted(groups[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[lang] = (group, *climb([leaf(r) for r in group]))
    root, above = climb([trees[v][1] for v in langs])
    out = []
    for lang, upper in zip(langs, above):
        group, subroot, proofs = trees[lang]
        for row, proof in zip(group, proofs):
            proof = proof + upper
            folded = leaf((*row[:4], row[4] and row[4].lower()))
            for left, right in proof:
                folded = digest("".join([*left, folded, *right]))
            out.append((row[0], leaf(row), subroot, root, digest("".join(d for a, b in proof for d in a + b)), folded, folded == root))
    return out


def documents(n, langs, seed=3):
    rng = random.Random(seed)
    rows = [(i, rng.choice(["web", None]), rng.choice(langs), i * 7, rng.choice(["Some text", "plain", "", None, "É x" * 50]), "k", 1) for i in range(n)]
    return rows + [rows[0], (None, None, None, None, None, "k", 1), (2, "web", "en", 5, "another text of this id", "k", 1)]


@pytest.mark.parametrize("n, langs, levels", [(700, ["en", "de", None, "", "-"], 1), (90, ["en"], 1), (150, ["en", "fr"], 2), (9, [f"l{i}" for i in range(30)], 4), (0, ["en"], 1)])
def test_proofs_equal_plain_trees(spark, n, langs, levels):
    rows = documents(n, langs) if n else [(1, "web", None, 3, "One", "k", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id")
    copy = F.struct("doc_id", "source", "lang", "n_chars", F.lower("text").alias("text"))
    found = merkle.check_copies(merkle.manifest(docs.withColumn("copy", copy), copy="copy", levels=levels), levels)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(rows), key=str)


def test_rows_without_copies_are_verified_and_empty_tables_have_no_manifest(spark):
    docs = spark.createDataFrame(documents(20, ["en", "fr"]), SCHEMA)
    assert merkle.check_copies(merkle.manifest(docs)).where("verified").count() == docs.count()
    assert merkle.check_copies(merkle.manifest(docs.where("false"))).count() == 0
