"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forumpulse.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    others = {w: sorted((v for v in n if near(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: o[0] for w, o in others.items() if o and n[o[0]] >= 2 * n[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {(w, form.get(w), root(w), n[w], len(others[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("block", [spelling.BLOCK_WORDS, 7])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)  # small blocks split the groups
    rng = random.Random(2)
    words = ["".join(rng.choices("abc", k=rng.randint(4, 8))) for _ in range(500)] + ["naïveté", "Naïvete", "naivete", "ÀÉÎõü", "àéîõü", "zzzzz" * 400, "zzzzz" * 400 + "y"]
    texts = [" ".join(w + rng.choice(["", "1", "-"]) for w in rng.choices(words, weights=[1 / (i % 90 + 1) for i in range(len(words))], k=60)) for _ in range(90)]
    texts += [None, "", "12 -", *[" ".join(words[-7:])] * 4]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int").repartition(4)
    found = spelling.spelling_variants(docs).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(texts)
    assert any(r["root"] != r["form"] for r in found if r["form"])


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_only_words_of_one_group_are_compared(monkeypatch):
    compared, common = [], spelling._common

    def counted(*args):
        found = common(*args)
        compared.append(found.size)
        return found

    monkeypatch.setattr(spelling, "_common", counted)
    words = pa.array([w for i in range(300) for w in (f"{i:03}abc", f"{i:03}abd")])
    group, longest, third = np.arange(600) // 2, np.full(600, 6), np.full(600, 2)
    a, b = spelling.near_pairs(words, group, longest, third, np.zeros(600, int))
    assert a.tolist() == list(range(0, 600, 2)) and (b == a + 1).all()
    assert sum(compared) <= 2 * 300  # each pair once from the front and once from the back


def test_letters_are_lowered_in_words_and_not_in_whole_texts(spark):
    docs = spark.createDataFrame([("ÀBCDE Abcde aBCDE 1ABCDE2abcd ×Bcde",), (None,), ("",)], "text string")
    counts = spelling.count_words(docs, count=1)
    assert dict(counts.collect()) == {"Àbcde": 1, "abcde": 3, "×bcde": 1}
    assert "translate(text" not in counts._jdf.queryExecution().optimizedPlan().toString()
