"""Licence scans against a plain search of phrases and known edits of notices."""

import random
import re

from forumpulse.llm.license_notices import NOTICES, PHRASES
from forumpulse.llm.licenses import find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def phrase_places(text):
    found, some = [], tokens(text)
    for phrase, label in PHRASES.items():
        own = phrase.split()
        found += [(i, label) for i in range(len(some)) if some[i : i + len(own)] == own]
    return found


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["MIT", "License", "license", "cc", "BY", "by-nc", "apache", "GNU", "general", "public", "é", "x1", "\n", "gnu general public license", "licensed"]
    texts = ["".join(p + rng.choice([" ", "-", ". ", "\x00"]) for p in rng.choices(parts, k=rng.randint(0, 60))) for _ in range(80)]
    texts += [None, "", " .,", "mit", "MIT LICENSE", "mit license", "mit license " * 3000]
    rows = [(i, t, "s", 1) for i, t in enumerate(texts)] + [(4, texts[4], "s", 1), (None, "cc by", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, row int").repartition(4, "doc_id")
    want = []
    for doc_id, text, *_ in rows:
        found = phrase_places(text)
        starts = [i for i, _ in found]
        want.append((doc_id, len(tokens(text)), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))))
    got = find_licenses(docs).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(want, key=str)
    assert all(set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in got if r["n_base"])


def test_edited_notices_are_found_and_other_texts_are_not(spark):
    def edited(text, every):
        some = tokens(text)
        return " ".join(w for i, w in enumerate(some) if i % every != 5) + " and more"

    names = sorted(NOTICES)
    docs = [(i, "some words before " + NOTICES[n]) for i, n in enumerate(names)]
    docs += [(100 + i, edited(NOTICES[n], 12)) for i, n in enumerate(names)]
    docs += [(200 + i, " ".join(tokens(NOTICES[n])[: len(tokens(NOTICES[n])) // 3])) for i, n in enumerate(names)]  # too little of it
    found = {r["doc_id"]: r for r in find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, n in enumerate(names):
        assert n in found[i]["labels"].split(",") and found[i]["score"] == 1
        assert n in found[100 + i]["labels"].split(",")
        assert n not in found[200 + i]["labels"].split(",")


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
