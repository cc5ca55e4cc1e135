"""Allows or blocks pages by their URL: by rule where one fits, else by what its words suggest.

Host names often run words together. Word counts of the pages' own text tell how
to split them (the most likely split under a unigram model, found by Viterbi).
A multinomial naive Bayes model then learns the words of hosts and paths from
the pages that rules judge, and judges the others.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.llm.components import written
from forumpulse.sources.tables import read_table

# (verdict, host, path): fits the host, its subdomains, and paths that start with the path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
LONGEST_WORD = 24


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest of ``rules`` that fits, as text, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, h, p in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        rule, verdict = F.when(fits, h + p).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def _split(name: str, pieces: list, total: int) -> list[str]:
    """The most likely words of ``name``; ``pieces`` are (start, end, count) of the words that it holds."""
    ending: dict[int, list] = {}
    for start, end, n in pieces or ():
        ending.setdefault(end, []).append((start, log(n / total)))
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        odd = (end - 1, -log(total) - 5)  # a character that belongs to no known word
        best.append(max((best[s][0] + w, s) for s, w in [odd, *ending.get(end, [])]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for the distinct ``name`` of ``names``, by the word counts (word, n) of ``counts``."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    names = names.select("name").distinct()
    ends = F.expr(f"explode(flatten(transform(sequence(0, length(name) - 1), s -> transform(sequence(s + 2, greatest(s + 2, least(length(name), s + {LONGEST_WORD}))), e -> struct(s as start, e as end)))))")
    parts = names.where("length(name) > 1").select("name", ends.alias("at")).where("at.end <= length(name)")
    parts = parts.withColumn("word", F.expr("substring(name, at.start + 1, at.end - at.start)")).join(counts, "word")
    found = parts.groupBy("name").agg(F.collect_list(F.struct("at.start", "at.end", "n")).alias("pieces"))
    split = F.udf(lambda name, pieces: _split(name, pieces, total), "array<string>")
    return names.join(found, "name", "left").select("name", split("name", "pieces").alias("words"))


def word_counts(pages: DataFrame) -> DataFrame:
    """(word, n) of all runs of a-z in the text of ``html``, tags left out, that occur more than once."""
    text = F.lower(F.regexp_replace("html", "<[^>]*>", " "))
    words = pages.select(F.explode(F.split(text, "[^a-z]+")).alias("word"))
    return words.where(f"length(word) between 2 and {LONGEST_WORD}").groupBy("word").agg(F.count("*").alias("n")).where("n > 1")


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Judge all ``pages`` (``page_id``, ``url``, ``html``).

    Returns page_id, host, path, rule (null where none fits) and verdict.
    Without words that tell, or with no page that a rule judges, a page is
    allowed. Repeated rows all stay; null texts have no words.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("ruled"))

    places = judged.groupBy("host", "path", "ruled").agg(F.count("*").alias("pages"))
    names = places.select("host").distinct().select("host", F.explode(F.split("host", r"\.")).alias("name"))
    # Both tables are small and read several times below; without them each time would read all texts again.
    counts = written(word_counts(pages), "page_words")
    split = written(names.join(segment_names(names, counts), "name").select("host", F.explode("words").alias("word")), "host_words")
    of_path = F.explode(F.split(F.regexp_replace(F.lower("path"), r"\d+", "0"), r"[^\p{L}0]+"))
    words = places.join(split, "host").select("host", "path", "ruled", "pages", F.concat(F.lit("host "), "word").alias("word"))
    words = words.union(places.select("host", "path", "ruled", "pages", of_path.alias("word")).where("word != ''"))

    seen = [F.sum(F.when(F.col("ruled") == v, F.col("pages")).otherwise(0)).alias(v) for v in ("allow", "block")]
    table = words.groupBy("word").agg(*seen).where("allow + block > 0")
    sums = table.agg(F.sum("allow"), F.sum("block"), F.count("*")).first()
    prior = places.agg(*seen).first()
    weights = table.select("word", (F.log((F.col("block") + 1) / F.lit(float((sums[1] or 0) + sums[2]))) - F.log((F.col("allow") + 1) / F.lit(float((sums[0] or 0) + sums[2])))).alias("weight"))
    start = log(((prior["block"] or 0) + 1) / ((prior["allow"] or 0) + 1))
    scores = words.where("ruled is null").join(weights, "word").groupBy("host", "path").agg((F.sum("weight") + start).alias("score"))
    likely = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.join(scores, ["host", "path"], "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", likely).alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``judge_urls`` for the whole table ``pages``."""
    return judge_urls(read_table(spark, folder, "pages"))
