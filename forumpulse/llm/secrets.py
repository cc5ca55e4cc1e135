"""Finds secrets in documents by regular expressions, helped by a trigram index.

Each rule's expression tells which trigrams any match must hold: a choice of
sets, any one of which has to be there as a whole. The inverted index lists the
documents of every such trigram. Intersecting its lists gives the few documents
that a rule can match at all, and only those are searched. Rules without
mandatory trigrams search every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.llm.components import written
from forumpulse.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if its ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
BASE = ("assign", "access", "hex")


def _literals(parsed) -> list[list[str]]:
    """The ways to match a parsed expression, each as the literal runs it surely holds, in order.

    Runs of one way are apart: anything may lie between them.
    """
    ways = [[""]]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            more = [[chr(value)]]
        elif name == "SUBPATTERN":
            more = _literals(value[3])
        elif name == "BRANCH":
            more = [way for branch in value[1] for way in _literals(branch)]
        elif name == "IN" and len(value) <= 4 and all(str(k) == "LITERAL" for k, _ in value):
            more = [[chr(c)] for _, c in value]
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0]:
            more = [[*way, ""] for way in _literals(value[2])]
        elif name == "AT":
            continue
        else:
            more = [["", ""]]
        # The last run of what came before goes on with the first of what follows.
        ways = [[*a[:-1], a[-1] + b[0], *b[1:]] for a, b in product(ways, more)]
    return ways


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Sets of lower-case trigrams, one of which every match holds in full; None if a match may hold none."""
    ways = {tuple(sorted({run[i : i + 3].lower() for run in way for i in range(len(run) - 2)})) for way in _literals(_parser.parse(pattern))}
    return None if () in ways else sorted(map(list, ways))


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: (trigram, key) for each of ``trigrams`` that a document's lower-cased text holds."""
    low = docs.select(_key().alias("key"), F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select("key", F.explode(held).alias("trigram")).select("trigram", "key")


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(key, kinds): the rules that may match a document, by intersecting the index's lists."""
    wanted = [(r.kind, way, t, len(q)) for r in rules for way, q in enumerate(trigram_query(r.pattern) or []) for t in q]
    query = docs.sparkSession.createDataFrame(wanted, "kind string, way int, trigram string, n int")
    index = trigram_index(docs, sorted({t for *_, t, _ in wanted})).distinct()
    met = index.join(F.broadcast(query), "trigram").groupBy("key", "kind", "way", "n").count().where("count = n")
    return met.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: Rule) -> Column:
    """Places of ``rule``'s matches in ``text``, from the lengths of the matches and of what lies between them."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("chars"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.length).alias("counted"),
    )
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,counted:int>>").alias("spans"))
    spans = F.aggregate(
        parts,
        nothing,
        lambda s, p: F.struct(
            (s.at + p.gap + F.coalesce(p.chars, F.lit(0))).alias("at"),
            F.when(p.chars.isNull(), s.spans)
            .otherwise(F.concat(s.spans, F.array(F.struct((s.at + p.gap).alias("start"), (s.at + p.gap + p.chars).alias("end"), p.counted.alias("counted")))))
            .alias("spans"),
        ),
        lambda s: s.spans,
    )
    return F.filter(spans, lambda s: s.counted >= rule.least)


def _named(spans: Column, place: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s.start.alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), s.end.alias("end")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All matches of ``rules`` in ``docs`` (``doc_id``, ``text``), one row for each document.

    Returns doc_id and spans: (start, place, kind, end), in order of start and
    then of the rules; positions count characters, ends are exclusive. Matches
    of one rule don't overlap. Null texts are empty. Repeated rows all stay.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kinds = written(candidates(docs, rules), "secret_candidates")
    docs = docs.withColumn("key", _key()).join(kinds, "key", "left")
    found = []
    for place, rule in enumerate(rules):
        spans = _named(_spans(rule), place, rule.kind)
        maybe = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        found.append(F.when(maybe & F.col("text").rlike(rule.pattern), spans).otherwise(F.array()))
    return docs.select("doc_id", F.sort_array(F.concat(*found)).alias("spans"))


def _of(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s.kind.isin(*kinds))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in all of ``documents``."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = [F.size(_of(k)).cast("long").alias(f"n_{k}") for k in BASE]
    return found.select("doc_id", *count, F.sha2(_joined(_of(*BASE)), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
