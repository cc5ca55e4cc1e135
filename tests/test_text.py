"""Text rules: hand-made cases, laws, and a brute-force Python version."""

import random
import re
import string

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from forumpulse.functions.text import clean_text, count_words, join_tokens, tokenize
from forumpulse.operators.corpus import remove_stop_words
from forumpulse.sources.tables import read_table

# input, cleaned text, tokens, tokens without stop words
CASES = [
    ("I'm SO tired, don't ask!", "im so tired dont ask", ["im", "so", "tired", "dont", "ask"], ["im", "tired", "dont", "ask"]),
    ("[Update] rent is due", " rent is due", ["rent", "is", "due"], ["rent", "due"]),
    ("see [guide](https://x.example/a) today", "see  today", ["see", "today"], ["see", "today"]),
    ("visit WWW.example.org, thanks", "visit  thanks", ["visit", "thanks"], ["visit", "thanks"]),
    ("<b>bold</b>> move", "bold move", ["bold", "move"], ["bold", "move"]),
    ('<a href="http://x.example">link</a> end', "a href end", ["a", "href", "end"], ["href", "end"]),
    ("[open\nclose] end", "openclose end", ["openclose", "end"], ["openclose", "end"]),
    ("[open\rclose] end", "open\rclose end", ["open", "close", "end"], ["open", "close", "end"]),
    ("well-being\nsnake_case", "wellbeingsnakecase", ["wellbeingsnakecase"], ["wellbeingsnakecase"]),
    ("covid-19 cost $40 on day2", " cost  on ", ["cost", "on"], ["cost"]),
    ("Naïve café", "naïve café", ["na", "ve", "caf"], ["na", "ve", "caf"]),
    ("the storm and the storm", "the storm and the storm", ["the", "storm", "and", "the", "storm"], ["storm", "storm"]),
    ("123 !!!", " ", [], []),
    ("", "", [], []),
]


def _run(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_hand_made_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    out = df.select("i", clean_text("t").alias("clean")).withColumn("words", tokenize("clean"))
    out = remove_stop_words(out, "words", "filtered").orderBy("i").collect()
    for row, (raw, clean, words, filtered) in zip(out, CASES):
        assert row["clean"] == clean, raw
        assert row["words"] == words, raw
        assert row["filtered"] == filtered, raw


def test_null_text(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = df.select(clean_text("t").alias("c"), tokenize(clean_text("t")).alias("w"), count_words("t").alias("n")).first()
    assert row["c"] is None and row["w"] == [] and row["n"] == 0


def test_full_unicode_lower_case(spark):
    # Dotted capital I gains a combining dot; a word-final capital sigma becomes final sigma.
    assert _run(spark, ["\u0130STANBUL \u039f\u0394\u039f\u03a3"], clean_text("t")) == ["i\u0307stanbul \u03bf\u03b4\u03bf\u03c2"]
    assert _run(spark, ["\u0130STANBUL"], tokenize(clean_text("t"))) == [["i", "stanbul"]]


# A brute-force version of the rules with Python's re, for comparison.
_PUNCT = "[" + re.escape(string.punctuation) + "]"
_NOT_LINE_BREAK = "[^\n\r\u0085\u2028\u2029]"


def python_clean(text):
    if text is None:
        return None
    out = text.lower()
    out = re.sub(r"\[" + _NOT_LINE_BREAK + r"*?\]", "", out)
    out = re.sub(r"(?:https?://|www\.)[^ \t\n\x0b\f\r]+", "", out)
    out = re.sub("<" + _NOT_LINE_BREAK + "*?>+", "", out)
    out = re.sub(_PUNCT, "", out)
    out = out.replace("\n", "")
    return re.sub(r"[A-Za-z0-9]*[0-9][A-Za-z0-9]*", "", out)


def python_tokens(text):
    return re.findall(r"[A-Za-z0-9_]+", (text or "").lower())


_SPACE = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {chr(c) for c in range(0x2000, 0x200B)}


def python_words(text):
    n, inside = 0, False
    for ch in text or "":
        if ch in _SPACE:
            inside = False
        elif not inside:
            n, inside = n + 1, True
    return n


def _random_texts(n, seed=7):
    rnd = random.Random(seed)
    alphabet = list("abcXYZ019 _-'[]<>()/:.wht\n\r\t\x0b\xa0\u200b\u00e9\u20ac\u03a3\u0130\U0001f600\u2028\u0085") + ["http://", "https://", "www.", "[x]", "<p>"]
    return ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40))) for _ in range(n)]


def test_rules_match_brute_force_on_random_texts(spark):
    texts = _random_texts(600)
    cleaned = _run(spark, texts, clean_text("t"))
    tokens = _run(spark, texts, tokenize(clean_text("t")))
    words = _run(spark, texts, count_words("t"))
    for t, c, w, n in zip(texts, cleaned, tokens, words):
        assert c == python_clean(t), repr(t)
        assert w == python_tokens(python_clean(t)), repr(t)
        assert n == python_words(t), repr(t)


def test_rules_match_brute_force_on_submissions(spark, small_tables):
    subs = read_table(spark, small_tables, "submissions").select("selftext").collect()
    texts = [r[0] for r in subs]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(F.col("t"), clean_text("t").alias("c"), count_words("t").alias("n")).collect()
    for r in got:
        assert r["c"] == python_clean(r["t"])
        assert r["n"] == python_words(r["t"])


def test_word_count_laws(spark):
    base = ["one two  three", "  one two three  ", "ONE TWO three", "a\u200bb c", "a\u00a0b\u3000c"]
    assert _run(spark, base, count_words("t")) == [3, 3, 3, 2, 3]


def test_tokens_round_trip_and_case(spark):
    texts = _random_texts(200, seed=3)
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(tokenize(clean_text("t")).alias("w"))
    rows = df.select("w", tokenize(join_tokens("w")).alias("again"), tokenize(F.upper(join_tokens("w"))).alias("upper")).collect()
    for r in rows:
        assert r["w"] == r["again"] == r["upper"]
        assert all(tok and tok == tok.lower() for tok in r["w"])


def test_stop_words_match_the_feature_library(spark):
    words = ["the", "storm", "dont", "im", "THE", "and", "and", "rain", "i", "me"]
    df = spark.createDataFrame([(words,)], "words array<string>")
    ours = remove_stop_words(df, "words", "filtered").first()["filtered"]
    stock = StopWordsRemover(inputCol="words", outputCol="filtered").transform(df).first()["filtered"]
    assert ours == stock == ["storm", "dont", "im", "rain"]


@pytest.mark.parametrize("text", ["a" * 20000 + "1", ("word " * 4000) + "x9"])
def test_long_texts_are_processed_whole(spark, text):
    assert _run(spark, [text], clean_text("t")) == [python_clean(text)]


def test_tokens_equal_the_regex_tokenizer(spark):
    from pyspark.ml.feature import RegexTokenizer

    texts = [t for t in _random_texts(300, seed=11)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn("c", clean_text("t"))
    stock = RegexTokenizer(inputCol="c", outputCol="stock", pattern="\\W", minTokenLength=1).transform(df)
    rows = stock.select("i", "stock", tokenize("c", lower_first=False).alias("ours")).collect()
    for r in rows:
        assert r["ours"] == [w for w in r["stock"] if w], texts[r["i"]]


def test_word_counts_equal_python_split(spark):
    texts = _random_texts(400, seed=13)
    for t, n in zip(texts, _run(spark, texts, count_words("t"))):
        assert n == len(t.split()), repr(t)


def test_rules_hold_for_generated_texts(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("aZ09 _-'[]<>()/:.\n\r\t\x0b\xa0\u200b\u00e9\u03a3\u0130\u2028\u0085") + ["http://", "www.", "<b>", "[x]"])
    texts = st.lists(alphabet, max_size=30).map("".join)

    @settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
    @given(st.lists(texts, min_size=1, max_size=20))
    def check(batch):
        cleaned = _run(spark, batch, clean_text("t"))
        counts = _run(spark, batch, count_words("t"))
        for t, c, n in zip(batch, cleaned, counts):
            assert c == python_clean(t)
            assert n == len(t.split())

    check()
