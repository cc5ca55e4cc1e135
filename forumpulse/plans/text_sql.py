"""Reference SQL (DuckDB dialect) for the text and label jobs, used by the tests.

DuckDB's regular expressions are RE2, so the patterns are spelled for RE2:
'.' becomes an explicit class without line breaks, and VT joins the white-space class.
DuckDB's lower() maps 'İ' to a plain 'i' and never produces a final sigma,
so the text is first mapped the way the full Unicode lower-casing does.
Where a query drops stop words, ``{stop_words}`` stands for them (see ``sql_list``).
"""


def sql_list(words: list[str]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


# Lower-case with the full Unicode mapping for the two letters DuckDB differs on.
LOWER = (
    r"lower(regexp_replace(replace({0}, 'İ', 'i' || chr(775)), "
    r"'(\p{{L}}\p{{M}}*)Σ([^\p{{L}}\p{{M}}]|$)', '\1ς\2', 'g'))"
)

# The cleaning chain over an expression.
CLEAN = (
    r"regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    + LOWER
    + r", '\[[^\n\r\x{{85}}\x{{2028}}\x{{2029}}]*?\]', '', 'g')"
    r", '(?:https?://|www\.)[^\s\x0B]+', '', 'g')"
    r", '<[^\n\r\x{{85}}\x{{2028}}\x{{2029}}]*?>+', '', 'g')"
    r", '[[:punct:]]', '', 'g')"
    r", '\n', '', 'g')"
    r", '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '', 'g')"
)

TOKENS = r"coalesce(regexp_extract_all(" + LOWER + r", '[A-Za-z0-9_]+'), [])"

WORDS = r"coalesce(len(regexp_extract_all({0}, '[^\x09-\x0D\x1C-\x20\x{{85}}\p{{Z}}]+')), 0)"

# A label parsed as a whole number, else null.
LABEL = (
    r"CASE WHEN regexp_matches(trim({0}, ' '), '^[+-]?([0-9]+(\.0*)?|\.0+)$') "
    r"THEN TRY_CAST(TRY_CAST(trim({0}, ' ') AS DECIMAL(38, 0)) AS INTEGER) END"
)

# A labelled row with no null anywhere and no NaN in a double column.
COMPLETE_ROW = """
id IS NOT NULL AND subreddit IS NOT NULL AND post_id IS NOT NULL AND sentence_range IS NOT NULL
AND text IS NOT NULL AND label IS NOT NULL AND confidence IS NOT NULL AND lower(CAST(confidence AS VARCHAR)) NOT LIKE '%nan%'
AND social_timestamp IS NOT NULL AND social_karma IS NOT NULL
AND syntax_ari IS NOT NULL AND lower(CAST(syntax_ari AS VARCHAR)) NOT LIKE '%nan%' AND sentiment IS NOT NULL AND lower(CAST(sentiment AS VARCHAR)) NOT LIKE '%nan%'
"""

CLEAN_POST_TEXT = f"SELECT id, retrieved_at, {CLEAN.format('selftext')} AS clean_text FROM submissions"

TOKENIZE_POSTS = (
    f"SELECT id, retrieved_at, {TOKENS.format(CLEAN.format('selftext'))} AS words FROM submissions"
)

COUNT_POST_WORDS = f"SELECT id, retrieved_at, CAST({WORDS.format('selftext')} AS INTEGER) AS n_words FROM submissions"

PARSE_LABELS = f"""
SELECT id, label AS label_raw, {LABEL.format('label')} AS label,
       coalesce({LABEL.format('label')} IN (0, 1), false) AS kept
FROM train_posts
"""

DROP_INCOMPLETE_ROWS = f"SELECT * FROM train_posts WHERE {COMPLETE_ROW}"

# Prepared rows of both labelled tables (without the stop-word column).
PREPARED = f"""
prepared AS (
  SELECT split, id, subreddit, post_id, label, clean_text, {TOKENS.format('clean_text')} AS words
  FROM (
    SELECT split, id, subreddit, post_id, {LABEL.format('label')} AS label, {CLEAN.format('text')} AS clean_text
    FROM (SELECT 'train' AS split, * FROM train_posts UNION ALL SELECT 'test' AS split, * FROM test_posts)
    WHERE {COMPLETE_ROW}
  ) WHERE label IN (0, 1)
)
"""

LABEL_BALANCE = f"""
WITH {PREPARED}
SELECT split, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(label = 1) AS BIGINT) AS positives,
       CAST(count_if(label = 0) AS BIGINT) AS negatives,
       100.0 * greatest(count_if(label = 1), count_if(label = 0)) / count(*) AS majority_rate
FROM prepared GROUP BY split
"""

CORPUS_VOCABULARY = f"""
WITH {PREPARED},
train AS (SELECT row_number() OVER () AS r, words FROM prepared WHERE split = 'train'),
tokens AS (SELECT r, unnest(words) AS word FROM train)
SELECT word, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT r) AS BIGINT) AS documents
FROM tokens GROUP BY word
"""

TEST_VOCABULARY_COVERAGE = f"""
WITH {PREPARED},
vocab AS (SELECT DISTINCT unnest(words) AS word FROM prepared WHERE split = 'train'),
test AS (SELECT row_number() OVER () AS r, id, words FROM prepared WHERE split = 'test'),
tokens AS (SELECT r, unnest(words) AS word FROM test),
known AS (SELECT t.r, count(*) AS n FROM tokens t JOIN vocab v ON t.word = v.word GROUP BY t.r)
SELECT id, CAST(len(words) AS INTEGER) AS tokens, CAST(coalesce(n, 0) AS INTEGER) AS known_tokens,
       CAST(len(words) - coalesce(n, 0) AS INTEGER) AS unknown_tokens
FROM test LEFT JOIN known USING (r)
"""

TOKEN_STRING_ROUND_TRIP = f"""
WITH {PREPARED}
SELECT id, array_to_string(words, ' ') AS words_str, words AS restored FROM prepared
"""

EMBED_DOCUMENTS = f"""
WITH {PREPARED},
test AS (SELECT row_number() OVER () AS r, id, words FROM prepared WHERE split = 'test'),
tokens AS (SELECT r, unnest(words) AS word FROM test),
dims AS (
  SELECT t.r, d.i, sum(v.vector[d.i]) AS s
  FROM tokens t JOIN word_vectors v ON t.word = v.word, range(1, 101) d(i)
  GROUP BY t.r, d.i
),
sums AS (SELECT r, list(s ORDER BY i) AS total FROM dims GROUP BY r)
SELECT id,
       CASE WHEN total IS NULL OR len(words) = 0 THEN list_transform(range(100), lambda x: 0.0::DOUBLE)
            ELSE list_transform(total, lambda x: x / len(words)) END AS embedding
FROM test LEFT JOIN sums USING (r)
"""

# Stop-word removal with the engine's default English list.
REMOVE_STOP_WORDS = (
    "SELECT id, retrieved_at, list_filter("
    + TOKENS.format(CLEAN.format("selftext"))
    + ", lambda w: NOT list_contains({stop_words}, lower(w))) AS filtered FROM submissions"
)
