"""Reference SQL (DuckDB dialect) for the topic statistics, used by the tests.

Each constant states what the job of the same name in ``monitoring`` returns,
over views named after the tables. Decoding follows the job's rules: a value
that is not a valid UTF-8 JSON object gives nulls in every field.
"""

# Crawl messages decoded to the five post fields, with arrival order columns.
DECODED_POSTS = r"""
decoded AS (
  SELECT partition, "offset", "timestamp",
         CASE WHEN ok THEN try(json_extract_string(s, '$.subreddit')) END AS community,
         CASE WHEN ok THEN try(json_extract_string(s, '$.post_id')) END AS post_id,
         CASE WHEN ok THEN try(json_extract_string(s, '$.text')) END AS text,
         CASE WHEN ok THEN
           CASE WHEN try(json_type(s, '$.social_timestamp')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                  THEN CAST(try(json_extract_string(s, '$.social_timestamp')) AS DOUBLE)
                WHEN try(json_type(s, '$.social_timestamp')) = 'VARCHAR'
                     AND regexp_matches(try(json_extract_string(s, '$.social_timestamp')),
                                        '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN TRY_CAST(try(json_extract_string(s, '$.social_timestamp')) AS DOUBLE)
           END
         END AS social_timestamp,
         CASE WHEN ok THEN try(json_extract_string(s, '$.url')) END AS url
  FROM (SELECT *, coalesce(try(json_type(s)) = 'OBJECT', false) AS ok
        FROM (SELECT partition, "offset", "timestamp", try(decode(value)) AS s FROM crawl_messages))
)
"""

# Detection messages decoded to their five fields.
DECODED_DETECTIONS = r"""
detections AS (
  SELECT partition, "offset", "timestamp",
         CASE WHEN ok THEN
           CASE WHEN try(json_type(s, '$.label_pred')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                  THEN CAST(try(json_extract_string(s, '$.label_pred')) AS DOUBLE)
                WHEN try(json_type(s, '$.label_pred')) = 'VARCHAR'
                     AND regexp_matches(try(json_extract_string(s, '$.label_pred')),
                                        '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN TRY_CAST(try(json_extract_string(s, '$.label_pred')) AS DOUBLE)
           END
         END AS label_pred,
         CASE WHEN ok THEN try(json_extract_string(s, '$.subreddit')) END AS community,
         CASE WHEN ok THEN try(json_extract_string(s, '$.post_id')) END AS post_id,
         CASE WHEN ok THEN try(json_extract_string(s, '$.text')) END AS text
  FROM (SELECT *, coalesce(try(json_type(s)) = 'OBJECT', false) AS ok
        FROM (SELECT partition, "offset", "timestamp", try(decode(value)) AS s FROM detected_messages))
)
"""

# Words of a text: runs of characters that are not white space.
WORDS = r"coalesce(len(regexp_extract_all({0}, '[^\x09-\x0D\x1C-\x20\x{{85}}\p{{Z}}]+')), 0)"

FIRST_SEEN_POSTS = f"""
WITH {DECODED_POSTS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY community, post_id ORDER BY "timestamp", partition, "offset") AS rn,
            count(*) OVER (PARTITION BY community, post_id) AS copies
  FROM decoded WHERE community IS NOT NULL
)
SELECT community, post_id, CAST(copies AS BIGINT) AS copies, partition AS first_partition,
       "offset" AS first_offset, "timestamp" AS first_timestamp, text AS first_text
FROM ranked WHERE rn = 1
"""

CRAWL_FEED_STATS = f"""
WITH {DECODED_POSTS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY community, post_id ORDER BY "timestamp", partition, "offset") AS rn
  FROM decoded WHERE community IS NOT NULL
)
SELECT community, CAST(count(*) AS BIGINT) AS total_posts,
       CAST(count_if(rn = 1) AS BIGINT) AS unique_posts,
       avg(CASE WHEN rn = 1 THEN {WORDS.format('text')} END) AS avg_words
FROM ranked GROUP BY community
"""

POST_STATE = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY community, post_id ORDER BY "timestamp", partition, "offset") AS rn,
            count(*) OVER (PARTITION BY community, post_id) AS copies
  FROM detections WHERE community IS NOT NULL
)
"""

DETECTION_STATS = f"""
WITH {DECODED_DETECTIONS}, {POST_STATE}
SELECT community, CAST(count(*) AS BIGINT) AS total_posts,
       CAST(count_if(rn = 1) AS BIGINT) AS unique_posts,
       CAST(count_if(rn = 1 AND label_pred = 1.0) AS BIGINT) AS unique_flagged,
       avg(CASE WHEN rn = 1 THEN {WORDS.format('text')} END) AS avg_words
FROM ranked GROUP BY community
"""

COMPACT_POST_STATE = f"""
WITH {DECODED_DETECTIONS}, {POST_STATE}
SELECT community, post_id, CAST(copies AS BIGINT) AS copies, label_pred AS first_label_pred,
       CAST({WORDS.format('text')} AS INTEGER) AS first_words,
       partition AS first_partition, "offset" AS first_offset
FROM ranked WHERE rn = 1
"""

FLAGGED_POSTS = f"""
WITH {DECODED_DETECTIONS}, {POST_STATE}
SELECT community, post_id, CAST(copies AS BIGINT) AS copies, "timestamp" AS first_timestamp,
       CAST({WORDS.format('text')} AS INTEGER) AS first_words
FROM ranked WHERE rn = 1 AND label_pred = 1.0
"""

UNSTABLE_PREDICTIONS = f"""
WITH {DECODED_DETECTIONS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY community, post_id ORDER BY "timestamp", partition, "offset") AS rn
  FROM detections WHERE community IS NOT NULL AND post_id IS NOT NULL AND label_pred IS NOT NULL
)
SELECT community, post_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count_if(label_pred = 1.0) AS BIGINT) AS flagged_copies,
       max(CASE WHEN rn = 1 THEN label_pred END) AS first_label_pred
FROM ranked GROUP BY community, post_id
HAVING count_if(label_pred = 1.0) > 0 AND count_if(label_pred = 0.0) > 0
"""

EDITED_POSTS = f"""
WITH {DECODED_POSTS}
SELECT community, post_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT text) AS BIGINT) AS distinct_texts
FROM decoded WHERE community IS NOT NULL AND post_id IS NOT NULL AND text IS NOT NULL
GROUP BY community, post_id HAVING count(DISTINCT text) >= 2
"""

TOPIC_FRESHNESS = """
SELECT topic, max("timestamp") AS last_timestamp, CAST(count(*) AS BIGINT) AS messages
FROM (SELECT topic, "timestamp" FROM crawl_messages UNION ALL SELECT topic, "timestamp" FROM detected_messages)
GROUP BY topic
"""

TOPIC_PARTITION_OFFSETS = """
SELECT topic, partition, CAST(count(*) AS BIGINT) AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing_offsets,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM (SELECT topic, partition, "offset", "timestamp" FROM crawl_messages
      UNION ALL SELECT topic, partition, "offset", "timestamp" FROM detected_messages)
GROUP BY topic, partition
"""

MOST_REPOSTED_POSTS = f"""
WITH {DECODED_POSTS},
posts AS (SELECT community, post_id, CAST(count(*) AS BIGINT) AS copies FROM decoded
          WHERE community IS NOT NULL GROUP BY community, post_id),
ranked AS (SELECT CAST(rank() OVER (ORDER BY copies DESC) AS INTEGER) AS rank, * FROM posts)
SELECT rank, community, post_id, copies FROM ranked WHERE rank <= 10
"""

COMMUNITY_WATCH_COVERAGE = f"""
WITH {DECODED_POSTS},
crawled AS (SELECT lower(community) AS community, CAST(count(*) AS BIGINT) AS messages,
                   CAST(count(DISTINCT post_id) AS BIGINT) AS unique_posts
            FROM decoded WHERE community IS NOT NULL GROUP BY lower(community)),
listed AS (SELECT lower(community) AS community, bool_or(active) AS active FROM watched_communities GROUP BY 1)
SELECT coalesce(c.community, l.community) AS community, l.community IS NOT NULL AS watched, l.active,
       coalesce(c.messages, 0) AS messages, coalesce(c.unique_posts, 0) AS unique_posts
FROM crawled c FULL OUTER JOIN listed l ON c.community = l.community
"""

UNDETECTED_POSTS = f"""
WITH {DECODED_POSTS}, {DECODED_DETECTIONS},
crawled AS (SELECT DISTINCT community, post_id FROM decoded
            WHERE community IS NOT NULL AND post_id IS NOT NULL AND text IS NOT NULL
              AND social_timestamp IS NOT NULL AND url IS NOT NULL),
detected AS (SELECT DISTINCT community, post_id FROM detections WHERE community IS NOT NULL AND post_id IS NOT NULL)
SELECT c.community, CAST(count(*) AS BIGINT) AS crawled_posts, CAST(count(d.post_id) AS BIGINT) AS detected_posts,
       CAST(count(*) - count(d.post_id) AS BIGINT) AS undetected_posts
FROM crawled c LEFT JOIN detected d ON c.community = d.community AND c.post_id = d.post_id
GROUP BY c.community
"""

DECODE_CRAWL_MESSAGES = f"""
WITH {DECODED_POSTS}
SELECT partition, "offset", community, post_id, text, social_timestamp, url FROM decoded
"""

REJECT_BAD_MESSAGES = f"""
WITH {DECODED_POSTS},
checked AS (
  SELECT m.partition, m."offset", try(decode(m.value)) AS value_text, m.value IS NULL AS null_value,
         NOT coalesce(try(json_type(try(decode(m.value)))) = 'OBJECT', false) AS not_json,
         d.community IS NULL OR d.post_id IS NULL OR d.text IS NULL OR d.social_timestamp IS NULL OR d.url IS NULL AS incomplete
  FROM crawl_messages m JOIN decoded d ON m.partition = d.partition AND m."offset" = d."offset"
)
SELECT partition, "offset", value_text,
       CASE WHEN null_value THEN 'null_value' WHEN not_json THEN 'not_json' ELSE 'incomplete' END AS reason
FROM checked WHERE null_value OR not_json OR incomplete
"""

# Complete crawl messages, cleaned and tokenised (rules as in text_sql).
PREPARE_CRAWL_MESSAGES = f"""
WITH {DECODED_POSTS}
SELECT partition, "offset", community, post_id, {{clean}} AS clean_text,
       {{tokens}} AS words, social_timestamp, url
FROM decoded
WHERE community IS NOT NULL AND post_id IS NOT NULL AND text IS NOT NULL
  AND social_timestamp IS NOT NULL AND url IS NOT NULL
"""

# Document vectors of the first text of every crawled post: the sum of known
# token vectors over the number of all tokens, zeros without a known token.
EMBED_CRAWL_POSTS = f"""
WITH {DECODED_POSTS},
firsts AS (
  SELECT community, post_id, text FROM (
    SELECT *, row_number() OVER (PARTITION BY community, post_id ORDER BY "timestamp", partition, "offset") AS rn
    FROM decoded WHERE community IS NOT NULL) WHERE rn = 1
),
docs AS (SELECT community, post_id, {{tokens_of_clean_text}} AS words FROM firsts),
tokens AS (SELECT community, post_id, unnest(words) AS word FROM docs),
dims AS (
  SELECT t.community, t.post_id, d.i, sum(v.vector[d.i]) AS s
  FROM tokens t JOIN word_vectors v ON t.word = v.word, range(1, 101) d(i)
  GROUP BY t.community, t.post_id, d.i
),
sums AS (SELECT community, post_id, list(s ORDER BY i) AS total FROM dims GROUP BY community, post_id)
SELECT d.community, d.post_id,
       CASE WHEN s.total IS NULL OR len(d.words) = 0 THEN list_transform(range(100), lambda x: 0.0::DOUBLE)
            ELSE list_transform(s.total, lambda x: x / len(d.words)) END AS embedding
FROM docs d LEFT JOIN sums s ON d.community IS NOT DISTINCT FROM s.community AND d.post_id IS NOT DISTINCT FROM s.post_id
"""

# The ten most frequent non-stop-word terms per community, over the cleaned
# first text of each distinct post (``{stop_words}`` is the list literal).
TOP_TERMS_PER_COMMUNITY = f"""
WITH {DECODED_POSTS},
firsts AS (
  SELECT community, text FROM (
    SELECT *, row_number() OVER (PARTITION BY community, post_id ORDER BY "timestamp", partition, "offset") AS rn
    FROM decoded WHERE community IS NOT NULL) WHERE rn = 1 AND text IS NOT NULL
),
terms AS (
  SELECT community, unnest(list_filter({{tokens_of_clean_text}}, lambda w: NOT list_contains({{stop_words}}, lower(w)))) AS term
  FROM firsts
),
counted AS (SELECT community, term, CAST(count(*) AS BIGINT) AS occurrences FROM terms GROUP BY community, term),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY community ORDER BY occurrences DESC) AS INTEGER) AS rank FROM counted)
SELECT community, rank, term, occurrences FROM ranked WHERE rank <= 10
"""

FLAG_RATE_BY_DAY = f"""
WITH {DECODED_DETECTIONS}, {POST_STATE}
SELECT community, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS unique_posts,
       CAST(count_if(label_pred = 1.0) AS BIGINT) AS unique_flagged,
       100.0 * count_if(label_pred = 1.0) / count(*) AS flagged_pct
FROM ranked WHERE rn = 1 GROUP BY 1, 2
"""

CRAWL_DELAY_STATS = f"""
WITH {DECODED_POSTS},
firsts AS (
  SELECT community, epoch_us("timestamp") / 1e6 - social_timestamp AS delay FROM (
    SELECT *, row_number() OVER (PARTITION BY community, post_id ORDER BY "timestamp", partition, "offset") AS rn
    FROM decoded WHERE community IS NOT NULL) WHERE rn = 1
)
SELECT community, CAST(count(*) AS BIGINT) AS unique_posts, CAST(count(delay) AS BIGINT) AS timed_posts,
       avg(delay) AS avg_delay_s, max(delay) AS max_delay_s, CAST(count_if(delay > 86400) AS BIGINT) AS late_posts
FROM firsts GROUP BY community
"""

UNANSWERED_FLAGGED_POSTS = f"""
WITH flagged AS ({FLAGGED_POSTS}),
latest AS (SELECT *, rank() OVER (PARTITION BY subreddit, id ORDER BY retrieved_at DESC) AS r FROM submissions)
SELECT f.community, f.post_id, f.first_timestamp AS flagged_at, max(l.url) AS url
FROM flagged f JOIN latest l ON l.subreddit = f.community AND l.id = f.post_id AND l.r = 1
GROUP BY ALL
HAVING max(l.num_comments) = 0 AND NOT coalesce(bool_or(l.selftext IN ('[deleted]', '[removed]')), false)
"""

DETECTION_LATENCY = f"""
WITH {DECODED_POSTS}, {DECODED_DETECTIONS},
crawled AS (
  SELECT community, post_id, min("timestamp") AS t FROM decoded
  WHERE community IS NOT NULL AND post_id IS NOT NULL AND text IS NOT NULL AND social_timestamp IS NOT NULL AND url IS NOT NULL
  GROUP BY ALL
),
delays AS (
  SELECT c.community, c.post_id, min(epoch_us(d."timestamp") - epoch_us(c.t)) AS delay
  FROM crawled c LEFT JOIN detections d ON d.community = c.community AND d.post_id = c.post_id AND d."timestamp" >= c.t
  GROUP BY ALL
)
SELECT community, count(*) AS crawled_posts, count(delay) AS predicted_posts,
       quantile_disc(delay, 0.5) / 1e6 AS median_seconds, quantile_disc(delay, 0.95) / 1e6 AS p95_seconds
FROM delays GROUP BY community
"""

MODEL_DRIFT_BY_WEEK = f"""
WITH state AS ({COMPACT_POST_STATE}),
weeks AS (
  SELECT CAST(date_trunc('week', d."timestamp") AS DATE) AS week_start, count(*) AS posts,
         count_if(s.first_label_pred = 1) AS flagged_posts
  FROM state s JOIN detected_messages d ON d.partition = s.first_partition AND d."offset" = s.first_offset
  GROUP BY 1
),
runs AS (
  SELECT w.week_start, e.run_id, e.model, e.accuracy_pct,
         row_number() OVER (PARTITION BY w.week_start ORDER BY e.run_id DESC, e.accuracy_pct DESC, e.candidate_order) AS r
  FROM weeks w JOIN model_evaluations e ON e.evaluated_at < w.week_start + INTERVAL 7 DAY AND e.accuracy_pct > 0
)
SELECT w.week_start, w.posts, w.flagged_posts, 100.0 * w.flagged_posts / w.posts AS flagged_pct,
       r.run_id, r.model, r.accuracy_pct AS heldout_accuracy_pct
FROM weeks w LEFT JOIN runs r ON r.week_start = w.week_start AND r.r = 1
"""

# Messages of deleted posts, which a purge removes from both topics.
PURGE_DELETED_POSTS = f"""
WITH {DECODED_POSTS}, {DECODED_DETECTIONS},
latest AS (SELECT *, rank() OVER (PARTITION BY subreddit, id ORDER BY retrieved_at DESC) AS r FROM submissions),
deleted AS (SELECT DISTINCT subreddit AS community, id AS post_id FROM latest WHERE r = 1 AND selftext IN ('[deleted]', '[removed]'))
SELECT DISTINCT m.topic, m.partition, m."offset", community, post_id
FROM decoded JOIN deleted USING (community, post_id) JOIN crawl_messages m ON m.partition = decoded.partition AND m."offset" = decoded."offset"
UNION ALL
SELECT DISTINCT m.topic, m.partition, m."offset", community, post_id
FROM detections JOIN deleted USING (community, post_id) JOIN detected_messages m ON m.partition = detections.partition AND m."offset" = detections."offset"
"""

TOP_FLAGGED_TERMS = f"""
WITH {DECODED_DETECTIONS}, {POST_STATE},
terms AS (
  SELECT community,
         unnest(list_filter(coalesce(regexp_extract_all(lower(text), '[A-Za-z0-9_]+'), []),
                            lambda w: NOT list_contains({{stop_words}}, lower(w)))) AS term
  FROM ranked WHERE rn = 1 AND label_pred = 1.0 AND text IS NOT NULL
),
counted AS (SELECT community, term, CAST(count(*) AS BIGINT) AS occurrences FROM terms GROUP BY community, term),
ranked_terms AS (SELECT *, CAST(rank() OVER (PARTITION BY community ORDER BY occurrences DESC) AS INTEGER) AS rank
                 FROM counted)
SELECT community, rank, term, occurrences FROM ranked_terms WHERE rank <= 10
"""


def _fill_text_rules(sql: str) -> str:
    from forumpulse.plans import text_sql

    return sql.replace("{clean}", text_sql.CLEAN.format("text")).replace(
        "{tokens}", text_sql.TOKENS.format(text_sql.CLEAN.format("text"))
    ).replace("{tokens_of_clean_text}", text_sql.TOKENS.format(text_sql.CLEAN.format("text")))


PREPARE_CRAWL_MESSAGES = _fill_text_rules(PREPARE_CRAWL_MESSAGES)
EMBED_CRAWL_POSTS = _fill_text_rules(EMBED_CRAWL_POSTS)
TOP_TERMS_PER_COMMUNITY = _fill_text_rules(TOP_TERMS_PER_COMMUNITY)
TOP_FLAGGED_TERMS = _fill_text_rules(TOP_FLAGGED_TERMS)
