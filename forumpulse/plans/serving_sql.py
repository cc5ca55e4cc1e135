"""Reference SQL (DuckDB dialect) for model choice and submissions, used by the tests."""

CHOOSE_BEST_MODEL = """
SELECT run_id, model, candidate_order, accuracy_pct, model_path
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY accuracy_pct DESC, candidate_order) AS rn
      FROM (SELECT DISTINCT * FROM model_evaluations) WHERE accuracy_pct > 0)
WHERE rn = 1
"""

SERVE_CURRENT_MODEL = f"""
SELECT run_id, model, accuracy_pct, model_path FROM ({CHOOSE_BEST_MODEL}) ORDER BY run_id DESC LIMIT 1
"""

COLLECT_CRAWL_POSTS = """
SELECT s.subreddit AS community, s.id AS post_id, s.selftext AS text, s.created_utc AS social_timestamp, s.url
FROM submissions s
WHERE lower(s.subreddit) IN (SELECT lower(community) FROM watched_communities WHERE active)
"""

MIRROR_CRAWL_TOPIC = "SELECT * FROM crawl_messages"
