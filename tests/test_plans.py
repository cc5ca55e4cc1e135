"""Physical plans: native expressions only, no needless shuffles, pruned scans."""

import pytest

from forumpulse.operators import stats
from forumpulse.operators.messages import prepare_posts
from forumpulse.plans import monitoring, text
from forumpulse.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    monitoring.crawl_feed_stats, monitoring.detection_stats, monitoring.first_seen_posts,
    monitoring.top_terms_per_community, text.clean_post_text, text.tokenize_posts, text.count_post_words,
])
def test_no_python_evaluation(spark, small_tables, job):
    plan = plan_of(job(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_stateless_preparation_does_not_shuffle(spark, small_tables):
    plan = plan_of(prepare_posts(read_table(spark, small_tables, "crawl_messages")))
    assert "Exchange" not in plan
    assert plan.count("parse_json") + plan.count("parseJson") == 1


def test_first_arrivals_aggregate_before_the_shuffle(spark, small_tables):
    plan = plan_of(stats.crawl_post_state(read_table(spark, small_tables, "crawl_messages")))
    exchange = plan.index("Exchange hashpartitioning(community")
    partial = plan.index("partial_min(struct(timestamp")
    assert partial > exchange  # printed below the exchange, so it runs before it
    carried = plan[partial:plan.index("))", partial)]
    assert "words" in carried and "text" not in carried  # a word count travels, not the body


def test_metadata_jobs_read_only_the_columns_they_need(spark, small_tables):
    plan = plan_of(monitoring.topic_freshness(spark, small_tables))
    assert "ReadSchema: struct<topic:string,timestamp:timestamp>" in plan
    assert "value" not in plan
