"""Physical plans: no Python evaluation, parsing once, pushed filters, and
in-row lookups instead of joins for small configuration tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from feedweave import jobs
from feedweave.operators.locations import LocationNormalizer
from feedweave.plans import serving
from feedweave.sources.messages import parse_messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "filter_subscription", "serve_posts_users_by_month", "clean_user_profiles", "export_from_messages",
    "detach_user", "first_matching", "dedupe_posts",
])
def test_no_python_evaluation_and_one_parse(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("from_json(") <= 1


def test_stored_post_filters_reach_the_scan(spark, small_tables):
    plan = jobs.filter_since_lang(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), IsNotNull(lang), GreaterThanOrEqual(created_at" in plan


def test_small_gazetteer_and_watch_lists_need_no_join(spark, small_tables):
    for name in ("clean_user_profiles", "filter_subscription", "normalize_location"):
        plan = _plan(getattr(jobs, name)(spark, small_tables))
        assert "Join" not in plan, name


def test_latest_rows_aggregate_partially(spark, small_tables):
    plan = _plan(jobs.latest_per_key(spark, small_tables))
    assert "partial_max_by" in plan


def test_post_versions_hold_all_post_tables(spark):
    """Made-up posts, delivered again in another language, country or month, or without a time."""
    def message(seq, post_id, lang, country, created):
        post = {"id": post_id, "lang": lang, "text": f"t{seq}", "created_at": created, "user": {"id": seq % 3, "name": f"n{seq}"}}
        box = {"coordinates": [[[1.0, 2.0], [3.0, 4.0]], [[5.0, 6.0], [7.0, 8.0]]]}
        return seq, json.dumps(post | ({"place": {"country_code": "NP", "country": country, "bounding_box": box}} if country else {}))

    january, march = "Wed Jan 10 10:00:00 +0000 2024", "Sun Mar 10 10:00:00 +0000 2024"
    feed = [message(1, 1, "en", "Nepal", january), message(2, 1, "ne", "Nepal", january), message(3, 1, "en", None, march),
            message(4, 2, "en", "Nepal", march), message(5, 2, "en", "Nepal", None), message(6, None, "en", None, march)]
    rows = spark.createDataFrame(feed, "seq long, value string").withColumn("received_at", F.lit(None).cast("timestamp"))
    terms = LocationNormalizer(spark.createDataFrame([("kathmandu", 1)], "term string, tier int"))
    with_users = serving.with_clean_user(serving.kept_messages(parse_messages(rows)), terms)
    flat = serving.rows_from(with_users)
    sizes = {}
    for name, table in serving.tables_of(with_users, flat).items():
        if name != "serve_users_by_id":
            want = sorted(map(str, table.collect()))
            assert sorted(map(str, serving.merged(name, serving.post_versions(flat)).collect())) == want, name
            sizes[name] = len(want)
    assert sizes == {"serve_posts_by_id": 2, "serve_posts_by_lang": 3, "serve_posts_users_by_month": 3, "serve_posts_users_by_country": 3}
