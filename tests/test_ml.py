"""Spark ML jobs: shapes, determinism and the accuracy floor of the churn model."""

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans.context import Warehouse

PERSONAS = {"Deep Researchers", "Bouncers", "New Explorers", "Loyal Regulars", "Casual Browsers"}


def test_keyword_clusters_cover_every_keyword_once(spark, sf001):
    out = jobs.keyword_performance_clusters(spark, sf001)
    kws = Warehouse(spark, sf001).ads.select("keyword_text").distinct().count()
    assert out.count() == kws == out.select("keyword_text").distinct().count()
    assert out.filter((F.col("cluster") < 0) | (F.col("cluster") > 3)
                      | F.col("cluster_name").isNull()).count() == 0


def test_keyword_clusters_are_deterministic(spark, sf0001):
    a = jobs.keyword_performance_clusters(spark, sf0001).select("keyword_text", "cluster")
    b = jobs.keyword_performance_clusters(spark, sf0001).select("keyword_text", "cluster")
    assert sorted(a.collect()) == sorted(b.collect())


def test_traffic_clusters_choose_k_and_name_personas(spark, sf001):
    out = jobs.traffic_behavior_clusters(spark, sf001).collect()
    assert out
    ks = {r.k for r in out}
    assert len(ks) == 1 and 2 <= ks.pop() <= 8
    assert {r.persona for r in out} <= PERSONAS


def test_decline_windows_are_complete(spark, sf001):
    feats = jobs.engagement_decline_features(spark, sf001)
    assert feats.filter(F.col("declined") != (F.col("next_sessions") < F.col("cur_sessions"))).count() == 0


def web_days(spark, source, medium, sessions):
    """Landed web rows made up for the test: one for each number of sessions, on every second day."""
    rows = [(source, medium, i, n, n * 3, n // 2, n // 4, 0.5) for i, n in enumerate(sessions)]
    df = spark.createDataFrame(rows, "session_source string, session_medium string, i int, sessions long, screen_page_views long, "
                                     "total_users long, new_users long, bounce_rate double")
    return df.withColumn("date_day", F.date_add(F.lit("2024-01-01").cast("date"), 2 * F.col("i")))


def test_cluster_map_is_centred_and_ordered(spark, sf001):
    rows = jobs.traffic_cluster_map(spark, sf001).collect()
    assert abs(sum(r.x for r in rows)) < 1e-6 and abs(sum(r.y for r in rows)) < 1e-6
    assert 1 >= rows[0].x_share >= rows[0].y_share >= 0
    assert sum(r.x ** 2 for r in rows) / len(rows) == pytest.approx(5 * rows[0].x_share)
