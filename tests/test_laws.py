"""Laws the warehouse jobs must keep, checked on the generated tables."""

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import applogs, metrics
from tidemark.plans.context import Warehouse


def _sums(df, cols):
    return df.agg(*[F.sum(c).alias(c) for c in cols]).first().asDict()


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_weekly_totals_equal_daily_totals(spark, request, dataset):
    w = Warehouse(spark, request.getfixturevalue(dataset))
    cols = ["new_signups", "active_users", "topups_sum_sgd", "net_points_delta", "payer_count"]
    assert _sums(w.platform_weekly, cols) == _sums(w.platform_daily, cols)


def test_daily_activity_counts_add_up(spark, odd):
    uda = Warehouse(spark, odd).user_daily_activity
    bad = uda.filter(F.col("total_events") != F.col("launch_count") + F.col("terminate_count")
                     + F.col("reboot_count") + F.col("suspend_count")
                     + F.col("other_activity_count"))
    assert bad.count() == 0


def test_ledger_plus_quarantine_equals_candidates(spark, odd):
    w = Warehouse(spark, odd)
    raw = [w.raw("app_payments"), w.raw("point_moves"), w.raw("bonus_redeems")]
    cands = applogs.ledger_candidates(*raw).count()
    assert w.ledger.count() + applogs.ledger_quarantine(*raw).count() == cands
    assert w.ledger.filter(F.col("points_delta") == 0).count() == 0


def test_balance_is_sum_of_ledger(spark, odd):
    w = Warehouse(spark, odd)
    per_user = w.ledger.groupBy("user_id").agg(F.sum("points_delta").alias("s"))
    j = w.account_state.join(per_user, "user_id")
    assert j.filter(F.col("s") != F.col("current_points_balance")).count() == 0


def test_end_of_day_balance_is_running_sum(spark, odd):
    udp = Warehouse(spark, odd).user_daily_points
    last = udp.groupBy("user_id").agg(F.max_by("end_of_day_balance", "activity_date").alias("b"),
                                      F.sum("net_points_delta").alias("s"))
    assert last.filter(F.col("b") != F.col("s")).count() == 0


def test_conversion_curves_do_not_decrease(spark, odd):
    from pyspark.sql import Window
    curves = jobs.cohort_conversion_curves(spark, odd)
    w = Window.partitionBy("cohort_start", "stage").orderBy("day_bucket")
    drops = curves.withColumn("prev", F.lag("converted").over(w)).filter(
        F.col("converted") < F.col("prev"))
    assert drops.count() == 0


def test_retention_shares_are_bounded(spark, odd):
    r = jobs.cohort_retention_matrix(spark, odd)
    assert r.filter((F.col("retention_pct") > 100) | (F.col("retained") > F.col("cohort_size"))).count() == 0


def test_ids_are_unique(spark, odd):
    w = Warehouse(spark, odd)
    for df, col in ((w.activity, "activity_event_id"), (w.topups, "payment_id"),
                    (w.ledger, "ledger_entry_id")):
        assert df.select(col).distinct().count() == df.count()


def test_metric_errors(spark, sf0001):
    fact = Warehouse(spark, sf0001).exec_daily
    with pytest.raises(metrics.MetricError):
        metrics.metric_query(fact, ["spend", "no_such_metric"])
    with pytest.raises(metrics.MetricError):
        metrics.metric_query(fact, ["spend"], ["device_category"])
    with pytest.raises(metrics.MetricError):
        metrics.metric_query(fact, ["spend", "sessions"], [])


def test_metric_filters(spark, sf001):
    fact = Warehouse(spark, sf001).exec_daily
    one = metrics.metric_query(fact, ["spend"], ["channel"], ("2024-01-01", "2024-12-31"),
                               {"channel": "google_ads"}).collect()
    two = metrics.metric_query(fact, ["spend"], ["channel"], ("2024-01-01", "2024-12-31"),
                               {"channel": ["google_ads", "meta_ads"]}).collect()
    assert [r.channel for r in one] == ["google_ads"]
    assert sorted(r.channel for r in two) == ["google_ads", "meta_ads"]


def test_validation_stops_on_missing_column(spark, odd):
    w = Warehouse(spark, odd)
    with pytest.raises(applogs.MissingColumnsError):
        applogs.validate_app_exports(w.raw("app_users").drop("created_date"), w.raw("app_activity"),
                                     w.raw("app_payments"), w.raw("point_moves"),
                                     w.raw("bonus_redeems"))


def test_validation_counts_every_reason(spark, odd):
    v = jobs.validate_app_exports(spark, odd)
    assert v.filter(F.col("rows_failed") > F.col("rows_total")).count() == 0
    assert {r.reason for r in v.select("reason").distinct().collect()} >= {"blank_user", "bad_timestamp"}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_every_derived_table_keeps_its_grain(spark, request, dataset):
    rows = jobs.warehouse_grain_check(spark, request.getfixturevalue(dataset)).collect()
    assert len(rows) == 16
    assert [r.table_name for r in rows if r.status != "pass"] == []


def test_mixed_views_raise_unless_lenient(spark, sf0001):
    fact = Warehouse(spark, sf0001).exec_daily
    out = metrics.metric_query(fact, ["spend", "sessions"], ["channel"], strict=False)
    assert out.columns == ["channel", "spend"]
