"""Upserts, per-file reloads, versioned publishing and the platform load runner."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from tidemark.operators.keys import upsert_by_key
from tidemark.plans import applogs, etl
from tidemark.plans.context import Warehouse
from tidemark.sources import store
from tidemark.sources.months import read_months
from tidemark.sources.tables import EXTRACTS, read_tables

SCHEMA = "k1 string, k2 bigint, v double"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def test_upsert_null_safe_and_idempotent(spark):
    stored = spark.createDataFrame([("a", 1, 1.0), ("a", None, 2.0), (None, 3, 3.0), ("b", 4, 4.0)],
                                   SCHEMA)
    batch = spark.createDataFrame([("a", None, 20.0), ("a", None, 21.0), (None, 3, 30.0),
                                   ("c", 5, 50.0)], SCHEMA)
    once = upsert_by_key(stored, batch, ["k1", "k2"])
    twice = upsert_by_key(once, batch, ["k1", "k2"])
    expected = sorted([("a", 1, 1.0), ("b", 4, 4.0), ("a", None, 20.0), ("a", None, 21.0),
                       (None, 3, 30.0), ("c", 5, 50.0)], key=lambda t: tuple(str(x) for x in t))
    assert _rows(once) == expected
    assert _rows(twice) == _rows(once)


def test_upsert_matches_columns_by_name(spark):
    stored = spark.createDataFrame([("a", 1, 1.0)], SCHEMA)
    batch = spark.createDataFrame([(9.0, 2, "b")], "v double, k2 bigint, k1 string")
    out = upsert_by_key(stored, batch, ["k1", "k2"])
    assert _rows(out) == [("a", 1, 1.0), ("b", 2, 9.0)]


def test_reload_of_one_file_keeps_the_same_rows(spark, odd):
    raw = Warehouse(spark, odd).raw("app_activity")
    files = [r[0] for r in raw.select("source_file").distinct().limit(2).collect()]
    again = raw.filter(F.col("source_file").isin(files))
    cols = ["user_id", "event_ts", "activity_type", "activity_title", "source_file_name",
            "source_row_number"]
    once = applogs.load_user_activity(raw).select(cols)
    reloaded = etl.reload_activity(raw, again)
    assert reloaded.select(cols).exceptAll(once).count() == 0
    assert once.exceptAll(reloaded.select(cols)).count() == 0
    assert reloaded.select("activity_event_id").distinct().count() == reloaded.count()


def test_file_reload_replaces_not_appends(spark, odd, workdir):
    raw = Warehouse(spark, odd).raw("app_activity")
    path = f"{workdir}/fact_user_activity"
    etl.load_activity_files(raw, path)
    first = store.read_file_loads(spark, path)
    n = first.count()
    one_file = raw.filter(F.col("source_file") == raw.select("source_file").first()[0])
    etl.load_activity_files(one_file, path)
    etl.load_activity_files(one_file, path)
    again = store.read_file_loads(spark, path)
    cols = ["user_id", "event_ts", "activity_type", "activity_title", "source_file_name",
            "source_row_number"]
    assert again.count() == n
    assert again.select(cols).exceptAll(first.select(cols)).count() == 0
    assert again.select("activity_event_id").distinct().count() == n
    assert store.committed_loads(spark, path) == [1, 2, 3]


def test_stopped_load_is_ignored(spark, odd, workdir):
    raw = Warehouse(spark, odd).raw("app_activity")
    path = f"{workdir}/fact_user_activity"
    etl.load_activity_files(raw, path)
    n = store.read_file_loads(spark, path).count()
    # A load that wrote its rows but stopped before committing.
    applogs.load_user_activity(raw, 2).withColumn(store.LOAD_COL, F.lit(2)).write.mode("append") \
        .partitionBy(store.LOAD_COL, "source_file_name").parquet(f"{path}/data")
    assert store.read_file_loads(spark, path).count() == n
    assert store.next_load_epoch(spark, path) == 3


def test_versioned_table_switch(spark, workdir):
    root = f"{workdir}/table"
    a = spark.createDataFrame([("a", 1, 1.0)], SCHEMA)
    store.write_version(a, root)
    etl.upsert_table(spark, root, spark.createDataFrame([("a", 1, 2.0), ("b", 2, 3.0)], SCHEMA),
                     ["k1", "k2"])
    assert store.list_versions(spark, root) == ["v000001", "v000002"]
    assert _rows(store.read_current(spark, root)) == [("a", 1, 2.0), ("b", 2, 3.0)]


def test_app_log_etl_publishes_all_tables(spark, sf0001, workdir):
    raw = read_tables(spark, sf0001)
    dry = {r.table_name: r.row_count for r in etl.run_app_log_etl(spark, raw).collect()}
    out = f"{workdir}/warehouse"
    pub = {r.table_name: r.row_count for r in
           etl.run_app_log_etl(spark, raw, out, dry_run=False,
                               as_of=dt.datetime(2025, 1, 2)).collect()}
    assert pub == dry and set(pub) == set(etl.WAREHOUSE_TABLES)
    state = etl.read_published(spark, out, "user_account_state")
    assert "as_of_ts" in state.columns and state.count() == pub["user_account_state"]
    etl.run_app_log_etl(spark, raw, out, dry_run=False)
    assert store.current_version_path(spark, out).endswith("v000002")


def test_app_log_etl_stops_before_publishing_on_missing_column(spark, sf0001, workdir):
    raw = dict(read_tables(spark, sf0001))
    raw["app_payments"] = raw["app_payments"].drop("amount")
    out = f"{workdir}/warehouse"
    try:
        etl.run_app_log_etl(spark, raw, out, dry_run=False)
        raised = False
    except applogs.MissingColumnsError:
        raised = True
    assert raised and store.current_version_path(spark, out) is None


def test_platform_loads_isolate_failures(spark, sf0001):
    raw = dict(read_tables(spark, sf0001, EXTRACTS))
    raw["posts"] = raw["posts"].drop("created_at")
    out = {r.table_name: r for r in etl.run_platform_loads(spark, raw, "lookback", "2024-12-31").collect()}
    assert out["posts"].rows_after is None
    assert out["ads_keyword_daily"].rows_after is not None
    life = {r.table_name: r for r in etl.run_platform_loads(spark, raw, "lifetime").collect()}
    assert life["web_traffic"].rows_after == Warehouse(spark, sf0001).web.count()


def test_payment_and_ledger_reload_by_file(spark, odd, workdir):
    w = Warehouse(spark, odd)
    pay, moves, bonus = w.raw("app_payments"), w.raw("point_moves"), w.raw("bonus_redeems")
    etl.load_payment_files(pay, f"{workdir}/topups")
    etl.load_ledger_files(pay, moves, bonus, f"{workdir}/ledger", f"{workdir}/quarantine")
    read = lambda name, col="source_file_name": store.read_file_loads(spark, f"{workdir}/{name}", col).count()
    n_top, n_led, n_q = read("topups"), read("ledger"), read("quarantine", "source_file")
    f = moves.select("source_file").first()[0]
    etl.load_ledger_files(pay.filter(F.col("source_file") == f), moves.filter(F.col("source_file") == f),
                          bonus.filter(F.col("source_file") == f), f"{workdir}/ledger",
                          f"{workdir}/quarantine")
    fp = pay.select("source_file").first()[0]
    etl.load_payment_files(pay.filter(F.col("source_file") == fp), f"{workdir}/topups")
    assert (read("topups"), read("ledger"), read("quarantine", "source_file")) == (n_top, n_led, n_q)


def test_platform_loads_write_versions_idempotently(spark, sf0001, workdir):
    raw = dict(read_tables(spark, sf0001, EXTRACTS))
    root = f"{workdir}/landed"
    etl.run_platform_loads(spark, raw, "lifetime", tables_root=root)
    first = {r.table_name: r.rows_after for r in
             etl.run_platform_loads(spark, raw, "lookback", "2024-12-31", tables_root=root).collect()}
    second = {r.table_name: r for r in
              etl.run_platform_loads(spark, raw, "lookback", "2024-12-31", tables_root=root).collect()}
    assert all(second[n].rows_before == first[n] == second[n].rows_after for n in first)
    loads = store.list_folders(spark, f"{root}/posts", "load=")
    etl.run_platform_loads(spark, raw, "lookback", "2024-12-31", tables_root=root)
    assert store.list_folders(spark, f"{root}/posts", "load=") == loads


def test_table_maintenance_writers(spark, sf0001, workdir):
    w = Warehouse(spark, sf0001)
    path = etl.write_deduplicated_ads(w.raw("ads_keyword_daily"), f"{workdir}/ads")
    assert spark.read.parquet(path).count() == w.ads.count()
    assert etl.upsert_posts_daily_metrics(f"{workdir}/posts_daily", w.posts)
    assert etl.upsert_posts_daily_metrics(f"{workdir}/posts_daily", w.posts) == []
    daily = read_months(spark, f"{workdir}/posts_daily")
    assert daily.count() == daily.select("created_date", "username").distinct().count()
    etl.upsert_social_insights(f"{workdir}/social", w.raw("social_ad_insights"))
    etl.upsert_social_insights(f"{workdir}/social", w.raw("social_ad_insights"))
    assert read_months(spark, f"{workdir}/social").count() == w.social.count()
    store.write_version(w.dim_user.withColumn("registration_country_code", F.lit(None).cast("string"))
                        .withColumn("registration_country_name", F.lit(None).cast("string")),
                        f"{workdir}/dim_user")
    etl.enrich_stored_dim_user(spark, f"{workdir}/dim_user", w.raw("ip_lookups"))
    enriched = store.read_current(spark, f"{workdir}/dim_user")
    assert enriched.filter(F.col("registration_country_code").isNotNull()).count() == \
        w.dim_user.filter(F.col("registration_country_code").isNotNull()).count()


def test_install_reports_accept_new_event_columns(spark, sf0001, workdir):
    from tidemark.plans import landing
    from tidemark.sources.tables import read_table
    raw = read_table(spark, sf0001, "install_reports")
    wider = raw.withColumn("af_subscribe_event_counter", F.lit(2.0))
    folder = f"{workdir}/reports"
    raw.write.parquet(f"{folder}/install_reports.parquet/part=1")
    wider.write.parquet(f"{folder}/install_reports.parquet/part=2")
    both = read_table(spark, folder, "install_reports")
    assert "af_subscribe_event_counter" in both.columns
    landed = landing.land_install_reports(both)
    assert "af_subscribe_event_counter" in landed.columns


def test_load_windows_and_comparison_periods():
    from tidemark.plans.metrics import comparison_period, previous_period
    d = dt.date
    assert etl.load_window("2024-12-31", 7) == (d(2024, 12, 24), d(2024, 12, 30))
    assert etl.load_window("2024-12-31", lifetime=True, lifetime_start="2024-01-01") == \
        (d(2024, 1, 1), d(2024, 12, 30))
    assert etl.load_window("2024-12-31", start="2024-03-01", end="2024-03-31") == \
        (d(2024, 3, 1), d(2024, 3, 31))
    assert previous_period(("2024-12-02", "2024-12-31")) == (d(2024, 11, 2), d(2024, 12, 1))
    assert comparison_period(("2024-12-01", "2024-12-31"), "wow") == (d(2024, 11, 24), d(2024, 12, 24))
    assert comparison_period(("2024-12-01", "2024-12-31"), "yoy") == (d(2023, 12, 2), d(2024, 1, 1))
    assert comparison_period(("2024-12-01", "2024-12-31"), "none") is None


def test_nested_flattening(spark):
    from tidemark.operators.nested import flatten_struct, spread_keys
    df = spark.createDataFrame(
        [((1, ("Brand", "ENABLED")), (12, None))],
        "campaign struct<id:int, meta:struct<name:string, status:string>>, "
        "metrics struct<clicks:int, cost_micros:bigint>")
    flat = flatten_struct(df)
    assert flat.columns == ["campaign_id", "campaign_meta_name", "campaign_meta_status",
                            "metrics_clicks", "metrics_cost_micros"]
    assert tuple(flat.first()) == (1, "Brand", "ENABLED", 12, None)
    rows = spark.createDataFrame([(["2024-01-01", "vps"], 3, None, 0.5, 4.0)],
                                 "keys array<string>, clicks int, impressions int, ctr double, position double")
    out = spread_keys(rows, ["date", "query"], "date_query").first()
    assert (out.dataset, out.date, out.query, out.clicks, out.impressions) == \
        ("date_query", "2024-01-01", "vps", 3, 0)


def test_any_date_and_packages(spark):
    from tidemark.functions.parse import parse_any_date
    from tidemark.sources.tables import points_packages
    df = spark.createDataFrame([("20240509",), ("2024-05-09",), ("2024-05-09T10:00:00Z",), ("bad",)], "v string")
    got = [r[0] for r in df.select(parse_any_date("v")).collect()]
    assert got == [dt.date(2024, 5, 9)] * 3 + [None]
    pk = {r.package_code: r.points_amount for r in points_packages(spark).collect()}
    assert pk == {"SGD50": 7200, "SGD100": 14400, "SGD200": 28800, "SGD500": 72000}


def test_quality_gate_agrees_with_its_checks(spark, sf0001):
    from tidemark import jobs
    gate = {r.check: r for r in jobs.quality_gate(spark, sf0001).collect()}
    keys = jobs.key_uniqueness_check(spark, sf0001).collect()
    assert gate["key_uniqueness"].total == len(keys)
    assert gate["key_uniqueness"].failed == sum(r.status == "fail" for r in keys)
    worst = max(("PASS", "WARN", "FAIL").index(g.status) for n, g in gate.items() if n != "overall")
    assert gate["overall"].status == ("PASS", "WARN", "FAIL")[worst]


@pytest.mark.parametrize("name", ["quality_gate", "key_uniqueness_check", "warehouse_grain_check"])
def test_keys_are_dealt_out_without_gathering_them(spark, sf0001, name):
    """Up to this many parts, rows go straight to files; for more, a task holds all its rows in memory first."""
    from tidemark import jobs
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        getattr(jobs, name)(spark, sf0001).explain("formatted")
    parts = re.findall(r"hashpartitioning\(table_name#\d+, key#\d+, (\d+)\), REPARTITION_BY_NUM", plan.getvalue())
    assert parts and max(map(int, parts)) <= int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def test_app_log_etl_rerun_after_a_stop(spark, sf0001, workdir):
    raw = read_tables(spark, sf0001)
    out = f"{workdir}/warehouse"
    first = {r.table_name: r.row_count for r in
             etl.run_app_log_etl(spark, raw, out, dry_run=False).collect()}
    # A run that stopped after writing part of its tables: a folder without a commit marker.
    spark.createDataFrame([("x",)], "user_id string").write.parquet(f"{out}/v000002/dim_user")
    assert store.current_version_path(spark, out).endswith("v000001")
    again = {r.table_name: r.row_count for r in
             etl.run_app_log_etl(spark, raw, out, dry_run=False).collect()}
    assert again == first
    assert store.current_version_path(spark, out).endswith("v000003")
    assert etl.read_published(spark, out, "dim_user").count() == first["dim_user"]
