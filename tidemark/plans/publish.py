"""Publishing the whole warehouse: landed extracts, app-log tables, marts and the channel fact.

Tables are written partitioned by calendar month of their business date into
one run folder and published together by one commit marker. Downstream tables
are built from the tables just written (read back), which cuts the lineage:
a lost executor recomputes from written files, not from the raw exports.
Jobs opened on a published warehouse (``Warehouse.open``) read these tables;
date-range filters then reach the Parquet scan as pushed filters on the
written date column, skipping files and row groups of other months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import etl, landing
from tidemark.plans.exec_fact import exec_daily_fact
from tidemark.sources import store
from tidemark.sources.months import MONTH
from tidemark.sources.tables import read_tables

SOURCE = "_SOURCE"

# Landed extracts: table name -> (landing job, business date column).
LANDED = {
    "ads_keyword_daily": (landing.land_ads_keyword_daily, "date_day"),
    "social_ad_insights": (landing.land_social_ad_insights, "date"),
    "search_performance": (landing.land_search_performance, "date_day"),
    "web_traffic": (landing.land_web_traffic, "date_day"),
    "install_reports": (landing.land_install_reports, "date"),
    "posts": (landing.land_posts, "created_date"),
}
# App-log tables partitioned by month of this date column (others are written whole).
APP_MONTH_COLUMNS = {
    "fact_user_activity": "event_ts", "fact_payment_topup": "payment_ts",
    "fact_points_ledger": "ledger_ts", "user_daily_activity": "activity_date",
    "user_daily_points": "activity_date", "platform_daily_overview": "activity_date",
}


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn(MONTH, F.date_format(F.col(date_col), "yyyy-MM"))


def _write(df: DataFrame, path: str, date_col: str | None) -> int:
    """Write one table; month-partitioned tables are dealt out by month first.

    Adaptive execution gives small months to one task and splits large ones, even a single busy
    day. Rows are sorted by date inside the files, which tightens the row-group statistics that date
    filters use.
    """
    if date_col:
        by_month = df.sparkSession.sql(f"SELECT /*+ REBALANCE({MONTH}) */ * FROM {{rows}}", rows=with_month(df, date_col))
        by_month.sortWithinPartitions(MONTH, date_col).write.mode("errorifexists").partitionBy(MONTH).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def read_table(spark: SparkSession, run_path: str, name: str, keep_month: bool = False) -> DataFrame:
    """A published table; with its ``month``, filters on that column skip the folders of other months."""
    df = spark.read.parquet(f"{run_path}/{name}")
    return df if keep_month else df.drop(MONTH)


def publish_warehouse(spark: SparkSession, raw_root: str, warehouse_root: str,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Build and publish every table from a folder of raw tables; returns row counts."""
    raw = read_tables(spark, raw_root)
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    versions = store.list_versions(spark, warehouse_root)
    run = f"v{(int(versions[-1][1:]) + 1) if versions else 1:06d}"
    base = f"{warehouse_root.rstrip('/')}/{run}"
    counts = []
    for name, (land, date_col) in LANDED.items():
        counts.append((name, _write(land(raw[name]), f"{base}/{name}", date_col)))
    tables = etl.build_app_log_tables(raw)
    try:
        for name in etl.WAREHOUSE_TABLES:
            df = etl.prepare_for_write(name, tables[name], as_of).drop("activity_month")
            counts.append((name, _write(df, f"{base}/{name}", APP_MONTH_COLUMNS.get(name))))
    finally:
        for name in ("dim_user", "fact_user_activity", "fact_payment_topup", "fact_points_ledger"):
            tables[name].unpersist()
    fact = exec_daily_fact(*(read_table(spark, base, n) for n in
                             ("ads_keyword_daily", "social_ad_insights", "search_performance",
                              "install_reports", "platform_daily_overview")))
    counts.append(("exec_daily_fact", _write(fact, f"{base}/exec_daily_fact", "date_day")))
    store.write_text(spark, f"{base}/{SOURCE}", raw_root)
    store.switch_version(spark, warehouse_root, run)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
