"""Load orchestration: the app-log warehouse run, scheduled extract loads, upserts, reloads.

These entry points trigger actions (writes and counts) and return small
summary frames; all heavy work stays in the lazy per-table jobs they call.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.keys import upsert_by_key
from tidemark.operators.lineage import reuse
from tidemark.plans import applogs, landing, marts
from tidemark.sources import store
from tidemark.sources.months import read_months, replace_months, revise_months, upsert_months

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = ["dim_user", "fact_user_activity", "fact_payment_topup", "fact_points_ledger",
                    "ledger_quarantine", "user_account_state", "user_daily_activity",
                    "user_daily_points", "platform_daily_overview", "platform_weekly_overview"]


def usable_lookups(raw: Mapping[str, DataFrame]) -> DataFrame:
    """The IP lookups, or an empty table if they are missing or can't be read.

    Users then load with empty countries. Only reading shows whether files are sound, so the
    lookups are read once here before anything depends on them.
    """
    from tidemark.sources.tables import SCHEMAS
    columns = ["ip", "country_code", "country_name", "status", "looked_up_at"]
    try:
        lookups = raw["ip_lookups"].select(*columns)
        lookups.agg(*[F.max(c) for c in columns]).collect()
        return lookups
    except Exception as exc:
        log.warning("loading users without countries: %s", exc)
        return raw["app_users"].sparkSession.createDataFrame([], SCHEMAS["ip_lookups"])


def build_app_log_tables(raw: Mapping[str, DataFrame], epoch: int = 0,
                         persist: bool = True) -> dict[str, DataFrame]:
    """Validate the exports, then build every warehouse table lazily, in load order."""
    applogs.require_columns({k: raw[k] for k in applogs.REQUIRED_COLUMNS})
    dim = applogs.load_dim_user(raw["app_users"], raw["bonus_redeems"], usable_lookups(raw))
    activity = applogs.load_user_activity(raw["app_activity"], epoch)
    topups = applogs.load_payment_topups(raw["app_payments"], epoch)
    ledger = applogs.load_points_ledger(raw["app_payments"], raw["point_moves"],
                                        raw["bonus_redeems"], epoch)
    if persist:
        dim, activity, topups, ledger = (reuse(df) for df in (dim, activity, topups, ledger))
    quarantine = applogs.ledger_quarantine(raw["app_payments"], raw["point_moves"],
                                           raw["bonus_redeems"])
    state = applogs.refresh_user_account_state(dim, activity, ledger)
    uda = marts.build_user_daily_activity(activity)
    udp = marts.build_user_daily_points(ledger, topups)
    daily = marts.build_platform_daily_overview(dim, uda, udp)
    weekly = marts.build_platform_weekly_overview(daily)
    return {"dim_user": dim, "fact_user_activity": activity, "fact_payment_topup": topups,
            "fact_points_ledger": ledger, "ledger_quarantine": quarantine,
            "user_account_state": state, "user_daily_activity": uda, "user_daily_points": udp,
            "platform_daily_overview": daily, "platform_weekly_overview": weekly}


PARTITIONS = {"fact_user_activity": ["source_file_name"],
              "user_daily_activity": ["activity_month"], "user_daily_points": ["activity_month"]}


def prepare_for_write(name: str, df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Columns a stored table adds to its job's output: the as-of time of account state, the
    month partition of the user-day marts."""
    if name == "user_account_state":
        return df.withColumn("as_of_ts", F.lit(as_of))
    if name in ("user_daily_activity", "user_daily_points"):
        return df.withColumn("activity_month", F.date_format("activity_date", "yyyy-MM"))
    return df


def run_app_log_etl(spark: SparkSession, raw: Mapping[str, DataFrame],
                    warehouse_root: str | None = None, dry_run: bool = True,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Validate, load, enrich, refresh state and marts; publish all tables together or none.

    With ``dry_run`` nothing is written and the row counts are reported. Else
    every table is written into a new run folder and one commit marker at the
    end publishes them all; a run that stops midway leaves the previous
    publication current, and a rerun writes a fresh run folder.
    """
    tables = build_app_log_tables(raw, persist=not dry_run)
    if dry_run:  # kept in executors only: nothing is written to a checkpoint folder
        for name in ("dim_user", "fact_user_activity", "fact_payment_topup", "fact_points_ledger"):
            tables[name].persist()
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    counts = []
    try:
        if dry_run or warehouse_root is None:
            counts = [(name, tables[name].count()) for name in WAREHOUSE_TABLES]
        else:
            versions = store.list_versions(spark, warehouse_root)
            run = f"v{(int(versions[-1][1:]) + 1) if versions else 1:06d}"
            base = f"{warehouse_root.rstrip('/')}/{run}"
            for name in WAREHOUSE_TABLES:
                path = f"{base}/{name}"
                writer = prepare_for_write(name, tables[name], as_of).write.mode("errorifexists")
                if name in PARTITIONS:
                    writer = writer.partitionBy(*PARTITIONS[name])
                writer.parquet(path)
                counts.append((name, spark.read.parquet(path).count()))
            store.switch_version(spark, warehouse_root, run)
    finally:
        for name in ("dim_user", "fact_user_activity", "fact_payment_topup", "fact_points_ledger"):
            tables[name].unpersist()
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_published(spark: SparkSession, warehouse_root: str, table: str) -> DataFrame:
    path = store.current_version_path(spark, warehouse_root)
    if path is None:
        raise FileNotFoundError(f"nothing published under {warehouse_root}")
    return spark.read.parquet(f"{path}/{table}")


# ---------------------------------------------------------------- incremental extract loads

ADS_EXTRACT_COLUMNS = ["date", "campaign_id", "ad_group_id", "keyword_id", "device", "impressions",
                       "clicks", "cost_micros", "conversions", "conversions_value", "extracted_at"]


def upsert_ads_extract(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored keyword rows whose key is not in the new batch, plus every batch row."""
    return upsert_by_key(stored.select(ADS_EXTRACT_COLUMNS), batch.select(ADS_EXTRACT_COLUMNS),
                         landing.ADS_KEY)


def upsert_table(spark: SparkSession, table_root: str, batch: DataFrame, keys: list[str],
                 partition_by: list[str] | None = None) -> str:
    """Apply a batch to the current version of a small table without dates, written whole as a new version."""
    current = store.read_current(spark, table_root)
    merged = batch if current is None else upsert_by_key(current, batch, keys)
    return store.write_version(merged, table_root, partition_by)


# ---------------------------------------------------------------- activity reloads

def reload_activity(first_delivery: DataFrame, second_delivery: DataFrame) -> DataFrame:
    """The activity fact after loading one delivery of export files and then another.

    Files in the second delivery replace their rows from the first (they are
    never appended twice); files it does not carry keep their rows. Ids of the
    second load come from a later load epoch, so they never clash.
    """
    first = applogs.load_user_activity(first_delivery, epoch=0)
    again = applogs.load_user_activity(second_delivery, epoch=1)
    files = second_delivery.select(F.col("source_file").alias("source_file_name")).distinct()
    kept = first.join(files, "source_file_name", "left_anti")
    return kept.unionByName(again)


def load_activity_files(activity_raw: DataFrame, fact_path: str, epoch: int | None = None) -> int:
    """Load (or reload) delivered export files into the activity fact, by source file.

    Returns the load epoch; read the fact with ``store.read_file_loads``.
    """
    spark = activity_raw.sparkSession
    epoch = epoch or store.next_load_epoch(spark, fact_path)
    store.append_file_load(applogs.load_user_activity(activity_raw, epoch), fact_path, epoch,
                           delivered=activity_raw.select("source_file"))
    return epoch


def load_payment_files(payments_raw: DataFrame, fact_path: str, epoch: int | None = None) -> int:
    """Load (or reload) delivered payment files into the top-up fact, by source file."""
    spark = payments_raw.sparkSession
    epoch = epoch or store.next_load_epoch(spark, fact_path)
    store.append_file_load(applogs.load_payment_topups(payments_raw, epoch), fact_path, epoch,
                           delivered=payments_raw.select("source_file"))
    return epoch


def load_ledger_files(payments_raw: DataFrame, moves_raw: DataFrame, bonus_raw: DataFrame,
                      ledger_path: str, quarantine_path: str, epoch: int | None = None) -> int:
    """Load delivered files into the points ledger and its quarantine, by source file.

    Both tables take the files of this delivery from this load on, so a reload
    neither doubles ledger entries nor keeps stale quarantine rows.
    """
    spark = payments_raw.sparkSession
    epoch = epoch or max(store.next_load_epoch(spark, ledger_path),
                         store.next_load_epoch(spark, quarantine_path))
    delivered = reduce(DataFrame.unionAll, [df.select("source_file").distinct()
                                            for df in (payments_raw, moves_raw, bonus_raw)])
    store.append_file_load(applogs.load_points_ledger(payments_raw, moves_raw, bonus_raw, epoch),
                           ledger_path, epoch, delivered=delivered)
    quarantine = applogs.ledger_quarantine(payments_raw, moves_raw, bonus_raw)
    store.append_file_load(quarantine, quarantine_path, epoch, "source_file", delivered)
    return epoch


# ---------------------------------------------------------------- scheduled platform loads

LANDERS = {
    "ads_keyword_daily": (landing.land_ads_keyword_daily,
                          ["date_day", "campaign_id", "ad_group_id", "keyword_id", "device"]),
    "social_ad_insights": (landing.land_social_ad_insights, ["date", "ad_account_id", "ad_id"]),
    "search_performance": (landing.land_search_performance,
                           ["dataset", "date_day", "query", "page", "country", "device"]),
    "web_traffic": (landing.land_web_traffic,
                    ["date_day", "session_source", "session_medium", "session_campaign_name",
                     "landing_page", "device_category", "country"]),
    "install_reports": (landing.land_install_reports,
                        ["date", "country", "platform", "app_id", "media_source", "campaign"]),
    "posts": (landing.land_posts, ["tweet_id"]),
}
#: The day that each landed row belongs to.
DATE_COLUMNS = {"ads_keyword_daily": "date_day", "social_ad_insights": "date", "search_performance": "date_day",
                "web_traffic": "date_day", "install_reports": "date", "posts": "created_date"}


def load_window(run_date: dt.date | str, days: int | None = 7, start: dt.date | str | None = None,
                end: dt.date | str | None = None, lifetime: bool = False,
                lifetime_start: dt.date | str = "2020-01-01") -> tuple[dt.date, dt.date]:
    """Extract window: lifetime, an explicit range, or ``days`` ending the day before the run."""
    as_date = lambda v: v if isinstance(v, dt.date) else dt.date.fromisoformat(v)
    yesterday = as_date(run_date) - dt.timedelta(days=1)
    if lifetime:
        return as_date(lifetime_start), yesterday
    if start is not None or end is not None:
        return as_date(start or lifetime_start), as_date(end) if end is not None else yesterday
    return lookback_window(run_date, days or 7)


def lookback_window(run_date: dt.date | str, days: int = 7) -> tuple[dt.date, dt.date]:
    """The ``days`` days ending the day before ``run_date``."""
    d = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)
    return d - dt.timedelta(days=days), d - dt.timedelta(days=1)


def run_platform_loads(spark: SparkSession, raw: Mapping[str, DataFrame], mode: str = "lookback",
                       run_date: dt.date | str = "2024-12-31",
                       stored: Mapping[str, DataFrame] | None = None,
                       tables_root: str | None = None, days: int = 7, start: dt.date | str | None = None,
                       end: dt.date | str | None = None) -> DataFrame:
    """Load each extract over a window by key upsert, or replace it in lifetime mode.

    The window is the ``days`` before ``run_date``, or ``start`` to ``end``. ``stored`` holds each table
    as loaded before (a table without a stored version starts empty). With ``tables_root`` the
    tables are kept by month under ``<tables_root>/<name>``: only the months that the window changes are
    written, and rerunning the same window writes nothing. A source that fails is reported with
    NULL counts; the others still load.
    """
    from tidemark.plans.quality import business_date
    if mode not in ("lookback", "lifetime"):
        raise ValueError("mode must be 'lookback' or 'lifetime'")
    lo, hi = load_window(run_date, days, start, end)
    rows = []
    for name, (land, keys) in LANDERS.items():
        try:
            landed_all = land(raw[name])
            path = f"{tables_root.rstrip('/')}/{name}" if tables_root else None
            before = read_months(spark, path) if path else (stored or {}).get(name)
            if before is None:
                before = landed_all.limit(0)
            n_before = before.count()
            if mode == "lifetime":
                batch_rows, after = raw[name].count(), landed_all
                if path:
                    replace_months(landed_all, path, DATE_COLUMNS[name])
            else:
                batch = raw[name].filter(business_date(name).between(F.lit(lo), F.lit(hi)))
                batch_rows = batch.count()
                if path:
                    upsert_months(land(batch), path, keys, DATE_COLUMNS[name])
                else:
                    after = upsert_by_key(before, land(batch), keys)
            if path:
                after = read_months(spark, path)
            rows.append((name, n_before, batch_rows, after.count() if after is not None else 0))
        except Exception as exc:  # one failing source does not stop the others
            log.error("load of %s failed: %s", name, exc)
            rows.append((name, None, None, None))
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, batch_rows bigint, rows_after bigint")


def backfill_platform_range(spark: SparkSession, raw: Mapping[str, DataFrame], tables_root: str, run_date: dt.date | str | None = None,
                            days: int | None = None, start: dt.date | str | None = None, end: dt.date | str | None = None,
                            lifetime: bool = False) -> DataFrame:
    """Load a date range of every extract again after late corrections; one row for each table and month.

    The range is ``start`` to ``end``, the ``days`` before ``run_date``, or everything. Tables lie by month under
    ``<tables_root>/<name>``; months without new or revised rows keep their files. A source that fails is
    logged and left out; the others still load.
    """
    from tidemark.plans.quality import business_date
    window = None if lifetime else load_window(run_date or dt.datetime.now(dt.timezone.utc).date(), days, start, end)
    reports = []
    for name, (land, keys) in LANDERS.items():
        try:
            rows = raw[name]
            if window:
                rows = rows.filter(business_date(name).between(*map(F.lit, window)))
            report = revise_months(land(rows), f"{tables_root.rstrip('/')}/{name}", keys, DATE_COLUMNS[name])
            reports.append(report.select(F.lit(name).alias("table_name"), "*"))
        except Exception as exc:  # one failing source does not stop the others
            log.error("backfill of %s failed: %s", name, exc)
    if not reports:
        raise RuntimeError("no source could be loaded")
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- table maintenance

def write_deduplicated_ads(ads_raw: DataFrame, table_root: str) -> str:
    """Write the keyword extract with only its newest extraction per key, as a new version."""
    from tidemark.plans.quality import deduplicated_ads
    return store.write_version(deduplicated_ads(ads_raw), table_root)


def upsert_posts_daily_metrics(table_root: str, posts_landed: DataFrame) -> list[str]:
    """Upsert the daily post metrics of a fetch by (date, username); returns the months that changed."""
    from tidemark.plans.marketing import posts_daily_metrics
    return upsert_months(posts_daily_metrics(posts_landed), table_root, ["created_date", "username"], "created_date")


def upsert_social_insights(table_root: str, social_raw: DataFrame) -> list[str]:
    """Upsert a delivery of flattened social insights by key; returns the months that changed."""
    return upsert_months(landing.land_social_ad_insights(social_raw), table_root, ["date", "ad_account_id", "ad_id"], "date")


def enrich_stored_dim_user(spark: SparkSession, table_root: str, ip_lookups: DataFrame) -> str:
    """Fill blank countries of the stored user dimension and publish it as a new version."""
    dim = store.read_current(spark, table_root)
    if dim is None:
        raise FileNotFoundError(f"no user dimension under {table_root}")
    filled = applogs.enrich_user_country(dim, ip_lookups)
    out = dim.drop("registration_country_code", "registration_country_name").join(
        filled.select("user_id", "registration_country_code", "registration_country_name"),
        "user_id").select(*dim.columns)
    return store.write_version(out, table_root)
