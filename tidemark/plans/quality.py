"""Data-quality checks: table inventory, freshness, key uniqueness, null rates.

Each check is one aggregation per table (all columns in one pass), unioned
into a findings table; the keys of all tables are counted together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parse import date_from, iso_utc_date, parse_ts
from tidemark.operators.keys import duplicate_summary
from tidemark.plans import landing

TABLES = ["app_users", "app_activity", "app_payments", "point_moves", "bonus_redeems",
          "ip_lookups", "ads_keyword_daily", "social_ad_insights", "search_performance",
          "web_traffic", "install_reports", "posts"]

# Business keys of the raw tables.
KEYS = {
    "app_users": ["source_file", "source_row"],
    "app_activity": ["source_file", "source_row"],
    "app_payments": ["source_file", "source_row"],
    "point_moves": ["source_file", "source_row"],
    "bonus_redeems": ["source_file", "source_row"],
    "ip_lookups": ["ip"],
    "ads_keyword_daily": landing.ADS_KEY,
    "social_ad_insights": landing.SOCIAL_KEY,
    "search_performance": landing.SEARCH_KEY,
    "web_traffic": landing.WEB_KEY,
    "install_reports": landing.INSTALL_KEY,
    "posts": ["tweet_id", "fetched_at"],
}

# Allowed delay in days of the newest business date per table.
FRESHNESS_LIMITS = {
    "app_users": 1, "app_activity": 1, "app_payments": 1, "point_moves": 1, "bonus_redeems": 1,
    "ip_lookups": 1, "ads_keyword_daily": 2, "social_ad_insights": 2, "search_performance": 4,
    "web_traffic": 2, "install_reports": 2, "posts": 3,
}


def business_date(table: str) -> Column:
    """The business date of a raw row, parsed as its landing or load job does."""
    if table == "bonus_redeems":
        return F.to_date(parse_ts(F.when(F.col("file_kind") == "promocode", F.col("activated_date"))
                                  .otherwise(F.col("created_date"))))
    if table.startswith("app_") or table == "point_moves":
        return F.to_date(parse_ts("created_date"))
    if table == "ip_lookups":
        return F.to_date("looked_up_at")
    if table in ("ads_keyword_daily", "search_performance"):
        return date_from("date", "yyyy-MM-dd")
    if table == "web_traffic":
        return date_from("date", "yyyyMMdd")
    if table == "posts":
        return iso_utc_date("created_at")
    return F.col("date").cast("date")


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and first and last business date of every raw table."""
    parts = []
    for name in TABLES:
        d = business_date(name)
        parts.append(tables[name].agg(
            F.count(F.lit(1)).alias("row_count"), F.min(d).alias("min_date"),
            F.max(d).alias("max_date")).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def freshness_check(tables: Mapping[str, DataFrame], as_of: dt.date | str = "2025-01-02") -> DataFrame:
    """Age of each table's newest business date against its allowed delay."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    inv = table_inventory(tables)
    limits = F.create_map(*[x for k, v in FRESHNESS_LIMITS.items() for x in (F.lit(k), F.lit(v))])
    age = F.datediff(F.lit(as_of), F.col("max_date"))
    lim = F.element_at(limits, F.col("table_name"))
    status = (F.when(F.col("max_date").isNull(), "no_data").when(age <= lim, "pass")
              .when(age <= 1.5 * lim, "warn").otherwise("fail"))
    return inv.select("table_name", F.col("max_date").alias("newest_date"),
                      age.cast("int").alias("age_days"), lim.cast("int").alias("limit_days"),
                      status.alias("status"))


#: Tasks that share the keys of all tables. Spark would merge them by compressed size, and keys compress so well that
#: a merged task holds tens of millions of them. Rows for up to 200 tasks go straight to files; for more, Spark
#: first gathers all rows of a scanned part in memory.
KEY_TASKS = 200


def key_uniqueness_check(tables: Mapping[str, DataFrame], samples: int = 5,
                         keys_by_table: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Extra rows per declared key, NULL-key rows and the most repeated keys."""
    keys_by_table = keys_by_table or KEYS
    parts = [tables[name].select(F.lit(name).alias("table_name"), F.array(*[F.col(k).cast("string") for k in keys]).alias("key"))
             for name, keys in keys_by_table.items()]
    per_key = (reduce(DataFrame.unionByName, parts).repartition(KEY_TASKS, "table_name", "key")
               .groupBy("table_name", "key").agg(F.count(F.lit(1)).alias("n")))
    counts = per_key.groupBy("table_name").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
        F.sum(F.when(F.exists("key", F.isnull), F.col("n"))).alias("null_key_rows"))
    repeated = per_key.filter(F.col("n") > 1).select("table_name", "n", F.array_join("key", "|", "").alias("txt"))
    place = F.row_number().over(Window.partitionBy("table_name").orderBy(F.desc("n"), F.asc("txt")))
    top = repeated.withColumn("place", place).filter(F.col("place") <= samples).groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("place", "txt")))["txt"].alias("samples"))
    # Empty tables have a row too.
    names = parts[0].sparkSession.range(1).select(F.explode(F.array(*map(F.lit, keys_by_table))).alias("table_name"))
    number = lambda c: F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
    out = (names.unionByName(counts, allowMissingColumns=True).unionByName(top, allowMissingColumns=True)
           .groupBy("table_name").agg(number("rows"), number("distinct_keys"), number("null_key_rows"), F.max("samples").alias("samples")))
    extra = F.col("rows") - F.col("distinct_keys")
    return out.select("table_name", "rows", "distinct_keys", extra.alias("extra_rows"),
                      "null_key_rows", F.when(extra == 0, "pass").otherwise("fail").alias("status"),
                      F.coalesce("samples", F.array().cast("array<string>")).alias("samples"))


def null_rate_check(tables: Mapping[str, DataFrame], threshold: float = 0.01) -> DataFrame:
    """Null rate of every column (blank text counts as null) with pass / warn / fail."""
    parts = []
    for name in TABLES:
        df = tables[name]
        nulls = []
        for f in df.schema.fields:
            c = F.col(f.name)
            missing = c.isNull()
            if isinstance(f.dataType, T.StringType):
                missing = missing | (F.trim(c) == "")
            nulls.append(F.struct(F.lit(f.name).alias("column_name"),
                                  F.count_if(missing).alias("nulls")))
        row = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*nulls).alias("cols"))
        parts.append(row.select(F.lit(name).alias("table_name"), "rows",
                                F.explode("cols").alias("c")).select(
            "table_name", "c.column_name",
            F.when(F.col("rows") > 0, F.col("c.nulls") / F.col("rows")).otherwise(F.lit(0.0))
            .alias("null_rate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    r = F.col("null_rate")
    status = F.when(r <= threshold, "pass").when(r <= 2 * threshold, "warn").otherwise("fail")
    out = out.withColumn("status", status)
    sev = F.max(F.when(F.col("status") == "fail", 2).when(F.col("status") == "warn", 1)
                .otherwise(0)).over(Window.partitionBy())
    return out.withColumn("overall", F.when(sev == 2, "fail").when(sev == 1, "warn")
                          .otherwise("pass"))


def dedupe_extract_report(ads_raw: DataFrame) -> DataFrame:
    """Row counts before and after removing repeated extractions of the keyword extract."""
    s = duplicate_summary(ads_raw, landing.ADS_KEY)
    return s.select("rows_before", "distinct_keys", "duplicate_groups",
                    (F.col("rows_before") - F.col("distinct_keys")).alias("rows_removed"),
                    F.col("distinct_keys").alias("rows_after"))


def deduplicated_ads(ads_raw: DataFrame) -> DataFrame:
    """The raw keyword extract with only the newest extraction of each key."""
    from tidemark.operators.keys import latest_per_key
    return latest_per_key(ads_raw, landing.ADS_KEY,
                          ["extracted_at", "conversions", "conversions_value"]).select(
        *ads_raw.columns)


# Source age levels of the executive view: (level, largest age in days).
AGE_LEVELS = [("ok", 2), ("warning", 5)]
DASHBOARD_SOURCES = {"web_traffic": "Web analytics", "search_performance": "Search console",
                     "ads_keyword_daily": "Search ads", "social_ad_insights": "Social ads"}


def source_age_levels(tables: Mapping[str, DataFrame], as_of: dt.date | str = "2025-01-02") -> DataFrame:
    """Days since each dashboard source's newest date: ok, warning, error or no_data."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    parts = []
    for name, label in DASHBOARD_SOURCES.items():
        parts.append(tables[name].agg(F.max(business_date(name)).alias("newest_date")).select(
            F.lit(label).alias("source"), F.lit(name).alias("table_name"), "newest_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.datediff(F.lit(as_of), F.col("newest_date"))
    level = F.when(F.col("newest_date").isNull(), "no_data")
    for name, days in AGE_LEVELS:
        level = level.when(age <= days, name)
    return out.select("source", "table_name", "newest_date", age.cast("int").alias("age_days"),
                      level.otherwise("error").alias("level"))


def quality_gate(tables: Mapping[str, DataFrame], as_of: dt.date | str = "2025-01-02",
                 threshold: float = 0.01) -> DataFrame:
    """Pass / warn / fail counts per check and one overall row with a summary line."""
    findings = (freshness_check(tables, as_of).select(F.lit("freshness").alias("check"), "status")
                .unionByName(key_uniqueness_check(tables).select(F.lit("key_uniqueness").alias("check"),
                                                                 "status"))
                .unionByName(null_rate_check(tables, threshold).select(F.lit("null_rate").alias("check"),
                                                                       "status")))
    sev = (F.when(F.col("status") == "fail", 2).when(F.col("status").isin("warn", "no_data"), 1)
           .otherwise(0))
    per = findings.groupBy("check").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "pass").alias("passed"),
        F.count_if(F.col("status").isin("warn", "no_data")).alias("warned"),
        F.count_if(F.col("status") == "fail").alias("failed"), F.max(sev).alias("sev"))
    label = lambda c: F.when(c == 2, "FAIL").when(c == 1, "WARN").otherwise("PASS")
    checks = per.select("check", "total", "passed", "warned", "failed", label(F.col("sev")).alias("status"),
                        F.format_string("%s: %d of %d passed", F.col("check"), F.col("passed"),
                                        F.col("total")).alias("summary"))
    overall = per.agg(
        F.sum("total").alias("total"), F.sum("passed").alias("passed"),
        F.sum("warned").alias("warned"), F.sum("failed").alias("failed"), F.max("sev").alias("sev"))
    overall = overall.select(
        F.lit("overall").alias("check"), "total", "passed", "warned", "failed",
        label(F.col("sev")).alias("status"),
        F.format_string("%s: %d checks, %d passed, %d warnings, %d failures",
                        label(F.col("sev")), F.col("total"), F.col("passed"), F.col("warned"),
                        F.col("failed")).alias("summary"))
    return checks.unionByName(overall)


# Declared grain of the derived warehouse tables.
WAREHOUSE_GRAIN = {
    "ads_keyword_daily": ["date_day", "campaign_id", "ad_group_id", "keyword_id", "device"],
    "social_ad_insights": ["date", "ad_account_id", "ad_id"],
    "search_performance": ["dataset", "date_day", "query", "page", "country", "device"],
    "web_traffic": ["date_day", "session_source", "session_medium", "session_campaign_name",
                    "landing_page", "device_category", "country"],
    "install_reports": ["date", "country", "platform", "app_id", "media_source", "campaign"],
    "posts": ["tweet_id"],
    "dim_user": ["user_id"],
    "fact_user_activity": ["activity_event_id"],
    "fact_payment_topup": ["payment_id"],
    "fact_points_ledger": ["ledger_entry_id"],
    "user_account_state": ["user_id"],
    "user_daily_activity": ["activity_date", "user_id"],
    "user_daily_points": ["activity_date", "user_id"],
    "platform_daily_overview": ["activity_date"],
    "platform_weekly_overview": ["week_start_date"],
    "exec_daily_fact": ["date_day", "channel"],
}


def warehouse_grain_check(frames: Mapping[str, DataFrame], samples: int = 5) -> DataFrame:
    """Every derived table against its declared grain: extra rows and sample repeated keys."""
    return key_uniqueness_check(frames, samples, WAREHOUSE_GRAIN)


#: Landed extracts: the columns of their business key besides the date, and when a row was extracted.
RAW_ORDER = {
    "ads_keyword_daily": (landing.ADS_KEY, "extracted_at"), "social_ad_insights": (landing.SOCIAL_KEY, "extracted_at"),
    "search_performance": (landing.SEARCH_KEY, "extracted_at"), "web_traffic": (landing.WEB_KEY, "extracted_at"),
    "install_reports": (landing.INSTALL_KEY, "extracted_at"), "posts": (landing.POSTS_KEY, "fetched_at"),
}


def newest_raw_rows(raw: DataFrame, table: str, limit: int = 100) -> DataFrame:
    """The first rows of a landed extract by date, latest first, unchanged and with all their extractions."""
    keys, extracted = RAW_ORDER[table]
    return raw.orderBy(business_date(table).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys if k != "date"],
                       F.col(extracted).desc_nulls_last()).limit(limit)
