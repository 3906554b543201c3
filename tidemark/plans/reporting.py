"""The reporting layer over all extracts, and the monthly performance report of the app."""

from __future__ import annotations

import calendar
import functools
import logging
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.lineage import reuse
from tidemark.plans import app_reports
from tidemark.plans.landing import dimension_view
from tidemark.sources import store

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- reporting layer

def _sums(*names: str) -> list[Column]:
    return [F.sum(F.coalesce(name, F.lit(0))).alias(name) for name in names]


def _paid(source: Callable[[str], DataFrame], *keys: str) -> DataFrame:
    """Search and social ads by day, platform and the given ids."""
    ads = source("ads").select(
        F.col("date_day").alias("date"), F.lit("search_ads").alias("platform"), F.col("campaign_id").cast("string"),
        F.col("ad_group_id").cast("string"), "impressions", "clicks", "spend", "conversions", F.col("conversions_value").alias("revenue"))
    social = source("social").select(
        "date", F.lit("social_ads").alias("platform"), "campaign_id", F.col("adset_id").alias("ad_group_id"), "impressions", "clicks",
        "spend", F.col("purchases").cast("double").alias("conversions"), F.col("purchase_value").alias("revenue"))
    return ads.unionByName(social).groupBy("date", "platform", *keys).agg(
        *_sums("impressions", "clicks", "spend", "conversions", "revenue"))


def _organic(source: Callable[[str], DataFrame], dataset: str, *keys: str) -> DataFrame:
    return source("search").where(F.col("dataset") == dataset).groupBy(F.col("date_day").alias("date"), *keys).agg(
        *_sums("clicks", "impressions"), F.avg("position").alias("position"))


def _web(source: Callable[[str], DataFrame], *keys: str) -> DataFrame:
    return source("web").groupBy(F.col("date_day").alias("date"), *keys).agg(
        *_sums("sessions", "total_users", "new_users", "screen_page_views"), F.avg("bounce_rate").alias("bounce_rate"))


#: Published table -> its key and how it is built from the landed extracts.
REPORTING_TABLES = {
    "fact_paid_daily": (["date", "platform", "campaign_id"], lambda s: _paid(s, "campaign_id")),
    "fact_paid_adgroup_daily": (["date", "platform", "campaign_id", "ad_group_id"], lambda s: _paid(s, "campaign_id", "ad_group_id")),
    "fact_organic_daily": (["date"], lambda s: _organic(s, "daily_totals")),
    "fact_organic_queries": (["date", "query"], lambda s: _organic(s, "date_query", "query")),
    "fact_web_daily": (["date"], lambda s: _web(s)),
    "fact_web_traffic": (["date", "session_source", "session_medium"], lambda s: _web(s, "session_source", "session_medium")),
    "dim_gads_campaign": (["campaign_id"], lambda s: dimension_view(
        s("ads"), ["campaign_id"], ["campaign_name", "campaign_type", "campaign_status"], "date_day")),
    "dim_gads_ad_group": (["ad_group_id"], lambda s: dimension_view(s("ads"), ["ad_group_id"], ["campaign_id"], "date_day")),
    "dim_gads_keyword": (["ad_group_id", "keyword_id"], lambda s: dimension_view(
        s("ads"), ["ad_group_id", "keyword_id"], ["keyword_text", "keyword_match_type"], "date_day")),
    "dim_meta_campaign": (["campaign_id"], lambda s: dimension_view(s("social"), ["campaign_id"], ["campaign_name"], "date")),
    "dim_meta_adset": (["adset_id"], lambda s: dimension_view(s("social"), ["adset_id"], ["campaign_id"], "date")),
    "dim_meta_ad": (["ad_id"], lambda s: dimension_view(s("social"), ["ad_id"], ["ad_name", "adset_id", "campaign_id"], "date")),
}


def _publish(spark: SparkSession, table: DataFrame, key: list[str], root: str) -> tuple:
    """Write a table, make it current if its key is unique, and return its control totals."""
    path = store.write_version(table, root, switch=False)
    written = spark.read.parquet(path)
    total = lambda c, kind: (F.sum(c) if c in written.columns else F.lit(None)).cast(kind)
    day = F.first("date") if "date" in key else F.lit(None).cast("date")
    groups = written.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), day.alias("day"), total("clicks", "bigint").alias("clicks"),
                                       total("spend", "double").alias("spend"))
    found = groups.agg(F.coalesce(F.sum("n"), F.lit(0)), F.min("day"), F.max("day"), F.sum("clicks"), F.sum("spend"), F.max("n")).first()
    if (found[5] or 0) > 1:
        raise ValueError(f"key {key} repeats in {root}")
    store.switch_version(spark, root, path.rsplit("/", 1)[1])
    return tuple(found)[:5]


def publish_reporting_layer(spark: SparkSession, landed: Mapping[str, Callable[[], DataFrame]], root: str) -> DataFrame:
    """Write every reporting table under ``root``; returns row counts, dates and control totals.

    ``landed`` opens the landed extracts ``ads``, ``social``, ``search`` and ``web``. A table that
    fails, or whose key repeats, keeps its version from before and is reported without counts; the
    others are still published.
    """
    source = functools.cache(lambda name: reuse(landed[name]()))
    rows = []
    for name, (key, build) in REPORTING_TABLES.items():
        try:
            rows.append((name, *_publish(spark, build(source), key, f"{root.rstrip('/')}/{name}")))
        except Exception as exc:  # one failing table does not stop the others
            log.error("publishing %s failed: %s", name, exc)
            rows.append((name, None, None, None, None, None))
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, first_date date, last_date date, clicks bigint, spend double")


# ---------------------------------------------------------------- monthly report

def month_range(month: str) -> tuple[str, str]:
    """First and last day of a month given as yyyy-MM."""
    year, number = map(int, month.split("-"))
    return f"{month}-01", f"{month}-{calendar.monthrange(year, number)[1]:02d}"


def _section(name: str, rows: DataFrame, item: Column, measures: list[str] | None = None) -> DataFrame:
    """A report's result as (section, item, measure, value)."""
    numeric = measures or [f.name for f in rows.schema if f.dataType.typeName() in ("long", "integer", "double", "decimal")]
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numeric]
    return rows.select(F.lit(name).alias("section"), item.alias("item"), F.inline(F.array(*values))).where("value is not null")


def performance_report(dim_user: DataFrame, activity: DataFrame, user_daily_activity: DataFrame, topups: DataFrame,
                       ledger: DataFrame, account_state: DataFrame, date_range: tuple[str, str]) -> DataFrame:
    """Every number of the report's sections, each taken from the job that reports it alone."""
    total = F.lit("total")
    return reduce(DataFrame.unionByName, [
        _section("summary", app_reports.platform_kpis(dim_user, activity, topups, ledger, date_range), total),
        _section("monetization", app_reports.monetization_kpis(dim_user, topups, account_state, date_range), total),
        _section("funnel", app_reports.signup_funnel(dim_user, account_state, topups, date_range, date_range), F.col("step"),
                 ["users", "step_rate", "drop_off"]),
        _section("countries", app_reports.country_performance(dim_user, topups, date_range), F.col("country")),
        _section("payers", app_reports.repeat_payers(topups, date_range), F.coalesce("metric", "user_id"), ["value", "topups"]),
        _section("engagement", app_reports.engagement_analysis(dim_user, user_daily_activity, activity, account_state, date_range),
                 F.concat("section", F.lit("/"), F.coalesce("label", F.lit(""))), ["value"]),
    ])


def write_performance_report(numbers: DataFrame, recommendations: DataFrame, title: str, path: str) -> DataFrame:
    """Write the report as one Markdown document at ``path``; returns the numbers in it.

    A report has a few rows for each country, week and activity type, so it passes through the driver.
    """
    spark, rows = numbers.sparkSession, numbers.orderBy("section", "item", "measure").collect()
    lines, section = [f"# {title}"], None
    for row in rows:
        if row.section != section:
            section = row.section
            lines += ["", f"## {section}", "", "| item | measure | value |", "|---|---|---|"]
        lines.append(f"| {row.item} | {row.measure} | {row.value:g} |")
    lines += ["", "## recommendations", ""]
    lines += ["- " + ": ".join(str(v) for v in row if v is not None) for row in recommendations.collect()]
    store.write_text(spark, path, "\n".join(lines) + "\n")
    return spark.createDataFrame(rows, numbers.schema)
