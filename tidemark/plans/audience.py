"""Who sees the ads and when: hour, place and audience breakdowns, and the ads' descriptions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ratios import pct, safe_div
from tidemark.operators.keys import latest_per_key
from tidemark.plans.landing import action_value
from tidemark.plans.metrics import DateRange, in_range

YEAR_2024 = ("2024-01-01", "2024-12-31")

#: Country ids of the search-ads platform.
COUNTRY_NAMES = {
    "2702": "Singapore", "2360": "Indonesia", "2458": "Malaysia", "2704": "Vietnam", "2608": "Philippines",
    "2764": "Thailand", "2356": "India", "2840": "United States", "2344": "Hong Kong", "2036": "Australia",
    "2392": "Japan", "2276": "Germany", "2076": "Brazil", "2566": "Nigeria", "2792": "Turkey",
    "2384": "Ivory Coast", "2158": "Taiwan", "2410": "South Korea",
}
AUDIENCE = ["country", "device_platform", "publisher_platform", "age", "gender"]


def _segment(segments: DataFrame, segment: str, dims: list[str], rng: DateRange) -> DataFrame:
    """Newest extraction of one segment set, within the dates and with its first dimension known."""
    rows = segments.filter((F.col("segment") == segment) & F.col(dims[0]).isNotNull()
                           & in_range(F.col("date").try_cast("date"), rng))
    return latest_per_key(rows, ["date", "campaign_id", *dims], ["extracted_at", "conversions"],
                          keep=["impressions", "clicks", "cost_micros", "conversions"])


def _sums() -> list[Column]:
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return [total("impressions").cast("bigint").alias("impressions"), total("clicks").cast("bigint").alias("clicks"),
            (total("cost_micros") / F.lit(1_000_000.0)).alias("cost"),
            total("conversions").cast("double").alias("conversions")]


def ads_hourly_breakdown(segments: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Search ads by hour of day; the hours of most clicks and of best click-through are marked."""
    hours = _segment(segments, "hour", ["hour"], rng).groupBy("hour").agg(*_sums())
    hours = hours.withColumn("ctr", safe_div("clicks", "impressions"))
    most, best = (hours.agg(F.max_by("hour", F.struct(by, -F.col("hour")))).scalar() for by in ("clicks", "ctr"))
    return hours.select("hour", "impressions", "clicks", "cost", "conversions", "ctr",
                        (F.col("hour") == most).alias("peak_clicks"), (F.col("hour") == best).alias("best_ctr"))


def ads_geo_breakdown(segments: DataFrame, rng: DateRange = YEAR_2024,
                      country_names: Mapping[str, str] = COUNTRY_NAMES) -> DataFrame:
    """Search ads by country, with each country's share of clicks."""
    places = _segment(segments, "country", ["country_criterion_id", "location_type"], rng)
    places = places.groupBy("country_criterion_id").agg(*_sums())
    total = places.agg(F.sum("clicks")).scalar()
    key = F.col("country_criterion_id")
    names = F.from_json(F.lit(json.dumps(dict(country_names))), "map<string,string>")
    name = F.try_element_at(names, key)
    return places.select(
        key, F.coalesce(name, F.concat(F.lit("Unknown ("), key, F.lit(")"))).alias("country"),
        "impressions", "clicks", "cost", "conversions", pct(F.col("clicks"), total).alias("click_share_pct"))


def social_audience_breakdown(breakdowns: DataFrame, rng: DateRange = YEAR_2024,
                              ad_account_id: str | None = None) -> DataFrame:
    """Social ads by country, by device and platform, and by age and gender; each adds up by itself."""
    rows = breakdowns.filter(in_range("date", rng))
    if ad_account_id is not None:
        rows = rows.filter(F.col("ad_account_id") == ad_account_id)
    latest = latest_per_key(rows, ["breakdown", "date", "ad_account_id", "campaign_id", *AUDIENCE], ["extracted_at", "spend"],
                            keep=["impressions", "clicks", "spend", "actions"])
    installs = F.coalesce(*[action_value("actions", f"{kind}app_install") for kind in ("mobile_", "omni_", "")], F.lit(0))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    groups = latest.groupBy("breakdown", *AUDIENCE).agg(
        total("impressions").cast("bigint").alias("impressions"), total("clicks").cast("bigint").alias("clicks"),
        total("spend").cast("double").alias("spend"), total(installs).cast("bigint").alias("app_installs"))
    spent = groups.groupBy("breakdown").agg(F.sum("spend").alias("all_spend"))
    return groups.join(spent, "breakdown").select(
        "breakdown", *AUDIENCE, "impressions", "clicks", "spend", "app_installs",
        pct("clicks", "impressions").alias("ctr"), safe_div("spend", "clicks").alias("cpc"),
        safe_div("spend", "app_installs").alias("cpi"), pct("spend", "all_spend").alias("spend_share_pct"))


def campaign_intent_match(web: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Whether the visitors of each web campaign stay, judged by the mean bounce rate."""
    named = ~F.col("session_campaign_name").eqNullSafe("(not set)")
    groups = web.filter(in_range("date_day", rng) & named).groupBy("session_campaign_name", "session_medium").agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.sum("screen_page_views"), F.lit(0)).cast("bigint").alias("page_views"),
        F.avg("bounce_rate").alias("bounce_rate"))
    bounce = F.col("bounce_rate")
    return groups.select("*", (1 - bounce).alias("engagement_rate"), safe_div("page_views", "sessions").alias("pages_per_session"),
                         F.when(bounce > 0.7, "Poor Match").when(bounce < 0.4, "Good Match").otherwise("Fair").alias("intent_match"))


def _entities(rows: DataFrame, level: str, parent: str, entity: str, name: str, match_type: str | None = None) -> DataFrame:
    """Current name of each (parent, entity): the latest row's, ties to the smallest text."""
    match = F.col(match_type) if match_type else F.lit(None).cast("string")
    rows = rows.filter(F.col(entity).isNotNull()).select(
        F.col(parent).cast("string").alias("parent_id"), F.col(entity).cast("string").alias("entity_id"),
        F.col(name).alias("name"), match.alias("match_type"), F.col("date").try_cast("date").alias("last_date"), "extracted_at")
    text = F.struct(F.col("name").isNull().alias("a"), "name", F.col("match_type").isNull().alias("b"), "match_type")
    # Both steps combine before the shuffle, so a popular keyword's rows never meet in one task.
    daily = rows.groupBy("parent_id", "entity_id", "last_date", "extracted_at").agg(F.min(text).alias("text"))
    newest = daily.groupBy("parent_id", "entity_id").agg(
        F.max_by("text", F.struct("last_date", "extracted_at")).alias("text"), F.max("last_date").alias("last_date"))
    return newest.select(F.lit(level).alias("level"), "parent_id", "entity_id", "text.name", "text.match_type", "last_date")


def ad_entity_dimensions(ads: DataFrame, social: DataFrame) -> dict[str, DataFrame]:
    """One dimension table for ad groups, keywords, ad sets and ads, from the raw extracts."""
    return {
        "ad_group": _entities(ads, "ad_group", "campaign_id", "ad_group_id", "ad_group_name"),
        "keyword": _entities(ads, "keyword", "ad_group_id", "keyword_id", "keyword_text", "keyword_match_type"),
        "adset": _entities(social, "adset", "campaign_id", "adset_id", "adset_name"),
        "ad": _entities(social, "ad", "adset_id", "ad_id", "ad_name"),
    }


def write_entity_dimensions(dimensions: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each level as a new version of its table under ``root``; returns all levels as written."""
    from tidemark.sources import store
    written = [df.sparkSession.read.parquet(store.write_version(df, f"{root.rstrip('/')}/dim_{level}"))
               for level, df in dimensions.items()]
    return reduce(DataFrame.unionByName, written)
