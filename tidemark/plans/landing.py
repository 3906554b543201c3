"""Landing of API extracts: type the raw rows and keep the newest extraction per key.

Extractors re-pull a lookback window, so the same business key arrives several
times with later ``extracted_at`` and revised numbers; some rows land twice.
Each landing job declares the key, picks the newest row per key with a
map-side-combined aggregation and types the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import date_from, iso_utc_date, parse_double, parse_int
from tidemark.operators.keys import latest_per_key

ADS_KEY = ["date", "campaign_id", "ad_group_id", "keyword_id", "device"]
ADS_KEEP = ["campaign_name", "campaign_type", "campaign_status", "keyword_text", "keyword_match_type",
            "impressions", "clicks", "cost_micros", "conversions", "conversions_value"]
SOCIAL_KEY = ["date", "ad_account_id", "ad_id"]
SEARCH_KEY = ["dataset", "date", "query", "page", "country", "device"]
WEB_KEY = ["date", "session_source", "session_medium", "session_campaign_name", "landing_page",
           "device_category", "country"]
INSTALL_KEY = ["date", "country", "platform", "app_id", "media_source", "campaign"]
POSTS_KEY = ["tweet_id"]


def land_ads_keyword_daily(raw: DataFrame) -> DataFrame:
    """Keyword x device x day search-ads rows, newest extraction per key."""
    latest = latest_per_key(raw, ADS_KEY, ["extracted_at", "conversions", "conversions_value"],
                            keep=ADS_KEEP)
    return latest.select(
        date_from("date", "yyyy-MM-dd").alias("date_day"),
        "campaign_id", "campaign_name", "campaign_type", "campaign_status", "ad_group_id",
        "keyword_id", "keyword_text", "keyword_match_type", "device",
        "impressions", "clicks",
        (F.col("cost_micros") / F.lit(1_000_000.0)).alias("spend"),
        F.coalesce("conversions", F.lit(0.0)).alias("conversions"),
        F.coalesce("conversions_value", F.lit(0.0)).alias("conversions_value"),
    )


def action_value(actions: str, action_type: str):
    """Integer value of the first element of an action list with the given type."""
    first = F.try_element_at(F.filter(actions, lambda a: a["action_type"] == action_type),
                             F.lit(1))
    return parse_int(first["value"])


def land_social_ad_insights(raw: DataFrame) -> DataFrame:
    """Ad x day social insights with installs, link clicks and purchases flattened."""
    latest = latest_per_key(raw, SOCIAL_KEY, ["extracted_at", "spend", "impressions"],
                            keep=[c for c in raw.columns if c not in ("adset_name", "extracted_at")])
    purchase_value = F.try_element_at(
        F.filter("action_values", lambda a: a["action_type"] == "purchase"), F.lit(1))["value"]
    return latest.select(
        "date", "ad_account_id", "campaign_id", "campaign_name", "adset_id", "ad_id", "ad_name",
        "impressions", "reach", "clicks", "spend",
        F.coalesce(action_value("actions", "link_click"), F.lit(0)).alias("link_clicks"),
        F.coalesce(action_value("actions", "mobile_app_install"),
                   action_value("actions", "omni_app_install"),
                   action_value("actions", "app_install"), F.lit(0)).alias("app_installs"),
        F.coalesce(action_value("actions", "purchase"), F.lit(0)).alias("purchases"),
        F.coalesce(parse_double(purchase_value), F.lit(0.0)).alias("purchase_value"),
    )


def land_search_performance(raw: DataFrame) -> DataFrame:
    """Search-console rows per dimension set, newest extraction per key."""
    latest = latest_per_key(raw, SEARCH_KEY, ["extracted_at", "impressions"])
    return latest.select(
        "dataset", date_from("date", "yyyy-MM-dd").alias("date_day"), "query", "page",
        "country", "device",
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        "ctr", "position",
    )


WEB_INT_METRICS = ["sessions", "total_users", "new_users", "screen_page_views", "event_count"]
WEB_DOUBLE_METRICS = ["bounce_rate", "average_session_duration"]


def land_web_traffic(raw: DataFrame) -> DataFrame:
    """All-text web analytics rows typed into dates and numbers, newest per key."""
    typed = raw.select(*WEB_KEY, "extracted_at",
                       *[parse_int(c).alias(c) for c in WEB_INT_METRICS],
                       *[parse_double(c).alias(c) for c in WEB_DOUBLE_METRICS])
    latest = latest_per_key(typed, WEB_KEY, ["extracted_at", "sessions"])
    return latest.select(
        date_from("date", "yyyyMMdd").alias("date_day"),
        "session_source", "session_medium", "session_campaign_name", "landing_page",
        "device_category", "country", "sessions", "total_users", "new_users", "bounce_rate",
        "screen_page_views", "average_session_duration", "event_count",
    )


INSTALL_FILL = {"country": "(unknown)", "agency": "(none)", "media_source": "(organic)",
                "campaign": "(none)"}
ORGANIC_SOURCES = ["(organic)", "organic", "Organic", ""]
INSTALL_BASE = {"date", "country", "platform", "app_id", "agency", "media_source", "campaign",
                "impressions", "clicks", "installs", "sessions", "loyal_users", "total_revenue",
                "total_cost", "user_sign_up_unique_users", "af_purchase_event_counter",
                "extracted_at"}
INSTALL_METRICS = ["impressions", "clicks", "installs", "total_revenue", "total_cost",
                   "user_sign_up_unique_users", "af_purchase_event_counter"]


def land_install_reports(raw: DataFrame) -> DataFrame:
    """Install attribution rows with filled key parts and a paid/organic class.

    Event columns that appear only in later reports are carried through as
    doubles (NULL in older rows) instead of being rejected.
    """
    extra = [c for c in raw.columns if c not in INSTALL_BASE]
    filled = raw.fillna(INSTALL_FILL)
    latest = latest_per_key(filled, INSTALL_KEY, ["extracted_at", "installs"])
    return latest.select(
        "date", "country", "platform", "app_id", "agency", "media_source", "campaign",
        F.when(F.col("media_source").isin(ORGANIC_SOURCES), "organic").otherwise("paid")
        .alias("channel_type"),
        *INSTALL_METRICS, *[F.col(c).cast("double").alias(c) for c in extra],
    )


def land_posts(raw: DataFrame) -> DataFrame:
    """Latest fetch of every post, classed as original, reply or quote."""
    latest = latest_per_key(raw, POSTS_KEY, ["fetched_at", "likes"],
                            keep=["username", "in_reply_to_user_id", "referenced_tweets", "created_at",
                                  "impressions", "likes", "retweets", "replies", "quotes",
                                  "bookmarks", "lang"])
    quoted = F.exists("referenced_tweets", lambda r: r["type"] == "quoted")
    return latest.select(
        "tweet_id", "username",
        F.when(F.col("in_reply_to_user_id").isNotNull(), "reply")
        .when(quoted, "quote").otherwise("original").alias("tweet_type"),
        iso_utc_date("created_at").alias("created_date"),
        "impressions", "likes", "retweets", "replies", "quotes", "bookmarks", "lang",
    )


# ---------------------------------------------------------------- dimension views

def dimension_view(landed: DataFrame, key: list[str], attrs: list[str], date_col: str) -> DataFrame:
    """One descriptive row per key, taken from the key's most recent date."""
    return latest_per_key(landed, key, [date_col, *attrs], keep=attrs).select(*key, *attrs)


def dim_ad_campaigns(ads: DataFrame) -> DataFrame:
    return dimension_view(ads, ["campaign_id"], ["campaign_name", "campaign_type", "campaign_status"],
                          "date_day")


def dim_ad_keywords(ads: DataFrame) -> DataFrame:
    return dimension_view(ads, ["ad_group_id", "keyword_id"], ["keyword_text", "keyword_match_type"],
                          "date_day")


def dim_social_ads(social: DataFrame) -> DataFrame:
    return dimension_view(social, ["ad_id"], ["ad_name", "adset_id", "campaign_id", "campaign_name"],
                          "date")


def land_social_campaign_metadata(raw: DataFrame) -> DataFrame:
    """Social campaign settings: budgets from cents to currency, target countries as one text.

    Expects ``daily_budget`` / ``lifetime_budget`` in cents and a nested
    ``targeting.geo_locations.countries`` array, as the ads API returns them.
    """
    return raw.select(
        "campaign_id", "campaign_name", "status", "objective",
        (F.col("daily_budget").cast("double") / 100.0).alias("daily_budget"),
        (F.col("lifetime_budget").cast("double") / 100.0).alias("lifetime_budget"),
        F.array_join(F.col("targeting.geo_locations.countries"), ",").alias("target_countries"))
