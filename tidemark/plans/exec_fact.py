"""One daily channel fact over paid search, social, organic search, installs and app revenue.

Every source is reduced to (date_day, channel) before the union, so the union
and the final aggregation move one row per source, channel and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_COLUMNS = ["date_day", "channel", "channel_type", "spend", "clicks", "impressions",
                "installs", "signups", "conversions", "revenue"]
MEASURES = {"spend": "double", "clicks": "bigint", "impressions": "bigint", "installs": "bigint",
            "signups": "bigint", "conversions": "double", "revenue": "double"}


def _daily(df: DataFrame, date_col: str, channel, channel_type, **measures) -> DataFrame:
    aggs = [F.sum(F.coalesce(expr.cast(MEASURES[name]), F.lit(0).cast(MEASURES[name])))
            .alias(name) for name, expr in measures.items()]
    grouped = df.groupBy(F.col(date_col).alias("date_day"),
                         channel.alias("channel"), channel_type.alias("channel_type")).agg(*aggs)
    return grouped.select("date_day", "channel", "channel_type",
                          *[F.col(m) if m in measures else F.lit(0).cast(t).alias(m)
                            for m, t in MEASURES.items()])


def exec_daily_fact(ads: DataFrame, social: DataFrame, search: DataFrame,
                    installs: DataFrame, platform_daily: DataFrame) -> DataFrame:
    """Union of the five sources at (date_day, channel), measures summed, missing as 0."""
    c = F.col
    parts = [
        _daily(ads, "date_day", F.lit("google_ads"), F.lit("paid"),
               spend=c("spend"), clicks=c("clicks"), impressions=c("impressions"),
               conversions=c("conversions"), revenue=c("conversions_value")),
        _daily(social, "date", F.lit("meta_ads"), F.lit("paid"),
               spend=c("spend"), clicks=c("clicks"), impressions=c("impressions"),
               installs=c("app_installs"), conversions=c("app_installs"),
               revenue=c("purchase_value")),
        _daily(search.filter(c("dataset") == "daily_totals"), "date_day",
               F.lit("organic_search"), F.lit("organic"),
               clicks=c("clicks"), impressions=c("impressions")),
        _daily(installs, "date", F.concat(F.lit("appsflyer_"), c("channel_type")),
               c("channel_type"),
               spend=c("total_cost"), clicks=c("clicks"), impressions=c("impressions"),
               installs=c("installs"), signups=c("user_sign_up_unique_users"),
               conversions=c("installs"), revenue=c("total_revenue")),
        _daily(platform_daily, "activity_date", F.lit("app_revenue"), F.lit("app"),
               signups=c("new_signups"), conversions=c("payer_count"),
               revenue=c("topups_sum_sgd")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    out = union.groupBy("date_day", "channel", "channel_type").agg(
        *[F.sum(m).alias(m) for m in MEASURES])
    return out.select("date_day", "channel", "channel_type",
                      *[F.col(m).cast(t).alias(m) for m, t in MEASURES.items()])
