"""Search intent of organic queries and paid keywords, and per-intent roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.intent import intent_of
from tidemark.functions.ratios import pct, safe_div


def query_intent_classification(search_raw: DataFrame, ads_raw: DataFrame) -> DataFrame:
    """Every distinct non-empty organic query and paid keyword with its intent."""
    texts = (search_raw.select(F.col("query").alias("text"))
             .unionByName(ads_raw.select(F.col("keyword_text").alias("text")))
             .filter(F.col("text").isNotNull() & (F.col("text") != "")).distinct())
    return texts.select("text", intent_of("text").alias("intent"))


def organic_intent_summary(search: DataFrame, min_impressions: int = 3) -> DataFrame:
    """Queries with enough impressions rolled up per intent."""
    q = (search.filter((F.col("dataset") == "date_query") & F.col("query").isNotNull()
                       & (F.col("query") != ""))
         .groupBy("query").agg(F.sum("clicks").alias("clicks"),
                               F.sum("impressions").alias("impressions"),
                               F.sum("position").alias("pos_sum"),
                               F.count("position").alias("pos_n"))
         .filter(F.col("impressions") >= min_impressions))
    g = q.groupBy(intent_of("query").alias("intent")).agg(
        F.count(F.lit(1)).alias("queries"), F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("pos_sum").alias("pos_sum"), F.sum("pos_n").alias("pos_n"))
    return g.select("intent", "queries", "clicks", "impressions",
                    pct("clicks", "impressions").alias("ctr"),
                    (F.col("pos_sum") / F.col("pos_n")).alias("avg_position"))


def keyword_intent_summary(ads: DataFrame) -> DataFrame:
    """Paid keywords rolled up per intent with spend, conversions and CPA."""
    kw = ads.groupBy("keyword_text").agg(
        F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"), F.sum("conversions").alias("conversions"))
    g = kw.groupBy(intent_of("keyword_text").alias("intent")).agg(
        F.count(F.lit(1)).alias("keywords"), F.sum("spend").cast("double").alias("spend"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("conversions").cast("double").alias("conversions"))
    return g.select("intent", "keywords", "spend", "clicks", "conversions",
                    safe_div("spend", "conversions").alias("cpa"),
                    pct("clicks", "impressions").alias("ctr"))
