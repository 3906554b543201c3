"""What brings people in and what it costs: search terms by paid and organic traffic, countries by spend and return."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ratios import pct, safe_div
from tidemark.operators.keys import latest_per_key
from tidemark.plans.audience import AUDIENCE
from tidemark.plans.metrics import DateRange, in_range

YEAR_2024 = ("2024-01-01", "2024-12-31")
#: Country ids of the search-ads platform are the numeric ISO code and this.
CRITERION_BASE = 2000


def search_term(text) -> Column:
    """Lower-case text with single spaces; NULL if nothing is left."""
    spaced = F.trim(F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", " "))
    return F.when(spaced != "", spaced)


def search_term_overlap(ads: DataFrame, search: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Search terms by paid and organic traffic, however they are written.

    Both sides are summed in one aggregation over their union, so no join has to meet a frequent term.
    """
    none = lambda kind, *names: [F.lit(None).cast(kind).alias(n) for n in names]
    paid = ads.select(
        "date_day", search_term("keyword_text").alias("term"), F.lit(True).alias("is_paid"), "spend",
        F.col("clicks").cast("bigint").alias("paid_clicks"), F.col("conversions").cast("double").alias("conversions"),
        *none("bigint", "organic_clicks", "organic_impressions"), *none("double", "position"))
    organic = search.filter(F.col("dataset") == "date_query").select(
        "date_day", search_term("query").alias("term"), F.lit(False).alias("is_paid"), *none("double", "spend"),
        *none("bigint", "paid_clicks"), *none("double", "conversions"), F.col("clicks").alias("organic_clicks"),
        F.col("impressions").alias("organic_impressions"), "position")
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    rows = paid.unionByName(organic).filter(F.col("term").isNotNull() & in_range("date_day", rng))
    terms = rows.groupBy("term").agg(
        F.when(F.min("is_paid"), "paid_only").when(F.max("is_paid"), "both").otherwise("organic_only").alias("presence"),
        total("spend", "double"), total("paid_clicks", "bigint"), total("conversions", "double"), total("organic_clicks", "bigint"),
        total("organic_impressions", "bigint"), F.avg("position").alias("avg_position"))
    return terms.withColumn("organic_click_share_pct", pct("organic_clicks", F.col("organic_clicks") + F.col("paid_clicks")))


def known_country(code) -> Column:
    """The code as it is; 'unknown' for every way of saying so."""
    code = F.trim(code)
    return F.when(code.isNull() | F.lower(code).isin("", "unknown", "(unknown)"), "unknown").otherwise(code)


def country_acquisition_return(segments: DataFrame, breakdowns: DataFrame, installs: DataFrame, users: DataFrame, topups: DataFrame,
                               country_codes: Mapping[int, str], rng: DateRange = YEAR_2024) -> DataFrame:
    """Per country: ad spend, installs, new users, and what these users paid within the dates.

    ``country_codes`` gives the two-letter code of each numeric ISO country code. Countries that no source
    can name share the row 'unknown', so every figure still adds up to its source's total.
    """
    figures = {"search_spend": "double", "social_spend": "double", "installs": "double", "new_users": "bigint",
               "payers": "bigint", "revenue": "double"}

    def part(rows: DataFrame, country, **sums) -> DataFrame:
        return rows.groupBy(known_country(country).alias("country_code")).agg(
            *[(F.sum(sums[name]) if name in sums else F.lit(None)).cast(kind).alias(name) for name, kind in figures.items()])

    search = latest_per_key(segments.filter((F.col("segment") == "country") & in_range(F.col("date").try_cast("date"), rng)),
                            ["date", "campaign_id", "country_criterion_id", "location_type"], ["extracted_at", "conversions"],
                            keep=["cost_micros"])
    ids = F.from_json(F.lit(json.dumps({str(CRITERION_BASE + n): code for n, code in country_codes.items()})), "map<string,string>")
    social = latest_per_key(breakdowns.filter((F.col("breakdown") == "country") & in_range("date", rng)),
                            ["date", "ad_account_id", "campaign_id", *AUDIENCE], ["extracted_at", "spend"], keep=["spend"])
    new = users.filter(in_range(F.to_date("registration_ts"), rng)).select("user_id", "registration_country_code")
    paid = topups.filter(in_range(F.to_date("payment_ts"), rng)).groupBy("user_id").agg(F.sum("cash_amount_sgd").alias("paid"))
    new = new.join(paid.withColumn("pays", F.lit(1)), "user_id", "left")
    parts = [part(search, F.try_element_at(ids, F.trim("country_criterion_id")), search_spend=F.col("cost_micros") / 1_000_000.0),
             part(social, F.col("country"), social_spend="spend"),
             part(installs.filter(in_range("date", rng)), F.col("country"), installs="installs"),
             part(new, F.col("registration_country_code"), new_users=F.lit(1), payers="pays", revenue="paid")]
    countries = reduce(DataFrame.unionByName, parts).groupBy("country_code").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in figures.items()])
    countries = countries.withColumn("ad_spend", F.col("search_spend") + F.col("social_spend"))
    return countries.select(
        "country_code", "search_spend", "social_spend", "ad_spend", "installs", "new_users", "payers", "revenue",
        safe_div("ad_spend", "new_users").alias("cost_per_user"), safe_div("ad_spend", "payers").alias("cost_per_payer"),
        safe_div("revenue", "ad_spend").alias("return_on_spend"))
