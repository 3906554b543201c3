"""Paid search, social ads, install attribution, organic search and posts reports.

Breakdowns are one parameterised ``groupBy`` with ratio columns computed from
the group sums; top-k uses ``orderBy(...).limit(k)`` (per-partition top-k then a
k-row merge) rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ratios import pct, pct_change, safe_div
from tidemark.operators.topk import top_k
from tidemark.plans.metrics import DateRange, in_range

YEAR_2024 = ("2024-01-01", "2024-12-31")


def _ads_sums() -> list[Column]:
    return [F.sum("impressions").cast("bigint").alias("impressions"),
            F.sum("clicks").cast("bigint").alias("clicks"),
            F.sum("spend").cast("double").alias("cost"),
            F.sum("conversions").cast("double").alias("conversions"),
            F.sum("conversions_value").cast("double").alias("value")]


def _ads_ratios() -> list[Column]:
    return [pct("clicks", "impressions").alias("ctr"), safe_div("cost", "clicks").alias("cpc"),
            (F.lit(1000.0) * safe_div("cost", "impressions")).alias("cpm"),
            safe_div("cost", "conversions").alias("cpa"), safe_div("value", "cost").alias("roas")]


def ads_kpis_daily(ads: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Search-ads totals per day plus one whole-range row (date_day NULL)."""
    g = ads.filter(in_range("date_day", rng)).rollup("date_day").agg(*_ads_sums())
    return g.select("date_day", "impressions", "clicks", "cost", "conversions", "value",
                    *_ads_ratios())


ADS_BREAKDOWNS = ("keyword_text", "campaign_name", "ad_group_id", "device", "keyword_match_type")


def ads_breakdown(ads: DataFrame, rng: DateRange = YEAR_2024, breakdown: str = "keyword_text",
                  k: int = 20) -> DataFrame:
    """Top groups by cost for one breakdown column, grouped by its exact value."""
    if breakdown not in ADS_BREAKDOWNS:
        raise ValueError(f"breakdown must be one of {ADS_BREAKDOWNS}")
    g = (ads.filter(in_range("date_day", rng))
         .groupBy(F.col(breakdown).cast("string").alias("group_value"))
         .agg(*_ads_sums()).withColumnRenamed("value", "conv_value"))
    ranked = top_k(g, k, [F.desc("cost"), F.asc_nulls_last("group_value")])
    return ranked.select(F.col("rank").cast("int").alias("rank"),
                         F.col("group_value").alias("value"), "impressions", "clicks",
                         "cost", "conversions", pct("clicks", "impressions").alias("ctr"),
                         safe_div("cost", "clicks").alias("cpc"),
                         safe_div("cost", "conversions").alias("cpa"),
                         safe_div("conv_value", "cost").alias("roas"))


def campaign_scores(ads: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Per-campaign efficiency inputs, the campaign averages, score and grade."""
    per = ads.filter(in_range("date_day", rng)).groupBy("campaign_id").agg(
        F.max("campaign_name").alias("campaign_name"),
        F.sum("spend").cast("double").alias("cost"), F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("conversions").cast("double").alias("conversions"),
        F.sum("conversions_value").cast("double").alias("value"))
    per = per.select("*", safe_div("clicks", "impressions").alias("ctr"),
                     safe_div("conversions", "clicks").alias("conv_rate"),
                     safe_div("value", "cost").alias("roas"),
                     safe_div("cost", "conversions", default=None).alias("cpa"))
    allc = Window.partitionBy()
    floor = lambda m, alt: F.when(m > 0, m).otherwise(F.lit(alt))
    per = per.select("*",
                     floor(F.avg("roas").over(allc), 1.0).alias("avg_roas"),
                     floor(F.avg("conv_rate").over(allc), 0.01).alias("avg_conv_rate"),
                     floor(F.avg("ctr").over(allc), 0.01).alias("avg_ctr"),
                     F.avg(F.when(F.col("cpa") > 0, F.col("cpa"))).over(allc).alias("avg_cpa"))
    cap = lambda x: F.least(x, F.lit(2.0))
    c = F.col
    score = (F.when(c("roas") > 0, 17.5 * cap(c("roas") / c("avg_roas"))).otherwise(0.0)
             + 15.0 * cap(c("conv_rate") / c("avg_conv_rate"))
             + F.when(c("ctr") > 0, 10.0 * cap(c("ctr") / c("avg_ctr"))).otherwise(0.0)
             + F.when((c("cpa") > 0) & c("avg_cpa").isNotNull(),
                      7.5 * cap(c("avg_cpa") / c("cpa"))).otherwise(0.0))
    eff = F.least(F.bround(score, 0), F.lit(100.0)).cast("int")
    per = per.withColumn("efficiency_score", eff)
    s = F.col("efficiency_score")
    grade = (F.when(s >= 80, "A").when(s >= 65, "B").when(s >= 50, "C").when(s >= 35, "D")
             .otherwise("F"))
    return per.withColumn("grade", grade)


def campaign_efficiency_score(ads: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Score each campaign 0-100 against the campaign averages, with a letter grade."""
    return campaign_scores(ads, rng).select(
        "campaign_id", "campaign_name", "cost", "ctr", "conv_rate", "roas", "cpa",
        "efficiency_score", "grade")


def campaigns_needing_attention(ads: DataFrame, rng: DateRange = YEAR_2024,
                                k: int = 3) -> DataFrame:
    """Up to k campaigns with cost above the lower quartile and a score under 50."""
    scores = campaign_scores(ads, rng)
    q1 = scores.agg(F.percentile("cost", 0.25)).scalar()
    cand = scores.filter((F.col("cost") > q1) & (F.col("efficiency_score") < 50))
    c = F.col
    issues = F.array_compact(F.array(
        F.when(c("conv_rate") < 0.5 * c("avg_conv_rate"), F.lit("low conv rate")),
        F.when(c("cpa") > 1.5 * c("avg_cpa"), F.lit("high CPA")),
        F.when((c("roas") > 0) & (c("roas") < 0.5 * c("avg_roas")), F.lit("low ROAS"))))
    text = F.when(F.size(issues) > 0, F.array_join(issues, ", ")).otherwise(F.lit("underperforming"))
    best = cand.orderBy(F.asc("efficiency_score"), F.asc("campaign_id")).limit(k)
    return best.select("campaign_id", "campaign_name", "efficiency_score", text.alias("issues"))


SOCIAL_BREAKDOWNS = ("campaign_id", "adset_id", "ad_id", "date")


def social_ads_breakdown(social: DataFrame, rng: DateRange = YEAR_2024,
                         breakdown: str = "campaign_id") -> DataFrame:
    """Social ads KPIs per campaign, ad set, ad or day."""
    if breakdown not in SOCIAL_BREAKDOWNS:
        raise ValueError(f"breakdown must be one of {SOCIAL_BREAKDOWNS}")
    g = social.filter(in_range("date", rng)).groupBy(
        F.col(breakdown).cast("string").alias("value")).agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("reach").cast("bigint").alias("reach"), F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("spend").cast("double").alias("spend"),
        F.sum("app_installs").cast("bigint").alias("app_installs"),
        F.sum("purchase_value").cast("double").alias("purchase_value"))
    return g.select("*", pct("clicks", "impressions").alias("ctr"),
                    safe_div("spend", "clicks").alias("cpc"),
                    (F.lit(1000.0) * safe_div("spend", "impressions")).alias("cpm"),
                    safe_div("impressions", "reach").alias("frequency"),
                    safe_div("spend", "app_installs").alias("cpi"),
                    safe_div("purchase_value", "spend").alias("roas"))


def social_account_kpis(social: DataFrame, current: DateRange, previous: DateRange,
                        ad_account_id: str | None = None) -> DataFrame:
    """KPIs of each ad account and of all together ('all'), against the previous period."""
    sums = {"impressions": "impressions", "reach": "reach", "clicks": "clicks", "spend": "spend",
            "app_installs": "app_installs", "purchases": "purchases", "revenue": "purchase_value"}
    periods = {"current": in_range("date", current), "previous": in_range("date", previous)}
    rows = social.filter(periods["current"] | periods["previous"])
    if ad_account_id is not None:
        rows = rows.filter(F.col("ad_account_id") == ad_account_id)
    accounts = rows.groupBy("ad_account_id").agg(*[
        F.sum(F.when(inside, F.col(source)).otherwise(0)).cast("double").alias(f"{period}_{name}")
        for period, inside in periods.items() for name, source in sums.items()])
    if ad_account_id is None:
        columns = [c for c in accounts.columns if c != "ad_account_id"]
        together = accounts.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in columns])
        accounts = accounts.unionByName(together.withColumn("ad_account_id", F.lit("all")))

    def kpis(period: str) -> dict[str, Column]:
        c = lambda name: F.col(f"{period}_{name}")
        return {**{name: c(name) for name in sums}, "ctr": pct(c("clicks"), c("impressions")),
                "cpc": safe_div(c("spend"), c("clicks")), "cpm": safe_div(1000 * c("spend"), c("impressions")),
                "frequency": safe_div(c("impressions"), c("reach")), "cpi": safe_div(c("spend"), c("app_installs")),
                "roas": safe_div(c("revenue"), c("spend"))}

    now, before = kpis("current"), kpis("previous")
    long = accounts.select("ad_account_id", F.inline(F.array(*[
        F.struct(F.lit(k).alias("kpi"), now[k].alias("current"), before[k].alias("previous")) for k in now])))
    return long.select("*", pct_change("current", "previous").alias("delta_pct"))


#: Finding -> (measure, whether it applies to a value, what to do about it).
SOCIAL_FINDINGS = {
    "low_ctr": ("ctr", lambda x: x < 0.5, "Few people click: try other pictures, texts or audiences."),
    "strong_ctr": ("ctr", lambda x: x > 1.5, "Many people click: give these ads more budget."),
    "high_frequency": ("frequency", lambda x: x > 3, "The same people see the ads again and again: renew them or widen the audience."),
    "high_cpi": ("cpi", lambda x: x > 5, "Installs are expensive: lower the bids or narrow the audience."),
    "efficient_cpi": ("cpi", lambda x: x < 2, "Installs are cheap: raise the budget step by step."),
    "low_click_yield": ("click_yield", lambda x: x < 0.5, "The spend buys few clicks: look for cheaper placements."),
}


def social_ads_recommendations(social: DataFrame, rng: DateRange, ad_account_id: str | None = None) -> DataFrame:
    """What to change in each campaign, each account and, unless one is asked for, all accounts together."""
    rows = social.filter(in_range("date", rng))
    if ad_account_id is not None:
        rows = rows.filter(F.col("ad_account_id") == ad_account_id)
    groups = rows.rollup("ad_account_id", "campaign_id").agg(
        F.grouping("ad_account_id").alias("everything"),
        *[F.sum(c).alias(c) for c in ("impressions", "reach", "clicks", "spend", "app_installs")])
    groups = groups.filter((F.col("spend") > 0) & (F.lit(ad_account_id is None) | (F.col("everything") == 0)))
    measures = {"ctr": pct("clicks", "impressions"), "frequency": safe_div("impressions", "reach"),
                "cpi": F.when(F.col("app_installs") > 0, F.col("spend") / F.col("app_installs")),
                "click_yield": F.when(F.col("clicks") > 0, F.col("clicks") / F.col("spend"))}
    finding = lambda name, value, text: F.struct(F.lit(name).alias("finding"), value.cast("double").alias("value"),
                                                 F.lit(text).alias("recommendation"))
    found = F.array_compact(F.array(*[F.when(applies(measures[measure]), finding(name, measures[measure], text))
                                      for name, (measure, applies, text) in SOCIAL_FINDINGS.items()]))
    normal = F.array(finding("normal", F.lit(None), "Nothing stands out: leave these ads as they are."))
    return groups.select(F.when(F.col("everything") == 1, "all").otherwise(F.col("ad_account_id")).alias("ad_account_id"),
                         "campaign_id", F.inline(F.when(F.size(found) > 0, found).otherwise(normal)))


def campaign_day_pivot(social: DataFrame) -> DataFrame:
    """Daily social spend with one column per campaign name; absent days and campaigns are 0.

    Campaign names are a small vocabulary; the pivot values are read once by
    Spark's pivot. Days span the first to the last day with data.
    """
    daily = social.groupBy("date", "campaign_name").agg(F.sum("spend").alias("spend"))
    bounds = social.agg(F.min("date").alias("a"), F.max("date").alias("b"))
    spine = bounds.select(F.explode(F.sequence("a", "b")).alias("date"))
    wide = daily.groupBy("date").pivot("campaign_name").agg(F.first("spend"))
    out = spine.join(wide, "date", "left").orderBy("date")
    return out.fillna(0.0, subset=[c for c in out.columns if c != "date"])


# ---------------------------------------------------------------- installs

def _install_sums() -> list[Column]:
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    return [F.sum(z("installs")).alias("installs"), F.sum(z("clicks")).alias("clicks"),
            F.sum(z("total_cost")).alias("cost"), F.sum(z("total_revenue")).alias("revenue"),
            F.sum(z("user_sign_up_unique_users")).alias("signups"),
            F.sum(z("impressions")).alias("impressions")]


def install_breakdown(installs: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Installs by platform, country and media source with share and cost per install."""
    base = installs.filter(in_range("date", rng)).groupBy("platform", "country", "media_source").agg(
        *_install_sums())
    total = base.agg(F.sum("installs")).scalar()
    long = base.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in ("platform", "country", "media_source")])).alias("d"),
        "installs", "clicks", "cost", "revenue", "signups")
    g = long.groupBy("d.dimension", "d.value").agg(
        *[F.sum(c).alias(c) for c in ("installs", "clicks", "cost", "revenue", "signups")])
    return g.select("dimension", "value", "installs", "clicks", "cost", "revenue", "signups",
                    pct(F.col("installs"), total).alias("install_share_pct"),
                    safe_div("cost", "installs").alias("cpi"),
                    pct("installs", "clicks").alias("click_to_install_pct"))


def mobile_install_funnel(installs: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Impressions, clicks, installs and sign-ups for iOS, Android and total."""
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    measures = {"impressions": "impressions", "clicks": "clicks", "installs": "installs",
                "signups": "user_sign_up_unique_users"}
    parts = {"ios": F.col("platform") == "ios", "android": F.col("platform") == "android",
             "total": F.lit(True)}
    row = installs.filter(in_range("date", rng)).agg(*[
        F.coalesce(F.sum(F.when(cond, z(src))), F.lit(0.0)).alias(f"{p}__{m}")
        for p, cond in parts.items() for m, src in measures.items()])
    out = row.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("platform"), *[F.col(f"{p}__{m}").alias(m) for m in measures],
                 F.col("total__installs").alias("all_installs")) for p in parts])).alias("r")
    ).select("r.*")
    return out.select("platform", "impressions", "clicks", "installs", "signups",
                      pct("installs", "clicks").alias("click_to_install_pct"),
                      pct("signups", "installs").alias("install_to_signup_pct"),
                      pct("installs", "all_installs").alias("install_share_pct"))


def install_daily_events(installs: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Per day and platform: installs, sign-ups, purchase events and revenue.

    Purchase events stay NULL on days before the event was tracked at all.
    """
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    return (installs.filter(in_range("date", rng)).groupBy("date", "platform").agg(
        F.sum(z("installs")).alias("installs"),
        F.sum(z("user_sign_up_unique_users")).alias("signups"),
        F.sum("af_purchase_event_counter").alias("purchase_events"),
        F.sum(z("total_revenue")).alias("revenue")))


def install_country_day_pivot(installs: DataFrame, rng: DateRange = YEAR_2024, k: int = 15) -> DataFrame:
    """Daily installs with one column per country, for the k countries with most installs.

    The pivot values are the top-k countries found first (a bounded list), so
    the pivot never widens with the data.
    """
    rows = installs.filter(in_range("date", rng))
    per_country = rows.groupBy("country").agg(F.sum(F.coalesce("installs", F.lit(0.0))).alias("n"))
    top = [r[0] for r in per_country.orderBy(F.desc("n"), F.asc("country")).limit(k).collect()]
    daily = rows.filter(F.col("country").isin(top)).groupBy("date").pivot("country", top).agg(
        F.sum(F.coalesce("installs", F.lit(0.0))))
    return daily.fillna(0.0, subset=top).orderBy("date")


# ---------------------------------------------------------------- organic search

def search_kpis_top_queries(search: DataFrame, rng: DateRange = YEAR_2024,
                            k: int = 20) -> DataFrame:
    """Organic totals plus the top queries and pages by clicks."""
    rows = search.filter(in_range("date_day", rng))
    total = rows.filter(F.col("dataset") == "daily_totals").agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.avg("ctr").alias("ctr"), F.avg("position").alias("avg_position")).select(
        F.lit("total").alias("kind"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("value"), "clicks", "impressions", "ctr", "avg_position")
    parts = [total]
    for kind, dataset, column in (("query", "date_query", "query"), ("page", "date_page", "page")):
        g = (rows.filter((F.col("dataset") == dataset) & F.col(column).isNotNull())
             .groupBy(F.col(column).alias("value")).agg(
                 F.sum("clicks").cast("bigint").alias("clicks"),
                 F.sum("impressions").cast("bigint").alias("impressions"),
                 F.avg("position").alias("avg_position")))
        best = top_k(g, k, [F.desc("clicks"), F.asc("value")])
        parts.append(best.select(F.lit(kind).alias("kind"), F.col("rank").cast("int").alias("rank"),
                                 "value", "clicks", "impressions",
                                 safe_div("clicks", "impressions").alias("ctr"), "avg_position"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def search_country_device_breakdown(search: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Organic clicks, impressions, CTR and mean position by country and by device."""
    rows = search.filter(in_range("date_day", rng))
    parts = []
    for dimension, dataset in (("country", "date_country"), ("device", "date_device")):
        g = rows.filter(F.col("dataset") == dataset).groupBy(
            F.col(dimension).alias("value")).agg(
            F.sum("clicks").cast("bigint").alias("clicks"),
            F.sum("impressions").cast("bigint").alias("impressions"),
            F.avg("position").alias("avg_position"))
        parts.append(g.select(F.lit(dimension).alias("dimension"), "value", "clicks", "impressions",
                              pct("clicks", "impressions").alias("ctr"), "avg_position"))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- posts

POST_COUNTS = ["likes", "retweets", "replies", "quotes", "bookmarks"]


def posts_daily_metrics(posts: DataFrame) -> DataFrame:
    """Per day and account: posts, engagement totals and engagement rate."""
    g = posts.groupBy("created_date", "username").agg(
        F.count(F.lit(1)).cast("int").alias("tweet_count"),
        F.sum(F.coalesce("impressions", F.lit(0))).cast("int").alias("impressions"),
        *[F.sum(F.coalesce(c, F.lit(0))).cast("int").alias(c) for c in POST_COUNTS])
    eng = sum((F.col(c) for c in POST_COUNTS[1:]), F.col(POST_COUNTS[0]))
    denom = F.when(F.col("impressions") == 0, F.lit(1)).otherwise(F.col("impressions"))
    return g.select("*", eng.cast("int").alias("total_engagements"),
                    F.round(F.lit(100.0) * eng / denom, 2).alias("engagement_rate"))


POST_METRICS = ("likes", "impressions", "retweets", "replies")


def posts_top_by_metric(posts: DataFrame, metric: str = "likes", k: int = 10) -> DataFrame:
    """Top posts by one engagement metric and the metric's total per post type."""
    if metric not in POST_METRICS:
        raise ValueError(f"metric must be one of {POST_METRICS}")
    m = F.coalesce(F.col(metric), F.lit(0)).cast("bigint")
    top = top_k(posts.select("tweet_id", m.alias("metric_value")), k,
                [F.desc("metric_value"), F.asc("tweet_id")])
    top = top.select(F.lit("top").alias("kind"), F.col("rank").cast("int").alias("rank"),
                     F.col("tweet_id").alias("value"), F.lit(1).cast("bigint").alias("posts"),
                     "metric_value")
    types = posts.groupBy(F.col("tweet_type").alias("value")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum(m).cast("bigint").alias("metric_value")).select(
        F.lit("type").alias("kind"), F.lit(None).cast("int").alias("rank"), "value", "posts",
        "metric_value")
    return top.unionByName(types)
