"""Web analytics reports over the landed web traffic table.

Reports aggregate once to their grain (source, page, day, segment value) and
apply ratios, quantile thresholds and rankings to that small frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ratios import pct, pct_change, safe_div
from tidemark.operators.topk import top_k
from tidemark.plans.metrics import DateRange, in_range

YEAR_2024 = ("2024-01-01", "2024-12-31")
DEC_2024 = ("2024-12-01", "2024-12-31")
NOV_2024 = ("2024-11-01", "2024-11-30")
PAID_MEDIUMS = ["cpc", "ppc", "paid_social", "display"]


def web_executive_kpis(web: DataFrame, current: DateRange = DEC_2024,
                       previous: DateRange = NOV_2024) -> DataFrame:
    """Sessions, users, page views, bounce and engagement for two periods."""
    cur, prev = in_range("date_day", current), in_range("date_day", previous)
    s = lambda c, p: F.coalesce(F.sum(F.when(p, F.col(c))), F.lit(0)).cast("double")
    aggs = []
    for tag, p in (("c", cur), ("p", prev)):
        aggs += [s("sessions", p).alias(f"sessions_{tag}"), s("total_users", p).alias(f"users_{tag}"),
                 s("new_users", p).alias(f"new_users_{tag}"),
                 s("screen_page_views", p).alias(f"page_views_{tag}"),
                 F.avg(F.when(p, F.col("bounce_rate"))).alias(f"bounce_rate_{tag}")]
    row = web.filter(cur | prev).agg(*aggs)
    kpi = lambda name, c, p: F.struct(F.lit(name).alias("kpi"), c.cast("double").alias("current"),
                                      p.cast("double").alias("previous"))
    c = F.col
    items = [kpi(k, c(f"{k}_c"), c(f"{k}_p")) for k in ("sessions", "users", "new_users",
                                                          "page_views", "bounce_rate")]
    items += [kpi("engagement_rate", 1 - c("bounce_rate_c"), 1 - c("bounce_rate_p")),
              kpi("pages_per_session", safe_div("page_views_c", "sessions_c"),
                  safe_div("page_views_p", "sessions_p"))]
    out = row.select(F.explode(F.array(*items)).alias("r")).select("r.*")
    return out.withColumn("delta_pct", pct_change("current", "previous"))


def _source_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("session_source", "session_medium").agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.sum("total_users"), F.lit(0)).cast("bigint").alias("users"),
        F.coalesce(F.sum("new_users"), F.lit(0)).cast("bigint").alias("new_users"),
        F.coalesce(F.sum("screen_page_views"), F.lit(0)).cast("bigint").alias("page_views"),
        F.avg("bounce_rate").alias("bounce_rate"),
        F.avg("average_session_duration").alias("avg_duration"))


def traffic_quality_score(web: DataFrame, rng: DateRange = YEAR_2024, k: int = 20) -> DataFrame:
    """Quality score of the top sources (engagement x depth) and an action label."""
    rows = web.filter(in_range("date_day", rng) & F.col("session_source").isNotNull()
                      & F.col("session_medium").isNotNull())
    best = top_k(_source_stats(rows), k, [F.desc("sessions"), F.asc("session_source"),
                                          F.asc("session_medium")])
    q3 = best.agg(F.percentile("sessions", 0.75)).scalar()
    pps = safe_div("page_views", "sessions")
    raw_score = (1 - F.col("bounce_rate")) * pps * 20
    # NULL when the bounce rate is unknown (least alone would skip the NULL and give 100).
    score = F.when(raw_score.isNotNull(), F.least(raw_score, F.lit(100.0)))
    scored = best.select("session_source", "session_medium", "sessions", "users", "bounce_rate",
                         pps.alias("pages_per_session"), score.alias("quality_score"))
    sc, b = F.col("quality_score"), F.col("bounce_rate")
    insight = F.when(F.col("sessions") > q3,
                     F.when(sc > 50, "Winner").when(sc > 30, "Monitor").otherwise("Junk")).otherwise(
        F.when(sc > 60, "Scale").otherwise("Standard"))
    intent = F.when(b > 0.7, "mismatch").when(b > 0.4, "partial").otherwise("match")
    return scored.select("*", insight.alias("insight"), intent.alias("intent_match"))


def landing_page_opportunity(web: DataFrame, rng: DateRange = YEAR_2024, pool: int = 25,
                             k: int = 10) -> DataFrame:
    """Pages below the site's engagement, ranked by sessions times the gap."""
    rows = web.filter(in_range("date_day", rng) & F.col("landing_page").isNotNull())
    pages = rows.groupBy("landing_page").agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        (1 - F.avg("bounce_rate")).alias("engagement_rate"))
    chosen = pages.orderBy(F.desc("sessions"), F.asc("landing_page")).limit(pool)
    site = F.avg("engagement_rate").over(Window.partitionBy())
    scored = chosen.select("*", (F.col("sessions") * (site - F.col("engagement_rate")))
                           .alias("opportunity_score"))
    best = top_k(scored.filter(F.col("opportunity_score") > 0), k,
                 [F.desc("opportunity_score"), F.asc("landing_page")])
    return best.select(F.col("rank").cast("int").alias("rank"), "landing_page", "sessions",
                       "engagement_rate", "opportunity_score")


def medium_group(medium) -> Column:
    m = F.col(medium) if isinstance(medium, str) else medium
    return (F.when(m.isin(PAID_MEDIUMS), "paid").when(m == "organic", "organic")
            .otherwise("other"))


def web_segments(web: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Sessions by device, paid/organic medium and country, with share and concentration."""
    base = web.filter(in_range("date_day", rng)).groupBy(
        "device_category", medium_group("session_medium").alias("mg"), "country").agg(
        F.sum("sessions").alias("sessions"), F.sum("total_users").alias("users"))
    long = base.select(F.explode(F.array(
        F.struct(F.lit("device").alias("segment"), F.col("device_category").alias("value")),
        F.struct(F.lit("medium_group").alias("segment"), F.col("mg").alias("value")),
        F.struct(F.lit("country").alias("segment"), F.col("country").alias("value")))).alias("s"),
        "sessions", "users")
    g = long.groupBy("s.segment", "s.value").agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.sum("users"), F.lit(0)).cast("bigint").alias("users"))
    seg = Window.partitionBy("segment")
    total = F.sum("sessions").over(seg)
    return g.select("segment", "value", "sessions", "users",
                    pct(F.col("sessions"), total).alias("share_pct"),
                    F.coalesce(F.max("sessions").over(seg) > 0.8 * total, F.lit(False))
                    .alias("concentrated"))


def web_daily(web: DataFrame, rng: DateRange | None = None) -> DataFrame:
    rows = web.filter(F.col("date_day").isNotNull() & in_range("date_day", rng))
    return rows.groupBy("date_day").agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        (1 - F.avg("bounce_rate")).alias("engagement_rate"))


def web_trend_diagnosis(web: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Daily sessions and engagement, min-max scaled, with a half-versus-half diagnosis."""
    days = web_daily(web, rng)
    allw = Window.partitionBy()
    scale = lambda c: F.when(F.max(c).over(allw) == F.min(c).over(allw), F.lit(0.0)).otherwise(
        (F.col(c) - F.min(c).over(allw)) / (F.max(c).over(allw) - F.min(c).over(allw)))
    numbered = days.select("*", F.row_number().over(Window.orderBy("date_day")).alias("rn"),
                           F.count(F.lit(1)).over(allw).alias("n"),
                           scale("sessions").alias("sessions_scaled"),
                           scale("engagement_rate").alias("engagement_scaled"))
    first = F.col("rn") <= F.floor(F.col("n") / 2)
    half = lambda c, cond: F.avg(F.when(cond, F.col(c))).over(allw)
    s_up = half("sessions", ~first) > half("sessions", first)
    e_up = half("engagement_rate", ~first) > half("engagement_rate", first)
    s_up, e_up = F.coalesce(s_up, F.lit(False)), F.coalesce(e_up, F.lit(False))
    diag = (F.when(s_up & e_up, "healthy growth").when(s_up & ~e_up, "quality dilution")
            .when(~s_up & e_up, "core audience").otherwise("declining"))
    return numbered.select("date_day", "sessions", "engagement_rate", "sessions_scaled",
                           "engagement_scaled", diag.alias("diagnosis"))


def web_what_changed(web: DataFrame, current: DateRange = DEC_2024,
                     previous: DateRange = NOV_2024, top_sources: int = 5) -> DataFrame:
    """Sessions, bounce, top sources and devices that moved beyond their thresholds."""
    cur, prev = in_range("date_day", current), in_range("date_day", previous)
    rows = web.filter(cur | prev)
    sc = lambda: F.coalesce(F.sum(F.when(cur, F.col("sessions"))), F.lit(0)).cast("double")
    sp = lambda: F.coalesce(F.sum(F.when(prev, F.col("sessions"))), F.lit(0)).cast("double")
    cols = ["kind", "label", "current", "previous", "delta_pct"]
    totals = rows.agg(sc().alias("current"), sp().alias("previous"),
                      F.avg(F.when(cur, F.col("bounce_rate"))).alias("bc"),
                      F.avg(F.when(prev, F.col("bounce_rate"))).alias("bp"))
    sess = totals.select(F.lit("sessions").alias("kind"), F.lit("sessions").alias("label"),
                         "current", "previous",
                         pct_change("current", "previous").alias("delta_pct")).filter(
        F.abs("delta_pct") >= 10)
    bounce = totals.select(F.lit("bounce").alias("kind"), F.lit("bounce_rate").alias("label"),
                           F.col("bc").alias("current"), F.col("bp").alias("previous"),
                           pct_change("bc", "bp").alias("delta_pct")).filter(F.abs("delta_pct") >= 5)
    src = rows.groupBy("session_source").agg(sc().alias("current"), sp().alias("previous"),
                                             F.count_if(prev).alias("prev_rows"),
                                             F.count_if(cur).alias("cur_rows"))
    top = src.filter(F.col("cur_rows") > 0).orderBy(F.desc("current"), F.asc("session_source")).limit(top_sources)
    sources = top.filter(F.col("prev_rows") > 0).select(
        F.lit("source").alias("kind"), F.col("session_source").alias("label"), "current",
        "previous", pct_change("current", "previous").alias("delta_pct")).filter(
        F.abs("delta_pct") >= 20)
    dev = rows.groupBy("device_category").agg(sc().alias("current"), sp().alias("previous"))
    devices = dev.select(F.lit("device").alias("kind"), F.col("device_category").alias("label"),
                         "current", "previous",
                         pct_change("current", "previous").alias("delta_pct")).filter(
        F.abs("delta_pct") >= 15)
    return sess.select(cols).unionByName(bounce.select(cols)).unionByName(
        sources.select(cols)).unionByName(devices.select(cols))


def web_funnel(web: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Sessions -> engaged sessions -> page interactions -> conversions (always 0)."""
    rows = web.filter(in_range("date_day", rng))
    both = F.col("sessions").isNotNull() & F.col("bounce_rate").isNotNull()
    row = rows.agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("double").alias("sessions"),
        F.coalesce(F.sum(F.when(both, F.col("sessions") * (1 - F.col("bounce_rate")))),
                   F.lit(0.0)).alias("engaged_sessions"),
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("double").alias("page_interactions"))
    names = ["sessions", "engaged_sessions", "page_interactions", "conversions"]
    vals = [F.col("sessions"), F.col("engaged_sessions"), F.col("page_interactions"), F.lit(0.0)]
    steps = F.explode(F.array(*[F.struct(
        F.lit(i + 1).alias("step_no"), F.lit(n).alias("step"), v.cast("double").alias("value"),
        (vals[i - 1] if i else F.lit(None)).cast("double").alias("prev"))
        for i, (n, v) in enumerate(zip(names, vals))]))
    out = row.select(steps.alias("r")).select("r.*")
    rate = F.when(F.col("prev").isNull(), F.lit(None).cast("double")).otherwise(pct("value", "prev"))
    return out.select("step_no", "step", "value", rate.alias("step_rate_pct"))


DURATION_BUCKETS = [("0-10s", 10), ("10-30s", 30), ("30-60s", 60), ("1-3min", 180),
                    ("3-10min", 600), ("10min+", None)]


def session_duration_buckets(web: DataFrame) -> DataFrame:
    """Rows, sessions and events per user by average session duration bucket."""
    d = F.col("average_session_duration")
    label, order = None, None
    for i, (name, upper) in enumerate(DURATION_BUCKETS, start=1):
        cond = d < upper if upper is not None else F.lit(True)
        label = F.when(cond, name) if label is None else label.when(cond, name)
        order = F.when(cond, i) if order is None else order.when(cond, i)
    g = web.filter(d.isNotNull()).groupBy(label.alias("bucket"), order.alias("bucket_order")).agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.sum("total_users"), F.lit(0)).cast("bigint").alias("users"),
        F.coalesce(F.sum("event_count"), F.lit(0)).alias("events"))
    return g.select("bucket", F.col("bucket_order").cast("int").alias("bucket_order"), "sessions",
                    "users", safe_div("events", "users").alias("events_per_user"))


def engagement_rolling_means(web: DataFrame) -> DataFrame:
    """Daily sessions with 7- and 14-row trailing means."""
    days = web_daily(web).select("date_day", "sessions")
    w = lambda n: Window.orderBy("date_day").rowsBetween(-(n - 1), Window.currentRow)
    return days.select("date_day", "sessions", F.avg("sessions").over(w(7)).alias("rolling_7"),
                       F.avg("sessions").over(w(14)).alias("rolling_14"))


def new_vs_returning(web: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """New versus returning users (total minus new) with their share of all users."""
    row = web.filter(in_range("date_day", rng)).agg(
        F.coalesce(F.sum("new_users"), F.lit(0)).alias("new"),
        F.coalesce(F.sum("total_users"), F.lit(0)).alias("total"))
    out = row.select(F.explode(F.array(
        F.struct(F.lit("new").alias("user_type"), F.col("new").alias("users"), "total"),
        F.struct(F.lit("returning").alias("user_type"), F.greatest(F.col("total") - F.col("new"),
                                                                   F.lit(0)).alias("users"), "total"))
    ).alias("r")).select("r.*")
    return out.select("user_type", F.col("users").cast("bigint").alias("users"),
                      pct("users", "total").alias("share_pct"))


def event_engagement(events: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Events and the users behind them: per event type and day, per type, per day and over everything.

    Rows are first summed per type, day and user, so the four groupings work on those sums, and an
    eager user's events never meet in one task.
    """
    day = F.col("ts").cast("date")
    per_user = events.filter(F.col("event_type").isNotNull() & in_range(day, rng)).groupBy(
        "event_type", day.alias("date"), "user_id").agg(F.count(F.lit(1)).alias("n")).withColumn("active_day", F.col("date"))
    return per_user.cube("event_type", "date").agg(
        F.sum("n").alias("events"), F.count_distinct("user_id").alias("users"), F.count_distinct("active_day").alias("active_days")
    ).withColumn("events_per_user", safe_div("events", "users"))
