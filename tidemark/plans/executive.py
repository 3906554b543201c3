"""Executive roll-ups over the daily channel fact: KPI tiles, targets, channel views.

KPI rows are built as one conditional aggregation per source (current and
previous period flags in the same scan), then turned into one row per KPI by
exploding an array of structs; nothing is joined back to itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.labels import channel_label
from tidemark.functions.ratios import pct, pct_change, safe_div
from tidemark.operators.rows import combine_rows
from tidemark.plans.metrics import DateRange, in_months, in_range, previous_period

DEFAULT_TARGETS = {"conversions": 500.0, "cpa": 20.0, "budget": 10000.0}


def _rows(items: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]) -> Column:
    """Array of structs (label, values...) to explode one wide row into many."""
    return F.explode(F.array(*[
        F.struct(F.lit(label).alias(names[0]),
                 *[v.cast("double").alias(n) for v, n in zip(values, names[1:])])
        for label, values in items]))


def channel_efficiency(fact: DataFrame, date_range: DateRange) -> DataFrame:
    """Per channel: spend, installs, sign-ups, cost per install / sign-up and CTR."""
    g = in_months(fact, date_range).filter(in_range("date_day", date_range)).groupBy("channel").agg(
        F.sum("spend").alias("spend"), F.sum("installs").alias("installs"),
        F.sum("signups").alias("signups"), F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"))
    return g.select(
        "channel", channel_label("channel").alias("channel_label"),
        F.col("spend").cast("double").alias("spend"),
        F.col("installs").cast("bigint").alias("installs"),
        F.col("signups").cast("bigint").alias("signups"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("impressions").cast("bigint").alias("impressions"),
        safe_div("spend", "installs").alias("cpi"), safe_div("spend", "signups").alias("cps"),
        pct("clicks", "impressions").alias("ctr"))


def channel_mix_over_time(fact: DataFrame) -> DataFrame:
    """Weekly spend and installs per channel with each channel's share of the week."""
    week = F.to_date(F.date_trunc("week", "date_day")).alias("week_start")
    g = fact.groupBy(week, "channel").agg(F.sum("spend").alias("spend"),
                                          F.sum("installs").alias("installs"))
    per_week = Window.partitionBy("week_start")
    return g.select(
        "week_start", "channel", F.col("spend").cast("double").alias("spend"),
        F.col("installs").cast("bigint").alias("installs"),
        pct(F.col("spend"), F.sum("spend").over(per_week)).alias("spend_share_pct"),
        pct(F.col("installs"), F.sum("installs").over(per_week)).alias("install_share_pct"))


def paid_period_totals(fact: DataFrame, current: DateRange, previous: DateRange) -> DataFrame:
    """One row: paid spend, conversions, clicks, revenue and organic clicks per period."""
    cur, prev = in_range("date_day", current), in_range("date_day", previous)
    paid = F.col("channel_type") == "paid"
    organic = F.col("channel") == "organic_search"
    s = lambda c, cond: F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast("double")
    aggs = []
    for tag, period in (("cur", cur), ("prev", prev)):
        aggs += [s("spend", paid & period).alias(f"spend_{tag}"),
                 s("conversions", paid & period).alias(f"conversions_{tag}"),
                 s("clicks", paid & period).alias(f"clicks_{tag}"),
                 s("revenue", paid & period).alias(f"revenue_{tag}"),
                 s("clicks", organic & period).alias(f"organic_{tag}")]
    return in_months(fact, current, previous).filter(cur | prev).agg(*aggs)


def web_period_sessions(web: DataFrame, current: DateRange, previous: DateRange) -> DataFrame:
    cur, prev = in_range("date_day", current), in_range("date_day", previous)
    s = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("sessions"))), F.lit(0)).cast("double")
    return web.filter(cur | prev).agg(s(cur).alias("sessions_cur"), s(prev).alias("sessions_prev"))


def kpi_period_row(fact: DataFrame, web: DataFrame, current: DateRange) -> DataFrame:
    previous = previous_period(current)
    return combine_rows(paid_period_totals(fact, current, previous),
                        web_period_sessions(web, current, previous))


def executive_kpi_tiles(fact: DataFrame, web: DataFrame, current: DateRange) -> DataFrame:
    """KPI rows for a period against the previous equal-length period."""
    row = kpi_period_row(fact, web, current)
    c = F.col
    items = []
    for kpi, cur, prev in [
        ("paid_spend", c("spend_cur"), c("spend_prev")),
        ("paid_conversions", c("conversions_cur"), c("conversions_prev")),
        ("paid_clicks", c("clicks_cur"), c("clicks_prev")),
        ("revenue", c("revenue_cur"), c("revenue_prev")),
        ("paid_cpa", safe_div("spend_cur", "conversions_cur"),
         safe_div("spend_prev", "conversions_prev")),
        ("paid_roas", safe_div("revenue_cur", "spend_cur"), safe_div("revenue_prev", "spend_prev")),
        ("organic_clicks", c("organic_cur"), c("organic_prev")),
        ("sessions", c("sessions_cur"), c("sessions_prev")),
    ]:
        items.append((kpi, [cur, prev]))
    tiles = row.select(_rows(items, ["kpi", "current", "previous"]).alias("r")).select("r.*")
    return tiles.withColumn("delta_pct", pct_change("current", "previous"))


def target_tracking(fact: DataFrame, date_range: DateRange,
                    targets: Mapping[str, float] = DEFAULT_TARGETS) -> DataFrame:
    """Paid conversions, CPA and budget use against targets with a RAG status."""
    paid = in_months(fact, date_range).filter(in_range("date_day", date_range) & (F.col("channel_type") == "paid"))
    row = paid.agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
                   F.coalesce(F.sum("conversions"), F.lit(0.0)).alias("conversions"))
    conv, spend = F.col("conversions"), F.col("spend")
    cpa = safe_div(spend, conv)
    items = [("conversions", [conv, F.lit(targets["conversions"])]),
             ("cpa", [cpa, F.lit(targets["cpa"])]),
             ("budget", [spend, F.lit(targets["budget"])])]
    t = row.select(_rows(items, ["target", "actual", "target_value"]).alias("r")).select("r.*")
    a, tv, name = F.col("actual"), F.col("target_value"), F.col("target")
    ratio = safe_div(a, tv)
    status = (F.when(name == "conversions",
                     F.when(a >= tv, "green").when(a >= 0.8 * tv, "amber").otherwise("red"))
              .when(name == "cpa",
                    F.when(a <= tv, "green").when(a <= 1.2 * tv, "amber").otherwise("red"))
              .otherwise(F.when(ratio <= 0.9, "green").when(ratio <= 1.0, "amber").otherwise("red")))
    return t.select("target", "actual", "target_value",
                    pct(a, tv).alias("pct_of_target"), status.alias("status"))


def acquisition_funnel(fact: DataFrame, date_range: DateRange) -> DataFrame:
    """Impressions -> clicks -> installs -> sign-ups over all channels."""
    row = in_months(fact, date_range).filter(in_range("date_day", date_range)).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("impressions", "clicks", "installs", "signups")])
    steps = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(s).alias("step"),
                 F.col(s).alias("value"),
                 (F.lit(None) if i == 0 else F.col(prev)).cast("bigint").alias("prev"))
        for i, (s, prev) in enumerate(zip(["impressions", "clicks", "installs", "signups"],
                                          [None, "impressions", "clicks", "installs"]))]))
    out = row.select(steps.alias("r")).select("r.*")
    rate = F.when(F.col("prev").isNull(), F.lit(None).cast("double")).otherwise(
        pct("value", "prev"))
    return out.select("step_no", "step", "value", rate.alias("step_rate_pct"))


def combined_channel_trend(fact: DataFrame, web: DataFrame) -> DataFrame:
    """Daily paid spend and conversions, web sessions and organic clicks, zero-filled."""
    paid = F.col("channel_type") == "paid"
    organic = F.col("channel") == "organic_search"
    f = fact.filter(paid | organic).groupBy("date_day").agg(
        F.sum(F.when(paid, F.col("spend"))).alias("paid_spend"),
        F.sum(F.when(paid, F.col("conversions"))).alias("paid_conversions"),
        F.sum(F.when(organic, F.col("clicks"))).alias("organic_clicks"))
    w = (web.filter(F.col("date_day").isNotNull())
         .groupBy("date_day").agg(F.sum("sessions").alias("sessions")))
    out = f.join(w, "date_day", "full")
    return out.select(
        "date_day",
        F.coalesce("paid_spend", F.lit(0.0)).cast("double").alias("paid_spend"),
        F.coalesce("paid_conversions", F.lit(0.0)).cast("double").alias("paid_conversions"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("organic_clicks", F.lit(0)).cast("bigint").alias("organic_clicks"))


def period_insights(fact: DataFrame, web: DataFrame, current: DateRange) -> DataFrame:
    """Insights when paid spend, conversions, organic clicks or CPA move over 10 %, plus top channel."""
    tiles = executive_kpi_tiles(fact, web, current)
    order = {"paid_spend": 1, "paid_conversions": 2, "organic_clicks": 3, "paid_cpa": 4}
    moved = tiles.filter(F.col("kpi").isin(*order) & (F.col("previous") > 0)
                         & (F.abs("delta_pct") > 10)).select(
        "kpi", F.when(F.col("delta_pct") > 0, "up").otherwise("down").alias("direction"),
        "delta_pct", F.lit(None).cast("string").alias("channel"),
        F.element_at(F.create_map(*[F.lit(x) for kv in order.items() for x in kv]),
                     F.col("kpi")).alias("ord"))
    paid_cur = in_months(fact, current).filter(in_range("date_day", current) & (F.col("channel_type") == "paid"))
    top = (paid_cur.groupBy("channel").agg(F.sum("conversions").alias("conv"))
           .orderBy(F.desc("conv"), F.asc("channel")).limit(1)
           .select(F.lit("top_channel").alias("kpi"), F.lit(None).cast("string").alias("direction"),
                   F.lit(None).cast("double").alias("delta_pct"), "channel",
                   F.lit(5).alias("ord")))
    return (moved.unionByName(top).orderBy("ord").limit(4)
            .select("kpi", "direction", "delta_pct", "channel"))


def risk_signals(fact: DataFrame, web: DataFrame, current: DateRange,
                 targets: Mapping[str, float] = DEFAULT_TARGETS) -> DataFrame:
    """Raised risk flags with the KPI value each one tested."""
    row = kpi_period_row(fact, web, current)
    spend_d = pct_change("spend_cur", "spend_prev")
    conv_d = pct_change("conversions_cur", "conversions_prev")
    gap = spend_d - conv_d
    cpa = safe_div("spend_cur", "conversions_cur")
    checks = [
        ("spend_outpacing", spend_d.isNotNull() & conv_d.isNotNull() & (gap > 10), gap),
        ("cpa_over_target", cpa > 1.2 * targets["cpa"], cpa),
        ("budget_pacing", F.col("spend_cur") > 0.9 * targets["budget"], F.col("spend_cur")),
        ("target_reached", F.col("conversions_cur") >= targets["conversions"],
         F.col("conversions_cur")),
    ]
    sigs = F.explode(F.filter(F.array(*[
        F.struct(F.lit(name).alias("signal"), value.cast("double").alias("value"),
                 F.coalesce(cond, F.lit(False)).alias("raised"))
        for name, cond, value in checks]), lambda s: s["raised"]))
    return row.select(sigs.alias("s")).select("s.signal", "s.value")
