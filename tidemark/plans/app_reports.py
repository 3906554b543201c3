"""Product reports over the app-log warehouse: KPIs, funnels, geography, monetisation.

Every report starts from per-user or per-day aggregates (one shuffle each,
combined map-side), so a hot user or day never holds its raw rows in one task.
Global windows only ever run over already-aggregated small frames (days,
countries, segments, funnel steps).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ratios import pct, pct_change, round1, safe_div
from tidemark.operators.rows import combine_rows
from tidemark.operators.quantiles import exact_quantiles
from tidemark.plans.metrics import DateRange, in_range

YEAR_2024 = ("2024-01-01", "2024-12-31")


def _d(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(v)


def _days(rng: DateRange) -> int:
    a, b = (v if isinstance(v, dt.date) else dt.date.fromisoformat(v) for v in rng)
    return (b - a).days + 1


def registered_in(dim_user: DataFrame, rng: DateRange) -> DataFrame:
    return dim_user.withColumn("reg_date", F.to_date("registration_ts")).filter(
        in_range("reg_date", rng))


def topups_in(topups: DataFrame, rng: DateRange) -> DataFrame:
    return topups.withColumn("pay_date", F.to_date("payment_ts")).filter(in_range("pay_date", rng))


def country_name(c="registration_country_name") -> Column:
    v = F.col(c)
    return F.when(v.isNull() | (v == ""), F.lit("Unknown")).otherwise(v)


def _dec(c) -> Column:
    return F.coalesce(c, F.lit(0)).cast("decimal(22,2)")


# ---------------------------------------------------------------- report KPIs

def country_performance(dim_user: DataFrame, topups: DataFrame,
                        rng: DateRange = YEAR_2024) -> DataFrame:
    """Per registration country of users registered in the range: payers, revenue, rates."""
    users = registered_in(dim_user, rng).select("user_id", "mobile_verified",
                                                country_name().alias("country"))
    spend = topups_in(topups, rng).groupBy("user_id").agg(F.sum("cash_amount_sgd").alias("rev"))
    per = users.join(spend, "user_id", "left").groupBy("country").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("mobile_verified")).alias("verified"),
        F.count_if(F.col("rev").isNotNull()).alias("payers"),
        _dec(F.sum("rev")).alias("revenue_sgd"))
    total = F.sum("revenue_sgd").over(Window.partitionBy())
    return per.select(
        "country", "users", "verified", "payers", "revenue_sgd",
        round1(pct("verified", "users")).alias("verify_rate"),
        round1(pct("payers", "users")).alias("pay_rate"),
        safe_div("revenue_sgd", "payers").alias("arppu"),
        pct(F.col("revenue_sgd"), total).alias("revenue_share_pct"))


def repeat_payers(topups: DataFrame, rng: DateRange = YEAR_2024, top_n: int = 10) -> DataFrame:
    """One-time versus repeat payers in the range and the top spenders."""
    per_user = topups_in(topups, rng).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("topups"), F.sum("cash_amount_sgd").alias("total"))
    summary = per_user.agg(F.count_if(F.col("topups") == 1).alias("one"),
                           F.count_if(F.col("topups") >= 2).alias("many"))
    summary = summary.select(F.explode(F.array(
        F.struct(F.lit("one_time_payers").alias("metric"), F.col("one").cast("double").alias("value")),
        F.struct(F.lit("repeat_payers").alias("metric"), F.col("many").cast("double").alias("value")),
    )).alias("r")).select(
        F.lit("summary").alias("kind"), F.lit(None).cast("int").alias("rank"), "r.metric",
        F.lit(None).cast("string").alias("user_id"), "r.value",
        F.lit(None).cast("bigint").alias("topups"))
    top = per_user.orderBy(F.desc("total"), F.asc("user_id")).limit(top_n)
    top = top.select(
        F.lit("top_spender").alias("kind"),
        F.row_number().over(Window.orderBy(F.desc("total"), F.asc("user_id"))).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("metric"), "user_id",
        F.col("total").cast("double").alias("value"), "topups")
    return summary.unionByName(top)


def engagement_analysis(dim_user: DataFrame, user_daily_activity: DataFrame,
                        activity: DataFrame, account_state: DataFrame,
                        rng: DateRange = YEAR_2024) -> DataFrame:
    """Average DAU and MAU, live-server buckets, activity mix and weekly sign-ups as long rows."""
    uda = user_daily_activity.filter(in_range("activity_date", rng))
    dau = uda.groupBy("activity_date").agg(F.count(F.lit(1)).alias("n")).agg(
        F.avg("n").alias("value")).select(F.lit("dau_mau").alias("section"),
                                          F.lit("avg_dau").alias("label"), "value")
    mau = (uda.select(F.trunc("activity_date", "month").alias("m"), "user_id").distinct()
           .groupBy("m").agg(F.count(F.lit(1)).alias("n")).agg(F.avg("n").alias("value"))
           .select(F.lit("dau_mau").alias("section"), F.lit("avg_mau").alias("label"), "value"))
    live = F.col("current_vps_live")
    bucket = (F.when(live <= 0, "0").when(live == 1, "1").when(live <= 5, "2-5").otherwise("6+"))
    vps = account_state.groupBy(bucket.alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("vps_bucket").alias("section"), "label", "value")
    types = (activity.filter(in_range(F.to_date("event_ts"), rng))
             .groupBy(F.col("activity_type").alias("label"))
             .agg(F.count(F.lit(1)).cast("double").alias("value"))
             .select(F.lit("activity_type").alias("section"), "label", "value"))
    weekly = (registered_in(dim_user, rng)
              .groupBy(F.date_format(F.date_trunc("week", "reg_date"), "yyyy-MM-dd").alias("label"))
              .agg(F.count(F.lit(1)).cast("double").alias("value"))
              .select(F.lit("weekly_signups").alias("section"), "label", "value"))
    return dau.unionByName(mau).unionByName(vps).unionByName(types).unionByName(weekly)


def platform_kpis(dim_user: DataFrame, activity: DataFrame, topups: DataFrame,
                  ledger: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """One-row platform summary for a period."""
    users = registered_in(dim_user, rng).agg(
        F.count(F.lit(1)).alias("new_users"),
        F.count_if(F.col("mobile_verified")).alias("verified_users"))
    act = (activity.filter(in_range(F.to_date("event_ts"), rng))
           .groupBy("user_id").agg(F.count_if(F.col("activity_type") == "LAUNCH_SERVER").alias("l"))
           .agg(F.count(F.lit(1)).alias("active_users"),
                F.coalesce(F.sum("l"), F.lit(0)).alias("launches")))
    tops = (topups_in(topups, rng).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("cash_amount_sgd").alias("s"))
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("topups"),
                 _dec(F.sum("s")).alias("topup_sgd"), F.count(F.lit(1)).alias("payers")))
    d = F.col("points_delta")
    pts = (ledger.filter(in_range(F.to_date("ledger_ts"), rng))
           .agg(F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).alias("points_earned"),
                F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0)).alias("points_spent")))
    row = combine_rows(users, act, tops, pts)
    days = _days(rng)
    return row.select(
        F.col("new_users").cast("bigint").alias("new_users"),
        F.col("verified_users").cast("bigint").alias("verified_users"),
        pct("verified_users", "new_users").alias("verification_rate"),
        F.col("active_users").cast("bigint").alias("active_users"),
        F.col("launches").cast("bigint").alias("launches"),
        F.col("topups").cast("bigint").alias("topups"),
        F.col("topup_sgd").cast("decimal(22,2)").alias("topup_sgd"),
        F.col("payers").cast("bigint").alias("payers"),
        safe_div("topup_sgd", "topups").alias("avg_topup_sgd"),
        F.col("points_earned").cast("bigint").alias("points_earned"),
        F.col("points_spent").cast("bigint").alias("points_spent"),
        pct("points_spent", "points_earned").alias("points_velocity"),
        (F.col("new_users") / F.lit(float(days))).alias("avg_daily_signups"))


def daily_revenue_trend(dim_user: DataFrame, topups: DataFrame, ledger: DataFrame,
                        rng: DateRange = YEAR_2024) -> DataFrame:
    """Daily top-up revenue and counts with running sign-ups and net points."""
    zero_dec = F.lit(0).cast("decimal(22,2)")
    t = topups_in(topups, rng).select(
        F.col("pay_date").alias("day"), F.col("cash_amount_sgd").cast("decimal(22,2)").alias("rev"),
        F.lit(1).cast("bigint").alias("tx"), F.lit(0).cast("bigint").alias("su"),
        F.lit(0).cast("bigint").alias("np"))
    s = registered_in(dim_user, rng).select(
        F.col("reg_date").alias("day"), zero_dec.alias("rev"), F.lit(0).cast("bigint").alias("tx"),
        F.lit(1).cast("bigint").alias("su"), F.lit(0).cast("bigint").alias("np"))
    lday = F.to_date("ledger_ts")
    p = ledger.filter(in_range(lday, rng)).select(
        lday.alias("day"), zero_dec.alias("rev"), F.lit(0).cast("bigint").alias("tx"),
        F.lit(0).cast("bigint").alias("su"), F.col("points_delta").cast("bigint").alias("np"))
    daily = t.unionByName(s).unionByName(p).groupBy("day").agg(
        F.sum("rev").alias("revenue_sgd"), F.sum("tx").alias("transactions"),
        F.sum("su").alias("signups"), F.sum("np").alias("net_points"))
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day", F.col("revenue_sgd").cast("decimal(22,2)").alias("revenue_sgd"),
        F.col("transactions").cast("bigint").alias("transactions"),
        safe_div("revenue_sgd", "transactions").alias("avg_transaction_sgd"),
        F.col("signups").cast("bigint").alias("signups"),
        F.col("net_points").cast("bigint").alias("net_points"),
        F.sum("signups").over(run).cast("bigint").alias("cumulative_signups"),
        F.sum("net_points").over(run).cast("bigint").alias("cumulative_net_points"))


def user_demographics_split(dim_user: DataFrame, account_state: DataFrame,
                            rng: DateRange = YEAR_2024) -> DataFrame:
    """Users registered in the range that are verified, paying and running servers."""
    u = registered_in(dim_user, rng).select("user_id", "mobile_verified").join(
        account_state.select("user_id", "total_points_earned_paid", "current_vps_live"),
        "user_id", "left")
    paying = F.coalesce(F.col("total_points_earned_paid"), F.lit(0)) > 0
    row = u.agg(F.count(F.lit(1)).alias("total_users"),
                F.count_if(F.col("mobile_verified")).alias("verified_users"),
                F.count_if(paying).alias("paying_users"),
                F.count_if(F.coalesce(F.col("current_vps_live"), F.lit(0)) > 0).alias("vps_users"),
                F.count_if(F.col("mobile_verified") & paying).alias("verified_paying"))
    return row.select("*", pct("verified_users", "total_users").alias("verified_pct"),
                      pct("paying_users", "total_users").alias("paying_pct"),
                      pct("vps_users", "total_users").alias("vps_pct"))


def user_location_distribution(dim_user: DataFrame, rng: DateRange = YEAR_2024,
                               top_n: int = 8) -> DataFrame:
    """Users by country: top eight by name, the rest as Others, with shares."""
    per = registered_in(dim_user, rng).groupBy(country_name().alias("country")).agg(
        F.count(F.lit(1)).alias("users"))
    all_rows = Window.partitionBy()
    ranked = per.withColumn("rk", F.row_number().over(
        Window.orderBy(F.desc("users"), F.asc("country"))))
    ranked = ranked.withColumn("total", F.sum("users").over(all_rows)).withColumn(
        "top3", F.sum(F.when(F.col("rk") <= 3, F.col("users"))).over(all_rows))
    label = F.when(F.col("rk") <= top_n, F.col("country")).otherwise(F.lit("Others"))
    out = ranked.groupBy(label.alias("country")).agg(
        F.sum("users").alias("users"), F.first("total").alias("total"),
        F.first("top3").alias("top3"))
    return out.select("country", F.col("users").cast("bigint").alias("users"),
                      pct("users", "total").alias("share_pct"),
                      pct("top3", "total").alias("top3_share_pct"))


def top_users(account_state: DataFrame, dim_user: DataFrame, top_n: int = 20) -> DataFrame:
    """Top users by points balance and by live servers."""
    j = account_state.join(dim_user.select("user_id", "registration_country_name"), "user_id")
    cols = ["user_id", "registration_country_name", "current_points_balance", "current_vps_live"]
    by_bal = j.orderBy(F.desc("current_points_balance"), F.asc("user_id")).limit(top_n).select(
        F.lit("by_balance").alias("list"),
        F.row_number().over(Window.orderBy(F.desc("current_points_balance"), F.asc("user_id")))
        .cast("int").alias("rank"), *cols)
    live = j.filter(F.col("current_vps_live") > 0)
    by_vps = live.orderBy(F.desc("current_vps_live"), F.asc("user_id")).limit(top_n).select(
        F.lit("by_vps").alias("list"),
        F.row_number().over(Window.orderBy(F.desc("current_vps_live"), F.asc("user_id")))
        .cast("int").alias("rank"), *cols)
    return by_bal.unionByName(by_vps)


def user_ltv(topups: DataFrame) -> DataFrame:
    return topups.groupBy("user_id").agg(F.sum("cash_amount_sgd").alias("ltv"))


SEGMENTS = [("Free", 1), ("Low", 2), ("Mid", 3), ("Whale", 4)]


def payer_segments(dim_user: DataFrame, topups: DataFrame) -> DataFrame:
    """Users by lifetime top-up value: Free, Low (<50), Mid (<200), Whale."""
    u = dim_user.select("user_id").join(user_ltv(topups), "user_id", "left")
    ltv = F.coalesce(F.col("ltv"), F.lit(0))
    seg = (F.when(ltv == 0, "Free").when(ltv < 50, "Low").when(ltv < 200, "Mid")
           .otherwise("Whale"))
    order = F.element_at(F.create_map(*[F.lit(x) for kv in SEGMENTS for x in kv]), seg)
    per = u.groupBy(seg.alias("segment"), order.alias("seg_order")).agg(
        F.count(F.lit(1)).alias("users"), _dec(F.sum(ltv)).alias("revenue_sgd"))
    return per.select("segment", F.col("seg_order").cast("int").alias("seg_order"), "users",
                      "revenue_sgd",
                      pct(F.col("users"), F.sum("users").over(Window.partitionBy())).alias("pct_users"))


def package_mix(topups: DataFrame, rng: DateRange = YEAR_2024) -> DataFrame:
    """Top-ups in the range by points package."""
    per = topups_in(topups, rng).groupBy("user_id", "package_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cash_amount_sgd").alias("rev"))
    pkg = per.groupBy("package_code").agg(
        F.sum("n").alias("topups"), _dec(F.sum("rev")).alias("revenue_sgd"),
        F.count(F.lit(1)).alias("buyers"))
    return pkg.select("package_code", F.col("topups").cast("bigint").alias("topups"),
                      "revenue_sgd", "buyers",
                      pct(F.col("revenue_sgd"), F.sum("revenue_sgd").over(Window.partitionBy()))
                      .alias("revenue_share_pct"))


def ltv_distribution(topups: DataFrame, bins: int = 30) -> DataFrame:
    """Lifetime value of paying users: summary figures and an equal-width histogram.

    The range bounds reach the per-user rows as a scalar subquery, computed once
    and inlined, so binning needs neither a join nor a single-partition window.
    """
    ltv = user_ltv(topups).filter(F.col("ltv") > 0).select(F.col("ltv").cast("double").alias("ltv"))
    bounds = ltv.agg(F.struct(F.min("ltv").alias("lo"), F.max("ltv").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("ltv") - lo) / width), F.lit(bins - 1))).cast("int")
    counts = ltv.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("users"))
    stats = ltv.agg(F.min("ltv").alias("lo"), F.max("ltv").alias("hi"),
                    F.count(F.lit(1)).alias("payers"),
                    F.lit(exact_quantiles(ltv, "ltv", [0.5])[0]).cast("double").alias("median_ltv"),
                    F.avg("ltv").alias("mean_ltv"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = stats.filter(F.col("payers") > 0).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin", (F.col("lo") + F.col("bin") * w).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * w).alias("bin_end"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.col("payers").cast("bigint").alias("payers"), "median_ltv", "mean_ltv",
        F.col("hi").alias("max_ltv"))


def approx_ltv_quantiles(topups: DataFrame, qs=(0.25, 0.5, 0.75, 0.9, 0.99),
                         accuracy: int = 10000) -> DataFrame:
    """Approximate LTV quantiles (rank error at most n / accuracy) for very large user bases."""
    ltv = user_ltv(topups).select(F.col("ltv").cast("double").alias("ltv"))
    row = ltv.agg(F.percentile_approx("ltv", list(qs), accuracy).alias("v"))
    return row.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("approx_value")))
        .alias("z")).select(F.col("z.q").alias("q"), F.col("z.approx_value").alias("approx_value"))


def monetization_kpis(dim_user: DataFrame, topups: DataFrame, account_state: DataFrame,
                      rng: DateRange = YEAR_2024) -> DataFrame:
    """ARPU, ARPPU, payer conversion, server adoption and revenue per day."""
    end = F.lit(_d(rng[1]))
    users = (dim_user.filter(F.to_date("registration_ts") <= end).select("user_id")
             .join(account_state.select("user_id", "total_launch_count"), "user_id", "left")
             .agg(F.count(F.lit(1)).alias("total_users"),
                  F.count_if(F.col("total_launch_count") > 0).alias("vps_adopters")))
    tops = (topups_in(topups, rng).groupBy("user_id").agg(F.sum("cash_amount_sgd").alias("s"))
            .agg(F.count(F.lit(1)).alias("payers"), _dec(F.sum("s")).alias("revenue_sgd")))
    row = combine_rows(users, tops)
    return row.select(
        F.col("total_users").cast("bigint").alias("total_users"),
        F.col("payers").cast("bigint").alias("payers"),
        F.col("revenue_sgd").cast("decimal(22,2)").alias("revenue_sgd"),
        safe_div("revenue_sgd", "total_users").alias("arpu"),
        safe_div("revenue_sgd", "payers").alias("arppu"),
        pct("payers", "total_users").alias("payer_conversion_pct"),
        F.col("vps_adopters").cast("bigint").alias("vps_adopters"),
        pct("vps_adopters", "total_users").alias("adoption_pct"),
        (F.col("revenue_sgd").cast("double") / F.lit(float(_days(rng)))).alias("revenue_per_day"))


# ---------------------------------------------------------------- funnels

def _funnel_flags(dim_user: DataFrame, account_state: DataFrame, topups: DataFrame) -> DataFrame:
    paid = topups.select("user_id").distinct().withColumn("has_paid", F.lit(True))
    return (dim_user.select("user_id", F.to_date("registration_ts").alias("reg_date"),
                            "mobile_verified")
            .join(account_state.select("user_id", "total_launch_count"), "user_id", "left")
            .join(paid, "user_id", "left")
            .select("user_id", "reg_date", F.coalesce("mobile_verified", F.lit(False)).alias("verified"),
                    (F.coalesce("total_launch_count", F.lit(0)) > 0).alias("with_vps"),
                    F.coalesce("has_paid", F.lit(False)).alias("paid")))


def activation_bottleneck(dim_user: DataFrame, account_state: DataFrame, topups: DataFrame,
                          rng: DateRange = YEAR_2024) -> DataFrame:
    """Daily activation counts of registrants and the weakest funnel step over the range."""
    flags = _funnel_flags(dim_user, account_state, topups).filter(in_range("reg_date", rng))
    daily = flags.groupBy(F.col("reg_date").alias("registration_date")).agg(
        F.count(F.lit(1)).alias("signups"), F.count_if("verified").alias("verified"),
        F.count_if("with_vps").alias("with_vps"), F.count_if("paid").alias("paid"))
    tot = Window.partitionBy()
    steps = [("signup_to_verified", "signups", "verified"), ("verified_to_vps", "verified", "with_vps"),
             ("vps_to_paid", "with_vps", "paid")]
    cands = F.array(*[F.struct(
        F.when((F.sum(a).over(tot) > 0) &
               (F.lit(100.0) * F.sum(b).over(tot) / F.sum(a).over(tot) <= 100),
               F.lit(100.0) * F.sum(b).over(tot) / F.sum(a).over(tot)).alias("rate"),
        F.lit(i).alias("ord"), F.lit(name).alias("step")) for i, (name, a, b) in enumerate(steps)])
    valid = F.filter(cands, lambda s: s["rate"].isNotNull())
    best = F.array_min(F.transform(valid, lambda s: F.struct(s["rate"], s["ord"], s["step"])))
    return daily.select("registration_date", "signups", "verified", "with_vps", "paid",
                        best["step"].alias("bottleneck_step"))


FUNNEL_STEPS = ["signup", "verified", "first_server", "paid"]


def signup_funnel(dim_user: DataFrame, account_state: DataFrame, topups: DataFrame,
                  current: DateRange, previous: DateRange) -> DataFrame:
    """Sign-up -> verified -> first server -> paid for two registration periods."""
    flags = _funnel_flags(dim_user, account_state, topups)
    cur, prev = in_range("reg_date", current), in_range("reg_date", previous)
    conds = {"signup": F.lit(True), "verified": F.col("verified"),
             "first_server": F.col("with_vps"), "paid": F.col("paid")}
    row = flags.filter(cur | prev).agg(*[
        F.count_if(cur & c).alias(f"{s}_c") for s, c in conds.items()], *[
        F.count_if(prev & c).alias(f"{s}_p") for s, c in conds.items()])
    steps = F.explode(F.array(*[F.struct(
        F.lit(i + 1).alias("step_no"), F.lit(s).alias("step"), F.col(f"{s}_c").alias("users"),
        (F.col(f"{FUNNEL_STEPS[i - 1]}_c") if i else F.lit(None)).cast("bigint").alias("before"),
        F.col(f"{s}_p").alias("prev_users")) for i, s in enumerate(FUNNEL_STEPS)]))
    out = row.select(steps.alias("r")).select("r.*")
    return out.select(
        F.col("step_no").cast("int").alias("step_no"), "step",
        F.col("users").cast("bigint").alias("users"),
        F.when(F.col("before").isNull(), F.lit(100.0)).otherwise(pct("users", "before"))
        .alias("step_rate"),
        F.when(F.col("before").isNull(), F.lit(0)).otherwise(F.col("before") - F.col("users"))
        .cast("bigint").alias("drop_off"),
        F.col("prev_users").cast("bigint").alias("prev_users"),
        pct_change("users", "prev_users").alias("change_pct"))


WEEKLY_CHANGE_MEASURES = ["new_signups", "active_users", "new_vps_created", "topups_count",
                          "topups_sum_sgd", "payer_count", "net_points_delta"]


def platform_weekly_change(weekly: DataFrame) -> DataFrame:
    """Change between the last two weeks of the weekly overview, per measure."""
    last2 = weekly.orderBy(F.desc("week_start_date")).limit(2)
    ranked = last2.withColumn("rk", F.row_number().over(Window.orderBy(F.desc("week_start_date"))))
    row = ranked.agg(*[F.max(F.when(F.col("rk") == 1, F.col(m))).cast("double").alias(f"{m}_t")
                       for m in WEEKLY_CHANGE_MEASURES],
                     *[F.max(F.when(F.col("rk") == 2, F.col(m))).cast("double").alias(f"{m}_l")
                       for m in WEEKLY_CHANGE_MEASURES])
    items = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_t").alias("this_week"),
                                         F.col(f"{m}_l").alias("last_week"))
                                for m in WEEKLY_CHANGE_MEASURES]))
    out = row.select(items.alias("r")).select("r.*")
    return out.withColumn("change_pct", pct_change("this_week", "last_week"))


def approx_daily_active_users(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active users per day and per month (HyperLogLog++).

    One scan: grouping sets by day and by month share the same input, and the
    HyperLogLog sketches are merged map-side before the shuffle.
    """
    rows = activity.select(F.trim("user_id").alias("u"), F.to_date("event_ts").alias("day")) \
        .withColumn("month", F.trunc("day", "month"))
    g = rows.groupingSets([["day"], ["month"]], "day", "month").agg(
        F.approx_count_distinct("u", rsd).alias("approx_users"), F.grouping_id().alias("gid"))
    by_day = F.col("gid") == 1
    return g.select(F.when(by_day, F.lit("day")).otherwise(F.lit("month")).alias("grain"),
                    F.when(by_day, F.col("day")).otherwise(F.col("month")).alias("period_start"),
                    "approx_users")


# ---------------------------------------------------------------- recommendations

# Recommendation rules: (rule, test, threshold, advice). Each test compares one
# KPI of the period with its threshold; only rules that fire are reported.
RECOMMENDATION_RULES = [
    ("low_verification", "verification_rate", "<", 50.0,
     "Fewer than half of new users verify their phone: simplify verification and reward it at sign-up."),
    ("weak_verified_to_vps", "verified_to_vps_rate", "<", 20.0,
     "Verified users rarely launch a first server: add a guided first launch and starter credit."),
    ("weak_vps_to_paid", "vps_to_paid_rate", "<", 15.0,
     "Server users rarely pay: prompt top-ups when free points run low and show package value."),
    ("revenue_concentration", "top3_revenue_share_pct", ">", 80.0,
     "Three countries bring most revenue: diversify acquisition to reduce market risk."),
    ("leaking_markets", "leaking_markets", ">", 0.0,
     "Some markets sign up many users but convert few to payers: localise pricing and payment methods there."),
    ("slow_points_velocity", "points_velocity", "<", 30.0,
     "Users spend few of the points they earn: encourage usage with server templates and reminders."),
    ("fast_points_velocity", "points_velocity", ">", 100.0,
     "Users spend more points than they earn in the period: watch balances and promote top-ups."),
    ("payer_value_gap", "arppu_to_arpu", ">", 20.0,
     "Revenue depends on a few payers: build mid-tier packages to convert more users."),
    ("low_payer_conversion", "payer_conversion_pct", "<", 3.0,
     "Under 3% of users pay: test first-purchase offers and clearer upgrade prompts."),
]


def report_recommendations(dim_user: DataFrame, activity: DataFrame, topups: DataFrame,
                           ledger: DataFrame, account_state: DataFrame,
                           rng: DateRange = YEAR_2024, min_market_users: int = 20) -> DataFrame:
    """Written recommendations from the period's KPIs, sign-up funnel and country results."""
    kpis = platform_kpis(dim_user, activity, topups, ledger, rng).select(
        "verification_rate", "points_velocity")
    money = monetization_kpis(dim_user, topups, account_state, rng).select(
        "payer_conversion_pct", safe_div("arppu", "arpu").alias("arppu_to_arpu"))
    funnel = signup_funnel(dim_user, account_state, topups, rng, rng).agg(
        F.max(F.when(F.col("step") == "first_server", F.col("step_rate"))).alias("verified_to_vps_rate"),
        F.max(F.when(F.col("step") == "paid", F.col("step_rate"))).alias("vps_to_paid_rate"))
    countries = country_performance(dim_user, topups, rng)
    overall_pay = countries.agg(pct(F.sum("payers"), F.sum("users")).alias("p"))
    top3 = (countries.orderBy(F.desc("revenue_sgd"), F.asc("country")).limit(3)
            .agg(F.coalesce(F.sum("revenue_share_pct"), F.lit(0.0)).alias("top3_revenue_share_pct")))
    leaking = countries.filter((F.col("users") >= min_market_users)
                               & (F.col("pay_rate") < 0.5 * overall_pay.scalar())).agg(
        F.count(F.lit(1)).cast("double").alias("leaking_markets"))
    row = combine_rows(kpis, money, funnel, top3, leaking)
    items = []
    for rule, metric, op, threshold, advice in RECOMMENDATION_RULES:
        v = F.col(metric).cast("double")
        fired = (v < threshold) if op == "<" else (v > threshold)
        items.append(F.struct(F.lit(rule).alias("rule"), F.lit(metric).alias("metric"),
                              v.alias("value"), F.lit(threshold).alias("threshold"),
                              F.lit(advice).alias("recommendation"),
                              F.coalesce(fired, F.lit(False)).alias("fired")))
    return (row.select(F.explode(F.array(*items)).alias("r")).select("r.*")
            .filter("fired").drop("fired"))



def peak_days(dim_user: DataFrame, topups: DataFrame, web: DataFrame,
              rng: DateRange = YEAR_2024) -> DataFrame:
    """The day with the highest top-up revenue, sign-ups and web sessions (earliest on ties)."""
    series = {
        "revenue": topups_in(topups, rng).groupBy(F.col("pay_date").alias("day")).agg(
            F.sum("cash_amount_sgd").cast("double").alias("value")),
        "signups": registered_in(dim_user, rng).groupBy(F.col("reg_date").alias("day")).agg(
            F.count(F.lit(1)).cast("double").alias("value")),
        "sessions": web.filter(in_range("date_day", rng)).groupBy(F.col("date_day").alias("day")).agg(
            F.coalesce(F.sum("sessions"), F.lit(0)).cast("double").alias("value")),
    }
    parts = [df.orderBy(F.desc("value"), F.asc("day")).limit(1).select(
        F.lit(metric).alias("metric"), F.col("day").alias("peak_day"), "value")
        for metric, df in series.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
