"""Registration cohorts: milestones, summaries, conversion curves and retention.

Cumulative curves are computed without a branch per bucket: each user is
placed once at the first bucket that counts them, counts are aggregated per
(cohort, stage, bucket), and a running sum over the small bucket grid gives
the cumulative share. Retention starts from one row per user and active day
(or payment day), never from raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ratios import pct, round1

STAGES = {"verify": ("verified_at", "days_to_verify"),
          "vps": ("first_vps_at", "days_to_vps"),
          "paid": ("first_paid_at", "days_to_paid")}
BASE_COLUMNS = ["user_id", "registration_ts", "cohort_week", "cohort_month", "verified_at",
                "first_vps_at", "first_paid_at", "days_to_verify", "days_to_vps", "days_to_paid"]


def month_index(d) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return F.year(d) * 12 + F.month(d)


def cohort_users(dim_user: DataFrame, activity: DataFrame, topups: DataFrame) -> DataFrame:
    """Cohort base plus the registration country (blank as 'Unknown')."""
    first_vps = (activity.filter(F.col("activity_type") == "LAUNCH_SERVER")
                 .groupBy("user_id").agg(F.min("event_ts").alias("first_vps_at")))
    first_paid = topups.groupBy("user_id").agg(F.min("payment_ts").alias("first_paid_at"))
    reg_date = F.to_date("registration_ts")
    days = lambda c: F.datediff(F.to_date(c), reg_date).cast("int")
    country = F.col("registration_country_name")
    return (dim_user.join(first_vps, "user_id", "left").join(first_paid, "user_id", "left")
            .select("user_id", "registration_ts",
                    F.to_date(F.date_trunc("week", reg_date)).alias("cohort_week"),
                    F.trunc(reg_date, "month").alias("cohort_month"),
                    F.col("mobile_verified_at").alias("verified_at"), "first_vps_at",
                    "first_paid_at",
                    days("mobile_verified_at").alias("days_to_verify"),
                    days("first_vps_at").alias("days_to_vps"),
                    days("first_paid_at").alias("days_to_paid"),
                    F.when(country.isNull() | (country == ""), F.lit("Unknown"))
                    .otherwise(country).alias("country")))


def user_cohort_base(dim_user: DataFrame, activity: DataFrame, topups: DataFrame) -> DataFrame:
    """One row per user: cohort week and month, milestone times and days to each."""
    return cohort_users(dim_user, activity, topups).select(*BASE_COLUMNS)


def _cohort_col(granularity: str) -> str:
    if granularity not in ("week", "month"):
        raise ValueError("granularity must be 'week' or 'month'")
    return "cohort_week" if granularity == "week" else "cohort_month"


def _summary(base: DataFrame, key: Column, min_size: int, medians=("verify", "vps", "paid")):
    out = base.groupBy(key).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count("verified_at").alias("verified"), F.count("first_vps_at").alias("with_vps"),
        F.count("first_paid_at").alias("paid"),
        *[F.percentile(STAGES[s][1], 0.5).alias(f"median_{STAGES[s][1]}") for s in medians])
    out = out.filter(F.col("cohort_size") >= min_size)
    return out.select("*", round1(pct("verified", "cohort_size")).alias("verify_rate"),
                      round1(pct("with_vps", "cohort_size")).alias("vps_rate"),
                      round1(pct("paid", "cohort_size")).alias("paid_rate"))


def cohort_summary(base: DataFrame, granularity: str = "week", min_cohort_size: int = 1) -> DataFrame:
    """Per cohort: size, users reaching each milestone, rates and median days."""
    s = _summary(base, F.col(_cohort_col(granularity)).alias("cohort_start"), min_cohort_size)
    return s.select("cohort_start", "cohort_size", "verified", "with_vps", "paid", "verify_rate",
                    "vps_rate", "paid_rate", "median_days_to_verify", "median_days_to_vps",
                    "median_days_to_paid")


def country_cohort_summary(users: DataFrame, min_cohort_size: int = 1) -> DataFrame:
    """Cohort summary keyed by registration country."""
    s = _summary(users, F.col("country"), min_cohort_size, medians=("paid",))
    return s.select("country", "cohort_size", "verified", "with_vps", "paid", "verify_rate",
                    "vps_rate", "paid_rate", "median_days_to_paid")


def bucket_values(max_days: int, bucket_days: int) -> list[int]:
    return list(range(0, max_days - max_days % bucket_days + 1, bucket_days))


def _first_bucket(days: Column, bucket_days: int) -> Column:
    """Smallest bucket value b (a multiple of bucket_days) with days <= b."""
    return F.when(days <= 0, F.lit(0)).otherwise(
        (F.ceil(days / F.lit(float(bucket_days))) * bucket_days)).cast("int")


def cumulative_curves(users: DataFrame, key: str, stages, max_days: int,
                      bucket_days: int) -> DataFrame:
    """(key, stage, day_bucket, group_size, converted) for every bucket of every group."""
    buckets = bucket_values(max_days, bucket_days)
    top = buckets[-1]
    placed = users.select(key, F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), _first_bucket(F.col(STAGES[s][1]), bucket_days).alias("fb"))
        for s in stages])).alias("x")).select(key, "x.stage", "x.fb")
    counts = (placed.filter(F.col("fb").isNotNull() & (F.col("fb") <= top))
              .groupBy(key, "stage", F.col("fb").alias("day_bucket"))
              .agg(F.count(F.lit(1)).alias("new")))
    sizes = users.groupBy(key).agg(F.count(F.lit(1)).alias("group_size"))
    grid = sizes.select(key, "group_size",
                        F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage")).select(
        key, "group_size", "stage",
        F.explode(F.array(*[F.lit(b) for b in buckets])).alias("day_bucket"))
    run = Window.partitionBy(key, "stage").orderBy("day_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = grid.join(counts, [key, "stage", "day_bucket"], "left")
    return joined.select(key, "stage", "day_bucket", "group_size",
                         F.sum(F.coalesce("new", F.lit(0))).over(run).cast("bigint").alias("converted"))


def cohort_conversion_curves(base: DataFrame, granularity: str = "week", max_days: int = 90,
                             bucket_days: int = 7, min_cohort_size: int = 1) -> DataFrame:
    """Cumulative share of each cohort reaching each milestone within N days."""
    key = _cohort_col(granularity)
    curves = cumulative_curves(base, key, list(STAGES), max_days, bucket_days)
    curves = curves.filter((F.col("group_size") >= min_cohort_size) & (F.col("converted") > 0))
    return curves.select(F.col(key).alias("cohort_start"), "stage",
                         F.col("day_bucket").cast("int").alias("day_bucket"),
                         F.col("group_size").alias("cohort_size"), "converted",
                         round1(pct("converted", "group_size")).alias("pct"))


def activation_curve_all_cohorts(base: DataFrame, max_days: int = 84,
                                 bucket_days: int = 7) -> DataFrame:
    """Curve over all users together and the median of weekly cohort medians to first server."""
    everyone = base.withColumn("all", F.lit(1))
    curves = cumulative_curves(everyone, "all", list(STAGES), max_days, bucket_days)
    medians = (base.groupBy("cohort_week").agg(F.percentile("days_to_vps", 0.5).alias("m"))
               .agg(F.percentile("m", 0.5).alias("mm")).scalar())
    return curves.select("stage", F.col("day_bucket").cast("int").alias("day_bucket"), "converted",
                         round1(pct("converted", "group_size")).alias("pct"),
                         medians.alias("median_of_medians"))


def time_to_convert(base: DataFrame, stage: str = "paid", max_days: int = 90) -> DataFrame:
    """Days from registration to a milestone, for users who reached it within max_days."""
    days = F.col(STAGES[stage][1])
    return base.filter(days.between(0, max_days)).select(
        "user_id", F.lit(stage).alias("stage"), days.cast("int").alias("days_to_convert"))


def country_conversion_curves(users: DataFrame, top_n: int = 8, max_days: int = 84,
                              bucket_days: int = 7) -> DataFrame:
    """Cumulative paid conversion in 7-day buckets for the largest countries."""
    sizes = users.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    top = sizes.orderBy(F.desc("n"), F.asc("country")).limit(top_n).select("country")
    chosen = users.join(F.broadcast(top), "country")
    curves = cumulative_curves(chosen, "country", ["paid"], max_days, bucket_days)
    return curves.select("country", F.col("day_bucket").cast("int").alias("day_bucket"),
                         F.col("group_size").alias("users"), "converted",
                         round1(pct("converted", "group_size")).alias("pct"))


def _user_event_days(activity_days: DataFrame | None, topups: DataFrame | None,
                     metric: str) -> DataFrame:
    if metric == "active":
        return activity_days.select("user_id", F.col("activity_date").alias("event_date"))
    if metric == "paid":
        return (topups.select("user_id", F.to_date("payment_ts").alias("event_date")).distinct())
    raise ValueError("metric must be 'active' or 'paid'")


def cohort_retention_matrix(base: DataFrame, user_daily_activity: DataFrame,
                            topups: DataFrame, granularity: str = "week",
                            metric: str = "active", max_periods: int = 12,
                            min_cohort_size: int = 1) -> DataFrame:
    """Share of each cohort active (or paying) in each later week or month."""
    key = _cohort_col(granularity)
    sizes = (base.groupBy(F.col(key).alias("cohort_start"))
             .agg(F.count(F.lit(1)).alias("cohort_size"))
             .filter(F.col("cohort_size") >= min_cohort_size))
    events = _user_event_days(user_daily_activity, topups, metric)
    members = base.select("user_id", F.col(key).alias("cohort_start"))
    j = events.join(members, "user_id")
    if granularity == "week":
        period = F.floor(F.datediff("event_date", "cohort_start") / F.lit(7.0))
    else:
        period = month_index("event_date") - month_index("cohort_start")
    per = (j.select("user_id", "cohort_start", period.cast("int").alias("period"))
           .filter(F.col("period").between(0, max_periods))
           .select("cohort_start", "period", "user_id").distinct()
           .groupBy("cohort_start", "period").agg(F.count(F.lit(1)).alias("retained")))
    out = per.join(sizes, "cohort_start")
    return out.select("cohort_start", "period", "cohort_size", "retained",
                      round1(pct("retained", "cohort_size")).alias("retention_pct"))


def country_retention_by_month(users: DataFrame, user_daily_activity: DataFrame,
                               max_offset: int = 12) -> DataFrame:
    """Active-user retention by registration country and calendar-month offset."""
    sizes = users.groupBy("country").agg(F.count(F.lit(1)).alias("users"))
    members = users.select("user_id", "country", F.to_date("registration_ts").alias("reg_date"))
    j = user_daily_activity.select("user_id", "activity_date").join(members, "user_id")
    off = (month_index("activity_date") - month_index("reg_date")).cast("int")
    per = (j.select("user_id", "country", off.alias("month_offset"))
           .filter(F.col("month_offset").between(0, max_offset))
           .select("country", "month_offset", "user_id").distinct()
           .groupBy("country", "month_offset").agg(F.count(F.lit(1)).alias("active_users")))
    out = per.join(sizes, "country")
    return out.select("country", "month_offset", "users", "active_users",
                      round1(pct("active_users", "users")).alias("pct"))
