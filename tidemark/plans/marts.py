"""Daily and weekly marts over the app-log facts.

Each mart is one aggregation per grain (user-day, day, week). Per-user windows
run only after aggregating to one row per user and day, so the largest window
partition is one user's active days, never one user's raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERVER_ACTIONS = {"launch_count": "LAUNCH_SERVER", "terminate_count": "TERMINATE_SERVER",
                  "reboot_count": "REBOOT_SERVER", "suspend_count": "SUSPEND_SERVER"}

DAILY_MEASURES = ["new_signups", "mobile_verified_new", "active_users", "new_vps_created",
                  "vps_terminated", "net_vps_change", "topups_count", "topups_sum_sgd",
                  "payer_count", "points_earned_paid", "points_earned_free", "points_spent",
                  "net_points_delta"]


def build_user_daily_activity(activity: DataFrame) -> DataFrame:
    """Per user and UTC day: events by server action (exact type text), others apart."""
    t = F.col("activity_type")
    counts = [F.count_if(t == v).alias(k) for k, v in SERVER_ACTIONS.items()]
    known = t.isin(*SERVER_ACTIONS.values())
    return (activity.groupBy(F.to_date("event_ts").alias("activity_date"), "user_id")
            .agg(F.count(F.lit(1)).alias("total_events"), *counts,
                 F.count_if(~known).alias("other_activity_count")))


def build_user_daily_points(ledger: DataFrame, topups: DataFrame) -> DataFrame:
    """Per user and ledger day: earned, spent, net, end-of-day balance and top-ups."""
    d = F.col("points_delta")
    src = F.col("points_source")
    daily = ledger.groupBy(F.to_date("ledger_ts").alias("activity_date"), "user_id").agg(
        F.coalesce(F.sum(F.when((d > 0) & (src == "paid"), d)), F.lit(0)).alias("points_earned_paid"),
        F.coalesce(F.sum(F.when((d > 0) & (src == "free_claim"), d)), F.lit(0)).alias("points_earned_free"),
        F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0)).alias("points_spent"),
        F.sum(d).alias("net_points_delta"))
    running = Window.partitionBy("user_id").orderBy("activity_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    daily = daily.withColumn("end_of_day_balance", F.sum("net_points_delta").over(running))
    tops = topups.groupBy(F.to_date("payment_ts").alias("activity_date"), "user_id").agg(
        F.count(F.lit(1)).alias("topup_count"), F.sum("cash_amount_sgd").alias("topup_sum_sgd"))
    return daily.join(tops, ["activity_date", "user_id"], "left").select(
        "activity_date", "user_id",
        *[F.col(c).cast("bigint").alias(c) for c in
          ["points_earned_paid", "points_earned_free", "points_spent", "net_points_delta",
           "end_of_day_balance"]],
        F.coalesce("topup_count", F.lit(0)).cast("bigint").alias("topup_count"),
        F.coalesce("topup_sum_sgd", F.lit(0)).cast("decimal(22,2)").alias("topup_sum_sgd"))


def build_platform_daily_overview(dim_user: DataFrame, user_daily_activity: DataFrame,
                                  user_daily_points: DataFrame) -> DataFrame:
    """Platform-wide day rows for every day with activity (other days are absent)."""
    act = user_daily_activity.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("launch_count").alias("new_vps_created"),
        F.sum("terminate_count").alias("vps_terminated"))
    signups = dim_user.groupBy(F.to_date("registration_ts").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("new_signups"))
    verified = (dim_user.filter(F.col("mobile_verified_at").isNotNull())
                .groupBy(F.to_date("mobile_verified_at").alias("activity_date"))
                .agg(F.count(F.lit(1)).alias("mobile_verified_new")))
    pts = user_daily_points.groupBy("activity_date").agg(
        F.sum("topup_count").alias("topups_count"),
        F.sum("topup_sum_sgd").alias("topups_sum_sgd"),
        F.count_if(F.col("topup_count") > 0).alias("payer_count"),
        F.sum("points_earned_paid").alias("points_earned_paid"),
        F.sum("points_earned_free").alias("points_earned_free"),
        F.sum("points_spent").alias("points_spent"),
        F.sum("net_points_delta").alias("net_points_delta"))
    out = (act.join(signups, "activity_date", "left").join(verified, "activity_date", "left")
           .join(pts, "activity_date", "left"))
    z = lambda c, t="bigint": F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
    return out.select(
        "activity_date", z("new_signups"), z("mobile_verified_new"), z("active_users"),
        z("new_vps_created"), z("vps_terminated"),
        (F.col("new_vps_created") - F.col("vps_terminated")).cast("bigint").alias("net_vps_change"),
        z("topups_count"), z("topups_sum_sgd", "decimal(22,2)"), z("payer_count"),
        z("points_earned_paid"), z("points_earned_free"), z("points_spent"),
        z("net_points_delta"))


def build_platform_weekly_overview(daily: DataFrame) -> DataFrame:
    """Monday-week sums of the daily overview (active users and payers are user-days)."""
    week = F.to_date(F.date_trunc("week", F.col("activity_date"))).alias("week_start_date")
    sums = [F.sum(c).cast("decimal(22,2)" if c == "topups_sum_sgd" else "bigint").alias(c)
            for c in DAILY_MEASURES]
    return daily.groupBy(week).agg(*sums)
