"""Streaming activity counts equal the batch mart; approximate answers stay in their bounds."""

import math

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans.context import Warehouse
from tidemark.streaming import activity_stream


def test_stream_counts_equal_batch_and_survive_restart(spark, odd, workdir):
    ckpt, deltas = f"{workdir}/ckpt", f"{workdir}/deltas"
    q = activity_stream.start_activity_stream(spark, odd, ckpt, deltas, "app_activity*.parquet")
    q.awaitTermination()
    streamed = activity_stream.current_counts(spark, deltas)
    batch = Warehouse(spark, odd).user_daily_activity
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # A restart over the same checkpoint finds nothing new and changes nothing.
    q = activity_stream.start_activity_stream(spark, odd, ckpt, deltas, "app_activity*.parquet")
    q.awaitTermination()
    again = activity_stream.current_counts(spark, deltas)
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_stream_replay_of_a_batch_does_not_double(spark, odd, workdir):
    deltas = f"{workdir}/deltas"
    write = activity_stream._write_batch_deltas(deltas)
    raw = Warehouse(spark, odd).raw("app_activity")
    # An attempt that wrote rows but stopped before its commit marker.
    from tidemark.plans.marts import build_user_daily_activity
    from tidemark.plans.applogs import load_user_activity
    (build_user_daily_activity(load_user_activity(raw)).withColumn("batch_id", F.lit(0))
     .withColumn("attempt", F.lit("stopped")).write.partitionBy("batch_id", "attempt")
     .parquet(f"{deltas}/data"))
    write(raw, 0)
    write(raw, 0)
    batch = Warehouse(spark, odd).user_daily_activity
    streamed = activity_stream.current_counts(spark, deltas)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_approx_daily_active_users_within_five_percent(spark, sf001):
    w = Warehouse(spark, sf001)
    approx = jobs.approx_daily_active_users(spark, sf001)
    act = w.activity.select(F.trim("user_id").alias("u"), F.to_date("event_ts").alias("d"))
    exact = act.groupBy(F.lit("day").alias("grain"), F.col("d").alias("period_start")).agg(
        F.countDistinct("u").alias("n")).unionByName(
        act.groupBy(F.lit("month").alias("grain"), F.trunc("d", "month").alias("period_start")).agg(
            F.countDistinct("u").alias("n")))
    j = approx.join(exact, ["grain", "period_start"], "full").collect()
    for r in j:
        assert r.approx_users is not None and r.n is not None
        if r.n < 100:
            assert abs(r.approx_users - r.n) <= 5
        else:
            assert abs(r.approx_users - r.n) <= 0.05 * r.n


def test_approx_ltv_quantiles_rank_error(spark, sf001):
    topups = Warehouse(spark, sf001).topups
    ltv = sorted(float(r[0]) for r in topups.groupBy("user_id").agg(F.sum("cash_amount_sgd"))
                 .select(F.col("sum(cash_amount_sgd)")).collect())
    n = len(ltv)
    for r in jobs.approx_ltv_quantiles(spark, sf001).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(ltv) if v == r.approx_value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_stream_late_rows_in_a_later_file_update_earlier_days(spark, odd, workdir):
    raw = Warehouse(spark, odd).raw("app_activity")
    early = raw.filter(F.col("source_file").rlike(r"_\d{4}-0[1-6]\.csv$"))
    later = raw.subtract(early)
    src = f"{workdir}/src"
    early.coalesce(1).write.mode("append").parquet(src)
    # The later file also re-delivers early rows: late arrivals for days already counted.
    later.unionByName(early.limit(50)).coalesce(1).write.mode("append").parquet(src)
    q = activity_stream.start_activity_stream(spark, src, f"{workdir}/ckpt", f"{workdir}/deltas",
                                              "*.parquet")
    q.awaitTermination()
    assert len(activity_stream.committed_batches(spark, f"{workdir}/deltas")) >= 2
    from tidemark.plans.applogs import load_user_activity
    from tidemark.plans.marts import build_user_daily_activity
    expected = build_user_daily_activity(load_user_activity(spark.read.parquet(src)))
    got = activity_stream.current_counts(spark, f"{workdir}/deltas")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_csv_export_stream(spark, workdir):
    src = f"{workdir}/exports"
    import os
    os.makedirs(src)
    # Export lines made up for the test; the second file carries a late row for Jan 2.
    with open(f"{src}/activity_2024-01.csv", "w") as f:
        f.write("UserID,Created Date,Type,Title\n"
                "u1,2024-01-02 10:00:00,LAUNCH_SERVER,a\n"
                "u1,2024-01-02 11:00:00,REBOOT_SERVER,b\n"
                " ,2024-01-02 11:00:00,REBOOT_SERVER,c\n")
    q = activity_stream.start_activity_csv_stream(spark, src, f"{workdir}/ckpt", f"{workdir}/deltas")
    q.awaitTermination()
    with open(f"{src}/activity_2024-02.csv", "w") as f:
        f.write("UserID,Created Date,Type,Title\n"
                "u2,2024-02-01,TERMINATE_SERVER,d\n"
                "u1,2024-01-02 12:00:00,LAUNCH_SERVER,e\n")
    q = activity_stream.start_activity_csv_stream(spark, src, f"{workdir}/ckpt", f"{workdir}/deltas")
    q.awaitTermination()
    got = {(r.activity_date.isoformat(), r.user_id): (r.total_events, r.launch_count)
           for r in activity_stream.current_counts(spark, f"{workdir}/deltas").collect()}
    assert got == {("2024-01-02", "u1"): (3, 2), ("2024-02-01", "u2"): (1, 0)}
