"""Change detection between two periods: thresholds, significance, drivers, sentences.

One scan of the channel fact produces per-channel sums for both periods of
every metric (conditional aggregation); the metric totals, the threshold test
and the channel drivers all derive from that small per-channel frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.labels import channel_label
from tidemark.plans.metrics import DateRange, in_months, in_range

# Reported metrics with (minimum absolute change, minimum percent change).
THRESHOLDS = {
    "spend": (50.0, 10.0),
    "revenue": (50.0, 10.0),
    "conversions": (5.0, 15.0),
    "clicks": (100.0, 10.0),
    "installs": (10.0, 15.0),
    "signups": (5.0, 15.0),
}
LABELS = {"spend": "Spend", "revenue": "Revenue", "conversions": "Conversions",
          "clicks": "Clicks", "installs": "Installs", "signups": "Sign-ups"}
CURRENCY_METRICS = ("spend", "revenue")


def channel_metric_changes(fact: DataFrame, current: DateRange, previous: DateRange) -> DataFrame:
    """One row per (channel, metric): current and previous sums (missing side 0)."""
    cur, prev = in_range("date_day", current), in_range("date_day", previous)
    aggs = []
    for m in THRESHOLDS:
        aggs += [F.coalesce(F.sum(F.when(cur, F.col(m))), F.lit(0)).cast("double").alias(f"{m}__c"),
                 F.coalesce(F.sum(F.when(prev, F.col(m))), F.lit(0)).cast("double").alias(f"{m}__p")]
    per_channel = in_months(fact, current, previous).filter(cur | prev).groupBy("channel").agg(*aggs)
    long = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}__c").alias("current"),
                 F.col(f"{m}__p").alias("previous")) for m in THRESHOLDS]))
    return per_channel.select("channel", long.alias("r")).select("channel", "r.*")


def _threshold(metric_col, i: int):
    m = F.create_map(*[x for k, v in THRESHOLDS.items() for x in (F.lit(k), F.lit(v[i]))])
    return F.element_at(m, metric_col)


def change_detection(fact: DataFrame, current: DateRange, previous: DateRange) -> DataFrame:
    """Metrics whose change passes both the volume and the percent threshold."""
    per = channel_metric_changes(fact, current, previous)
    totals = per.groupBy("metric").agg(F.sum("current").alias("current"),
                                       F.sum("previous").alias("previous"))
    # Every metric gets a row even when no channel has data in either period.
    all_metrics = fact.sparkSession.createDataFrame([(m,) for m in THRESHOLDS], "metric string")
    totals = all_metrics.join(totals, "metric", "left").select(
        "metric", F.coalesce("current", F.lit(0.0)).alias("current"),
        F.coalesce("previous", F.lit(0.0)).alias("previous"))
    abs_change = F.col("current") - F.col("previous")
    pct_change = F.when(F.col("previous") != 0,
                        F.lit(100.0) * abs_change / F.col("previous")).otherwise(F.lit(0.0))
    t = totals.select("metric", "current", "previous", abs_change.alias("abs_change"),
                      pct_change.alias("pct_change"))
    passed = t.filter((F.abs("abs_change") >= _threshold(F.col("metric"), 0))
                      & (F.abs("pct_change") >= _threshold(F.col("metric"), 1)))
    a = F.abs("pct_change")
    return passed.select(
        "metric", "current", "previous", "abs_change", "pct_change",
        F.when(F.col("abs_change") > 0, "up").otherwise("down").alias("direction"),
        F.when(a >= 25, "high").when(a >= 15, "medium").otherwise("low").alias("significance"),
        F.row_number().over(Window.orderBy(F.desc(F.abs("abs_change")), F.asc("metric")))
        .alias("impact_rank"))


def change_drivers(fact: DataFrame, current: DateRange, previous: DateRange,
                   top_n: int = 3) -> DataFrame:
    """Top channels behind each reported change, with their share of the total change."""
    per = channel_metric_changes(fact, current, previous).withColumn(
        "change", F.col("current") - F.col("previous"))
    reported = change_detection(fact, current, previous).select("metric", "abs_change")
    cand = per.join(reported, "metric").filter(F.abs("change") >= 1)
    w = Window.partitionBy("metric").orderBy(F.desc(F.abs("change")), F.asc("channel"))
    ranked = cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    share = F.when(F.col("abs_change") != 0,
                   F.lit(100.0) * F.col("change") / F.col("abs_change")).otherwise(F.lit(0.0))
    return ranked.select("metric", F.col("rank").cast("int").alias("rank"), "channel", "change",
                         share.alias("share_pct"))


def _fmt(metric_col, value):
    num = F.format_number(F.abs(value), 2)
    return F.when(metric_col.isin(*CURRENCY_METRICS), F.concat(F.lit("$"), num)).otherwise(
        F.format_number(F.abs(value), 0))


def insight_sentences(fact: DataFrame, current: DateRange, previous: DateRange) -> DataFrame:
    """One readable sentence per detected change, naming its leading channels."""
    changes = change_detection(fact, current, previous)
    drivers = change_drivers(fact, current, previous)
    driver_text = drivers.groupBy("metric").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "channel", "share_pct"))),
        lambda d: F.format_string("%s (%.0f%%)", channel_label(d["channel"]), d["share_pct"])),
        ", ").alias("drivers"))
    label = F.element_at(F.create_map(*[F.lit(x) for kv in LABELS.items() for x in kv]),
                         F.col("metric"))
    m = F.col("metric")
    verb = F.when(F.col("direction") == "up", "rose").otherwise("fell")
    sentence = F.concat(
        label, F.lit(" "), verb, F.lit(" "),
        F.format_string("%.1f%%", F.abs("pct_change")), F.lit(" to "), _fmt(m, F.col("current")),
        F.lit(" from "), _fmt(m, F.col("previous")), F.lit(" ("),
        F.when(F.col("abs_change") >= 0, "+").otherwise("-"), _fmt(m, F.col("abs_change")),
        F.lit(")."),
        F.when(F.col("drivers").isNotNull(),
               F.concat(F.lit(" Main drivers: "), F.col("drivers"), F.lit("."))).otherwise(F.lit("")))
    return (changes.join(driver_text, "metric", "left")
            .select("metric", "impact_rank", "significance", sentence.alias("sentence")))
