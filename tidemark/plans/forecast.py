"""Weekly session forecasts of traffic channels.

Each forecast is the mean of a channel's last weeks. How many weeks to look back is decided anew for
every week: the span whose forecasts were closest over all earlier weeks and channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANNEL = ["session_source", "session_medium"]
#: Weeks that a forecast may look back.
SPANS = (1, 2, 3, 4, 6, 8, 13, 26)


def weekly_sessions(web: DataFrame, as_of: str, tested: int = 8) -> DataFrame:
    """Sessions of each channel and week; week 0 follows ``as_of``, and ``sessions`` is NULL before the first rows.

    Every channel has at least ``tested`` weeks before week 0. A channel's weeks are few, so they pass
    through one map instead of a join with a calendar.
    """
    until = F.lit(as_of).cast("date")
    week = F.floor((F.datediff("date_day", until) - 1) / 7).cast("int")
    weeks = web.filter(F.col("date_day") <= until).groupBy(*CHANNEL, week.alias("week")).agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"))
    channels = weeks.groupBy(*CHANNEL).agg(F.min("week").alias("first"), F.map_from_entries(F.collect_list(F.struct("week", "sessions"))).alias("by_week"))
    rows = channels.select(*CHANNEL, "first", "by_week", F.explode(F.sequence(F.least("first", F.lit(-tested)), F.lit(0))).alias("week"))
    sessions = F.coalesce(F.try_element_at("by_week", F.col("week")), F.lit(0))
    return rows.select(*CHANNEL, "week", F.when((F.col("week") >= F.col("first")) & (F.col("week") < 0), sessions).alias("sessions"))


def channel_session_forecast(web: DataFrame, as_of: str = "2024-12-31", tested: int = 8) -> DataFrame:
    """Sessions expected in the week after ``as_of`` and, as a test, in each of the last ``tested`` weeks.

    A forecast rests only on days before its week. Weeks without rows count 0, those before a channel's
    first row not at all.
    """
    history = Window.partitionBy(*CHANNEL).orderBy("week")
    mean = lambda span: F.greatest(F.coalesce(F.avg("sessions").over(history.rowsBetween(-span, -1)), F.lit(0.0)), F.lit(0.0))
    tried = weekly_sessions(web, as_of, tested).select("*", F.array(*[mean(span) for span in SPANS]).alias("forecasts"))
    missed = tried.groupBy("week").agg(*[F.coalesce(F.sum(F.abs(F.col("forecasts")[i] - F.col("sessions"))), F.lit(0.0)).alias(f"m{i}")
                                         for i in range(len(SPANS))])
    earlier = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)  # one row for each week
    so_far = F.array(*[F.coalesce(F.round(F.sum(f"m{i}").over(earlier), 6), F.lit(0.0)) for i in range(len(SPANS))])
    chosen = missed.select("week", so_far.alias("so_far")).select("week", F.array_position("so_far", F.array_min("so_far")).cast("int").alias("span"))
    return tried.filter(F.col("week") >= -tested).join(F.broadcast(chosen), "week").select(
        *CHANNEL, F.date_add(F.lit(as_of).cast("date"), F.col("week") * 7 + 1).alias("week_start"),
        F.element_at("forecasts", F.col("span")).alias("forecast"),
        F.when(F.col("week") < 0, F.coalesce("sessions", F.lit(0))).cast("bigint").alias("actual"))
