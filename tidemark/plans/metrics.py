"""Named-metric layer: a registry of aggregate expressions and the queries over it.

A metric is a name bound to an aggregate ``Column`` built from sums, so one
``groupBy(dims).agg(...)`` answers any set of metrics of the same view, and a
period comparison is the same aggregation with the sums split by a period flag
(one scan, no self-join).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ratios import pct_change

Where = Column | None


def _sum(name: str, where: Where, dtype: str) -> Column:
    value = F.col(name) if where is None else F.when(where, F.col(name))
    return F.coalesce(F.sum(value), F.lit(0)).cast(dtype)


def _ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    return F.when(den != 0, F.lit(scale) * num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def _mean(name: str, where: Where) -> Column:
    value = F.col(name) if where is None else F.when(where, F.col(name))
    return F.avg(value.cast("double"))


@dataclass(frozen=True)
class Metric:
    name: str
    label: str
    view: str
    fmt: str
    build: Callable[[Where], Column]
    dims_allowed: tuple[str, ...]
    depends_on: tuple[str, ...] = ()
    caveats: str = ""
    dtype: str = "double"

    def expr(self, where: Where = None) -> Column:
        return self.build(where).cast(self.dtype)


EXEC_DIMS = ("date_day", "channel", "channel_type")
WEB_DIMS = ("date_day", "session_source", "session_medium", "device_category", "country")
SEARCH_DIMS = ("date_day",)


def _exec_sum(name, label, fmt, dtype, caveats=""):
    return Metric(name, label, "exec_daily", fmt, lambda w, n=name, t=dtype: _sum(n, w, t),
                  EXEC_DIMS, caveats=caveats, dtype=dtype)


def _exec_ratio(name, label, fmt, num, den, scale=1.0):
    return Metric(name, label, "exec_daily", fmt,
                  lambda w: _ratio(_sum(num, w, "double"), _sum(den, w, "double"), scale),
                  EXEC_DIMS, depends_on=(num, den))


METRICS: dict[str, Metric] = {m.name: m for m in [
    _exec_sum("spend", "Spend", "currency", "double"),
    _exec_ratio("cpc", "Cost per Click", "currency", "spend", "clicks"),
    _exec_ratio("cpa", "Cost per Acquisition", "currency", "spend", "conversions"),
    _exec_sum("clicks", "Clicks", "number", "bigint"),
    _exec_sum("impressions", "Impressions", "number", "bigint"),
    _exec_sum("installs", "Installs", "number", "bigint"),
    _exec_sum("signups", "Sign-ups", "number", "bigint",
              caveats="install attribution and app logs may both count a sign-up"),
    _exec_sum("conversions", "Conversions", "number", "double"),
    _exec_sum("revenue", "Revenue", "currency", "double"),
    _exec_ratio("roas", "Return on Ad Spend", "ratio", "revenue", "spend"),
    _exec_ratio("ctr", "Click-through Rate", "percent", "clicks", "impressions", 100.0),
    _exec_ratio("install_rate", "Install Rate", "percent", "installs", "clicks", 100.0),
    Metric("sessions", "Sessions", "web_sessions", "number",
           lambda w: _sum("sessions", w, "bigint"), WEB_DIMS, dtype="bigint"),
    Metric("users", "Users", "web_sessions", "number",
           lambda w: _sum("total_users", w, "bigint"), WEB_DIMS, dtype="bigint"),
    Metric("bounce_rate", "Bounce Rate", "web_sessions", "percent",
           lambda w: _mean("bounce_rate", w), WEB_DIMS, caveats="unweighted mean of row rates"),
    Metric("organic_clicks", "Organic Clicks", "search_totals", "number",
           lambda w: _sum("clicks", w, "bigint"), SEARCH_DIMS, dtype="bigint"),
    Metric("avg_position", "Average Position", "search_totals", "decimal",
           lambda w: _mean("position", w), SEARCH_DIMS, caveats="unweighted mean of row positions"),
]}


class MetricError(ValueError):
    """Unknown metric, a dimension the metric does not allow, or mixed views."""


DateRange = tuple[dt.date | str, dt.date | str]


def _date(v) -> Column:
    return F.lit(v if isinstance(v, dt.date) else dt.date.fromisoformat(v))


def in_range(column: str | Column, rng: DateRange | None) -> Column:
    """Inclusive date range test on a date column or expression (always true without a range)."""
    if rng is None:
        return F.lit(True)
    c = F.col(column) if isinstance(column, str) else column
    return c.between(_date(rng[0]), _date(rng[1]))


def in_months(rows: DataFrame, *ranges: DateRange | None) -> DataFrame:
    """Rows of the months that the ranges touch, if the table is kept by month: the scan skips all other folders."""
    if "month" not in rows.columns or None in ranges:
        return rows
    touched = [F.col("month").between(str(start)[:7], str(end)[:7]) for start, end in ranges]
    return rows.filter(reduce(lambda a, b: a | b, touched))


def resolve(metrics: Sequence[str], dims: Sequence[str],
            registry: Mapping[str, Metric] = METRICS, strict: bool = True) -> list[Metric]:
    """The registry entries of ``metrics``, checked for names, one view and allowed dims.

    With ``strict=False`` a request mixing views keeps only the metrics of the
    channel fact (or of the first metric's view) instead of raising.
    """
    unknown = [m for m in metrics if m not in registry]
    if unknown:
        raise MetricError(f"unknown metrics: {unknown}")
    chosen = [registry[m] for m in metrics]
    views = {m.view for m in chosen}
    if len(views) > 1:
        if strict:
            raise MetricError(f"metrics come from different views: {sorted(views)}")
        keep = "exec_daily" if "exec_daily" in views else chosen[0].view
        chosen = [m for m in chosen if m.view == keep]
    for m in chosen:
        bad = [d for d in dims if d not in m.dims_allowed]
        if bad:
            raise MetricError(f"metric {m.name} does not allow dimensions {bad}")
    return chosen


def filter_condition(filters: Mapping[str, object] | None) -> Column:
    cond = F.lit(True)
    for column, value in (filters or {}).items():
        if isinstance(value, (list, tuple, set)):
            cond = cond & F.col(column).isin([F.lit(v) for v in value])
        else:
            cond = cond & (F.col(column) == F.lit(value))
    return cond


def metric_query(view: DataFrame, metrics: Sequence[str], dims: Sequence[str] = ("channel",),
                 date_range: DateRange | None = None, filters: Mapping[str, object] | None = None,
                 registry: Mapping[str, Metric] = METRICS, strict: bool = True) -> DataFrame:
    """Metrics by dims over an inclusive date range with equality / IN filters."""
    chosen = resolve(metrics, dims, registry, strict)
    rows = in_months(view, date_range).filter(in_range("date_day", date_range) & filter_condition(filters))
    out = rows.groupBy(*dims).agg(*[m.expr().alias(m.name) for m in chosen])
    return out.orderBy(*[F.col(d).asc_nulls_last() for d in dims]) if dims else out


def metric_period_comparison(view: DataFrame, metrics: Sequence[str],
                             current: DateRange, previous: DateRange,
                             dims: Sequence[str] = ("channel",),
                             registry: Mapping[str, Metric] = METRICS) -> DataFrame:
    """Metrics for two periods side by side with percent change, in one scan."""
    chosen = resolve(metrics, dims, registry)
    is_cur, is_prev = in_range("date_day", current), in_range("date_day", previous)
    rows = in_months(view, current, previous).filter(is_cur | is_prev)
    aggs = []
    for m in chosen:
        aggs += [m.expr(is_cur).alias(f"{m.name}_current"),
                 m.expr(is_prev).alias(f"{m.name}_previous")]
    out = rows.groupBy(*dims).agg(*aggs)
    cols = list(dims)
    for m in chosen:
        cur, prev = F.col(f"{m.name}_current"), F.col(f"{m.name}_previous")
        cols += [cur.cast("double").alias(f"{m.name}_current"),
                 prev.cast("double").alias(f"{m.name}_previous"),
                 pct_change(cur, prev).alias(f"{m.name}_delta_pct")]
    return out.select(*cols)


def metric_daily_trend(view: DataFrame, metrics: Sequence[str], date_range: DateRange,
                       dims: Sequence[str] = ("channel",),
                       registry: Mapping[str, Metric] = METRICS) -> DataFrame:
    """Daily series of metrics per dims value; days without rows are absent."""
    return metric_query(view, metrics, ["date_day", *dims], date_range, None, registry)


COMPARISONS = {"wow": 7, "mom": 30, "yoy": 365}
PRESET_DAYS = (7, 14, 30, 60, 90, 180, 365)


def comparison_period(current: DateRange, mode: str = "previous") -> tuple[dt.date, dt.date] | None:
    """The range compared with ``current``: the previous equal-length period, the same
    range shifted by 7 (wow), 30 (mom) or 365 (yoy) days, or None."""
    if mode == "none":
        return None
    if mode == "previous":
        return previous_period(current)
    if mode not in COMPARISONS:
        raise ValueError(f"mode must be previous, none or one of {sorted(COMPARISONS)}")
    start, end = (v if isinstance(v, dt.date) else dt.date.fromisoformat(v) for v in current)
    shift = dt.timedelta(days=COMPARISONS[mode])
    return start - shift, end - shift


def preset_range(days: int, today: dt.date) -> tuple[dt.date, dt.date]:
    """'Last N days' ending today: N + 1 calendar dates, as the dashboards count them."""
    return today - dt.timedelta(days=days), today


def search_totals_view(search: DataFrame) -> DataFrame:
    """The view of the organic search metrics: the daily totals rows of the landed extract."""
    return search.filter(F.col("dataset") == "daily_totals")


def previous_period(current: DateRange) -> tuple[dt.date, dt.date]:
    """The same number of days ending the day before the current range."""
    start = current[0] if isinstance(current[0], dt.date) else dt.date.fromisoformat(current[0])
    end = current[1] if isinstance(current[1], dt.date) else dt.date.fromisoformat(current[1])
    days = (end - start).days + 1
    return start - dt.timedelta(days=days), start - dt.timedelta(days=1)
