"""Guarded arithmetic used by every KPI: division, percent change, capping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.parse import col


def safe_div(num, den, default=0.0) -> Column:
    """num / den as double; ``default`` when den is 0 or NULL."""
    n, d = col(num).cast("double"), col(den).cast("double")
    out = F.when(d.isNotNull() & (d != 0), n / d)
    return out if default is None else F.coalesce(out, F.lit(default).cast("double"))


def pct(num, den, default=0.0) -> Column:
    """100 * num / den, ``default`` on a zero divisor."""
    n, d = col(num).cast("double"), col(den).cast("double")
    out = F.when(d.isNotNull() & (d != 0), F.lit(100.0) * n / d)
    return out if default is None else F.coalesce(out, F.lit(default).cast("double"))


def pct_change(current, previous) -> Column:
    """Signed percent change; NULL when previous is 0 or NULL."""
    c, p = col(current).cast("double"), col(previous).cast("double")
    return F.when(p.isNotNull() & (p != 0), F.lit(100.0) * (c - p) / p)


def pct_change_abs_base(current, previous) -> Column:
    """Percent change over |previous|; NULL when previous is 0."""
    c, p = col(current).cast("double"), col(previous).cast("double")
    return F.when(p.isNotNull() & (p != 0), F.lit(100.0) * (c - p) / F.abs(p))


def capped(x, cap: float = 999.0) -> Column:
    """Clamp to [-cap, cap]; NULL stays NULL (least/greatest alone would skip it)."""
    c = col(x)
    return F.when(c.isNotNull(), F.greatest(F.least(c, F.lit(cap)), F.lit(-cap)))


def round1(x) -> Column:
    """Round half away from zero to one decimal, as SQL ROUND does."""
    return F.round(col(x).cast("double"), 1)
