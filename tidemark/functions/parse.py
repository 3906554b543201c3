"""Parsing of raw export text into typed values.

All parsers are native Spark expressions (no Python UDFs), return NULL for
text they cannot read, and never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")
POINTS_PER_SGD = 144


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trimmed text, or NULL when the text is NULL or empty after trimming."""
    t = F.trim(col(c))
    return F.when(t != "", t)


def is_blank(c) -> Column:
    return blank_to_null(c).isNull()


def parse_ts(c) -> Column:
    """Timestamp from trimmed 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' text (UTC)."""
    t = F.trim(col(c))
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt)) for fmt in TIMESTAMP_FORMATS])


def parse_decimal(c, precision: int = 38, scale: int = 18) -> Column:
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def parse_int(c) -> Column:
    """Integer from trimmed decimal text, truncated toward zero."""
    return parse_decimal(c).try_cast("bigint")


def parse_double(c) -> Column:
    """Double from trimmed decimal text, also with an exponent; '(not set)', '', words give NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL_TEXT[:-1] + r"([eE][+-]?[0-9]+)?$"), t.try_cast("double"))


def parse_amount_sgd(c) -> Column:
    """Cash amount: trim, upper-case, drop 'SGD', trim, read as decimal(12,2)."""
    t = F.trim(F.regexp_replace(F.upper(F.trim(col(c))), "SGD", ""))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(12,2)"))


def package_code(amount) -> Column:
    """Points package of a cash amount: SGD500/200/100/50 or 'SGD<rounded>'."""
    a = col(amount)
    near = lambda v: F.abs(a - F.lit(v)) <= F.lit(0.01)
    return (F.when(a.isNull() | (a == 0), F.lit(None).cast("string"))
            .when(near(500), "SGD500")
            .when(near(200), "SGD200")
            .when(near(100), "SGD100")
            .when(near(50) | a.between(49, 55), "SGD50")
            .otherwise(F.concat(F.lit("SGD"), F.bround(a, 0).cast("bigint").cast("string"))))


def date_from(c, fmt: str) -> Column:
    """Calendar date of text in one fixed pattern; NULL when it does not parse."""
    return F.to_date(F.try_to_timestamp(col(c), F.lit(fmt)))


def iso_utc_date(c) -> Column:
    """UTC calendar date of ISO text like 2024-08-09T11:19:46.000Z."""
    t = F.trim(col(c))
    ts = F.coalesce(F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
                    F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
                    F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS")),
                    F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    return F.to_date(ts)


def parse_any_date(c) -> Column:
    """Date from 'yyyyMMdd', ISO 'yyyy-MM-dd...' text or a date/timestamp value."""
    t = F.trim(col(c).cast("string"))
    return F.coalesce(F.to_date(F.try_to_timestamp(t, F.lit("yyyyMMdd"))),
                      F.to_date(F.try_to_timestamp(F.substring(t, 1, 10), F.lit("yyyy-MM-dd"))))
