"""Parsers, guarded arithmetic, labels and intent rules on small hand-made rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions.intent import intent_of
from tidemark.functions.labels import channel_label
from tidemark.functions.parse import (package_code, parse_amount_sgd, parse_double, parse_int,
                                      parse_ts)
from tidemark.functions.ratios import pct_change, safe_div


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_ts(spark):
    got = _one_col(spark, ["2024-03-01 10:20:30", " 2024-03-01 10:20:30  ", "2024-03-01",
                           "N/A", "31/02/2024 10:00", "", None, "2024-02-30 10:00:00"], parse_ts)
    assert got[:3] == [dt.datetime(2024, 3, 1, 10, 20, 30), dt.datetime(2024, 3, 1, 10, 20, 30),
                       dt.datetime(2024, 3, 1)]
    assert got[3:] == [None] * 5


def test_parse_int_truncates_and_rejects_text(spark):
    got = _one_col(spark, ["7200", "7200.0", " 15.9 ", "-15.9", "n/a", "", None, "1,000",
                           "1e3", ".5", "+3", "99999999999999999999999"], parse_int)
    assert got == [7200, 7200, 15, -15, None, None, None, None, None, 0, 3, None]


def test_parse_double(spark):
    got = _one_col(spark, ["0.3935", "(not set)", "", "12", None], parse_double)
    assert got == [0.3935, None, None, 12.0, None]


def test_parse_amount_sgd(spark):
    got = _one_col(spark, ["SGD50.00", "54.5", "sgd 75.00", "SGD1,000.00", "abc", "", None,
                           " SGD 0 "], parse_amount_sgd)
    assert got == [Decimal("50.00"), Decimal("54.50"), Decimal("75.00"), None, None, None, None,
                   Decimal("0.00")]


def test_package_code(spark):
    amounts = ["500.00", "499.995", "200.00", "100.01", "50.00", "49.00", "55.00", "55.01",
               "0.00", "12.50", "13.50", "1000.00"]
    got = _one_col(spark, amounts, lambda c: package_code(c.cast("decimal(12,2)")))
    assert got == ["SGD500", "SGD500", "SGD200", "SGD100", "SGD50", "SGD50", "SGD50", "SGD55",
                   None, "SGD12", "SGD14", "SGD1000"]


def test_channel_label(spark):
    got = _one_col(spark, ["google_ads", "Meta Ads", "appsflyer_paid", "some_new", "", None],
                   channel_label)
    assert got == ["Google Ads", "Meta Ads", "App Paid", "Some New", "Unknown", "Unknown"]


def test_safe_div_and_pct_change(spark):
    df = spark.createDataFrame([(10.0, 4.0), (5.0, 0.0), (3.0, None)], "a double, b double")
    rows = df.select(safe_div("a", "b").alias("d"), pct_change("a", "b").alias("p")).collect()
    assert [r.d for r in rows] == [2.5, 0.0, 0.0]
    assert [r.p for r in rows] == [150.0, None, None]


def test_intent_rules(spark):
    cases = {
        "buy vps singapore": "Transactional",
        "how to install docker": "Transactional",
        "best cloud server": "Commercial Investigation",
        "aws vs azure": "Commercial Investigation",
        "what is a vps": "Informational",
        "cloud server tutorial": "Informational",
        "acmecloud login": "Navigational",
        "acmecloud": "Navigational",
        "vps near me": "Local",
        "data center in jakarta city": "Local",
        "cloud server singapore": "Informational",
        "  VPS  Singapore ": "Informational",
        "máy chủ ảo giá rẻ": "Informational",
        "ＶＰＳ": "Navigational",
        "shopping cart": "Transactional",
        "shopping": "Navigational",
    }
    got = _one_col(spark, list(cases), intent_of)
    assert dict(zip(cases, got)) == cases


def test_parsers_against_python_on_random_text(spark):
    import random
    import re
    from decimal import Decimal, InvalidOperation

    # Random text made up for the test: digits, signs, dots, commas, letters, spaces.
    rng = random.Random(7)
    alphabet = "0123456789+-.,eE SGDsgd"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(400)]
    values += ["12", "-7.9", " 3. ", ".25", "SGD12.345", "sgd 1,000", "--1", "1e5"]
    decimal_text = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")

    def py_int(v):
        t = v.strip(" ")
        if not decimal_text.fullmatch(t):
            return None
        return int(Decimal(t))

    def py_amount(v):
        t = v.strip(" ").upper().replace("SGD", "").strip(" ")
        if not decimal_text.fullmatch(t):
            return None
        try:
            return Decimal(t).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        except InvalidOperation:
            return None

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", parse_int("v").alias("i"), parse_amount_sgd("v").alias("a")).collect()
    for r in got:
        assert r.i == py_int(r.v), r.v
        assert r.a == py_amount(r.v), r.v


def test_capped_and_absolute_base_change(spark):
    from tidemark.functions.ratios import capped, pct_change_abs_base
    df = spark.createDataFrame([(5000.0, 100.0), (-50.0, -100.0), (10.0, 0.0)], "c double, p double")
    rows = df.select(capped(pct_change("c", "p")).alias("k"),
                     pct_change_abs_base("c", "p").alias("a")).collect()
    assert [r.k for r in rows] == [999.0, -50.0, None]
    assert [r.a for r in rows] == [4900.0, 50.0, None]
