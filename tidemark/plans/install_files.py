"""Install attribution reports as delivered: whole CSV texts, each with its own header line.

Event columns come and go from report to report, so a line's numbers travel as a map until the
typed table is written with one column for each measure.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import appsflyer_column_name
from tidemark.operators.keys import upsert_by_key
from tidemark.plans.landing import INSTALL_FILL, INSTALL_KEY
from tidemark.sources import store

TEXT_FIELDS = ["country", "agency", "media_source", "campaign"]
DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
LINES = ("platform string, app_id string, pulled_at timestamp, line long, date date, "
         + ", ".join(f"{c} string" for c in TEXT_FIELDS) + ", measures map<string,double>")


def number(text: str | None) -> float | None:
    """The number that a field holds, None for words, gaps and non-finite values."""
    try:
        value = float(text) if text and "_" not in text else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def calendar_day(text: str) -> dt.date | None:
    """The date of yyyy-MM-dd text, None for anything else."""
    try:
        return dt.date.fromisoformat(text) if DAY.fullmatch(text) else None
    except ValueError:
        return None


def report_lines(body: str | None):
    """(line, date, text fields, measures) of each line of a report that has a proper date."""
    rows = csv.reader(io.StringIO((body or "").removeprefix("\ufeff"), newline=""))
    names = [appsflyer_column_name(header.strip()) for header in next(rows, [])]
    for line, fields in enumerate(rows if "date" in names else ()):
        row = {name: value for name, value in zip(names, fields) if value not in ("", "N/A")}
        day = calendar_day(row.pop("date", ""))
        if day:
            texts = [row.pop(name, INSTALL_FILL[name]) for name in TEXT_FIELDS]
            yield line, day, texts, [(name, x) for name, value in row.items() if (x := number(value)) is not None]


def read_report_lines(reports: DataFrame) -> DataFrame:
    """Every dated line of the delivered reports with its numbers as a map."""
    def read(batches):
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            rows, of = [], []
            for i, body in enumerate(batch.column("body").to_pylist()):
                found = [(line, day, *texts, measures) for line, day, texts, measures in report_lines(body)]
                rows += found
                of += [i] * len(found)
            line, day, *texts, measures = zip(*rows) if rows else ((),) * (3 + len(TEXT_FIELDS))
            known = [batch.column(c).take(pa.array(of, pa.int64())) for c in ("platform", "app_id", "pulled_at")]
            yield pa.RecordBatch.from_arrays(
                [*known, pa.array(line, pa.int64()), pa.array(day, pa.date32()), *[pa.array(t, pa.string()) for t in texts],
                 pa.array(measures, pa.map_(pa.string(), pa.float64()))],
                names=["platform", "app_id", "pulled_at", "line", "date", *TEXT_FIELDS, "measures"])

    return reports.select("platform", "app_id", F.col("pulled_at").cast("timestamp").alias("pulled_at"), "body").mapInArrow(read, LINES)


def typed_reports(reports: DataFrame) -> DataFrame:
    """The newest line of each key, with one column of numbers for each measure that occurs."""
    newest = read_report_lines(reports).groupBy(*INSTALL_KEY).agg(
        F.max_by(F.struct("agency", "measures"), F.struct("pulled_at", "line")).alias("row"))
    newest = newest.select(*INSTALL_KEY, "row.agency", "row.measures")
    names = newest.select(F.explode(F.map_keys("measures")).alias("name")).distinct().orderBy("name").collect()
    return newest.select(*INSTALL_KEY, "agency", *[F.col("measures")[r.name].alias(r.name) for r in names])


def load_install_report_files(reports: DataFrame, table_root: str) -> DataFrame:
    """Upsert delivered reports into the typed table under ``table_root``; returns the table.

    New measures add columns, which stay NULL in older rows. A key that is delivered again has its
    whole row replaced.
    """
    spark, batch = reports.sparkSession, typed_reports(reports)
    stored = store.read_current(spark, table_root)
    if stored is not None:
        def widened(df: DataFrame, other: DataFrame) -> DataFrame:
            return df.withColumns({c: F.lit(None).cast("double") for c in other.columns if c not in df.columns})
        batch = upsert_by_key(widened(stored, batch), widened(batch, stored), INSTALL_KEY)
    return spark.read.parquet(store.write_version(batch, table_root))


def measures_as_rows(table: DataFrame) -> DataFrame:
    """One row for each number of the typed table."""
    known = ["date", "country", "platform", "app_id", "agency", "media_source", "campaign"]
    measures = [F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in table.columns if c not in known]
    if not measures:
        return table.select(*known, F.lit("").alias("measure"), F.lit(0.0).alias("value")).limit(0)
    return table.select(*known, F.inline(F.array(*measures))).where("value is not null")
