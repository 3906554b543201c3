"""Tables kept by calendar month: a load writes the months that it changes and leaves all others alone.

A load is a folder ``load=N`` with one folder for each month in it. Its marker, written last, lists every
month of the table with the load that holds its rows now. Readers follow the newest marker, so they see a
load wholly or not at all, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.keys import upsert_by_key
from tidemark.operators.lineage import reuse
from tidemark.sources import store

MONTH = "month"
#: Month of rows without a date.
UNDATED = "undated"
MARKER = "_MONTHS_"


def month_of(date_col: str):
    return F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit(UNDATED))


def months_held(spark: SparkSession, table_root: str) -> dict[str, int]:
    """Every month of the table with the load that holds its rows."""
    markers = [name for name in store.list_files(spark, table_root, MARKER) if name[len(MARKER):].isdigit()]
    return json.loads(store.read_text(spark, f"{table_root.rstrip('/')}/{max(markers)}")) if markers else {}


def read_months(spark: SparkSession, table_root: str, months: Collection[str] | None = None) -> DataFrame | None:
    """Current rows with their ``month``, only from the folders of the given months; None if there are none."""
    root = table_root.rstrip("/")
    paths = [f"{root}/load={load}/{MONTH}={month}" for month, load in sorted(months_held(spark, root).items())
             if months is None or month in months]
    return spark.read.option("basePath", root).parquet(*paths).drop("load") if paths else None


def _write(rows: DataFrame, table_root: str, held: dict[str, int]) -> None:
    """``rows`` as the next load; ``held`` are the months that stay as they are."""
    spark, root = rows.sparkSession, table_root.rstrip("/")
    load = 1 + max((int(name.split("=")[1]) for name in store.list_folders(spark, root, "load=")), default=0)
    # Large months are split over several tasks, small ones share one.
    even = spark.sql(f"SELECT /*+ REBALANCE({MONTH}) */ * FROM {{rows}}", rows=rows)
    even.write.mode("errorifexists").partitionBy(MONTH).parquet(f"{root}/load={load}")
    written = [name.split("=", 1)[1] for name in store.list_folders(spark, f"{root}/load={load}", f"{MONTH}=")]
    store.write_text(spark, f"{root}/{MARKER}{load:09d}", json.dumps(held | dict.fromkeys(written, load)))


def replace_months(rows: DataFrame, table_root: str, date_col: str) -> None:
    """The table holds ``rows`` and nothing else from now on."""
    _write(rows.withColumn(MONTH, month_of(date_col)), table_root, {})


def upsert_months(batch: DataFrame, table_root: str, keys: Sequence[str], date_col: str) -> list[str]:
    """Put the rows of ``batch`` in place of stored rows with their keys; returns the months that changed.

    A key must belong to one date. Months in which every row of the batch is stored already aren't
    written, so the same batch changes nothing the second time.
    """
    spark = batch.sparkSession
    batch = reuse(batch.withColumn(MONTH, month_of(date_col)))
    in_batch = [row[0] for row in batch.select(MONTH).distinct().collect()]
    stored = read_months(spark, table_root, in_batch)
    changed, merged = in_batch, batch
    if stored is not None:
        stored = stored.select(*batch.columns)
        changed = [row[0] for row in batch.exceptAll(stored).select(MONTH).distinct().collect()]
        touched = F.col(MONTH).isin(changed)
        merged = upsert_by_key(stored.filter(touched), batch.filter(touched), list(keys))
    if changed:
        _write(merged, table_root, months_held(spark, table_root))
    batch.unpersist()
    return sorted(changed)


def revise_months(batch: DataFrame, table_root: str, keys: Sequence[str], date_col: str) -> DataFrame:
    """Like ``upsert_months``, but returns what happened to every month of the table.

    (month, rows_before, rows_after, rows_new, rows_revised, rows_same, changed); ``month`` is its first day,
    NULL for rows without a date. A row of the batch is new if its key wasn't stored, revised if any column
    differs. ``batch`` has each key once.
    """
    spark, root = batch.sparkSession, table_root.rstrip("/")
    count = lambda rows: {} if rows is None else dict(rows.groupBy(MONTH).count().collect())
    batch = reuse(batch.withColumn(MONTH, month_of(date_col)))
    before = count(read_months(spark, root))
    in_batch = [row[0] for row in batch.select(MONTH).distinct().collect()]
    stored = read_months(spark, root, in_batch)
    stored = batch.limit(0) if stored is None else stored.select(*batch.columns)
    old = stored.select(*[F.col(k).alias(f"stored_{i}") for i, k in enumerate(keys)], F.struct(*batch.columns).alias("stored"))
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"stored_{i}")) for i, k in enumerate(keys)])
    news = (F.when(F.col("stored").isNull(), "new").when(F.struct(*batch.columns).eqNullSafe(F.col("stored")), "same").otherwise("revised"))
    found = {(r[0], r[1]): r[2] for r in batch.join(old, same_key, "left").groupBy(MONTH, news.alias("news")).count().collect()}
    changed = sorted({month for month, kind in found if kind != "same"})
    if changed:
        touched = F.col(MONTH).isin(changed)
        _write(upsert_by_key(stored.filter(touched), batch.filter(touched), list(keys)), root, months_held(spark, root))
    after = count(read_months(spark, root))
    batch.unpersist()
    rows = [(None if month == UNDATED else dt.date.fromisoformat(f"{month}-01"), before.get(month, 0), after.get(month, 0),
             *[found.get((month, kind), 0) for kind in ("new", "revised", "same")], month in changed) for month in sorted(before | after)]
    return spark.createDataFrame(rows, "month date, rows_before bigint, rows_after bigint, rows_new bigint, rows_revised bigint, "
                                       "rows_same bigint, changed boolean")
