"""Tables by month, required columns of every file, exact quantiles, order-free clusters and event counts."""

import contextlib
import datetime as dt
import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import applogs, publish, web
from tidemark.sources.months import months_held, read_months, replace_months, revise_months, upsert_months
from tidemark.sources.tables import read_table

SCHEMA = "day date, k int, v double"


def _files(folder):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names}


def test_upserts_write_only_the_months_that_change(spark, workdir):
    rows = lambda text: spark.createDataFrame([tuple(r) for r in text], "d string, k int, v double").select(F.to_date("d").alias("day"), "k", "v")
    table = f"{workdir}/table"
    replace_months(rows([("2024-01-05", 1, 1.0), ("2024-02-05", 1, 2.0), ("2024-03-05", 1, 3.0), (None, 1, 4.0)]), table, "day")
    before, batch = _files(table), rows([("2024-02-05", 1, 20.0), ("2024-02-06", 2, 5.0), ("2024-03-05", 1, 3.0)])
    assert upsert_months(batch, table, ["day", "k"], "day") == ["2024-02"]
    after = _files(table)
    assert all(after[name] == time for name, time in before.items())
    assert not [name for name in after.keys() - before.keys() if "month=" in name and "month=2024-02" not in name]
    assert sorted((str(r.day), r.k, r.v) for r in read_months(spark, table).collect()) == [
        ("2024-01-05", 1, 1.0), ("2024-02-05", 1, 20.0), ("2024-02-06", 2, 5.0), ("2024-03-05", 1, 3.0), ("None", 1, 4.0)]
    assert upsert_months(batch, table, ["day", "k"], "day") == [] and _files(table) == after
    assert read_months(spark, table, ["2024-01"]).count() == 1
    assert set(months_held(spark, table)) == {"2024-01", "2024-02", "2024-03", "undated"}


def test_published_facts_are_read_by_month(spark, sf0001, workdir):
    publish.publish_warehouse(spark, sf0001, f"{workdir}/warehouse")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.metric_query(spark, f"{workdir}/warehouse", date_range=("2024-03-05", "2024-04-10")).explain("formatted")
    filters = [line for line in out.getvalue().splitlines() if "PartitionFilters" in line]
    assert filters and all("2024-03" in line and "2024-04" in line for line in filters)
    assert "month" not in jobs.exec_daily_fact(spark, f"{workdir}/warehouse").columns


def test_a_column_missing_in_one_file_stops_the_load(spark, sf0001, workdir):
    for name in applogs.REQUIRED_COLUMNS:
        read_table(spark, sf0001, name).coalesce(1).write.parquet(f"{workdir}/{name}.parquet")
    read = lambda: {name: read_table(spark, workdir, name) for name in applogs.REQUIRED_COLUMNS}
    applogs.require_columns(read())
    read_table(spark, sf0001, "app_users").limit(3).drop("created_date").write.mode("append").parquet(f"{workdir}/app_users.parquet")
    with pytest.raises(applogs.MissingColumnsError, match="created_date"):
        applogs.require_columns(read())


def _cost(points, owner):
    return sum(((points[owner == i] - points[owner == i].mean(0)) ** 2).sum() for i in np.unique(owner))


def test_event_engagement_counts_users_once(spark):
    """Events made up for the test."""
    rows = [("2024-01-01 08:00:00", 1, "view"), ("2024-01-01 09:00:00", 1, "view"), ("2024-01-02 09:00:00", 1, "view"), ("2024-01-01 10:00:00", 2, "click"),
            ("2024-01-01 10:00:00", None, "click"), (None, 3, "view"), ("2024-01-01 10:00:00", 3, None), ("2023-12-31 23:59:59", 1, "view")]
    events = spark.createDataFrame(rows, "t string, user_id long, event_type string").withColumn("ts", F.to_timestamp("t"))
    found = {(r.event_type, r.date and str(r.date)): tuple(r)[2:] for r in web.event_engagement(events).collect()}
    assert found == {("view", "2024-01-01"): (2, 1, 1, 2.0), ("view", "2024-01-02"): (1, 1, 1, 1.0), ("click", "2024-01-01"): (2, 1, 1, 2.0),
                     ("view", None): (3, 1, 2, 3.0), ("click", None): (2, 1, 1, 2.0), (None, "2024-01-01"): (4, 2, 1, 2.0),
                     (None, "2024-01-02"): (1, 1, 1, 1.0), (None, None): (5, 2, 2, 2.5)}
    assert web.event_engagement(events.limit(0)).count() == 0


def test_a_revision_reports_every_month_and_repeats_without_change(spark, workdir):
    day = lambda month, d=1: dt.date(2024, month, d)
    schema, root = "k int, day date, v int", f"{workdir}/t"
    replace_months(spark.createDataFrame([(1, day(1), 1), (2, day(2), 1), (3, day(2), 1)], schema), root, "day")
    batch = spark.createDataFrame([(2, day(2), 1), (3, day(2), 5), (4, day(3), None), (5, None, 1)], schema)
    first = {r.month: tuple(r)[1:] for r in revise_months(batch, root, ["k", "day"], "day").collect()}
    assert first == {day(1): (1, 1, 0, 0, 0, False), day(2): (2, 2, 0, 1, 1, True), day(3): (0, 1, 1, 0, 0, True), None: (0, 1, 1, 0, 0, True)}
    held = months_held(spark, root)
    again = revise_months(batch, root, ["k", "day"], "day").collect()
    assert not any(r.changed for r in again) and months_held(spark, root) == held and held["2024-01"] == 1
    assert sorted(r.v or 0 for r in read_months(spark, root).collect()) == [0, 1, 1, 1, 5]
