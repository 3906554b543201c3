"""Loads from deliveries that are incomplete, corrected or partly missing.

Every test writes its own small files; their rows are made up.
"""

import os
import shutil

import pytest

from tidemark import jobs
from tidemark.plans import applogs, etl
from tidemark.plans.context import Warehouse
from tidemark.sources import store
from tidemark.sources.tables import EXTRACTS, SCHEMAS, RawTables


@pytest.fixture()
def folder(sf0001, workdir):
    """A copy of the raw tables that a test may change."""
    path = os.path.join(workdir, "raw")
    os.makedirs(path)
    for name in SCHEMAS:
        source = os.path.join(sf0001, f"{name}.parquet")
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, os.path.join(path, f"{name}.parquet"))
    return path


def without(folder, name):
    """The folder's tables but for one, as links."""
    path = f"{folder}-without-{name}"
    os.makedirs(path)
    for other in SCHEMAS:
        if other != name:
            os.symlink(os.path.join(folder, f"{other}.parquet"), os.path.join(path, f"{other}.parquet"))
    return path


def test_a_column_missing_in_the_files_stops_the_run(spark, folder, workdir):
    root = without(folder, "app_users")
    users = spark.read.parquet(f"{folder}/app_users.parquet").drop("created_date")
    users.write.parquet(f"{root}/app_users.parquet")
    with pytest.raises(applogs.MissingColumnsError, match="app_users.created_date"):
        jobs.validate_app_exports(spark, root)
    with pytest.raises(applogs.MissingColumnsError):
        etl.run_app_log_etl(spark, RawTables(spark, root), f"{workdir}/out", dry_run=False)
    assert store.list_versions(spark, f"{workdir}/out") == []


@pytest.mark.parametrize("broken", [False, True])
def test_users_load_without_countries_if_lookups_fail(spark, folder, workdir, broken):
    root = without(folder, "ip_lookups")
    if broken:
        with open(f"{root}/ip_lookups.parquet", "wb") as f:
            f.write(b"PAR1 deliberately corrupted for this test PAR1")
    counts = {r.table_name: r.row_count for r in
              etl.run_app_log_etl(spark, RawTables(spark, root), f"{workdir}/out", dry_run=False).collect()}
    users = etl.read_published(spark, f"{workdir}/out", "dim_user")
    assert counts["dim_user"] == users.count() > 0
    assert users.where("registration_country_code is not null").count() == 0


def test_one_missing_extract_leaves_the_other_loads_alone(spark, folder):
    root = without(folder, "posts")
    rows = {r.table_name: r.rows_after for r in etl.run_platform_loads(spark, RawTables(spark, root, EXTRACTS)).collect()}
    assert rows.pop("posts") is None
    assert len(rows) == 5 and all(n is not None for n in rows.values())


def activity(spark, *rows):
    return spark.createDataFrame(rows, SCHEMAS["app_activity"])


def test_a_reloaded_file_replaces_all_its_rows_even_if_none_survives(spark, workdir):
    path = f"{workdir}/activity"
    good = ("u1", "2024-01-01 10:00:00", "LAUNCH_SERVER", None, "a.csv", 2)
    other = ("u2", "2024-01-01 10:00:00", "LAUNCH_SERVER", None, "b.csv", 2)
    etl.load_activity_files(activity(spark, good, other), path)
    etl.load_activity_files(activity(spark, ("", "junk", None, None, "a.csv", 2)), path)
    assert [r.source_file_name for r in store.read_file_loads(spark, path).collect()] == ["b.csv"]


def test_a_corrected_file_leaves_the_quarantine(spark, workdir):
    ledger, quarantine = f"{workdir}/ledger", f"{workdir}/quarantine"
    moves = lambda points: spark.createDataFrame([("u1", "2024-01-01 10:00:00", "TOP_UP", points, "m.csv", 2),
                                                  ("u1", "2024-01-02 10:00:00", "TOP_UP", "0", "n.csv", 2)], SCHEMAS["point_moves"])
    none = [spark.createDataFrame([], SCHEMAS[n]) for n in ("app_payments", "bonus_redeems")]
    etl.load_ledger_files(none[0], moves("n/a"), none[1], ledger, quarantine)
    etl.load_ledger_files(none[0], moves("50"), none[1], ledger, quarantine)
    assert [r.points_delta for r in store.read_file_loads(spark, ledger).collect()] == [50]
    assert [r.source_file for r in store.read_file_loads(spark, quarantine, "source_file").collect()] == ["n.csv"]


@pytest.mark.parametrize("many", [False, True])
def test_the_stream_reads_a_table_of_one_file_or_many(spark, folder, many):
    root = without(folder, "app_activity") if many else folder
    if many:
        spark.read.parquet(f"{folder}/app_activity.parquet").repartition(5).write.parquet(f"{root}/app_activity.parquet")
    streamed = jobs.activity_stream_daily_counts(spark, root)
    batch = Warehouse(spark, root).user_daily_activity.select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == batch.exceptAll(streamed).count() == 0


def test_reports_take_other_years(spark, sf0001):
    assert jobs.package_mix(spark, sf0001).count() > 0
    assert jobs.package_mix(spark, sf0001, date_range=("2019-01-01", "2019-12-31")).count() == 0
