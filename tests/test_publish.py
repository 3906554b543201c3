"""A published warehouse answers every job exactly as the raw tables do."""

import contextlib
import io

import pytest

from tidemark import jobs
from tidemark.plans.context import PublishedWarehouse, Warehouse
from tidemark.plans.metrics import metric_query
from tidemark.plans.publish import publish_warehouse
from tidemark.plans.sql import registered_sql
from tests.oracle import _norm


@pytest.fixture(scope="module")
def published(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    counts = {r.table_name: r.row_count for r in publish_warehouse(spark, sf0001, root).collect()}
    assert counts["exec_daily_fact"] > 0
    return root


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_open_detects_published(spark, published, sf0001):
    assert isinstance(Warehouse.open(spark, published), PublishedWarehouse)
    assert not isinstance(Warehouse.open(spark, sf0001), PublishedWarehouse)


@pytest.mark.parametrize("name", registered_sql())
def test_published_matches_raw(spark, published, sf0001, name):
    a = getattr(jobs, name)(spark, sf0001)
    b = getattr(jobs, name)(spark, published).select(*a.columns)
    ra, rb = _rows(a), _rows(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(u)), (name, x, y)
            else:
                assert u == v, (name, x, y)


def test_date_filter_reaches_the_scan(spark, published):
    fact = Warehouse.open(spark, published).exec_daily
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        metric_query(fact, ["spend"], ["channel"], ("2024-10-01", "2024-12-31")).explain("formatted")
    pushed = [line for line in out.getvalue().splitlines() if line.startswith("PushedFilters")]
    assert pushed and "date_day" in pushed[0]
