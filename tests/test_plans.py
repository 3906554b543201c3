"""Every job plans as native Spark operators: no Python row functions, no cross joins."""

import contextlib
import inspect
import io

import pytest

from tidemark import jobs

NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == jobs.__name__ and not n.startswith("_"))
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                    "PythonUDF")
CROSS_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", NAMES)
def test_plan_is_native(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert not [op for op in PYTHON_OPERATORS if op in plan], name
    assert not [op for op in CROSS_OPERATORS if op in plan], name
