"""Every job that has reference SQL returns the same rows as the SQL, on two data sets."""

import pytest

from tidemark import jobs
from tidemark.plans.sql import reference_sql, registered_sql
from tests.oracle import compare


@pytest.mark.parametrize("name", registered_sql())
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, dataset, name):
    root = request.getfixturevalue(dataset)
    problems = compare(getattr(jobs, name)(spark, root), root, reference_sql(name))
    assert not problems, "\n".join(problems)
