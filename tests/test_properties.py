"""Keep-latest and upsert against plain-Python versions on random small tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.keys import latest_per_key, upsert_by_key

KEY = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
NUM = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
ROWS = st.lists(st.tuples(KEY, NUM, NUM, st.integers(min_value=0, max_value=9)), max_size=12)
SCHEMA = "k string, ts int, v int, payload int"
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _sort_key(t):
    return tuple((x is None, str(x)) for x in t)


@SETTINGS
@given(rows=ROWS)
def test_latest_per_key_matches_python(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], ["ts", "v"]).collect()), key=_sort_key)
    best = {}
    rank = lambda r: ((r[1] is not None, r[1] or 0), (r[2] is not None, r[2] or 0), r[3])
    for r in rows:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    assert [(t[0], t[1], t[2]) for t in got] == \
        sorted(((r[0], r[1], r[2]) for r in best.values()), key=_sort_key)


@SETTINGS
@given(stored=ROWS, batch=ROWS)
def test_upsert_matches_python_and_is_idempotent(spark, stored, batch):
    s, b = spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(batch, SCHEMA)
    once = upsert_by_key(s, b, ["k", "ts"])
    batch_keys = {(r[0], r[1]) for r in batch}
    expected = [r for r in stored if (r[0], r[1]) not in batch_keys] + list(batch)
    got = sorted((tuple(r) for r in once.collect()), key=_sort_key)
    assert got == sorted(expected, key=_sort_key)
    twice = sorted((tuple(r) for r in upsert_by_key(once, b, ["k", "ts"]).collect()), key=_sort_key)
    assert twice == got
