"""Key-based operators: keep the newest row per key, upsert, duplicate counts.

Keep-latest is an aggregation (max over a struct whose first fields are the
ordering), not a window: Spark combines it map-side before the shuffle, so a
key holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence,
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key (NULL parts group together) with the greatest ``order`` tuple.

    ``order`` lists columns or expressions compared left to right; NULL sorts
    lowest, so a row with a value always beats a row with NULL.
    """
    keep = [c for c in (keep or df.columns) if c not in keys]
    packed = F.struct(*[_as_col(o).alias(f"__o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in keep])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in keep])


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_by_key(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not in the batch, plus every batch row.

    Keys compare NULL-safe; columns are matched by name. Applying the same batch
    twice gives the same rows, because the second pass removes exactly the rows
    the first one added.
    """
    batch_keys = batch.select(*keys).distinct()
    kept = stored.join(batch_keys, null_safe_condition(stored, batch_keys, keys), "left_anti")
    return kept.unionByName(batch.select(*stored.columns))


def duplicate_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """rows, distinct keys (NULL parts count as values) and keys seen more than once."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("duplicate_groups"),
    )
