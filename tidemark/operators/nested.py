"""Flattening of nested API rows into flat columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_struct(df: DataFrame, sep: str = "_") -> DataFrame:
    """Every nested struct field becomes a top-level column named by its path.

    ``campaign.id`` becomes ``campaign_id``; arrays and maps are kept as they are.
    """
    def leaves(schema: T.StructType, prefix: list[str]):
        for f in schema.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, T.StructType):
                yield from leaves(f.dataType, path)
            else:
                yield path
    cols = [F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path))
            for path in leaves(df.schema, [])]
    return df.select(*cols)


def spread_keys(df: DataFrame, dimensions: Sequence[str], dataset: str,
                keys_col: str = "keys", metrics: Sequence[str] = ("clicks", "impressions", "ctr",
                                                                  "position")) -> DataFrame:
    """Search-console API rows: the ``keys`` array spread into named dimension columns.

    The row is tagged with its dimension set; metrics missing in a row read as 0.
    """
    return df.select(
        F.lit(dataset).alias("dataset"),
        *[F.try_element_at(keys_col, F.lit(i + 1)).alias(d) for i, d in enumerate(dimensions)],
        *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in metrics])
