"""Near-duplicate vectors of the same label by an inverted multi-index.

Each half of a vector has a codebook of its own, and the pairs of centres form a grid of cells. A
vector lies in its nearest cell and visits the cells around it, nearest first, until the target
share of all partners at the threshold would be met. What meets in a cell is verified by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tidemark.llm.components import components
from tidemark.llm.frames import by_batch, col, saved

#: Vectors that codebooks and the reach of a visit are fitted on.
SAMPLE = 20_000
#: Vectors a cell should hold, and the most centres that a half may have for it.
CELL, CENTRES = 512, 512
#: Share of partners exactly at the threshold that one of the two must find; most pairs are found by both.
RECALL = 0.97
#: Larger cells are split, and each pair of parts is compared in a task of its own.
PART = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one, in double precision; first scaled so that squares stay finite."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def codebook(vectors: np.ndarray, centres: int, steps: int = 12) -> np.ndarray:
    """Centres by k-means from a fixed start."""
    found = vectors[np.random.default_rng(0).permutation(len(vectors))[:centres]].copy()
    for _ in range(steps):
        owner = _distances(vectors, found).argmin(1)
        many = np.bincount(owner, minlength=len(found))
        total = np.zeros_like(found)
        np.add.at(total, owner, vectors)
        found[many > 0] = total[many > 0] / many[many > 0, None]
    return found


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, but for the vectors' own squares, which are the same for every centre."""
    return (centres ** 2).sum(1) - 2 * vectors @ centres.T


class Grid:
    """Cells of all pairs of centres of the two halves, and how far from its own cell a vector looks."""

    def __init__(self, sample: np.ndarray, centres: int, threshold: float):
        self.half = (sample.shape[1] + 1) // 2
        self.books = [codebook(part, centres) for part in self._halves(sample)]
        # Partners at the threshold, in random directions: how much farther their cells are than the nearest one.
        aside = np.random.default_rng(1).normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.sqrt((aside ** 2).sum(1, keepdims=True)), 1e-300)
        partners = threshold * sample + np.sqrt(1 - threshold ** 2) * aside
        rows, farther = np.arange(len(sample)), np.zeros(len(sample))
        for own, theirs in zip(self._excess(sample), self._excess(partners)):
            farther += own[rows, theirs.argmin(1)]
        self.reach = float(np.quantile(farther, RECALL)) + 1e-9

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.half], vectors[:, self.half:]

    def _excess(self, vectors: np.ndarray) -> list[np.ndarray]:
        found = [_distances(part, book) for part, book in zip(self._halves(vectors), self.books)]
        return [d - d.min(1, keepdims=True) for d in found]

    def visits(self, vectors: np.ndarray) -> list[list[int]]:
        """Cells of each vector: its own first, then those within reach along the sorted sequences of both halves."""
        first, second = self._excess(vectors)
        order_1, order_2 = first.argsort(1), second.argsort(1)
        first, second = np.take_along_axis(first, order_1, 1), np.take_along_axis(second, order_2, 1)
        found = [[] for _ in vectors]
        for i in range(first.shape[1]):
            active = np.flatnonzero(first[:, i] <= self.reach)
            if not len(active):
                break
            rows, places = np.nonzero(second[active] <= self.reach - first[active, i, None])
            rows = active[rows]
            for row, cell in zip(rows.tolist(), (order_1[rows, i] * len(self.books[1]) + order_2[rows, places]).tolist()):
                found[row].append(cell)
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def place(classes: DataFrame, grids: dict[int, Grid]) -> DataFrame:
    """``classes`` with ``cells``, the visited ones; vectors of a length that no sample held share one cell."""
    shared = classes.sparkSession.sparkContext.broadcast(grids)

    def cells(batch: pa.RecordBatch) -> dict:
        vectors = batch.column("vector")
        sizes = np.diff(vectors.offsets.to_numpy())
        found = [[0]] * len(sizes)
        for size in np.unique(sizes).tolist():
            if size in shared.value:
                rows = np.flatnonzero(sizes == size)
                for row, visited in zip(rows.tolist(), shared.value[size].visits(unit(_matrix(vectors.take(pa.array(rows)))))):
                    found[row] = visited
        return dict(zip(batch.schema.names, batch.columns)) | {"cells": pa.array(found, pa.list_(pa.int32()))}

    return classes.mapInArrow(by_batch(cells), StructType([*classes.schema, StructField("cells", ArrayType(IntegerType()))]))


def meet(table: pa.Table, threshold: float) -> pa.Table:
    """(a, b, n) for the vectors of two parts of a cell: links as (a, b), numbers of linked vectors as (a, n).

    Each pair is counted once: where both visit the other's cell, in the cell with the smaller number. Of
    the links only as many are returned as join the same vectors.
    """
    key, part, cell = table["key"].to_numpy(), table["part"].to_numpy(), table["cell"][0].as_py()
    times, cells = table["copies"].to_numpy(), table["cells"].combine_chunks()
    home = table["home"].to_numpy()
    vectors = unit(_matrix(table["vector"].combine_chunks()))
    owner = np.repeat(np.arange(len(key)), np.diff(cells.offsets.to_numpy()))
    visited = cells.flatten().to_numpy()
    two_parts = part.min() != part.max()
    members = np.flatnonzero(home == cell)
    count, links = np.zeros(len(key), np.int64), []
    homes, at_home = np.unique(home, return_inverse=True)
    # Which members visit the home cells of the others; there the pair may be counted instead.
    mutual = np.zeros((len(homes), len(key)), bool)
    known = np.searchsorted(homes, visited)
    fits = homes[np.minimum(known, len(homes) - 1)] == visited
    mutual[known[fits], owner[fits]] = True
    mutual[homes >= cell] = False
    for at in range(0, len(key), 1024):
        rows = np.arange(at, min(at + 1024, len(key)))
        near = vectors[rows] @ vectors[members].T >= threshold
        near &= ~mutual[at_home[rows]][:, members]
        inside = home[rows] == cell  # two members meet in either order
        near &= ~inside[:, None] | (key[rows][:, None] < key[members])
        if two_parts:
            near &= part[rows][:, None] != part[members]
        if near.any():
            count[rows] += near @ times[members]
            count[members] += times[rows] @ near
            links += _forest(near, rows, members)
    linked = np.flatnonzero(count)
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    empty = pa.nulls
    return pa.table({"a": pa.array(np.concatenate((key[a], key[linked]))),
                     "b": pa.concat_arrays([pa.array(key[b], pa.int64()), empty(len(linked), pa.int64())]),
                     "n": pa.concat_arrays([empty(len(a), pa.int64()), pa.array(count[linked], pa.int64())])})


def _forest(near: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links of a matrix, without those inside what others already join."""
    free_rows, free_columns = near.any(1), near.any(0)
    while free_rows.any():
        at = int(free_rows.argmax())
        free_rows[at] = False
        waiting = [(at, True)]
        while waiting:
            at, is_row = waiting.pop()
            free = free_columns if is_row else free_rows
            for other in np.flatnonzero((near[at] if is_row else near[:, at]) & free).tolist():
                free[other] = False
                waiting.append((other, not is_row))
                yield (int(rows[at]), int(columns[other])) if is_row else (int(rows[other]), int(columns[at]))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept): one row for each row of ``vectors``.

    Vectors of equal label and length link at a cosine of ``threshold`` or more. ``n_links`` counts the
    other ids (and rows without id) that a vector links with; rows that repeat id, label and vector count
    once. ``component_id`` is the smallest id that a chain of links reaches, and ``kept`` marks the row
    of that id; a component without any id has NULL there and all its rows are kept. Rows whose label or
    vector is NULL, or whose vector is empty, zero or holds NULL or non-finite components, link with nothing.
    """
    fine = F.forall(col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fine &= F.exists(col(vector_col), lambda x: x != 0) & col(label_col).isNotNull()
    rows = vectors.select(col(id_col).cast("long").alias("vec_id"), col(label_col).alias("label"), col(vector_col).alias("vector"),
                          F.coalesce(fine, F.lit(False)).alias("fine"))
    # Equal vectors are one class from here on.
    classes = rows.where("fine").groupBy("label", "vector", "vec_id").agg(F.count("*").alias("n"))
    classes = classes.groupBy("label", "vector").agg(F.min("vec_id").alias("least"),
                                                     F.sum(F.when(F.col("vec_id").isNull(), F.col("n")).otherwise(1)).alias("copies"))
    classes = saved(classes).withColumn("key", F.monotonically_increasing_id())

    largest = classes.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    n, total = largest[0] or 0, largest[1] or 1
    few = classes.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < (1 << 30) * min(1.0, 1.2 * SAMPLE / total)).select("vector").limit(SAMPLE).toArrow()["vector"].to_pylist()
    centres = min(CENTRES, max(1, round((n / CELL) ** 0.5)))
    by_length: dict[int, list] = {}
    for vector in few:
        by_length.setdefault(len(vector), []).append(vector)
    grids = {size: Grid(unit(np.array(part, float)), centres, threshold) for size, part in by_length.items() if size > 1}

    placed = saved(place(classes, grids))
    visits = placed.withColumn("size", F.size("vector")).withColumn("home", F.col("cells")[0]).withColumn("cell", F.explode("cells"))
    where = ["label", "size", "cell"]
    parts = F.ceil(F.coalesce("count", F.lit(1)) / PART).cast("int")
    crowded = visits.groupBy(*where).count().where(F.col("count") > PART)
    visits = visits.join(crowded, where, "left").withColumn("parts", parts).drop("count")
    visits = visits.withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    visits = visits.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    visits = visits.withColumn("p", F.least("part", "other")).withColumn("q", F.greatest("part", "other"))
    met = saved(visits.groupBy(*where, "p", "q").applyInArrow(lambda table: meet(table, threshold), "a long, b long, n long"))

    counts = met.where("n is not null").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n"))
    roots = components(met.where("b is not null").select("a", "b")).withColumnRenamed("node", "key")
    found = placed.select("key", "label", "vector", "least", "copies").join(counts, "key", "left").join(roots, "key", "left")
    found = saved(found.withColumn("root", F.coalesce("root", "key")))
    component = found.groupBy("root").agg(F.min("least").alias("component_id"))
    found = found.join(component, "root").select(
        "label", "vector", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.lit(True).alias("fine"))
    result = rows.join(found, ["label", "vector", "fine"], "left")
    component_id = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component_id.alias("component_id"),
                         (component_id.isNull() | F.coalesce(F.col("vec_id") == component_id, F.lit(False))).alias("kept"))
