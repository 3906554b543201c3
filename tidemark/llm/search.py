"""Exact top-k inner-product search with cover trees on both sides.

Queries and candidates are each held in a cover tree: every node has a centre, a covering radius
and children whose radii are at most half of it. The search walks both trees together. No score
between two nodes can exceed what centres and radii allow, so a pair of nodes is dropped once that
bound is below the worst kth score that any query of the group has so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import col

#: Queries that one scan of the candidates answers.
BLOCK = 8192
#: Nodes with fewer vectors are leaves.
LEAF = 64


class Node:
    """A ball around one of its vectors; ``rows`` are positions in the indexed matrix."""

    __slots__ = ("centre", "radius", "norm", "rows", "children")

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, centre: int, radius: float, children: list[Node]):
        self.centre, self.radius, self.rows, self.children = vectors[centre], radius, rows, children
        self.norm = float(np.sqrt(self.centre @ self.centre))


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None) -> Node:
    """Children are centred on vectors that are over half the radius apart and take what is nearest."""
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = int(rows[0]) if centre is None else centre
    away = np.sqrt(((vectors[rows] - vectors[centre]) ** 2).sum(1))
    radius = float(away.max())
    if len(rows) <= LEAF or radius == 0:
        return Node(vectors, rows, centre, radius, [])
    centres, nearest, owner = [centre], away, np.zeros(len(rows), np.int64)
    while nearest.max() > radius / 2:
        at = int(nearest.argmax())
        distance = np.sqrt(((vectors[rows] - vectors[rows[at]]) ** 2).sum(1))
        closer = distance < nearest
        owner[closer], nearest = len(centres), np.where(closer, distance, nearest)
        centres.append(int(rows[at]))
        if len(centres) > max(8, len(rows) // LEAF):  # no structure at this scale: the rest stays with its nearest centre
            break
    return Node(vectors, rows, centre, radius, [cover_tree(vectors, rows[owner == i], c) for i, c in enumerate(centres)
                                                if (owner == i).any()])


class Best:
    """The k best candidates so far of each query: highest score first, then smallest id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k, self.tree = ids, vectors, k, cover_tree(vectors)
        self.score = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Offer more candidates, the most promising pairs of nodes first."""
        def bound(q: Node, c: Node) -> float:
            return float(q.centre @ c.centre) + q.norm * c.radius + c.norm * q.radius + q.radius * c.radius

        top, n = cover_tree(vectors), 0
        waiting = [(-bound(self.tree, top), n, self.tree, top)]
        while waiting:
            most, _, q, c = heapq.heappop(waiting)
            # A little slack for rounding in the bound; equal scores may still win by id.
            if -most + 1e-6 * abs(most) + 1e-6 < self.score[q.rows, -1].min():
                continue
            if not q.children and not c.children:
                self._offer(q.rows, ids[c.rows], vectors[c.rows])
                continue
            split_query = q.children and (not c.children or q.radius > c.radius)
            for pair in ([(x, c) for x in q.children] if split_query else [(q, x) for x in c.children]):
                n += 1
                heapq.heappush(waiting, (-bound(*pair), n, *pair))

    def _offer(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[rows] @ vectors.T
        scores[self.ids[rows][:, None] == ids[None, :]] = -np.inf
        better = np.flatnonzero((scores >= self.score[rows, -1][:, None]).any(1))
        for row, own in zip(rows[better].tolist(), scores[better]):
            near = np.flatnonzero(own >= self.score[row, -1])
            score, found = np.append(self.score[row], own[near]), np.append(self.found[row], ids[near])
            order = np.lexsort((found, -score))
            order = order[np.sort(np.unique(found[order], return_index=True)[1])][:self.k]  # each id once, with its best score
            self.score[row], self.found[row] = -np.inf, np.iinfo(np.int64).max
            self.score[row, :len(order)], self.found[row, :len(order)] = score[order], found[order]


def _usable(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """Scaled whole components as doubles; NULL vectors, ids and components and non-finite ones take no part."""
    parts = F.transform(col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    fine = F.forall(col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(fine & (F.size(col(vector_col)) > 0) & col(id_col).isNotNull()).select(
        col(id_col).cast("long").alias("id"), parts.alias("vector"))


def _matrix(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, one matrix for each dimension that occurs."""
    ids, column = batch.column(0).to_numpy(), batch.column(1)
    sizes = np.diff(column.offsets.to_numpy())
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield ids[rows], column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: float = 256.0, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` highest inner products of each query with all other rows.

    Components become ``floor(scale * x)``, so scores are whole numbers, exact below 2 ** 53. Ties
    go to the smaller id. Rows with the query's own id aren't candidates; repeated candidates count
    once, with their highest score, and repeated queries once. Vectors meet only those of their own length. ``is_query`` is a
    condition on the columns of ``vectors``. Queries go to all tasks in blocks of a fixed size.
    """
    rows = _usable(vectors, id_col, vector_col, scale)
    queries = _usable(vectors.where(is_query), id_col, vector_col, scale).dropDuplicates(["id"])

    def answer(block: list) -> DataFrame:
        shared = vectors.sparkSession.sparkContext.broadcast(block)

        def search(batches):
            groups: dict[int, list] = {}
            for id_, vector in shared.value:
                groups.setdefault(len(vector), []).append((id_, vector))
            best = {n: Best(np.array([i for i, _ in g]), np.array([v for _, v in g], float), k) for n, g in groups.items()}
            for batch in batches:
                for ids, matrix in _matrix(batch) if batch.num_rows else ():
                    if matrix.shape[1] in best:
                        best[matrix.shape[1]].search(ids, matrix)
            for group in best.values():
                row, place = np.nonzero(np.isfinite(group.score))
                yield pa.RecordBatch.from_pydict({"query_id": group.ids[row], "id": group.found[row, place],
                                                  "score": group.score[row, place].astype(np.int64)})

        return rows.mapInArrow(search, "query_id long, id long, score long")

    blocks, block = [], []
    for row in queries.toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == BLOCK:
            blocks.append(answer(block))
            block = []
    found = reduce(DataFrame.unionAll, [*blocks, answer(block)] if block or not blocks else blocks)
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
