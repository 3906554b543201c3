"""Packing of tokenised documents into sequences of a fixed capacity.

The lengths of all pieces form a histogram of at most ``capacity`` bins, which is all the driver
sees. Patterns of two or three lengths that fill a sequence exactly get repeat counts by
non-negative least squares against the histogram; the counts are rounded and what they leave over
is packed best fit first. Spark then numbers the pieces by length and deals them to the patterns.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import by_batch, col, saved, texts
from tidemark.llm.tokens import word_ids

#: Rounds of coordinate descent over all patterns.
FIT_ROUNDS = 4


def fit_patterns(counts: np.ndarray) -> list[tuple[tuple[int, ...], float]]:
    """Exact patterns of one to three lengths and their repeat counts by non-negative least squares.

    ``counts[n]`` is the number of pieces of length n; the capacity is ``len(counts) - 1``.
    Coordinate descent starts at zero and visits patterns with the longest lengths first, which
    keeps the solution sparse: few patterns with high counts, so rounding leaves little over.
    """
    capacity = len(counts) - 1
    left = counts.astype(float).tolist()
    there = np.flatnonzero(counts).tolist()
    known = set(there)
    patterns = [(n, capacity - n) for n in reversed(there) if 2 * n >= capacity and capacity - n in known]
    for n in reversed(there):
        rest = capacity - n
        for m in there[bisect.bisect_left(there, (rest + 1) // 2):bisect.bisect_right(there, min(n, rest - 1))]:
            if rest - m in known:
                patterns.append((n, m, rest - m))
    repeats = [0.0] * len(patterns)
    for _ in range(FIT_ROUNDS):
        for i, pattern in enumerate(patterns):
            # A length that stands k times in a pattern weighs k * k in the squared norm.
            norm = len(pattern) if len(set(pattern)) == len(pattern) else sum(pattern.count(n) for n in pattern)
            new = repeats[i] + sum(left[n] for n in pattern) / norm
            step = (new if new > 0 else 0.0) - repeats[i]
            if step:
                repeats[i] += step
                for n in pattern:
                    left[n] -= step
    return [((capacity,), float(counts[capacity]))] + list(zip(patterns, repeats))


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with whole repeat counts that use up the histogram exactly."""
    capacity, left, plan = len(counts) - 1, counts.astype(int).tolist(), []
    for pattern, repeats in sorted(fit_patterns(counts), key=lambda x: -x[1]):
        times = min([round(repeats), *(left[n] // pattern.count(n) for n in pattern)])
        if times > 0:
            plan.append((pattern, times))
            for n in pattern:
                left[n] -= times
    # Best fit, longest first; sequences with the same free space and pattern are one entry.
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    spaces: list[int] = []

    def put(free: int, pattern: tuple[int, ...], times: int) -> None:
        if not room[free]:
            bisect.insort(spaces, free)
        room[free].append((pattern, times))

    for n in range(capacity, 0, -1):
        while left[n]:
            at = bisect.bisect_left(spaces, n)
            if at == len(spaces):
                each = min(capacity // n, left[n])
                put(capacity - each * n, (n,) * each, left[n] // each)
                left[n] %= each
                continue
            free = spaces[at]
            pattern, times = room[free].pop()
            if not room[free]:
                spaces.pop(at)
            used = min(times, left[n])
            if times > used:
                put(free, pattern, times - used)
            put(free - n, (*pattern, n), used)
            left[n] -= used
    return plan + [entry for free in spaces for entry in room[free]]


def seats(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of pieces in order of length: first piece, its sequence, and the offset there.

    The next pieces of a run go to the next sequences at the same offset.
    """
    runs, sequence = defaultdict(list), 0
    for pattern, times in plan:
        offset = 0
        for n in pattern:
            runs[n].append((times, sequence, offset))
            offset += n
        sequence += times
    flat = np.array([run for n in sorted(runs) for run in runs[n]] or [(0, 0, 0)], np.int64)
    return np.cumsum(flat[:, 0]) - flat[:, 0], flat[:, 1], flat[:, 2]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and the end id, cut into pieces of at most ``capacity`` ids."""
    def cut(batch: pa.RecordBatch) -> dict:
        ids, rows = word_ids(tokenizer), []
        end = np.array([end_id], "<u4").tobytes()
        for doc, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
            packed = ids.of(text) + end
            for piece, at in enumerate(range(0, len(packed), 4 * capacity)):
                part = packed[at:at + 4 * capacity]
                rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        doc, piece, start, length, crc = zip(*rows)
        return {"doc_id": pa.array(doc, pa.int64()), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64())}

    return docs.select(col(id_col).cast("long"), col(text_col)).mapInArrow(
        by_batch(cut), "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces with their sequence and the offset in it.

    Only documents longer than ``capacity`` are cut. Offsets are gapless from 0 in each sequence.
    A NULL or empty text is the end id alone; repeated rows are packed each for itself, and an
    empty table gives no rows. Other columns of ``docs`` play no part.
    """
    pieces = saved(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    first, sequence, offset = seats(plan_sequences(counts))
    # Equal lengths may be a large share of all rows; the id in the range key splits them.
    ordered = saved(pieces.repartitionByRange("length", "doc_id", "piece", "ids_crc32")
                    .sortWithinPartitions("length", "doc_id", "piece", "ids_crc32")
                    .withColumn("part", F.spark_partition_id()))
    before, total = {}, 0
    for part, rows in sorted(map(tuple, ordered.groupBy("part").count().collect())):
        before[part], total = total, total + rows

    def place(batches):
        seen = 0
        for batch in batches:
            if batch.num_rows:
                rank = before[batch.column("part")[0].as_py()] + seen + np.arange(batch.num_rows)
                seen += batch.num_rows
                run = np.searchsorted(first, rank, "right") - 1
                out = batch.drop_columns(["part"])
                out = out.append_column("sequence_id", pa.array(sequence[run] + rank - first[run]))
                yield out.append_column("offset", pa.array(offset[run]))

    return ordered.mapInArrow(place, "doc_id long, piece int, start long, length long, "
                                     "ids_crc32 long, sequence_id long, offset long")
