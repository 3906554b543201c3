"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most d bits agree in at least two of d + 2 blocks, whichever bits
differ. Distinct fingerprints meet on each pair of blocks; the Hamming distance is then checked on
all 64 bits. Within a group that shares two blocks only the links of a spanning forest are kept:
they join the same documents as all links would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.frames import by_batch, col, saved, spare_names, texts

#: Larger groups are split, and each pair of parts is compared in a task of its own.
PART = 8192


def fingerprint(text: bytes, shingle: int) -> int:
    """Bits that are set in over half of the shingles' XXH64 values, as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in
                       zip(starts[:n].tolist(), ends[-n:].tolist())], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row; NULL and empty texts have fingerprint zero."""
    def sign(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0),
                "fingerprint": pa.array([fingerprint(t, shingle) for t in texts(batch.column(1))], pa.int64())}

    return docs.select(col(id_col).cast("long").alias("doc_id"), col(text_col)).mapInArrow(
        by_batch(sign), "doc_id long, fingerprint long")


def forest(prints: np.ndarray, part: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join distinct fingerprints just as all pairs of at most ``max_bits`` bits do.

    If ``part`` has two values, only pairs across them count. Each fingerprint is taken up once and
    compared with those that no link has reached yet.
    """
    across, bits = part.min() != part.max(), prints.view(np.uint64)  # counting bits of a signed number drops its sign
    waiting = np.arange(1, len(prints))
    frontier = [0]
    while frontier or len(waiting):
        if not frontier:
            frontier, waiting = [int(waiting[0])], waiting[1:]
        at = frontier.pop()
        near = np.bitwise_count(bits[waiting] ^ bits[at]) <= max_bits
        if across:
            near &= part[waiting] != part[at]
        for other in waiting[near].tolist():
            frontier.append(other)
            yield int(prints[at]), int(prints[other])
        waiting = waiting[~near]


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links between the distinct fingerprints of column ``fingerprint``; see ``forest``."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    keyed = (prints.select("fingerprint").distinct()
             .select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed]))
                     .alias("blocks", "bits")))
    keyed = saved(keyed)
    sizes = keyed.groupBy("blocks", "bits").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART).cast("int")
    grouped = keyed.join(sizes, ["blocks", "bits"]).select(
        "blocks", "bits", "fingerprint", parts.alias("parts"),
        F.pmod(F.xxhash64("fingerprint"), parts).cast("int").alias("part"))
    grouped = grouped.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    grouped = grouped.select("blocks", "bits", F.least("part", "other").alias("p"),
                             F.greatest("part", "other").alias("q"), "part", "fingerprint")
    keys = ["blocks", "bits", "p", "q"]

    def link(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held).combine_chunks()
            key = np.stack([table.column(k).to_numpy() for k in keys])
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1
            if len(cuts):
                yield links_of(table.slice(0, cuts[-1]), cuts[:-1])
                held = table.slice(cuts[-1]).to_batches()
        if held:
            yield links_of(pa.Table.from_batches(held), [])

    def links_of(table: pa.Table, cuts) -> pa.RecordBatch:
        prints_, part = table.column("fingerprint").to_numpy(), table.column("part").to_numpy()
        p, q = table.column("p").to_numpy(), table.column("q").to_numpy()
        found = []
        for a, b in zip([0, *cuts], [*cuts, len(prints_)]):
            if b - a > 1 and (p[a] == q[a] or part[a:b].min() != part[a:b].max()):
                found += forest(prints_[a:b], part[a:b], max_bits)
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return grouped.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id): one row for each row of ``docs``.

    ``component_id`` is the smallest id that a chain of fingerprints at most ``max_bits`` apart
    reaches, itself included. Texts without words have fingerprint zero and link like any other. A
    row without an id keeps its NULL and takes the smallest id of its component, NULL if there is
    none. Repeated rows stay, and an empty table gives no rows.
    """
    signed = saved(fingerprints(docs, shingle, id_col, text_col))
    return signed.join(_groups(signed, max_bits).drop("root"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def _groups(signed: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, root, component_id): each distinct fingerprint, one that names its component, and the smallest id there."""
    least = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = components(close_links(signed, max_bits)).withColumnRenamed("node", "fingerprint")
    least = least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = saved(least)
    return least.select("fingerprint", "root").join(least.groupBy("root").agg(F.min("least").alias("component_id")), "root")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: of each component exactly one row stays, one with the smallest id.

    Rows without an id stay only where no row of their component has one. Of rows that share an id, each is
    judged by its own text.
    """
    signed = saved(fingerprints(docs, shingle, id_col, text_col))
    groups = saved(_groups(signed, max_bits))
    ids = saved(signed.join(groups, "fingerprint").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("doc_id") != F.col("component_id")).alias("gone")))
    gone, row = spare_names(docs, "gone", "row")
    known = lambda condition: ids.where(condition).select(F.col("doc_id").alias(gone))
    kept = docs.join(known("doc_id is not null and (gone or n > 1)"), col(id_col) == col(gone), "left_anti")
    if ids.where("doc_id is null or n > 1").isEmpty():
        return kept
    # An id doesn't tell these rows apart, so they get numbers of their own.
    unclear = saved(docs.join(known("doc_id is null or n > 1"), col(id_col).eqNullSafe(col(gone)), "left_semi")
                    .withColumn(row, F.monotonically_increasing_id()))
    own = unclear.select(col(row).alias("doc_id"), col(id_col).cast("long").alias("id"))
    first = (fingerprints(unclear, shingle, row, text_col).join(groups, "fingerprint").join(own, "doc_id")
             .where(F.col("id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(F.min("doc_id").alias(gone)))
    stay = unclear.join(first.select(gone), col(row) == col(gone), "left_semi").drop(row)
    return kept.where(col(id_col).isNotNull()).unionByName(stay)
