"""Files of token ids: frequency ranks in a byte-aligned variable-length code.

A file holds blocks of whole documents. Each block ranks its ids by how often they occur in it;
a rank takes one to four bytes, and its length stands apart in two bits of a control stream, four
to a byte. Decoding looks up a control byte's four lengths in a table of 256 rows and moves all
data bytes at once. Blocks are rows of binary columns in Parquet, so any store that Spark can
write to will do and files appear only when their task has succeeded.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import LAST_ID, by_batch, col, texts
from tidemark.llm.tokens import word_ids

#: Ids after which a block ends; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
#: The four lengths, in bytes, that a control byte stands for; the lowest bits come first.
LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3).astype(np.uint8) + 1
BLOCKS = ("shard int, first long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
          "ids binary, control binary, data binary")


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Unsigned 32-bit integers as control bytes and data bytes."""
    values = values.astype("<u4")
    code = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(code) // 4) * 4, np.uint8)
    padded[:len(code)] = code
    control = (padded.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= code[:, None]].tobytes()


def decode(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers of ``encode``."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every document and an end id, in ascending order of document id.

    A NULL or empty text is the end id alone. Rows with the same id follow each other, ordered by
    text; rows without an id come last. An empty table gives files without blocks.
    """
    rows = docs.select(F.coalesce(col(id_col).cast("long"), F.lit(LAST_ID)).alias("key"),
                       col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    rows = (rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")
            .select("doc_id", "text", F.spark_partition_id().alias("shard")))

    def blocks(batches):
        known, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        docs_in, parts, size, first, shard = [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            counts = np.bincount(ids)
            ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
            rank = np.empty(len(counts), np.uint32)
            rank[ranked] = np.arange(len(ranked))
            control, data = encode(rank[ids])
            row = {"shard": (shard, pa.int32()), "first": (first, pa.int64()), "n_ids": (len(ids), pa.int64()),
                   "doc_ids": (docs_in, pa.list_(pa.int64())),
                   "doc_lengths": ([len(p) // 4 for p in parts], pa.list_(pa.int64())),
                   "ids": (ranked.astype("<u4").tobytes(), pa.binary()),
                   "control": (control, pa.binary()), "data": (data, pa.binary())}
            return pa.RecordBatch.from_pydict({k: pa.array([v], t) for k, (v, t) in row.items()})

        for batch in batches:
            for doc, text, shard in zip(batch.column(0).to_pylist(), texts(batch.column(1)), batch.column(2).to_pylist()):
                docs_in.append(doc)
                parts.append(known.of(text) + end)
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    docs_in, parts, first, size = [], [], first + size, 0
        if parts:
            yield block()

    rows.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: id, ids of all documents before it, its ids (array) in file order."""
    return _read(spark, path, "ids array<long>", lambda ids: ids.astype(np.int64))


def summarise_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, with the number of ids and their CRC-32 in place of the ids."""
    return _read(spark, path, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _read(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    stored = spark.read.schema(BLOCKS).parquet(path)
    before, total = {}, 0
    for shard, ids in sorted(map(tuple, stored.groupBy("shard").agg(F.sum("n_ids")).collect())):
        before[shard], total = total, total + ids  # one entry for each task that wrote
    name, kind = column.split()[0], pa.int64() if column.endswith(" long") else pa.list_(pa.int64())

    def documents(batch: pa.RecordBatch) -> dict:
        doc, start, n, values = [], [], [], []
        for row in range(batch.num_rows):  # one block at a time
            shard, first, size, doc_ids, lengths, ranked, control, data = (c[row].as_py() for c in batch.columns)
            ids = np.frombuffer(ranked, "<u4")[decode(control, data, size)]
            ends = np.cumsum(lengths)
            doc += doc_ids
            n += lengths
            start += (before[shard] + first + ends - lengths).tolist()
            values += [value(ids[e - k:e]) for e, k in zip(ends.tolist(), lengths)]
        return {"doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int64()),
                "n_tokens": pa.array(n, pa.int64()), name: pa.array(values, kind)}

    return stored.mapInArrow(by_batch(documents), f"doc_id long, start long, n_tokens long, {column}")

