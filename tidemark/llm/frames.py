"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a NULL id wherever rows are ordered or joined by id: NULL comes last.
LAST_ID = (1 << 63) - 1


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints that driver and executors share; a local one only if none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="tidemark-corpus-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing else uses."""
    return os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so a lost executor loses nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until no column of ``df`` has it in any letter case."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def col(name: str) -> Column:
    """A column by its plain name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def texts(column: pa.Array) -> list[bytes]:
    """Whole texts as UTF-8 bytes; NULL is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def by_batch(make) -> callable:
    """For ``mapInArrow``: ``make`` turns a record batch into a dict of columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(make(batch))
    return run


def by_size(make, most: int = 16 << 20) -> callable:
    """Like ``by_batch``, for parts of a batch that hold about ``most`` bytes each, so long texts don't add up."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * most // max(batch.nbytes, most))
            for at in range(0, batch.num_rows, rows):
                yield batch.slice(at, rows)

    return lambda batches: by_batch(make)(parts(batches))
