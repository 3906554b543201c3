"""Table storage on a shared file system: versioned tables and per-file partitions.

A versioned table is a folder of immutable versions ``v000001``, ``v000002``, ...
and one commit marker ``_COMMITTED_<version>`` per finished version. Writers
write a new version and then create its marker (under a temporary name,
renamed into place), so readers, which take the highest committed version,
see the old or the new table and never a half-written one; a job never
overwrites the path it reads and nothing already written is deleted. All file
operations go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_COMMITTED_"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a new one-line text file: written under a temporary name, then renamed."""
    fs, target, jvm = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not create {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a one-line text file atomically (temporary name, then rename)."""
    _write_text_atomic(spark, path, text)


def read_text(spark: SparkSession, path: str) -> str | None:
    return _read_text(spark, path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def list_files(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Names of the files directly in ``folder`` that start with ``prefix``."""
    fs, root, _ = _fs(spark, folder)
    if not fs.exists(root):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(root)
                  if st.isFile() and st.getPath().getName().startswith(prefix))


def list_folders(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Names of the folders directly in ``folder`` that start with ``prefix``."""
    fs, root, _ = _fs(spark, folder)
    if not fs.exists(root):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(root)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def list_versions(spark: SparkSession, table_root: str) -> list[str]:
    fs, root, _ = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    return sorted(n for n in names if n.startswith("v") and n[1:].isdigit())


def committed_versions(spark: SparkSession, table_root: str) -> list[str]:
    fs, root, _ = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isFile()]
    return sorted(n[len(MARKER):] for n in names
                  if n.startswith(MARKER) and n[len(MARKER):][1:].isdigit())


def current_version_path(spark: SparkSession, table_root: str) -> str | None:
    """The highest committed version of a table, or None."""
    committed = committed_versions(spark, table_root)
    return f"{table_root.rstrip('/')}/{committed[-1]}" if committed else None


def write_version(df: DataFrame, table_root: str, partition_by: list[str] | None = None,
                  switch: bool = True) -> str:
    """Write ``df`` as the next version of a table and (by default) make it current."""
    spark = df.sparkSession
    existing = list_versions(spark, table_root)
    nxt = (int(existing[-1][1:]) + 1) if existing else 1
    name = f"v{nxt:06d}"
    path = f"{table_root.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if switch:
        switch_version(spark, table_root, name)
    return path


def switch_version(spark: SparkSession, table_root: str, version_name: str) -> None:
    """Commit a fully written version; it becomes current if it is the highest."""
    _write_text_atomic(spark, f"{table_root.rstrip('/')}/{MARKER}{version_name}", version_name)


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    path = current_version_path(spark, table_root)
    return spark.read.parquet(path) if path else None


# ---------------------------------------------------------------- per-file loads

LOAD_COL = "load_epoch"
LOAD_MARKER = "_COMMITTED_load_"


def committed_loads(spark: SparkSession, table_path: str) -> list[int]:
    fs, root, _ = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(root) if st.isFile()]
    return sorted(int(n[len(LOAD_MARKER):]) for n in names
                  if n.startswith(LOAD_MARKER) and n[len(LOAD_MARKER):].isdigit())


def next_load_epoch(spark: SparkSession, table_path: str) -> int:
    """One more than any load already started (committed or not)."""
    fs, _, jvm = _fs(spark, table_path)
    seen = list(committed_loads(spark, table_path))
    for sub in ("data", "loads"):
        folder = jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}/{sub}")
        if not fs.exists(folder):
            continue
        for st in fs.listStatus(folder):
            name = st.getPath().getName()
            if name.startswith(f"{LOAD_COL}=") and name.split("=", 1)[1].isdigit():
                seen.append(int(name.split("=", 1)[1]))
    return max(seen, default=0) + 1


def append_file_load(df: DataFrame, table_path: str, epoch: int,
                     file_col: str = "source_file_name", delivered: DataFrame | None = None) -> None:
    """Add one delivery of export files to a table kept per source file.

    The rows are appended under their load epoch and file; then the list of
    delivered files is written and the load is committed with a marker. Readers
    (``read_file_loads``) take, for every file, the rows of its latest
    committed load, so reloading a file replaces its rows, a stopped load is
    ignored, and no earlier file is deleted or rewritten. ``delivered`` has one
    column with the names of all delivered files, also of those none of whose
    rows are in ``df``: their earlier rows go.
    """
    root = table_path.rstrip("/")
    (df.withColumn(LOAD_COL, F.lit(epoch)).write.mode("append")
     .partitionBy(LOAD_COL, file_col).parquet(f"{root}/data"))
    files = df.select(file_col) if delivered is None else delivered.toDF(file_col)
    (files.distinct().withColumn(LOAD_COL, F.lit(epoch))
     .write.mode("errorifexists").parquet(f"{root}/loads/{LOAD_COL}={epoch}"))
    _write_text_atomic(df.sparkSession, f"{root}/{LOAD_MARKER}{epoch}", str(epoch))


def read_file_loads(spark: SparkSession, table_path: str,
                    file_col: str = "source_file_name") -> DataFrame:
    """Current rows of a per-file table: each file from its latest committed load."""
    root = table_path.rstrip("/")
    committed = committed_loads(spark, root)
    manifest = spark.read.parquet(f"{root}/loads").filter(F.col(LOAD_COL).isin(committed))
    latest = manifest.groupBy(file_col).agg(F.max(LOAD_COL).alias(LOAD_COL))
    data = spark.read.parquet(f"{root}/data")
    return data.join(latest, [file_col, LOAD_COL], "left_semi").drop(LOAD_COL)
