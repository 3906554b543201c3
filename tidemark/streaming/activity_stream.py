"""Activity exports read as a stream of files, kept as per-user daily event counts.

Each micro-batch is cleaned exactly like the batch activity load and reduced
to partial counts per (activity_date, user_id). The partial counts of batch
``b`` are appended under ``data/batch_id=b/attempt=<id>`` and then committed by
a marker naming that attempt. A batch replayed after a restart is skipped if it
was committed, and otherwise written again as a new attempt; readers use only
committed attempts, so nothing is lost or counted twice and nothing written
is deleted. The stream checkpoint guarantees no file is skipped. The current
counts are the sum of all committed deltas: a late row in a later file simply
adds to its earlier day. No state store holds the counts, so state does not
grow in executor memory; ``compact`` folds the deltas into one snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.applogs import load_user_activity
from tidemark.plans.marts import SERVER_ACTIONS, build_user_daily_activity
from tidemark.sources import store
from tidemark.sources.tables import SCHEMAS

COUNT_COLUMNS = ["total_events", *SERVER_ACTIONS, "other_activity_count"]
BATCH_MARKER = "_COMMITTED_batch_"


def committed_batches(spark: SparkSession, deltas_path: str) -> dict[int, str]:
    """Committed batch ids and the attempt each one committed."""
    out = {}
    for name in store.list_files(spark, deltas_path, BATCH_MARKER):
        batch = name[len(BATCH_MARKER):]
        if batch.isdigit():
            out[int(batch)] = store.read_text(spark, f"{deltas_path}/{name}").strip()
    return out


def _write_batch_deltas(deltas_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.read_text(spark, f"{deltas_path}/{BATCH_MARKER}{batch_id}") is not None:
            return
        attempt = uuid.uuid4().hex
        counts = build_user_daily_activity(load_user_activity(batch))
        (counts.withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{deltas_path}/data"))
        store.write_text(spark, f"{deltas_path}/{BATCH_MARKER}{batch_id}", attempt)
    return write


def start_activity_stream(spark: SparkSession, source_dir: str, checkpoint_path: str,
                          deltas_path: str, file_glob: str = "*.parquet",
                          files_per_batch: int = 1, once: bool = True):
    """Start the stream over export files in ``source_dir``; returns the StreamingQuery."""
    stream = (spark.readStream.schema(SCHEMAS["app_activity"])
              .option("pathGlobFilter", file_glob)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(_write_batch_deltas(deltas_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


# Activity CSV export columns in file order, read as text.
CSV_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in
                           ("user_id", "created_date", "type", "title")])


def start_activity_csv_stream(spark: SparkSession, source_dir: str, checkpoint_path: str,
                              deltas_path: str, file_glob: str = "activity*.csv",
                              files_per_batch: int = 1, once: bool = True):
    """The same stream over the activity CSV exports as they land (header row skipped).

    Columns are taken by position (user, created date, type, title); the
    source file comes from the file metadata. Line numbers are not needed for
    the counts.
    """
    stream = (spark.readStream.schema(CSV_SCHEMA).option("header", True)
              .option("pathGlobFilter", file_glob).option("maxFilesPerTrigger", files_per_batch)
              .csv(source_dir)
              .select("*", F.col("_metadata.file_path").alias("source_file"),
                      F.lit(None).cast("bigint").alias("source_row")))
    writer = (stream.writeStream.foreachBatch(_write_batch_deltas(deltas_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, deltas_path: str) -> DataFrame:
    """Running per-user daily counts: the sum of every committed batch's partial counts."""
    committed = spark.createDataFrame(sorted(committed_batches(spark, deltas_path).items()),
                                      "batch_id int, attempt string")
    deltas = spark.read.parquet(f"{deltas_path}/data").join(committed, ["batch_id", "attempt"],
                                                            "left_semi")
    return deltas.groupBy("activity_date", "user_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])


def compact(spark: SparkSession, deltas_path: str, snapshot_path: str) -> None:
    """Fold all deltas into one snapshot table (a new folder, never the one being read)."""
    current_counts(spark, deltas_path).write.mode("errorifexists").parquet(snapshot_path)


def activity_stream_daily_counts(spark: SparkSession, table: str, work_dir: str,
                                 files_per_batch: int = 1000) -> DataFrame:
    """Run the stream over all files of a table, one file or a folder, and return the daily counts."""
    folder, name = table.rsplit("/", 1) if store.is_file(spark, table) else (table, "*.parquet")
    query = start_activity_stream(spark, folder, f"{work_dir}/checkpoint", f"{work_dir}/deltas",
                                  name, files_per_batch)
    query.awaitTermination()
    return current_counts(spark, f"{work_dir}/deltas")
