"""From raw documents to packed training sequences, one stage after the other.

Each stage reads what the one before it has written, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, packing, simhash, substring, toxicity
from tidemark.llm.frames import new_folder
from tidemark.llm.queries import fitted_toxicity, table
from tidemark.llm.tokens import default_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under 0.3."""
    return toxicity.keep_civil(docs, fitted_toxicity(spark, sf_dir), threshold=0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are within 3 bits of each other."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 20 words or more that an earlier place holds."""
    cut = substring.remove_repeats(docs, window=20)
    if "n_chars" in docs.columns:
        n_removed = cut[cut.columns[-1]]
        n_chars = F.when(n_removed > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", n_chars)
    return cut.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontaminate.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048."""
    return packing.pack_documents(docs, default_tokenizer(), capacity=2048, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written to the shared folder.

    NULL and empty texts are civil and hold no passages or questions; as they are all alike, one of them
    stays. Of repeated rows one stays. An empty table gives no rows.
    """
    folder, docs = new_folder(spark, "corpus"), table(spark, sf_dir, "documents")
    for n, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{n}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
