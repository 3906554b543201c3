"""Jobs over whole tables of a folder: each reads its table and applies one corpus operator."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import alignment, collocations, decontaminate, licenses, packing, search, simhash, substring, token_files, toxicity, urls, vector_duplicates, warc
from tidemark.llm.frames import new_folder
from tidemark.llm.tokens import default_tokenizer


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, those in passages of 20 words seen before, and a digest of the rest."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = substring.remove_repeats(docs, window=20, single_spaces=True)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), default_tokenizer(), capacity=2048, end_id=0)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and component of every document: 3-word shingles, up to 3 bits apart."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, size and checksum in token-id files written and read back."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), path, default_tokenizer(), end_id=1)
    return token_files.summarise_token_files(spark, path)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark question, also with other numbers, names or units."""
    return decontaminate.benchmark_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def held_out() -> Column:
    """A quarter of the documents, from which no label is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fitted_toxicity(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The toxicity model of a folder's labels, without those of the held-out documents."""
    learned = table(spark, root, "labels").where(~held_out())
    return toxicity.fit_toxicity(table(spark, root, "documents"), learned)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, and whether it reaches 0.3."""
    found = toxicity.score_toxicity(table(spark, root, "documents"), fitted_toxicity(spark, root))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


#: Hosts and paths that are decided without a model.
URL_RULES = [
    urls.UrlRule("com", "/", "allow"),
    urls.UrlRule("example.com", "/en/", "block"),
    urls.UrlRule("www.example.com", "/en/", "allow"),
    urls.UrlRule("net", "/es/", "block"),
    urls.UrlRule("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return urls.judge_urls(table(spark, root, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record in the WARC archives, written and read back."""
    path = new_folder(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    found = search.top_k(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256.0)
    return found.withColumnRenamed("id", "vec_id")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence of every document, by its own notice or by a licence file of its source and language."""
    path = F.concat_ws("/", "source", "lang", F.col("doc_id").cast("string"))
    return licenses.scan_licenses(table(spark, root, "documents"), path)


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document."""
    byte_level, pieces = default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model")
    digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest() if groups else ""
    aligned = alignment.align_documents(table(spark, root, "documents"), byte_level, pieces, write_groups=digest)
    rated = alignment.rate_links(alignment.save_aligned(aligned))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"), "n_overlaps", "n_shared")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every vector among those of its label, at a cosine of 0.93."""
    return vector_duplicates.near_duplicate_vectors(table(spark, root, "embeddings"), threshold=0.93)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, root, "documents"), least=30, top=2000)
