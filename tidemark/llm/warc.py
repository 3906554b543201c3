"""WARC archives written and read by Spark tasks.

Archives are plain text files of records, so Spark can split them anywhere. Reading cuts at every
version line; each piece is a candidate record that says where its successor starts. Pieces that
follow each other without a gap form runs, and pointer jumping over the runs from the start of each
file keeps the records that a reader from the start would meet. Version lines inside payloads are
never reached and return to the payload they came from.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import col, saved

VERSION, END = b"WARC/1.0\r\n", b"\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Decisions up to this number go to every task; more of them are joined by a shuffle.
BROADCAST_ROWS = 500_000
FIELD = re.compile(rb"(?m)^([A-Za-z0-9-]+): ?([^\r\n]*)")
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")
PIECE = f"file string, block long, n long, at long, size long, next long, {RECORD}"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """One record for each page; pages that share a payload of ``least_bytes`` or more have it stored once.

    The page with the largest id is the response, the others are revisits that name it. NULL html
    is empty. Rows that repeat the largest id are all responses, and so are rows without an id.
    Control characters in URLs are percent-encoded.
    """
    rows = pages.select(col(id_col).cast("long").alias("page_id"), col(url_col).alias("url"),
                        F.coalesce(col(html_col).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html").cast("long")})
    large = rows.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest", "size")
    large = saved(large)
    owners = large.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    owners = owners.where("least < refers_to").drop("least")
    again = saved(large.join(owners, ["digest", "size"]).where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct())
    rows = rows.join(F.broadcast(again) if again.count() <= BROADCAST_ROWS else again, ["page_id", "digest"], "left")

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    lines = [F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), F.uuid(), F.lit(">")),
             F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
             F.concat(F.lit("Payload-Length: "), F.col("size")),
             F.concat(F.lit("Page-Id: "), F.col("page_id")),
             F.concat(F.lit("Refers-To-Page-Id: "), F.col("refers_to")),
             F.when(F.col("url").isNotNull(), F.concat(F.lit("WARC-Target-URI: "), url)),
             F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), F.octet_length(http))]
    record = F.concat(F.lit(VERSION.decode()), F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http)
    rows.select(record.alias("value")).write.option("lineSep", END.decode()).text(path)


def parse_record(piece: bytes) -> tuple[int, tuple] | None:
    """Size of the record that starts after a version line, and its page; None if it has no proper head."""
    head, found, _ = piece.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in FIELD.findall(head)}
    length = fields.get(b"content-length", b"")
    if not found or not length.isdigit():
        return None
    start = len(head) + 4
    size = len(VERSION) + start + int(length) + len(END)
    if size != len(VERSION) + len(piece):
        return size, ()
    block = piece[start:start + int(length)]
    number = lambda name: int(fields[name]) if fields.get(name, b"").lstrip(b"-").isdigit() else None
    kind, url = fields.get(b"warc-type", b"").decode(), fields.get(b"warc-target-uri")
    if kind == "revisit":
        payload = number(b"payload-length"), fields.get(b"warc-payload-digest", b"").decode().removeprefix("sha1:")
    else:
        body = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
        payload = len(body), hashlib.sha1(body).hexdigest()
    return size, (number(b"page-id"), url and url.decode("utf-8", "replace"), *payload, kind, number(b"refers-to-page-id"))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between version lines; in file order within a block of a file."""
    lines = spark.read.option("lineSep", VERSION.decode()).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("value").cast("binary").alias("piece"))


def _numbered(batches):
    """(file, block, number in the block, bytes of the block before it, piece)."""
    last, n, at = None, 0, 0
    for batch in batches:
        for file, block, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if last != (file, block):
                last, n, at = (file, block), 0, 0
            yield file, block, n, at, piece
            at += len(piece) + (len(VERSION) if block or n else 0)  # nothing stands before a file's first piece
            n += 1


def _candidates(batches):
    """Each piece as a candidate record, with the place of its successor relative to the block."""
    rows, held = [], 0
    schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in PIECE.split(", ")])

    def out():
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for file, block, n, at, piece in _numbered(batches):
        opening = not block and not n
        record = None if opening else parse_record(piece)
        size = len(piece) + (0 if opening else len(VERSION))
        rows.append((file, block, n, at, size, record and at + record[0], *(record and record[1] or (None,) * 6)))
        if len(rows) >= 10_000:
            yield out()
            rows = []
    if rows:
        yield out()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to) of every record.

    Size and digest are computed from the stored payload; a revisit has those of the payload it
    refers to. A file ends for the reader where no further record follows, as for any reader.
    """
    found = saved(_pieces(spark, path).mapInArrow(_candidates, PIECE))
    blocks = found.groupBy("file", "block").agg(F.sum("size").alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    ordered = Window.partitionBy("file").orderBy("at", "n")  # one archive file's records, without payloads
    chain = (found.join(blocks, ["file", "block"])
             .withColumns({"at": F.col("at") + F.col("base"), "next": F.col("next") + F.col("base")})
             .where("size > 0 and not (block = 0 and n = 0)")
             .withColumn("gap", F.coalesce((F.lag("next").over(ordered) != F.col("at")) | F.lag("next").over(ordered).isNull(), F.lit(True)))
             .withColumn("run", F.sum(F.col("gap").cast("long")).over(ordered)).drop("base", "gap"))
    chain = saved(chain)
    reached = saved(_reached(chain))
    real = chain.join(reached, ["file", "run"]).where("at >= entry")
    whole = real.where("record_type is not null")
    split = real.where("record_type is null and next is not null").select("file", "at", "next")
    columns = [f.split()[0] for f in RECORD.split(", ")]
    if split.isEmpty():
        return whole.select(*columns)
    return whole.select(*columns).unionAll(_joined(spark, path, chain, split))


def _reached(chain: DataFrame) -> DataFrame:
    """(file, run, entry): runs that a reader from the start of each file meets, and where it enters them."""
    ends = chain.groupBy("file", "run").agg(F.max_by("next", "at").alias("exit"))
    to = chain.select("file", F.col("at").alias("exit"), F.col("run").alias("to"))
    jumps = saved(ends.join(to, ["file", "exit"]).select("file", "run", "to", F.col("exit").alias("entry")))
    reached, n = saved(chain.where("at = 0").select("file", "run", F.lit(0).cast("long").alias("entry"))), 0
    while (now := reached.count()) > n:  # each round doubles how far a jump goes
        n = now
        reached = saved(reached.unionAll(
            reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")).distinct())
        onward = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("further"), F.col("entry").alias("later"))
        jumps = saved(jumps.join(onward, ["file", "to"]).select("file", "run", F.col("further").alias("to"), F.col("later").alias("entry")))
    return reached


def _joined(spark: SparkSession, path: str, chain: DataFrame, split: DataFrame) -> DataFrame:
    """Records whose payload holds version lines, put together from their pieces."""
    inside = split.withColumnRenamed("at", "start").withColumnRenamed("next", "end")
    parts = chain.select("file", "block", "n", "at").join(inside, "file").where("at >= start and at < end")

    def number(batches):
        for row in _numbered(batches):
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(
                row, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["file", "block", "n", "skip", "piece"])

    pieces = _pieces(spark, path).mapInArrow(number, "file string, block long, n long, skip long, piece binary").drop("skip")
    texts = parts.join(pieces, ["file", "block", "n"]).groupBy("file", "start").agg(
        F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("pieces"))

    def parse(batches):
        for batch in batches:
            for pieces in batch.column(0).to_pylist():
                record = parse_record(VERSION.join(p["piece"] for p in pieces))
                if record and record[1]:
                    yield pa.RecordBatch.from_arrays([pa.array([v], pa.string() if f.endswith("string") else pa.int64())
                                                      for v, f in zip(record[1], RECORD.split(", "))],
                                                     names=[f.split()[0] for f in RECORD.split(", ")])

    return texts.select("pieces").mapInArrow(parse, RECORD)
