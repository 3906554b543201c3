"""Removal of passages that occurred before, by level-wise doubling.

A window of ``window`` words can only repeat if every window of half that length inside it does.
The first level therefore looks at half-length windows, and of those only at the ones with the
smallest hash in some full window: equal full windows choose equal half windows. Those that occur
once are done with. Those that repeat are extended to twice the length, and full windows that
repeat are removed wherever they aren't the first.

In both levels a batch settles its own repeats, so a passage that a third of all documents hold
sends one row for each batch to the shuffle.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import LAST_ID, by_batch, col, spare_names, texts

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD[1]
    return x ^ (x >> np.uint64(29))


def sliding(x: np.ndarray, n: int, join) -> np.ndarray:
    """``join`` over every ``n`` neighbours, from runs of 1, 2, 4 ... of them; overlaps must not matter."""
    size = 1
    while size < n:
        step = min(size, n - size)
        x, size = join(x[:-step], x[step:]), size + step
    return x


def window_hashes(words: list[bytes], half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of half windows and full windows, and each full window's smallest half-window hash."""
    from xxhash import xxh3_64_digest

    hashes = np.frombuffer(b"".join(map(xxh3_64_digest, words)), "<u8")
    size, part = 1, hashes
    for bit in bin(half)[3:]:  # twice the length for each binary digit, and one word more for a 1
        part, size = scramble(part[:-size] * ODD[0] + part[size:]), 2 * size
        if bit == "1":
            part, size = scramble(part[:-1] * ODD[0] + hashes[size:]), size + 1
    whole = scramble(part[:-half] * ODD[0] + part[half:])
    return part, whole, sliding(part, half + 1, np.minimum)


def _candidates(half: int):
    """First level: half windows that stand for a full one, each document's own repeats settled."""
    def find(batch: pa.RecordBatch) -> dict:
        keys, rows, places = [], [], []
        for row, text in enumerate(texts(batch.column("text"))):
            words = text.split()
            if len(words) >= 2 * half:
                part, _, least = window_hashes(words, half)
                # The least of some window that holds it is the greatest of those windows' least.
                edge = np.zeros(half, np.uint64)
                chosen = np.flatnonzero(part == sliding(np.concatenate((edge, least, edge)), half + 1, np.maximum))
                keys.append(part[chosen])
                rows.append(np.full(len(chosen), row))
                places.append(chosen)
        key = np.concatenate(keys or [np.zeros(0, np.uint64)])
        row = np.concatenate(rows or [np.zeros(0, np.int64)])
        place = np.concatenate(places or [np.zeros(0, np.int64)])
        _, first, which, times = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        repeated = times[which] > 1
        spread = np.ones(len(key), bool)
        spread[first] = False  # one row speaks for the key; the others are known to repeat
        key = np.where(spread, scramble(key + np.arange(len(key), dtype=np.uint64) + ODD[0]), key)
        return {"key": pa.array(key.view(np.int64)), "repeated": pa.array(repeated),
                "id": batch.column("id").take(pa.array(row)), "tie": batch.column("tie").take(pa.array(row)),
                "place": pa.array(place.astype(np.int32))}
    return by_batch(find)


def _runs(changes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.concatenate(([0], np.flatnonzero(changes) + 1)) if n else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, n))


def _extended(half: int, names: list[str]):
    """Second level: full windows over repeated half windows, in runs that share their half window.

    ``names``: the columns of ids, ties, texts and places of repeated half windows.
    """
    def find(batch: pa.RecordBatch) -> dict:
        id_column, tie_column, text_column, all_places = (batch.column(n) for n in names)
        ids, ties, all_texts = id_column.to_numpy(), tie_column.to_numpy(), texts(text_column)
        keys, wholes, rows, places = [], [], [], []
        order = np.lexsort((ties, ids))
        copy = np.zeros(len(order), bool)  # a row with the id and text of the one before has the same windows
        copy[1:] = (ids[order[1:]] == ids[order[:-1]]) & (ties[order[1:]] == ties[order[:-1]])
        for row in order[~copy].tolist():
            if all_places[row].is_valid:
                part, whole, least = window_hashes(all_texts[row].split(), half)
                chosen = np.flatnonzero(np.isin(least, part[all_places[row].values.to_numpy()]))
                keys.append(least[chosen])
                wholes.append(whole[chosen])
                rows.append(np.full(len(chosen), row))
                places.append(chosen)
        none = [np.zeros(0, np.uint64)]
        key, whole = np.concatenate(keys or none), np.concatenate(wholes or none)
        row, place = (np.concatenate(x or none).astype(np.int64) for x in (rows, places))
        later = np.ones(len(key), bool)
        later[np.unique(whole, return_index=True)[1]] = False  # rows are in order, so the first is the earliest
        starts, lengths = _runs((key[1:] != key[:-1]) | (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
                                | (later[1:] != later[:-1]), len(key))
        settled, of = later[starts], pa.array(row[starts])
        own = np.where(settled, scramble(key[starts] + starts.astype(np.uint64) + ODD[0]), key[starts])
        hashes = [None if s else whole[a:a + n].tobytes() for s, a, n in zip(settled.tolist(), starts.tolist(), lengths.tolist())]
        return {"key": pa.array(own.view(np.int64)), "id": id_column.take(of), "tie": tie_column.take(of),
                "place": pa.array(place[starts].astype(np.int32)), "n": pa.array(lengths.astype(np.int32)),
                "hashes": pa.array(hashes, pa.binary())}
    return by_batch(find)


def _later(batches):
    """Runs of windows that aren't the first of their kind; rows come sorted by key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held).combine_chunks()
        key = table.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
        if cut:
            yield _resolve(table.slice(0, cut))
            held = table.slice(cut).to_batches()
    if held:
        yield _resolve(pa.Table.from_batches(held))


def _resolve(table: pa.Table) -> pa.RecordBatch:
    table = table.combine_chunks()
    n, first = table.column("n").to_numpy(), table.column("place").to_numpy().astype(np.int64)
    hashes, known = table.column("hashes").to_pylist(), table.column("hashes").is_null().to_numpy()
    open_rows = np.flatnonzero(~known)
    whole = np.frombuffer(b"".join(h for h in hashes if h is not None), "<u8")
    row = np.repeat(open_rows, n[open_rows])
    place = np.arange(len(row)) - np.repeat(np.cumsum(n[open_rows]) - n[open_rows], n[open_rows]) + first[row]
    key, ids, ties = (table.column(c).to_numpy()[row] for c in ("key", "id", "tie"))
    order = np.lexsort((place, ties, ids, whole, key))
    start = np.ones(len(row), bool)
    start[1:] = (whole[order[1:]] != whole[order[:-1]]) | (key[order[1:]] != key[order[:-1]])
    first_of = order[np.maximum.accumulate(np.where(start, np.arange(len(row)), 0))]
    later = np.zeros(len(row), bool)  # copies of the first window's row hold that same window
    later[order] = (ids[order] != ids[first_of]) | (ties[order] != ties[first_of]) | (place[order] != place[first_of])
    row, place = row[later], place[later]
    starts, lengths = _runs((row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1), len(row))
    of = pa.array(np.concatenate((np.flatnonzero(known), row[starts])))
    return pa.RecordBatch.from_pydict({
        "id": table.column("id").combine_chunks().take(of), "tie": table.column("tie").combine_chunks().take(of),
        "place": pa.array(np.concatenate((first[known], place[starts])).astype(np.int32)),
        "n": pa.array(np.concatenate((n[known], lengths)).astype(np.int32))})


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   single_spaces: bool = False) -> DataFrame:
    """``docs`` without the words of passages that start earlier in another place.

    A word goes if one of the windows of ``window`` words around it also starts in a document with
    a smaller id, or earlier in its own; windows are judged on the input. Columns ``n_words`` and
    ``n_removed`` are added, lengthened by underscores if ``docs`` has such names. White space
    around the words that stay is kept, or is one space each with ``single_spaces``.

    A NULL text stays NULL and has no words. Rows without an id count as the last ones. Different
    rows with one id are ordered by a hash of the text; rows that repeat id and text are one
    document and keep or lose the same words. An empty table gives no rows.
    """
    if window < 4 or window % 2:
        raise ValueError("window must be an even number of at least 4 words")
    half = window // 2
    key, tie, places, spans, n_words, n_removed = spare_names(docs, "key", "tie", "places", "spans", "n_words", "n_removed")
    # Both joins below read this one frame in full, so Spark shuffles the texts once and reads them twice.
    keyed = docs.withColumns({key: F.coalesce(col(id_col).cast("long"), F.lit(LAST_ID)), tie: F.xxhash64(col(text_col))})
    seen = keyed.select(F.col(key).alias("id"), F.col(tie).alias("tie"), col(text_col).alias("text")).mapInArrow(
        _candidates(half), "key long, repeated boolean, id long, tie long, place int")
    seen = seen.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("key")))
    repeated = seen.where("repeated or times > 1").groupBy(F.col("id").alias(key), F.col("tie").alias(tie)).agg(
        F.collect_set("place").alias(places))
    windows = keyed.join(repeated, [key, tie], "left").mapInArrow(
        _extended(half, [key, tie, text_col, places]), "key long, id long, tie long, place int, n int, hashes binary")
    later = windows.repartition("key").sortWithinPartitions("key").mapInArrow(_later, "id long, tie long, place int, n int")

    spans_of = later.groupBy(F.col("id").alias(key), F.col("tie").alias(tie)).agg(
        F.collect_set(F.struct("place", "n")).alias(spans))
    marked = keyed.join(spans_of, [key, tie], "left").drop(key, tie)
    at = marked.columns.index(text_col)

    def cut(batches):
        for batch in batches:
            kept, n_all, n_gone = [], [], []
            for text, there in zip(batch.column(at).cast(pa.binary()).to_pylist(), batch.column(spans)):
                words = (text or b"").split()
                gone = np.zeros(len(words) + 1, np.int64)
                if there.is_valid:
                    place, n = (x.to_numpy() for x in there.values.flatten())
                    np.add.at(gone, place, 1)
                    np.add.at(gone, place + n + window - 1, -1)
                stays = np.cumsum(gone)[:-1] == 0
                n_all.append(len(words))
                n_gone.append(len(words) - int(np.count_nonzero(stays)))
                if text is not None and single_spaces:
                    text = b" ".join([w for w, s in zip(words, stays.tolist()) if s] if n_gone[-1] else words)
                elif n_gone[-1]:
                    text = _without(text, stays)
                kept.append(text)
            columns = {f: c for f, c in zip(batch.schema.names, batch.columns) if f != spans}
            columns[text_col] = pa.array(kept, pa.binary()).cast(pa.string())
            columns |= {n_words: pa.array(n_all, pa.int64()), n_removed: pa.array(n_gone, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    schema = marked.drop(spans).withColumn(n_words, F.lit(0).cast("long")).withColumn(n_removed, F.lit(0).cast("long")).schema
    return marked.mapInArrow(cut, schema)


def _without(text: bytes, stays: np.ndarray) -> bytes:
    """The text without some of its words, each taken with the white space before it."""
    ends = np.array([m.end() for m in WORD.finditer(text)])
    starts = np.concatenate(([0], ends[:-1]))
    first, n = _runs(stays[1:] != stays[:-1], len(stays))
    parts = [text[starts[a]:ends[a + k - 1]] for a, k in zip(first.tolist(), n.tolist()) if stays[a]]
    return b"".join(parts).lstrip() if not stays[0] else b"".join(parts)
