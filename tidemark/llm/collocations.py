"""Phrases that hold together, counted as flow through a weighted de Bruijn graph.

An edge is a run of four words and joins the two nodes of three words that overlap in it. Near the
end of a piece of text the run is shorter; those edges end in their node. Whatever flows out of a node,
or ends there, once came through it, so the edges alone give the counts of all shorter phrases.
Where a node has a single way on, node and edge are one path with one count.

Edges are dealt out by their first word. First words that are too frequent for that are dealt
out by two words, and such pairs by three; their own counts are then put together at the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import by_size, col, saved

#: Words of the longest phrase.
LONGEST = 4
#: Bytes of text whose edges are counted before they are sent on, and whose edges meet in one group.
STEP_BYTES, GROUP_BYTES = 3 << 20, 5 << 20
#: Text that the most frequent first words are looked for in.
SAMPLE_BYTES = 32 << 20

#: Kind of each byte: 0 belongs to a word, 1 parts words, 2 parts pieces.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\v\f\r")] = 2


def read_edges(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """Runs of up to four words, one from each word on: rows of word numbers, zero after the end, and the words."""
    letters = np.frombuffer(text, np.uint8)
    kind = KIND[letters]
    inside = np.concatenate(([False], kind == 0, [False]))
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    number, words = _numbered(letters[kind == 0], ends - starts)
    number = np.concatenate((number, np.zeros(LONGEST, np.int32)))
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    ids = np.zeros((len(starts), LONGEST), np.int32)
    goes_on = np.ones(len(starts), bool)
    for i in range(LONGEST):
        if i:
            goes_on[:-i] &= piece[i:] == piece[:-i]
            goes_on[-i:] = False
        ids[:, i] = np.where(goes_on, number[i:i + len(starts)], 0)
    return ids, words


def _numbered(letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Numbers from 1 for words that follow each other without gaps, and the word of each number."""
    offsets = pa.py_buffer(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32))
    found = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(letters)]).dictionary_encode()
    return found.indices.to_numpy() + np.int32(1), [b"", *found.dictionary.to_pylist()]


def _pairs(ids: np.ndarray, at: int) -> np.ndarray:
    """Two neighbouring words as one number."""
    return ids[:, at].astype(np.int64) << 32 | ids[:, at + 1]


def sums(ids: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct runs in order, how often each occurs, and the flow through the run of the first 1 to 4 words that
    starts at each of them: zero where an earlier row already has that run."""
    first, second = _pairs(ids, 0), _pairs(ids, 2)
    order = np.lexsort((second, first))
    ids, first, second = ids[order], first[order], second[order]
    times = np.ones(len(ids), np.int64) if times is None else times[order]
    if not len(ids):
        return ids, times, [times] * LONGEST
    new = np.concatenate(([0], 1 + np.flatnonzero((first[1:] != first[:-1]) | (second[1:] != second[:-1]))))
    ids, times = ids[new], np.add.reduceat(times, new)
    flows, changed = [], np.zeros(len(ids) - 1, bool)
    for words in range(LONGEST):
        changed |= ids[1:, words] != ids[:-1, words]
        starts = np.concatenate(([0], 1 + np.flatnonzero(changed)))
        flow = np.zeros(len(ids), np.int64)
        flow[starts] = np.add.reduceat(times, starts)
        flow[ids[:, words] == 0] = 0
        flows.append(flow)
    return ids, times, flows


def phrases_of(ids: np.ndarray, words: list[bytes]) -> list[bytes]:
    return [b" ".join([words[i] for i in row if i]) for row in ids.tolist()]


def _by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Edges and words of a batch language by language, A-Z in lower case."""
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
        if text:
            texts.setdefault(lang, []).append(text.lower())
    for lang, found in texts.items():
        yield lang, *read_edges(b"\n".join(found))


def frequent_starts(texts: DataFrame, groups: int, total: int) -> dict[str, set[bytes]]:
    """First words, and first pairs of words, with more edges than half a group should hold; at most four for each group."""
    def count(batch: pa.RecordBatch) -> dict:
        langs, phrases, times = [], [], []
        for lang, ids, words in _by_lang(batch):
            ids, _, flows = sums(ids)
            for size in (1, 2):
                at = np.flatnonzero(flows[size - 1])
                langs += [lang] * len(at)
                phrases += phrases_of(ids[at, :size], words)
                times += flows[size - 1][at].tolist()
        return {"lang": pa.array(langs, pa.string()), "phrase": pa.array(phrases, pa.binary()), "n": pa.array(times, pa.int64())}

    part = texts.where(F.rand(7) < SAMPLE_BYTES / max(total, 1)) if total > SAMPLE_BYTES else texts
    counted = saved(part.mapInArrow(by_size(count, STEP_BYTES), "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    words = counted.where(~F.contains("phrase", F.lit(b" "))).agg(F.sum("n")).first()[0] or 0
    found: dict[str, set[bytes]] = {}
    for row in counted.where(F.col("n") * 2 * groups > words).collect():
        found.setdefault(row.lang, set()).add(bytes(row.phrase))
    return found


def phrase_counts(docs: DataFrame, least: int, lang: Column | str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, phrase, n): every phrase of 1 to 4 words that occurs at least ``least`` times, and n in (lang, '', n) for all words."""
    lang = F.coalesce(col(lang) if isinstance(lang, str) else lang, F.lit("und"))
    texts = docs.select(lang.cast("string").alias("lang"), col(text_col).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-total // GROUP_BYTES) or 1
    shared = docs.sparkSession.sparkContext.broadcast(frequent_starts(texts, groups, total) if groups > 1 else {})

    def deal(batch: pa.RecordBatch) -> dict:
        """Edges of a batch by the group that they go to, as numbers into the words of that group."""
        rows = {name: [] for name in ("lang", "group", "depth", "words", "ids", "times")}
        for lang, ids, words in _by_lang(batch):
            ids, times, _ = sums(ids)
            often = shared.value.get(lang, set())
            one = np.array([word in often for word in words])
            place = {word: i for i, word in enumerate(words)} if often else {}
            two = [place[a] << 32 | place[b] for a, b in (phrase.split(b" ") for phrase in often if b" " in phrase) if a in place and b in place]
            depth = 1 + one[ids[:, 0]] + (one[ids[:, 0]] & np.isin(_pairs(ids, 0), two))
            hashes = np.array([zlib.crc32(word) for word in words], np.uint64)
            mixed = np.zeros(len(ids), np.uint64)
            for i in range(3):
                mixed = np.where(depth > i, (mixed ^ hashes[ids[:, i]]) * np.uint64(0x9E3779B97F4A7C15), mixed)
                mixed ^= mixed >> np.uint64(29)
            key = (mixed % np.uint64(groups)).astype(np.int64) * 4 + depth
            order = np.argsort(key, kind="stable")
            key, ids, times = key[order], ids[order], times[order]
            cuts = np.flatnonzero(np.diff(key, prepend=-1)).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(key)]):
                used, own = np.unique(np.append(ids[a:b], 0), return_inverse=True)  # number 0 stays 0
                sent = (lang, int(key[a]) // 4, int(key[a]) % 4, b"\n".join([words[i] for i in used[1:].tolist()]),
                        own[:-1].reshape(-1, LONGEST).T.astype("<i4").tobytes(), times[a:b].astype("<i8").tobytes())
                for name, value in zip(rows, sent):
                    rows[name].append(value)
        return {name: pa.array(values, kind) for (name, values), kind in
                zip(rows.items(), (pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))}

    def flow(table: pa.Table) -> pa.Table:
        """Paths of one group: (phrase, shortest, n) stands for the phrase and its beginnings of at least ``shortest`` words."""
        depth, parts = table["depth"][0].as_py(), table["words"].to_pylist()
        letters = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        ends = np.flatnonzero(letters == 10)
        number, words = _numbered(letters[letters != 10], np.diff(ends, prepend=-1) - 1)
        ids, at = [], 0
        for part, own in zip(parts, table["ids"].to_pylist()):
            many = part.count(b"\n") + 1
            ids.append(np.append(np.int32(0), number[at:at + many])[np.frombuffer(own, "<i4").reshape(LONGEST, -1).T])
            at += many
        ids, _, flows = sums(np.concatenate(ids), np.frombuffer(b"".join(table["times"].to_pylist()), "<i8"))
        phrases, shortest, n = [], [], []
        for size in range(1, LONGEST + 1):
            own = flows[size - 1]
            # Beginnings shorter than the group's depth are also counted elsewhere.
            wanted = own >= (least if size >= depth else 1)
            if depth <= size < LONGEST:
                wanted &= own != flows[size]
            at = np.flatnonzero(wanted)
            down = np.full(len(at), size)
            for fewer in range(size - 1, depth - 1, -1):
                down -= (down == fewer + 1) & (flows[fewer - 1][at] == own[at])
            phrases += phrases_of(ids[at, :size], words)
            shortest += down.tolist()
            n += own[at].tolist()
        phrases.append(b"")
        shortest.append(0)
        n.append(int(flows[0].sum()))
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(n), pa.string()), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                         "shortest": pa.array(shortest, pa.int32()), "n": pa.array(n, pa.int64())})

    edges = texts.mapInArrow(by_size(deal, STEP_BYTES), "lang string, group long, depth int, words binary, ids binary, times binary")
    paths = edges.groupBy("lang", "group", "depth").applyInArrow(flow, "lang string, phrase string, shortest int, n long")
    words = F.split("phrase", " ", -1)
    each = F.transform(F.sequence("shortest", F.size(words)), lambda i: F.array_join(F.slice(words, 1, i), " "))
    counted = paths.select("lang", F.explode(F.when(F.col("phrase") == "", F.array(F.lit(""))).otherwise(each)).alias("phrase"), "n")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, inside: int = 80, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): phrases of 2 to 4 words that occur together more than their parts alone.

    Texts are parted at ``. , ; : ! ?`` and line ends, words at spaces and tabs, with A-Z in lower case. ``a``
    counts the phrase, at least ``least`` times; ``l`` and ``r`` count both sides of the cut at which
    ``score``, a million times the Dice coefficient, is lowest (ties: the first cut). ``n`` counts all words of
    the language; NULL is ``und``. A phrase is left out if a longer one that holds it occurs at least
    ``inside`` percent as often. Up to ``top`` phrases of each language are returned, by score, then count,
    then text. NULL and empty texts hold no words, repeated rows count each time, and an empty table gives no rows.
    """
    counts = saved(phrase_counts(docs, least, lang_col, text_col))
    words = F.split("phrase", " ", -1)
    found = counts.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    shorter = found.where("size > 2").select("lang", F.col("a").alias("longer"), F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: part(i, n))))).alias("phrase"))
    shorter = shorter.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    found = found.join(shorter, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * inside))

    cuts = found.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as long)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    every = counts.where("phrase = ''").select("lang", "n")
    return best.join(every, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
