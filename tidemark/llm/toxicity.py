"""Toxic passages by maximum-scoring segments.

Each word has a log-odds score, learned from labelled documents for the longest prefix of it that
enough of them hold, with a Dirichlet prior at the overall share of toxic documents. Inflected
forms of an insult so share what is known of their stem. A linear scan over a document's words
finds every maximal passage; an extreme-value law for passages in clean text says which of them
are significant at the document's length. What they exceed the law's expectation by is summed, and
a logistic curve turns that into a probability.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import by_batch, col, texts

#: Letters of the shortest and the longest prefix that are counted.
PREFIX = (3, 9)
#: Labelled documents that must hold a prefix before it has a score of its own.
LEAST_DOCS = 5
#: Weight of the prior, in documents.
PRIOR = 3.0
#: Every word costs this much, so a passage ends where its toxic words do.
DRIFT = 0.25
MEMO_WORDS = 200_000


def letters(word: bytes) -> str:
    """Lower case, accents composed, without signs and digits at the ends."""
    text = unicodedata.normalize("NFC", word.decode("utf-8", "replace")).lower()
    while text and not text[0].isalpha():
        text = text[1:]
    while text and not text[-1].isalpha():
        text = text[:-1]
    return text


def prefixes(word: str) -> list[str]:
    return [word[:n] for n in range(min(PREFIX[0], len(word)), min(PREFIX[1], len(word)) + 1) if n]


class WordScores(dict):
    """word -> score as a packed float; a memo that starts anew when it is full."""

    def __init__(self, known: dict[str, float]):
        super().__init__()
        self.known = known

    def __missing__(self, word: bytes) -> bytes:
        score = next((self.known[p] for p in reversed(prefixes(letters(word))) if p in self.known), 0.0)
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = packed = pack("<f", score - DRIFT)
        return packed


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring passages (start, end, score) in linear time, after Ruzzo and Tompa."""
    total = np.concatenate(([0.0], np.cumsum(scores, dtype=float)))
    found: list[tuple[int, int, float, float]] = []  # start, end, sums before and after
    for at in np.flatnonzero(scores > 0).tolist():
        start, low, high = at, total[at], total[at + 1]
        while True:
            before = next((i for i in range(len(found) - 1, -1, -1) if found[i][2] < low), None)
            if before is None or found[before][3] >= high:
                found.append((start, at + 1, low, high))
                break
            start, low = found[before][0], found[before][2]
            del found[before:]
    return [(a, b, high - low) for a, b, low, high in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of prefixes, the size of the extreme-value law and the logistic curve."""

    known: dict[str, float]
    log_size: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, scores: np.ndarray, level: float = 0.0) -> list[tuple[int, int, float]]:
        """Passages whose score is beyond what the best one of clean text this long is expected to have."""
        usual = self.log_size + np.log(max(1, len(scores)))
        return [(a, b, s - usual) for a, b, s in segments(scores) if s - usual > level]

    def evidence(self, scores: np.ndarray) -> float:
        return float(sum(x for _, _, x in self.passages(scores)))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.asarray(evidence) + self.offset, -30, 30)))


def _scores(words: WordScores, text: bytes) -> np.ndarray:
    return np.frombuffer(b"".join(map(words.__getitem__, text.split())), "<f4")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_docs: int = 40_000) -> ToxicityModel:
    """Learn from labelled documents; rows without a label play no part.

    At most about ``max_docs`` documents, picked by a hash of the id, are used: three quarters for
    the word scores, the rest for the extreme-value law and the curve. Without a toxic and a clean
    document among them the model finds nothing toxic.
    """
    known = labels.where(col(label_col).isNotNull()).select(
        col(id_col).alias("id"), (col(label_col) > 0).alias("toxic")).dropDuplicates(["id"])
    share = min(1.0, max_docs / max(1, known.count()))
    bucket = F.pmod(F.xxhash64("id", F.lit("toxicity")), F.lit(1 << 20))
    known = known.where(bucket < int(share * (1 << 20)))
    rows = docs.select(col(id_col).alias("id"), col(text_col).alias("text")).join(F.broadcast(known), "id")  # at most about max_docs labels
    later = F.pmod(F.xxhash64("id", F.lit("curve")), F.lit(4)) == 0

    def held(batch: pa.RecordBatch) -> dict:
        words, toxic = [], []
        for text, label in zip(texts(batch.column(0)), batch.column(1).to_pylist()):
            own = {p for w in set(text.split()) for p in prefixes(letters(w))}
            words += own
            toxic += [int(label)] * len(own)
        return {"prefix": pa.array(words, pa.string()), "toxic": pa.array(toxic, pa.int32())}

    sizes = {r["toxic"]: r["count"] for r in rows.where(~later).groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, offset=-30.0)
    base = sizes[True] / sum(sizes.values())
    counted = rows.where(~later).select("text", "toxic").mapInArrow(by_batch(held), "prefix string, toxic int")
    counted = counted.groupBy("prefix").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
    chance = (F.col("toxic") + PRIOR * base) / (F.col("n") + PRIOR)
    score = F.log(chance / (1 - chance)) - float(np.log(base / (1 - base)))
    scored = counted.where(F.col("n") >= LEAST_DOCS).select("prefix", score.alias("score")).toPandas()
    model = ToxicityModel(dict(zip(scored["prefix"], np.where(scored["score"].abs() < 1, 0.0, scored["score"]).tolist())))

    tail = _evidence(rows.where(later), model, "id", "text", ["toxic"], best=True).toPandas()
    clean = tail[~tail["toxic"] & (tail["n"] > 0)]
    if clean.empty or not tail["toxic"].any():
        return ToxicityModel({}, offset=-30.0)
    # Log-odds make the law's rate one; the mean of the best passages in clean text gives its size.
    size = float((clean["best"] - np.log(clean["n"])).mean()) - np.euler_gamma
    model = ToxicityModel(model.known, log_size=max(size, -np.log(clean["n"].mean())))
    found = _evidence(rows.where(later), model, "id", "text", ["toxic"]).toPandas()
    slope, offset = _logistic(found["evidence"].to_numpy(), found["toxic"].to_numpy().astype(float))
    return ToxicityModel(model.known, model.log_size, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, with a small ridge so that separable rows end too."""
    scale = max(float(np.abs(x).max()), 1.0)
    rows, weights = np.column_stack((x / scale, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (y - p) - 1e-3 * weights
        weights = weights + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), slope)
    return float(weights[0] / scale), float(weights[1])


def _evidence(docs: DataFrame, model: ToxicityModel, id_col: str, text_col: str, more: list[str], best: bool = False) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the documents it learned from
    column = "best" if best else "evidence"

    def score(batches):
        model = shared.value
        words = WordScores(model.known)
        for batch in batches:
            rows = [_scores(words, t) for t in texts(batch.column(1))]
            values = [max((s for _, _, s in segments(r)), default=0.0) if best else model.evidence(r) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array([len(r) for r in rows], pa.int64()),
                                              pa.array(values, pa.float64())], names=["id", *more, "n", column])

    frame = docs.select(col(id_col).alias("id"), col(text_col).alias("text"), *more)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in frame.drop("text").schema)
    return frame.mapInArrow(score, f"{kinds}, n long, {column} double")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score): the probability that each whole text is toxic.

    NULL and empty texts have no passages and get the score of clean text. Repeated rows are
    scored each for itself; an empty table gives no rows.
    """
    found = _evidence(docs, model, id_col, text_col, [])
    z = F.lit(model.slope) * F.col("evidence") + F.lit(model.offset)
    return found.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), z))))).alias("score"))


def toxic_passages(docs: DataFrame, model: ToxicityModel, level: float = 3.0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, end, excess, passage): every passage beyond ``level``, by word positions."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches):
        words = WordScores(shared.value.known)
        for batch in batches:
            rows = [(i, a, b, x, b" ".join(t.split()[a:b]).decode("utf-8", "replace"))
                    for i, t in zip(batch.column(0).to_pylist(), texts(batch.column(1)))
                    for a, b, x in shared.value.passages(_scores(words, t), level)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.string()))],
                names=["id", "start", "end", "excess", "passage"])

    return docs.select(col(id_col).cast("long"), col(text_col)).mapInArrow(
        find, "id long, start long, end long, excess double, passage string")


def keep_civil(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose score reaches ``threshold``; columns and texts stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches):
        words = WordScores(shared.value.known)
        for batch in batches:
            found = np.array([shared.value.evidence(_scores(words, t)) for t in texts(batch.column(at))], float)
            yield batch.filter(pa.array(shared.value.probability(found) < threshold))

    return docs.mapInArrow(keep, docs.schema)
