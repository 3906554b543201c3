"""URL filters: listed hosts and paths first, a character language model for the rest.

Two smoothed Markov models of variable order, one of accepted and one of rejected URLs, score each
character after the eight before it, falling back to shorter contexts where they have seen little.
Contexts of up to three signs fit a small table; longer ones are counted in a distributed table that
grows with the URLs. The mean log-likelihood difference of a URL is compared with a threshold
calibrated on labelled URLs that the models haven't seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import by_batch, col, saved, spare_names, texts

#: Letters, one sign for all digits, the signs that structure URLs, and one for all else; 0 pads and ends.
SIGNS = 32
#: Signs in the longest context of the small table.
ORDER = 3
#: Bytes in longer contexts, which tell all characters apart.
LONGER = (5, 8)
LONGEST = max(LONGER)
#: At most so many runs of bytes, the most frequent ones, are known to every task; the others are joined.
FREQUENT = 50_000


def _alphabet() -> np.ndarray:
    code = np.full(256, SIGNS - 1, np.uint8)
    for i in range(26):
        code[ord("a") + i] = code[ord("A") + i] = 1 + i
    code[ord("0"):ord("9") + 1] = 27
    for i, sign in enumerate("./-"):
        code[ord(sign)] = 28 + i
    code[:2] = 0
    return code


CODE = _alphabet()


@dataclass(frozen=True)
class UrlRule:
    """``host`` and all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[UrlRule], host: Column, path: Column) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, NULL if none does."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text, verdict = F.when(fits, rule.text).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def _grams(urls: list[bytes]) -> np.ndarray:
    """Each byte of the URLs, and each end, with the ``LONGEST`` bytes before it; 0 pads and 1 ends."""
    joined = b"".join(bytes(LONGEST) + url.replace(b"\0", b"\1") + b"\1" for url in urls)
    runs = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), LONGEST + 1)
    return np.ascontiguousarray(runs[runs[:, -1] != 0]).view(f"S{LONGEST + 1}").ravel()


def _counts(urls: DataFrame) -> DataFrame:
    """(gram, good, bad): how often each run of bytes occurs in accepted and in rejected URLs."""
    def count(batch: pa.RecordBatch) -> dict:
        urls, good = texts(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        gram, at = np.unique(_grams(urls), return_inverse=True)
        good = np.bincount(at, np.repeat(good, [len(u) + 1 for u in urls]), len(gram)).astype(np.int64)
        return {"gram": pa.array(gram.tolist(), pa.binary()), "good": good, "bad": np.bincount(at, minlength=len(gram)) - good}

    found = urls.mapInArrow(by_batch(count), "gram binary, good long, bad long")
    return found.groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))


def _places(grams: list[bytes]) -> np.ndarray:
    """For each run of bytes, the number of the four signs that it ends in."""
    last = np.frombuffer(b"".join(grams), np.uint8).reshape(-1, LONGEST + 1)[:, -ORDER - 1:]
    return CODE[last].astype(np.int64) @ SIGNS ** np.arange(ORDER, -1, -1)


def _small_table(counts: DataFrame) -> np.ndarray:
    """How often each run of four signs occurs in rejected (0) and accepted (1) URLs; at most 32 ** 4 rows."""
    def count(batches):
        total = np.zeros((2, SIGNS ** (ORDER + 1)), np.int64)
        for batch in batches:
            if batch.num_rows:
                place = _places(batch.column(0).to_pylist())
                for kind in (0, 1):
                    np.add.at(total[kind], place, batch.column(2 - kind).to_numpy())
        place = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_pydict({"place": place, "bad": total[0, place], "good": total[1, place]})

    found = counts.select("gram", "good", "bad").mapInArrow(count, "place long, bad long, good long").groupBy("place").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    total = np.zeros((2, SIGNS ** (ORDER + 1)))
    total[:, found["place"]] = found[["bad", "good"]].to_numpy().T
    return total


def _chances(counts: np.ndarray) -> np.ndarray:
    """Probability of the last of four signs; each context leans on the next shorter one.

    A context with n characters of k kinds trusts its own counts by n / (n + k).
    """
    chance = np.full((1,) * ORDER + (SIGNS,), 1 / SIGNS)
    cube = counts.reshape((SIGNS,) * (ORDER + 1))
    for order in range(ORDER + 1):
        own = cube.sum(axis=tuple(range(ORDER - order)), keepdims=True)
        n, kinds = own.sum(-1, keepdims=True), (own > 0).sum(-1, keepdims=True)
        chance = np.where(n > 0, (own + kinds * chance) / np.maximum(n + kinds, 1), chance)
    return chance.reshape(-1)


@dataclass(frozen=True)
class UrlModel:
    """Chances of short runs in rejected and accepted URLs, counts of long ones, and the least mean that is accepted."""

    chances: np.ndarray
    counts: DataFrame
    threshold: float = 0.0


def _differences(grams: DataFrame, model: UrlModel) -> DataFrame:
    """``grams`` with the log-likelihood difference of each run's last byte."""
    columns, rows = grams.columns, grams
    for order in LONGER:
        tail = lambda size: F.substring("gram", LONGEST - order + 1, size)
        seen = model.counts.groupBy(tail(order + 1).alias(f"tail{order}")).agg(F.sum("bad").alias(f"bad{order}"), F.sum("good").alias(f"good{order}"))
        total = seen.groupBy(F.substring(f"tail{order}", 1, order).alias(f"context{order}")).agg(
            *[f(kind + str(order)).alias(f"{name}_{kind}{order}") for kind in ("bad", "good")
              for name, f in (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))])
        rows = (rows.withColumns({f"tail{order}": tail(order + 1), f"context{order}": tail(order)})
                .join(seen, f"tail{order}", "left").join(total, f"context{order}", "left").drop(f"tail{order}", f"context{order}"))
    rows = rows.fillna(0)
    shared = grams.sparkSession.sparkContext.broadcast(model.chances)

    def compare(batch: pa.RecordBatch) -> dict:
        number = lambda name: batch.column(name).to_numpy()
        logs, place = [], _places(batch.column("gram").to_pylist())
        for i, kind in enumerate(("bad", "good")):
            chance = shared.value[i][place]
            for order in LONGER:
                n, kinds = number(f"all_{kind}{order}"), number(f"kinds_{kind}{order}")
                chance = np.where(n > 0, (number(kind + str(order)) + kinds * chance) / np.maximum(n + kinds, 1), chance)
            logs.append(np.log(chance))
        return {**{c: batch.column(c) for c in columns}, "difference": logs[1] - logs[0]}

    return rows.mapInArrow(by_batch(compare), grams.withColumn("difference", F.lit(0.0)).schema)


def fit_urls(urls: DataFrame) -> UrlModel | None:
    """Learn from all rows of (url, accepted boolean).

    A hash of the URL sets a quarter aside. The threshold is where the models, fitted to the rest,
    tell that quarter's two kinds apart best; then both are fitted to all rows. With one kind
    only, or none, there is no model.
    """
    urls = urls.where("url is not null and accepted is not null").select("url", "accepted")
    aside = F.pmod(F.xxhash64("url"), F.lit(4)) == 0
    fitted, rest = saved(_counts(urls.where(~aside))), saved(_counts(urls.where(aside)))
    small, small_rest = _small_table(fitted), _small_table(rest)
    if not (small.sum(1) > 0).all() or not (small_rest.sum(1) > 0).all():
        return None
    scored = score_urls(urls.where(aside), UrlModel(np.stack([_chances(c) for c in small]), fitted), "url", ["accepted"])
    bins = scored.groupBy(F.round("score", 2).alias("score")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).orderBy("score").toPandas()
    # Accepting from a bin on keeps the good ones there and above, and rejects the bad ones below.
    good, bad = bins["good"].to_numpy(), bins["bad"].to_numpy()
    right = good[::-1].cumsum()[::-1] / good.sum() + (bad.cumsum() - bad) / bad.sum()
    best = int(right.argmax())
    threshold = (bins["score"][best] + bins["score"][max(0, best - 1)]) / 2  # half-way to the rejected ones
    return UrlModel(np.stack([_chances(c) for c in small + small_rest]), fitted.unionAll(rest), float(threshold))


def score_urls(pages: DataFrame, model: UrlModel | None, url_col: str = "url", more: list[str] | None = None) -> DataFrame:
    """Columns ``more`` and the mean log-likelihood difference, ``score``; NULL and empty URLs have that of an end.

    ``score`` is lengthened by underscores if ``more`` has such a name. Without a model all scores are 0.
    """
    kept = pages.select(*[col(c) for c in (pages.columns if more is None else more)])
    names = kept.columns
    score, url, row, known, size, rare = spare_names(kept, "score", "url_bytes", "row", "known", "size", "rare")
    if model is None:
        return kept.withColumn(score, F.lit(0.0))
    frame = pages.select(*[col(c) for c in names], F.coalesce(col(url_col), F.lit("")).alias(url))

    def occurring(batch: pa.RecordBatch) -> dict:
        gram, n = np.unique(_grams(texts(batch.column(0))), return_counts=True)
        return {"gram": pa.array(gram.tolist(), pa.binary()), "n": n}

    grams = frame.select(col(url)).mapInArrow(by_batch(occurring), "gram binary, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = saved(_differences(grams, model))
    often = F.col("n") * FREQUENT >= (grams.agg(F.sum("n")).first()[0] or 0)
    shared = pages.sparkSession.sparkContext.broadcast({bytes(r[0]): r[1] for r in grams.where(often).select("gram", "difference").collect()})

    def split(batch: pa.RecordBatch) -> dict:
        sums, sizes, others = [], [], []
        for text in texts(batch.column(url)):
            runs = _grams([text]).tolist()
            values = [shared.value.get(run) for run in runs]
            sums.append(sum(v for v in values if v is not None))
            sizes.append(len(runs))
            others.append([run for run, v in zip(runs, values) if v is None])
        return {**{c: batch.column(c) for c in names}, known: pa.array(sums, pa.float64()), size: pa.array(sizes, pa.int64()),
                rare: pa.array(others, pa.list_(pa.binary()))}

    schema = kept.withColumns({known: F.lit(0.0), size: F.lit(0).cast("long"), rare: F.array().cast("array<binary>")}).schema
    rows = saved(frame.mapInArrow(by_batch(split), schema).withColumn(row, F.monotonically_increasing_id()))
    rest = (rows.select(col(row), F.explode(col(rare)).alias("gram")).join(grams.where(~often), "gram")
            .groupBy(row).agg(F.sum("difference").alias(score)))
    total = col(known) + F.coalesce(col(score), F.lit(0.0))
    return rows.join(rest, row, "left").select(*[col(c) for c in names], F.round(total / col(size), 9).alias(score))


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) of every row.

    The longest fitting rule decides. URLs that no rule fits are judged by the models, which learn
    from all URLs that a rule decides. A NULL URL, or one without ``://``, has an empty host and
    path and is judged by the models too. Repeated rows stay; an empty table gives no rows.
    """
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    parts = (pages.select(col(id_col).alias("id"), col(url_col).alias("url"))
             .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
             .withColumns({"rule": rule, "listed": verdict}))
    model = fit_urls(parts.where("listed is not null").select("url", (F.col("listed") == "allow").alias("accepted")))
    scored = score_urls(parts, model, "url", ["id", "host", "path", "rule", "listed"])
    judged = F.when(F.col("score") >= (model.threshold if model else 0.0), "allow").otherwise("block")
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule",
                         F.coalesce("listed", judged).alias("verdict"), "score")
