"""Benchmark questions in training documents, also with other numbers, names or units.

Both sides are reduced to templates: numbers, units and names become typed placeholders. Windows
of template words are joined by hash; where they line up, the placeholders' values are compared. A
run of windows counts if each value of the question always stands for the same value in the
document; of other runs only what is verbatim counts. A capital at the start of a sentence is read
both ways, as that of a sentence and as that of a name, unless the word is ordinary. Benchmarks are small next to a corpus, so their windows go to every task, in blocks of a
fixed size if there are many; documents are never shuffled.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import by_batch, col, texts
from tidemark.llm.substring import ODD, scramble

#: Words of benchmark text that one scan of the documents looks for.
BLOCK_WORDS = 1_000_000
MEMO_WORDS = 150_000
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(st|nd|rd|th|%|€|[a-zµ]{1,3})?")
UNITS = frozenset((
    "% percent km m cm mm mi miles mile feet ft inches inch kg g mg lb lbs pounds ounces tons tonnes l ml litres liters gallons "
    "s sec seconds second min minutes minute h hours hour days day weeks week months month years year "
    "$ € £ dollars dollar cents euros euro pounds usd eur degrees °c °f kmh km/h mph w kw v").split())
#: The lowest bits of a word's value: it may be a name; a sentence ends after it; it is a slot already; it is ordinary.
NAME, ENDS, SLOT, ORDINARY = 1, 2, 4, 8
#: An ordinary word has no capital in one of so many documents at least; names are seldom written so.
SELDOM = 10
PUNCTUATION = ".,;:!?()[]{}\"'«»“”„…"


class Templates(dict):
    """word -> 64 bits: a hash of its template form, and four flags in the lowest bits."""

    def __init__(self, ordinary: frozenset[str] = frozenset()):
        super().__init__()
        self.ordinary = ordinary

    def __missing__(self, word: bytes) -> bytes:
        from xxhash import xxh3_64_intdigest

        text = word.decode("utf-8", "replace")
        core = text.strip(PUNCTUATION) or text
        flags = ENDS * (text.rstrip("\"')]»”")[-1:] in tuple(".!?:"))
        low = core.lower()
        if NUMBER.fullmatch(low):
            low, flags = "<number>", flags | SLOT
        elif low in UNITS:
            low, flags = "<unit>", flags | SLOT
        elif core[0].isupper() and core[1:].islower():
            flags |= NAME | ORDINARY * (low in self.ordinary)
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = value = (xxh3_64_intdigest(low.encode()) & ~15 | flags).to_bytes(8, "little")
        return value


def template(words: list[bytes], forms: Templates) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash of each word's template form, and whether it is a slot, in two readings.

    Capitals inside a sentence are names; in the second reading those of its first word are too,
    unless that word is ordinary.
    """
    value = np.frombuffer(b"".join(map(forms.__getitem__, words)), "<u8")
    flags = value & np.uint64(15)
    capital, slot = (flags & np.uint64(NAME)).astype(bool), (flags & np.uint64(SLOT)).astype(bool)
    inside = capital.copy()
    if len(inside):
        inside[0] = False
        inside[1:] &= ~(flags[:-1] & np.uint64(ENDS)).astype(bool)
    anywhere = inside | capital & ~(flags & np.uint64(ORDINARY)).astype(bool)
    return [(np.where(name, np.uint64(16), value & ~np.uint64(15)), name | slot) for name in (inside, anywhere)]


def windows(form: np.ndarray, size: int) -> np.ndarray:
    out = form[:max(0, len(form) - size + 1)]
    for i in range(1, size):
        out = scramble(out * ODD[0] + form[i:i + len(out)])
    return out


class Questions:
    """Template windows of some benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple[int, bytes]], size: int, ordinary: frozenset[str] = frozenset()):
        self.ids, self.words, self.size = [i for i, _ in items], [t.split() for _, t in items], size
        self.forms = Templates(ordinary)
        self.item_of, self.slots, hashes = [], [], []  # of each reading; the second only if it differs
        for item, words in enumerate(self.words):
            first, second = template(words, self.forms)
            for form, slots in [first] if (first[1] == second[1]).all() else [first, second]:
                self.item_of.append(item)
                self.slots.append(slots)
                hashes.append(windows(form, size))
        count = [len(h) for h in hashes]
        self.count = [max(0, len(w) - size + 1) for w in self.words]
        all_hashes = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        order = np.argsort(all_hashes, kind="stable")
        self.hash = all_hashes[order]
        self.reading = np.repeat(np.arange(len(count)), count)[order]
        self.place = np.concatenate([np.arange(n) for n in count] or [np.zeros(0, int)])[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hash >> np.uint64(42)] = True
        self.forms.clear()

    def found_in(self, text: bytes, share: float, run: int) -> Iterator[tuple[int, float, int]]:
        """(item id, share of its windows, longest run of words) of each question in the text."""
        words = text.split()
        (form, names), (other, more_names) = template(words, self.forms)
        own = windows(form, self.size)
        at = np.flatnonzero(self.maybe[own >> np.uint64(42)])
        hashes = own[at]
        if (names != more_names).any():
            second = windows(other, self.size)
            more = np.flatnonzero((second != own) & self.maybe[second >> np.uint64(42)])
            at, hashes = np.concatenate((at, more)), np.concatenate((hashes, second[more]))
        low, high = (np.searchsorted(self.hash, hashes, side) for side in ("left", "right"))
        lines: dict[tuple[int, int], set[int]] = defaultdict(set)
        for place, a, b in zip(at.tolist(), low.tolist(), high.tolist()):
            for k in range(a, b):
                lines[int(self.reading[k]), place - int(self.place[k])].add(int(self.place[k]))
        consistent: dict[int, set[int]] = defaultdict(set)
        covered: dict[int, set[int]] = defaultdict(set)
        for (reading, shift), places in lines.items():
            item = self.item_of[reading]
            for part in _runs(sorted(places)):
                changed = self._changed(reading, shift, part, words)
                if changed is None:
                    consistent[item].update(part)
                    covered[item].update(part)
                else:
                    covered[item].update(p for p in part if changed.isdisjoint(range(p, p + self.size)))
        for item, places in covered.items():
            longest = _longest(places) + self.size - 1 if places else 0
            # Next to values that contradict each other, a verbatim run must be longer than ``run``.
            if places and (len(places) >= share * self.count[item] or longest > run
                           or longest == run and _longest(consistent[item]) + self.size - 1 == run):
                yield self.ids[item], len(places) / self.count[item], longest

    def _changed(self, reading: int, shift: int, places: list[int], words: list[bytes]) -> set[int] | None:
        """Where a run has other values than the question; None if each value stands for one value of the document."""
        there, changed, fits = {}, set(), True
        slots, question = self.slots[reading], self.words[self.item_of[reading]]
        for at in range(places[0], places[-1] + self.size):
            ours, theirs = question[at], words[at + shift]
            if slots[at]:
                ours, theirs = (w.strip(b".,;:!?()\"'").lower() for w in (ours, theirs))
                fits &= there.setdefault(ours, theirs) == theirs
                if ours != theirs:
                    changed.add(at)
        return None if fits else changed


def _runs(places: list[int]) -> list[list[int]]:
    runs: list[list[int]] = []
    for place in places:
        if runs and place == runs[-1][-1] + 1:
            runs[-1].append(place)
        else:
            runs.append([place])
    return runs


def _longest(places: set[int]) -> int:
    return max(map(len, _runs(sorted(places))), default=0)


def ordinary_words(docs: DataFrame, benchmark: DataFrame, text_col: str, item_text: str) -> frozenset[str]:
    """Words that the benchmark has with a capital and that texts also hold without one, not just seldom."""
    def capitals(batch: pa.RecordBatch) -> dict:
        cores = {w.strip(PUNCTUATION) for t in texts(batch.column(0)) for w in t.decode().split()}
        return {"word": pa.array([c for c in cores if c[:1].isupper() and c[1:].islower()], pa.string())}

    items = benchmark.select(col(item_text).alias("text"))
    found = [r.word for r in items.mapInArrow(by_batch(capitals), "word string").distinct().collect()]
    wanted = docs.sparkSession.sparkContext.broadcast(frozenset(w.encode() for f in found for w in (f, f.lower())))

    def count(batches):
        times = Counter()
        for batch in batches:
            for text in texts(batch.column(0)):
                times.update(wanted.value.intersection(text.split()))
        yield pa.RecordBatch.from_pydict({"word": pa.array([w.decode() for w in times], pa.string()),
                                          "n": pa.array(times.values(), pa.int64())})

    counts = docs.select(col(text_col).alias("text")).unionAll(items).mapInArrow(count, "word string, n long")
    times = {r.word: r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return frozenset(f.lower() for f in found if times.get(f.lower(), 0) * SELDOM > times.get(f, 0))


def question_blocks(benchmark: DataFrame, size: int, id_col: str, text_col: str, ordinary: frozenset[str]) -> Iterator[Questions]:
    """The benchmark in blocks that fit every task; an item of fewer words than a window has none."""
    items, words = [], 0
    for row in benchmark.select(col(id_col).cast("long"), col(text_col)).where(col(text_col).isNotNull()).toLocalIterator():
        items.append((row[0], row[1].encode()))
        words += len(items[-1][1].split())
        if words >= BLOCK_WORDS:
            yield Questions(items, size, ordinary)
            items, words = [], 0
    yield Questions(items, size, ordinary)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, share: float = 0.8, run: int = 13,
                    id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
                    item_text: str = "text") -> DataFrame:
    """(doc_id, item_id, share, longest_run) for each benchmark item that a document holds.

    A document holds an item if it has at least ``share`` of its template windows of ``size``
    words, or ``run`` words of it on end, with consistent slots; if slots contradict each other, what
    is verbatim counts, and a run of it must be longer than ``run`` words. NULL, empty and very short texts
    hold nothing and aren't found. Repeated rows are judged each for itself.
    """
    def scan(questions: Questions) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(questions)

        def find(batch: pa.RecordBatch) -> dict:
            rows = [(doc, *hit) for doc, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)))
                    for hit in shared.value.found_in(text, share, run)]
            doc, item, part, longest = zip(*rows) if rows else ((),) * 4
            return {"doc_id": pa.array(doc, pa.int64()), "item_id": pa.array(item, pa.int64()),
                    "share": pa.array(part, pa.float64()), "longest_run": pa.array(longest, pa.int64())}

        return docs.select(col(id_col).cast("long"), col(text_col)).mapInArrow(
            by_batch(find), "doc_id long, item_id long, share double, longest_run long")

    ordinary = ordinary_words(docs, benchmark, text_col, item_text)
    return reduce(DataFrame.unionAll, [scan(q) for q in question_blocks(benchmark, size, item_id, item_text, ordinary)])


def drop_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, share: float = 0.8, run: int = 13,
               text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; all else stays as it is."""
    at = docs.columns.index(text_col)
    ordinary = ordinary_words(docs, benchmark, text_col, item_text)
    for questions in question_blocks(benchmark, size, item_id, item_text, ordinary):
        shared = docs.sparkSession.sparkContext.broadcast(questions)

        def keep(batches, shared=shared):
            for batch in batches:
                yield batch.filter(pa.array([next(shared.value.found_in(t, share, run), None) is None
                                             for t in texts(batch.column(at))], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
