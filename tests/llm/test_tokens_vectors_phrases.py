"""Token alignment, near-duplicate vectors and collocations against brute force on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import alignment, collocations, vector_duplicates
from tidemark.llm.tokens import BYTE_SIGNS, default_tokenizer

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
PARTS = ["a", "the", " ", "  ", "\n", "\r", "\t", "\x1c", "\x85", "\u2003", "é", "日本", "\u2581", "<s>", "<|endoftext|>", "<0x0A>", ".", "'s",
         "don't", "=====", "12345", "\x00", "ing", ";", "{", "🙂"]


class Reference:
    def __init__(self):
        self.a, self.b = Tokenizer.from_file(default_tokenizer(A)), SentencePieceProcessor(model_file=default_tokenizer(B))
        self.a.encode_special_tokens = True
        self.signs = {chr(sign): byte for byte, sign in ({b: b for b in range(256)} | BYTE_SIGNS).items()}

    def piece(self, i):
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("\u2581", " ").encode()

    def align(self, text):
        """Tokens on both sides, and groups as lists of ids; None if the tokens don't spell the text."""
        if not text:
            return None
        a, b = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        bytes_a, bytes_b = [bytes(self.signs[c] for c in self.a.id_to_token(i)) for i in a], [self.piece(i) for i in b]
        if b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            return None
        ends_a, ends_b = np.cumsum([len(t) for t in bytes_a]).tolist(), np.cumsum([len(t) for t in bytes_b]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a[i:x], b[j:y]))
            i, j = x, y
        overlaps = sum(x - len(s) < v and v - len(t) < x for x, s in zip(ends_a, bytes_a) for v, t in zip(ends_b, bytes_b))
        return len(a), len(b), groups, overlaps


def test_alignment_matches_both_tokenizers(spark, monkeypatch):
    monkeypatch.setattr(alignment, "MEMO_PIECES", 50)  # most pieces are forgotten in between
    rng, reference = random.Random(1), Reference()
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(9))) for _ in range(600)] + [None, "", "same text", "same text"]
    docs = spark.createDataFrame([(i if i % 50 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    aligned = alignment.align_documents(docs, default_tokenizer(A), default_tokenizer(B)).cache()
    found = alignment.rate_links(aligned).collect()
    expected = [(row.doc_id, reference.align(row.text)) for row in docs.collect()]
    links = Counter((a[-1], b[-1]) for _, x in expected if x for a, b in x[2])
    most = {}
    for (_, b), n in links.items():
        most[b] = max(most.get(b, 0), n)
    rows = []
    for i, x in expected:
        if not x:
            rows.append((str(i), 0, 0, 0, 0, 0, "", 0, 0))
            continue
        ends = [(a[-1], b[-1]) for a, b in x[2]]
        rows.append((str(i), x[0], x[1], len(x[2]), x[3], sum(len(a) * len(b) for a, b in x[2]),
                     ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in x[2]),
                     sum(links[e] == most[e[1]] for e in ends), sum(links[e] for e in ends)))
    assert sorted((str(r.doc_id), *tuple(r)[1:]) for r in found) == sorted(rows)
    assert alignment.rate_links(alignment.align_documents(docs.limit(0), default_tokenizer(A), default_tokenizer(B))).count() == 0


def test_products_of_sparse_matrices():
    rng = np.random.default_rng(2)
    for _ in range(50):
        left, right = rng.integers(0, 3, (rng.integers(1, 7), 5)), rng.integers(0, 3, (5, rng.integers(1, 7)))
        rows = lambda m: (np.concatenate(([0], np.cumsum((m > 0).sum(1)))), np.nonzero(m)[1], m[m > 0])
        starts, columns, values = alignment.multiply(rows(left), rows(right), right.shape[1])
        dense = np.zeros((len(left), right.shape[1]), int)
        for i, (a, b) in enumerate(zip(starts, starts[1:])):
            dense[i, columns[a:b]] = values[a:b]
        assert (dense == left @ right).all()


def brute_vectors(rows, threshold):
    """Links and components of (id, vector, label), by all pairs of distinct rows."""
    fine = lambda v, label: label is not None and v and None not in v and np.isfinite(v).all() and any(v)
    known = [(i, v, g) for i, v, g in dict.fromkeys((i, tuple(v) if v is not None else None, g) for i, v, g in rows)]
    near = {k: [o for o in known if o != k and fine(k[1], k[2]) and fine(o[1], o[2]) and k[2] == o[2] and len(k[1]) == len(o[1])
                and np.dot(k[1], o[1]) / np.linalg.norm(k[1]) / np.linalg.norm(o[1]) >= threshold] for k in known}
    least = {k: k[0] for k in known}
    while True:
        after = {k: min([least[k], *(least[o] for o in near[k])]) for k in known}
        if after == least:
            return sorted((i, len(near[k]), least[k], least[k] == i) for i, v, g in rows for k in [(i, tuple(v) if v is not None else None, g)])
        least = after


@pytest.mark.parametrize("part", [4096, 7])
def test_vectors_link_like_all_pairs(spark, monkeypatch, part):
    """Clusters around few centres, pairs just above and below the threshold, copies, and rows that can't link."""
    monkeypatch.setattr(vector_duplicates, "PART", part)
    monkeypatch.setattr(vector_duplicates, "CELL", 8)
    rng = np.random.default_rng(3)
    rows = []
    for i in range(240):
        centre = np.random.default_rng(i % 24).normal(size=12)
        rows.append((i, (centre + (0.02 if i % 2 else 0.4) * rng.normal(size=12)).tolist(), i % 24 % 3))
    for i, cosine in enumerate((0.9301, 0.9299) * 4):
        a, b = np.linalg.qr(rng.normal(size=(12, 2)))[0].T
        rows += [(300 + 2 * i, a.tolist(), 9), (301 + 2 * i, (3 * (cosine * a + np.sqrt(1 - cosine ** 2) * b)).tolist(), 9)]
    rows += [(400 + i, rows[0][1], 0) for i in range(5)] + [(400, rows[0][1], 0)] * 3 + [(500, rows[0][1], None), (501, None, 0), (502, [0.0] * 12, 0)]
    rows += [(503, [float("nan")] * 12, 0), (504, [None] + [1.0] * 11, 0), (505, [], 0), (506, [1.0, 2.0], 0), (507, [2.0, 4.0], 0)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, key string").repartition(4)
    found = vector_duplicates.near_duplicate_vectors(vectors, 0.93)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == brute_vectors(rows, 0.93)


def test_vectors_without_ids_and_empty_tables(spark):
    vectors = spark.createDataFrame([(None, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (7, [1.0, 0.1], 1), (None, [0.0, 1.0], 1)],
                                    "vec_id long, embedding array<float>, label int")
    found = vector_duplicates.near_duplicate_vectors(vectors)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [(None, 2, 7, False)] * 2 + [(7, 2, 7, True), (None, 0, None, True)]))
    assert vector_duplicates.near_duplicate_vectors(vectors.limit(0)).count() == 0


def brute_collocations(rows, least, top):
    counts, found = {}, []
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    for lang, own in counts.items():
        frequent = {p: n for p, n in own.items() if len(p) > 1 and n >= least}
        longer = Counter()
        for phrase, n in frequent.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i:i + size]] = max(longer[phrase[i:i + size]], n)
        kept = []
        for phrase, a in frequent.items():
            if 100 * longer[phrase] < 80 * a:
                score, _, l, r = min((2000000 * a // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                     for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), l, r))
        total = sum(n for p, n in own.items() if len(p) == 1)
        found += [(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(found)


@pytest.mark.parametrize("group", [5 << 20, 2000])
def test_collocations_match_counting_every_phrase(spark, monkeypatch, group):
    """Words by a steep frequency law, one phrase everywhere, pieces of all lengths; small groups split frequent beginnings."""
    monkeypatch.setattr(collocations, "GROUP_BYTES", group)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)] + ["É", "Ünï", "A", "a", "x-y"]
    say = lambda: "".join(words[int(len(words) * rng.random() ** 3)] + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", " hot pair "]) for _ in range(60))
    rows = [(rng.choice(["en", "de", None, "und"]), say()) for _ in range(200)] + [("en", None), ("fr", ""), ("en", " . "), ("en", "a b a b a b a b")] * 3
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    found = sorted(map(tuple, collocations.collocations(docs, least=6, top=40).collect()))
    assert found == brute_collocations(rows, 6, 40) and found
    assert collocations.collocations(docs.limit(0)).count() == 0
