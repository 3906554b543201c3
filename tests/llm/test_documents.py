"""Passage removal, near-duplicates, packing, token files and decontamination against brute force."""

import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import decontaminate, packing, simhash, substring, token_files
from tidemark.llm.tokens import default_tokenizer, word_ids

SCHEMA = "doc_id long, text string, id int, KEY string"  # the last two clash with names used inside


def made_up_docs():
    """Made-up texts: random words, copies, near copies, shared passages, empty and NULL texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, long = say(45), say(6000)
    docs = [say(60), shared + " " + say(30), say(10) + "\n\t" + shared, say(19), "", None, "   ", long, long, long + " end",
            say(25) + " " + say(8) * 9, "a b", "a b", "Ünï  cödé, don't 1,200.50% <|endoftext|>"]
    docs += [shared] * 3
    return [(i * 3 % 17 if i else None, t, i, "x") for i, t in enumerate(docs)] + [(4, "same id", 1, "y"), (4, "same id", 1, "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def unique(docs):
    return docs.where("doc_id is not null and doc_id <> 4").cache()


def test_repeated_passages_match_a_scan_of_all_windows(unique):
    seen, expected = set(), {}
    for row in sorted(unique.collect(), key=lambda r: r.doc_id):
        words = (row.text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        expected[row.doc_id] = (len(words), sum(gone), kept if row.text is not None else None)
    found = substring.remove_repeats(unique, window=20, single_spaces=True)
    assert found.columns == [*unique.columns, "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found.collect()} == expected


def test_rows_that_repeat_id_and_text_keep_what_is_first_in_them(spark):
    """Made-up rows in several batches, so copies meet both within a batch and across tasks."""
    first, second, third = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, first)] * 5 + [(2, first + " " + second)] * 5 + [(None, third)] * 5 + [(None, second + " only here")] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for size in ("2", "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            found = sorted((str(r.doc_id), r.text) for r in substring.remove_repeats(docs, window=20, single_spaces=True).collect())
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert found == sorted([("1", first)] * 5 + [("2", second)] * 5 + [("None", third)] * 5 + [("None", "only here")] * 5)


def test_texts_without_repeats_keep_their_white_space(unique):
    texts = {r.doc_id: r.text for r in unique.collect()}
    for row in substring.remove_repeats(unique, window=20).collect():
        if not row.n_removed:
            assert row.text == texts[row.doc_id]
        else:
            assert len(row.text.encode().split()) == row.n_words - row.n_removed


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.collect()
    prints = [reference_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 3:
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = sorted((str(r.doc_id), p, least[g]) for r, p, g in zip(rows, prints, group))
    found = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), r.component_id) for r in found) == expected


def test_links_join_what_all_pairs_within_three_bits_join(spark):
    """Made-up fingerprints around a few centres, some of them negative as signed numbers."""
    rng = random.Random(9)
    prints = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in (rng.getrandbits(64) for _ in range(8)) for _ in range(60)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = simhash.components(simhash.close_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3)).collect()
    root = {r.node: r.root for r in found}
    order = sorted(signed)
    group = {p: i for i, p in enumerate(order)}
    for i, a in enumerate(order):
        for b in order[:i]:
            if bin((a ^ b) % (1 << 64)).count("1") <= 3 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    pairs = {(group[p], root.get(p, p)) for p in order}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_packing_places_every_piece_once(docs):
    rows = packing.pack_documents(docs, default_tokenizer(), capacity=64, end_id=0).collect()
    tokenizer, expected = Tokenizer.from_file(default_tokenizer()), []
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        expected += [(str(row.doc_id), at // 64, at, len(ids[at:at + 64]), zlib.crc32(np.array(ids[at:at + 64], "<u4").tobytes()))
                     for at in range(0, len(ids), 64)]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64
    assert len(ends) <= -(-sum(r.length for r in rows) // 64) * 1.05 + 1


def test_plans_use_up_any_histogram():
    rng = np.random.default_rng(3)
    for capacity in (7, 50, 200):
        counts = rng.integers(0, 30, capacity + 1)
        counts[0] = 0
        used = np.zeros_like(counts)
        for pattern, times in packing.plan_sequences(counts):
            assert sum(pattern) <= capacity and times > 0
            for n in pattern:
                used[n] += times
        assert (used == counts).all()


def test_variable_length_code_round_trip():
    for values in ([], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1], list(range(1003))):
        values = np.array(values, np.uint32)
        assert (token_files.decode(*token_files.encode(values), len(values)) == values).all()


def test_token_files_give_back_every_document(spark, docs, workdir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    token_files.write_token_files(docs, f"{workdir}/ids", default_tokenizer(), end_id=1)
    found = sorted(token_files.read_token_files(spark, f"{workdir}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is None, i))
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    texts = sorted((tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()))
    assert sorted(r.ids for r in found) == texts
    for row in found:
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        start += row.n_tokens


def test_words_have_the_ids_of_the_whole_text():
    known, tokenizer = word_ids(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text in ("it's a dog's<|endoftext|>x, <|startoftext|>!", "a—b, é,è. ñ İB ΑΣ 'tis \"quoted\" ...'' 12,345.6%", " \x1c\x85 ", "ß ſ ǅ ŉ"):
        assert np.frombuffer(known.of(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


QUESTION = "A train leaves Boston at 9 hours and travels 120 km before it meets another train from Denver. How long does it take?"


def test_questions_are_found_with_other_values_but_consistent_ones(spark):
    """Made-up exam question, copied, with other values, and with values that contradict each other."""
    other = QUESTION.replace("Boston", "Lyon").replace("Denver", "Nantes").replace("120 km", "75 miles").replace("9", "7")
    twice = "Tom has 5 apples and gives 5 apples to Ann so that Tom has no apples left at all today"
    mixed = twice.replace("gives 5", "gives 3")
    docs = spark.createDataFrame([(1, "Intro text here. " + QUESTION + " More."), (2, other), (3, "trains travel far"), (4, None), (5, ""),
                                  (6, twice.replace("5", "8")), (7, mixed)], "doc_id long, text string")
    items = spark.createDataFrame([(10, QUESTION), (11, twice), (12, None), (13, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, items).collect()}
    assert found == {(1, 10), (2, 10), (6, 11)}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()} == {3, 4, 5, 7}


def found_in(text, question):
    questions = decontaminate.Questions([(1, question.encode())], 5)
    return [item for item, _, _ in questions.found_in(text.encode(), 0.8, 13)]


def test_contradicting_values_leave_verbatim_runs_and_may_become_equal():
    """Made-up questions: one of two equal numbers changed in a long copy, and two numbers that become one."""
    long = "There are 7 boxes " + " ".join(f"word{chr(97 + i % 26)}{'x' * (i // 26)}" for i in range(50)) + " and 7 more boxes stay here"
    assert found_in(long.replace("and 7", "and 8"), long) == [1]
    sides = "a triangle has sides of 3 and 4 so how long is the third"
    assert found_in(sides.replace("3", "5").replace("4", "5"), sides) == [1]


def test_names_at_the_start_of_sentences_are_names(spark):
    """Made-up question with another name, and one whose first word is ordinary."""
    apples = "Tom has 5 apples. Tom buys 3 more. Tom gives 2 to Ann. How many apples has Tom?"
    docs = spark.createDataFrame([(1, apples.replace("Tom", "Eve")), (2, "Lima is the capital of Peru"), (3, "so what is it")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(10, apples), (11, "What is the capital of Chile")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, items).collect()} == {(1, 10)}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()} == {2, 3}


def test_empty_tables(spark, workdir):
    empty = spark.createDataFrame([], SCHEMA)
    assert substring.remove_repeats(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0 and simhash.keep_one_of_each(empty).count() == 0
    assert packing.pack_documents(empty, default_tokenizer()).count() == 0
    token_files.write_token_files(empty, f"{workdir}/none", default_tokenizer())
    assert token_files.summarise_token_files(spark, f"{workdir}/none").count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_leaks(empty, items).count() == 0


def test_exactly_one_row_of_each_group_stays(spark):
    text = lambda seed: " ".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=60))
    rows = [(3, text(1), "x"), (3, text(1), "x"), (3, text(1), "y"), (7, text(1), "x"), (3, text(2), "x"), (None, text(2), "x"),
            (None, text(3), "x"), (None, text(3), "x"), (None, text(1), "x"), (8, text(4), "x"), (9, None, "x"), (5, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string")
    kept = simhash.keep_one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(3, text(1)), (3, text(2)), (0, text(3)), (8, text(4)), (5, "")])
    clear = simhash.keep_one_of_each(docs.where("doc_id > 3")).collect()
    assert sorted(r.doc_id for r in clear) == [5, 7, 8]


def test_passages_are_cut_whatever_other_columns_are_called(spark):
    import corpus_pipeline

    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, passage, -1), (2, f"new {passage} end", -1)], "doc_id long, text string, n_removed int")
    assert sorted(map(tuple, corpus_pipeline.cut_repeated_passages(spark, docs, "").collect())) == [(1, passage, -1), (2, "new end", -1)]
    counted = docs.withColumn("n_chars", F.length("text"))
    assert sorted(r.n_chars for r in corpus_pipeline.cut_repeated_passages(spark, counted, "").collect()) == [7, len(passage)]
