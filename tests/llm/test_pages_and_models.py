"""URL filters, WARC archives, toxicity, vector search and licences on small made-up rows."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import licenses, search, toxicity, urls, warc


def test_payloads_that_look_like_archives_stay_whole(spark, workdir):
    """Made-up pages; some hold version lines or a complete record of their own."""
    record = "WARC/1.0\r\nWARC-Type: response\r\nPage-Id: 99\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    large = "x" * 1200
    pages = [(1, "http://a/", "<p>1</p>"), (2, None, None), (3, "http://b/\r\nX: y", record * 3), (4, "u", "WARC/1.0\r\n"), (5, "u", large),
             (6, "u", large), (7, "u", large + record), (8, "u", large + record), (9, "u", "é" * 5), (10, "u", ""), (11, "u", large)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.write_archives(rows, f"{workdir}/warc")
    found = {r.page_id: tuple(r)[2:] for r in warc.read_archives(spark, f"{workdir}/warc").collect()}
    owner = {}
    for i, _, html in pages:
        if len((html or "").encode()) >= 1000:
            owner[html] = i
    assert found == {i: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                         *(("revisit", owner[h]) if owner.get(h, i) != i else ("response", None))) for i, _, h in pages}


def test_empty_archives(spark, workdir):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{workdir}/warc")
    assert warc.read_archives(spark, f"{workdir}/warc").count() == 0


def test_longest_rule_decides_and_models_judge_the_rest(spark):
    rules = [urls.UrlRule("com", "/", "allow"), urls.UrlRule("shop.com", "/ads/", "block"), urls.UrlRule("net", "/", "block")]
    rng = random.Random(1)
    known = [f"http://news{rng.randrange(99)}.com/story/{rng.randrange(999)}" for _ in range(300)]
    known += [f"http://casino{rng.randrange(99)}.net/win-cash/{rng.randrange(999)}" for _ in range(300)]
    cases = ["HTTP://WWW.Shop.COM/ads/1?x", "http://shop.com/a", "http://notcom/", None, "no scheme", "http://com", "",
             "http://news7.org/story/5", "http://casino3.org/win-cash/77"]
    pages = spark.createDataFrame(list(enumerate(known + cases)), "page_id long, url string")
    found = {r.page_id - len(known): (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert found[0] == ("www.shop.com", "/ads/1", "shop.com/ads/", "block")
    assert found[1] == ("shop.com", "/a", "com/", "allow")
    assert found[2][:3] == ("notcom", "/", None) and found[5][:3] == ("com", "", None)
    assert all(found[i][:3] == ("", "", None) for i in (3, 4, 6))
    assert (found[7][3], found[8][3]) == ("allow", "block")


def chance_by_counting(known, context, character):
    """Probability of a byte after the eight before it, by scanning all known URLs for each context."""
    sign = lambda text: bytes(urls.CODE[list(text)])
    chance = 1 / urls.SIGNS
    for order, form in [(0, sign), (1, sign), (2, sign), (3, sign), (5, bytes), (8, bytes)]:
        after = [form(k[i - order:i + 1])[-1] for k in known for i in range(8, len(k)) if form(k[i - order:i]) == form(context[8 - order:])]
        kinds = len(set(after))
        if after:
            chance = (after.count(form(character)[0]) + kinds * chance) / (len(after) + kinds)
    return chance


def test_scores_match_counting_every_context(spark, monkeypatch):
    monkeypatch.setattr(urls, "FREQUENT", 20)  # most runs go through the join
    good, bad = ["http://a.org/x1", "http://a.org/é", "a"], ["http://b.net/x1?", "b//"]
    labelled = spark.createDataFrame([(u, True) for u in good] + [(u, False) for u in bad], "url string, accepted boolean")
    counts = urls._counts(labelled)
    model = urls.UrlModel(np.stack([urls._chances(c) for c in urls._small_table(counts)]), counts)
    cases = ["http://a.net/x1", "", None, "http://a.org/x1", "http://a.org/x1"]
    pages = spark.createDataFrame(list(enumerate(cases)), "score int, url string")
    found = {r.score: r.score_ for r in urls.score_urls(pages, model).collect()}
    padded = lambda u: bytes(8) + (u or "").encode() + b"\1"
    for i, case in enumerate(cases):
        text = padded(case)
        logs = [np.log(chance_by_counting(list(map(padded, good)), text[at - 8:at], text[at:at + 1]))
                - np.log(chance_by_counting(list(map(padded, bad)), text[at - 8:at], text[at:at + 1])) for at in range(8, len(text))]
        assert abs(found[i] - np.mean(logs)) < 1e-6


def test_a_run_of_six_characters_tells_urls_apart(spark):
    """Good URLs hold 'xabcdy' and 'zabcdw', bad ones 'xabcdw' and 'zabcdy': every shorter run is in both."""
    rng = random.Random(3)
    url = lambda host, runs: f"http://{host}/{rng.randrange(10 ** 6)}/{rng.choice(runs)}/{rng.randrange(10 ** 6)}"
    good, bad = ["xabcdy", "zabcdw"], ["xabcdw", "zabcdy"]
    known = [url("s.aa", good) for _ in range(400)] + [url("s.bb", bad) for _ in range(400)]
    labelled = spark.createDataFrame([(u.replace("s.bb", "s.aa"), "s.aa" in u) for u in known], "url string, accepted boolean")
    model = urls.fit_urls(labelled)
    cases = spark.createDataFrame([(url("s.aa", good), True) for _ in range(50)] + [(url("s.aa", bad), False) for _ in range(50)], "url string, good boolean")
    right = [r.good == (r.score >= model.threshold) for r in urls.score_urls(cases, model).collect()]
    assert sum(right) >= 95


def test_urls_of_one_kind_or_none_are_accepted(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (2, None)], "page_id long, url string")
    rules = [urls.UrlRule("com", "/", "allow")]
    assert {r.verdict for r in urls.judge_urls(pages, rules).collect()} == {"allow"}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def best_by_brute_force(scores):
    """Maximal passages by definition: repeatedly take the best one and go on left and right of it."""
    spans = [(sum(scores[a:b]), -(b - a), -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best = max(spans, default=(0,))
    if best[0] <= 0:
        return []
    a, b = best[3:]
    return best_by_brute_force(scores[:a]) + [(a, b, best[0])] + [(x + b, y + b, s) for x, y, s in best_by_brute_force(scores[b:])]


def test_segments_are_the_maximal_passages():
    rng = random.Random(2)
    for _ in range(200):
        scores = [rng.choice([-5, -3, -2, -1, 1.25, 2.5, 4.125]) for _ in range(rng.randrange(12))]
        assert [tuple(s) for s in toxicity.segments(np.array(scores, float))] == best_by_brute_force(scores)


def test_toxicity_on_documents_it_has_not_seen(spark):
    """Made-up corpus in which toxic texts hold inflected forms of two invented insults."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(300)]
    rows = []
    for i in range(900):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        for _ in range(3 * (i % 5 == 0)):
            text.insert(rng.randrange(len(text)), rng.choice(("zorgle", "quimpf")) + rng.choice(("", "s", "ing", "isch")))
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (None, None, None), (5000, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 600").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    wrong = sum((scores[i] >= 0.3) != bool(toxic) for i, _, toxic in rows[600:])
    assert wrong <= 6 and scores[5000] < 0.3 and scores[None] < 0.3
    assert toxicity.keep_civil(docs, model).count() == sum(s < 0.3 for s in scores.values())
    found = toxicity.toxic_passages(docs.where("doc_id = 600"), model).collect()
    assert found and all("zorgle" in r.passage or "quimpf" in r.passage for r in found)
    assert toxicity.fit_toxicity(docs, docs.where("toxic = 0").select("doc_id", "toxic")).known == {}


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(search, "LEAF", 4)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = [(i, (centres[i % 6] + 0.1 * rng.normal(size=8)).tolist()) for i in range(400)] + [(i, [0.5] * 8) for i in range(400, 480)]
    odd = [(500, None), (501, [float("nan")] * 8), (502, [None] + [1.0] * 7), (503, [float("inf")] * 8), (550, [1.0, 2.0]), (None, [1.0] * 8)]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(4)
    matrix, expected = np.floor(256 * np.array([v for _, v in vectors])), []
    for i in range(0, 480, 50):
        scores = matrix @ matrix[i]
        scores[i] = -np.inf
        expected += [(i, n + 1, int(j), int(scores[j])) for n, j in enumerate(np.lexsort((np.arange(480), -scores))[:5])]
    found = search.top_k(rows, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == expected
    assert search.top_k(rows.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_repeated_candidates_take_one_place(spark):
    """Made-up vectors, each in several Arrow batches of one task."""
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for _ in range(6) for i in range(1, 21)], "vec_id long, embedding array<double>").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = search.top_k(rows, F.col("vec_id") == 1, k=5, scale=1.0).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == [(1, n + 1, 20 - n, 21 - n) for n in range(5)]


def test_licences_come_from_notices_or_the_nearest_directory(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "code"), (3, "a/b/LICENSE", "Licensed under CC BY-NC 4.0."),
             (4, "a/y.py", "# Licensed under the Apache License, Version 2.0.\ncode code code code code code code code code"), (5, "z.py", None),
             (6, "a/d/e.py", ""), (7, None, "text"), (8, "ab/f.py", "We give no license to anyone who asks for cake")]
    rows = spark.createDataFrame(files, "doc_id long, path string, text string")
    found = {r.doc_id: (r.license, r.found_in) for r in licenses.scan_licenses(rows, F.col("path")).collect()}
    assert found == {1: ("MIT", "notice"), 2: ("CC-BY-NC-4.0", "directory"), 3: ("CC-BY-NC-4.0", "notice"), 4: ("Apache-2.0", "notice"),
                     5: (None, None), 6: ("MIT", "directory"), 7: (None, None), 8: (None, None)}
    assert licenses.scan_licenses(rows.limit(0), F.col("path")).count() == 0
