"""Benchmark leaks, ranked search and spelling variants against plain Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shoptrace.llm import benchmark_leaks, ranked_search, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, leaks string, id string"


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_leaks(text, items):
    words, hit, ids = plain_terms(text), set(), set()
    for item, test in items:
        t = plain_terms(test)
        for k in range(max(1, len(t) - 9) if t else 0):
            part = t[k:k + 10]
            for i in range(len(words) - len(part) + 1):
                if words[i:i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    ids.add(item)
    return len(words), hit, ids


def leak_tables():
    rng = random.Random(4)
    words = [f"wört{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([3, 10, 14, 40])))) for i in range(30)]
    items += [(7, "Zwei Texte, eine Nummer"), (None, "no number here"), (50, None), (51, " -- ")]
    docs = []
    for i in range(60):
        text = rng.choices(words, k=rng.randrange(60))
        for _ in range(rng.randrange(3)):
            part = (rng.choice(items)[1] or "").split()
            at, start = rng.randrange(len(text) + 1), rng.randrange(5)
            text[at:at] = part[start:start + rng.choice([9, 10, 25])]
        docs.append((i, rng.choice([" ", ", ", "\n--"]).join(text).upper().replace("Ö", "ö"), "x", "y"))
    docs += [(None, "No number; here!", "x", None), (3, docs[3][1], "x", "y"), (61, None, None, "y"), (62, "", None, "y")]
    return docs, items


@pytest.mark.parametrize("item_bytes", [benchmark_leaks.ITEM_BYTES, 2000])
def test_leaks_equal_search_of_every_window(spark, item_bytes):
    docs, items = leak_tables()
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(
        items, "item_id bigint, text string"), item_bytes=item_bytes)
    assert found.columns == ["doc_id", "text", "leaks", "id"]
    rows = found.collect()
    assert len(rows) == len(docs) and sum(len(r["leaks"]["spans"]) > 0 for r in rows) >= 20
    for r in rows:
        n, hit, ids = plain_leaks(r["text"], items)
        assert r["leaks"]["n_terms"] == n
        assert {k for s in r["leaks"]["spans"] for k in range(s["first"], s["last"])} == hit
        assert set(r["leaks"]["items"]) == ids and len(r["leaks"]["items"]) == len(ids)
        for s in r["leaks"]["spans"]:
            assert plain_terms(r["text"][s["start"]:s["end"]]) == plain_terms(r["text"])[s["first"]:s["last"]]


def test_nothing_leaks_from_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two", "x", "y")], DOCS)
    items = spark.createDataFrame([], "item_id string, text string")
    assert benchmark_leaks.find_leaks(docs, items).first()["leaks"].asDict() == {"n_terms": 2, "spans": [], "items": []}
    assert benchmark_leaks.find_leaks(docs.limit(0), items).count() == 0


def test_shared_sums_hold_each_term_once():
    rng = random.Random(2)
    queries = [rng.sample(range(40), rng.randrange(25)) for _ in range(50)]
    nodes, parts = ranked_search.sharing_plan(queries, 40)
    terms = [[t] for t in range(40)]
    for a, b in nodes:
        terms.append(terms[a] + terms[b])
    assert [sorted(t for p in q for t in terms[p]) for q in parts] == [sorted(q) for q in queries]
    assert len(nodes) + sum(len(q) for q in parts) < sum(len(q) for q in queries)


@pytest.mark.parametrize("query_bytes", [ranked_search.QUERY_BYTES, 300])
def test_ranks_equal_scores_of_all_documents(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(ranked_search, "CELLS", 300)  # several blocks of documents
    rng = random.Random(5)
    words = [f"T{i}é" for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, weights=range(1, 61), k=rng.randrange(1, 40))), "x", "y") for i in range(90)]
    docs += [(200 + i, docs[i][1], "x", "y") for i in range(20)] + [(None, docs[0][1], "x", "y"), (91, None, None, None),
                                                                     (92, "?!", None, None), (93, "zz " * 5000, "x", "y")]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(12)] + [(3, "zz"), (None, words[0]), (90, None)]
    counts = [Counter(plain_terms(d[1])) for d in docs]
    size = [c.total() for c in counts]
    n, total, held = sum(s > 0 for s in size), sum(size), Counter(t for c in counts for t in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(plain_terms(text))
    expected = set()
    for item, ts in queries.items():
        found = []
        for d, c, s in zip(docs, counts, size):
            m = 50 + 50 * s * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (
                10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in ts if c[t])
            if score > 0:
                found.append((-score, d[0] is None, d[0]))
        expected |= {(item, k + 1, d, -s) for k, (s, _, d) in enumerate(sorted(found)[:7])}
    got = ranked_search.best_documents(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(
        items, "item_id bigint, text string"), top=7, query_bytes=query_bytes)
    assert {tuple(r) for r in got.collect()} == expected


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "", "")], DOCS), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


@pytest.mark.parametrize("blocks", [1, 7])
def test_variants_equal_comparison_of_all_words(spark, blocks):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 8))) for _ in range(400)} | {"aaaaaaaa", "a"}
    n = {w: rng.choice([2, 3, 20, 31, 200, 2000, 30000]) for w in sorted(words)}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    assert any(form[w] and form[form[w]] and form[form[form[w]]] for w in words)
    got = spelling.spelling_variants(spark.createDataFrame([(w, k, "x") for w, k in n.items()], "word string, n int, form string"),
                                     blocks=blocks)
    assert {tuple(r) for r in got.collect()} == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in words}
    assert got.count() == len(words)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Größere ÄPFEL-Kuchen, größere\nab"), (2, None), (3, ""), (1, "GRöSSERE größere x1größere")],
                                 "doc_id int, text string")
    runs = spelling.letter_runs(docs, min_length=3)
    assert runs.columns == ["doc_id", "run"]
    assert {tuple(r) for r in spelling.frequent_words(runs, 3, 1).collect()} == {
        ("größere", 4), ("Äpfel", 1), ("kuchen", 1), ("grössere", 1)}
    assert spelling.spelling_variants(spelling.frequent_words(runs.limit(0))).count() == 0
