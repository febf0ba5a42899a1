"""Operators that relate documents to each other, against brute force over small tables."""

from __future__ import annotations

import math
import os
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptrace.llm import chats, components, mixing, near_duplicates, packing, page_text, secret_scan, tokens

VOCABULARY = [f"w{i}" for i in range(3000)]


def weights(text: str, idf: dict) -> Counter:
    words, found = text.split(), Counter()
    for i in range(max(1, len(words) - 4)):
        part = words[i:i + 5]
        found[tuple(part)] += sum(idf[w] for w in part) / len(part)
    return found


def test_duplicate_classes_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = {}
    for group in range(25):
        base = [rng.choice(VOCABULARY) for _ in range(rng.randrange(150, 400))]
        for _ in range(rng.choice([1, 1, 2, 5])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 40])):
                copy[rng.randrange(len(copy))] = rng.choice(VOCABULARY)
            texts[len(texts) + 10] = " ".join(copy)
    df = Counter(w for t in texts.values() for w in set(t.split()))
    # the three odd rows below count as documents
    idf = {w: math.log1p((len(texts) + 5) / n) for w, n in df.items()}
    shingles = {i: weights(t, idf) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in texts:
        for b in (b for b in texts if b < a):
            shared = sum((shingles[a] & shingles[b]).values())
            if shared >= 0.8 * sum((shingles[a] | shingles[b]).values()):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    some = min(texts)
    odd = [(1, None), (2, None), (3, ""), (4, ""), (some, texts[some])]
    docs = spark.createDataFrame([*texts.items(), *odd], "doc_id bigint, text string")
    found = near_duplicates.duplicate_classes(docs).collect()
    assert len(found) == len(texts) + 5
    got = {r["doc_id"]: r["class_id"] for r in found}
    assert got == {i: root(i) for i in texts} | {1: 1, 2: 2, 3: 3, 4: 3}
    kept = [r["doc_id"] for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert sorted(kept) == sorted(set(got.values()))


def test_close_copies_are_found_among_many_that_share_a_passage(spark):
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(1000)]
    texts = {}
    for i in range(0, 240, 2):
        own = [f"d{i}x{j}" for j in range(40)]
        texts[i] = " ".join(passage + own)
        if rng.random() < 0.5:
            texts[i + 1] = " ".join(passage + own[:22] + [f"d{i}y{j}" for j in range(18)])
    df = Counter(w for t in texts.values() for w in set(t.split()))
    idf = {w: math.log1p(len(texts) / n) for w, n in df.items()}
    shingles = {i: weights(t, idf) for i, t in texts.items()}

    def similarity(a, b):
        return sum((shingles[a] & shingles[b]).values()) / sum((shingles[a] | shingles[b]).values())

    copies = [i for i in texts if i % 2]
    assert all(0.8 < similarity(i, i - 1) < 0.9 for i in copies) and similarity(0, 2) < 0.75
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == {i: i - i % 2 for i in texts}


def test_texts_of_all_sizes_that_share_a_passage_are_paired_like_a_plain_search(spark):
    rng = random.Random(12)
    passage = [f"p{i}" for i in range(300)]
    texts = {i: " ".join(passage + [f"d{i}x{j}" for j in range(rng.randint(20, 90))]) for i in range(80)}
    docs = spark.createDataFrame(list(texts.items()), "id bigint, text string").withColumn("component", F.col("id"))
    idf = np.ones(near_duplicates.WORD_SLOTS, np.float32)
    sizes = {i: len(t.split()) - 4 for i, t in texts.items()}
    shared = len(passage) - 4
    close = {(a, b) for a in texts for b in texts if a > b and shared >= 0.8 * (sizes[a] + sizes[b] - shared)}
    got = {tuple(r) for r in near_duplicates.close_pairs(docs, idf, 0.8).collect()}
    assert 0 < len(close) < 80 * 79 / 2 * 0.7
    assert close <= got and len(got) <= len(close) * 1.1


def test_members_that_no_lead_was_like_are_compared_too(spark):
    words = {i: [f"{i}x{j}" for j in range(60)] for i in (1, 2, 3)}
    words[4] = words[3][:59] + ["other"]
    texts = spark.createDataFrame([(i, " ".join(w)) for i, w in words.items()], "id bigint, text string")
    # in this bucket document 2 is drawn as second lead, and has met 3 and 4 in others before
    drawn = [F.xxhash64(F.lit(i).cast("bigint"), "id") for i in (2, 3, 4)]
    bucket = spark.range(1000, 1100).where(F.least(*drawn) == drawn[0]).first()["id"]
    rows = [(i, bucket) for i in words] + [(2, 1), (3, 1), (2, 2), (4, 2)]
    links = near_duplicates._links(spark.createDataFrame(rows, "id bigint, bucket bigint"), texts,
                                   np.ones(near_duplicates.WORD_SLOTS, np.float32), 0.8)
    assert [tuple(r) for r in links.collect()] == [(4, 3)]


def test_rows_without_a_key_stay(spark):
    rows = [(None, "some text"), (None, "some text"), (None, None), (1, "some text"), (2, "some text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = [tuple(r) for r in near_duplicates.duplicate_classes(docs).collect()]
    assert Counter(found) == Counter([(None, None)] * 3 + [(1, 1), (2, 1)])
    kept = [tuple(r) for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert Counter(kept) == Counter(rows[:4])


def test_no_duplicates_in_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, class_id string")
    assert near_duplicates.duplicate_classes(docs).count() == 0
    assert near_duplicates.keep_one_of_each(docs).columns == docs.columns


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in components.connected_components(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 560)}


def test_secret_model_tells_held_out_strings_apart():
    # the random strings stand for credentials and are made up for the test
    rng = random.Random(3)
    letters = string.ascii_letters + string.digits
    syllables = ["con", "fig", "user", "load", "er", "page", "in", "dex", "main", "ta", "ble", "ser", "vice", "node"]
    ordinary = ["".join(rng.choices(syllables, k=6)) + str(rng.randrange(100)) for _ in range(2000)]
    random_ = ["".join(rng.choices(letters, k=24)) for _ in range(2000)]
    model = secret_scan.train([(w, False) for w in ordinary[:1000]] + [(w, True) for w in random_[:1000]])
    right = sum(model.score(w) < secret_scan.THRESHOLD for w in ordinary[1000:])
    right += sum(model.score(w) >= secret_scan.THRESHOLD for w in random_[1000:])
    assert right >= 1960
    assert secret_scan.train([("word", False)]) is None


def test_known_secrets_in_odd_texts(spark):
    # credentials are made up for the test
    key = "AKIA" + "Q7" * 8
    texts = [None, "", f'😀 api_key = "s3cr3t-value" {key}', "password: short token=abc", "TOKEN=abcdef" + "0" * 24, "f" * 100_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, secrets string")
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]]
           for r in secret_scan.find_secrets(docs, None).collect()}
    assert got == {0: [], 1: [], 2: [("assign", 2, 25), ("access", 27, 47)], 3: [],
                   4: [("assign", 0, 36), ("hex", 6, 36)], 5: [("hex", 0, 100_000)]}
    assert secret_scan.fit_secret_model(docs.where("false")) is None


def test_targets_stop_at_the_cap_and_share_the_rest():
    got = mixing.targets_by_weight([("b", 100), (None, 1000), ("a", 10)])
    assert got["a"] == 20 and sum(got.values()) == pytest.approx(1.5 * 1110)
    assert got["b"] == 200 and got[None] == pytest.approx(1445)
    assert mixing.targets_by_weight([]) == {}


def test_flow_repeats_only_where_quotas_need_it():
    taken = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 15, "b": 15})
    assert taken == {("a",): 10, ("a", "b"): 10, ("b",): 10}
    taken = mixing.route({("a",): 10, ("b",): 100}, {"a": 50, "b": 30})
    assert taken == {("a",): 20, ("b",): 30}


def test_mix_meets_the_targets_and_agrees_on_reruns(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randrange(0, 300)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    first, again = ({r["doc_id"]: r for r in mixing.mix_by_weight(d).collect()} for d in (docs, docs.repartition(7)))
    assert len(first) == len(rows)
    assert {i: r["copies"] for i, r in first.items()} == {i: r["copies"] for i, r in again.items()}
    assert all(0 <= r["copies"] <= 2 for r in first.values())
    taken, target = defaultdict(int), {}
    for r in first.values():
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items())
    assert mixing.mix_by_weight(docs.where("false")).count() == 0


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # the chat turns are made up for the test
    rng = random.Random(5)
    talks = {i: [(rng.choice(["user", None]), rng.choice(["hi", "", None])) for _ in range(rng.randrange(1, 5))]
             for i in range(120)}
    rows = [(i, n, role, text, "x") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows + rows[:50], "conv_id int, turn int, role string, text string, prefixes string")
    kept = {i for i, t in talks.items() if not any(
        (len(o) > len(t) and o[:len(t)] == t) or (o == t and j < i) for j, o in talks.items())}
    got = {r["conv_id"]: r for r in chats.collapse_snapshots(turns).collect()}
    assert set(got) == kept
    assert all(r["n_turns"] == len(talks[i]) for i, r in got.items())
    assert chats.collapse_snapshots(turns.where("false")).count() == 0


def test_pieces_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(6)
    texts = [None, "", " ", "Hello, World!  two  spaces\n\nnew\tline", "ÉÜ straße 😀 İstanbul don't x.y", "a" * 3000, "x" + " x" * 4095]
    texts += [" ".join(rng.choice(["the", "Cat", "runs.", "1234", "co-op", "Ω"]) for _ in range(rng.randrange(1, 9000)))
              for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = packing.pack_documents(docs, path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, t in enumerate(texts):
        ids, at = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            part = np.array(ids[at:at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part))
            at += r["length"]
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 4096
    assert packing.pack_documents(docs.where("false"), path).count() == 0


def test_first_fit_equals_a_plain_scan():
    rng = np.random.default_rng(7)
    lengths = rng.integers(1, 101, 300)
    sequence, _ = packing.first_fit_decreasing(lengths, 100)
    free = []
    for piece in np.argsort(-lengths, kind="stable"):
        hit = next((i for i, room in enumerate(free) if room >= lengths[piece]), len(free))
        free += [100] if hit == len(free) else []
        free[hit] -= lengths[piece]
        assert sequence[piece] == hit


def test_shared_lines_go_and_articles_stay(spark):
    def page(body: str) -> str:
        return f"<html><body><p>Our shop</p>{body}<p>All rights reserved</p></body></html>"

    rows = [(1, "http://a.net/1", page("<p>First &amp; <b>only</b>\n  text</p><script>x</script>")),
            (2, "http://a.net/2", page("<p>Second</p><p>text</p>")),
            (3, "http://b.net/", "<nav>Menu</nav><article><h1>Title</h1><p>Body</p></article><p>More</p>"),
            (4, None, None), (5, "", ""), (6, "http://c.net/", "<p>Alone<br>here"), (6, "http://c.net/", "<p>Alone<br>here")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = page_text.main_text(pages).collect()
    assert len(got) == len(rows)
    assert {r["page_id"]: r["text"] for r in got} == {
        1: "First & only text", 2: "Second\ntext", 3: "Title\nBody", 4: "", 5: "", 6: "Alone here"}
    assert page_text.main_text(pages.where("false")).count() == 0


def test_notices_inside_articles_go_and_quoted_passages_stay(spark):
    def page(i: int) -> str:
        quote = "<p>Quoted</p>" if i in (2, 3) else ""
        return f"<main><p>Our notice</p><h1>Title {i}</h1>{quote}<p>Body {i}</p></main>"

    pages = spark.createDataFrame([(i, f"http://a.net/{i}", page(i)) for i in range(1, 6)],
                                  "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    assert got == {i: f"Title {i}\n" + "Quoted\n" * (i in (2, 3)) + f"Body {i}" for i in range(1, 6)}


def test_menus_go_from_short_pages_and_from_copies(spark):
    menu = "".join(f"<p>Menu {i}</p>" for i in range(9))
    bodies = ["one", "two", "two", "two", "two", "three"]
    pages = spark.createDataFrame([(i, f"http://a.net/{i}", f"{menu}<p>{b}</p>") for i, b in enumerate(bodies)],
                                  "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    assert got == dict(enumerate(bodies))


@pytest.mark.parametrize("page", [
    "<div>Body</div><section class='comments'><article>Nice</article></section>",
    "<article>Body</article><section class='post-comments'><article>Nice</article></section>",
    "<article>Body<article class='comment'>Nice<article>Yes</article></article></article>",
    "<div>Body</div><aside><article>Read on</article></aside><article class='teaser-card'>More</article>",
    "<div class='with-sidebar has-comments'><article class='post comments-open'>Body</article></div>"])
def test_comments_and_teasers_are_no_main_text(page):
    assert [line for _, line in page_text.text_lines(page)] == ["Body"]


@pytest.mark.parametrize("page,lines", [
    ("<div class='content no-sidebar'><p>Body</p></div>", ["Body"]),
    ("<article><h2 class='section-header'>Part</h2><p id='related-work'>Others</p></article>", ["Part", "Others"]),
    ("<article><p class='share'>Share this<p>One</p><p>Two</p></article>", ["One", "Two"]),
    ("<div class='share-buttons'><p>Share</p></div><div id='site-footer'>Foot</div><div class='article-header'>Head</div>", ["Head"])])
def test_names_of_furniture(page, lines):
    assert [line for _, line in page_text.text_lines(page)] == lines


def test_common_subsequence_is_longest():
    def length(a, b):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        return best[-1][-1]

    rng = random.Random(8)
    for _ in range(300):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(15))] for _ in range(2))
        at = page_text.common_subsequence(a, b)
        found, rest = [a[i] for i in at], iter(b)
        assert at == sorted(set(at)) and all(x in rest for x in found) and len(found) == length(a, b)


def test_versions_of_an_article_keep_their_text(spark):
    rows = [(i, f"http://a.net/{i}", f"<article><h1>Title</h1><p>Same text</p><p>Edit {i}</p></article>") for i in (1, 2)]
    rows += [(i, f"http://a.net/{i}", f"<article><p>Other {i}</p></article>") for i in range(3, 8)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    assert got[1] == "Title\nSame text\nEdit 1" and got[2] == "Title\nSame text\nEdit 2"


def test_mix_keeps_documents_without_an_id_and_texts_that_share_one(spark):
    rows = [(None, "a b c", "s"), (None, "d e f", "s"), (1, "g h i", "s"), (1, "j k l", None), (2, None, "s"), (3, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    # the targets are one and a half times the sizes, so every document is taken once at least
    got = Counter(tuple(r) for r in mixing.mix_sources(docs).collect())
    assert set(got) == set(rows[:4]) and max(got.values()) <= 2


def test_words_with_odd_letters_are_encoded_like_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder, rng = Tokenizer.from_file(path), tokens.word_encoder(path), random.Random(9)
    texts = ["BELEDİYESİ, SERİ. İ, aİ.b", "ǅungla. ŉ, ß. ẞ, Σας. ΣΑΣ,"]
    letters = [chr(c) for c in range(0x20, 0x3000) if chr(c).isprintable()]
    texts += [" ".join("".join(rng.choices(letters, k=rng.randrange(1, 5))) + rng.choice([".", ",", ""]) for _ in range(20))
              for _ in range(2000)]
    for t in texts:
        assert np.frombuffer(encoder.encode(t), "<u4").tolist() == tokenizer.encode(t, add_special_tokens=False).ids, t


def test_random_keys_of_letters_and_short_ones_are_found():
    rng = random.Random(10)
    syllables = ["an", "the", "ing", "tion", "re", "con", "ver", "ment", "al", "ist", "or", "de"]
    words = ["".join(rng.choices(syllables, k=rng.randrange(4, 9))) for _ in range(4000)]
    mixed = string.ascii_letters + string.digits
    model = secret_scan.train([(w, False) for w in words[:2000]] + [("".join(rng.choices(mixed, k=32)), True) for _ in range(1000)])

    def found(keys):
        return sum(any(k == "random" for _, _, k in secret_scan.all_spans(f"use {key} now", model)) for key in keys) / len(keys)

    # made-up keys, none of them labelled
    assert found(["".join(rng.choices(string.ascii_letters, k=24)) for _ in range(500)]) > 0.97
    assert found(["".join(rng.choices(mixed, k=13)) for _ in range(500)]) > 0.9
    assert found(words[2000:]) < 0.002 and found(["4000123412341234"]) == 0
