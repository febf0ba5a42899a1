"""Text measures, fingerprints, personal data and url rules against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shoptrace.llm import fingerprints, personal_data, quality, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [f"w{i}" for i in range(400)]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def repeated_words(text: str) -> int:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_measures_equal_plain_counts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "a b c a b c", "x x x x x", "a\n\na\n a\na", "Ünï\u00a0cödé 😀 #$ |", "a b", "\x0b|\x1f",
             sentence(rng, 300) + "\n" + sentence(rng, 30), "one two three " * 40]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    got = {r["doc_id"]: r for r in quality.measure_text(rows).collect()}
    for i, t in enumerate(texts):
        t = t or ""
        words, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        assert got[i]["n_words"] == len(words)
        assert got[i]["word_chars"] == sum(map(len, words))
        assert got[i]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", t))
        assert got[i]["n_dup_lines"] == len(lines) - len(set(lines))
        assert got[i]["n_repeat_words"] == repeated_words(t)


def test_rule_order_never_changes_what_is_kept(spark):
    rng = random.Random(2)
    texts = [None, "", sentence(rng, 80), sentence(rng, 80), "again and again " * 50, "# " * 90 + sentence(rng, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    kept = [{r["doc_id"] for r in quality.judge_quality(docs, rules).where("rejected_by is null").collect()}
            for rules in (quality.RULES, quality.RULES[::-1], None)]
    assert kept == [{2, 3}] * 3
    assert quality.keep_good(docs.where("false")).count() == 0


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_estimates_shingle_overlap(spark):
    rng = random.Random(3)
    rows = []
    for i in range(40):
        words = [rng.choice(VOCABULARY) for _ in range(400)]
        other = words[:400 - 10 * i] + [rng.choice(VOCABULARY) for _ in range(10 * i)]
        rows.append((" ".join(words), " ".join(other)))
    frame = spark.createDataFrame(rows, "a string, b string")
    got = frame.select("a", "b", fingerprints.likeness(
        fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))).alias("near")).collect()
    errors = [r["near"] - len(shingles(r["a"]) & shingles(r["b"])) / len(shingles(r["a"]) | shingles(r["b"])) for r in got]
    assert max(map(abs, errors)) < 0.2
    assert abs(sum(errors) / len(errors)) < 0.03


def test_edited_copies_wrap_around_and_accept_odd_texts(spark, tmp_path):
    rng = random.Random(4)
    texts = {3: None, 5: "abc", 8: sentence(rng, 200), 9: "😀é" * 9, 12: "", 20: sentence(rng, 3000)}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(spark, str(tmp_path)).collect()}
    ids = sorted(texts)
    for doc, after in zip(ids, ids[1:] + ids[:1]):
        text, other = texts[doc] or "", texts[after] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + other[:cut]
        assert got[doc]["n_chars"] == len(text)
        assert got[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[doc]["near_next"] <= 1
    assert got[3]["fingerprint"] == got[12]["fingerprint"]
    assert got[12]["near_edited"] == 1.0


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, valid) in kinds.items() for m in re.finditer(p, text) if valid(m)]


def test_exact_spans_equal_plain_patterns(spark):
    # addresses and numbers are made up for the test
    pieces = ["a.b@mail.example", "x@y", "@", "a@b.c@d.e", "10.0.0.1", "1.2.3.4.5.6.7.8", "999.1.1.1", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "41111111111111111111111", "+44 20 7946 0958", "+1", "+49(30)1234-567", "😀", "-", ".", " ",
              "\n", "é", "5", "word", "007.08.09.010", "+12345678+12345678"]
    rng = random.Random(5)
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 12))) for _ in range(1500)]
    texts += ["", "9" * 50_000, "a" * 50_000 + "@b.c", "1 " * 20_000, "a@" * 20_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] + [(-1, None, None)],
                                 "doc_id int, text string, exact string")
    for r in personal_data.find_personal_data(docs).collect():
        assert [(s["kind"], s["start"], s["end"]) for s in r["exact"]] == plain_spans(r["text"] or ""), r["text"][:200]


def test_redaction_covers_every_span_and_leaves_the_rest(spark):
    # addresses are made up for the test
    docs = spark.createDataFrame(
        [(1, "write to é@x to a.b@mail.example or 10.0.0.1.", 9, "a"), (2, None, None, None), (3, "clean", 5, "b")],
        "doc_id int, text string, n_chars bigint, exact string")
    got = {r["doc_id"]: r for r in personal_data.redact(docs).collect()}
    assert got[1]["text"] == "write to é@x to [EMAIL] or [IP]."
    assert got[1]["n_chars"] == len(got[1]["text"]) and got[1]["exact"] == "a"
    assert got[2]["text"] is None and got[3]["text"] == "clean"
    assert personal_data.redact(docs.where("false")).columns == docs.columns


def test_model_finds_held_out_numbers_without_country_code(spark):
    # phone numbers and ids are made up for the test
    rng = random.Random(9)

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def text(i: int) -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return "some words " + [f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"id{digits(12)}", digits(14)][i % 5] + " end"

    docs = spark.createDataFrame([(i, text(i)) for i in range(2000)], "doc_id int, text string")
    model = personal_data.fit_span_model(docs.where("doc_id < 1000"))
    held = personal_data.find_personal_data(docs.where("doc_id >= 1000"), model)
    found = {r["k"]: r["n"] for r in held.groupBy((F.col("doc_id") % 5).alias("k")).agg(
        F.count_if(F.size("likely") > 0).alias("n")).collect()}
    assert found[1] >= 190 and found[2] >= 190 and found[3] + found[4] <= 8


def test_model_learns_from_every_document(spark):
    # numbers are made up for the test
    docs = spark.range(45_000).select(F.concat(F.lit("order "), F.lpad(F.col("id").cast("string"), 14, "7"), F.lit(" sent")).alias("text"))
    phone = spark.createDataFrame([("call +1 (415) 555-0100 now",)], "text string")
    cases = personal_data.span_cases(docs.unionByName(phone)).groupBy("label").agg(F.sum("n").alias("n")).collect()
    found = {r["label"]: r["n"] for r in cases}
    assert found[0.0] == 45_000 and found[1.0] > 0


def test_model_finds_held_out_addresses_with_accents(spark):
    # names and addresses are made up for the test
    rng = random.Random(10)

    def text(i: int) -> str:
        name, host = ("".join(rng.choices("abcdefghiklmnoprstu", k=8)) for _ in range(2))
        return "some words " + [f"{name}@a{host}.net", f"{name}@{host[:4]}ü{host[4:]}.de", f"{name}@{host}", f"{name} @ {host}"][i % 4] + ", end"

    docs = spark.createDataFrame([(i, text(i)) for i in range(1600)], "doc_id int, text string")
    model = personal_data.fit_span_model(docs.where("doc_id < 800"))
    held = personal_data.find_personal_data(docs.where("doc_id >= 800"), model)
    found = {r["k"]: r["n"] for r in held.groupBy((F.col("doc_id") % 4).alias("k")).agg(
        F.count_if(F.exists("likely", lambda s: s["value"].endswith(".de"))).alias("n")).collect()}
    assert found[1] >= 190
    assert held.where("doc_id % 4 != 1 and size(likely) > 0").count() <= 8


def test_rejections_are_named_alike_in_every_order(spark):
    texts = ["few", "again and again " * 50, "# " * 90, "ABC DEF " * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    names = [[r["rejected_by"] for r in quality.judge_quality(docs, rules).orderBy("doc_id").collect()]
             for rules in (quality.RULES, quality.RULES[::-1], None)]
    assert names[0] == names[1] == names[2] and None not in names[0]


RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def plain_rule(url: str | None) -> tuple[str, str, str | None]:
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES for h, p in [(r[:r.index("/")], r[r.index("/"):])]
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, key=len, default=None)


def test_site_rules_equal_a_scan_of_all_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://org", "HTTP://A.ORG/x?q=/es/", "http://example.org/es/1",
            "https://www.Example.org/en/12#a", "http://example.org/en/2", "http://badexample.org/es/", "http://x.com/fr/a",
            "http://x.com/de/a", "http://com/de/", "http://x.com/de", "http://x.com?/de/", "a://b://c.org/", "http://x.org\n/y",
            "http://x.com/de/casino", "http://x.org/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls + urls)], "page_id int, url string, host string")
    got = url_filter.filter_urls(pages).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        host, path, rule = plain_rule(r["url"])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule), r["url"]
        assert r["verdict"] == RULES.get(rule, "allow")


def test_word_rules_match_whole_words_only(spark):
    urls = ["http://best-casino.net/", "http://a.net/cheap-pills", "http://a.net/casinos", "http://a.net/cheap/x/pills"]
    got = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert {r["url"]: r["verdict"] for r in got} == dict(zip(urls, ["block", "block", "allow", "allow"]))
    with pytest.raises(ValueError):
        url_filter.filter_urls(spark.createDataFrame([(urls[0],)], "url string"),
                               [url_filter.UrlRule("", "block", ".", (), 1)]).count()
