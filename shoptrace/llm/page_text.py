"""Extracts the main text of web pages by comparing neighbouring pages of a host.

Pages of a host share menus, notices and footers, and pages with nearby urls share most
of them. Every page is split into text lines, one per block of markup, and compared
with the nearest different pages before and after it by url path. Lines of their longest
common subsequence are page furniture and go.

Markup adds what comparison cannot see. Another page may quote a line of an ``article``
or ``main`` element, or be a version of it, so such a line goes only if most pages of the
host have it too. Lines in navigation, forms, adverts, comments and the like go although only
this page has them.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrace.llm.url_filter import split_url
from shoptrace.llm.neighbours import with_next
from shoptrace.session import cut_lineage

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>"""
    r"|<[!?][^>]*>", re.I | re.S)
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_FURNITURE = frozenset("nav header footer aside form button select dialog menu".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Names of page furniture, alone or as a part of a longer name such as ``share-buttons``.
_NAMED = frozenset("ad ads advert adverts advertisement advertising banner sidebar menu nav navigation breadcrumb breadcrumbs "
                   "cookie cookies consent notice popup promo sponsored newsletter subscribe share social comment comments "
                   "widget".split())
# These name furniture alone, or together with a word of the second list.
_NAMED_WITH = {"header": "site page main global top", "footer": "site page main global bottom",
               "related": "posts articles items links stories pages content news"}
_NOT_NAMED = frozenset("no not has with without hide show is".split())
# Elements that hold a piece of text rather than a part of the page.
_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th blockquote pre figure figcaption caption".split())
# Readers' comments and teasers of other pages, whose entries are often articles themselves.
_APART = re.compile(r"""\b(?:class|id)\s*=\s*["']?(?:[^"'>]*\s)?(?:(?!has|with|no|show|hide)[a-z]+[-_])?"""
                    r"""(?:comments?|related|teasers?)(?:[-_](?:area|section|list|thread|posts?|articles?|items?|cards?|"""
                    r"""entry|body|content|wrapper|[0-9]+))*(?=["'\s]|\Z)""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE, OPEN = 1, 0
# Fewer different pages than this say nothing about what a host repeats.
MIN_PAGES = 3
HOST_SHARES = 16


@lru_cache(100_000)
def is_furniture(name: str, attributes: str) -> bool:
    """Whether an element's class, id or role names page furniture. Names that deny it
    (``no-sidebar``) don't count, and parts of longer names only for containers."""
    for value in _NAMES.findall(attributes):
        for word in value.strip("\"'").lower().split():
            parts = re.split("[-_]+", word)
            if word in _NAMED or word in _NAMED_WITH:
                return True
            if name not in _TEXT and parts[0] not in _NOT_NAMED and (
                    not _NAMED.isdisjoint(parts)
                    or any(w in parts and not set(also.split()).isdisjoint(parts) for w, also in _NAMED_WITH.items())):
                return True
    return False


def text_lines(page: str) -> list[tuple[int, str]]:
    """(ARTICLE or OPEN, line) of every block with text outside page furniture. Character
    references are decoded and white space is reduced to single spaces."""
    lines, parts, at = [], [], 0
    skipped = depth = articles = 0  # skipped: the furniture element that is open
    apart = False  # whether articles in it are furniture too

    def end_block() -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        if line:
            lines.append((ARTICLE if articles else OPEN, line))
        parts.clear()

    for m in _MARKUP.finditer(page):
        if not skipped:
            parts.append(page[at:m.start()])
        at = m.end()
        if m[3] is None:
            continue
        name, closing = m[3].lower(), bool(m[2])
        main = name in ("article", "main")
        other = name == "article" and not closing and bool(_APART.search(m[4]))
        if skipped == "p" and name not in _INLINE:  # its end tag is optional
            skipped = 0
            if name == "p" and closing:
                continue
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
            if not depth:
                skipped = 0
                continue
            if not main or closing or articles or other or (apart and name == "article"):
                continue
            skipped = 0
        if name in _INLINE and not (name in ("span", "a", "label") and not closing and is_furniture(name, m[4])):
            if name == "br":
                parts.append(" ")
            continue
        end_block()
        if other:
            skipped, depth, apart = name, 1, True
        elif main:
            articles = max(0, articles + (-1 if closing else 1))
        elif not closing and name not in _VOID and name not in ("html", "body") and (
                name in _FURNITURE and not (name == "header" and articles) or is_furniture(name, m[4])):
            skipped, depth, apart = name, 1, name == "aside" or bool(_APART.search(m[4]))
    if not skipped:
        parts.append(page[at:])
        end_block()
    return lines


def common_subsequence(a: Sequence, b: Sequence) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of both."""
    places = defaultdict(list)
    for j, x in enumerate(b):
        places[x].append(j)
    ends: list[int] = []  # least last position in b of a common subsequence of each length
    chains: list[tuple | None] = []
    for i, x in enumerate(a):
        for j in reversed(places.get(x, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            ends[k:k + 1], chains[k:k + 1] = [j], [chain]
    found, chain = [], chains[-1] if chains else None
    while chain:
        found.append(chain[0])
        chain = chain[1]
    return found[::-1]


def shared_lines(lines: Sequence[int], marks: Sequence[int], near: Sequence[Sequence[int]], common: set[int]) -> list[int]:
    """Positions of the lines that are page furniture: those that a page of ``near``, the
    nearest on either side, shares in the same order. Lines of an article must also be
    ``common``, found on most pages of the host."""
    shared = {i for other in near for i in common_subsequence(lines, other)}
    return sorted(i for i in shared if marks[i] != ARTICLE or lines[i] in common) if ARTICLE in marks else sorted(shared)


def _split(pages: pd.Series) -> pd.Series:
    return pages.map(lambda p: [{"mark": m, "line": x} for m, x in text_lines(p or "")])


def _shared(lines: pd.Series, marks: pd.Series, near: pd.Series, common: pd.Series) -> pd.Series:
    return pd.Series([shared_lines(list(own), list(kind), [list(x) for x in pages], set() if often is None else set(often))
                      for own, kind, pages, often in zip(lines, marks, near, common)], dtype=object)


def common_lines(pages: DataFrame) -> DataFrame:
    """(host, common): hashes of the lines that more than half of a host's pages have. These
    are at most twice as many as an average page has lines."""
    size = pages.groupBy("host").agg(F.count("*").alias("pages"))
    lines = pages.select("host", F.explode(F.array_distinct("hashes")).alias("line")).groupBy("host", "line").count()
    return lines.join(size, "host").where((F.col("pages") >= MIN_PAGES) & (2 * F.col("count") > F.col("pages"))).groupBy(
        "host").agg(F.collect_list("line").alias("common"))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(key, url, text) of every page: its main blocks in order, joined by line breaks.

    A null or empty page has an empty text. Pages without a host are compared among
    themselves; a page that is alone on its host keeps all open lines. Pages of a host with
    equal lines are compared as one. Where an article is marked up, open lines outside it
    are dropped. Repeated rows stay.
    """
    # Spark would repeat a deterministic function for every column made of its result
    split_page = F.pandas_udf(_split, "array<struct<mark:int,line:string>>").asNondeterministic()
    find_shared = F.pandas_udf(_shared, "array<int>")
    host, path = split_url(F.col(url))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(host, F.lit("")).alias("host"),
                        F.concat_ws("\x01", host, path, F.col(key).cast("string")).alias("address"),
                        split_page(page).alias("lines"))
    rows = rows.withColumn("hashes", F.transform("lines", lambda x: F.xxhash64(x["mark"], x["line"])))
    rows = rows.withColumn("digest", F.xxhash64("host", "hashes"))
    # a line counts as the same in an article and outside it
    plain = F.transform("lines", lambda x: F.xxhash64(x["line"]))
    different = cut_lineage(rows.where(F.size("lines") > 0).select(
        "digest", "host", "address", plain.alias("hashes"), F.transform("lines", lambda x: x["mark"]).alias("marks"))
        .groupBy("digest").agg(*[F.min_by(c, "address").alias(c) for c in ("host", "hashes", "marks")],
                               F.min("address").alias("address")))
    near = with_next(different, ["address", "digest"], ["host", "hashes"], "next_", "last_")
    pairs = F.array(*[F.struct(F.col(f"{side}_host").alias("host"), F.col(f"{side}_hashes").alias("hashes"))
                      for side in ("last", "next")])
    near = near.withColumn("near", F.transform(F.filter(pairs, lambda p: p["host"] == F.col("host")), lambda p: p["hashes"]))
    # the pages of one host are dealt to several tasks, each with its own copy of the list
    share = F.pmod(F.xxhash64("digest"), F.lit(HOST_SHARES)).alias("share")
    often = common_lines(different).withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(HOST_SHARES - 1).cast("bigint"))))
    gone = near.withColumn("share", share).join(often, ["host", "share"], "left").select(
        "digest", find_shared("hashes", "marks", "near", "common").alias("gone"))
    marked = F.exists("lines", lambda x: x["mark"] == ARTICLE)
    kept = F.filter("lines", lambda x, i: ((x["mark"] == ARTICLE) | ~marked)
                    & ~F.coalesce(F.array_contains("gone", i), F.lit(False)))
    return rows.select("id", "url", "lines", "digest").join(gone, "digest", "left").select(
        F.col("id").alias(key), F.col("url").alias(url),
        F.array_join(F.transform(kept, lambda x: x["line"]), "\n").alias("text"))


def page_texts(spark, sf_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
