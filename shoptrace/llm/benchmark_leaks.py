"""Finds passages of test questions and answers in training documents.

Every ``window`` consecutive terms of a test item are one pattern; an item with fewer
terms is one pattern as a whole. All patterns go into one Aho-Corasick automaton over
term numbers, which reads each document once. Matches are mapped back to offsets in the
original text, so that a passage can be cut out.

An automaton holds the items' whole texts, so its size is bounded: beyond ``ITEM_BYTES``
of items, the documents are read again for each further group of items, and what the
passes find is joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrace.llm.terms import item_groups, term_spans, terms
from shoptrace.session import cut_lineage

WINDOW = 10
# Text of test items in one automaton, which takes about 100 times as much memory.
ITEM_BYTES = 2_000_000
_SPANS = "array<struct<first:int,last:int,start:int,end:int>>"


def joined(spans: Iterable[tuple]) -> list[tuple]:
    """The union of (first, last, ...) spans, ascending. Further fields are offsets that
    rise with the first two."""
    out: list[tuple] = []
    for s in sorted(spans):
        if out and s[0] <= out[-1][1]:
            out[-1] = tuple(min(a, b) if k % 2 == 0 else max(a, b) for k, (a, b) in enumerate(zip(out[-1], s)))
        else:
            out.append(tuple(s))
    return out


class LeakFinder:
    """The automaton over the windows of (item id, text) pairs."""

    def __init__(self, items: Iterable[tuple], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.owners: dict[tuple, set] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(t, len(self.numbers) + 1) for t in terms(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                self.owners.setdefault(tuple(ids[i:i + window]), set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for pattern in self.owners:
            self.automaton.add_word(pattern, pattern)
        self.automaton.make_automaton()

    def find(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set]:
        """(number of terms, spans of leaked terms, ids of the items they come from)."""
        found = terms(text)
        if not found or not self.owners:
            return len(found), [], set()
        matches = list(self.automaton.iter(tuple(map(self.numbers.get, found, repeat(0)))))
        spans = joined({(end + 1 - len(p), end + 1) for end, p in matches})
        return len(found), spans, set().union(*[self.owners[p] for p in {p for _, p in matches}])


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", out: str = "leaks", window: int = WINDOW,
               item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Adds ``out``: a struct of

    * ``n_terms``, the number of terms of the document;
    * ``spans``, its leaked passages in order: terms ``first`` to ``last`` and code points
      ``start`` to ``end``, ends exclusive;
    * ``items``, the ids of the test items whose windows occur, ascending.

    Null and empty texts have no terms and no leaks; with an empty table of items nothing
    leaks. Items that share an id count as one, also those without an id. Repeated
    documents are judged each for itself. Other columns pass through; one named like
    ``out`` is replaced.
    """
    id_type = items.schema[item_id].dataType.simpleString()
    passes = item_groups(items, item_id, item_text, item_bytes)
    docs = docs.withColumn(out, F.lit(None).cast(f"struct<n_terms:bigint,spans:{_SPANS},items:array<{id_type}>>"))
    for k, group in enumerate(passes):
        if k:
            docs = cut_lineage(docs)
        docs = docs.withColumn(out, _scan([(r["id"], bytes(r["text"] or b"")) for r in group], window, id_type)(
            F.col(text).cast("binary"), F.col(out)["spans"], F.col(out)["items"]))
    return docs


def _scan(items: list[tuple], window: int, id_type: str):
    @F.pandas_udf(f"struct<n_terms:bigint,spans:{_SPANS},items:array<{id_type}>>")
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        finder = LeakFinder(items, window)
        for texts, earlier, known in batches:
            rows = []
            for t, spans, ids in zip(texts, earlier, known):
                n, new, leaked = finder.find(t)
                if new:
                    at = term_spans(t)
                    new = [(a, b, at[a][0], at[b - 1][1]) for a, b in new]
                if spans is not None and len(spans):
                    new = joined([*new, *[(s["first"], s["last"], s["start"], s["end"]) for s in spans]])
                if ids is not None:
                    leaked = leaked.union(ids)
                rows.append((n, [dict(zip(("first", "last", "start", "end"), s)) for s in new],
                             sorted(leaked, key=lambda i: (i is None, i))))
            yield pd.DataFrame(rows, columns=["n_terms", "spans", "items"])

    return scan


def leaked_documents(spark, sf_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark, and from which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    leaks = F.col("leaks")
    hit = F.aggregate(leaks["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    ids = F.array_sort(F.transform(leaks["items"], lambda i: i.cast("string")))
    return find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(
        "doc_id", leaks["n_terms"].alias("n_words"), hit.alias("n_hit"),
        F.size(leaks["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
