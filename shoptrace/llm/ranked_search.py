"""Ranks documents for many queries at once by their shared terms.

A document's score for a query is a sum over the query's terms, so queries that share
terms share parts of their sums:

1. One pass over the texts counts the query terms of every document. The counts are
   written as a table much smaller than the texts; term weights come from it.
2. ``sharing_plan`` mines sets of terms that several queries share. Each set becomes a
   node of a graph: the sum of two earlier nodes.
3. A second pass over the counts fills one accumulator per node for a block of documents,
   every shared sum once, and adds nodes up to the queries' scores.
4. Every task keeps its best documents per query; these are merged in two steps.

Scores are whole numbers, so no order of addition changes them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shoptrace.llm.terms import item_groups, terms
from shoptrace.session import cut_lineage

TOP = 50
# Text of the queries that are searched in one pass.
QUERY_BYTES = 1_000_000
# Accumulators (nodes x documents) that a task holds at a time.
CELLS = 4_000_000
MERGE_GROUPS = 64


def sharing_plan(queries: list[list[int]], n_terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Shared sums of the queries, each a list of distinct term numbers below ``n_terms``.

    Returns (nodes, parts). Node ``n_terms + k`` is the sum of the two earlier nodes
    ``nodes[k]``; the terms are the first nodes. A query is the sum of its parts, in which
    each of its terms occurs once.

    Terms are put in order of how many queries hold them. Neighbours that stand together in
    two or more queries become a node; this is repeated until no pair is left.
    """
    held = Counter(t for q in queries for t in q)
    parts = [sorted(q, key=lambda t: (-held[t], t)) for q in queries]
    nodes: list[tuple[int, int]] = []
    while True:
        pairs = Counter(p for q in parts for p in set(zip(q, q[1:])))
        number: dict[tuple[int, int], int] = {}
        for i, q in enumerate(parts):
            out: list[int] = []
            k = 0
            while k < len(q):
                pair = tuple(q[k:k + 2])
                # of two overlapping pairs, the one in more queries wins
                if pairs[pair] > 1 and pairs[pair] >= pairs[tuple(q[k + 1:k + 3])]:
                    out.append(number.setdefault(pair, n_terms + len(nodes) + len(number)))
                    k += 2
                else:
                    out.append(q[k])
                    k += 1
            parts[i] = out
        if not number:
            return nodes, parts
        nodes += number


def term_counts(docs: DataFrame, numbers: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """(id, n_terms, terms, counts) of every document with a term: the number of all its
    terms, and which of the numbered ones occur how often."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(t) for t in batch.column("text").to_pylist()]
            held, times, size = [], [], []
            for ts in found:
                ids = np.fromiter(map(numbers.get, ts, repeat(-1)), np.int32, len(ts))
                t, n = np.unique(ids[ids >= 0], return_counts=True)
                held.append(t)
                times.append(n.astype(np.int32))
                size.append(len(t))
            ends = pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *v])))
                     for v in (held, times)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(f) for f in found], pa.int64()), *lists],
                                             ["id", "n_terms", "terms", "counts"])

    return docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        count, f"id {id_type}, n_terms bigint, terms array<int>, counts array<int>").where("n_terms > 0")


def best_rows(query: np.ndarray, score: np.ndarray, last: np.ndarray, doc: np.ndarray, top: int) -> np.ndarray:
    """Positions of each query's ``top`` rows: highest score first, then by document
    (``last`` marks documents without an id)."""
    order = np.lexsort((doc, last, -score, query))
    starts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - starts < top]


def document_scores(counts: DataFrame, items: pa.Array, weights: np.ndarray, plan: tuple, n_docs: int, n_all: int,
                    item_type: str, top: int) -> DataFrame:
    """(item_id, id, score): each task's ``top`` documents of every query."""
    nodes, parts = plan
    n_terms = len(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64) for _ in range(3)] + [np.zeros(0, bool)]  # query, score, document, no id
        least = np.ones(len(parts), np.int64)
        width = max(1, CELLS // max(1, n_terms + len(nodes)))
        for batch in batches:
            missing = batch.column("id").is_null().to_numpy(False)
            ids = batch.column("id").cast(pa.int64()).fill_null(0).to_numpy(False)
            length = 50 + 50 * batch.column("n_terms").to_numpy() * n_docs // n_all
            held = batch.column("terms").flatten().to_numpy()
            times = batch.column("counts").flatten().to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy(False))
            part = weights[held] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
            for low in range(0, len(ids), width):
                high = min(low + width, len(ids))
                a, b = np.searchsorted(doc, [low, high])
                sums = np.zeros((n_terms + len(nodes), high - low), np.int64)
                sums[held[a:b], doc[a:b] - low] = part[a:b]
                for k, (left, right) in enumerate(nodes):
                    np.add(sums[left], sums[right], out=sums[n_terms + k])
                total = np.array([sums[p].sum(axis=0) for p in parts], np.int64).reshape(len(parts), high - low)
                query, at = np.nonzero(total >= least[:, None])
                best = [np.concatenate(both) for both in zip(best, (query, total[query, at], ids[at + low],
                                                                    missing[at + low]))]
                keep = best_rows(best[0], best[1], best[3], best[2], top)
                best = [v[keep] for v in best]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(parts)) == top)
                least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([items.take(pa.array(best[0])), pa.array(best[2], mask=best[3]),
                                          pa.array(best[1])], ["item_id", "id", "score"])

    return counts.mapInArrow(score, f"item_id {item_type}, id bigint, score bigint")


def best_documents(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", top: int = TOP,
                   query_bytes: int = QUERY_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of each query with a score
    above 0, best first; equal scores by ascending document id, those without one last.

    ``doc_id`` is a whole number. Queries that share an id are one query with the terms of
    all their texts, also those without an id. Null and empty texts match nothing. Repeated
    documents are ranked each for itself. Other columns are not read.
    """
    item_type = queries.schema[item_id].dataType
    found = []
    for group in item_groups(queries, item_id, item_text, query_bytes):
        held: dict = {}
        for r in group:
            held.setdefault(r["id"], set()).update(terms(bytes(r["text"] or b"")))
        numbers = {t: k for k, t in enumerate(sorted(set().union(*held.values())))}
        plan = sharing_plan([[numbers[t] for t in ts] for ts in held.values()], len(numbers))
        counts = cut_lineage(term_counts(docs, numbers, doc_id, text))
        n_docs, n_all = counts.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
        weights = np.zeros(len(numbers), np.int64)
        for r in counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect():
            weights[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["n"] + 1)))
        found.append(document_scores(counts, pa.array(list(held), to_arrow_type(item_type)), weights, plan, n_docs,
                                     n_all, item_type.simpleString(), top))
    order = (F.desc("score"), F.asc_nulls_last("id"))
    # first among an even share of the documents, then among the best of all shares
    share = F.pmod(F.xxhash64("id"), F.lit(MERGE_GROUPS))
    best = reduce(DataFrame.unionByName, found).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item_id", share).orderBy(*order))).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(
        F.col("rank") <= top).select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def benchmark_neighbours(spark, sf_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
