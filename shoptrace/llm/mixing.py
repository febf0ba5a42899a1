"""Mixes overlapping sources to target weights.

A document may belong to several sources. Documents with the same sources form one
pattern; tokens are routed from patterns to source quotas by a minimum-cost flow in
which every further repetition of a document costs more than the one before. The
flow sees one node per pattern and source, never documents. Within a pattern, whole
repetitions go to all documents and the rest to documents in a seeded order.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrace.llm.columns import n_words
from shoptrace.session import cut_lineage

MAX_COPIES = 2
SHARE = 1.5
WEIGHTS = (3, 1, 2)
# Ranges of the seeded order; only the range in which a pattern's quota ends is sorted.
RANGES = 1 << 12
# After the cut, documents that fill the gap best are added this many times.
REFINEMENTS = 3


def targets_by_weight(sizes: Sequence[tuple[str | None, int]], share: float = SHARE, weights: Sequence[float] = WEIGHTS,
                      most: float = MAX_COPIES) -> dict[str | None, float]:
    """Target size per source. ``share`` times the total is dealt out by the repeating
    weights, sources in code point order with null last. No target exceeds ``most`` times
    its source's size; what that leaves over goes to the others by weight."""
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    open_ = {name: (weights[i % len(weights)], most * size) for i, (name, size) in enumerate(order)}
    left, targets = share * sum(size for _, size in order), {}
    while open_:
        unit = left / sum(w for w, _ in open_.values())
        full = [name for name, (w, cap) in open_.items() if unit * w >= cap]
        if not full:
            return targets | {name: unit * w for name, (w, _) in open_.items()}
        for name in full:
            targets[name] = open_.pop(name)[1]
            left -= targets[name]
    return targets


def route(patterns: Mapping[tuple, int], quotas: Mapping[str | None, int], copies: int = MAX_COPIES) -> dict[tuple, int]:
    """Tokens taken from each pattern (a tuple of sources) by the minimum-cost flow that
    fills the quotas as far as possible. Copy k of a pattern's tokens costs k."""
    nodes = {"start": 0, "end": 1}
    edges: list[list[int]] = []  # to, capacity, cost; edge i ^ 1 is its reverse
    at: list[list[int]] = [[], []]

    def node(name) -> int:
        if name not in nodes:
            nodes[name] = len(at)
            at.append([])
        return nodes[name]

    def edge(a: int, b: int, capacity: int, cost: int) -> None:
        at[a].append(len(edges))
        edges.append([b, capacity, cost])
        at[b].append(len(edges))
        edges.append([a, 0, -cost])

    taken = {}
    for p, size in patterns.items():
        n = node(("pattern", p))
        taken[p] = range(len(edges), len(edges) + 2 * copies, 2)
        for k in range(copies):
            edge(0, n, size, k + 1)
        for source in p:
            edge(n, node(("source", source)), copies * size, 0)
    for source, quota in quotas.items():
        edge(node(("source", source)), 1, quota, 0)
    potential = [0] * len(at)
    while True:  # one cheapest path at a time
        cost, via, queue = [None] * len(at), [-1] * len(at), [(0, 0)]
        cost[0] = 0
        while queue:
            c, a = heapq.heappop(queue)
            if c > cost[a]:
                continue
            for i in at[a]:
                b, room, price = edges[i]
                new = c + price + potential[a] - potential[b]
                if room > 0 and (cost[b] is None or new < cost[b]):
                    cost[b], via[b] = new, i
                    heapq.heappush(queue, (new, b))
        if cost[1] is None:
            return {p: sum(edges[i ^ 1][1] for i in es) for p, es in taken.items()}
        far = max(c for c in cost if c is not None)
        potential = [p + (far if c is None else c) for p, c in zip(potential, cost)]
        path, b = [], 1
        while b:
            path.append(via[b])
            b = edges[via[b] ^ 1][0]
        amount = min(edges[i][1] for i in path)
        for i in path:
            edges[i][1] -= amount
            edges[i ^ 1][1] += amount


def copies_to_take(docs: DataFrame, quotas: Mapping[str | None, float], sources: str, size: str,
                   key: str, seed: int = 0, out: str = "copies") -> DataFrame:
    """Adds ``out``: how often the mix takes each document (0 to ``MAX_COPIES``).

    ``sources`` is an array column and may hold null; ``size`` is the document's tokens.
    The order within a pattern depends on the seed, the key and the size alone, so reruns
    agree. Documents of size 0 are never taken; repeated rows are taken on their own
    merits, equal ones alike. The pattern table (one row per set of sources in use) is
    collected to the driver.
    """
    docs = docs.drop(out, "_p", "_h")
    pattern = F.to_json(F.struct(F.array_sort(F.array_distinct(F.coalesce(sources, F.array()))).alias("s")),
                        {"ignoreNullFields": "false"})
    rows = docs.withColumn("_p", pattern).withColumn("_h", F.xxhash64(F.lit(seed), F.col(key), F.col(size)))
    light = cut_lineage(rows.select("_p", "_h", F.col(size).cast("bigint").alias("_n"), F.col(sources).alias("_s"))
                        .where("_n > 0"))
    groups = light.groupBy("_p").agg(F.sum("_n").alias("n"), F.first("_s").alias("s")).collect()
    taken = route({tuple(dict.fromkeys(g["s"] or [])): g["n"] for g in groups},
                  {s: round(q) for s, q in quotas.items()})
    plan = [(g["_p"], *divmod(taken[tuple(dict.fromkeys(g["s"] or []))], g["n"])) for g in groups]
    if not plan:
        return docs.withColumn(out, F.lit(0))
    # whole: copies of every document; part: tokens still to take from some of them
    parts = docs.sparkSession.createDataFrame(plan, "_p string, _whole int, _part bigint")
    extra = _fill(light.drop("_s"), parts)
    marked = rows.join(parts.select("_p", "_whole"), "_p", "left").join(
        extra.select("_p", "_h", F.lit(1).alias("_more")).distinct(), ["_p", "_h"], "left")
    copies = F.when(F.col(size) > 0, F.coalesce("_whole", F.lit(0)) + F.coalesce("_more", F.lit(0))).otherwise(0)
    return marked.withColumn(out, copies.cast("int")).drop("_p", "_h", "_whole", "_more")


def _fill(light: DataFrame, parts: DataFrame) -> DataFrame:
    """The documents (_p, _h) that together hold about ``_part`` tokens of each pattern:
    the first ones in hash order that fit, then the best fits for the gap."""
    spot = light.groupBy("_p", "_h").agg(F.sum("_n").alias("_n")).withColumn(
        "_r", F.shiftrightunsigned("_h", 64 - RANGES.bit_length() + 1))
    before = Window.partitionBy("_p").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    ranges = spot.groupBy("_p", "_r").agg(F.sum("_n").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(parts, "_p")
    spot = spot.join(ranges.select("_p", "_r", "before", "n", "_part"), ["_p", "_r"])
    inside = Window.partitionBy("_p", "_r").orderBy("_h")
    split = spot.where("before < _part and before + n > _part").withColumn("upto", F.col("before") + F.sum("_n").over(inside))
    first = spot.where("before + n <= _part").select("_p", "_h", "_n").unionByName(
        split.where("upto <= _part").select("_p", "_h", "_n"))
    chosen = cut_lineage(first)
    for _ in range(REFINEMENTS):
        gap = parts.join(chosen.groupBy("_p").agg(F.sum("_n").alias("got")), "_p", "left").select(
            "_p", (F.col("_part") - F.coalesce("got", F.lit(0))).alias("gap"))
        best = spot.select("_p", "_h", "_n").join(gap, "_p").where("_n <= gap").join(
            chosen, ["_p", "_h"], "left_anti").groupBy("_p").agg(F.max(F.struct("_n", "_h")).alias("b"))
        chosen = cut_lineage(chosen.unionByName(best.select("_p", "b._h", "b._n")))
    return chosen


def mix_by_weight(sized: DataFrame) -> DataFrame:
    """Adds source_size, target and copies to rows (doc_id, source, size, ...), with the
    default weights. Each row belongs to its one source; null is a source."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = [(r["source"], r["source_size"]) for r in totals.collect()]
    targets = targets_by_weight(sizes)
    table = sized.sparkSession.createDataFrame([(s, n, float(targets[s])) for s, n in sizes],
                                               "_source string, source_size bigint, target double")
    mixed = copies_to_take(sized.withColumn("_sources", F.array("source")), targets, "_sources", "size", "doc_id")
    return mixed.join(table, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "_sources")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, columns unchanged.

    Documents without a ``doc_id`` take part, different texts under one id are taken each on
    its own merits, and repeated rows alike. Null and empty texts are never taken.
    """
    digest = F.xxhash64("text")
    light = cut_lineage(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), digest.alias("_digest")))
    taken = mix_by_weight(light).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_from"), "_digest", "copies").distinct()
    same = (digest == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_from"))
    return docs.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        *[docs[c] for c in docs.columns])


def source_mix(spark, sf_dir: str) -> DataFrame:
    """Each document's size, its source's size and target, and the words the mix takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = cut_lineage(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")))
    return mix_by_weight(sized).select("doc_id", "size", "source_size", "target",
                                       (F.col("copies") * F.col("size")).alias("taken"))
