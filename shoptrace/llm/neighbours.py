"""Rows cut into ranges of a key, and the neighbours of every row in key order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"


def range_bounds(df: DataFrame, key: str, blocks: int, seed: int = 11) -> list:
    """Up to ``blocks - 1`` ascending values that cut ``key`` into ranges of similar row
    counts, from a sample of about 100 keys per range. Fixed once and written into the
    plan, they put a row into the same range wherever the plan is read again."""
    rows = df.count()
    if blocks < 2 or not rows:
        return []
    sample = df.select(key).where(F.col(key).isNotNull()).sample(min(1.0, 100 * blocks / rows), seed)
    keys = sorted(r[0] for r in sample.collect())
    return sorted({keys[i * len(keys) // blocks] for i in range(1, blocks)}) if keys else []


def range_block(key: Column, bounds: Sequence) -> Column:
    """Number of the range that holds ``key``: how many bounds it reaches (0 for null)."""
    if not bounds:
        return F.lit(0)
    step = max(1, int(len(bounds) ** 0.5))
    parts = [list(bounds[i:i + step]) for i in range(0, len(bounds), step)]

    def reached(limits: Column) -> Column:
        return F.size(F.filter(limits, lambda b: b <= key))

    part = reached(F.lit([p[0] for p in parts]))
    within = F.transform(F.array(part), lambda i: (i - 1) * step + reached(
        F.get(F.array(*[F.lit(p) for p in parts]), i - 1)))
    return F.when(key.isNull() | (part == 0), F.lit(0)).otherwise(F.get(within, F.lit(0)))


def with_next(df: DataFrame, order: Sequence[str], values: Sequence[str], prefix: str = "next_",
              previous: str | None = None, wrap: bool = False, blocks: int | None = None, prepare=None) -> DataFrame:
    """Adds ``prefix + value``: the values of the next row by ``order`` over the whole
    table, null after the last row (with ``wrap``, the first row's). With ``previous``,
    the values of the row before are added under that prefix too, null for the first.

    Rows are cut into ranges of ``order[0]``; each range is scanned on its own and gets
    copies of the rows on either side, so no task sees the whole table. ``prepare`` may
    add columns named in ``values``; it runs once per row.
    """
    n = blocks or 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = order[0]
    own = df.withColumn(BLOCK, range_block(F.col(key), range_bounds(df, key, n))).withColumn("_side", F.lit(0))
    edges = own.groupBy(BLOCK).agg(F.min(key).alias("low"), F.max(key).alias("high")).orderBy(BLOCK).collect()
    guests = [(b["low"], a[BLOCK], 1) for a, b in zip(edges, edges[1:])]
    if wrap and edges:
        guests.append((edges[0]["low"], edges[-1][BLOCK], 1))
    if previous is not None:
        guests += [(a["high"], b[BLOCK], -1) for a, b in zip(edges, edges[1:])]
    if guests:
        kind = df.schema[key].dataType.simpleString()
        small = df.sparkSession.createDataFrame(guests, f"_edge {kind}, {BLOCK} int, _side int")
        own = own.unionByName(df.join(F.broadcast(small), F.col(key).eqNullSafe(F.col("_edge"))).drop("_edge"))
    both = prepare(own) if prepare else own
    w = Window.partitionBy(BLOCK).orderBy("_side", *order)
    added = {"_next": F.lead(F.struct(*values)).over(w)}
    names = [(prefix, "_next")]
    if previous is not None:
        added["_before"] = F.lag(F.struct(*values)).over(w)
        names.append((previous, "_before"))
    return both.withColumns(added).where("_side = 0").select(
        *[c for c in both.columns if c not in (BLOCK, "_side")],
        *[F.col(of)[v].alias(p + v) for p, of in names for v in values])
