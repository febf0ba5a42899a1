"""Running computations over long ordered key groups, split into bounded blocks.

A window partitioned by a key puts all of that key's rows into one task, so a
product or customer holding a large share of all rows would be scanned by one
core. The operators here take an integer order column (such as the history's
``seq``) and cut every key's rows into blocks of ``order div block_rows``:

1. each ``(key, block)`` is scanned on its own with a window, so no window
   partition holds more rows than the order values a block spans;
2. one summary row per ``(key, block)`` (a partial aggregate) says what the block
   hands on to later blocks;
3. the summary rows, at most ``max(order) / block_rows + 1`` per key, are scanned
   per key and joined back on ``(key, block)``.

Results are exact and equal to the single window over the whole key. Order
columns without such blocks (timestamps) use ``ranged_running_max``, which splits
a key over range partitions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order values spanned by one block; a block scan never holds more rows of a key.
BLOCK_ROWS = 1 << 16
BLOCK = "_blk"


def with_blocks(df: DataFrame, order: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds the block number ``order div block_rows``."""
    if block_rows < 1:
        raise ValueError("block_rows must be positive")
    return df.withColumn(BLOCK, F.floor(F.col(order) / F.lit(block_rows)).cast("bigint"))


def _inner(keys: Sequence[str], *order: str | Column):
    return Window.partitionBy(*keys, BLOCK).orderBy(*order)


def _across(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(BLOCK)


def previous_value(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                   default: Column | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``out``: ``value`` of the previous row by ``order`` within ``keys``
    (``default`` for a key's first row), as ``lag(value)`` over the whole key."""
    b = with_blocks(df, order, block_rows)
    b = b.withColumn("_lag", F.lag(F.struct(F.col(value).alias("v"))).over(_inner(keys, order)))
    last = b.groupBy(*keys, BLOCK).agg(F.max_by(F.struct(F.col(value).alias("v")), F.col(order)).alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(_across(keys))).select(*keys, BLOCK, "_carry")
    j = b.join(carry, [*keys, BLOCK], "left")
    fallback = default if default is not None else F.lit(None)
    prev = (F.when(F.col("_lag").isNotNull(), F.col("_lag.v"))
            .when(F.col("_carry").isNotNull(), F.col("_carry.v"))
            .otherwise(fallback))
    return j.withColumn(out, prev).drop("_lag", "_carry", BLOCK)


def running_last_non_null(df: DataFrame, keys: Sequence[str], order: str, values: dict[str, Column],
                          block_rows: int = BLOCK_ROWS, last_order: int | None = None) -> DataFrame:
    """Adds, for each ``name -> expr``, the last non-null ``expr`` among the rows up
    to and including this one by ``order`` within ``keys``. ``last_order``, the largest
    order value if it is known, spares the summaries when it lies in the first block."""
    single = last_order is not None and last_order < block_rows
    b = with_blocks(df, order, block_rows) if not single else df.withColumn(BLOCK, F.lit(0))
    upto = _inner(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    for name, e in values.items():
        b = b.withColumn(name, F.last(e, ignorenulls=True).over(upto))
    if single:
        return b.drop(BLOCK)
    last = b.groupBy(*keys, BLOCK).agg(*[F.max_by(name, F.col(order)).alias(f"_b_{name}") for name in values])
    before = _across(keys).rowsBetween(Window.unboundedPreceding, -1)
    for name in values:
        last = last.withColumn(f"_c_{name}", F.last(f"_b_{name}", ignorenulls=True).over(before))
    carry = last.select(*keys, BLOCK, *[f"_c_{name}" for name in values])
    j = b.join(carry, [*keys, BLOCK], "left")
    for name in values:
        j = j.withColumn(name, F.coalesce(F.col(name), F.col(f"_c_{name}"))).drop(f"_c_{name}")
    return j.drop(BLOCK)


def running_sum_before(df: DataFrame, keys: Sequence[str], order: str, expr: Column, out: str,
                       block_rows: int = BLOCK_ROWS, last_order: int | None = None,
                       ties: Sequence[str] = ()) -> DataFrame:
    """Adds ``out``: the sum of ``expr`` over the earlier rows by ``order`` within
    ``keys`` (0 for a key's first row). Rows with equal ``order`` follow each other by
    ``ties``. ``last_order`` is as in ``running_last_non_null``."""
    single = last_order is not None and last_order < block_rows
    b = with_blocks(df, order, block_rows) if not single else df.withColumn(BLOCK, F.lit(0))
    b = b.withColumn("_x", expr.cast("bigint"))
    before = _inner(keys, order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_local", F.coalesce(F.sum("_x").over(before), F.lit(0)))
    if single:
        return b.withColumn(out, F.col("_local")).drop("_x", "_local", BLOCK)
    tot = b.groupBy(*keys, BLOCK).agg(F.coalesce(F.sum("_x"), F.lit(0)).alias("_tot"))
    earlier = _across(keys).rowsBetween(Window.unboundedPreceding, -1)
    carry = tot.withColumn("_carry", F.coalesce(F.sum("_tot").over(earlier), F.lit(0))).select(
        *keys, BLOCK, "_carry")
    j = b.join(carry, [*keys, BLOCK], "left")
    return j.withColumn(out, F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))).drop(
        "_x", "_local", "_carry", BLOCK)


def least_after(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``out``: the least ``value`` (nulls ignored) among the later rows by ``order``
    within ``keys``, null where there is none."""
    earlier = (Window.unboundedPreceding, -1)
    b = with_blocks(df, order, block_rows)
    b = b.withColumn("_local", F.min(value).over(_inner(keys, F.desc(order)).rowsBetween(*earlier)))
    later_blocks = Window.partitionBy(*keys).orderBy(F.desc(BLOCK)).rowsBetween(*earlier)
    carry = b.groupBy(*keys, BLOCK).agg(F.min(value).alias("_least")).withColumn(
        "_carry", F.min("_least").over(later_blocks)).select(*keys, BLOCK, "_carry")
    return b.join(carry, [*keys, BLOCK], "left").withColumn(out, F.least("_local", "_carry")).drop("_local", "_carry", BLOCK)


def ranged_running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                       include_current: bool = True, partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the max of ``value`` (nulls ignored) over the rows before, and with
    ``include_current`` up to, this one by ``order`` within ``keys``.

    For order columns without a bounded block (timestamps), rows are range-partitioned
    on (keys, order): a key with many rows spans several partitions, rows equal in all
    of (keys, order) share one. Each (partition, key) is scanned by a window, one max
    per (key, partition) is carried into the later partitions of that key (at most
    ``partitions`` summary rows per key), and the carry is joined back. Range bounds
    come from sampling, which after a shuffle depends on row order, so the numbered
    rows are checkpointed to the shared checkpoint folder: the scan and the carry
    read the same partition numbers, also after a lost executor.
    """
    from shoptrace.session import cut_lineage

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    r = cut_lineage(df.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id()))
    frame = (Window.unboundedPreceding, 0 if include_current else -1)
    r = r.withColumn("_local", F.max(value).over(Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(*frame)))
    part = r.groupBy(*keys, "_pid").agg(F.max(value).alias("_pmax"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = part.withColumn("_carry", F.max("_pmax").over(earlier)).select(*keys, "_pid", "_carry")
    j = r.join(carry, [*keys, "_pid"], "left")
    return j.withColumn(out, F.greatest("_local", "_carry")).drop("_pid", "_local", "_carry")
