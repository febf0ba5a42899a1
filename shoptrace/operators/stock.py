"""What accepted checkouts must leave in stock."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrace.functions.timecols import micros
from shoptrace.operators.audit import checkout_times, distinct_items
from shoptrace.operators.blocks import running_sum_before
from shoptrace.session import cut_lineage

PRODUCT = ["run_id", "seller_id", "product_id"]
# Microseconds of a run whose items of one product are scanned together.
SCAN_US = 60_000_000


def expected_stock(carts: DataFrame, submitted: DataFrame, stock: DataFrame, scan_us: int = SCAN_US) -> DataFrame:
    """Per run and product: stock at the start, quantity sold, what remains, refused items.

    Items are served in the order of their checkouts. One that asks for more than is left is
    refused whole; later, smaller ones may still be served. A running sum serves all items up
    to the first that finds too little, and drops those that can never be served any more.
    The others take another turn. Every turn rules out at least one quantity of a product, so
    there are no more turns than different quantities, and only products that run out take
    more than one.
    """
    items = distinct_items(carts).join(checkout_times(submitted), ["run_id", "tid"])
    at_start = stock.select("seller_id", "product_id", F.col("qty_available").cast("bigint").alias("available")).distinct()
    items = items.join(at_start, ["seller_id", "product_id"], "left").select(
        *PRODUCT, micros(F.col("read_ts")).alias("at"), "tid", "item_idx", F.col("quantity").cast("bigint").alias("quantity"),
        F.coalesce("available", F.lit(0)).cast("bigint").alias("available"))
    waiting = items.withColumnRenamed("available", "left").where("quantity >= 1 and quantity <= left")
    turns = []
    while not turns or not waiting.isEmpty():
        summed = running_sum_before(waiting, PRODUCT, "at", F.col("quantity"), "before", scan_us, ties=["tid", "item_idx"])
        fits = F.col("before") + F.col("quantity") <= F.col("left")
        served = summed.where(fits).groupBy(*PRODUCT).agg(F.sum("quantity").alias("sold"), F.count(F.lit(1)).alias("n"))
        turns.append(served)
        waiting = cut_lineage(summed.where(~fits).drop("before").join(served.select(*PRODUCT, "sold"), PRODUCT).withColumn(
            "left", F.col("left") - F.col("sold")).drop("sold").where("quantity <= left"))
    sold = reduce(DataFrame.unionByName, turns).groupBy(*PRODUCT).agg(F.sum("sold").alias("sold"), F.sum("n").alias("n"))
    asked = items.groupBy(*PRODUCT).agg(F.max("available").alias("available"), F.count(F.lit(1)).alias("items"))
    confirmed = F.coalesce("sold", F.lit(0))
    return asked.join(sold, PRODUCT, "left").select(
        *PRODUCT, "available", confirmed.alias("confirmed"), (F.col("available") - confirmed).alias("remaining"),
        (F.col("items") - F.coalesce("n", F.lit(0))).alias("refused_items"))
