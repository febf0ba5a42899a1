"""Saving and checking the base tables of a shop before they are loaded."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrace.session import move_path, path_exists

KEYS = {
    "shop_sellers": ["seller_id"],
    "catalog_products": ["seller_id", "product_id"],
    "stock_levels": ["seller_id", "product_id"],
    "shoppers": ["customer_id"],
}
# What the shop calls these tables.
NAMES = {"shop_sellers": "sellers", "catalog_products": "products", "stock_levels": "stock_items", "shoppers": "customers"}


def save_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Writes base tables to ``<out_dir>/<name>.parquet`` and returns them as written.

    All tables are first written aside and checked: if a key occurs twice in one of them,
    this fails and nothing is replaced. Then each takes its place. Earlier tables are moved
    to ``<out_dir>/replaced-...``, to be deleted when nobody needs them.
    """
    run = uuid.uuid4().hex[:12]
    new = {name: f"{out_dir}/new-{run}/{name}.parquet" for name in tables}
    for name, df in tables.items():
        df.write.parquet(new[name])
        keys = KEYS[name]
        twice = spark.read.parquet(new[name]).groupBy(*keys).count().where("count > 1").first()
        if twice is not None:
            raise ValueError(f"{name}: {twice['count']} rows with key {tuple(twice[k] for k in keys)}; nothing was replaced")
    for name in tables:
        place = f"{out_dir}/{name}.parquet"
        if path_exists(spark, place):
            move_path(spark, place, f"{out_dir}/replaced-{run}/{name}.parquet")
        move_path(spark, new[name], place)
    return {name: spark.read.schema(df.schema).parquet(f"{out_dir}/{name}.parquet") for name, df in tables.items()}


def records(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of base tables as (table_name, key, record): the shop's name for the table,
    its key columns joined by a hyphen, and the row as JSON."""
    parts = [df.select(F.lit(NAMES[name]).alias("table_name"),
                       F.concat_ws("-", *[F.col(k).cast("string") for k in KEYS[name]]).alias("key"),
                       F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def misfit_products(sellers: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """Products that would break a run: their seller is unknown, or they do not have exactly
    one catalog row and one stock row. Products found in either table are checked."""
    one, none = F.lit(1), F.lit(0)
    rows = products.select("seller_id", "product_id", one.alias("c"), none.alias("s")).unionAll(
        stock.select("seller_id", "product_id", none, one))
    counts = rows.groupBy("seller_id", "product_id").agg(F.sum("c").alias("catalog_rows"), F.sum("s").alias("stock_rows"))
    known = sellers.select("seller_id", F.lit(True).alias("known")).distinct()
    out = counts.join(known, "seller_id", "left").withColumn("seller_known", F.coalesce("known", F.lit(False)))
    return out.where("catalog_rows <> 1 or stock_rows <> 1 or not seller_known").select(
        "seller_id", "product_id", "catalog_rows", "stock_rows", "seller_known")
