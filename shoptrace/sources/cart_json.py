"""Cart histories as JSON: one array of item objects per customer and transaction.

Items carry ``SellerId, ProductId, ProductName, UnitPrice, FreightValue, Quantity,
Voucher, Version``; money is in currency units with two decimals on the wire and
integer cents inside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_SCHEMA = (
    "array<struct<SellerId:bigint,ProductId:bigint,ProductName:string,UnitPrice:decimal(18,2),"
    "FreightValue:decimal(18,2),Quantity:int,Voucher:decimal(18,2),Version:string>>"
)
CART_KEY = ["run_id", "customer_id", "tid"]


def _money(cents: str):
    return (F.col(cents).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def write_cart_json(carts: DataFrame) -> DataFrame:
    """One JSON item list per (run_id, customer_id, tid), items in item_idx order."""
    item = F.struct(
        F.col("item_idx"),
        F.struct(
            F.col("seller_id").alias("SellerId"), F.col("product_id").alias("ProductId"),
            F.lit("").alias("ProductName"), _money("price_cents").alias("UnitPrice"),
            _money("freight_cents").alias("FreightValue"), F.col("quantity").alias("Quantity"),
            _money("voucher_cents").alias("Voucher"), F.col("version").alias("Version"),
        ).alias("item"),
    )
    g = carts.groupBy(*CART_KEY).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return g.select(*CART_KEY, F.to_json(F.transform("_items", lambda x: x["item"])).alias("items_json"))


def read_cart_history(df: DataFrame, json_col: str = "items_json") -> DataFrame:
    """Parse item lists back into cart rows; item_idx is the position from 0."""
    parsed = df.select(*CART_KEY, F.posexplode(F.from_json(F.col(json_col), ITEM_SCHEMA)).alias("item_idx", "it"))
    def cents(c):
        return (F.col(f"it.{c}") * 100).cast("bigint")

    return parsed.select(
        *CART_KEY, F.col("item_idx").cast("int").alias("item_idx"),
        F.col("it.SellerId").alias("seller_id"), F.col("it.ProductId").alias("product_id"),
        F.col("it.Version").alias("version"), cents("UnitPrice").alias("price_cents"),
        cents("FreightValue").alias("freight_cents"), F.col("it.Quantity").alias("quantity"),
        cents("Voucher").alias("voucher_cents"),
    )
