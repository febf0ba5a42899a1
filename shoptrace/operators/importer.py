"""Import of a real e-commerce CSV bundle into the typed base tables.

Sellers and customers keep their real zip prefix, city and state and get dense
integer ids in ascending text order of their keys; all other fields are
synthesized. The catalog holds one product per (seller, product) pair seen in the
order items, numbered per seller in text order of the product key, with its real
category and one stock row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrace.operators import generate
from shoptrace.operators.dataset import save_tables
from shoptrace.operators.sampling import number_rows


def _keyed(df: DataFrame, key: str, zip_col: str, city_col: str, state_col: str) -> DataFrame:
    """Distinct keys numbered 1.. in ascending text order, with location columns."""
    first = df.groupBy(F.col(key).alias("key")).agg(
        F.min(F.struct(F.col(zip_col).alias("zip"), F.col(city_col).alias("city"), F.col(state_col).alias("state"))).alias("_l"))
    first = first.select("key", "_l.zip", "_l.city", "_l.state")
    return number_rows(first, ["key"], name="new_id")


def seller_products(items: DataFrame, sellers: DataFrame, prices: bool = True) -> DataFrame:
    """Distinct (seller, product, price) of order items whose seller exists, or without the price."""
    return items.join(sellers.select("seller_id").distinct(), "seller_id").select(
        "seller_id", "product_id", *["price"] * prices).distinct()


def import_catalog(bundle: dict[str, DataFrame]) -> DataFrame:
    """One row per (seller key, product key) of the order items whose seller and product
    exist in their files: dense ids, the real category, the seller's city and state."""
    sellers = _keyed(bundle["sellers"], "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
    prods = bundle["products"].groupBy(F.col("product_id").alias("product_key")).agg(
        F.first("product_category_name", ignorenulls=True).alias("category"))
    pairs = seller_products(bundle["order_items"], bundle["sellers"], prices=False).select(
        F.col("seller_id").alias("seller_key"), F.col("product_id").alias("product_key"))
    pairs = pairs.join(prods, "product_key")
    pairs = pairs.join(sellers.select(F.col("key").alias("seller_key"), F.col("new_id").alias("seller_id"),
                                      F.col("city").alias("seller_city"), F.col("state").alias("seller_state")),
                       "seller_key")
    # Dense product ids per seller by range-partitioned numbering, so a seller with a
    # large share of the catalog is not numbered by a single task.
    pairs = number_rows(pairs, ["product_key"], ["seller_id"], name="product_id")
    return pairs.select("seller_id", "product_id", "seller_key", "product_key", "category", "seller_city",
                        "seller_state")


def import_sellers(bundle: dict[str, DataFrame], seed: int = 0) -> DataFrame:
    """Seller table: real zip, city and state; synthesized names, contacts and tax ids."""
    s = _keyed(bundle["sellers"], "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
    n = s.agg(F.max("new_id")).collect()[0][0] or 0
    synth = generate.gen_sellers(s.sparkSession, int(n), 1, seed).drop("zip_code", "city", "state")
    real = s.select(F.col("new_id").alias("seller_id"), F.col("zip").alias("zip_code"), "city", "state")
    out = synth.join(real, "seller_id")
    return generate._conform(out, "shop_sellers")


def import_customers(bundle: dict[str, DataFrame], seed: int = 0) -> DataFrame:
    """Customer table: real zip, city and state (state stored as state); the rest synthesized."""
    c = _keyed(bundle["customers"], "customer_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    real = c.select(F.col("new_id").alias("customer_id"), F.col("zip").alias("zip_code"), "city", "state")
    return generate.customer_columns(real, seed)


def import_products(catalog: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Products (real category, synthesized rest) and one stock row per product.

    Synthesized attributes are drawn for the product's rank in (seller_id, product_id)
    order, in the row itself.
    """
    own = ["seller_id", "product_id", "category"]
    numbered = number_rows(catalog.select(*own), ["seller_id", "product_id"], name="_k")
    drawn = generate.product_columns(numbered.select(
        F.col("_k").alias("seller_id"), F.lit(1).cast("bigint").alias("product_id"), F.struct(*own).alias("_own")), seed)
    products = generate._conform(drawn.withColumns({c: F.col("_own")[c] for c in own}), "catalog_products")
    return products, generate.gen_stock(products, seed=seed)


def import_bundle(bundle: dict[str, DataFrame], out_dir: str, seed: int = 0) -> DataFrame:
    """Write the four base tables under ``out_dir`` and return the catalog mapping."""
    cat = import_catalog(bundle)
    products, stock = import_products(cat, seed)
    save_tables(cat.sparkSession, {"shop_sellers": import_sellers(bundle, seed), "shoppers": import_customers(bundle, seed),
                                   "catalog_products": products, "stock_levels": stock}, out_dir)
    return cat
