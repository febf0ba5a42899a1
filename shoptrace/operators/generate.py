"""Seeded generation of the four base tables at any size, and the per-run catalog
refresh. Rows come from ``spark.range`` and every value is a hash of (seed, purpose,
id), so output is identical under any partitioning and needs no shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrace.functions import fake
from shoptrace.functions.draws import chance, draw_int
from shoptrace.operators.dataset import save_tables
from shoptrace.schemas import SCHEMAS

AS_OF = "2026-03-01"


def _conform(df: DataFrame, table: str) -> DataFrame:
    schema = SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def gen_sellers(spark: SparkSession, n_products: int, per_seller: int = 10, seed: int = 0) -> DataFrame:
    """ceil(n_products / per_seller) sellers with ids from 1."""
    n = math.ceil(n_products / per_seller)
    k = ["seller_id"]
    df = spark.range(1, n + 1).select(F.col("id").alias("seller_id"))
    first, last = fake.person_name(seed, "seller", *k)
    df = df.select(
        "seller_id",
        fake.strip_quotes(F.concat_ws(" ", first, last)).alias("name"),
        F.concat_ws(" ", last, fake.pick(seed, "company", fake.COMPANY_WORDS, *k), F.lit("Ltda")).alias("company_name"),
        F.lower(F.concat(first, F.lit("."), F.col("seller_id").cast("string"), F.lit("@shop.example"))).alias("email"),
        fake.phone(seed, "phone", *k).alias("phone"),
        fake.phone(seed, "mobile", *k).alias("mobile_phone"),
        fake.cpf(seed, *k).alias("cpf"),
        fake.cnpj(seed, *k).alias("cnpj"),
        fake.address(seed, *k).alias("address"),
        F.when(chance(seed, "has_complement", 50, *k), F.concat(F.lit("Sala "), draw_int(seed, "room", 1, 99, *k).cast("string"))).otherwise("").alias("complement"),
        fake.pick(seed, "city", fake.CITIES, *k).alias("city"),
        fake.pick(seed, "state", fake.STATES, *k).alias("state"),
        fake.zip_code(seed, *k).alias("zip_code"),
    )
    return _conform(df, "shop_sellers")


def gen_products(spark: SparkSession, n_products: int, per_seller: int = 10, seed: int = 0) -> DataFrame:
    """Sellers filled in order, per_seller products each, the last taking the rest.
    product_id restarts at 1 per seller; price 0.00-99.99, freight 0.00-9.99."""
    df = spark.range(0, n_products).select(
        (F.col("id") / per_seller).cast("bigint").alias("_s"), (F.col("id") % per_seller + 1).alias("product_id"))
    return _conform(product_columns(df.select((F.col("_s") + 1).alias("seller_id"), "product_id"), seed), "catalog_products")


def product_columns(df: DataFrame, seed: int = 0) -> DataFrame:
    """Adds synthesized product fields to rows holding ``seller_id`` and ``product_id``."""
    k = ["seller_id", "product_id"]
    return df.select(
        "*",
        F.initcap(fake.sentence(seed, "product_name", 2, *k)).alias("name"),
        fake.random_string(seed, "sku", 16, fake.ALNUM, *k).alias("sku"),
        fake.pick(seed, "category", fake.CATEGORIES, *k).alias("category"),
        fake.sentence(seed, "description", 12, *k).alias("description"),
        draw_int(seed, "price", 0, 9999, *k).alias("price_cents"),
        draw_int(seed, "freight", 0, 999, *k).alias("freight_cents"),
        F.lit("0").alias("version"),
        F.lit("approved").alias("status"),
    )


def gen_stock(products: DataFrame, qty: int = 100_000, seed: int = 0) -> DataFrame:
    """One stock row per product: qty available, nothing reserved, ytd 10-99."""
    k = ["seller_id", "product_id"]
    df = products.select(
        "seller_id", "product_id", F.lit(qty).alias("qty_available"), F.lit(0).alias("qty_reserved"),
        F.lit(0).alias("order_count"), draw_int(seed, "ytd", 10, 99, *k).alias("ytd"),
        fake.sentence(seed, "stock_data", 6, *k).alias("data"), F.lit("0").alias("version"),
    )
    return _conform(df, "stock_levels")


def customer_columns(df: DataFrame, seed: int = 0, as_of: str = AS_OF) -> DataFrame:
    """Synthesized customer fields for rows holding ``customer_id``; existing address
    columns (zip_code, city, state) are kept when present."""
    k = ["customer_id"]
    first, last = fake.person_name(seed, "customer", *k)
    middle = fake.pick(seed, "customer_middle", fake.FIRST_NAMES, *k)
    holder = F.when(chance(seed, "holder_middle", 70, *k), F.concat_ws(" ", first, middle, last)).otherwise(
        F.concat_ws(" ", first, last))
    cols = {
        "first_name": first, "last_name": last, "address": fake.address(seed, *k),
        "complement": F.when(chance(seed, "has_complement", 50, *k),
                             F.concat(F.lit("Apto "), draw_int(seed, "apt", 1, 999, *k).cast("string"))).otherwise(""),
        "birth_date": fake.birth_date(seed, as_of, *k),
        "zip_code": fake.zip_code(seed, *k), "city": fake.pick(seed, "city", fake.CITIES, *k),
        "state": fake.pick(seed, "state", fake.STATES, *k),
        "card_number": fake.card_number(seed, *k),
        "card_security_number": fake.random_digits(seed, "cvv", 3, *k),
        "card_expiration": fake.card_expiration(seed, as_of, *k),
        "card_holder_name": fake.strip_quotes(holder),
        "card_type": fake.pick(seed, "card_brand", fake.CARD_BRANDS, *k),
        "success_payment_count": F.lit(0), "failed_payment_count": F.lit(0), "delivery_count": F.lit(0),
        "data": fake.sentence(seed, "customer_data", 6, *k),
    }
    for name, col in cols.items():
        if name not in df.columns:
            df = df.withColumn(name, col)
    return _conform(df, "shoppers")


def gen_customers(spark: SparkSession, n: int, seed: int = 0, as_of: str = AS_OF) -> DataFrame:
    """Customers 1..n; the card holder carries a middle name 70% of the time."""
    return customer_columns(spark.range(1, n + 1).select(F.col("id").alias("customer_id")), seed, as_of)


def refresh_catalog(spark: SparkSession, runs: DataFrame, sellers: DataFrame, products: DataFrame,
                    stock: DataFrame, customers: DataFrame, out_dir: str, per_seller: int = 10,
                    seed: int = 0) -> DataFrame:
    """Before each run (ascending run_id), rebuild sellers, products and stock when the
    run's product count differs from the current catalog; customers are kept.

    Rebuilt tables are written (overwriting) under ``out_dir``. Returns one row per
    run with whether it rebuilt and the row counts after the step. Runs are a small
    dimension, so the loop over them runs on the driver; the tables never do.
    """
    settings = {r["run_id"]: r["n_products"] for r in runs.select("run_id", "n_products").collect()}
    current = products.select("seller_id", "product_id").distinct().count()
    counts = {"sellers": sellers.count(), "products": products.count(), "stock": stock.count()}
    n_customers = customers.count()
    rows = []
    for rid in sorted(settings):
        n = int(settings[rid])
        rebuilt = n != current
        if rebuilt:
            p = gen_products(spark, n, per_seller, seed)
            saved = save_tables(spark, {"shop_sellers": gen_sellers(spark, n, per_seller, seed), "catalog_products": p,
                                        "stock_levels": gen_stock(p, seed=seed)}, out_dir)
            counts = {"sellers": saved["shop_sellers"].count(), "products": saved["catalog_products"].count(),
                      "stock": saved["stock_levels"].count()}
            current = n
        rows.append((rid, n, rebuilt, counts["sellers"], counts["products"], counts["stock"], n_customers))
    schema = ("run_id bigint, n_products bigint, rebuilt boolean, sellers bigint, products bigint, "
              "stock bigint, customers bigint")
    return spark.createDataFrame(rows, schema)
