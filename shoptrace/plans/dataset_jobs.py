"""Dataset jobs: per-run catalog refresh and full generation of the base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrace.operators import dataset, generate
from shoptrace.session import shared_dir
from shoptrace.sources.tables import Tables


def refresh_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """Replay the catalog refresh over the runs; rebuilt tables go to ``out_dir``
    (a fresh folder under the checkpoint directory by default)."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or shared_dir(spark, "catalog")
    return generate.refresh_catalog(spark, t.run_settings, t.shop_sellers, t.catalog_products, t.stock_levels,
                                    t.shoppers, out_dir, seed=seed)


def validate_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that would break a run; none if the tables fit together."""
    t = Tables(spark, tables_dir)
    return dataset.misfit_products(t.shop_sellers, t.catalog_products, t.stock_levels)


def generate_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_products: int | None = None,
                     n_customers: int | None = None, per_seller: int = 10, qty: int = 100_000, seed: int = 0) -> DataFrame:
    """Generates and saves the four base tables, as large as those in ``tables_dir`` unless
    sizes are given, and returns their rows as written: table, key and JSON record."""
    t = Tables(spark, tables_dir)
    n_products = t.catalog_products.count() if n_products is None else n_products
    n_customers = t.shoppers.count() if n_customers is None else n_customers
    products = generate.gen_products(spark, n_products, per_seller, seed)
    saved = dataset.save_tables(spark, {
        "shop_sellers": generate.gen_sellers(spark, n_products, per_seller, seed), "catalog_products": products,
        "stock_levels": generate.gen_stock(products, qty, seed),
        "shoppers": generate.gen_customers(spark, n_customers, seed)}, out_dir or shared_dir(spark, "dataset"))
    return dataset.records(saved)


# Reference SQL (DuckDB) stating what the check of a dataset returns.

VALIDATE_DATASET_SQL = """
WITH k AS (SELECT seller_id, product_id, 1 AS c, 0 AS s FROM catalog_products
           UNION ALL SELECT seller_id, product_id, 0, 1 FROM stock_levels),
n AS (SELECT seller_id, product_id, CAST(sum(c) AS BIGINT) AS catalog_rows, CAST(sum(s) AS BIGINT) AS stock_rows FROM k GROUP BY ALL)
SELECT *, seller_id IN (SELECT seller_id FROM shop_sellers) AS seller_known FROM n
WHERE catalog_rows <> 1 OR stock_rows <> 1 OR seller_id NOT IN (SELECT seller_id FROM shop_sellers)
"""
