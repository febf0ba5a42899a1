"""Reader for a public e-commerce CSV bundle (sellers, customers, products, order
items, orders, categories), one header CSV per file.

Every column is read as text: keys and zip prefixes keep their leading zeros, and
nothing depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrace.session import path_exists

# Logical name -> file name of the six files a bundle must contain.
BUNDLE_FILES = {
    "sellers": "sellers.csv",
    "customers": "customers.csv",
    "products": "products.csv",
    "order_items": "order_items.csv",
    "orders": "orders.csv",
    "categories": "categories.csv",
}


class MissingBundleFile(FileNotFoundError):
    pass


def read_csv_bundle(spark: SparkSession, bundle_dir: str, files: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Check that all six files exist, then load each (header, comma, all text).

    Raises ``MissingBundleFile`` naming every absent file before anything is read.
    """
    files = files or BUNDLE_FILES
    paths = {k: f"{bundle_dir.rstrip('/')}/{v}" for k, v in files.items()}
    missing = [p for p in paths.values() if not path_exists(spark, p)]
    if missing:
        raise MissingBundleFile(f"bundle incomplete, missing: {', '.join(missing)}")
    return {k: spark.read.option("header", True).option("inferSchema", False).csv(p) for k, p in paths.items()}
