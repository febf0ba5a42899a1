"""Jobs that sample over the shop tables: request tables, labels, foreign keys,
baskets, checkouts and payments, plus catalog lookups and table counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrace.operators import catalog, sampling, workload_fit
from shoptrace.schemas import SHOP_TABLES
from shoptrace.sources.tables import Tables

LOG_KEYS = ["run_id", "worker", "tid"]


def _log_keys(t: Tables) -> DataFrame:
    return t.tx_submitted.select(*LOG_KEYS).distinct()


def _sessions(t: Tables) -> DataFrame:
    """Distinct (run_id, tid) of customer session submissions."""
    return t.tx_submitted.where(F.col("tx_type") == "CUSTOMER_SESSION").select("run_id", "tid").distinct()


def repeatable_draws(spark: SparkSession, tables_dir: str, seed: int = 0, tag: str = "draw") -> DataFrame:
    return sampling.repeatable_draws(_log_keys(Tables(spark, tables_dir)), LOG_KEYS, seed, tag)


def assign_weighted(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return sampling.assign_weighted(_log_keys(Tables(spark, tables_dir)), LOG_KEYS, sampling.DEFAULT_MIX, seed)


def uniform_keys(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Uniform customer id between the smallest and largest id of the shoppers."""
    t = Tables(spark, tables_dir)
    bounds = t.shoppers.agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi"))
    lo, hi = bounds.collect()[0]
    return sampling.uniform_keys(_log_keys(t), LOG_KEYS, int(lo), int(hi), seed)


def zipf_keys(spark: SparkSession, tables_dir: str, s: float = 1.0, seed: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = sampling.zipf_keys(_log_keys(t), LOG_KEYS, t.shop_sellers, "seller_id", s, seed)
    return out.select(*LOG_KEYS, "rank", "seller_id")


def round_robin_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions ranked per run by earliest submission then tid, spread over customers."""
    t = Tables(spark, tables_dir)
    rows = t.tx_submitted.where(F.col("tx_type") == "CUSTOMER_SESSION")
    sessions = rows.groupBy("run_id", "tid").agg(F.min("ts").alias("ts"))
    out = sampling.round_robin_keys(sessions, t.shoppers, ["ts", "tid"])
    return out.select("run_id", "tid", "session_rank", "customer_id")


def split_checkouts(spark: SparkSession, tables_dir: str, pct: float = 100, seed: int = 0) -> DataFrame:
    return sampling.split_checkouts(_sessions(Tables(spark, tables_dir)), ["run_id", "tid"], pct, seed)


def assign_payment(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return sampling.assign_payment(_sessions(Tables(spark, tables_dir)), ["run_id", "tid"], seed)


def sample_baskets(spark: SparkSession, tables_dir: str, max_items: int = 10, seed: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    sessions = _sessions(t).join(t.run_settings.select("run_id", "seller_dist"), "run_id")
    return sampling.sample_baskets(sessions, t.catalog_products, max_items, seed)


def workload_requests(spark: SparkSession, tables_dir: str, n: int = 10_000, seed: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sampling.workload_requests(t.run_settings, t.shop_sellers, t.shoppers, n, seed=seed)


def checkout_requests(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Sessions typed by their earliest row; the customer is that row's actor."""
    t = Tables(spark, tables_dir)
    first = t.tx_submitted.where(F.col("tx_type") == "CUSTOMER_SESSION").groupBy("run_id", "tid").agg(
        F.min(F.struct("ts", "actor_id")).alias("_f"))
    sessions = first.select("run_id", "tid", F.col("_f.actor_id").alias("customer_id"))
    return catalog.checkout_requests(sessions, t.shoppers, seed)


def seller_catalog(spark: SparkSession, tables_dir: str, predicate: str | None = None) -> DataFrame:
    """Products matching a predicate; by default those of the smallest seller id."""
    t = Tables(spark, tables_dir)
    if predicate is None:
        smallest = t.catalog_products.agg(F.min("seller_id")).collect()[0][0]
        predicate = f"seller_id = {int(smallest)}"
    return catalog.filter_table(t.catalog_products, predicate)


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.table_counts({name: t[name] for name in SHOP_TABLES})


def fit_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workload settings that would reproduce each logged run."""
    t = Tables(spark, tables_dir)
    return workload_fit.fit_workload(t.tx_submitted, t.cart_events, t.shop_sellers)


# The exponent is searched among all multiples of 0.0001.
FIT_WORKLOAD_SQL = """
WITH r AS (SELECT run_id, worker, tid, arg_min(tx_type, ts) AS tx_type, arg_min(actor_id, ts) AS actor_id
           FROM tx_submitted GROUP BY run_id, worker, tid),
types AS (SELECT unnest(['CUSTOMER_SESSION', 'QUERY_DASHBOARD', 'PRICE_UPDATE', 'UPDATE_PRODUCT', 'UPDATE_DELIVERY']) AS tx_type,
                 unnest([1, 2, 3, 4, 5]) AS pos),
typed AS (SELECT r.run_id, t.pos FROM r JOIN types t USING (tx_type)),
ranks AS (SELECT seller_id, row_number() OVER (ORDER BY seller_id) AS k FROM (SELECT DISTINCT seller_id FROM shop_sellers)),
asked AS (SELECT run_id, count(*) AS n, sum(ln(k)) AS logs FROM r JOIN ranks ON actor_id = seller_id
          WHERE worker = 'seller' GROUP BY run_id),
norm AS (SELECT s, ln(sum(pow(k, -s))) AS h
         FROM (SELECT CAST(i AS DOUBLE) / 10000 AS s FROM range(50001) x(i)), ranks GROUP BY s),
e AS (SELECT DISTINCT ON (run_id, customer_id, seq) * FROM cart_events),
c AS (SELECT *, coalesce(sum(CASE WHEN action IN ('checkout', 'seal') THEN 1 ELSE 0 END)
                         OVER (PARTITION BY run_id, customer_id ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cart_no FROM e),
sizes AS (SELECT run_id, count(DISTINCT (seller_id, product_id)) AS n FROM c
          WHERE action = 'add' AND seller_id IS NOT NULL AND product_id IS NOT NULL GROUP BY run_id, customer_id, cart_no)
SELECT run_id, 'transactionDistribution.' || t.tx_type AS setting,
       100.0 * count(*) FILTER (WHERE typed.pos <= t.pos) / count(*) AS value
FROM typed, types t GROUP BY run_id, t.tx_type
UNION ALL SELECT run_id, 'sellerZipfian', arg_max(s, -s * logs - n * h) FROM asked, norm GROUP BY run_id
UNION ALL SELECT run_id, 'maxNumberKeysToAddToCart', max(n) FROM sizes GROUP BY run_id
UNION ALL SELECT run_id, 'minMaxQtyRange.min', min(quantity) FROM e WHERE action = 'add' AND quantity IS NOT NULL GROUP BY run_id
UNION ALL SELECT run_id, 'minMaxQtyRange.max', max(quantity) FROM e WHERE action = 'add' AND quantity IS NOT NULL GROUP BY run_id
UNION ALL SELECT run_id, 'checkoutProbability', 100.0 * count(*) FILTER (WHERE action = 'checkout') / count(*)
FROM e WHERE action IN ('checkout', 'seal') GROUP BY run_id
"""
