"""Enumerations and table schemas of the shop benchmark."""

from __future__ import annotations

from pyspark.sql import types as T

# Transaction types in their declared order; the position is the 0-based ordinal used on the wire.
TX_TYPES = [
    "CUSTOMER_SESSION",
    "QUERY_DASHBOARD",
    "PRICE_UPDATE",
    "UPDATE_PRODUCT",
    "UPDATE_DELIVERY",
    "NONE",
]
# The five types a load driver actually issues.
REAL_TX_TYPES = TX_TYPES[:5]
# Types whose failures are reported as poison marks.
POISON_TX_TYPES = ["CUSTOMER_SESSION", "PRICE_UPDATE", "UPDATE_PRODUCT"]

# Mark statuses in declared order (0-based ordinal on the wire).
MARK_STATUSES = ["SUCCESS", "ERROR", "ABORT", "NOT_ACCEPTED"]

PAYMENT_TYPES = ["CREDIT_CARD", "BOLETO", "VOUCHER", "DEBIT_CARD"]
CARD_BRANDS = ["MASTER_CARD", "VISA", "AMERICAN_EXPRESS"]
CART_STATUSES = ["OPEN", "CHECKOUT_SENT", "PRODUCT_DIVERGENCE"]
ITEM_STATUSES = ["DELETED", "OUT_OF_STOCK", "PRICE_DIVERGENCE", "IN_STOCK"]

WORKERS = ["customer", "seller", "delivery"]

# Log key: a transaction id is unique per run and worker class.
LOG_KEY = ["run_id", "worker", "tid"]


def worker_of(tx_type_col):
    """Worker class that issues a transaction type: customer, delivery or seller."""
    from pyspark.sql import functions as F

    return (
        F.when(tx_type_col == "CUSTOMER_SESSION", F.lit("customer"))
        .when(tx_type_col == "UPDATE_DELIVERY", F.lit("delivery"))
        .otherwise(F.lit("seller"))
    )


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, TS, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.DateType(), T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    "run_settings": _struct([
        ("run_id", L), ("start_ts", TS), ("finish_ts", TS), ("epoch_ms", L), ("concurrency", I),
        ("n_customers", L), ("n_products", L), ("seller_dist", S), ("key_dist", S),
    ]),
    "shop_sellers": _struct([
        ("seller_id", L), ("name", S), ("company_name", S), ("email", S), ("phone", S),
        ("mobile_phone", S), ("cpf", S), ("cnpj", S), ("address", S), ("complement", S),
        ("city", S), ("state", S), ("zip_code", S),
    ]),
    "catalog_products": _struct([
        ("seller_id", L), ("product_id", L), ("name", S), ("sku", S), ("category", S),
        ("description", S), ("price_cents", L), ("freight_cents", L), ("version", S), ("status", S),
    ]),
    "stock_levels": _struct([
        ("seller_id", L), ("product_id", L), ("qty_available", I), ("qty_reserved", I),
        ("order_count", I), ("ytd", I), ("data", S), ("version", S),
    ]),
    "shoppers": _struct([
        ("customer_id", L), ("first_name", S), ("last_name", S), ("address", S), ("complement", S),
        ("birth_date", D), ("zip_code", S), ("city", S), ("state", S), ("card_number", S),
        ("card_security_number", S), ("card_expiration", S), ("card_holder_name", S),
        ("card_type", S), ("success_payment_count", I), ("failed_payment_count", I),
        ("delivery_count", I), ("data", S),
    ]),
    "tx_submitted": _struct([
        ("run_id", L), ("worker", S), ("tid", S), ("tx_type", S), ("actor_id", L), ("ts", TS),
    ]),
    "tx_replies": _struct([("run_id", L), ("worker", S), ("tid", S), ("ts", TS)]),
    "mark_feed": _struct([("feed_offset", L), ("run_id", L), ("arrival_ts", TS), ("body", S)]),
    "product_history": _struct([
        ("run_id", L), ("seller_id", L), ("seq", L), ("product_id", L), ("tid", S),
        ("tx_type", S), ("version", S), ("price_cents", L),
    ]),
    "cart_snapshots": _struct([
        ("run_id", L), ("customer_id", L), ("tid", S), ("item_idx", I), ("seller_id", L),
        ("product_id", L), ("version", S), ("price_cents", L), ("freight_cents", L),
        ("quantity", I), ("voucher_cents", L),
    ]),
    "cart_events": _struct([
        ("run_id", L), ("customer_id", L), ("seq", L), ("ts", TS), ("action", S),
        ("seller_id", L), ("product_id", L), ("quantity", I),
    ]),
    "checkout_attempts": _struct([
        ("run_id", L), ("worker", S), ("tid", S), ("attempt", I), ("ok", B), ("ts", TS),
    ]),
}

# The shop tables in the order reports list them.
SHOP_TABLES = list(SCHEMAS)
