"""History, cart and audit reports against reference SQL, and the anomaly rules on
hand-built histories and carts."""

from __future__ import annotations

import os

import pytest

from shoptrace.operators import audit
from shoptrace.plans import audit_reports as A
from shoptrace.plans import sampling_reports as S

CASES = [
    (A.cart_pivots, A.CART_PIVOTS_SQL),
    (A.missed_updates, A.MISSED_UPDATES_SQL),
    (A.replication_anomalies, A.REPLICATION_ANOMALIES_SQL),
    (A.anomaly_counts, A.ANOMALY_COUNTS_SQL),
    (A.tracked_carts, A.TRACKED_CARTS_SQL),
    (A.cart_sessions, A.CART_SESSIONS_SQL),
    (A.current_products, A.CURRENT_PRODUCTS_SQL),
    (A.version_order_violations, A.VERSION_ORDER_VIOLATIONS_SQL),
    (A.version_violation_summary, A.VERSION_VIOLATION_SUMMARY_SQL),
    (A.cart_divergences, A.CART_DIVERGENCES_SQL),
    (A.overlapping_sessions, A.OVERLAPPING_SESSIONS_SQL),
    (A.products_as_of, A.PRODUCTS_AS_OF_SQL),
    (A.replication_lag, A.REPLICATION_LAG_SQL),
    (A.expected_stock, A.EXPECTED_STOCK_SQL),
    (S.fit_workload, S.FIT_WORKLOAD_SQL),
]


# One seller, one cart. "x10" is product x at price 10 with version "0"; "x15/v1" has version "1".
# Histories are oldest first. Expected totals: (benchmark rule weight, missed updates).
ANOMALY_CASES = [
    (["x10", "x15/v1", "y10", "y15"], ["x10", "y10"], 0, 0),
    (["x10", "x15", "y10", "y15"], ["x10/v1", "y10"], 0, 0),
    (["x10", "x15", "y10", "y15"], ["x15", "y10"], 0, 0),
    (["x10", "x15", "y10", "y15"], ["x10", "y10"], 1, 1),
    (["x10", "x15", "x20", "y10", "y15"], ["x10", "y10"], 2, 2),
    (["x10", "x15", "y10", "y15", "z10"], ["x10", "y10", "z10"], 3, 2),
    (["x15", "y10", "y15"], ["x10", "y10"], 0, 1),
    (["x10", "x15", "y10", "y15"], ["x10", "y5"], 1, 0),
    (["x10", "x15", "y10", "y15", "x20"], ["x20", "y10"], 1, 0),
]

PRODUCT_IDS = {"x": 1, "y": 2, "z": 3}


def _parse(token):
    name, _, version = token.partition("/")
    return PRODUCT_IDS[name[0]], int(name[1:]), version[1:] if version else "0"


@pytest.mark.parametrize("history,cart,rule_weight,missed", ANOMALY_CASES)
def test_anomaly_rules(spark, history, cart, rule_weight, missed):
    hist = [(1, 7, seq, pid, f"t{seq}", "PRICE_UPDATE", ver, price)
            for seq, (pid, price, ver) in enumerate(map(_parse, history), start=1)]
    items = [(1, 50, "cart-1", idx, 7, pid, ver, price, 0, 1, 0)
             for idx, (pid, price, ver) in enumerate(map(_parse, cart))]
    h = spark.createDataFrame(hist, "run_id bigint, seller_id bigint, seq bigint, product_id bigint, tid string, "
                                    "tx_type string, version string, price_cents bigint")
    c = spark.createDataFrame(items, "run_id bigint, customer_id bigint, tid string, item_idx int, seller_id bigint, "
                                     "product_id bigint, version string, price_cents bigint, freight_cents bigint, "
                                     "quantity int, voucher_cents bigint")
    got = audit.replication_anomalies(c, h).agg({"weight": "sum"}).collect()[0][0] or 0
    assert got == rule_weight
    assert audit.missed_updates(c, h).count() == missed
