"""Stock left after checkouts against a plain loop, and the fitted seller skew against a
plain search."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from shoptrace.operators.blocks import least_after
from shoptrace.operators.stock import expected_stock
from shoptrace.operators.workload_fit import zipf_exponent
from shoptrace.schemas import SCHEMAS


def test_scarce_products_serve_later_smaller_items(spark):
    rng = random.Random(4)
    start = datetime(2026, 3, 2, 9)
    stock = {(1, 1): 60, (1, 2): 7, (1, 3): 10_000, (1, 4): 0}
    carts, submitted, queue = [], [], []
    for i in range(400):
        at = start + timedelta(seconds=rng.randrange(40))
        submitted += [(1, "customer", f"t{i}", "CUSTOMER_SESSION", i, at + timedelta(seconds=s)) for s in (0, 5)]
        for idx, product in enumerate(rng.sample(range(1, 6), 3)):
            quantity = rng.choice([0, 1, 2, 5, 9, 30])
            carts += [(1, i, f"t{i}", idx, 1, product, "0", 10, 0, quantity, 0)] * rng.choice([1, 2])
            queue.append((at, f"t{i}", idx, (1, product), quantity))
    left, refused = dict(stock) | {(1, 5): 0}, dict.fromkeys([(1, p) for p in range(1, 6)], 0)
    for *_, product, quantity in sorted(queue):
        if 1 <= quantity <= left[product]:
            left[product] -= quantity
        else:
            refused[product] += 1
    levels = spark.createDataFrame([(s, p, n, 3, 0, 0, "", "0") for (s, p), n in stock.items()], SCHEMAS["stock_levels"])
    got = expected_stock(spark.createDataFrame(carts, SCHEMAS["cart_snapshots"]),
                         spark.createDataFrame(submitted, SCHEMAS["tx_submitted"]), levels, scan_us=7_000_000).collect()
    assert {(r["seller_id"], r["product_id"]): (r["remaining"], r["refused_items"]) for r in got} == {
        k: (left[k], refused[k]) for k in left}
    assert all(r["available"] == r["confirmed"] + r["remaining"] for r in got)


def test_least_later_value_crosses_blocks(spark):
    values = [5, None, 3, 8, 4, None, 9]
    rows = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "k int, seq bigint, v int")
    got = [r["out"] for r in least_after(rows, ["k"], "seq", "v", "out", block_rows=2).orderBy("seq").collect()]
    assert got == [min((v for v in values[i + 1:] if v is not None), default=None) for i in range(len(values))]


@pytest.mark.parametrize("n", [3, 100, 300_000])
@pytest.mark.parametrize("s", [0.0, 0.7, 1.0, 2.5, 5.0])
def test_exponent_is_recovered_from_expected_ranks(n, s):
    logs = np.log(np.arange(1, n + 1))
    p = np.exp(-s * logs)
    assert abs(zipf_exponent(p @ logs / p.sum(), n) - s) < 1e-5


def test_exponents_stay_in_range():
    assert zipf_exponent(0.0, 1) == 0 and zipf_exponent(0.0, 50) == 5 and zipf_exponent(np.log(50), 50) == 0
