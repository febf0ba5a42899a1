"""Checks, generation and saving of base tables, and reports on their export."""

from __future__ import annotations

import json
import os
import re

import pytest

from shoptrace.operators import dataset
from shoptrace.plans import dataset_jobs, export_reports

CASES = [(dataset_jobs.validate_dataset, dataset_jobs.VALIDATE_DATASET_SQL),
         (export_reports.reconcile_export, export_reports.RECONCILE_EXPORT_SQL)]


def test_generated_tables_fit_together_and_repeat(spark, tmp_path):
    def rows(seed, name):
        out = dataset_jobs.generate_dataset(spark, "", str(tmp_path / name), n_products=95, n_customers=30, seed=seed)
        return sorted(tuple(r) for r in out.collect())

    found = rows(1, "a")
    assert found == rows(1, "b") and found != rows(2, "b")
    assert len({r[:2] for r in found}) == len(found) == 10 + 95 + 95 + 30
    records = {(t, k): json.loads(v) for t, k, v in found}
    assert records["products", "10-5"]["price_cents"] in range(10_000) and ("products", "10-6") not in records
    assert re.fullmatch("[A-Z0-9]{16}", records["products", "1-1"]["sku"])
    assert all(v is not None and "'" not in str(v) for r in records.values() for v in r.values())
    read = {n: spark.read.parquet(f"{tmp_path}/b/{n}.parquet") for n in dataset.KEYS}
    assert dataset.misfit_products(read["shop_sellers"], read["catalog_products"], read["stock_levels"]).count() == 0
    assert {k: v.count() for k, v in read.items()} == {"shop_sellers": 10, "catalog_products": 95, "stock_levels": 95, "shoppers": 30}


def test_a_repeated_key_replaces_nothing(spark, tmp_path):
    def save(sellers, customers):
        return dataset.save_tables(spark, {"shop_sellers": spark.createDataFrame([(s,) for s in sellers], "seller_id int"),
                                           "shoppers": spark.createDataFrame([(c,) for c in customers], "customer_id int")}, str(tmp_path))

    save([1, 2], [1])
    with pytest.raises(ValueError, match=r"shoppers: 2 rows with key \(5,\)"):
        save([3], [5, 5])
    assert {r[0] for r in spark.read.parquet(f"{tmp_path}/shop_sellers.parquet").collect()} == {1, 2}
    assert {r[0] for r in save([3], [5])["shop_sellers"].collect()} == {3}
