"""Reports without reference SQL, on small made-up shop tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoptrace.operators import audit, generate, importer, logs, metrics, report
from shoptrace.schemas import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 9, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def table(spark, name, *rows):
    """Rows of a shop table; missing columns are null."""
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


@pytest.fixture(scope="module")
def products(spark):
    return table(spark, "catalog_products", *[
        {"seller_id": s, "product_id": p, "name": f"item {s}/{p}", "price_cents": 100 * s + p, "freight_cents": p, "version": "0",
         "status": "approved"} for s, n in ((1, 3), (2, 1)) for p in range(2, 2 + n)])


@pytest.fixture(scope="module")
def runs(spark):
    return table(spark, "run_settings", {"run_id": 1, "start_ts": at(0), "finish_ts": at(3), "epoch_ms": 1000, "concurrency": 4,
                                         "n_customers": 5, "n_products": 4, "seller_dist": "Uniform", "key_dist": "UNIFORM"})


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_open_transactions_per_second(spark, runs):
    spans = [("CUSTOMER_SESSION", -1, 0.5), ("CUSTOMER_SESSION", 0.2, 2), ("PRICE_UPDATE", 0.5, 0.6), ("PRICE_UPDATE", 1, 1)]
    lat = spark.createDataFrame([(1, t, at(a), at(b)) for t, a, b in spans], "run_id long, tx_type string, submit_ts timestamp, end_ts timestamp")
    assert rows(metrics.in_flight(lat, runs).select("second", "open_at_start", "peak", "concurrency")) == [
        (0, 1, 2, 4), (1, 1, 1, 4), (2, 0, 0, 4)]
    by_type = metrics.in_flight_by_type(lat, runs)
    assert by_type.count() == 18
    assert rows(by_type.where("peak > 0").select("second", "tx_type", "open_at_start", "peak")) == [
        (0, "CUSTOMER_SESSION", 1, 2), (0, "PRICE_UPDATE", 0, 1), (1, "CUSTOMER_SESSION", 1, 1)]


def test_worker_logs_keep_every_row(spark):
    log = spark.createDataFrame([(1, "a"), (1, "a")], "run_id long, tid string")
    merged = logs.merge_logs(customer=log, seller=log.limit(1).withColumn("extra", F.lit(7)))
    assert rows(merged.select("worker", "run_id", "tid", F.coalesce("extra", F.lit(0)))) == [
        ("customer", 1, "a", 0), ("customer", 1, "a", 0), ("seller", 1, "a", 7)]


def test_baskets_by_seller(spark):
    carts = table(spark, "cart_snapshots", *[
        {"run_id": 1, "customer_id": 1, "tid": "t", "item_idx": i, "seller_id": s, "product_id": p, "version": "0", "price_cents": 5,
         "freight_cents": 0, "quantity": 1, "voucher_cents": 0} for i, s, p in ((2, 1, 4), (0, 1, 3), (1, 2, 2), (0, 1, 3))])
    found, = audit.seller_baskets(carts).collect()
    assert found["seller_id"] == 1 and [(i["item_idx"], i["product_id"]) for i in found["items"]] == [(0, 3), (2, 4)]


def test_imported_bundle(spark, tmp_path):
    def place(kind, *keys):
        return spark.createDataFrame([(k, f"0{k}", f"city {k}", "PE") for k in keys],
                                     f"{kind}_id string, {kind}_zip_code_prefix string, {kind}_city string, {kind}_state string")

    bundle = {
        "sellers": place("seller", "s9", "s1", "s1"), "customers": place("customer", "c2", "c1"),
        "products": spark.createDataFrame([("p1", "toys"), ("p2", None), ("p3", "home")], "product_id string, product_category_name string"),
        # an unknown seller, an unknown product and a pair sold twice at different prices
        "order_items": spark.createDataFrame([("s1", "p3", "5"), ("s1", "p1", "1"), ("s1", "p1", "2"), ("s9", "p2", "3"), ("s5", "p1", "1"),
                                              ("s9", "p7", "1")], "seller_id string, product_id string, price string"),
    }
    assert rows(importer.seller_products(bundle["order_items"], bundle["sellers"])) == [
        ("s1", "p1", "1"), ("s1", "p1", "2"), ("s1", "p3", "5"), ("s9", "p2", "3"), ("s9", "p7", "1")]
    found = importer.import_bundle(bundle, str(tmp_path))
    assert rows(found.select("seller_id", "product_id", "seller_key", "product_key", "seller_city")) == [
        (1, 1, "s1", "p1", "city s1"), (1, 2, "s1", "p3", "city s1"), (2, 1, "s9", "p2", "city s9")]
    saved = {n: spark.read.parquet(f"{tmp_path}/{n}.parquet") for n in ("shop_sellers", "shoppers", "catalog_products", "stock_levels")}
    assert rows(saved["shop_sellers"].select("seller_id", "zip_code", "city")) == [(1, "0s1", "city s1"), (2, "0s9", "city s9")]
    assert rows(saved["shoppers"].select("customer_id", "city", "state")) == [(1, "city c1", "PE"), (2, "city c2", "PE")]
    assert {r["category"] for r in saved["catalog_products"].collect()} == {"toys", "home", None}
    assert saved["stock_levels"].count() == 3


def test_report_in_reading_order(spark, runs):
    lat = spark.createDataFrame([(1, "PRICE_UPDATE", at(0.2), at(0.5), 300_000, 300.0), (1, "PRICE_UPDATE", at(1), at(2.9), 1_900_000, 1900.0)],
                                "run_id long, tx_type string, submit_ts timestamp, end_ts timestamp, latency_us long, latency_ms double")
    aborts = spark.createDataFrame([(1, "PRICE_UPDATE", 3)], "run_id long, tx_type string, aborts long")
    lines = [r["line"] for r in report.ordered_report(report.run_report(lat, runs, aborts)).collect()]
    assert lines[0] == "summary n=2 per_second=0.667"
    assert "type PRICE_UPDATE n=2 mean_ms=1100.000" in lines and "epoch_type epoch=3 PRICE_UPDATE n=1 mean_ms=1900.000" in lines
    sections = [x.split()[0] for x in lines]
    assert [s for i, s in enumerate(sections) if s not in sections[:i]] == ["summary", "type", "epoch", "epoch_type", "aborts"]
    assert len(lines) == 1 + 6 + 3 + 18 + 1


def test_imported_products_are_described_without_a_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    catalog = session.createDataFrame([(2, 1, "toys"), (1, 2, "pets"), (1, 1, "toys")], "seller_id long, product_id long, category string")
    products, stock = importer.import_products(catalog)
    drawn = {r["seller_id"]: r for r in generate.gen_products(session, 3, 1).collect()}
    found = products.orderBy("seller_id", "product_id").collect()
    assert [(r["seller_id"], r["product_id"], r["category"]) for r in found] == [(1, 1, "toys"), (1, 2, "pets"), (2, 1, "toys")]
    assert [(r["name"], r["sku"], r["price_cents"]) for r in found] == [
        (drawn[k]["name"], drawn[k]["sku"], drawn[k]["price_cents"]) for k in (1, 2, 3)]
    # the only join left gives the ranks
    assert products._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 1
    assert stock.count() == 3
