"""Cart histories written as JSON item lists parse back to the same rows."""

from __future__ import annotations

from shoptrace.sources import cart_json

SCHEMA = ("run_id bigint, customer_id bigint, tid string, item_idx int, seller_id bigint, product_id bigint, "
          "version string, price_cents bigint, freight_cents bigint, quantity int, voucher_cents bigint")


def test_round_trip_keeps_items_and_order(spark):
    # Made-up carts: items listed out of order, zero and large amounts, quoted and
    # accented version text, and a cart with a single item.
    rows = [
        (1, 10, "thread-7", 2, 3, 9, "v\"2\"", 1, 0, 10, 0),
        (1, 10, "thread-7", 0, 5, 1, "0", 9999, 999, 1, 999),
        (1, 10, "thread-7", 1, 5, 2, "ação", 123456789012, 5, 3, 12345678901),
        (2, 10, "thread-7", 0, 1, 1, "0", 0, 0, 1, 0),
        (1, 11, "42", 0, 8, 4, "42", 250, 30, 7, 25),
    ]
    carts = spark.createDataFrame(rows, SCHEMA)
    docs = cart_json.write_cart_json(carts)
    assert docs.count() == 3
    back = cart_json.read_cart_history(docs).select(*carts.columns)
    assert sorted(back.collect()) == sorted(carts.collect())
    one = docs.where("run_id = 1 and customer_id = 10").collect()[0]["items_json"]
    assert one.index('"ProductId":1') < one.index('"ProductId":2') < one.index('"ProductId":9')
