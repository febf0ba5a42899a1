"""Seeded table generation: sizes, keys, layout, check digits verified in plain
Python, and values that depend only on (seed, id)."""

from __future__ import annotations

import datetime as dt

import pytest

from shoptrace.operators import generate


def _mod11(digits, weights):
    r = sum(d * w for d, w in zip(digits, weights)) % 11
    return 0 if r < 2 else 11 - r


def valid_cpf(s: str) -> bool:
    d = [int(c) for c in s]
    return len(d) == 11 and d[9] == _mod11(d[:9], range(10, 1, -1)) and d[10] == _mod11(d[:10], range(11, 1, -1))


def valid_cnpj(s: str) -> bool:
    d = [int(c) for c in s]
    w1 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
    return len(d) == 14 and d[12] == _mod11(d[:12], w1) and d[13] == _mod11(d[:13], [6] + w1)


def valid_luhn(s: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(s)):
        v = int(c) * (2 if i % 2 else 1)
        total += v - 9 if v > 9 else v
    return total % 10 == 0


@pytest.mark.parametrize("n_products,per_seller", [(1, 10), (95, 10), (100, 10), (37, 4)])
def test_product_layout(spark, n_products, per_seller):
    sellers = generate.gen_sellers(spark, n_products, per_seller).collect()
    products = generate.gen_products(spark, n_products, per_seller).collect()
    n_sellers = -(-n_products // per_seller)
    assert sorted(r["seller_id"] for r in sellers) == list(range(1, n_sellers + 1))
    assert len(products) == n_products
    per = {}
    for r in products:
        per.setdefault(r["seller_id"], []).append(r["product_id"])
        assert 0 <= r["price_cents"] <= 9999 and 0 <= r["freight_cents"] <= 999
        assert len(r["sku"]) == 16 and r["version"] == "0" and r["status"] == "approved"
    for s, ids in per.items():
        assert sorted(ids) == list(range(1, len(ids) + 1))
        assert len(ids) == (per_seller if s < n_sellers else n_products - per_seller * (n_sellers - 1))


def test_tax_ids_and_cards_are_valid(spark):
    sellers = generate.gen_sellers(spark, 3000).collect()
    assert all(valid_cpf(r["cpf"]) and valid_cnpj(r["cnpj"]) for r in sellers)
    assert all("'" not in r["name"] for r in sellers)
    customers = generate.gen_customers(spark, 2000).collect()
    assert len({r["customer_id"] for r in customers}) == 2000
    assert all(len(r["card_number"]) == 16 and valid_luhn(r["card_number"]) for r in customers)
    assert all(len(r["card_security_number"]) == 3 for r in customers)
    middle = sum(len(r["card_holder_name"].split()) > len(f"{r['first_name']} {r['last_name']}".split())
                 for r in customers) / len(customers)
    assert 0.65 < middle < 0.75
    as_of = dt.date.fromisoformat(generate.AS_OF)
    for r in customers:
        assert 18 <= (as_of - r["birth_date"]).days / 365.25 <= 81
        month, year = int(r["card_expiration"][:2]), 2000 + int(r["card_expiration"][2:])
        assert 1 <= month <= 12 and (year, month) >= (as_of.year, as_of.month)


def test_values_depend_only_on_seed_and_id(spark):
    small = {r["customer_id"]: r for r in generate.gen_customers(spark, 300, seed=5).collect()}
    large = {r["customer_id"]: r for r in generate.gen_customers(spark, 900, seed=5).collect() if r["customer_id"] <= 300}
    assert small == large
    other = {r["customer_id"]: r for r in generate.gen_customers(spark, 300, seed=6).collect()}
    assert sum(small[i]["card_number"] == other[i]["card_number"] for i in small) < 3


def test_stock_follows_products(spark):
    products = generate.gen_products(spark, 55)
    stock = generate.gen_stock(products, qty=7).collect()
    assert len(stock) == 55
    assert all(r["qty_available"] == 7 and r["qty_reserved"] == 0 and 10 <= r["ytd"] <= 99 for r in stock)
