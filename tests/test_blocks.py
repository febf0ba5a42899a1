"""Blocked running scans equal the plain window over the whole key, for block sizes
small enough that every key spans many blocks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoptrace.operators import blocks

SCHEMA = "k bigint, seq bigint, v string, x bigint"


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for k in range(4):
        # Key 0 is hot; seqs are sparse and unique per key, values sometimes null.
        n = 300 if k == 0 else rnd.randint(0, 12)
        seqs = rnd.sample(range(-5, 2000), n)
        for s in seqs:
            v = None if rnd.random() < 0.3 else f"v{rnd.randint(0, 5)}"
            x = None if rnd.random() < 0.2 else rnd.randint(0, 3)
            rows.append((k, s, v, x))
    return rows


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(7), SCHEMA).repartition(5)


def _sorted(df, cols):
    return [tuple(r) for r in df.select(*cols).orderBy("k", "seq").collect()]


@pytest.mark.parametrize("block_rows", [1, 2, 7, 64, 1 << 16])
def test_previous_value(spark, frame, block_rows):
    w = Window.partitionBy("k").orderBy("seq")
    want = frame.withColumn("p", F.coalesce(F.lag(F.struct("v")).over(w).getField("v"), F.lit(None)))
    want = want.withColumn("p", F.when(F.lag(F.lit(1)).over(w).isNull(), F.lit("first")).otherwise(F.col("p")))
    got = blocks.previous_value(frame, ["k"], "seq", "v", "p", F.lit("first"), block_rows)
    assert _sorted(got, ["k", "seq", "v", "p"]) == _sorted(want, ["k", "seq", "v", "p"])


@pytest.mark.parametrize("block_rows", [1, 3, 50, 1 << 16])
def test_running_last_non_null(spark, frame, block_rows):
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = frame.withColumn("lv", F.last("v", ignorenulls=True).over(w)).withColumn(
        "lx", F.last(F.when(F.col("x") > 1, F.col("x")), ignorenulls=True).over(w))
    got = blocks.running_last_non_null(
        frame, ["k"], "seq", {"lv": F.col("v"), "lx": F.when(F.col("x") > 1, F.col("x"))}, block_rows)
    assert _sorted(got, ["k", "seq", "lv", "lx"]) == _sorted(want, ["k", "seq", "lv", "lx"])


@pytest.mark.parametrize("block_rows", [1, 4, 100, 1 << 16])
def test_running_sum_before(spark, frame, block_rows):
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = frame.withColumn("s", F.coalesce(F.sum("x").over(w), F.lit(0)).cast("bigint"))
    got = blocks.running_sum_before(frame, ["k"], "seq", F.col("x"), "s", block_rows)
    assert _sorted(got, ["k", "seq", "s"]) == _sorted(want, ["k", "seq", "s"])


def test_a_known_last_order_changes_nothing(frame):
    last = frame.agg(F.max("seq")).first()[0]
    for f, what in ((blocks.running_sum_before, (F.col("x"), "s")), (blocks.running_last_non_null, ({"s": F.col("v")},))):
        plain, known = (f(frame, ["k"], "seq", *what, last_order=n) for n in (None, last))
        assert _sorted(plain, ["k", "seq", "s"]) == _sorted(known, ["k", "seq", "s"])


def test_rejects_empty_blocks(frame):
    with pytest.raises(ValueError):
        blocks.with_blocks(frame, "seq", 0)


TIMED = "k bigint, t bigint, tie string, v bigint"


def _timed(seed: int):
    rnd = random.Random(seed)
    rows = []
    for k in range(5):
        # Key 0 holds most rows; times repeat so ties on t are common; values may be null.
        for _ in range(400 if k == 0 else rnd.randint(0, 15)):
            rows.append((k, rnd.randint(0, 60), f"r{rnd.randint(0, 10 ** 6)}", None if rnd.random() < 0.3 else rnd.randint(0, 999)))
    return rows


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_ranged_running_max(spark, include_current, partitions):
    rows = _timed(11)
    df = spark.createDataFrame(rows, TIMED)
    got = blocks.ranged_running_max(df, ["k"], ["t", "tie"], "v", "m", include_current, partitions)
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        best = None
        for r in seq:
            if include_current and r[3] is not None:
                best = r[3] if best is None else max(best, r[3])
            want[(r[0], r[1], r[2])] = best
            if not include_current and r[3] is not None:
                best = r[3] if best is None else max(best, r[3])
    assert {(r["k"], r["t"], r["tie"]): r["m"] for r in got.collect()} == want
