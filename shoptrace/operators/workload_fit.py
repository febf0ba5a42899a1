"""Workload settings derived from logged traffic."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shoptrace.operators.carts import CLOSING, numbered_events
from shoptrace.operators.logs import first_submissions
from shoptrace.operators.sampling import number_rows
from shoptrace.schemas import REAL_TX_TYPES

MAX_EXPONENT = 5.0
# Ranks summed one by one; sums over further ranks are integrals.
_SINGLE_RANKS = 10_000


def zipf_exponent(mean_log: float, n: int) -> float:
    """The exponent s in 0..5 that makes ranks with this mean logarithm most likely, if rank k
    of 1..n has probability proportional to 1 / k**s.

    At that s the expected logarithm equals the mean one, and it falls as s grows."""
    logs = np.log(np.arange(1, min(n, _SINGLE_RANKS) + 1))
    ranks = np.ones(len(logs))
    if n > _SINGLE_RANKS:
        low, high = np.log(_SINGLE_RANKS + 0.5), np.log(n + 0.5)
        at, weight = np.polynomial.legendre.leggauss(64)
        at = low + (at + 1) * (high - low) / 2
        logs, ranks = np.append(logs, at), np.append(ranks, weight * (high - low) / 2 * np.exp(at))

    def expected(s: float) -> float:
        p = ranks * np.exp(-s * logs)
        return p @ logs / p.sum()

    low, high = 0.0, MAX_EXPONENT
    if expected(low) <= mean_log:
        return low
    if expected(high) >= mean_log:
        return high
    for _ in range(50):
        s = (low + high) / 2
        low, high = (s, high) if expected(s) > mean_log else (low, s)
    return (low + high) / 2


@F.pandas_udf(DoubleType())
def _fitted_exponent(mean_log: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([round(zipf_exponent(m, k), 4) for m, k in zip(mean_log, n)], dtype="float64")


def _settings(rows: DataFrame, values: dict[str, Column]) -> DataFrame:
    """One row per run and setting, without nulls."""
    pairs = F.array(*[F.struct(F.lit(name).alias("setting"), v.cast("double").alias("value")) for name, v in values.items()])
    return rows.select("run_id", F.explode(pairs).alias("s")).select("run_id", "s.*").where("value is not null")


def fit_workload(submitted: DataFrame, events: DataFrame, sellers: DataFrame) -> DataFrame:
    """(run_id, setting, value): the settings with which a new run would imitate each logged one.

    The request mix is cumulative, in percent. The sellers' skew is the most likely Zipf
    exponent of their ranks by id. Cart sizes, quantities and the share of carts that are
    checked out come from the cart events. What a run has no data for is left out.
    """
    requests = first_submissions(submitted)
    upto = {t: F.col("tx_type").isin(REAL_TX_TYPES[:i + 1]) for i, t in enumerate(REAL_TX_TYPES)}
    mix = requests.where(F.col("tx_type").isin(REAL_TX_TYPES)).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(t) for t, c in upto.items()])
    out = _settings(mix, {f"transactionDistribution.{t}": 100 * F.col(t) / F.col("n") for t in upto})

    ranks = number_rows(sellers.select("seller_id").distinct(), ["seller_id"])
    asked = requests.where(F.col("worker") == "seller").groupBy("run_id", F.col("actor_id").alias("seller_id")).agg(
        F.count(F.lit(1)).alias("n")).join(ranks, "seller_id").groupBy("run_id").agg(
        (F.sum(F.col("n") * F.ln("rank")) / F.sum("n")).alias("mean_log"))
    asked = asked.withColumn("exponent", _fitted_exponent("mean_log", F.lit(ranks.count())))
    out = out.unionByName(_settings(asked, {"sellerZipfian": F.col("exponent")}))

    added = F.col("action") == "add"
    events = numbered_events(events)
    sizes = events.where(added & F.col("seller_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "run_id", "customer_id", "cart_no", "seller_id", "product_id").distinct().groupBy(
        "run_id", "customer_id", "cart_no").agg(F.count(F.lit(1)).alias("n")).groupBy("run_id").agg(F.max("n").alias("n"))
    out = out.unionByName(_settings(sizes, {"maxNumberKeysToAddToCart": F.col("n")}))
    quantity = F.when(added, F.col("quantity"))
    carts = events.groupBy("run_id").agg(
        F.min(quantity).alias("least"), F.max(quantity).alias("most"),
        F.count_if(F.col("action") == "checkout").alias("bought"), F.count_if(F.col("action").isin(*CLOSING)).alias("closed"))
    return out.unionByName(_settings(carts, {
        "minMaxQtyRange.min": F.col("least"), "minMaxQtyRange.max": F.col("most"),
        "checkoutProbability": F.when(F.col("closed") > 0, 100 * F.col("bought") / F.col("closed"))}))
