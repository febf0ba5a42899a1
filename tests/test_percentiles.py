"""Approximate percentiles keep their bound on ranks in groups of any size."""

from __future__ import annotations

import random

from shoptrace.operators import metrics


def test_ranks_stay_within_a_hundredth(spark):
    rng = random.Random(1)
    groups = {n: [rng.choice([rng.randrange(50), rng.randrange(10**7)]) for _ in range(n)] for n in
              [*range(1, 120), 500, 3000, 40_000]}
    lat = spark.createDataFrame([(n, "T", v) for n, values in groups.items() for v in values],
                                "run_id long, tx_type string, latency_us long").repartition(7)
    rows = metrics.approx_latency_percentiles(lat).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[r["run_id"]])
        n = len(values)
        assert r["n"] == n
        for p, got in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"]), (0.99, r["p99_ms"])):
            us = round(got * 1000)
            miss = min(abs(i - p * (n - 1)) for i, v in enumerate(values) if v == us)
            # no rank is nearer than the closest whole number
            assert miss <= max(0.01 * n, abs(round(p * (n - 1)) - p * (n - 1)) + 1e-9), (n, p)
