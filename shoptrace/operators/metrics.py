"""Run metrics over latencies: per-type summaries, throughput, epochs, percentiles,
request mix, retries, open transactions and run comparisons.

All aggregates are hash aggregates with map-side partial aggregation, so a hot run
or type (one group may hold a third of the rows) never gathers its rows in one
task. Zero-filled grids come from ``explode`` over the run settings, never from a
cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrace.functions.timecols import diff_micros, epoch_blocks, epoch_index, micros
from shoptrace.operators.blocks import running_sum_before
from shoptrace.schemas import LOG_KEY, TX_TYPES
from pyspark import StorageLevel

from shoptrace.session import bounded_broadcast, cut_lineage


def type_grid(runs: DataFrame, types: list[str] = TX_TYPES) -> DataFrame:
    """One row per run and type."""
    return runs.select("run_id", F.explode(F.array(*[F.lit(t) for t in types])).alias("tx_type"))


def _mean_ms(total_us, n):
    return F.when(n > 0, total_us.cast("double") / n / F.lit(1000.0)).otherwise(F.lit(0.0))


def latency_by_type(lat: DataFrame, runs: DataFrame) -> DataFrame:
    """Count, mean (ms) and total (us) of latencies per run for all six types, zero-filled."""
    agg = lat.groupBy("run_id", "tx_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("latency_us").alias("total_us")
    )
    out = type_grid(runs).join(agg, ["run_id", "tx_type"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    tot = F.coalesce(F.col("total_us"), F.lit(0)).cast("bigint")
    return out.select("run_id", "tx_type", n.alias("n"), _mean_ms(tot, n).alias("mean_ms"), tot.alias("total_us"))


def throughput(lat: DataFrame, runs: DataFrame) -> DataFrame:
    """Run length in seconds, completed transactions and completions per second."""
    agg = lat.groupBy("run_id").agg(F.count(F.lit(1)).alias("completed"))
    r = runs.select("run_id", (diff_micros(F.col("finish_ts"), F.col("start_ts")) / F.lit(1e6)).alias("seconds"))
    out = r.join(agg, "run_id", "left")
    done = F.coalesce(F.col("completed"), F.lit(0)).cast("bigint")
    rate = F.when(F.col("seconds") != 0, done / F.col("seconds")).otherwise(F.lit(0.0))
    return out.select("run_id", "seconds", done.alias("completed"), rate.alias("per_second"))


def _epoch_runs(runs: DataFrame) -> DataFrame:
    """Runs that have a breakdown: epoch_ms > 0 and at least one whole epoch."""
    r = runs.withColumn("blocks", epoch_blocks(F.col("start_ts"), F.col("finish_ts"), F.col("epoch_ms")))
    return r.where(F.col("blocks") >= 1)


def with_epochs(lat: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach the 1-based epoch of each completion; rows outside every epoch are dropped."""
    r = bounded_broadcast(_epoch_runs(runs).select("run_id", "start_ts", "epoch_ms", "blocks"))
    out = lat.join(r, "run_id").withColumn(
        "epoch", epoch_index(F.col("end_ts"), F.col("start_ts"), F.col("epoch_ms"), F.col("blocks"))
    )
    return out.where(F.col("epoch").isNotNull()).drop("start_ts", "epoch_ms", "blocks")


def epoch_grid(runs: DataFrame) -> DataFrame:
    """run_id, epoch (1..blocks), epoch_ms, blocks, plus the run's duration in us."""
    r = _epoch_runs(runs)
    return r.select(
        "run_id", "epoch_ms", "blocks",
        diff_micros(F.col("finish_ts"), F.col("start_ts")).alias("duration_us"),
        F.explode(F.sequence(F.lit(1), F.col("blocks").cast("int"))).alias("epoch"),
    )


def epoch_latency(lat: DataFrame, runs: DataFrame) -> DataFrame:
    """Count and mean latency per run, epoch and type by completion time, zero-filled."""
    return epoch_means(with_epochs(lat, runs).groupBy("run_id", "epoch", "tx_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("latency_us").alias("total_us")
    ), runs)


def epoch_means(agg: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean latency from the count ``n`` and the sum ``total_us`` of each run, epoch and
    type; those without latencies are added with zeros."""
    grid = epoch_grid(runs).select("run_id", "epoch").withColumn(
        "tx_type", F.explode(F.array(*[F.lit(t) for t in TX_TYPES]))
    )
    out = grid.join(agg, ["run_id", "epoch", "tx_type"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select("run_id", "epoch", "tx_type", n.alias("n"),
                      _mean_ms(F.coalesce(F.col("total_us"), F.lit(0)), n).alias("mean_ms"))


def epoch_throughput(lat: DataFrame, runs: DataFrame) -> DataFrame:
    """Completions per epoch over the nominal epoch length, with the epoch's real width.

    The last epoch also holds the partial tail, so its rate uses the nominal width
    while ``width_s`` reports the real one.
    """
    agg = with_epochs(lat, runs).groupBy("run_id", "epoch").agg(F.count(F.lit(1)).alias("n"))
    grid = epoch_grid(runs)
    out = grid.join(agg, ["run_id", "epoch"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    epoch_s = F.col("epoch_ms") / F.lit(1000.0)
    last_w = F.col("duration_us") / F.lit(1e6) - (F.col("blocks") - 1) * epoch_s
    width = F.when(F.col("epoch") == F.col("blocks"), last_w).otherwise(epoch_s)
    return out.select("run_id", "epoch", n.alias("n"), (n / epoch_s).alias("per_second"), width.alias("width_s"))


def mix_histogram(first_submitted: DataFrame, runs: DataFrame) -> DataFrame:
    """Requests per run and type (typed by their earliest row), zero-filled, with shares."""
    agg = first_submitted.groupBy("run_id", "tx_type").agg(F.count(F.lit(1)).alias("requests"))
    out = type_grid(runs).join(agg, ["run_id", "tx_type"], "left")
    req = F.coalesce(F.col("requests"), F.lit(0)).cast("bigint")
    total = F.sum(req).over(Window.partitionBy("run_id"))
    share = F.when(total > 0, req / total).otherwise(F.lit(0.0))
    return out.select("run_id", "tx_type", req.alias("requests"), share.alias("share"))


def retry_outcomes(attempts: DataFrame, max_attempts: int = 3) -> DataFrame:
    """One outcome per transaction from its checkout attempts.

    Attempts numbered above ``max_attempts`` are ignored; repeated attempt numbers count
    once. Rows are shuffled once, by transaction, and reduced per attempt and then per
    transaction from that partitioning.
    """
    a = attempts.where(F.col("attempt") <= max_attempts).repartition(*LOG_KEY)
    per = a.groupBy(*LOG_KEY, "attempt").agg(F.min("ts").alias("ts"), F.bool_or("ok").alias("ok"))
    agg = per.groupBy(*LOG_KEY).agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(~F.col("ok")).alias("_failed"),
        F.bool_or("ok").alias("_any_ok"),
        F.min(F.when(F.col("ok"), F.struct("attempt", "ts"))).alias("_win"),
    )
    return agg.select(
        *LOG_KEY,
        F.col("_all").cast("int").alias("attempts"),
        F.col("_failed").cast("int").alias("failures"),
        F.when(F.col("_any_ok"), F.lit("success")).otherwise(F.lit("failed")).alias("outcome"),
        F.col("_win.ts").alias("success_ts"),
    )


def compare_runs(lat: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's settings beside its headline results, for skew and size sweeps."""
    tp = throughput(lat, runs)
    means = lat.groupBy("run_id").agg(
        F.avg("latency_ms").alias("mean_ms"),
        F.avg(F.when(F.col("tx_type") == "CUSTOMER_SESSION", F.col("latency_ms"))).alias("session_mean_ms"),
    )
    r = runs.select(
        "run_id", "concurrency", "n_customers", "n_products",
        F.upper(F.trim("seller_dist")).alias("seller_dist"), F.upper(F.trim("key_dist")).alias("key_dist"),
    )
    out = r.join(tp, "run_id", "left").join(means, "run_id", "left")
    return out.select(
        "run_id", "concurrency", "n_customers", "n_products", "seller_dist", "key_dist",
        "completed", "per_second",
        F.coalesce("mean_ms", F.lit(0.0)).alias("mean_ms"),
        F.coalesce("session_mean_ms", F.lit(0.0)).alias("session_mean_ms"),
    )


def run_labels(runs: DataFrame) -> DataFrame:
    """Report name of each run: ``startMs#run_customers_concurrency_products_sellerDist_keyDist``."""
    label = F.concat(
        F.unix_millis(F.col("start_ts")).cast("string"), F.lit("#"),
        F.concat_ws(
            "_", F.col("run_id").cast("string"), F.col("n_customers").cast("string"),
            F.col("concurrency").cast("string"), F.col("n_products").cast("string"),
            F.upper(F.trim("seller_dist")), F.upper(F.trim("key_dist")),
        ),
    )
    return runs.select("run_id", label.alias("label"))


def approx_latency_percentiles(lat: DataFrame, ps=(0.5, 0.9, 0.99), accuracy: int = 2000) -> DataFrame:
    """Approximate percentiles per run and type from mergeable sketches of bounded size.

    Each value is an actual latency. Its rank misses the wanted one, p * (n - 1), by less than
    half a hundredth of n; groups of up to 100 latencies give the one of the nearest rank.
    """
    agg = lat.groupBy("run_id", "tx_type").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("latency_us", accuracy).alias("_sketch"))
    # The sketch takes constant shares only, so it is asked for 200 evenly spaced ones.
    # A share of (i + 0.5) / n belongs to the value of rank i.
    found = F.kll_sketch_get_quantile_bigint("_sketch", F.array(*[F.lit((k + 0.5) / 200) for k in range(200)]))
    agg = agg.select("run_id", "tx_type", "n", found.alias("_values"))
    share = lambda p: (F.round(F.lit(p) * (F.col("n") - 1)) + 0.5) / F.col("n")
    cols = [(F.get("_values", F.floor(share(p) * 200).cast("int")) / F.lit(1000.0)).alias(f"p{_pct_name(p)}_ms") for p in ps]
    return agg.select("run_id", "tx_type", "n", *cols)


def _pct_name(p: float) -> str:
    s = f"{p * 100:g}"
    return s.replace(".", "_")


def exact_percentiles(df: DataFrame, keys: list[str], value: str, ps=(0.5, 0.9, 0.99),
                      shifts=(16, 0)) -> DataFrame:
    """Exact linear-interpolation percentiles of a non-negative integer column per group.

    The k-th smallest value is found by radix refinement: a histogram of the high
    bits locates the bucket holding each wanted rank, then only the rows of those
    buckets are histogrammed on the next bits, down to exact values. Every pass is
    an aggregation with partial aggregation, so no group is ever gathered in one
    task, whatever its size. Returns keys, n, max and one column ``p<NN>`` per p.
    """
    v = F.col(value).cast("bigint")
    # The values are read once per refinement level; keep them (recomputable on loss).
    base = df.select(*keys, v.alias("_v")).persist(StorageLevel.MEMORY_AND_DISK)
    stats = cut_lineage(base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("_v").alias("_max")))

    # Wanted 0-based ranks: floor and ceil of p * (n - 1) for every p.
    want = stats.select(
        *keys, "n",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("pi"), F.lit(float(p)).alias("p")) for i, p in enumerate(ps)
        ])).alias("_p"),
    ).select(*keys, "n", F.col("_p.pi").alias("pi"), (F.col("_p.p") * (F.col("n") - 1)).alias("pos"))
    ranks = want.select(*keys, F.floor("pos").cast("bigint").alias("rank")).unionByName(
        want.select(*keys, F.ceil("pos").cast("bigint").alias("rank"))
    ).distinct()

    # targets: keys, rank, prefix (value >> previous shift), residual rank inside prefix.
    targets = ranks.select(*keys, "rank", F.lit(0).cast("bigint").alias("prefix"),
                           F.col("rank").alias("resid"))
    prev = 63
    for sh in shifts:
        chosen = targets.select(*keys, "prefix").distinct()
        rows = base.withColumn("prefix", F.shiftright("_v", prev) if prev < 63 else F.lit(0).cast("bigint"))
        rows = rows.join(chosen, keys + ["prefix"], "left_semi")
        hist = rows.groupBy(*keys, "prefix", F.shiftright("_v", sh).alias("bucket")).agg(
            F.count(F.lit(1)).alias("cnt"))
        w = Window.partitionBy(*keys, "prefix").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("cum", F.sum("cnt").over(w))
        hit = targets.join(hist, keys + ["prefix"])
        hit = hit.where((F.col("cum") - F.col("cnt") <= F.col("resid")) & (F.col("resid") < F.col("cum")))
        # Targets are small (a few rows per group); cutting lineage keeps the plan flat.
        targets = cut_lineage(hit.select(*keys, "rank", F.col("bucket").alias("prefix"),
                                         (F.col("resid") - (F.col("cum") - F.col("cnt"))).alias("resid")))
        prev = sh
    base.unpersist()
    values = targets.select(*keys, "rank", F.shiftleft("prefix", prev).alias("kth"))

    lo = values.select(*keys, F.col("rank").alias("_lo"), F.col("kth").alias("_vlo"))
    hi = values.select(*keys, F.col("rank").alias("_hi"), F.col("kth").alias("_vhi"))
    w2 = want.withColumn("_lo", F.floor("pos").cast("bigint")).withColumn("_hi", F.ceil("pos").cast("bigint"))
    w2 = w2.join(lo, keys + ["_lo"]).join(hi, keys + ["_hi"])
    frac = F.col("pos") - F.col("_lo")
    w2 = w2.withColumn("_val", F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac)
    piv = w2.groupBy(*keys).agg(*[
        F.max(F.when(F.col("pi") == i, F.col("_val"))).alias(f"p{_pct_name(p)}") for i, p in enumerate(ps)
    ])
    return stats.join(piv, keys).withColumnRenamed("_max", "max")


def latency_percentiles(lat: DataFrame, runs: DataFrame, ps=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact percentiles per run, epoch and type; epoch 0 is the whole run."""
    r = bounded_broadcast(_epoch_runs(runs).select("run_id", "start_ts", "epoch_ms", "blocks"))
    epoch = epoch_index(F.col("end_ts"), F.col("start_ts"), F.col("epoch_ms"), F.col("blocks"))
    allrows = lat.join(r, "run_id", "left").select(
        "run_id", "tx_type", "latency_us", F.explode(F.array_compact(F.array(F.lit(0), epoch))).alias("epoch"))
    keys = ["run_id", "epoch", "tx_type"]
    pct = exact_percentiles(allrows, keys, "latency_us", ps)
    cols = [(F.col(f"p{_pct_name(p)}") / F.lit(1000.0)).alias(f"p{_pct_name(p)}_ms") for p in ps]
    return pct.select("run_id", F.col("epoch").cast("int").alias("epoch"), "tx_type", "n", *cols,
                      (F.col("max") / F.lit(1000.0)).alias("max_ms"))


def in_flight(lat: DataFrame, runs: DataFrame) -> DataFrame:
    """Open transactions per second of each run, against the configured concurrency."""
    concurrency = bounded_broadcast(runs.select("run_id", "concurrency"))
    return _open_per_second(lat, runs, []).join(concurrency, "run_id")


def in_flight_by_type(lat: DataFrame, runs: DataFrame) -> DataFrame:
    """Open transactions per second of each run and type."""
    return _open_per_second(lat, runs, ["tx_type"])


def _open_per_second(lat: DataFrame, runs: DataFrame, by: list[str]) -> DataFrame:
    """``open_at_start`` and ``peak`` of every second of each run, per value of ``by``
    (nothing or the type).

    A transaction is open at t when submit <= t < end. Deltas (+1 at submit, -1 at end)
    are summed per distinct instant and then per second. A running sum over the seconds
    (one row per second, not per event) gives the count before each second, and a window
    inside each second its highest level.
    """
    r = bounded_broadcast(runs.select("run_id", "start_ts", "finish_ts"))
    keys = ["run_id", *by]
    ev = lat.select(*keys, F.explode(F.array(
        F.struct(F.col("submit_ts").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("end_ts").alias("t"), F.lit(-1).alias("d")))).alias("e")).select(*keys, "e.*")
    ev = ev.join(r.select("run_id", "start_ts"), "run_id")
    ev = ev.withColumn("off", diff_micros(F.col("t"), F.col("start_ts")))
    # Most instants are distinct: dealt out first, no task holds those of a whole input partition.
    inst = ev.repartition(*keys, "off").groupBy(*keys, "off").agg(F.sum("d").alias("d")).withColumn(
        "second", F.floor(F.col("off") / 1_000_000).cast("bigint"))
    inside = Window.partitionBy(*keys, "second").orderBy("off").rowsBetween(Window.unboundedPreceding, 0)
    first = F.col("off") == F.col("second") * 1_000_000
    sec = inst.withColumn("level", F.sum("d").over(inside)).groupBy(*keys, "second").agg(
        F.sum("d").alias("delta"), F.max("level").alias("highest"), F.sum(F.when(first, F.col("d"))).alias("at_start"))
    n = F.ceil(diff_micros(F.col("finish_ts"), F.col("start_ts")) / F.lit(1e6)).cast("bigint")
    grid = r.where(n >= 1).select("run_id", F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1)).alias("second"), F.lit(True).alias("real"))
    if by:
        grid = grid.withColumn("tx_type", F.explode(F.array(*[F.lit(t) for t in TX_TYPES])))
    both = grid.join(sec, [*keys, "second"], "full")
    earlier = Window.partitionBy(*keys).orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    both = both.withColumn("before", F.coalesce(F.sum("delta").over(earlier), F.lit(0)))
    at_start = F.col("before") + F.coalesce("at_start", F.lit(0))
    peak = F.greatest(at_start, F.col("before") + F.coalesce("highest", F.lit(0)))
    return both.where("real").select("run_id", F.col("second").cast("int").alias("second"), *by,
                                     at_start.cast("bigint").alias("open_at_start"), peak.cast("bigint").alias("peak"))


# Microseconds of a run that are scanned together when open updates of a product are counted.
CONTENTION_BLOCK_US = 1_000_000


def update_contention(lat: DataFrame, history: DataFrame) -> DataFrame:
    """Mean latency of product updates by how many other updates of the same product were
    open when they were submitted.

    Updates are not compared with each other: a running count over the instants at which
    updates of a product begin or end tells how many are open. An update that is answered at
    once is never open; any other one counts itself, which is taken off.
    """
    updates = history.select("run_id", "seller_id", "product_id", "tid").distinct().join(
        lat.where(F.col("worker") == "seller").select("run_id", "tid", "submit_ts", "end_ts", "latency_us"), ["run_id", "tid"])
    product = ["run_id", "seller_id", "product_id"]
    slow = (F.col("latency_us") > 0).cast("int")
    begin = F.struct(micros(F.col("submit_ts")).alias("at"), F.lit(1).alias("d"), slow.alias("slow"), (1 - slow).alias("quick"),
                     F.col("latency_us").alias("us"))
    zero = F.lit(0)
    end = F.struct(micros(F.col("end_ts")).alias("at"), F.lit(-1).alias("d"), zero.alias("slow"), zero.alias("quick"),
                   zero.cast("bigint").alias("us"))
    at = updates.select(*product, F.explode(F.array(begin, end)).alias("e")).select(*product, "e.*").groupBy(*product, "at").agg(
        *[F.sum(c).alias(c) for c in ("d", "slow", "quick", "us")])
    at = running_sum_before(at, product, "at", F.col("d"), "before", CONTENTION_BLOCK_US)
    level = F.col("before") + F.col("d")
    rows = at.select("run_id", F.explode(F.array(
        F.struct((level - 1).alias("rivals"), F.col("slow").alias("n"), "us"),
        F.struct(level.alias("rivals"), F.col("quick").alias("n"), F.lit(0).cast("bigint").alias("us")))).alias("r")).select("run_id", "r.*")
    out = rows.where("n > 0").groupBy("run_id", "rivals").agg(F.sum("n").alias("updates"), F.sum("us").alias("us"))
    return out.select("run_id", "rivals", "updates", _mean_ms(F.col("us"), F.col("updates")).alias("mean_ms"))
