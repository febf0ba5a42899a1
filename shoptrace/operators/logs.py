"""Transaction-log operators: deduplication, cutoff, matching and outcome labels.

A request's log key is ``(run_id, worker, tid)``. Every operator groups or joins on
that key, so the planner shuffles each log once on it; the deduplicating aggregate
and the following join share that partitioning. Run settings are a small dimension
table and are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrace.functions.timecols import diff_micros, micros_to_ms
from shoptrace.schemas import LOG_KEY, TX_TYPES
from shoptrace.session import bounded_broadcast


def first_per_tid(log: DataFrame, ts: str = "ts", carry: list[str] | None = None) -> DataFrame:
    """Keep the earliest row per log key; exact copies count once.

    Written as a hash aggregate over ``min(struct(ts, ...))`` rather than a ranking
    window, so each map task pre-aggregates before the shuffle and ties on the
    timestamp resolve by the carried columns, deterministically. For the two logs
    use ``first_submissions`` and ``first_replies``, whose buffers are fixed-width
    and so stay in Spark's hash aggregation.
    """
    carry = [c for c in (carry or []) if c not in LOG_KEY and c != ts]
    best = F.min(F.struct(F.col(ts).alias(ts), *[F.col(c) for c in carry])).alias("_best")
    out = log.groupBy(*LOG_KEY).agg(best)
    return out.select(*LOG_KEY, *[F.col(f"_best.{c}").alias(c) for c in [ts] + carry])


def _type_array():
    return F.array(*[F.lit(t) for t in TX_TYPES])


def _by_key(log: DataFrame) -> DataFrame:
    """The log dealt by key before it is aggregated. Nearly every row has a key of its own, so
    an aggregate before the shuffle would merge little and hold all keys of an input file."""
    return log.repartition(*LOG_KEY)


def first_submissions(submitted: DataFrame) -> DataFrame:
    """Earliest submitted row per key: run_id, worker, tid, ts, tx_type, actor_id.

    The type travels as its enum position and the actor as a number, so every
    aggregation buffer is fixed-width and the plan uses a partial hash aggregate
    (no sort of the log). Copies share their timestamp and values, so ties are moot.
    """
    submitted = _by_key(submitted)
    types = _type_array()
    code = F.array_position(types, F.col("tx_type")).cast("int")
    agg = submitted.groupBy(*LOG_KEY).agg(
        F.min("ts").alias("ts"),
        F.min_by(code, F.col("ts")).alias("_code"),
        F.min_by(F.col("actor_id"), F.col("ts")).alias("actor_id"),
    )
    tx_type = F.when(F.col("_code") > 0, F.element_at(types, F.col("_code")))
    return agg.select(*LOG_KEY, "ts", tx_type.alias("tx_type"), "actor_id")


def first_replies(replies: DataFrame) -> DataFrame:
    """Earliest reply per key: run_id, worker, tid, ts."""
    return _by_key(replies).groupBy(*LOG_KEY).agg(F.min("ts").alias("ts"))


def merge_logs(**by_worker: DataFrame) -> DataFrame:
    """Bag union of per-worker-class logs, adding ``worker`` back as a literal."""
    frames = [df.withColumn("worker", F.lit(w)) for w, df in by_worker.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def with_run_window(df: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Attach start_ts and finish_ts of the row's run (run settings broadcast)."""
    r = bounded_broadcast(runs.select("run_id", "start_ts", "finish_ts"))
    return df.join(r, "run_id", how)


def completed_by(replies: DataFrame, runs: DataFrame, ts: str = "ts") -> DataFrame:
    """Completions at or before their run's finish; rows of unknown runs are dropped.
    There is no lower bound: completions before the start stay."""
    cut = with_run_window(replies, runs)
    return cut.where(F.col(ts) <= F.col("finish_ts")).drop("start_ts", "finish_ts")


def matched_pairs(submitted: DataFrame, replies: DataFrame, runs: DataFrame) -> DataFrame:
    """Earliest submission joined to earliest in-cutoff reply, before the sign check.

    Columns: run_id, worker, tid, tx_type, actor_id, submit_ts, end_ts, latency_us.
    """
    sub = first_submissions(submitted).withColumnRenamed("ts", "submit_ts")
    rep = completed_by(first_replies(replies), runs).withColumnRenamed("ts", "end_ts")
    pairs = sub.join(rep, LOG_KEY, "inner")
    return pairs.withColumn("latency_us", diff_micros(F.col("end_ts"), F.col("submit_ts")))


def latencies(submitted: DataFrame, replies: DataFrame, runs: DataFrame) -> DataFrame:
    """Per transaction: latency of the earliest reply within the run's cutoff.

    Steps, in order: earliest row per key on both sides, drop replies after the
    run's finish, drop replies with no submission, drop negative latencies.
    Columns: run_id, worker, tid, tx_type, actor_id, submit_ts, end_ts, latency_us, latency_ms.
    """
    pairs = matched_pairs(submitted, replies, runs).where(F.col("latency_us") >= 0)
    return pairs.withColumn("latency_ms", micros_to_ms(F.col("latency_us")))


def negative_latencies(submitted: DataFrame, replies: DataFrame, runs: DataFrame) -> DataFrame:
    """Matched transactions whose reply precedes the submission (zero is valid)."""
    pairs = matched_pairs(submitted, replies, runs).where(F.col("latency_us") < 0)
    return pairs.select(*LOG_KEY, "tx_type", micros_to_ms(F.col("latency_us")).alias("latency_ms"))


def orphan_completions(submitted: DataFrame, replies: DataFrame, runs: DataFrame) -> DataFrame:
    """Earliest in-cutoff replies whose key was never submitted."""
    rep = completed_by(first_replies(replies), runs)
    keys = submitted.select(*LOG_KEY)
    return rep.join(keys, LOG_KEY, "left_anti").select(*LOG_KEY, "ts")


def transaction_outcomes(submitted: DataFrame, replies: DataFrame, runs: DataFrame) -> DataFrame:
    """Label every key of either log: unfinished, late, orphan, negative or ok."""
    sub = first_submissions(submitted).withColumnRenamed("ts", "submit_ts")
    rep = first_replies(replies).withColumnRenamed("ts", "end_ts")
    both = sub.join(rep, LOG_KEY, "full")
    both = with_run_window(both, runs, "left")
    lat_us = diff_micros(F.col("end_ts"), F.col("submit_ts"))
    outcome = (
        F.when(F.col("end_ts").isNull(), F.lit("unfinished"))
        .when(F.col("end_ts") > F.col("finish_ts"), F.lit("late"))
        .when(F.col("submit_ts").isNull(), F.lit("orphan"))
        .when(lat_us < 0, F.lit("negative"))
        .otherwise(F.lit("ok"))
    )
    out = both.withColumn("outcome", outcome)
    lat = F.when(F.col("outcome").isin("ok", "negative"), micros_to_ms(lat_us))
    return out.select(*LOG_KEY, "tx_type", "outcome", lat.alias("latency_ms"))


def duplicate_counts(**logs: DataFrame) -> DataFrame:
    """Surplus rows per (log, run_id, worker): rows minus distinct tids."""
    parts = []
    for name, df in logs.items():
        agg = df.groupBy("run_id", "worker").agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct("tid").alias("tids")
        )
        parts.append(agg.withColumn("log", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("log", "run_id", "worker", "rows", "tids", (F.col("rows") - F.col("tids")).alias("surplus"))
