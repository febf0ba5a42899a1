"""Matches submissions to replies as both logs stream in: timeouts and epoch latencies.

Both logs are one stream. A session window per (run_id, worker, tid) gathers a
transaction's rows: its submissions, its replies and redelivered copies, until no further
row came for the longer of the horizon (the grace period, or the largest latency) and the
time that rows may arrive late. A transaction is closed, once, when both logs have come
that far:

* if its earliest submission got no reply in time, it is written as a timeout;
* its latency is added to its epoch. Reading adds up what the micro-batches counted.

Nearly every transaction has a few rows close together, which minima and maxima describe in
full. Only the others have their rows gathered in session windows, which takes sorting.

Each micro-batch writes its transactions to a folder of their own, and the next one takes
up those that are still open, so memory does not grow with their number. A micro-batch that
runs again after a restart keeps what it has already written. Copies of a row that arrive
later than ``delay`` are dropped or count as a transaction of their own.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrace.functions.timecols import micros
from shoptrace.operators import metrics
from shoptrace.operators.logs import completed_by
from shoptrace.schemas import LOG_KEY, TX_TYPES
from shoptrace.session import apply_defaults, bounded_broadcast, path_exists
from shoptrace.streaming.common import read_sink, run_available, start_available, write_once

TRANSACTIONS_SCHEMA = ("run_id bigint, worker string, tid string, events array<struct<ts: timestamp, tx_type: string>>, "
                       "closed boolean")
TIMEOUTS_SCHEMA = "run_id bigint, worker string, tid string, tx_type string, submitted_ts timestamp"
EPOCHS_SCHEMA = "run_id bigint, epoch int, tx_type string, n bigint, total_us bigint"
_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def seconds(duration: str) -> float:
    """Length of a duration like ``2 minutes``."""
    number, unit = re.fullmatch(r"\s*([0-9.]+)\s*([a-z]+?)s?\s*", duration).groups()
    return float(number) * _SECONDS[unit]


def log_events(submitted: DataFrame, replies: DataFrame) -> DataFrame:
    """One stream of both logs; replies have no ``tx_type``."""
    return submitted.select("run_id", "worker", "tid", "tx_type", "ts").unionByName(
        replies.select("run_id", "worker", "tid", F.lit(None).cast("string").alias("tx_type"), "ts"))


def _arrived_until(events: DataFrame, delay_us: int) -> int | None:
    """The time, in microseconds, up to which both logs have arrived; None before both have begun."""
    sent = F.col("tx_type").isNotNull()
    last_sent, last_reply = events.agg(F.max(F.when(sent, micros(F.col("ts")))), F.max(F.when(~sent, micros(F.col("ts"))))).first()
    return None if last_sent is None or last_reply is None else min(last_sent, last_reply) - delay_us


def brief_transactions(events: DataFrame, gap_us: int) -> DataFrame:
    """One row per log key, like those of ``transactions``. ``events`` has the first and last
    submission and all distinct replies. It is null, as is ``closes_us``, for keys that need
    ``transactions``: rows too far apart, more than two replies, or types that differ or are unknown.
    """
    types, ts = F.array(*[F.lit(t) for t in TX_TYPES]), F.col("ts")
    sent = F.col("tx_type").isNotNull()
    code = F.array_position(types, F.col("tx_type")).cast("int")
    found = events.repartition(*LOG_KEY).groupBy(*LOG_KEY).agg(
        F.min(F.when(sent, ts)).alias("sent"), F.max(F.when(sent, ts)).alias("last_sent"),
        F.min(F.when(~sent, ts)).alias("reply"), F.max(F.when(~sent, ts)).alias("last_reply"),
        F.count_if(~sent).alias("replies"), F.min(code).alias("code"), F.max(code).alias("last_code"))
    first, last = micros(F.least("sent", "reply")), micros(F.greatest("last_sent", "last_reply"))
    one_type = F.col("sent").isNull() | ((F.col("code") > 0) & (F.col("code") == F.col("last_code")))
    brief = one_type & (last - first < gap_us) & ((F.col("replies") <= 2) | (F.col("reply") == F.col("last_reply")))
    tx_type = F.when(F.col("code") > 0, F.element_at(types, F.col("code")))
    row = lambda at, kind: F.struct(at.alias("ts"), kind.alias("tx_type"))
    other = lambda a, b: F.when(F.col(b) > F.col(a), F.col(b))
    no_type = F.lit(None).cast("string")
    rows = F.filter(F.array(row(F.col("sent"), tx_type), row(other("sent", "last_sent"), tx_type), row(F.col("reply"), no_type),
                            row(other("reply", "last_reply"), no_type)), lambda e: e["ts"].isNotNull())
    return found.select(*LOG_KEY, F.when(brief, rows).alias("events"), F.when(brief, last + gap_us).alias("closes_us"))


def transactions(events: DataFrame, gap_us: int) -> DataFrame:
    """One row per transaction: its distinct log rows and the time at which it can be closed."""
    by_key = events.repartition("run_id", "worker", "tid")  # nearly every row of a log has a key of its own
    return by_key.groupBy("run_id", "worker", "tid", F.session_window("ts", f"{gap_us} microseconds").alias("w")).agg(
        F.collect_set(F.struct("ts", "tx_type")).alias("events")).select(
        "run_id", "worker", "tid", "events", micros(F.col("w.end")).alias("closes_us"))


def submitted_transactions(found: DataFrame) -> DataFrame:
    """Type, earliest submission and all replies, in ascending order, of those that were submitted."""
    first = F.array_min(F.filter("events", lambda e: e["tx_type"].isNotNull()))
    replies = F.transform(F.filter("events", lambda e: e["tx_type"].isNull()), lambda e: e["ts"])
    return found.select("run_id", "worker", "tid", first.alias("first"), F.array_sort(replies).alias("replies")).where(
        "first is not null").select("run_id", "worker", "tid", "first.tx_type", F.col("first.ts").alias("submitted_ts"), "replies")


def _write_closed(submitted: DataFrame, replies: DataFrame, result, out_dir: str, name: str, horizon_s: float, delay: str) -> str:
    """Writes ``result(transactions)`` of the submitted transactions that each micro-batch closes."""
    delay_us = int(seconds(delay) * 1e6)
    gap_us = max(int(horizon_s * 1e6), delay_us) + 1

    def close(arrived: DataFrame, batch: int) -> None:
        spark = apply_defaults(arrived.sparkSession)
        seen = lambda n: read_sink(spark, f"{out_dir}/_transactions/{name}/{n}", TRANSACTIONS_SCHEMA)
        if not path_exists(spark, f"{out_dir}/_transactions/{name}/{batch}"):
            waiting = seen(batch - 1).where("not closed").select("run_id", "worker", "tid", F.inline("events"))
            before = _arrived_until(waiting, delay_us)
            if before is not None:
                arrived = arrived.where(micros(F.col("ts")) + gap_us > before)
            events = waiting.unionByName(arrived)
            # The latest row of each log always waits, so this time never goes back.
            until = _arrived_until(events, delay_us)
            closed = F.col("closes_us") <= F.lit(until if until is not None else -2 ** 63)
            columns = [*LOG_KEY, "events", closed.alias("closed")]

            def others(brief: DataFrame) -> DataFrame | None:
                keys = brief.where("closed is null").select(*LOG_KEY)
                if not keys.isEmpty():
                    return transactions(events.join(bounded_broadcast(keys), LOG_KEY, "left_semi"), gap_us).select(*columns)

            write_once(brief_transactions(events, gap_us).select(*columns), f"{out_dir}/_transactions/{name}/{batch}", others)
        write_once(result(submitted_transactions(seen(batch).where("closed"))), f"{out_dir}/{name}/batch={batch}")

    run_available(start_available(log_events(submitted, replies).writeStream.foreachBatch(close).option(
        "checkpointLocation", f"{out_dir}/_ck/{name}")))
    return f"{out_dir}/{name}"


def write_timeouts(submitted: DataFrame, replies: DataFrame, out_dir: str, grace_s: float, delay: str) -> str:
    """Writes every transaction without a reply from its submission to ``grace_s`` after
    it, both ends included, to a folder that holds nothing else."""
    def timeouts(t: DataFrame) -> DataFrame:
        waited = lambda r: micros(r) - micros(F.col("submitted_ts"))
        late = ~F.exists("replies", lambda r: waited(r).between(0, int(grace_s * 1e6)))
        return t.where(late).select("run_id", "worker", "tid", "tx_type", "submitted_ts")

    return _write_closed(submitted, replies, timeouts, out_dir, "timeouts", grace_s, delay)


def read_timeouts(spark: SparkSession, path: str) -> DataFrame:
    return read_sink(spark, path, TIMEOUTS_SCHEMA).drop("batch")


def write_epochs(submitted: DataFrame, replies: DataFrame, runs: DataFrame, out_dir: str, max_latency_s: float,
                 delay: str) -> str:
    """Keeps count and summed latency per run, epoch and type, of transactions whose
    earliest reply came by the run's finish and within ``max_latency_s``."""
    def epochs(t: DataFrame) -> DataFrame:
        t = completed_by(t.withColumn("end_ts", F.get("replies", F.lit(0))), runs, "end_ts")
        t = t.withColumn("latency_us", micros(F.col("end_ts")) - micros(F.col("submitted_ts")))
        t = metrics.with_epochs(t.where(F.col("latency_us").between(0, int(max_latency_s * 1e6))), runs)
        return t.groupBy("run_id", "epoch", "tx_type").agg(F.count("*").alias("n"), F.sum("latency_us").alias("total_us"))

    return _write_closed(submitted, replies, epochs, out_dir, "epochs", max_latency_s, delay)


def read_epochs(spark: SparkSession, path: str, runs: DataFrame) -> DataFrame:
    """Count and mean latency per run, epoch and type, zero-filled."""
    parts = read_sink(spark, path, EPOCHS_SCHEMA)
    return metrics.epoch_means(parts.groupBy("run_id", "epoch", "tx_type").agg(
        F.sum("n").alias("n"), F.sum("total_us").alias("total_us")), runs)
