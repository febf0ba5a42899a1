"""Streaming ingestion of the completion mark feed and running failure counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrace.functions.marks import decode_marks, has_body
from shoptrace.streaming.common import read_sink, run_available, start_available

MARK_FIELDS = ["worker", "tid", "tx_type", "actor_id", "status", "source", "problem"]
INGEST_COLUMNS = ["run_id", "worker", "tid", "tx_type", "actor_id", "status", "source", "arrival_ts",
                  "feed_offset", "outcome"]
MARKS_SCHEMA = ("run_id bigint, worker string, tid string, actor_id bigint, status string, source string, "
                "arrival_ts timestamp, feed_offset bigint, outcome string, tx_type string")


def _after_watermark(cond, event_col: str = "arrival_ts"):
    """``cond`` as one predicate that reads the event-time column, so the optimizer
    keeps the filter above the watermark (filters not reading it are pushed below,
    where dropped rows would no longer advance event time and, after decoding,
    the whole decode would be copied into the pushed filter)."""
    return F.when(F.col(event_col).isNotNull(), cond).otherwise(F.lit(False))


def _decoded(feed: DataFrame, delay: str) -> DataFrame:
    """Watermark on the raw feed (so any row advances event time), then decode.

    The optimizer pushes filters that do not read the event-time column below the
    watermark, which would let blank rows (such as a feed's closing row) stop
    advancing it; the body test is therefore one predicate that reads arrival_ts.
    """
    f = feed.withWatermark("arrival_ts", delay).where(_after_watermark(has_body(F.col("body"))))
    return decode_marks(f.select("feed_offset", "run_id", "arrival_ts", "body")).select(
        "feed_offset", "run_id", "arrival_ts", *MARK_FIELDS)


def ingest_marks(feed: DataFrame, out_dir: str, delay: str = "10 minutes") -> dict[str, str]:
    """Validate, decode, deduplicate and route a streaming mark feed.

    Two queries share the source. One writes rejected rows (offset and reason) to
    ``quarantine``. The other keeps, per (run_id, worker, tid), the copy with the
    smallest feed offset among copies arriving within ``delay`` of each other (a
    session window closed by the watermark, so state stays bounded) and writes it
    to ``marks`` partitioned by outcome and tx_type. Both use file sinks, which
    commit exactly once per batch, and resume from their checkpoints.
    """
    dec = _decoded(feed, delay)
    bad = dec.where(_after_watermark(F.col("problem").isNotNull())).select("feed_offset", "run_id", "arrival_ts", "problem")
    q1 = start_available(
        bad.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/_ck/quarantine"),
        f"{out_dir}/quarantine")
    good = dec.where(_after_watermark(F.col("problem").isNull()))
    best = F.min(F.struct("feed_offset", "tx_type", "actor_id", "status", "source", "arrival_ts")).alias("_b")
    agg = good.groupBy("run_id", "worker", "tid", F.session_window("arrival_ts", delay).alias("_w")).agg(best)
    routed = agg.select(
        "run_id", "worker", "tid", "_b.tx_type", "_b.actor_id", "_b.status", "_b.source", "_b.arrival_ts",
        "_b.feed_offset",
        F.when(F.col("_b.status") == "SUCCESS", F.lit("completion")).otherwise(F.lit("poison")).alias("outcome"),
    )
    q2 = start_available(
        routed.writeStream.format("parquet").outputMode("append").partitionBy("outcome", "tx_type")
        .option("checkpointLocation", f"{out_dir}/_ck/marks"),
        f"{out_dir}/marks")
    run_available(q1)
    run_available(q2)
    return {"marks": f"{out_dir}/marks", "quarantine": f"{out_dir}/quarantine"}


def read_ingested(spark: SparkSession, marks_dir: str) -> DataFrame:
    """Routed marks as written, one row per key (copies far apart in time would form
    separate windows; the earliest offset wins on read)."""
    m = read_sink(spark, marks_dir, MARKS_SCHEMA)
    best = m.groupBy("run_id", "worker", "tid").agg(
        F.min(F.struct("feed_offset", "tx_type", "actor_id", "status", "source", "arrival_ts", "outcome")).alias("_b"))
    return best.select("run_id", "worker", "tid", "_b.tx_type", "_b.actor_id", "_b.status", "_b.source",
                       "_b.arrival_ts", "_b.feed_offset", "_b.outcome")


def stream_poison_counts(feed: DataFrame, out_dir: str) -> str:
    """Running failure counts per run and type, rewritten in full after every batch.

    The aggregate lives in the query's state store; each micro-batch replaces the
    small count table (idempotent if a batch is replayed after a restart).
    """
    f = decode_marks(feed.where(has_body(F.col("body"))).select("run_id", "body"))
    valid = f.where(F.col("problem").isNull()).select("run_id", "tx_type", "status")
    counts = valid.where(F.col("status") != "SUCCESS").groupBy("run_id", "tx_type").agg(
        F.count(F.lit(1)).alias("poison"))
    path = f"{out_dir}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    q = start_available(counts.writeStream.outputMode("complete").foreachBatch(publish)
                        .option("checkpointLocation", f"{out_dir}/_ck/counts"))
    run_available(q)
    return path


def poison_report(spark: SparkSession, counts_path: str, runs: DataFrame) -> DataFrame:
    """Zero-filled poison counts per run for sessions, price and product updates."""
    from shoptrace.operators.metrics import type_grid
    from shoptrace.schemas import POISON_TX_TYPES

    counts = read_sink(spark, counts_path, "run_id bigint, tx_type string, poison bigint")
    out = type_grid(runs, POISON_TX_TYPES).join(counts, ["run_id", "tx_type"], "left")
    return out.select("run_id", "tx_type", F.coalesce("poison", F.lit(0)).cast("bigint").alias("poison"))

