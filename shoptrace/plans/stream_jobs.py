"""Streaming jobs over folders of shop-table files. Each runs its query over all
available input (resuming from its checkpoint under ``out_dir``) and returns the
final result as a batch DataFrame read from the job's sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrace.streaming import latency, marks, state
from shoptrace.streaming.common import stream_table


def mark_stream_ingest(spark: SparkSession, feed_dir: str, out_dir: str, delay: str = "10 minutes",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    feed = stream_table(spark, feed_dir, "mark_feed", max_files_per_trigger)
    paths = marks.ingest_marks(feed, out_dir, delay)
    return marks.read_ingested(spark, paths["marks"]).select(*marks.INGEST_COLUMNS)


def stream_poison_counts(spark: SparkSession, feed_dir: str, out_dir: str, runs: DataFrame,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    feed = stream_table(spark, feed_dir, "mark_feed", max_files_per_trigger)
    return marks.poison_report(spark, marks.stream_poison_counts(feed, out_dir), runs)


def stream_epoch_latency(spark: SparkSession, submitted_dir: str, replies_dir: str, out_dir: str,
                         runs: DataFrame, max_latency_s: float = 60.0, delay: str = "2 minutes",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    sub = stream_table(spark, submitted_dir, "tx_submitted", max_files_per_trigger)
    rep = stream_table(spark, replies_dir, "tx_replies", max_files_per_trigger)
    return latency.read_epochs(spark, latency.write_epochs(sub, rep, runs, out_dir, max_latency_s, delay), runs)


def stream_timeouts(spark: SparkSession, submitted_dir: str, replies_dir: str, out_dir: str,
                    grace_s: float = 5.0, delay: str = "2 minutes",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    sub = stream_table(spark, submitted_dir, "tx_submitted", max_files_per_trigger)
    rep = stream_table(spark, replies_dir, "tx_replies", max_files_per_trigger)
    return latency.read_timeouts(spark, latency.write_timeouts(sub, rep, out_dir, grace_s, delay))


def stream_product_state(spark: SparkSession, history_dir: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    hist = stream_table(spark, history_dir, "product_history", max_files_per_trigger)
    return state.read_product_state(spark, state.stream_product_state(hist, out_dir))


def stream_carts(spark: SparkSession, events_dir: str, out_dir: str, lateness: str = "1 minute",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    ev = stream_table(spark, events_dir, "cart_events", max_files_per_trigger)
    return state.read_carts(spark, state.stream_carts(ev, out_dir, lateness))
