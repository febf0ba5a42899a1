"""Everything the logs say about a transaction, in one record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrace.schemas import LOG_KEY, TX_TYPES


def transaction_trace(submitted: DataFrame, replies: DataFrame, marks: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per transaction found in any of the logs; ``marks`` are the valid ones.

    The logs are reduced together: one shuffle by transaction, with numbers only in the
    aggregation buffers. The first mark's details are looked up by its feed offset.
    ``conflict`` says that a reply came although the first mark reports a failure.
    """
    types = F.array(*[F.lit(t) for t in TX_TYPES])
    code = F.array_position(types, F.col("tx_type")).cast("int")
    logs = [
        submitted.select(*LOG_KEY, F.col("ts").alias("submitted_ts"), code.alias("code")),
        replies.select(*LOG_KEY, F.col("ts").alias("reply_ts")),
        marks.select(*LOG_KEY, "feed_offset"),
        attempts.select(*LOG_KEY, "attempt").distinct(),
    ]
    both = logs[0]
    for log in logs[1:]:
        both = both.unionByName(log, allowMissingColumns=True)
    t = both.groupBy(*LOG_KEY).agg(
        F.min("submitted_ts").alias("submitted_ts"), F.min_by("code", "submitted_ts").alias("code"),
        F.min("reply_ts").alias("reply_ts"), F.min("feed_offset").alias("feed_offset"), F.count("attempt").alias("attempts"))
    first = marks.select("feed_offset", F.col("tx_type").alias("_type"), F.col("arrival_ts").alias("mark_ts"),
                         F.col("status").alias("mark_status"), F.col("source").alias("mark_source"))
    t = t.join(first, "feed_offset", "left")
    tx_type = F.when(F.col("submitted_ts").isNull(), F.col("_type")).when(F.col("code") > 0, F.get(types, F.col("code") - 1))
    conflict = F.col("reply_ts").isNotNull() & F.coalesce(F.col("mark_status") != "SUCCESS", F.lit(False))
    return t.select(*LOG_KEY, tx_type.alias("tx_type"), "submitted_ts", "reply_ts", "mark_ts", "mark_status",
                    "mark_source", "attempts", conflict.alias("conflict"))
