"""Cart and session reconstruction from event logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrace.operators.blocks import ranged_running_max, running_sum_before
from shoptrace.operators.logs import first_submissions
from shoptrace.session import bounded_broadcast

CLOSING = {"checkout": "checkout", "seal": "sealed"}


def numbered_events(events: DataFrame) -> DataFrame:
    """Cart events, repeated ones once, with the number of the cart they belong to."""
    # Events sharing (run_id, customer_id, seq) are whole copies.
    e = events.select("run_id", "customer_id", "seq", "ts", "action", "seller_id", "product_id",
                      "quantity").distinct()
    closes = F.col("action").isin(*CLOSING).cast("int")
    e = running_sum_before(e, ["run_id", "customer_id"], "seq", closes, "_closed")
    return e.withColumn("cart_no", (F.col("_closed") + 1).cast("int")).drop("_closed")


def cart_sessions(events: DataFrame) -> DataFrame:
    """Rebuild carts from add, checkout and seal events.

    Per (run_id, customer_id), events in seq order are cut after every checkout or
    seal; cart_no counts closing events before the row, so every event knows its
    cart without a self-join. A trailing piece with no closing event is open. The
    running count is taken in bounded seq blocks, so one customer's events are
    never scanned by a single task.
    """
    g = numbered_events(events).groupBy("run_id", "customer_id", "cart_no").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.max_by("action", "seq").alias("_last_action"),
        F.count_if(F.col("action") == "add").alias("adds"),
        F.sum(F.when(F.col("action") == "add", F.col("quantity"))).alias("_qty"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    status = (
        F.when(F.col("_last_action") == "checkout", F.lit("checkout"))
        .when(F.col("_last_action") == "seal", F.lit("sealed"))
        .otherwise(F.lit("open"))
    )
    return g.select("run_id", "customer_id", "cart_no", "first_seq", "last_seq", status.alias("status"),
                    F.col("adds").cast("bigint").alias("adds"),
                    F.coalesce("_qty", F.lit(0)).cast("bigint").alias("quantity"), "first_ts", "last_ts")


def session_spans(submitted: DataFrame, replies: DataFrame, runs: DataFrame) -> DataFrame:
    """Customer sessions with start (earliest submission) and end (earliest reply at or
    after the start, else the run's finish)."""
    s = first_submissions(submitted).where(F.col("tx_type") == "CUSTOMER_SESSION")
    s = s.select("run_id", "worker", "tid", "actor_id", F.col("ts").alias("start_ts"))
    r = replies.select("run_id", "worker", "tid", F.col("ts").alias("_rts"))
    ends = s.join(r, ["run_id", "worker", "tid"]).where(F.col("_rts") >= F.col("start_ts")).groupBy(
        "run_id", "worker", "tid").agg(F.min("_rts").alias("_end"))
    s = s.join(ends, ["run_id", "worker", "tid"], "left")
    s = s.join(bounded_broadcast(runs.select("run_id", "finish_ts")), "run_id")
    return s.select("run_id", "worker", "tid", "actor_id", "start_ts",
                    F.coalesce("_end", "finish_ts").alias("end_ts"))


def overlapping_sessions(spans: DataFrame) -> DataFrame:
    """Sessions that started while an earlier session of the same customer was open.

    Per (run_id, actor_id) sessions are ordered by start then tid; a running maximum of
    the earlier sessions (range-partitioned, so one customer is not one task) carries the
    latest end and, of the sessions that end then, the smallest tid.
    """
    s = spans.withColumn("_last", F.struct("end_ts", _descending(F.col("tid")).alias("tid")))
    s = ranged_running_max(s, ["run_id", "actor_id"], ["start_ts", "tid"], "_last", "_open", include_current=False)
    return s.where(F.col("start_ts") < F.col("_open.end_ts")).select(
        "run_id", "actor_id", "tid", "start_ts", _ascending(F.col("_open.tid")).alias("blocking_tid"))


_HEX, _HEX_DOWN = "0123456789ABCDEF", "FEDCBA9876543210"


def _descending(text: Column) -> Column:
    """A text that sorts in the opposite order: its bytes' complement, closed by a letter
    above all hexadecimal digits so that longer texts come before their beginnings."""
    return F.concat(F.translate(F.hex(text), _HEX, _HEX_DOWN), F.lit("G"))


def _ascending(text: Column) -> Column:
    """The text that ``_descending`` was made from."""
    return F.decode(F.unhex(F.translate(F.rtrim(text, F.lit("G")), _HEX, _HEX_DOWN)), "UTF-8")
