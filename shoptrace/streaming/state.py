"""Keyed state over streams: each product's current state, and open carts that are
emitted when a checkout or seal closes them.

Keys share a fixed number of states, and all new rows of a state's keys in a micro-batch are
handled together, with numpy and pandas.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoptrace.functions.timecols import micros
from shoptrace.streaming.common import read_sink, run_available, start_available

# Keys are dealt to this many states. A checkpoint can only be continued with the same number.
STATE_GROUPS = 1024


def state_group(*keys: str) -> Column:
    """The number of the state that a key belongs to."""
    return F.pmod(F.xxhash64(*keys), F.lit(STATE_GROUPS)).alias("state_group")


PRODUCT = ["run_id", "seller_id", "product_id"]
PRODUCT_OUT = ("run_id bigint, seller_id bigint, product_id bigint, version string, price_cents bigint, "
               "last_seq bigint, updates bigint")
_SEEN = ["run_id", "seller_id", "first", "last"]
_LATEST = [*PRODUCT, "price_cents", "last_seq", "updates"]
# Sequence numbers seen, as ranges [first, last] of each seller, and the latest row of every
# product: eight bytes for every number, column by column, and the versions.
PRODUCT_STATE = "seen binary, latest binary, version array<string>"


def add_to_ranges(first: np.ndarray, last: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adds distinct numbers outside the disjoint ascending ranges [first, last]; ranges that
    then touch become one."""
    first = np.sort(np.concatenate([first, new]))
    last = np.sort(np.concatenate([last, new]))
    gap = first[1:] > last[:-1] + 1
    return first[np.concatenate([[True], gap])], last[np.concatenate([gap, [True]])]


def _table(values: bytes, columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(np.frombuffer(values, np.int64).reshape(len(columns), -1).T, columns=columns)


def _bytes(table: pd.DataFrame) -> bytes:
    return table.to_numpy(np.int64).T.tobytes()


def _product_step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen, latest, version = state.get if state.exists else (b"", b"", [])
    seen, changed, latest = update_products(pd.concat(batches), _table(seen, _SEEN),
                                            _table(latest, _LATEST).assign(version=list(version)))
    state.update((_bytes(seen), _bytes(latest[_LATEST]), latest["version"].tolist()))
    if len(changed):
        yield changed[[*PRODUCT, "version", "price_cents", "last_seq", "updates"]]


def update_products(rows: pd.DataFrame, seen: pd.DataFrame, latest: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    """Adds history rows of many sellers to the ranges ``seen`` and to the ``latest`` row of each
    product. Returns both, with the changed products between them."""
    seller = ["run_id", "seller_id"]
    rows = rows.drop_duplicates([*seller, "seq"])
    # All sellers share one line of numbers, each with a stretch of its own that touches no other.
    owner = pd.concat([seen[seller], rows[seller]]).groupby(seller).ngroup().to_numpy(np.int64)
    low = min([*seen["first"], *rows["seq"]])
    stretch = max([*seen["last"], *rows["seq"]]) - low + 2
    shift = owner * stretch - low
    first, last = (seen[c].to_numpy() + shift[:len(seen)] for c in ("first", "last"))
    number = rows["seq"].to_numpy(np.int64) + shift[len(seen):]
    order = np.argsort(first)
    first, last = first[order], last[order]
    place = np.searchsorted(first, number, "right") - 1
    new = (place < 0) | (number > last[place]) if len(first) else np.ones(len(number), bool)
    if not new.any():
        return seen, latest[:0], latest
    first, last = add_to_ranges(first, last, number[new])
    names = pd.concat([seen[seller], rows[seller]]).to_numpy(np.int64)[np.unique(owner, return_index=True)[1]]
    run, who = names[first // stretch].T
    back = first // stretch * stretch - low
    seen = pd.DataFrame({"run_id": run, "seller_id": who, "first": first - back, "last": last - back})

    rows = rows[new].rename(columns={"seq": "last_seq"}).assign(updates=1, changed=True)
    both = pd.concat([latest.assign(changed=False), rows[[*_LATEST, "version", "changed"]]]).sort_values("last_seq")
    product = both.groupby(PRODUCT)
    both = both.assign(updates=product["updates"].transform("sum"), changed=product["changed"].transform("any"))
    both = both.drop_duplicates(PRODUCT, keep="last")
    return seen, both[both["changed"]], both.drop(columns="changed")


def stream_product_state(history: DataFrame, out_dir: str) -> str:
    """Current state per product from a stream of history rows (any arrival order).

    ``seq`` numbers the updates of a seller without gaps, so the numbers seen merge into few
    ranges and repeated rows count once however late they come. The state has these ranges for
    each seller and one row per product, whatever the number of updates. Sellers share
    ``STATE_GROUPS`` states, since a call of Python costs more than an update. Each micro-batch
    writes the changed products to a folder of its own; a replay after a restart writes the
    same folder again.
    """
    rows = history.select(*PRODUCT, "seq", "version", "price_cents", state_group("run_id", "seller_id"))
    cur = rows.groupBy("state_group").applyInPandasWithState(
        _product_step, PRODUCT_OUT, PRODUCT_STATE, "update", GroupStateTimeout.NoTimeout)
    path = f"{out_dir}/product_state"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    run_available(start_available(cur.writeStream.outputMode("update").foreachBatch(upsert)
                                  .option("checkpointLocation", f"{out_dir}/_ck/product_state")))
    return path


def read_product_state(spark: SparkSession, path: str) -> DataFrame:
    """The latest written row of every product."""
    log = read_sink(spark, path, PRODUCT_OUT + ", batch bigint")
    best = log.groupBy(*PRODUCT).agg(
        F.max(F.struct("batch", "version", "price_cents", "last_seq", "updates")).alias("b"))
    return best.select(*PRODUCT, "b.version", "b.price_cents", "b.last_seq", "b.updates")


CART_OUT = ("run_id bigint, customer_id bigint, cart_no int, first_seq bigint, last_seq bigint, status string, "
            "adds bigint, quantity bigint")
# Eight bytes for every value of the rows kept, column by column in the order of _EVENT.
CART_STATE = "events binary"
_EVENT = ["run_id", "customer_id", "seq", "ts_us", "code", "quantity"]
ADD, CHECKOUT, SEAL, OTHER = range(4)
# The last closed cart of a customer: ``seq`` of its closing event, and the cart's number as ``quantity``.
CLOSED = 4


def _cart_step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    parts = [np.frombuffer(state.get[0], np.int64).reshape(len(_EVENT), -1)] if state.exists else []
    if not state.hasTimedOut:
        parts += [rows[_EVENT].to_numpy(np.int64).T for rows in batches]
    events, carts, waiting_us = close_carts(np.concatenate(parts, axis=1), state.getCurrentWatermarkMs() * 1000)
    if len(carts):
        yield carts
    state.update((events.tobytes(),))
    if waiting_us is not None:
        # more carts are final once the watermark passes the next closing event
        state.setTimeoutTimestamp(int(max(waiting_us // 1000, state.getCurrentWatermarkMs())) + 1)


def close_carts(events: np.ndarray, watermark_us: int) -> tuple[np.ndarray, pd.DataFrame, int | None]:
    """Closes the carts of many customers. ``events`` has the rows of ``_EVENT``, kept ones first.

    Returns the events to keep, the closed carts, and the earliest closing event that the
    watermark has not passed.
    """
    run, customer, seq = events[:3]
    events = events[:, np.lexsort((seq, customer, run))]
    same = (events[:2, 1:] == events[:2, :-1]).all(axis=0)
    repeated = same & (events[2, 1:] == events[2, :-1])
    events = events[:, np.concatenate([[True], ~repeated])]

    def first_rows() -> np.ndarray:
        """For every event the place of its customer's first one."""
        new = np.concatenate([[True], (events[:2, 1:] != events[:2, :-1]).any(axis=0)])
        return np.flatnonzero(new)[np.cumsum(new) - 1]

    # Events up to a customer's last closed cart are copies that came late.
    start, place = first_rows(), np.arange(events.shape[1])
    closed_at = np.zeros(len(place), np.int64)
    closed = np.flatnonzero(events[4] == CLOSED)
    closed_at[start[closed]] = closed
    events = events[:, place >= closed_at[start]]

    start, place = first_rows(), np.arange(events.shape[1])
    run, customer, seq, ts, action, quantity = events
    closing = (action == CHECKOUT) | (action == SEAL)
    waiting = closing & (ts > watermark_us)
    # A cart is final when no closing event of its customer up to its own is waiting.
    waiting_before = np.concatenate([[0], np.cumsum(waiting)])
    last = np.flatnonzero(closing & (waiting_before[place + 1] == waiting_before[start]))
    had_closed = action[start] == CLOSED
    follows = np.concatenate([[False], start[last][1:] == start[last][:-1]])[:len(last)]
    first = np.where(follows, np.concatenate([[0], last[:-1] + 1])[:len(last)], (start + had_closed)[last])
    nth = np.arange(len(last)) - np.maximum.accumulate(np.where(follows, 0, np.arange(len(last))))
    number = np.where(had_closed, quantity[start], 0)[last] + nth + 1

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.where(action == ADD, values, 0))])
        return sums[last + 1] - sums[first]

    carts = pd.DataFrame({
        "run_id": run[last], "customer_id": customer[last], "cart_no": number.astype(np.int32), "first_seq": seq[first],
        "last_seq": seq[last], "status": np.where(action[last] == CHECKOUT, "checkout", "sealed"),
        "adds": total(np.ones_like(quantity)), "quantity": total(quantity)})
    kept_from = start.copy()
    kept_from[start[last]] = last  # the last of a customer's carts stays
    kept = events.copy()
    kept[4, last], kept[5, last] = CLOSED, number
    return kept[:, place >= kept_from[start]], carts, ts[waiting].min() if waiting.any() else None


def stream_carts(events: DataFrame, out_dir: str, lateness: str = "1 minute") -> str:
    """Hold each customer's open cart and emit it once a checkout or seal closes it.

    A closing event is final once the watermark passes its time (events arrive at most
    ``lateness`` late), so every earlier event of its cart has arrived. The state holds, for
    each customer, the events of the cart that is still open and the end of the last closed one.
    Customers share ``STATE_GROUPS`` states, since a call of Python costs more than a cart.
    """
    code = F.when(F.col("action") == "add", ADD).when(F.col("action") == "checkout", CHECKOUT).when(
        F.col("action") == "seal", SEAL).otherwise(OTHER)
    ev = events.withWatermark("ts", lateness).select(
        "run_id", "customer_id", "seq", micros(F.col("ts")).alias("ts_us"), code.cast("bigint").alias("code"),
        F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)).alias("quantity"), "ts",
        state_group("run_id", "customer_id"))
    out = ev.groupBy("state_group").applyInPandasWithState(
        _cart_step, CART_OUT, CART_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    run_available(start_available(out.writeStream.format("parquet").outputMode("append")
                                  .option("checkpointLocation", f"{out_dir}/_ck/carts"), f"{out_dir}/carts"))
    return f"{out_dir}/carts"


def read_carts(spark: SparkSession, path: str) -> DataFrame:
    return read_sink(spark, path, CART_OUT)
