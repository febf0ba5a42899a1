"""Streaming jobs over small made-up logs, stopped and started again between arrivals.

``replayed`` also removes the record of the last finished micro-batch, as if the job had
been killed just before writing it, so the next start runs that batch a second time.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pandas as pd
import pytest

from shoptrace.plans import stream_jobs
from shoptrace.schemas import SCHEMAS
from shoptrace.streaming import latency, state

T0 = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def arrive(spark, folder, table: str, rows: list[dict]) -> None:
    """Adds a folder with rows of a table; columns that are not given are null."""
    fields = SCHEMAS[table].fieldNames()
    full = [tuple(r.get(f) for f in fields) for r in rows]
    spark.createDataFrame(full, SCHEMAS[table]).write.parquet(f"{folder}/{table}/{len(os.listdir(folder / table))}")


def replayed(out, name: str) -> None:
    commits = out / "_ck" / name / "commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


def sent(tid, s, tx_type="CUSTOMER_SESSION"):
    return {"run_id": 1, "worker": "customer", "tid": tid, "tx_type": tx_type, "actor_id": 1, "ts": at(s)}


def reply(tid, s):
    return {"run_id": 1, "worker": "customer", "tid": tid, "ts": at(s)}


def stream(spark, tmp_path, table_rows: list[dict], job, name: str, replay: bool):
    """Runs ``job`` after each arrival of rows and returns its last result's rows."""
    for arrival in table_rows:
        for table, rows in arrival.items():
            (tmp_path / table).mkdir(exist_ok=True)
            arrive(spark, tmp_path, table, rows)
        found = job(str(tmp_path / "out"))
        if replay:
            replayed(tmp_path / "out", name)
    return sorted(tuple(r) for r in found.collect())


LOGS = [
    {"tx_submitted": [sent("answered", 0), sent("late", 1), sent("never", 2), sent("twice", 3), sent("edge", 4)],
     "tx_replies": [reply("answered", 1), reply("early", 1), reply("edge", 9)]},
    # a copy, a request sent again, a reply after the grace period
    {"tx_submitted": [sent("answered", 0), sent("twice", 6), sent("before", 20)],
     "tx_replies": [reply("late", 7), reply("twice", 9), reply("answered", 30), reply("before", 19)]},
    {"tx_submitted": [sent("end", 9e6, "NONE")], "tx_replies": [reply("end", 9e6)]},
    {"tx_submitted": [sent("end", 18e6, "NONE")], "tx_replies": [reply("end", 18e6)]},
]


@pytest.mark.parametrize("replay", [False, True])
def test_only_timeouts_are_written_and_each_once(spark, tmp_path, replay):
    def job(out):
        return stream_jobs.stream_timeouts(spark, f"{tmp_path}/tx_submitted/*", f"{tmp_path}/tx_replies/*", out)

    rows = stream(spark, tmp_path, LOGS, job, "timeouts", replay)
    assert [r[2] for r in rows] == ["before", "late", "never", "twice"]
    assert spark.read.parquet(f"{tmp_path}/out/timeouts").count() == 4


@pytest.mark.parametrize("replay", [False, True])
def test_epochs_are_counted_in_the_stream(spark, tmp_path, replay):
    runs = spark.createDataFrame([(1, at(0), at(20), 10_000)], "run_id bigint, start_ts timestamp, finish_ts timestamp, epoch_ms bigint")

    def job(out):
        return stream_jobs.stream_epoch_latency(spark, f"{tmp_path}/tx_submitted/*", f"{tmp_path}/tx_replies/*", out, runs)

    rows = stream(spark, tmp_path, LOGS, job, "epochs", replay)
    # answered 1 s, edge 5 s, late 6 s, twice 6 s; "before" was answered before it was sent
    assert [r for r in rows if r[3]] == [(1, 1, "CUSTOMER_SESSION", 4, 4500.0)]
    assert len(rows) == 12


def test_updates_of_many_sellers_are_counted_together():
    rng = random.Random(4)
    rows = pd.DataFrame([(run, seller, rng.randrange(1, 4), seq, str(seq // 5), seq) for run in (1, 2) for seller in range(1, 9)
                         for seq in range(1, 30)], columns=[*state.PRODUCT, "seq", "version", "price_cents"])
    arrived = pd.concat([rows, rows[::4]]).sample(frac=1, random_state=5)
    seen = pd.DataFrame(columns=state._SEEN, dtype="int64")
    latest = pd.DataFrame(columns=state._LATEST, dtype="int64").assign(version=[])
    for i in range(0, len(arrived), 50):
        seen, _, latest = state.update_products(arrived[i:i + 50], seen, latest)
    assert sorted(seen.itertuples(index=False, name=None)) == [(run, seller, 1, 29) for run in (1, 2) for seller in range(1, 9)]
    own = rows.groupby(state.PRODUCT)
    expected = own.last().assign(updates=own.size())
    found = latest.set_index(state.PRODUCT).rename(columns={"last_seq": "seq"}).sort_index()[expected.columns]
    assert found.astype(str).equals(expected.astype(str))


def test_ranges_hold_exactly_the_numbers_added():
    rng = random.Random(2)
    first = last = np.zeros(0, np.int64)
    seen: set[int] = set()
    for _ in range(50):
        new = set(rng.sample(range(120), rng.randrange(1, 6))) - seen
        if new:
            first, last = state.add_to_ranges(first, last, np.array(sorted(new)))
        seen |= new
        assert {n for a, b in zip(first, last) for n in range(a, b + 1)} == seen
        assert (first[1:] > last[:-1] + 1).all()


@pytest.mark.parametrize("replay", [False, True])
def test_carts_are_emitted_once_when_closed(spark, tmp_path, replay):
    def event(seq, action, quantity=None, late=0):
        return {"run_id": 1, "customer_id": 5, "seq": seq, "ts": at(10 * seq + late), "action": action, "seller_id": 1,
                "product_id": 1, "quantity": quantity}

    arrivals = [[event(2, "checkout"), event(1, "add", 3), event(3, "add", 1), event(1, "add", 3)],
                [event(4, "add", 2), event(6, "checkout"), event(5, "seal"), event(3, "add", 1), event(7, "add", 9)],
                [event(900_000, "add", 1)], [event(1_800_000, "add", 1)]]

    def job(out):
        return stream_jobs.stream_carts(spark, f"{tmp_path}/cart_events/*", out)

    rows = stream(spark, tmp_path, [{"cart_events": a} for a in arrivals], job, "carts", replay)
    assert rows == [(1, 5, 1, 1, 2, "checkout", 1, 3), (1, 5, 2, 3, 5, "sealed", 2, 3), (1, 5, 3, 6, 6, "checkout", 0, 0)]


def test_carts_of_many_customers_are_closed_together():
    rng = random.Random(3)
    rows = [(run, customer, seq, 10 * seq, rng.randrange(4), rng.randrange(9))
            for run in (1, 2) for customer in range(1, 9) for seq in range(1, rng.randrange(2, 20))]
    expected = []
    for run, customer in {r[:2] for r in rows}:
        adds, number = [], 1
        first = None
        for *_, seq, _, code, quantity in (r for r in rows if r[:2] == (run, customer)):
            first = first or seq
            adds += [quantity] * (code == state.ADD)
            if code in (state.CHECKOUT, state.SEAL):
                expected.append((run, customer, number, first, seq, "checkout" if code == state.CHECKOUT else "sealed",
                                 len(adds), sum(adds)))
                adds, number, first = [], number + 1, None

    arrived = sorted(rows + rows[::5], key=lambda r: r[3] + rng.randrange(15))
    kept, found = np.zeros((6, 0), np.int64), []
    for i in range(0, len(arrived), 20):
        watermark = max(r[3] for r in arrived[:i + 20]) - 16
        kept, closed, _ = state.close_carts(np.concatenate([kept, np.array(arrived[i:i + 20]).T], axis=1), watermark)
        found += closed.itertuples(index=False, name=None)
    kept, closed, waiting = state.close_carts(kept, 10_000)
    found += closed.itertuples(index=False, name=None)
    assert sorted(found) == sorted(expected) and waiting is None


@pytest.mark.parametrize("replay", [False, True])
def test_marks_are_routed_and_counted_once(spark, tmp_path, replay):
    def mark(offset, tid, status, s):
        body = f'{{"tid": "{tid}", "type": "PRICE_UPDATE", "actorId": 4, "status": "{status}", "source": "seller"}}'
        return {"feed_offset": offset, "run_id": 1, "arrival_ts": at(s), "body": body}

    arrivals = [[mark(1, "a", "SUCCESS", 0), mark(2, "b", "ERROR", 1), mark(3, "a", "SUCCESS", 5)],
                [mark(4, "b", "ERROR", 30), mark(5, "c", "ABORT", 40), {"feed_offset": 6, "run_id": 1, "arrival_ts": at(41), "body": "{"}],
                [mark(7, "end", "SUCCESS", 9e6)], [mark(8, "end", "SUCCESS", 18e6)]]

    def job(out):
        return stream_jobs.mark_stream_ingest(spark, f"{tmp_path}/mark_feed/*", out).select("tid", "status", "feed_offset", "outcome")

    rows = stream(spark, tmp_path, [{"mark_feed": a} for a in arrivals], job, "marks", replay)
    assert [r for r in rows if r[0] != "end"] == [("a", "SUCCESS", 1, "completion"), ("b", "ERROR", 2, "poison"), ("c", "ABORT", 5, "poison")]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1


def test_running_poison_counts_survive_a_replay(spark, tmp_path):
    def failed(offset, tx_type):
        body = f'{{"tid": "{offset}", "type": "{tx_type}", "actorId": 4, "status": "ERROR", "source": "cart"}}'
        return {"feed_offset": offset, "run_id": 1, "arrival_ts": at(offset), "body": body}

    runs = spark.createDataFrame([(1,)], "run_id bigint")
    arrivals = [[failed(1, "PRICE_UPDATE"), failed(2, "CUSTOMER_SESSION")], [failed(3, "PRICE_UPDATE")]]
    rows = stream(spark, tmp_path, [{"mark_feed": a} for a in arrivals],
                  lambda out: stream_jobs.stream_poison_counts(spark, f"{tmp_path}/mark_feed/*", out, runs), "counts", True)
    assert rows == [(1, "CUSTOMER_SESSION", 1), (1, "PRICE_UPDATE", 2), (1, "UPDATE_PRODUCT", 0)]


def test_open_transactions_wait_in_files_not_in_memory(spark, tmp_path):
    def job(out):
        return stream_jobs.stream_timeouts(spark, f"{tmp_path}/tx_submitted/*", f"{tmp_path}/tx_replies/*", out)

    assert stream(spark, tmp_path, LOGS[:1], job, "timeouts", False) == []
    assert not (tmp_path / "out/_ck/timeouts/state").exists()
    waiting = spark.read.parquet(f"{tmp_path}/out/_transactions/timeouts/0").where("not closed")
    assert sorted(r["tid"] for r in waiting.collect()) == ["answered", "early", "edge", "late", "never", "twice"]


def test_short_transactions_equal_those_of_session_windows(spark):
    rng = random.Random(6)
    rows = [(1, "customer", str(rng.randrange(300)), rng.choice([None, None, "NONE", "PRICE_UPDATE", "NEW_TYPE"]), at(rng.randrange(30)))
            for _ in range(700)]
    events = spark.createDataFrame(rows + rows[:50], "run_id bigint, worker string, tid string, tx_type string, ts timestamp")
    brief = latency.brief_transactions(events, 10_000_000)
    found = {r["tid"]: r for r in brief.where("closes_us is not null").collect()}
    windows = [r for r in latency.transactions(events, 10_000_000).collect() if r["tid"] in found]
    assert len(windows) == len(found) > 50 and brief.where("closes_us is null").count() > 50
    for r in windows:
        got, sent_at = found[r["tid"]], sorted(e for e in r["events"] if e["tx_type"])
        kept = {*sent_at[:1], *sent_at[-1:], *(e for e in r["events"] if not e["tx_type"])}
        assert (set(got["events"]), len(got["events"]), got["closes_us"]) == (kept, len(kept), r["closes_us"])
    assert "Sort" not in brief._jdf.queryExecution().executedPlan().toString()


def test_transactions_with_many_replies_or_long_gaps_are_complete(spark, tmp_path):
    def job(out):
        return stream_jobs.stream_timeouts(spark, f"{tmp_path}/tx_submitted/*", f"{tmp_path}/tx_replies/*", out)

    logs = [{"tx_submitted": [sent("middle", 10), sent("none", 10), sent("gap", 0), sent("new", 3, "NEW_TYPE")],
             "tx_replies": [reply("middle", 1), reply("middle", 12), reply("middle", 40), reply("none", 1), reply("none", 2),
                            reply("none", 40), reply("gap", 900)]}, *LOGS[2:]]
    rows = stream(spark, tmp_path, logs, job, "timeouts", True)
    assert [(r[2], r[3]) for r in rows] == [("gap", "CUSTOMER_SESSION"), ("new", "NEW_TYPE"), ("none", "CUSTOMER_SESSION")]


def test_durations():
    assert [latency.seconds(d) for d in ("2 minutes", "1 hour", "1.5 seconds")] == [120, 3600, 1.5]
