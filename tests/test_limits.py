"""Behaviour at and beyond former limits, and errors that must reach the caller."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from shoptrace.functions.fake import random_digits
from shoptrace.operators import logs, metrics
from shoptrace.session import apply_defaults
from shoptrace.sources.csv_bundle import BUNDLE_FILES, MissingBundleFile, read_csv_bundle
from shoptrace.streaming.common import read_sink


def test_many_retries_of_one_transaction(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(1, "customer", "t", n, n == 90, start + dt.timedelta(seconds=n)) for n in range(0, 101)]
    attempts = spark.createDataFrame(rows + rows[:20], "run_id long, worker string, tid string, attempt int, ok boolean, ts timestamp")
    got = metrics.retry_outcomes(attempts, max_attempts=95).collect()
    assert [(r["attempts"], r["failures"], r["outcome"], r["success_ts"]) for r in got] == [
        (96, 95, "success", start + dt.timedelta(seconds=90))]


def test_only_a_missing_sink_is_empty(spark, tmp_path):
    assert read_sink(spark, str(tmp_path / "none"), "n bigint").count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not parquet; corrupted on purpose for the test")
    with pytest.raises(Py4JJavaError, match="(?i)parquet"):
        read_sink(spark, str(tmp_path / "broken"), "n bigint").collect()


def test_missing_bundle_files_are_named(spark, tmp_path):
    for name in list(BUNDLE_FILES.values())[1:]:
        (tmp_path / name).write_text("a,b\n")
    with pytest.raises(MissingBundleFile, match="sellers.csv") as error:
        read_csv_bundle(spark, str(tmp_path))
    assert "orders.csv" not in str(error.value)


def test_digits_are_equally_likely(spark):
    digits = spark.range(20_000).select(F.explode(F.split(random_digits(1, "even", 10, F.col("id")), "")).alias("d"))
    counts = {r["d"]: r["count"] for r in digits.groupBy("d").count().collect()}
    assert set(counts) == set("0123456789") and all(abs(n - 20_000) < 800 for n in counts.values())


def test_logs_are_dealt_by_key_before_any_aggregate(spark):
    rows = spark.createDataFrame([(1, "seller", "7", "PRICE_UPDATE", 3, dt.datetime(2024, 1, 1))],
                                 "run_id long, worker string, tid string, tx_type string, actor_id long, ts timestamp")
    for first in (logs.first_submissions(rows), logs.first_replies(rows)):
        plan = first._jdf.queryExecution().executedPlan().toString()  # from the result down to the scan
        assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_logs_are_dealt_to_more_partitions_than_the_session_asks_for(spark):
    session = apply_defaults(spark.newSession())
    rows = session.createDataFrame([(1, "seller", "7", dt.datetime(2024, 1, 1))], "run_id long, worker string, tid string, ts timestamp")
    plan = logs.first_replies(rows)._jdf.queryExecution().executedPlan().toString()
    dealt = int(re.search(r"hashpartitioning\(.*, (\d+)\)", plan).group(1))
    assert dealt > 10 * int(session.conf.get("spark.sql.shuffle.partitions"))
    assert logs.first_replies(rows).rdd.getNumPartitions() == 1


def test_a_task_that_deals_a_log_reads_a_small_part_of_it(spark, tmp_path):
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.files.minPartitionNum", "1")  # else the number of cores decides
    name = F.concat(F.sha2(F.col("id").cast("string"), 512), F.sha2((-F.col("id")).cast("string"), 512))
    rows = session.range(0, 400_000, 1, 1).select(name.alias("tid"))
    rows.write.option("parquet.block.size", 4 << 20).parquet(str(tmp_path / "log"))
    size = sum(f.stat().st_size for f in (tmp_path / "log").glob("*.parquet"))
    assert session.read.parquet(str(tmp_path / "log")).rdd.getNumPartitions() >= size / (16 << 20) > 2
