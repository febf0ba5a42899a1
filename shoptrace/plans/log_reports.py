"""Jobs over the transaction logs: each reads a folder of shop tables and returns
the report as a DataFrame with the documented columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrace.operators import logs, metrics
from shoptrace.sources.tables import Tables


def _lat(t: Tables) -> DataFrame:
    return logs.latencies(t.tx_submitted, t.tx_replies, t.run_settings)


def first_per_tid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest row per (run_id, worker, tid) of both logs, labelled by log."""
    t = Tables(spark, tables_dir)
    sub = logs.first_submissions(t.tx_submitted).withColumn("log", F.lit("submitted"))
    rep = logs.first_replies(t.tx_replies).withColumn("log", F.lit("replies"))
    cols = ["log", "run_id", "worker", "tid", "tx_type", "actor_id", "ts"]
    rep = rep.withColumn("tx_type", F.lit(None).cast("string")).withColumn("actor_id", F.lit(None).cast("bigint"))
    return sub.select(*cols).unionByName(rep.select(*cols))


def completed_by_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies at or before their run's finish, repeats kept."""
    t = Tables(spark, tables_dir)
    return logs.completed_by(t.tx_replies, t.run_settings).select("run_id", "worker", "tid", "ts")


def transaction_latencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency of every matched transaction."""
    return _lat(Tables(spark, tables_dir)).select("run_id", "worker", "tid", "tx_type", "latency_ms", "end_ts")


def negative_latencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return logs.negative_latencies(t.tx_submitted, t.tx_replies, t.run_settings)


def orphan_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return logs.orphan_completions(t.tx_submitted, t.tx_replies, t.run_settings)


def transaction_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return logs.transaction_outcomes(t.tx_submitted, t.tx_replies, t.run_settings)


def duplicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return logs.duplicate_counts(submitted=t.tx_submitted, replies=t.tx_replies)


def latency_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean latency per run and type: the headline report."""
    t = Tables(spark, tables_dir)
    return metrics.latency_by_type(_lat(t), t.run_settings)


def run_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.throughput(_lat(t), t.run_settings)


def epoch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.epoch_latency(_lat(t), t.run_settings)


def epoch_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.epoch_throughput(_lat(t), t.run_settings)


def mix_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.mix_histogram(logs.first_submissions(t.tx_submitted), t.run_settings)


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.retry_outcomes(Tables(spark, tables_dir).checkout_attempts)


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.compare_runs(_lat(t), t.run_settings)


def run_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.run_labels(Tables(spark, tables_dir).run_settings)


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.latency_percentiles(_lat(t), t.run_settings)


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_latency_percentiles(_lat(Tables(spark, tables_dir)))


def in_flight_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.in_flight_by_type(_lat(t), t.run_settings)


def update_contention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.update_contention(_lat(t), t.product_history)


def in_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.in_flight(_lat(t), t.run_settings)


# Reference SQL (DuckDB) stating what the reports above return, over views named as the tables.

_TX_TYPE_LIST = "['CUSTOMER_SESSION', 'QUERY_DASHBOARD', 'PRICE_UPDATE', 'UPDATE_PRODUCT', 'UPDATE_DELIVERY', 'NONE']"

_LATENCY_CTES = """
sub AS (
  SELECT run_id, worker, tid, min(ts) AS submit_ts, arg_min(tx_type, ts) AS tx_type
  FROM tx_submitted GROUP BY run_id, worker, tid),
rep AS (
  SELECT run_id, worker, tid, min(ts) AS end_ts FROM tx_replies GROUP BY run_id, worker, tid),
cut AS (
  SELECT rep.* FROM rep JOIN run_settings s USING (run_id) WHERE rep.end_ts <= s.finish_ts),
lat AS (
  SELECT sub.run_id, sub.worker, sub.tid, sub.tx_type, cut.end_ts,
         epoch_us(cut.end_ts) - epoch_us(sub.submit_ts) AS latency_us
  FROM sub JOIN cut USING (run_id, worker, tid)
  WHERE epoch_us(cut.end_ts) >= epoch_us(sub.submit_ts))
"""

TRANSACTION_LATENCIES_SQL = "WITH " + _LATENCY_CTES + """
SELECT run_id, worker, tid, tx_type, latency_us / 1000.0 AS latency_ms, end_ts FROM lat
"""

LATENCY_BY_TYPE_SQL = "WITH " + _LATENCY_CTES + f""",
grid AS (SELECT run_id, unnest({_TX_TYPE_LIST}) AS tx_type FROM run_settings)
SELECT g.run_id, g.tx_type, count(l.tid) AS n,
       CASE WHEN count(l.tid) > 0 THEN sum(l.latency_us) / count(l.tid) / 1000.0 ELSE 0.0 END AS mean_ms,
       CAST(coalesce(sum(l.latency_us), 0) AS BIGINT) AS total_us
FROM grid g LEFT JOIN lat l USING (run_id, tx_type)
GROUP BY g.run_id, g.tx_type
"""

RUN_THROUGHPUT_SQL = "WITH " + _LATENCY_CTES + """,
c AS (SELECT run_id, count(*) AS completed FROM lat GROUP BY run_id)
SELECT s.run_id, (epoch_us(s.finish_ts) - epoch_us(s.start_ts)) / 1e6 AS seconds,
       coalesce(c.completed, 0) AS completed,
       CASE WHEN epoch_us(s.finish_ts) <> epoch_us(s.start_ts)
            THEN coalesce(c.completed, 0) / ((epoch_us(s.finish_ts) - epoch_us(s.start_ts)) / 1e6) ELSE 0.0 END
         AS per_second
FROM run_settings s LEFT JOIN c USING (run_id)
"""

_EPOCH_CTES = """,
er AS (
  SELECT run_id, start_ts, epoch_ms, (epoch_us(finish_ts) - epoch_us(start_ts)) AS duration_us,
         CAST(floor((epoch_us(finish_ts) - epoch_us(start_ts)) / (epoch_ms * 1000.0)) AS BIGINT) AS blocks
  FROM run_settings WHERE epoch_ms > 0),
ep AS (
  SELECT l.*, CAST(least(trunc((epoch_us(l.end_ts) - epoch_us(er.start_ts)) / (er.epoch_ms * 1000.0)),
                         er.blocks - 1) AS BIGINT) + 1 AS epoch
  FROM lat l JOIN er USING (run_id) WHERE er.blocks >= 1),
epk AS (SELECT * FROM ep WHERE epoch >= 1)
"""

EPOCH_LATENCY_SQL = "WITH " + _LATENCY_CTES + _EPOCH_CTES + f""",
grid AS (
  SELECT run_id, epoch, unnest({_TX_TYPE_LIST}) AS tx_type
  FROM (SELECT run_id, unnest(range(1, blocks + 1)) AS epoch FROM er WHERE blocks >= 1))
SELECT g.run_id, CAST(g.epoch AS INTEGER) AS epoch, g.tx_type, count(e.tid) AS n,
       CASE WHEN count(e.tid) > 0 THEN sum(e.latency_us) / count(e.tid) / 1000.0 ELSE 0.0 END AS mean_ms
FROM grid g LEFT JOIN epk e ON e.run_id = g.run_id AND e.epoch = g.epoch AND e.tx_type = g.tx_type
GROUP BY g.run_id, g.epoch, g.tx_type
"""

EPOCH_THROUGHPUT_SQL = "WITH " + _LATENCY_CTES + _EPOCH_CTES + """,
grid AS (SELECT run_id, epoch_ms, blocks, duration_us, unnest(range(1, blocks + 1)) AS epoch FROM er WHERE blocks >= 1)
SELECT g.run_id, CAST(g.epoch AS INTEGER) AS epoch, count(e.tid) AS n,
       count(e.tid) / (g.epoch_ms / 1000.0) AS per_second,
       CASE WHEN g.epoch = g.blocks THEN g.duration_us / 1e6 - (g.blocks - 1) * (g.epoch_ms / 1000.0)
            ELSE g.epoch_ms / 1000.0 END AS width_s
FROM grid g LEFT JOIN epk e ON e.run_id = g.run_id AND e.epoch = g.epoch
GROUP BY g.run_id, g.epoch, g.epoch_ms, g.blocks, g.duration_us
"""

ORPHAN_COMPLETIONS_SQL = "WITH " + _LATENCY_CTES + """
SELECT cut.run_id, cut.worker, cut.tid, cut.end_ts AS ts FROM cut
WHERE NOT EXISTS (SELECT 1 FROM tx_submitted t
                  WHERE t.run_id = cut.run_id AND t.worker = cut.worker AND t.tid = cut.tid)
"""

NEGATIVE_LATENCIES_SQL = "WITH " + _LATENCY_CTES + """
SELECT sub.run_id, sub.worker, sub.tid, sub.tx_type,
       (epoch_us(cut.end_ts) - epoch_us(sub.submit_ts)) / 1000.0 AS latency_ms
FROM sub JOIN cut USING (run_id, worker, tid) WHERE cut.end_ts < sub.submit_ts
"""

TRANSACTION_OUTCOMES_SQL = "WITH " + _LATENCY_CTES + """,
b AS (
  SELECT coalesce(sub.run_id, rep.run_id) AS run_id, coalesce(sub.worker, rep.worker) AS worker,
         coalesce(sub.tid, rep.tid) AS tid, sub.tx_type, sub.submit_ts, rep.end_ts
  FROM sub FULL OUTER JOIN rep ON sub.run_id = rep.run_id AND sub.worker = rep.worker AND sub.tid = rep.tid),
o AS (
  SELECT b.*, CASE WHEN b.end_ts IS NULL THEN 'unfinished'
                   WHEN b.end_ts > s.finish_ts THEN 'late'
                   WHEN b.submit_ts IS NULL THEN 'orphan'
                   WHEN b.end_ts < b.submit_ts THEN 'negative' ELSE 'ok' END AS outcome
  FROM b LEFT JOIN run_settings s USING (run_id))
SELECT run_id, worker, tid, tx_type, outcome,
       CASE WHEN outcome IN ('ok', 'negative') THEN (epoch_us(end_ts) - epoch_us(submit_ts)) / 1000.0 END
         AS latency_ms
FROM o
"""

DUPLICATE_COUNTS_SQL = """
SELECT 'submitted' AS log, run_id, worker, count(*) AS rows, count(DISTINCT tid) AS tids,
       count(*) - count(DISTINCT tid) AS surplus FROM tx_submitted GROUP BY run_id, worker
UNION ALL
SELECT 'replies', run_id, worker, count(*), count(DISTINCT tid), count(*) - count(DISTINCT tid)
FROM tx_replies GROUP BY run_id, worker
"""

MIX_HISTOGRAM_SQL = "WITH " + _LATENCY_CTES + f""",
grid AS (SELECT run_id, unnest({_TX_TYPE_LIST}) AS tx_type FROM run_settings),
c AS (SELECT run_id, tx_type, count(*) AS requests FROM sub GROUP BY run_id, tx_type),
j AS (SELECT g.run_id, g.tx_type, coalesce(c.requests, 0) AS requests
      FROM grid g LEFT JOIN c USING (run_id, tx_type))
SELECT run_id, tx_type, requests,
       CASE WHEN sum(requests) OVER (PARTITION BY run_id) > 0
            THEN requests / sum(requests) OVER (PARTITION BY run_id) ELSE 0.0 END AS share
FROM j
"""

RETRY_OUTCOMES_SQL = """
WITH a AS (
  SELECT run_id, worker, tid, attempt, min(ts) AS ts, bool_or(ok) AS ok
  FROM checkout_attempts WHERE attempt <= 3 GROUP BY run_id, worker, tid, attempt)
SELECT run_id, worker, tid, CAST(count(*) AS INTEGER) AS attempts,
       CAST(count(*) FILTER (WHERE NOT ok) AS INTEGER) AS failures,
       CASE WHEN bool_or(ok) THEN 'success' ELSE 'failed' END AS outcome,
       arg_min(ts, attempt) FILTER (WHERE ok) AS success_ts
FROM a GROUP BY run_id, worker, tid
"""

FIRST_PER_TID_SQL = """
SELECT 'submitted' AS log, run_id, worker, tid, arg_min(tx_type, ts) AS tx_type,
       arg_min(actor_id, ts) AS actor_id, min(ts) AS ts
FROM tx_submitted GROUP BY run_id, worker, tid
UNION ALL
SELECT 'replies', run_id, worker, tid, NULL, NULL, min(ts) FROM tx_replies GROUP BY run_id, worker, tid
"""

COMPLETED_BY_CUTOFF_SQL = """
SELECT r.run_id, r.worker, r.tid, r.ts FROM tx_replies r JOIN run_settings s USING (run_id)
WHERE r.ts <= s.finish_ts
"""

RUN_LABELS_SQL = """
SELECT run_id, CAST(epoch_ms(start_ts) AS VARCHAR) || '#' || concat_ws('_', run_id, n_customers, concurrency,
       n_products, upper(trim(seller_dist)), upper(trim(key_dist))) AS label
FROM run_settings
"""

COMPARE_RUNS_SQL = "WITH " + _LATENCY_CTES + """,
c AS (SELECT run_id, count(*) AS completed, avg(latency_us / 1000.0) AS mean_ms,
             avg(latency_us / 1000.0) FILTER (WHERE tx_type = 'CUSTOMER_SESSION') AS session_mean_ms
      FROM lat GROUP BY run_id)
SELECT s.run_id, s.concurrency, s.n_customers, s.n_products, upper(trim(s.seller_dist)) AS seller_dist,
       upper(trim(s.key_dist)) AS key_dist, coalesce(c.completed, 0) AS completed,
       CASE WHEN epoch_us(s.finish_ts) <> epoch_us(s.start_ts)
            THEN coalesce(c.completed, 0) / ((epoch_us(s.finish_ts) - epoch_us(s.start_ts)) / 1e6) ELSE 0.0 END
         AS per_second,
       coalesce(c.mean_ms, 0.0) AS mean_ms, coalesce(c.session_mean_ms, 0.0) AS session_mean_ms
FROM run_settings s LEFT JOIN c USING (run_id)
"""

LATENCY_PERCENTILES_SQL = "WITH " + _LATENCY_CTES + _EPOCH_CTES + """,
allrows AS (SELECT run_id, 0 AS epoch, tx_type, latency_us FROM lat
            UNION ALL SELECT run_id, epoch, tx_type, latency_us FROM epk)
SELECT run_id, CAST(epoch AS INTEGER) AS epoch, tx_type, count(*) AS n,
       quantile_cont(latency_us, 0.5) / 1000.0 AS p50_ms, quantile_cont(latency_us, 0.9) / 1000.0 AS p90_ms,
       quantile_cont(latency_us, 0.99) / 1000.0 AS p99_ms, max(latency_us) / 1000.0 AS max_ms
FROM allrows GROUP BY run_id, epoch, tx_type
"""

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in [
        "run_settings", "shop_sellers", "catalog_products", "stock_levels", "shoppers", "tx_submitted",
        "tx_replies", "mark_feed", "product_history", "cart_snapshots", "cart_events", "checkout_attempts"])


IN_FLIGHT_BY_TYPE_SQL = "WITH " + _LATENCY_CTES + f""",
open AS (SELECT run_id, tx_type, epoch_us(end_ts) - latency_us AS a, epoch_us(end_ts) AS b FROM lat WHERE latency_us > 0),
grid AS (
  SELECT run_id, second, tx_type, epoch_us(start_ts) + second * 1000000 AS t
  FROM run_settings, unnest(range(CAST(ceil((epoch_us(finish_ts) - epoch_us(start_ts)) / 1e6) AS BIGINT))) AS s(second),
       unnest({_TX_TYPE_LIST}) AS y(tx_type)),
instants AS (SELECT run_id, tx_type, a AS t FROM open UNION SELECT run_id, tx_type, t FROM grid),
level AS (
  SELECT i.run_id, i.tx_type, i.t, count(o.a) AS n
  FROM instants i LEFT JOIN open o ON o.run_id = i.run_id AND o.tx_type = i.tx_type AND o.a <= i.t AND o.b > i.t
  GROUP BY i.run_id, i.tx_type, i.t)
SELECT g.run_id, CAST(g.second AS INTEGER) AS second, g.tx_type, max(l.n) FILTER (WHERE l.t = g.t) AS open_at_start,
       max(l.n) AS peak
FROM grid g JOIN level l ON l.run_id = g.run_id AND l.tx_type = g.tx_type AND l.t >= g.t AND l.t < g.t + 1000000
GROUP BY g.run_id, g.second, g.tx_type
"""

UPDATE_CONTENTION_SQL = "WITH " + _LATENCY_CTES + """,
u AS (SELECT DISTINCT run_id, seller_id, product_id, tid FROM product_history),
o AS (SELECT u.*, epoch_us(l.end_ts) - l.latency_us AS a, epoch_us(l.end_ts) AS b, l.latency_us
      FROM u JOIN lat l ON l.run_id = u.run_id AND l.tid = u.tid AND l.worker = 'seller'),
r AS (
  SELECT o.run_id, o.latency_us, (
    SELECT count(*) FROM o x WHERE x.run_id = o.run_id AND x.seller_id = o.seller_id AND x.product_id = o.product_id
      AND x.tid <> o.tid AND x.a <= o.a AND x.b > o.a) AS rivals
  FROM o)
SELECT run_id, rivals, count(*) AS updates, avg(latency_us) / 1000.0 AS mean_ms FROM r GROUP BY run_id, rivals
"""


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's summary, per-type latency, epochs, aborts and anomalies, in reading order."""
    from shoptrace.operators import audit, marks, report

    t = Tables(spark, tables_dir)
    aborts = marks.abort_counts(marks.valid_marks(t.mark_feed), t.run_settings)
    anomalies = audit.anomaly_counts(t.cart_snapshots, t.product_history, t.run_settings)
    return report.ordered_report(report.run_report(_lat(t), t.run_settings, aborts, anomalies))
