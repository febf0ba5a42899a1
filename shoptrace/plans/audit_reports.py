"""Jobs over product history, carts and cart events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrace.operators import audit, carts, history, stock
from shoptrace.sources.tables import Tables


def current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.current_products(t.catalog_products, t.product_history, t.run_settings)


def version_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.version_order_violations(Tables(spark, tables_dir).product_history)


def version_violation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.version_violation_summary(t.product_history, t.run_settings)


def products_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product state seen by every cart add event at its time."""
    t = Tables(spark, tables_dir)
    reads = t.cart_events.where(F.col("action") == "add").select(
        "run_id", "customer_id", "seq", "ts", "seller_id", "product_id").distinct()
    timed = history.update_times(t.product_history, t.tx_submitted)
    return history.products_as_of(reads, timed, t.catalog_products)


def price_updates(spark: SparkSession, tables_dir: str, lo: int = 1, hi: int = 10, seed: int = 0) -> DataFrame:
    return history.price_updates(Tables(spark, tables_dir).catalog_products, lo, hi, seed)


def tracked_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.tracked_carts(t.cart_snapshots, t.tx_submitted)


def seller_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.seller_baskets(Tables(spark, tables_dir).cart_snapshots)


def cart_pivots(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    p = audit.cart_pivots(t.cart_snapshots, t.product_history)
    return p.select("run_id", "tid", "item_idx", "seller_id", "product_id", "pivot_seq")


def replication_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.replication_anomalies(t.cart_snapshots, t.product_history)


def missed_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.missed_updates(t.cart_snapshots, t.product_history)


def anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.anomaly_counts(t.cart_snapshots, t.product_history, t.run_settings)


def cart_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.cart_divergences(t.cart_snapshots, t.catalog_products, t.product_history, t.stock_levels)


def replication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long carts went on showing products that their seller had already changed."""
    t = Tables(spark, tables_dir)
    return audit.replication_lag(t.cart_snapshots, t.product_history, t.catalog_products, t.tx_submitted, t.tx_replies)


def expected_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each run's checkouts must leave in stock."""
    t = Tables(spark, tables_dir)
    return stock.expected_stock(t.cart_snapshots, t.tx_submitted, t.stock_levels)


def cart_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carts.cart_sessions(Tables(spark, tables_dir).cart_events)


def overlapping_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return carts.overlapping_sessions(carts.session_spans(t.tx_submitted, t.tx_replies, t.run_settings))


# Reference SQL (DuckDB) stating what the audit and history reports return.

_ITEMS = """
items AS (SELECT DISTINCT ON (run_id, tid, item_idx) * FROM cart_snapshots),
h AS (SELECT DISTINCT ON (run_id, seller_id, seq) * FROM product_history),
piv AS (
  SELECT i.run_id, i.tid, i.item_idx, max(h.seq) AS pivot_seq
  FROM items i LEFT JOIN h ON h.run_id = i.run_id AND h.seller_id = i.seller_id AND h.product_id = i.product_id
                         AND h.version = i.version AND h.price_cents = i.price_cents
  GROUP BY i.run_id, i.tid, i.item_idx),
sizes AS (SELECT run_id, seller_id, count(*) AS L FROM h GROUP BY run_id, seller_id),
g AS (
  SELECT i.*, p.pivot_seq, coalesce(s.L, 0) AS L,
         row_number() OVER (PARTITION BY i.run_id, i.tid, i.seller_id ORDER BY i.item_idx) - 1 AS pos_i,
         count(*) OVER (PARTITION BY i.run_id, i.tid, i.seller_id) AS n
  FROM items i JOIN piv p USING (run_id, tid, item_idx) LEFT JOIN sizes s USING (run_id, seller_id))
"""

CART_PIVOTS_SQL = "WITH " + _ITEMS + """
SELECT run_id, tid, item_idx, seller_id, product_id, pivot_seq FROM g
"""

MISSED_UPDATES_SQL = "WITH " + _ITEMS + """,
f AS (
  SELECT *, coalesce(pivot_seq, 0) AS own,
         coalesce(max(coalesce(pivot_seq, 0)) OVER (PARTITION BY run_id, tid, seller_id ORDER BY item_idx
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS frontier
  FROM g)
SELECT f.run_id, f.tid, f.seller_id, f.item_idx, h.seq
FROM f JOIN h ON h.run_id = f.run_id AND h.seller_id = f.seller_id AND h.product_id = f.product_id
             AND h.version = f.version AND h.seq > f.own AND h.seq < f.frontier
"""

REPLICATION_ANOMALIES_SQL = "WITH " + _ITEMS + """,
pairs AS (
  SELECT j.run_id, j.tid, j.seller_id, j.item_idx, j.product_id, j.version, j.price_cents AS pj, j.n,
         i.pos_i AS i_pos, coalesce(i.pivot_seq, i.L + 1) AS U
  FROM g j JOIN g i ON i.run_id = j.run_id AND i.tid = j.tid AND i.seller_id = j.seller_id AND j.pos_i < i.pos_i),
cand AS (
  SELECT p.*, h.seq, h.price_cents AS hp
  FROM pairs p JOIN h ON h.run_id = p.run_id AND h.seller_id = p.seller_id AND h.product_id = p.product_id
                     AND h.version = p.version AND h.seq >= 2 AND h.seq < p.U),
m AS (
  SELECT run_id, tid, seller_id, item_idx, i_pos, max(seq) FILTER (WHERE hp = pj) AS mseq
  FROM cand GROUP BY run_id, tid, seller_id, item_idx, i_pos),
an AS (
  SELECT c.* FROM cand c JOIN m USING (run_id, tid, seller_id, item_idx, i_pos)
  WHERE c.seq > coalesce(m.mseq, 0))
SELECT run_id, tid, seller_id, item_idx, seq, CAST(max(n) - min(i_pos) AS BIGINT) AS weight
FROM an GROUP BY run_id, tid, seller_id, item_idx, seq
"""

ANOMALY_COUNTS_SQL = (
    "WITH ra AS (" + REPLICATION_ANOMALIES_SQL + "), mu AS (" + MISSED_UPDATES_SQL + """),
ci AS (SELECT DISTINCT ON (run_id, tid, item_idx) * FROM cart_snapshots),
grp AS (SELECT run_id, tid, seller_id FROM ci GROUP BY run_id, tid, seller_id HAVING count(*) >= 2)
SELECT r.run_id,
       coalesce((SELECT sum(weight) FROM ra WHERE ra.run_id = r.run_id), 0) AS anomalies,
       (SELECT count(*) FROM ra WHERE ra.run_id = r.run_id) AS anomaly_pairs,
       (SELECT count(*) FROM mu WHERE mu.run_id = r.run_id) AS missed,
       (SELECT count(*) FROM grp WHERE grp.run_id = r.run_id) AS audited_groups
FROM run_settings r
""")

TRACKED_CARTS_SQL = """
SELECT DISTINCT ON (run_id, tid, item_idx) * FROM cart_snapshots c
WHERE EXISTS (SELECT 1 FROM tx_submitted s WHERE s.run_id = c.run_id AND s.tid = c.tid
              AND s.worker = 'customer' AND s.tx_type = 'CUSTOMER_SESSION')
"""

CART_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (run_id, customer_id, seq) * FROM cart_events),
c AS (
  SELECT *, coalesce(sum(CASE WHEN action IN ('checkout', 'seal') THEN 1 ELSE 0 END)
                       OVER (PARTITION BY run_id, customer_id ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS cart_no
  FROM e)
SELECT run_id, customer_id, CAST(cart_no AS INTEGER) AS cart_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CASE arg_max(action, seq) WHEN 'checkout' THEN 'checkout' WHEN 'seal' THEN 'sealed' ELSE 'open' END AS status,
       count(*) FILTER (WHERE action = 'add') AS adds,
       CAST(coalesce(sum(quantity) FILTER (WHERE action = 'add'), 0) AS BIGINT) AS quantity,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM c GROUP BY run_id, customer_id, cart_no
"""

CURRENT_PRODUCTS_SQL = """
WITH cat AS (SELECT DISTINCT ON (seller_id, product_id) seller_id, product_id, version, price_cents
             FROM catalog_products),
h AS (SELECT DISTINCT ON (run_id, seller_id, seq) * FROM product_history),
l AS (SELECT run_id, seller_id, product_id, arg_max(version, seq) AS v, arg_max(price_cents, seq) AS p,
             max(seq) AS last_seq, count(*) AS updates FROM h GROUP BY run_id, seller_id, product_id)
SELECT r.run_id, c.seller_id, c.product_id,
       CASE WHEN l.last_seq IS NULL THEN c.version ELSE l.v END AS version,
       CASE WHEN l.last_seq IS NULL THEN c.price_cents ELSE l.p END AS price_cents,
       l.last_seq, coalesce(l.updates, 0) AS updates
FROM run_settings r CROSS JOIN cat c
LEFT JOIN l ON l.run_id = r.run_id AND l.seller_id = c.seller_id AND l.product_id = c.product_id
"""

_VIOLATIONS = """
h AS (SELECT DISTINCT ON (run_id, seller_id, seq) * FROM product_history),
v AS (SELECT *, coalesce(lag(version) OVER (PARTITION BY run_id, seller_id, product_id ORDER BY seq), '0')
                  AS prev_version FROM h),
x AS (SELECT *, (tx_type = 'PRICE_UPDATE' AND version <> prev_version)
                OR (tx_type = 'UPDATE_PRODUCT' AND version = prev_version) AS violates FROM v)
"""

VERSION_ORDER_VIOLATIONS_SQL = "WITH " + _VIOLATIONS + """
SELECT run_id, seller_id, seq, product_id, tid, tx_type, version, prev_version FROM x WHERE violates
"""

VERSION_VIOLATION_SUMMARY_SQL = "WITH " + _VIOLATIONS + """,
grid AS (SELECT run_id, unnest(['PRICE_UPDATE', 'UPDATE_PRODUCT']) AS tx_type FROM run_settings)
SELECT g.run_id, g.tx_type, count(x.seq) AS rows, count(x.seq) FILTER (WHERE x.violates) AS violations,
       count(DISTINCT CASE WHEN x.violates THEN x.seller_id || '-' || x.product_id END) AS products
FROM grid g LEFT JOIN x USING (run_id, tx_type) GROUP BY g.run_id, g.tx_type
"""

CART_DIVERGENCES_SQL = """
WITH items AS (SELECT DISTINCT ON (run_id, tid, item_idx) * FROM cart_snapshots),
cat AS (SELECT DISTINCT ON (seller_id, product_id) * FROM catalog_products),
h AS (SELECT DISTINCT ON (run_id, seller_id, seq) * FROM product_history),
l AS (SELECT run_id, seller_id, product_id, arg_max(version, seq) AS v, arg_max(price_cents, seq) AS p
      FROM h GROUP BY run_id, seller_id, product_id),
st AS (SELECT DISTINCT ON (seller_id, product_id) * FROM stock_levels),
x AS (
  SELECT i.*, c.seller_id IS NOT NULL AS in_cat,
         CASE WHEN c.seller_id IS NOT NULL THEN coalesce(l.v, c.version) END AS cur_v,
         CASE WHEN c.seller_id IS NOT NULL THEN CASE WHEN l.v IS NOT NULL THEN l.p ELSE c.price_cents END END AS cur_p,
         st.qty_available
  FROM items i LEFT JOIN cat c ON c.seller_id = i.seller_id AND c.product_id = i.product_id
  LEFT JOIN l ON l.run_id = i.run_id AND l.seller_id = i.seller_id AND l.product_id = i.product_id
  LEFT JOIN st ON st.seller_id = i.seller_id AND st.product_id = i.product_id)
SELECT run_id, tid, item_idx, seller_id, product_id,
       CASE WHEN NOT in_cat OR cur_v <> version THEN 'DELETED'
            WHEN cur_p <> price_cents THEN 'PRICE_DIVERGENCE'
            WHEN qty_available IS NULL OR qty_available < quantity THEN 'OUT_OF_STOCK'
            ELSE 'IN_STOCK' END AS status,
       cur_p AS current_price_cents
FROM x
"""

OVERLAPPING_SESSIONS_SQL = """
WITH s AS (SELECT run_id, worker, tid, min(ts) AS start_ts, arg_min(actor_id, ts) AS actor_id,
                  arg_min(tx_type, ts) AS tx_type FROM tx_submitted GROUP BY run_id, worker, tid),
e AS (
  SELECT s.run_id, s.worker, s.tid, s.actor_id, s.start_ts,
         coalesce((SELECT min(r.ts) FROM tx_replies r WHERE r.run_id = s.run_id AND r.worker = s.worker
                   AND r.tid = s.tid AND r.ts >= s.start_ts), rs.finish_ts) AS end_ts
  FROM s JOIN run_settings rs USING (run_id) WHERE s.tx_type = 'CUSTOMER_SESSION'),
o AS (SELECT *, max(end_ts) OVER (PARTITION BY run_id, actor_id ORDER BY start_ts, tid
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM e)
SELECT o.run_id, o.actor_id, o.tid, o.start_ts,
       (SELECT min(b.tid) FROM e b WHERE b.run_id = o.run_id AND b.actor_id = o.actor_id AND b.end_ts = o.prev_end
          AND (b.start_ts < o.start_ts OR (b.start_ts = o.start_ts AND b.tid < o.tid))) AS blocking_tid
FROM o WHERE o.start_ts < o.prev_end
"""

PRODUCTS_AS_OF_SQL = """
WITH reads AS (SELECT DISTINCT ON (run_id, customer_id, seq) * FROM cart_events WHERE action = 'add'),
t AS (SELECT run_id, tid, min(ts) AS t FROM tx_submitted WHERE worker = 'seller' GROUP BY run_id, tid),
h AS (SELECT DISTINCT ON (h.run_id, h.seller_id, h.seq) h.*, t.t FROM product_history h JOIN t USING (run_id, tid)),
best AS (
  SELECT r.run_id, r.customer_id, r.seq, max(h.seq) AS as_of_seq
  FROM reads r LEFT JOIN h ON h.run_id = r.run_id AND h.seller_id = r.seller_id AND h.product_id = r.product_id
                          AND h.t <= r.ts
  GROUP BY r.run_id, r.customer_id, r.seq),
cat AS (SELECT DISTINCT ON (seller_id, product_id) * FROM catalog_products)
SELECT r.run_id, r.customer_id, r.seq, r.seller_id, r.product_id,
       CASE WHEN b.as_of_seq IS NOT NULL THEN h2.version ELSE c.version END AS version,
       CASE WHEN b.as_of_seq IS NOT NULL THEN h2.price_cents ELSE c.price_cents END AS price_cents,
       b.as_of_seq
FROM reads r JOIN best b USING (run_id, customer_id, seq)
LEFT JOIN h h2 ON h2.run_id = r.run_id AND h2.seller_id = r.seller_id AND h2.seq = b.as_of_seq
LEFT JOIN cat c ON c.seller_id = r.seller_id AND c.product_id = r.product_id
"""

_CHECKOUTS = """
s AS (SELECT run_id, tid, min(ts) AS read_ts FROM tx_submitted
      WHERE worker = 'customer' AND tx_type = 'CUSTOMER_SESSION' GROUP BY run_id, tid),
i AS (SELECT DISTINCT ON (run_id, tid, item_idx) c.*, s.read_ts FROM cart_snapshots c JOIN s USING (run_id, tid))
"""

REPLICATION_LAG_SQL = "WITH " + _CHECKOUTS + """,
e AS (SELECT run_id, tid, min(ts) AS effect FROM tx_replies WHERE worker = 'seller' GROUP BY run_id, tid),
h AS (SELECT DISTINCT ON (run_id, seller_id, seq) h.*, e.effect FROM product_history h LEFT JOIN e USING (run_id, tid)),
cat AS (SELECT DISTINCT seller_id, product_id, version, price_cents, 0 AS seq FROM catalog_products),
own AS (
  SELECT i.run_id, i.tid, i.item_idx, i.seller_id, i.product_id, i.read_ts, coalesce(max(h.seq), max(cat.seq)) AS own
  FROM i LEFT JOIN h ON h.run_id = i.run_id AND h.seller_id = i.seller_id AND h.product_id = i.product_id
                    AND h.version = i.version AND h.price_cents = i.price_cents
  LEFT JOIN cat ON cat.seller_id = i.seller_id AND cat.product_id = i.product_id
               AND cat.version = i.version AND cat.price_cents = i.price_cents
  GROUP BY ALL),
lag AS (
  SELECT o.run_id, o.tid, o.item_idx, CAST(epoch_us(o.read_ts) - epoch_us(min(h.effect)) AS DOUBLE) / 1000 AS ms
  FROM own o LEFT JOIN h ON h.run_id = o.run_id AND h.seller_id = o.seller_id AND h.product_id = o.product_id
                        AND h.seq > o.own AND h.effect < o.read_ts
  WHERE o.own IS NOT NULL GROUP BY o.run_id, o.tid, o.item_idx, o.read_ts)
SELECT run_id, count(*) AS items, count(ms) AS stale, quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.99) AS p99_ms,
       max(ms) AS max_ms
FROM lag GROUP BY run_id
"""

EXPECTED_STOCK_SQL = "WITH RECURSIVE " + _CHECKOUTS + """,
st AS (SELECT DISTINCT ON (seller_id, product_id) * FROM stock_levels),
q AS (SELECT i.run_id, i.seller_id, i.product_id, i.quantity, CAST(coalesce(st.qty_available, 0) AS BIGINT) AS available,
             row_number() OVER (PARTITION BY i.run_id, i.seller_id, i.product_id ORDER BY i.read_ts, i.tid, i.item_idx) AS n
      FROM i LEFT JOIN st ON st.seller_id = i.seller_id AND st.product_id = i.product_id),
served AS (
  SELECT run_id, seller_id, product_id, CAST(0 AS BIGINT) AS n, available, available AS remaining, CAST(0 AS BIGINT) AS refused
  FROM q WHERE n = 1
  UNION ALL
  SELECT q.run_id, q.seller_id, q.product_id, q.n, q.available,
         CASE WHEN q.quantity BETWEEN 1 AND v.remaining THEN v.remaining - q.quantity ELSE v.remaining END,
         CASE WHEN q.quantity BETWEEN 1 AND v.remaining THEN v.refused ELSE v.refused + 1 END
  FROM served v JOIN q ON q.run_id = v.run_id AND q.seller_id = v.seller_id AND q.product_id = v.product_id AND q.n = v.n + 1)
SELECT run_id, seller_id, product_id, available, available - arg_max(remaining, n) AS confirmed,
       arg_max(remaining, n) AS remaining, arg_max(refused, n) AS refused_items
FROM served GROUP BY run_id, seller_id, product_id, available
"""
