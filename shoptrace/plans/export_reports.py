"""Reports on exports of the base tables to a receiving service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrace.operators import export
from shoptrace.sources.tables import Tables


def reconcile_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted envelopes of each logged load and kind against the receiver's counters."""
    t = Tables(spark, tables_dir)
    return export.reconcile_export(t.export_receipts, t.receiver_counters)


# Reference SQL (DuckDB) stating what the report returns.

RECONCILE_EXPORT_SQL = """
WITH e AS (SELECT load_id, kind, envelope_id, bool_or(coalesce(status BETWEEN 200 AND 299, false)) AS ok
           FROM export_receipts GROUP BY ALL),
s AS (SELECT load_id, kind, count(*) AS sent, count(*) FILTER (WHERE ok) AS accepted FROM e GROUP BY ALL),
c AS (SELECT load_id, kind, max(records) - min(records) AS growth FROM receiver_counters GROUP BY ALL)
SELECT load_id, kind, coalesce(sent, 0) AS sent, coalesce(accepted, 0) AS accepted,
       coalesce(sent, 0) - coalesce(accepted, 0) AS dead, growth, growth - coalesce(accepted, 0) AS difference,
       coalesce(growth = coalesce(accepted, 0), false) AS reconciled
FROM s FULL JOIN c USING (load_id, kind)
"""
