"""Per-run report: summary, per-type latency, epochs, aborts and anomalies in one
ordered table, named by each run's label and written partitioned by run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrace.operators import metrics
from shoptrace.schemas import TX_TYPES

SECTIONS = ["summary", "type", "epoch", "epoch_type", "aborts", "anomalies"]
REPORT_COLUMNS = ["run_id", "label", "section", "epoch", "tx_type", "n", "mean_ms", "per_second", "line"]


def _rows(df: DataFrame, section: str, epoch=None, tx_type=None, n="n", mean=None, rate=None) -> DataFrame:
    def col(c, typ):
        if c is None:
            return F.lit(None).cast(typ)
        return F.col(c).cast(typ) if isinstance(c, str) else c.cast(typ)

    return df.select(
        "run_id", F.lit(section).alias("section"), col(epoch, "int").alias("epoch"),
        col(tx_type, "string").alias("tx_type"), col(n, "bigint").alias("n"),
        col(mean, "double").alias("mean_ms"), col(rate, "double").alias("per_second"),
    )


def run_report(lat: DataFrame, runs: DataFrame, aborts: DataFrame | None = None,
               anomalies: DataFrame | None = None) -> DataFrame:
    """Every section of every run as rows, with a printable ``line`` per row.

    ``aborts``: run_id, tx_type, aborts. ``anomalies``: run_id, anomalies. Sections
    that have no input are left out; an anomaly row appears only when a run has any.
    """
    tp = metrics.throughput(lat, runs)
    parts = [
        _rows(tp, "summary", n="completed", rate="per_second"),
        _rows(metrics.latency_by_type(lat, runs), "type", tx_type="tx_type", mean="mean_ms"),
        _rows(metrics.epoch_throughput(lat, runs), "epoch", epoch="epoch", rate="per_second"),
        _rows(metrics.epoch_latency(lat, runs), "epoch_type", epoch="epoch", tx_type="tx_type", mean="mean_ms"),
    ]
    if aborts is not None:
        parts.append(_rows(aborts, "aborts", tx_type="tx_type", n="aborts"))
    if anomalies is not None:
        parts.append(_rows(anomalies.where(F.col("anomalies") > 0), "anomalies", n="anomalies"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    labels = metrics.run_labels(runs)
    out = out.join(labels, "run_id")
    line = F.concat_ws(
        " ", F.col("section"),
        F.when(F.col("epoch").isNotNull(), F.format_string("epoch=%d", F.col("epoch"))),
        F.when(F.col("tx_type").isNotNull(), F.col("tx_type")),
        F.format_string("n=%d", F.col("n")),
        F.when(F.col("mean_ms").isNotNull(), F.format_string("mean_ms=%.3f", F.col("mean_ms"))),
        F.when(F.col("per_second").isNotNull(), F.format_string("per_second=%.3f", F.col("per_second"))),
    )
    return out.withColumn("line", line).select(*REPORT_COLUMNS)


def ordered_report(report: DataFrame) -> DataFrame:
    """Report rows in reading order: run, section, epoch ascending, types in enum order."""
    sec = F.array_position(F.array(*[F.lit(s) for s in SECTIONS]), F.col("section"))
    typ = F.coalesce(F.array_position(F.array(*[F.lit(t) for t in TX_TYPES]), F.col("tx_type")), F.lit(0))
    return report.orderBy("run_id", sec, F.coalesce("epoch", F.lit(0)), typ)


def write_report(report: DataFrame, out_dir: str) -> str:
    """Write the report as Parquet partitioned by run_id, one folder per run."""
    report.write.mode("overwrite").partitionBy("run_id").parquet(out_dir)
    return out_dir
