"""Session settings and small planning helpers shared by all jobs."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC timestamps and adaptive execution (runtime
# re-planning, partition coalescing and skew-join splitting). Whole texts travel to Python
# in Arrow batches, so a batch holds fewer rows than Spark's default of 10,000. Log rows take
# about 50 times their shuffled size in an aggregate and a sort, so a task after a shuffle gets
# 16 MB where Spark's default is 64 MB. Shuffled rows are only ever merged up to that size, so
# they are dealt to many partitions first. A task that deals rows to so many holds all of them in
# memory, so it reads 16 MB of a table where Spark's default is 128 MB.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "600",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}

# Dimension tables at most this many rows are broadcast; larger ones take a shuffle join.
BROADCAST_ROW_LIMIT = 100_000


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Set the runtime options the jobs assume (all are SQL options, settable at any time)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    Used for dimension tables such as run settings. Above the bound the frame is
    returned unchanged, so the planner falls back to a shuffle join (and adaptive
    execution may still convert it when the runtime size allows).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; also registers it for
    ``DataFrame.checkpoint`` when the context has no checkpoint folder yet."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (survives executor loss)."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for job outputs and stream checkpoints under ``spark.checkpoint.dir``.

    The checkpoint directory is the cluster's shared folder; a new unique child is
    returned for every call so runs never overwrite each other.
    """
    base = checkpoint_base(spark)
    return f"{base.rstrip('/')}/shoptrace/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system that the path belongs to."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found))


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Renames a file or folder within one file system, creating the target's parent."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    files = old.getFileSystem(conf)
    files.mkdirs(new.getParent())
    if not files.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def ship_package(spark: SparkSession) -> str | None:
    """Zip this package on the driver and add it to the executors' Python
    path, so pandas-backed operators run wherever the driver was started. Once per
    Spark context; returns the archive path (None when already shipped)."""
    sc = spark.sparkContext
    if sc.getLocalProperty("shoptrace.shipped") == "1" or getattr(sc, "_shoptrace_shipped", False):
        return None
    here = os.path.dirname(os.path.abspath(__file__))
    local = tempfile.mkdtemp(prefix="shoptrace-pyfiles-")
    archive = shutil.make_archive(os.path.join(local, "shoptrace"), "zip", os.path.dirname(here), "shoptrace")
    sc.addPyFile(archive)
    sc._shoptrace_shipped = True
    return archive
