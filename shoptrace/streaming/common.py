"""Shared plumbing for the streaming jobs: typed file-stream sources and runs that
process everything available, checkpointing offsets and state."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrace.schemas import SCHEMAS
from shoptrace.session import move_path, path_exists


def stream_table(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """Stream the Parquet files of one shop table from a folder.

    ``file_glob`` selects the table's files when the folder holds several tables
    (for example ``"mark_feed*.parquet"``). Offsets are tracked per file by the
    query's checkpoint, so a restart resumes after the last committed file.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a streaming job has written so far; empty if it has written nothing yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_once(df: DataFrame, path: str, rest: Callable[[DataFrame], DataFrame | None] | None = None) -> None:
    """Writes ``df`` to a folder that appears when it is complete; one that is there stays.
    ``rest`` gets the written rows and returns those to add, if any."""
    if not path_exists(df.sparkSession, path):
        unfinished = f"{path.rsplit('/', 2)[0]}/_unfinished/{uuid.uuid4().hex}"
        df.write.parquet(unfinished)
        more = rest(df.sparkSession.read.schema(df.schema).parquet(unfinished)) if rest else None
        if more is not None:
            more.write.mode("append").parquet(unfinished)
        move_path(df.sparkSession, unfinished, path)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` and surface errors."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def start_available(writer, path: str | None = None) -> StreamingQuery:
    w = writer.trigger(availableNow=True)
    return w.start(path) if path is not None else w.start()
