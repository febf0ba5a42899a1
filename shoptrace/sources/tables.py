"""Typed scans of the shop tables stored as Parquet, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrace.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Full typed scan of one table. Known tables are read with their declared schema,
    so column pruning and filter pushdown reach the Parquet reader."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).tx_submitted`` scans on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.dir, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.__getattr__(name)
