"""Readers for the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seedsight.operators.schema_checks import require_columns
from seedsight.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema.

    Parquet files are read by column name, so the scan only touches the
    columns a plan needs and filters reach the row-group statistics.  A
    column that the files lack is an error.
    """
    schema, path = RAW_SCHEMAS[name], table_path(root, name)
    # a declared schema turns a column that the files lack into nulls
    require_columns(spark.read.parquet(path), schema.names, name)
    return spark.read.schema(schema).parquet(path)


class RawTables:
    """Lazy access to the raw tables under one folder, each read once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self[name]


def register_tables(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> list[str]:
    """Create or replace a temporary view per table, so SQL can name them."""
    for name, path in paths.items():
        spark.read.format(fmt).load(path).createOrReplaceTempView(name)
    return sorted(paths)


def mapping_table(spark: SparkSession, pairs: dict[str, str]) -> DataFrame:
    """A name dictionary as the two-column provenance table
    (``results_name``, ``stats_name``), one row per pair."""
    return spark.createDataFrame(sorted(pairs.items()), "results_name string, stats_name string")
