"""Reading the text tables and keeping intermediate results."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from seedsight.session import scratch_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared checkpoint
    folder and read back: lost executors then cost no earlier work."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(re.sub(r"\D", "", spark.conf.get("spark.sql.shuffle.partitions", "200")))
