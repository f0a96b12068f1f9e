"""Streaming file sources."""

from __future__ import annotations

import glob as _glob

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def as_glob(path: str) -> str:
    """A glob naming the same file.  A file stream source treats a plain path
    as the base folder of a partitioned table, which a single file cannot be;
    a glob is listed as it is."""
    if _glob.has_magic(path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names an existing folder, in any store that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return found.exists(where) and found.getFileStatus(where).isDirectory()


def stream_files(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """New files under ``path`` as a stream, read with a declared schema.  A
    folder may be partitioned: columns in its folders' names are restored."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path if is_folder(spark, path) else as_glob(path))
