"""Merging statistics snapshots as they land.

Each landed batch of snapshots is merged into the clean table keyed by
``TeamSeason``: a new key is inserted, a present key is replaced only by a
later ``DataThrough``.  The merge is associative and commutative, so the
result does not depend on the order or grouping of the batches.

Every merge writes a complete new version of the table under
``version=<n>`` and readers take the newest finished version, so the table
stays valid while a batch is being merged and after any failure.  A table
format with an in-place MERGE would rewrite only the touched files; plain
Parquet folders are what every Spark installation has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seedsight.functions.keys import team_season_key
from seedsight.operators.dedup import latest_per_key
from seedsight.operators.schema_checks import drop_columns, require_columns
from seedsight.plans import clean
from seedsight.schemas import RAW_SCHEMAS
from seedsight.session import scratch_dir
from seedsight.sources.tables import table_path
from seedsight.streaming.sources import stream_files

# Columns each merged table keeps: the clean table's, plus DataThrough.
MERGED_COLUMNS = {
    "ratings": ["TeamSeason", "DataThrough"] + clean.RATINGS_COLUMNS[1:],
    "four_factors": ["TeamSeason", "DataThrough"] + clean.FOUR_FACTORS_COLUMNS[1:],
    "height": ["TeamSeason", "DataThrough"] + clean.HEIGHT_COLUMNS[1:],
}
DROPPED = {
    "ratings": [c for c in clean.RATINGS_DROPPED if c != "DataThrough"],
    "four_factors": [c for c in clean.FOUR_FACTORS_DROPPED if c != "DataThrough"],
    "height": [c for c in clean.HEIGHT_DROPPED if c != "DataThrough"],
}


def snapshot_rows(batch: DataFrame, table: str) -> DataFrame:
    """A landed batch in the merged table's shape."""
    require_columns(batch, ["TeamName", "Season", "DataThrough"] + DROPPED[table], table)
    return (drop_columns(batch, DROPPED[table], table)
            .withColumn("TeamSeason", team_season_key("TeamName"))
            .select(*MERGED_COLUMNS[table]))


def merge_snapshots(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Keep, per TeamSeason, the row with the latest DataThrough."""
    both = incoming if current is None else current.unionByName(incoming)
    return latest_per_key(both, ["TeamSeason"], "DataThrough")


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_merged(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest finished version (older than ``before`` when given)."""
    versions = [v for v in _versions(spark, table_dir) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{table_dir}/version={versions[-1]}")


def upsert_stream(stream: DataFrame, table: str, table_dir: str, checkpoint_dir: str):
    """Merge every micro-batch of landed snapshots into ``table_dir``.  A
    replayed batch re-merges onto the version before it, so it writes the
    same version again."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = read_merged(spark, table_dir, before=batch_id)
        merged = merge_snapshots(current, snapshot_rows(batch, table))
        merged.write.mode("overwrite").parquet(f"{table_dir}/version={batch_id}")

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def upsert_tables(spark: SparkSession, sources: dict[str, str], out_dir: str,
                  max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Run the merge for each statistics table from its landing path."""
    out = {}
    for table, path in sources.items():
        require_columns(spark.read.parquet(path), RAW_SCHEMAS[table].names, table)
        stream = stream_files(spark, path, RAW_SCHEMAS[table], max_files_per_trigger)
        target = f"{out_dir.rstrip('/')}/{table}"
        upsert_stream(stream, table, target, f"{out_dir.rstrip('/')}/_checkpoints/{table}").awaitTermination()
        out[table] = read_merged(spark, target)
    return out


def upsert_stat_snapshots_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge ratings, four_factors and height; return the merged ratings."""
    out = out_dir or scratch_dir(spark, "snapshots")
    merged = upsert_tables(spark, {t: table_path(raw_dir, t) for t in ("ratings", "four_factors", "height")}, out)
    if merged["ratings"] is None:
        fields = {f.name: f.dataType.simpleString() for f in RAW_SCHEMAS["ratings"].fields}
        fields["TeamSeason"] = "string"
        return spark.createDataFrame([], ", ".join(f"{c} {fields[c]}" for c in MERGED_COLUMNS["ratings"]))
    return merged["ratings"]


LATEST_RATINGS_SQL = """
SELECT TeamName || '_' || CAST(Season AS VARCHAR) AS TeamSeason, DataThrough, """ + ", ".join(
    clean.RATINGS_COLUMNS[1:]) + """
FROM (SELECT *, row_number() OVER (PARTITION BY TeamName, Season ORDER BY DataThrough DESC) AS rn FROM ratings)
WHERE rn = 1"""
