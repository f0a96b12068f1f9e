"""Game records as a stream.

* ``ingest_results``: a deduplicated game table that grows as records are
  delivered.  Each micro-batch keeps the earliest delivery of each game,
  drops games the table already holds, and appends the rest to a folder
  named after the batch id, so a replayed batch rewrites exactly its own
  output.  The stream's checkpoint records which input is done.
* ``season_format_tally`` and ``upset_tally``: running counts per
  tournament, kept in the stream's state store; a re-delivered game counts
  once because deduplication state is part of the checkpoint.

Records are accepted however late they arrive, so no watermark bounds the
deduplication state: it grows with the number of games.  For large streams
use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.functions.seeds import is_valid_seed_code, seed_number
from seedsight.operators.dedup import earliest_per_key
from seedsight.operators.sequencing import KNOWN_FORMATS
from seedsight.plans.clean import SEED_CODE_RE2
from seedsight.schemas import TOURNEY_RESULTS
from seedsight.session import cut_lineage, scratch_dir
from seedsight.sources.tables import RawTables, table_path
from seedsight.streaming.sources import stream_files

RESULT_COLUMNS = [f.name for f in TOURNEY_RESULTS.fields]


def ingest_results(stream: DataFrame, table_dir: str, checkpoint_dir: str, trigger_once: bool = True):
    """Start the ingest of ``stream`` into the game table at ``table_dir``.

    The table is stored as ``batch_id=<n>/Season=<y>/`` so readers prune
    by season.  Each batch is checked against the stored game keys alone
    (one long column of the columnar files), since nothing promises that a
    re-delivery repeats every attribute of the first delivery."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        first = earliest_per_key(batch, ["SourceOrder"], "LoadedAt")
        try:
            stored = (spark.read.parquet(table_dir).where(F.col("batch_id") < batch_id)
                      .select(F.col("SourceOrder").alias("_known")))
            first = first.join(stored, F.col("SourceOrder") == F.col("_known"), "left_anti")
        except Exception as exc:  # no batch has been written yet
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        (first.select(*RESULT_COLUMNS).write.mode("overwrite").partitionBy("Season")
         .parquet(f"{table_dir}/batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def read_game_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested games; empty when no batch has been written."""
    try:
        return spark.read.schema(TOURNEY_RESULTS).parquet(table_dir).select(*RESULT_COLUMNS)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], TOURNEY_RESULTS)
        raise


def season_format_tally(stream: DataFrame) -> DataFrame:
    """Running game count per tournament, each game counted once."""
    return (stream.dropDuplicates(["SourceOrder"])
            .groupBy("CompID", "Season").agg(F.count(F.lit(1)).alias("n_games")))


def upset_tally(stream: DataFrame, seeds: DataFrame) -> DataFrame:
    """Running games, seeded games and upsets per tournament; seeds are a
    static lookup by (Season, TeamID), materialised once in the checkpoint
    folder so that micro-batches read it instead of re-aggregating the seed
    table every trigger."""
    lookup = cut_lineage(seeds.where(is_valid_seed_code("Seed"))
                         .groupBy("Season", "TeamID").agg(F.min(seed_number("Seed")).alias("Seed")))
    games = stream.dropDuplicates(["SourceOrder"]).select("SourceOrder", "Season", "CompID", "WTeamID", "LTeamID")
    for side in ("W", "L"):
        games = games.join(lookup.select("Season", F.col("TeamID").alias(f"{side}TeamID"),
                                         F.col("Seed").alias(f"{side}Seed")), ["Season", f"{side}TeamID"], "left")
    seeded = F.col("WSeed").isNotNull() & F.col("LSeed").isNotNull()
    upset = seeded & (F.col("WSeed") > F.col("LSeed")) & ((F.col("WSeed") - F.col("LSeed")) > 1)
    return (games.groupBy("CompID", "Season")
            .agg(F.count(F.lit(1)).alias("n_games"), F.count_if(seeded).alias("n_seeded"),
                 F.count_if(upset).alias("n_upsets")))


def write_tally(tally: DataFrame, table_dir: str, checkpoint_dir: str, trigger_once: bool = True):
    """Keep the latest complete tally at ``table_dir``: each micro-batch
    writes the whole result under its batch id; readers take the newest."""
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    writer = (tally.writeStream.outputMode("complete").foreachBatch(store)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def read_latest_tally(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    try:
        stored = spark.read.parquet(table_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    latest = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == latest).drop("batch_id")


# ---------------------------------------------------------------- jobs over a raw folder

def results_stream_ingest_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark, "results_stream")
    stream = stream_files(spark, table_path(raw_dir, "tourney_results"), TOURNEY_RESULTS, max_files_per_trigger)
    ingest_results(stream, f"{out}/games", f"{out}/_checkpoint").awaitTermination()
    return read_game_table(spark, f"{out}/games")


def stream_season_formats_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark, "season_formats_stream")
    stream = stream_files(spark, table_path(raw_dir, "tourney_results"), TOURNEY_RESULTS, max_files_per_trigger)
    write_tally(season_format_tally(stream), f"{out}/tally", f"{out}/_checkpoint").awaitTermination()
    tally = read_latest_tally(spark, f"{out}/tally", "CompID bigint, Season bigint, n_games bigint")
    return tally.withColumn("known_format", F.col("n_games").isin(*KNOWN_FORMATS)) \
        .select("CompID", "Season", "n_games", "known_format")


def stream_upset_tally_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark, "upset_tally_stream")
    stream = stream_files(spark, table_path(raw_dir, "tourney_results"), TOURNEY_RESULTS, max_files_per_trigger)
    seeds = RawTables(spark, raw_dir).tourney_seeds
    write_tally(upset_tally(stream, seeds), f"{out}/tally", f"{out}/_checkpoint").awaitTermination()
    return read_latest_tally(spark, f"{out}/tally",
                             "CompID bigint, Season bigint, n_games bigint, n_seeded bigint, n_upsets bigint") \
        .select("CompID", "Season", "n_games", "n_seeded", "n_upsets")


# ---------------------------------------------------------------- SQL statements

FIRST_DELIVERIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY SourceOrder ORDER BY LoadedAt) AS rn FROM tourney_results)
WHERE rn = 1"""

STREAM_SEASON_FORMATS_SQL = """
SELECT CompID, Season, count(DISTINCT SourceOrder) AS n_games,
       count(DISTINCT SourceOrder) IN (63, 64, 66, 67) AS known_format
FROM tourney_results
GROUP BY CompID, Season"""

UPSET_TALLY_SQL = f"""
WITH g AS (
  SELECT * FROM (SELECT SourceOrder, Season, CompID, WTeamID, LTeamID,
                        row_number() OVER (PARTITION BY SourceOrder ORDER BY LoadedAt) AS rn
                 FROM tourney_results) WHERE rn = 1),
s AS (
  SELECT Season, TeamID, min(CAST(substr(Seed, 2, 2) AS BIGINT)) AS Seed FROM tourney_seeds
  WHERE regexp_full_match(Seed, '{SEED_CODE_RE2}') GROUP BY Season, TeamID)
SELECT g.CompID, g.Season, count(*) AS n_games,
       CAST(count_if(w.Seed IS NOT NULL AND l.Seed IS NOT NULL) AS BIGINT) AS n_seeded,
       CAST(count_if(w.Seed IS NOT NULL AND l.Seed IS NOT NULL AND w.Seed > l.Seed AND w.Seed - l.Seed > 1) AS BIGINT)
         AS n_upsets
FROM g LEFT JOIN s w ON w.Season = g.Season AND w.TeamID = g.WTeamID
       LEFT JOIN s l ON l.Season = g.Season AND l.TeamID = g.LTeamID
GROUP BY g.CompID, g.Season"""
