"""Streams and merges over arrival-ordered files cut from the raw tables."""

import os
import random
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from seedsight.schemas import RATINGS, TOURNEY_RESULTS
from seedsight.streaming import results, snapshots
from seedsight.streaming.sources import stream_files
from tests.oracle import assert_same, run_sql


def _arrival_files(src: str, n_files: int) -> tuple[str, list[str]]:
    """Split the results table into files of consecutive arrival times."""
    table = pq.read_table(src).sort_by("LoadedAt")
    folder = tempfile.mkdtemp(prefix="arrivals-")
    size = (table.num_rows + n_files - 1) // n_files
    paths = []
    for i in range(n_files):
        part = table.slice(i * size, size)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return folder, paths


def _stage(paths: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="landing-")
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    return folder


def test_ingest_is_batch_independent_and_survives_restart(spark, odd):
    _, paths = _arrival_files(os.path.join(odd, "tourney_results.parquet"), 5)
    out = tempfile.mkdtemp(prefix="ingest-")
    landing = _stage(paths[:2])
    q = results.ingest_results(stream_files(spark, landing, TOURNEY_RESULTS, 1), f"{out}/games", f"{out}/ck")
    q.awaitTermination()
    for p in paths[2:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    q = results.ingest_results(stream_files(spark, landing, TOURNEY_RESULTS, 1), f"{out}/games", f"{out}/ck")
    q.awaitTermination()
    games = results.read_game_table(spark, f"{out}/games")
    assert_same(games, results.FIRST_DELIVERIES_SQL, odd)


def test_tallies_match_batch_counts_across_restart(spark, odd):
    _, paths = _arrival_files(os.path.join(odd, "tourney_results.parquet"), 4)
    seeds = spark.read.parquet(os.path.join(odd, "tourney_seeds.parquet"))
    for build, sql, schema in (
        (lambda s: results.season_format_tally(s), None,
         "CompID bigint, Season bigint, n_games bigint"),
        (lambda s: results.upset_tally(s, seeds), results.UPSET_TALLY_SQL,
         "CompID bigint, Season bigint, n_games bigint, n_seeded bigint, n_upsets bigint"),
    ):
        out = tempfile.mkdtemp(prefix="tally-")
        landing = _stage(paths[:1])
        results.write_tally(build(stream_files(spark, landing, TOURNEY_RESULTS, 1)), f"{out}/t", f"{out}/ck").awaitTermination()
        for p in paths[1:]:
            os.link(p, os.path.join(landing, os.path.basename(p)))
        results.write_tally(build(stream_files(spark, landing, TOURNEY_RESULTS, 1)), f"{out}/t", f"{out}/ck").awaitTermination()
        tally = results.read_latest_tally(spark, f"{out}/t", schema)
        if sql is None:
            tally = tally.withColumn("known_format", F.col("n_games").isin(63, 64, 66, 67))
            sql = results.STREAM_SEASON_FORMATS_SQL
        assert_same(tally.select(*[c for c in tally.columns]), sql, odd)


def test_snapshot_merge_in_any_order(spark, sf0001):
    table = pq.read_table(os.path.join(sf0001, "ratings.parquet"))
    dates = sorted(set(table.column("DataThrough").to_pylist()))
    random.Random(7).shuffle(dates)
    folder = tempfile.mkdtemp(prefix="snapshots-")
    for i, d in enumerate(dates):
        part = table.filter(pc.equal(table.column("DataThrough"), d))
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    out = tempfile.mkdtemp(prefix="merged-")
    q = snapshots.upsert_stream(stream_files(spark, folder, RATINGS, 8), "ratings", f"{out}/ratings", f"{out}/ck")
    q.awaitTermination()
    merged = snapshots.read_merged(spark, f"{out}/ratings")
    assert_same(merged, snapshots.LATEST_RATINGS_SQL, sf0001)


def test_results_stream_job_on_raw_folder(spark, sf0001):
    _, rows = run_sql("SELECT count(DISTINCT SourceOrder) FROM tourney_results", sf0001)
    assert results.results_stream_ingest_job(spark, sf0001).count() == rows[0][0]
