"""A proposed name mapping between the results source and the statistics source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.functions.seeds import is_valid_seed_code, seed_number
from seedsight.operators.name_matching import STEM, candidates, one_to_one
from seedsight.session import cut_lineage
from seedsight.sources.tables import RawTables

#: names less alike than this are never proposed
PLAUSIBLE = 0.6
#: names at least this alike differ by no more than short forms, accents and punctuation
SURE = 0.9
#: how far seeds that agree or differ move the score
EVIDENCE = 0.3


def seed_agreement(pairs: DataFrame, team_names: DataFrame, seeds: DataFrame, ratings: DataFrame) -> DataFrame:
    """``pairs`` (left, right) with ``agreement``: the share of seasons in which both
    sources give the pair's teams the same seed, near a half if few tell."""
    stated = (seeds.where(is_valid_seed_code("Seed")).select("TeamID", "Season", seed_number("Seed").alias("seed"))
              .join(team_names.select("TeamID", F.col("TeamName").alias("left")), "TeamID").groupBy("left", "Season").agg(F.min("seed").alias("seed")))
    listed = ratings.groupBy(F.col("TeamName").alias("right"), "Season").agg(F.max("Seed").alias("listed"))
    seasons = pairs.join(stated, "left").join(listed, ["right", "Season"])
    equal = F.count_if(F.col("seed").eqNullSafe(F.col("listed")))
    found = seasons.groupBy("left", "right").agg(((equal + 1) / (F.count("*") + 2)).alias("agreement"))
    return pairs.join(found, ["left", "right"], "left").withColumn("agreement", F.coalesce("agreement", F.lit(0.5)))


def suggest_name_mapping(team_names: DataFrame, seeds: DataFrame, ratings: DataFrame) -> DataFrame:
    """The statistics source's name for each results name that it does not have as it stands.

    Names of either source that the other has, too, are settled and proposed
    for nothing else.  Names that share their rarest word and are surely alike
    are paired first, the others by the beginnings of their two rarest words.
    A name without a plausible counterpart gets no row."""
    results = team_names.select(F.col("TeamName").alias("left")).distinct()
    stats = ratings.select(F.col("TeamName").alias("right")).distinct()
    same = F.col("left") == F.col("right")
    open_names, free = cut_lineage(results.join(stats, same, "left_anti")), cut_lineage(stats.join(results, same, "left_anti"))
    score = F.col("likeness") * (1 - EVIDENCE + EVIDENCE * F.col("agreement"))

    def paired(least: float, rarest: int, letters: int | None) -> DataFrame:
        pairs = cut_lineage(candidates(open_names, free, rarest, letters).where(F.col("likeness") >= least))
        judged = seed_agreement(pairs, team_names, seeds, ratings)
        return one_to_one(judged.select("left", "right", score.alias("score")))

    sure = cut_lineage(paired(SURE, 1, None))
    open_names, free = open_names.join(sure, "left", "left_anti"), free.join(sure, "right", "left_anti")
    return sure.union(paired(PLAUSIBLE, 2, STEM)).select(
        F.col("left").alias("results_name"), F.col("right").alias("stats_name"), "score")


def suggest_name_mapping_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return suggest_name_mapping(raw.team_names, raw.tourney_seeds, raw.ratings)
