"""How far the archetypes can be trusted, and how they live on in a new fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedsight.functions.numeric import normal_tails
from seedsight.operators import kmeans
from seedsight.operators.matching import cheapest_pairs
from seedsight.plans.archetypes import (FIXED_START_STEPS, K, ZCOLS, Clustering, _prepare, cluster_outcomes,
                                        fit_fixed_start)
from seedsight.plans.matchups import underdogs_from
from seedsight.sources.tables import RawTables


def cluster_count_sweep(frame: DataFrame, least: int = 2, most: int = 10) -> DataFrame:
    """Cost and silhouette of the fixed-start clustering with ``least`` to
    ``most`` clusters, all fitted in the same passes.  There is no row for more
    clusters than games."""
    points = _prepare(frame)[1]
    first = kmeans.first_rows_start(points, ZCOLS, "GameID", most)
    counts = range(least, min(most, len(first)) + 1)
    rows = []
    if counts:
        nowhere = [float("inf")] * len(ZCOLS)  # centres that no point is near fill the shorter runs
        runs = kmeans.lloyd(points, ZCOLS, [first[:k] + [nowhere] * (counts[-1] - k) for k in counts], FIXED_START_STEPS)
        rows = [(k, *found) for k, found in zip(counts, kmeans.quality(points, ZCOLS, runs))]
    return frame.sparkSession.createDataFrame(rows, "k long, n_clusters long, cost double, silhouette double")


def archetype_vs_chance(c: Clustering) -> DataFrame:
    """Each cluster's upsets against those it would have if, within every pairing
    of seeds, upsets fell on games at random.

    ``expected`` and ``std`` are exact; ``p_value`` is the chance of a result
    at least as far off, by the normal distribution."""
    games = c.assignment.join(c.frame.select("GameID", "Fav_Seed", "Dog_Seed", "Upset"), "GameID")
    pairing = Window.partitionBy("Fav_Seed", "Dog_Seed")  # one row a cluster
    cells = games.groupBy("Cluster", "Fav_Seed", "Dog_Seed").agg(
        F.count("*").alias("n"), F.count_if(F.col("Upset") == 1).alias("upsets")).select(
        "Cluster", "n", "upsets", F.sum("n").over(pairing).alias("all_games"), F.sum("upsets").over(pairing).alias("all_upsets"))
    n, games, upsets = (F.col(c).cast("double") for c in ("n", "all_games", "all_upsets"))
    variance = F.when(games > 1, n * upsets * (games - upsets) * (games - n) / (games * games * (games - 1))).otherwise(0.0)
    z = F.try_divide(F.col("n_upsets") - F.col("expected"), F.col("std"))
    return (cells.groupBy("Cluster").agg(F.sum("n").alias("n_games"), F.sum("upsets").alias("n_upsets"),
                                         F.sum(n * upsets / games).alias("expected"), F.sqrt(F.sum(variance)).alias("std"))
            .withColumn("z", z).withColumn("p_value", normal_tails(F.col("z"))))


def _profiles(c: Clustering) -> dict[int, np.ndarray]:
    """The mean features of each cluster with games, in the features' own units."""
    means = c.run.means if c.run is not None else c.centres
    sizes = c.run.sizes if c.run is not None else [1] * len(means)
    plain = np.array([m or 0.0 for m in c.scaling.means]), np.array(c.scaling.scales)
    return {i: np.array(m) * plain[1] + plain[0] for i, (m, n) in enumerate(zip(means, sizes)) if n}


def carried_names(old: Clustering, new: Clustering, names: DataFrame) -> DataFrame:
    """Each cluster of ``new`` with its outcomes and the name of its closest partner in ``old``.

    Clusters are paired one to one so that the squared distances between their
    profiles add up to the least.  ``names`` (Cluster, name) names old ones; a
    cluster without partner, or whose partner has no name, gets null."""
    before, after = _profiles(old), _profiles(new)
    scale = np.array(new.scaling.scales)
    apart = lambda a, b: float((((before[a] - after[b]) / scale) ** 2).sum())
    ids_before, ids_after = sorted(before), sorted(after)
    pairs = []
    if before and after:
        costs = np.array([[apart(a, b) for b in ids_after] for a in ids_before])
        pairs = [(ids_after[j], ids_before[i], costs[i, j] ** 0.5) for i, j in cheapest_pairs(costs)]
    partners = new.frame.sparkSession.createDataFrame([(b, a, float(d)) for b, a, d in pairs], "Cluster long, old_cluster long, distance double")
    named = names.groupBy(F.col("Cluster").alias("old_cluster")).agg(F.min("name").alias("name"))
    return (cluster_outcomes(new).join(partners, "Cluster", "left").join(named, "old_cluster", "left")
            .select("Cluster", "old_cluster", "name", "distance", "n_games", "n_upsets", "upset_rate_pct"))


def refit_named_archetypes(frame: DataFrame, names: DataFrame, season: int = 2024, k: int = K) -> DataFrame:
    """Archetypes fitted again with ``season`` and later ones, named as in the fit before."""
    return carried_names(fit_fixed_start(frame.where(F.col("Season") < season), k), fit_fixed_start(frame, k), names)


def cluster_count_sweep_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cluster_count_sweep(underdogs_from(RawTables(spark, raw_dir)))


def archetype_vs_chance_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return archetype_vs_chance(fit_fixed_start(underdogs_from(RawTables(spark, raw_dir))))
