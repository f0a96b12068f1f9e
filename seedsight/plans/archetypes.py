"""Archetypes: underdog games clustered on sixteen standardised features,
with the reports that describe each cluster.

The clustering rows are the reframed games in which an upset is possible
and no feature is missing.  ``kmeans_fixed_start`` is the reproducible fit
(the five lowest game ids start the five clusters); ``archetype_clusters``
keeps the best of ten seeded random starts.  Every report joins the
cluster assignment back to the games on ``GameID``.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedsight.features import CLUSTER_FEATURES
from seedsight.functions.labels import direction, feature_label, importance_tier, is_strength, polarity_label
from seedsight.functions.numeric import ratio, round_half_even
from seedsight.operators import kmeans
from seedsight.operators.outcomes import eligible
from seedsight.plans.matchups import UNDERDOG_CTES, underdogs_from
from seedsight.plans.sql import with_ctes
from seedsight.session import cut_lineage
from seedsight.sources.tables import RawTables

log = logging.getLogger("seedsight")

K = 5
RESTARTS = 10
SEED = 42
#: steps of the reproducible fit, converged or not
FIXED_START_STEPS = 300
ZCOLS = [kmeans.z_name(f) for f in CLUSTER_FEATURES]
POSITION = {f: i + 1 for i, f in enumerate(CLUSTER_FEATURES)}


def clustering_rows(frame: DataFrame, features: list[str] = CLUSTER_FEATURES) -> DataFrame:
    """Reframed games where an upset is possible and no feature is missing."""
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return frame.where(eligible(F.col("SeedDiff")) & complete)


@dataclass
class Clustering:
    """A fitted clustering: the reframed games, their standardised points,
    the scaling and the centres of the final assignment."""
    frame: DataFrame
    scaling: kmeans.Scaling
    points: DataFrame
    centres: list[list[float]]
    run: kmeans.LloydRun | None
    renumber: dict[int, int] | None = None

    _assigned: DataFrame | None = None

    @property
    def assigned_points(self) -> DataFrame:
        """GameID, Cluster and the standardised features of every clustering
        row, checkpointed the first time it is needed so that every report
        reads the same assignment without recomputing it."""
        if self._assigned is None:
            keep = ["GameID", *ZCOLS]
            if not self.centres:
                out = self.points.select("GameID", F.lit(None).cast("bigint").alias("Cluster"), *ZCOLS).limit(0)
            else:
                out = kmeans.assign(self.points, ZCOLS, self.centres, keep)
                if self.renumber:
                    mapping = F.create_map(*[x for a, b in self.renumber.items() for x in (F.lit(a), F.lit(b))])
                    out = out.withColumn("Cluster", mapping[F.col("Cluster")].cast("bigint"))
            self._assigned = cut_lineage(out.select("GameID", "Cluster", *ZCOLS))
        return self._assigned

    @property
    def assignment(self) -> DataFrame:
        """(GameID, Cluster) for every clustering row."""
        return self.assigned_points.select("GameID", "Cluster")


def _prepare(frame: DataFrame) -> tuple[kmeans.Scaling, DataFrame]:
    """Checkpoint the clustering rows once (every k-means step scans them),
    fit the scaling on the checkpoint and standardise on top of it."""
    rows = kmeans.materialize_points(clustering_rows(frame).select("GameID", *CLUSTER_FEATURES))
    scaling = kmeans.fit_scaling(rows, CLUSTER_FEATURES)
    return scaling, kmeans.standardize(rows, scaling, ["GameID"])


def fit_fixed_start(frame: DataFrame, k: int = K, max_steps: int = FIXED_START_STEPS) -> Clustering:
    """k-means from the points of the k lowest game ids; with fewer rows,
    each row starts (and holds) its own cluster."""
    scaling, points = _prepare(frame)
    start = kmeans.first_rows_start(points, ZCOLS, "GameID", k)
    if not start:
        return Clustering(frame, scaling, points, [], None)
    if len(start) < k:  # equal rows, too, stay apart
        place = F.row_number().over(Window.orderBy("GameID")) - 1
        own = points.select("GameID", place.cast("bigint").alias("Cluster"), *ZCOLS)
        return Clustering(frame, scaling, points, start, None, _assigned=cut_lineage(own))
    run = kmeans.lloyd(points, ZCOLS, [start], max_steps)[0]
    if not run.converged:
        log.warning("k-means stopped after %d steps without converging", run.steps)
    return Clustering(frame, scaling, points, run.centres, run)


def fit_restarts(frame: DataFrame, k: int = K, runs: int = RESTARTS, seed: int = SEED) -> Clustering:
    """k-means from ``runs`` seeded k-means++ starts, all iterated in the
    same passes until no assignment changes; keeps the lowest-cost run among those without an empty
    cluster.  Clusters are renumbered by decreasing size, ties by smallest
    GameID."""
    scaling, points = _prepare(frame)
    starts = kmeans.kmeans_pp_starts(points, ZCOLS, k, runs, seed)
    starts = [s for s in starts if s]
    if not starts:
        return Clustering(frame, scaling, points, [], None)
    fitted = kmeans.lloyd(points, ZCOLS, starts)
    full = [r for r in fitted if r.sizes and all(n > 0 for n in r.sizes)]
    best = min(full or fitted, key=lambda r: r.cost if r.cost is not None else float("inf"))
    if not full:
        log.warning("every start left a cluster empty; keeping the lowest-cost start")
    first_ids = {row["Cluster"]: (row["n"], row["first"]) for row in
                 kmeans.assign(points, ZCOLS, best.centres, ["GameID"])
                 .groupBy("Cluster").agg(F.count(F.lit(1)).alias("n"), F.min("GameID").alias("first"))
                 .collect()}
    order = sorted(first_ids, key=lambda c: (-first_ids[c][0], first_ids[c][1]))
    return Clustering(frame, scaling, points, best.centres, best, {c: i for i, c in enumerate(order)})


def stored_clustering(frame: DataFrame, clusters: DataFrame) -> Clustering:
    """A clustering from the reframed games and the clusters that a fit gave
    them, for reports; its centres are the means of the clusters."""
    scaling, points = _prepare(frame)
    assigned = cut_lineage(clusters.select("GameID", "Cluster").join(points, "GameID"))
    means = assigned.groupBy("Cluster").agg(*(F.avg(z) for z in ZCOLS)).orderBy("Cluster").collect()  # one row a cluster
    return Clustering(frame, scaling, points, [list(r)[1:] for r in means], None, _assigned=assigned)


# ---------------------------------------------------------------- reports

def cluster_centres(c: Clustering) -> DataFrame:
    """Per cluster and feature: mean standardised value and cluster size."""
    aggs = [F.count(F.lit(1)).alias("n_games")] + [F.avg(z).alias(z) for z in ZCOLS]
    stats = c.assigned_points.groupBy("Cluster").agg(*aggs)
    per = [F.struct(F.lit(f).alias("feature"), F.lit(POSITION[f]).cast("bigint").alias("position"),
                    F.col(z).alias("z")) for f, z in zip(CLUSTER_FEATURES, ZCOLS)]
    return (stats.select("Cluster", "n_games", F.explode(F.array(*per)).alias("_f"))
            .select("Cluster", "_f.feature", "_f.position", "_f.z", "n_games"))


def unscaled_centres(c: Clustering) -> DataFrame:
    """Centres back in the features' own units: z * scale + mean."""
    params = c.scaling.as_frame(c.frame.sparkSession).select("feature", "mean", "scale")
    return (cluster_centres(c).join(F.broadcast(params), "feature")
            .select("Cluster", "feature", (F.col("z") * F.col("scale") + F.col("mean")).alias("value")))


def cluster_outcomes(c: Clustering) -> DataFrame:
    games = c.assignment.join(c.frame.select("GameID", "Upset"), "GameID")
    return (games.groupBy("Cluster")
            .agg(F.count(F.lit(1)).alias("n_games"), F.count_if(F.col("Upset") == 1).alias("n_upsets"))
            .withColumn("upset_rate", ratio(F.col("n_upsets"), F.col("n_games")))
            .withColumn("upset_rate_pct", round_half_even(F.col("upset_rate") * 100, 1)))


def cluster_seed_profile(c: Clustering) -> DataFrame:
    games = c.assignment.join(c.frame.select("GameID", "Dog_Seed", "Fav_Seed", "SeedDiff"), "GameID")
    return games.groupBy("Cluster").agg(F.avg("Dog_Seed").alias("avg_dog_seed"),
                                        F.avg("Fav_Seed").alias("avg_fav_seed"),
                                        F.avg("SeedDiff").alias("avg_seed_diff"))


def feature_importance(c: Clustering) -> DataFrame:
    """Sample variance of each feature's centre across clusters, its tier
    and its rank (variance descending, then position).  The ranking window
    runs over one row per feature."""
    var = cluster_centres(c).groupBy("feature", "position").agg(F.var_samp("z").alias("variance"))
    w = Window.orderBy(F.col("variance").desc_nulls_last(), "position")
    return (var.withColumn("tier", importance_tier(F.col("variance")))
            .withColumn("rank", F.row_number().over(w).cast("bigint"))
            .select("feature", "variance", "tier", "rank"))


def _ranked(centres: DataFrame) -> DataFrame:
    w = Window.partitionBy("Cluster").orderBy(F.abs("z").desc(), "position")
    return centres.withColumn("rank", F.row_number().over(w).cast("bigint"))


def top_features(centres: DataFrame, k: int = 5) -> DataFrame:
    """The k features of largest |z| per cluster (ties by position), with
    label and direction; ``centres`` has Cluster, feature, position, z."""
    return (_ranked(centres).where(F.col("rank") <= k)
            .select("Cluster", "rank", "feature", feature_label(F.col("feature")).alias("label"), "z",
                    direction(F.col("z")).alias("direction")))


def top_cluster_features(c: Clustering, k: int = 5) -> DataFrame:
    return top_features(cluster_centres(c), k)


def cluster_descriptions(c: Clustering, k: int = 3) -> DataFrame:
    return describe_centres(cluster_centres(c), k)


def describe_centres(centres: DataFrame, k: int = 3) -> DataFrame:
    """'Strong: a, b' and 'Weak: c' from the top three features, in rank
    order, joined by a newline; an empty part is left out."""
    top = (_ranked(centres).where(F.col("rank") <= k)
           .select("Cluster", F.struct("rank", polarity_label(F.col("feature"), F.col("z")).alias("text"),
                                       is_strength(F.col("feature"), F.col("z")).alias("strong")).alias("t")))
    items = top.groupBy("Cluster").agg(F.array_sort(F.collect_list("t")).alias("items"))
    strong = F.transform(F.filter("items", lambda x: x["strong"]), lambda x: x["text"])
    weak = F.transform(F.filter("items", lambda x: ~x["strong"]), lambda x: x["text"])
    text = F.concat_ws("\n",
                       F.when(F.size(strong) > 0, F.concat(F.lit("Strong: "), F.array_join(strong, ", "))),
                       F.when(F.size(weak) > 0, F.concat(F.lit("Weak: "), F.array_join(weak, ", "))))
    return items.select("Cluster", text.alias("description"))


def cluster_example_games(c: Clustering, k: int = 10) -> DataFrame:
    w = Window.partitionBy("Cluster").orderBy(F.col("Season").desc(), "GameID")
    games = c.assignment.join(c.frame.select("GameID", "Season", "Dog_Team", "Dog_Seed", "Fav_Team",
                                             "Fav_Seed", "Upset"), "GameID")
    return (games.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)
            .select("Cluster", "rank", "GameID", "Season", "Dog_Team", "Dog_Seed", "Fav_Team",
                    "Fav_Seed", "Upset"))


def archetype_profiles(c: Clustering) -> DataFrame:
    """Every cluster-feature centre with the cluster's rank by upset rate,
    the feature's importance rank, and both strength marks."""
    ranks = cluster_outcomes(c).select(
        "Cluster", F.row_number().over(Window.orderBy(F.col("upset_rate").desc_nulls_last(), "Cluster"))
        .cast("bigint").alias("cluster_rank"))
    imp = feature_importance(c).select("feature", F.col("rank").alias("feature_rank"))
    return (cluster_centres(c).join(ranks, "Cluster").join(imp, "feature")
            .select("Cluster", "feature", "z", "cluster_rank", "feature_rank",
                    (F.col("z") < 0).alias("chart_strength"),
                    is_strength(F.col("feature"), F.col("z")).alias("strength")))


def archetype_mix_by_season(c: Clustering) -> DataFrame:
    """Per season and cluster: games, their share of the season's clustered
    games, and upsets, to see whether the kinds of underdog drift."""
    games = c.assignment.join(c.frame.select("GameID", "Season", "Upset"), "GameID")
    per = games.groupBy("Season", "Cluster").agg(F.count(F.lit(1)).alias("n_games"),
                                                 F.count_if(F.col("Upset") == 1).alias("n_upsets"))
    totals = games.groupBy("Season").agg(F.count(F.lit(1)).alias("_season_games"))
    return (per.join(totals, "Season")
            .withColumn("share", ratio(F.col("n_games"), F.col("_season_games")))
            .select("Season", "Cluster", "n_games", "share", "n_upsets"))


def archetype_summary(c: Clustering) -> DataFrame:
    """One row per archetype: size, upsets, rate, seeds and description."""
    return (cluster_outcomes(c).join(cluster_seed_profile(c), "Cluster")
            .join(cluster_descriptions(c), "Cluster", "left")
            .select("Cluster", "n_games", "n_upsets", "upset_rate", "upset_rate_pct", "avg_dog_seed",
                    "avg_fav_seed", "avg_seed_diff", "description"))


# ---------------------------------------------------------------- scoring a new season

@dataclass
class ArchetypeModel:
    """Fitted scaling and centres: scores new games without refitting."""
    features: list[str]
    means: list[float | None]
    scales: list[float]
    centres: list[list[float]]

    def score(self, rows: DataFrame) -> DataFrame:
        """(GameID, Cluster, distance) to the nearest fitted centre."""
        scaling = kmeans.Scaling(self.features, self.means, self.scales)
        points = kmeans.standardize(rows, scaling, ["GameID"])
        zcols = [kmeans.z_name(f) for f in self.features]
        return kmeans.assign(points, zcols, self.centres, ["GameID"], distance="distance")

    def save(self, spark: SparkSession, path: str) -> None:
        payload = json.dumps({"features": self.features, "means": self.means, "scales": self.scales,
                              "centres": self.centres})
        spark.createDataFrame([(payload,)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ArchetypeModel":
        data = json.loads(spark.read.text(path).first()[0])
        return cls(data["features"], data["means"], data["scales"], data["centres"])


def fit_model(frame: DataFrame, k: int = K) -> ArchetypeModel:
    """Fixed-start fit whose centres are the final cluster means."""
    c = fit_fixed_start(frame, k)
    centres = c.run.means if c.run is not None else c.centres  # with few rows each is a centre
    return ArchetypeModel(list(CLUSTER_FEATURES), c.scaling.means, c.scaling.scales, centres)


def score_new_season(frame: DataFrame, season: int, k: int = K) -> tuple[ArchetypeModel, DataFrame]:
    """Fit on the clustering rows before ``season``; score that season."""
    model = fit_model(frame.where(F.col("Season") < season), k)
    scored = clustering_rows(frame.where(F.col("Season") == season))
    if not model.centres:
        return model, scored.select("GameID", F.lit(None).cast("bigint").alias("Cluster"),
                                    F.lit(None).cast("double").alias("distance")).limit(0)
    return model, model.score(scored)


# ---------------------------------------------------------------- queries over a raw folder

def _fixed(spark: SparkSession, raw_dir: str) -> Clustering:
    return fit_fixed_start(underdogs_from(RawTables(spark, raw_dir)))


def scaling_parameters_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    rows = clustering_rows(underdogs_from(RawTables(spark, raw_dir)))
    return kmeans.fit_scaling(rows, CLUSTER_FEATURES).as_frame(spark)


def standardized_features_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    rows = clustering_rows(underdogs_from(RawTables(spark, raw_dir)))
    return kmeans.standardize(rows, kmeans.fit_scaling(rows, CLUSTER_FEATURES), ["GameID"])


def kmeans_fixed_start_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _fixed(spark, raw_dir).assignment


def archetype_clusters_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fit_restarts(underdogs_from(RawTables(spark, raw_dir))).assignment


def cluster_centres_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cluster_centres(_fixed(spark, raw_dir))


def unscaled_centres_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return unscaled_centres(_fixed(spark, raw_dir))


def cluster_outcomes_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cluster_outcomes(_fixed(spark, raw_dir))


def cluster_seed_profile_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cluster_seed_profile(_fixed(spark, raw_dir))


def feature_importance_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feature_importance(_fixed(spark, raw_dir))


def top_cluster_features_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_cluster_features(_fixed(spark, raw_dir))


def cluster_descriptions_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cluster_descriptions(_fixed(spark, raw_dir))


def cluster_example_games_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cluster_example_games(_fixed(spark, raw_dir))


def archetype_profiles_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return archetype_profiles(_fixed(spark, raw_dir))


def archetype_mix_by_season_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return archetype_mix_by_season(_fixed(spark, raw_dir))


def archetype_report_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole analysis: best-of-ten k-means archetypes with size, upset
    rate, seeds and description."""
    return archetype_summary(fit_restarts(underdogs_from(RawTables(spark, raw_dir))))


def score_new_season_archetypes_query(spark: SparkSession, raw_dir: str, season: int = 2024,
                                      model_dir: str | None = None) -> DataFrame:
    """Fit on seasons before ``season``, keep the model, score ``season``."""
    from seedsight.session import scratch_dir
    model, scored = score_new_season(underdogs_from(RawTables(spark, raw_dir)), season)
    model.save(spark, model_dir or scratch_dir(spark, "archetype_model"))
    return scored


# ---------------------------------------------------------------- SQL statements

def _clustering_rows_sql() -> str:
    complete = " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in CLUSTER_FEATURES)
    return f"SELECT * FROM underdogs WHERE abs(SeedDiff) > 1 AND {complete}"


def _scaling_sql() -> str:
    parts = [f"""SELECT '{f}' AS feature, CAST({i + 1} AS BIGINT) AS position, avg(CAST({f} AS DOUBLE)) AS mean,
       stddev_pop(CAST({f} AS DOUBLE)) AS std,
       CASE WHEN coalesce(stddev_pop(CAST({f} AS DOUBLE)), 0) = 0 THEN 1.0
            ELSE stddev_pop(CAST({f} AS DOUBLE)) END AS scale
FROM clustering_rows""" for i, f in enumerate(CLUSTER_FEATURES)]
    return "\nUNION ALL\n".join(parts)


_CLUSTER_CTES = [("clustering_rows", _clustering_rows_sql()), ("scaling", _scaling_sql())]

SCALING_PARAMETERS_SQL = with_ctes(UNDERDOG_CTES + _CLUSTER_CTES, "SELECT * FROM scaling")

STANDARDIZED_FEATURES_SQL = with_ctes(UNDERDOG_CTES + _CLUSTER_CTES, "SELECT r.GameID, " + ", ".join(
    f"(CAST(r.{f} AS DOUBLE) - (SELECT mean FROM scaling WHERE feature = '{f}'))"
    f" / (SELECT scale FROM scaling WHERE feature = '{f}') AS {kmeans.z_name(f)}"
    for f in CLUSTER_FEATURES) + " FROM clustering_rows r")
