import numpy as np
import pytest
from seedsight.operators import kmeans
from seedsight.plans import archetypes as A
from tests.oracle import assert_same


def brute_force_kmeans(X, k=5, max_steps=300):
    """Plain Lloyd iterations from the first k rows, ties to the lowest id."""
    C = X[:k].copy()
    prev = None
    for _ in range(max_steps):
        d = ((X[:, None, :] - C[None]) ** 2).sum(-1)
        a = d.argmin(1)
        if prev is not None and (a == prev).all():
            break
        prev = a
        for j in range(k):
            if (a == j).any():
                C[j] = X[a == j].mean(0)
    return a


def test_scaling_matches_sql(spark, sf001):
    assert_same(A.scaling_parameters_query(spark, sf001), A.SCALING_PARAMETERS_SQL, sf001)


def test_standardized_matches_sql(spark, sf001):
    assert_same(A.standardized_features_query(spark, sf001), A.STANDARDIZED_FEATURES_SQL, sf001)


def test_description_of_printed_centres(spark):
    # the four largest centres of one published cluster, the rest near zero
    rows = [(0, "Diff_TO", 4, -0.85), (0, "Diff_FT_Rate", 6, 0.66), (0, "Diff_AdjOE", 8, -0.63),
            (0, "Diff_OR", 5, 0.61), (0, "Diff_Luck", 1, 0.01)]
    centres = spark.createDataFrame(rows, "Cluster bigint, feature string, position bigint, z double")
    text = A.describe_centres(centres).collect()[0].description
    assert text == "Strong: Turnover Rate, Adj. Off. Efficiency\nWeak: FT Rate"
    top = A.top_features(centres, 2).orderBy("rank").collect()
    assert [(r.feature, r.label, r.direction) for r in top] == [
        ("Diff_TO", "Turnover Rate", "↓"), ("Diff_FT_Rate", "FT Rate", "↑")]


def test_seed_gap_and_win_share_polarity(spark):
    rows = [(1, "SeedDiff", 16, 1.2), (1, "Diff_WinPct", 15, 0.9), (1, "Diff_Luck", 1, 0.5),
            (2, "SeedDiff", 16, -1.2), (2, "Diff_WinPct", 15, -0.9), (2, "Diff_Luck", 1, -0.5)]
    centres = spark.createDataFrame(rows, "Cluster bigint, feature string, position bigint, z double")
    got = {r.Cluster: r.description for r in A.describe_centres(centres).collect()}
    assert got[1] == "Strong: Win %\nWeak: Large Seed Gap, Luck"
    assert got[2] == "Strong: Small Seed Gap, Luck\nWeak: Win %"


def plain_lloyd(X, C, max_steps=None):
    """Centres of the last assignment, and steps, with a look at all points in each step."""
    C, steps = np.array(C, dtype=float), 0
    while True:
        a = ((X[:, None, :] - C[None]) ** 2).sum(-1).argmin(1)
        new = np.array([X[a == j].mean(0) if (a == j).any() else C[j] for j in range(len(C))])
        steps += 1
        if steps == max_steps or np.allclose(new, C, rtol=0, atol=1e-12):
            return C, steps
        C = new


@pytest.fixture(scope="module")
def cloud(spark):
    """Points without clear clusters, on which k-means takes many steps."""
    X = np.random.default_rng(3).normal(size=(3000, 3))
    return X, spark.createDataFrame([tuple(map(float, x)) for x in X], "a double, b double, c double").repartition(4)


@pytest.fixture
def passes(monkeypatch):
    """Lists that grow with each pass over the points."""
    done = []
    for name in ("run", "carry_on"):
        step = getattr(kmeans._StepPlan, name, None)
        if step is not None:
            monkeypatch.setattr(kmeans._StepPlan, name, lambda *args, step=step: done.append(1) or step(*args))
    return done


def test_several_starts_take_fewer_passes_than_steps(cloud, passes):
    X, points = cloud
    starts = [X[i:i + 5].tolist() for i in (0, 5)]
    runs = kmeans.lloyd(points, ["a", "b", "c"], starts)
    for run, start in zip(runs, starts):
        centres, steps = plain_lloyd(X, start)
        assert run.converged and run.steps == steps and sum(run.sizes) == len(X)
        assert np.allclose(run.centres, centres, rtol=0, atol=1e-9)
    assert len(passes) < 0.7 * max(r.steps for r in runs)


def test_fixed_start_stops_after_the_steps_it_may_take(cloud, passes):
    X, points = cloud
    run = kmeans.lloyd(points, ["a", "b", "c"], [X[:5].tolist()], 25)[0]
    centres, steps = plain_lloyd(X, X[:5], 25)
    assert (run.steps, run.converged) == (steps, False) == (25, False)
    assert np.allclose(run.centres, centres, rtol=0, atol=1e-9)
    assert len(passes) < 25


def test_runs_of_different_cluster_counts_share_their_passes(cloud, passes):
    X, points = cloud
    starts = [[*X[:k].tolist(), *[[np.inf] * 3] * (6 - k)] for k in (2, 4, 6)]
    runs = kmeans.lloyd(points, ["a", "b", "c"], starts, 300)
    for k, run in zip((2, 4, 6), runs):
        centres, steps = plain_lloyd(X, X[:k], 300)
        assert run.steps == steps and np.allclose(run.centres[:k], centres, rtol=0, atol=1e-9)
        assert run.sizes[k:] == [0] * (6 - k) and np.isinf(run.centres[k:]).all()
    assert len(passes) < 0.7 * max(r.steps for r in runs)
