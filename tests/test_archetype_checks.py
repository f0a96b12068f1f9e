"""Checks of the archetypes against versions that compare every pair or try every order."""

import math
from itertools import permutations

import numpy as np
import pytest

from seedsight.functions.numeric import normal_tails
from seedsight.operators import kmeans
from seedsight.operators.matching import cheapest_pairs
from seedsight.plans import archetypes


def silhouette(x, cluster):
    apart = ((x[:, None] - x[None]) ** 2).sum(-1)
    scores = []
    for i, c in enumerate(cluster):
        own = (cluster == c) & (np.arange(len(x)) != i)
        others = [apart[i, cluster == d].mean() for d in set(cluster.tolist()) - {c}]
        if not own.any() or not others or max(apart[i, own].mean(), min(others)) == 0:
            scores.append(0.0)
            continue
        a, b = apart[i, own].mean(), min(others)
        scores.append((b - a) / max(a, b))
    return np.mean(scores)


def test_quality_equals_all_pairs(spark):
    rng = np.random.default_rng(0)
    x = np.concatenate([rng.normal(c, 0.5, (12, 2)) for c in (0, 3, 9)] + [np.full((3, 2), 40.0), np.full((1, 2), 99.0)])
    points = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double").repartition(3)
    far = [math.inf, math.inf]
    starts = [[[0, 0], [9, 9], far, far, far], [[0, 0], [3, 3], [9, 9], [40, 40], [99, 99]], [[0, 0], far, far, far, far]]
    runs = kmeans.lloyd(points, ["a", "b"], starts, 300)
    for run, (n, cost, score) in zip(runs, kmeans.quality(points, ["a", "b"], runs)):
        cluster = kmeans.nearest_np(x, np.array(run.centres))[0]
        assert n == len(set(cluster.tolist()))
        assert cost == pytest.approx(sum(((x[cluster == c] - x[cluster == c].mean(0)) ** 2).sum() for c in set(cluster.tolist())))
        assert score == pytest.approx(silhouette(x, cluster))


def test_cheapest_pairs_equal_the_best_order():
    rng = np.random.default_rng(1)
    for shape in ((4, 4), (3, 5), (5, 2), (1, 1)):
        costs = rng.random(shape)
        pairs = cheapest_pairs(costs)
        tall = costs if shape[0] >= shape[1] else costs.T
        best = min(sum(tall[i, j] for j, i in enumerate(order)) for order in permutations(range(tall.shape[0]), tall.shape[1]))
        assert len(pairs) == min(shape) == len({i for i, _ in pairs}) == len({j for _, j in pairs})
        assert sum(costs[i, j] for i, j in pairs) == pytest.approx(best)


def test_normal_tails(spark):
    z = [0.0, 0.1, -1.0, 1.96, -3.0, 6.0]
    df = spark.createDataFrame([(v,) for v in z], "z double")
    assert [r[0] for r in df.select(normal_tails(df.z)).collect()] == pytest.approx([math.erfc(abs(v) / 2 ** 0.5) for v in z], abs=1e-6)
