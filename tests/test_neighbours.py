"""The search for similar vectors against comparing all of them."""

import numpy as np
import pytest
from seedsight.operators.neighbours import most_similar


def all_compared(searching, candidates, k):
    found = []
    for group, i, *x in searching:
        scored = []
        for other, j, *y in candidates:
            lengths = np.linalg.norm(x) * np.linalg.norm(y)
            if other == group and group is not None:
                scored.append((-round(float(np.dot(x, y) / lengths) if lengths else 0.0, 9), j))
        found += [(i, rank, j, -s) for rank, (s, j) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [7, 4096])
def test_equals_all_compared(spark, block):
    rng = np.random.default_rng(3)
    draw = lambda n, start, groups: [(groups[i % len(groups)], start + i, *map(float, rng.integers(-2, 3, 3))) for i in range(n)]
    # a large group, a small one, one without candidates, and rows without a group; few values make many ties
    searching = draw(40, 0, [1, 1, 1, 2, 3, None])
    candidates = draw(90, 1000, [1, 1, 1, 1, 1, 1, 1, 4, None]) + [(2, 5000, 1.0, 0.0, 0.0), (2, 5001, 0.0, 0.0, 0.0)]
    schema = "g long, id long, a double, b double, c double"
    got = most_similar(spark.createDataFrame(searching, schema), spark.createDataFrame(candidates, schema), ["a", "b", "c"], "g", "id", 5, block)
    assert sorted((r.id, r["rank"], r.similar, round(r.similarity, 9)) for r in got.collect()) == all_compared(searching, candidates, 5)
