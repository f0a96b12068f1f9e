"""One-to-one matching of two short lists at the lowest total cost."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


def cheapest_pairs(costs: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) pairs: as many as the shorter side has members, with the
    smallest sum of ``costs``.  Time grows with two to the power of that side;
    it is meant for the clusters of a fit."""
    if costs.shape[0] < costs.shape[1]:
        return sorted((i, j) for j, i in cheapest_pairs(costs.T))
    rows, columns = costs.shape

    @lru_cache(maxsize=None)
    def best(row: int, free: int) -> tuple[float, tuple[tuple[int, int], ...]]:
        if not free:
            return 0.0, ()
        options = []
        if rows - row > free.bit_count():
            options.append(best(row + 1, free))
        for j in range(columns):
            if free >> j & 1:
                cost, pairs = best(row + 1, free & ~(1 << j))
                options.append((cost + float(costs[row, j]), ((row, j), *pairs)))
        return min(options, key=lambda o: o[0])

    return list(best(0, (1 << columns) - 1)[1])
