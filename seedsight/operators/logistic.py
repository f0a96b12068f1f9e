"""Logistic regression over growing windows of periods, as Spark jobs.

Every window (all rows before some period, or all rows) has a model of its
own, and all models take each pass over the data together.  A pass returns the
gradient and the second derivatives at the current coefficients; the driver,
which holds only these small matrices, takes a Newton step.  Rows add exact
fixed-point integers, so neither their order nor rows outside a window can
change its model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsight.operators.kmeans import EXACT, Scaling

#: fixed-point steps in one, for the sums of a pass
STEPS = 2.0 ** 32
MOST_STEPS = 100


@dataclass
class LogisticModel:
    """The log-odds of the outcome are ``coefficients[0]`` plus the sum of the others times the standardised features."""

    scaling: Scaling
    coefficients: np.ndarray
    covariance: np.ndarray | None = None

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _chances(_design(x, self.scaling), self.coefficients)


@dataclass
class History:
    """What a window holds: rows, those with the outcome, and the features' scaling."""

    n: int
    hits: int
    scaling: Scaling

    @property
    def share(self) -> float | None:
        return self.hits / self.n if self.n else None


def _design(x: np.ndarray, scaling: Scaling) -> np.ndarray:
    means = np.array([m or 0.0 for m in scaling.means])
    return np.column_stack([np.ones(len(x)), (x - means) / np.array(scaling.scales)])


def _chances(design: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    # a sum over columns rather than a matrix product: equal rows then give equal results wherever they stand
    return 1 / (1 + np.exp(-np.clip((design * coefficients).sum(axis=1), -500, 500)))


def histories(rows: DataFrame, features: list[str], label: str, period: str, ends: list[int]) -> dict[int, History]:
    """For each of ``ends``, the rows of earlier periods.  The sums of each period come from one pass."""
    value = lambda c: F.col(c).cast("double")
    sums = [s for i, c in enumerate(features) for s in (
        F.sum(value(c).cast(EXACT)).alias(f"s{i}"), F.sum((value(c) * value(c)).cast(EXACT)).alias(f"q{i}"))]
    per = rows.groupBy(period).agg(F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("hits"), *sums).collect()  # one row a period
    found = {}
    for end in ends:
        past = [r for r in per if r[period] < end]
        n, means, stds = sum(r["n"] for r in past), [], []
        for i in range(len(features)):
            s, q = (sum(r[f"{kind}{i}"] for r in past) for kind in "sq")
            means.append(float(s / n) if n else None)
            stds.append(float(max(q / n - (s / n) ** 2, 0)) ** 0.5 if n else None)
        found[end] = History(n, sum(r["hits"] for r in past), Scaling(list(features), means, stds))
    return found


def fit(rows: DataFrame, features: list[str], label: str, scalings: dict[int | None, Scaling], period: str,
        penalty: float = 1.0) -> dict[int | None, LogisticModel]:
    """A model for each window in ``scalings``: the rows with ``period`` before the key, or all for None.

    The coefficients maximise the log-likelihood less ``penalty`` / 2 times the
    sum of the squared coefficients of the features; the covariance is the
    inverse of the second derivatives there.  Both outcomes must occur in every
    window."""
    d = len(features) + 1
    upper = np.triu_indices(d)
    ridge = np.diag([0.0] + [penalty] * (d - 1))

    def derivatives(current: dict[int | None, np.ndarray]) -> dict[int | None, tuple[float, np.ndarray, np.ndarray]]:
        windows = list(current)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                x, y, when = b[features].to_numpy(float), b[label].to_numpy(float), b[period].to_numpy()
                for w, end in enumerate(windows):
                    inside = np.full(len(b), True) if end is None else when < end
                    z = _design(x[inside], scalings[end])
                    p = _chances(z, current[end])
                    likely = np.log(np.where(y[inside] == 1, p, 1 - p) + 1e-300)
                    parts = np.column_stack([likely, z * (y[inside] - p)[:, None], z[:, upper[0]] * z[:, upper[1]] * (p * (1 - p))[:, None]])
                    total = np.rint(parts * STEPS).astype(np.int64).sum(axis=0)
                    yield pd.DataFrame({"window": w, "place": np.arange(len(total)), "total": total})

        sums = (rows.select(period, label, *features).mapInPandas(run, "window int, place int, total long")
                .groupBy("window", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
        found = np.zeros((len(windows), 1 + d + len(upper[0])))
        for r in sums:
            found[r["window"], r["place"]] = int(r["total"]) / STEPS
        out = {}
        for end, values in zip(windows, found):
            second = np.zeros((d, d))
            second[upper] = values[1 + d:]
            b = current[end]
            out[end] = (values[0] - b @ ridge @ b / 2, values[1:1 + d] - ridge @ b, second + np.triu(second, 1).T + ridge)
        return out

    at, best, done = {end: np.zeros(d) for end in scalings}, {}, {}
    for _ in range(MOST_STEPS):
        if not at:
            break
        for end, (value, gradient, second) in derivatives(at).items():
            if end in best and value < best[end][0] - 1e-6:  # too far: go half the way
                at[end] = (best[end][1] + at[end]) / 2
                continue
            step = np.linalg.solve(second, gradient)
            best[end] = value, at[end]
            if np.abs(step).max() < 1e-8:
                done[end] = LogisticModel(scalings[end], at.pop(end) + step, np.linalg.inv(second))
            else:
                at[end] = at[end] + step
    if at:
        raise ArithmeticError(f"no maximum found in {MOST_STEPS} steps for the windows {sorted(at, key=str)}")
    return done


def score(rows: DataFrame, features: list[str], period: str, models: dict[int, LogisticModel], keep: list[str],
          name: str = "probability") -> DataFrame:
    """``keep`` columns and the probability of the outcome by the model of the row's period; null without one."""
    types = dict(rows.dtypes)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x, when, found = b[features].to_numpy(float), b[period].to_numpy(), np.full(len(b), np.nan)
            for end in set(when.tolist()) & set(models):
                found[when == end] = models[end].probabilities(x[when == end])
            yield b[keep].assign(**{name: found})

    scored = rows.select(*dict.fromkeys([*keep, period, *features])).mapInPandas(
        run, ", ".join(f"`{c}` {types[c]}" for c in keep) + f", `{name}` double")
    return scored.withColumn(name, F.when(~F.isnan(name), F.col(name)))
