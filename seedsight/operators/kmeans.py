"""Standardisation and k-means as Spark jobs.

Fitting follows the usual Spark ML pattern: the small model (feature means
and scales, k x d centres) lives on the driver, every pass over the data is
one distributed aggregate, and only per-cluster sums and counts come back.

Each Lloyd step is one pass: Arrow batches are assigned to their nearest
centre with NumPy inside ``mapInPandas`` (a vectorised kernel the SQL
engine would otherwise have to compile anew for every set of centres), and
each partition hands back one partial row per run and cluster, which Spark
adds up.  Coordinates are summed as exact fixed-point integers, so a centre
does not depend on how rows are partitioned or merged.  Several random
starts run side by side in the same passes.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, field
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seedsight.session import cut_lineage

log = logging.getLogger("seedsight")

EXACT = T.DecimalType(38, 18)


# ---------------------------------------------------------------- scaling

@dataclass
class Scaling:
    features: list[str]
    means: list[float | None]
    stds: list[float | None]

    @property
    def scales(self) -> list[float]:
        return [1.0 if (s is None or s == 0) else s for s in self.stds]

    def as_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, i + 1, m, s, sc) for i, (f, m, s, sc)
                in enumerate(zip(self.features, self.means, self.stds, self.scales))]
        schema = "feature string, position bigint, mean double, std double, scale double"
        return spark.createDataFrame(rows, schema)


def fit_scaling(rows: DataFrame, features: list[str]) -> Scaling:
    """Mean and population standard deviation of each feature, in one pass.

    The sums are exact decimals, so the fit does not depend on how rows are
    partitioned or merged.  A constant feature gets std 0 and scale 1;
    without rows means and stds are null."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(features):
        v = F.col(c).cast("double")
        aggs += [F.sum(v.cast(EXACT)).alias(f"s{i}"), F.sum((v * v).cast(EXACT)).alias(f"q{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    r = rows.agg(*aggs).first()
    n = r["n"]
    means: list[float | None] = []
    stds: list[float | None] = []
    with localcontext() as ctx:
        ctx.prec = 60
        for i in range(len(features)):
            if not n or r[f"s{i}"] is None:
                means.append(None)
                stds.append(None)
                continue
            s1, s2 = Decimal(r[f"s{i}"]), Decimal(r[f"q{i}"])
            means.append(float(s1 / n))
            if r[f"lo{i}"] == r[f"hi{i}"]:
                stds.append(0.0)
            else:
                var = max((s2 - s1 * s1 / n) / n, Decimal(0))
                stds.append(float(var.sqrt()))
    return Scaling(list(features), means, stds)


def z_name(feature: str) -> str:
    return f"z_{feature}"


def standardize(rows: DataFrame, scaling: Scaling, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``z_f = (f - mean) / scale`` for each feature."""
    zs = [((F.col(f).cast("double") - F.lit(m if m is not None else 0.0)) / F.lit(s)).alias(z_name(f))
          for f, m, s in zip(scaling.features, scaling.means, scaling.scales)]
    return rows.select(*keep, *zs)


# ---------------------------------------------------------------- assignment

def nearest_np(X: np.ndarray, C: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each row of X (ties to the lowest id) and the
    squared Euclidean distance to it.  Every assignment in this module goes
    through this one function, so fitting and scoring agree to the bit."""
    D = _squared_distances(X, C)
    a = D.argmin(axis=1)
    return a, D[np.arange(len(X)), a]


def _squared_distances(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    return np.stack([((X - c) ** 2).sum(axis=1) for c in C], axis=1)


def assign(points: DataFrame, zcols: list[str], centres: list[list[float]], keep: list[str],
           name: str = "Cluster", distance: str | None = None) -> DataFrame:
    """``keep`` columns and the nearest centre of each point, computed on
    Arrow batches."""
    C = np.asarray(centres, dtype=float)
    types = {f.name: f.dataType.simpleString() for f in points.schema.fields}
    schema = ", ".join([f"`{c}` {types[c]}" for c in keep] + [f"`{name}` bigint"]
                       + ([f"`{distance}` double"] if distance else []))

    def run(batches):
        for b in batches:
            a, d2 = nearest_np(b[zcols].to_numpy(dtype=float), C)
            out = b[keep].copy()
            out[name] = a.astype("int64")
            if distance:
                out[distance] = np.sqrt(d2)
            yield out

    return points.select(*keep, *[z for z in zcols if z not in keep]).mapInPandas(run, schema)


def nearest(zcols: list[str], centres: list[list[float]]) -> tuple[Column, Column]:
    """Column expressions for (nearest centre id, squared distance), for use
    inside SQL plans; ties go to the lowest id."""
    dists = []
    for c in centres:
        total = None
        for z, v in zip(zcols, c):
            diff = F.col(z) - F.lit(float(v))
            total = diff * diff if total is None else total + diff * diff
        dists.append(total)
    arr = F.array(*dists)
    best = F.array_min(arr)
    return (F.array_position(arr, best) - 1).cast("bigint"), best


# ---------------------------------------------------------------- Lloyd iterations

@dataclass
class LloydRun:
    centres: list[list[float]]              # centres used for the final assignment
    means: list[list[float]] = field(default_factory=list)  # means of the final assignment
    sizes: list[int] = field(default_factory=list)
    cost: float | None = None               # within-cluster sum of squared distances
    steps: int = 0
    converged: bool = False


_HALF = 26  # quantised values are split in two 26-bit halves for int64 sums
#: a run is carried on over the points near a border alone while they are at most this share of all points, and this many
NEAR_SHARE, NEAR_MOST = 0.2, 250_000


def _fixed_point_bits(points: DataFrame, zcols: list[str]) -> list[int]:
    """Per coordinate, the power of two that turns every value into an
    integer of at most 53 bits, so sums of the integers are exact."""
    r = points.agg(*[F.max(F.abs(F.col(z))).alias(z) for z in zcols]).first()
    return [52 - int(math.ceil(math.log2((r[z] or 0.0) + 1.0))) for z in zcols]


def _sums(X: np.ndarray, a: np.ndarray, k: int, bits: list[int]) -> np.ndarray:
    """Per cluster, the number of points and the exact sums of both halves of their coordinates."""
    q = np.rint(X * np.array([2.0 ** b for b in bits])).astype(np.int64)
    parts = np.hstack([np.ones((len(X), 1), dtype=np.int64), q >> _HALF, q & ((1 << _HALF) - 1)])
    sums = np.zeros((k, parts.shape[1]), dtype=np.int64)
    for j in np.unique(a):
        sums[j] = parts[a == j].sum(axis=0)
    return sums


def _means(sums, centres, bits: list[int]) -> list[list[float]]:
    """The mean of each cluster from its exact sums; an empty cluster keeps its centre."""
    d, out = len(bits), []
    for row, centre in zip(sums, centres):
        n, *halves = map(int, row)
        whole = [(h << _HALF) + l for h, l in zip(halves[:d], halves[d:])]
        out.append([w / (n << b) if b >= 0 else (w << -b) / n for w, b in zip(whole, bits)] if n else list(map(float, centre)))
    return out


def _moved(new, old) -> float:
    """How far the centre went that went farthest."""
    new, old = np.asarray(new), np.asarray(old)
    return float(np.sqrt((np.subtract(new, old, out=np.zeros(new.shape), where=new != old) ** 2).sum(axis=1)).max())


def _nearest_and_border(X: np.ndarray, C: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``nearest_np``, and which points may get another nearest centre before
    some centre is farther than ``reach`` from its place in C."""
    D = _squared_distances(X, C)
    a = D.argmin(axis=1)
    d2 = D[np.arange(len(X)), a]
    D[np.arange(len(X)), a] = np.inf
    first, second = np.sqrt(d2), np.sqrt(D.min(axis=1))
    return a, d2, second - first <= 2 * reach + 1e-7 * (1 + reach + first)


class _StepPlan:
    """The parts of a Lloyd step that stay the same from step to step: the
    projected points and the merge of partial rows (built once, since each
    expression costs a round trip to the JVM)."""

    def __init__(self, points: DataFrame, zcols: list[str], k: int, bits: list[int]):
        self.zcols, self.k, self.bits = zcols, k, bits
        self.source = points.select(*zcols)
        self.parts = [f"s{i}" for i in range(1 + 2 * len(zcols))]
        self.cols = ["run", "cluster", "near", "cost", *self.parts]
        self.schema = "run int, cluster int, near bigint, cost double, " + ", ".join(f"{p} bigint" for p in self.parts)
        self.aggs = [F.sum("near").alias("near"), F.sum("cost").alias("cost"),
                     *(F.sum(F.col(p).cast(T.DecimalType(38, 0))).alias(p) for p in self.parts)]

    def run(self, runs: list[int], C: np.ndarray, reach: list[float]) -> list:
        """One Lloyd step for the given runs as a distributed aggregate.

        On each partition, Arrow batches are assigned with NumPy and reduced
        to per-(run, cluster) counts, costs, exact integer coordinate sums and
        the number of points near a border; Spark adds the partial rows of all
        partitions."""
        k, zcols, bits, cols = self.k, self.zcols, self.bits, self.cols

        def partials(batches):
            sums = np.zeros((len(runs), k, 1 + 2 * len(zcols)), dtype=np.int64)
            near, cost = np.zeros((len(runs), k)), np.zeros((len(runs), k))
            for b in batches:
                X = b[zcols].to_numpy(dtype=float)
                for slot in range(len(runs)):
                    a, d2, border = _nearest_and_border(X, C[slot], reach[slot])
                    sums[slot] += _sums(X, a, k, bits)
                    near[slot] += np.bincount(a, weights=border, minlength=k)
                    cost[slot] += np.bincount(a, weights=d2, minlength=k)
            rows = [[runs[slot], j, int(near[slot, j]), float(cost[slot, j]), *sums[slot, j].tolist()]
                    for slot in range(len(runs)) for j in range(k) if sums[slot, j, 0] > 0]
            yield pd.DataFrame(rows, columns=cols)

        return self.source.mapInPandas(partials, self.schema).groupBy("run", "cluster").agg(*self.aggs).collect()

    def carry_on(self, runs: list[int], C: np.ndarray, reach: list[float], most: list[int | None]) -> list:
        """The next Lloyd steps of the given runs, as many as one pass can tell: a row for each run.

        While no centre is farther than ``reach`` from its place in C, only
        points near a border can change their cluster.  All others count by
        their sums, so each run goes on in a task that holds its few near
        points, and takes the very steps that passes over all points would."""
        k, zcols, bits = self.k, self.zcols, self.bits
        slots = {r: i for i, r in enumerate(runs)}

        def split(batches):
            for b in batches:
                X = b[zcols].to_numpy(dtype=float)
                rows = []
                for r, i in slots.items():
                    a, _, border = _nearest_and_border(X, C[i], reach[i])
                    rows.append((r, _sums(X[~border], a[~border], k, bits).tobytes(), X[border].tobytes()))
                yield pd.DataFrame(rows, columns=["run", "settled", "near"])

        def steps(found):
            r = int(found["run"].iloc[0])
            i = slots[r]
            settled = sum(np.frombuffer(s, dtype=np.int64).reshape(k, -1) for s in found["settled"])
            X = np.frombuffer(b"".join(found["near"])).reshape(-1, len(zcols))
            centres, done, still = C[i].tolist(), 0, False
            while (most[i] is None or done < most[i]) and _moved(centres, C[i]) <= reach[i]:
                new = _means(settled + _sums(X, nearest_np(X, np.array(centres))[0], k, bits), centres, bits)
                if still := new == centres:
                    break
                centres, done = new, done + 1
            return pd.DataFrame({"run": [r], "done": [done], "still": [still], "near": [len(X)], "centres": [np.array(centres).tobytes()]})

        return (self.source.mapInPandas(split, "run int, settled binary, near binary").repartition(4 * len(runs), "run")
                .groupBy("run").applyInPandas(steps, "run int, done int, still boolean, near bigint, centres binary").collect())


def lloyd(points: DataFrame, zcols: list[str], starts: list[list[list[float]]],
          max_steps: int | None = None) -> list[LloydRun]:
    """Run Lloyd's algorithm from each start in ``starts`` (runs x k x d).

    Each step assigns every point to its nearest centre and replaces each
    centre by the mean of its points; an empty cluster keeps its centre.  A
    run stops at the first step that leaves all centres in place, or after
    ``max_steps`` steps where that is given.  All active runs share their passes, and once
    the centres of a run move little, one pass serves many of its steps.  Sums are
    exact (fixed-point integers), so a centre does not depend on how the
    points are partitioned.
    """
    k = len(starts[0])
    runs = [LloydRun(centres=[list(map(float, c)) for c in s]) for s in starts]
    bits = _fixed_point_bits(points, zcols)
    plan = _StepPlan(points, zcols, k, bits)
    reach, slow = [0.1] * len(runs), set()

    def fit_reach(r: int, near: int) -> None:
        reach[r] *= min(4.0, 0.8 * min(NEAR_SHARE * sum(runs[r].sizes), NEAR_MOST) / max(near, 1))

    while active := [r for r, run in enumerate(runs) if not run.converged and run.steps != max_steps]:
        whole = [r for r in active if r not in slow]
        rows = plan.run(whole, np.array([runs[r].centres for r in whole]), [reach[r] for r in whole]) if whole else []
        for r in whole:
            run, found = runs[r], {row["cluster"]: row for row in rows if row["run"] == r}
            sums = [[int(found[j][p]) for p in plan.parts] if j in found else [0] * len(plan.parts) for j in range(k)]
            run.means, run.sizes, run.steps = _means(sums, run.centres, bits), [s[0] for s in sums], run.steps + 1
            run.cost = float(sum(row["cost"] for row in found.values()))
            run.converged = run.means == run.centres
            if not run.converged and run.steps != max_steps:
                fit_reach(r, sum(row["near"] for row in found.values()))
                if _moved(run.means, run.centres) < reach[r] and run.steps + 1 != max_steps:
                    slow.add(r)
                run.centres = run.means
        ahead = sorted(slow)
        most = [None if max_steps is None else max_steps - runs[r].steps - 1 for r in ahead]  # the last step is a whole one
        for row in plan.carry_on(ahead, np.array([runs[r].centres for r in ahead]), [reach[r] for r in ahead], most) if ahead else []:
            r, run = row["run"], runs[row["run"]]
            run.steps, run.centres = run.steps + row["done"], np.frombuffer(row["centres"]).reshape(k, -1).tolist()
            fit_reach(r, row["near"])
            if row["still"] or run.steps + 1 == max_steps:
                slow.remove(r)
    return runs


# ---------------------------------------------------------------- quality

def quality(points: DataFrame, zcols: list[str], runs: list[LloydRun]) -> list[tuple[int, float, float]]:
    """For each run: clusters with points, cost, and the mean silhouette in squared distances.

    The mean squared distance of a point to a cluster is that to the cluster's
    mean plus the cluster's own spread around it, so no two points are ever
    compared: one pass adds up the spreads, a second the silhouettes.  A point
    counts 0 when it is alone in its cluster, when no other cluster has points,
    or when all these distances are 0.  Runs may differ in their number of
    clusters, if the shorter ones end in centres at infinity."""
    centres, means = np.array([r.centres for r in runs]), np.array([r.means for r in runs])
    sizes = np.array([r.sizes for r in runs])
    means = np.where(sizes[:, :, None] > 0, means, np.inf)

    def total(measure) -> np.ndarray:
        def partials(batches):
            sums = np.zeros(sizes.shape)
            for b in batches:
                X = b[zcols].to_numpy(dtype=float)
                for r in range(len(runs)):
                    a = nearest_np(X, centres[r])[0]
                    sums[r] += np.bincount(a, measure(X, r, a), sizes.shape[1])
            run, cluster = np.nonzero(sums)
            yield pd.DataFrame({"run": run, "cluster": cluster, "value": sums[run, cluster]})

        found = np.zeros(sizes.shape)
        for row in points.mapInPandas(partials, "run int, cluster int, value double").groupBy("run", "cluster").agg(F.sum("value").alias("value")).collect():
            found[row["run"], row["cluster"]] = row["value"]
        return found

    spread = total(lambda X, r, a: ((X - means[r][a]) ** 2).sum(axis=1))
    around = spread / np.maximum(sizes, 1)

    def silhouette(X: np.ndarray, r: int, a: np.ndarray) -> np.ndarray:
        D = ((X[:, None, :] - means[r][None]) ** 2).sum(axis=2) + around[r]
        rows, n = np.arange(len(X)), sizes[r][a]
        own = D[rows, a] * n / np.maximum(n - 1, 1)
        D[rows, a] = np.inf
        other = D.min(axis=1)
        counts = (n > 1) & np.isfinite(other) & (np.maximum(own, other) > 0)
        return np.divide(other - own, np.maximum(own, other), out=np.zeros(len(X)), where=counts)

    score = total(silhouette).sum(axis=1) / np.maximum(sizes.sum(axis=1), 1)
    return [(int((n > 0).sum()), float(c), float(s)) for n, c, s in zip(sizes, spread.sum(axis=1), score)]


# ---------------------------------------------------------------- starts

def first_rows_start(points: DataFrame, zcols: list[str], order_col: str, k: int) -> list[list[float]]:
    """The points of the k rows first in ``order_col`` order (a distributed
    top-k), as the centres of clusters 0..k-1."""
    rows = points.orderBy(order_col).limit(k).select(*zcols).collect()
    return [[float(r[z]) for z in zcols] for r in rows]


_MASK64 = (1 << 64) - 1


def _uniform(ids: np.ndarray, run: int, step: int, seed: int) -> np.ndarray:
    """A uniform number in (0, 1) per id, from a splitmix64 hash of (id,
    run, step, seed): reproducible and independent of row order."""
    with np.errstate(over="ignore"):
        x = ids.astype(np.uint64) ^ np.uint64((seed * 0x9E3779B97F4A7C15 + run * 0xBF58476D1CE4E5B9
                                                + step * 0x94D049BB133111EB) & _MASK64)
        x = x + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def kmeans_pp_starts(points: DataFrame, zcols: list[str], k: int, runs: int, seed: int,
                     id_col: str = "GameID") -> list[list[list[float]]]:
    """k-means++ starts for ``runs`` runs at once: the first centre of a run
    is a uniformly chosen point, each next one a point chosen with
    probability proportional to its squared distance from the nearest
    centre chosen so far.  Each choice is one pass: every point gets the
    seeded exponential key log(u) / weight, and the largest key per run
    wins (a weighted sample of one); partitions return their best row per
    run.  Points already chosen have weight 0 and are never chosen again."""
    chosen: list[list[list[float]]] = [[] for _ in range(runs)]
    source = points.select(id_col, *zcols)
    schema = ", ".join(["run int", "key double", "id bigint"] + [f"`{z}` double" for z in zcols])
    for step in range(k):
        C = [np.asarray(c, dtype=float) for c in chosen]

        def pick(batches, C=C, step=step):
            best: dict[int, tuple] = {}
            for b in batches:
                X = b[zcols].to_numpy(dtype=float)
                ids = b[id_col].to_numpy()
                for r in range(runs):
                    if step == 0:
                        w = np.ones(len(X))
                    else:
                        w = nearest_np(X, C[r])[1]
                    u = _uniform(ids, r, step, seed)
                    with np.errstate(divide="ignore"):
                        key = np.where(w > 0, np.log(u) / np.where(w > 0, w, 1.0), -np.inf)
                    i = int(np.argmax(key))
                    cand = (float(key[i]), -int(ids[i]), X[i].tolist())
                    if np.isfinite(cand[0]) and (r not in best or cand[:2] > best[r][:2]):
                        best[r] = cand
            rows = [[r, kk, -neg] + x for r, (kk, neg, x) in best.items()]
            yield pd.DataFrame(rows, columns=["run", "key", "id"] + zcols)

        parts = source.mapInPandas(pick, schema)
        rows = (parts.groupBy("run").agg(F.max_by(F.struct("key", (-F.col("id")).alias("neg"), *zcols),
                                                  F.struct("key", (-F.col("id")).alias("neg"))).alias("b"))
                .select("run", "b.key", (-F.col("b.neg")).alias("id"), *[F.col(f"b.`{z}`") for z in zcols])
                .collect())
        winners: dict[int, tuple] = {}
        for row in rows:
            cand = (row["key"], -row["id"], [row[z] for z in zcols])
            if row["run"] not in winners or cand[:2] > winners[row["run"]][:2]:
                winners[row["run"]] = cand
        for r in range(runs):
            if r in winners:
                chosen[r].append(winners[r][2])
            elif chosen[r]:
                chosen[r].append(list(chosen[r][-1]))  # fewer distinct points than k
    return chosen


def materialize_points(points: DataFrame) -> DataFrame:
    """Checkpoint the points every step scans, cutting the cleaning lineage."""
    return cut_lineage(points)
