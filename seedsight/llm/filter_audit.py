"""How quality filters act together: what each removes, alone and after others.

Filters that overlap get credit for whatever they see first, so the same set
in another order looks different.  Documents are counted by the set of filters
that they fail; from those counts follow the removals of every coalition of
filters, and from the differences between coalitions each step of every order.
Shapley values share the removals fairly.  They solve a least-squares problem
whose weights depend on the number of filters alone, so it is solved once, in
exact fractions, and applied to all groups of documents.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.llm.tables import read, saved

SPACES = r"[\x20\x09-\x0D]+"
FILTERS = "ABCDE"


def solved(matrix: list[list[Fraction]]) -> list[list[Fraction]]:
    """The right-hand columns of a regular system of equations after elimination."""
    rows, n = [list(r) for r in matrix], len(matrix)
    for i in range(n):
        pivot = next(r for r in range(i, n) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [r[n:] for r in rows]


def shapley_weights(players: int) -> list[list[int]]:
    """For each player its weight on every coalition's worth (by bit mask); the
    weighted sum is the Shapley value times the number of orders.

    The values v are those for which the coalitions' sums of v come closest to
    their worths, by least squares with weight (n-1) / (C(n,s) s (n-s)) for a
    coalition of s, while all of v add up to the worth of everyone."""
    everyone = (1 << players) - 1
    inside = lambda player, coalition: coalition >> player & 1
    weight = [Fraction(0)] * (everyone + 1)
    for c in range(1, everyone):
        s = c.bit_count()
        weight[c] = Fraction(players - 1, comb(players, s) * s * (players - s))
    # normal equations, bordered by the constraint and its multiplier; one right-hand column for each coalition
    system = [[sum((weight[c] for c in range(everyone) if inside(i, c) and inside(j, c)), Fraction(0)) for j in range(players)]
              + [Fraction(1)] + [weight[c] * inside(i, c) for c in range(everyone + 1)] for i in range(players)]
    system.append([Fraction(1)] * players + [Fraction(0)] + [Fraction(c == everyone) for c in range(everyone + 1)])
    return [[int(x * factorial(players)) for x in row] for row in solved(system)[:players]]


def failures(text: Column) -> Column:
    """The filters A to D that ``text`` fails, as bits from the lowest on."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [F.size(words) < 100, 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
             100 * capitals > 10 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Documents by ``part`` and ``failed`` filters: ``n``, and how many of them are ``good`` and ``toxic``.

    A text is a copy (filter E) unless its id is the smallest of all rows with
    the text.  Copies are never listed: they are the rows less one for each text."""
    marks = labels.groupBy(id_col).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = docs.select(F.col(id_col), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                         F.sha2(text, 256).alias("digest"), failures(text).alias("failed"))
    rows = saved(judged.join(marks, id_col, "left").select(
        "digest", F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), "part", "failed",
                           F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")).alias("row")), "judged-texts")
    firsts = rows.groupBy("digest").agg(F.min("row").alias("row"))
    copy = 1 << FILTERS.index("E")
    change = F.array(*(F.struct(F.lit(c).alias("copy"), F.lit(n).alias("n")) for c, n in ((copy, -1), (0, 1))))
    counted = (rows.select("row.*", F.lit(copy).alias("copy"), F.lit(1).alias("n"))
               .union(firsts.select("row.*", F.inline(change))))
    return counted.groupBy("part", F.col("failed").bitwiseOR(F.col("copy")).alias("failed")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def audit(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``counts`` has ``part``, ``failed`` (bits), ``n``, ``good`` and ``toxic``.
    ``removed``, ``good_lost`` and ``toxic_lost`` leave at the step and ``kept``
    stay after it; ``redundant`` fail its filter but left before;
    ``unique_fails`` fail no other filter.  ``shapley`` is what the filter
    removes over all orders together.  Without documents there are no rows."""
    players, credit = len(filters), shapley_weights(len(filters))
    steps = []
    for order in permutations(range(players)):
        before = 0
        for step, f in enumerate(order):
            steps.append(["".join(filters[i] for i in order), step + 1, f, 1 << f, before, before | 1 << f])
            before |= 1 << f
    names = ["filter_order", "step", "f", "own", "before", "after"]
    listed = F.from_json(F.lit(json.dumps([dict(zip(names, s)) for s in steps])),
                         "array<struct<filter_order string, step int, f int, own int, before int, after int>>")
    sums = lambda chosen: F.aggregate(chosen, F.struct(*(F.lit(0).cast("long").alias(c) for c in ("n", "good", "toxic"))),
                                      lambda total, x: F.struct(*((total[c] + x[c]).alias(c) for c in ("n", "good", "toxic"))))
    removals = F.transform(F.sequence(F.lit(0), F.lit((1 << players) - 1)),
                           lambda c: sums(F.filter("cells", lambda x: x["failed"].bitwiseAND(c) != 0)))
    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))  # a cell for each set of filters
    tables = by_part.select("part", "cells", removals.alias("lost"), F.aggregate("cells", F.lit(0).cast("long"), lambda t, x: t + x["n"]).alias("all"))
    dot = lambda weights: F.aggregate(F.zip_with("lost", weights, lambda v, w: v["n"] * w), F.lit(0).cast("long"), lambda t, x: t + x)
    shares = F.transform(F.from_json(F.lit(json.dumps(credit)), "array<array<long>>"), dot)
    tables = tables.select("*", shares.alias("shares"))
    alone = F.aggregate(F.filter("cells", lambda x: x["failed"] == F.col("s.own")), F.lit(0).cast("long"), lambda t, x: t + x["n"])
    here, earlier = F.col("lost")[F.col("s.after")], F.col("lost")[F.col("s.before")]
    return tables.select("*", F.explode(listed).alias("s")).select(
        "part", "s.filter_order", "s.step", (F.col("all") - here["n"]).alias("kept"), (here["n"] - earlier["n"]).alias("removed"),
        (F.col("lost")[F.col("s.own")]["n"] - here["n"] + earlier["n"]).alias("redundant"), alone.alias("unique_fails"),
        (here["good"] - earlier["good"]).alias("good_lost"), (here["toxic"] - earlier["toxic"]).alias("toxic_lost"),
        F.col("shares")[F.col("s.f")].alias("shapley"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Five quality filters over all documents, by language, in every order."""
    return audit(failure_counts(read(spark, folder, "documents"), read(spark, folder, "labels")))
