"""Matching names of the same things between two sources that spell them differently.

Names meet when they share one of their rarest words.  In a name of two words
the second rarest may be one that a large part of all names has, so names
should meet by their rarest word first, and by two only if that settles nothing.
Pairs are compared word by word, where a word may be abbreviated, lack its
accents or be cut short with its name.  Evidence from outside the names may
be added, and in the end every name has one partner at most.
"""

from __future__ import annotations

import re
import unicodedata
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedsight.session import cut_lineage

#: letters by which two words meet
STEM = 4
#: what an abbreviated word counts beside an equal one
SHORT = 0.95
#: words that are less alike than this are different words
ALIKE = 0.75


def words(name: str) -> list[str]:
    """The words of ``name`` in lower case, without accents and punctuation."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    return re.findall(r"\w+", plain.casefold().replace("'", "").replace(".", " "))


def word_likeness(a: str, b: str) -> float:
    """1 for equal words, SHORT if one abbreviates the other, less for similar ones and 0 for others."""
    if a == b:
        return 1.0
    short, long = sorted((a, b), key=len)
    letters = iter(long)
    if len(short) < len(long) and short[0] == long[0] and all(c in letters for c in short) and (len(short) <= 4 or long.startswith(short)):
        return SHORT
    ratio = SequenceMatcher(None, a, b, autojunk=False).ratio()
    return ratio * SHORT if ratio >= ALIKE else 0.0


def name_likeness(a: str, b: str) -> float:
    """How surely two names mean the same, from 0 to 1: the likeness of their
    words, paired in order, over the number of words.  A name that is the
    other's beginning, and long enough not to be one by chance, was cut short."""
    x, y = words(a), words(b)
    if not x or not y:
        return 0.0
    best = [0.0] * (len(y) + 1)
    for u in x:
        before = 0.0  # the best without u and without the word at hand
        for j, v in enumerate(y, 1):
            before, best[j] = best[j], max(best[j], best[j - 1], before + word_likeness(u, v))
    score = 2 * best[-1] / (len(x) + len(y))
    short, long = sorted((" ".join(x), " ".join(y)), key=len)
    return max(score, SHORT) if len(x) > 1 and len(short) >= 20 and long.startswith(short) else score


def _stems(names: DataFrame, column: str, letters: int | None) -> DataFrame:
    """``column`` and ``stem``, a row for each word or its first ``letters``."""
    def run(batches):
        for b in batches:
            found = b.assign(stem=[sorted({w[:letters] for w in words(n)}) for n in b[column]])
            yield found.explode("stem").dropna()

    return names.select(column).mapInPandas(run, f"`{column}` string, stem string")


def candidates(left: DataFrame, right: DataFrame, rarest: int = 2, letters: int | None = STEM) -> DataFrame:
    """Pairs of ``left`` and ``right`` names that share one of their ``rarest`` words, with their ``likeness``.

    Words are the same if their first ``letters`` are, or all letters if that is None."""
    tasks = 4 * left.sparkSession.sparkContext.defaultParallelism  # comparing takes long for few bytes
    left, right = cut_lineage(_stems(left, "left", letters)), cut_lineage(_stems(right, "right", letters))
    count = lambda stems, name: stems.groupBy("stem").agg(F.count("*").alias(name))
    often = count(left, "l").join(count(right, "r"), "stem").select("stem", (F.col("l") * F.col("r")).alias("often"))

    def rare(stems: DataFrame, column: str) -> DataFrame:
        order = Window.partitionBy(column).orderBy("often", "stem")
        return stems.join(often, "stem").withColumn("place", F.row_number().over(order)).where(F.col("place") <= rarest).select(column, "stem")

    def run(batches):
        for b in batches:
            yield b.assign(likeness=[*map(name_likeness, b["left"], b["right"])] if len(b) else pd.Series(dtype=float))

    return (rare(left, "left").join(rare(right, "right"), "stem").select("left", "right")
            .repartition(tasks, "left", "right").distinct()
            .mapInPandas(run, "left string, right string, likeness double"))


def one_to_one(pairs: DataFrame) -> DataFrame:
    """Of ``pairs`` (left, right, score) those in which both have no better free partner.

    Pairs that are each other's first choice are taken, their names leave, and
    the rest choose again.  Ties go by the names, so every round takes some."""
    found, rest = pairs.limit(0), cut_lineage(pairs)
    while not rest.isEmpty():
        first = lambda side: F.row_number().over(Window.partitionBy(side).orderBy(F.desc("score"), "left", "right"))
        taken = cut_lineage(rest.withColumn("a", first("left")).withColumn("b", first("right"))
                            .where("a = 1 and b = 1").drop("a", "b"))
        found = found.union(taken)
        rest = cut_lineage(rest.join(taken.select("left"), "left", "left_anti").join(taken.select("right"), "right", "left_anti")
                           .select(pairs.columns))
    return found
