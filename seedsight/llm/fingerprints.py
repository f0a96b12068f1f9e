"""Document fingerprints from terms of middling frequency.

Terms in a band of inverse document frequency make up the lexicon.  A text's
distinct lexicon terms are sorted and hashed for each of several random subsets
of the lexicon: an edit changes only the subsets that hold a changed term.
Subsets come in levels, each a quarter as dense as the one before, so that
short and long texts both have levels with a few terms to a subset.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedsight.llm.tables import saved

#: lexicon terms stand in at most one of LEAST texts and at least one of MOST
LEAST, MOST = 50, 5000
LEVELS, SUBSETS, DIGITS = 5, 16, 4
NONE = "-" * DIGITS


def terms(text: Column) -> Column:
    """The distinct runs of letters and digits of ``text`` in lower case."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(F.array_distinct(found), "")


def lexicon(docs: DataFrame, text_col: str = "text", low: float = math.log(LEAST),
            high: float = math.log(MOST)) -> DataFrame:
    """Hashes of the terms whose inverse document frequency over all of
    ``docs`` lies from ``low`` to ``high``, except those of one text alone.

    There are at most exp(``high``) times as many as a text has distinct terms
    on average, whatever the number of texts."""
    counts = docs.select(F.explode(terms(F.col(text_col))).alias("term")).groupBy(F.xxhash64("term").alias("term")).count()
    n = docs.count()
    return saved(counts.where(F.col("count").between(max(2.0, n * math.exp(-high)), max(2.0, n * math.exp(-low))))
                 .select("term"), "lexicon")


def subset_of(term: Column) -> Column:
    """The number of the lexicon subset that a term's hash belongs to."""
    level = F.lit(LEVELS - 1)
    for i in reversed(range(LEVELS - 1)):
        level = F.when(term.bitwiseAND(F.lit(4 ** (i + 1) - 1)) != 0, i).otherwise(level)
    return level * SUBSETS + F.pmod(F.shiftright(term, 2 * LEVELS), F.lit(SUBSETS))


def subset_hashes(found: Column) -> Column:
    """A short hash for each lexicon subset, one after the other, of the terms
    ``found`` that it holds; NONE for subsets without any."""
    low = F.lit((1 << 56) - 1)
    in_order = F.sort_array(F.transform(found, lambda t: F.shiftleft(subset_of(t), 56).bitwiseOR(t.bitwiseAND(low))))
    start = F.struct(F.lit(-1).cast("long").alias("subset"), F.lit(0).cast("long").alias("hash"), F.lit("").alias("out"))

    def closed(state: Column) -> Column:
        gap = (state["subset"] - F.length(state["out"]) / DIGITS).cast("int")
        digits = F.right(F.lpad(F.lower(F.hex(state["hash"])), 16, "0"), F.lit(DIGITS))
        return F.when(state["subset"] < 0, state["out"]).otherwise(F.concat(state["out"], F.repeat(F.lit(NONE), gap), digits))

    def add(state: Column, term: Column) -> Column:
        subset = F.shiftright(term, 56)
        same = subset == state["subset"]
        return F.struct(subset.alias("subset"), F.xxhash64(F.when(same, state["hash"]).otherwise(F.lit(0).cast("long")), term).alias("hash"),
                        F.when(same, state["out"]).otherwise(closed(state)).alias("out"))

    return F.rpad(F.aggregate(in_order, start, add, closed), LEVELS * SUBSETS * DIGITS, "-")


def fingerprints(docs: DataFrame, words: DataFrame, keys: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint`` in place of the text, for a lexicon ``words``.

    A fingerprint is 16 digits for all terms of the text, lexicon or not, and
    then the hashes of the subsets.  Null texts count as empty and have a
    fingerprint too.  Rows with equal ``keys`` count as one text.  Texts that
    are already partitioned by one of the keys are not shuffled."""
    others = [c for c in docs.columns if c not in (*keys, text_col)]
    # a term that each text has and the lexicon keeps: it bears the other columns, and texts without lexicon terms stay
    mark = F.lit(0).cast("long")
    every = docs.select(*keys, F.struct(F.lit(1).alias("one"), *others).alias("others"),
                        F.sort_array(F.transform(terms(F.col(text_col)), lambda t: F.xxhash64(t))).alias("every"))
    listed = every.select(*keys, "others", F.xxhash64("every").alias("whole"), F.explode(F.concat(F.array(mark), "every")).alias("term"))
    kept = words.union(words.sparkSession.range(1).select(mark.alias("term")))
    found = (listed.join(F.broadcast(kept), "term")
             .select(*keys, "term", F.when(F.col("term") == mark, F.struct("whole", "others")).alias("row"))
             .groupBy(*keys).agg(F.collect_set("term").alias("found"), F.max("row").alias("row")))
    whole = F.lower(F.lpad(F.hex("row.whole"), 16, "0"))
    return found.select(*keys, *(F.col(f"row.others.{c}").alias(c) for c in others),
                        F.concat(whole, subset_hashes(F.array_remove("found", mark))).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints have in common, from 0 to 1.

    Of the subsets in which either text has a term, the share with equal
    hashes; levels in which nearly every subset has terms are left out where
    sparser ones can tell.  Fingerprints of texts without lexicon terms are
    like only if equal."""
    def level(i: Column) -> Column:
        place = lambda k: F.lit(17) + (i * SUBSETS + k) * DIGITS
        both = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: F.struct(
            F.substring(a, place(k), F.lit(DIGITS)).alias("a"), F.substring(b, place(k), F.lit(DIGITS)).alias("b")))
        used = F.filter(both, lambda x: (x["a"] != NONE) | (x["b"] != NONE))
        return F.struct(F.size(used).alias("used"), F.size(F.filter(used, lambda x: x["a"] == x["b"])).alias("same"))

    def total(part: Column, name: str) -> Column:
        return F.aggregate(part, F.lit(0), lambda n, x: n + x[name])

    def share(levels: Column) -> Column:
        return F.when(total(levels, "used") == 0, 0.0).otherwise(total(levels, "same") / total(levels, "used"))

    def judge(levels: Column) -> Column:
        sparse = F.filter(levels, lambda x: x["used"].between(1, SUBSETS * 3 // 4))
        return F.when(F.size(sparse) > 0, share(sparse)).otherwise(share(levels))

    levels = F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), level)
    return F.when(a == b, 1.0).otherwise(F.get(F.transform(F.array(levels), judge), F.lit(0)))
