"""Exact Jaccard join of documents on their word n-grams.

N-grams are put in one order for all sets, those of few texts first.  A set of
size s that is similar to another shares ``similarity * s`` n-grams with it at
least, so that both have one of them among the first of their own, of which the
index holds as many as it takes.  N-grams of passages that many texts share come
last and are hardly ever there.  How many texts have an n-gram is counted in a
table of fixed size, where n-grams may share a cell: that can lengthen the work,
but no pair is lost.  Sets that share an entry are compared exactly.

The n-grams of a passage are entries of the same sets.  Those count as one
entry, with each set's first place among them: sets meet once for a passage,
however long it is.

A group of near copies shares many entries.  Each member is compared with one
other first, the one that has the fewest n-grams of its own, and this is repeated with other
hubs while it joins some.  Only members that this leaves apart meet in pairs, and only if their sizes, the
places of the shared n-gram and the parities of their n-grams' hashes allow it: sets differ in at least as
many n-grams as they do in parities.

That finds the groups, but not all similar pairs in them.  To count those, each
group's sets are dealt into blocks of bounded size, every two blocks of a group
are compared set by set, and only the counts leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedsight.llm.components import components
from seedsight.llm.encoding import in_parts
from seedsight.llm.tables import read, saved
from seedsight.llm.words import mixed, ngrams, words

#: cells in which the texts of an n-gram are counted, and the pieces in which the counts are added up
CELLS, PIECES = 1 << 22, 64
ELEMENT = np.uint64((1 << 48) - 1)
#: 64-bit words of parities for each set
PARITIES = 16
#: sets over this size have more words of parities besides: they differ in most of the first even if similar
LARGE, MORE_PARITIES = 1500, 128
#: times that members of a group are compared with one of them before the rest meet in pairs
HUBS = 2
#: n-grams in a block of sets whose links are counted together, about
BLOCK = 500_000


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes (48 bits) of each text, and where each
    text's begin.  Fewer than ``n`` words count as one n-gram; none as none."""
    found = words(texts, lower=True)
    grams = ngrams(found.hashes, n)
    sizes = np.diff(found.rows)
    row = np.repeat(np.arange(len(sizes)), np.maximum(sizes - n + 1, 0))
    at = np.arange(len(row)) - np.repeat(np.cumsum(np.maximum(sizes - n + 1, 0)) - np.maximum(sizes - n + 1, 0),
                                         np.maximum(sizes - n + 1, 0)) + found.rows[row]
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    few = [int(ngrams(found.hashes[found.rows[i]:found.rows[i + 1]], int(sizes[i]))[0]) for i in short]
    keys = np.concatenate([row, short]).astype(np.uint64) << np.uint64(48) | (
        np.concatenate([grams[at], np.array(few, np.uint64)]) & ELEMENT)
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys & ELEMENT, np.searchsorted(keys >> np.uint64(48), np.arange(len(sizes) + 1))


def commonness(docs: DataFrame, n: int) -> np.ndarray:
    """For each cell of n-grams about eight times the logarithm of the number of texts that have them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.uint32)
        for batch in in_parts(batches):
            np.add.at(counts, mixed(ngram_sets(batch.column(1), n)[0]) % np.uint64(CELLS), np.uint32(1))
        if counts.any():
            pieces = np.minimum(counts, 255).astype(np.uint8).reshape(PIECES, -1)
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([p.tobytes() for p in pieces])], ["piece", "counts"])

    def add(found: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CELLS // PIECES)
        for counts in found["counts"]:
            total += np.frombuffer(counts, np.uint8)
        return pd.DataFrame({"piece": found["piece"][:1], "counts": [np.rint(8 * np.log2(1 + total)).astype(np.uint8).tobytes()]})

    schema = "piece int, counts binary"
    found = dict(docs.mapInArrow(count, schema).groupBy("piece").applyInPandas(add, schema).collect())  # always 4 MB
    return np.frombuffer(b"".join(found[i] for i in sorted(found)) or bytes(CELLS), np.uint8)


def index_entries(elements: np.ndarray, starts: np.ndarray, common: np.ndarray,
                  similarity: Fraction) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, entry and place of the rarest n-grams of each set: as many as hold one of any similar set's."""
    sizes = np.diff(starts)
    spread = mixed(elements)
    # rows are below 2 ** 16; n-grams that are equal in the other 48 bits count as one here
    keys = (np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64) << np.uint64(48)
            | common[spread % np.uint64(CELLS)].astype(np.uint64) << np.uint64(40) | spread >> np.uint64(24))
    keys.sort()
    places = np.arange(len(keys)) - np.repeat(starts[:-1], sizes)
    needed = -(-sizes * similarity.numerator // similarity.denominator)
    first = places <= np.repeat(sizes - needed, sizes)
    return (keys[first] >> np.uint64(48)).astype(np.int64), keys[first] & ELEMENT, places[first]


def set_names(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each whole set; 0 for empty ones."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(elements + BASE_NAME))])
    return np.where(np.diff(starts) > 0, mixed(sums[starts[1:]] - sums[starts[:-1]]), np.uint64(0)).view(np.int64)


BASE_NAME = np.uint64(0x2545F4914F6CDD1D)


def parities(elements: np.ndarray, starts: np.ndarray, words: int, over: int = -1) -> pa.Array:
    """For each set whether an odd number of its elements falls into each of
    64 * ``words`` cells; nothing for sets of ``over`` elements or fewer."""
    cells, sizes = 64 * words, np.diff(starts)
    given = sizes > over
    row = np.repeat((np.cumsum(given) - 1) * cells, sizes)
    held = np.repeat(given, sizes)
    places = row[held] + (elements[held] % cells).astype(np.int64)
    odd = np.bincount(places, minlength=cells * int(given.sum())) % 2
    ends = np.concatenate([[0], np.cumsum(given)]) * words
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.packbits(odd.astype(np.uint8)).view(np.int64)))


def _describe(docs: DataFrame, n: int) -> DataFrame:
    """id, ``n_shingles``, ``set_id`` (equal for equal sets), ``parities`` and ``more_parities`` of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            elements, starts = ngram_sets(batch.column(1), n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(starts)), pa.array(set_names(elements, starts)),
                 parities(elements, starts, PARITIES), parities(elements, starts, MORE_PARITIES, LARGE)],
                ["id", "n_shingles", "set_id", "parities", "more_parities"])

    return docs.mapInArrow(run, f"id {docs.dtypes[0][1]}, n_shingles long, set_id long, parities array<long>, more_parities array<long>")


def _index(docs: DataFrame, n: int, common: np.ndarray, similarity: Fraction) -> DataFrame:
    """``entry``, ``place``, ``size`` and ``set_id`` for all entries of all sets; a task names equal sets once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named: set[int] = set()
        for batch in in_parts(batches, most=1_000_000):
            elements, starts = ngram_sets(batch.column(1), n)
            names = set_names(elements, starts)
            fresh = np.zeros(len(names), bool)
            for row, name in enumerate(names.tolist()):
                fresh[row] = name not in named
                named.add(name)
            rows, entries, places = index_entries(elements, starts, common, similarity)
            new = fresh[rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries[new].view(np.int64)), pa.array(places[new], pa.int32()),
                 pa.array(np.diff(starts)[rows[new]], pa.int32()), pa.array(names[rows[new]])],
                ["entry", "place", "size", "set_id"])

    return docs.mapInArrow(run, "entry long, place int, size int, set_id long")


def _elements(docs: DataFrame, n: int) -> DataFrame:
    """``set_id`` and ``elements`` (8 bytes each) of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            elements, starts = ngram_sets(batch.column(1), n)
            data = elements.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_names(elements, starts)),
                 pa.array([data[8 * a:8 * b] for a, b in zip(starts, starts[1:])], pa.binary())], ["set_id", "elements"])

    return docs.mapInArrow(run, "set_id long, elements binary")


def _may_be_similar(similarity: Fraction) -> Column:
    """Whether the sets of a pair (x and y, each with size and parities) can be similar."""
    apart = sum((F.bit_count(F.get("x.parities", F.lit(i)).bitwiseXOR(F.get("y.parities", F.lit(i))))
                 for i in range(PARITIES)), F.lit(0))
    more = F.aggregate(F.zip_with("x.more_parities", "y.more_parities", lambda p, q: F.coalesce(F.bit_count(p.bitwiseXOR(q)), F.lit(0))),
                       F.lit(0), lambda total, n: total + n)
    top, bottom = similarity.numerator, similarity.denominator
    least, most = F.least("x.size", "y.size"), F.greatest("x.size", "y.size")
    allowed = (least + most) * (bottom - top)
    return (least * bottom >= most * top) & (apart * (bottom + top) <= allowed) & (more * (bottom + top) <= allowed)


def _verified(pairs: DataFrame, texts: DataFrame, sets: DataFrame, n: int, similarity: Fraction) -> tuple[DataFrame, DataFrame]:
    """The stored ``pairs`` (a, b) whose sets are similar, and the elements of
    all sets in ``pairs``.  Only their texts are read again."""
    top, bottom = similarity.numerator, similarity.denominator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                shared = np.count_nonzero(both[1:] == both[:-1])
                good.append(bottom * shared >= top * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    met = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = met.join(sets, "set_id").select(F.col("first_id").alias("id"))
    elements = saved(_elements(texts.join(wanted, "id", "left_semi"), n), "elements")
    side = lambda name: elements.select(F.col("set_id").alias(name), F.col("elements").alias(f"{name}_elements"))
    return saved(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_elements", "b_elements")
                 .mapInArrow(run, "a long, b long").distinct(), "similar"), elements


class Block(NamedTuple):
    """Different sets by size: their names, all their elements, and where each set's begin."""

    names: np.ndarray
    elements: np.ndarray
    starts: np.ndarray


def _block(sets: pa.StructArray) -> Block:
    """The block of rows of ``set_id`` and ``elements``, which may repeat."""
    names, data = sets.flatten()
    names, first = np.unique(np.asarray(names), return_index=True)
    held = [np.frombuffer(data[i].as_buffer(), np.uint64) for i in first.tolist()]
    sizes = np.array([*map(len, held)])
    order = np.argsort(sizes, kind="stable")
    return Block(names[order], np.concatenate([held[i] for i in order]), np.concatenate([[0], np.cumsum(sizes[order])]))


def count_similar(x: Block, y: Block | None, similarity: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Names of sets and how many similar ones each has in the other block;
    in its own block, without ``y``."""
    top, bottom = similarity.numerator, similarity.denominator
    other = x if y is None else y
    numbers = np.unique(np.concatenate([x.elements, other.elements]), return_inverse=True)[1]
    own, others = numbers[:len(x.elements)], numbers[len(x.elements):]
    sizes, held = np.diff(other.starts), np.zeros(len(numbers), np.uint8)
    found, met = np.zeros(len(x.names), np.int64), np.zeros(len(other.names), np.int64)
    for i, (a, b) in enumerate(zip(x.starts, x.starts[1:])):
        low = max(np.searchsorted(sizes * bottom, (b - a) * top), i + 1 if y is None else 0)
        high = np.searchsorted(sizes * top, (b - a) * bottom, "right")
        if low >= high:
            continue
        begin = other.starts[low]
        held[own[a:b]] = 1
        shared = np.add.reduceat(held[others[begin:other.starts[high]]], other.starts[low:high] - begin, dtype=np.int64)
        held[own[a:b]] = 0
        similar = bottom * shared >= top * (b - a + sizes[low:high] - shared)
        found[i] = np.count_nonzero(similar)
        met[low:high] += similar
    return np.concatenate([x.names, other.names]), np.concatenate([found, met])


def _links(grouped: DataFrame, elements: DataFrame, similarity: Fraction, block: int) -> DataFrame:
    """``set_id`` and ``links``, the number of other sets similar to it, for the sets in ``grouped``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column(0), batch.column(1)):
                names, counts = count_similar(_block(x.values), _block(y.values) if y.is_valid else None, similarity)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(counts)], ["set_id", "links"]).filter(pa.array(counts > 0))

    number = saved(grouped.groupBy("component").agg(F.ceil(F.sum("size") / block).alias("blocks")), "groups")
    placed = grouped.join(number, "component").select("set_id", "component", F.pmod(F.xxhash64("set_id"), "blocks").alias("block"))
    blocks = saved(elements.join(placed, "set_id").groupBy("component", "block")
                   .agg(F.collect_list(F.struct("set_id", "elements")).alias("sets")), "blocks")
    pairs = (number.select("component", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("x"))
             .select("component", "x", F.explode(F.sequence("x", F.col("blocks") - 1)).alias("y")))
    side = lambda name: blocks.select("component", F.col("block").alias(name), F.col("sets").alias(f"{name}_sets"))
    within = pairs.where("x = y").join(side("x"), ["component", "x"]).select("x_sets", F.lit(None).cast(blocks.schema["sets"].dataType).alias("y_sets"))
    across = pairs.where("x < y").join(side("x"), ["component", "x"]).join(side("y"), ["component", "y"]).select("x_sets", "y_sets")
    return within.union(across).mapInArrow(run, "set_id long, links long").groupBy("set_id").agg(F.sum("links").alias("links"))


def with_partners(index: DataFrame, similarity: Fraction) -> DataFrame:
    """The rows of ``index`` but for sets that are similar to no other one of their entry, by sizes and places.

    Most n-grams that two texts have by chance go here.  Similar sets keep the first n-gram that they share: all that
    they have in common stands there or later, which limits the size of the other set."""
    top, both = similarity.numerator, similarity.numerator + similarity.denominator
    size = F.col("size").cast("long") * top
    reach = (F.col("size") - F.col("place")).cast("long") * both - size  # the other's size at most, times top
    by_size = Window.partitionBy("entry").orderBy("size")
    smaller = (F.max("reach").over(by_size.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("scaled")) & (
        F.first("scaled").over(by_size.rowsBetween(Window.unboundedPreceding, 0)) <= F.col("reach"))
    larger = F.lead("scaled").over(by_size) <= F.col("reach")
    return (index.select("*", size.alias("scaled"), reach.alias("reach"))
            .select(*index.columns, (F.coalesce(smaller, F.lit(False)) | F.coalesce(larger, F.lit(False))).alias("partner"))
            .where("partner").select(index.columns))


def shared_entries(index: DataFrame) -> DataFrame:
    """``entry``, ``place``, ``b``, ``a`` and ``times`` for the entries of ``index`` that several sets share.

    ``b`` is a set and ``a`` the one that has the fewest n-grams before the entry.  Entries of the same sets become
    one, of which ``times`` were put together in the row."""
    met = Window.partitionBy("entry")
    # set names are hashes: the sums of their halves, the least and the greatest tell which sets meet
    halves = F.shiftright("set_id", 32), F.col("set_id").bitwiseAND(F.lit((1 << 32) - 1))
    return (index.select("place", F.col("set_id").alias("b"), F.min(F.struct("place", "set_id")).over(met)["set_id"].alias("a"),
                         F.min("set_id").over(met).alias("first"), F.max("set_id").over(met).alias("last"),
                         *(F.sum(half).over(met).alias(f"sum_{i}") for i, half in enumerate(halves)))
            .where("first < last").groupBy(F.xxhash64("first", "last", "sum_0", "sum_1").alias("entry"), "b", "a")
            .agg(F.min("place").alias("place"), F.count("*").alias("times")).select("entry", "place", "b", "a", "times"))


def _grouped(docs: DataFrame, n: int, similarity: Fraction, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each row's id, ``n_shingles``, ``component_id`` and ``set_id``; the
    ``component`` and ``size`` of each set with links; and the elements of those sets, among others."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = saved(_describe(texts, n), "ngram-sets")
    met = Window.partitionBy("entry")
    shared = saved(shared_entries(with_partners(_index(texts, n, commonness(texts, n), similarity), similarity)), "entries")
    sets = saved(described.groupBy("set_id").agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("size"),
                                                 F.first("parities").alias("parities"),
                                                 F.first("more_parities").alias("more_parities")), "sets")
    members, marks = sets.select("set_id", "first_id", "size"), sets.drop("first_id")
    near = _may_be_similar(similarity)
    pairs = (shared.where("a <> b").groupBy("a", "b").agg(F.sum("times").alias("count")).join(marks.alias("x"), F.col("a") == F.col("x.set_id"))
             .join(marks.alias("y"), F.col("b") == F.col("y.set_id")).where(near)
             .groupBy("b").agg(F.max(F.struct("count", "a"))["a"].alias("a")).select("a", "b"))
    links, elements = _verified(saved(pairs, "pairs"), texts, members, n, similarity)

    def still_apart(joined: DataFrame) -> DataFrame:
        """``entry``, ``place``, ``b`` and ``component`` of the entries whose sets are not all joined, stored."""
        apart = (shared.groupBy("entry", "b").agg(F.min("place").alias("place"))
                 .join(joined.withColumnRenamed("node", "b"), "b", "left")
                 .select("entry", "place", "b", F.coalesce("component", "b").alias("component")))
        return saved(apart.select("*", F.min("component").over(met).alias("x"), F.max("component").over(met).alias("y"))
                     .where("x < y").drop("x", "y"), "apart")

    joined = components(links)
    rest = still_apart(joined)
    for turn in range(HUBS):
        # all sets of an entry are compared with one of them, and a set with one such hub alone; names are hashes, so
        # that flipping the same bits of all puts them into another random order
        flip = int(mixed(np.array([turn], np.uint64)).view(np.int64)[0])
        hub = F.min(F.col("b").bitwiseXOR(F.lit(flip))).over(met)
        pairs = (rest.select("b", "component", hub.bitwiseXOR(F.lit(flip)).alias("a")).distinct()
                 .join(joined.select(F.col("node").alias("a"), F.col("component").alias("other")), "a", "left")
                 .where(F.col("component") != F.coalesce("other", "a")).select("a", "b")
                 .join(marks.alias("x"), F.col("a") == F.col("x.set_id")).join(marks.alias("y"), F.col("b") == F.col("y.set_id"))
                 .where(near).groupBy("b").agg(F.min(F.col("a").bitwiseXOR(F.lit(flip))).bitwiseXOR(F.lit(flip)).alias("a")).select("a", "b"))
        more_links, more_elements = _verified(saved(pairs, "pairs"), texts, members, n, similarity)
        if more_links.isEmpty():
            break
        links, elements = links.union(more_links), elements.union(more_elements)
        joined = components(links)
        rest = still_apart(joined)
    marked = rest.join(marks.withColumnRenamed("set_id", "b"), "b")
    # of the n-grams that two sets share, none comes before the first
    enough = (F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) * (similarity.numerator + similarity.denominator)
              >= (F.col("x.size") + F.col("y.size")) * similarity.numerator)
    pairs = (marked.alias("x").join(marked.alias("y"), (F.col("x.entry") == F.col("y.entry")) & enough & near & (F.col("x.component") < F.col("y.component")))
             .select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct())
    more_links, more_elements = _verified(saved(pairs, "pairs"), texts, members, n, similarity)
    grouped = members.join(components(links.union(more_links)).withColumnRenamed("node", "set_id"), "set_id")
    first = grouped.groupBy("component").agg(F.min("first_id").alias("least"))
    least = grouped.join(first, "component").select("set_id", "least")
    named = members.join(least, "set_id", "left").select("set_id", F.coalesce("least", "first_id").alias("least"))
    rows = described.join(named, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"), "set_id")
    return rows, grouped.select("set_id", "component", "size"), elements.union(more_elements)


def similar_groups(docs: DataFrame, n: int = 5, similarity: float | Fraction = Fraction(4, 5),
                   id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id``, ``links``.

    Rows whose sets of word n-grams have at least this Jaccard ``similarity``
    are linked; ``component_id`` is the smallest id that links lead to.
    ``links`` counts all different sets that are similar to the row's own, each
    once however many rows have it.  Letters A-Z count as a-z.  Texts of fewer than ``n`` words are one
    n-gram; null texts and texts without words link with nothing, nor do rows
    without an id, unless an equal text has one.  Rows that repeat are all returned.
    """
    similarity = Fraction(similarity).limit_denominator(1000)
    rows, grouped, elements = _grouped(docs, n, similarity, id_col, text_col)
    return rows.join(_links(grouped, elements, similarity, block), "set_id", "left").select(
        id_col, "n_shingles", "component_id", F.coalesce("links", F.lit(0)).alias("links"))


def one_of_each_group(docs: DataFrame, n: int = 5, similarity: float | Fraction = Fraction(4, 5),
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the smallest id of their group."""
    rows, *_ = _grouped(docs, n, Fraction(similarity).limit_denominator(1000), id_col, text_col)
    others = rows.where(F.col(id_col) != F.col("component_id"))
    return docs.join(others.select(id_col), id_col, "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, by group."""
    return similar_groups(read(spark, folder, "documents"), 3, Fraction(9, 10))
