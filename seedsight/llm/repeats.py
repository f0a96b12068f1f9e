"""Passages that repeat an earlier document, word for word.

A window of words is judged by whether it also starts in a document with a
smaller id.  Windows are taken in runs: neighbours that share the smallest
hash of their short n-grams, their anchor.  Equal windows have equal anchors,
so most text is settled by comparing whole runs.  Where an anchor stands in
different runs, their words go to one shard, which holds all runs of some
anchors in a compressed FM-index.  The runs are streamed through it by backward
search, which tells for each word how far an earlier document agrees from there
on; stretches where that is a window or more are repeats.  An anchor with more
words than a shard may hold is settled by comparing hashes of its windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.llm.encoding import in_parts
from seedsight.llm.fm_index import FMIndex
from seedsight.llm.tables import read, saved
from seedsight.llm.words import mixed, ngrams, powers, words

WINDOW = 50
ANCHOR = 16
#: words in the index of one shard, about
SHARD = 250_000
#: windows of a run that are kept together
STRETCH = 64


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_runs(hashes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash of all words, first window and number of windows of each run of a text."""
    if len(hashes) < window:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    grams = ngrams(hashes, anchor)
    least = sliding_least(grams, window - anchor + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    many = np.diff(np.concatenate([first, [len(least)]]))
    up, down = powers(1 << max(16, len(hashes).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(grams * up[:len(grams)])])  # of n-grams: sums of few different words may cancel out
    content = mixed((sums[first + many + window - anchor] - sums[first]) * down[first] + many.astype(np.uint64))
    return least[first], content, first, many


def _runs(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = words(batch.column(1))
            parts = [window_runs(found.hashes[a:b], window, anchor) for a, b in zip(found.rows, found.rows[1:])]
            row = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
            least, content, first, many = map(np.concatenate, zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(least.view(np.int64)), pa.array(content.view(np.int64)),
                 pa.array(first.astype(np.int32)), pa.array(many.astype(np.int32))],
                ["id", "anchor", "content", "first", "many"])

    return docs.mapInArrow(run, f"id {docs.dtypes[0][1]}, anchor long, content long, first int, many int")


def _stretches(texts: DataFrame, window: int) -> DataFrame:
    """The words (hashes, 8 bytes each) of the ``runs`` of each text, in
    stretches of STRETCH windows; ``start`` is the first window's place in the run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, most=1_000_000):
            found = words(batch.column(1))
            rows, stretches = [], []
            for row, (a, runs) in enumerate(zip(found.rows.tolist(), batch.column(2).to_pylist())):
                for r in runs:
                    for start in range(0, r["many"], STRETCH):
                        first = a + r["first"] + start
                        last = first + min(STRETCH, r["many"] - start) + window - 1
                        rows.append(row)
                        stretches.append((r["anchor"], r["large"], r["content"], start, found.hashes[first:last].tobytes()))
            columns = zip(*stretches) if stretches else [()] * 5
            kinds = pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)],
                ["id", "anchor", "large", "content", "start", "words"])

    return texts.mapInArrow(run, f"id {texts.dtypes[0][1]}, anchor long, large boolean, content long, start int, words binary")


def _search(stretches: DataFrame, window: int, shard: int) -> DataFrame:
    """Parts of stretches whose windows also start in a text with a smaller id:
    ``id``, ``content``, ``first`` (in the run) and ``many``."""
    names = ["id", "content", "first", "many"]

    def judge(part: pa.Table) -> pa.RecordBatch:
        part = part.combine_chunks()
        held = [np.frombuffer(w.as_buffer(), np.uint64) for w in part["words"]]
        starts = np.concatenate([[0], np.cumsum([*map(len, held)])])
        _, owners = np.unique(part["id"].to_numpy(), return_inverse=True)
        long = FMIndex(np.concatenate(held), starts, owners, window).earlier_matches() >= window
        change = np.diff(np.concatenate([[False], long, [False]]).astype(np.int8))
        first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        row = np.searchsorted(starts, first, "right") - 1  # no window starts at a stretch's last words
        place = part["start"].to_numpy()[row] + first - starts[row]
        of = part.select(["id", "content"]).take(pa.array(row)).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [*(pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in of.columns),
             pa.array(place.astype(np.int32)), pa.array((last - first).astype(np.int32))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fills each shard with whole anchors, which come one after the other."""
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchors = batch.column(1).to_numpy()
            sizes = np.asarray(pa.compute.binary_length(batch.column(4))).astype(np.int64) // 8
            begin = 0
            last = waiting[-1].column(1)[-1].as_py() if waiting else None
            for at in np.flatnonzero(np.concatenate([[len(anchors) > 0 and last != anchors[0]], anchors[1:] != anchors[:-1]])):
                size += int(sizes[begin:at].sum())
                if at > begin:
                    waiting.append(batch.slice(begin, at - begin))
                begin = int(at)
                if size >= shard:
                    yield judge(pa.Table.from_batches(waiting))
                    waiting, size = [], 0
            size += int(sizes[begin:].sum())
            if len(anchors) > begin:
                waiting.append(batch.slice(begin))
        if waiting:
            yield judge(pa.Table.from_batches(waiting))

    shards = stretches.select("id", "anchor", "content", "start", "words").repartition("anchor").sortWithinPartitions("anchor")
    return shards.mapInArrow(run, f"id {stretches.dtypes[0][1]}, content long, first int, many int")


def _compare(stretches: DataFrame, window: int) -> DataFrame:
    """The same result as a search, by the hash of every single window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [ngrams(np.frombuffer(w.as_buffer(), np.uint64), window) for w in batch.column(3)]
            many = np.array([*map(len, grams)], np.int64)
            row = np.repeat(np.arange(len(many)), many)
            place = batch.column(2).to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(row)) for i in (0, 1)), pa.array(place.astype(np.int32)),
                 pa.array(np.concatenate([np.empty(0, np.uint64), *grams]).view(np.int64))], ["id", "content", "first", "window"])

    single = saved(stretches.select("id", "content", "start", "words").mapInArrow(
        run, f"id {stretches.dtypes[0][1]}, content long, first int, window long"), "windows")
    # stored, so that Spark can split the join where one window stands in very many texts
    seen = saved(single.groupBy("window").agg(F.min("id").alias("before"), F.max("id").alias("last_id"))
                 .where("before < last_id").drop("last_id"), "repeated-windows")
    return single.join(seen, "window").where("id > before").select("id", "content", "first", F.lit(1).alias("many"))


def _without(texts: DataFrame, window: int) -> DataFrame:
    """Each text without the words that its ``runs`` of windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = words(batch.column(1))
            data = found.data.tobytes()
            n_words, n_removed, kept = [], [], []
            for a, b, runs in zip(found.rows.tolist(), found.rows[1:].tolist(), batch.column(2).to_pylist()):
                change = np.zeros(b - a + 1, np.int64)
                for r in runs or ():
                    change[r["first"]] += 1
                    change[r["first"] + r["many"] + window - 1] -= 1
                stay = np.flatnonzero(np.cumsum(change)[:-1] == 0) + a
                n_words.append(b - a)
                n_removed.append(b - a - len(stay))
                kept.append(b" ".join([data[x:y] for x, y in zip(found.begins[stay].tolist(), found.ends[stay].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    return texts.mapInArrow(run, f"id {texts.dtypes[0][1]}, n_words long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, shard: int = SHARD,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by spaces.

    A word goes if a window of ``window`` words that covers it also starts in
    a text with a smaller id.  Texts shorter than a window stay; null texts
    have no words.  Ids are expected to be unique; a row without one loses
    nothing and counts against no other."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = saved(_runs(texts.where("id is not null"), window, anchor), "window-runs")
    earliest = saved(runs.groupBy("content").agg(F.min(F.struct("id", "first", "many", "anchor")).alias("at"),
                                                 F.max("id").alias("last_id")).select("content", "last_id", "at.*"), "distinct-runs")
    whole = (runs.join(earliest.where("id < last_id").select("content", F.col("id").alias("before")), "content")
             .where("id > before").select("id", F.array(F.struct("first", "many")).alias("runs")))
    held = F.sum(F.col("many") + (window - 1) * F.ceil(F.col("many") / STRETCH))
    several = earliest.groupBy("anchor").agg(
        F.min("content").alias("a"), F.max("content").alias("b"), F.min("id").alias("x"), F.max("id").alias("y"),
        (held > shard).alias("large")).where("a < b and x < y")
    open_runs = (earliest.join(several.select("anchor", "large"), "anchor").groupBy("id")
                 .agg(F.collect_list(F.struct("anchor", "large", "content", "first", "many")).alias("runs")))
    stretches = saved(_stretches(texts.join(open_runs, "id"), window), "stretches")
    found = _search(stretches.where("not large"), window, shard).union(_compare(stretches.where("large"), window))
    # a document may hold the same run more than once
    parts = found.groupBy("id", "content").agg(F.collect_list(F.struct("first", "many")).alias("parts"))
    alone = runs.select("id", "content", F.col("first").alias("begin")).join(parts, ["id", "content"]).select(
        "id", F.transform("parts", lambda p: F.struct((F.col("begin") + p["first"]).alias("first"), p["many"].alias("many"))).alias("runs"))
    covered = whole.union(alone).groupBy("id").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    return _without(texts.join(covered, "id", "left"), window).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    rest = remove_repeats(read(spark, folder, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
