"""Packing documents into training sequences of one length.

Only the number of pieces of each length matters for the plan, so it is made
on the driver from at most ``capacity`` counts, however many pieces there
are, and places whole runs of equal pieces at a time.  Sets of pieces that
dominate every other way to fill a sequence are fixed first; the rest is
placed longest first, each piece where the least room remains.  Spark numbers
the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedsight.llm.encoding import encoder, in_parts, tokenizer_path
from seedsight.llm.tables import partitions, read, saved

SEQUENCE = 2048
END_ID = 0


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = SEQUENCE,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every row: id, piece, start, length, ids_crc32.

    A text's ids and ``end_id`` form one piece if they fit into ``capacity``;
    longer ones are cut so that only the first piece may be shorter.  Null
    texts count as empty and leave the end id alone."""
    schema = f"{id_col} {dict(docs.dtypes)[id_col]}, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            ids, starts = encoder(tokenizer).encode(batch.column(1), end_id)
            rows = []
            for row, (start, n) in enumerate(zip(starts.tolist(), np.diff(starts).tolist())):
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(row, piece, a, b - a, zlib.crc32(ids[start + a:start + b]))
                         for piece, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            row, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            rest[0] = rest[0].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *map(pa.array, rest)],
                                             [id_col, "piece", "start", "length", "ids_crc32"])

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


class Plan:
    """Places for runs of equal pieces.  ``runs`` holds, in order of creation,
    (length, first number, first sequence, pieces a sequence, offset): the
    pieces of a length are numbered from 0."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left = {k: n for k, n in counts.items() if n}
        self.capacity, self.sequences = capacity, 0
        self.numbered = dict.fromkeys(self.left, 0)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.fix_dominating()
        self.best_fit()

    def place(self, length: int, n: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append((length, self.numbered[length], sequence, each, offset))
        self.numbered[length] += n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]

    def fills(self, lengths: list[int], least: int, room: int) -> bool:
        """Whether some of the remaining pieces have a total over ``least`` and at most ``room``."""
        sums, mask = 1, (1 << room + 1) - 1
        for k in lengths:
            n, step = min(self.left[k], room // k), 1
            while n > 0:
                take = min(step, n)
                sums |= sums << take * k & mask
                n, step = n - take, step * 2
        return sums >> least + 1 > 0

    def fix_dominating(self) -> None:
        """Fix a piece with its longest partner wherever no set of other
        pieces fills the rest better: exchanging them never costs a sequence."""
        order = sorted(self.left)
        for length in reversed(order):
            while length in self.left:
                room = self.capacity - length
                alone = self.left[length] == 1
                fitting = [k for k in order[:bisect_left(order, room + 1)]
                           if k in self.left and not (alone and k == length)]
                partner = fitting[-1] if fitting else 0
                if partner != room and self.fills(fitting, partner, room):
                    break
                if partner == length:
                    n = self.left[length] // 2
                    self.place(length, 2 * n, self.sequences, 2, 0)
                else:
                    n = min(self.left[length], self.left[partner]) if partner else self.left[length]
                    self.place(length, n, self.sequences, 1, 0)
                    if partner:
                        self.place(partner, n, self.sequences, 1, length)
                self.sequences += n

    def best_fit(self) -> None:
        """Place the rest, longest first, where the least room remains."""
        open_: list[tuple[int, int, int]] = []  # room, first sequence, sequences
        for length in sorted(self.left, reverse=True):
            while n := self.left.get(length, 0):
                at = bisect_left(open_, (length,))
                if at == len(open_):
                    fresh = -(-n // (self.capacity // length))
                    insort(open_, (self.capacity, self.sequences, fresh))
                    self.sequences += fresh
                    continue
                room, first, many = open_.pop(at)
                each, offset = room // length, self.capacity - room
                full, rest = min(many, n // each), 0
                if full:
                    self.place(length, full * each, first, each, offset)
                    self.reopen(open_, room - each * length, first, full)
                elif n:
                    full, rest = 1, n
                    self.place(length, n, first, n, offset)
                    self.reopen(open_, room - rest * length, first, 1)
                self.reopen(open_, room, first + full, many - full)

    @staticmethod
    def reopen(open_: list[tuple[int, int, int]], room: int, first: int, many: int) -> None:
        if room and many:
            insort(open_, (room, first, many))


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Takes a stored table with a column ``length`` of 1 to ``capacity``; its
    rows need not be unique.  An empty table stays empty."""
    names = pieces.columns
    # a length may hold any share of the rows: number them within slices, then add the slices before
    dealt = pieces.withColumn("slice", F.pmod(F.xxhash64(*names), F.lit(partitions(pieces.sparkSession))))
    sizes = dealt.groupBy("length", "slice").count()
    counts = {int(r["length"]): int(r["n"]) for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = np.array(sorted(Plan(counts, capacity).runs), np.int64).reshape(-1, 5).T
    before = sizes.select("length", "slice", (F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
                                              - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "slice").orderBy(*names)) - 1
    numbered = (dealt.withColumn("place", place).join(before, ["length", "slice"])
                .select(*names, (F.col("place") + F.col("before")).alias("number")))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, sequences, each, offsets = runs
        keys = lengths << 48 | firsts
        for batch in batches:
            length, number = (np.asarray(batch.column(batch.schema.get_field_index(c))).astype(np.int64)
                              for c in ("length", "number"))
            at = np.searchsorted(keys, length << 48 | number, "right") - 1
            turn = number - firsts[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences[at] + turn // each[at]),
                 pa.array(offsets[at] + turn % each[at] * length)], schema.names)

    return numbered.mapInArrow(look_up, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every token piece of ``docs`` with its sequence and place there."""
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")
    return pack(saved(cut_pieces(docs, path), "pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"))
