"""Token ids in Huffman-coded files.

Frequent ids get short codes: canonical ones of limited length, built from
the counts of all ids.  Each document is a block of its own with the bit
offset of every 128th id, so that a reader decodes all stretches of a batch
side by side, looking up one id of each at a time in a table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedsight.llm.encoding import encoder, in_parts, tokenizer_path
from seedsight.llm.tables import read, saved
from seedsight.session import scratch_dir

END_ID = 1
STRETCH = 128


def code_lengths(weights: np.ndarray, limit: int) -> np.ndarray:
    """Bits of each symbol in the best prefix code of at most ``limit`` bits
    (package-merge); ``weights`` are positive."""
    n = len(weights)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(weights, kind="stable")
    leaves = weights[order].astype(np.int64)
    packages, rounds = leaves[:0], []
    for _ in range(limit):
        both = np.concatenate([leaves, packages])
        by_weight = np.argsort(both, kind="stable")
        rounds.append(by_weight < n)
        both = both[by_weight[:len(both) // 2 * 2]]
        packages = both[::2] + both[1::2]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(rounds):
        k = np.count_nonzero(is_leaf[:take])
        lengths[:k] += 1
        take = 2 * (take - k)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code(NamedTuple):
    """A canonical code: ids by code value, their lengths, and the longest length."""

    ids: np.ndarray
    lengths: np.ndarray
    longest: int

    @classmethod
    def of(cls, ids: np.ndarray, counts: np.ndarray) -> Code:
        limit = max(16, len(ids).bit_length() + 2)
        lengths = code_lengths(counts, limit)
        order = np.lexsort([ids, lengths])
        return cls(ids[order], lengths[order], int(lengths.max(initial=1)))

    def values(self) -> np.ndarray:
        """Each code, left-aligned in ``longest`` bits."""
        width = 1 << (self.longest - self.lengths)
        return np.cumsum(width) - width

    def encode(self, docs: list[np.ndarray]) -> tuple[list[bytes], list[bytes]]:
        """The bits of each document, from a whole byte on, and its bit offsets."""
        sizes = np.array([len(x) for x in docs])
        flat = np.concatenate(docs) if docs else np.empty(0, np.int64)
        place = np.zeros(int(self.ids.max(initial=0)) + 1, np.int64)
        place[self.ids] = np.arange(len(self.ids))
        at = place[flat]
        bits = self.lengths[at]
        doc = np.repeat(np.arange(len(docs)), sizes)
        ends = np.concatenate([[0], np.cumsum(bits)])
        first = np.concatenate([[0], np.cumsum(sizes)])
        used = ends[first[1:]] - ends[first[:-1]]
        begin = np.concatenate([[0], np.cumsum(-(-used // 8))])
        offset = ends[:-1] - ends[first[:-1]][doc]
        where = begin[:-1][doc] * 8 + offset
        value = (self.values()[at] >> self.longest - bits).astype(np.uint64) << (64 - bits - where % 32).astype(np.uint64)
        words = np.zeros(int(begin[-1]) // 4 + 2)
        for shift, half in ((0, value >> np.uint64(32)), (1, value & np.uint64(0xFFFFFFFF))):
            words += np.bincount(where // 32 + shift, half, len(words))  # sums of separate bits, exact below 2 ** 53
        data = words.astype(np.uint32).astype(">u4").tobytes()
        marks = [offset[a:b:STRETCH].astype("<u4").tobytes() for a, b in zip(first, first[1:])]
        return [data[a:b] for a, b in zip(begin, begin[1:])], marks

    def table(self) -> np.ndarray:
        """For every value of the next ``longest`` bits the id, shifted by 6, and its code's length."""
        entries = np.repeat(self.ids.astype(np.int64) << 6 | self.lengths, 1 << (self.longest - self.lengths))
        return np.concatenate([entries, np.full((1 << self.longest) - len(entries), 1)])

    def decode(self, table: np.ndarray, blocks: list[bytes], marks: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """The ids of all blocks, one after the other."""
        data = np.frombuffer(b"".join([*blocks, bytes(8)]), np.uint8).astype(np.uint32)
        ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        stretches = np.array([len(m) // 4 for m in marks], np.int64)
        begin = np.cumsum([0, *map(len, blocks)])[:-1] * 8
        at = np.repeat(begin, stretches) + np.frombuffer(b"".join(marks), "<u4")
        nth = np.arange(len(at)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        long = np.minimum(STRETCH, np.repeat(sizes, stretches) - nth * STRETCH)
        out = np.zeros((len(at), STRETCH), np.uint32)
        for step in range(int(long.max(initial=0))):
            live = np.flatnonzero(long > step) if step else slice(None)
            now = at[live]
            entry = table[ahead[now >> 3] << (now & 7).astype(np.uint32) >> np.uint32(32 - self.longest)]
            out[live, step] = entry >> 6
            at[live] = now + (entry & 63)
        return out[np.arange(STRETCH) < long[:, None]]


def encode_ids(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Id, ``n_tokens`` and ``ids`` (little-endian, 4 bytes each) of every row, ``end_id`` last."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            ids, starts = encoder(tokenizer).encode(batch.column(1), end_id)
            by_text = pa.BinaryArray.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(starts)), by_text],
                [id_col, "n_tokens", "ids"])

    return docs.select(id_col, text_col).mapInArrow(encode, f"{id_col} {dict(docs.dtypes)[id_col]}, n_tokens long, ids binary")


def count_ids(encoded: DataFrame) -> DataFrame:
    """How often each id occurs: at most one row per id of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                more = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                more[:len(total)] += total
                total = more
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every row to ``path``: ``code`` holds the code, and
    ``blocks`` the coded documents by ascending id over all files.  Null texts
    count as empty: the end id alone.  Rows that repeat are all written."""
    encoded = saved(encode_ids(docs, tokenizer, end_id, id_col, text_col), "token-ids")
    counts = count_ids(encoded).toPandas()
    code = Code.of(counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))
    spark = docs.sparkSession
    (spark.createDataFrame(list(zip(code.ids.tolist(), code.lengths.tolist())), "id long, bits long")
     .coalesce(1).write.parquet(f"{path}/code"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 2):
            blocks, marks = code.encode([np.frombuffer(x.as_buffer(), "<u4") for x in batch.column(2)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(marks, pa.binary()), pa.array(blocks, pa.binary())],
                                             [id_col, "n_tokens", "marks", "block"])

    coded = encoded.mapInArrow(compress, f"{id_col} {dict(encoded.dtypes)[id_col]}, n_tokens long, marks binary, block binary")
    (coded.repartitionByRange(id_col).sortWithinPartitions(id_col).withColumn("part", F.spark_partition_id())
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of files that ``write_token_files`` wrote: id, ``part``
    (place of its range of ids), ``n_tokens`` and ``ids``."""
    rows = sorted((r["bits"], r["id"]) for r in spark.read.parquet(f"{path}/code").collect())
    code = Code(np.array([i for _, i in rows], np.int64), np.array([b for b, _ in rows], np.int64),
                max([1, *(b for b, _ in rows)]))
    blocks = spark.read.parquet(f"{path}/blocks")
    id_col = blocks.columns[0]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = code.table()
        for batch in in_parts(batches, 4, 1_000_000):
            sizes = np.asarray(batch.column(2))
            ids = code.decode(table, batch.column(4).to_pylist(), batch.column(3).to_pylist(), sizes).astype("<u4").tobytes()
            ends = np.cumsum([0, *sizes]) * 4
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([ids[a:b] for a, b in zip(ends, ends[1:])], pa.binary())],
                [id_col, "part", "n_tokens", "ids"])

    return (blocks.select(id_col, "part", "n_tokens", "marks", "block")
            .mapInArrow(expand, f"{id_col} {dict(blocks.dtypes)[id_col]}, part int, n_tokens long, ids binary"))


def stored_documents(stored: DataFrame) -> DataFrame:
    """Where each document of ``read_token_files`` starts among all ids, its length and checksum."""
    id_col = stored.columns[0]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(x.as_buffer()) for x in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             [id_col, "part", "n_tokens", "ids_crc32"])

    checked = saved(stored.mapInArrow(check, f"{id_col} {dict(stored.dtypes)[id_col]}, part int, n_tokens long, ids_crc32 long"),
                    "token-sums")
    parts = checked.groupBy("part").agg(F.sum("n_tokens").alias("held"))  # a row for each range of ids
    before = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy(id_col).rowsBetween(Window.unboundedPreceding, 0))
    return (checked.withColumn("within", within - F.col("n_tokens")).join(F.broadcast(before), "part")
            .select(id_col, (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of ``documents`` to files and report what those hold."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), path, tokenizer or tokenizer_path("word_bpe_49k.json"))
    return stored_documents(read_token_files(spark, path))
