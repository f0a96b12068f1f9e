"""Fill-in-the-middle texts: a text cut in three and put in another order.

A model that reads prefix and suffix before the middle learns to fill gaps.
Cuts are places in a text's UTF-8 bytes.  Only characters of several bytes are
recorded, with the bytes that they have beyond one, so that byte and character
places are turned into each other by a search among those few; in a stretch of
ASCII they differ by a constant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.llm.encoding import in_parts
from seedsight.llm.tables import read

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
LINE, CHARACTER = "line", "character"


class Places:
    """Byte and character places in UTF-8 ``data``."""

    def __init__(self, data: np.ndarray) -> None:
        self.starts = np.flatnonzero(data >= 0xC0)  # of the characters with several bytes
        lead = data[self.starts]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))])
        self.characters = self.starts - self.excess[:-1]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        """Characters before each byte place, which is where one begins."""
        return places - self.excess[np.searchsorted(self.starts, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """Bytes before each character place."""
        return places + self.excess[np.searchsorted(self.characters, places)]


def draws(id_: object, seed: int) -> tuple[int, int, int, int]:
    """Four numbers below 2 ** 32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if id_ is None else id_}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def _units(data: np.ndarray, texts: np.ndarray, places: Places, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each unit ends, in bytes, and how many units end before each text (with a last entry)."""
    if unit == CHARACTER:
        before = places.to_characters(texts)
        return places.to_bytes(np.arange(1, before[-1] + 1)), before
    ends = np.flatnonzero(data == ord("\n")) + 1
    filled = texts[1:][texts[1:] > texts[:-1]]
    ends = np.union1d(ends, filled)  # a last line may lack its line break
    return ends, np.searchsorted(ends, texts, "right")


def rearrange(ids: list, texts: pa.Array, unit: str, seed: int, rate: int, suffix_first: int) -> list[tuple]:
    """``n`` units, form, characters of prefix and middle, and the new text of each row."""
    texts = pa.compute.fill_null(texts, "").cast(pa.large_binary())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = memoryview(texts.buffers()[2] or b"")[at[0]:at[-1]]
    at, data = at - at[0], np.frombuffer(content, np.uint8)
    places = Places(data)
    ends, before = _units(data, at, places, unit)
    n = np.diff(before)
    drawn = np.array([draws(i, seed) for i in ids], np.int64).reshape(-1, 4)
    cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
    # unit k of a text ends where its next begins; before the first lies the text's own start
    whole = np.concatenate([[0], ends])
    cuts = np.where(cuts == 0, at[:-1, None], whole[before[:-1, None] + cuts])
    a, b = cuts.T
    prefix, middle = places.to_characters(a) - places.to_characters(at[:-1]), places.to_characters(b) - places.to_characters(a)
    rows, marks = [], [m.encode() for m in MARKS]
    for i, (start, x, y, end) in enumerate(zip(at.tolist(), a.tolist(), b.tolist(), at[1:].tolist())):
        text = bytes(content[start:end])
        if not text or drawn[i, 2] % 100 >= rate or any(m in text for m in marks):
            rows.append((int(n[i]), "plain", None, None, text))
            continue
        parts = [marks[0] + text[:x - start], marks[1] + text[y - start:], marks[2] + text[x - start:y - start]]
        form = "spm" if drawn[i, 3] % 100 < suffix_first else "psm"
        if form == "spm":
            parts[:2] = parts[1::-1]
        rows.append((int(n[i]), form, int(prefix[i]), int(middle[i]), b"".join(parts)))
    return rows


def fill_in_middle(docs: DataFrame, unit: str = LINE, seed: int = 7, rate: int = 100, suffix_first: int = 50,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n`` (its lines or characters), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``, the new text.

    ``rate`` percent of the texts are cut at two random ends of a ``unit``, and
    ``suffix_first`` percent of those begin with the suffix (``spm``), the
    others with the prefix (``psm``).  Empty and null texts, and those that
    contain one of the MARKS, stay ``plain``.  The draws depend on the seed and
    the id: rows that repeat an id draw the same, as do all rows without one.
    Other columns are ignored."""
    if unit not in (LINE, CHARACTER):
        raise ValueError(f"unknown unit {unit}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in in_parts(batches):
            rows = rearrange(batch.column(0).to_pylist(), batch.column(1), unit, seed, rate, suffix_first)
            *columns, output = zip(*rows)
            found = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found, pa.array(output, pa.binary()).cast(pa.string())],
                                             [id_col, "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {dict(docs.dtypes)[id_col]}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""
    part = F.split(output, "|".join(MARKS), -1)  # the first part is empty, and no other contains a mark
    text = lambda prefix, suffix: F.concat(part[prefix], part[3], part[suffix])
    return F.when(form == "psm", text(1, 2)).when(form == "spm", text(2, 1)).otherwise(output)


def documents_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut at two line ends, with hashes of the new text and of the text rebuilt from it."""
    made = fill_in_middle(read(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
