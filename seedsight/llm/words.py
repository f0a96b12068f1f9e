"""Hashes of words and word n-grams for whole Arrow columns at once."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash

BASE = np.uint64(0x9E3779B97F4A7C15)
SPACES = b" \t\n\x0b\x0c\r"


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit integers, each spread over all bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2 ** 64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(n, BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Words(NamedTuple):
    """Words of a column: their hashes, their bytes' first and last places in
    ``data``, and for each row its first word's number (with a last entry)."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray


def words(texts: pa.Array, lower: bool = False) -> Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of each text; null has none.
    ``lower`` turns A-Z into a-z first."""
    texts = pa.compute.fill_null(texts, "").cast(pa.large_binary())
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, np.uint8)[places[0]:places[-1]] if content else np.empty(0, np.uint8)
    places = places - places[0]
    letters = np.arange(256, dtype=np.uint8)
    if lower:
        letters[65:91] += 32
    separates = np.zeros(256, bool)
    separates[list(SPACES)] = True
    inside = np.concatenate([[False], ~separates[data], [False]])
    opens = np.zeros(len(data) + 1, bool)
    opens[places] = True  # words do not run on into the next text
    begins = np.flatnonzero(inside[1:] & (~inside[:-1] | opens))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | opens))
    # the words side by side, so that Arrow can number the distinct ones
    spelled, bounds = letters[data[inside[1:-1]]], np.concatenate([[0], np.cumsum(ends - begins)])
    coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(spelled)]).dictionary_encode()
    distinct = np.array([*map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist())], np.uint64)
    return Words(distinct[np.asarray(coded.indices)], begins, ends, np.searchsorted(begins, places), data)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each word on; runs past the end are left out."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        total = total * BASE + hashes[i:i + len(total)]
    return mixed(total)


def character_ngrams(words: pa.Array, sizes: range, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of each word in lower case, its ends
    being characters too, and where each word's begin (with a last entry)."""
    text = "\n".join(["", *pa.compute.utf8_lower(words).to_pylist(), ""])
    code = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    edge = np.flatnonzero(code == ord("\n"))
    word = np.repeat(np.arange(len(words)), np.diff(edge))
    code[edge] = ord(" ")
    total, found, owner = np.zeros(len(code), np.uint64), [], []
    for n in range(1, sizes.stop):
        total = total[:max(0, len(code) - n + 1)] * np.uint64(0x100000001B3) + code[n - 1:]
        if n in sizes:
            last = np.arange(len(total)) + n - 1
            begin = np.flatnonzero(last[:len(word)] <= edge[1:][word[:len(total)]])
            found.append(mixed(total[begin] + np.uint64(n)) % np.uint64(buckets))
            owner.append(word[begin])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order].astype(np.int64), np.searchsorted(owner[order], np.arange(len(words) + 1))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (of each column) between neighbouring ``starts``."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]
