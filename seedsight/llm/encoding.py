"""Token ids of whole texts by the tokenizers library.

Tokens do not cross a single space between two other characters, so texts are
cut there.  Arrow numbers the distinct chunks of a batch, only those are
encoded, and NumPy puts their ids together.  The ids equal those of encoding
each text in one piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: chunks that a worker remembers from batch to batch, about 0.2 KB each
REMEMBERED = 200_000


ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


class Chunks(NamedTuple):
    """Distinct chunks of some texts, the chunk at each place, and where each text's begin (with a last entry)."""

    distinct: list[str]
    places: np.ndarray
    starts: np.ndarray


def chunks(texts: pa.Array) -> Chunks:
    """The chunks of each text; words but a text's first begin with their space.  Null has none."""
    texts = pa.compute.fill_null(texts, "").cast(pa.large_binary())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    seams = np.flatnonzero(data == 32)
    seams = seams[(seams >= 3) & (seams < len(data) - 1)]  # the first bytes have too few before them to look at
    spaces = np.zeros(256, bool)
    spaces[[*range(9, 14), *range(28, 33)]] = True
    # other white space has two or three bytes and one of few first ones: no cut beside characters that begin like it
    doubtful = np.zeros(256, bool)
    doubtful[[0xC2, 0xE1, 0xE2, 0xE3]] = True
    before, second, third, after = data[seams - 1], data[seams - 2], data[seams - 3], data[seams + 1]
    good = ~spaces[after] & ~doubtful[after] & ~spaces[before] & (
        (before < 0x80) | ~doubtful[second] & ((second >= 0xC0) | ~doubtful[third]))
    cut = np.zeros(len(data) + 1, bool)
    cut[seams[good]] = True
    cut[at[at > 0] - 1] = False  # a text's own last or first space stays in its chunk
    cut[at] = True
    # stops after letters are tokens of their own: cut off, they leave fewer distinct chunks
    stops = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    stops = stops[(stops > 0) & cut[stops + 1]]
    cut[stops[ASCII_LETTER[data[stops - 1]]]] = True
    cuts = np.flatnonzero(cut)
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
    coded = found.dictionary_encode() if len(cuts) > 1 else pa.array([], pa.large_binary()).dictionary_encode()
    return Chunks(coded.dictionary.cast(pa.large_string()).to_pylist(), np.asarray(coded.indices), np.searchsorted(cuts, at))


def gathered(values: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``chosen`` of ``values`` one after the other, and where each begins (with a last entry)."""
    sizes = np.diff(starts)[chosen]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[:-1][chosen] - ends + sizes, sizes)
    return values[at], np.concatenate([[0], ends])


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def learn(self, new: list[str]) -> None:
        """Add the ids of the ``new`` chunks to the ``known`` ones, from ``earlier``
        ones or else from one call.  When half of what may be remembered is
        known, that becomes the earlier half: chunks in use stay."""
        if len(self.known) + len(new) > REMEMBERED // 2:
            self.known, self.earlier = {}, self.known
        self.known.update((c, self.earlier[c]) for c in new if c in self.earlier)
        new = [c for c in new if c not in self.known]
        found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
        ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(new) + 1)) * 4
        data = np.array(found.ids, "<u4").tobytes()
        self.known.update(zip(new, (data[a:b] for a, b in zip(ends, ends[1:]))))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and where each text's begin (with a last entry)."""
        found = chunks(texts)
        known = [*map(self.known.get, found.distinct)]
        if None in known:
            self.learn([c for c, ids in zip(found.distinct, known) if ids is None])
            known = [self.known[c] if ids is None else ids for c, ids in zip(found.distinct, known)]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids, places = gathered(np.frombuffer(b"".join(known), "<u4"), np.concatenate([[0], np.cumsum(sizes)]), found.places)
        starts = places[found.starts]
        out = np.full(len(ids) + len(texts), end_id, "<u4")
        out[np.arange(len(ids)) + np.repeat(np.arange(len(texts)), np.diff(starts))] = ids
        return out, starts + np.arange(len(texts) + 1)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for ``path``."""
    return TextEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_parts(batches: Iterator[pa.RecordBatch], column: int = 1, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``column`` and 50,000
    rows at most; longer values come alone."""
    for batch in batches:
        values = batch.column(column)
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(values), 0).cast(pa.int64()))
        part = np.cumsum(sizes.astype(np.int64) + most // 50_000) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
