"""Byte-pair encoding and decoding.

The leftmost pair of lowest rank is merged until no pair can be.  Short words
are searched for it from end to end.  For long ones the ranks of adjacent pairs
stand in the leaves of a segment tree whose root names that pair; merging it
changes three leaves and their ancestors.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from seedsight.llm.encoding import REMEMBERED, chunks, in_parts, tokenizer_path
from seedsight.llm.tables import read

NEVER = 1 << 62
#: symbols up to which a search from end to end is faster than a tree
SHORT = 64
WHITE = regex.compile(r"\s+")


def merge_short(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """The same as ``merge``, in time that grows with the square of the length."""
    found = [ranks.get(pair, NEVER) for pair in zip(symbols, symbols[1:])]
    while found and (rank := min(found)) != NEVER:
        i = found.index(rank)
        symbols[i:i + 2] = [merged[rank]]
        del found[i]
        if i:
            found[i - 1] = ranks.get((symbols[i - 1], symbols[i]), NEVER)
        if i < len(found):
            found[i] = ranks.get((symbols[i], symbols[i + 1]), NEVER)
    return symbols


def merge(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Merge ``symbols`` to the end: ``ranks`` gives the rank of a pair, ``merged`` the id it becomes."""
    n = len(symbols)
    if n < 2:
        return symbols
    size = 1 << (n - 2).bit_length()
    tree = [NEVER] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get((symbols[i], symbols[i + 1]))
        if rank is not None:
            tree[size + i] = rank * n + i
    for k in range(size - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def update(i: int, rank: int | None) -> None:
        k = size + i
        tree[k] = NEVER if rank is None else rank * n + i
        while k > 1:
            k >>= 1
            tree[k] = min(tree[2 * k], tree[2 * k + 1])

    while tree[1] != NEVER:
        rank, i = divmod(tree[1], n)
        gone = after[i]
        symbols[i], symbols[gone] = merged[rank], -1
        after[i] = k = after[gone]
        if gone < n - 1:
            update(gone, None)
        if k < n:
            before[k] = i
            update(i, ranks.get((symbols[i], symbols[k])))
        else:
            update(i, None)
        if before[i] >= 0:
            update(before[i], ranks.get((symbols[before[i]], symbols[i])))
    return [s for s in symbols if s >= 0]


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordPairs:
    """Lower-case byte-pair encoding with word ends, from a tokenizers file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        vocabulary, self.end = model["vocab"], model["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        letters = byte_letters()
        self.inner = [vocabulary[c] for c in letters]
        self.last = [vocabulary[c + self.end] for c in letters]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = {i: t for t, i in (vocabulary | self.special).items()}
        self.id_texts = {i: str(i) for i in self.tokens}
        pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.by_word: dict[str, list[int]] = {}

    def word(self, word: str) -> list[int]:
        ids = self.by_word.get(word)
        if ids is None:
            data = word.encode()
            symbols = [*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]]
            ids = (merge_short if len(symbols) <= SHORT else merge)(symbols, self.ranks, self.merged)
            if len(self.by_word) >= REMEMBERED:
                self.by_word.clear()
            self.by_word[word] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        """The ids of ``text``; none for null."""
        word = (text or "").removeprefix(" ")
        if word.isascii() and word.isalpha():
            return self.word(word.lower())
        ids = []
        for part in self.split.split(text or ""):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                # letter by letter: the lower case of a letter does not depend on its neighbours
                text = WHITE.sub(" ", _composed(part))
                text = text.lower() if text.isascii() else "".join(map(str.lower, text))
                ids += [i for word in self.words.findall(text) for i in self.word(word)]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids``, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))


def _composed(text: str) -> str:
    return text if text.isascii() else unicodedata.normalize("NFC", text)


@lru_cache(maxsize=2)
def word_pairs(path: str) -> WordPairs:
    """The worker's encoder for ``path``."""
    return WordPairs(path)


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_tokens``, and the SHA-256 of its ids and of the text
    decoded from them.  Null texts count as empty; rows that repeat are all returned."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_pairs(tokenizer)
        sha = lambda parts: hashlib.sha256(" ".join(parts).encode()).hexdigest()
        for batch in in_parts(batches):
            found = chunks(batch.column(1))
            ids = [*map(coder.encode, found.distinct)]
            sizes = np.array([*map(len, ids)], np.int64)[found.places]
            told = np.concatenate([[0], np.cumsum(sizes > 0)])[found.starts]  # chunks of white space have no ids
            places = found.places[sizes > 0].tolist()
            numbers = [" ".join(map(coder.id_texts.__getitem__, x)) for x in ids]
            tokens = [*map(coder.decode, ids)]
            n = np.diff(np.concatenate([[0], np.cumsum(sizes)])[found.starts])
            coded, decoded = ([sha(map(texts.__getitem__, places[a:b])) for a, b in zip(told, told[1:])] for texts in (numbers, tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"{id_col} {dict(docs.dtypes)[id_col]}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again."""
    return encode_and_decode(read(spark, folder, "documents"), tokenizer or tokenizer_path("word_bpe_49k.json"))
