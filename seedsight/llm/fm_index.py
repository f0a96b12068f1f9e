"""A compressed full-text index of word sequences, searched backwards.

The Burrows-Wheeler transform of all texts stands in a wavelet tree: one bit
vector for each bit of a word's number.  Extending a match by the word before
it takes one walk down the tree.  Many texts are matched at a time, each with
an interval of suffixes of its own.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(symbols: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes, and how many symbols each shares with the one
    before it, up to ``most``, with -1 at both ends.

    ``symbols`` are numbered without gaps and the last one is unique."""
    n, ranks = len(symbols), [symbols]
    while True:
        step = 1 << len(ranks) - 1
        keys = ranks[-1] << 32
        keys[:-step] |= ranks[-1][step:]
        order = np.argsort(keys)
        ahead = keys[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[False], ahead[1:] != ahead[:-1]]))
        ranks.append(rank)
        if rank[order[-1]] == n - 1:
            break
    shared = np.zeros(n - 1, np.int64)
    for i in reversed(range(len(ranks))):
        shared += (ranks[i][order[:-1] + shared] == ranks[i][order[1:] + shared]).astype(np.int64) << i
    return order, np.concatenate([[-1], np.minimum(shared, most), [-1]])


def least_of_spans(values: np.ndarray) -> np.ndarray:
    """Row j holds the least of the 2 ** j values from each place on; -1 where fewer are left."""
    table = np.full((len(values).bit_length(), len(values)), -1, values.dtype)
    table[0] = values
    for j in range(1, len(table)):
        half, many = 1 << j - 1, len(values) - (1 << j) + 1
        table[j, :many] = np.minimum(table[j - 1, :many], table[j - 1, half:half + many])
    return table


class WaveletTree:
    """Ranks of symbols in a sequence; each level holds one bit of every symbol, zeros before ones."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        counts = np.bincount(symbols)
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            blocks = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(blocks), dtype=np.int64)])
            self.levels.append((bit, blocks, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.shift = np.zeros(len(counts), np.int64)
        self.shift = np.cumsum(counts) - counts - self.extend(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def extend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Smaller symbols in the sequence, and equal ones before each place."""
        at = places
        for bit, blocks, before, zeros in self.levels:
            block = at >> 6
            inside = blocks[block] & (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(inside)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at + self.shift[symbols]


class FMIndex:
    """Texts, one after the other in ``words``, from each of ``starts`` on (with
    a last entry); ``owners`` numbers the document that each belongs to.
    Matches count up to ``most`` words."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, owners: np.ndarray, most: int) -> None:
        self.starts, self.owners, self.most = starts, owners, most
        texts = len(owners)
        _, number = np.unique(words, return_inverse=True)
        self.symbols = number + 1
        text = np.repeat(np.arange(texts), np.diff(starts))
        # each text ends with a mark of its own; the tree need not tell marks apart
        marked = np.empty(len(words) + texts, np.int64)
        owner = np.empty(len(marked), np.int64)
        places, marks = np.arange(len(words)) + text, starts[1:] + np.arange(texts)
        marked[places], marked[marks] = number + texts, np.arange(texts)
        owner[places], owner[marks] = owners[text], owners
        order, shared = sorted_suffixes(marked, most)
        self.tree = WaveletTree(np.maximum(marked[order - 1] - texts + 1, 0))
        self.shared, self.least_owner = least_of_spans(shared), least_of_spans(owner[order])

    def widened(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next larger intervals whose suffixes share fewer words, and how many they share."""
        depth = np.maximum(self.shared[0, low], self.shared[0, high])
        for j in reversed(range(len(self.shared))):
            low = low - ((self.shared[j, np.maximum(low - (1 << j) + 1, 0)] >= depth).astype(np.int64) << j)
            high = high + ((self.shared[j, high] >= depth).astype(np.int64) << j)
        return low, high, depth

    def earlier_matches(self) -> np.ndarray:
        """Matching statistics: for each word of each text, how many words from
        there on also stand in a text with a smaller owner."""
        found = np.zeros(len(self.symbols), np.int64)
        text = np.flatnonzero(np.diff(self.starts))
        at, first, own = self.starts[text + 1] - 1, self.starts[text], self.owners[text]
        end = self.shared.shape[1] - 1
        low, high, depth = np.zeros(len(at), np.int64), np.full(len(at), end), np.zeros(len(at), np.int64)
        while len(at):
            a, b = self.tree.extend(np.tile(self.symbols[at], 2), np.concatenate([low, high])).reshape(2, -1)
            span = np.frexp(b - a)[1] - 1  # never empty: each text is in the index itself
            longer = np.minimum(self.least_owner[span, a], self.least_owner[span, b - (1 << span)]) < own
            low, high, depth = np.where(longer, a, low), np.where(longer, b, high), np.where(longer, np.minimum(depth + 1, self.most), depth)
            done = longer | (depth == 0)
            found[at[done]] = depth[done]
            less = np.flatnonzero(~done)
            low[less], high[less], depth[less] = self.widened(low[less], high[less])
            at = at - done
            left = at >= first
            at, first, own, low, high, depth = (x[left] for x in (at, first, own, low, high, depth))
        return found
