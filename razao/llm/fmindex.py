"""A compressed full-text index over sequences of numbers, searched for many queries at once.

The sequence is stored as its Burrows-Wheeler transform in a wavelet matrix: one
packed row of bits for each bit of a symbol, with running counts every 64 bits.
Backward search extends a match to the left by one symbol with two rank queries.
"""

from __future__ import annotations

import numpy as np


class BitRow:
    """Packed bits that tell how many ones stand before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & (np.uint64(1) << bit) - np.uint64(1))


class WaveletMatrix:
    """Counts a symbol's occurrences before a position."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.rows = []
        for bit in range(bits - 1, -1, -1):
            ones = symbols >> bit & 1
            self.rows.append((bit, BitRow(ones)))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        self.first = np.zeros(1 << bits, np.int64)
        self.first = self._follow(np.arange(1 << bits), self.first)

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, row in self.rows:
            ones = row.ones(at)
            at = np.where(symbols >> bit & 1, row.zeros + ones, at - ones)
        return at

    def count(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._follow(symbols, at) - self.first[symbols]


def _ranks_by_depth(text: np.ndarray, depth: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols up to ``depth``, and the last order."""
    n, rank, ranks, width = len(text), text.astype(np.int64), [], 1
    while True:
        ranks.append(rank)
        if width >= depth:
            return ranks, np.argsort(rank, kind="stable")
        later = np.full(n, -1)
        later[: max(n - width, 0)] = rank[width:]
        rank = np.unique(rank * (n + int(text.max()) + 2) + later + 1, return_inverse=True)[1].astype(np.int64)
        width *= 2


class FMIndex:
    """Index over texts joined by separators, for matches of up to ``depth`` symbols.

    Symbols are positive; 0 separates and ends the texts. ``owner`` numbers the text
    that each position belongs to; a match reports the smallest one.
    """

    def __init__(self, text: np.ndarray, owner: np.ndarray, depth: int):
        self.size, self.depth = len(text), depth
        ranks, order = _ranks_by_depth(text, depth)
        symbols = int(text.max()) + 1
        self.bwt = WaveletMatrix(text[order - 1], max(int(symbols - 1).bit_length(), 1))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.bwt.first)))])
        # Length of the common beginning of neighbours in the order, at most depth.
        a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(self.size - 1, np.int64)
        for power in range(len(ranks) - 1, -1, -1):
            inside = np.maximum(a, b) < self.size
            same = inside & (ranks[power][np.where(inside, a, 0)] == ranks[power][np.where(inside, b, 0)])
            step = same << power
            common, a, b = common + step, a + step, b + step
        self.common = np.concatenate([[0], np.minimum(common, depth), [0]])
        # For each depth, where runs of suffixes with the same beginning start.
        starts = [np.flatnonzero(self.common < d) + (d << 32) for d in range(1, depth + 1)]
        self.starts = np.concatenate([np.array([0, self.size]), *starts])
        full = np.flatnonzero(self.common < depth)
        self.run = np.repeat(np.arange(len(full) - 1), np.diff(full))
        self.full, self.smallest = full, np.minimum.reduceat(owner[order], full[:-1])

    def shorten(self, low: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that share their first ``depth`` symbols with the one at ``low``."""
        at = np.searchsorted(self.starts, (depth << 32) + low, "right")
        return self.starts[at - 1] - (depth << 32), self.starts[at] - (depth << 32)

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matches with ``symbol`` put before them."""
        return tuple(self.before[symbol] + self.bwt.count(symbol, x) for x in (low, high))

    def full_matches(self, text: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where stretches of ``text`` match ``depth`` symbols of the index, and the smallest owner.

        Every stretch, given by its end and length, is read from right to left at the
        same time as all others. The matching statistics say how many symbols from the
        current position on occur in the index; a match that can't be extended is
        shortened at its right end until it can. Symbols that the index lacks match nothing.
        """
        lane = np.arange(len(ends))
        low, high, depth = np.zeros(len(ends), np.int64), np.full(len(ends), self.size), np.zeros(len(ends), np.int64)
        found, owners = [], []
        for step in range(1, int(lengths.max(initial=0)) + 1):
            lane = lane[lengths[lane] >= step]
            symbol = text[ends[lane] - step]
            known = (symbol > 0) & (symbol < len(self.bwt.first))
            cut = lane[~known]
            low[cut], high[cut], depth[cut] = 0, self.size, 0
            todo, symbol = lane[known], symbol[known]
            while len(todo):
                a, b = self.extend(low[todo], high[todo], symbol)
                fits = a < b
                done = todo[fits]
                low[done], high[done], depth[done] = a[fits], b[fits], depth[done] + 1
                more = ~fits & (depth[todo] > 0)  # else the symbol isn't in the index at all
                todo, symbol = todo[more], symbol[more]
                depth[todo] = np.maximum(self.common[low[todo]], self.common[high[todo]])
                low[todo], high[todo] = self.shorten(low[todo], depth[todo])
            whole = lane[depth[lane] >= self.depth]
            run = self.run[low[whole]]
            low[whole], high[whole], depth[whole] = self.full[run], self.full[run + 1], self.depth
            found.append(ends[whole] - step)
            owners.append(self.smallest[run])
        return (np.concatenate(found), np.concatenate(owners)) if found else (np.zeros(0, np.int64),) * 2
