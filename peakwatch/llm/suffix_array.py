"""Suffix array over one shard of text, with vectorised multi-pattern search."""

import numpy as np

from peakwatch.llm.arrays import concat_ranges, run_starts, split_by_size

# Number of occurrences processed per chunk.
_OCCURRENCE_BUDGET = 1 << 20


class SuffixArray:
    """Suffix array built by prefix doubling. ``order`` holds the suffix offsets in sorted order.

    ``symbols`` must be non-negative and end in a unique sentinel.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        bits = max(int(symbols.max()).bit_length(), 1)
        depth = min(63 // bits, n)
        keys = np.zeros(n, np.int64)
        for shift in range(depth):
            keys <<= bits
            keys[: n - shift] |= symbols[shift:]
        order = np.arange(n)
        rank = np.empty(n, np.int64)
        tied = np.arange(n)
        while len(tied):
            key_order = np.argsort(keys)
            order[tied] = order[tied[key_order]]
            is_start = run_starts(keys[key_order])
            rank[order[tied]] = np.maximum.accumulate(np.where(is_start, tied, 0))
            tied = tied[~(is_start & np.append(is_start[1:], True))]
            keys = rank[order[tied]] * n + rank[order[tied] + depth]
            depth *= 2
        self.symbols, self.order = symbols, order

    def find(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``order`` whose suffixes start with each slice of ``patterns``."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = patterns[starts[active] + depth]
            low[active] = self._bisect(targets, depth, low[active], high[active])
            high[active] = self._bisect(targets + 1, depth, low[active], high[active])
        return low, high

    def longest_matches(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text position, pattern position and length of every maximal exact match.

        Each pattern must end in a negative sentinel. ``starts`` and ``lengths`` must describe all
        of its sliding windows of a single length.
        """
        low, high = self.find(patterns, starts, lengths)
        match_starts = [np.empty((2, 0), np.int64)]
        match_ends = [np.empty((2, 0), np.int64)]
        for chunk in split_by_size(high - low, _OCCURRENCE_BUDGET):
            counts = high[chunk] - low[chunk]
            pos = self.order[concat_ranges(low[chunk], counts)]
            start = np.repeat(starts[chunk], counts)
            length = np.repeat(lengths[chunk], counts)
            is_start = self.symbols[pos - 1] != patterns[start - 1]
            is_end = self.symbols[pos + length] != patterns[start + length]
            match_starts.append(np.stack([pos, pos - start])[:, is_start])
            match_ends.append(np.stack([pos + length, pos - start])[:, is_end])
        # Match starts and ends alternate along each diagonal, so sorting pairs them up.
        match_starts = np.hstack(match_starts)
        match_ends = np.hstack(match_ends)
        (begin, diagonal), (end, _) = (
            match_starts[:, np.lexsort(match_starts)],
            match_ends[:, np.lexsort(match_ends)],
        )
        return begin, begin - diagonal, end - begin

    def _bisect(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ):
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_before = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_before]] = middle[is_before] + 1
            high[active[~is_before]] = middle[~is_before]
        return low
