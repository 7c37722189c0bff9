"""Vectorized internal pattern matching: find the next occurrence of blocks of a sequence within a single task.

The suffixes that start with a given block form one contiguous interval of the suffix array. The block's
next occurrence at or after a position is the smallest entry in that interval that is >= the position.
This is a range successor query, which a wavelet tree answers in time independent of the occurrence count.
"""

import numpy as np

NOT_FOUND = np.iinfo(np.int64).max


class WaveletTree:
    """Index for range order-statistic queries over an array of non-negative integers.

    All nodes on a level share one bit vector, with all left children stored before all right children
    (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015).
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max(initial=0) + 1).bit_length())):
            goes_right = (values >> bit & 1).astype(bool)
            self._levels.append(_Level(bit, goes_right))
            values = np.concatenate(
                [values.compress(~goes_right), values.compress(goes_right)]
            )

    def successor(self, ranges: np.ndarray, at_least: np.ndarray) -> np.ndarray:
        """Return the smallest value >= `at_least` in each range, or `NOT_FOUND`. Each column of `ranges` is (start, end)."""
        num_below = self._count_below(
            ranges, np.minimum(at_least, (1 << len(self._levels)) - 1)
        )
        has_successor = num_below < ranges[1] - ranges[0]
        successors = np.full(len(at_least), NOT_FOUND)
        successors[has_successor] = self._nth_smallest(
            ranges[:, has_successor], num_below[has_successor]
        )
        return successors

    def _count_below(self, ranges: np.ndarray, limits: np.ndarray) -> np.ndarray:
        counts = np.zeros_like(limits)
        for level in self._levels:
            left, right = level.children(ranges)
            goes_right = (limits >> level.bit & 1).astype(bool)
            counts += goes_right * (left[1] - left[0])
            ranges = np.where(goes_right, right, left)
        return counts

    def _nth_smallest(self, ranges: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        values = np.zeros_like(ranks)
        for level in self._levels:
            left, right = level.children(ranges)
            left_count = left[1] - left[0]
            goes_right = ranks >= left_count
            values = 2 * values + goes_right
            ranks = ranks - goes_right * left_count
            ranges = np.where(goes_right, right, left)
        return values


class _Level:
    """Packed bit vector holding one `bit` of every value, with a cumulative popcount before each word."""

    def __init__(self, bit: int, goes_right: np.ndarray):
        padded = np.append(goes_right, np.zeros(64 - len(goes_right) % 64, bool))
        self.bit = bit
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = np.cumulative_sum(
            np.bitwise_count(self._words), dtype=np.int64, include_initial=True
        )
        self._zeros = len(goes_right) - self._ones_before[-1]

    def children(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each range to its left and right child ranges on the next level."""
        word_index = ranges >> 6
        low_bits_mask = ~(-1 << (ranges & 63)).view(np.uint64)
        num_ones = self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & low_bits_mask
        )
        return ranges - num_ones, self._zeros + num_ones


class SequenceIndex:
    """Suffix array over an integer sequence that ends with a unique sentinel.

    Built by prefix doubling, re-sorting only the suffixes that are still tied. For each position,
    level k stores the start of the suffix array interval for the 2**k symbols beginning there.
    """

    def __init__(self, symbols: np.ndarray):
        size, self._ranks = len(symbols), []
        suffix_array = np.arange(size, dtype=np.int32)
        rank = np.zeros(size, np.int32)
        tied_indices, keys = np.arange(size), symbols
        while len(tied_indices):
            sort_order = np.argsort(keys)
            suffixes = suffix_array[tied_indices[sort_order]]
            keys = keys[sort_order]
            is_group_start = np.append(True, keys[1:] != keys[:-1])
            suffix_array[tied_indices], rank = suffixes, rank.copy()
            rank[suffixes] = np.maximum.accumulate(tied_indices * is_group_start)
            is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
            tied_indices = tied_indices[is_tied]
            suffixes = suffixes[is_tied]
            keys = (
                rank[suffixes].astype(np.int64) * size
                + rank[suffixes + (1 << len(self._ranks))]
            )
            self._ranks.append(rank)
        self.places = WaveletTree(suffix_array)

    @property
    def levels(self) -> int:
        """Number of prefix-doubling levels. Every block of 2**(levels - 1) symbols is unique."""
        return len(self._ranks)

    def repeated_blocks(
        self, level: int, at_least: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and suffix array interval of each aligned block of 2**level symbols with >= `at_least` occurrences."""
        rank = self._ranks[level]
        interval_starts = rank[:: 1 << level].astype(np.int64)
        counts = np.bincount(rank)[interval_starts]
        blocks = np.flatnonzero(counts >= at_least)
        return blocks << level, np.stack(
            [interval_starts[blocks], interval_starts[blocks] + counts[blocks]]
        )

    def agreement_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes starting at distinct positions `a` and `b`."""
        length = np.zeros_like(a)
        for level in reversed(range(self.levels - 1)):
            rank = self._ranks[level]
            length += (rank[a + length] == rank[b + length]) * (1 << level)
        return length

    def agreement_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length of the prefixes ending just before `a` and `b`, where `a` < `b`."""
        length = np.zeros_like(a)
        for level in reversed(range(self.levels - 1)):
            rank = self._ranks[level]
            candidate_length = length + (1 << level)
            is_match = rank.take(a - candidate_length, mode="clip") == rank.take(
                b - candidate_length, mode="clip"
            )
            length = np.where(
                is_match & (candidate_length <= a), candidate_length, length
            )
        return length
