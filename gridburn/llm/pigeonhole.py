"""Pigeonhole signatures for exact set similarity joins, with no false negatives.

Implements the partition scheme of Deng, Li, Wen and Feng, "An efficient partition based method for
exact set similarity joins" (VLDB 2015). Similar sets differ in at most H tokens. Tokens are hashed into
segments, and each segment is allocated a budget of 0, 1 or 2, summing to H + 1. In at least one segment
the sets then differ by less than its budget: their subsets are equal, or one is a one-deletion neighbour
of the other. Any allocation is correct, so each set uses the one that generates the fewest candidates.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from gridburn.llm.shingles import distinct

# The lowest bit of a key distinguishes the subset index from the one-deletion neighbour index.
DELETION_FLAG = np.uint64(1)

# Band n holds sets of up to _FIRST_BAND_UPPER_BOUND * _BAND_RATIO**n tokens that are too large for lower bands.
_FIRST_BAND_UPPER_BOUND = 96
_BAND_RATIO = 3
_BAND_SALT = 0x2545F4914F6CDD1D
_EMPTY_SUBSET_COST = 2.0**50

# Returns each signature's posting list lengths in the subset index and the one-deletion neighbour index.
ListLengths = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class SegmentSignatures(NamedTuple):
    """A set's signatures in one band: one per segment subset and one per one-deletion neighbour."""

    subsets: np.ndarray
    deletions: np.ndarray
    segment_of_deletion: np.ndarray
    empty: np.uint64


@dataclass(frozen=True)
class PigeonholeScheme:
    """Size bands, segments and budget allocation for a Jaccard threshold. Tokens must be well-mixed hashes."""

    threshold: Fraction

    def bands(self, size: int) -> range:
        """Return the bands that can contain similar sets of at most `size` tokens, ending with the set's own band."""
        return range(
            _band_for_size(math.ceil(size * self.threshold)), _band_for_size(size) + 1
        )

    def most_different(self, size: int, other_size: int) -> int:
        """Return the maximum symmetric difference size between similar sets of at most these sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def partition(self, tokens: np.ndarray, band: int) -> SegmentSignatures:
        """Hash-partition a set into a band's segments. Signatures are sums, so deleting a token subtracts its term."""
        n_segments = self._most_different_from_any(_band_upper_bound(band)) + 1
        segment_ids = ((tokens >> 32) % n_segments).astype(np.intp)
        empty_signature = np.uint64(2 * _BAND_SALT * (band + 1) % 2**64)
        subsets = np.full(n_segments, empty_signature)
        terms = tokens << 1
        np.add.at(subsets, segment_ids, terms)
        return SegmentSignatures(
            subsets, subsets[segment_ids] - terms, segment_ids, empty_signature
        )

    def index_keys(self, tokens: np.ndarray) -> np.ndarray:
        """Return the index keys used to count a set in each of its bands, excluding empty-subset keys."""
        keys = []
        for band in self.bands(len(tokens)):
            subsets, deletions, _, empty_signature = self.partition(tokens, band)
            keys += [
                subsets[subsets != empty_signature],
                deletions[deletions != empty_signature] | DELETION_FLAG,
            ]
        return np.concatenate(keys)

    def allocate(
        self, tokens: np.ndarray, get_list_lengths: ListLengths
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's probe keys, which find smaller matches, and posting keys, which let larger matches find it.

        Keys that no other set shares are omitted. A set with a complete zero-cost allocation has no
        matches and gets no keys.
        """
        size = len(tokens)
        probes = [tokens[:0]]
        postings = [tokens[:0]]
        for band in self.bands(size):
            subsets, deletions, segment_ids, empty_signature = self.partition(
                tokens, band
            )
            exact_counts, insertion_counts = get_list_lengths(subsets)
            deletion_counts, _ = get_list_lengths(deletions)
            # Exclude the set itself from its subsets' posting lists. The empty subset's list is uncounted but huge.
            exact_counts = np.where(
                subsets == empty_signature,
                _EMPTY_SUBSET_COST,
                np.maximum(exact_counts - 1, 0),
            )
            insertion_counts = np.where(
                subsets == empty_signature, _EMPTY_SUBSET_COST, insertion_counts
            )
            deletion_counts = np.where(
                deletions == empty_signature, _EMPTY_SUBSET_COST, deletion_counts
            )

            # Marginal cost of raising each segment's budget from 0 to 1, then 1 to 2. The cheapest steps are selected.
            step_costs = np.concatenate(
                [
                    exact_counts,
                    np.maximum(
                        exact_counts,
                        insertion_counts
                        + np.bincount(segment_ids, deletion_counts, len(subsets)),
                    ),
                ]
            )
            n_zero_cost_steps = np.count_nonzero(step_costs == 0)
            total_budget = (
                self.most_different(size, min(size, _band_upper_bound(band))) + 1
            )
            if n_zero_cost_steps < total_budget:
                selected_steps = np.argsort(step_costs, kind="stable")[:total_budget]
                budgets = np.bincount(
                    selected_steps % len(subsets), minlength=len(subsets)
                )
                probes += [
                    subsets[(budgets >= 1) & (exact_counts > 0)],
                    subsets[(budgets == 2) & (insertion_counts > 0)] | DELETION_FLAG,
                    deletions[(budgets[segment_ids] == 2) & (deletion_counts > 0)],
                ]
            if size <= _band_upper_bound(
                band
            ) and n_zero_cost_steps <= self._most_different_from_any(size):
                postings += [
                    subsets[exact_counts + insertion_counts > 0],
                    deletions[deletion_counts > 0] | DELETION_FLAG,
                ]
        return distinct(np.concatenate(probes)), distinct(np.concatenate(postings))

    def _most_different_from_any(self, size: int) -> int:
        return self.most_different(
            size, size * self.threshold.denominator // self.threshold.numerator
        )


def _band_upper_bound(band: int) -> int:
    return _FIRST_BAND_UPPER_BOUND * _BAND_RATIO**band


def _band_for_size(size: int) -> int:
    band = 0
    while _band_upper_bound(band) < size:
        band += 1
    return band
