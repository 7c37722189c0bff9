"""MinHash signatures with locality-sensitive hashing (LSH) banding, computed on executors."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gridburn.llm.shingles import mix64

_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets collide if all `rows` MinHash values match in at least one of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 96) -> "Banding":
        """Return the most selective banding whose collision probability at `threshold` is at least `recall`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at similarity {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket key per band for a non-empty array of well-mixed 64-bit shingle hashes."""
        blocks = (
            shingles[start : start + _SHINGLES_PER_BATCH]
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH)
        )
        minhashes = np.minimum.reduce(
            [(self._permutations * block).min(axis=1) for block in blocks]
        )
        return self._banded(minhashes)

    def keys_of_ranges(
        self, shingles: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the `keys` for each non-empty range of `shingles`, concatenated in range order."""
        padded = np.append(shingles, np.uint64(0))
        bounds = np.column_stack([starts, stops]).ravel()
        minhashes = [
            np.minimum.reduceat(padded * multiplier, bounds)[::2]
            for multiplier in self._permutations.ravel()
        ]
        return self._banded(np.column_stack(minhashes))

    def _banded(self, minhashes: np.ndarray) -> np.ndarray:
        return mix64(minhashes).reshape(-1, self.rows).sum(axis=1)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each defining a permutation of the 64-bit hash space."""
        return mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))[
            :, None
        ] | np.uint64(1)
