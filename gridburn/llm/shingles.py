"""Word shingles as 64-bit hashes, for use inside tasks.

Words are runs of anything but ASCII white space, with A to Z in lower case. Those are just the
rules of Python's byte strings, so texts are handled as UTF-8.
"""

from collections.abc import Sequence

import numpy as np
import xxhash

SHINGLE_WORDS = 5

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def words_of(text: str) -> list[bytes]:
    """The words of a text."""
    return text.encode().lower().split()


def shingle_hashes(words: Sequence[bytes], width: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of every `width` consecutive words, in order. Fewer words make one shingle, none make none."""
    return _combine_word_hashes(_hash_words(words), width)


def _hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _combine_word_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    width = max(min(width, len(word_hashes)), 1)
    count = len(word_hashes) - width + 1
    hashes = word_hashes[:count]
    for offset in range(1, width):
        hashes = hashes * _ODD_MULTIPLIER + word_hashes[offset : offset + count]
    return mix64(hashes)


class RangeHashes:
    """Two independent 64-bit hashes of any range of a text's words, each in constant time.

    A range has at least `SHINGLE_WORDS` words. `digest` adds up its shingles, and `check` weights
    them by their place in it.
    """

    def __init__(self, shingles: np.ndarray):
        mixed = mix64(shingles)
        terms = np.stack(
            [
                shingles,
                mixed,
                mixed * np.arange(1, 2 * len(shingles), 2, dtype=np.uint64),
            ]
        )
        self._plain, self._mixed, self._weighted = np.cumulative_sum(
            terms, axis=1, include_initial=True
        ).view(np.int64)

    def digest(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._plain[ends - (SHINGLE_WORDS - 1)] - self._plain[starts]

    def check(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        stops = ends - (SHINGLE_WORDS - 1)
        return (
            self._weighted[stops]
            - self._weighted[starts]
            - 2 * starts * (self._mixed[stops] - self._mixed[starts])
        )


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For arrays the size of a document, this is quicker than `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_set(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text."""
    return distinct(shingle_hashes(words_of(text), width))


def shingle_sets(texts: Sequence[str], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The `shingle_set` of each version of a text. The words of a line that they share are hashed once."""
    if len(texts) == 1:
        return [shingle_set(texts[0], width)]
    versions = [text.split("\n") for text in texts]
    hashes = {line: _hash_words(words_of(line)) for line in set().union(*versions)}
    return [
        distinct(
            _combine_word_hashes(
                np.concatenate([hashes[line] for line in lines]), width
            )
        )
        for lines in versions
    ]
