"""Reverse leetspeak, inserted spaces and repeated characters with a noisy-channel model.

Each character in a suspicious span has a few candidate decodings: itself, a letter it resembles, or
a deletion. The Viterbi algorithm finds the path through this lattice that minimizes the sum of the
channel costs and the cost of the output under a character-level language model trained on the
corpus. Costs are negative log probabilities (natural log).
"""

import math
import re
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.llm.batches import map_partition_rows
from gridburn.llm.corpus import text_or_empty

# Maps digits, punctuation, and Cyrillic and Greek homoglyphs to the letters they can represent.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "€": "e", "!": "il", "|": "il", "+": "t", "*": "aeiou"},
    **{
        "а": "a",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "с": "c",
        "ѕ": "s",
        "у": "y",
        "х": "x",
        "ι": "i",
        "ο": "o",
    },
}
SEPARATORS = ".-_*/~'"

SUBSTITUTION_COST = 1.5
SEPARATOR_COST = 1.0
REPETITION_COST = 1.0
# A double letter is much more likely to be normal spelling than obfuscation.
DOUBLING_COST = 4.0
# Likewise, a space between two longer fragments is much more likely to be a real word boundary.
SPLITTING_COST = 4.0

# Model alphabet: whitespace, a-z, one class for digits, one for punctuation, and three buckets for non-ASCII characters.
_ALPHABET_SIZE = 32
_SPACE = 0
_DIGIT = 27
_SIGN = 28
_OTHER_LETTER = 29
_LETTER_SYMBOLS = {
    letter: symbol for symbol, letter in enumerate(string.ascii_lowercase, 1)
}
_ZERO_COST_READINGS = {(letter, 0.0) for letter in _LETTER_SYMBOLS}
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _ALPHABET_SIZE ** (_NGRAM_ORDER - 1)
_COST_WITHIN_CLASS = math.log(10)
_COUNT_BATCH_CHARS = 1 << 21
_MAX_CACHED_CHARS = 1 << 21

_INVISIBLE = re.compile(r"[­​-‍⁠﻿]")
_WORD_INNER_SYMBOLS = re.escape("".join(HOMOGLYPHS) + SEPARATORS)
_WORD_FINAL_SYMBOLS = re.escape("".join(HOMOGLYPHS).replace("!", ""))
_SYMBOL_IN_WORD = re.compile(
    f"[{_WORD_INNER_SYMBOLS}](?:(?=[a-z])|(?<=[a-z][{_WORD_FINAL_SYMBOLS}]))"
)
_SPACED_LETTERS = re.compile(r"\s(?:\S ){2,}\S(?!\w)")
_REST_OF_WORD = re.compile(r"\S*")
_LETTER = re.compile(r"[^\W\d_]")
_IS_LETTER = np.array(
    [bool(_LETTER.match(chr(code_point))) for code_point in range(1 << 16)]
)


class CharacterModel:
    """Interpolated character 4-gram model. The alphabet is fixed, so the model takes 4 MiB for any corpus."""

    def __init__(self, counts: np.ndarray):
        probabilities = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
        for order in range(1, _NGRAM_ORDER + 1):
            order_counts = counts.reshape(-1, *[_ALPHABET_SIZE] * order).sum(axis=0)
            # Witten-Bell smoothing: the more distinct symbols follow a context, the more weight the lower order gets.
            num_distinct = np.maximum(
                np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
            )
            probabilities = (order_counts + num_distinct * probabilities) / (
                order_counts.sum(axis=-1, keepdims=True) + num_distinct
            )
        self._costs = -np.log(probabilities).astype(np.float32).ravel()
        self._decoded: dict[str, str] = {}
        self._decoded_chars = 0

    @classmethod
    def of_corpus(cls, docs: DataFrame) -> "CharacterModel":
        """Train a model on the full text of all documents. Each task emits only its n-gram counts."""

        def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            counts = count_ngrams(text for (text,) in rows)
            yield np.flatnonzero(counts), counts[counts > 0]

        partial_counts = map_partition_rows(
            docs.select(text_or_empty()),
            count_partition,
            "ngram array<bigint>, count array<bigint>",
        )
        totals = (
            partial_counts.select(F.inline(F.arrays_zip("ngram", "count")))
            .groupBy("ngram")
            .sum("count")
            .toArrow()
        )
        return cls(
            np.bincount(
                totals[0].to_numpy(),
                totals[1].to_numpy(),
                _NUM_CONTEXTS * _ALPHABET_SIZE,
            )
        )

    def restore(self, text: str) -> str:
        """Return the most likely deobfuscated text, lowercased. Words that do not look obfuscated are not decoded."""
        text = f" {_normalise_text(text)}"
        parts, prev_end = [], 1
        for start, end in self._suspicious_stretches(text):
            parts += [text[prev_end:start], self._decode_once(text[start:end])]
            prev_end = end
        return "".join([*parts, text[prev_end:]])

    def _suspicious_stretches(self, text: str) -> list[tuple[int, int]]:
        """Return spans of suspected obfuscation, expanded to word boundaries and merged where they share a word."""
        spans = _find_obfuscation_spans(text)
        spans += [(space - 1, space + 2) for space in self._unlikely_spaces(text)]
        merged_spans, prev_end = [], 0
        for start, end in sorted(spans):
            if end > prev_end:
                while start >= prev_end and not text[start].isspace():
                    start -= 1
                start = start + 1 if start >= prev_end else merged_spans.pop()[0]
                prev_end = _REST_OF_WORD.match(text, end).end()
                merged_spans.append((start, prev_end))
        return merged_spans

    def _unlikely_spaces(self, text: str) -> list[int]:
        """Return the indices of spaces whose removal lowers the model cost by more than `SPLITTING_COST`."""
        ngrams = _ngram_ids(text + " " * (_NGRAM_ORDER - 1))
        symbols = ngrams & (_ALPHABET_SIZE - 1)
        in_word = symbols != _SPACE
        get_cost = self._costs.take
        spaces = np.flatnonzero(in_word[:-2] & ~in_word[1:-1] & in_word[2:]) + 1
        joined_ngrams, gain, word_continues = (
            ngrams[spaces - 1],
            get_cost(ngrams[spaces]),
            True,
        )
        for offset in range(1, _NGRAM_ORDER):
            positions = spaces + offset
            joined_ngrams = (
                joined_ngrams & (_NUM_CONTEXTS - 1)
            ) * _ALPHABET_SIZE + symbols[positions]
            gain += word_continues * (
                get_cost(ngrams[positions]) - get_cost(joined_ngrams)
            )
            word_continues &= in_word[positions]
        return [
            space
            for space in spaces[gain > SPLITTING_COST].tolist()
            if text[space] == " "
        ]

    def _decode_once(self, segment: str) -> str:
        if segment not in self._decoded:
            if self._decoded_chars > _MAX_CACHED_CHARS:
                self._decoded, self._decoded_chars = {}, 0
            self._decoded[segment] = self.decode(build_lattice(segment))
            self._decoded_chars += len(segment)
        return self._decoded[segment]

    def decode(self, lattice: Iterator[list[tuple[str, float]]]) -> str:
        """Return the lowest-cost path through a lattice of (candidate, channel cost) pairs, assuming a space on each side."""
        costs = memoryview(self._costs)
        # Maps each three-symbol context to its lowest cost and the corresponding path, stored as a linked list.
        best = {_SPACE: (0.0, None)}
        unambiguous_run = ""
        for candidates in lattice:
            if len(candidates) == 1 and candidates[0] in _ZERO_COST_READINGS:
                unambiguous_run += candidates[0][0]
                continue
            if unambiguous_run:
                best, unambiguous_run = _extend_paths(best, unambiguous_run, costs), ""
            next_best = {}
            for candidate, channel_cost in candidates:
                symbol = _symbol(candidate) if candidate else None
                for context, (cost, path) in best.items():
                    cost += channel_cost
                    if candidate:
                        ngram = context * _ALPHABET_SIZE + symbol
                        cost, context = cost + costs[ngram], (
                            ngram % _NUM_CONTEXTS if symbol != _SPACE else _SPACE
                        )
                    if context not in next_best or cost < next_best[context][0]:
                        next_best[context] = cost, (path, candidate)
            best = next_best
        best = _extend_paths(best, unambiguous_run, costs)
        path = best[
            min(
                best,
                key=lambda context: best[context][0]
                + costs[context * _ALPHABET_SIZE + _SPACE],
            )
        ][1]
        decoded_parts = []
        while path:
            path, candidate = path
            decoded_parts.append(candidate)
        return "".join(reversed(decoded_parts))

    def cost(self, text: str) -> float:
        """Return the negative log probability of normalised text, assuming a space on each side."""
        return float(self._costs[_ngram_ids(f"{text} ")].sum(dtype=np.float64))


def _extend_paths(
    best: dict[int, tuple], letters: str, costs: memoryview
) -> dict[int, tuple]:
    """Extend every path by a run of unambiguous letters, keeping the lowest-cost path per context."""
    next_best = {}
    for context, (cost, path) in best.items():
        for letter in letters:
            ngram = context * _ALPHABET_SIZE + _LETTER_SYMBOLS[letter]
            cost += costs[ngram]
            context = ngram % _NUM_CONTEXTS
        if context not in next_best or cost < next_best[context][0]:
            next_best[context] = cost, (path, letters)
    return next_best


def build_lattice(segment: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (candidate, channel cost) pairs for each character. An empty candidate deletes the character."""
    padded = f"  {segment} "
    for prev_prev_char, prev_char, char, next_char in zip(
        padded, padded[1:], padded[2:], padded[3:]
    ):
        if char != prev_char and char in _LETTER_SYMBOLS:
            yield [(char, 0.0)]
            continue
        candidates = [(char, _COST_WITHIN_CLASS if _symbol(char) >= _DIGIT else 0.0)]
        if char != prev_char or char != next_char:
            candidates += [
                (letter, SUBSTITUTION_COST) for letter in HOMOGLYPHS.get(char, "")
            ]
        if char == prev_char:
            candidates.append(
                (
                    "",
                    (
                        REPETITION_COST
                        if char in (prev_prev_char, next_char)
                        else DOUBLING_COST
                    ),
                )
            )
        elif (char == " " or char in SEPARATORS) and " " not in (prev_char, next_char):
            candidates.append(("", SEPARATOR_COST))
        yield candidates


def count_ngrams(texts: Iterator[str]) -> np.ndarray:
    """Count the occurrences of each symbol 4-gram in the texts."""
    counts = np.zeros(_NUM_CONTEXTS * _ALPHABET_SIZE, np.int64)
    batch = []
    batch_chars = 0
    for text in texts:
        batch.append(f"{_normalise_text(text)} ")
        batch_chars += len(text)
        if batch_chars > _COUNT_BATCH_CHARS:
            counts += np.bincount(_ngram_ids("".join(batch)), minlength=len(counts))
            batch, batch_chars = [], 0
    return counts + np.bincount(_ngram_ids("".join(batch)), minlength=len(counts))


def letter_code_points(text: str) -> np.ndarray:
    """Return the code point of each character, with non-letters set to 0."""
    code_points = _code_points(text)
    is_letter = _IS_LETTER.take(code_points, mode="clip")
    for position in np.flatnonzero(code_points >= len(_IS_LETTER)).tolist():
        is_letter[position] = bool(_LETTER.match(text, position))
    return code_points * is_letter


def _find_obfuscation_spans(text: str) -> list[tuple[int, int]]:
    """Return the spans of homoglyphs or separators in words, double letters and spaced-out letters.

    The last two can start at almost any character, so a regex-only search would be slow.
    """
    letters = letter_code_points(text)
    is_space = _code_points(text) == ord(" ")
    double_letter_starts = np.flatnonzero(
        (letters[:-1] == letters[1:]) & (letters[1:] > 0)
    ).tolist()
    spans = [match.span() for match in _SYMBOL_IN_WORD.finditer(text)] + [
        (start, start + 2) for start in double_letter_starts
    ]
    end = 0
    for start in np.flatnonzero(
        is_space[2:-2] & ~is_space[3:-1] & is_space[4:]
    ).tolist():
        if start >= end and (match := _SPACED_LETTERS.match(text, start)):
            end = match.end()
            spans.append((start, end))
    return spans


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _normalise_text(text: str) -> str:
    return (
        text
        if text.isascii()
        else _INVISIBLE.sub("", unicodedata.normalize("NFKC", text))
    ).lower()


def _symbol(char: str) -> int:
    if not char.isascii():
        return _OTHER_LETTER + ord(char) % (_ALPHABET_SIZE - _OTHER_LETTER)
    if char.islower():
        return _LETTER_SYMBOLS[char]
    return _SPACE if char.isspace() else _DIGIT if char.isdigit() else _SIGN


_ASCII_SYMBOLS = np.array(
    [_symbol(chr(code_point)) for code_point in range(128)], np.int32
)


def _ngram_ids(text: str) -> np.ndarray:
    """Return the id of the 4-gram ending at each character. The context resets at whitespace."""
    code_points = _code_points(text)
    symbols = _ASCII_SYMBOLS.take(code_points, mode="clip")
    non_ascii_indices = np.flatnonzero(code_points > 127)
    symbols[non_ascii_indices] = _OTHER_LETTER + code_points[non_ascii_indices] % (
        _ALPHABET_SIZE - _OTHER_LETTER
    )
    ngrams = symbols.copy()
    context_multipliers = np.where(
        symbols[:-1] != _SPACE, np.int32(_ALPHABET_SIZE), np.int32(0)
    )
    for _ in range(_NGRAM_ORDER - 1):
        ngrams[1:] = ngrams[:-1] * context_multipliers + symbols[1:]
    return ngrams
