"""Detect and collapse periodic runs (consecutively repeated word sequences) using internal pattern matching.

A run with a period of P to 2P - 1 words contains an aligned block of P words and a copy of it one period
later. Each dyadic block is therefore searched for in the adjacent window of P positions
(`internal_matching`). Its occurrences form an arithmetic progression, which leaves a single candidate
period, and longest common extension queries at that offset give the run's boundaries (Kociumaka
et al., "Internal pattern matching queries in a text", 2015).

A text of n words takes O(n log n) time regardless of its periods, and no shuffle is required.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gridburn.llm.batches import iter_text_blocks
from gridburn.llm.corpus import text_or_empty
from gridburn.llm.internal_matching import SequenceIndex
from gridburn.llm.words import tokenize_with_terminators, remove_word_ranges

MIN_WORDS = 6
MIN_REPEATS = 4

_TEXT_BYTES_PER_BATCH = 1 << 19
_RUN_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
_RESULT_TYPE = pa.struct({"text": pa.string(), "runs": pa.list_(_RUN_TYPE)})


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Collapse each run in `text` to its first period and add a `runs` column of (start, length, period).

    A run is a span of at least `min_words` words that repeats its smallest period at least `min_repeats`
    times and cannot be extended in either direction. Words are compared exactly, and positions are
    zero-based. Runs may overlap or nest, and are sorted by start, then period.

    Texts without runs, including null and empty ones, are unchanged. Each text is searched in full.
    Every input row, including duplicates, produces one output row. Other columns pass through, nulls
    included, and an existing `runs` column is overwritten. Empty input produces empty output.
    """
    finder = RunFinder(min_words, min_repeats)

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def collapse(texts: pa.Array) -> pa.Array:
        block_results = (
            finder.collapse(texts[block])
            for block in iter_text_blocks(texts, _TEXT_BYTES_PER_BATCH)
        )
        return pa.array(itertools.chain.from_iterable(block_results), _RESULT_TYPE)

    docs_with_runs = docs.withColumn("runs", collapse(text_or_empty()))
    return docs_with_runs.withColumns(
        {"text": F.coalesce("runs.text", "text"), "runs": F.col("runs.runs")}
    )


def summarise_runs(collapsed_docs: DataFrame) -> DataFrame:
    """Return each collapsed document's longest run and SHA-256 digests of its runs and remaining words.

    Ties go to the first run listed. The longest-run columns are null for documents without runs.
    `exponent_milli` is the run's length divided by its period, in thousandths.
    """
    serialized_runs_sql = r"array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n'), '')"
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"\s\s++|[\x09-\x0D]", " ")
    )
    longest_run_sql = (
        "array_min(transform(runs, run -> struct(-run.length AS rank, run))).run"
    )
    return collapsed_docs.select(
        "doc_id", "runs", "text", F.expr(f"{longest_run_sql} AS longest")
    ).select(
        "doc_id",
        F.expr("bigint(size(runs)) AS n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period AS exponent_milli"),
        F.expr(f"sha2({serialized_runs_sql}, 256) AS runs_sha256"),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


@dataclass(frozen=True)
class RunFinder:
    """Finds runs in a batch of texts with one shared index, since per-text NumPy call overhead would dominate."""

    min_words: int = MIN_WORDS
    min_repeats: int = MIN_REPEATS

    def __post_init__(self):
        if self.min_repeats < MIN_REPEATS:
            raise ValueError(
                f"aligned blocks are only sure to find runs of {MIN_REPEATS} periods or more"
            )

    def collapse(
        self, texts: pa.Array
    ) -> Iterator[tuple[str | None, list[tuple[int, int, int]]]]:
        """Yield (collapsed text, runs) for each text. The collapsed text is None if there are no runs."""
        words, text_offsets = tokenize_with_terminators(texts)
        # Give each text a disjoint symbol range to prevent matches across texts.
        symbols = (
            np.repeat(text_offsets[:-1] * len(words), np.diff(text_offsets))
            + words.dictionary_encode().indices.to_numpy()
        )
        runs = self.runs(symbols)
        run_offsets = np.searchsorted(runs[:, 0], text_offsets)
        runs[:, 0] -= np.repeat(text_offsets[:-1], np.diff(run_offsets))
        for text_index, (first_run, end_run) in enumerate(
            itertools.pairwise(run_offsets.tolist())
        ):
            text_runs = list(map(tuple, runs[first_run:end_run].tolist()))
            repeat_ranges = [
                (start + period, start + length) for start, length, period in text_runs
            ]
            yield (
                remove_word_ranges(texts[text_index].as_py(), repeat_ranges)[0]
                if text_runs
                else None
            ), text_runs

    def runs(self, symbols: np.ndarray) -> np.ndarray:
        """Return (start, length, period) rows sorted by start, then period. The last symbol must be unique."""
        index = SequenceIndex(symbols)
        run_batches = [np.empty((0, 3), np.int64)]
        for level in range(1, index.levels - 1):
            block_starts, intervals = index.repeated_blocks(
                level, at_least=self.min_repeats - 1
            )
            # Almost every single word repeats, so two-word blocks are also used to detect period 1.
            for window in (1, 2) if level == 1 else (1 << level,):
                run_batches.append(
                    self._extended(
                        index,
                        *_candidate_periods(index, block_starts, intervals, window),
                    )
                )
        runs = np.unique(np.concatenate(run_batches), axis=0)
        # A run may also be detected at a multiple of its period, so deduplicate by start and length.
        runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))]

    def _extended(
        self, index: SequenceIndex, positions: np.ndarray, periods: np.ndarray
    ) -> np.ndarray:
        left_extensions = index.agreement_before(positions, positions + periods)
        lengths = (
            left_extensions
            + periods
            + index.agreement_after(positions, positions + periods)
        )
        candidates = np.column_stack([positions - left_extensions, lengths, periods])
        runs = candidates[
            lengths >= np.maximum(self.min_words, self.min_repeats * periods)
        ]
        return runs[np.diff(runs, axis=0, prepend=-1).any(axis=1)]


def _candidate_periods(
    index: SequenceIndex, block_starts: np.ndarray, intervals: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocks that recur `window` to 2 * `window` - 1 positions later, and their candidate periods.

    A block with multiple matches in that range is itself periodic, with the match spacing as its period.
    Within a run of a longer period, this inner periodicity ends once after the block and once after its
    matches, at positions exactly one run period apart.
    """
    first_matches = index.places.successor(intervals, block_starts + window)
    has_match = first_matches < block_starts + 2 * window
    block_starts = block_starts[has_match]
    first_matches = first_matches[has_match]
    second_matches = index.places.successor(intervals[:, has_match], first_matches + 1)

    periods = first_matches - block_starts
    is_periodic = second_matches < block_starts + 2 * window
    periodic_starts, first_matches, strides = (
        block_starts[is_periodic],
        first_matches[is_periodic],
        (second_matches - first_matches)[is_periodic],
    )
    periods[is_periodic] += index.agreement_after(
        first_matches, first_matches + strides
    ) - index.agreement_after(periodic_starts, periodic_starts + strides)
    in_window = (window <= periods) & (periods < 2 * window)
    return block_starts[in_window], periods[in_window]
