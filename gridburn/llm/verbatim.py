"""Find every window of `min_words` words that is duplicated in a corpus, without a row per word.

Each window selects an anchor based only on its own words, so all its copies select the same one, as do
most neighbouring windows. An excerpt spans the windows that could select a given anchor, and its core is
their intersection. Copies of a window therefore lie in excerpts with equal cores. Inside a long duplicate
passage, the whole excerpts are equal. Windows are compared individually only where the excerpts differ,
at the passage boundaries, and then only for the first occurrence of each distinct excerpt.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.llm.batches import map_partition_rows
from gridburn.llm.corpus import DOCUMENT_KEY
from gridburn.llm.shared_keys import filter_duplicate_keys
from gridburn.llm.shingles import (
    SHINGLE_WORDS,
    RangeHashes,
    distinct,
    shingle_hashes,
    words_of,
)
from gridburn.operators.joins import salted_join
from gridburn.runtime import materialize

# A location is a document key and a word range. Locations sort in corpus order.
LOCATION_COLUMNS = (*DOCUMENT_KEY, "start", "end")

_ANCHOR_STEPS = 5
_EXCERPT_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "core": pa.int64(),
    "wording": pa.int64(),
}
_WINDOW_HASH_SCHEMA = "doc_order bigint, text_hash bigint, start array<int>, digest array<bigint>, check array<int>"


def extract_excerpts(
    shingles: np.ndarray, hashes: RangeHashes, text_offsets: np.ndarray, min_words: int
) -> dict[str, np.ndarray]:
    """Return each excerpt's `start` and `end`, and the hashes of its `core` and its full text (`wording`).

    The shingles come from concatenated texts, whose boundaries are the word offsets in `text_offsets`.
    """
    step = (min_words - SHINGLE_WORDS + 1) // _ANCHOR_STEPS
    text_start, text_end = (
        np.repeat(offsets, np.diff(text_offsets))
        for offsets in (text_offsets[:-1], text_offsets[1:])
    )
    anchors = _select_anchors(
        shingles, step, np.flatnonzero(np.arange(len(text_end)) + min_words <= text_end)
    )
    start = np.maximum(anchors - step + 1, text_start[anchors])
    end = np.minimum(anchors + min_words, text_end[anchors])
    core_hashes = hashes.digest(anchors, anchors + min_words - step + 1)
    return {
        "start": start,
        "end": end,
        "core": core_hashes,
        "wording": hashes.check(start, end),
    }


def find_exact_duplicates(
    excerpts: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Return the location (`place`) of each duplicated passage, with that of its `first` occurrence.

    `excerpts` has one row for each of the keyed `texts`, holding the output of `extract_excerpts` in
    packed columns. The locations cover exactly the windows of `min_words` that occur more than once.
    """
    excerpt_count = (
        excerpts.agg(F.sum(F.length("core"))).first()[0] or 0
    ) // _EXCERPT_FIELDS["core"].byte_width
    candidates = filter_duplicate_keys(excerpts, "core", excerpt_count, _EXCERPT_FIELDS)
    candidates = materialize(
        candidates.select("core", "wording", F.struct(*LOCATION_COLUMNS).alias("place"))
    )
    first_occurrences = materialize(
        _find_first_occurrences(candidates, ["core", "wording"])
    )
    boundary_excerpts = filter_duplicate_keys(
        first_occurrences.select("core", "first.*"), "core", first_occurrences.count()
    )
    ranges_by_doc = materialize(
        boundary_excerpts.groupBy(*DOCUMENT_KEY).agg(
            F.expr("collect_list(struct(start, end)) AS edges")
        )
    )

    texts_with_ranges = texts.join(ranges_by_doc, list(DOCUMENT_KEY)).select(
        *DOCUMENT_KEY, "text", "edges.start", "edges.end"
    )
    windows = (
        materialize(
            map_partition_rows(
                texts_with_ranges,
                partial(_hash_windows, min_words=min_words),
                _WINDOW_HASH_SCHEMA,
            )
        )
        .selectExpr(*DOCUMENT_KEY, "inline(arrays_zip(start, digest, check))")
        .withColumn("end", F.col("start") + min_words)
        .select("digest", "check", F.struct(*LOCATION_COLUMNS).alias("place"))
    )
    return _join_first_occurrences(
        candidates, first_occurrences, ["core", "wording"]
    ).union(find_duplicate_locations(windows, ["digest", "check"]))


def find_duplicate_locations(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each location (`place`) whose keys also occur elsewhere, with the `first` location of those keys."""
    return _join_first_occurrences(
        passages,
        materialize(_find_first_occurrences(passages, keys).where("is_repeated")),
        keys,
    )


def _find_first_occurrences(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    first, last = F.min("place"), F.max("place")
    return passages.groupBy(*keys).agg(
        first.alias("first"), (first != last).alias("is_repeated")
    )


def _join_first_occurrences(
    passages: DataFrame, first_occurrences: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return salted_join(
        passages, first_occurrences.where("is_repeated"), keys, ["place"]
    ).select("place", "first")


def _select_anchors(shingles: np.ndarray, step: int, starts: np.ndarray) -> np.ndarray:
    """Return the distinct anchors of the windows at `starts`. Each anchor is one of its window's first `step` words.

    The anchor's offset is the position of the window's minimum shingle hash, modulo `step` (Groot Koerkamp
    and Pibiri, "The mod-minimizer", 2024).
    """
    minimizers = (shingles >> 32 << 32).view(np.int64) + np.arange(len(shingles))
    span = 1
    width = step * _ANCHOR_STEPS
    while span < width:
        shift = min(span, width - span)
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        span = span + shift
    return distinct(starts + ((minimizers[starts] & 0xFFFFFFFF) - starts) % step)


def _hash_windows(rows: Iterator[tuple], min_words: int) -> Iterator[tuple]:
    """Yield the start and 96-bit hash of every window within the given ranges of each text."""
    for *key, text, range_starts, range_ends in rows:
        hashes = RangeHashes(shingle_hashes(words_of(text)))
        last_starts = range_ends - min_words
        offsets = np.arange((last_starts - range_starts).max() + 1)
        starts = distinct(
            np.minimum(range_starts[:, None] + offsets, last_starts[:, None]).ravel()
        )
        ends = starts + min_words
        yield *key, starts, hashes.digest(starts, ends), hashes.check(
            starts, ends
        ).astype(np.int32)
