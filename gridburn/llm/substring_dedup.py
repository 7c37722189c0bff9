"""Remove exact and near-duplicate paragraphs using MinHash LSH, keeping the first occurrence.

Each line is a paragraph, except that adjacent short lines are merged, so every word belongs to exactly
one paragraph. Distinct paragraphs are hashed into LSH bands, candidates are verified by the exact Jaccard
similarity of their shingle sets, and only the first paragraph in each connected component is kept.

Paragraph matching misses passages that are pasted into the middle of a line or wrapped differently.
Those are found by exact substring matching in the same pass over the texts (see `verbatim`).
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.llm.batches import map_partition_rows, map_values, iter_text_blocks
from gridburn.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_or_empty,
    unwrap_documents,
    join_findings,
)
from gridburn.llm.linking import BLOCK_ITEMS, as_fraction, link_similar
from gridburn.llm.minhash import Banding
from gridburn.llm.shared_keys import as_packed, filter_duplicate_keys
from gridburn.llm.shingles import (
    SHINGLE_WORDS,
    RangeHashes,
    distinct,
    shingle_hashes,
    words_of,
)
from gridburn.llm.verbatim import (
    LOCATION_COLUMNS,
    extract_excerpts,
    find_duplicate_locations,
    find_exact_duplicates,
)
from gridburn.llm.words import remove_word_ranges, merge_ranges
from gridburn.operators.joins import salted_join
from gridburn.runtime import materialize, materialized

MIN_WORDS = 50
# Short lines are merged until they reach this many words. A shorter match alone is not evidence of duplication.
PARAGRAPH_WORDS = 10
THRESHOLD = 0.75
RECALL = 0.999

_TEXT_BYTES_PER_BATCH = 1 << 17
_DIGEST_KEY = ("digest", "check")
_SEGMENTS_SCHEMA = (
    "doc_order bigint, text_hash bigint, "
    "paragraphs struct<start:array<int>,end:array<int>,digest:array<bigint>,check:array<int>,band_keys:array<binary>>, "
    "excerpts struct<start:binary,end:binary,core:binary,wording:binary>"
)
_EDIT_SCHEMA = (
    "struct<text:string,spans:array<struct<start:bigint,end:bigint>>,"
    "longest_shared:bigint,paragraph_words:bigint,pasted_words:bigint>"
)


@dataclass(frozen=True)
class TextSegmenter:
    """Splits texts into paragraphs and excerpts."""

    min_words: int
    banding: Banding

    def outline(self, texts: Sequence[str]) -> dict[str, pa.StructArray]:
        """Return the word ranges and hashes of each text's `paragraphs` and `excerpts`.

        The texts are concatenated because the overhead of per-text NumPy calls would exceed the actual work.
        """
        lines = [list(map(words_of, text.split("\n"))) for text in texts]
        words = list(
            itertools.chain.from_iterable(itertools.chain.from_iterable(lines))
        )
        sizes = [_paragraph_sizes(map(len, text_lines)) for text_lines in lines]
        text_offsets = np.cumsum([0, *map(sum, sizes)])
        offsets = np.cumsum([0, *itertools.chain.from_iterable(sizes)])
        start, end = offsets[:-1], offsets[1:]

        # Paragraphs shorter than one shingle are hashed whole, and those hashes are appended after all shingles.
        is_short = end - start < SHINGLE_WORDS
        hash_start = start.copy()
        length = np.maximum(end - start, SHINGLE_WORDS)
        hash_start[is_short] = len(words) + np.arange(is_short.sum())
        short_hashes = [
            xxhash.xxh3_64_intdigest(b" ".join(words[a:b]))
            for a, b in zip(start[is_short], end[is_short])
        ]
        shingles = np.append(
            shingle_hashes(words + [b""] * (SHINGLE_WORDS - 1))[: len(words)],
            np.uint64(short_hashes),
        )
        hashes = RangeHashes(shingles)
        digest = hashes.digest(hash_start, hash_start + length)
        check = hashes.check(hash_start, hash_start + length).astype(np.int32)
        band_keys = self.banding.keys_of_ranges(
            shingles, hash_start, hash_start + length - SHINGLE_WORDS + 1
        ).view(np.int64)
        return {
            "paragraphs": _group_ranges_by_text(
                text_offsets,
                start,
                end,
                digest=digest,
                check=check,
                band_keys=band_keys,
            ),
            "excerpts": _group_ranges_by_text(
                text_offsets,
                **extract_excerpts(shingles, hashes, text_offsets, self.min_words),
            ),
        }

    def outline_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each text's document key and packed `outline`, in blocks sized to fit the CPU cache."""
        for batch in batches:
            for rows in iter_text_blocks(batch["text"], _TEXT_BYTES_PER_BATCH):
                keys = {name: batch[name][rows] for name in DOCUMENT_KEY}
                yield pa.record_batch(
                    keys | self._packed(**self.outline(batch["text"][rows].to_pylist()))
                )

    def _packed(
        self, paragraphs: pa.StructArray, excerpts: pa.StructArray
    ) -> dict[str, pa.StructArray]:
        """Pack each paragraph's band keys, and each field of a text's excerpts, into a single binary value."""
        *other_fields, band_keys = paragraphs.flatten()
        offsets = np.arange(
            0, len(band_keys.values) + 1, self.banding.bands, dtype=np.int32
        )
        keys_per_paragraph = as_packed(
            pa.ListArray.from_arrays(offsets, band_keys.values)
        )
        packed_keys = pa.ListArray.from_arrays(
            other_fields[0].offsets, keys_per_paragraph
        )
        return {
            "paragraphs": pa.StructArray.from_arrays(
                [*other_fields, packed_keys], paragraphs.type.names
            ),
            "excerpts": pa.StructArray.from_arrays(
                list(map(as_packed, excerpts.flatten())), excerpts.type.names
            ),
        }


def _paragraph_sizes(line_sizes: Iterable[int]) -> list[int]:
    """Return paragraph word counts. Long lines are never merged, so they match regardless of surrounding lines."""
    sizes = []
    for size in filter(None, line_sizes):
        if sizes and max(sizes[-1], size) < PARAGRAPH_WORDS:
            sizes[-1] += size
        else:
            sizes.append(size)
    return sizes


def _group_ranges_by_text(
    text_offsets: np.ndarray, start: np.ndarray, end: np.ndarray, **hashes: np.ndarray
) -> pa.StructArray:
    """Group sorted word ranges by text. Each array in `hashes` holds a fixed number of values per range."""
    offsets = np.searchsorted(start, text_offsets).astype(np.int32)
    text_start = np.repeat(text_offsets[:-1], np.diff(offsets))
    fields = {
        "start": (start - text_start).astype(np.int32),
        "end": (end - text_start).astype(np.int32),
        **hashes,
    }
    num_ranges = max(len(start), 1)
    lists = [
        pa.ListArray.from_arrays(offsets * (len(values) // num_ranges), values)
        for values in fields.values()
    ]
    return pa.StructArray.from_arrays(lists, list(fields))


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Remove duplicate passages from `text`, keeping the first occurrence, and add deduplication metrics.

    A paragraph is removed if it matches an earlier one, directly or transitively. LSH finds a pair exactly
    at `threshold` with probability `recall`, and more similar pairs with higher probability. An exact
    duplicate of at least `min_words` words is removed wherever it occurs, even mid-line, from its first
    word to its last. A duplicate shorter than `PARAGRAPH_WORDS`, such as a common heading, is removed
    only together with an adjacent duplicate, or if it is the whole text.

    `longest_shared` is the word count of the longest passage duplicated anywhere, and is also reported for
    the document that retains it. `has_repeats` is true if that count is at least `min_words`. `removed_spans`
    are offsets into the original text, and `removed_chars` is their total length. Of the removed words,
    `paragraph_words` were found by MinHash and `pasted_words` only by exact matching.

    Null and empty texts are unchanged, and all others are searched in full. If a passage occurs twice in
    one document, the second occurrence is removed. Rows with the same ID and text count as one document,
    not as duplicates of each other; null IDs sort last. Other columns pass through, and any that share a
    name with an output column are overwritten. Empty input produces empty output.
    """
    if min_words < 2 * SHINGLE_WORDS:
        raise ValueError(f"min_words must be at least {2 * SHINGLE_WORDS}")
    min_similarity = as_fraction(threshold)
    duplicates = _find_duplicate_ranges(
        docs,
        TextSegmenter(min_words, Banding.tuned(threshold, recall)),
        min_similarity,
        block_items,
    )
    text_to_edit = F.when(F.col("has_later_copy"), text_or_empty("document.text"))
    fields = (
        F.col(f"shared.{name}") for name in ("start", "cut_from", "end", "is_paragraph")
    )
    return unwrap_documents(
        join_findings(docs, duplicates).withColumn(
            "edit", map_values(_apply_cuts, _EDIT_SCHEMA, text_to_edit, *fields)
        ),
        text=F.coalesce("edit.text", "document.text"),
        has_repeats=F.col("edit.longest_shared") >= min_words,
        removed_chars=F.expr(
            "aggregate(edit.spans, 0L, (chars, span) -> chars + span.end - span.start)"
        ),
        removed_spans=F.col("edit.spans"),
        **{
            name: F.col(f"edit.{name}")
            for name in ("longest_shared", "paragraph_words", "pasted_words")
        },
    )


@materialized
def _find_duplicate_ranges(
    docs: DataFrame, outliner: TextSegmenter, threshold: Fraction, block_items: int
) -> DataFrame:
    """For each document with duplicates, return its `shared` word ranges and where removal starts (`cut_from`)."""
    texts = select_keyed_texts(docs)
    bands = outliner.banding.bands
    segments = materialize(texts.mapInArrow(outliner.outline_batches, _SEGMENTS_SCHEMA))
    paragraphs = segments.select(*DOCUMENT_KEY, "paragraphs.*").selectExpr(
        *DOCUMENT_KEY, "inline(arrays_zip(start, end, digest, check, band_keys))"
    )
    excerpts = segments.select(*DOCUMENT_KEY, "excerpts.*")
    paragraph_matches = _paragraph_copies(
        paragraphs, texts, bands, threshold, block_items
    ).selectExpr("*", "1 AS is_paragraph")
    all_matches = paragraph_matches.union(
        find_exact_duplicates(excerpts, texts, outliner.min_words).selectExpr("*", "0")
    )
    # In repetitive text, a duplicate can start inside the retained first occurrence.
    cut_from = "if(doc_order = first.doc_order AND text_hash = first.text_hash, greatest(start, first.end), start)"
    return (
        all_matches.selectExpr("place.*", "first", "is_paragraph")
        .withColumn("cut_from", F.expr(cut_from))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr("collect_set(struct(start, cut_from, end, is_paragraph)) AS shared"),
            F.expr("any(cut_from < end) AS has_later_copy"),
        )
    )


@materialized
def _paragraph_copies(
    paragraphs: DataFrame,
    texts: DataFrame,
    bands: int,
    threshold: Fraction,
    block_items: int,
) -> DataFrame:
    """Return the location (`place`) of each exact or near-duplicate paragraph and its component's `first` location."""
    components = _cluster_paragraphs(paragraphs, texts, bands, threshold, block_items)
    members = salted_join(
        paragraphs.drop("band_keys"), components, _DIGEST_KEY, LOCATION_COLUMNS
    )
    return find_duplicate_locations(
        materialize(
            members.select("component", F.struct(*LOCATION_COLUMNS).alias("place"))
        ),
        ["component"],
    )


@materialized
def _cluster_paragraphs(
    paragraphs: DataFrame,
    texts: DataFrame,
    bands: int,
    threshold: Fraction,
    block_items: int,
) -> DataFrame:
    """Assign a connected `component` to each distinct paragraph that is repeated or has a verified LSH match."""
    first_value_aggs = [
        F.first(name).alias(name) for name in (*LOCATION_COLUMNS, "band_keys")
    ]
    distinct_paragraphs = paragraphs.groupBy(*_DIGEST_KEY).agg(
        *first_value_aggs, F.expr("count(*) > 1 AS is_repeated")
    )
    items = materialize(
        distinct_paragraphs.withColumn("item", F.monotonically_increasing_id())
    )
    band_keys = items.select("item", F.col("band_keys").alias("key"))
    duplicate_keys = filter_duplicate_keys(
        band_keys, "key", items.count() * bands, {"key": pa.int64()}
    )
    candidates = items.join(
        duplicate_keys.groupBy("item").agg(F.collect_list("key").alias("keys")), "item"
    )
    candidates_by_doc = candidates.groupBy(*DOCUMENT_KEY).agg(
        F.expr("collect_list(struct(item, start, end, keys)) AS paragraphs")
    )

    # Materialize first so that the shuffle files for the band keys and the texts are never on disk at the same time.
    candidate_texts = (
        texts.dropDuplicates(list(DOCUMENT_KEY))
        .join(materialize(candidates_by_doc), list(DOCUMENT_KEY))
        .drop(*DOCUMENT_KEY)
    )
    token_sets = materialize(
        map_partition_rows(
            candidate_texts,
            _paragraph_shingle_sets,
            "item bigint, tokens array<bigint>, keys array<bigint>",
        )
    )
    filtered_sets = materialize(
        _filter_by_shared_tokens(token_sets, threshold).selectExpr(
            "item", "tokens", "keys AS probes"
        )
    )
    components = link_similar(
        filtered_sets.withColumn("postings", F.col("probes")), threshold, block_items
    )
    duplicates = items.join(components, "item", "left").where(
        "is_repeated OR component IS NOT NULL"
    )
    return duplicates.select(
        *_DIGEST_KEY, F.coalesce("component", "item").alias("component")
    )


def _paragraph_shingle_sets(rows: Iterator[tuple]) -> Iterator[tuple]:
    for text, paragraphs in rows:
        words = words_of(text)
        for item, start, end, keys in map(dict.values, paragraphs):
            yield item, distinct(shingle_hashes(words[start:end]).view(np.int64)), keys


def _filter_by_shared_tokens(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop sets that share too few tokens with other sets to reach the similarity threshold.

    This prunes large LSH buckets of dissimilar paragraphs that only quote the same sentence.
    """
    by_token = token_sets.select("item", F.explode("tokens").alias("token")).groupBy(
        "token"
    )
    singleton_tokens = by_token.agg(
        F.min("item").alias("item"), F.count("*").alias("holders")
    ).where("holders = 1")
    with_counts = token_sets.join(
        singleton_tokens.groupBy("item").count(), "item", "left"
    )
    shared_count = F.size("tokens") - F.coalesce("count", F.lit(0))
    return with_counts.where(
        shared_count * threshold.denominator
        >= F.size("tokens").cast("bigint") * threshold.numerator
    )


def _apply_cuts(text: str | None, *shared: np.ndarray | None) -> tuple:
    """Remove duplicate ranges and return the `_EDIT_SCHEMA` fields. `text` is null unless it has a later duplicate."""
    if shared[0] is None:
        return None, [], 0, 0, 0
    starts, removal_starts, ends, is_paragraph = (values.tolist() for values in shared)
    longest_shared = max(end - start for start, end in merge_ranges(zip(starts, ends)))
    duplicates = [
        dup for dup in zip(removal_starts, ends, is_paragraph) if dup[0] < dup[1]
    ]
    paragraph_ranges = merge_ranges(dup[:2] for dup in duplicates if dup[2])
    short_ranges = {
        (start, end) for start, end in paragraph_ranges if end - start < PARAGRAPH_WORDS
    }
    all_ranges = merge_ranges(dup[:2] for dup in duplicates)
    retained_ranges = short_ranges.intersection(map(tuple, all_ranges))
    if len(all_ranges) == len(retained_ranges) == 1 and all_ranges[0][0] == 0:
        retained_ranges.discard((0, len(words_of(text))))
    if len(all_ranges) == len(retained_ranges):
        return None, [], longest_shared, 0, 0
    paragraph_words, total_words, retained_words = (
        sum(end - start for start, end in ranges)
        for ranges in (paragraph_ranges, all_ranges, retained_ranges)
    )
    return (
        *remove_word_ranges(text, set(map(tuple, all_ranges)) - retained_ranges),
        longest_shared,
        paragraph_words - retained_words,
        total_words - paragraph_words,
    )
