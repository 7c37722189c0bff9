"""Exact Jaccard similarity self-join on word shingles for clustering near-duplicate documents.

1. Deduplicate identical texts.
2. Index each shingle set by its segment subsets and their one-deletion neighbours (`pigeonhole`),
   and compute the length of each posting list.
3. Using those lengths as costs, choose the posting lists each set will probe. Most sets choose only
   empty lists and need no further work. A set only probes the long lists produced by shared
   boilerplate if it contains little else.
4. Verify candidate pairs on their shingles and merge them into connected components (`linking`).

The index has more entries than the corpus has words, so step 2 shuffles them as arrays. Each chunk
of texts pre-aggregates its key counts and sends four bytes per key to that key's bucket, which
returns lengths only for shared keys. Even a hot key is therefore sent only once per chunk. A
collision on those four bytes only overestimates the cost of the colliding keys.

A document may also have an earlier version of its text, whose item id is the bitwise complement of
its own. Both versions are joined in the same pass. They count once per posting list and are not
candidates for each other.
"""

import itertools
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridburn.llm.batches import to_record_batch, map_partition_rows, iter_arrow_rows
from gridburn.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    doc_id_from_order,
    select_keyed_texts,
    text_or_empty,
    unwrap_documents,
    wrap_documents,
)
from gridburn.llm.linking import BLOCK_ITEMS, as_fraction, link_similar
from gridburn.llm.pigeonhole import DELETION_FLAG, ListLengths, PigeonholeScheme
from gridburn.llm.shingles import SHINGLE_WORDS, distinct, shingle_sets
from gridburn.operators.components import connected_components
from gridburn.operators.joins import salted_join
from gridburn.runtime import materialize, materialized

THRESHOLD = 0.75

_TEXT_KEY = ("text_hash", "second_hash")
_TEXTS_PER_CHUNK = 512
_TEXT_BYTES_PER_BUCKET = 1 << 22

_KEY_COUNTS_SCHEMA = (
    "bucket bigint, chunk bigint, slots array<int>, counts array<tinyint>"
)
_LIST_LENGTHS_SCHEMA = "bucket bigint, chunk bigint, slots array<int>, subsets array<int>, deletions array<int>"
_SETS_SCHEMA = pa.schema(
    dict.fromkeys(("item", "n_shingles"), pa.int64())
    | dict.fromkeys(("tokens", "probes", "postings"), pa.list_(pa.int64()))
)


def similarity_components(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the component) for every row.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    `threshold`. Shingles are compared by 64-bit hash, and there are no false negatives.

    A text that is null or has no words has no shingles and is never linked; a text shorter than one
    shingle has a single shingle. Long texts are not truncated. Duplicate rows get identical results.
    Rows with a null id are linked normally, but `component_id` is null only if the component has no
    other id. Other columns are ignored. Empty input produces empty output.
    """
    clusters = _cluster_texts(docs, threshold, shingle_words, block_items)
    doc_hashes = materialize(docs.select("doc_id", *_text_key()))
    component_id = F.when(
        F.col("n_shingles") > 0, doc_id_from_order("first.doc_order")
    ).otherwise(F.col("doc_id"))
    return salted_join(doc_hashes, clusters, _TEXT_KEY, ["doc_id"]).select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep the first row, unchanged, of each component found by `similarity_components`.

    Line deduplication reduces a near duplicate to its edited lines, which no longer match anything.
    If the `originals` from before that step are given, a row that lost lines is also matched on its
    original text, and two rows are linked if any version of one is similar to any version of the
    other. The original is not used if the row's id is null, matches zero or multiple original texts,
    or matches one that is missing some of the row's lines.

    Documents without words are always kept. Among rows with the same id and text, the one whose
    other columns sort first as JSON is kept. Empty input produces empty output.
    """
    clusters = _cluster_texts(docs, threshold, shingle_words, BLOCK_ITEMS, originals)
    representatives = (
        clusters.select("first.*").distinct().withColumn("is_first", F.lit(True))
    )
    grouped_docs = wrap_documents(docs).groupBy(*DOCUMENT_KEY)
    deduped = grouped_docs.agg(
        F.min_by("document", F.to_json(F.col("document").dropFields("text"))).alias(
            "document"
        )
    )
    has_words = text_or_empty("document.text").rlike(r"\S")
    return unwrap_documents(
        deduped.join(representatives, list(DOCUMENT_KEY), "left").where(
            F.col("is_first") | ~has_words
        )
    )


def _text_key() -> list[Column]:
    """Return two 64-bit hash columns that together identify the text."""
    return [
        document_key()[1],
        F.xxhash64(F.lit(1), F.coalesce("text", F.lit(""))).alias("second_hash"),
    ]


def _join_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and, for rows that lost lines but still contain words, the original text as `earlier`."""
    original_texts = (
        select_keyed_texts(originals.where("doc_id IS NOT NULL"))
        .groupBy("doc_order")
        .agg(
            F.first("text").alias("earlier"),
            F.min("text_hash").alias("source"),
            F.max("text_hash").alias("other"),
        )
    )
    new_lines = F.array_except(F.split(text_or_empty(), "\n"), F.split("earlier", "\n"))
    is_shortened = (
        F.expr("text_hash <> source")
        & text_or_empty().rlike(r"\S")
        & (F.size(new_lines) == 0)
    )
    joined = docs.select("doc_id", "text", *document_key()).join(
        original_texts.where("source = other"), "doc_order", "left"
    )
    return joined.select(
        "doc_id", "text", F.when(is_shortened, F.col("earlier")).alias("earlier")
    )


@materialized
def _assign_text_ids(docs: DataFrame, originals: DataFrame | None) -> DataFrame:
    """Assign an `item` id to each distinct `text`, with its first `doc_order`, `earlier` text and size in `bytes`.

    Exact duplicates are rare after line deduplication, so the shuffle to find them is skipped when
    `originals` is given. Each row then gets its own id, and duplicates are linked by the similarity join.
    """
    doc_order = document_key()[0]
    if originals is None:
        texts = docs.groupBy(*_text_key()).agg(
            F.min(doc_order).alias("doc_order"),
            F.first(text_or_empty()).alias("text"),
            F.expr("string(NULL) AS earlier"),
        )
    else:
        versions = _join_original_texts(docs, originals)
        texts = versions.select(
            *_text_key(), doc_order, text_or_empty().alias("text"), "earlier"
        )
    size_bytes = F.expr(
        "bigint(octet_length(text)) + coalesce(octet_length(earlier), 0)"
    )
    return texts.withColumns(
        {"item": F.monotonically_increasing_id(), "bytes": size_bytes}
    )


@materialized
def _cluster_texts(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    block_items: int,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return each text's `n_shingles` and the key of the `first` document in its component."""
    scheme = PigeonholeScheme(as_fraction(threshold))
    texts = _assign_text_ids(docs, originals)
    sets = _allocate_probes(texts, scheme, shingle_words)
    components = link_similar(
        sets.where("size(probes) + size(postings) > 0"), scheme.threshold, block_items
    )
    if originals is not None:
        doc_edges = components.selectExpr(
            "greatest(item, ~item) AS a", "greatest(component, ~component) AS b"
        )
        components = connected_components(doc_edges).withColumnRenamed("node", "item")

    labelled = materialize(
        texts.select("item", "doc_order", *_TEXT_KEY)
        .join(sets.select("item", "n_shingles"), "item")
        .join(components, "item", "left")
        .withColumn("component", F.coalesce("component", "item"))
    )
    representatives = labelled.groupBy("component").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first")
    )
    return salted_join(labelled, representatives, ["component"], ["item"]).select(
        *_TEXT_KEY, "n_shingles", "first"
    )


@materialized
def _allocate_probes(
    texts: DataFrame, scheme: PigeonholeScheme, shingle_words: int
) -> DataFrame:
    """Compute each text's `n_shingles`, plus its `tokens`, `probes` and `postings` if it may have a match."""
    buckets = 1 + (texts.agg(F.sum("bytes")).first()[0] or 0) // _TEXT_BYTES_PER_BUCKET
    chunks = texts.selectExpr(
        f"item div {_TEXTS_PER_CHUNK} AS chunk", "item", "text", "earlier"
    )
    key_counts = map_partition_rows(
        chunks,
        partial(
            _count_keys_by_bucket,
            scheme=scheme,
            shingle_words=shingle_words,
            buckets=buckets,
        ),
        _KEY_COUNTS_SCHEMA,
    )
    bucket_lengths = materialize(
        key_counts.groupBy("bucket").applyInArrow(
            _compute_bucket_list_lengths, _LIST_LENGTHS_SCHEMA
        )
    )

    def allocate_chunk(chunk_texts: pa.Table, chunk_lengths: pa.Table) -> pa.Table:
        list_lengths = _build_list_length_lookup(chunk_lengths, buckets)
        rows = []
        for item, *versions in iter_arrow_rows(
            [chunk_texts["item"], chunk_texts["text"], chunk_texts["earlier"]]
        ):
            sets = _shingle_sets(versions, shingle_words)
            for version_id, tokens, lengths in zip(
                (item, ~item),
                sets,
                _list_lengths_per_version(sets, scheme, list_lengths),
            ):
                keys = (
                    scheme.allocate(tokens, lengths)
                    if len(tokens)
                    else (tokens, tokens)
                )
                output_tokens = (
                    tokens if any(map(len, keys)) else np.empty(0, np.uint64)
                )
                rows.append(
                    (
                        version_id,
                        len(tokens),
                        *(values.view(np.int64) for values in (output_tokens, *keys)),
                    )
                )
        return pa.Table.from_batches([to_record_batch(rows, _SETS_SCHEMA)])

    return (
        chunks.groupBy("chunk")
        .cogroup(bucket_lengths.groupBy("chunk"))
        .applyInArrow(allocate_chunk, from_arrow_schema(_SETS_SCHEMA))
    )


def _shingle_sets(versions: list[str | None], shingle_words: int) -> list[np.ndarray]:
    return shingle_sets([text for text in versions if text is not None], shingle_words)


def _document_keys(sets: list[np.ndarray], scheme: PigeonholeScheme) -> np.ndarray:
    """Return a document's index keys, deduplicated across its versions."""
    keys = [scheme.index_keys(tokens) for tokens in sets]
    return keys[0] if len(keys) == 1 else distinct(np.concatenate(keys))


def _list_lengths_per_version(
    sets: list[np.ndarray], scheme: PigeonholeScheme, list_lengths: ListLengths
) -> list[ListLengths]:
    """Return a posting list length lookup for each version of a document, excluding the other version.

    The other version only adds to a length where a subset of one version is a one-deletion neighbour in the other.
    """
    if len(sets) == 1:
        return [list_lengths]

    def lengths_excluding(
        excluded_keys: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        subsets, deletions = list_lengths(signatures)
        overlap_idx = np.flatnonzero((subsets > 0) & (deletions > 0))
        subsets[overlap_idx] -= _isin_sorted(signatures[overlap_idx], excluded_keys)
        deletions[overlap_idx] -= _isin_sorted(
            signatures[overlap_idx] | DELETION_FLAG, excluded_keys
        )
        return subsets, deletions

    current_keys, earlier_keys = (
        distinct(scheme.index_keys(tokens)) for tokens in sets
    )
    earlier_overlap = np.intersect1d(
        current_keys ^ DELETION_FLAG, earlier_keys, assume_unique=True
    )
    return [
        partial(lengths_excluding, earlier_overlap),
        partial(lengths_excluding, np.sort(earlier_overlap ^ DELETION_FLAG)),
    ]


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Like `np.isin`, but uses binary search on `sorted_values` to avoid sorting either array."""
    return sorted_values.searchsorted(values, "right") > sorted_values.searchsorted(
        values
    )


def _keys_to_slots(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Reduce the upper four bytes of each key to a bucket number."""
    return ((keys >> 32) % buckets << 32 | keys & 0xFFFFFFFF).view(np.int64)


def _count_keys_by_bucket(
    rows: Iterator[tuple], scheme: PigeonholeScheme, shingle_words: int, buckets: int
) -> Iterator[tuple]:
    """Yield the keys and their counts (capped at 127) for each chunk and bucket."""
    for chunk, chunk_rows in itertools.groupby(rows, itemgetter(0)):
        documents = (
            _shingle_sets(versions, shingle_words) for _, _, *versions in chunk_rows
        )
        keys = np.concatenate([_document_keys(sets, scheme) for sets in documents])
        slots, counts = np.unique(_keys_to_slots(keys, buckets), return_counts=True)
        bucket_ids = slots >> 32
        counts = np.minimum(counts, 127).astype(np.int8)
        for start, end in itertools.pairwise(
            [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(slots)]
        ):
            yield bucket_ids[start], chunk, slots[start:end].astype(np.int32), counts[
                start:end
            ]


def _compute_bucket_list_lengths(tallies: pa.Table) -> pa.Table:
    """Return each chunk's posting list lengths in this bucket, for lists that can produce a candidate pair."""
    slots, sizes = _flatten_lists(tallies["slots"])
    signatures, signature_idx = np.unique(slots >> 1, return_inverse=True)
    totals = np.bincount(
        2 * signature_idx + (slots & 1),
        _flatten_lists(tallies["counts"])[0],
        2 * len(signatures),
    )
    subsets, deletions = np.minimum(totals, 2**29).astype(np.int32).reshape(-1, 2).T
    is_shared = ((subsets > 0) & (subsets + deletions > 1))[signature_idx]
    offsets = np.append(0, np.cumsum(is_shared)[np.cumsum(sizes) - 1]).astype(np.int32)
    shared_idx = signature_idx[is_shared]
    flat_columns = {
        "slots": slots[is_shared] & ~1,
        "subsets": subsets[shared_idx],
        "deletions": deletions[shared_idx],
    }
    columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_columns.items()
    }
    return pa.table(
        {"bucket": tallies["bucket"], "chunk": tallies["chunk"], **columns}
    ).filter(np.diff(offsets) > 0)


def _build_list_length_lookup(chunk_lengths: pa.Table, buckets: int) -> ListLengths:
    """Build a posting list length lookup for one chunk. Missing lists are treated as empty."""
    low_bits, sizes = _flatten_lists(chunk_lengths["slots"])
    slots = np.repeat(chunk_lengths["bucket"].to_numpy(), sizes) << 32 | low_bits.view(
        np.uint32
    )
    order = np.argsort(slots)
    slots = np.append(slots[order], np.iinfo(np.int64).max)
    subsets, deletions = (
        np.append(_flatten_lists(chunk_lengths[name])[0][order], 0)
        for name in ("subsets", "deletions")
    )

    def look_up(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query_slots = _keys_to_slots(signatures, buckets)
        idx = np.searchsorted(slots, query_slots)
        idx[slots[idx] != query_slots] = -1
        return subsets[idx], deletions[idx]

    return look_up


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), combined.value_lengths().to_numpy()
