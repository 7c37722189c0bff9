"""Detect benchmark contamination in training documents using spaced seeds and built-in expressions only.

Text is lowercased and tokenized into runs of letters and digits; in scripts without spaces, each character
is a word. A document overlaps a benchmark item if a window of consecutive words from each matches with
only a few substitutions. A spaced seed (Ma, Tromp and Li, "PatternHunter", 2002) hashes only the words at
the 1 bits of a mask, so it tolerates substitutions at the 0 bits. Joining on seeds yields candidate
alignments, which are then verified by comparing the surrounding words.

A phrase shared by many items produces a common seed, which does not generate candidates directly. Instead,
the windows around it are rehashed with every mask that ignores exactly the allowed number of positions.
These hashes match only on real overlaps, so a common phrase does not join every document to every item.
"""

import itertools
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridburn.llm.corpus import (
    DOCUMENT_KEY,
    doc_id_from_order,
    select_keyed_texts,
    text_or_empty,
    unwrap_documents,
    join_findings,
    wrap_documents,
)
from gridburn.operators.joins import salted_join
from gridburn.runtime import materialize, materialized, with_column_once

BROADCAST_WORDS = 1_000_000

_MAX_ITEMS_PER_SEED = 4
# Unicode blocks for Thai, Lao, Myanmar, Khmer, kana and CJK ideographs.
_UNSPACED_SCRIPT_CHARS = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}"
    r"\x{20000}-\x{3FFFF}"
)
_WORD = (
    rf"(?:[a-z0-9]++|[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_CHARS}]])++|[\p{{L}}\p{{N}}]"
)


@dataclass(frozen=True)
class SeedScheme:
    """Overlap criteria and the seed masks guaranteed to detect every such overlap.

    Any item shorter than `window` is treated as a single window, with the number of allowed
    substitutions scaled proportionally and rounded down.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("111111", "11001010011")

    def __post_init__(self):
        if (missed_positions := self._missed(self.window)) is not None:
            raise ValueError(
                f"the masks miss a window with substitutions at {missed_positions}"
            )

    def ignored_places(self, width: int) -> list[tuple[int, ...]]:
        """Return every combination of substitution positions allowed in a window of `width` words."""
        return list(
            itertools.combinations(
                range(width), self.substitutions * width // self.window
            )
        )

    def masks_for(self, width: int) -> Sequence[str]:
        """Return the configured masks if lossless at `width`, otherwise the longest lossless contiguous mask."""
        if self._missed(width) is None:
            return tuple(self.masks)
        return ("1" * (width // (len(self.ignored_places(width)[0]) + 1)),)

    def _missed(self, width: int) -> tuple[int, ...] | None:
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(width - len(mask) + 1)
        ]
        missed = (
            positions
            for positions in self.ignored_places(width)
            if not any(map(set(positions).isdisjoint, placements))
        )
        return next(missed, None)


@materialized
def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme | None = None,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Return one row per overlapping document, benchmark item (`item_id`, `text`) and alignment.

    Each row has the document key, `doc_id`, `item_id`, the word offset of the overlap on each side
    (`doc_start`, `item_start`) and the number of words covered by matching windows (`n_words`). Items
    with identical words are deduplicated, keeping the smallest id. A benchmark of up to `broadcast_words`
    words is broadcast, so only seed hits are shuffled after the scan; a larger one uses a salted join.
    """
    scheme = scheme or SeedScheme()
    items = benchmark.groupBy(_words(text_or_empty()).alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    item_columns = {
        "item": F.monotonically_increasing_id(),
        "width": F.least(F.size("words"), F.lit(scheme.window)),
    }
    items = materialize(items.withColumns(item_columns)).where("width > 0")
    word_counts_by_width = dict(
        items.groupBy("width").agg(F.sum(F.size("words"))).collect()
    ) or {scheme.window: 0}

    def join_benchmark(
        df: DataFrame, lookup: DataFrame, join_key: str, lookup_size: int | None = None
    ) -> DataFrame:
        can_broadcast = (
            lookup_size or sum(word_counts_by_width.values())
        ) <= broadcast_words
        return (
            df.join(F.broadcast(lookup), join_key)
            if can_broadcast
            else salted_join(df, lookup, [join_key], DOCUMENT_KEY)
        )

    texts = select_keyed_texts(docs)
    item_seeds = _build_item_seeds(items, word_counts_by_width, scheme)
    masks = sorted(
        {mask for width in word_counts_by_width for mask in scheme.masks_for(width)}
    )
    doc_seeds = _build_seeds(
        texts.withColumn("words", _words("text")), DOCUMENT_KEY, masks
    )
    # Each common seed collapses to one row with a null item, so a hit's shift is its position in the document.
    seed_lookup = item_seeds.selectExpr(
        "seed",
        "IF(is_common, NULL, item) AS item",
        "IF(is_common, 0, position) AS item_position",
    ).distinct()
    hits = materialize(
        _aggregate_alignments(join_benchmark(doc_seeds, seed_lookup, "seed"))
    )
    candidate_docs = texts.join(hits, list(DOCUMENT_KEY), "left_semi").dropDuplicates(
        list(DOCUMENT_KEY)
    )
    candidate_docs = candidate_docs.select(*DOCUMENT_KEY, _words("text").alias("words"))
    if not hits.where("item IS NULL").isEmpty():
        candidate_docs = materialize(candidate_docs)
        hits = materialize(
            _resolve_common_seeds(
                hits, candidate_docs, item_seeds, items, scheme, join_benchmark
            )
        )
    candidates = join_benchmark(hits, items, "item")
    doc_words = candidate_docs.withColumnRenamed("words", "doc_words").hint("merge")
    return _verified(candidates.join(doc_words, list(DOCUMENT_KEY)), scheme)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme | None = None
) -> DataFrame:
    """Add `contaminated`, the matched item count `n_items`, and the longest overlap's `overlap_words` and `item_id`.

    Ties are broken by the smallest `item_id`. Each input row produces one output row, including
    duplicates and rows with a null id. Null or empty text on either side never matches, nor does an
    empty benchmark. Texts are never truncated. Other columns are preserved, except that existing
    columns with an output column's name are overwritten. Empty input returns an empty DataFrame.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, scheme)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.count_distinct("item").alias("n_items"),
            F.expr("min(struct(-n_words AS rank, item_id)) AS longest"),
        )
    )
    return unwrap_documents(
        join_findings(docs, materialize(overlap_stats)),
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
        overlap_words=F.coalesce(-F.col("longest.rank"), F.lit(0)),
        item_id=F.col("longest.item_id"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme | None = None
) -> DataFrame:
    """Filter out the rows that `flag_contaminated` would flag and return the rest unchanged.

    Null and empty texts, duplicate rows and all columns are preserved. Empty input returns an empty DataFrame.
    """
    return unwrap_documents(
        wrap_documents(docs).join(
            find_overlaps(docs, benchmark, scheme), list(DOCUMENT_KEY), "left_anti"
        )
    )


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _build_item_seeds(
    items: DataFrame, widths: Iterable[int], scheme: SeedScheme
) -> DataFrame:
    """Build each item's seeds using the masks for its `width`, flagging seeds shared by many items as `is_common`."""
    widths_by_masks = itertools.groupby(sorted(widths), scheme.masks_for)
    seed_dfs = (
        _build_seeds(items.where(F.col("width").isin(*group)), ["item", "width"], masks)
        for masks, group in widths_by_masks
    )
    seeds = materialize(reduce(DataFrame.union, seed_dfs).dropna())
    seed_flags = seeds.groupBy("seed").agg(
        (F.count_distinct("item") > _MAX_ITEMS_PER_SEED).alias("is_common")
    )
    return materialize(salted_join(seeds, seed_flags, ["seed"], ["item"]))


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    return matches.groupBy(
        *DOCUMENT_KEY, "item", F.expr("position - item_position AS shift")
    ).agg(
        F.min("item_position").alias("first_hit"),
        F.max("item_position").alias("last_hit"),
    )


def _resolve_common_seeds(
    hits: DataFrame,
    candidate_docs: DataFrame,
    item_seeds: DataFrame,
    items: DataFrame,
    scheme: SeedScheme,
    join_fn: Callable,
) -> DataFrame:
    """Replace hits on common seeds with matches between the surrounding windows, keeping all other hits."""
    common_seeds = item_seeds.where("is_common")
    widths = [row.width for row in common_seeds.select("width").distinct().collect()]
    common_items = items.join(
        common_seeds.groupBy("item").agg(F.collect_set("position").alias("positions")),
        "item",
    )
    doc_positions = (
        hits.where("item IS NULL")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("shift").alias("positions"))
    )
    common_docs = materialize(candidate_docs.join(doc_positions, list(DOCUMENT_KEY)))

    doc_window_seeds = reduce(
        DataFrame.union,
        (
            _build_window_seeds(common_docs, DOCUMENT_KEY, width, scheme)
            for width in widths
        ),
    )
    item_seed_dfs = (
        _build_window_seeds(
            common_items.where(F.col("width") == width), ["item"], width, scheme
        )
        for width in widths
    )
    item_window_seeds = materialize(
        reduce(DataFrame.union, item_seed_dfs).withColumnRenamed(
            "position", "item_position"
        )
    )
    return (
        _aggregate_alignments(
            join_fn(
                doc_window_seeds, item_window_seeds, "seed", item_window_seeds.count()
            )
        )
        .union(hits.where("item IS NOT NULL"))
        .groupBy(*DOCUMENT_KEY, "item", "shift")
        .agg(F.min("first_hit").alias("first_hit"), F.max("last_hit").alias("last_hit"))
    )


def _build_window_seeds(
    texts: DataFrame, key_cols: Sequence[str], width: int, scheme: SeedScheme
) -> DataFrame:
    """Build one `seed` per combination of ignored positions for each window of `words` containing any of `positions`."""
    starts_expr = f"array_distinct(flatten(transform(positions, last -> sequence(last - {width - 1}, last))))"
    hashes_expr = f"transform(slice(words, position + 1, {width}), (word, n) -> xxhash64({width}, n, word)) AS hashes"
    valid_starts_expr = f"filter({starts_expr}, position -> position >= 0 AND position + {width} <= size(words))"
    windows = texts.selectExpr(
        *key_cols,
        f"inline(transform({valid_starts_expr}, position -> struct(position, {hashes_expr})))",
    )
    hashed_windows = windows.withColumn(
        "whole", reduce(Column.bitwiseXOR, (F.col("hashes")[n] for n in range(width)))
    )
    seed_exprs = (
        " ^ ".join(["whole", *(f"hashes[{n}]" for n in ignored)])
        for ignored in scheme.ignored_places(width)
    )
    return hashed_windows.selectExpr(
        *key_cols, "position", f"explode(array({', '.join(seed_exprs)})) AS seed"
    )


def _build_seeds(
    texts: DataFrame, key_cols: Sequence[str], masks: Sequence[str]
) -> DataFrame:
    """Build a `seed` for each mask at each `position` in `words`; it is null if the mask runs past the end."""
    words = F.col("words")
    position = F.col("position")
    last_start = F.size(words) - min(map(len, masks))
    hashes = {
        mask: F.xxhash64(
            F.lit(int(mask, 2)), *(words[position + k] for k in _mask_offsets(mask))
        )
        for mask in masks
    }
    seeds = [
        F.when(position + len(mask) <= F.size(words), seed)
        for mask, seed in hashes.items()
    ]
    exploded = texts.select(
        *key_cols,
        words,
        F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))).alias(
            "position"
        ),
    )
    return exploded.select(
        *key_cols, position, F.explode(F.array(*seeds)).alias("seed")
    )


def _verified(hits: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Compare the windows around each hit word by word and keep alignments with at least one matching window."""
    with_bounds = hits.selectExpr(
        "*",
        f"{scheme.substitutions} * width div {scheme.window} AS tolerance",
        "greatest(first_hit - width + 1, 0, -shift) AS earliest",
        "least(last_hit, size(words) - width, size(doc_words) - shift - width) AS latest",
    )
    # Slice out only the words near the hits, to avoid copying a long document once per hit.
    context_slice = F.expr(
        "slice(doc_words, earliest + shift + 1, latest - earliest + width)"
    )
    with_context = with_column_once(
        with_bounds.where("earliest <= latest"), "nearby", context_slice
    )
    mismatch_count_expr = "size(filter(sequence(start, start + width - 1), n -> words[n] != nearby[n - earliest]))"
    matching_starts_expr = f"filter(sequence(earliest, latest), start -> {mismatch_count_expr} <= tolerance)"
    matched = with_column_once(
        with_context, "starts", F.expr(matching_starts_expr)
    ).where("size(starts) > 0")
    covered_positions_expr = "array_distinct(flatten(transform(starts, start -> sequence(start, start + width - 1))))"
    return matched.select(
        *DOCUMENT_KEY,
        doc_id_from_order("doc_order").alias("doc_id"),
        "item",
        "item_id",
        F.expr("bigint(starts[0] + shift) AS doc_start"),
        F.expr("bigint(starts[0]) AS item_start"),
        F.expr(f"bigint(size({covered_positions_expr})) AS n_words"),
    )
