"""Build connected components of similar sets from key collisions, without materializing candidate pairs.

Items that probe the same keys form a pool, together with the items that post those keys. Each task
processes a tile: one block of a pool's probing items paired with one block of its posting items. It
joins them by key, verifies the candidates that are not yet connected, and returns only a spanning
forest. Almost all pools have a single probe block. Dense pools are first pruned with exact filters:

1. Prefix filtering rekeys each set by its rarest tokens. A set is left with no keys if most of its
   tokens are unique or its size differs too much from the others.
2. Each set is compared with one leader, the most representative set on its keys. This connects a large
   cluster of near duplicates with one comparison per member. A key is resolved once all of its sets
   are connected.
3. Only sets with unresolved keys are compared in tiles, skipping pairs within a pool's largest
   component. Connectivity is preserved.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridburn.llm.batches import map_partition_rows
from gridburn.operators.components import connected_components
from gridburn.operators.joins import broadcast_if_small, salted_join
from gridburn.runtime import (
    materialize,
    materialized,
    repartition_by_hash,
    estimate_task_count,
)

BLOCK_ITEMS = 128

# An item's weight in its block increases by one for every this many tokens.
_TOKENS_PER_ASSIGNMENT = 2048
_TOKENS_PER_CHUNK = 1 << 19
# Up to this many blocks, tiling is cheaper than another round of leader comparisons.
_MIN_BLOCKS_FOR_TILING = 12
_TILE_KEY = ("pool", "grid", "row", "column")


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction via its decimal string, so that comparisons are exact."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(str(threshold))


@materialized
def link_similar(
    items: DataFrame, threshold: Fraction, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the `component` of each `item` that is linked to another item.

    `items` is a materialized DataFrame with a unique `item` and three bigint arrays: distinct `tokens`,
    `probes` and `postings`. Only items whose tokens have a Jaccard similarity of at least `threshold`
    are linked. A similar pair is guaranteed to be linked if the item with more tokens (ties go to the
    higher item id) probes a key that the other posts.
    """
    assignments = _assign_grid_blocks(
        _assign_probe_pools(items).withColumn("grid", F.lit(0)), block_items
    )
    links = _link_tiles(assignments.where("rows = 1"), items, threshold)
    dense_assignments = assignments.where("rows > 1").select(
        "pool", "item", "weight", "probing"
    )
    if not dense_assignments.isEmpty():
        dense_items = materialize(
            items.select("item", "tokens").join(dense_assignments, "item", "left_semi")
        )
        links = links.union(
            _link_dense_candidates(
                dense_items, dense_assignments, threshold, block_items
            )
        )
    return _find_components(links)


@materialized
def _link_dense_candidates(
    crowd: DataFrame, seats: DataFrame, threshold: Fraction, block_items: int
) -> DataFrame:
    """Return links connecting all similar sets in dense pools. Leader rounds repeat while they halve the remaining work."""
    keys = _prefix_filter_keys(crowd, threshold).withColumn("component", F.col("item"))
    links = crowd.selectExpr("item AS a", "item AS b").limit(0)
    prev_unresolved = math.inf
    single_key_items = crowd.selectExpr(
        "*", "array(0L) AS probes", "array(0L) AS postings"
    )
    while True:
        keys = _filter_linkable_keys(keys)
        n_unresolved = keys.select("component").distinct().count()
        max_blocks = 1 if prev_unresolved == math.inf else _MIN_BLOCKS_FOR_TILING
        if (
            n_unresolved <= max_blocks * block_items
            or n_unresolved > prev_unresolved / 2
        ):
            break
        links = links.union(
            _link_tiles(
                _assign_grid_blocks(_assign_leader_pools(keys), block_items),
                single_key_items,
                threshold,
            )
        )
        labelled = keys.drop("component").join(_find_components(links), "item", "left")
        keys = materialize(
            labelled.withColumn("component", F.coalesce("component", "item"))
        )
        prev_unresolved = n_unresolved
    if not n_unresolved:
        return links

    rekeyed = keys.groupBy("item", "component").agg(
        F.expr("collect_list(key) AS probes"),
        F.expr("collect_list(key) FILTER (WHERE reach >= size) AS postings"),
    )
    unresolved_items = materialize(crowd.join(rekeyed, "item"))
    seats = materialize(
        seats.join(unresolved_items.select("item", "component"), "item")
    )
    return links.union(
        _link_tiles(
            _assign_grid_blocks(_split_by_main_component(seats), block_items),
            unresolved_items,
            threshold,
        )
    )


@materialized
def _prefix_filter_keys(crowd: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each `key` that could be the rarest token a set of the given `size` shares with a similar set.

    The overlap is then limited to that token and more frequent ones, which is enough to match sets of up to
    `reach` tokens (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
    Sets in dense pools share most of their tokens, so token counts are pre-aggregated per chunk.
    """
    numerator, denominator = threshold.as_integer_ratio()
    chunk_count = max(
        estimate_task_count(crowd),
        crowd.agg(F.sum(F.size("tokens"))).first()[0] // _TOKENS_PER_CHUNK,
    )
    chunks = crowd.withColumn(
        "chunk", F.pmod(F.xxhash64("item"), F.lit(chunk_count))
    ).groupBy("chunk")

    def count_tokens(sets: pa.Table) -> pa.Table:
        keys, counts = pc.value_counts(pc.list_flatten(sets["tokens"])).flatten()
        return pa.table(
            {
                "chunk": pa.repeat(sets["chunk"][0], len(keys)),
                "key": keys,
                "count": counts,
            }
        )

    def select_prefix_keys(sets: pa.Table, shared_counts: pa.Table) -> pa.Table:
        keys_by_frequency = shared_counts.sort_by(
            [("holders", "descending"), ("key", "ascending")]
        )["key"].combine_chunks()
        rank = (
            pc.index_in(pc.list_flatten(sets["tokens"]), keys_by_frequency)
            .fill_null(-1)
            .to_numpy()
        )
        sizes = pc.list_value_length(sets["tokens"]).to_numpy().astype(np.int64)
        set_idx, rank = np.divmod(
            np.sort((np.repeat(np.arange(len(sets)), sizes) << 32 | rank)[rank >= 0]),
            1 << 32,
        )
        max_overlap = np.arange(len(set_idx)) - np.searchsorted(set_idx, set_idx) + 1
        size = sizes[set_idx]
        reach = max_overlap * (numerator + denominator) // numerator - size
        keys = {
            "item": sets["item"].take(set_idx),
            "size": size,
            "key": keys_by_frequency.take(rank),
            "reach": reach,
        }
        return pa.table(keys).filter(reach * denominator >= size * numerator)

    chunk_token_counts = materialize(
        chunks.applyInArrow(count_tokens, "chunk bigint, key bigint, count bigint")
    )
    token_counts = _with_group_aggregates(
        chunk_token_counts.withColumn("item", F.col("chunk")),
        ["key"],
        holders=(F.sum, "count"),
    )
    shared_by_chunk = (
        token_counts.where("holders > 1")
        .select("chunk", "key", "holders")
        .groupBy("chunk")
    )
    return chunks.cogroup(shared_by_chunk).applyInArrow(
        select_prefix_keys, "item bigint, size bigint, key bigint, reach bigint"
    )


@materialized
def _filter_linkable_keys(keys: DataFrame) -> DataFrame:
    """Keep the rows that can still produce a new link, and add the `leader` of each key.

    Both sets in a pair must have a `reach` of at least the smaller set's size.
    """
    with_key_stats = _with_group_aggregates(
        keys.drop("leader"),
        ["key"],
        smallest=(F.min, "IF(reach >= size, size, NULL)"),
        first=(F.min, "component"),
        last=(F.max, "component"),
        holders=(F.sum, "1L"),
        best=(F.max, "struct(reach - size AS slack, item, size, component)"),
    )
    leader_expr = "struct(holders, best.*) AS leader"
    unresolved = with_key_stats.where("reach >= smallest AND first <> last")
    return unresolved.selectExpr(
        "item", "size", "key", "reach", "component", leader_expr
    )


def _assign_leader_pools(keys: DataFrame) -> DataFrame:
    """Create one pool per leader, assigning each set by its most frequent key whose leader is in another component."""
    unlinked = keys.where("component <> leader.component")
    followers = unlinked.groupBy("item", "size").agg(F.max("leader").alias("leader"))
    stack_expr = "stack(2, item, size, true, leader.item, leader.size, false) AS (item, size, probing)"
    assignments = followers.selectExpr("leader.item AS pool", "0 AS grid", stack_expr)
    return assignments.selectExpr(
        "* EXCEPT (size)", f"1 + size div {_TOKENS_PER_ASSIGNMENT} AS weight"
    ).distinct()


def _assign_probe_pools(items: DataFrame) -> DataFrame:
    """Assign each item to its own `pool` as `probing`, and once to every pool that probes a key it posts."""
    weighted = items.withColumn(
        "weight", F.expr(f"1 + size(tokens) div {_TOKENS_PER_ASSIGNMENT}")
    )
    probes = weighted.selectExpr(
        "item", "weight", "true AS probing", "explode(probes) AS key"
    )
    postings = weighted.selectExpr(
        "item", "weight", "false AS probing", "explode(postings) AS key"
    )
    leaders = materialize(probes.groupBy("key").agg(F.min("item").alias("node")))
    edges = materialize(
        salted_join(probes.union(postings), leaders, ["key"], ["item"])
        .drop("key")
        .distinct()
    )
    pools = connected_components(
        edges.where("probing").selectExpr("item AS a", "node AS b")
    )
    pooled = salted_join(edges, pools, ["node"], ["item"], "left")
    return pooled.selectExpr(
        "coalesce(component, node) AS pool", "item", "weight", "probing"
    ).distinct()


def _split_by_main_component(seats: DataFrame) -> DataFrame:
    """Split each pool into two grids: probes outside its largest component against all postings, those inside against the rest."""
    component_sizes = seats.groupBy("pool", "component").count()
    main_components = materialize(
        component_sizes.groupBy("pool").agg(
            F.expr("max(struct(count, component)) AS main")
        )
    )
    grids_expr = """CASE WHEN probing THEN array(int(component = main.component))
                    WHEN component = main.component THEN array(0) ELSE array(0, 1) END"""
    return seats.join(broadcast_if_small(main_components), "pool").selectExpr(
        "pool", f"explode({grids_expr}) AS grid", "item", "weight", "probing"
    )


@materialized
def _assign_grid_blocks(seats: DataFrame, block_items: int) -> DataFrame:
    """Add each grid's number of probe blocks (`rows`) and posting blocks (`columns`), and each assignment's `block`."""
    side_aggs = {
        "rows": (F.sum, "IF(probing, weight, NULL)"),
        "columns": (F.sum, "IF(probing, NULL, weight)"),
    }
    with_weights = _with_group_aggregates(
        materialize(seats), ["pool", "grid"], **side_aggs
    ).dropna()
    with_dimensions = with_weights.withColumns(
        {side: F.ceil(F.col(side) / block_items).cast("int") for side in side_aggs}
    )
    return with_dimensions.withColumn(
        "block", F.expr("pmod(hash(item, rows), if(probing, rows, columns))")
    )


def _with_group_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    /,
    **aggs: tuple[Callable[..., Column], str],
) -> DataFrame:
    """Add per-group sums, minima or maxima to each row. Groups are salted by `item` to avoid skew."""
    salted = rows.withColumn(
        "salt", F.pmod(F.hash("item"), F.lit(estimate_task_count(rows)))
    )
    partial_aggs = salted.groupBy(*group_cols, "salt").agg(
        *(agg_fn(F.expr(expr)).alias(name) for name, (agg_fn, expr) in aggs.items())
    )
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(Window.partitionBy(*group_cols))
            for name, (agg_fn, _) in aggs.items()
        }
    )
    return salted.join(final_aggs, [*group_cols, "salt"]).drop("salt")


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links).withColumnRenamed("node", "item")


@materialized
def _link_tiles(seats: DataFrame, items: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each assignment across its grid row or column, then link similar items within each tile."""

    def link_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, members in itertools.groupby(rows, itemgetter(slice(len(_TILE_KEY)))):
            yield from _spanning_links(
                (member[len(_TILE_KEY) :] for member in members), threshold
            )

    replicated = salted_join(seats, items, ["item"], ["pool"]).selectExpr(
        "*",
        "if(probing, probes, postings) AS keys",
        "explode(sequence(0, if(probing, columns, rows) - 1)) AS other",
    )
    tiled = replicated.withColumns(
        {
            "row": F.expr("if(probing, block, other)"),
            "column": F.expr("if(probing, other, block)"),
        }
    ).select(*_TILE_KEY, "item", "probing", "keys", "tokens")
    return map_partition_rows(
        repartition_by_hash(tiled, *_TILE_KEY).sortWithinPartitions(*_TILE_KEY),
        link_partition,
        "a bigint, b bigint",
    )


def _spanning_links(
    members: Iterable[tuple], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    token_sets = {}
    probes = {}
    posting_lists = defaultdict(list)
    for item, probing, keys, tokens in members:
        if item not in token_sets:
            token_sets[item] = set(tokens.tolist())
        if probing:
            probes[item] = keys.tolist()
        else:
            for key in keys.tolist():
                posting_lists[key].append(item)

    components = {item: [item] for item in token_sets}
    candidates = defaultdict(set)
    numerator, denominator = threshold.as_integer_ratio()
    for item, keys in probes.items():
        candidates[item] = set().union(*(posting_lists.get(key, ()) for key in keys))
        for other in candidates[item]:
            if (
                components[other] is not components[item]
                and item not in candidates[other]
            ):
                overlap = len(token_sets[item] & token_sets[other])
                if overlap * denominator >= numerator * (
                    len(token_sets[item]) + len(token_sets[other]) - overlap
                ):
                    smaller, larger = sorted(
                        (components[item], components[other]), key=len
                    )
                    larger += smaller
                    components.update(dict.fromkeys(smaller, larger))
                    yield item, other
