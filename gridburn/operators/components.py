"""Distributed connected components for graphs of any size.

Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020), sped up by first merging the components within each partition. Each
iteration shrinks the graph by a constant factor in expectation, regardless of its diameter.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.operators.joins import salted_join
from gridburn.runtime import materialize

EDGES_PER_TASK = 500_000


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to size - 1 with the smallest node in their component, given the edges (a, b)."""
    labels = np.arange(size)
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return the `component` of each `node` linked to another by an edge (`a`, `b`). All are bigints.

    A component is identified by one of its node ids. No task holds much more than `edges_per_task`
    edges, even around a high-degree node, and each iteration is materialized before the next.
    """
    edges = materialize(
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    num_partitions = math.ceil(edges.count() / edges_per_task)
    if num_partitions <= 1:
        return _find_local_roots(edges.coalesce(1), seed).selectExpr(
            "node", "root AS component"
        )

    # Map ids are assigned in roughly spatial order, so range partitioning colocates many neighbours.
    local_roots = materialize(
        _find_local_roots(edges.repartitionByRange(num_partitions, "a", "b"), seed)
    )
    parents = materialize(
        local_roots.groupBy("node").agg(F.expr("min_by(root, rank) AS parent"))
    )
    root_edges = (
        local_roots.join(parents, "node")
        .selectExpr("root AS node", "parent AS a")
        .distinct()
    )
    contracted = root_edges.join(parents, "node").selectExpr("a", "parent AS b")
    parent_components = connected_components(
        contracted, edges_per_task, seed + 1
    ).withColumnRenamed("node", "parent")
    return salted_join(
        parents, parent_components, ["parent"], spread_by=["node"], how="left"
    ).selectExpr("node", "coalesce(component, parent) AS component")


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node of its component within each partition."""
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
    )
    return ranked.mapInArrow(
        _find_partition_roots, "node bigint, root bigint, rank bigint"
    )


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, first_idx, endpoint_idx = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    ranks = np.concatenate([rank_a, rank_b])[first_idx]
    rank_order = np.argsort(ranks, kind="stable")
    sorted_idx = np.argsort(rank_order)
    root_idx = rank_order[
        label_components(len(nodes), *np.split(sorted_idx[endpoint_idx], 2))[sorted_idx]
    ]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[root_idx], "rank": ranks[root_idx]}
    )
