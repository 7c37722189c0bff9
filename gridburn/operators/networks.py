"""Graph operations on a snapshot: connected road networks and nested relations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.operators.components import EDGES_PER_TASK, connected_components
from gridburn.operators.entities import member_refs_sql, explode_member_ways
from gridburn.operators.features import parse_weight_table
from gridburn.operators.joins import broadcast_if_small, salted_join
from gridburn.runtime import materialize


def filter_ways_by_listed_value(
    ways: DataFrame, weights: DataFrame, key: str
) -> DataFrame:
    """Return the ways whose value for `key` exactly matches a tag in the weight table."""
    listed_values = (
        parse_weight_table(weights).where(F.col("tag_key") == key).select("tag_value")
    )
    ways_with_value = ways.withColumn("tag_value", F.try_element_at("tags", F.lit(key)))
    return ways_with_value.join(
        broadcast_if_small(listed_values), "tag_value", "left_semi"
    ).drop("tag_value")


def find_way_networks(
    ways: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each way with the `network_id`, `way_count` and `node_count` of its connected component.

    Each way at a node is linked to the way with the lowest ID there, so a junction of n ways produces
    n - 1 edges rather than all pairs.
    """
    way_nodes = ways.selectExpr(
        "way_id", "explode(array_distinct(refs)) AS node_id"
    ).where("node_id IS NOT NULL")
    nodes = materialize(
        way_nodes.groupBy("node_id").agg(
            F.expr("min(way_id) AS owner"), F.expr("count(*) AS degree")
        )
    )
    junctions = salted_join(
        way_nodes, nodes.where("degree > 1"), ["node_id"], spread_by=["way_id"]
    )
    components = connected_components(
        junctions.selectExpr("owner AS a", "way_id AS b"), edges_per_task
    )
    # Count each node once, under its lowest way ID. The union keeps ways that own no nodes.
    node_counts = (
        nodes.selectExpr("owner AS way_id", "1 AS nodes")
        .union(ways.selectExpr("way_id", "0"))
        .groupBy("way_id")
        .agg(F.expr("sum(nodes) AS nodes"))
    )
    way_components = node_counts.join(
        components.withColumnRenamed("node", "way_id"), "way_id", "left"
    )
    labelled_ways = materialize(
        way_components.withColumn("component", F.coalesce("component", "way_id"))
    )
    networks = labelled_ways.groupBy("component").agg(
        F.expr("min(way_id) AS network_id"),
        F.expr("count(*) AS way_count"),
        F.expr("sum(nodes) AS node_count"),
    )
    return salted_join(
        labelled_ways, networks, ["component"], spread_by=["way_id"]
    ).select("way_id", "network_id", "way_count", "node_count")


def resolve_nested_ways(relations: DataFrame, ways: DataFrame) -> DataFrame:
    """Return each relation with every existing way it contains, directly or transitively, and the minimum `depth`.

    Each iteration propagates the ways found at the last `stride` depths to the ancestor relations
    `stride` levels up. The stride doubles as long as the edge count stays bounded, so a chain takes
    a logarithmic number of iterations, and only edges and results are materialized.
    """
    way_ids = ways.select("way_id")
    direct_members = salted_join(
        explode_member_ways(relations),
        way_ids,
        ["way_id"],
        spread_by=["relation_id"],
        how="left_semi",
    )
    resolved = frontier = materialize(
        direct_members.selectExpr("relation_id", "way_id", "1 AS depth")
    )
    children = relations.selectExpr(
        "relation_id", f"explode({member_refs_sql('relation')}) AS child"
    )
    edges = materialize(children.where("child <> relation_id"))
    max_edges = 2 * edges.count()
    resolved_depth = 1
    stride = 1
    while not frontier.isEmpty():
        if resolved_depth == 2 * stride and _count_two_hop_paths(edges) <= max_edges:
            edges = materialize(_propagate_to_parents(edges, edges).distinct())
            stride = resolved_depth
        propagated = _propagate_to_parents(
            resolved.where(f"depth > {resolved_depth - stride}"), edges
        )
        min_depths = propagated.groupBy("relation_id", "way_id").agg(
            F.expr(f"min(depth) + {stride} AS depth")
        )
        frontier = materialize(
            min_depths.join(resolved, ["relation_id", "way_id"], "left_anti")
        )
        resolved = resolved.union(frontier)
        resolved_depth = resolved_depth + stride
    return resolved


def _propagate_to_parents(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate each relation's rows to all of its parent relations in `edges`."""
    parent_edges = edges.withColumnRenamed("child", "via")
    child_rows = rows.withColumnRenamed("relation_id", "via")
    return salted_join(
        parent_edges, child_rows, ["via"], spread_by=["relation_id"]
    ).select(rows.columns)


def _count_two_hop_paths(edges: DataFrame) -> int:
    endpoints = edges.selectExpr(
        "stack(2, child, 1, 0, relation_id, 0, 1) AS (relation, arriving, leaving)"
    )
    path_counts = endpoints.groupBy("relation").agg(
        F.expr("sum(arriving) * sum(leaving) AS paths")
    )
    return path_counts.agg(F.sum("paths")).first()[0] or 0
