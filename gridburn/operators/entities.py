"""Assemble geometries from a snapshot's nodes, ways and relations.

Rasterization only collects the coordinates of one way and the end nodes of one relation's ways.
Both are bounded by an array already held in a single input row. A relation's coordinates are
collected into one row only for export as rings, and only once it is known to be complete and small.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.functions import tags
from gridburn.functions.geometry import LINE, POINT, POLYGON
from gridburn.operators.features import match_weights
from gridburn.operators.joins import (
    make_contains_any_flagger,
    salted_join,
    bloom_prefilter,
)
from gridburn.runtime import materialize

IS_LOCATED = "(abs(lon) < double('inf') AND abs(lat) < double('inf'))"
IS_TAGGED = "size(tags) > 0"
IS_AREA_RELATION = "try_element_at(tags, 'type') IN ('multipolygon', 'boundary')"
IS_CLOSED = "((size(refs) >= 4 AND get(refs, 0) = try_element_at(refs, -1)) IS TRUE)"
IS_LINE = f"NOT ({IS_CLOSED} AND try_element_at(tags, 'area') <=> 'yes')"
IS_POLYGON = f"({IS_CLOSED} AND NOT try_element_at(tags, 'area') <=> 'no')"

_ENDPOINTS_SQL = "get(refs, 0) AS head, try_element_at(refs, -1) AS tail"


class MapData(NamedTuple):
    """The three entity tables. Ids are resolved among rows with the same `scope` column values."""

    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame
    scope: Sequence[str] = ()


class AssembledEntities(NamedTuple):
    """The selected entities with their coordinates, and counts of those that were dropped.

    `nodes` have finite coordinates, `ways` are complete and have `lons` and `lats`, and `areas` are
    complete area relations with their `way_count` and `position_count`. `traced` holds the
    coordinates of all required ways, including relation members.
    """

    nodes: DataFrame
    ways: DataFrame
    areas: DataFrame
    traced: DataFrame
    dropped: DataFrame
    scope: Sequence[str]


def member_refs_sql(kind: str) -> str:
    """Return a SQL expression for the distinct refs of a relation's members of the given kind."""
    return f"coalesce(array_distinct(filter(members, m -> m.kind = '{kind}').ref), array())"


def mark_wanted(
    data: MapData, nodes: str = "false", ways: str = "false", relations: str = "false"
) -> MapData:
    """Add `is_wanted` to each entity table by evaluating that table's SQL predicate."""
    return MapData(
        data.nodes.withColumn("is_wanted", F.expr(nodes)),
        data.ways.withColumn("is_wanted", F.expr(ways)),
        data.relations.withColumn("is_wanted", F.expr(relations)),
        data.scope,
    )


def mark_wanted_by_keys(data: MapData, weights: DataFrame) -> MapData:
    """Flag entities as `is_wanted` if they have a tag key in the weight table, regardless of its value."""
    add_flag = make_contains_any_flagger(weights.select(tags.tag_key("tag")))
    flagged_tables = (
        add_flag(table, [*data.scope, id_col], F.map_keys("tags"), "is_wanted")
        for table, id_col in zip(data, ("node_id", "way_id", "relation_id"))
    )
    return MapData(*flagged_tables, data.scope)


def filter_with_dependencies(data: MapData) -> MapData:
    """Keep the `is_wanted` entities, the member ways of those relations, and the nodes of all kept ways."""
    relations = data.relations.where("is_wanted")
    ways = _filter_wanted_or_referenced(
        data.ways, relations, member_refs_sql("way"), data.scope, "way_id"
    )
    nodes = _filter_wanted_or_referenced(
        data.nodes, ways, "refs", data.scope, "node_id"
    )
    return MapData(nodes, ways, relations, data.scope)


def _filter_wanted_or_referenced(
    df: DataFrame, parents: DataFrame, refs_sql: str, scope: Sequence[str], id_col: str
) -> DataFrame:
    referenced = (
        parents.selectExpr(*scope, f"explode({refs_sql}) AS {id_col}")
        .distinct()
        .selectExpr("*", "true AS is_named")
    )
    return (
        df.join(referenced, [*scope, id_col], "left")
        .where("is_wanted OR is_named")
        .select(df.columns)
    )


def resolve_way_coordinates(
    ways: DataFrame, nodes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the `lons` and `lats` of each way's valid nodes, their indices in refs (`steps`), and `is_whole`.

    The node join is the largest in a run, so only ids and coordinates pass through it. Most
    unreferenced nodes are filtered out before the shuffle.
    """
    way_key = [*scope, "way_id"]
    refs = ways.selectExpr(*way_key, "posexplode(refs) AS (step, node_id)")
    valid_nodes = nodes.where(IS_LOCATED).select(*scope, "node_id", "lon", "lat")
    candidate_nodes = bloom_prefilter(valid_nodes, refs, scope, "node_id")
    coordinates = (
        salted_join(
            refs, candidate_nodes, [*scope, "node_id"], spread_by=["way_id", "step"]
        )
        .groupBy(way_key)
        .agg(F.expr("sort_array(collect_list(struct(step, lon, lat))) AS trace"))
    )
    return ways.join(coordinates, way_key, "left").selectExpr(
        *ways.columns,
        "trace.step AS steps",
        "trace.lon AS lons",
        "trace.lat AS lats",
        "(size(refs) >= 2 AND size(trace) = size(refs)) IS TRUE AS is_whole",
    )


def explode_member_ways(relations: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per relation and distinct member `way_id`."""
    return relations.selectExpr(
        *scope, "relation_id", f"explode({member_refs_sql('way')}) AS way_id"
    )


def with_relation_outlines(
    relations: DataFrame,
    ways: DataFrame,
    fields: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add each relation's `outline`, plus the `problem` and `culprit_count` if it is incomplete.

    The outline lists the member ways that exist, with their end nodes and the given `fields`.
    """
    relation_key = [*scope, "relation_id"]
    way_structs = ways.selectExpr(
        *scope,
        "way_id",
        f"struct({', '.join(['way_id', 'is_whole', _ENDPOINTS_SQL, *fields])}) AS way",
    )
    outlines = (
        salted_join(
            explode_member_ways(relations, scope),
            way_structs,
            [*scope, "way_id"],
            spread_by=["relation_id"],
        )
        .groupBy(relation_key)
        .agg(F.expr("sort_array(collect_list(way)) AS outline"))
        .selectExpr("*", "sort_array(concat(outline.head, outline.tail)) AS ends")
    )
    # A valid end node appears exactly twice, so in sorted order it is followed by a single duplicate.
    unpaired_count_sql = """size(filter(ends, (node, i) ->
        NOT node <=> get(ends, i - 1) AND (NOT node <=> get(ends, i + 1) OR node <=> get(ends, i + 2))))"""
    with_error_counts = relations.join(outlines, relation_key, "left").selectExpr(
        "*",
        f"size({member_refs_sql('way')}) - coalesce(array_size(outline), 0) AS missing",
        "coalesce(array_size(array_remove(outline.is_whole, true)), 0) AS broken",
        f"IF(outline IS NULL, 0, {unpaired_count_sql}) AS unpaired",
    )
    return with_error_counts.selectExpr(
        *relations.columns,
        "outline",
        """CASE WHEN missing > 0 THEN 'missing_ways' WHEN outline IS NULL THEN 'no_ways'
                WHEN broken > 0 THEN 'broken_ways' WHEN unpaired > 0 THEN 'open_ring' END AS problem""",
        "CASE WHEN missing > 0 THEN missing WHEN broken > 0 THEN broken ELSE unpaired END AS culprit_count",
    )


def assemble_geometries(data: MapData) -> AssembledEntities:
    """Resolve the geometry of the entities flagged `is_wanted`, joining the nodes only once."""
    scope = data.scope
    relations = data.relations.where(f"is_wanted AND {IS_AREA_RELATION}")
    required_ways = materialize(
        _filter_wanted_or_referenced(
            data.ways, relations, member_refs_sql("way"), scope, "way_id"
        )
    )
    ways = materialize(
        resolve_way_coordinates(required_ways, data.nodes, scope).drop("steps")
    )
    areas = materialize(
        with_relation_outlines(
            relations, ways, ["size(refs) AS positions"], scope
        ).selectExpr(
            "* EXCEPT (outline)",
            "size(outline) AS way_count",
            "aggregate(outline.positions, 0L, (sum, positions) -> sum + positions) AS position_count",
        )
    )
    drop_flags = (
        ways.where("is_wanted")
        .selectExpr(*scope, "NOT is_whole AS lost_way", "false AS lost_relation")
        .union(areas.selectExpr(*scope, "false", "problem IS NOT NULL"))
    )
    return AssembledEntities(
        nodes=data.nodes.where(f"is_wanted AND {IS_LOCATED}"),
        ways=ways.where("is_wanted AND is_whole"),
        areas=areas.where("problem IS NULL"),
        traced=ways.select(*scope, "way_id", "refs", "lons", "lats"),
        dropped=drop_flags.groupBy(*scope).agg(
            F.expr("count_if(lost_way) AS dropped_ways"),
            F.expr("count_if(lost_relation) AS dropped_relations"),
        ),
        scope=scope,
    )


def with_member_ways(areas: DataFrame, entities: AssembledEntities) -> DataFrame:
    """Explode `areas` to one row per distinct member way, with its coordinates and `way_no` in id order."""
    explode_members_sql = (
        f"posexplode(sort_array({member_refs_sql('way')})) AS (way_no, way_id)"
    )
    members = areas.selectExpr("* EXCEPT (members)", explode_members_sql)
    return salted_join(
        members, entities.traced, [*entities.scope, "way_id"], spread_by=["relation_id"]
    )


def build_area_outlines(entities: AssembledEntities) -> DataFrame:
    """Return the complete area relations, each with an `outline` of its distinct member ways in id order."""
    relation_key = [*entities.scope, "relation_id"]
    outlines = (
        with_member_ways(entities.areas.select(*relation_key, "members"), entities)
        .groupBy(relation_key)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(way_id, {_ENDPOINTS_SQL}, refs, lons, lats))) AS outline"
            )
        )
    )
    return entities.areas.select(*relation_key, "tags").join(outlines, relation_key)


def build_entity_shapes(
    entities: AssembledEntities, weights: DataFrame, legacy: bool = False
) -> DataFrame:
    """Return the geometry `parts` of the assembled entities, once per weighted `tag`, with its `weight`.

    Tag values are truncated before matching, as they are in feature text. The even-odd rule does
    not depend on edge order, so a relation yields one row per member way and needs no ring assembly.
    Legacy mode drops polygons, as earlier releases did, so a closed way is at most an outline.
    """

    def parts_sql(dim: int, paths_sql: str) -> str:
        return (
            "NULL"
            if legacy and dim == POLYGON
            else f"array(named_struct('dim', {dim}, 'paths', {paths_sql}))"
        )

    way_path_sql = "array(struct(lons, lats))"
    point_sql = parts_sql(
        POINT, "array(struct(array(lon) AS lons, array(lat) AS lats))"
    )
    # A polygon covers every cell that its ring would cover as a line.
    is_line = IS_LINE if legacy else f"NOT {IS_POLYGON}"
    way_sql = f"IF({is_line}, {parts_sql(LINE, way_path_sql)}, {parts_sql(POLYGON, way_path_sql)})"
    scope = entities.scope
    nodes = entities.nodes.selectExpr(*scope, "tags", f"{point_sql} AS parts")
    node_and_way_shapes = match_weights(
        nodes.union(entities.ways.selectExpr(*scope, "tags", way_sql)),
        weights,
        cut_values=True,
    )
    areas = match_weights(
        entities.areas.select(*scope, "relation_id", "members", "tags"),
        weights,
        cut_values=True,
    )
    member_shapes = with_member_ways(areas, entities).selectExpr(
        *scope,
        "tag",
        "weight",
        f"{parts_sql(POLYGON, way_path_sql)} AS parts",
        "relation_id AS outline_of",
        "way_id",
    )
    return node_and_way_shapes.unionByName(member_shapes, allowMissingColumns=True)


def find_broken_entities(data: MapData) -> DataFrame:
    """Return the nodes, ways and area relations that yield no geometry, each with its first failed check."""
    scope = data.scope
    way_key = [*scope, "way_id"]
    refs = data.ways.selectExpr(*way_key, "explode(array_distinct(refs)) AS node_id")
    valid_nodes = data.nodes.where(IS_LOCATED).select(*scope, "node_id")
    unmatched_refs = salted_join(
        refs, valid_nodes, [*scope, "node_id"], spread_by=["way_id"], how="left_anti"
    )
    ways = materialize(
        data.ways.join(
            unmatched_refs.groupBy(way_key).count(), way_key, "left"
        ).selectExpr(
            *way_key,
            "array(get(refs, 0), try_element_at(refs, -1)) AS refs",
            "(size(refs) >= 2 AND count IS NULL) IS TRUE AS is_whole",
            "IF(size(refs) >= 2, 'bad_nodes', 'too_short') AS problem",
            "IF(size(refs) >= 2, int(count), 0) AS culprit_count",
        )
    )
    relations = with_relation_outlines(
        data.relations.where(IS_AREA_RELATION), ways, [], scope
    )
    nodes = data.nodes.selectExpr("*", "'no_position' AS problem", "0 AS culprit_count")

    def select_report_columns(kind: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *scope,
            f"'{kind}' AS kind",
            f"{kind}_id AS entity_id",
            "problem",
            "culprit_count",
        )

    return (
        select_report_columns("node", nodes.where(f"{IS_LOCATED} IS NOT TRUE"))
        .union(select_report_columns("way", ways.where("NOT is_whole")))
        .union(
            select_report_columns("relation", relations.where("problem IS NOT NULL"))
        )
    )
