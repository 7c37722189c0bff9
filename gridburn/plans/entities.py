"""Jobs that process a decoded snapshot: the `map_nodes`, `map_ways` and `map_relations` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.functions import tags
from gridburn.operators import entities, learning, networks, repair, rings
from gridburn.operators.entities import (
    IS_CLOSED,
    IS_LINE,
    IS_LOCATED,
    IS_POLYGON,
    IS_TAGGED,
)
from gridburn.plans.common import load_map
from gridburn.runtime import materialize, resolve_output_folder
from gridburn.sources.store import Table, write_report
from gridburn.sources.tables import input_fingerprint, load

ROAD_KEY = "road"


def filter_entities_by_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter a snapshot to entities with a tag key in `tag_weights`, plus the ways and nodes they reference.

    Writes the three filtered tables and returns each retained entity with the `reason` it was kept.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    weights = load(spark, data_dir, "tag_weights")
    filtered = entities.filter_with_dependencies(
        entities.mark_wanted_by_keys(load_map(spark, data_dir), weights)
    )
    stored = entities.MapData(
        nodes=Table(spark, f"{output_folder}/kept_nodes")
        .write(filtered.nodes.drop("is_wanted"))
        .read(),
        ways=Table(spark, f"{output_folder}/kept_ways")
        .write(filtered.ways.drop("is_wanted"))
        .read(),
        relations=Table(spark, f"{output_folder}/kept_relations")
        .write(filtered.relations.drop("is_wanted"))
        .read(),
    )
    nodes, ways, relations = (
        df.selectExpr(
            f"'{kind}' AS kind",
            f"{kind}_id AS entity_id",
            "IF(is_wanted, 'matched', 'needed') AS reason",
        )
        for kind, df in zip(
            ("node", "way", "relation"), entities.mark_wanted_by_keys(stored, weights)
        )
    )
    return nodes.union(ways).union(relations)


def assemble_ways(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve node references to coordinates and return the snapshot's tagged points and lines.

    Ways with any missing coordinate are dropped entirely, and their count is written to a report.
    """
    map_data = load_map(spark, data_dir)
    lines = map_data.ways.where(f"{IS_TAGGED} AND {IS_LINE}").drop("tags")
    ways = materialize(entities.resolve_way_coordinates(lines, map_data.nodes))
    dropped_count_df = ways.selectExpr("count_if(NOT is_whole) AS dropped_ways")
    write_report(
        dropped_count_df, f"{resolve_output_folder(spark, out_dir)}/dropped_ways"
    )
    points = map_data.nodes.where(f"{IS_TAGGED} AND {IS_LOCATED}").selectExpr(
        "'node' AS kind",
        "node_id AS entity_id",
        "array(lon) AS lons",
        "array(lat) AS lats",
        "false AS is_closed",
    )
    return points.union(
        ways.where("is_whole").selectExpr("'way'", "way_id", "lons", "lats", IS_CLOSED)
    )


def assemble_areas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build polygons from closed ways and from relations whose member ways form rings.

    Relations with a missing or invalid way or an unclosed ring are dropped, and their count is reported.
    """
    flagged = entities.mark_wanted(
        load_map(spark, data_dir),
        ways=f"{IS_TAGGED} AND {IS_POLYGON}",
        relations="true",
    )
    assembled = entities.assemble_geometries(flagged)
    write_report(
        assembled.dropped, f"{resolve_output_folder(spark, out_dir)}/dropped_areas"
    )
    return rings.polygons(assembled).select(
        "kind", "entity_id", "ring_count", "segment_count", "box.*", "wkt"
    )


def stitch_relation_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch the unordered, possibly reversed member ways of complete area relations into closed rings."""
    stitched = rings.relation_rings(_assemble_relations(spark, data_dir))
    return stitched.selectExpr(
        "relation_id", "way_ids[0] AS first_way_id", "way_ids", "node_ids"
    )


def nest_relation_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ring of a complete area relation as a shell or a hole, and assign holes to their shells.

    Only geometry is used, so the result can be compared with the member roles assigned by mappers.
    """
    return rings.ring_roles(_assemble_relations(spark, data_dir))


def _assemble_relations(
    spark: SparkSession, data_dir: str
) -> entities.AssembledEntities:
    return entities.assemble_geometries(
        entities.mark_wanted(load_map(spark, data_dir), relations="true")
    )


def export_feature_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Export entities with a tag key in `tag_weights` to text files as lines of WKT and tags.

    If the snapshot's `year` is given, the files are written to that year's partition. The lines table
    is committed last, and the export is skipped if that table already exists for the same input.
    """
    fingerprint = input_fingerprint(
        spark, data_dir, ["map_nodes", "map_ways", "map_relations", "tag_weights"], year
    )
    folder = f"{resolve_output_folder(spark, out_dir)}/feature_text/{fingerprint}"
    lines_table = Table(spark, f"{folder}/lines")
    if not lines_table.version:
        flagged = entities.mark_wanted_by_keys(
            load_map(spark, data_dir), load(spark, data_dir, "tag_weights")
        )
        assembled = entities.assemble_geometries(flagged)
        write_report(assembled.dropped, f"{folder}/dropped_entities")
        with lines_table.staged(rings.feature_text(assembled)) as lines:
            partition_cols = {} if year is None else {"snapshot_year": F.lit(year)}
            Table(spark, f"{folder}/text", list(partition_cols), "text").write(
                lines.select("line").withColumns(partition_cols)
            )
    return lines_table.read()


def broken_entity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nodes, ways and area relations from which no geometry can be built, with the reason."""
    return entities.find_broken_entities(load_map(spark, data_dir))


def repair_broken_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover polygons from area relations with gaps, missing ways or branches, so they can be scored.

    Returns one row per broken relation with the problem, the share of the boundary added to bridge gaps, and the result.
    """
    return repair.repair_areas(load_map(spark, data_dir)).select(
        "relation_id",
        "problem",
        "status",
        "ring_count",
        "ways_used",
        "gap_count",
        "bridged_share",
        tags.sorted_tags("tags").alias("tags"),
        "wkt",
    )


def expand_nested_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested relations of any depth into the ways they transitively contain."""
    return networks.resolve_nested_ways(
        load(spark, data_dir, "map_relations"), load(spark, data_dir, "map_ways")
    )


def road_network_components(
    spark: SparkSession, data_dir: str, road_key: str = ROAD_KEY
) -> DataFrame:
    """Group weighted roads into connected components to reveal isolated fragments."""
    ways = load(spark, data_dir, "map_ways")
    weights = load(spark, data_dir, "tag_weights")
    return networks.find_way_networks(
        networks.filter_ways_by_listed_value(ways, weights, road_key)
    )


def predict_road_class(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    road_key: str = ROAD_KEY,
) -> DataFrame:
    """Predict road classes from road attributes, so roads of unknown class get an appropriate weight.

    Writes a report comparing holdout accuracy with the majority-class baseline.
    """
    map_data = load_map(spark, data_dir)
    predictions = learning.classify_roads(
        map_data.ways, map_data.nodes, load(spark, data_dir, "tag_weights"), road_key
    )
    write_report(
        learning.evaluate_accuracy(predictions),
        f"{resolve_output_folder(spark, out_dir)}/road_class_accuracy",
    )
    return predictions
