"""Analysis jobs on finished rasters. Unless stated otherwise, they read the layers in `tile_pixels`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.grid import STANDARD_GRID, Grid
from gridburn.operators import (
    entities,
    features,
    layers,
    learning,
    neighbourhood,
    patches,
    statistics,
    zones,
)
from gridburn.operators.layers import YEAR_KEY
from gridburn.plans.common import load_layers, load_pixels, load_shapes, load_totals
from gridburn.runtime import resolve_output_folder
from gridburn.sources.store import write_report
from gridburn.sources.tables import load

PERCENTILES = (25, 50, 75, 90, 99)


def key_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build thematic rasters, such as all roads or all rail, by summing the layers of each tag key."""
    return statistics.key_subtotals(load_layers(spark, data_dir))


def reweight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the draft weights to the existing layers without rasterizing the geometries again."""
    return statistics.reweight(
        load_layers(spark, data_dir), load(spark, data_dir, "tag_weights")
    )


def dominant_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the infrastructure type that contributes most to each cell."""
    return statistics.dominant_layer(load_layers(spark, data_dir))


def layer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tag layer's ground area and share of the index."""
    return statistics.layer_coverage(load_layers(spark, data_dir), STANDARD_GRID)


def layer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cell overlap between tag layers to detect double counting in the weights."""
    return statistics.layer_overlap(load_pixels(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact score distribution over the whole grid, including empty cells."""
    return statistics.score_histogram(
        load_totals(spark, data_dir),
        load(spark, data_dir, "tile_pixels"),
        STANDARD_GRID,
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Compute score quantiles per year and tile, for colour scales and thresholds."""
    return statistics.compute_score_quantiles(
        load_totals(spark, data_dir), STANDARD_GRID, percentiles
    )


def approx_layer_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quickly estimate the distinct cell count per layer and across all layers, to size a run."""
    return statistics.estimate_layer_cells(load_pixels(spark, data_dir), STANDARD_GRID)


def top_blocks(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Rank the most built-up blocks of each year and locate their peak cells."""
    return statistics.top_blocks(load_totals(spark, data_dir), count)


def sample_cells_for_review(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 1
) -> DataFrame:
    """Randomly sample the latest year's scored cells, stratified by score, to validate against imagery."""
    return statistics.stratified_sample(
        load_totals(spark, data_dir, latest_only=True), STANDARD_GRID, size, seed
    )


def score_at_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest score and its contributing layers at every tagged map node."""
    points = load(spark, data_dir, "map_nodes").where(
        f"{entities.IS_TAGGED} AND {entities.IS_LOCATED}"
    )
    return zones.score_at_points(
        points, load_layers(spark, data_dir, latest_only=True), STANDARD_GRID, "node_id"
    )


def reserve_zonal_stats(
    spark: SparkSession,
    data_dir: str,
    zone_tag: str = "zone=reserve",
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Compute zonal statistics for the infrastructure in each reserve. Both are read from `feature_lines`."""
    tag_key, _, tag_value = zone_tag.partition("=")
    candidate_lines = load(spark, data_dir, "feature_lines").where(
        F.col("line").contains(tag_value)
    )
    reserves = features.parse_features(candidate_lines).where(
        F.try_element_at("tags", F.lit(tag_key)) == tag_value
    )
    strips = layers.rasterize_layers(load_shapes(spark, data_dir), grid)
    return zones.compute_zonal_stats(
        features.decode_wkt(reserves), strips, grid, "line_no"
    )


def neighbourhood_pressure(
    spark: SparkSession, data_dir: str, radius: int = 3
) -> DataFrame:
    """Smooth the latest totals over `radius` cells in each direction to show pressure on nearby land."""
    return neighbourhood.compute_window_sums(
        load_totals(spark, data_dir, latest_only=True), STANDARD_GRID, radius
    )


def distance_to_infrastructure(
    spark: SparkSession, data_dir: str, buffer: int = 10
) -> DataFrame:
    """Count each block's cells by distance to the latest year's infrastructure, up to `buffer`."""
    return neighbourhood.count_cells_by_distance(
        load_pixels(spark, data_dir, latest_only=True), STANDARD_GRID, buffer
    )


def infrastructure_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous built-up patches and corridors of each year."""
    return patches.find_scored_patches(
        load_totals(spark, data_dir), STANDARD_GRID, YEAR_KEY
    )


def enclosed_empty_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fragmentation by finding empty patches fully enclosed by the latest year's infrastructure."""
    return patches.find_enclosed_patches(
        load_pixels(spark, data_dir, latest_only=True), STANDARD_GRID
    )


def cluster_blocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clusters: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Cluster the latest year's blocks into landscape types by their mix of tag keys.

    Also writes the mean profile of each cluster.
    """
    blocks, profiles = learning.cluster_blocks(
        load_layers(spark, data_dir, latest_only=True), clusters, seed
    )
    write_report(profiles, f"{resolve_output_folder(spark, out_dir)}/cluster_profiles")
    return blocks
