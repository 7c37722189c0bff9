"""Jobs that build per-area extracts from features and raster files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.functions import names
from gridburn.grid import CELL_KEY, STANDARD_GRID, Grid
from gridburn.operators import boxes, features, requests, zones
from gridburn.operators.layers import YEAR_KEY
from gridburn.plans.common import load_features
from gridburn.runtime import materialize
from gridburn.sources import geotiff_blocks
from gridburn.sources.listing import list_files
from gridburn.sources.tables import load

ZONE_KEY = "zone"

_MATCH_COLUMNS = (
    "zone_id",
    "line_no",
    *YEAR_KEY,
    "box_inside",
    "weight_sum",
    "shared_cells",
)


def match_features_to_zones(
    spark: SparkSession,
    data_dir: str,
    zone_key: str = ZONE_KEY,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Spatially join weighted features to mapped zones, as the basis for per-area extracts.

    A zone is any feature with the tag key `zone_key`. Returns one row per zone and other feature of the
    same year whose bounding boxes intersect, with the feature's total weight and the cells both touch.
    """
    shapes, weight_sums = _load_features_and_zones(
        spark, data_dir, F.map_contains_key("tags", zone_key)
    )
    zone_shapes = shapes.where("is_zone").withColumnRenamed("line_no", "zone_id")
    pairs = zones.join_features_to_zones(
        zone_shapes,
        shapes.where("is_listed"),
        grid,
        YEAR_KEY,
        "zone_id <> line_no",
        weight_sums,
    )
    return pairs.select(*_MATCH_COLUMNS).withColumnRenamed("zone_id", "zone_line_no")


def match_features_to_areas(
    spark: SparkSession, data_dir: str, areas_table: str, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Spatially join weighted features to the areas in a Parquet table of any size.

    The table must have a unique `zone_id` and a `wkt` column. If it also has `snapshot_year`, an area matches
    only that year's features. Output rows are as in `match_features_to_zones`; areas with invalid WKT produce none.
    """
    shapes, weight_sums = _load_features_and_zones(spark, data_dir, F.lit(False))
    areas = spark.read.parquet(areas_table)
    join_keys = [key for key in YEAR_KEY if key in areas.columns]
    area_shapes = _materialize_shapes(areas.select(*join_keys, "zone_id", "wkt"))
    return zones.join_features_to_zones(
        area_shapes, shapes, grid, join_keys, details=weight_sums
    ).select(*_MATCH_COLUMNS)


def cut_raster_windows(
    spark: SparkSession, data_dir: str, folder: str, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Read each valid request's window from the GeoTIFF tiles in `<folder>/<year>/`, without scanning the rest.

    Bounds are snapped outward to the tiles' grid and clipped to it. Returns one row per request and
    non-empty cell, with its grid position and its window-relative position (`px_row`, `px_col`).
    """
    windows = requests.compute_grid_windows(
        requests.filter_valid_requests(load(spark, data_dir, "run_requests")), grid
    )
    tile_files = list_files(spark, folder, (".tif",)).select(
        "file_path", names.extract_year_from_path("file_path").alias(*YEAR_KEY)
    )
    pixels = geotiff_blocks.read_windows(
        tile_files.join(windows, list(YEAR_KEY), "left_semi"), windows, grid, YEAR_KEY
    )
    return pixels.selectExpr(
        "request_id",
        *CELL_KEY,
        "cell_row - top AS px_row",
        "cell_col - left AS px_col",
        "int(pixel) AS pixel"
    )


def _load_features_and_zones(
    spark: SparkSession, data_dir: str, is_zone: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the decoded weighted features and zones, and the year and `weight_sum` of each weighted feature."""
    weights = load(spark, data_dir, "tag_weights")
    flagged = features.mark_listed(
        load_features(spark, data_dir), weights, "line_no"
    ).withColumn("is_zone", is_zone)
    selected = flagged.where("is_listed OR is_zone").select(
        "line_no", *YEAR_KEY, "wkt", "tags", "is_listed", "is_zone"
    )
    shapes = _materialize_shapes(selected)
    weighted = features.match_weights(
        shapes.select("line_no", *YEAR_KEY, "tags"), weights
    )
    return shapes, materialize(
        weighted.groupBy("line_no", *YEAR_KEY).agg(F.sum("weight").alias("weight_sum"))
    )


def _materialize_shapes(rows: DataFrame) -> DataFrame:
    valid_shapes = features.decode_wkt(rows).where("parts IS NOT NULL").drop("wkt")
    return materialize(
        valid_shapes.withColumn("box", boxes.box_of("flatten(parts.paths)"))
    )
