"""Jobs that decode CSV shard rows and rasterize them onto tiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.functions import geometry, names
from gridburn.grid import CELL_KEY, SMALL_TILE_GRID, STANDARD_GRID, Grid
from gridburn.operators import features, layers, rasterize, shards, strips
from gridburn.operators.layers import YEAR_KEY
from gridburn.operators.years import filter_years, get_distinct_years
from gridburn.plans.common import load_pixels, write_raster
from gridburn.runtime import materialize, meanwhile, resolve_output_folder
from gridburn.sources.store import Table, UnitTable
from gridburn.sources.tables import input_fingerprint, load, load_for_decoding

_WORK_UNIT_KEY = (*shards.SHARD_FILE_KEY, "tile_no")
_ROW_KEY = ("row_id", "burn")


def decode_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each shard row's WKT into member counts and a bounding box, and flag invalid geometries."""
    rows = load_for_decoding(spark, data_dir, "shard_rows").select("row_id", "wkt")
    return features.describe_geometry(rows).drop("wkt", "parts")


def assign_tiles(
    spark: SparkSession, data_dir: str, grid: Grid = SMALL_TILE_GRID
) -> DataFrame:
    """Assign each valid geometry to the tiles its bounding box intersects, so no tile has to scan every shard."""
    return rasterize.on_tiles(_load_valid_shapes(spark, data_dir), grid).select(
        "row_id", "tile_no", "box_cells"
    )


def burn_points(
    spark: SparkSession, data_dir: str, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Map points to grid cells and count the points per input row and cell."""
    shapes = _load_valid_shapes(spark, data_dir).where("contains(wkt, 'POINT')")
    return rasterize.count_points(shapes, grid, _ROW_KEY).select(
        "row_id", *CELL_KEY, "burn", "point_count"
    )


def burn_lines(
    spark: SparkSession, data_dir: str, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Return every cell that a line passes through, however small the overlap."""
    lines = _filter_members(
        _load_valid_shapes(spark, data_dir), "LINESTRING", geometry.LINE
    )
    return strips.explode_strips(
        rasterize.burn(rasterize.on_grid(lines, grid), _ROW_KEY)
    ).select("row_id", *CELL_KEY, "burn")


def burn_polygons(
    spark: SparkSession, data_dir: str, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Return every cell that intersects a polygon's boundary or interior, leaving holes empty."""
    polygons = _filter_members(
        _load_valid_shapes(spark, data_dir), "POLYGON", geometry.POLYGON
    )
    cells = rasterize.burn_with_boundary(rasterize.on_grid(polygons, grid), _ROW_KEY)
    return cells.select("row_id", *CELL_KEY, "burn", "on_boundary")


def _load_valid_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return shards.decode_valid_shapes(load_for_decoding(spark, data_dir, "shard_rows"))


def _filter_members(shapes: DataFrame, type_name: str, dim: int) -> DataFrame:
    """Keep only members of one geometry type. Rows whose WKT lacks `type_name` are dropped before decoding."""
    return shapes.where(F.col("wkt").contains(type_name)).withColumn(
        "parts", geometry.filter_parts_by_dim("parts", dim)
    )


def rasterize_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Grid = STANDARD_GRID,
    tiles: list[int] | None = None,
) -> DataFrame:
    """Rasterize each shard onto all tiles, or only `tiles`, and write the result partitioned by year and tile.

    Work units (shard and tile pairs) completed by an earlier run are skipped. If a tile fails, the job
    fails and none of this run's units are marked complete. Invalid rows are reported with the reason.
    """
    fingerprint = input_fingerprint(spark, data_dir, ["shard_rows"], grid)
    folder = f"{resolve_output_folder(spark, out_dir)}/tile_rasters/{fingerprint}"
    rows = load_for_decoding(spark, data_dir, "shard_rows")
    report_table = Table(spark, f"{folder}/unusable_rows")
    raster_table = UnitTable(
        spark, f"{folder}/pixels", _WORK_UNIT_KEY, [*YEAR_KEY, "tile_no"]
    )
    work_units = shards.list_work_units(load(spark, data_dir, "shard_rows"), grid)
    if tiles:
        work_units = work_units.where(F.col("tile_no").isin(tiles))
    with meanwhile(
        spark,
        lambda: report_table.version or report_table.write(shards.unusable_rows(rows)),
    ):
        if not raster_table.is_finished(work_units):
            pending_units = raster_table.pending(work_units)
            pixels = shards.rasterize_shards(
                rows, grid, pending_units if tiles or raster_table.version else None
            )
            raster_table.replace(pixels, pending_units, grid=grid.definition())
    return raster_table.read().drop("shard")


def pending_tile_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shard and tile pairs that a restarted run still has to rasterize."""
    rows = load(spark, data_dir, "shard_rows")
    pixels = load(spark, data_dir, "tile_pixels")
    return shards.find_pending_units(rows, pixels, STANDARD_GRID)


def resume_stopped_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted run: reuse existing tile rasters, rasterize the missing ones and write the total.

    New rasters are committed before the total is built, so a rerun does not recompute them.
    """
    grid = STANDARD_GRID
    output_folder = resolve_output_folder(spark, out_dir)
    fingerprint = input_fingerprint(
        spark, data_dir, ["shard_rows", "tile_pixels"], grid
    )
    raster_table = UnitTable(
        spark,
        f"{output_folder}/resumed_rasters/{fingerprint}",
        _WORK_UNIT_KEY,
        YEAR_KEY,
    )
    missing_units = materialize(pending_tile_shards(spark, data_dir))
    if not raster_table.is_finished(missing_units):
        pending_units = raster_table.pending(missing_units)
        pixels = shards.rasterize_shards(
            load_for_decoding(spark, data_dir, "shard_rows"), grid, pending_units
        )
        raster_table.replace(pixels, pending_units, grid=grid.definition())

    years = get_distinct_years(load(spark, data_dir, "shard_rows"))
    existing_pixels = filter_years(load_pixels(spark, data_dir), years).withColumn(
        "layer", names.layer_name("tag")
    )
    totals = shards.merge_incremental_pixels(
        existing_pixels, layers.map_pixels_to_grid(raster_table.read(), grid)
    )
    return write_raster(totals, f"{output_folder}/total_{grid.res_m}m", grid)
