"""Jobs that read, validate, merge and write GeoTIFF files.

The readers load files from the `raster_files` table, or from a `folder` of `.tif` files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.functions import names
from gridburn.grid import SMALL_TILE_GRID, STANDARD_GRID, Grid
from gridburn.operators import assets, layers, shards
from gridburn.operators.layers import YEAR_KEY
from gridburn.plans.common import load_totals
from gridburn.runtime import repartition_by_range, materialize, resolve_output_folder
from gridburn.sources import files, geotiff, geotiff_blocks
from gridburn.sources.listing import list_files
from gridburn.sources.store import Table, write_report
from gridburn.sources.tables import load, load_for_decoding


def _scan(
    spark: SparkSession, data_dir: str, folder: str | None, with_pixels: bool
) -> DataFrame:
    if folder:
        return geotiff.scan_folder(spark, folder, with_pixels)
    scanned = geotiff.scan(load(spark, data_dir, "raster_files"), with_pixels)
    return materialize(scanned) if with_pixels else scanned


def read_geotiff_headers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List each raster file's dimensions, georeferencing and bands, and whether it decodes fully."""
    headers = geotiff.select_headers(_scan(spark, data_dir, folder, with_pixels=False))
    return headers.select(
        "file_path",
        "readable",
        "width",
        "height",
        "bands",
        "epsg",
        "res",
        "west",
        "north",
        "nodata",
    )


def read_geotiff_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read raster files into one row per non-empty pixel, and report unreadable files."""
    scanned = _scan(spark, data_dir, folder, with_pixels=True)
    unreadable = (
        geotiff.select_headers(scanned)
        .where("NOT readable")
        .select("file_path", "error")
    )
    write_report(
        unreadable, f"{resolve_output_folder(spark, out_dir)}/unreadable_rasters"
    )
    return geotiff.pixels(scanned).selectExpr(
        "file_path",
        "px_row",
        "px_col",
        "pixel",
        "round(west + (px_col + 0.5D) * res, 9) AS lon",
        "round(north - (px_row + 0.5D) * res_y, 9) AS lat",
    )


def check_raster_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    grid: Grid = SMALL_TILE_GRID,
) -> DataFrame:
    """Return the validation errors that block tile rasters from merging. Raises ValueError if there are no files."""
    listing = (
        list_files(spark, folder, (".tif",))
        if folder
        else load(spark, data_dir, "raster_files")
    )
    if listing.isEmpty():
        raise ValueError(f"there are no raster files in {folder or data_dir}")
    validated = geotiff.validate_tiles(
        _scan(spark, data_dir, folder, with_pixels=False), grid
    )
    return validated.selectExpr("file_path", "explode(problems) AS problem")


def merge_raster_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    grid: Grid = SMALL_TILE_GRID,
) -> DataFrame:
    """Merge per-shard GeoTIFF tiles into stored layers, and write their sum as GeoTIFF tiles.

    Files that are unreadable or do not match their tile are quarantined with their validation errors.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    validated = geotiff.validate_tiles(
        _scan(spark, data_dir, folder, with_pixels=True), grid
    )
    rejected = (
        geotiff.select_headers(validated)
        .where("size(problems) > 0")
        .select("file_path", "problems", "error")
    )
    write_report(rejected, f"{output_dir}/quarantined_rasters")

    valid_tiles = validated.where("size(problems) = 0").withColumns(
        names.parse_shard_name("file_name")
    )
    pixels = geotiff.pixels(valid_tiles).select(
        *YEAR_KEY, "layer", "tile_no", "px_row", "px_col", "pixel"
    )
    merged = materialize(
        layers.mosaic(layers.map_pixels_to_grid(pixels, grid), [*YEAR_KEY, "layer"])
    )
    partitioned = repartition_by_range(
        merged, *YEAR_KEY, "layer", "cell_row"
    ).withColumn("layer_folder", names.folder_name("layer"))
    Table(spark, f"{output_dir}/merged_layers", [*YEAR_KEY, "layer_folder"]).write(
        partitioned, grid=grid.definition()
    )

    totals = layers.sum_layers(merged)
    _export_totals(totals, grid, f"{output_dir}/merged_geotiff", geotiff.Profile())
    return totals.withColumn("byte_value", layers.cast_to_byte())


def write_geotiff_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overflow: str = "saturate",
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Export each year's total as byte GeoTIFF tiles. Returns one row per file, with read-back checksums."""
    path = f"{resolve_output_folder(spark, out_dir)}/total_geotiff"
    written_tiles = _export_totals(
        load_totals(spark, data_dir, grid=grid), grid, path, geotiff.Profile(overflow)
    )
    checksums = geotiff.compute_checksums(
        geotiff.scan_paths(written_tiles.withColumnRenamed("block_bytes", "length"))
    )
    return (
        written_tiles.select(*YEAR_KEY, "tile_no", "file_path")
        .join(checksums, "file_path")
        .selectExpr(
            *YEAR_KEY,
            "tile_no",
            "width",
            "height",
            "round(west, 9) AS west",
            "round(north, 9) AS north",
            "cell_count",
            "pixel_sum",
            "row_moment",
            "col_moment",
            "file_path",
        )
    )


def export_geotiff_pyramids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sample_type: str = "float32",
    compression: str = "deflate",
    block_side: int = 128,
    nodata: float | None = -1,
    levels: int = 8,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Export each year's total as GeoTIFF tiles with internal mean overviews, so GIS tools can zoom out.

    The options override the `geotiff.Profile` defaults. The defaults here leave totals uncapped and means
    unrounded. Returns one row per file, level and positive pixel, read back from the output.
    """
    profile = geotiff.Profile(
        nodata=nodata,
        sample_type=sample_type,
        compression=compression,
        block_side=block_side,
        levels=levels,
    )
    path = f"{resolve_output_folder(spark, out_dir)}/total_pyramids"
    written_tiles = _export_totals(
        load_totals(spark, data_dir, grid=grid), grid, path, profile
    )
    return geotiff_blocks.read_levels(
        written_tiles.select(*YEAR_KEY, "tile_no", "file_path")
    ).selectExpr(
        *YEAR_KEY,
        "tile_no",
        "level",
        "px_row",
        "px_col",
        "width",
        "height",
        "pixel AS mean_value",
        "file_path",
    )


def write_shard_rasters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Grid = SMALL_TILE_GRID,
) -> DataFrame:
    """Rasterize each CSV shard onto the tiles it intersects, writing one GeoTIFF file per shard and tile.

    The files are laid out as `YEAR/rasters/tile_N/STEM.tif` under a new `folder`, for tools that
    expect per-shard rasters and for `merge_raster_files`. Returns one row per file.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/shard_geotiff"
    folder = F.lit(f"{path}/files/{files.generate_unique_name()}")
    stem = F.regexp_replace("shard_file", r"\.csv\z", "")
    file_path = F.format_string(
        "%s/%d/rasters/tile_%03d/%s.tif", folder, "snapshot_year", "tile_no", stem
    )
    pixels = shards.rasterize_shards(
        load_for_decoding(spark, data_dir, "shard_rows"), grid
    )
    cells = layers.map_pixels_to_grid(pixels, grid).withColumnRenamed("pixel", "value")
    written_tiles = geotiff.write_tiles(
        cells, grid, shards.SHARD_FILE_KEY, file_path
    ).select(
        *shards.SHARD_FILE_KEY,
        "tile_no",
        "cell_count",
        "value_sum",
        folder.alias("folder"),
        "file_path",
    )
    return Table(spark, path).write(written_tiles, grid=grid.definition()).read()


def _export_totals(
    totals: DataFrame, grid: Grid, path: str, profile: geotiff.Profile
) -> DataFrame:
    """Write one file per year and tile to a new folder, then commit the file manifest."""
    folder = F.concat_ws(
        "/", F.lit(f"{path}/files/{files.generate_unique_name()}"), "snapshot_year"
    )
    file_path = geotiff.tile_path(
        folder, assets.file_name(F.lit(None), F.lit(grid.res_m))
    )
    cells = totals.withColumnRenamed("total", "value")
    tiles = geotiff.write_tiles(cells, grid, YEAR_KEY, file_path, profile)
    return Table(totals.sparkSession, path).write(tiles, grid=grid.definition()).read()
