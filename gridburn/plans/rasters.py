"""Jobs that build global layers, totals and overviews from per-shard tile pixels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.functions import names
from gridburn.grid import CELL_KEY, STANDARD_GRID, Grid
from gridburn.operators import layers
from gridburn.operators.layers import BYTE_MAX, LAYER_KEY, YEAR_KEY
from gridburn.plans.common import load_layers, load_pixels, load_totals, write_raster
from gridburn.runtime import repartition_by_range, resolve_output_folder
from gridburn.sources.store import UnitTable
from gridburn.sources.tables import input_fingerprint, load


def place_tile_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tile-local pixels to global grid cells, flagging those that fall outside their tile."""
    outside_tile = (STANDARD_GRID.tile_of_cell() != F.col("tile_no")).alias(
        "outside_tile"
    )
    return load_pixels(spark, data_dir).select(
        *LAYER_KEY, "shard", "tile_no", *CELL_KEY, "pixel", outside_tile
    )


def list_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the layers a run produced, with the source shards and tiles of each."""
    return layers.list_layers(load(spark, data_dir, "tile_pixels"), STANDARD_GRID)


def mosaic_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tags: list[str] | None = None,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Mosaic tile rasters into one stored layer per year and tag, optionally limited to `tags`.

    Layers already written by an earlier run on the same input are skipped.
    """
    fingerprint = input_fingerprint(spark, data_dir, ["tile_pixels"], grid)
    mosaic_table = UnitTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/mosaics/{fingerprint}",
        LAYER_KEY,
        [*YEAR_KEY, "layer"],
    )
    pixels = load_pixels(spark, data_dir, grid=grid)
    if tags:
        pixels = pixels.where(F.col("tag").isin(tags))
    if not mosaic_table.is_finished(pixels):
        pending = mosaic_table.pending(pixels)
        merged = repartition_by_range(
            layers.mosaic(pending), *LAYER_KEY, "cell_row"
        ).withColumn("layer", names.folder_name("tag"))
        mosaic_table.replace(merged, pending, grid=grid.definition())
    return mosaic_table.read().drop("layer")


def sum_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Sum the tag layers into a total per year, and write it with its grid definition."""
    path = f"{resolve_output_folder(spark, out_dir)}/total_{grid.res_m}m"
    return write_raster(load_totals(spark, data_dir, grid=grid), path, grid)


def narrow_total_to_byte(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast each total to a byte, returning both saturated and wrapped values. With `strict`, overflow is an error."""
    totals = load_totals(spark, data_dir).drop("layer_count")
    if strict:
        totals = totals.where(layers.cast_to_byte(overflow="error") == F.col("total"))
    return totals.withColumns(
        {
            "saturated": layers.cast_to_byte(overflow="saturate"),
            "wrapped": layers.cast_to_byte(overflow="wrap"),
            "overflows": F.col("total") > BYTE_MAX,
        }
    )


def mean_overviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    levels: int = 10,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Build a mean overview pyramid of each year's total, and write it partitioned by year and level."""
    pyramid = layers.mean_overviews(
        load_layers(spark, data_dir, grid=grid), grid, levels
    )
    path = f"{resolve_output_folder(spark, out_dir)}/overviews_{grid.res_m}m"
    return write_raster(pyramid, path, grid, [*YEAR_KEY, "level"])
