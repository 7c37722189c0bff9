"""Sparse raster algebra: take the maximum within a layer and the sum across layers.

A raster is a table of the cells with values above 0; missing cells are treated as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridburn.functions import names
from gridburn.grid import CELL_KEY, Grid
from gridburn.operators.rasterize import burn, on_grid
from gridburn.operators.strips import colocate_strips, explode_strips, sum_per_cell

YEAR_KEY = ("snapshot_year",)
LAYER_KEY = ("snapshot_year", "tag")
BYTE_MAX = 255


def rasterize_layers(
    shapes: DataFrame, grid: Grid, keys: Sequence[str] = YEAR_KEY
) -> DataFrame:
    """Rasterize weighted shapes into the strips covered by each `tag`, with its `weight`."""
    return burn(on_grid(shapes, grid), [*keys, "tag", "weight"])


def explode_layer_cells(strips: DataFrame, keys: Sequence[str] = YEAR_KEY) -> DataFrame:
    """Explode the output of `rasterize_layers` into one `layer_value` per tag and cell."""
    return explode_strips(strips).selectExpr(
        *keys, "tag", *CELL_KEY, "weight AS layer_value"
    )


def sum_strips(
    strips: DataFrame, keys: Sequence[str] = YEAR_KEY, by_region: bool = False
) -> DataFrame:
    """Aggregate the output of `rasterize_layers` into a `total` and `layer_count` per cell."""
    totals = sum_per_cell(
        colocate_strips(strips, keys, by_region), keys, total="weight", layer_count="1"
    )
    return totals.withColumn("layer_count", F.expr("int(layer_count)"))


def map_pixels_to_grid(pixels: DataFrame, grid: Grid) -> DataFrame:
    """Convert tile-local pixels to grid cells, keeping those above 0 and within the grid bounds."""
    return _with_grid_position(pixels, grid).where("is_placed").drop("is_placed")


def _with_grid_position(pixels: DataFrame, grid: Grid) -> DataFrame:
    positioned = pixels.withColumns(grid.tile_extent()).selectExpr(
        *pixels.columns,
        "try_add(first_row, px_row) AS cell_row",
        "try_add(first_col, px_col) AS cell_col",
    )
    is_valid = F.expr(f"tile_no >= 1 AND tile_no <= {grid.tile_count} AND pixel > 0")
    return positioned.withColumn("is_placed", is_valid & grid.holds_cell())


def mosaic(cells: DataFrame, keys: Sequence[str] = LAYER_KEY) -> DataFrame:
    """Merge overlapping rasters, taking the maximum `pixel` per layer and cell as `layer_value`."""
    return cells.groupBy(*keys, *CELL_KEY).agg(F.expr("max(pixel) AS layer_value"))


def sum_layers(
    layers: DataFrame, keys: Sequence[str] = YEAR_KEY, *extra_aggs: Column
) -> DataFrame:
    """Compute the uncapped `total`, the `layer_count` and any `extra_aggs` per cell."""
    return layers.groupBy(*keys, *CELL_KEY).agg(
        F.expr("sum(layer_value) AS total"),
        F.expr("int(count(*)) AS layer_count"),
        *extra_aggs,
    )


def cast_to_byte(total: str = "total", overflow: str = "saturate") -> Column:
    """Convert a total to the byte range. Above 255 it can `saturate`, `wrap`, or fail the job with an `error`."""
    return apply_overflow_policy(total, BYTE_MAX, overflow).cast("int")


def apply_overflow_policy(total: str, max_value: int, overflow: str) -> Column:
    """Limit a total to `max_value` using one of the overflow policies described in `cast_to_byte`."""
    range_label = "a byte" if max_value == BYTE_MAX else f"0 to {max_value}"
    message_sql = (
        f"concat('total ', string({total}), ' does not fit into {range_label}')"
    )
    policies = {
        "saturate": f"least({total}, {max_value})",
        "wrap": f"pmod({total}, {max_value + 1})",
        "error": f"IF({total} > {max_value}, raise_error({message_sql}), {total})",
    }
    if overflow not in policies:
        raise ValueError(
            f"overflow must be one of {sorted(policies)}, not {overflow!r}"
        )
    return F.expr(policies[overflow])


def list_layers(pixels: DataFrame, grid: Grid) -> DataFrame:
    """Summarize tile pixels as one row per year and tag, with its source shards and tiles."""
    rasters = (
        _with_grid_position(pixels, grid)
        .groupBy(*LAYER_KEY, "tile_no", "shard")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(is_placed) AS placed_count"),
        )
    )
    return rasters.groupBy(*LAYER_KEY, names.layer_name("tag").alias("layer")).agg(
        F.expr("sort_array(collect_set(shard)) AS shards"),
        F.expr("sort_array(collect_set(tile_no)) AS tiles"),
        F.expr("count(*) AS raster_count"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(placed_count) AS placed_count"),
    )


def mean_overviews(
    layers: DataFrame, grid: Grid, levels: int, keys: Sequence[str] = YEAR_KEY
) -> DataFrame:
    """Compute the mean total per key over squares 2, 4, ... 2**levels cells wide, including zeros.

    Summation is order-independent, so level 1 is aggregated directly from the layers. It is then
    repartitioned once by the coarsest square, and all levels are summed without another shuffle.
    """
    first_level = layers.groupBy(
        *keys, F.expr("cell_row >> 1 AS row"), F.expr("cell_col >> 1 AS col")
    ).agg(F.expr("sum(layer_value) AS value"))
    partition_cols = [*keys, "top_row", "top_col"]
    max_shift = levels - 1
    sums = (
        first_level.selectExpr(
            "*", f"row >> {max_shift} AS top_row", f"col >> {max_shift} AS top_col"
        )
        .repartition(*partition_cols)
        .selectExpr("*", f"explode(sequence(1, {levels})) AS level")
        .selectExpr(
            "*", "row >> (level - 1) AS coarse_row", "col >> (level - 1) AS coarse_col"
        )
        .groupBy(*partition_cols, "level", "coarse_row", "coarse_col")
        .agg(F.expr("sum(value) AS value_sum"))
    )
    cell_count_sql = (
        f"least(1L << level, {grid.height} - (coarse_row << level))"
        f" * least(1L << level, {grid.width} - (coarse_col << level))"
    )
    return sums.drop("top_row", "top_col").selectExpr(
        "*",
        f"{cell_count_sql} AS grid_cells",
        f"value_sum / ({cell_count_sql}) AS mean_value",
    )
