"""Split weighted features into numbered shards and rasterize the shards onto tiles."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridburn.functions import names
from gridburn.grid import CELL_KEY, Grid
from gridburn.operators.features import decode_wkt
from gridburn.operators.joins import salted_join
from gridburn.operators.layers import BYTE_MAX, LAYER_KEY, YEAR_KEY, sum_layers
from gridburn.operators.rasterize import burn, on_grid, on_tiles
from gridburn.operators.strips import (
    repartition_by_cell_count,
    keep_max_per_cell,
    explode_strips,
)
from gridburn.runtime import estimate_task_count

SHARD_FILE_KEY = ("snapshot_year", "shard_file")
# Identifies one work unit of the rasterization stage.
TILE_SHARD_KEY = ("snapshot_year", "tile_no", "layer", "shard")

_BURN_IN_RANGE = f"burn >= 1 AND burn <= {BYTE_MAX}"


def fit_line_bucketizer(lines: DataFrame) -> Bucketizer:
    """Fit a bucketizer that adds `line_range`, the approximate quantile bucket of each row's `line_no`."""
    bucket_count = 4 * estimate_task_count(lines)
    quantiles = lines.approxQuantile(
        "line_no",
        [i / bucket_count for i in range(1, bucket_count)],
        0.25 / bucket_count,
    )
    splits = [float("-inf"), *sorted({0.0, *quantiles}), float("inf")]
    return Bucketizer(splits=splits, inputCol="line_no", outputCol="line_range")


def assign_shards(
    records: DataFrame, bucketizer: Bucketizer, shard_size: int
) -> DataFrame:
    """Add `shard` and `row_in_shard`, numbering records per year and tag in `line_no` order.

    A window over a whole tag would cause skew by sending the most common tag to one task. Instead,
    records are numbered within each line bucket and offset by the record count of the preceding buckets.
    """
    if shard_size < 1:
        raise ValueError(f"shard_size must be at least 1, not {shard_size}")
    bucketed = bucketizer.transform(records)
    bucket_key = [*LAYER_KEY, "line_range"]
    cumulative_window = Window.partitionBy(*LAYER_KEY).orderBy("line_range")
    offsets = (
        bucketed.groupBy(bucket_key)
        .count()
        .select(
            *bucket_key,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("offset"),
        )
    )
    row_in_bucket = F.row_number().over(
        Window.partitionBy(bucket_key).orderBy("line_no")
    )
    numbered = bucketed.withColumn("within", row_in_bucket).join(offsets, bucket_key)
    return numbered.selectExpr(
        *records.columns,
        f"(offset + within - 1) div {shard_size} + 1 AS shard",
        f"int((offset + within - 1) % {shard_size} + 1) AS row_in_shard",
    )


def decode_valid_shapes(shard_rows: DataFrame) -> DataFrame:
    """Decode the shard rows that have a valid file name, a burn value from 1 to 255 and valid WKT."""
    candidates = shard_rows.where(_BURN_IN_RANGE).where(
        names.is_shard_file_name("shard_file")
    )
    return decode_wkt(candidates).where("parts IS NOT NULL")


def validate_shard_rows(shard_rows: DataFrame, has_valid_name: Column) -> DataFrame:
    """Add the decoded `parts` and `problem` (the first failed check). Only invalid rows keep their `wkt`."""
    problem = (
        F.when(~has_valid_name, "bad_name")
        .when(F.expr(f"({_BURN_IN_RANGE}) IS NOT TRUE"), "bad_burn")
        .when(F.isnull("parts"), "invalid_wkt")
    )
    return decode_wkt(shard_rows).withColumns(
        {"problem": problem, "wkt": F.when(problem.isNotNull(), F.col("wkt"))}
    )


def unusable_rows(shard_rows: DataFrame) -> DataFrame:
    """Return the shard rows that `decode_valid_shapes` rejects, each with its first `problem`."""
    return (
        validate_shard_rows(shard_rows, names.is_shard_file_name("shard_file"))
        .where("problem IS NOT NULL")
        .drop("parts")
    )


def list_work_units(shard_rows: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per validly named shard file and tile, with the file's `row_count`."""
    shard_files = shard_rows.groupBy(*SHARD_FILE_KEY).agg(
        F.expr("count(*) AS row_count")
    )
    valid_files = shard_files.where(names.is_shard_file_name("shard_file"))
    return valid_files.withColumns(names.parse_shard_name("shard_file")).selectExpr(
        *SHARD_FILE_KEY,
        f"explode(sequence(1, {grid.tile_count})) AS tile_no",
        "layer",
        "shard",
        "row_count",
    )


def find_pending_units(
    shard_rows: DataFrame, pixels: DataFrame, grid: Grid
) -> DataFrame:
    """Return the expected work units that have no rows in `pixels`."""
    completed_units = (
        pixels.select(*LAYER_KEY, "tile_no", "shard")
        .distinct()
        .withColumn("layer", names.layer_name("tag"))
    )
    expected_units = list_work_units(shard_rows, grid)
    return expected_units.join(
        completed_units, list(TILE_SHARD_KEY), "left_anti"
    ).select(expected_units.columns)


def rasterize_shards(
    shard_rows: DataFrame, grid: Grid, units: DataFrame | None = None
) -> DataFrame:
    """Return the maximum burn value per shard file and cell, as tile pixels with `layer` and `shard`.

    If `units` is given, as rows of (`snapshot_year`, `shard_file`, `tile_no`), only those work units
    are rasterized, and files without a matching unit are not decoded.
    """
    if units is None:
        framed_shapes = on_grid(decode_valid_shapes(shard_rows), grid)
    else:
        pending_tiles = units.groupBy(*SHARD_FILE_KEY).agg(
            F.expr("collect_set(tile_no) AS open_tiles")
        )
        pending_rows = salted_join(
            shard_rows, pending_tiles, SHARD_FILE_KEY, spread_by=["row_id"]
        )
        framed_shapes = on_tiles(decode_valid_shapes(pending_rows), grid).where(
            "array_contains(open_tiles, tile_no)"
        )
    pixels = _to_tile_pixels(
        framed_shapes, grid, SHARD_FILE_KEY, names.parse_shard_name("shard_file")
    )
    return pixels.select(
        *SHARD_FILE_KEY, "tile_no", "px_row", "px_col", "layer", "shard", "pixel"
    )


def tile_pixels(shapes: DataFrame, grid: Grid, keys: Sequence[str]) -> DataFrame:
    """Rasterize decoded shapes into tile pixels, keeping the maximum `burn` per key and cell."""
    return _to_tile_pixels(on_grid(shapes, grid), grid, keys, {})


def _to_tile_pixels(
    framed_shapes: DataFrame,
    grid: Grid,
    keys: Sequence[str],
    strip_columns: dict[str, Column],
) -> DataFrame:
    sort_keys = [
        *YEAR_KEY,
        "strip",
        "cell_row",
        *(key for key in keys if key not in YEAR_KEY),
    ]
    strips = repartition_by_cell_count(burn(framed_shapes, [*keys, "burn"]), *sort_keys)
    cells = explode_strips(
        keep_max_per_cell(strips, keys, "burn").withColumns(strip_columns)
    )
    return cells.withColumn("tile_no", grid.tile_of_cell().cast("int")).selectExpr(
        *keys,
        *strip_columns,
        "tile_no",
        f"cell_row % {grid.tile_side} AS px_row",
        f"cell_col % {grid.tile_side} AS px_col",
        "burn AS pixel",
    )


def merge_incremental_pixels(
    existing_pixels: DataFrame, new_pixels: DataFrame
) -> DataFrame:
    """Merge an earlier run's pixels with new ones into cell totals. Both need grid coordinates and a `layer`.

    `has_new_work` flags the cells covered by the new pixels.
    """
    columns = [*YEAR_KEY, "layer", *CELL_KEY, "pixel"]
    pixels = existing_pixels.selectExpr(*columns, "false AS is_new").union(
        new_pixels.selectExpr(*columns, "true")
    )
    layers = pixels.groupBy(*YEAR_KEY, "layer", *CELL_KEY).agg(
        F.expr("max(pixel) AS layer_value"), F.expr("any(is_new) AS is_new")
    )
    return sum_layers(layers, YEAR_KEY, F.expr("any(is_new) AS has_new_work"))
