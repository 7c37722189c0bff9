"""Validate run requests, snap them to grids, and score their areas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridburn.functions import geometry, names
from gridburn.grid import (
    CELL_KEY,
    DEFAULT_TILE_DEG,
    EPSG,
    ORIGIN_LAT,
    ORIGIN_LON,
    RES_300M,
    WORLD,
    Grid,
)
from gridburn.operators.joins import broadcast_if_small
from gridburn.operators.layers import sum_strips
from gridburn.operators.rasterize import burn
from gridburn.operators.zones import summarise_zones

BOUNDS_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
_GRID_KEY = ("snapshot_year", "west", "north", "res", "width", "height")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults and add `tile_side`, `res_m` and `problem` (the first failed check, or null if valid)."""
    with_defaults = requests.selectExpr(
        "request_id",
        "snapshot_year",
        f"coalesce(res, {RES_300M!r}D) AS res",
        *(
            f"coalesce({name}, {default!r}D) AS {name}"
            for name, default in zip(BOUNDS_COLUMNS, WORLD)
        ),
        f"coalesce(tile_deg, {DEFAULT_TILE_DEG}) AS tile_deg",
        "coalesce(merged_only, false) AS merged_only",
    )
    with_sizes = with_defaults.withColumns(
        {
            "tile_side": F.expr("floor(rint(try_divide(tile_deg, res)))"),
            "res_m": names.resolution_label("res"),
        }
    )
    return with_sizes.selectExpr(
        "*",
        """CASE WHEN snapshot_year IS NULL THEN 'no_year'
                WHEN greatest(abs(res), abs(xmin), abs(ymin), abs(xmax), abs(ymax)) >= double('inf')
                    THEN 'not_finite'
                WHEN res <= 0 THEN 'res_not_positive'
                WHEN xmin >= xmax OR ymin >= ymax THEN 'bounds_not_ordered'
                WHEN tile_side < 1 THEN 'tile_too_small' END AS problem""",
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that pass `validate_requests`."""
    return validate_requests(requests).where("problem IS NULL").drop("problem")


def snap_to_grid(validated_requests: DataFrame) -> DataFrame:
    """Add each request's grid by expanding its bounds to whole cells aligned with the origin.

    Adds the edges `west`, `south`, `east` and `north`, plus `width` and `height`.
    """
    origin_lon = f"({ORIGIN_LON!r}D)"
    origin_lat = f"({ORIGIN_LAT!r}D)"
    left = f"floor(try_divide(xmin - {origin_lon}, res))"
    right = f"ceil(try_divide(xmax - {origin_lon}, res))"
    bottom = f"floor(try_divide(ymin - {origin_lat}, res))"
    top = f"ceil(try_divide(ymax - {origin_lat}, res))"
    return validated_requests.selectExpr(
        "*",
        f"{origin_lon} + {left} * res AS west",
        f"{origin_lat} + {bottom} * res AS south",
        f"{origin_lon} + {right} * res AS east",
        f"{origin_lat} + {top} * res AS north",
        f"try_subtract({right}, {left}) AS width",
        f"try_subtract({top}, {bottom}) AS height",
    )


def select_grid_definitions(grids: DataFrame) -> DataFrame:
    """Select the fields of `Grid.definition` for each snapped request."""
    return grids.selectExpr(
        "request_id", *_GRID_KEY, "tile_side", "res_m", f"'EPSG:{EPSG}' AS crs"
    )


def make_tiles(grids: DataFrame) -> DataFrame:
    """Split snapped requests into tiles that cover each cell exactly once."""
    tile_rows = grids.where("width > 0 AND height > 0").selectExpr(
        "*", "explode(sequence(0, height - 1, tile_side)) AS first_row"
    )
    tiles = tile_rows.repartition("request_id", "first_row").selectExpr(
        "*", "explode(sequence(0, width - 1, tile_side)) AS first_col"
    )
    height = "least(tile_side, height - first_row)"
    width = "least(tile_side, width - first_col)"
    return tiles.selectExpr(
        "request_id",
        f"{_tile_no_sql('first_row', 'first_col')} AS tile_no",
        "first_row",
        "first_col",
        f"{height} AS height",
        f"{width} AS width",
        "round(west + first_col * res, 9) AS xmin",
        f"round(north - (first_row + {height}) * res, 9) AS ymin",
        f"round(west + (first_col + {width}) * res, 9) AS xmax",
        "round(north - first_row * res, 9) AS ymax",
    )


def compute_grid_windows(valid_requests: DataFrame, grid: Grid) -> DataFrame:
    """Snap each request's bounds to an inclusive cell window (`top`, `bottom`, `left`, `right`) on the given grid.

    Windows are clipped to the grid, and requests entirely outside it are dropped.
    """
    res = f"{grid.res!r}D"
    windows = snap_to_grid(
        valid_requests.withColumn("res", F.lit(grid.res))
    ).selectExpr(
        "request_id",
        "snapshot_year",
        f"floor(greatest(rint(({grid.north!r}D - north) / {res}), 0)) AS top",
        f"floor(least(rint(({grid.north!r}D - south) / {res}), {grid.height}) - 1) AS bottom",
        f"floor(greatest(rint((west - ({grid.west!r}D)) / {res}), 0)) AS left",
        f"floor(least(rint((east - ({grid.west!r}D)) / {res}), {grid.width}) - 1) AS right",
    )
    return windows.where("top <= bottom AND left <= right")


def build_index_per_request(shapes: DataFrame, grids: DataFrame) -> DataFrame:
    """Compute `total` per snapped request and cell of its own grid, in a single pass over the shapes."""
    grids_with_ids = with_grid_ids(grids)
    totals = sum_strips(rasterize_per_grid(shapes, grids_with_ids), ["grid_id"])
    request_lookup = broadcast_if_small(
        grids_with_ids.select("grid_id", "request_id", "tile_side", "width")
    )
    return totals.join(request_lookup, "grid_id").selectExpr(
        "request_id", *CELL_KEY, f"{_tile_no_sql(*CELL_KEY)} AS tile_no", "total"
    )


def with_grid_ids(grids: DataFrame) -> DataFrame:
    """Add a `grid_id` shared by snapped requests with the same year and cells."""
    return grids.withColumn(
        "grid_id", F.min("request_id").over(Window.partitionBy(*_GRID_KEY))
    )


def rasterize_per_grid(shapes: DataFrame, grids_with_ids: DataFrame) -> DataFrame:
    """Rasterize shapes into strips per `grid_id` and `tag`, skipping grids over one cell from a shape's bounding box."""
    frames = grids_with_ids.where("grid_id = request_id").selectExpr(
        "grid_id",
        "snapshot_year",
        "west",
        "south",
        "east",
        "north",
        "res",
        "0L AS first_row",
        "height - 1 AS last_row",
        "0L AS first_col",
        "width - 1 AS last_col",
    )
    candidate_shapes = (
        shapes.withColumns(geometry.bounding_box("flatten(parts.paths)"))
        .join(broadcast_if_small(frames), "snapshot_year")
        .where(
            "xmax >= west - res AND xmin <= east + res AND ymax >= south - res AND ymin <= north + res"
        )
    )
    return burn(candidate_shapes, ["grid_id", "tag", "weight"])


def compute_area_stats(totals: DataFrame, requests: DataFrame, grid: Grid) -> DataFrame:
    """Summarise, per valid request, the totals of the cells whose centres lie within its bounds."""
    areas = requests.selectExpr(
        "request_id",
        "snapshot_year",
        f"{_count_centres_before_sql('xmin', '<', grid.west, grid.res, grid.width)} AS start_col",
        f"{_count_centres_before_sql('xmax', '<=', grid.west, grid.res, grid.width)} AS stop_col",
        f"{_count_centres_before_sql('-ymax', '<', -grid.north, grid.res, grid.height)} AS start_row",
        f"{_count_centres_before_sql('-ymin', '<=', -grid.north, grid.res, grid.height)} AS stop_row",
    )
    cells_in_bounds = totals.join(broadcast_if_small(areas), "snapshot_year").where(
        "cell_row >= start_row AND cell_row < stop_row AND cell_col >= start_col AND cell_col < stop_col"
    )
    area_sizes = areas.selectExpr(
        "request_id", "(stop_row - start_row) * (stop_col - start_col) AS grid_cells"
    )
    return summarise_zones(area_sizes, cells_in_bounds, ["request_id"], "grid_cells")


def _count_centres_before_sql(
    bound: str, comparison_op: str, origin: float, res: float, axis_size: int
) -> str:
    """Return SQL for how many of the `axis_size` cell centres, starting from `origin`, lie before a bound.

    Only the cell containing the bound is ambiguous, so its centre is compared directly.
    """
    cell_index = f"least(greatest(floor(({bound} - ({origin!r}D)) / {res!r}D), 0), {axis_size - 1})"
    return f"{cell_index} + IF({origin!r}D + ({cell_index} + 0.5D) * {res!r}D {comparison_op} {bound}, 1, 0)"


def _tile_no_sql(row: str, col: str) -> str:
    return f"({row} div tile_side) * ((width - 1) div tile_side + 1) + {col} div tile_side + 1"
