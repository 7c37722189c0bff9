"""All-touched rasterization of points, lines and polygons, in built-in expressions only.

Everything is reduced to segments, a point being one of length zero. A segment gives one run of
columns in each row it passes, and runs are cut into strips, which unite before the shuffle. The
edges of a polygon also note where they cross into each row. Those crossings are shuffled by row and
paired there, so the inside of even one polygon is filled by many tasks, and its edges need never
meet in one. Nothing outside the grid is generated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridburn.functions.geometry import (
    POINT,
    POLYGON,
    bounding_box,
    filter_parts_by_dim,
)
from gridburn.grid import CELL_KEY, Grid
from gridburn.operators.strips import (
    STRIP_KEY,
    run_mask_sql,
    explode_strips,
    strip_range_sql,
    merge_strips,
)
from gridburn.runtime import repartition_by_hash

# The columns that tell each row where to draw: its grid, and the part of it to keep.
FRAME_COLUMNS = (
    "west",
    "north",
    "res",
    "first_row",
    "last_row",
    "first_col",
    "last_col",
)

# A polygon may come as several rows. They share an `outline_of`, and differ in `way_id`.
OUTLINE_COLUMNS = ("outline_of", "way_id")


def on_grid(shapes: DataFrame, grid: Grid) -> DataFrame:
    """Give all rows the frame of one whole grid."""
    return shapes.selectExpr(
        "*",
        f"{grid.west!r}D AS west",
        f"{grid.north!r}D AS north",
        f"{grid.res!r}D AS res",
        "0L AS first_row",
        f"{grid.height - 1}L AS last_row",
        "0L AS first_col",
        f"{grid.width - 1}L AS last_col",
    )


def on_tiles(shapes: DataFrame, grid: Grid) -> DataFrame:
    """One row per shape and tile that its bounding box reaches, framed by that tile.

    Adds `tile_no`, and `box_cells`, the number of cells that box and tile share.
    """
    side = grid.tile_side
    boxes = on_grid(shapes, grid).withColumns(bounding_box("flatten(parts.paths)"))
    boxes = boxes.selectExpr(
        "*",
        f"greatest({_y_to_row_sql(_lat_to_y_sql('ymax'))}, first_row) AS top",
        f"least({_y_to_row_sql(_lat_to_y_sql('ymin'))}, last_row) AS bottom",
        f"greatest({_x_to_col_sql(_lon_to_x_sql('xmin'))}, first_col) AS left",
        f"least({_x_to_col_sql(_lon_to_x_sql('xmax'))}, last_col) AS right",
    )
    tile_rows = f"IF(top <= bottom AND left <= right, sequence(top div {side}, bottom div {side}), NULL)"
    return (
        boxes.selectExpr("*", f"explode({tile_rows}) AS tile_row")
        .selectExpr(
            "*", f"explode(sequence(left div {side}, right div {side})) AS tile_col"
        )
        .selectExpr(
            "*", f"int(tile_row * {grid.tiles_across} + tile_col + 1) AS tile_no"
        )
        .withColumns(grid.tile_extent())
        .selectExpr(
            *shapes.columns,
            *FRAME_COLUMNS,
            "tile_no",
            """(least(bottom, last_row) - greatest(top, first_row) + 1)
               * (least(right, last_col) - greatest(left, first_col) + 1) AS box_cells""",
        )
    )


def find_touched_tiles(shapes: DataFrame, grid: Grid, keys: Sequence[str]) -> DataFrame:
    """The `tile_no` of every tile with a cell that a stored shape touches. The keys identify a shape.

    Nearly all shapes lie within one tile. Only the others are traced, since they may miss tiles of their box.
    """
    side = grid.tile_side
    framed = on_grid(shapes, grid)
    boxed = framed.withColumns(bounding_box("flatten(parts.paths)")).selectExpr(
        *framed.columns,
        f"{_y_to_row_sql(_lat_to_y_sql('ymax'))} AS cell_row",
        f"{_x_to_col_sql(_lon_to_x_sql('xmin'))} AS cell_col",
        f"{_y_to_row_sql(_lat_to_y_sql('ymin'))} AS bottom",
        f"{_x_to_col_sql(_lon_to_x_sql('xmax'))} AS right",
    )
    is_in_one = F.expr(
        f"""cell_row >= 0 AND bottom <= last_row AND cell_row div {side} = bottom div {side}
            AND cell_col >= 0 AND right <= last_col AND cell_col div {side} = right div {side}"""
    )
    tile_starts = f"sequence(strip * 64 div {side} * {side}, strip * 64 + 63, {side})"
    traced = (
        _compute_touched_strips(boxed.where(~is_in_one), keys)
        .selectExpr("*", f"explode({tile_starts}) AS cell_col")
        .where(f"(mask & {run_mask_sql('cell_col', f'cell_col + {side - 1}')}) <> 0")
    )
    tile = [*keys, grid.tile_of_cell().cast("int").alias("tile_no")]
    return boxed.where(is_in_one).select(tile).union(traced.select(tile).distinct())


def burn(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The strips of cells that the `parts` of framed shapes touch, united per key."""
    return merge_strips(_compute_touched_strips(shapes, keys), keys)


def burn_with_boundary(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The touched cells per key, with `on_boundary` false for those wholly inside a polygon."""
    strips = (
        _compute_touched_strips(shapes, keys)
        .groupBy(*keys, *STRIP_KEY)
        .agg(
            F.expr("bit_or(mask) AS mask"),
            F.expr("bit_or(IF(is_inside, 0L, mask)) AS boundary"),
        )
    )
    return explode_strips(strips).selectExpr(
        *keys, *CELL_KEY, "getbit(boundary, bit) = 1 AS on_boundary"
    )


def count_points(shapes: DataFrame, grid: Grid, keys: Sequence[str]) -> DataFrame:
    """The `point_count` per key and cell. Vertices of lines and polygons are not points."""
    points = shapes.select(*keys, filter_parts_by_dim("parts", POINT).alias("parts"))
    paths = points.selectExpr(*keys, "inline(flatten(parts.paths))")
    positions = paths.selectExpr(*keys, "inline(arrays_zip(lons, lats)) AS (lon, lat)")
    cells = positions.withColumns(grid.cell_at()).where(grid.holds_cell())
    return cells.groupBy(*keys, *CELL_KEY).agg(F.expr("int(count(*)) AS point_count"))


def _compute_touched_strips(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The strips under all segments, and those between a polygon's crossings, marked `is_inside`.

    A closed outline crosses into a row an even number of times. Its inside lies between the first
    and second crossing, the third and fourth, and so on.
    """
    carried = [*keys, *FRAME_COLUMNS, "polygon"]
    runs = _compute_scanline_runs(
        _explode_segments(_explode_paths(shapes, [*keys, *FRAME_COLUMNS]), carried),
        [*carried, "edge"],
    )
    along_row = Window.partitionBy(*keys, "cell_row").orderBy(
        F.asc_nulls_last("polygon"), "crossing"
    )
    inside_until = F.when(
        F.row_number().over(along_row) % 2 == 1, F.lead("crossing").over(along_row) - 1
    )
    paired = repartition_by_hash(
        _compute_strips_and_crossings(runs, keys), *keys, "cell_row"
    ).withColumn("inside_until", inside_until)
    strips = f"explode(IF(polygon IS NULL, array(strip), {strip_range_sql('crossing', 'inside_until')})) AS strip"
    return paired.selectExpr("* EXCEPT (strip)", strips).selectExpr(
        *keys,
        "polygon IS NOT NULL AS is_inside",
        *STRIP_KEY,
        f"IF(polygon IS NULL, mask, {run_mask_sql('crossing', 'inside_until')}) AS mask",
    )


def _compute_strips_and_crossings(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per touched strip, and one with a null strip per crossing. Copies of a polygon count once."""
    strips = strip_range_sql("run_first", "run_last")
    marks = runs.selectExpr(
        "*",
        f"explode(IF(crossing IS NULL, {strips}, array_append(coalesce({strips}, array()), NULL))) AS strip",
    )
    of_crossing = (
        F.expr(f"IF(strip IS NULL, {name}, NULL) AS {name}")
        for name in ("polygon", "edge", "crossing")
    )
    mask = F.expr(f"bit_or({run_mask_sql('run_first', 'run_last')}) AS mask")
    return marks.groupBy(*keys, *STRIP_KEY, *of_crossing).agg(mask).drop("edge")


def _explode_paths(shapes: DataFrame, carried: Sequence[str]) -> DataFrame:
    """One row of `lons` and `lats` per `path`, with a hash of its `polygon` if that must be filled.

    Only a polygon three cells tall and wide can have a cell that its rings miss, so the great
    majority need no filling.
    """
    if OUTLINE_COLUMNS[0] not in shapes.columns:
        shapes = shapes.selectExpr(
            "*", *(f"bigint(NULL) AS {name}" for name in OUTLINE_COLUMNS)
        )
    parts = shapes.selectExpr(*carried, *OUTLINE_COLUMNS, "inline(parts)")
    is_tall = f"{_y_to_row_sql(_lat_to_y_sql('ymax'))} + 1 < {_y_to_row_sql(_lat_to_y_sql('ymin'))}"
    is_wide = f"{_x_to_col_sql(_lon_to_x_sql('xmin'))} + 1 < {_x_to_col_sql(_lon_to_x_sql('xmax'))}"
    polygon = f"""CASE WHEN dim <> {POLYGON} THEN NULL
                       WHEN outline_of IS NOT NULL THEN xxhash64(first_col, outline_of)
                       WHEN {is_tall} AND {is_wide} THEN xxhash64(first_col, paths) END AS polygon"""
    named = parts.withColumns(
        bounding_box(f"IF(dim = {POLYGON}, paths, NULL)")
    ).selectExpr("*", polygon)
    paths = named.selectExpr(
        *carried,
        "dim",
        "polygon",
        "way_id",
        "posexplode(paths) AS (path_no, positions)",
    )
    return paths.selectExpr(
        *carried, "dim", "polygon", "xxhash64(way_id, path_no) AS path", "positions.*"
    )


def _explode_segments(paths: DataFrame, carried: Sequence[str]) -> DataFrame:
    """One row per segment, in cell units, from its north end (x0, y0) to its south end (x1, y1).

    Most segments of a path end in the cell where the one before ended. They add nothing.
    """
    reach = f"IF(dim = {POINT}, 0, 1)"
    segments = paths.selectExpr(
        "*", f"explode(sequence(0, size(lons) - 1 - {reach})) AS i"
    ).selectExpr(
        *carried,
        "xxhash64(path, i) AS edge",
        f"i > 0 AND dim <> {POINT} AS continues",
        f"{_lon_to_x_sql('lons[i]')} AS xa",
        f"{_lat_to_y_sql('lats[i]')} AS ya",
        f"{_lon_to_x_sql(f'lons[i + {reach}]')} AS xb",
        f"{_lat_to_y_sql(f'lats[i + {reach}]')} AS yb",
    )
    return segments.where(
        "NOT (continues AND floor(xa) = floor(xb) AND floor(ya) = floor(yb))"
    ).selectExpr(
        *carried,
        "edge",
        "IF(ya <= yb, xa, xb) AS x0",
        "least(ya, yb) AS y0",
        "IF(ya <= yb, xb, xa) AS x1",
        "greatest(ya, yb) AS y1",
    )


def _compute_scanline_runs(segments: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The columns `run_first` to `run_last` that a segment touches in each `cell_row` it passes.

    An edge of a polygon that comes from the row above also gives the column of its `crossing`.
    """
    top = "greatest(floor(y0), first_row)"
    bottom = "least(floor(y1), last_row)"
    rows = segments.selectExpr(
        "*",
        f"explode(IF({top} <= {bottom}, sequence({top}, {bottom}), NULL)) AS cell_row",
    )
    spans = rows.selectExpr(
        *carried,
        "cell_row",
        "polygon IS NOT NULL AND y0 < cell_row AS crosses",
        "y1 < cell_row + 1 AS ends_here",
        f"IF(y0 >= cell_row, x0, {_interpolate_x_sql('cell_row')}) AS x_in",
        f"IF(y1 < cell_row + 1, x1, {_interpolate_x_sql('(cell_row + 1)')}) AS x_out",
    )
    # The point where a segment leaves a row belongs to the next row. Leaving eastward through a
    # corner therefore stops short of the column that starts there.
    east = "IF(x_out > x_in AND NOT ends_here, ceil(x_out - 1), floor(greatest(x_in, x_out)))"
    return spans.selectExpr(
        *carried,
        "cell_row",
        "greatest(floor(least(x_in, x_out)), first_col) AS run_first",
        f"least({east}, last_col) AS run_last",
        f"IF(crosses, {_clamp_sql('floor(x_in)', 'first_col', 'last_col + 1')}, NULL) AS crossing",
    )


def _interpolate_x_sql(y: str) -> str:
    """SQL for x at a given y on a segment, measured from the nearer end to keep precision."""
    slope = "(x1 - x0) / (y1 - y0)"
    return f"IF(abs({y} - y0) <= abs({y} - y1), x0 + ({y} - y0) * {slope}, x1 + ({y} - y1) * {slope})"


def _lon_to_x_sql(lon: str) -> str:
    return _clamp_sql(f"({lon} - west) / res", "-1e300D", "1e300D")


def _lat_to_y_sql(lat: str) -> str:
    return _clamp_sql(f"(north - {lat}) / res", "-1e300D", "1e300D")


def _y_to_row_sql(y: str) -> str:
    """The row at y, where everything beyond the frame counts as the row next to it."""
    return _clamp_sql(f"floor({y})", "first_row - 1", "last_row + 1")


def _x_to_col_sql(x: str) -> str:
    return _clamp_sql(f"floor({x})", "first_col - 1", "last_col + 1")


def _clamp_sql(value: str, low: str, high: str) -> str:
    return f"least(greatest({value}, {low}), {high})"
