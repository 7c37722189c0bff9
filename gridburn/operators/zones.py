"""Raster point lookups, zonal statistics and spatial joins between zones and features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridburn.grid import CELL_KEY, Grid
from gridburn.operators import boxes
from gridburn.operators.joins import salted_join, bloom_prefilter
from gridburn.operators.layers import YEAR_KEY, sum_layers, sum_strips
from gridburn.operators.rasterize import burn, on_grid
from gridburn.operators.strips import STRIP_KEY, cells_to_strips
from gridburn.runtime import materialize
from gridburn.settings import disable_auto_broadcast

# A patch is a square of cells one strip wide. Its window is the 2x2 group of patches extending south and east.
_PATCH_KEY = ("patch_row", "patch_col")
_UNROLLED_STRIPS = 6


def compute_zonal_stats(
    zones: DataFrame, strips: DataFrame, grid: Grid, zone_id: str
) -> DataFrame:
    """Aggregate the totals of rasterized layers over the cells that each decoded zone touches in its year.

    Zones stay packed as strips, so the cost scales with their scored cells rather than their area.
    Layers are only summed in strips that overlap a zone.
    """
    zone_keys = [zone_id, *YEAR_KEY]
    join_keys = [*YEAR_KEY, *STRIP_KEY]
    zone_strips = materialize(
        burn(on_grid(zones, grid), zone_keys).withColumnRenamed("mask", "zone_mask")
    )
    zone_sizes = zone_strips.groupBy(zone_keys).agg(
        F.expr("sum(bit_count(zone_mask)) AS zone_cells")
    )
    totals = sum_strips(
        strips.join(zone_strips.select(join_keys).distinct(), join_keys, "left_semi")
    )
    joined = salted_join(
        zone_strips, cells_to_strips(totals), join_keys, spread_by=[zone_id]
    )
    return summarise_zones(
        zone_sizes, joined.where("(zone_mask & mask) <> 0"), zone_keys, "zone_cells"
    )


def join_features_to_zones(
    zones: DataFrame,
    features: DataFrame,
    grid: Grid,
    keys: Sequence[str] = YEAR_KEY,
    condition: Column | str = "true",
    details: DataFrame | None = None,
) -> DataFrame:
    """Join zones (`zone_id`) to features (`line_no`) on `keys`, bounding box intersection and `condition`.

    Both inputs are stored tables of any size, with decoded `parts` and a bounding `box`. In the result,
    `box_inside` is true if the feature's box is within the zone's, and `shared_cells` counts the cells
    that both touch. If `details` is given, its other columns are joined on by feature.

    Where zones overlap, pairs far outnumber shapes. Features that fit in a patch window therefore
    enter the join with their cells packed into arrays, as do each zone's cells in that window, so these
    pairs are never shuffled or materialized. Only larger features are joined to zones strip by strip.
    Shapes with no nearby match are not rasterized, and large ones are clipped to the extent of their matches.
    """
    zone_keys = [*keys, "zone_id"]
    feature_keys = [*keys, "line_no"]

    def join_details(df: DataFrame) -> DataFrame:
        return df if details is None else df.join(details, feature_keys)

    with_patch = features.select(*feature_keys, "parts", "box").withColumns(
        _patch_for_box("box", grid)
    )
    small_features = with_patch.where("patch_row IS NOT NULL")
    large_features = with_patch.where("patch_row IS NULL")
    patch_boxes = small_features.groupBy(*keys, *_PATCH_KEY).agg(
        boxes.box_around("box").alias("box")
    )
    candidate_boxes = materialize(
        patch_boxes.unionByName(large_features.drop("parts"), allowMissingColumns=True)
    )
    zone_boxes = zones.selectExpr(*zone_keys, "box AS zone_box")
    box_matches = materialize(
        boxes.join_meeting(zone_boxes, "zone_box", candidate_boxes, "box", keys)
    )
    box_matches = box_matches.where("patch_row IS NOT NULL").union(
        box_matches.where("patch_row IS NULL").where(condition)
    )
    zone_strips = _rasterize_near_matches(zones, zone_keys, box_matches, "box", grid)

    zone_windows = box_matches.where("patch_row IS NOT NULL").select(
        *zone_keys, *_PATCH_KEY, "zone_box"
    )
    small_candidates = bloom_prefilter(
        small_features, zone_windows, [*keys, "patch_row"], "patch_col"
    )
    feature_masks = _packed(
        burn(on_grid(small_candidates, grid), feature_keys),
        feature_keys,
        "places",
        "masks",
    )
    small_pairs = _join_within_windows(
        materialize(_with_zone_masks(zone_windows, zone_strips, zone_keys)),
        materialize(
            join_details(small_candidates.drop("parts")).join(
                feature_masks, feature_keys, "left"
            )
        ),
        keys,
    )

    large_matches = box_matches.where("patch_row IS NULL").drop(*_PATCH_KEY)
    shared_counts = _count_shared_cells(
        _rasterize_near_matches(
            large_features, feature_keys, large_matches, "zone_box", grid
        ),
        zone_strips,
        keys,
    )
    large_pairs = join_details(large_matches).join(
        shared_counts, ["zone_id", "line_no"], "left"
    )
    return (
        small_pairs.where(condition)
        .unionByName(large_pairs)
        .select(
            "zone_id",
            "line_no",
            *keys,
            boxes.lies_within("box", "zone_box").alias("box_inside"),
            F.expr("coalesce(shared_cells, 0) AS shared_cells"),
            *([] if details is None else details.drop(*feature_keys).columns),
        )
    )


def _patch_for_box(box_col: str, grid: Grid) -> dict[str, Column]:
    """Return the patch containing a box's north-west corner, or nulls if the box exceeds that patch's window."""
    top, bottom, left, right = (
        F.shiftright(edge, 6) for edge in _frame_for_box(box_col, grid).values()
    )
    fits_window = (bottom <= top + 1) & (right <= left + 1)
    return {
        "patch_row": F.when(fits_window, top),
        "patch_col": F.when(fits_window, left),
    }


def _packed(
    strips: DataFrame, group_keys: Sequence[str], positions: str, masks: str
) -> DataFrame:
    """Collect each group's strips into position and mask arrays. A group must fit in one window (256 strips)."""
    strip_list = F.expr(
        "collect_list(struct(smallint((cell_row & 127) * 2 + (strip & 1)) AS place, mask)) AS strips"
    )
    return (
        strips.groupBy(*group_keys)
        .agg(strip_list)
        .selectExpr(
            *group_keys, f"strips.place AS {positions}", f"strips.mask AS {masks}"
        )
    )


def _with_zone_masks(
    zone_windows: DataFrame, zone_strips: DataFrame, zone_keys: Sequence[str]
) -> DataFrame:
    """Add `zone_places` and `zone_masks` to each zone and patch, holding the zone's strips in the patch's window."""
    with_patch_row = zone_strips.selectExpr(
        "*", "explode(array(cell_row div 64 - 1, cell_row div 64)) AS patch_row"
    )
    with_patch = with_patch_row.selectExpr(
        "*", "explode(array(strip - 1, strip)) AS patch_col"
    )
    candidates = bloom_prefilter(
        with_patch, zone_windows, [*zone_keys, "patch_row"], "patch_col"
    )
    join_keys = [*zone_keys, *_PATCH_KEY]
    return zone_windows.join(
        _packed(candidates, join_keys, "zone_places", "zone_masks").hint("merge"),
        join_keys,
        "left",
    )


def _join_within_windows(
    zones: DataFrame, features: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join packed zones to packed features and compute `shared_cells` for each pair."""

    def shared_cells_sql(index: int | str) -> str:
        zone_mask_sql = (
            f"get(zone_masks, int(array_position(zone_places, places[{index}])) - 1)"
        )
        return f"coalesce(bit_count(masks[{index}] & {zone_mask_sql}), 0)"

    # Masks compress so well that their on-disk size is not a reliable estimate of broadcast memory.
    with disable_auto_broadcast(zones.sparkSession):
        pairs = boxes.join_meeting(
            zones, "zone_box", features, "box", [*keys, *_PATCH_KEY]
        )
    # Most features have few strips. Unroll their sum, since `aggregate` would prevent whole-stage codegen with the join.
    unrolled_sum_sql = " + ".join(
        f"IF(size(masks) > {index}, {shared_cells_sql(index)}, 0)"
        for index in range(_UNROLLED_STRIPS)
    )
    loop_sum_sql = f"aggregate(sequence(0, size(masks) - 1), 0, (cells, i) -> cells + {shared_cells_sql('i')})"
    exceeds_unroll_limit = F.expr(f"(size(masks) > {_UNROLLED_STRIPS}) IS TRUE")
    unrolled_pairs = pairs.where(~exceeds_unroll_limit).selectExpr(
        "*", f"bigint({unrolled_sum_sql}) AS shared_cells"
    )
    loop_pairs = pairs.where(exceeds_unroll_limit).selectExpr(
        "*", f"bigint({loop_sum_sql}) AS shared_cells"
    )
    return unrolled_pairs.union(loop_pairs).drop(
        *_PATCH_KEY, "places", "masks", "zone_places", "zone_masks"
    )


def _count_shared_cells(
    feature_strips: DataFrame, zone_strips: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count `shared_cells` per `zone_id` and `line_no`, omitting pairs with no overlap."""
    zone_masks = zone_strips.withColumnRenamed("mask", "zone_mask")
    return (
        salted_join(
            feature_strips, zone_masks, [*keys, *STRIP_KEY], spread_by=["line_no"]
        )
        .where("(mask & zone_mask) <> 0")
        .groupBy("zone_id", "line_no")
        .agg(F.expr("sum(bit_count(mask & zone_mask)) AS shared_cells"))
    )


def _rasterize_near_matches(
    shapes: DataFrame,
    shape_keys: Sequence[str],
    matches: DataFrame,
    match_box_col: str,
    grid: Grid,
) -> DataFrame:
    """Rasterize each shape into strips, clipped to the bounding box of its matches."""
    match_extents = matches.groupBy(*shape_keys).agg(
        boxes.box_around(match_box_col).alias("reach")
    )
    grid_shapes = on_grid(
        shapes.select(*shape_keys, "parts").join(match_extents, list(shape_keys)), grid
    )
    return materialize(
        burn(grid_shapes.withColumns(_frame_for_box("reach", grid)), shape_keys)
    )


def _frame_for_box(box_col: str, grid: Grid) -> dict[str, Column]:
    """Return a box's row and column bounds on the grid, padded by one cell to allow for rounding."""

    def to_cell_index(degrees_sql: str, margin: int, axis_size: int) -> Column:
        return F.expr(
            f"floor(least(greatest(({degrees_sql}) / {grid.res!r}D + {margin}, 0), {axis_size - 1}))"
        )

    return {
        "first_row": to_cell_index(
            f"{grid.north!r}D - {box_col}.ymax", -1, grid.height
        ),
        "last_row": to_cell_index(f"{grid.north!r}D - {box_col}.ymin", 1, grid.height),
        "first_col": to_cell_index(f"{box_col}.xmin - {grid.west!r}D", -1, grid.width),
        "last_col": to_cell_index(f"{box_col}.xmax - {grid.west!r}D", 1, grid.width),
    }


def summarise_zones(
    zone_sizes: DataFrame,
    zone_totals: DataFrame,
    zone_keys: Sequence[str],
    size_col: str,
) -> DataFrame:
    """Add the count, sum, maximum and mean of the cell totals in each zone, with zeros if none are scored."""
    stats = zone_totals.groupBy(*zone_keys).agg(
        F.expr("count(*) AS scored_cells"),
        F.expr("sum(total) AS value_sum"),
        F.expr("max(total) AS max_total"),
    )
    zone_stats = zone_sizes.join(stats, list(zone_keys), "left").fillna(
        0, ["scored_cells", "value_sum", "max_total"]
    )
    return zone_stats.selectExpr(
        "*", f"try_divide(value_sum, {size_col}) AS mean_total"
    )


def score_at_points(
    points: DataFrame, layers: DataFrame, grid: Grid, point_id: str
) -> DataFrame:
    """Look up the `total` and sorted `layer_tags` at each point within the grid. `layers` must hold a single year."""
    point_cells = (
        points.withColumns(grid.cell_at())
        .where(grid.holds_cell())
        .select(point_id, *CELL_KEY)
    )
    scores = sum_layers(
        layers, [], F.expr("sort_array(collect_list(tag)) AS layer_tags")
    )
    return salted_join(
        point_cells, scores, CELL_KEY, spread_by=[point_id], how="left"
    ).selectExpr(
        point_id,
        *CELL_KEY,
        "coalesce(total, 0) AS total",
        "coalesce(layer_tags, array()) AS layer_tags",
    )
