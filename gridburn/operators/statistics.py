"""Summary statistics for layers and cell totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.functions import tags
from gridburn.grid import (
    BLOCK_KEY,
    BLOCK_SIZE,
    CELL_KEY,
    METRES_PER_DEGREE,
    Grid,
    cell_block_columns,
)
from gridburn.operators.joins import broadcast_if_small
from gridburn.operators.layers import BYTE_MAX, LAYER_KEY, YEAR_KEY, sum_layers

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14

_STRATUM_SQL = f"""CASE WHEN total < 10 THEN 'low' WHEN total < 30 THEN 'medium'
                    WHEN total <= {BYTE_MAX} THEN 'high' ELSE 'overflow' END"""


def key_subtotals(layers: DataFrame) -> DataFrame:
    """Sum the layers of each tag key into one raster per key."""
    with_tag_key = layers.withColumn("tag_key", tags.tag_key("tag"))
    return sum_layers(with_tag_key, [*YEAR_KEY, "tag_key"]).withColumnRenamed(
        "total", "subtotal"
    )


def reweight(layers: DataFrame, weights: DataFrame) -> DataFrame:
    """Compare each cell's current total with the total recomputed from each tag's `draft_weight`."""
    with_draft_weights = layers.join(
        broadcast_if_small(weights.select("tag", "draft_weight")), "tag", "left"
    )
    totals = sum_layers(
        with_draft_weights,
        YEAR_KEY,
        F.expr("sum(coalesce(draft_weight, 0)) AS draft_total"),
    )
    return totals.drop("layer_count").selectExpr("*", "draft_total - total AS delta")


def dominant_layer(layers: DataFrame) -> DataFrame:
    """Return the tag with the highest value in each cell and its share of the total."""
    cells = sum_layers(
        layers, YEAR_KEY, F.expr("min(struct(-layer_value AS negated, tag)) AS best")
    )
    return cells.selectExpr(
        *YEAR_KEY,
        *CELL_KEY,
        "best.tag",
        "-best.negated AS layer_value",
        "-best.negated / total AS share",
    )


def layer_coverage(layers: DataFrame, grid: Grid) -> DataFrame:
    """Compute each layer's cell count, ground area and share of the index."""
    latitude_sql = f"{grid.north!r}D - (cell_row + 0.5D) * {grid.res!r}D"
    equator_cell_km2 = (grid.res * METRES_PER_DEGREE / 1000) ** 2
    with_depth = layers.selectExpr(
        "*", "count(*) OVER (PARTITION BY snapshot_year, cell_row, cell_col) AS depth"
    )
    coverage = with_depth.groupBy(*LAYER_KEY).agg(
        F.expr("count(*) AS cell_count"),
        F.expr("count_if(depth = 1) AS sole_cells"),
        F.expr(
            f"{equator_cell_km2!r}D * sum(cos(radians({latitude_sql}))) AS area_km2"
        ),
        F.expr("sum(layer_value) AS value_sum"),
    )
    return coverage.selectExpr(
        "*",
        "value_sum / sum(value_sum) OVER (PARTITION BY snapshot_year) AS value_share",
    )


def layer_overlap(cells: DataFrame) -> DataFrame:
    """Compute the shared cell count and Jaccard index for each pair of co-occurring tags.

    Cells are first counted by tag set, so pairs are generated per distinct set rather than per
    cell. Pairing a tag with itself gives that tag's own cell count.
    """
    tag_set_counts = (
        cells.groupBy(*YEAR_KEY, *CELL_KEY)
        .agg(F.expr("sort_array(collect_set(tag)) AS tags"))
        .groupBy(*YEAR_KEY, "tags")
        .count()
    )
    pair_counts = (
        tag_set_counts.selectExpr("*", "posexplode(tags) AS (place, tag_a)")
        .selectExpr("*", "explode(slice(tags, place + 1, size(tags))) AS tag_b")
        .groupBy(*YEAR_KEY, "tag_a", "tag_b")
        .agg(F.expr("sum(count) AS shared_cells"))
    )
    with_tag_counts = pair_counts.selectExpr(
        "*",
        "max(shared_cells) OVER (PARTITION BY snapshot_year, tag_a) AS cells_a",
        "max(shared_cells) OVER (PARTITION BY snapshot_year, tag_b) AS cells_b",
    )
    return with_tag_counts.where("tag_a < tag_b").selectExpr(
        "*", "shared_cells / (cells_a + cells_b - shared_cells) AS jaccard"
    )


def score_histogram(totals: DataFrame, years: DataFrame, grid: Grid) -> DataFrame:
    """Count cells by total over the whole grid, including empty cells, for each of `years`."""
    grid_cells_sql = f"{grid.width * grid.height}L"
    zero_bins = (
        years.select(*YEAR_KEY).distinct().selectExpr("*", "0L AS total", "0L AS count")
    )
    cumulative_counts = (
        totals.groupBy(*YEAR_KEY, "total")
        .count()
        .unionByName(zero_bins)
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY snapshot_year ORDER BY total DESC) AS scored",
        )
    )
    return cumulative_counts.selectExpr(
        *YEAR_KEY,
        "total",
        f"IF(total = 0, {grid_cells_sql} - scored, count) AS cell_count",
        f"IF(total = 0, {grid_cells_sql}, scored) AS cells_at_least",
    ).where("cell_count > 0")


def compute_score_quantiles(
    totals: DataFrame, grid: Grid, percentiles: Sequence[int]
) -> DataFrame:
    """Compute percentiles of scored cells per year and tile, plus a yearly rollup with a null `tile_no`.

    Totals are small integers, so a histogram is both exact and smaller than a quantile sketch.
    """
    with_tile = totals.withColumn(
        "tile_no", F.explode(F.array(grid.tile_of_cell().cast("int"), F.lit(None)))
    )
    cumulative_counts = (
        with_tile.groupBy(*YEAR_KEY, "tile_no", "total")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY snapshot_year, tile_no ORDER BY total) AS at_most",
            "sum(count) OVER (PARTITION BY snapshot_year, tile_no) AS cell_count",
        )
    )
    return (
        cumulative_counts.withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .where(
            "100 * (at_most - count) < percentile * cell_count AND percentile * cell_count <= 100 * at_most"
        )
        .selectExpr(
            *YEAR_KEY, "tile_no", "percentile", "cell_count", "total AS approx_total"
        )
    )


def estimate_layer_cells(cells: DataFrame, grid: Grid) -> DataFrame:
    """Estimate distinct cells per layer, plus a yearly rollup with a null tag. Only HLL sketches are shuffled."""
    sketches = cells.groupBy(*LAYER_KEY).agg(
        F.expr("count(*) AS pixel_rows"),
        F.expr(
            f"hll_sketch_agg(cell_row * {grid.width} + cell_col, {_SKETCH_BITS}) AS sketch"
        ),
    )
    return (
        sketches.withColumn("tag", F.expr("explode(array(tag, NULL))"))
        .groupBy(*LAYER_KEY)
        .agg(
            F.expr("sum(pixel_rows) AS pixel_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_cells"),
        )
    )


def top_blocks(totals: DataFrame, count: int) -> DataFrame:
    """Return the top `count` blocks per year by sum of totals, each with its peak cell."""
    block_size = BLOCK_SIZE
    cells_per_block = BLOCK_SIZE**2
    # Encode the total and position (north-west wins ties) as one integer so this stays a hash aggregation.
    peak_sql = f"total * {cells_per_block} + {cells_per_block - 1} - (cell_row % {block_size} * {block_size} + cell_col % {block_size})"
    blocks = (
        totals.withColumns(cell_block_columns())
        .groupBy(*YEAR_KEY, *BLOCK_KEY)
        .agg(
            F.expr("sum(total) AS value_sum"),
            F.expr("count(*) AS cell_count"),
            F.expr(f"max({peak_sql}) AS peak"),
        )
    )
    offset_sql = f"({cells_per_block - 1} - peak % {cells_per_block})"
    return blocks.selectExpr(
        *YEAR_KEY,
        "row_number() OVER (PARTITION BY snapshot_year ORDER BY value_sum DESC, block_row, block_col) AS place",
        *BLOCK_KEY,
        "value_sum",
        "cell_count",
        f"peak div {cells_per_block} AS peak_total",
        f"block_row * {block_size} + {offset_sql} div {block_size} AS peak_row",
        f"block_col * {block_size} + {offset_sql} % {block_size} AS peak_col",
    ).where(f"place <= {count}")


def stratified_sample(totals: DataFrame, grid: Grid, size: int, seed: int) -> DataFrame:
    """Sample `size` cells per score stratum with equal probability, allocated proportionally across tiles.

    Tile quotas are assigned by systematic sampling and filled with the lowest-hash cells. The sample
    is therefore independent of partitioning, and each task shuffles at most `size` cells per stratum and tile.
    """
    cells = totals.withColumn("tile_no", grid.tile_of_cell()).selectExpr(
        "*", f"{_STRATUM_SQL} AS stratum"
    )
    tile_counts = (
        cells.groupBy("stratum", "tile_no")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY stratum ORDER BY tile_no) AS so_far",
            "sum(count) OVER (PARTITION BY stratum) AS stratum_cells",
        )
    )
    start_sql = f"pmod(xxhash64(stratum, {seed}), stratum_cells)"
    quota_sql = f"(so_far * {size} + {start_sql}) div stratum_cells - ((so_far - count) * {size} + {start_sql}) div stratum_cells"
    order_sql = f"xxhash64(cell_row, cell_col, {seed}), cell_row, cell_col"
    candidates = cells.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY stratum, tile_no ORDER BY {order_sql}) AS turn",
    )
    return (
        candidates.where(f"turn <= {size}")
        .join(tile_counts, ["stratum", "tile_no"])
        .where(f"turn <= {quota_sql}")
        .select(*CELL_KEY, "stratum", "total", "stratum_cells")
    )
