"""Neighbourhood (focal) operations on grid cells.

A square window is separable: it is applied along rows first and along columns second, so a cell
is replicated 2 x (2r + 1) times rather than (2r + 1) squared times. Input is partitioned into bounded
chunks of the grid, each with a halo of neighbouring cells, so the replicated rows are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.grid import BLOCK_KEY, BLOCK_SIZE, CELL_KEY, Grid
from gridburn.operators.strips import STRIP_KEY, run_mask_sql, strip_range_sql
from gridburn.runtime import repartition_by_hash

_CHUNK_SIDE = 64


def compute_window_sums(totals: DataFrame, grid: Grid, radius: int) -> DataFrame:
    """Compute the sum and mean of totals within `radius` rows and columns of each cell that has any in range."""
    chunk_key = ["piece_row", "piece_col"]
    chunks = (
        totals.selectExpr("cell_row AS row", "cell_col AS col", "total")
        .selectExpr(
            "*",
            f"explode({_nearby_chunks_sql('row', radius, grid.height)}) AS piece_row",
        )
        .selectExpr(
            "*",
            f"explode({_nearby_chunks_sql('col', radius, grid.width)}) AS piece_col",
        )
    )
    row_sums = (
        repartition_by_hash(chunks, *chunk_key)
        .selectExpr(
            "*",
            f"explode({_nearby_indices_sql('col', 'piece_col', radius, grid.width)}) AS cell_col",
        )
        .groupBy(*chunk_key, "row", "cell_col")
        .agg(
            F.expr("sum(IF(col = cell_col, total, 0)) AS own"),
            F.expr("sum(total) AS row_sum"),
        )
    )
    window_sums = (
        row_sums.selectExpr(
            "*",
            f"explode({_nearby_indices_sql('row', 'piece_row', radius, grid.height)}) AS cell_row",
        )
        .groupBy(*chunk_key, *CELL_KEY)
        .agg(
            F.expr("sum(IF(row = cell_row, own, 0)) AS total"),
            F.expr("sum(row_sum) AS window_sum"),
        )
    )
    top, bottom = _window_bounds_sql("cell_row", radius, grid.height)
    left, right = _window_bounds_sql("cell_col", radius, grid.width)
    return window_sums.drop(*chunk_key).selectExpr(
        "*",
        f"window_sum / (({bottom} - {top} + 1) * ({right} - {left} + 1)) AS window_mean",
    )


def count_cells_by_distance(
    cells: DataFrame, grid: Grid, max_distance: int
) -> DataFrame:
    """Count cells per block at each Chebyshev distance, 0 to `max_distance`, from the nearest input cell.

    Each strip has one bitmask per distance d, marking the cells within d. The count at exactly d
    is the difference of two bit counts, which avoids generating a row per cell.
    """
    distances = range(max_distance + 1)
    sources = cells.selectExpr(
        *CELL_KEY,
        f"explode({strip_range_sql(*_window_bounds_sql('cell_col', max_distance, grid.width))}) AS strip",
    )

    def dilated_mask_sql(distance: int) -> str:
        first, last = _window_bounds_sql("cell_col", distance, grid.width)
        return f"IF({first} >> 6 <= strip AND strip <= {last} >> 6, {run_mask_sql(first, last)}, 0L)"

    row_masks = sources.groupBy(F.expr("cell_row AS row"), "strip").agg(
        *(F.expr(f"bit_or({dilated_mask_sql(d)}) AS within_{d}") for d in distances)
    )
    chunks = row_masks.selectExpr(
        "*",
        f"explode({_nearby_chunks_sql('row', max_distance, grid.height)}) AS piece_row",
    )
    window_masks = (
        repartition_by_hash(chunks, "piece_row", "strip")
        .selectExpr(
            "*",
            f"explode({_nearby_indices_sql('row', 'piece_row', max_distance, grid.height)}) AS cell_row",
        )
        .groupBy("piece_row", *STRIP_KEY)
        .agg(
            *(
                F.expr(
                    f"bit_or(IF(abs(cell_row - row) <= {d}, within_{d}, 0L)) AS within_{d}"
                )
                for d in distances
            )
        )
    )
    block_counts = window_masks.groupBy(
        F.expr(f"cell_row div {BLOCK_SIZE} AS block_row"),
        F.expr(f"strip * 64 div {BLOCK_SIZE} AS block_col"),
    ).agg(*(F.expr(f"sum(bit_count(within_{d})) AS within_{d}") for d in distances))
    ring_counts = ", ".join(
        ["within_0", *(f"within_{d} - within_{d - 1}" for d in distances[1:])]
    )
    return block_counts.selectExpr(
        *BLOCK_KEY, f"posexplode(array({ring_counts})) AS (distance, cell_count)"
    ).where("cell_count > 0")


def _window_bounds_sql(index: str, radius: int, axis_size: int) -> tuple[str, str]:
    """Return SQL for the first and last grid row or column within `radius` of an index."""
    return (
        f"greatest({index} - {radius}, 0)",
        f"least({index} + {radius}, {axis_size - 1})",
    )


def _nearby_chunks_sql(index: str, radius: int, axis_size: int) -> str:
    first, last = _window_bounds_sql(index, radius, axis_size)
    return f"sequence({first} div {_CHUNK_SIDE}, {last} div {_CHUNK_SIDE})"


def _nearby_indices_sql(index: str, chunk: str, radius: int, axis_size: int) -> str:
    """Return SQL for the rows or columns of one chunk that lie within `radius` of an index."""
    first, last = _window_bounds_sql(index, radius, axis_size)
    chunk_start = f"{chunk} * {_CHUNK_SIDE}"
    return f"sequence(greatest({first}, {chunk_start}), least({last}, {chunk_start} + {_CHUNK_SIDE - 1}))"
