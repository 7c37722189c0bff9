"""Connected-component labelling of scored or empty cells into patches.

The grid is partitioned into bands of rows. Within a band, cells are run-length encoded and labelled
with NumPy; empty cells are the complement of the scored runs, so they cost no more to process. Each
band also includes the first row of the next one, and components that share a run in such a seam row
are merged by a distributed connected-components search.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.grid import CELL_KEY, Grid
from gridburn.operators.components import connected_components, label_components
from gridburn.runtime import materialize, repartition_by_hash

# Approximate number of cells per band. Bounds task memory regardless of the data.
BAND_CELLS = 1 << 23

_COMPONENT_SCHEMA = (
    "anchor bigint, cell_count bigint, value_sum bigint, max_total bigint, "
    "last_row bigint, first_col bigint, last_col bigint, seams array<bigint>"
)


class _Runs(NamedTuple):
    """Runs of cells in row-major order, with the sum and maximum of the totals in each."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    value_sum: np.ndarray
    max_total: np.ndarray


def find_scored_patches(
    totals: DataFrame, grid: Grid, keys: Sequence[str], band_cells: int = BAND_CELLS
) -> DataFrame:
    """Return one row per key and 8-connected component of scored cells."""
    return _find_patches(totals, grid, keys, band_cells, of_empty_cells=False)


def find_enclosed_patches(
    cells: DataFrame, grid: Grid, band_cells: int = BAND_CELLS
) -> DataFrame:
    """Return one row per 4-connected component of empty cells that does not touch the grid's border."""
    scored_cells = cells.select(*CELL_KEY).distinct().selectExpr("*", "0L AS total")
    patches = _find_patches(
        scored_cells, grid, [], band_cells, of_empty_cells=True
    ).drop("value_sum", "max_total")
    return patches.where(
        f"anchor_row > 0 AND last_row < {grid.height - 1} AND first_col > 0 AND last_col < {grid.width - 1}"
    )


def _find_patches(
    totals: DataFrame,
    grid: Grid,
    keys: Sequence[str],
    band_cells: int,
    of_empty_cells: bool,
) -> DataFrame:
    width, height = grid.width, grid.height
    band_rows = max(band_cells // width, 1)

    def label_band(group_key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
        band_start = group_key[-1].as_py() * band_rows
        runs = _run_length_encode(cells)
        if of_empty_cells:
            runs = _complement_runs(
                runs,
                np.arange(band_start, min(band_start + band_rows + 1, height)),
                width,
            )
        components = _summarise_components(
            runs,
            _label_runs(runs, width, corners=not of_empty_cells),
            band_start,
            band_start + band_rows,
            width,
        )
        component_count = len(components["anchor"])
        return pa.table(
            {
                name: pa.repeat(value, component_count)
                for name, value in zip(keys, group_key)
            }
            | components
        )

    key_fields = [f"{key} {totals.schema[key].dataType.simpleString()}" for key in keys]
    bands = (
        f"sequence(greatest(cell_row - 1, 0) div {band_rows}, cell_row div {band_rows})"
    )
    banded_cells = totals.selectExpr(
        *keys, *CELL_KEY, "total", f"explode({bands}) AS band"
    )
    band_components = materialize(
        repartition_by_hash(banded_cells, *keys, "band")
        .groupBy(*keys, "band")
        .applyInArrow(label_band, ", ".join([*key_fields, _COMPONENT_SCHEMA]))
        .withColumn("node", F.monotonically_increasing_id())
    )
    seam_edges = (
        band_components.selectExpr(*keys, "node", "explode(seams) AS seam")
        .groupBy(*keys, "seam")
        .agg(F.expr("min(node) AS a"), F.expr("max(node) AS b"))
    )
    merged = band_components.join(connected_components(seam_edges), "node", "left")
    return (
        merged.groupBy(*keys, F.expr("coalesce(component, node) AS patch"))
        .agg(
            F.expr(f"min(anchor) div {width} AS anchor_row"),
            F.expr(f"min(anchor) % {width} AS anchor_col"),
            F.expr("sum(cell_count) AS cell_count"),
            F.expr("sum(value_sum) AS value_sum"),
            F.expr("max(max_total) AS max_total"),
            F.expr("max(last_row) AS last_row"),
            F.expr("min(first_col) AS first_col"),
            F.expr("max(last_col) AS last_col"),
        )
        .drop("patch")
    )


def _run_length_encode(cells: pa.Table) -> _Runs:
    row, col, total = (cells[name].to_numpy() for name in (*CELL_KEY, "total"))
    order = np.lexsort((col, row))
    row = row[order]
    col = col[order]
    total = total[order]
    starts = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(col) != 1)))
    ends = np.append(starts[1:], len(row)) - 1
    sums = np.add.reduceat(total, starts)
    maxima = np.maximum.reduceat(total, starts)
    return _Runs(row[starts], col[starts], col[ends], sums, maxima)


def _complement_runs(runs: _Runs, rows: np.ndarray, width: int) -> _Runs:
    """Return the runs of cells in the given rows that `runs` does not cover."""
    start = np.sort(np.concatenate([rows * width, runs.row * width + runs.last + 1]))
    stop = np.sort(np.concatenate([runs.row * width + runs.first, (rows + 1) * width]))
    start, stop = start[start < stop], stop[start < stop]
    return _Runs(
        start // width,
        start % width,
        (stop - 1) % width,
        np.zeros_like(start),
        np.zeros_like(start),
    )


def _label_runs(runs: _Runs, width: int, corners: bool) -> np.ndarray:
    """Label each run with the index of its component's first run. A run's neighbours in the next row are consecutive."""
    stride = width + 2
    first = runs.row * stride + runs.first
    last = runs.row * stride + runs.last
    neighbour_start = np.searchsorted(last, first + stride - corners, "left")
    neighbour_count = (
        np.searchsorted(first, last + stride + corners, "right") - neighbour_start
    )
    upper_runs = np.repeat(np.arange(len(first)), neighbour_count)
    lower_runs = np.arange(len(upper_runs)) + np.repeat(
        neighbour_start - (np.cumsum(neighbour_count) - neighbour_count),
        neighbour_count,
    )
    return label_components(len(first), upper_runs, lower_runs)


def _summarise_components(
    runs: _Runs, labels: np.ndarray, band_start: int, next_band_start: int, width: int
) -> dict:
    """Aggregate labelled runs per component. Cells in row `next_band_start` are counted by the next band."""
    order = np.argsort(labels, kind="stable")
    row, first, last, value_sum, max_total = (column[order] for column in runs)
    starts = np.flatnonzero(np.diff(labels[order], prepend=-1))
    is_in_band = row < next_band_start
    is_seam = (row == band_start) | ~is_in_band
    cell_index = row * width + first
    seam_offsets = np.append(
        0, np.cumsum(np.add.reduceat(is_seam.astype(np.int64), starts))
    )
    return {
        "anchor": cell_index[starts],
        "cell_count": np.add.reduceat((last - first + 1) * is_in_band, starts),
        "value_sum": np.add.reduceat(value_sum * is_in_band, starts),
        "max_total": np.maximum.reduceat(max_total, starts),
        "last_row": np.maximum.reduceat(row, starts),
        "first_col": np.minimum.reduceat(first, starts),
        "last_col": np.maximum.reduceat(last, starts),
        "seams": pa.ListArray.from_arrays(
            seam_offsets.astype(np.int32), cell_index[is_seam]
        ),
    }
