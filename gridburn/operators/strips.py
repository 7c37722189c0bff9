"""Sets of cells packed into bitmasks.

A strip is 64 consecutive cells of one grid row. A record (`cell_row`, `strip`, `mask`) represents
the cells at column `strip * 64 + bit` for each set bit. Strips are merged with `bit_or`, which
aggregates map-side no matter how many features overlap. For filled areas, strips shuffle 1/64 as
many rows as individual cells.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridburn.runtime import repartition_by_range

STRIP_KEY = ("cell_row", "strip")


def strip_range_sql(first_col: str, last_col: str) -> str:
    """Return SQL for the strips that a range of grid columns overlaps, or null if the range is empty."""
    return f"IF({first_col} <= {last_col}, sequence(shiftright({first_col}, 6), shiftright({last_col}, 6)), NULL)"


def run_mask_sql(first_col: str, last_col: str) -> str:
    """Return SQL for the bitmask of a column range within `strip`. The range must overlap the strip."""
    return (
        f"(shiftleft(-1L, int(greatest({first_col} - strip * 64, 0)))"
        f" & shiftrightunsigned(-1L, int(greatest(strip * 64 + 63 - ({last_col}), 0))))"
    )


def cells_to_strips(cells: DataFrame) -> DataFrame:
    """Replace `cell_col` with a `strip` and a single-bit `mask`."""
    packed = cells.selectExpr(
        "*", "cell_col >> 6 AS strip", "shiftleft(1L, int(cell_col & 63)) AS mask"
    )
    return packed.drop("cell_col")


def merge_strips(strips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge masks with bitwise OR into one row per key and strip."""
    return strips.groupBy(*keys, *STRIP_KEY).agg(F.expr("bit_or(mask) AS mask"))


def explode_strips(strips: DataFrame) -> DataFrame:
    """Explode each `mask` into one row per set bit, adding `bit` and `cell_col`."""
    set_bits = strips.selectExpr("*", "explode(sequence(0, 63)) AS bit").where(
        "getbit(mask, bit) = 1"
    )
    return set_bits.selectExpr("*", "strip * 64 + bit AS cell_col")


def repartition_by_cell_count(strips: DataFrame, *columns: str) -> DataFrame:
    """Range-partition strips by `columns` so that partitions hold roughly equal numbers of cells.

    Range partitioning balances row counts, so dense strips are first split into pieces of a few
    cells. Otherwise one large polygon could skew a single task to 64 times its share of the cells.
    """
    piece_count_sql = "(bit_count(mask) div 4 + 1)"
    piece_mask_sql = run_mask_sql(
        f"strip * 64 + 64 * piece div {piece_count_sql}",
        f"strip * 64 + 64 * (piece + 1) div {piece_count_sql} - 1",
    )
    pieces = strips.selectExpr(
        "*", f"explode(sequence(0, {piece_count_sql} - 1)) AS piece"
    )
    return repartition_by_range(
        pieces.selectExpr("* EXCEPT (mask, piece)", f"mask & {piece_mask_sql} AS mask"),
        *columns,
    )


def colocate_strips(
    strips: DataFrame, keys: Sequence[str], by_region: bool = False
) -> DataFrame:
    """Colocate all rows of each key and strip in one partition, so that later steps need not shuffle cells.

    `strips` must already be merged, so that a strip has no more rows than there are layers. With
    `by_region`, each partition is a range of grid columns and so overlaps few tiles.
    """
    return (
        repartition_by_cell_count(strips, *keys, "strip", "cell_row")
        if by_region
        else strips.repartition(*keys, *STRIP_KEY)
    )


def sum_per_cell(
    colocated_strips: DataFrame, keys: Sequence[str], **values: str
) -> DataFrame:
    """Sum each named SQL expression per key and cell, over the strips that contain the cell.

    Cells whose sums are all 0 are dropped. Each aggregation row covers eight adjacent cells, which
    is about four times cheaper for filled areas than one row per cell.
    """
    mask_bytes = colocated_strips.selectExpr(
        "*", "explode(sequence(0, 63, 8)) AS first_bit"
    ).where("(mask >> first_bit) & 255 <> 0")

    def sum_per_bit(name: str, value_sql: str) -> Column:
        sum_exprs = (
            f"sum(IF(getbit(mask, first_bit + {n}) = 1, {value_sql}, 0))"
            for n in range(8)
        )
        return F.expr(f"array({', '.join(sum_exprs)}) AS {name}")

    aggregated = mask_bytes.groupBy(*keys, *STRIP_KEY, "first_bit").agg(
        *(sum_per_bit(*item) for item in values.items())
    )
    cells = aggregated.selectExpr("*", "explode(sequence(0, 7)) AS n").selectExpr(
        *keys,
        "cell_row",
        "strip * 64 + first_bit + n AS cell_col",
        *(f"{name}[n] AS {name}" for name in values),
    )
    return cells.where(" OR ".join(f"{name} <> 0" for name in values))


def keep_max_per_cell(
    strips: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Deduplicate cells per key, keeping each cell's bit only in the row with the largest `value_col`."""
    preceding_rows = (
        Window.partitionBy(*keys, *STRIP_KEY)
        .orderBy(F.desc(value_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_preceding_mask = strips.withColumn(
        "hidden", F.bit_or("mask").over(preceding_rows)
    )
    return with_preceding_mask.selectExpr(
        "* EXCEPT (mask, hidden)", "mask & ~coalesce(hidden, 0L) AS mask"
    )
