"""Year-over-year change detection.

To avoid a self-join, each row is emitted twice: as the new side of its own year and as the old
side of the next. Each comparison then needs only one scan and one aggregation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridburn.grid import BLOCK_KEY, CELL_KEY, cell_block_columns
from gridburn.operators.layers import LAYER_KEY, YEAR_KEY
from gridburn.operators.strips import (
    STRIP_KEY,
    cells_to_strips,
    colocate_strips,
    sum_per_cell,
)
from gridburn.operators.years import filter_years
from gridburn.runtime import materialize
from gridburn.sources.store import UnitTable


def _align_year_pairs(df: DataFrame, years: list[int]) -> DataFrame:
    """Key each row by the later year of every comparison it belongs to, and add `is_new`."""
    comparison_years = [year for year in years if year - 1 in years]
    exploded = df.selectExpr("*", "explode(array(true, false)) AS is_new")
    shifted = exploded.withColumn(
        "snapshot_year", F.expr("try_add(snapshot_year, IF(is_new, 0, 1))")
    )
    return filter_years(shifted, comparison_years)


def diff_index(strips: DataFrame, years: list[int]) -> DataFrame:
    """Return the cells of rasterized layers whose total differs from the previous year."""
    aligned = colocate_strips(_align_year_pairs(strips, years), YEAR_KEY)
    totals = sum_per_cell(
        aligned,
        YEAR_KEY,
        old_total="IF(is_new, 0, weight)",
        new_total="IF(is_new, weight, 0)",
    )
    return totals.where("old_total <> new_total").selectExpr(
        "*",
        "new_total - old_total AS delta",
        """CASE WHEN old_total = 0 THEN 'appeared' WHEN new_total = 0 THEN 'vanished'
                WHEN new_total > old_total THEN 'increased' ELSE 'decreased' END AS change""",
    )


def diff_layers(cells: DataFrame, years: list[int]) -> DataFrame:
    """Count the cells each tag kept, gained and lost since the previous year."""
    strips = (
        _align_year_pairs(cells_to_strips(cells), years)
        .groupBy(*LAYER_KEY, *STRIP_KEY)
        .agg(
            F.expr("bit_or(IF(is_new, 0L, mask)) AS old"),
            F.expr("bit_or(IF(is_new, mask, 0L)) AS new"),
        )
    )
    counts = strips.groupBy(*LAYER_KEY).agg(
        F.expr("sum(bit_count(new & old)) AS kept_cells"),
        F.expr("sum(bit_count(new & ~old)) AS gained_cells"),
        F.expr("sum(bit_count(old & ~new)) AS lost_cells"),
    )
    return counts.selectExpr(
        "*", "try_divide(gained_cells - lost_cells, kept_cells + lost_cells) AS growth"
    )


def diff_features(records: DataFrame, years: list[int]) -> DataFrame:
    """Return the objects whose weighted tags differ from the previous year.

    Objects are identified by their exact WKT text, whose SHA-256 digest is used as the shuffle key.
    """
    objects = records.selectExpr(
        *LAYER_KEY, "line_no", "unhex(sha2(wkt, 256)) AS object"
    )
    compared = (
        _align_year_pairs(objects, years)
        .groupBy(*YEAR_KEY, "object")
        .agg(
            F.expr(
                "coalesce(min(line_no) FILTER (WHERE is_new), min(line_no)) AS line_no"
            ),
            F.expr(
                "sort_array(collect_set(tag) FILTER (WHERE NOT is_new)) AS old_tags"
            ),
            F.expr("sort_array(collect_set(tag) FILTER (WHERE is_new)) AS new_tags"),
        )
    )
    return compared.where("old_tags <> new_tags").selectExpr(
        *YEAR_KEY,
        "line_no",
        """CASE WHEN size(old_tags) = 0 THEN 'added' WHEN size(new_tags) = 0 THEN 'removed'
                ELSE 'retagged' END AS change""",
        "old_tags",
        "new_tags",
    )


def merge_year(table: UnitTable, totals: DataFrame, year: int) -> None:
    """Merge a later year's totals into a block-partitioned table of current totals.

    Only blocks with an insert, update or delete are rewritten. The year is recorded in the same
    commit, so the merge is idempotent: applying the same or an earlier year is a no-op.
    """
    if table.version and table.properties["applied_year"] >= year:
        return
    incoming = totals.withColumns(cell_block_columns()).select(
        *BLOCK_KEY, *CELL_KEY, "total"
    )
    if not table.version:
        initial_load = incoming.selectExpr(
            "*", f"{year} AS inserted_in", f"{year} AS changed_in"
        )
        table.replace(initial_load, applied_year=year)
        return
    # Shuffle both sides once by block; the aggregation and the change-detection window reuse that partitioning.
    combined = (
        table.read()
        .withColumnRenamed("total", "old_total")
        .unionByName(incoming, allowMissingColumns=True)
    )
    is_changed = "NOT max(total) <=> max(old_total)"
    merged = (
        combined.repartition(*BLOCK_KEY)
        .groupBy(*BLOCK_KEY, *CELL_KEY)
        .agg(
            F.expr("max(total) AS total"),
            F.expr(f"coalesce(max(inserted_in), {year}) AS inserted_in"),
            F.expr(f"IF({is_changed}, {year}, max(changed_in)) AS changed_in"),
        )
    )
    flagged = merged.withColumn(
        "block_changed_in", F.max("changed_in").over(Window.partitionBy(*BLOCK_KEY))
    )
    changed_blocks = materialize(
        flagged.where(f"block_changed_in = {year}").drop("block_changed_in")
    )
    table.replace(
        changed_blocks.where("total IS NOT NULL"), changed_blocks, applied_year=year
    )
