"""Jobs that compute year-over-year changes and keep stored totals up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.grid import BLOCK_KEY, SMALL_TILE_GRID, STANDARD_GRID, Grid
from gridburn.operators import changes, layers
from gridburn.operators.layers import YEAR_KEY
from gridburn.operators.years import filter_years, get_distinct_years
from gridburn.plans.common import (
    load_pixels,
    load_records,
    load_shapes,
    load_totals,
    pin_weights,
)
from gridburn.runtime import materialize, resolve_output_folder
from gridburn.sources.store import UnitTable, YearTable
from gridburn.sources.tables import load
from gridburn.sources.tile_store import TileStore

_CURRENT_INDEX_SCHEMA = (
    "cell_row bigint, cell_col bigint, total bigint, inserted_in int, changed_in int"
)


def _load_years(spark: SparkSession, data_dir: str, table: str) -> list[int]:
    return get_distinct_years(load(spark, data_dir, table))


def _rasterize_years(
    spark: SparkSession, data_dir: str, years: list[int], grid: Grid = STANDARD_GRID
) -> DataFrame:
    return layers.rasterize_layers(
        filter_years(load_shapes(spark, data_dir), years), grid
    )


def index_change_by_year(
    spark: SparkSession, data_dir: str, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Return the cells whose infrastructure score increased or decreased year over year."""
    years = _load_years(spark, data_dir, "feature_lines")
    return changes.diff_index(_rasterize_years(spark, data_dir, years, grid), years)


def layer_gain_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that each tag layer gained, lost and retained year over year."""
    return changes.diff_layers(
        load_pixels(spark, data_dir), _load_years(spark, data_dir, "tile_pixels")
    )


def feature_changes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weighted features that were added, removed or retagged between yearly exports."""
    return changes.diff_features(
        load_records(spark, data_dir), _load_years(spark, data_dir, "feature_lines")
    )


def update_index_incrementally(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: int | None = None,
) -> DataFrame:
    """Merge each year's changes into the current index table, up to and including the year `until`.

    Only years after the last applied year are rasterized, so the job can be resumed or run yearly.
    A run is rejected if its weights differ from those of the first run.
    """
    table = UnitTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/current_index", BLOCK_KEY
    )
    pin_weights(load(spark, data_dir, "tag_weights"), table.path)
    last_applied_year = table.properties.get("applied_year")
    years = [
        year
        for year in _load_years(spark, data_dir, "feature_lines")
        if (last_applied_year is None or year > last_applied_year)
        and (until is None or year <= until)
    ]
    strips = materialize(_rasterize_years(spark, data_dir, years))
    for year in years:
        changes.merge_year(table, layers.sum_strips(filter_years(strips, [year])), year)
    return (
        table.read().drop(*BLOCK_KEY)
        if table.version
        else spark.createDataFrame([], _CURRENT_INDEX_SCHEMA)
    )


def redraw_changed_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Grid = SMALL_TILE_GRID,
) -> DataFrame:
    """Refresh stored layers and their total from the latest export, rasterizing only tiles whose features changed.

    An empty store is first initialized from the previous export. Returns one row per tile and weighted
    tag, plus one with a null tag for the tile's total. Each row has a status (`added`, `removed`, `kept`
    or `redrawn`) and the count and sum of the cells stored after the refresh.
    """
    store = TileStore(spark, f"{resolve_output_folder(spark, out_dir)}/tile_store")
    years = _load_years(spark, data_dir, "feature_lines")
    records = load_records(spark, data_dir)
    if not store.exists:
        store.refresh(filter_years(records, years[-2:-1]), grid)
    statuses = store.refresh(filter_years(records, years[-1:]), grid)
    cell_stats = (
        store.cells()
        .groupBy("tile_no", "tag")
        .agg(F.expr("count(*) AS cell_count"), F.expr("sum(value) AS value_sum"))
    )
    return (
        statuses.unionByName(cell_stats, allowMissingColumns=True)
        .groupBy("tile_no", "tag")
        .agg(
            F.expr("max(status) AS status"),
            F.expr("coalesce(sum(cell_count), 0) AS cell_count"),
            F.expr("coalesce(sum(value_sum), 0) AS value_sum"),
        )
    )


def rebuild_year_in_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Recompute and overwrite one year of the stored totals, and summarise the store by tile.

    Missing years are first backfilled from `tile_pixels`. The rebuilt year is `year`, defaulting
    to the latest in `feature_lines`; the files of all other years are left unchanged.
    """
    grid = STANDARD_GRID
    store = YearTable(spark, f"{resolve_output_folder(spark, out_dir)}/yearly_totals")
    store.complete(
        _load_years(spark, data_dir, "tile_pixels"),
        lambda years: filter_years(load_totals(spark, data_dir), years),
        grid=grid.definition(),
    )
    rebuild_years = (
        _load_years(spark, data_dir, "feature_lines")[-1:] if year is None else [year]
    )
    store.replace(
        layers.sum_strips(_rasterize_years(spark, data_dir, rebuild_years)),
        rebuild_years,
        grid=grid.definition(),
    )
    status = (
        F.when(F.col("snapshot_year").isin(rebuild_years), "rebuilt")
        .otherwise("kept")
        .alias("status")
    )
    return (
        store.read()
        .groupBy(*YEAR_KEY, grid.tile_of_cell().cast("int").alias("tile_no"), status)
        .agg(
            F.expr("count(*) AS cell_count"),
            F.expr("sum(total) AS value_sum"),
            F.expr("max(total) AS max_total"),
        )
    )
