"""Jobs that name rasters, compare them with the catalog, and publish them."""

from dataclasses import fields
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from gridburn.grid import CELL_KEY, STANDARD_GRID, Grid
from gridburn.operators import assets, layers, requests
from gridburn.operators.layers import BYTE_MAX, LAYER_KEY, YEAR_KEY
from gridburn.operators.years import filter_years, get_distinct_years
from gridburn.plans.common import load_layers, load_pixels, load_shapes
from gridburn.runtime import (
    repartition_by_range,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from gridburn.sources import geotiff
from gridburn.sources.asset_store import AssetStore
from gridburn.sources.tables import load

PYRAMID_LEVELS = 10


def _load_request_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_requests = requests.filter_valid_requests(
        load(spark, data_dir, "run_requests")
    )
    return assets.list_request_assets(valid_requests, load_pixels(spark, data_dir))


def name_request_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rasters that each valid request would publish, with their names and upload order."""
    return _load_request_assets(spark, data_dir).select(
        "request_id",
        "upload_order",
        "tag",
        "res_m",
        "file_name",
        "collection_id",
        "asset_id",
    )


def unpublished_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested assets that are not yet in the catalog."""
    unpublished = assets.filter_unpublished(
        _load_request_assets(spark, data_dir), load(spark, data_dir, "asset_catalog")
    )
    return unpublished.groupBy(
        "asset_id", *YEAR_KEY, F.expr("tag IS NULL AS is_total")
    ).agg(
        F.expr("count(DISTINCT request_id) AS request_count"),
        F.expr("min(request_id) AS first_request_id"),
    )


def publish_rasters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
    merged_only: bool = False,
    levels: int = 0,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Publish the totals and, unless `merged_only`, the tag layers, skipping assets already in the catalog or store.

    Returns one row per attempted asset, imported or failed, and appends the rows to each year's manifest
    in the store. An id already stored with different cells is not overwritten and is reported as failed.
    Each asset gets `levels` levels of mean-resampled overviews.
    """
    store = AssetStore(
        spark, store_dir or f"{resolve_output_folder(spark, out_dir)}/store"
    )
    results = _publish_layers(store, data_dir, grid, merged_only, levels)
    return results.where("NOT was_held OR status <> 'imported'").drop(
        "source_id", "was_held"
    )


def publish_asset_pyramids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
    levels: int = PYRAMID_LEVELS,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Publish assets missing from the catalog, each with a mean-resampled pyramid, and read all levels back.

    Level 0 is the asset itself, and each subsequent level halves the resolution. An asset becomes visible
    only after all its levels are written.
    """
    store = AssetStore(
        spark, store_dir or f"{resolve_output_folder(spark, out_dir)}/store"
    )
    imported = _publish_layers(store, data_dir, grid, False, levels).where(
        "status = 'imported'"
    )
    base_level = store.read_cells(imported).selectExpr(
        "asset_id",
        "0 AS level",
        "cell_row AS coarse_row",
        "cell_col AS coarse_col",
        "double(cell_value) AS mean_value",
    )
    return base_level.union(store.read_overviews(imported))


def publish_competing_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
    at_once: int = 6,
) -> DataFrame:
    """Publish each valid request's rasters to a shared store in independent runs, up to `at_once` concurrently.

    Asset ids do not include bounds, so runs can conflict; each id gets exactly one run's complete raster.
    Returns one row per request and candidate asset id, with the cell count and sum of both the candidate and
    the stored raster. The status is `imported`, `skipped` (the id is in the catalog or an identical raster is
    already stored) or `failed`. The reasons are recorded in the manifest that each run adds to the store.
    """
    store_dir = store_dir or f"{resolve_output_folder(spark, out_dir)}/store"
    valid_requests = requests.filter_valid_requests(
        load(spark, data_dir, "run_requests")
    )
    grids = materialize(requests.with_grid_ids(requests.snap_to_grid(valid_requests)))
    cells = _materialize_cells_per_grid(data_dir, grids)
    candidates = materialize(_list_candidate_assets(cells, grids))
    pending_assets = materialize(
        assets.filter_unpublished(candidates, load(spark, data_dir, "asset_catalog"))
    )
    runs = pending_assets.groupBy("request_id").agg(
        F.expr(f"any(tag IS NOT NULL AND max_value > {BYTE_MAX}) AS has_heavy_tag")
    )

    def publish_run(run: Row) -> DataFrame:
        results = AssetStore(spark, store_dir).publish(
            pending_assets.where(F.col("request_id") == run.request_id),
            cells.where(F.col("grid_id") == run.grid_id).withColumn(
                "snapshot_year", F.lit(run.snapshot_year)
            ),
            Grid(*(run[field.name] for field in fields(Grid))),
            "request",
            profile=geotiff.Profile(wide=f"tag IS NULL OR {run.has_heavy_tag}"),
            as_rerun=False,
        )
        return results.selectExpr(
            f"{run.request_id}L", "asset_id", "substring_index(status, ' ', 1)"
        )

    empty_statuses = pending_assets.selectExpr(
        "request_id", "asset_id", "'' AS status"
    ).limit(0)
    run_statuses = run_concurrently(
        spark, publish_run, runs.join(grids, "request_id").collect(), at_once
    )
    statuses = materialize(reduce(DataFrame.union, run_statuses, empty_statuses))
    stored_cells = AssetStore(spark, store_dir).read_cells(
        pending_assets.select("asset_id").distinct()
    )
    stored_stats = stored_cells.groupBy("asset_id").agg(
        F.expr("count(*) AS stored_cells"), F.expr("sum(cell_value) AS stored_sum")
    )
    return (
        candidates.join(statuses, ["request_id", "asset_id"], "left")
        .join(stored_stats, "asset_id", "left")
        .fillna({"status": "skipped"})
        .select(
            "request_id",
            "asset_id",
            "cell_count",
            "value_sum",
            "offer_count",
            "status",
            *stored_stats.columns[1:],
        )
    )


def _materialize_cells_per_grid(data_dir: str, grids: DataFrame) -> DataFrame:
    """Materialize each grid's layers and total, range-partitioned by `grid_id` so a run reads only its own cells."""
    shapes = filter_years(
        load_shapes(grids.sparkSession, data_dir), get_distinct_years(grids)
    )
    strips = materialize(requests.rasterize_per_grid(shapes, grids))
    totals = layers.sum_strips(strips, ["grid_id"]).selectExpr(
        "grid_id", "NULL AS tag", *CELL_KEY, "total AS value"
    )
    cells = totals.union(layers.explode_layer_cells(strips, ["grid_id"])).where(
        "value > 0"
    )
    return materialize(repartition_by_range(cells, "grid_id", "cell_row"))


def _list_candidate_assets(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Return each request's named rasters, with `offer_count` as the number of requests producing that asset id."""
    rasters = cells.groupBy("grid_id", "tag").agg(
        F.expr("count(*) AS cell_count"),
        F.expr("sum(value) AS value_sum"),
        F.expr("max(value) AS max_value"),
        F.expr("lower(hex(bit_xor(xxhash64(cell_row, cell_col, value)))) AS source_id"),
    )
    named_assets = assets.with_asset_names(
        grids.join(rasters, "grid_id").where("tag IS NULL OR NOT merged_only")
    )
    offer_count = F.count("*").over(Window.partitionBy("asset_id")).cast("int")
    return assets.deduplicate_by_asset_id(named_assets, "request_id").withColumn(
        "offer_count", offer_count
    )


def _publish_layers(
    store: AssetStore, data_dir: str, grid: Grid, merged_only: bool, levels: int
) -> DataFrame:
    """Publish pending assets, using a checksum of each asset's layer cells as its `source_id`."""
    merged_layers = materialize(load_layers(store.spark, data_dir, grid=grid))
    checksum = F.expr(
        "lower(hex(bit_xor(xxhash64(tag, cell_row, cell_col, layer_value)))) AS source_id"
    )
    rasters = merged_layers.groupingSets([LAYER_KEY, YEAR_KEY], *LAYER_KEY).agg(
        checksum
    )
    named_assets = assets.with_asset_names(
        rasters.withColumn("res_m", F.lit(grid.res_m))
    )
    pending_assets = assets.select_assets_to_publish(
        named_assets, load(store.spark, data_dir, "asset_catalog"), merged_only
    )
    return store.publish(
        pending_assets,
        assets.union_asset_cells(merged_layers, layers.sum_layers(merged_layers)),
        grid,
        "tile pixels",
        levels,
    )
