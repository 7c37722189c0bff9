"""The end-to-end yearly pipeline, from snapshot files to published rasters.

Each stage commits its output per year, keyed by a fingerprint of the inputs and settings it depends
on. A rerun into the same folder skips completed work, and a rerun with a different grid still reuses
the decoded and weighted features.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.functions import names
from gridburn.grid import DEFAULT_TILE_DEG, RES_300M, WORLD, Bounds, Grid
from gridburn.operators import assets, entities, features, layers, snapshots
from gridburn.operators.joins import broadcast_if_small
from gridburn.operators.layers import BYTE_MAX, LAYER_KEY, YEAR_KEY
from gridburn.operators.legacy import merge_name_matched_layers
from gridburn.operators.strips import STRIP_KEY, cells_to_strips
from gridburn.operators.years import filter_years, get_distinct_years
from gridburn.plans.common import load_downloads, report_unbuilt_years, verify_snapshots
from gridburn.plans.text import SHARD_SIZE
from gridburn.runtime import (
    WorkFolder,
    literal_rows,
    materialize,
    materialized,
    meanwhile,
    resolve_output_folder,
    scratch_scope,
)
from gridburn.sources import files, geotiff
from gridburn.sources import snapshots as scans
from gridburn.sources.asset_store import AssetStore
from gridburn.sources.listing import (
    has_suffix,
    list_files_with_mtime,
    listing_fingerprint,
)
from gridburn.sources.store import YearTable
from gridburn.sources.tables import SCHEMAS, input_fingerprint, load
from gridburn.sources.weights import read_weights

log = logging.getLogger(__name__)

_RESULT_SCHEMA = (
    "snapshot_year int, tag string, asset_id string, status string, "
    "cell_count bigint, value_sum bigint, max_value bigint"
)

# Takes a list of years and returns their snapshot entities, with a `snapshot_year` column.
SnapshotScanner = Callable[[list[int]], DataFrame]


def yearly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int | None = None,
    resolution: float = RES_300M,
    bounds: Bounds = WORLD,
    tile_deg: int = DEFAULT_TILE_DEG,
    shard_size: int = SHARD_SIZE,
    merged_only: bool = False,
    legacy: bool = False,
    levels: int = 0,
    cleanup: bool = False,
) -> DataFrame:
    """Verify, decode, rasterize and publish the snapshot for `year`, or for every requested year.

    Returns one row per year and tag layer, plus a null-tag row for each total. `status` is `skipped`
    if the asset is already in the catalog, `withheld` under `merged_only`, `failed - <reason>`, or `imported`.
    Years that cannot be built are logged and reported with the reason. With `legacy`, the rasters
    reproduce the quirks of earlier releases, including capping the total to a byte.
    Published assets get `levels` levels of mean overviews. With `cleanup`, the run deletes the
    intermediate outputs it created if every ready year succeeds.
    """
    grid = Grid.covering(bounds, resolution, tile_deg)
    output_dir = resolve_output_folder(spark, out_dir)
    verified, snapshot_parts = verify_snapshots(spark, data_dir, year)
    snapshot_rows = verified.collect()

    def scan_snapshots(years: list[int]) -> DataFrame:
        downloads = load_downloads(
            spark,
            data_dir,
            {row.url for row in snapshot_rows if row.snapshot_year in years},
        )
        selected_files = (
            filter_years(verified, years)
            .join(snapshot_parts, "url")
            .select(*YEAR_KEY, "file_id")
        )
        return scans.scan_downloads(
            downloads.join(broadcast_if_small(selected_files), "file_id"),
            [*YEAR_KEY, "file_id"],
        )

    # With cleanup, fingerprint the year too, so stage outputs are not shared with runs for other years.
    fingerprint = input_fingerprint(
        spark,
        data_dir,
        ["snapshot_listing", "snapshot_files", "tag_weights"],
        cleanup and year,
    )
    weights = load(spark, data_dir, "tag_weights")
    catalog = load(spark, data_dir, "asset_catalog")
    run = _PipelineRun(
        spark,
        output_dir,
        fingerprint,
        weights,
        catalog,
        grid,
        shard_size,
        merged_only,
        legacy,
        levels,
        cleanup,
    )
    return run.finish(
        {row.snapshot_year: row.status for row in snapshot_rows},
        snapshots.provenance(verified),
        scan_snapshots,
    )


def backfill_years_with_lineage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_intermediates: bool = False,
) -> DataFrame:
    """Backfill the requested years sequentially into one store, and return each published asset's snapshot lineage.

    The earliest published year is rerun at the end as a consistency check, which fails the job if the
    stored assets no longer match that year's output. The result is read entirely from the store: the
    manifests, the provenance records and the asset cells.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    store = AssetStore(spark, f"{output_dir}/store")

    def run_and_collect_failures(year: int) -> list[str]:
        with scratch_scope(spark):
            results = yearly_run(
                spark, data_dir, output_dir, year, cleanup=not keep_intermediates
            )
            return [
                row.asset_id
                for row in results.where("startswith(status, 'failed')").collect()
            ]

    for year in get_distinct_years(
        snapshots.get_requested_years(load(spark, data_dir, "run_requests"))
    ):
        if failed_asset_ids := run_and_collect_failures(year):
            log.error("%s could not be published", failed_asset_ids)
    imported = store.manifest().where("status = 'imported'").drop("cell_count")
    for year in get_distinct_years(imported)[:1]:
        if mismatched_asset := imported.where(
            F.col("asset_id").isin(run_and_collect_failures(year))
        ).first():
            raise ValueError(
                f"a rerun of {year} does not give the stored {mismatched_asset.asset_id}"
            )

    cell_counts = (
        store.read_cells(imported)
        .groupBy("asset_id")
        .agg(F.expr("count(*) AS cell_count"))
    )
    lineage = imported.join(store.provenance(), [*YEAR_KEY, "source_id"], "left").join(
        cell_counts, "asset_id", "left"
    )
    return lineage.fillna({"cell_count": 0}).select(
        *("asset_id", "snapshot_year", "file_name", "bands", "status", "uri"),
        *("url", "snapshot_date", "size_mb", "download_date", "resumed", "compressed"),
        "cell_count",
    )


def build_from_files(
    spark: SparkSession,
    snapshot_dir: str,
    weights_file: str,
    year: int,
    out_dir: str | None = None,
    resolution: float = RES_300M,
    bounds: Bounds = WORLD,
    tile_deg: int = DEFAULT_TILE_DEG,
    shard_size: int = SHARD_SIZE,
    merged_only: bool = False,
    legacy: bool = False,
    levels: int = 0,
    cleanup: bool = False,
) -> DataFrame:
    """Run one year from a folder of PBF or bzip2 XML files and a JSON weights file, without input tables."""
    grid = Grid.covering(bounds, resolution, tile_deg)
    output_dir = resolve_output_folder(spark, out_dir)
    listing = list_files_with_mtime(spark, snapshot_dir).where(
        has_suffix(scans.SUFFIXES)
    )
    source_id = listing.agg(listing_fingerprint()).first()[0]
    provenance = listing.agg(
        F.lit(year).alias("snapshot_year"),
        F.lit(source_id).alias("source_id"),
        F.lit(files.qualify_path(spark, snapshot_dir)).alias("url"),
        F.expr("count(*) AS piece_count"),
        F.expr("bround(sum(length) / 1048576, 2) AS size_mb"),
        F.expr("any(endswith(file_path, '.bz2')) AS compressed"),
    )

    def scan_snapshots(years: list[int]) -> DataFrame:
        return filter_years(
            scans.scan_folder(spark, snapshot_dir).withColumn(
                "snapshot_year", F.lit(year)
            ),
            years,
        )

    fingerprint = files.fingerprint(spark, [weights_file], source_id, cleanup and year)
    weights = read_weights(spark, weights_file)
    catalog = literal_rows(spark, [], SCHEMAS["asset_catalog"])
    run = _PipelineRun(
        spark,
        output_dir,
        fingerprint,
        weights,
        catalog,
        grid,
        shard_size,
        merged_only,
        legacy,
        levels,
        cleanup,
    )
    return replace(run, strict=True).finish(
        {year: "missing" if listing.isEmpty() else "ready"}, provenance, scan_snapshots
    )


@dataclass(frozen=True)
class _PipelineRun:
    """Runs the pipeline stages that follow once each year's snapshot files are resolved."""

    spark: SparkSession
    out: str
    inputs: str
    weights: DataFrame
    catalog: DataFrame
    grid: Grid
    shard_size: int
    merged_only: bool
    legacy: bool
    levels: int
    cleanup: bool
    strict: bool = False

    @property
    def mode(self) -> str:
        return "legacy" if self.legacy else "corrected"

    def finish(
        self,
        status_by_year: dict[int, str],
        provenance: DataFrame,
        scanner: SnapshotScanner,
    ) -> DataFrame:
        """Build and publish the years whose status is `ready`, and return a summary row per raster."""
        ready_years = sorted(
            year for year, status in status_by_year.items() if status == "ready"
        )
        not_ready = {
            year: status
            for year, status in status_by_year.items()
            if year not in ready_years
        }
        if not ready_years:
            self._report_unbuilt(not_ready)
            return literal_rows(self.spark, [], _RESULT_SCHEMA)

        work_folder = WorkFolder(self.spark, f"{self.out}/stages", self.inputs)
        store = AssetStore(self.spark, f"{self.out}/store")
        with meanwhile(self.spark, lambda: store.record_provenance(provenance)):
            scanned = YearTable(
                self.spark, f"{work_folder.path}/entities", ["kind"]
            ).complete(ready_years, scanner)
        decode_errors = dict(
            scanned.where("kind = 'problem'")
            .groupBy(*YEAR_KEY)
            .agg(F.min("problem"))
            .collect()
        )
        self._report_unbuilt(not_ready | decode_errors)

        strips, tiles = self._build(
            scanned,
            [year for year in ready_years if year not in decode_errors],
            work_folder.path,
        )
        if not self.cleanup:
            return self._publish(tiles, strips, provenance, store)
        result = materialized(self._publish)(tiles, strips, provenance, store)
        if not decode_errors and result.where("startswith(status, 'failed')").isEmpty():
            work_folder.discard()
        return result

    def _report_unbuilt(self, reasons: dict[int, str]) -> None:
        report_unbuilt_years(self.spark, self.out, reasons)
        if self.strict and reasons:
            raise ValueError(f"cannot build {reasons}")

    def _build(
        self, scanned: DataFrame, years: list[int], work_dir: str
    ) -> tuple[DataFrame, DataFrame]:
        """Build GeoTIFF files for the decoded years, and return the layer strips and the file manifest."""
        grid_dir = (
            f"{work_dir}/{self.mode}/grid_{self.grid.res_m}m_{files.digest(self.grid)}"
        )
        grid_definition = self.grid.definition()
        with scratch_scope(self.spark):
            shapes = YearTable(
                self.spark,
                f"{work_dir}/{self.mode}/shapes",
                maxRecordsPerFile=self.shard_size,
            ).complete(years, lambda pending_years: self._weigh(scanned, pending_years))
            strips = YearTable(self.spark, f"{grid_dir}/layers").complete(
                years,
                lambda pending_years: self._draw(filter_years(shapes, pending_years)),
                grid=grid_definition,
            )
            return strips, YearTable(self.spark, f"{grid_dir}/tiles").complete(
                years,
                lambda pending_years: self._export(
                    filter_years(strips, pending_years), grid_dir
                ),
                grid=grid_definition,
            )

    def _weigh(self, scanned: DataFrame, years: list[int]) -> DataFrame:
        map_data = scans.as_map_data(filter_years(scanned, years), YEAR_KEY)
        assembly = entities.assemble_geometries(
            entities.mark_wanted_by_keys(map_data, self.weights)
        )
        report_table = YearTable(
            self.spark, f"{self.out}/dropped_entities", file_format="json"
        )
        with meanwhile(
            self.spark, lambda: report_table.replace(assembly.dropped, years)
        ):
            return entities.build_entity_shapes(assembly, self.weights, self.legacy)

    def _draw(self, shapes: DataFrame) -> DataFrame:
        strips = layers.rasterize_layers(shapes, self.grid)
        return (
            merge_name_matched_layers(materialize(strips), shapes, self.weights)
            if self.legacy
            else strips
        )

    def _export(self, strips: DataFrame, folder: str) -> DataFrame:
        """Write GeoTIFF tiles. Tag layers use byte samples unless a weight overflows; only legacy totals are capped."""
        totals = cells_to_strips(layers.sum_strips(strips)).selectExpr(
            *YEAR_KEY, "NULL", *STRIP_KEY, "mask", "total"
        )
        values = strips.selectExpr(
            *LAYER_KEY, *STRIP_KEY, "mask", "weight AS value"
        ).union(totals)
        has_weight_overflow = not self.weights.where(f"weight > {BYTE_MAX}").isEmpty()
        profile = geotiff.Profile(
            wide=f"IF(tag IS NULL, {not self.legacy}, {has_weight_overflow})"
        )
        root = F.lit(f"{folder}/geotiff/{files.generate_unique_name()}")
        layer_folder = F.concat_ws("/", root, *YEAR_KEY, names.folder_name("tag"))
        file_path = geotiff.tile_path(
            layer_folder, assets.file_name(F.col("tag"), F.lit(self.grid.res_m))
        )
        return geotiff.write_tiles(values, self.grid, LAYER_KEY, file_path, profile)

    def _publish(
        self,
        tiles: DataFrame,
        strips: DataFrame,
        provenance: DataFrame,
        store: AssetStore,
    ) -> DataFrame:
        """Copy new assets into the store, and return the status and statistics of every asset."""
        raster_stats = tiles.groupBy(*LAYER_KEY).agg(
            F.expr("sum(cell_count) AS cell_count"),
            F.expr("sum(value_sum) AS value_sum"),
            F.expr("max(max_value) AS max_value"),
        )
        named_assets = assets.with_asset_names(
            raster_stats.withColumn("res_m", F.lit(self.grid.res_m))
        )
        source_ids = provenance.select(*YEAR_KEY, "source_id")
        pending_assets = assets.select_assets_to_publish(
            named_assets, self.catalog, self.merged_only
        ).join(source_ids, list(YEAR_KEY))
        method = f"{self.mode}, weights {features.weights_digest(self.weights)}"
        totals = layers.sum_strips(strips)
        if self.legacy:
            totals = totals.withColumn("total", layers.cast_to_byte())
        cells = assets.union_asset_cells(layers.explode_layer_cells(strips), totals)
        published = store.publish(
            pending_assets, cells, self.grid, method, self.levels, tiles
        )

        skipped = self.catalog.selectExpr("asset_id", "'skipped'").distinct()
        return named_assets.join(
            published.select("asset_id", "status").union(skipped), "asset_id", "left"
        ).selectExpr(
            *LAYER_KEY,
            "asset_id",
            "coalesce(status, 'withheld') AS status",
            "cell_count",
            "value_sum",
            "max_value",
        )
