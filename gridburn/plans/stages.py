"""The pipeline as six stages that exchange data through files, on any grid.

Each stage reads the previous stage's committed output in `run_dir`, so it can run independently.
A stage is a no-op if its input and settings are unchanged since its last commit.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.functions import names
from gridburn.grid import RES_100M, STANDARD_GRID, Bounds, Grid
from gridburn.operators import assets, entities, features, layers, rings, shards
from gridburn.operators.layers import LAYER_KEY, YEAR_KEY
from gridburn.operators.years import get_distinct_years
from gridburn.plans.common import (
    rasterize_shard_files,
    list_year_files,
    load_map,
    decode_and_quarantine,
    write_layers,
    write_raster,
    write_shards_in_read_order,
)
from gridburn.plans.text import SHARD_SIZE
from gridburn.runtime import repartition_by_range, materialize, resolve_output_folder
from gridburn.sources import feature_text, files, shard_csv
from gridburn.sources.asset_store import AssetStore
from gridburn.sources.listing import has_suffix
from gridburn.sources.store import Table, write_report
from gridburn.sources.tables import input_fingerprint, load
from gridburn.sources.weights import read_weights

TROPICS_AND_SOUTH = (-96.9, -56.0, 150.0, 28.0)


def regional_run_by_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = 2024,
    resolution: float = RES_100M,
    bounds: Bounds = TROPICS_AND_SOUTH,
    tile_deg: int = 30,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Run all six stages on a decoded snapshot for one region, and read back the published cells."""
    grid = Grid.covering(bounds, resolution, tile_deg)
    run_dir = resolve_output_folder(spark, out_dir)
    export_stage(spark, data_dir, run_dir, year)
    split_stage(spark, data_dir, run_dir, shard_size)
    for stage in (rasterize_stage, mosaic_stage, sum_stage):
        stage(spark, run_dir, grid)
    imported = publish_stage(spark, run_dir, grid).where("status = 'imported'")
    return AssetStore(spark, f"{run_dir}/store").read_cells(imported)


def export_stage(
    spark: SparkSession, data_dir: str, run_dir: str, year: int
) -> DataFrame:
    """Stage 1: export entities with a key in `tag_weights` as feature text for `year`, and count invalid ones."""

    def export_features() -> DataFrame:
        flagged_entities = entities.mark_wanted_by_keys(
            load_map(spark, data_dir), load(spark, data_dir, "tag_weights")
        )
        assembly = entities.assemble_geometries(flagged_entities)
        write_report(assembly.dropped, f"{run_dir}/dropped_entities")
        return rings.feature_text(assembly).select(
            "line", F.lit(year).alias("snapshot_year")
        )

    source_id = input_fingerprint(
        spark, data_dir, ["map_nodes", "map_ways", "map_relations", "tag_weights"], year
    )
    text_table = _get_or_build_table(
        Table(spark, f"{run_dir}/text", YEAR_KEY, "text"),
        export_features,
        source_id=source_id,
    )
    return feature_text.read_feature_lines(spark, text_table.folder)


def split_stage(
    spark: SparkSession, data_dir: str, run_dir: str, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Stage 2: match the exported text against `tag_weights` and write CSV shards. Returns one row per shard."""
    text_table = Table(spark, f"{run_dir}/text")
    weights = load(spark, data_dir, "tag_weights")

    def write_shards() -> DataFrame:
        records = features.match_exported_lines(
            feature_text.read_feature_lines(spark, text_table.folder), weights
        )
        return write_shards_in_read_order(
            records,
            weights,
            shard_size,
            _new_shard_folder(files.qualify_path(spark, run_dir)),
        )

    upstream_digest = files.digest(text_table.attempt, shard_size)
    source_id = files.digest(
        text_table.properties["source_id"], features.weights_digest(weights)
    )
    return _get_or_build_table(
        Table(spark, f"{run_dir}/shards"),
        write_shards,
        source_id=source_id,
        made_from=upstream_digest,
    ).read()


def rasterize_stage(
    spark: SparkSession, run_dir: str, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Stage 3: rasterize each CSV shard onto the grid's tiles, and report records that cannot be rasterized."""
    shard_table = Table(spark, f"{run_dir}/shards")

    def rasterize() -> DataFrame:
        records = shard_csv.read_files(
            shard_table.read().select(*LAYER_KEY, "shard", "file_path")
        )
        return shards.tile_pixels(
            decode_and_quarantine(records, F.lit(True), run_dir),
            grid,
            [*LAYER_KEY, "shard"],
        )

    raster_table = Table(spark, f"{run_dir}/tile_rasters", [*YEAR_KEY, "tile_no"])
    return _get_or_build_table(
        raster_table, rasterize, **_derived_properties(shard_table, grid)
    ).read()


def mosaic_stage(
    spark: SparkSession, run_dir: str, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Stage 4: merge each tag's tile rasters into one layer. Rasters on a different grid are rejected."""
    raster_table = _check_grid(Table(spark, f"{run_dir}/tile_rasters"), grid)

    def mosaic() -> DataFrame:
        merged = layers.mosaic(layers.map_pixels_to_grid(raster_table.read(), grid))
        return repartition_by_range(merged, *LAYER_KEY, "cell_row").withColumn(
            "layer", names.folder_name("tag")
        )

    return _get_or_build_table(
        Table(spark, f"{run_dir}/layers", [*YEAR_KEY, "layer"]),
        mosaic,
        **_derived_properties(raster_table, grid),
    ).read()


def sum_stage(
    spark: SparkSession, run_dir: str, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Stage 5: sum the layers into the total. Layers on a different grid are rejected."""
    layer_table = _check_grid(Table(spark, f"{run_dir}/layers"), grid)
    total_table = Table(spark, f"{run_dir}/total", YEAR_KEY)
    return _get_or_build_table(
        total_table,
        lambda: layers.sum_layers(layer_table.read()),
        **_derived_properties(layer_table, grid),
    ).read()


def publish_stage(
    spark: SparkSession,
    run_dir: str,
    grid: Grid = STANDARD_GRID,
    store_dir: str | None = None,
    levels: int = 0,
) -> DataFrame:
    """Stage 6: publish the layers and their total, with `levels` overview levels. Returns one row per asset."""
    layer_table, total_table = (
        _check_grid(Table(spark, f"{run_dir}/{name}"), grid)
        for name in ("layers", "total")
    )
    if total_table.properties != _derived_properties(layer_table, grid):
        raise ValueError(f"{total_table.path} is not the sum of the current layers")
    cells = assets.union_asset_cells(layer_table.read(), total_table.read())
    metadata_cols = {
        "res_m": F.lit(grid.res_m),
        "source_id": F.lit(total_table.properties["source_id"]),
    }
    named_assets = assets.deduplicate_by_asset_id(
        assets.with_asset_names(
            cells.select(*LAYER_KEY).distinct().withColumns(metadata_cols)
        )
    )
    return AssetStore(spark, store_dir or f"{run_dir}/store").publish(
        named_assets, cells, grid, "stages", levels
    )


def index_from_folder(
    spark: SparkSession,
    folder: str,
    weights_file: str,
    out_dir: str | None = None,
    grid: Grid = STANDARD_GRID,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Build each year's index from the CSV shards or the feature text in `<folder>/<year>/`.

    If a year has any CSV files, only those are used. Otherwise its text is first split into
    shards under `out_dir`. A shard's layer is derived from its file name. Writes the layers, the
    total, and the rejected records.
    """
    out = resolve_output_folder(spark, out_dir)
    listing = list_year_files(spark, folder)
    shard_files = listing.where(has_suffix([".csv"])).select(*YEAR_KEY, "file_path")
    is_csv_year = F.col("snapshot_year").isin(get_distinct_years(shard_files))
    text_files = listing.where(has_suffix(feature_text.SUFFIXES) & ~is_csv_year)
    if not text_files.isEmpty():
        weights = read_weights(spark, weights_file)
        records = features.match_weights(
            features.parse_features(feature_text.read_files(text_files)), weights
        )
        written_shards = write_shards_in_read_order(
            records, weights, shard_size, _new_shard_folder(out)
        )
        shard_files = shard_files.union(
            Table(spark, f"{out}/shards")
            .write(written_shards)
            .read()
            .select(*YEAR_KEY, "file_path")
        )

    strips = materialize(rasterize_shard_files(shard_files, is_csv_year, grid, out))
    write_layers(strips, f"{out}/layers_{grid.res_m}m", grid)
    totals = write_raster(layers.sum_strips(strips), f"{out}/total_{grid.res_m}m", grid)
    return totals.withColumn(
        "started_from", F.when(is_csv_year, "csv").otherwise("text")
    )


def _get_or_build_table(
    table: Table, build: Callable[[], DataFrame], **properties: object
) -> Table:
    """Return a stage's table, building it first unless its properties exactly match `properties`."""
    return (
        table if table.properties == properties else table.write(build(), **properties)
    )


def _derived_properties(upstream: Table, grid: Grid) -> dict:
    """Return the lineage and grid properties of a raster table derived from `upstream`."""
    return {
        "made_from": upstream.attempt,
        "source_id": upstream.properties["source_id"],
        "grid": grid.definition(),
    }


def _check_grid(table: Table, grid: Grid) -> Table:
    if table.version and table.properties["grid"] != grid.definition():
        raise ValueError(
            f"{table.path} lies on the grid {table.properties['grid']}, not on {grid.definition()}"
        )
    return table


def _new_shard_folder(out: str) -> str:
    return f"{out}/shards/csv/{files.generate_unique_name()}"
