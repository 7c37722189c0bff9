"""Input and output helpers shared by several jobs."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.functions import names
from gridburn.grid import STANDARD_GRID, Grid
from gridburn.operators import features, layers, shards, snapshots
from gridburn.operators.entities import MapData
from gridburn.operators.layers import LAYER_KEY, YEAR_KEY
from gridburn.operators.strips import (
    repartition_by_cell_count,
    colocate_strips,
    keep_max_per_cell,
)
from gridburn.operators.years import filter_latest_year
from gridburn.runtime import literal_rows, materialize
from gridburn.settings import even_text_splits
from gridburn.sources import files, shard_csv
from gridburn.sources.listing import list_files_with_mtime
from gridburn.sources.store import Table
from gridburn.sources.tables import load, load_for_decoding

log = logging.getLogger(__name__)


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features in `feature_lines`, parsed into `wkt` and `tags`."""
    return features.parse_features(load_for_decoding(spark, data_dir, "feature_lines"))


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per feature and matching tag in `tag_weights`, with `tag` and `weight`."""
    return features.match_weights(
        load_features(spark, data_dir), load(spark, data_dir, "tag_weights")
    )


def load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per feature and matching tag, with the geometry decoded for rasterization."""
    return features.decode_wkt(load_records(spark, data_dir))


def load_map(spark: SparkSession, data_dir: str) -> MapData:
    """Load the nodes, ways and relations of the decoded snapshot."""
    return MapData(
        *(
            load(spark, data_dir, table)
            for table in ("map_nodes", "map_ways", "map_relations")
        )
    )


def load_pixels(
    spark: SparkSession,
    data_dir: str,
    latest_only: bool = False,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Load `tile_pixels` and map the pixels to cells of `grid`, which must be the grid they were rasterized on."""
    pixels = load(spark, data_dir, "tile_pixels")
    return layers.map_pixels_to_grid(
        filter_latest_year(pixels) if latest_only else pixels, grid
    )


def load_layers(
    spark: SparkSession,
    data_dir: str,
    latest_only: bool = False,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Load the `layer_value` per year, tag and cell from `tile_pixels`."""
    return layers.mosaic(load_pixels(spark, data_dir, latest_only, grid))


def load_totals(
    spark: SparkSession,
    data_dir: str,
    latest_only: bool = False,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Load the `total` per year and cell from `tile_pixels`."""
    return layers.sum_layers(load_layers(spark, data_dir, latest_only, grid))


def load_selected_snapshots(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Load the selected snapshot for `year`, or for every year in `run_requests` if omitted."""
    if year is None:
        years = snapshots.get_requested_years(load(spark, data_dir, "run_requests"))
    else:
        years = spark.range(1).select(F.lit(year).alias("snapshot_year"))
    return snapshots.select_snapshots(years, load(spark, data_dir, "snapshot_listing"))


def load_downloads(
    spark: SparkSession, data_dir: str, urls: Iterable[str]
) -> DataFrame:
    """Load the `snapshot_files` rows for `urls`. The filter is pushed down, so the scan skips other snapshots."""
    return load(spark, data_dir, "snapshot_files").where(
        F.col("url").isin(sorted(urls))
    )


def verify_snapshots(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the status and provenance of each selected snapshot, and the latest complete download of each piece."""
    selected_rows = (
        load_selected_snapshots(spark, data_dir, year)
        .select(*YEAR_KEY, "url", "snapshot_date")
        .collect()
    )
    downloads = load_downloads(
        spark, data_dir, {row.url for row in selected_rows if row.url}
    )
    latest_downloads = materialize(snapshots.get_latest_downloads(downloads))
    selected_df = literal_rows(
        spark, selected_rows, "snapshot_year int, url string, snapshot_date date"
    )
    return (
        materialize(snapshots.verify_downloads(selected_df, latest_downloads)),
        latest_downloads,
    )


def pin_weights(weights: DataFrame, folder: str) -> None:
    """Record the weights digest on the first run in an incrementally built folder, and raise if it later differs."""
    spark = weights.sparkSession
    metadata = {"digest": features.weights_digest(weights)}
    if "weights.json" not in files.list_names(spark, folder):
        files.create_json(spark, f"{folder}/weights.json", metadata)
    elif files.read_json(spark, f"{folder}/weights.json") != metadata:
        raise ValueError(
            f"{folder} was built with other weights; start again in a new folder"
        )


def report_unbuilt_years(
    spark: SparkSession, out: str, reasons: dict[int, str]
) -> None:
    """Log the years that cannot be built and write the reasons to a JSON report."""
    report = [
        {"year": year, "reason": reason} for year, reason in sorted(reasons.items())
    ]
    files.create_json(
        spark,
        f"{out}/unbuilt_years/{files.generate_unique_name()}.json",
        {"years": report},
    )
    for entry in report:
        log.error("year %(year)d cannot be built: %(reason)s", entry)


def list_year_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under `<folder>/<year>/`, each with its `snapshot_year`."""
    return with_year_folder(list_files_with_mtime(spark, folder), folder).dropna(
        subset=YEAR_KEY
    )


def with_year_folder(rows: DataFrame, folder: str) -> DataFrame:
    """Add `year_folder`, the direct subfolder of `folder` containing each `file_path`, and its `snapshot_year`."""
    root = files.qualify_path(rows.sparkSession, folder)
    subfolder_name = F.substring_index(
        F.substr("file_path", F.lit(len(root) + 2)), "/", 1
    )
    with_subfolder = rows.withColumn(
        "year_folder", F.format_string("/%s/", subfolder_name)
    )
    return with_subfolder.withColumns(
        {
            "snapshot_year": names.extract_year_from_path("year_folder"),
            "year_folder": F.concat_ws("/", F.lit(root), subfolder_name),
        }
    )


def write_shards_in_read_order(
    records: DataFrame, weights: DataFrame, shard_size: int, folder: str
) -> DataFrame:
    """Write records to shards in read order, since lines read from files have no line numbers."""
    with_line_no = records.withColumn("line_no", F.monotonically_increasing_id())
    with even_text_splits(records.sparkSession):
        return shard_csv.split_into_shards(with_line_no, weights, shard_size, folder)


def decode_and_quarantine(
    records: DataFrame, has_valid_name: Column, out: str
) -> DataFrame:
    """Decode shard records once, quarantine those that cannot be rasterized, and return the valid ones."""
    with even_text_splits(records.sparkSession):
        validated = materialize(shards.validate_shard_rows(records, has_valid_name))
    Table(records.sparkSession, f"{out}/unusable_records").write(
        validated.where("problem IS NOT NULL").drop("parts")
    )
    return validated.where("problem IS NULL")


def rasterize_shard_files(
    shard_files: DataFrame, requires_valid_name: Column, grid: Grid, out: str
) -> DataFrame:
    """Rasterize the listed CSV shards into layer strips. File names are only checked where `requires_valid_name` is true."""
    records = shard_csv.read_files(shard_csv.with_shard_names(shard_files))
    shapes = decode_and_quarantine(
        records, ~requires_valid_name | names.is_shard_file_name("shard_file"), out
    )
    strips = layers.rasterize_layers(
        shapes.withColumnsRenamed({"layer": "tag", "burn": "weight"}), grid
    )
    return keep_max_per_cell(colocate_strips(strips, YEAR_KEY), LAYER_KEY, "weight")


def partition_cells_by_layer(
    strips: DataFrame, keys: Sequence[str] = YEAR_KEY
) -> DataFrame:
    """Explode rasterized layers into cells, repartitioned for a write partitioned by `keys` and `layer`."""
    with_layer = repartition_by_cell_count(strips, *keys, "tag", "cell_row").withColumn(
        "layer", names.folder_name("tag")
    )
    return layers.explode_layer_cells(with_layer, [*keys, "layer"])


def write_layers(
    strips: DataFrame, path: str, grid: Grid, keys: Sequence[str] = YEAR_KEY
) -> Table:
    """Write rasterized layers as cells, partitioned by `keys` and `layer`."""
    table = Table(strips.sparkSession, path, [*keys, "layer"])
    return table.write(partition_cells_by_layer(strips, keys), grid=grid.definition())


def write_raster(
    cells: DataFrame, path: str, grid: Grid, partition_by: Sequence[str] = YEAR_KEY
) -> DataFrame:
    """Write cells with their grid definition, then read the table back and return it."""
    return (
        Table(cells.sparkSession, path, partition_by)
        .write(cells, grid=grid.definition())
        .read()
    )
