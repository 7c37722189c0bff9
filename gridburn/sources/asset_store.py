"""File-based store for published rasters.

    <store>/<asset id>/<upload>/<stem>_tile_NNN.tif      GeoTIFF tiles
    <store>/<asset id>/<upload>/level_NN/*.parquet       mean overviews, if any
    <store>/<asset id>/asset.json                        metadata: properties, grid, recipe and file list
    <store>/catalog/infra/<year>/manifest/*.json         per-run publish results for the year's assets
    <store>/catalog/infra/<year>/provenance/*.json       source snapshots the year was built from

`asset.json` is the commit marker: it is written last, and an asset exists only once it is present.
Each upload has its own folder and the catalog is append-only, so nothing is ever overwritten.

Concurrent publishing uses optimistic concurrency control. A run claims an id by atomically creating
`asset.json`, so only one run can succeed. A run that loses the race or fails rolls back its own
upload. No locks are taken, so a crashed run never blocks an id.
"""

import json
import shutil
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridburn.grid import CELL_KEY, Grid
from gridburn.operators import layers
from gridburn.operators.assets import CATALOG_ROOT
from gridburn.operators.joins import broadcast_if_small
from gridburn.runtime import literal_rows, materialize, repartition_by_hash
from gridburn.sources import files, geotiff

# `source_id` identifies the source data that an asset is built from.
ASSET_COLUMNS = ("asset_id", "snapshot_year", "tag", "file_name", "source_id")

# Layers are stored as bytes. Totals can exceed 255, so they are published with a wider type.
WIDE_TOTALS_PROFILE = geotiff.Profile(wide="tag IS NULL")

_GRID_SCHEMA = "struct<west:double,north:double,res:double,width:bigint,height:bigint,tile_side:bigint,res_m:bigint,crs:string>"
_METADATA_SCHEMA = (
    f"grid {_GRID_SCHEMA}, recipe struct<source_id:string,placement:string,method:string,levels:int>, "
    "cell_count bigint, value_sum bigint, tiles array<struct<uri:string,bytes:bigint>>, "
    "levels array<struct<level:int,uris:array<string>>>, run string"
)
_MANIFEST_SCHEMA = (
    "asset_id string, snapshot_year int, tag string, file_name string, source_id string, bands int, status string, "
    "cell_count bigint, value_sum bigint, uri string, run string"
)
_PROVENANCE_SCHEMA = (
    "snapshot_year int, source_id string, url string, snapshot_date date, piece_count bigint, size_mb double, "
    "download_date date, resumed boolean, compressed boolean"
)
_MEANS_SCHEMA = "coarse_row bigint, coarse_col bigint, mean_value double"
_OVERVIEW_FILES_SCHEMA = "asset_id string, level int, uri string, error string"
_OVERVIEW_FILE_SIDE = 1 << 14
_PUBLISH_RESULT_SCHEMA = "asset_id string, status string, cell_count bigint, value_sum bigint, was_held boolean"
_CONFLICT_STATUS = "failed - the store holds a raster with another source, grid or method under this id"


class _PublishResult(NamedTuple):
    asset_id: str
    status: str
    cell_count: int | None = None
    value_sum: int | None = None
    was_held: bool = False


class AssetStore:
    """Publishes rasters and reads back their data and catalog records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)

    def publish(
        self,
        assets: DataFrame,
        cells: DataFrame,
        grid: Grid,
        method: str,
        levels: int = 0,
        tiles: DataFrame | None = None,
        profile: geotiff.Profile = WIDE_TOTALS_PROFILE,
        as_rerun: bool = True,
    ) -> DataFrame:
        """Publish `assets` with `levels` levels of mean overviews, and return each asset's result.

        `assets` must have `ASSET_COLUMNS`, and `cells` must have `snapshot_year`, `tag` and `value`.
        If `geotiff.write_tiles` has already written the cells, pass its output as `tiles` to copy them.

        Each asset gets the `status` `imported` or `failed - <reason>`; one failure does not block
        the others. If another run already published the id (`was_held`), the asset fails unless the
        source, grid placement, `method` and `levels` all match. A match is `skipped`, or reported as
        `imported` if it existed before this call and `as_rerun` is set.
        """
        run_id = files.generate_unique_name()
        recipe = F.struct(
            "source_id",
            F.lit(files.digest(grid.placement)).alias("placement"),
            F.lit(method).alias("method"),
            F.lit(levels).alias("levels"),
        )
        assets_with_metadata = materialize(
            self._described(assets.select(*ASSET_COLUMNS))
        )
        pending = assets_with_metadata.where("held IS NULL").drop("held")
        uncommitted_ids = {row.asset_id for row in pending.select("asset_id").collect()}
        results = []
        try:
            uploads = self._upload(
                broadcast_if_small(pending).alias("asset"),
                cells,
                tiles,
                grid,
                profile,
                levels,
                run_id,
            )
            for upload in _with_metadata(uploads, grid, recipe, run_id).collect():
                results.append(self._commit(upload))
                if results[-1].status == "imported":
                    uncommitted_ids.discard(upload.asset_id)
        finally:
            for asset_id in uncommitted_ids:
                self._withdraw(asset_id, run_id)

        match_status = "imported" if as_rerun else "skipped"
        status = F.when(
            F.col("held.recipe").eqNullSafe(recipe), match_status
        ).otherwise(_CONFLICT_STATUS)
        existing = assets_with_metadata.where("held IS NOT NULL").select(
            *ASSET_COLUMNS,
            status,
            "held.cell_count",
            "held.value_sum",
            F.lit(True).alias("was_held"),
        )
        results = self._reported(
            pending.join(
                literal_rows(self.spark, results, _PUBLISH_RESULT_SCHEMA), "asset_id"
            ).union(existing)
        )

        # An existing asset has no manifest record if the run that imported it stopped before this point.
        manifest = (
            self._records("manifest", _MANIFEST_SCHEMA)
            if as_rerun
            else literal_rows(self.spark, [], _MANIFEST_SCHEMA)
        )
        new_records = results.join(manifest, ["asset_id", "status"], "left_anti")
        self._record(
            new_records.drop("was_held").withColumn("run", F.lit(run_id)),
            "manifest",
            F.lit(run_id),
        )
        return results

    def record_provenance(self, snapshots: DataFrame) -> None:
        """Write a provenance record for each `snapshot_year` and `source_id`, unless one already exists."""
        self._record(snapshots, "provenance", F.col("source_id"))

    def provenance(self) -> DataFrame:
        """Return the provenance records for all years."""
        return self._records("provenance", _PROVENANCE_SCHEMA)

    def manifest(self) -> DataFrame:
        """Return one record per attempted asset: its successful import if any, otherwise the latest attempt."""
        current_record = F.expr(
            "max_by(struct(*), struct(status = 'imported', run)) AS record"
        )
        return (
            self._records("manifest", _MANIFEST_SCHEMA)
            .groupBy("asset_id")
            .agg(current_record)
            .select("record.*")
        )

    def read_cells(self, assets: DataFrame) -> DataFrame:
        """Read the positive cells of the given `asset_id`s found in the store, using each file's georeferencing."""
        tiles = materialize(
            self._described(assets).selectExpr(
                "asset_id", "held.grid", "inline(held.tiles)"
            )
        )
        tiles = tiles.withColumnsRenamed({"uri": "file_path", "bytes": "length"})
        scanned = geotiff.scan_paths(tiles).join(broadcast_if_small(tiles), "file_path")
        if unreadable_tile := scanned.where("error IS NOT NULL").first():
            raise ValueError(
                f"{unreadable_tile.file_path} cannot be read: {unreadable_tile.error}"
            )
        return geotiff.pixels(scanned).selectExpr(
            "asset_id",
            "bigint(round((grid.north - north) / res_y)) + px_row AS cell_row",
            "bigint(round((west - grid.west) / res)) + px_col AS cell_col",
            "bigint(pixel) AS cell_value",
            "west + (px_col + 0.5D) * res AS lon",
            "north - (px_row + 0.5D) * res_y AS lat",
        )

    def read_overviews(self, assets: DataFrame, level: int | None = None) -> DataFrame:
        """Read the mean overviews of the given `asset_id`s at one `level`, or all. Only matching files are opened."""
        levels = self._described(assets).selectExpr("asset_id", "inline(held.levels)")
        selected_levels = (
            levels if level is None else levels.where(F.col("level") == level)
        )
        part_files = repartition_by_hash(
            selected_levels.selectExpr("asset_id", "level", "explode(uris) AS uri"),
            "uri",
        )
        return part_files.mapInArrow(
            _read_mean_files, f"asset_id string, level int, {_MEANS_SCHEMA}"
        )

    def _path(self, *segments: str | Column) -> Column:
        return F.concat_ws("/", F.lit(self.folder), "asset_id", *map(F.lit, segments))

    def _described(self, assets: DataFrame) -> DataFrame:
        """Add each asset's stored metadata as the `held` column, which is null if the asset does not exist."""
        metadata_json = _file_action_column(_read_if_present, self._path("asset.json"))
        return assets.withColumn("held", F.from_json(metadata_json, _METADATA_SCHEMA))

    def _upload(
        self,
        pending: DataFrame,
        cells: DataFrame,
        tiles: DataFrame | None,
        grid: Grid,
        profile: geotiff.Profile,
        levels: int,
        run_id: str,
    ) -> DataFrame:
        """Build a lazy plan that writes the pending assets to this run's folders and returns one row per asset."""
        pending_cells = (
            cells.alias("cell")
            .join(pending, _asset_join_condition("cell"))
            .select("asset.*", *CELL_KEY, "value")
        )
        if tiles is None:
            paths = geotiff.tile_path(self._path(run_id))
            written_tiles = geotiff.write_tiles(
                pending_cells, grid, ASSET_COLUMNS, paths, profile, keep_going=True
            )
        else:
            written_tiles = self._copy_tiles(tiles, pending, run_id)
        return _aggregate_per_asset(
            written_tiles,
            (
                self._write_overviews(pending_cells, grid, levels, run_id)
                if levels
                else None
            ),
        )

    def _copy_tiles(
        self, tiles: DataFrame, pending: DataFrame, run_id: str
    ) -> DataFrame:
        tiles_to_copy = (
            tiles.alias("tile")
            .join(pending, _asset_join_condition("tile"))
            .selectExpr(
                "asset.*",
                "tile_no",
                "cell_count",
                "value_sum",
                "block_bytes",
                "file_path AS source",
            )
        )
        return (
            repartition_by_hash(tiles_to_copy, "source")
            .withColumn("file_path", geotiff.tile_path(self._path(run_id)))
            .withColumn("error", _file_action_column(_copy_file, "source", "file_path"))
        )

    def _commit(self, upload: Row) -> _PublishResult:
        """Commit a successful upload by creating `asset.json`. If another run committed first, compare recipes."""
        path = f"{self.folder}/{upload.asset_id}/asset.json"
        error = upload.error
        try:
            if error is None and files.create_once(
                self.spark, path, upload.description.encode()
            ):
                return _PublishResult(
                    upload.asset_id, "imported", upload.cell_count, upload.value_sum
                )
        except (OSError, Py4JJavaError) as exc:
            error = str(exc)
        if error is not None:
            return _PublishResult(upload.asset_id, f"failed - {error}")
        recipe_matches = (
            files.read_json(self.spark, path)["recipe"]
            == json.loads(upload.description)["recipe"]
        )
        return _PublishResult(
            upload.asset_id,
            "skipped" if recipe_matches else _CONFLICT_STATUS,
            was_held=True,
        )

    def _withdraw(self, asset_id: str, run_id: str) -> None:
        """Roll back this run's upload of an asset, unless `asset.json` shows that its commit did succeed."""
        folder = f"{self.folder}/{asset_id}"
        fs, metadata_path = files.hadoop_path(self.spark, f"{folder}/asset.json")
        if (
            not fs.exists(metadata_path)
            or files.read_json(self.spark, f"{folder}/asset.json").get("run") != run_id
        ):
            fs.delete(files.hadoop_path(self.spark, f"{folder}/{run_id}")[1], True)

    def _reported(self, results: DataFrame) -> DataFrame:
        return results.withColumn("uri", self._path()).selectExpr(
            *ASSET_COLUMNS,
            "IF(status = 'imported', 1, NULL) AS bands",
            "status",
            "IF(status = 'imported', cell_count, NULL) AS cell_count",
            "IF(status = 'imported', value_sum, NULL) AS value_sum",
            "uri",
            "was_held",
        )

    def _write_overviews(
        self, cells: DataFrame, grid: Grid, levels: int, run_id: str
    ) -> DataFrame:
        """Build a lazy plan that writes each asset's overviews and returns their metadata in the `levels` column."""
        means = layers.mean_overviews(
            cells.withColumnRenamed("value", "layer_value"), grid, levels, ["asset_id"]
        )
        part_indices = (
            F.expr(f"{axis} div {_OVERVIEW_FILE_SIDE}")
            for axis in ("coarse_row", "coarse_col")
        )
        uri = self._path(
            run_id,
            F.format_string("level_%02d/part_%d_%d.parquet", "level", *part_indices),
        ).alias("uri")
        file_keys = ["asset_id", "level", "uri"]
        partitioned = repartition_by_hash(
            means.select(
                "asset_id", "level", uri, "coarse_row", "coarse_col", "mean_value"
            ),
            *file_keys,
        )
        written_files = partitioned.groupBy(*file_keys).applyInArrow(
            _write_mean_files, _OVERVIEW_FILES_SCHEMA
        )
        grids = F.array(
            *(_grid_literal(grid.coarsened(2**level)) for level in range(levels + 1))
        )
        per_level = written_files.groupBy("asset_id", "level").agg(
            F.expr("sort_array(collect_list(uri)) AS uris"),
            F.expr("min(error) AS error"),
        )
        return (
            per_level.withColumn("grid", grids[F.col("level")])
            .groupBy("asset_id")
            .agg(
                F.expr("sort_array(collect_list(struct(level, grid, uris))) AS levels"),
                F.expr("min(error) AS overview_error"),
            )
        )

    def _record(self, records: DataFrame, record_type: str, file_stem: Column) -> None:
        path = F.format_string(
            f"%s/{CATALOG_ROOT}/%d/{record_type}/%s.json",
            F.lit(self.folder),
            "snapshot_year",
            file_stem,
        )
        lines = records.select(
            path.alias("path"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"),
        )
        lines.groupBy("path").applyInArrow(_write_lines, "path string").collect()

    def _records(self, record_type: str, schema: str) -> DataFrame:
        root = f"{self.folder}/{CATALOG_ROOT}"
        folders = (
            f"{root}/{year}/{record_type}"
            for year in files.list_names(self.spark, root)
        )
        folders = [folder for folder in folders if files.list_names(self.spark, folder)]
        return (
            self.spark.read.json(folders, schema)
            if folders
            else literal_rows(self.spark, [], schema)
        )


def _aggregate_per_asset(tiles: DataFrame, overviews: DataFrame | None) -> DataFrame:
    assets = tiles.groupBy(*ASSET_COLUMNS).agg(
        F.expr("min(error) AS error"),
        F.expr("sum(cell_count) AS cell_count"),
        F.expr("sum(value_sum) AS value_sum"),
        F.expr(
            "sort_array(collect_list(struct(tile_no, file_path AS uri, block_bytes AS bytes))) AS tiles"
        ),
    )
    if overviews is None:
        return assets.withColumn("levels", F.array())
    return assets.join(overviews, "asset_id").withColumn(
        "error", F.coalesce("error", "overview_error")
    )


def _with_metadata(
    uploads: DataFrame, grid: Grid, recipe: Column, run_id: str
) -> DataFrame:
    """Select what the driver needs to commit each asset. Safe to collect: at most years times weighted tags rows."""
    metadata = F.struct(
        F.col("asset_id").alias("id"),
        F.expr(
            f"named_struct('year', snapshot_year, 'resolution_m', {grid.res_m}, 'tag', tag) AS properties"
        ),
        F.expr("array(named_struct('id', 'b1')) AS bands"),
        F.lit("mean").alias("overview_policy"),
        _grid_literal(grid).alias("grid"),
        recipe.alias("recipe"),
        F.lit(run_id).alias("run"),
        *("cell_count", "value_sum", "tiles", "levels"),
    )
    return uploads.select(
        "asset_id",
        "error",
        "cell_count",
        "value_sum",
        F.to_json(metadata).alias("description"),
    )


def _grid_literal(grid: Grid) -> Column:
    return F.from_json(F.lit(json.dumps(grid.definition())), _GRID_SCHEMA)


def _asset_join_condition(alias: str) -> Column:
    return F.expr(
        f"{alias}.snapshot_year = asset.snapshot_year AND {alias}.tag <=> asset.tag"
    )


def _file_action_column(
    action: Callable[..., str | None], *columns: str | Column
) -> Column:
    """Apply `action` to each row. The UDF is nondeterministic so Spark won't duplicate it or move it past a filter."""

    @F.arrow_udf("string")
    def apply_action(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(action, *(array.to_pylist() for array in arrays)), pa.string()
        )

    return apply_action.asNondeterministic()(*columns)


def _read_if_present(path: str) -> str | None:
    if not files.exists_in_task(path):
        return None
    with files.open_in_task(path) as file:
        return file.read().decode()


def _copy_file(source: str, target: str) -> str | None:
    def write(stream: pa.NativeFile) -> None:
        with files.open_in_task(source) as source_file:
            shutil.copyfileobj(source_file, stream)

    return _try_create_file(target, write)


def _try_create_file(path: str, write: Callable[[pa.NativeFile], object]) -> str | None:
    try:
        with files.create_in_task(path) as stream:
            write(stream)
    except OSError as error:
        return str(error)
    return None


def _write_lines(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    path = key[0].as_py()
    if not files.exists_in_task(path):
        with files.create_in_task(path) as stream:
            for batch in batches:
                stream.write(
                    "".join(f"{line}\n" for line in batch["line"].to_pylist()).encode()
                )
    yield pa.record_batch({"path": [path]})


def _write_mean_files(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_key = dict(zip(("asset_id", "level", "uri"), key))

    def write(stream: pa.NativeFile) -> None:
        first_batch = next(batches).drop_columns(list(file_key))
        with pq.ParquetWriter(stream, first_batch.schema) as writer:
            writer.write_batch(first_batch)
            for batch in batches:
                writer.write_batch(batch.drop_columns(list(file_key)))

    error = pa.scalar(_try_create_file(file_key["uri"].as_py(), write), pa.string())
    yield pa.record_batch(
        {
            name: pa.repeat(value, 1)
            for name, value in {**file_key, "error": error}.items()
        }
    )


def _read_mean_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for asset_id, level, uri in zip(*batch.columns):
            with files.open_in_task(uri.as_py()) as file:
                for means in pq.ParquetFile(file).iter_batches(use_threads=False):
                    key_columns = {
                        "asset_id": pa.repeat(asset_id, len(means)),
                        "level": pa.repeat(level, len(means)),
                    }
                    yield pa.record_batch(
                        key_columns | dict(zip(means.schema.names, means.columns))
                    )
