"""Build year folders that contain a mix of snapshots, text exports, CSV shards and other files.

Each year starts from the most advanced stage it has input files for. Every stage is persisted by
year, along with a digest of the input files and settings, so a resumed run recomputes a year only
if those have changed.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.functions import names
from gridburn.grid import STANDARD_GRID, Grid
from gridburn.operators import entities, features, layers
from gridburn.operators.layers import YEAR_KEY
from gridburn.operators.years import filter_years
from gridburn.plans.common import (
    partition_cells_by_layer,
    rasterize_shard_files,
    list_year_files,
    report_unbuilt_years,
    with_year_folder,
    write_shards_in_read_order,
)
from gridburn.plans.text import SHARD_SIZE
from gridburn.runtime import literal_rows, resolve_output_folder, scratch_scope
from gridburn.sources import feature_text, files
from gridburn.sources import snapshots as scans
from gridburn.sources.listing import has_suffix, listing_fingerprint
from gridburn.sources.store import YearTable
from gridburn.sources.weights import read_weights

# Input kinds in order of precedence, most advanced stage first.
_SOURCE_KINDS = ("csv", "text", "snapshot")
_SNAPSHOT_SUFFIXES = (".osm.pbf", ".osm.bz2")
_STRIP_SCHEMA = "snapshot_year int, tag string, weight int, cell_row bigint, strip bigint, mask bigint"


def finish_folders(
    spark: SparkSession,
    folder: str,
    weights_file: str,
    out_dir: str | None = None,
    grid: Grid = STANDARD_GRID,
    shard_size: int = SHARD_SIZE,
    cleanup: bool = False,
) -> DataFrame:
    """Build each year in `<folder>/<year>/` from its CSV shards, falling back to its text export, then its snapshot.

    Shards are `.csv` files that have a shard file name or are in a `csvs` folder. Text exports are
    non-empty `.txt` files, and snapshots end in `.osm.pbf` or `.osm.bz2`. Other files are ignored. Writes
    the tag layers and the total, and returns the total with each year's input kind in `started_from`.
    Years that cannot be built are logged and reported. See `FolderRun.finish` for what `cleanup` deletes.
    """
    return FolderRun(spark, folder, weights_file, out_dir, grid, shard_size).finish(
        cleanup
    )


class _YearInput(NamedTuple):
    kind: str
    year_folders: list[str]
    source: str


class FolderRun:
    """A single run of `finish_folders` that can be resumed after `draw` or after a failure."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weights_file: str,
        out_dir: str | None = None,
        grid: Grid = STANDARD_GRID,
        shard_size: int = SHARD_SIZE,
    ):
        self.spark = spark
        self.folder = folder
        self.out = resolve_output_folder(spark, out_dir)
        self.weights_file = weights_file
        self.grid = grid
        self.shard_size = shard_size
        self._made_here: dict[int, list[str]] = defaultdict(list)

    def draw(self) -> None:
        """Process every year up to and including rasterization, then stop."""
        with scratch_scope(self.spark):
            self._survey()
            self._drawn(self._unfinished())

    def finish(self, cleanup: bool = False) -> DataFrame:
        """Run the remaining stages and return the stored totals.

        With `cleanup`, delete the shards and intermediates this run created for each successful year, even
        those written before it was resumed. Input files and files from other runs are never deleted.
        """
        with scratch_scope(self.spark):
            self._survey()
            strips = self._drawn(self._unfinished())
            report_unbuilt_years(self.spark, self.out, self._unbuilt)
            built_digests = self._sources(self._starts.keys() - self._unbuilt.keys())
            (layers_stage, total_stage), grid_definition = (
                self._results(),
                self.grid.definition(),
            )
            layers_stage.update(
                built_digests,
                lambda years: partition_cells_by_layer(filter_years(strips, years)),
                grid=grid_definition,
            )
            totals = total_stage.update(
                built_digests,
                lambda years: layers.sum_strips(filter_years(strips, years)),
                grid=grid_definition,
            )
        if cleanup:
            self._clean_up(built_digests.keys() & self._made_here.keys())
        input_kinds = [
            (year, year_input.kind) for year, year_input in self._starts.items()
        ]
        return totals.join(
            literal_rows(
                self.spark, input_kinds, "snapshot_year int, started_from string"
            ),
            list(YEAR_KEY),
        )

    def _survey(self) -> None:
        """Refresh the file listing and select the input for each year."""
        listing = list_year_files(self.spark, self.folder).withColumn(
            "name", F.substring_index("file_path", "/", -1)
        )
        is_shard = names.is_shard_file_name("name") | F.col("file_path").rlike(
            r"/csvs/[^/]*\.csv\z"
        )
        kind = (
            F.when(is_shard, "csv")
            .when(has_suffix([".txt"]) & (F.col("length") > 0), "text")
            .when(has_suffix(_SNAPSHOT_SUFFIXES), "snapshot")
        )
        self._files, self._weights = listing.withColumn("kind", kind), read_weights(
            self.spark, self.weights_file
        )
        file_groups = (
            self._files.groupBy(*YEAR_KEY, "kind")
            .agg(F.collect_set("year_folder"), listing_fingerprint())
            .collect()
        )
        weights_digest, self._starts = features.weights_digest(self._weights), {}
        for kind in _SOURCE_KINDS:
            for year, _, year_folders, fingerprint in (
                row for row in file_groups if row.kind == kind
            ):
                source_digest = (
                    files.digest(fingerprint)
                    if kind == "csv"
                    else files.digest(fingerprint, weights_digest)
                )
                self._starts.setdefault(
                    year, _YearInput(kind, year_folders, source_digest)
                )
        years = {row.snapshot_year for row in file_groups}
        self._unbuilt = dict.fromkeys(
            years - self._starts.keys(), "no shards, text or snapshot"
        )

    def _sources(self, years: Collection[int], *settings: object) -> dict[int, str]:
        """Return a digest of each year's input files and the given settings, which default to the grid."""
        return {
            year: files.digest(self._starts[year].source, settings or self.grid)
            for year in years
        }

    def _starting_from(self, kind: str, years: Collection[int]) -> list[int]:
        return [year for year in years if self._starts[year].kind == kind]

    def _listed(self, kind: str, years: Collection[int]) -> DataFrame:
        return filter_years(self._files.where(F.col("kind") == kind), years).select(
            *YEAR_KEY, "file_path"
        )

    def _results(self) -> tuple["_Stage", "_Stage"]:
        layers_stage = _Stage(
            self.spark, f"{self.out}/layers_{self.grid.res_m}m", ["layer"]
        )
        return layers_stage, _Stage(self.spark, f"{self.out}/total_{self.grid.res_m}m")

    def _unfinished(self) -> set[int]:
        return {
            year
            for stage in self._results()
            for year in stage.unfinished(self._sources(self._starts))
        }

    def _intermediate(
        self,
        name: str,
        source_digests: Mapping[int, str],
        build: Callable,
        *partition_by: str,
    ) -> DataFrame:
        stage = _Stage(self.spark, f"{self.out}/work/{name}", partition_by)
        pending_years = stage.unfinished(source_digests)
        stage_df = stage.update(source_digests, build)
        for year in pending_years:
            self._made_here[year].append(stage.latest_folder(year))
        return stage_df

    def _drawn(self, years: Collection[int]) -> DataFrame:
        """Return the rasterized strips for the given years, skipping any whose snapshot fails to decode."""
        decoded = None
        if snapshot_years := self._starting_from("snapshot", years):
            decoded = self._intermediate(
                "entities",
                self._sources(snapshot_years, "decoded"),
                self._decode,
                "kind",
            )
            self._unbuilt |= dict(
                decoded.where("kind = 'problem'")
                .groupBy(*YEAR_KEY)
                .agg(F.min("problem"))
                .collect()
            )

        def rasterize_years(pending_years: list[int]) -> DataFrame:
            strips = literal_rows(self.spark, [], _STRIP_SCHEMA)
            csv_years, text_years, entity_years = (
                self._starting_from(kind, pending_years) for kind in _SOURCE_KINDS
            )
            if csv_years or text_years:
                strips = strips.unionByName(self._draw_shards(csv_years, text_years))
            if entity_years:
                strips = strips.unionByName(
                    self._draw_entities(filter_years(decoded, entity_years))
                )
            return strips

        return self._intermediate(
            "strips", self._sources(set(years) - self._unbuilt.keys()), rasterize_years
        )

    def _decode(self, years: list[int]) -> DataFrame:
        year_folders = [
            folder for year in years for folder in self._starts[year].year_folders
        ]
        scanned = scans.scan_folder(self.spark, year_folders, _SNAPSHOT_SUFFIXES)
        return with_year_folder(scanned, self.folder).drop("year_folder")

    def _draw_entities(self, decoded: DataFrame) -> DataFrame:
        assembly = entities.assemble_geometries(
            entities.mark_wanted_by_keys(
                scans.as_map_data(decoded, YEAR_KEY), self._weights
            )
        )
        return layers.rasterize_layers(
            entities.build_entity_shapes(assembly, self._weights), self.grid
        )

    def _draw_shards(self, csv_years: list[int], split: list[int]) -> DataFrame:
        shard_files = self._listed("csv", csv_years)
        if split:
            written_shards = self._intermediate(
                "shards", self._sources(split, self.shard_size), self._split
            )
            shard_files = shard_files.union(
                written_shards.select(*YEAR_KEY, "file_path")
            )
        return rasterize_shard_files(
            shard_files, F.col("snapshot_year").isin(csv_years), self.grid, self.out
        )

    def _split(self, years: list[int]) -> DataFrame:
        folder = f"{self.out}/work/csv/{files.generate_unique_name()}"
        for year in years:
            self._made_here[year].append(f"{folder}/{year}")
        parsed = features.parse_features(
            feature_text.read_files(self._listed("text", years))
        )
        records = features.match_weights(parsed, self._weights)
        return write_shards_in_read_order(
            records, self._weights, self.shard_size, folder
        )

    def _clean_up(self, years: Collection[int]) -> None:
        """Invalidate the years in each stage before deleting their files, so later runs never rely on missing files."""
        for name in ("entities", "shards", "strips"):
            _Stage(self.spark, f"{self.out}/work/{name}").forget(years)
        for path in (path for year in years for path in self._made_here.pop(year)):
            fs, hadoop_path = files.hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)


class _Stage(YearTable):
    """A table that tracks the source digest each year was built from."""

    def unfinished(self, source_digests: Mapping[int, str]) -> list[int]:
        stored_digests = self.properties.get("made_from", {})
        return sorted(
            year
            for year, digest in source_digests.items()
            if stored_digests.get(str(year)) != digest
        )

    def update(
        self,
        source_digests: Mapping[int, str],
        build: Callable[[list[int]], DataFrame],
        **properties,
    ) -> DataFrame:
        """Overwrite years whose digest is new or changed with the output of `build`, then return all requested years."""
        if (pending_years := self.unfinished(source_digests)) or not self.version:
            updated_digests = self.properties.get("made_from", {}) | {
                str(year): source_digests[year] for year in pending_years
            }
            self.replace(
                build(pending_years),
                pending_years,
                made_from=updated_digests,
                **properties,
            )
        return filter_years(self.read(), source_digests)

    def latest_folder(self, year: int) -> str:
        return f"{self._data_folder(self.attempt)}/snapshot_year={year}"

    def forget(self, years: Collection[int]) -> None:
        stored_digests = self.properties.get("made_from", {})
        remaining_digests = {
            year: digest
            for year, digest in stored_digests.items()
            if int(year) not in years
        }
        if remaining_digests != stored_digests:
            self._commit(
                self.attempt,
                self._head["schema"],
                self.properties | {"made_from": remaining_digests},
            )
