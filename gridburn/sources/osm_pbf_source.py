"""The `osm_pbf` Spark data source, which scans folders of PBF files in parallel.

    ways = read_pbf(spark, "planet/", where="kind = 'way'")

It returns one row per entity with its `file_path`, plus a row of kind `problem` for each file split
that is empty or cannot be decoded. Filters on `kind` and `file_path` are pushed down, so excluded kinds
are not decoded and excluded files are not opened. Large files are split at blob boundaries, and small
files are packed into shared partitions.
"""

import json
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    In,
    InputPartition,
    Not,
    StringContains,
    StringEndsWith,
    StringStartsWith,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gridburn.sources import entity_batches, files, osm_pbf

SUFFIX = ".pbf"

_SMALLEST_SPLIT = 1 << 20
_LARGEST_SPLIT = 32 << 20
_OPEN_COST_BYTES = 1 << 16


def read_pbf(
    spark: SparkSession,
    folders: str | Sequence[str],
    suffix: str = SUFFIX,
    split_bytes: int | None = None,
    where: Column | str = "true",
) -> DataFrame:
    """Read the rows matching `where` from the files under `folders` that end with `suffix`.

    If `split_bytes` is not set, the split size targets a few splits per core. Only `where` is pushed
    down to the scan. Spark reuses one planned reader for all queries on a loaded DataFrame, so a filter
    pushed down by one query would drop rows from the others.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PbfSource)
    qualified_paths = [
        files.qualify_path(spark, folder)
        for folder in ([folders] if isinstance(folders, str) else folders)
    ]
    options = {
        "suffix": suffix,
        "split_bytes": split_bytes or 0,
        "splits": 4 * spark.sparkContext.defaultParallelism,
    }
    df = spark.read.load(
        format=PbfSource.name(), folders=json.dumps(qualified_paths), **options
    )
    # Pushdown barrier: this predicate is always true, but Spark cannot push later filters past it.
    return df.where(where).where(F.spark_partition_id() >= 0)


class PbfSource(DataSource):
    """OSM PBF data source. Load it through `read_pbf`, which sets the required options."""

    @classmethod
    def name(cls) -> str:
        return "osm_pbf"

    def schema(self) -> StructType:
        return from_arrow_schema(
            entity_batches.SCHEMA.insert(0, pa.field("file_path", pa.string()))
        )

    def reader(self, schema: StructType) -> "PbfReader":
        return PbfReader(self.options)


class PbfReader(DataSourceReader):
    """Reads partitions of (path, start, stop) splits, each covering the blobs that start in that byte range."""

    def __init__(self, options: Mapping[str, str]):
        self.folders = json.loads(options["folders"])
        self.suffix = options["suffix"]
        self.split_bytes = int(options["split_bytes"])
        self.splits = int(options["splits"])
        self.filters: dict[tuple[str, ...], list[Filter]] = {
            ("kind",): [],
            ("file_path",): [],
        }

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Record the filters usable for pruning. Spark must still apply them all, as `problem` rows ignore `kind` filters."""
        for condition in filters:
            column = (
                condition.child if isinstance(condition, Not) else condition
            ).attribute
            if column in self.filters and _evaluate_filter(condition, "") is not None:
                self.filters[column].append(condition)
        return filters

    def partitions(self) -> list[InputPartition]:
        file_sizes = {
            path: size
            for folder in self.folders
            for path, size in files.walk_in_task(folder)
            if path.endswith(self.suffix) and self._passes("file_path", path)
        }
        target_bytes = (
            sum(size + _OPEN_COST_BYTES for size in file_sizes.values()) // self.splits
        )
        split_bytes = self.split_bytes or min(
            max(target_bytes, _SMALLEST_SPLIT), _LARGEST_SPLIT
        )
        partitions, partition_bytes = [[]], 0
        for path, size in sorted(file_sizes.items()):
            for start in range(0, max(size, 1), split_bytes):
                if partition_bytes >= split_bytes:
                    partitions.append([])
                    partition_bytes = 0
                partitions[-1].append((path, start, min(start + split_bytes, size)))
                partition_bytes += min(split_bytes, size - start) + _OPEN_COST_BYTES
        return [InputPartition(splits) for splits in partitions]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return entity_batches.coalesce_batches(
            batch for split in partition.value for batch in self._decode(*split)
        )

    def _decode(self, path: str, start: int, stop: int) -> Iterator[pa.RecordBatch]:
        kinds = [
            kind for kind in entity_batches.ENTITY_KINDS if self._passes("kind", kind)
        ]
        with files.open_in_task(path) as file:
            for batch in entity_batches.catch_decode_errors(
                osm_pbf.decode(file, start, stop, kinds), is_complete=stop > 0
            ):
                yield entity_batches.prepend_key_columns(
                    {"file_path": pa.scalar(path)}, batch
                )

    def _passes(self, column: str, value: str) -> bool:
        return all(
            _evaluate_filter(condition, value) for condition in self.filters[column,]
        )


def _evaluate_filter(condition: Filter, value: str) -> bool | None:
    """Return whether a value matches a filter, or None if the filter type is unsupported."""
    match condition:
        case EqualTo(_, expected) | EqualNullSafe(_, expected):
            return value == expected
        case In(_, allowed_values):
            return value in allowed_values
        case StringStartsWith(_, prefix):
            return value.startswith(prefix)
        case StringEndsWith(_, suffix):
            return value.endswith(suffix)
        case StringContains(_, substring):
            return substring in value
        case Not(child) if (
            child_matches := _evaluate_filter(child, value)
        ) is not None:
            return not child_matches
    return None
