"""Parallel scans of map snapshots: OSM PBF (`.pbf`) and bzip2-compressed OSM XML (`.bz2`).

Each download in a table is decoded by one task. Files in a folder can be full planet dumps, so PBF files
use the `osm_pbf` data source and large XML files are read in splits. A scan returns one row per
entity, and a row of kind `problem` for each file that is incomplete or fails to decode. Decoders
stream, so a file may emit entities before it fails; `separate_problems` filters those out.
"""

import io
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gridburn.operators.entities import MapData
from gridburn.operators.joins import broadcast_if_small
from gridburn.operators.snapshots import IS_COMPLETE
from gridburn.runtime import materialize, repartition_by_hash
from gridburn.sources import entity_batches, files, osm_pbf, osm_xml
from gridburn.sources.listing import list_files
from gridburn.sources.osm_pbf_source import read_pbf
from gridburn.sources.osm_xml_splits import scan_splits

SUFFIXES = (".pbf", ".bz2")
SPLIT_BYTES = 1 << 20


def scan_downloads(
    downloads_df: DataFrame, key_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Decode rows that hold a file's `url`, `expected_bytes` and `content`, keeping their `key_columns`."""
    content_df = downloads_df.selectExpr(
        *key_columns, "url AS name", f"IF({IS_COMPLETE}, content, NULL) AS content"
    )
    return _scan(
        content_df.selectExpr("*", "coalesce(length(content), 0) AS length"),
        key_columns,
    )


def scan_folder(
    spark: SparkSession,
    folders: str | Sequence[str],
    suffixes: tuple[str, ...] = SUFFIXES,
    split_bytes: int | None = None,
) -> DataFrame:
    """Decode the snapshot files under the given folders, keeping each entity's `file_path`."""
    readers = {
        suffix: read_pbf if suffix.endswith(".pbf") else _read_xml
        for suffix in suffixes
    }
    scans = (
        reader(spark, folders, suffix, split_bytes)
        for suffix, reader in readers.items()
    )
    return reduce(DataFrame.unionByName, scans)


def _read_xml(
    spark: SparkSession,
    folders: str | Sequence[str],
    suffix: str,
    split_bytes: int | None,
) -> DataFrame:
    """Read XML files, trying a split read first for any file larger than one core's share of the total bytes.

    If a file's splits fail validation, a single task reads it instead, so results never depend on file size.
    """
    files_df = list_files(spark, folders, (suffix,))
    bytes_per_core = (
        files_df.agg(F.sum("length")).first()[0] or 0
    ) // spark.sparkContext.defaultParallelism
    large_files_df = files_df.where(
        f"length > {max(bytes_per_core, split_bytes or SPLIT_BYTES)}"
    )
    split_entities_df, completed_paths = scan_splits(
        spark, [row.file_path for row in large_files_df.collect()]
    )
    remaining_files_df = files_df.where(~F.col("file_path").isin(completed_paths))
    scanned_df = _scan(
        remaining_files_df.withColumn("name", F.col("file_path")), ["file_path"]
    )
    return scanned_df.unionByName(split_entities_df) if completed_paths else scanned_df


def separate_problems(
    scanned_df: DataFrame, key_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split a scan into the entities of valid files and one `problem` row per failed file."""
    materialized_df = materialize(scanned_df)
    problems_df = materialized_df.where("kind = 'problem'").select(
        key_column, "problem"
    )
    valid_df = materialized_df.drop("problem").join(
        broadcast_if_small(problems_df.select(key_column)), key_column, "left_anti"
    )
    return valid_df, problems_df.groupBy(key_column).agg(
        F.expr("min(problem) AS problem")
    )


def as_map_data(entities_df: DataFrame, scope: Sequence[str] = ()) -> MapData:
    """Split scanned entities into the node, way and relation tables used to assemble geometry."""

    def select_kind(kind: str, *columns: str) -> DataFrame:
        return entities_df.where(f"kind = '{kind}'").selectExpr(
            *scope, f"entity_id AS {kind}_id", *columns, "tags"
        )

    return MapData(
        select_kind("node", "lon", "lat"),
        select_kind("way", "refs"),
        select_kind("relation", "members"),
        scope,
    )


def _scan(files_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Decode each row's `content`, or the file at `name` if that column is absent. `length` is its size in bytes."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_keyed_rows(batches, key_columns)
        keyed_batches = (
            entity_batches.prepend_key_columns(key, entities)
            for row, key in rows
            for entities in _decode_file(row)
        )
        return entity_batches.coalesce_batches(keyed_batches)

    schema = StructType(
        [
            *(files_df.schema[key] for key in key_columns),
            *from_arrow_schema(entity_batches.SCHEMA),
        ]
    )
    return repartition_by_hash(files_df, *key_columns).mapInArrow(
        decode_partition, schema
    )


def _iter_keyed_rows(
    batches: Iterator[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[dict, dict]]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0], {
                key: batch[key][index] for key in key_columns
            }


def _decode_file(row: dict) -> Iterator[pa.RecordBatch]:
    with (
        io.BytesIO(row["content"] or b"")
        if "content" in row
        else files.open_in_task(row["name"])
    ) as file:
        decoder = (
            osm_pbf.decode(file, 0, row["length"])
            if row["name"].endswith(".pbf")
            else osm_xml.decode(file)
        )
        yield from entity_batches.catch_decode_errors(
            decoder, is_complete=row["length"] > 0
        )
