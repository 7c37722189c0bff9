"""Distributed recursive file listing, one directory level at a time."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.runtime import literal_rows, materialize
from gridburn.sources import files

_LISTING_SCHEMA = (
    "file_path string, length bigint, modified_ns bigint, is_folder boolean"
)


def list_files(
    spark: SparkSession, folders: str | Sequence[str], suffixes: tuple[str, ...] = ("",)
) -> DataFrame:
    """Return the `file_path` and `length` of every file under `folders` that ends with one of `suffixes`.

    Spark's built-in listing collects all files on the driver, and skips empty files and names that
    start with `_` or `.`. This listing includes them, so a failed file delivery can be detected.
    """
    return (
        list_files_with_mtime(spark, folders)
        .where(has_suffix(suffixes))
        .drop("modified_ns")
    )


def list_files_with_mtime(
    spark: SparkSession, folders: str | Sequence[str]
) -> DataFrame:
    """Like `list_files`, but return all files and include their modification time, `modified_ns`."""
    folders = [folders] if isinstance(folders, str) else folders
    roots = [
        (files.qualify_path(spark, folder), None, None, True) for folder in folders
    ]
    entries = current_level = literal_rows(spark, roots, _LISTING_SCHEMA)
    folder_count = len(roots)
    while folder_count:
        parents = current_level.where("is_folder").repartition(
            min(folder_count, spark.sparkContext.defaultParallelism)
        )
        current_level = materialize(parents.mapInArrow(_list_folders, _LISTING_SCHEMA))
        entries = entries.union(current_level)
        folder_count = current_level.where("is_folder").count()
    return entries.where("NOT is_folder").drop("is_folder")


def has_suffix(suffixes: Sequence[str]) -> Column:
    """Return a predicate that is true when `file_path` ends with one of `suffixes`."""
    return F.array_contains(F.array(*map(F.col("file_path").endswith, suffixes)), True)


def listing_fingerprint() -> Column:
    """Return an aggregate hash of `list_files_with_mtime` rows that changes when a file is added, removed or modified."""
    return F.expr(
        "lower(hex(coalesce(bit_xor(xxhash64(file_path, length, modified_ns)), 0)))"
    )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch["file_path"].to_pylist():
            entries = files.list_in_task(folder)
            yield pa.record_batch(
                {
                    "file_path": pa.array(
                        (f"{folder}/{entry.base_name}" for entry in entries),
                        pa.string(),
                    ),
                    "length": pa.array((entry.size for entry in entries), pa.int64()),
                    "modified_ns": pa.array(
                        (entry.mtime_ns for entry in entries), pa.int64()
                    ),
                    "is_folder": pa.array(
                        (not entry.is_file for entry in entries), pa.bool_()
                    ),
                }
            )
