"""Read listed text files line by line, in splits, regardless of file name.

Spark's text reader handles most files, but it silently skips names that start with `_` or
`.`, and fails on some others. Only those files fall back to Python tasks, which also read in splits.
"""

import bz2
import gzip
import io
import math
import re
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.runtime import literal_rows, repartition_by_hash
from gridburn.settings import limit_listing_parallelism, text_split_bytes
from gridburn.sources import files

_LINE_SCHEMA = "file_path string, split bigint, line string"
_DECOMPRESSORS = {"bz2": bz2.open, "gz": gzip.open}
_BYTES_PER_BATCH = 4 << 20


def read_lines(files_df: DataFrame) -> DataFrame:
    """Read each `line` of each fully qualified `file_path`, without its line feed. Invalid UTF-8 becomes U+FFFD.

    Sorting by `split` and then `line_no` gives the line order within a file. The paths are
    collected to the driver, as in any file scan.
    """
    spark = files_df.sparkSession
    paths = {row.file_path for row in files_df.select("file_path").collect()}
    unsupported_paths = set(filter(_unsupported_path_pattern(spark).search, paths))
    scans = [
        reader(spark, sorted(subset))
        for reader, subset in (
            (_read_lines_in_jvm, paths - unsupported_paths),
            (_read_lines_in_python, unsupported_paths),
        )
        if subset
    ]
    lines_df = (
        reduce(DataFrame.union, scans)
        if scans
        else literal_rows(spark, [], _LINE_SCHEMA)
    )
    return lines_df.withColumn("line_no", F.monotonically_increasing_id())


def _unsupported_path_pattern(spark: SparkSession) -> re.Pattern:
    """Build a regex for hidden files, colons after the URI authority, and non-ASCII local paths on a non-UTF-8 JVM."""
    jvm_uses_utf8 = spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
    return re.compile(
        r"/[_.][^/]*\Z|(?<![:/])/.*:|:/(?!/).*:"
        + ("" if jvm_uses_utf8 else r"|^file:.*[^\0-~]"),
        re.DOTALL,
    )


def _read_lines_in_jvm(spark: SparkSession, paths: list[str]) -> DataFrame:
    with limit_listing_parallelism(spark):
        text_df = spark.read.text(
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths], lineSep="\n"
        )
    return text_df.selectExpr(
        "replace(url_decode(replace(_metadata.file_path, '+', '%2B')), ':///', ':/') AS file_path",
        "_metadata.file_block_start AS split",
        "make_valid_utf8(value) AS line",
    )


def _read_lines_in_python(spark: SparkSession, paths: list[str]) -> DataFrame:
    split_bytes = text_split_bytes(spark)
    paths_df = repartition_by_hash(
        literal_rows(spark, [(path,) for path in paths], "file_path string"),
        "file_path",
    )
    splits_df = paths_df.mapInArrow(
        partial(_plan_splits, split_bytes=split_bytes), "file_path string, split bigint"
    )
    return repartition_by_hash(splits_df, "file_path", "split").mapInArrow(
        partial(_read_splits, split_bytes=split_bytes), _LINE_SCHEMA
    )


def _plan_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["file_path"].to_pylist():
            with files.open_in_task(path) as file:
                size = (
                    1
                    if path.rpartition(".")[2] in _DECOMPRESSORS
                    else file.seek(0, io.SEEK_END)
                )
            starts = pa.array(range(0, size, split_bytes), pa.int64())
            yield pa.record_batch(
                {"file_path": pa.repeat(path, len(starts)), "split": starts}
            )


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(*batch.columns):
            for lines in _read_split_lines(path.as_py(), start.as_py(), split_bytes):
                split_columns = {
                    "file_path": pa.repeat(path, len(lines)),
                    "split": pa.repeat(start, len(lines)),
                }
                yield pa.record_batch({**split_columns, "line": lines})


def _read_split_lines(path: str, start: int, size: int) -> Iterator[list[str]]:
    with files.open_in_task(path) as file:
        if decompress := _DECOMPRESSORS.get(path.rpartition(".")[2]):
            file, size = decompress(file), math.inf
        elif start:
            file.seek(start - 1)
            size -= len(file.readline()) - 1
        encoding = "utf-8" if start else "utf-8-sig"
        while size > 0 and (data := file.read(min(size, _BYTES_PER_BATCH))):
            data += b"" if data.endswith(b"\n") else file.readline()
            yield data.decode(encoding, "replace").removesuffix("\n").split("\n")
            size, encoding = size - len(data), "utf-8"
