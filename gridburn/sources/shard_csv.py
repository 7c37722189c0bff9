"""Read and write CSV shards: `<layer>_<NNN>.csv` files of `WKT,BURN` records, in one folder per year."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridburn.functions import names
from gridburn.operators import shards
from gridburn.operators.joins import broadcast_if_small, salted_join
from gridburn.runtime import materialize, repartition_by_hash, with_column_once
from gridburn.sources import csv_records, files
from gridburn.sources.listing import list_files

SCHEMA = "WKT string, BURN int"

_WRITE_RESULT_SCHEMA = (
    "snapshot_year int, tag string, shard int, file_name string, burn int, file_path string, "
    "row_count bigint, wkt_chars bigint, first_line_no bigint, last_line_no bigint"
)
_SHARD_KEYS = ("snapshot_year", "tag", "shard", "file_name", "burn", "file_path")
_HEADER_PATTERN = r'(?i)\A"?WKT"?,"?BURN"?(?:,|\z)'


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records under `<folder>/<year>/`, adding `snapshot_year`, `shard_file`, `layer` and `shard`."""
    files_df = list_files(spark, folder, (".csv",)).withColumn(
        "snapshot_year", names.extract_year_from_path("file_path")
    )
    return read_files(with_shard_names(files_df.drop("length")))


def with_shard_names(files_df: DataFrame) -> DataFrame:
    """Add `shard_file`, `layer` and `shard` columns parsed from `file_path`."""
    named_df = files_df.withColumn(
        "shard_file", F.substring_index("file_path", "/", -1)
    )
    return named_df.withColumns(names.parse_shard_name("shard_file"))


def read_files(files_df: DataFrame) -> DataFrame:
    """Read `wkt` and `burn` from each record of each `file_path`, keeping the listing's other columns.

    Files of any name and size are read in splits, and quoted fields may contain line breaks. The header
    is detected by its content. Empty fields and non-integer burn values become null.
    """
    files_df = materialize(files_df)
    records_df = csv_records.read_records(files_df).where(
        ~F.left("record", F.lit(16)).rlike(_HEADER_PATTERN)
    )
    fields_df = with_column_once(
        records_df,
        "record",
        F.array(*(csv_records.field("record", index) for index in (0, 1))),
    )
    typed_df = fields_df.selectExpr(
        "file_path",
        "nullif(record[0], '') AS wkt",
        "try_cast(record[1] AS int) AS burn",
    )
    joined_df = salted_join(typed_df, files_df, ["file_path"], spread_by=["wkt"])
    return joined_df.select(*files_df.drop("file_path").columns, "wkt", "burn")


def summarise_shards(records_df: DataFrame) -> DataFrame:
    """Aggregate `read_shards` output into per-file record counts, missing-field counts and totals."""
    return records_df.groupBy("snapshot_year", "shard_file", "layer", "shard").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(coalesce(wkt, '') = '') AS missing_wkt"),
        F.expr("count_if(burn IS NULL) AS missing_burn"),
        F.expr("coalesce(sum(length(wkt)), 0) AS wkt_chars"),
        F.expr("coalesce(sum(burn), 0) AS burn_sum"),
    )


def split_into_shards(
    records_df: DataFrame, weights_df: DataFrame, shard_size: int, folder: str
) -> DataFrame:
    """Return a lazy plan that writes shards per year and tag in `line_no` order and yields one row per file.

    A tag whose file names would collide with another tag's is written to its own subfolder.
    """
    records_df = materialize(
        records_df.select("line_no", "snapshot_year", "tag", "weight", "wkt")
    )
    tags_per_layer = F.count("*").over(Window.partitionBy(names.layer_name("tag")))
    subfolders_df = weights_df.select(
        "tag", F.when(tags_per_layer > 1, names.folder_name("tag")).alias("subfolder")
    )
    sharded_df = shards.assign_shards(
        records_df, shards.fit_line_bucketizer(records_df), shard_size
    )
    return write_shards(
        sharded_df.join(broadcast_if_small(subfolders_df), "tag"), folder
    )


def write_shards(records_df: DataFrame, folder: str) -> DataFrame:
    """Return a lazy plan that writes weighted records to their `shard` files and yields one row per file.

    Files are written to `<folder>/<year>/`, or to `subfolder` within it when that column is not null.
    Spark formats the lines; Python only streams them out, because Spark cannot set output file names.
    """
    file_name = names.shard_file_name("tag", "shard")
    escaped_wkt_sql = """IF(wkt RLIKE r'[",\\r\\n]', concat('"', replace(wkt, '"', '""'), '"'), wkt)"""
    lines_df = records_df.withColumns(
        {
            "file_name": file_name,
            "file_path": F.concat_ws(
                "/", F.lit(folder), "snapshot_year", "subfolder", file_name
            ),
        }
    ).selectExpr(
        "snapshot_year",
        "tag",
        "int(shard) AS shard",
        "file_name",
        "weight AS burn",
        "file_path",
        "line_no",
        "length(wkt) AS chars",
        f"binary(concat({escaped_wkt_sql}, ',', string(weight), '\\n')) AS text",
    )
    shuffled_df = repartition_by_hash(lines_df, *_SHARD_KEYS).sortWithinPartitions(
        *_SHARD_KEYS, "line_no"
    )
    return shuffled_df.groupBy(*_SHARD_KEYS).applyInArrow(
        _write_shard, _WRITE_RESULT_SCHEMA
    )


def _write_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = dict(zip(_SHARD_KEYS, key))
    row_count, wkt_chars, line_numbers = 0, 0, []
    with files.create_in_task(shard["file_path"].as_py()) as stream:
        stream.write(b"WKT,BURN\n")
        for batch in batches:
            stream.write(b"".join(batch["text"].to_numpy(zero_copy_only=False)))
            row_count += batch.num_rows
            wkt_chars += pc.sum(batch["chars"]).as_py()
            line_numbers += [batch["line_no"][0].as_py(), batch["line_no"][-1].as_py()]
    stats = {
        "row_count": row_count,
        "wkt_chars": wkt_chars,
        "first_line_no": line_numbers[0],
        "last_line_no": line_numbers[-1],
    }
    yield pa.record_batch(
        {name: pa.array([value]) for name, value in (shard | stats).items()}
    )
