"""Schemas and loaders for a run's input tables. Each is a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from gridburn.sources import files

SCHEMAS = {
    "feature_lines": (
        "line_no bigint, snapshot_year int, extract_name string, line string, "
        "exported_at timestamp_ntz"
    ),
    "tag_weights": "tag string, weight int, draft_weight int",
    "shard_rows": "row_id bigint, snapshot_year int, shard_file string, wkt string, burn int",
    "tile_pixels": (
        "tag string, snapshot_year int, tile_no int, shard int, px_row bigint, px_col bigint, "
        "pixel int, written_at timestamp_ntz"
    ),
    "raster_files": "file_path string, written_at timestamp_ntz, content binary",
    "map_nodes": "node_id bigint, lon double, lat double, tags map<string,string>",
    "map_ways": "way_id bigint, refs array<bigint>, tags map<string,string>",
    "map_relations": (
        "relation_id bigint, members array<struct<kind:string,ref:bigint,role:string>>, "
        "tags map<string,string>"
    ),
    "snapshot_files": (
        "file_id bigint, url string, piece_no bigint, fetched_at timestamp_ntz, "
        "expected_bytes bigint, resumed_from bigint, content binary"
    ),
    "snapshot_listing": (
        "url string, mirror string, snapshot_date date, status int, redirect_url string, "
        "redirect_status int"
    ),
    "run_requests": (
        "request_id bigint, snapshot_year int, res double, xmin double, ymin double, "
        "xmax double, ymax double, tile_deg int, merged_only boolean"
    ),
    "asset_catalog": "asset_id string, asset_type string, created_at timestamp_ntz",
}

# Spark's minimum split size for a file scan.
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path within the input folder."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def load_for_decoding(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table whose rows are expensive to decode, repartitioning if needed to use all cores."""
    return repartition_if_small(
        load(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def load_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream, processing files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A streaming source rejects the path of a single file, but accepts a glob pattern that matches it.
    return repartition_if_small(
        reader.parquet(table_path(data_dir, f"{{{table_name}}}")),
        table_path(data_dir, table_name),
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table only if it is too small to produce an input split for every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = files.is_smaller_than(
        df.sparkSession, path, num_cores * _MIN_SPLIT_BYTES
    )
    return df.repartition(num_cores, df.columns[0]) if is_small else df


def input_fingerprint(
    spark: SparkSession, data_dir: str, table_names: list[str], *settings: object
) -> str:
    """Return a digest that changes whenever any of the tables or settings change."""
    return files.fingerprint(
        spark,
        [table_path(data_dir, table_name) for table_name in table_names],
        *settings,
    )
