"""Streaming jobs over append-only, file-based input tables.

Each job processes the available files and returns the stored result. Rerunning it with the same
`out_dir` resumes from the checkpoint; with `follow` it runs continuously. Restarting with different
weights is rejected, since the stored rows would be inconsistent with the new ones.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.grid import CELL_KEY, STANDARD_GRID
from gridburn.operators import features, layers, strips
from gridburn.operators.layers import LAYER_KEY, YEAR_KEY
from gridburn.plans.common import pin_weights
from gridburn.plans.text import SHARD_SIZE
from gridburn.runtime import repartition_by_range, resolve_output_folder
from gridburn.sources import shard_csv
from gridburn.sources.store import UnitTable
from gridburn.sources.tables import load, load_stream
from gridburn.streaming import sinks

FILES_PER_BATCH = 10_000

# Stored rasters are read and rewritten by region. Each region is one tile of this grid.
_REGION_GRID = replace(STANDARD_GRID, tile_side=4096)
_YEAR_REGION_KEYS = (*YEAR_KEY, "region")
_EXTRACT_GROUPS = 32


def stream_infrastructure_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Update the index incrementally as feature lines arrive, so completed regions can be used early.

    Totals and their underlying layers are stored in separate partitions and committed atomically.
    Each tag counts only once per cell.
    """
    weights = load(spark, data_dir, "tag_weights")

    def with_partition_columns(df: DataFrame, part: str) -> DataFrame:
        return df.withColumns(
            {"part": F.lit(part), "region": _REGION_GRID.tile_of_cell()}
        )

    def to_layer_rows(layer_strips: DataFrame) -> DataFrame:
        return with_partition_columns(
            layer_strips.selectExpr("*", "strip * 64 AS cell_col"), "layers"
        )

    def aggregate_batch(lines: DataFrame) -> DataFrame:
        return to_layer_rows(
            layers.rasterize_layers(
                features.build_weighted_shapes(lines, weights), STANDARD_GRID
            )
        )

    def merge(df: DataFrame) -> DataFrame:
        return to_layer_rows(
            strips.merge_strips(df.where("part = 'layers'"), [*LAYER_KEY, "weight"])
        )

    def compute_totals(df: DataFrame) -> DataFrame:
        return with_partition_columns(
            layers.sum_strips(df.drop("cell_col", "part", "region")), "totals"
        )

    table = UnitTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/live_index",
        _YEAR_REGION_KEYS,
        ["part", *_YEAR_REGION_KEYS],
    )
    pin_weights(weights, table.path)
    lines = load_stream(spark, data_dir, "feature_lines", files_per_batch)
    stored = sinks.upsert_stream(
        lines, table, aggregate_batch, merge, follow, derive=compute_totals
    )
    return stored.where("part = 'totals'").select(
        *YEAR_KEY, *CELL_KEY, "total", "layer_count"
    )


def stream_mosaic_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Merge tile rasters into the stored tag layers as workers deliver them, keeping each cell's maximum value."""

    def merge(cells: DataFrame) -> DataFrame:
        return (
            cells.groupBy(*LAYER_KEY, *CELL_KEY)
            .agg(
                F.expr("max(layer_value) AS layer_value"),
                F.expr("max(last_written_at) AS last_written_at"),
            )
            .withColumn("region", _REGION_GRID.tile_of_cell())
        )

    def aggregate_batch(pixels: DataFrame) -> DataFrame:
        grid_pixels = layers.map_pixels_to_grid(pixels, STANDARD_GRID)
        return merge(
            grid_pixels.withColumnsRenamed(
                {"pixel": "layer_value", "written_at": "last_written_at"}
            )
        )

    table = UnitTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/live_layers",
        _YEAR_REGION_KEYS,
        _YEAR_REGION_KEYS,
    )
    pixels = load_stream(spark, data_dir, "tile_pixels", files_per_batch)
    return sinks.upsert_stream(pixels, table, aggregate_batch, merge, follow).drop(
        "region"
    )


def stream_hourly_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Monitor a running export by counting lines, features and weighted features per extract and export hour."""
    weights = load(spark, data_dir, "tag_weights")
    group_keys = ["extract_name", "hour_start"]

    def merge(counts: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("line_count", "feature_count", "weighted_count")
        )
        return (
            counts.groupBy(group_keys)
            .agg(*sums)
            .withColumn("extract_group", F.crc32("extract_name") % _EXTRACT_GROUPS)
        )

    def aggregate_batch(lines: DataFrame) -> DataFrame:
        flagged_lines = features.mark_listed(
            features.split_lines(lines.where("exported_at IS NOT NULL")),
            weights,
            "line_no",
        )
        return merge(
            flagged_lines.selectExpr(
                "extract_name",
                # Avoid date_trunc, which converts through the session time zone and is affected by DST gaps.
                "timestampadd(HOUR, hour(exported_at), CAST(date(exported_at) AS timestamp_ntz)) AS hour_start",
                "1 AS line_count",
                "IF(size(tags) > 0, 1, 0) AS feature_count",
                "IF(is_listed, 1, 0) AS weighted_count",
            )
        )

    table = UnitTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/hourly_intake",
        ["extract_group"],
        ["extract_group"],
    )
    pin_weights(weights, table.path)
    lines = load_stream(spark, data_dir, "feature_lines", files_per_batch)
    return sinks.upsert_stream(lines, table, aggregate_batch, merge, follow).drop(
        "extract_group"
    )


def stream_split_to_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shard_size: int = SHARD_SIZE,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Append incoming feature lines to CSV files partitioned by year and tag. Return a summary row per partition.

    The file sink's metadata log tracks committed files, so records are written exactly once.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/live_shards"
    weights = load(spark, data_dir, "tag_weights")
    pin_weights(weights, folder)
    lines = load_stream(spark, data_dir, "feature_lines", files_per_batch)
    records = features.match_weights(features.parse_features(lines), weights)
    repartitioned = repartition_by_range(records, *LAYER_KEY, "line_no")
    csv_rows = repartitioned.selectExpr(
        "wkt AS WKT", "weight AS BURN", *YEAR_KEY, "url_encode(tag) AS tag"
    )
    options = {"path": f"{folder}/csv", "header": True, "escape": '"'}
    writer = (
        csv_rows.writeStream.format("csv")
        .partitionBy(*LAYER_KEY)
        .options(**options, maxRecordsPerFile=shard_size)
    )
    sinks.run_stream(writer, f"{folder}/checkpoint", follow)

    written = spark.read.csv(
        schema=f"{shard_csv.SCHEMA}, snapshot_year int, tag string", **options
    )
    return written.groupBy(*YEAR_KEY, F.expr("url_decode(tag) AS tag")).agg(
        F.expr("max(BURN) AS burn"),
        F.expr("count(*) AS row_count"),
        F.expr("sum(length(WKT)) AS wkt_chars"),
    )
