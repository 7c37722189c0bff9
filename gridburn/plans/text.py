"""Jobs that parse, shard and audit exported feature text."""

from pyspark.sql import DataFrame, SparkSession

from gridburn.functions import tags
from gridburn.grid import STANDARD_GRID, Grid
from gridburn.operators import audits, features, shards
from gridburn.operators.years import filter_years, get_distinct_years
from gridburn.plans.common import load_features, load_records
from gridburn.runtime import materialize, resolve_output_folder
from gridburn.sources import files, shard_csv
from gridburn.sources.store import Table, YearTable
from gridburn.sources.tables import input_fingerprint, load, load_for_decoding

SHARD_SIZE = 1_000_000


def parse_feature_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every feature's tags, with the number of times each key occurs in its line."""
    features_with_keys = load_features(spark, data_dir).withColumn(
        "keys", tags.extract_tag_keys("tag_text")
    )
    pair_count_expr = "size(keys) - size(array_remove(keys, tag_key)) AS pair_count"
    return features.explode_tags(features_with_keys).selectExpr(
        "line_no", *features.TAG_PAIR_COLUMNS, pair_count_expr
    )


def match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feature to the weights of its tags that appear in `tag_weights`."""
    return load_records(spark, data_dir).select(
        "line_no", "tag", "snapshot_year", "weight", "wkt"
    )


def assign_shards(
    spark: SparkSession, data_dir: str, shard_size: int = 100
) -> DataFrame:
    """Number the records in input order within each year and tag, and assign them to shards."""
    records = materialize(
        load_records(spark, data_dir).select("line_no", "tag", "snapshot_year")
    )
    return shards.assign_shards(
        records,
        shards.fit_line_bucketizer(load(spark, data_dir, "feature_lines")),
        shard_size,
    )


def split_text_to_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shard_size: int = SHARD_SIZE,
    years: list[int] | None = None,
) -> DataFrame:
    """Write the weighted features of `years` (default: all) as per-tag CSV shards. Returns one row per shard.

    A year is complete once its shard manifest is committed. Completed years are skipped,
    and incomplete years are reprocessed into a new folder.
    """
    fingerprint = input_fingerprint(
        spark, data_dir, ["feature_lines", "tag_weights"], shard_size
    )
    folder = f"{resolve_output_folder(spark, out_dir)}/shards/{fingerprint}"

    def write_shards(pending_years: list[int]) -> DataFrame:
        records = filter_years(load_records(spark, data_dir), pending_years)
        weights = load(spark, data_dir, "tag_weights")
        return shard_csv.split_into_shards(
            records, weights, shard_size, f"{folder}/csv/{files.generate_unique_name()}"
        )

    years = years or get_distinct_years(load(spark, data_dir, "feature_lines"))
    return YearTable(spark, folder).complete(years, write_shards).drop("file_path")


def feature_line_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Count the exported lines that are used and those dropped at each step. Malformed lines are quarantined."""
    lines = load_for_decoding(spark, data_dir, "feature_lines")
    weights = load(spark, data_dir, "tag_weights")
    counts, malformed = audits.audit_lines(lines, weights, grid)
    Table(spark, f"{resolve_output_folder(spark, out_dir)}/quarantined_lines").write(
        malformed
    )
    return counts


def unweighted_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags whose key is in `tag_weights` but whose value has no weight, to help maintain that table."""
    return audits.find_unweighted_tags(
        load_features(spark, data_dir), load(spark, data_dir, "tag_weights")
    )


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the most frequent tags in each export, to anticipate shard skew and missing weights.

    Includes every tag with a relative frequency of at least `support`, and none below `support - error`.
    """
    return audits.find_frequent_tags(load_features(spark, data_dir), support, error)


def line_length_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the length in kilometres of road, rail and other linear infrastructure per year and extract."""
    lines = load_for_decoding(spark, data_dir, "feature_lines").where(
        "contains(line, 'LINESTRING')"
    )
    return audits.sum_line_lengths(
        features.build_weighted_shapes(lines, load(spark, data_dir, "tag_weights"))
    )
