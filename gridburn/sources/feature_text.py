"""Readers for feature text files: UTF-8, one line of WKT and tags per feature, one folder per year."""

from pyspark.sql import DataFrame, SparkSession

from gridburn.functions import geometry, names
from gridburn.operators.features import parse_features
from gridburn.operators.joins import salted_join
from gridburn.sources.listing import list_files
from gridburn.sources.text_lines import read_lines

SUFFIXES = (".txt", ".txt.bz2", ".txt.gz")


def read_feature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files in the year folders under `folder` as `snapshot_year` and `line`, ignoring other files."""
    return read_files(
        list_files(spark, folder, SUFFIXES).withColumn(
            "snapshot_year", names.extract_year_from_path("file_path")
        )
    )


def read_files(listing: DataFrame) -> DataFrame:
    """Read each listed `file_path` as `snapshot_year` and `line`. Uncompressed and bzip2 files are splittable."""
    file_years = listing.select("file_path", "snapshot_year")
    lines = salted_join(
        read_lines(listing), file_years, ["file_path"], spread_by=["split"]
    )
    return lines.selectExpr("snapshot_year", r"trim(TRAILING '\r' FROM line) AS line")


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse valid feature lines into `snapshot_year`, `geom_type`, `wkt` and a `tags` map."""
    features = parse_features(read_feature_lines(spark, folder))
    return features.select(
        "snapshot_year",
        geometry.geometry_type_name("wkt").alias("geom_type"),
        "wkt",
        "tags",
    )
