"""Column expressions that build and parse layer and file names. Inputs are passed as column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridburn.grid import METRES_PER_DEGREE

_INVALID_ID_CHARS = "[^A-Za-z0-9_-]"

# A shard's file stem is `<layer>_<number>`. Input file names use three-digit shard numbers.
_SHARD_STEM = r"[^/]+_[0-9]{3}"
_RASTER_PATH = rf"\A([0-9]{{4}})/rasters/tile_([0-9]{{3}}|[1-9][0-9]{{3,8}})/({_SHARD_STEM}\.tif)\z"


def layer_name(tag: str | Column) -> Column:
    """Convert a tag to the layer name used in file names."""
    return F.translate(tag, "=:/@", "____")


def ascii_stem(name: str | Column) -> Column:
    """Replace characters that are not allowed in asset ids with underscores."""
    return F.regexp_replace(name, _INVALID_ID_CHARS, "_")


def folder_name(tag: str) -> Column:
    """Build a short ASCII folder name for a tag or layer, with a checksum to disambiguate similar names."""
    return F.expr(
        f"concat(regexp_replace(left({tag}, 80), '{_INVALID_ID_CHARS}', '_'), '-', lower(hex(crc32({tag}))))"
    )


def resolution_label(res: str) -> Column:
    """Convert a cell size in degrees to metres at the equator, rounded to the nearest ten."""
    return F.expr(f"try_cast(rint({res} * {METRES_PER_DEGREE} / 10) * 10 AS bigint)")


def shard_file_name(tag: str, shard: str) -> Column:
    """Build the CSV file name for a tag's shard, zero-padding the shard number to three digits."""
    return F.format_string("%s_%03d.csv", layer_name(tag), shard)


def is_shard_file_name(name: str) -> Column:
    """Check whether a name matches `<layer>_<three-digit shard number>.csv`."""
    return F.col(name).rlike(rf"\A{_SHARD_STEM}\.csv\z")


def parse_shard_name(name: str) -> dict[str, Column]:
    """Parse `layer` and `shard` from the name of a shard's CSV or raster file.

    All trailing three-digit groups are stripped from the layer, and the last is the shard number.
    """
    return {
        "layer": F.regexp_replace(name, r"(_[0-9]{3})*_[0-9]{3,}\.[a-z]+\z", ""),
        "shard": F.regexp_extract(name, r"_([0-9]{3,})\.[a-z]+\z", 1).try_cast("int"),
    }


def parse_raster_path(path: str) -> dict[str, Column]:
    """Parse `snapshot_year`, `tile_no` and `file_name` from `YEAR/rasters/tile_N/STEM.tif`.

    The numeric columns are null if the path does not match.
    """
    return {
        "snapshot_year": F.regexp_extract(path, _RASTER_PATH, 1).try_cast("int"),
        "tile_no": F.regexp_extract(path, _RASTER_PATH, 2).try_cast("int"),
        "file_name": F.regexp_extract(path, _RASTER_PATH, 3),
    }


def extract_year_from_path(path: str) -> Column:
    """Extract the year from the innermost directory named like `2024` or `snapshot_year=2024`."""
    return F.regexp_extract(path, r".*[/=](-?[0-9]+)/", 1).try_cast("int")
