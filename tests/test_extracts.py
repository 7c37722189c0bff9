"""Test range joins, windowed raster reads and internal GeoTIFF overviews."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from gridburn import runtime
from gridburn.grid import Grid
from gridburn.plans import extracts
from gridburn.runtime import materialize
from gridburn.sources import geotiff, geotiff_blocks
from gridburn.sources.listing import list_files
from tests import encoders
from tests.model import formats, text
from tests.support import (
    assert_same_rows,
    write_files,
    write_tables,
)

GRID = Grid(west=-10.0, north=50.0, res=0.25, width=150, height=110, tile_side=100)
WINDOWS_SCHEMA = "window_id int, top bigint, bottom bigint, left bigint, right bigint"


def make_dense_raster(grid=GRID):
    return (
        np.arange(grid.height * grid.width).reshape(grid.height, -1)
        % 301
        * (np.arange(grid.width) % 3 > 0)
    )


def write_grid(spark, folder, profile):
    cells = [
        (row, col, int(value))
        for (row, col), value in np.ndenumerate(make_dense_raster())
        if value
    ]
    cells = spark.createDataFrame(
        cells, "cell_row bigint, cell_col bigint, value bigint"
    )
    path = geotiff.tile_path(F.lit(str(folder)), F.lit("a.tif"))
    return geotiff.write_tiles(cells, GRID, [], path, profile).collect()


def test_overlapping_zone_pairs_are_not_materialized(spark, tmp_path, monkeypatch):
    def make_triangle(x, y, side):
        return f"POLYGON(({x} {y},{x + side} {y},{x} {y + side},{x} {y}))"

    def sample_point():
        return rng.uniform(10, 10.2), rng.uniform(20, 20.2)

    # Feature sizes range from one cell to more than a window, and the zones span multiple windows.
    rng = random.Random(0)
    lines = [
        f"{make_triangle(*sample_point(), rng.choice([0.02, 0.2, 0.4]))} zone=park"
        for _ in range(12)
    ]
    lines += [
        f"{make_triangle(10.1 + n / 1e5, 20.1, 0.006)} zone=park,road=street"
        for n in range(200)
    ]
    lines += [
        f"{make_triangle(*sample_point(), side)} road=street"
        for side in [0.0001, 0.01, 0.03] * 30 + [0.15, 0.25, 0.4] * 2
    ]
    rows = [(line_no, 2024, "town", line, None) for line_no, line in enumerate(lines)]
    tables = write_tables(
        tmp_path, feature_lines=rows, tag_weights=[("road=street", 3, None)]
    )
    materialized, original_store = [], runtime._store
    monkeypatch.setattr(
        runtime,
        "_store",
        lambda *args: materialized.append(original_store(*args)) or materialized[-1],
    )
    expected = text.match_features_to_zones(tables)
    assert_same_rows(extracts.match_features_to_zones(spark, tables.folder), expected)
    assert sum(df.count() for df in materialized) < len(expected) / 3


def test_matches_features_to_areas_from_separate_table(spark, built, tmp_path):
    areas = {
        "near": "POLYGON((9.99 19.99,10.02 19.99,10.02 20.03,9.99 19.99))",
        "far": "POINT(-70 -70)",
    }
    areas_df = spark.createDataFrame(
        [*areas.items(), ("cut", "POINT(")], "zone_id string, wkt string"
    )
    areas_df.write.parquet(f"{tmp_path}/a")
    expected = [
        (name, *row)
        for name, wkt in areas.items()
        for row in text.features_in_zone(built, wkt)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        extracts.match_features_to_areas(spark, built.folder, f"{tmp_path}/a"), expected
    )


def test_windowed_reads_match_filtered_raster_and_skip_other_blocks(spark, tmp_path):
    def read_windows(*windows):
        pixels_df = geotiff_blocks.read_windows(
            files_df, spark.createDataFrame(windows, WINDOWS_SCHEMA), GRID
        )
        return pixels_df.select("window_id", "cell_row", "cell_col", "pixel")

    write_grid(spark, tmp_path, geotiff.Profile(sample_type="uint16", block_side=16))
    # Inject synthetic corruption into the block covering rows and columns 16 to 31.
    content = bytearray((tmp_path / "a_tile_001.tif").read_bytes())
    content[next(formats.read_tiff_directories(content))[324][8]] ^= 0xFF
    write_files(tmp_path, {"a_tile_001.tif": content})
    files_df = list_files(spark, str(tmp_path)).select("file_path")

    windows = [(1, 0, 15, 0, 149), (2, 32, 109, 17, 120), (3, 32, 109, 17, 120)]
    windows += [(4, 99, 100, 99, 100), (5, 20, 20, 32, 32)]
    expected = [
        (window_id, row, col, float(value))
        for (row, col), value in np.ndenumerate(make_dense_raster())
        for window_id, top, bottom, left, right in windows
        if value and top <= row <= bottom and left <= col <= right
    ]
    assert_same_rows(read_windows(*windows), expected)
    with pytest.raises(Exception, match="a_tile_001.tif cannot be read"):
        read_windows((1, 31, 31, 31, 31))


def test_request_clipping_uses_file_georeferencing(spark, tmp_path):
    grid = Grid.covering((0, 0, 3, 3), res=0.01)
    origin = grid.west + 50 * grid.res, grid.north - 20 * grid.res
    pixels = {(0, 0): 1, (5, 7): 200, (5, 90): 3}
    rasters = {
        "2024/any name.tif": (origin, 0.01),
        "2023/shifted.tif": ((origin[0] + 0.004, origin[1]), 0.01),
    }
    write_files(
        tmp_path / "tiles",
        {
            name: encoders.encode_tiff(pixels, (99, 9), *georef)
            for name, georef in rasters.items()
        },
    )
    bounds = origin[0] + 0.025, -5.0, origin[0] + 0.5, 9.0
    tables = write_tables(
        tmp_path,
        run_requests=[(year, year, 5.0, *bounds, None, None) for year in (2024, 2020)],
    )
    clipped_df = extracts.cut_raster_windows(
        spark, tables.folder, str(tmp_path / "tiles"), grid
    )
    assert_same_rows(clipped_df, [(2024, 25, 57, 25, 5, 200)])
    write_tables(tmp_path, run_requests=[(1, 2023, None, *bounds, None, None)])
    with pytest.raises(ValueError, match="shifted.tif does not lie on the grid"):
        extracts.cut_raster_windows(spark, tables.folder, str(tmp_path / "tiles"), grid)


@pytest.mark.parametrize(
    ("profile", "stored"),
    [
        (
            geotiff.Profile(nodata=-1, sample_type="float32", block_side=32, levels=7),
            np.float32,
        ),
        (
            geotiff.Profile(compression="none", block_side=48, levels=2),
            lambda mean: min(int(mean + 0.5), 255),
        ),
    ],
)
def test_internal_overviews_use_mean_resampling(spark, tmp_path, profile, stored):
    written = write_grid(spark, tmp_path, profile)
    assert sum(row.value_sum for row in written) == make_dense_raster().sum()
    content = (tmp_path / "a_tile_002.tif").read_bytes()
    tile = make_dense_raster()[:100, 100:]
    images = list(formats.read_tiff_directories(content))
    assert [tags.get(254) for tags in images] == [None] + [(1,)] * profile.levels
    assert images[0][33922][3:5] == (15.0, 50.0) and images[0].get(42113) == (
        profile.nodata and (b"-1\0",)
    )
    for level, tags in enumerate(images):
        rows, cols = (range(0, side, 2**level) for side in tile.shape)
        means = [
            [stored(tile[r : r + 2**level, c : c + 2**level].mean()) for c in cols]
            for r in rows
        ]
        assert list(tags) == sorted(tags) and tags[322] == (profile.block_side,)
        assert formats.read_tiff_image(content, tags).tolist() == means


@pytest.mark.parametrize(
    "setting",
    [
        {"sample_type": "int64"},
        {"compression": "jpeg"},
        {"block_side": 100},
        {"nodata": -1},
        {"nodata": 0.5},
    ],
)
def test_profile_rejects_unsupported_setting(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        geotiff.Profile(**setting)


def test_pixel_equal_to_nodata_fails_export_and_leaves_no_files(spark, tmp_path):
    with pytest.raises(Exception, match="has the nodata value"):
        write_grid(spark, tmp_path, geotiff.Profile(nodata=255))
    assert not list(tmp_path.iterdir())
