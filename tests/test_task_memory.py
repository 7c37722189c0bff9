"""Tests for Python worker memory usage when reading and writing sparse rasters."""

import tracemalloc

from pyspark.sql import functions as F

from gridburn.grid import Grid
from gridburn.sources import geotiff

GRID = Grid(west=0.0, north=50.0, res=0.001, width=3200, height=1600, tile_side=320)
NUM_BLOCKS = 20_000


def profile_arrow_task(func, df):
    """Run a mapInArrow function on a single batch and return its output row count and peak memory in bytes."""
    batches = df.toArrow().combine_chunks().to_batches()
    tracemalloc.start()
    try:
        return sum(map(len, func(iter(batches)))), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_sparse_raster_io_has_bounded_peak_memory(spark, tmp_path, monkeypatch):
    cells = spark.range(NUM_BLOCKS).selectExpr(
        "id div 200 * 16 AS cell_row", "id % 200 * 16 AS cell_col", "7 AS value"
    )
    monkeypatch.setattr(
        type(cells), "mapInArrow", lambda df, func, schema: profile_arrow_task(func, df)
    )
    path = geotiff.tile_path(F.lit(str(tmp_path)), F.lit("a.tif"))
    file_count, peak_write_bytes = geotiff.write_tiles(
        cells, GRID, [], path, geotiff.Profile(block_side=16)
    )
    files_df = spark.read.load(str(tmp_path), "binaryFile").withColumnRenamed(
        "path", "file_path"
    )
    row_count, peak_read_bytes = geotiff.scan(files_df)
    assert (file_count, row_count) == (GRID.tile_count, GRID.tile_count + NUM_BLOCKS)
    assert peak_write_bytes < 4 << 20 and peak_read_bytes < 4 << 20
