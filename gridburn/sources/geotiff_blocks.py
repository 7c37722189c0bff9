"""Block-level GeoTIFF reads, either for given windows or for every overview level.

A first pass reads only each file's image file directories (IFDs). Spark then determines which blocks
are required, and tasks fetch only those by offset. A file or required block that cannot be decoded
fails the job.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from gridburn.grid import EPSG, Grid
from gridburn.operators import boxes
from gridburn.operators.joins import salted_join
from gridburn.runtime import materialize, repartition_by_hash
from gridburn.sources import files, tiff

_IMAGE_KEYS = ("file_path", "level")
_IMAGE_SCHEMA = (
    "file_path string, level int, height int, width int, block_height int, block_width int, "
    "res double, res_y double, west double, north double, epsg int"
)
_BLOCK_SCHEMA = "file_path string, level int, block_no bigint, rows array<int>, cols array<int>, values array<double>"
_BLOCKS_PER_ROW_SQL = "((width - 1) div block_width + 1)"
_BLOCKS_PER_SPLIT = 4096
_BATCH_PIXELS = 1 << 20
_TOLERANCE_CELLS = 0.001


def describe_images(file_listing: DataFrame) -> DataFrame:
    """Return one row per `file_path` and `level` with its image size, block size and level 0 georeferencing."""
    images = _flat_map_files(
        repartition_by_hash(file_listing.select("file_path"), "file_path"),
        _read_image_metadata,
        _IMAGE_SCHEMA,
    )
    return materialize(images.join(file_listing, "file_path"))


def read_levels(file_listing: DataFrame) -> DataFrame:
    """Return the non-empty pixels of every level as `px_row`, `px_col` and `pixel`, with the `describe_images` columns."""
    images = describe_images(file_listing)
    block_count = f"{_BLOCKS_PER_ROW_SQL} * ((height - 1) div block_height + 1)"
    splits = images.selectExpr(
        *_IMAGE_KEYS,
        f"{block_count} AS block_count",
        f"explode(sequence(0, ({block_count} - 1) div {_BLOCKS_PER_SPLIT})) AS share",
    )
    block_numbers = f"sequence(share * {_BLOCKS_PER_SPLIT}, least((share + 1) * {_BLOCKS_PER_SPLIT}, block_count) - 1)"
    read_tasks = repartition_by_hash(splits, *_IMAGE_KEYS, "share").selectExpr(
        *_IMAGE_KEYS, f"{block_numbers} AS numbers"
    )
    decoded = materialize(_flat_map_files(read_tasks, _blocks, _BLOCK_SCHEMA))
    return _explode_pixels(
        salted_join(decoded, images, _IMAGE_KEYS, spread_by=["block_no"])
    )


def read_windows(
    file_listing: DataFrame, windows: DataFrame, grid: Grid, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per window and non-empty pixel inside it, with `cell_row`, `cell_col` and `pixel`.

    A window spans grid rows `top` to `bottom` and columns `left` to `right`, and is joined to the
    listed files on `keys`. Files are positioned by their own georeferencing, and any file that intersects
    a window must be aligned to the grid. Each block is decoded once, even if several windows overlap it.
    """
    images = _with_grid_position(describe_images(file_listing).where("level = 0"), grid)
    windows = materialize(windows)
    windows_with_bbox = windows.withColumn(
        "window_box", F.expr(_cell_bbox_sql("top", "bottom", "left", "right", grid))
    )
    pairs = materialize(
        boxes.join_meeting(windows_with_bbox, "window_box", images, "file_box", keys)
    )
    if misaligned := pairs.where("NOT is_on_grid").first():
        raise ValueError(
            f"{misaligned.file_path} does not lie on the grid {grid.definition()}"
        )

    def block_range_sql(low: str, high: str, origin: str, dimension: str) -> str:
        start = f"greatest({low} - {origin}, 0)"
        end = f"least({high} - {origin}, {dimension} - 1)"
        return f"explode(sequence({start} div block_{dimension}, {end} div block_{dimension}))"

    window_blocks = (
        pairs.selectExpr(
            "*",
            f"{block_range_sql('top', 'bottom', 'first_row', 'height')} AS block_row",
        )
        .selectExpr(
            "*",
            f"{block_range_sql('left', 'right', 'first_col', 'width')} AS block_col",
        )
        .withColumn(
            "block_no", F.expr(f"block_row * {_BLOCKS_PER_ROW_SQL} + block_col")
        )
        .select(*windows.columns, *_IMAGE_KEYS, "block_no", "first_row", "first_col")
    )
    distinct_blocks = window_blocks.selectExpr(
        *_IMAGE_KEYS, "block_no", f"block_no div {_BLOCKS_PER_SPLIT} AS share"
    ).distinct()
    read_tasks = (
        repartition_by_hash(distinct_blocks, *_IMAGE_KEYS, "share")
        .groupBy(*_IMAGE_KEYS, "share")
        .agg(F.collect_list("block_no").alias("numbers"))
    )
    decoded = materialize(_flat_map_files(read_tasks, _blocks, _BLOCK_SCHEMA))
    return (
        _explode_pixels(
            salted_join(
                window_blocks,
                decoded,
                [*_IMAGE_KEYS, "block_no"],
                spread_by=windows.columns,
            )
        )
        .selectExpr(
            *windows.columns,
            "first_row + px_row AS cell_row",
            "first_col + px_col AS cell_col",
            "pixel",
        )
        .where(
            "cell_row >= top AND cell_row <= bottom AND cell_col >= left AND cell_col <= right"
        )
    )


def _with_grid_position(images: DataFrame, grid: Grid) -> DataFrame:
    """Add each file's grid origin (`first_row`, `first_col`), `is_on_grid` flag and `file_box` in degrees."""
    res = f"{grid.res!r}D"
    row = f"({grid.north!r}D - north) / {res}"
    col = f"(west - ({grid.west!r}D)) / {res}"
    alignment_errors = [f"{row} - rint({row})", f"{col} - rint({col})"]
    alignment_errors += [f"height * (res_y / {res} - 1)", f"width * (res / {res} - 1)"]
    return images.selectExpr(
        "* EXCEPT (res, res_y, west, north, epsg)",
        f"floor(rint({row})) AS first_row",
        f"floor(rint({col})) AS first_col",
        f"epsg <=> {EPSG} AND greatest(abs({'), abs('.join(alignment_errors)})) <= {_TOLERANCE_CELLS} AS is_on_grid",
        "struct(west AS xmin, north - height * res_y AS ymin, west + width * res AS xmax, north AS ymax) AS file_box",
    )


def _cell_bbox_sql(top: str, bottom: str, left: str, right: str, grid: Grid) -> str:
    """Return SQL for the bounding box of a cell range, using cell centres so that adjacent files do not match."""
    xmin, xmax = (
        f"{grid.west!r}D + ({col} + 0.5D) * {grid.res!r}D" for col in (left, right)
    )
    ymin, ymax = (
        f"{grid.north!r}D - ({row} + 0.5D) * {grid.res!r}D" for row in (bottom, top)
    )
    return f"struct({xmin} AS xmin, {ymin} AS ymin, {xmax} AS xmax, {ymax} AS ymax)"


def _explode_pixels(blocks: DataFrame) -> DataFrame:
    exploded = blocks.selectExpr("*", "posexplode(`values`) AS (place, pixel)")
    with_coords = exploded.selectExpr(
        "*", "bigint(`rows`[place]) AS px_row", "bigint(cols[place]) AS px_col"
    )
    return with_coords.drop("place", *tiff.Pixels._fields)


def _flat_map_files(
    read_tasks: DataFrame,
    read_fn: Callable[[BinaryIO, dict], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Open each row's `file_path`, call `read_fn` with the file and the row, and flatten the results."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def read_rows(task: dict) -> Iterator[dict]:
        with files.open_in_task(task["file_path"]) as file:
            try:
                yield from (task | row for row in read_fn(file, task))
            except tiff.DECODE_ERRORS as error:
                raise ValueError(
                    f"{task['file_path']} cannot be read: {error!r}"
                ) from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size_in_pixels = [], 0
        tasks = (task.as_py() for batch in batches for task in batch.to_struct_array())
        for row in (row for task in tasks for row in read_rows(task)):
            rows.append(row)
            size_in_pixels += 100 + len(row.get("values", ()))
            if size_in_pixels >= _BATCH_PIXELS:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, size_in_pixels = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return read_tasks.mapInArrow(read_partition, schema)


def _read_image_metadata(file: BinaryIO, task: dict) -> Iterator[dict]:
    base_image = tiff.Reader(file)
    for level in range(base_image.level_count):
        image = tiff.Reader(file, level) if level else base_image
        sizes = zip(
            ("height", "width", "block_height", "block_width"),
            (*image.size, *image.block_size),
        )
        yield {**base_image.header._asdict(), "level": level, **dict(sizes)}


def _blocks(file: BinaryIO, task: dict) -> Iterator[dict]:
    for block_no, pixels in tiff.Reader(file, task["level"]).blocks(
        sorted(task["numbers"])
    ):
        yield {
            "block_no": block_no,
            **pixels._asdict(),
            "values": pixels.values.astype(np.float64),
        }
