"""Parallel GeoTIFF source and sink for sparse rasters."""

import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from gridburn.functions import names
from gridburn.grid import BLOCK_SIZE, EPSG, Grid
from gridburn.operators.joins import broadcast_if_small
from gridburn.operators.layers import apply_overflow_policy
from gridburn.operators.strips import run_mask_sql, explode_strips
from gridburn.runtime import materialize, repartition_by_hash
from gridburn.sources import files, tiff
from gridburn.sources.listing import list_files

_INT_LIST_TYPE = pa.list_(pa.int32())
_SCAN_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_header": pa.bool_(),
        "error": pa.string(),
        **dict.fromkeys(["width", "height", "bands", "epsg", "nodata"], pa.int32()),
        **dict.fromkeys(["res", "res_y", "west", "north"], pa.float64()),
        **dict.fromkeys(tiff.Pixels._fields, _INT_LIST_TYPE),
    }
)
SPLIT_BYTES = 4 << 20
_BATCH_PIXELS = 1 << 20
# Cap the rows per batch: even a single-pixel block takes over a kilobyte as Python objects.
_BATCH_ROWS = 512
# Fixed memory overhead of a decoded block's arrays, expressed in pixels.
_PIXELS_PER_BUFFERED_BLOCK = 32
_RES_TOLERANCE = 1e-9
_CORNER_TOLERANCE_CELLS = 0.001
_MAX_BLOCK_SIDE = 1024
_MAX_LEVELS = 30
_BLOCK_KEYS = ("level", "block_row", "block_col")


@dataclass(frozen=True)
class Profile:
    """Raster write options. Unsupported settings raise a ValueError.

    Values too large for an integer `sample_type` are handled by the `overflow` policy (see
    `cast_to_byte`). Rasters whose keys match the SQL condition `wide` use unsigned 32-bit samples
    instead, which preserves their values. `levels` is the number of mean-resampled overviews per file.
    A value that would be written as `nodata`, and therefore masked, fails the job.
    """

    overflow: str = "saturate"
    wide: str = "false"
    nodata: float | None = None
    sample_type: str = "uint8"
    compression: str = "deflate"
    block_side: int = BLOCK_SIZE
    levels: int = 0

    def __post_init__(self):
        choices = {
            "sample_type": tiff.SAMPLE_TYPES,
            "compression": tuple(tiff.COMPRESSIONS),
            "block_side": range(16, _MAX_BLOCK_SIDE + 1, 16),
            "levels": range(_MAX_LEVELS + 1),
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be in {allowed}, not {getattr(self, name)!r}"
                )
        with np.errstate(all="ignore"):
            stored_nodata = np.float64(self.nodata or 0).astype(self.sample_type)
        if not np.array_equal(float(stored_nodata), self.nodata or 0, equal_nan=True):
            raise ValueError(f"nodata {self.nodata} is no value of {self.sample_type}")

    def encoding(self, is_wide: bool) -> tiff.Encoding:
        """Return the block encoding for a raster."""
        return tiff.Encoding(
            "uint32" if is_wide else self.sample_type, self.compression, self.block_side
        )

    def sample(self, value_col: str) -> Column:
        """Return an expression that converts a value column to the sample to store."""
        sample = F.col(value_col).cast(
            "float" if self.sample_type == "float32" else "double"
        )
        if np.issubdtype(self.sample_type, np.integer):
            limits = np.iinfo(self.sample_type)
            rounded = f"greatest(round({value_col}), {limits.min})"
            sample = F.when(F.expr(self.wide), F.expr(rounded)).otherwise(
                apply_overflow_policy(rounded, limits.max, self.overflow)
            )
        if self.nodata:
            nodata_error = F.raise_error(f"a pixel has the nodata value {self.nodata}")
            sample = F.when(sample == self.nodata, nodata_error).otherwise(sample)
        return sample.cast("double")


def scan(raster_files: DataFrame, with_pixels: bool = True) -> DataFrame:
    """Decode rows of `file_path` and `content`. Pass the result to `select_headers` and `pixels`.

    Files are repartitioned evenly first, since shuffling compressed bytes is far cheaper than decoding them.
    """
    splits = repartition_by_hash(
        raster_files.select("file_path", "content"), "file_path"
    )
    return _scan(splits, lambda row: io.BytesIO(row["content"]), with_pixels)


def scan_paths(
    file_listing: DataFrame, with_pixels: bool = True, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Like `scan`, for rows of `file_path` and `length`. Large files are split by block across tasks."""
    splits = file_listing.selectExpr(
        "file_path", f"length div {split_bytes} + 1 AS parts"
    )
    splits = splits.selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
    partitioned = repartition_by_hash(splits, "file_path", "part")
    scanned = materialize(
        _scan(
            partitioned, lambda row: files.open_in_task(row["file_path"]), with_pixels
        )
    )
    failed = (
        scanned.where("error IS NOT NULL")
        .groupBy("file_path", "is_header")
        .agg(F.expr("min(error) AS error"))
    )
    valid = scanned.join(
        broadcast_if_small(failed.select("file_path")), "file_path", "left_anti"
    )
    return valid.unionByName(failed, allowMissingColumns=True)


def scan_folder(
    spark: SparkSession,
    folder: str,
    with_pixels: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Like `scan`, for the `.tif` files under a folder. Each `file_path` is relative to that folder."""
    scanned = scan_paths(list_files(spark, folder, (".tif",)), with_pixels, split_bytes)
    return scanned.withColumn(
        "file_path",
        F.expr(f"substr(file_path, {len(files.qualify_path(spark, folder)) + 2})"),
    )


def _scan(
    splits: DataFrame, open_file: Callable[[dict], BinaryIO], with_pixels: bool
) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pixel_count = [], 0
            for split in _iter_rows(batch):
                with open_file(split) as file:
                    for row in _scan_split(
                        file, split.get("part", 0), split.get("parts", 1), with_pixels
                    ):
                        rows.append({"file_path": split["file_path"], **row})
                        pixel_count += len(row.get("values", ()))
                        if pixel_count >= _BATCH_PIXELS or len(rows) >= _BATCH_ROWS:
                            yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                            rows, pixel_count = [], 0
            yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)

    return splits.mapInArrow(decode, from_arrow_schema(_SCAN_SCHEMA))


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), _BATCH_ROWS):
        yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _scan_split(
    file: BinaryIO, split_index: int, num_splits: int, with_pixels: bool
) -> Iterator[dict]:
    """Yield a header row for a file's first split, and one row per non-empty block.

    No pixels are emitted until every block in the split has decoded successfully. A split that is
    too large to buffer is decoded a second time.
    """
    try:
        reader, buffered_blocks, size_in_pixels = tiff.Reader(file), [], 0
        if reader.sample_type.kind != "u":
            raise ValueError("only unsigned samples can be merged")
        for block in reader.pixels(split_index, num_splits):
            size_in_pixels += len(block.values) + _PIXELS_PER_BUFFERED_BLOCK
            if size_in_pixels <= _BATCH_PIXELS:
                buffered_blocks.append(block)
    except tiff.DECODE_ERRORS as error:
        yield {"is_header": True, "error": repr(error)}
        return
    header = reader.header._asdict()
    if split_index == 0:
        yield {**header, "is_header": True}
    if with_pixels:
        for block in (
            buffered_blocks
            if size_in_pixels <= _BATCH_PIXELS
            else reader.pixels(split_index, num_splits)
        ):
            yield {
                **header,
                "is_header": False,
                **block._asdict(),
                "values": block.values.astype(np.int32),
            }


def select_headers(scanned: DataFrame) -> DataFrame:
    """Return one row per file with its `readable` flag, any `error`, and its size, georeferencing and bands."""
    headers = scanned.where("is_header").drop("is_header", *tiff.Pixels._fields)
    return headers.selectExpr("*", "error IS NULL AS readable")


def pixels(scanned: DataFrame) -> DataFrame:
    """Return one row per non-empty pixel: `px_row`, `px_col`, `pixel` and the file's header columns."""
    exploded = scanned.selectExpr("*", "posexplode(`values`) AS (place, pixel)")
    with_coords = exploded.selectExpr(
        "*", "bigint(`rows`[place]) AS px_row", "bigint(cols[place]) AS px_col"
    )
    return with_coords.drop("is_header", "error", "place", *tiff.Pixels._fields)


def compute_checksums(scanned: DataFrame) -> DataFrame:
    """Return each file's size, origin and checksums that detect missing, modified or moved pixels."""
    exploded = scanned.selectExpr("*", "posexplode_outer(`values`) AS (place, pixel)")
    return exploded.groupBy("file_path", "width", "height", "west", "north").agg(
        F.expr("count(pixel) AS cell_count"),
        F.expr("sum(pixel) AS pixel_sum"),
        F.expr("sum(bigint(pixel) * `rows`[place]) AS row_moment"),
        F.expr("sum(bigint(pixel) * cols[place]) AS col_moment"),
    )


def validate_tiles(scanned: DataFrame, grid: Grid) -> DataFrame:
    """Validate each file against the tile named in its path, adding the parsed path fields and any `problems`."""
    with_extent = scanned.withColumns(names.parse_raster_path("file_path")).withColumns(
        grid.tile_extent()
    )
    res = f"{grid.res!r}D"
    west = f"({grid.west!r}D + first_col * {res})"
    north = f"({grid.north!r}D - first_row * {res})"
    checks = {
        "crs_mismatch": f"epsg = {EPSG}",
        "res_mismatch": f"greatest(abs(res - {res}), abs(res_y - {res})) <= {_RES_TOLERANCE}D * {res}",
        "corner_mismatch": f"greatest(abs(west - {west}), abs(north - {north})) <= {_CORNER_TOLERANCE_CELLS}D * {res}",
        "size_mismatch": "width = last_col - first_col + 1 AND height = last_row - first_row + 1",
    }
    failures_sql = ", ".join(
        f"IF({condition}, array(), array('{problem}'))"
        for problem, condition in checks.items()
    )
    return with_extent.selectExpr(
        "*",
        f"""CASE WHEN (tile_no >= 1 AND tile_no <= {grid.tile_count}) IS NOT TRUE THEN array('bad_path')
                 WHEN error IS NOT NULL THEN array('unreadable') ELSE concat({failures_sql}) END AS problems""",
    )


def write_tiles(
    cells: DataFrame,
    grid: Grid,
    keys: Sequence[str],
    file_path: Column,
    profile: Profile = Profile(),
    keep_going: bool = False,
) -> DataFrame:
    """Return a lazy DataFrame that writes the `value` cells to one file per key and tile, with one row per file.

    Cells of equal value may be passed as strips, which stay packed until their block is encoded.
    `file_path` is an expression over the keys and `tile_no`. Each result row includes the `cell_count`,
    `value_sum` and `max_value` before any narrowing cast. A write failure fails the job, unless
    `keep_going` is set, in which case it is reported in `error`.

    Blocks are built and compressed in parallel across the cluster. Only the compressed bytes are then
    shuffled by file, and they are streamed to the output without buffering.
    """
    file_keys = [*keys, "tile_no"]
    sorted_blocks = _sort_blocks_by_file(
        _compress_blocks(cells, grid, file_keys, profile), grid, file_keys, file_path
    )
    result_schema = sorted_blocks.schema["file"].dataType
    arrow_schema = to_arrow_schema(result_schema)
    west, north, res = grid.west, grid.north, grid.res

    def write_file(rows: Iterator[dict]) -> dict:
        first = next(rows)
        origin = (west + first["first_col"] * res, north - first["first_row"] * res)
        header = tiff.Header(
            first["width"], first["height"], res, res, *origin, nodata=profile.nodata
        )
        blocks = map(itemgetter(*_BLOCK_KEYS, "data"), chain([first], rows))
        encoding = profile.encoding(first["is_wide"])
        try:
            with files.create_in_task(first["file"]["file_path"]) as stream:
                tiff.write(
                    stream,
                    header,
                    encoding,
                    blocks,
                    first["file"]["block_bytes"],
                    profile.levels,
                )
        except OSError as error:
            if not keep_going:
                raise
            return {**first["file"], "error": str(error)}
        return first["file"]

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(_iter_rows, batches))
        results = (
            write_file(group) for _, group in groupby(rows, lambda row: row["file"])
        )
        for chunk in batched(results, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return sorted_blocks.mapInArrow(write_files, result_schema)


def _sort_blocks_by_file(
    blocks: DataFrame, grid: Grid, file_keys: Sequence[str], file_path: Column
) -> DataFrame:
    """Partition and sort blocks by file, adding the tile extent and a `file` struct of file-level aggregates."""
    file_window = f"OVER (PARTITION BY {', '.join(file_keys)})"
    sorted_blocks = repartition_by_hash(blocks, *file_keys).sortWithinPartitions(
        *file_keys, *_BLOCK_KEYS
    )
    return sorted_blocks.withColumns(
        {**grid.tile_extent(), "file_path": file_path}
    ).selectExpr(
        f"""struct({", ".join(file_keys)}, file_path,
                   sum(cell_count) {file_window} AS cell_count,
                   sum(value_sum) {file_window} AS value_sum,
                   max(max_value) {file_window} AS max_value,
                   sum(length(data)) {file_window} AS block_bytes,
                   string(NULL) AS error) AS file""",
        "is_wide",
        "first_row",
        "first_col",
        "last_row - first_row + 1 AS height",
        "last_col - first_col + 1 AS width",
        *_BLOCK_KEYS,
        "data",
    )


def _compress_blocks(
    cells: DataFrame, grid: Grid, file_keys: Sequence[str], profile: Profile
) -> DataFrame:
    side = profile.block_side
    group_keys = [*file_keys, *_BLOCK_KEYS]
    runs = _build_pixel_runs(cells, grid, file_keys, profile).withColumn(
        "sample", profile.sample("mean")
    )
    block_runs = runs.selectExpr(
        *file_keys,
        "level",
        f"px_row div {side} AS block_row",
        f"px_col div {side} AS block_col",
        f"int(px_row % {side} * {side} + px_col % {side}) AS place",
        "mask",
        "sample",
        "IF(level = 0, bigint(value), NULL) AS value",
    )
    blocks = (
        repartition_by_hash(block_runs, *group_keys)
        .groupBy(group_keys)
        .agg(
            F.expr("collect_list(struct(place, mask, sample)) AS runs"),
            F.expr("sum(bit_count(mask)) FILTER (WHERE level = 0) AS cell_count"),
            F.expr("sum(value * bit_count(mask)) AS value_sum"),
            F.expr("max(value) AS max_value"),
            F.expr(f"({profile.wide}) IS TRUE AS is_wide"),
        )
    )
    encodings = {is_wide: profile.encoding(is_wide) for is_wide in (False, True)}

    @F.arrow_udf("binary")
    def encode(
        places: pa.Array, masks: pa.Array, samples: pa.Array, is_wide: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                _encode_runs,
                places,
                masks,
                samples,
                map(encodings.get, is_wide.to_pylist()),
            ),
            pa.binary(),
        )

    return blocks.withColumn(
        "data", encode("runs.place", "runs.mask", "runs.sample", "is_wide")
    ).drop("runs")


def _build_pixel_runs(
    cells: DataFrame, grid: Grid, file_keys: Sequence[str], profile: Profile
) -> DataFrame:
    """Return the pixel runs of each file and `level` with their `mean`. Bit 0 of `mask` is at (`px_row`, `px_col`).

    An overview pixel is the mean of all the tile's cells that it covers, including zeros.
    """
    if "mask" not in cells.columns:
        runs = cells.selectExpr("*", "1L AS mask")
    elif profile.levels:
        runs = explode_strips(cells).withColumn("mask", F.expr("1L"))
    else:
        runs = _split_at_block_boundaries(cells, grid, profile.block_side)
    pixel_runs = runs.withColumn("tile_no", grid.tile_of_cell().cast("int")).selectExpr(
        *file_keys,
        f"cell_row % {grid.tile_side} AS px_row",
        f"cell_col % {grid.tile_side} AS px_col",
        "mask",
        "value",
    )
    if not profile.levels:
        return pixel_runs.selectExpr("*", "0 AS level", "value AS mean")
    sums = (
        pixel_runs.selectExpr("*", f"explode(sequence(0, {profile.levels})) AS level")
        .groupBy(
            *file_keys,
            "level",
            F.expr("px_row >> level AS px_row"),
            F.expr("px_col >> level AS px_col"),
            "mask",
        )
        .agg(F.sum("value").alias("value"))
    )
    num_rows, num_cols = (
        f"least(1L << level, last_{axis} - first_{axis} + 1 - (px_{axis} << level))"
        for axis in ("row", "col")
    )
    return sums.withColumns(grid.tile_extent()).selectExpr(
        *sums.columns, f"value / ({num_rows} * {num_cols}) AS mean"
    )


def _split_at_block_boundaries(
    strips: DataFrame, grid: Grid, block_side: int
) -> DataFrame:
    """Split strips at tile and block boundaries. Bit 0 of each segment's `mask` is at its `cell_col`."""
    side = grid.tile_side
    first_tile = f"strip * 64 div {side} * {side}"
    tile_segments = strips.selectExpr(
        "*", f"explode(sequence({first_tile}, strip * 64 + 63, {side})) AS left"
    )
    first_block = (
        f"left + greatest(strip * 64 - left, 0) div {block_side} * {block_side}"
    )
    right = f"least(strip * 64 + 63, left + {side - 1})"
    block_segments = tile_segments.selectExpr(
        "*", f"explode(sequence({first_block}, {right}, {block_side})) AS block_left"
    )
    segment_mask = f"mask & {run_mask_sql('block_left', f'least({right}, block_left + {block_side - 1})')}"
    return block_segments.selectExpr(
        "* EXCEPT (mask)",
        "greatest(block_left, strip * 64) AS cell_col",
        f"shiftrightunsigned({segment_mask}, int(greatest(block_left - strip * 64, 0))) AS mask",
    ).where("mask <> 0")


def _encode_runs(
    places: pa.Scalar, masks: pa.Scalar, samples: pa.Scalar, encoding: tiff.Encoding
) -> bytes:
    remaining = masks.values.to_numpy().view(np.uint64)
    active_runs = [np.arange(len(masks))]
    bit_offsets = []
    while len(remaining):
        bit_offsets.append(np.bitwise_count(~remaining & (remaining - 1)))
        remaining = remaining & (remaining - 1)
        active_runs.append(active_runs[-1][remaining != 0])
        remaining = remaining[remaining != 0]
    run_indices = np.concatenate(active_runs)
    pixel_offsets = places.values.to_numpy()[run_indices] + np.concatenate(bit_offsets)
    return tiff.encode_block(
        pixel_offsets, samples.values.to_numpy()[run_indices], encoding
    )


def tile_path(folder: Column, file_name: str | Column = "file_name") -> Column:
    """Return the output path for tile `tile_no` of a raster: `<folder>/<stem>_tile_<NNN>.tif`."""
    return F.format_string(
        "%s/%s_tile_%03d.tif",
        folder,
        F.regexp_replace(file_name, r"\.tif\z", ""),
        "tile_no",
    )
