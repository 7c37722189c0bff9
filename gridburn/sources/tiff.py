"""Reading and writing one tiled GeoTIFF, with its overviews, inside a task."""

import io
import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

from gridburn.grid import BLOCK_SIZE, EPSG

# Tag numbers, GeoKeys and field types of the TIFF 6.0, BigTIFF and GeoTIFF 1.1 specifications.
_SUBFILE_TYPE = 254
_WIDTH = 256
_HEIGHT = 257
_BITS = 258
_COMPRESSION = 259
_PHOTOMETRIC = 262
_SAMPLES, _PLANAR, _PREDICTOR = 277, 284, 317
_BLOCK_WIDTH = 322
_BLOCK_HEIGHT = 323
_BLOCK_OFFSETS = 324
_BLOCK_SIZES = 325
_SAMPLE_FORMAT = 339
_PIXEL_SCALE = 33550
_TIE_POINT = 33922
_GEO_KEYS = 34735
_NODATA = 42113
_MODEL_KEY = 1024
_RASTER_KEY = 1025
_GEOGRAPHIC_KEY = 2048
_PROJECTED_KEY = 3072
_FIELD_TYPES = {1: "u1", 2: "u1", 3: "u2", 4: "u4", 12: "f8", 16: "u8"}
_SAMPLE_FORMATS = {"u": 1, "i": 2, "f": 3}
_UNCOMPRESSED = 1
_DEFLATE = 8
_OLD_DEFLATE = 32946

SAMPLE_TYPES = (
    "uint8",
    "uint16",
    "uint32",
    "int8",
    "int16",
    "int32",
    "float32",
    "float64",
)
COMPRESSIONS = {"deflate": _DEFLATE, "none": _UNCOMPRESSED}
DECODE_ERRORS = (ValueError, LookupError, ArithmeticError, struct.error, zlib.error)

_empty_block_cache: dict[tuple, bytes] = {}
_zero_block_cache: dict[tuple, bytes] = {}


class Header(NamedTuple):
    """A raster's size and place. `west` and `north` are the outer corner of its first pixel."""

    width: int
    height: int
    res: float
    res_y: float
    west: float
    north: float
    bands: int = 1
    epsg: int | None = EPSG
    nodata: float | None = None


class Encoding(NamedTuple):
    """How the pixels of a file are stored."""

    sample_type: str = "uint8"
    compression: str = "deflate"
    block_side: int = BLOCK_SIZE


class Pixels(NamedTuple):
    """The pixels of one block that hold a value, placed within the file."""

    rows: np.ndarray
    cols: np.ndarray
    values: np.ndarray


class Reader:
    """One image of a classic or BigTIFF file of either byte order. Bad content raises one of `BAD_CONTENT`.

    `level` 0 is the full raster, which the `header` describes, and the others are its overviews.
    """

    def __init__(self, file: BinaryIO, level: int = 0):
        self._file = file
        self._length = file.seek(0, io.SEEK_END)
        self._order = {b"II": "<", b"MM": ">"}[self._read(0, 2)]
        images = self._directories()
        self.level_count, tags = len(images), self._read_tags(images[0])
        self._tags = image = self._read_tags(images[level]) if level else tags
        if (
            self._first(_COMPRESSION) not in (_UNCOMPRESSED, _DEFLATE, _OLD_DEFLATE)
            or self._first(_PREDICTOR) > 2
        ):
            raise ValueError(
                "only plain and DEFLATE blocks are supported, with no predictor for floats"
            )
        dtypes = {
            (_SAMPLE_FORMATS[dtype.kind], 8 * dtype.itemsize): dtype
            for dtype in map(np.dtype, SAMPLE_TYPES)
        }
        self.sample_type = dtypes[self._first(_SAMPLE_FORMAT), image[_BITS][0]]
        self.size = image[_HEIGHT][0], image[_WIDTH][0]
        self.block_size = image[_BLOCK_HEIGHT][0], image[_BLOCK_WIDTH][0]

        keys = tags.get(_GEO_KEYS, [])
        geo = dict(zip(keys[4::4], keys[7::4]))
        (res, res_y), (col, row, _, lon, lat) = (
            tags[_PIXEL_SCALE][:2],
            tags[_TIE_POINT][:5],
        )
        to_corner = 0.5 if geo.get(_RASTER_KEY) == 2 else 0
        self._nodata = nodata = float(
            bytes(tags.get(_NODATA, b"")).rstrip(b"\0") or "nan"
        )
        self.header = Header(
            width=tags[_WIDTH][0],
            height=tags[_HEIGHT][0],
            res=res,
            res_y=res_y,
            west=lon - (col + to_corner) * res,
            north=lat + (row + to_corner) * res_y,
            bands=self._first(_SAMPLES),
            epsg=geo.get(_PROJECTED_KEY) or geo.get(_GEOGRAPHIC_KEY),
            nodata=int(nodata) if nodata.is_integer() and abs(nodata) < 2**31 else None,
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset + size > self._length:
            raise ValueError("the file is cut short")
        self._file.seek(offset)
        return self._file.read(size)

    def _unpack(self, layout: str, offset: int) -> tuple:
        return struct.unpack(
            self._order + layout,
            self._read(offset, struct.calcsize(self._order + layout)),
        )

    def _layouts(self) -> tuple[str, str, int]:
        return {42: ("H", "I", 4), 43: ("Q", "Q", 8)}[self._unpack("H", 2)[0]]

    def _directories(self) -> list[int]:
        count_layout, word, word_size = self._layouts()
        found, (at,) = [], self._unpack(word, word_size)
        while at and at not in found:
            found.append(at)
            entry_bytes = self._unpack(count_layout, at)[0] * (4 + 2 * word_size)
            (at,) = self._unpack(word, at + struct.calcsize(count_layout) + entry_bytes)
        return found

    def _read_tags(self, at: int) -> dict[int, list]:
        count_layout, word, word_size = self._layouts()
        (entries,) = self._unpack(count_layout, at)
        at += struct.calcsize(count_layout)
        tags = {}
        for _ in range(entries):
            tag, field_type, count, offset = self._unpack(f"HH{word}{word}", at)
            at += 4 + 2 * word_size
            if field_type in _FIELD_TYPES:
                dtype = np.dtype(self._order + _FIELD_TYPES[field_type])
                size = count * dtype.itemsize
                data = self._read(offset if size > word_size else at - word_size, size)
                tags[tag] = np.frombuffer(data, dtype).tolist()
        return tags

    def _first(self, tag: int) -> int:
        return self._tags.get(tag, [1])[0]

    def pixels(self, part: int = 0, parts: int = 1) -> Iterator[Pixels]:
        """Decode one of `parts` equal shares of band 1, and yield what is neither 0 nor nodata."""
        count = math.prod(
            math.ceil(side / block_side)
            for side, block_side in zip(self.size, self.block_size)
        )
        return (
            pixels
            for _, pixels in self.blocks(
                range(count * part // parts, count * (part + 1) // parts)
            )
        )

    def blocks(self, numbers: Iterable[int]) -> Iterator[tuple[int, Pixels]]:
        """Decode just the given blocks, counted row by row, and yield the `pixels` of those that have any."""
        tags, (height, width), (block_height, block_width) = (
            self._tags,
            self.size,
            self.block_size,
        )
        across = math.ceil(width / block_width)
        shape = (
            block_height,
            block_width,
            1 if self._first(_PLANAR) == 2 else self._first(_SAMPLES),
        )
        layout = (
            shape,
            self.sample_type.newbyteorder(self._order),
            self._first(_COMPRESSION),
            self._first(_PREDICTOR),
        )
        # Most blocks are empty. They are left out, share their place, or repeat the same bytes.
        empty_extent = (0, 0)
        for number in numbers:
            extent = tags[_BLOCK_OFFSETS][number], tags[_BLOCK_SIZES][number]
            if extent in (empty_extent, (0, 0)) or (
                data := self._read(*extent)
            ) == _empty_block_cache.get(layout):
                empty_extent = extent
                continue
            block = _decode_block(data, *layout)
            places = np.flatnonzero(block != 0)
            if not len(places):
                _empty_block_cache[layout] = data
                continue
            rows, cols = np.divmod(places.astype(np.int32), block_width)
            values = block[rows, cols]
            rows += number // across * block_height
            cols += number % across * block_width
            kept = (
                (rows < height)
                & (cols < width)
                & (values != self._nodata)
                & ~np.isnan(values)
            )
            yield number, Pixels(
                rows[kept], cols[kept], values[kept].astype(self.sample_type)
            )


def _decode_block(
    data: bytes, shape: tuple, dtype: np.dtype, compression: int, predictor: int
) -> np.ndarray:
    if compression != _UNCOMPRESSED:
        data = zlib.decompress(data, bufsize=BLOCK_SIZE**2)
    band = np.frombuffer(data, dtype).reshape(shape)[:, :, 0]
    return band.cumsum(axis=1).astype(dtype) if predictor == 2 else band


def encode_block(places: np.ndarray, values: np.ndarray, encoding: Encoding) -> bytes:
    """A block that holds `values` at `places`, counted row by row, and 0 elsewhere."""
    block = np.zeros(
        encoding.block_side**2, np.dtype(encoding.sample_type).newbyteorder("<")
    )
    block[places] = values
    if encoding.compression == "none":
        return block.tobytes()
    # Run-length matching is both the fastest and the tightest choice for mostly empty blocks.
    deflate = zlib.compressobj(strategy=zlib.Z_RLE)
    return deflate.compress(block) + deflate.flush()


def write(
    stream: BinaryIO,
    header: Header,
    encoding: Encoding,
    blocks: Iterable[tuple[int, int, int, bytes]],
    block_bytes: int,
    levels: int = 0,
) -> None:
    """Write a one-band BigTIFF with `levels` of overviews, each half as wide and tall as the one before.

    A block is its level, row and column and an `encode_block` result, and those have `block_bytes` in
    all. Knowing that size up front puts the directories after the data without seeking back, so blocks
    stream through. All other blocks point at one shared block of zeros.
    """
    if encoding not in _zero_block_cache:
        _zero_block_cache[encoding] = encode_block(
            np.empty(0, np.int64), np.empty(0), encoding
        )
    zeros = _zero_block_cache[encoding]
    end = 16 + len(zeros) + block_bytes
    padding = -end % 8
    stream.write(struct.pack("<2sHHHQ", b"II", 43, 8, 0, end + padding) + zeros)

    sizes = [
        [math.ceil(side / 2**level) for side in (header.height, header.width)]
        for level in range(levels + 1)
    ]
    shapes = (
        [math.ceil(side / encoding.block_side) for side in size] for size in sizes
    )
    extents = [np.full((*shape, 2), (16, len(zeros))) for shape in shapes]
    at = 16 + len(zeros)
    for level, row, col, data in blocks:
        extents[level][row, col] = at, len(data)
        stream.write(data)
        at += len(data)

    stream.write(bytes(padding))
    at += padding
    for level in range(levels + 1):
        tags = _build_image_tags(
            header, encoding, level, sizes[level], extents[level].reshape(-1, 2)
        )
        directory = _encode_ifd(tags, at, is_last=level == levels)
        stream.write(directory)
        at += len(directory)


def _build_image_tags(
    header: Header, encoding: Encoding, level: int, size: list[int], extents: np.ndarray
) -> dict:
    text, short, long, double, long8 = 2, 3, 4, 12, 16
    geographic, pixel_is_area, reduced_image = 2, 1, 1
    sample_type, (offsets, block_sizes) = np.dtype(encoding.sample_type), extents.T
    tags = {
        _WIDTH: (long, [size[1]]),
        _HEIGHT: (long, [size[0]]),
        _BITS: (short, [8 * sample_type.itemsize]),
        _COMPRESSION: (short, [COMPRESSIONS[encoding.compression]]),
        _PHOTOMETRIC: (short, [1]),
        _SAMPLES: (short, [1]),
        _PLANAR: (short, [1]),
        _BLOCK_WIDTH: (short, [encoding.block_side]),
        _BLOCK_HEIGHT: (short, [encoding.block_side]),
        _BLOCK_OFFSETS: (long if offsets.max() < 2**32 else long8, offsets),
        _BLOCK_SIZES: (long, block_sizes),
        _SAMPLE_FORMAT: (short, [_SAMPLE_FORMATS[sample_type.kind]]),
    }
    if header.nodata is not None:
        tags[_NODATA] = (text, list(f"{header.nodata:.17g}\0".encode()))
    if level:
        return tags | {_SUBFILE_TYPE: (long, [reduced_image])}
    geo_keys = [
        (_MODEL_KEY, geographic),
        (_RASTER_KEY, pixel_is_area),
        (_GEOGRAPHIC_KEY, header.epsg),
    ]
    return tags | {
        _PIXEL_SCALE: (double, [header.res, header.res_y, 0]),
        _TIE_POINT: (double, [0, 0, 0, header.west, header.north, 0]),
        _GEO_KEYS: (
            short,
            [
                1,
                1,
                0,
                len(geo_keys),
                *(n for key, value in geo_keys for n in (key, 0, 1, value)),
            ],
        ),
    }


def _encode_ifd(tags: dict, offset: int, is_last: bool) -> bytes:
    entries = [struct.pack("<Q", len(tags))]
    long_values = []
    at = offset + 8 + 20 * len(tags) + 8
    for tag, (field_type, values) in sorted(tags.items()):
        data = np.asarray(values, "<" + _FIELD_TYPES[field_type]).tobytes()
        if len(data) > 8:
            long_values.append(data + bytes(len(data) % 2))
            at, data = at + len(long_values[-1]), struct.pack("<Q", at)
        entries.append(struct.pack("<HHQ8s", tag, field_type, len(values), data))
    return b"".join([*entries, struct.pack("<Q", 0 if is_last else at), *long_values])
