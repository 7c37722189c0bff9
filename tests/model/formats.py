"""Byte-level reference parsers for OSM PBF, OSM XML and BigTIFF files."""

import bz2
import struct
import zlib
from itertools import accumulate
from types import SimpleNamespace
from xml.etree import ElementTree

import numpy as np


def _decode_varints(data):
    value = shift = 0
    for byte in data:
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield value
            value = shift = 0


def _fields(data, field_number):
    stream, values = iter(data), []
    varints = _decode_varints(stream)
    for key in varints:
        value = next(varints)
        if key & 7 == 2:
            value = bytes([next(stream) for _ in range(value)])
        if key >> 3 == field_number:
            values.append(value)
    return values


def _packed(data, field_number):
    return list(_decode_varints(b"".join(_fields(data, field_number))))


def _decode_zigzag(value):
    return -(value + 1) // 2 if value % 2 else value // 2


def _decode_deltas(data, field_number):
    return list(accumulate(map(_decode_zigzag, _packed(data, field_number))))


def _decode_int64(data, field_number, default=0):
    value = (_fields(data, field_number) or [default])[0]
    return value - 2**64 if value >= 2**63 else value


def _make_entity(kind, entity_id, tags, lon=None, lat=None, refs=(), members=()):
    return SimpleNamespace(
        kind=kind,
        id=entity_id,
        tags=dict(tags),
        lon=lon,
        lat=lat,
        refs=list(refs),
        members=list(members),
    )


def _parse_block_entities(block):
    string_table = [entry.decode() for entry in _fields(_fields(block, 1)[0], 1)]
    granularity = _decode_int64(block, 17, 100)
    lat_offset = _decode_int64(block, 19)
    lon_offset = _decode_int64(block, 20)

    def decode_tags(data):
        return [
            (string_table[key], string_table[value])
            for key, value in zip(_packed(data, 2), _packed(data, 3))
        ]

    def make_node(node_id, lat, lon, tags):
        return _make_entity(
            "node",
            node_id,
            tags,
            (lon_offset + granularity * lon) / 10**9,
            (lat_offset + granularity * lat) / 10**9,
        )

    for group in _fields(block, 2):
        for data in _fields(group, 1):
            yield make_node(
                *(
                    _decode_zigzag(_fields(data, field_number)[0])
                    for field_number in (1, 8, 9)
                ),
                decode_tags(data),
            )
        for data in _fields(group, 2):
            keys_vals = iter(_packed(data, 10))
            for values in zip(
                _decode_deltas(data, 1),
                _decode_deltas(data, 8),
                _decode_deltas(data, 9),
            ):
                tags = []
                while key := next(keys_vals, 0):
                    tags.append((string_table[key], string_table[next(keys_vals)]))
                yield make_node(*values, tags)
        for data in _fields(group, 3):
            yield _make_entity(
                "way",
                _decode_int64(data, 1),
                decode_tags(data),
                refs=_decode_deltas(data, 8),
            )
        for data in _fields(group, 4):
            members = [
                {
                    "kind": ("node", "way", "relation")[kind],
                    "ref": ref,
                    "role": string_table[role],
                }
                for role, ref, kind in zip(
                    _packed(data, 8), _decode_deltas(data, 9), _packed(data, 10)
                )
            ]
            yield _make_entity(
                "relation", _decode_int64(data, 1), decode_tags(data), members=members
            )


def _parse_pbf_entities(content):
    while content:
        (size,) = struct.unpack_from(">I", content)
        header = content[4 : 4 + size]
        content = content[4 + size :]
        size = _fields(header, 3)[0]
        blob, content = content[:size], content[size:]
        block = (_fields(blob, 1) or [zlib.decompress(_fields(blob, 3)[0])])[0]
        if _fields(header, 1) == [b"OSMData"]:
            yield from _parse_block_entities(block)


def _parse_xml_entities(content):
    for element in ElementTree.fromstring(bz2.decompress(content)):
        if element.tag in ("node", "way", "relation"):
            yield _make_entity(
                element.tag,
                int(element.get("id")),
                [(tag.get("k"), tag.get("v")) for tag in element.iter("tag")],
                *(
                    element.get(axis) and float(element.get(axis))
                    for axis in ("lon", "lat")
                ),
                [int(nd.get("ref")) for nd in element.iter("nd")],
                [
                    {
                        "kind": m.get("type"),
                        "ref": int(m.get("ref")),
                        "role": m.get("role", ""),
                    }
                    for m in element.iter("member")
                ],
            )


def read_snapshot(url, content):
    """Return the entities in a snapshot file, or None if decoding fails."""
    try:
        return list(
            (_parse_pbf_entities if url.endswith(".pbf") else _parse_xml_entities)(
                content
            )
        )
    except Exception:
        return None


def read_tiff(content):
    """Return the metadata and non-zero pixels of a little-endian BigTIFF, or None if decoding fails."""
    try:
        return _read_tiff(content)
    except Exception:
        return None


def read_tiff_directories(content):
    """Yield the tags of each image file directory (IFD) in a little-endian BigTIFF."""
    assert content[:4] == b"II+\0"
    (ifd_offset,) = struct.unpack_from("<Q", content, 8)
    while ifd_offset:
        tags, (num_entries,) = {}, struct.unpack_from("<Q", content, ifd_offset)
        for entry_offset in range(
            ifd_offset + 8, ifd_offset + 8 + 20 * num_entries, 20
        ):
            tag, field_type, count, offset = struct.unpack_from(
                "<HHQQ", content, entry_offset
            )
            fmt = f"<{count}" + {2: "s", 3: "H", 4: "I", 12: "d", 16: "Q"}[field_type]
            tags[tag] = struct.unpack_from(
                fmt, content, offset if struct.calcsize(fmt) > 8 else entry_offset + 12
            )
        yield tags
        (ifd_offset,) = struct.unpack_from(
            "<Q", content, ifd_offset + 8 + 20 * num_entries
        )


def read_tiff_image(content, tags):
    """Decode a single-band image into a dense array."""
    (width,), (height,), (block_size,) = tags[256], tags[257], tags[322]
    blocks = (
        content[offset : offset + size]
        for offset, size in zip(tags[324], tags[325], strict=True)
    )
    data = b"".join(map(zlib.decompress, blocks) if tags[259] == (8,) else blocks)
    samples = np.frombuffer(data, f"<{' uif'[tags[339][0]]}{tags[258][0] // 8}")
    block_rows = samples.reshape(
        -(-height // block_size), -(-width // block_size), block_size, block_size
    )
    return np.block(list(map(list, block_rows)))[:height, :width]


def _read_tiff(content):
    tags = next(read_tiff_directories(content))
    (width,), (height,), (bands,) = tags[256], tags[257], tags[277]
    nodata = int(tags[42113][0].strip(b"\0")) if 42113 in tags else None
    block_origins = [
        (row, col) for row in range(0, height, 256) for col in range(0, width, 256)
    ]
    pixels, block_cache = {}, {}
    for (top, left), offset, size in zip(
        block_origins, tags[324], tags[325], strict=True
    ):
        if offset not in block_cache:
            data = zlib.decompress(content[offset : offset + size])
            block = np.frombuffer(data, f"<u{tags[258][0] // 8}").reshape(
                256, 256, bands
            )
            block_cache[offset] = [
                (r, c, int(block[r, c, 0]))
                for r, c in np.argwhere(block[:, :, 0]).tolist()
            ]
        for row, col, value in block_cache[offset]:
            if top + row < height and left + col < width and value != nodata:
                pixels[top + row, left + col] = value
    geo_keys = tags[34735]
    return SimpleNamespace(
        width=width,
        height=height,
        bands=bands,
        epsg=next(
            geo_keys[i + 3] for i in range(4, len(geo_keys), 4) if geo_keys[i] == 2048
        ),
        res=tags[33550][0],
        res_y=tags[33550][1],
        west=tags[33922][3],
        north=tags[33922][4],
        nodata=nodata,
        pixels=pixels,
        tags=tags,
    )
