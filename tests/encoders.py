"""Encoders for small OSM snapshot and raster test files, implemented from the format specifications."""

import bz2
import struct
import zlib
from itertools import pairwise
from xml.sax.saxutils import quoteattr

import numpy as np


def _varint(value):
    value %= 2**64
    data = bytearray()
    while value > 127:
        data.append(value & 127 | 128)
        value >>= 7
    return bytes(data) + bytes([value])


def _encode_field(field_number, value):
    if isinstance(value, int):
        return _varint(field_number << 3) + _varint(value)
    data = value if isinstance(value, bytes) else b"".join(map(_varint, value))
    return _varint(field_number << 3 | 2) + _varint(len(data)) + data


def _encode_zigzag(value):
    return 2 * value if value >= 0 else -2 * value - 1


def _encode_deltas(values):
    return [_encode_zigzag(b - a) for a, b in pairwise([0, *values])]


def _encode_blob(blob_type, block, raw=False):
    blob = (
        _encode_field(1, block)
        if raw
        else _encode_field(2, len(block)) + _encode_field(3, zlib.compress(block))
    )
    header = _encode_field(1, blob_type) + _encode_field(3, len(blob))
    return struct.pack(">I", len(header)) + header + blob


def encode_pbf_header(*features):
    return _encode_blob(
        b"OSMHeader",
        b"".join(
            _encode_field(4, name)
            for name in (b"OsmSchema-V0.6", b"DenseNodes", *features)
        ),
    )


def encode_pbf_block(
    nodes=(), ways=(), relations=(), dense=True, raw=False, granularity=100, offset=0
):
    """Encode nodes (id, lon, lat, tags), ways (id, refs, tags) and relations (id, members, tags) as one data blob."""
    string_table = {"": 0}

    def intern_string(text):
        return string_table.setdefault(text, len(string_table))

    def encode_tags(tags):
        return _encode_field(2, map(intern_string, tags)) + _encode_field(
            3, map(intern_string, tags.values())
        )

    def quantize(degrees):
        return round((degrees * 1e9 - offset) / granularity)

    groups = []
    if nodes and dense:
        ids, lons, lats, tags = zip(*nodes)
        keys_vals = [
            sid
            for node_tags in tags
            for sid in (
                *(intern_string(text) for pair in node_tags.items() for text in pair),
                0,
            )
        ]
        columns = (
            _encode_field(1, _encode_deltas(ids))
            + _encode_field(8, _encode_deltas(map(quantize, lats)))
            + _encode_field(9, _encode_deltas(map(quantize, lons)))
        )
        groups.append(
            _encode_field(
                2, columns + (_encode_field(10, keys_vals) if any(keys_vals) else b"")
            )
        )
    elif nodes:
        encoded_nodes = (
            _encode_field(1, _encode_zigzag(node_id))
            + encode_tags(tags)
            + _encode_field(8, _encode_zigzag(quantize(lat)))
            + _encode_field(9, _encode_zigzag(quantize(lon)))
            for node_id, lon, lat, tags in nodes
        )
        groups.append(b"".join(_encode_field(1, node) for node in encoded_nodes))
    groups.append(
        b"".join(
            _encode_field(
                3,
                _encode_field(1, way_id)
                + encode_tags(tags)
                + _encode_field(8, _encode_deltas(refs)),
            )
            for way_id, refs, tags in ways
        )
    )
    for relation_id, members, tags in relations:
        roles = _encode_field(8, [intern_string(role) for _, _, role in members])
        member_types = _encode_field(
            10,
            [
                ("node", "way", "relation").index(member_type)
                for member_type, _, _ in members
            ],
        )
        groups.append(
            _encode_field(
                4,
                _encode_field(1, relation_id)
                + encode_tags(tags)
                + roles
                + _encode_field(9, _encode_deltas(m[1] for m in members))
                + member_types,
            )
        )
    block = _encode_field(
        1, b"".join(_encode_field(1, text.encode()) for text in string_table)
    ) + b"".join(_encode_field(2, g) for g in groups)
    return _encode_blob(
        b"OSMData",
        block
        + _encode_field(17, granularity)
        + _encode_field(19, offset)
        + _encode_field(20, offset),
        raw,
    )


def encode_pbf(nodes=(), ways=(), relations=(), **block_options):
    return encode_pbf_header() + encode_pbf_block(
        nodes, ways, relations, **block_options
    )


def encode_xml_bz2(nodes=(), ways=(), relations=(), stream_bytes=10**9):
    """Encode the same entities as `encode_pbf_block` as OSM XML, split into bzip2 streams at arbitrary byte offsets."""

    def render_element(name, attributes, children, tags):
        children = [
            *children,
            *(f"<tag k={quoteattr(k)} v={quoteattr(v)}/>" for k, v in tags.items()),
        ]
        return (
            f"<{name} {attributes}>{''.join(children)}</{name}>"
            if children
            else f"<{name} {attributes}/>"
        )

    elements = [
        '<bounds minlat="-90" minlon="-180" maxlat="90" maxlon="180"/>',
        *(
            render_element("node", f"lat='{lat}' id='{node_id}' lon='{lon}'", [], tags)
            for node_id, lon, lat, tags in nodes
        ),
        render_element("changeset", 'id="1"', [], {"comment": "belongs to no entity"}),
        *(
            render_element(
                "way", f'id="{way_id}"', (f'<nd ref="{r}"/>' for r in refs), tags
            )
            for way_id, refs, tags in ways
        ),
        *(
            render_element(
                "relation",
                f'id="{relation_id}"',
                ('<member type="{}" ref="{}" role="{}"/>'.format(*m) for m in members),
                tags,
            )
            for relation_id, members, tags in relations
        ),
    ]
    document = "\n".join(
        [
            '<?xml version="1.0" encoding="UTF-8"?>',
            '<osm version="0.6">',
            *elements,
            "</osm>\n",
        ]
    ).encode()
    return b"".join(
        bz2.compress(document[start : start + stream_bytes], 1)
        for start in range(0, len(document), stream_bytes)
    )


def encode_tiff(
    pixels,
    size,
    origin,
    res,
    epsg=4326,
    bands=1,
    nodata=None,
    big=True,
    order="<",
    predictor=1,
):
    """Encode a tiled DEFLATE GeoTIFF of `size` (width, height), with `pixels` {(row, column): value} in band 1."""
    image = np.full(
        (-(-size[1] // 256) * 256, -(-size[0] // 256) * 256, bands), 77, np.uint8
    )
    image[: size[1], : size[0], 0] = 0
    for position, value in pixels.items():
        image[*position, 0] = value
    blocks = [
        image[r : r + 256, c : c + 256]
        for r in range(0, size[1], 256)
        for c in range(0, size[0], 256)
    ]
    if predictor == 2:
        blocks = [np.diff(block, axis=1, prepend=np.uint8(0)) for block in blocks]
    blocks = [zlib.compress(block.tobytes()) for block in blocks]

    data_start = 4096
    block_sizes = [len(block) for block in blocks]
    short_tags = {
        256: [size[0]],
        257: [size[1]],
        258: [8] * bands,
        259: [8],
        277: [bands],
        317: [predictor],
        322: [256],
        323: [256],
    }
    tags = {tag: (3, "H", values) for tag, values in short_tags.items()} | {
        324: (4, "I", (data_start + np.cumsum([0, *block_sizes[:-1]])).tolist()),
        325: (4, "I", block_sizes),
        33550: (12, "d", [res, res, 0]),
        33922: (12, "d", [0, 0, 0, *origin, 0]),
        34735: (3, "H", [1, 1, 0, 2, 1024, 0, 1, 2, 2048, 0, 1, epsg]),
    }
    if nodata is not None:
        tags[42113] = (2, "B", f"{nodata}\0".encode())

    byte_order_mark = b"II" if order == "<" else b"MM"
    word_fmt = "Q" if big else "I"
    word_size = 8 if big else 4
    header = byte_order_mark + (
        struct.pack(order + "HHHQQ", 43, 8, 0, 16, len(tags))
        if big
        else struct.pack(order + "HIH", 42, 8, len(tags))
    )
    overflow_start, overflow_values = 1024, b""
    for tag, (field_type, value_fmt, values) in tags.items():
        data = struct.pack(f"{order}{len(values)}{value_fmt}", *values)
        if len(data) > word_size:
            data, overflow_values = (
                struct.pack(order + word_fmt, overflow_start + len(overflow_values)),
                overflow_values + data,
            )
        header += struct.pack(
            f"{order}HH{word_fmt}", tag, field_type, len(values)
        ) + data.ljust(word_size, b"\0")
    return (header.ljust(overflow_start, b"\0") + overflow_values).ljust(
        data_start, b"\0"
    ) + b"".join(blocks)
