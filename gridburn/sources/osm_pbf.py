"""Executor-side decoder for a byte range of an OSM PBF file.

The file is a sequence of independently decodable blobs, and each blob belongs to the range it starts
in. Field numbers follow the format's published `fileformat.proto` and `osmformat.proto`.
"""

import io
import re
import zlib
from collections.abc import Collection, Iterator
from functools import cached_property
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from gridburn.sources.entity_batches import ENTITY_KINDS, build_entity_batch
from gridburn.sources.protobuf import (
    LengthDelimitedFields,
    Messages,
    fields,
    decode_zigzag,
)

_SUPPORTED_FEATURES = {b"OsmSchema-V0.6", b"DenseNodes"}
# A data blob starts with its header length (always under 64 KiB), followed by the header's type field.
_BLOB_START_PATTERN = re.compile(rb"\x00\x00..\x0a\x07OSMData", re.DOTALL)
_BLOB_START_BYTES = 13
_MAX_BLOB_BYTES = 33 << 20
_SEARCH_BYTES = 1 << 18


def decode(
    file: BinaryIO, start: int, stop: int, kinds: Collection[str] = ENTITY_KINDS
) -> Iterator[pa.RecordBatch]:
    """Decode the entities of the given kinds from the blobs that start within a byte range.

    The last blob must end exactly where the next range's first blob starts. A corrupt or false-positive
    blob marker therefore raises an error instead of dropping or duplicating a blob.
    """
    start_offset = _find_next_blob(file, start) if start else 0
    end_offset = _find_next_blob(file, stop)
    file.seek(start_offset)
    for blob_type, blob in _iter_blobs(file.read(end_offset - start_offset)):
        block = fields(blob[1][0] if blob[1] else zlib.decompress(blob[3][0]))
        if blob_type == b"OSMHeader" and not _SUPPORTED_FEATURES.issuperset(block[4]):
            raise ValueError(f"unsupported features {block[4]}")
        if blob_type == b"OSMData":
            yield from _PrimitiveBlock(block).batches(kinds)


def _find_next_blob(file: BinaryIO, start: int) -> int:
    """Return the offset of the first data blob at or after `start`, or the search limit if there is none."""
    limit = min(start + _MAX_BLOB_BYTES, file.seek(0, io.SEEK_END))
    for offset in range(start, limit, _SEARCH_BYTES):
        file.seek(offset)
        if match := _BLOB_START_PATTERN.search(
            file.read(_SEARCH_BYTES + _BLOB_START_BYTES)
        ):
            return offset + match.start()
    return limit


def _iter_blobs(data: bytes) -> Iterator[tuple[bytes, dict[int, list]]]:
    offset = 0
    while offset < len(data):
        body_start = offset + 4 + int.from_bytes(data[offset : offset + 4])
        if body_start > len(data):
            raise ValueError("not the header of a blob")
        header = fields(data[offset + 4 : body_start])
        offset = body_start + header[3][0]
        if not body_start <= offset <= len(data):
            raise ValueError("a blob is cut short")
        yield header[1][0], fields(data[body_start:offset])


class _PrimitiveBlock:
    """A primitive block: groups of entities that share a string table and a coordinate scale."""

    def __init__(self, block: dict[int, list]):
        self.string_table = b"".join(block[1])
        self.groups = map(LengthDelimitedFields, block[2])
        self.granularity = (block[17] or [100])[-1]
        self.lat_offset = (block[19] or [0])[-1]
        self.lon_offset = (block[20] or [0])[-1]

    @cached_property
    def strings(self) -> pa.Array:
        return LengthDelimitedFields(self.string_table).strings(1)

    def batches(self, kinds: Collection[str]) -> Iterator[pa.RecordBatch]:
        readers = {
            1: ("node", self._nodes),
            2: ("node", self._dense_nodes),
            3: ("way", self._ways),
            4: ("relation", self._relations),
        }
        for group in self.groups:
            for field, (kind, read_fn) in readers.items():
                if kind in kinds and field in group:
                    ids, columns = read_fn(group.messages(field))
                    yield build_entity_batch(
                        len(ids),
                        kind=pa.repeat(kind, len(ids)),
                        entity_id=ids,
                        **columns,
                    )

    def _positions(self, lats: np.ndarray, lons: np.ndarray) -> dict:
        return {
            "lon": (self.lon_offset + self.granularity * lons) / 1e9,
            "lat": (self.lat_offset + self.granularity * lats) / 1e9,
        }

    def _tag_maps(
        self, offsets: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> pa.Array:
        return pa.MapArray.from_arrays(
            offsets.astype(np.int32), self.strings.take(keys), self.strings.take(values)
        )

    def _tags(self, entities: Messages) -> pa.Array:
        return self._tag_maps(*entities.numbers(2), entities.numbers(3).values)

    def _nodes(self, nodes: Messages) -> tuple[np.ndarray, dict]:
        ids, lats, lons = (decode_zigzag(nodes.number(field)) for field in (1, 8, 9))
        return ids, {"tags": self._tags(nodes), **self._positions(lats, lons)}

    def _dense_nodes(self, dense: Messages) -> tuple[np.ndarray, dict]:
        ids, lats, lons = (dense.numbers(field).from_deltas() for field in (1, 8, 9))
        # Each node's tags are alternating key and value string IDs, terminated by a 0 in a key position.
        keys_vals = dense.numbers(10).values
        if not len(keys_vals):
            keys_vals = np.zeros_like(ids)
        zero_indices = np.flatnonzero(keys_vals == 0)
        delimiters = zero_indices[np.diff(zero_indices, prepend=-1) % 2 == 1]
        pairs = np.delete(keys_vals, delimiters)
        tags = self._tag_maps(
            np.append(0, (delimiters - np.arange(len(delimiters))) // 2),
            pairs[::2],
            pairs[1::2],
        )
        return ids, {"tags": tags, **self._positions(lats, lons)}

    def _ways(self, ways: Messages) -> tuple[np.ndarray, dict]:
        refs = ways.numbers(8)
        ref_lists = pa.ListArray.from_arrays(refs.offsets, refs.from_deltas())
        return ways.number(1), {"tags": self._tags(ways), "refs": ref_lists}

    def _relations(self, relations: Messages) -> tuple[np.ndarray, dict]:
        roles, refs, kinds = (relations.numbers(field) for field in (8, 9, 10))
        members = pa.StructArray.from_arrays(
            [
                pa.array(ENTITY_KINDS).take(kinds.values),
                refs.from_deltas(),
                self.strings.take(roles.values),
            ],
            names=["kind", "ref", "role"],
        )
        member_lists = pa.ListArray.from_arrays(refs.offsets, members)
        return relations.number(1), {
            "tags": self._tags(relations),
            "members": member_lists,
        }
