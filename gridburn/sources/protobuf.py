"""Minimal protocol buffer wire format decoder for PBF files, for use inside tasks.

A file has few outer messages, which `fields` parses sequentially. The thousands of small messages in a
block are decoded with vectorized operations instead, avoiding a Python loop per entity or per string.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_VARINT, _FIXED_64, _BYTES, _FIXED_32 = 0, 1, 2, 5
_MAX_VARINT_BYTES = 10


def fields(data: bytes) -> dict[int, list]:
    """Parse one message into a mapping from field number to values (64-bit integers or bytes)."""
    values_by_field = defaultdict(list)
    offset = 0
    end = len(data)
    while offset < end:
        key, offset = _varint(data, offset)
        if key & 7 == _VARINT:
            value, offset = _varint(data, offset)
            values_by_field[key >> 3].append(value - (value >> 63 << 64))
        else:
            size, offset = (
                _varint(data, offset)
                if key & 7 == _BYTES
                else ({_FIXED_64: 8, _FIXED_32: 4}[key & 7], offset)
            )
            values_by_field[key >> 3].append(data[offset : offset + size])
            offset += size
    if offset > end:
        raise ValueError("a message is cut short")
    return values_by_field


def decode_zigzag(encoded: np.ndarray) -> np.ndarray:
    """Decode zigzag-encoded values to signed integers."""
    return (encoded.view(np.uint64) >> 1).view(np.int64) ^ -(encoded & 1)


class RaggedArray(NamedTuple):
    """One list of integers per message, stored as flat values with offsets."""

    offsets: np.ndarray
    values: np.ndarray

    def from_deltas(self) -> np.ndarray:
        """Decode each list's zigzag-encoded deltas and return the flat absolute values."""
        prefix_sums = np.append(0, np.cumsum(decode_zigzag(self.values)))
        return prefix_sums[1:] - np.repeat(
            prefix_sums[self.offsets[:-1]], np.diff(self.offsets)
        )


class LengthDelimitedFields:
    """A message whose fields are all strings or nested messages, with field numbers below 16.

    Every byte that looks like such a field's key is a candidate, and its length prefix points to the next
    field. The real keys are those reachable from the first; pointer doubling finds them in bulk.
    """

    def __init__(self, message: bytes):
        self._data = np.frombuffer(message, np.uint8)
        key_offsets = np.flatnonzero(self._data & 0x87 == _BYTES)
        sizes, starts = _decode_varints_at(self._data, key_offsets + 1)
        stops = starts + np.maximum(sizes, 0)
        sentinel = len(key_offsets)
        jumps = np.append(
            np.searchsorted(key_offsets, np.maximum(stops, starts)), sentinel
        )
        reachable = np.zeros(1, np.int64)
        while reachable[-1] < sentinel:
            reachable = np.append(reachable, jumps[reachable])
            jumps = jumps[jumps]
        reachable = reachable[reachable < sentinel]
        if not np.array_equal(
            np.append(0, stops[reachable]),
            np.append(key_offsets[reachable], len(message)),
        ):
            raise ValueError("a message is cut short")
        self._numbers = self._data[key_offsets[reachable]] >> 3
        self._starts = starts[reachable]
        self._stops = stops[reachable]

    def __contains__(self, field_number: int) -> bool:
        return field_number in self._numbers

    def strings(self, field_number: int) -> pa.Array:
        """Return a field's values as UTF-8 strings."""
        offsets, data = _gather_byte_ranges(self._data, *self._extents(field_number))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.string()
        )

    def messages(self, field_number: int) -> "Messages":
        """Return a field's values as nested messages."""
        return Messages(self._data, *self._extents(field_number))

    def _extents(self, field_number: int) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._starts[self._numbers == field_number],
            self._stops[self._numbers == field_number],
        )


class Messages:
    """A batch of messages in one buffer. Each parsing iteration reads the next field of every unfinished message."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray):
        message_indices = np.arange(len(starts))
        offsets = starts
        parsed_fields = [np.empty((4, 0), np.int64)]
        while (has_more := offsets < stops[message_indices]).any():
            message_indices = message_indices[has_more]
            keys, value_starts = _decode_varints_at(data, offsets[has_more])
            values, varint_ends = _decode_varints_at(data, value_starts)
            wire_type_masks = [
                keys & 7 == wire_type
                for wire_type in (_BYTES, _VARINT, _FIXED_64, _FIXED_32)
            ]
            offsets = np.select(
                wire_type_masks,
                [varint_ends + values, varint_ends, value_starts + 8, value_starts + 4],
            )
            value_starts = np.where(wire_type_masks[0], varint_ends, value_starts)
            if ((offsets < value_starts) | (offsets > stops[message_indices])).any():
                raise ValueError("a message is cut short")
            parsed_fields.append(
                np.array([keys >> 3, message_indices, value_starts, offsets])
            )
        field_table = np.concatenate(parsed_fields, axis=1)
        self._data = data
        self._count = len(starts)
        self._fields = field_table[:, np.argsort(field_table[1], kind="stable")]

    def numbers(self, field_number: int) -> RaggedArray:
        """Decode a repeated integer field from every message."""
        _, message_indices, starts, stops = self._fields[
            :, self._fields[0] == field_number
        ]
        field_bounds, data = _gather_byte_ranges(self._data, starts, stops)
        varint_bounds = np.append(0, np.flatnonzero(data < 0x80) + 1)
        offsets = np.searchsorted(varint_bounds, field_bounds, "right") - 1
        if not np.array_equal(varint_bounds[offsets], field_bounds):
            raise ValueError("a packed field is cut short")
        shifts = 7 * (
            np.arange(len(data)) - np.repeat(varint_bounds[:-1], np.diff(varint_bounds))
        )
        values = np.add.reduceat(
            (data & 0x7F).astype(np.int64) << shifts, varint_bounds[:-1]
        )
        return RaggedArray(
            offsets[
                np.searchsorted(message_indices, np.arange(self._count + 1))
            ].astype(np.int32),
            values,
        )

    def number(self, field_number: int) -> np.ndarray:
        """Decode a required integer field from every message."""
        offsets, values = self.numbers(field_number)
        if not np.diff(offsets).all():
            raise ValueError(f"a message lacks field {field_number}")
        return values[offsets[1:] - 1]


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while (byte := data[at]) & 0x80:
        value |= (byte & 0x7F) << shift
        shift, at = shift + 7, at + 1
    return value | byte << shift, at + 1


def _decode_varints_at(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varint at each start offset and return the values and their exclusive end offsets."""
    values = np.zeros_like(starts)
    ends = starts.copy()
    pending = np.arange(len(starts))
    for shift in range(0, 7 * _MAX_VARINT_BYTES, 7):
        byte = data.take(ends[pending], mode="clip").astype(np.int64)
        values[pending] |= (byte & 0x7F) << shift
        ends[pending] += 1
        if not len(pending := pending[byte >= 0x80]):
            break
    return values, ends


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate byte ranges and return their offsets in the result, along with the bytes."""
    offsets = np.append(0, np.cumsum(stops - starts))
    return (
        offsets,
        data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)],
    )
