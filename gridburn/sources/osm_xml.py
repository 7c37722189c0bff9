"""Executor-side streaming decoder for bzip2-compressed OSM XML."""

import bz2
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from xml.parsers import expat

import pyarrow as pa

from gridburn.sources.entity_batches import build_entity_batch

DECODE_ERRORS = (ValueError, LookupError, OverflowError, EOFError, expat.ExpatError)

_COLUMNS = ("kind", "entity_id", "lon", "lat", "refs", "members", "tags")
_TEXT_CHUNK_BYTES = 1 << 20


def decode(file: BinaryIO) -> Iterator[pa.RecordBatch]:
    """Decode the entities of a file whose concatenated bzip2 streams form one XML document."""
    return parse(_iter_decompressed_chunks(file))


def parse(
    chunks: Iterable[bytes], on_other_element: Callable[[str], None] | None = None
) -> Iterator[pa.RecordBatch]:
    """Parse entities from the chunks of an XML document. Malformed input raises one of `DECODE_ERRORS`."""
    collector = _EntityCollector(on_other_element)
    parser = expat.ParserCreate()
    parser.StartElementHandler = collector.start_element
    for chunk in chunks:
        parser.Parse(chunk, False)
        yield from collector.drain(keep=1)
    parser.Parse(b"", True)
    yield from collector.drain(keep=0)


def read_prefix_and_suffix(file: BinaryIO) -> tuple[bytes, bytes]:
    """Return the bytes before the root's first child element, and the root's end tag."""
    start_tags = []
    parser = expat.ParserCreate()
    chunk = next(_iter_decompressed_chunks(file), b"")
    parser.StartElementHandler = lambda name, _: start_tags.append(
        (name, parser.CurrentByteIndex)
    )
    parser.Parse(chunk, False)
    (root_name, _), (_, first_child_offset) = start_tags[:2]
    return chunk[:first_child_offset], f"</{root_name}>".encode()


def _iter_decompressed_chunks(file: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks. bz2's OSError for corrupt data becomes a ValueError, to distinguish it from I/O errors."""
    bz2_file = bz2.BZ2File(file)
    try:
        while chunk := bz2_file.read(_TEXT_CHUNK_BYTES):
            yield chunk
    except OSError as error:
        raise (
            ValueError(error) if str(error) == "Invalid data stream" else error
        ) from None


class _EntityCollector:
    """Collects entities from start tags. The last entity may be incomplete, as more child elements can follow."""

    def __init__(self, on_other_element: Callable[[str], None] | None):
        self.rows = []
        self.refs = self.members = self.tags = None
        self.on_other_element = on_other_element

    def start_element(self, name: str, attributes: dict) -> None:
        if name == "nd":
            if self.refs is not None:
                self.refs.append(int(attributes["ref"]))
        elif name == "tag":
            if self.tags is not None:
                self.tags.append((attributes["k"], attributes.get("v", "")))
        elif name == "member":
            if self.members is not None:
                self.members.append(
                    (
                        attributes["type"],
                        int(attributes["ref"]),
                        attributes.get("role", ""),
                    )
                )
        elif name in ("node", "way", "relation"):
            self.refs = [] if name == "way" else None
            self.members = [] if name == "relation" else None
            self.tags = []
            lon, lat = (
                (attributes.get("lon"), attributes.get("lat"))
                if name == "node"
                else (None, None)
            )
            position = (float(lon) if lon else None, float(lat) if lat else None)
            self.rows.append(
                (
                    name,
                    int(attributes["id"]),
                    *position,
                    self.refs,
                    self.members,
                    self.tags,
                )
            )
        elif name == "changeset":
            self.refs = self.members = self.tags = None
        elif self.on_other_element:
            self.on_other_element(name)

    def drain(self, keep: int) -> Iterator[pa.RecordBatch]:
        count = len(self.rows) - keep
        if count > 0:
            yield build_entity_batch(
                count, **dict(zip(_COLUMNS, zip(*self.rows[:count])))
            )
            del self.rows[:count]
