"""Parallel reader for a large bzip2 XML file, built on Spark's splittable text source.

Each split parses the text between its first and last element start, prefixed with the file's
prologue, and returns the text at both ends as leftovers. A file's leftovers, with a marker in place of
each parsed range, are then parsed as one small document. If every range is well-formed and every marker
is parsed as an element, no split boundary fell inside a comment or CDATA section, and the result matches
a sequential parse. Otherwise the check is inconclusive and the file must be read sequentially.
"""

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridburn.runtime import materialize
from gridburn.sources import entity_batches, files, osm_xml

log = logging.getLogger(__name__)

_ELEMENT_START_PATTERN = re.compile(rb"<(?:node|way|relation|changeset)[\s/>]")
_LAST_ELEMENT_START_PATTERN = re.compile(
    rb"(?s:.*)(" + _ELEMENT_START_PATTERN.pattern + rb")"
)
_SPLIT_MARKER = "parsed-in-another-task"
_MAX_LEFTOVER_BYTES = 64 << 20
# The magic number at the end of a bzip2 stream. A 32-bit checksum and up to 7 bits of padding follow.
_BZ2_END_OF_STREAM_MAGIC = 0x177245385090

_SPLIT_SCHEMA = pa.schema(
    {"file_path": pa.string(), "start": pa.int64(), "leftover": pa.binary()}
)
_OUTPUT_SCHEMA = from_arrow_schema(pa.schema([*_SPLIT_SCHEMA, *entity_batches.SCHEMA]))


def scan_splits(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame | None, list[str]]:
    """Return the entities (with `file_path`) and the paths of the files successfully read in splits."""
    if not paths:
        return None, []
    try:
        # Splitting on "<" keeps records short even in a document without line breaks.
        records_df = spark.read.text(list(paths), lineSep="<").selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path",
            "_metadata.file_block_start AS start",
            "binary(value) AS record",
        )
        parsed_df = materialize(records_df.mapInArrow(_parse_splits, _OUTPUT_SCHEMA))
    except (Py4JJavaError, PySparkException):
        log.warning(
            "%s cannot be read in splits; each is read by one task instead",
            list(paths),
            exc_info=True,
        )
        return None, []
    boundary_df = materialize(
        parsed_df.where("entity_id IS NULL")
        .groupBy("file_path")
        .applyInArrow(_parse_leftovers, _OUTPUT_SCHEMA)
    )
    valid_paths = [
        row.file_path
        for row in boundary_df.where("entity_id IS NULL").collect()
        if row.file_path in paths
    ]
    entities_df = parsed_df.union(boundary_df).where(
        F.col("file_path").isin(valid_paths) & F.col("entity_id").isNotNull()
    )
    return entities_df.drop("start", "leftover"), valid_paths


def _parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's entities, plus one row holding its `leftover` (null if parsing failed)."""
    for (path, start), chunks in groupby(
        chain.from_iterable(map(_iter_split_texts, batches)), itemgetter(0)
    ):
        leftover = bytearray()
        try:
            with files.open_in_task(path) as file:
                prologue, end_tag = osm_xml.read_prefix_and_suffix(file)
            complete_elements = _iter_complete_elements(
                (text for _, text in chunks), leftover
            )
            for entities in osm_xml.parse(
                chain([prologue], complete_elements, [end_tag])
            ):
                yield _with_split_columns(entities, path)
            # The file's first record had no preceding "<", so drop the one that was prepended.
            yield _with_split_columns(
                entity_batches.build_entity_batch(1),
                path,
                start,
                bytes(leftover[0 if start else 1 :]),
            )
        except osm_xml.DECODE_ERRORS:
            yield _with_split_columns(entity_batches.build_entity_batch(1), path, start)


def _iter_split_texts(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield `((path, start), text)` for each split in a batch, rejoining its records with "<"."""
    paths, starts, records = batch.columns
    is_new_split = pc.or_(
        pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(starts[1:], starts[:-1])
    )
    for start_row, end_row in pairwise(
        [0, *(np.flatnonzero(is_new_split) + 1), len(batch)]
    ):
        text = b"<" + b"<".join(
            records[start_row:end_row].to_numpy(zero_copy_only=False)
        )
        yield (paths[start_row].as_py(), starts[start_row].as_py()), text


def _iter_complete_elements(
    chunks: Iterable[bytes], leftover: bytearray
) -> Iterator[bytes]:
    """Yield the text between the first and last element start; append the rest and a marker to `leftover`."""
    buffer, has_started = b"", False
    for chunk in chunks:
        buffer += chunk
        if not has_started and (first_match := _ELEMENT_START_PATTERN.search(buffer)):
            leftover += buffer[: first_match.start()] + f"<{_SPLIT_MARKER}/>".encode()
            buffer = buffer[first_match.start() :]
            has_started = True
        if has_started:
            last_start = _LAST_ELEMENT_START_PATTERN.match(buffer).start(1)
            yield buffer[:last_start]
            buffer = buffer[last_start:]
        if len(buffer) > _MAX_LEFTOVER_BYTES:
            raise ValueError("no element starts here")
    leftover += buffer


def _parse_leftovers(splits: pa.Table) -> pa.Table:
    """Return the entities at one file's split boundaries plus a success row, or no rows if validation fails."""
    path = splits["file_path"][0].as_py()
    leftovers = splits.sort_by("start")["leftover"].to_pylist()
    empty_table = splits.slice(0, 0)
    other_elements = []
    if None in leftovers or not _has_end_of_stream_marker(path):
        return empty_table
    try:
        entities = list(osm_xml.parse(leftovers, other_elements.append))
    except osm_xml.DECODE_ERRORS:
        return empty_table
    if other_elements.count(_SPLIT_MARKER) != sum(
        leftover.count(_SPLIT_MARKER.encode()) for leftover in leftovers
    ):
        return empty_table
    return pa.Table.from_batches(
        _with_split_columns(batch, path)
        for batch in [*entities, entity_batches.build_entity_batch(1)]
    )


def _has_end_of_stream_marker(path: str) -> bool:
    """Check for the bzip2 trailer. Spark only looks for blocks, so it misses truncation right after the last one."""
    with files.open_in_task(path) as file:
        file.seek(-11, 2)
        trailer_bits = int.from_bytes(file.read())
    return any(
        (trailer_bits >> 32 + padding) % 2**48 == _BZ2_END_OF_STREAM_MAGIC
        for padding in range(8)
    )


def _with_split_columns(
    entities: pa.RecordBatch, path: str, start: int = 0, leftover: bytes | None = None
) -> pa.RecordBatch:
    values = (
        pa.scalar(value, field.type)
        for field, value in zip(_SPLIT_SCHEMA, (path, start, leftover))
    )
    split_columns = [pa.repeat(value, len(entities)) for value in values]
    return pa.record_batch(
        [*split_columns, *entities.columns],
        names=[*_SPLIT_SCHEMA.names, *entities.schema.names],
    )
