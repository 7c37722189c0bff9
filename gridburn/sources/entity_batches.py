"""Arrow schema and record batch helpers for passing decoded snapshot entities to Spark."""

import zlib
from collections.abc import Iterable, Iterator
from xml.parsers import expat

import pyarrow as pa

ENTITY_KINDS = ("node", "way", "relation")
MEMBER_TYPE = pa.struct({"kind": pa.string(), "ref": pa.int64(), "role": pa.string()})
SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "entity_id": pa.int64(),
        "lon": pa.float64(),
        "lat": pa.float64(),
        "refs": pa.list_(pa.int64()),
        "members": pa.list_(MEMBER_TYPE),
        "tags": pa.map_(pa.string(), pa.string()),
        "problem": pa.string(),
    }
)

# Exceptions raised by malformed input. I/O errors are excluded so that they fail the task and
# Spark retries it.
DECODE_ERRORS = (
    ValueError,
    LookupError,
    OverflowError,
    EOFError,
    TypeError,
    expat.ExpatError,
    zlib.error,
)

_BATCH_ROWS = 10_000


def build_entity_batch(size: int, **columns: object) -> pa.RecordBatch:
    """Build a batch of `size` rows from the given columns, filling all other columns with nulls."""
    arrays = [
        (
            pa.array(columns[f.name], f.type)
            if f.name in columns
            else pa.nulls(size, f.type)
        )
        for f in SCHEMA
    ]
    return pa.record_batch(arrays, schema=SCHEMA)


def catch_decode_errors(
    decoder: Iterator[pa.RecordBatch], is_complete: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the decoder's batches, then a `problem` row if decoding fails. An incomplete file yields only that row."""
    try:
        yield from decoder if is_complete else [_build_problem_batch("incomplete")]
    except DECODE_ERRORS as error:
        yield _build_problem_batch(f"undecodable: {error!r}")


def prepend_key_columns(
    key: dict[str, pa.Scalar], batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Prepend the values in `key` to a batch as constant columns."""
    key_columns = [pa.repeat(value, batch.num_rows) for value in key.values()]
    return pa.record_batch(
        [*key_columns, *batch.columns], names=[*key, *batch.schema.names]
    )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to amortize the per-batch transfer overhead."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= _BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_problem_batch(message: str) -> pa.RecordBatch:
    return build_entity_batch(1, kind=["problem"], problem=[message])
