"""Find the few rows with a duplicate hash key in a very large, narrow table, using a single shuffle.

Spark's per-row overhead would dominate for such small rows, so they are shuffled as binary blocks.
Each task sorts a chunk of rows by key and splits it into one block per bucket, and each bucket then
re-sorts the rows it receives. Two rows in a chunk are enough to prove that a key is duplicated, so
any further rows with that key bypass its bucket, which prevents skew from hot keys.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from gridburn.runtime import repartition_by_hash, estimate_task_count

ROWS_PER_CHUNK = 1 << 19


def filter_duplicate_keys(
    df: DataFrame,
    key_col: str,
    row_count: int,
    packed_types: Mapping[str, pa.DataType] | None = None,
    rows_at_once: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Return the rows whose `key_col` value occurs more than once.

    All columns must be non-null integers, and keys must be 64-bit hashes. One input row may encode
    several logical rows, with their values concatenated in the binary columns listed in `packed_types`.
    `df` must be read directly from a materialized table, so that a retried task produces the same chunks.
    `row_count` sets the number of buckets, so that no task holds many more than `rows_at_once` rows.
    """
    packed_types = packed_types or {}
    schema = pa.schema(
        {
            field.name: packed_types.get(field.name, field.type)
            for field in to_arrow_schema(df.schema)
        }
    )
    dtype = np.dtype([(field.name, field.type.to_pandas_dtype()) for field in schema])
    num_buckets = max(4 * estimate_task_count(df), row_count // rows_at_once)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_arrays = (_records(batch, dtype, packed_types) for batch in batches)
        for chunk_id, chunk in enumerate(_iter_chunks(record_arrays, rows_at_once)):
            records, keys = _sort_by_key(chunk, key_col)
            is_overflow = np.zeros(len(keys), bool)
            is_overflow[2:] = keys[2:] == keys[:-2]
            bucket_ids = ((keys[~is_overflow] >> 32) * num_buckets >> 32).view(np.int64)
            bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
            blocks = [
                *np.split(records[~is_overflow], bucket_starts[1:]),
                records[is_overflow],
            ]
            shuffle_keys = np.append(
                bucket_ids[bucket_starts],
                ~(TaskContext.get().partitionId() << 32 | chunk_id),
            )
            yield pa.record_batch(
                {
                    "bucket": shuffle_keys,
                    "parcel": [block.tobytes() for block in blocks],
                }
            )

    def unpack_duplicates(blocks: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(blocks["parcel"].to_pylist()), dtype)
        if blocks["bucket"][0].as_py() >= 0:
            records, keys = _sort_by_key(records, key_col)
            matches_next = np.append(keys[1:] == keys[:-1], False)
            records = records[matches_next | np.roll(matches_next, 1)]
        return pa.table({name: records[name].copy() for name in dtype.names})

    blocks_df = df.mapInArrow(pack_blocks, "bucket bigint, parcel binary")
    return (
        repartition_by_hash(blocks_df, "bucket")
        .groupBy("bucket")
        .applyInArrow(unpack_duplicates, from_arrow_schema(schema))
    )


def as_packed(lists: pa.ListArray) -> pa.Array:
    """Pack each numeric list into a binary value, which Spark shuffles and stores without per-element overhead."""
    values = lists.values.to_numpy()
    offsets = lists.offsets.to_numpy() * np.int32(values.itemsize)
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _records(
    batch: pa.RecordBatch, dtype: np.dtype, packed_types: Mapping[str, pa.DataType]
) -> np.ndarray:
    columns, counts = {}, 1
    for name in packed_types:
        columns[name] = np.frombuffer(
            b"".join(batch[name].to_numpy(zero_copy_only=False)), dtype[name]
        )
        counts = pc.binary_length(batch[name]).to_numpy() // dtype[name].itemsize
    arrays = [
        (
            columns[name]
            if name in packed_types
            else np.repeat(batch[name].to_numpy(), counts)
        )
        for name in dtype.names
    ]
    return np.rec.fromarrays(arrays, dtype)


def _iter_chunks(
    record_arrays: Iterator[np.ndarray], chunk_size: int
) -> Iterator[np.ndarray]:
    buffer = []
    for records in filter(len, record_arrays):
        buffer.append(records)
        if sum(map(len, buffer)) >= chunk_size:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _sort_by_key(records: np.ndarray, key_col: str) -> tuple[np.ndarray, np.ndarray]:
    keys = records[key_col].astype(np.uint64)
    order = np.argsort(keys)
    return records.take(order), keys[order]
