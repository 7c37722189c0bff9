"""Helpers for running Python over Arrow batches, materializing only a few rows at a time as Python objects."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

_ROWS_PER_BATCH = 256


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition as an iterator of tuples. Integer arrays are passed as NumPy arrays."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row for batch in batches for row in iter_arrow_rows(batch.columns)
        )
        for chunk in itertools.batched(results, _ROWS_PER_BATCH):
            yield to_record_batch(chunk, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_values(func: Callable, return_type: str, *columns: Column) -> Column:
    """Apply `func` row by row to the given columns using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def run(*arrays: pa.Array) -> pa.Array:
        return pa.array(itertools.starmap(func, iter_arrow_rows(arrays)), arrow_type)

    return run(*columns)


def iter_text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Iterate over slices of consecutive texts totalling about `block_bytes` each. Texts are never split."""
    block_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // block_bytes
    return itertools.starmap(
        slice,
        itertools.pairwise([0, *np.flatnonzero(np.diff(block_ids)) + 1, len(texts)]),
    )


def iter_arrow_rows(arrays: Sequence[pa.Array | pa.ChunkedArray]) -> Iterator[tuple]:
    """Yield row tuples from Arrow arrays of equal length."""
    for start in range(0, len(arrays[0]), _ROWS_PER_BATCH):
        yield from zip(
            *(
                _to_python_values(array.slice(start, _ROWS_PER_BATCH))
                for array in arrays
            )
        )


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    return pa.record_batch(
        [
            pa.array([row[i] for row in rows], field.type)
            for i, field in enumerate(schema)
        ],
        schema,
    )


def _to_python_values(array: pa.Array | pa.ChunkedArray) -> Sequence:
    if pa.types.is_list(array.type) and pa.types.is_integer(array.type.value_type):
        return array.to_numpy(zero_copy_only=False)
    return array.to_pylist()
