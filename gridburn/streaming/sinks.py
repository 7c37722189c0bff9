"""Sinks that upsert a stream into a stored table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gridburn.runtime import materialize, scratch_scope
from gridburn.sources.store import UnitTable

Transform = Callable[[DataFrame], DataFrame]


def run_stream(writer: DataStreamWriter, checkpoint_dir: str, follow: bool) -> None:
    """Process all available files and return, or keep polling for new files if `follow` is set."""
    trigger = {"processingTime": "10 seconds"} if follow else {"availableNow": True}
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    ).start().awaitTermination()


def upsert_stream(
    stream: DataFrame,
    table: UnitTable,
    aggregate: Transform,
    merge: Transform,
    follow: bool,
    derive: Transform | None = None,
) -> DataFrame:
    """Maintain a running aggregate of the stream in `table` and return the table's contents.

    `aggregate` converts a micro-batch to table rows, and `merge` combines rows with the same key. The
    table is the only state, so late data is never dropped and no state accumulates in executor memory.
    Each unit has its own partitions, so a batch reads and rewrites only the units it affects.

    `derive` computes additional rows for those units, such as totals, after the merge. Derived rows
    are committed atomically with the merged rows, and `merge` must filter them out.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            upsert_batch(table, aggregate(batch_df), merge, batch_id, derive)

    run_stream(
        stream.writeStream.foreachBatch(process_batch),
        f"{table.path}/checkpoint",
        follow,
    )
    if table.version:
        return table.read()
    return _union_derived_rows(
        aggregate(table.spark.createDataFrame([], stream.schema)), derive
    )


def upsert_batch(
    table: UnitTable,
    df: DataFrame,
    merge: Transform,
    batch_id: int,
    derive: Transform | None = None,
) -> None:
    """Merge a batch of rows into the units it affects.

    The batch ID is committed with the data, so replaying a batch after a restart is idempotent.
    """
    if not table.version:
        initial_rows = _union_derived_rows(materialize(df), derive) if derive else df
        table.replace(initial_rows.hint("rebalance", *table.unit), batch_id=batch_id)
    elif batch_id > table.properties["batch_id"]:
        updates = materialize(df)
        affected_units = updates.select(*table.unit).distinct()
        merged = merge(
            table.read(affected_units).select(updates.columns).union(updates)
        )
        table.replace(
            _union_derived_rows(merged, derive).hint("rebalance", *table.unit),
            affected_units,
            batch_id=batch_id,
        )


def _union_derived_rows(df: DataFrame, derive: Transform | None) -> DataFrame:
    return df.unionByName(derive(df), allowMissingColumns=True) if derive else df
