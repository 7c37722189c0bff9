"""Temporary Spark session config overrides. Modules shipped to executors must not import this."""

import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_TEXT_SPLIT_BYTES = 8 << 20
_TEXT_OPEN_COST_BYTES = 64 << 10

_lock = threading.Lock()
_original_conf_values: dict[tuple[SparkSession, str], list[str]] = {}


@contextmanager
def overridden(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a config value. If overrides overlap across threads, the last to exit restores it."""
    with _lock:
        original_values = _original_conf_values.setdefault((spark, key), [])
        original_values.append(
            original_values[0] if original_values else spark.conf.get(key)
        )
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            original_value = original_values.pop()
            if not original_values:
                spark.conf.set(key, original_value)
                del _original_conf_values[spark, key]


def text_split_bytes(spark: SparkSession) -> int:
    """Return the maximum split size for text, which costs far more per byte to parse than a regular scan."""
    return min(spark._jconf.filesMaxPartitionBytes(), _TEXT_SPLIT_BYTES)


@contextmanager
def even_text_splits(spark: SparkSession) -> Iterator[None]:
    """Configure scans within this context to use small, evenly sized input partitions.

    Spark bin-packs the largest files first and assumes an open cost of several megabytes per file.
    With many shards, the first task would otherwise get all the large ones.
    """
    open_cost = min(spark._jconf.filesOpenCostInBytes(), _TEXT_OPEN_COST_BYTES)
    with (
        overridden(spark, "spark.sql.files.maxPartitionBytes", text_split_bytes(spark)),
        overridden(spark, "spark.sql.files.openCostInBytes", open_cost),
    ):
        yield


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Cap file listing parallelism. Spark would otherwise launch one task per path or partition folder."""
    num_tasks = min(
        int(spark.conf.get(_LISTING_PARALLELISM_CONF)),
        spark.sparkContext.defaultParallelism,
    )
    return overridden(spark, _LISTING_PARALLELISM_CONF, num_tasks)


def disable_auto_broadcast(spark: SparkSession) -> AbstractContextManager:
    """Disable auto-broadcast for joins planned within this context, since file size can understate table size."""
    return overridden(spark, "spark.sql.autoBroadcastJoinThreshold", -1)
