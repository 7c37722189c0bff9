"""Run directories, scratch table management and lineage truncation."""

import functools
import json
import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gridburn.settings import overridden
from gridburn.sources import files

_RUN_FOLDER = f"gridburn-{files.generate_unique_name()}"
_MIN_BYTES_PER_TASK = 1 << 19
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_scratch_folders: list[str] = []
_scope_scratch_folders: ContextVar[list[str]] = ContextVar("scope_scratch")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridburn-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return the fully qualified `out_dir`, defaulting to a new path under the shared folder."""
    folder = (
        out_dir
        or f"{get_shared_folder(spark)}/{_RUN_FOLDER}/output/{files.generate_unique_name()}"
    )
    return files.qualify_path(spark, folder)


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new path under the shared folder for temporary files, and register it for cleanup."""
    folder = f"{get_shared_folder(spark)}/{_RUN_FOLDER}/scratch/{files.generate_unique_name()}"
    _scope_scratch_folders.get(_run_scratch_folders).append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    The table survives executor loss, and gives downstream plans pruning and accurate size statistics.
    """
    return _store(rows, new_scratch_folder(rows.sparkSession))


def materialized(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate scratch tables."""

    @functools.wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_folder(rows.sparkSession)
        with scratch_scope(rows.sparkSession):
            return _store(operator(rows, *args, **kwargs), path)

    return wrapper


def _store(rows: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read back. Shuffle files are deleted immediately, not at the next garbage collection."""
    spark = rows.sparkSession
    with overridden(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created within this context."""
    folders: list[str] = []
    token = _scope_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scope_scratch_folders.reset(token)
        _delete_folders(spark, folders)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete the scratch folders created by this process. DataFrames backed by them become unusable."""
    _delete_folders(spark, _run_scratch_folders)


def _delete_folders(spark: SparkSession, scratch_folders: list[str]) -> None:
    while scratch_folders:
        fs, fs_path = files.hadoop_path(spark, scratch_folders.pop())
        fs.delete(fs_path, True)


class WorkFolder:
    """A folder for intermediate results, keyed by a fingerprint so that a later run can resume from it."""

    def __init__(self, spark: SparkSession, parent: str, fingerprint: str):
        self.spark = spark
        self.path = f"{parent}/{files.digest(fingerprint)}"
        fs, fs_path = files.hadoop_path(spark, self.path)
        self._made_here = (
            [self.path] if not fs.exists(fs_path) and fs.mkdirs(fs_path) else []
        )

    def discard(self) -> None:
        """Delete the folder if this run created it. A folder from an earlier run is left for its owner to delete."""
        _delete_folders(self.spark, self._made_here)


@contextmanager
def meanwhile(spark: SparkSession, write: Callable[[], object]) -> Iterator[Future]:
    """Run an independent write in the background to use idle cores. On exit, wait for it and propagate any error."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(write))
        yield future
        future.result()


def run_concurrently(
    spark: SparkSession, job: Callable, inputs: Sequence, at_once: int
) -> list:
    """Run `job` on each input, at most `at_once` at a time, and return the results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), job_input)
            for job_input in inputs
        ]
        return [future.result() for future in futures]


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from a plan literal. Unlike `createDataFrame`, this needs no Python workers."""
    column_names = DataType.fromDDL(schema).names
    rows_json = json.dumps(
        [dict(zip(column_names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count for a stage that is far more expensive than its shuffle size suggests.

    Uses the session's shuffle partition count, reduced if all inputs are small tables, but never
    less than the default parallelism so that all cores are used.
    """
    spark = rows.sparkSession
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = [leaves.apply(i) for i in range(leaves.size())]
    if all(node.nodeName() == "LogicalRelation" for node in leaf_nodes):
        num_tasks = min(
            num_tasks,
            sum(node.stats().sizeInBytes() for node in leaf_nodes)
            // _MIN_BYTES_PER_TASK,
        )
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def repartition_by_hash(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition by `columns` into `estimate_task_count` partitions, which AQE does not coalesce."""
    return rows.repartition(estimate_task_count(rows), *columns)


def repartition_by_range(rows: DataFrame, *columns: str) -> DataFrame:
    """Range-partition by `columns`. In a partitioned write, small partitions get one file and large ones many."""
    return rows.repartitionByRange(estimate_task_count(rows), *columns)


def with_column_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however many filters reference it.

    Predicate pushdown inlines a regular column's expression into each filter. Spark does not do
    this for the output of a generator such as `explode`.
    """
    return rows.withColumn(name, expression).withColumn(
        name, F.expr(f"explode(array({name}))")
    )
