"""Versioned output tables with immutable data files and atomic commits.

Each write goes to a new folder and is then published by a numbered commit file:

    <table>/data/attempt=<id>/...   regular partitioned files
    <table>/units/<id>/...          manifest mapping each unit of work to its attempt (`UnitTable` only)
    <table>/commits/00000001.json   the attempt, its schema and the table's properties

A run that stops before committing leaves the table unchanged. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridburn.operators.joins import broadcast_if_small
from gridburn.operators.years import filter_years
from gridburn.settings import limit_listing_parallelism
from gridburn.sources import files


class _CommittedTable:
    """Base class for writing and committing attempts. Subclasses decide which attempts make up the table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **options: object,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = list(partition_by)
        self._format = file_format
        self._options = options
        commit_files = [
            name
            for name in files.list_names(spark, f"{path}/commits")
            if name.endswith(".json")
        ]
        self._head = (
            files.read_json(spark, f"{path}/commits/{commit_files[-1]}")
            if commit_files
            else {}
        )

    @property
    def version(self) -> int:
        """The number of commits so far; 0 for a table that does not exist yet."""
        return self._head.get("version", 0)

    @property
    def properties(self) -> dict:
        """The table metadata recorded by the latest commit, such as its grid."""
        return self._head.get("properties", {})

    def superseded_folders(self) -> list[str]:
        """List the data folders of earlier attempts that hold no current data, for the owner to delete."""
        current_folders = {
            self._data_folder(attempt) for attempt in self._current_attempts()
        }
        folders = (
            f"{self.path}/data/{name}"
            for name in files.list_names(self.spark, f"{self.path}/data")
        )
        return [
            folder
            for folder in folders
            if folder not in current_folders and folder < max(current_folders)
        ]

    def _current_attempts(self) -> set[str]:
        return {self.attempt}

    @property
    def attempt(self) -> str:
        """The attempt ID of the latest commit."""
        if not self.version:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return self._head["attempt"]

    def _data_folder(self, attempt: str) -> str:
        return f"{self.path}/data/attempt={attempt}"

    def _write_data(self, rows: DataFrame) -> str:
        attempt = files.generate_unique_name()
        writer = rows.write.partitionBy(self._partition_by)
        writer.save(self._data_folder(attempt), self._format, **self._options)
        return attempt

    def _scan(self, attempts: Sequence[str], schema: dict) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(schema).add("attempt", "string")
        )
        folders = [self._data_folder(attempt) for attempt in attempts]
        with limit_listing_parallelism(self.spark):
            df = reader.load(folders, self._format, basePath=f"{self.path}/data")
        return df.selectExpr(
            *(f"`{field['name']}`" for field in schema["fields"]), "attempt"
        )

    def _commit(self, attempt: str, schema: dict, properties: dict) -> None:
        version = self.version + 1
        head = {
            "version": version,
            "attempt": attempt,
            "properties": properties,
            "schema": schema,
        }
        files.create_json(self.spark, f"{self.path}/commits/{version:08d}.json", head)
        self._head = head


class Table(_CommittedTable):
    """A table that is fully replaced by each write."""

    def write(self, rows: DataFrame, **properties: object) -> "Table":
        """Replace the table's contents with `rows`."""
        self._commit(self._write_data(rows), rows.schema.jsonValue(), properties)
        return self

    @contextmanager
    def staged(self, rows: DataFrame, **properties: object) -> Iterator[DataFrame]:
        """Write `rows` and yield the staged data. Commit only if the `with` block succeeds."""
        attempt = self._write_data(rows)
        schema = rows.schema.jsonValue()
        yield self._scan([attempt], schema).drop("attempt")
        self._commit(attempt, schema, properties)

    def read(self) -> DataFrame:
        """Read the rows of the latest commit."""
        return self._scan([self.attempt], self._head["schema"]).drop("attempt")

    @property
    def folder(self) -> str:
        """The folder containing the current data files, for external tools to read."""
        return self._data_folder(self.attempt)


class YearTable(_CommittedTable):
    """A table that is built and replaced by year partition. A completed year may have no rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        **options: object,
    ):
        super().__init__(spark, path, ["snapshot_year", *partition_by], **options)

    def _holders(self) -> dict[int, str]:
        return {
            int(year): attempt
            for year, attempt in self.properties.get("years", {}).items()
        }

    def _current_attempts(self) -> set[str]:
        return {self.attempt, *self._holders().values()}

    def replace(
        self, rows: DataFrame, years: Sequence[int], **properties: object
    ) -> None:
        """Replace the contents of `years` with `rows`, leaving the files of other years untouched."""
        attempt = self._write_data(rows)
        attempt_by_year = self._holders() | dict.fromkeys(years, attempt)
        self._commit(
            attempt, rows.schema.jsonValue(), {**properties, "years": attempt_by_year}
        )

    def complete(
        self,
        years: Sequence[int],
        build_fn: Callable[[list[int]], DataFrame],
        **properties: object,
    ) -> DataFrame:
        """Backfill any missing `years` using `build_fn`, then return the rows for all of `years`."""
        missing_years = [year for year in years if year not in self._holders()]
        if missing_years or not self.version:
            self.replace(build_fn(missing_years), missing_years, **properties)
        return filter_years(self.read(), years)

    def read(self) -> DataFrame:
        """Read the current rows of all completed years."""
        df = self._scan(sorted(self._current_attempts()), self._head["schema"])
        predicates = [
            f"snapshot_year = {year} AND attempt = '{attempt}'"
            for year, attempt in self._holders().items()
        ]
        return df.where(" OR ".join(predicates) or "false").drop("attempt")


class UnitTable(_CommittedTable):
    """A table that is built and replaced in many small units of work: layers, tiles or blocks.

    A unit is complete once a commit lists it, even if it has no rows. Unit keys are never null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        unit_columns: Sequence[str],
        partition_by: Sequence[str] = (),
        **options: object,
    ):
        super().__init__(spark, path, partition_by, **options)
        self.unit = list(unit_columns)

    def _ledger(self) -> DataFrame:
        path = f"{self.path}/units/{self.attempt}"
        table_schema = StructType.fromJson(self._head["schema"])
        manifest_schema = StructType([table_schema[key] for key in self.unit]).add(
            "attempt", "string"
        )
        return self.spark.read.schema(manifest_schema).parquet(path)

    def _current_attempts(self) -> set[str]:
        return {self.attempt, *_collect_attempts(self._ledger())}

    def pending(self, requested_df: DataFrame) -> DataFrame:
        """Return the rows of `requested_df` whose unit has not been committed."""
        if not self.version:
            return requested_df
        return requested_df.join(
            broadcast_if_small(self._ledger()), self.unit, "left_anti"
        )

    def is_finished(self, requested_df: DataFrame) -> bool:
        """Return whether the table exists and every unit in `requested_df` has been committed."""
        return self.version > 0 and self.pending(requested_df).isEmpty()

    def replace(
        self, rows: DataFrame, units: DataFrame | None = None, **properties: object
    ) -> None:
        """Replace the contents of `units` with `rows`, leaving the files of other units untouched.

        If `units` is omitted, the units present in `rows` are replaced.
        """
        schema = rows.schema.jsonValue()
        attempt = self._write_data(rows)
        if units is None:
            units = self._scan([attempt], schema)
        replaced_units_df = units.select(self.unit).distinct()
        manifest_df = replaced_units_df.withColumn("attempt", F.lit(attempt))
        if self.version:
            manifest_df = manifest_df.unionByName(
                self._ledger().join(replaced_units_df, self.unit, "left_anti")
            )
        manifest_df.write.parquet(f"{self.path}/units/{attempt}")
        self._commit(attempt, schema, properties)

    def read(self, units: DataFrame | None = None) -> DataFrame:
        """Read the current rows of the given units, or of all units by default.

        If all unit keys are partition columns, partition pruning skips other units and superseded attempts.
        """
        schema = self._head["schema"]
        if self.version == 1 and units is None:
            return self._scan([self.attempt], schema).drop("attempt")
        manifest_df = self._ledger()
        if units is not None:
            manifest_df = manifest_df.join(units, self.unit, "left_semi")
        join_keys = [*self.unit, "attempt"]
        df = self._scan(_collect_attempts(manifest_df) or [self.attempt], schema)
        if not set(self.unit) <= set(self._partition_by):
            return df.join(manifest_df, join_keys, "left_semi").select(df.columns[:-1])
        partition_key = F.concat_ws("/", *join_keys)
        return df.where(
            partition_key.isin(
                [row[0] for row in manifest_df.select(partition_key).collect()]
            )
        ).drop("attempt")


def _collect_attempts(manifest_df: DataFrame) -> list[str]:
    return [row.attempt for row in manifest_df.select("attempt").distinct().collect()]


def write_report(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> Table:
    """Write rows as JSON records for manual inspection and monitoring."""
    return Table(
        rows.sparkSession, path, partition_by, "json", ignoreNullFields=False
    ).write(rows)
