"""Test helpers for writing input tables and comparing rows."""

import json
import math
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from gridburn.plans import sql
from gridburn.sources import files
from gridburn.sources.tables import SCHEMAS

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


class Tables:
    """A directory of Parquet input tables that exposes each table's rows as an attribute."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name not in SCHEMAS:
            raise AttributeError(name)
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist(
            maps_as_pydicts="strict"
        )
        setattr(self, name, [SimpleNamespace(**row) for row in rows])
        return getattr(self, name)

    def query(self, statement):
        with duckdb.connect() as conn:
            for path in Path(self.folder).glob("*.parquet"):
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
            return conn.sql(statement).to_arrow_table()

    def sql_rows(self, job_name):
        return collect_rows(self.query(sql.load_statement(job_name)))


@cache
def _arrow_schema(name):
    return to_arrow_schema(DataType.fromDDL(SCHEMAS[name]))


def write_tables(folder, **tables):
    """Append the given tuples to each named table as a new Parquet part file."""
    for name, rows in tables.items():
        schema, path = _arrow_schema(name), Path(folder) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, path / f"part-{len(list(path.iterdir())):03}.parquet")
    return Tables(folder)


def collect_rows(table):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return (
        list(zip(*(column.to_pylist() for column in table.columns)))
        if isinstance(table, pa.Table)
        else list(table)
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), [
            v for v in row if isinstance(v, float)
        ]

    def values_equal(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-9)
        return a == b and type(a) is type(b)

    actual, expected = (
        sorted(map(tuple, collect_rows(rows)), key=sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row!s:.300} is not {expected_row!s:.300}"
    assert len(actual) == len(expected)


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def write_files(folder, contents):
    """Write text or bytes to each relative path under a directory."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def stat_files(folder):
    """Return the size and modification time of every file under a directory."""
    return {
        path: (path.stat().st_size, path.stat().st_mtime_ns)
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_report_rows(folder):
    """Read the records from all JSON part files under a directory."""
    return [
        json.loads(line)
        for path in Path(folder).rglob("part-*.json")
        for line in path.read_bytes().splitlines()
    ]


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


class Stopped(Exception):
    pass


@contextmanager
def stop_before_commit(table_name):
    """Inject a failure between writing a table's files and committing them, and assert that the enclosed run fails."""
    original_create_json = files.create_json

    def fail_on_commit(spark, path, document):
        if table_name in path and "/commits/" in path:
            raise Stopped
        original_create_json(spark, path, document)

    with mock.patch.object(files, "create_json", fail_on_commit), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "Stopped" in exc_info.exconly()
