"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import itertools
import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Names that the operators use for intermediate columns.
CLASHING_COLUMNS = (
    "item key rank position words lines first count document text_hash edit a.b".split()
)


class RandomTextGenerator:
    """Generates random text varied enough that passages do not share a shingle by chance."""

    def __init__(self, seed=0):
        self.random = random.Random(seed)

    def words(self, count):
        syllables = (
            "ka",
            "mo",
            "ré",
            "ßu",
            "ti",
            "lan",
            "or",
            "ves",
            "ñu",
            "pe",
            "do",
            "wi",
        )
        return [
            "".join(self.random.choices(syllables, k=self.random.randint(2, 4)))
            for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, num_edits):
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.words(1)[0] + "x"
        return " ".join(words)


def create_df(spark, rows, schema="doc_id bigint, text string", partitions=3):
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(df, *extra_columns):
    return df.withColumns(
        {name: F.lit("mine") for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def assert_clashing_columns_kept(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def data_folder(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_table_rows(folder, table_name, *columns):
    return list(
        zip(
            *pq.read_table(Path(folder, f"{table_name}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def connected_components(sets, threshold_percent=75):
    """Label each set with the lowest index in its component, linking sets by all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and labels[a] != labels[b]
            and 100 * overlap
            >= threshold_percent * (len(sets[a]) + len(sets[b]) - overlap)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
