"""Helpers for loading a corpus, deriving document keys and joining results back to the source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.sources.tables import repartition_if_small, table_path

# Composite key that identifies a document and defines the corpus sort order. Neither column is ever null.
DOCUMENT_KEY = ("doc_order", "text_hash")

_NULL_ID_SORT_KEY = 2**63 - 1


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning small inputs so that all cores are used."""
    return repartition_if_small(
        load(spark, data_dir, "documents"), table_path(data_dir, "documents")
    )


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key() -> list[Column]:
    """Derive the `DOCUMENT_KEY` columns from `doc_id` and `text`."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SORT_KEY)).alias(
            "doc_order"
        ),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
    ]


def doc_id_from_order(doc_order: Column | str) -> Column:
    """Convert a `doc_order` back to its `doc_id`, mapping the sentinel value to null."""
    return F.nullif(doc_order, F.lit(_NULL_ID_SORT_KEY))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the document key and `text`."""
    return docs.select(*document_key(), text_or_empty().alias("text"))


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the document key and nest each row in a `document` struct to avoid column name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("document"))


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join the output of `wrap_documents` with `findings` on the document key."""
    return wrap_documents(docs).join(findings, list(DOCUMENT_KEY), "left")


def unwrap_documents(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the `document` struct and add `result_columns`, overwriting columns of the same name."""
    field_names = rows.schema["document"].dataType.names
    columns = {
        name.lower(): F.col("document")[name].alias(name) for name in field_names
    }
    columns.update({name: value.alias(name) for name, value in result_columns.items()})
    return rows.select(*columns.values())
