"""Pipeline that turns raw documents into packed training sequences.

`sf_dir` is a directory with the Parquet tables `documents`, `labels` and `benchmark`. Each stage
consumes the full output of the previous one. All but the last preserve their input columns and handle
nulls, duplicate rows and empty tables as documented by their operators in `gridburn.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.llm.corpus import load, load_documents, unwrap_documents
from gridburn.llm.decontamination import drop_contaminated
from gridburn.llm.jaccard_join import drop_near_duplicates
from gridburn.llm.line_dedup import remove_repeated_lines
from gridburn.llm.packing import pack_documents
from gridburn.llm.toxicity import drop_toxic, fit_toxicity
from gridburn.runtime import materialized


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`. Empty documents are kept."""
    return drop_toxic(docs, fit_toxicity(docs, load(spark, sf_dir, "labels")))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated line sequences and drop documents left blank as a result.

    `n_chars` is recomputed for modified texts. Documents that were already null or empty are kept.
    """
    document_struct = F.struct("*").withField("text", F.lit("")).alias("document")
    deduped_df = remove_repeated_lines(docs.select("doc_id", "text", document_struct))
    is_unchanged = F.col("removed_lines") == 0
    result_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        result_columns["n_chars"] = F.when(
            is_unchanged, F.col("document.n_chars")
        ).otherwise(F.length("text"))
    return unwrap_documents(
        deduped_df.where(is_unchanged | F.col("text").rlike(r"\S")), **result_columns
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each cluster of near duplicates to a single row, the one with the smallest id.

    Line deduplication removes shared content, which can hide that a document was an edited copy.
    Documents that lost lines are therefore also matched on their original text.
    """
    return drop_near_duplicates(docs, originals=load(spark, sf_dir, "documents"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from `benchmark`."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, listing each sequence's documents in `doc_ids`."""
    return pack_documents(docs).withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = _run_and_persist_stage(docs, stage, sf_dir)
    return docs


@materialized
def _run_and_persist_stage(docs: DataFrame, stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)
