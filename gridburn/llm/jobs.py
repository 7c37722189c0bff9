"""Jobs that run the corpus operators on a directory of Parquet tables.

The directory contains `documents` (doc_id, text). Some jobs read `benchmark` (item_id, text),
`labels` (doc_id, toxic) or `conversations` (conv_id, turn, role, text).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.llm.chat import format_conversations
from gridburn.llm.corpus import load, load_documents
from gridburn.llm.decontamination import flag_contaminated
from gridburn.llm.fingerprints import fingerprint_documents
from gridburn.llm.jaccard_join import similarity_components
from gridburn.llm.line_dedup import remove_repeated_lines, repeated_runs
from gridburn.llm.lm_scoring import fit_language_model, score_documents
from gridburn.llm.packing import pack_documents
from gridburn.llm.periodic_runs import collapse_periodic_runs
from gridburn.llm.pii import find_pii
from gridburn.llm.secret_scan import find_secrets
from gridburn.llm.spelling_variants import count_words, group_variants, extract_words
from gridburn.llm.substring_dedup import remove_repeated_passages
from gridburn.llm.tokenizing import TOKEN_TYPE
from gridburn.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and long passages that already occur earlier in the corpus."""
    return remove_repeated_passages(
        load_documents(spark, data_dir).select("doc_id", "text")
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already occur earlier in the corpus."""
    return remove_repeated_lines(
        load_documents(spark, data_dir).select("doc_id", "text")
    )


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each maximal repeated run of lines with its occurrence count and first position."""
    return repeated_runs(load_documents(spark, data_dir))


def texts_without_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periodic runs of words in each document and collapse each run to a single period."""
    return collapse_periodic_runs(
        load_documents(spark, data_dir).select("doc_id", "text")
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each longer word that occurs at least twice to the much more frequent word it likely misspells."""
    return group_variants(count_words(extract_words(load_documents(spark, data_dir))))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return similarity_components(load_documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's threshold-scaled fingerprint, used to estimate its containment in other texts."""
    return fingerprint_documents(load_documents(spark, data_dir)).select(
        "doc_id", "fingerprint", "n_sampled"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text that can be parsed back into turns, with loss mask spans."""
    return format_conversations(load(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A quarter of the labels are `held_out` to measure accuracy."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity(docs, load(spark, data_dir, "labels").where(~held_out))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability. A tenth of the documents are `held_out` to evaluate the model."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = fit_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts and a digest of email, IP, card and phone matches, plus all PII spans."""
    return _build_span_report(
        find_pii(load_documents(spark, data_dir)),
        "pii",
        ("email", "ip", "card", "phone"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts and a digest of secrets matching known patterns, plus all secret spans."""
    return _build_span_report(
        find_secrets(load_documents(spark, data_dir)),
        "secrets",
        ("assign", "access", "hex"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, along with its longest overlap."""
    flagged = flag_contaminated(
        load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "overlap_words", "item_id"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the location of each document piece."""
    return piece_manifest(
        pack_documents(load_documents(spark, data_dir), tokenizer_path=tokenizer_path)
    )


def piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per piece in the packed sequences, with a checksum of its token ids."""
    token_bytes = TOKEN_TYPE.itemsize
    ids_crc32 = F.expr(
        f"crc32(substring(token_ids, offset * {token_bytes} + 1, length * {token_bytes})) AS ids_crc32"
    )
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    return pieces.select(
        "doc_id", "start", "length", ids_crc32, "doc_tokens", "sequence_id", "offset"
    )


def _build_span_report(
    scanned: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    )
