"""End-to-end tests for the corpus pipeline. The corpus, toxic content and benchmark are synthetic."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridburn.llm.tokenizing import read_tokenizer
from tests.llm.support import (
    RandomTextGenerator,
    assert_clashing_columns_kept,
    create_df,
    with_clashing_columns,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_tables(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        df = with_clashing_columns(
            create_df(spark, tables.get(name, []), schema), "score", "removed_lines"
        )
        df.write.parquet(str(folder / f"{name}.parquet"))


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    text_gen = RandomTextGenerator()
    question = text_gen.text(25)
    footer = text_gen.text(15)
    unique_body = text_gen.text(60)
    texts = {
        doc_id: text_gen.text(100) + " idiot moron" * 2 * (doc_id < 20)
        for doc_id in range(100)
    }
    texts |= {
        100: texts[50],
        101: f"{text_gen.text(60)}\n{footer}",
        102: f"{unique_body}\n{footer}",
    }
    texts |= {103: text_gen.edited(texts[51], 1)}
    texts |= {
        104: f"{text_gen.text(50)} {text_gen.edited(question, 2)}",
        105: None,
        106: "",
        None: text_gen.text(30_000),
    }
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(5, 90)]
    write_tables(
        spark,
        tmp_path,
        documents=[*rows, rows[60]],
        labels=labels,
        benchmark=[(1, question)],
    )

    docs, removed_ids = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        output_rows = docs.collect()
        assert docs.dtypes == input_df.dtypes and all(
            row.n_chars == len(row.text or "") for row in output_rows
        )
        assert_clashing_columns_kept(output_rows)
        removed_ids[name] = {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in output_rows
        }
    assert removed_ids == {
        "toxicity": set(range(20)),
        "line_dedup": {100},
        "jaccard_join": {103},
        "decontamination": {104},
    }

    pieces = [
        (
            piece.start,
            piece.doc_id,
            np.frombuffer(row.token_ids, "<u4")[piece.offset :][
                : piece.length
            ].tolist(),
        )
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
        for piece in row.pieces
    ]
    tokens_by_doc = {}
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for _, doc_id, piece in sorted(pieces, key=lambda piece: piece[0]):
        tokens_by_doc.setdefault(doc_id, []).extend(piece)
    expected = {
        doc_id: text or ""
        for doc_id, text in texts.items()
        if doc_id not in set().union(*removed_ids.values())
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected | {102: unique_body}


def test_multiline_near_duplicates_are_fully_removed(spark, tmp_path):
    text_gen = RandomTextGenerator()
    texts = ["\n".join(text_gen.text(20) for _ in range(10)) for _ in range(20)]
    texts += [text_gen.edited(text, 2) for text in texts]
    write_tables(
        spark,
        tmp_path,
        documents=[(n, text, None, None, len(text)) for n, text in enumerate(texts)],
    )
    packed_doc_ids = {
        doc_id
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
        for doc_id in row.doc_ids
    }
    assert packed_doc_ids == set(range(20))


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
