"""Tests for language model scoring. The toy languages are synthetic."""

import math
import random
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from gridburn.llm.jobs import language_model_scores
from gridburn.llm.lm_scoring import (
    UNIGRAM_SCORES_SQL,
    fit_language_model,
    score_documents,
)
from gridburn.llm.log_bilinear import Architecture, LogBilinear
from tests.llm.support import (
    RandomTextGenerator,
    data_folder,
    create_df,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, session_settings


def run_reference_sql(rows):
    with duckdb.connect() as conn:
        conn.register(
            "split_documents",
            pa.table(list(map(list, zip(*rows))), ["doc_id", "text", "held_out"]),
        )
        return collect_rows(conn.sql(UNIGRAM_SCORES_SQL).to_arrow_table())


def make_skip_bigram_text(rng, num_words=60):
    """Generate text in which each word depends only on the word two positions earlier."""
    word_ids = [rng.randrange(12), rng.randrange(12)]
    while len(word_ids) < num_words:
        word_ids.append((word_ids[-2] + 1) % 12)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_network_starts_at_unigram_distribution_and_stays_normalised():
    frequencies = 1000 / np.arange(1, 301)
    rng = np.random.default_rng(0)
    network = LogBilinear(frequencies, Architecture(classes=9))
    all_symbols = np.arange(300)
    symbols = np.repeat(rng.choice(300, 10_000, p=frequencies / frequencies.sum()), 2)
    contexts = network.contexts(symbols, np.array([0, len(symbols)]))
    initial_log_probs = network.log_probabilities(symbols, contexts)
    assert initial_log_probs == pytest.approx(
        np.log(frequencies / frequencies.sum())[symbols], abs=1e-4
    )

    assert network.train([(symbols, contexts)], rng) == len(symbols)
    assert (
        network.log_probabilities(symbols, contexts).mean()
        > initial_log_probs.mean() + 0.5
    )
    for context in contexts[:20]:
        assert np.exp(
            network.log_probabilities(all_symbols, np.tile(context, (300, 1)))
        ).sum() == pytest.approx(1)


def test_learns_word_order_and_scores_documents_independently(spark):
    rng = random.Random(0)
    model = fit_language_model(
        create_df(spark, [(n, make_skip_bigram_text(rng)) for n in range(2500)])
    )
    texts = [make_skip_bigram_text(rng) for _ in range(20)]
    texts += [" ".join(rng.sample(text.split(), 60)) for text in texts]
    rows = sorted(
        score_documents(create_df(spark, list(enumerate(texts))), model).collect()
    )
    for ordered, shuffled in zip(rows, rows[20:]):
        assert ordered.base_score == pytest.approx(shuffled.base_score)
        assert ordered.perplexity < 2 and shuffled.score < shuffled.base_score
    assert score_documents(
        create_df(spark, [(7, texts[7])]), model
    ).first().score == pytest.approx(rows[7].score, abs=1e-4)


def test_text_probabilities_sum_to_one(spark):
    """With no word-specific symbols, the end-of-text probability is the same after every token."""
    model = fit_language_model(
        create_df(spark, [(1, "a a b"), (2, "A"), (3, None)]), symbols=1, rounds=1
    )
    docs = create_df(spark, list(enumerate(["", "a", "b", "unknown"])))
    empty_prob, *single_token_probs = (
        10**row.score for row in sorted(score_documents(docs, model).collect())
    )
    assert sum(single_token_probs) == pytest.approx((1 - empty_prob) * empty_prob)


@pytest.mark.parametrize("broadcast_bytes", [0, 3000, 1 << 20])
def test_edge_case_rows_match_reference_sql_at_any_broadcast_limit(
    spark, broadcast_bytes
):
    text_gen = RandomTextGenerator()
    texts = [None, "", " \n", "É é A\x0ba\xa0b", "x" * 50_000, text_gen.text(150_000)]
    texts += [text_gen.text(50) for _ in range(30)]
    rows = [(n, text, False) for n, text in enumerate(texts)]
    rows += [
        (100, None, True),
        (101, "unseen " * 9 + "a", True),
        (None, text_gen.text(500), True),
    ]
    docs = with_clashing_columns(
        create_df(
            spark, [*rows, rows[-1]], "doc_id int, text string, held_out boolean"
        ),
        "row",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        model = fit_language_model(
            docs.where("NOT held_out"),
            symbols=50,
            rounds=1,
            broadcast_bytes=broadcast_bytes,
        )
        result = score_documents(docs, model).collect()
    expected = [
        (row[0], *row[2:])
        for row in run_reference_sql(rows)
        for _ in range(1 + (row[0] is None))
    ]
    assert_same_rows(
        [(*row[:3], model.train_tokens, row.base_score) for row in result], expected
    )
    assert all(-math.inf < row.score < 0 for row in result)


def test_empty_tables(spark):
    model = fit_language_model(create_df(spark, []))
    assert score_documents(create_df(spark, []), model).collect() == []
    assert_same_rows(
        score_documents(create_df(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )


def test_job_matches_reference_sql_and_beats_unigram_baseline_on_held_out_set(spark):
    data_dir = data_folder("sf0.01")
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    result = language_model_scores(spark, data_dir).collect()
    expected = run_reference_sql(
        [(*doc, zlib.crc32(str(doc[0]).encode()) % 10 == 0) for doc in docs]
    )
    assert_same_rows([row[:6] for row in result], expected)
    held_out = [row for row in result if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.08 * sum(
        row.n_tokens for row in held_out
    )
