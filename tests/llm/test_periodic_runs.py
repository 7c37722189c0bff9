"""Tests for detecting and collapsing periodic runs. The repetitive texts are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridburn.llm.internal_matching import NOT_FOUND, WaveletTree
from gridburn.llm.jobs import texts_without_loops
from gridburn.llm.periodic_runs import RunFinder, collapse_periodic_runs, summarise_runs
from tests.llm.support import (
    RandomTextGenerator,
    assert_clashing_columns_kept,
    data_folder,
    create_df,
    get_executed_plan,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(words, min_words=6, min_repeats=4):
    """Return runs as (start, length, period) by trying every period, keeping the smallest for each span."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        spans = np.flatnonzero(np.diff(match_mask)).reshape(-1, 2) + [0, period]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_words, min_repeats * period)
        ].tolist():
            periods.setdefault((start, end - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_runs(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def expected_report_row(doc_id, words):
    runs = brute_force(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4
    texts = "".join("{},{},{}\n".format(*run) for run in runs), " ".join(
        remove_runs(words, runs)
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def make_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("ab", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 7)[rng.randrange(len(unit)) :][
        : rng.randint(3 * len(unit), 5 * len(unit))
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 130), max_size=140),
    st.lists(st.tuples(*[st.integers(0, 300)] * 3), min_size=1),
)
def test_range_successors_match_linear_scan(values, queries):
    queries = [
        (*sorted([a % (len(values) + 1), b % (len(values) + 1)]), lower_bound)
        for a, b, lower_bound in queries
    ]
    expected = [
        min((v for v in values[start:end] if v >= lower_bound), default=NOT_FOUND)
        for start, end, lower_bound in queries
    ]
    columns = np.array(queries).T
    assert (
        WaveletTree(np.array(values, int)).successor(columns[:2], columns[2]).tolist()
        == expected
    )


@pytest.mark.parametrize(("min_words", "min_repeats"), [(6, 4), (1, 4), (20, 5)])
def test_nested_and_overlapping_runs_match_brute_force(min_words, min_repeats):
    rng = random.Random(min_words)
    texts = [
        make_nested_repeats(rng, 3) + make_nested_repeats(rng, 2) for _ in range(500)
    ]
    texts += [rng.choices("ab", [9, 1], k=size) for size in range(300)]
    texts += [["x"] * (size % 37) + (["a"] * size + ["b"]) * 4 for size in range(140)]
    result = RunFinder(min_words, min_repeats).collapse(pa.array(map(" ".join, texts)))
    for words, (collapsed_text, runs) in zip(texts, result, strict=True):
        assert runs == brute_force(words, min_words, min_repeats)
        assert (collapsed_text.split() if runs else words) == remove_runs(words, runs)


def test_run_requires_four_full_periods_at_any_offset():
    cases = [
        (offset, period)
        for period in (2, 3, 7, 8, 9, 31, 32, 33)
        for offset in range(40)
    ]
    for offset, period in cases:
        words = [f"before{n}" for n in range(offset)] + [
            f"loop{n}" for n in range(period)
        ] * 4
        result = RunFinder().collapse(pa.array([" ".join(words), " ".join(words[:-1])]))
        assert [runs for _, runs in result] == [[(offset, 4 * period, period)], []]


def test_rejects_min_repeats_below_four():
    with pytest.raises(ValueError, match="4 periods"):
        RunFinder(min_repeats=3)


def test_handles_edge_case_rows(spark):
    long_text = RandomTextGenerator().text(30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "so\tso so\x0bso so So"),
        (5, f"{long_text} " * 5),
        (6, "a\xa0" * 9),
    ]
    rows += [(None, "Title\n\nno  no no no no no\nend")] * 2
    result = collapse_periodic_runs(
        with_clashing_columns(create_df(spark, rows), "runs")
    ).collect()
    assert_clashing_columns_kept(result)
    expected = [(*row, []) for row in (*rows[:4], rows[5])] + [
        (5, f"{long_text} ", [(0, 150_000, 30_000)])
    ]
    expected += [(None, "Title\n\nno\nend", [(1, 6, 1)])] * 2
    assert_same_rows(
        [(row.doc_id, row.text, list(map(tuple, row.runs))) for row in result], expected
    )


def test_report_breaks_longest_run_ties_by_position(spark):
    rows = [
        (1, None),
        (2, " x \n y\t"),
        (3, "a " * 8 + "b c " * 4),
        (4, ("a " * 6 + "b ") * 4 + "a"),
    ]
    report = summarise_runs(
        collapse_periodic_runs(with_clashing_columns(create_df(spark, rows), "longest"))
    )
    assert_same_rows(
        report,
        [expected_report_row(doc_id, split_words(text)) for doc_id, text in rows],
    )


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    collapsed = collapse_periodic_runs(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert collapsed.collect() == [] and "Exchange" not in get_executed_plan(collapsed)


def test_job_matches_brute_force(spark):
    data_dir = data_folder("sf0.01")
    texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    result = texts_without_loops(spark, data_dir).collect()
    assert len(result) == len(texts) and any(row.runs for row in result)
    for row in result:
        words = split_words(texts[row.doc_id])
        assert row.runs == brute_force(words) and split_words(row.text) == remove_runs(
            words, row.runs
        )
