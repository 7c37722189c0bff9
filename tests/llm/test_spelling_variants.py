"""Tests for grouping spelling variants. The misspellings are synthetic."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridburn.llm.jobs import spelling_groups
from gridburn.llm.spelling_variants import (
    VARIANT_GROUPS_SQL,
    count_words,
    group_variants,
    extract_words,
)
from gridburn.llm.tries import with_trie_nodes
from tests.llm.support import (
    data_folder,
    create_df,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

VOCABULARY_SCHEMA = "word string, n bigint"


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force(counts, ratio=10):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= ratio * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in preferred_forms:
            root = preferred_forms[root]
        yield word, preferred_forms.get(word), root, n, len(
            neighbours[word]
        ), counts.get(preferred_forms.get(word))


def run_reference_sql(counts):
    with duckdb.connect() as conn:
        conn.register(
            "vocabulary", pa.table({"word": list(counts), "n": list(counts.values())})
        )
        return collect_rows(conn.sql(VARIANT_GROUPS_SQL).to_arrow_table())


def make_similar_words(rng, count):
    return {"".join(rng.choices("abé😀", k=rng.randint(0, 7))) for _ in range(count)}


def test_prefixes_map_one_to_one_to_trie_nodes(spark):
    short_words = make_similar_words(random.Random(0), 2000)
    words = sorted(short_words | {"z" * 70 + word for word in short_words})
    rows = with_trie_nodes(
        create_df(spark, [(word, 1) for word in words], VOCABULARY_SCHEMA),
        F.col("word"),
        "trie",
    ).collect()
    prefix_node_pairs = {
        (row.word[:depth], node)
        for row in rows
        for depth, node in enumerate(row.trie.nodes)
    }
    prefixes = {word[:depth] for word in words for depth in range(len(word) + 1)}
    assert (
        len(prefix_node_pairs)
        == len(prefixes)
        == len({node for _, node in prefix_node_pairs})
        == len(dict(prefix_node_pairs))
    )
    assert [row.word for row in sorted(rows, key=lambda row: row.trie.place)] == words


@pytest.mark.parametrize("ratio", [10, 1.5])
def test_groups_match_brute_force(spark, ratio):
    rng = random.Random(1)
    counts = {
        word: 10 ** rng.randint(0, 7 - len(word))
        for word in sorted(make_similar_words(rng, 1500))
    }
    expected = list(brute_force(counts, ratio))
    assert sum(form not in (None, root) for _, form, root, *_ in expected) > 50
    assert_same_rows(
        group_variants(
            create_df(spark, list(counts.items()), VOCABULARY_SCHEMA), ratio
        ),
        expected,
    )
    assert_same_rows(run_reference_sql(counts), brute_force(counts))


def test_handles_edge_case_words(spark):
    long_word = "ab" * 100_000
    rows = [
        ("colour", 6),
        ("colour", 4),
        ("color", 1),
        ("colours", None),
        (None, 99),
        (long_word, 1),
        (long_word + "b", 10),
    ]
    vocabulary = with_clashing_columns(
        create_df(spark, rows, VOCABULARY_SCHEMA), "place", "form", "section"
    )
    expected = [
        ("colour", None, "colour", 10, 1, None),
        ("color", "colour", "colour", 1, 1, 10),
    ]
    expected += [
        (long_word, long_word + "b", long_word + "b", 1, 1, 10),
        (long_word + "b", None, long_word + "b", 10, 1, None),
    ]
    assert_same_rows(group_variants(vocabulary), expected)
    with pytest.raises(ValueError, match="above 1"):
        group_variants(vocabulary, ratio=1)


def test_handles_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "Äpfelmus ÄPFELMUS äpfelmus short short"),
        (4, "lengthy " * 50_000),
    ]
    rows += [(None, "Example7example-Āexamples")] * 2
    word_counts = count_words(
        extract_words(with_clashing_columns(create_df(spark, rows), "word", "run"))
    )
    assert_same_rows(
        word_counts,
        [("Äpfelmus", 2), ("lengthy", 50_000), ("example", 4), ("examples", 2)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        group_variants(count_words(extract_words(create_df(spark, [])))).collect() == []
    )


def test_job_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    corpus_text = (
        " ".join(
            text or "" for (text,) in read_table_rows(data_dir, "documents", "text")
        )
        .encode()
        .lower()
        .decode()
    )
    counts = {
        word: n
        for word, n in Counter(re.findall("[a-zÀ-ÿ]+", corpus_text)).items()
        if len(word) >= 7 and n >= 2
    }
    assert_same_rows(spelling_groups(spark, data_dir), run_reference_sql(counts))
