import itertools
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from gridburn.llm import jaccard_join
from gridburn.llm.jaccard_join import drop_near_duplicates, similarity_components
from gridburn.llm.jobs import near_duplicate_groups
from gridburn.llm.pigeonhole import PigeonholeScheme
from gridburn.llm.shingles import shingle_set, shingle_sets
from tests.llm.support import (
    RandomTextGenerator,
    assert_clashing_columns_kept,
    connected_components,
    data_folder,
    create_df,
    shingles,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def brute_force(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    sets = [shingles(text) for _, text in rows]
    return [
        (row[0], len(tokens), rows[root][0])
        for row, tokens, root in zip(rows, sets, connected_components(sets))
    ]


def allocate_keys(scheme, sets):
    counts = Counter(
        key for tokens in sets for key in scheme.index_keys(tokens).tolist()
    )

    def get_posting_list_lengths(signatures):
        return tuple(
            np.array([counts[signature + bit] for signature in signatures.tolist()])
            for bit in (0, 1)
        )

    return [
        tuple(
            set(keys.tolist())
            for keys in scheme.allocate(tokens, get_posting_list_lengths)
        )
        for tokens in sets
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), Fraction(9, 10), Fraction(1, 4), Fraction(1)]
)
def test_pairs_at_threshold_share_a_join_key(threshold):
    scheme = PigeonholeScheme(threshold)
    rng = np.random.default_rng(1)
    for union_size in [*range(1, 140), *range(280, 400, 3), 1000, 1150]:
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        diff_size = int(union_size * (1 - threshold))
        for only_in_smaller in {0, diff_size // 4, diff_size // 2}:
            smaller = tokens[: union_size - diff_size + only_in_smaller]
            larger = tokens[only_in_smaller:]
            (_, postings), (probes, _) = allocate_keys(scheme, [smaller, larger])
            assert probes & postings


def test_single_segment_sets_share_a_join_key():
    tokens = np.arange(1, 41, dtype=np.uint64) ** 5
    (_, postings), (probes, _) = allocate_keys(
        PigeonholeScheme(Fraction(3, 4)), [tokens[:32], tokens]
    )
    assert probes & postings


def test_allocation_avoids_boilerplate_posting_lists():
    rng = np.random.default_rng(2)
    boilerplate = rng.integers(0, 2**64, 60, np.uint64)
    sets = [
        np.append(boilerplate, rng.integers(0, 2**64, 120, np.uint64))
        for _ in range(200)
    ]
    assert not any(
        probes for probes, _ in allocate_keys(PigeonholeScheme(Fraction(3, 4)), sets)
    )


def test_components_match_brute_force(spark):
    text_gen = RandomTextGenerator()
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "ONE",
        "One  two",
        "one\ttwo\n",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 900,
        "x " * 5,
    ]
    for size in (9, 40, 99, 104, 290, 300):
        base = text_gen.text(size)
        texts += [
            base,
            base,
            *(text_gen.edited(base, 1 + size * step // 200) for step in range(9)),
        ]
        texts += [
            " ".join(base.split()[: size * share // 20]) for share in (14, 15, 16)
        ]
    hot_text = text_gen.text(150)
    chain_words = text_gen.words(400)
    long_text = text_gen.text(30_000)
    texts += [text_gen.edited(hot_text, 1 + i % 5) for i in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        long_text,
        text_gen.edited(long_text, 700),
        text_gen.edited(long_text, 2500),
    ]
    ids = text_gen.random.sample(range(-5, 1000), len(texts))
    rows = [*zip(ids, texts), (ids[20], texts[20]), (ids[21], text_gen.text(30))]
    rows += [(None, hot_text), (None, "alone"), (None, None)]

    result = similarity_components(
        with_clashing_columns(create_df(spark, rows), "n_shingles"), block_items=8
    )
    assert_same_rows(result, brute_force(rows))


def test_keeps_one_row_per_duplicate_group(spark):
    text_gen = RandomTextGenerator()
    base = text_gen.text(200)
    other = text_gen.text(200)
    rows = [
        (3, base, "b"),
        (3, base, "a"),
        (None, base, None),
        (5, text_gen.edited(base, 2), "c"),
        (5, other, None),
    ]
    rows += [(7, "", "d"), (8, "", "e"), (9, None, "f")]
    docs = with_clashing_columns(
        create_df(spark, rows, "doc_id bigint, text string, lang string"), "is_first"
    )
    result = drop_near_duplicates(docs)
    deduped_rows = result.collect()
    assert result.columns == docs.columns
    assert_same_rows([row[:3] for row in deduped_rows], [rows[1], *rows[4:]])
    assert_clashing_columns_kept(deduped_rows)


def min_id_per_component(versions):
    """Return the minimum doc ID of each component, using all-pairs comparison of text versions and label propagation."""
    doc_ids = [doc_id for doc_id, texts in versions.items() for _ in texts]
    roots = connected_components(
        [shingles(text) for texts in versions.values() for text in texts]
    )
    edges = [(doc_id, doc_ids[root]) for doc_id, root in zip(doc_ids, roots)]
    min_ids = {doc_id: doc_id for doc_id in doc_ids}
    while unmerged_edges := [(a, b) for a, b in edges if min_ids[a] != min_ids[b]]:
        for a, b in unmerged_edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return set(min_ids.values())


def test_dedup_on_shortened_or_original_text_matches_brute_force(spark):
    text_gen, versions = RandomTextGenerator(), {}
    for words_per_line in (3, 10, 11, 30):
        base = "\n".join(text_gen.text(words_per_line) for _ in range(10))
        for edit_level in range(25):
            lines = text_gen.edited(base, edit_level * words_per_line // 40).split("\n")
            kept_indices = sorted(
                text_gen.random.sample(
                    range(len(lines)),
                    min(len(lines), text_gen.random.choice([1, 5, 9, 10])),
                )
            )
            versions[100 + len(versions)] = [
                "\n".join(lines[n] for n in kept_indices),
                "\n".join(lines),
            ]
    shortened_text = text_gen.text(80)
    for doc_id, text in (
        (300, shortened_text),
        (301, text_gen.edited(shortened_text, 1)),
    ):
        versions[doc_id] = [text, f"{text_gen.text(200)}\n{text}"]
    expected_ids = min_id_per_component(versions)
    assert 301 not in expected_ids and expected_ids < min_id_per_component(
        {doc_id: texts[:1] for doc_id, texts in versions.items()}
    )

    shared_line = text_gen.text(200)
    unique_lines = [text_gen.text(8) for _ in range(8)]
    originals = [
        (n, f"{shared_line}\n{line}") for n, line in enumerate(unique_lines)
    ] + [(4, "again"), (None, shared_line), (8, "a\nb")]
    originals += [
        (-1, f"{shared_line}\n"),
        *((doc_id, texts[1]) for doc_id, texts in versions.items()),
    ]
    rows_to_drop = [(1, unique_lines[1]), (1, unique_lines[1]), originals[2]]
    rows_to_keep = [
        (-1, ""),
        originals[0],
        (3, "another text"),
        (4, unique_lines[4]),
        (None, ""),
        (8, "b"),
        (9, None),
    ]
    rows = [(doc_id, texts[0]) for doc_id, texts in versions.items()]
    docs = with_clashing_columns(
        create_df(spark, rows_to_drop + rows_to_keep + rows), "source", "earlier"
    )
    deduped_rows = drop_near_duplicates(
        docs, originals=with_clashing_columns(create_df(spark, originals * 2))
    ).collect()
    assert_same_rows(
        [row[:2] for row in deduped_rows],
        rows_to_keep + [row for row in rows if row[0] in expected_ids],
    )
    assert_clashing_columns_kept(deduped_rows)


def test_text_is_not_a_candidate_for_its_own_original(spark, monkeypatch):
    text_gen, candidates = RandomTextGenerator(), []
    doc_lines = [
        (text_gen.text(100), text_gen.text(6), text_gen.text(100)) for _ in range(50)
    ]
    docs = create_df(
        spark, [(n, "\n".join(lines[::2])) for n, lines in enumerate(doc_lines)]
    )

    def fake_link_similar(sets, *_):
        candidates.extend(sets.collect())
        return sets.selectExpr("item", "item AS component")

    monkeypatch.setattr(jaccard_join, "link_similar", fake_link_similar)
    deduped_df = drop_near_duplicates(
        docs,
        originals=create_df(
            spark, [(n, "\n".join(lines)) for n, lines in enumerate(doc_lines)]
        ),
    )
    assert deduped_df.count() == len(doc_lines) and not candidates


def test_batch_shingling_matches_individual_shingling_with_shared_lines():
    lines = [
        RandomTextGenerator().text(12),
        "",
        "ONE two\r",
        "\tdrei \u00e9\u2028vier",
        " ",
        "five",
    ]
    for keep_mask in itertools.product([False, True], repeat=len(lines)):
        texts = ["\n".join(itertools.compress(lines, keep_mask)), "\n".join(lines * 2)]
        assert [tokens.tolist() for tokens in shingle_sets(texts)] == [
            shingle_set(text).tolist() for text in texts
        ]


def test_deduplicates_many_identical_shortened_rows(spark):
    text_gen = RandomTextGenerator()
    text = text_gen.text(40)
    footer = text_gen.text(20)
    other = text_gen.text(40)
    rows_to_keep = [
        (0, text),
        (400, other),
        (401, "one"),
        (403, ""),
        (404, ""),
        (405, None),
    ]
    rows = [*rows_to_keep, (402, "one"), *((n, text) for n in range(300))]
    originals = create_df(spark, [(n, f"{text}\n{footer}") for n in range(0, 300, 2)])
    deduped_rows = drop_near_duplicates(
        create_df(spark, rows), originals=originals
    ).collect()
    assert_same_rows([row[:2] for row in deduped_rows], rows_to_keep)


def test_empty_input_returns_no_rows(spark):
    assert similarity_components(create_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark):
    data_dir = data_folder("sf0.01")
    expected = brute_force(read_table_rows(data_dir, "documents", "doc_id", "text"))
    assert_same_rows(near_duplicate_groups(spark, data_dir), expected)
