import re

import pytest

from gridburn.llm import decontamination
from gridburn.llm.decontamination import (
    SeedScheme,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from gridburn.llm.jobs import contamination_report
from tests.llm.support import (
    RandomTextGenerator,
    assert_clashing_columns_kept,
    data_folder,
    create_df,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, session_settings

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force(docs, items):
    """Yield the expected overlaps by comparing every document window with every benchmark item window."""
    for doc_id, doc in ((key, re.findall(r"\w+", text.lower())) for key, text in docs):
        for item_id, item in (
            (key, re.findall(r"\w+", text.lower())) for key, text in items
        ):
            window_size, max_mismatches = (
                (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 7))
            )
            for shift in range(-len(item), len(doc)):
                starts = [
                    start
                    for start in range(
                        max(0, -shift),
                        min(len(item), len(doc) - shift) - window_size + 1,
                    )
                    if sum(
                        item[n] != doc[n + shift]
                        for n in range(start, start + window_size)
                    )
                    <= max_mismatches
                ]
                if starts:
                    covered = {
                        n for start in starts for n in range(start, start + window_size)
                    }
                    yield doc_id, item_id, starts[0] + shift, starts[0], len(covered)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedScheme(masks=("111111",))


@pytest.mark.parametrize("broadcast_words", [0, 10_000])
def test_overlaps_match_brute_force(spark, broadcast_words):
    text_gen = RandomTextGenerator()
    items = [
        *enumerate(text_gen.text(size) for size in (5, 6, 12, 13, 14, 30, 45)),
        (7, "so on and " * 6),
    ]
    docs = []
    for doc_id in range(160):
        text = items[doc_id % len(items)][1]
        num_edits = text_gen.random.randint(0, text.count(" ") // 4)
        num_skipped = text_gen.random.choice([0, 0, 9])
        words = text_gen.edited(text, num_edits).split()[num_skipped:]
        padding = [text_gen.text(text_gen.random.choice([0, 15])) for _ in range(2)]
        docs.append(
            (
                doc_id,
                f"{padding[0]} {text_gen.random.choice([' ', ',\n']).join(words).title()} {padding[1]}",
            )
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        overlaps = find_overlaps(
            create_df(spark, docs),
            create_df(spark, items, BENCHMARK_SCHEMA),
            broadcast_words=broadcast_words,
        )
    expected = list(brute_force(docs, items))
    assert 40 < len({row[0] for row in expected}) < 120
    assert_same_rows(
        overlaps.select("doc_id", "item_id", "doc_start", "item_start", "n_words"),
        expected,
    )


def test_finds_short_and_cjk_items(spark):
    text_gen = RandomTextGenerator()
    items = [
        "who wrote the iliad",
        "Ulaanbaatar",
        text_gen.text(12),
        "下列哪一项是中国最长的河流？请说明理由。",
    ]
    contaminated = [
        "So: Who wrote the Iliad?",
        "in ulaanbaatar.",
        text_gen.edited(items[2], 1),
        f"问{items[3].replace('长', '大')}答",
    ]
    clean = [
        "who wrote the odyssey",
        "ulaanbaatars",
        text_gen.edited(items[2], 2),
        "下列哪一项不是",
    ]
    docs = create_df(spark, list(enumerate(contaminated + clean)))
    benchmark = create_df(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    assert_same_rows(
        find_overlaps(docs, benchmark).select("doc_id", "item_id"),
        [(n, n) for n in range(4)],
    )


@pytest.mark.parametrize("broadcast_words", [0, 1_000_000])
def test_phrase_shared_by_all_items_yields_few_candidates(
    spark, monkeypatch, broadcast_words
):
    text_gen = RandomTextGenerator()
    phrase = "which of the following is true"
    items = [
        (n, f"{text_gen.text(n % 4)} {phrase} {text_gen.text(3 + n % 11)}".strip())
        for n in range(40)
    ]
    docs = [(n, f"{text_gen.text(9)} {phrase} {text_gen.text(9)}") for n in range(100)]
    docs += [
        (100 + n, f"{text_gen.text(n % 3)} {text_gen.edited(text, n % 4)}")
        for n, text in items
    ]
    candidate_counts = []
    original_verify = decontamination._verified
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )

    overlaps = find_overlaps(
        create_df(spark, docs),
        create_df(spark, items, BENCHMARK_SCHEMA),
        broadcast_words=broadcast_words,
    )
    actual = overlaps.select("doc_id", "item_id", "doc_start", "item_start", "n_words")
    assert_same_rows(actual, brute_force(docs, items))
    assert 20 < overlaps.count() <= candidate_counts[0] < len(docs) * len(items) / 10


def test_handles_edge_case_rows(spark):
    text_gen = RandomTextGenerator()
    question = text_gen.text(20)
    other_question = text_gen.text(20)
    items = [
        (5, question),
        (3, question + "?"),
        (4, other_question),
        (6, None),
        (7, ""),
        (None, text_gen.text(20)),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, f"{text_gen.text(60_000)} {other_question} {question}"),
        (3, "clean"),
        *[(None, question)] * 2,
    ]
    docs = with_clashing_columns(create_df(spark, rows), "item_id", "shift")
    benchmark = with_clashing_columns(
        create_df(spark, items, BENCHMARK_SCHEMA), "doc_id"
    )

    result = flag_contaminated(docs, benchmark).collect()
    assert_clashing_columns_kept(result)
    assert_same_rows(
        [
            (row.doc_id, row.contaminated, row.n_items, row.overlap_words, row.item_id)
            for row in result
        ],
        [
            *((doc_id, False, 0, 0, None) for doc_id in (1, 2, 3)),
            (3, True, 2, 20, 3),
            *[(None, True, 1, 20, 3)] * 2,
        ],
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, None), (2, ""), (3, "clean")]
    )


def test_finds_overlap_at_every_offset_of_long_document(spark):
    overlaps = find_overlaps(
        create_df(spark, [(1, "again " * 100_000)]),
        create_df(spark, [(1, "again " * 13)], BENCHMARK_SCHEMA),
    )
    assert overlaps.count() == 100_000 - 12


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            create_df(spark, []),
            create_df(spark, [(1, "a b c d e f")], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_df(spark, [(1, "a b c d e f")]),
            create_df(spark, [], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )


def test_job_flags_documents_containing_benchmark_items(spark):
    data_dir = data_folder("sf0.01")
    items = read_table_rows(data_dir, "benchmark", "text")
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in docs if any(item in text for (item,) in items)
    }
    flagged_ids = {
        row.doc_id
        for row in contamination_report(spark, data_dir).where("contaminated").collect()
    }
    other_flagged_docs = [
        doc for doc in docs if doc[0] in flagged_ids - exact_match_ids
    ]
    fuzzy_match_ids = {
        row[0]
        for row in brute_force(other_flagged_docs, [(0, *item) for item in items])
    }
    assert exact_match_ids and flagged_ids == exact_match_ids | fuzzy_match_ids
