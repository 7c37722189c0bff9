import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridburn.llm import substring_dedup
from gridburn.llm.jobs import texts_without_repeated_passages
from gridburn.llm.minhash import Banding
from gridburn.llm.substring_dedup import TextSegmenter, remove_repeated_passages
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


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def find_duplicate_paragraph_positions(texts):
    """Return each text's word positions in near-duplicates of earlier paragraphs, using all-pairs comparison."""
    paragraphs, shingle_sets = [], []
    for doc_id, text in enumerate(texts):
        words, boundaries = text.split(), [0]
        for size in (len(line.split()) for line in text.split("\n") if line.strip()):
            should_merge = (
                len(boundaries) > 1
                and size < 10
                and boundaries[-1] - boundaries[-2] < 10
            )
            boundaries.append(
                (boundaries.pop() if should_merge else boundaries[-1]) + size
            )
        for start, end in itertools.pairwise(boundaries):
            paragraphs.append((doc_id, range(start, end)))
            shingle_sets.append(shingles(" ".join(words[start:end])))
    removed_by_doc = [set() for _ in texts]
    for index, ((doc_id, positions), component_id) in enumerate(
        zip(paragraphs, connected_components(shingle_sets))
    ):
        removed_by_doc[doc_id].update(positions if component_id != index else ())
    for text, removed in zip(texts, removed_by_doc):
        for _, run in itertools.groupby(
            range(len(text.split())), set(removed).__contains__
        ):
            removed -= (
                positions
                if len(positions := set(run)) < min(10, len(text.split()))
                else set()
            )
    return removed_by_doc


def remove_repeated_substrings(texts, min_words, extra_removals=None):
    """Return each text's remaining words and the indices of texts with repeats, by checking every n-gram."""
    first_occurrences = {}
    remaining_words = []
    ids_with_repeats = set()
    for doc_id, text in enumerate(texts):
        words, removed = text.split(), set(
            extra_removals[doc_id] if extra_removals else ()
        )
        for start in range(len(words) - min_words + 1):
            end = start + min_words
            first_doc_id, first_end = first_occurrences.setdefault(
                tuple(words[start:end]), (doc_id, end)
            )
            if (first_doc_id, first_end) != (doc_id, end):
                ids_with_repeats |= {first_doc_id, doc_id}
                removed.update(
                    range(
                        max(start, first_end) if first_doc_id == doc_id else start, end
                    )
                )
        remaining_words.append(
            [word for position, word in enumerate(words) if position not in removed]
        )
    return remaining_words, ids_with_repeats


def test_tuned_banding_reaches_target_recall():
    banding = Banding.tuned(0.75, 0.999)
    rng = np.random.default_rng(0)

    def collision_rate(shift):
        pairs = (
            (tokens[:-shift], tokens[shift:])
            for tokens in rng.integers(0, 2**64, (2000, 80), np.uint64)
        )
        return np.mean([(banding.keys(a) == banding.keys(b)).any() for a, b in pairs])

    assert collision_rate(10) >= 0.996
    assert collision_rate(32) == pytest.approx(banding.collision_chance(0.2), abs=0.015)


@pytest.mark.parametrize("min_words", [10, 33, 50])
def test_duplicate_passages_always_share_an_excerpt(min_words):
    generator = RandomTextGenerator()
    segmenter = TextSegmenter(min_words, Banding(2, 2))
    for trial in range(200):
        passage = generator.text(min_words)
        wrapped_passage = passage.replace(" ", "\n", trial % 4)
        text_a = f"{generator.text(trial % 70)} {passage} {generator.text(trial % 3)}"
        text_b = f"{generator.text(20)} {wrapped_passage} {generator.text(60)}"
        cores = (
            segmenter.outline([text_a, text_b])["excerpts"].field("core").to_pylist()
        )
        assert set(cores[0]) & set(cores[1])


def test_segmentation_is_independent_of_batching():
    generator = RandomTextGenerator()
    segmenter = TextSegmenter(50, Banding(3, 2))
    texts = [
        "\n".join(map(generator.text, sizes))
        for sizes in ([0], [49], [50], [3], [70, 0, 20, 51], [0, 0], [30, 30])
    ]
    for column, batched in segmenter.outline(texts).items():
        assert batched.to_pylist() == [
            segmenter.outline([text])[column][0].as_py() for text in texts
        ]


@pytest.mark.parametrize("min_words", [23, 50])
def test_exact_substring_dedup_matches_brute_force(spark, monkeypatch, min_words):
    """Test exact matching in isolation, so that paragraph deduplication cannot mask a missed word."""
    empty_df = spark.sql("SELECT null AS place, null AS first LIMIT 0")
    monkeypatch.setattr(substring_dedup, "_paragraph_copies", lambda *_: empty_df)
    generator = RandomTextGenerator(min_words)
    texts = []
    randint = generator.random.randint
    sources = [generator.words(150) for _ in range(60)]
    sources += [
        generator.words(period) * (200 // period) for period in (1, 2, 3, 7, 23, 46, 55)
    ]
    for _ in range(250):
        words = []
        for source in generator.random.choices(sources, k=randint(1, 3)):
            start = randint(0, 80)
            words += (
                generator.words(max(randint(-5, 12), 0))
                + source[start : start + randint(min_words - 10, min_words + 25)]
            )
        texts.append(
            "\n".join(
                " ".join(line) for line in itertools.batched(words, randint(3, 15))
            )
        )
    texts += texts[:20]
    expected_words, ids_with_repeats = remove_repeated_substrings(texts, min_words)
    assert 20 < len(ids_with_repeats) < len(texts) - 20

    result = sorted(
        remove_repeated_passages(
            create_df(spark, list(enumerate(texts))), min_words
        ).collect()
    )
    assert [row.text.split() for row in result] == expected_words
    assert {row.doc_id for row in result if row.has_repeats} == ids_with_repeats


def test_paragraph_dedup_matches_all_pairs_comparison(spark):
    """Each variant differs from the others at least once every 40 words, so no excerpts match exactly."""
    generator, paragraphs = RandomTextGenerator(), []
    for _ in range(6):
        words = generator.words(200)
        for _ in range(12):
            changed = {
                *range(20, 200, 40),
                *generator.random.sample(
                    range(200), generator.random.choice([0, 0, 1, 3])
                ),
            }
            paragraphs.append(
                " ".join(
                    f"own{len(paragraphs)}" if n in changed else w
                    for n, w in enumerate(words)
                )
            )
    generator.random.shuffle(paragraphs)
    component_ids = connected_components(
        [shingles(paragraph) for paragraph in paragraphs]
    )
    assert 10 < len(set(component_ids)) < len(paragraphs) - 10

    docs_df = create_df(
        spark,
        [
            (n, f"head {n}\n{paragraph}\ntail {n}")
            for n, paragraph in enumerate(paragraphs)
        ],
    )
    result = {
        row.doc_id: row.text
        for row in remove_repeated_passages(docs_df, block_items=3).collect()
    }
    for n, paragraph in enumerate(paragraphs):
        assert result[n] == (
            f"head {n}\n{paragraph}\ntail {n}"
            if component_ids[n] == n
            else f"head {n}\ntail {n}"
        )


def test_paragraphs_cover_all_words_and_have_band_keys():
    generator = RandomTextGenerator()
    banding = Banding(3, 2)
    texts = [
        "\n".join(map(generator.text, sizes))
        for sizes in ([1], [0], [2, 60, 0, 9, 49, 1], [3] * 30, [7], [2, 2])
    ]
    for text, paragraphs in zip(
        texts, TextSegmenter(50, banding).outline(texts)["paragraphs"].to_pylist()
    ):
        covered = [
            position
            for start, end in zip(paragraphs["start"], paragraphs["end"])
            for position in range(start, end)
        ]
        assert covered == list(range(len(text.split())))
        assert len(paragraphs["band_keys"]) == banding.bands * len(paragraphs["start"])


def test_removes_near_duplicates_made_of_short_paragraphs(spark):
    generator = RandomTextGenerator()
    paragraphs = [generator.text(count) for count in (20, 27, 35, 42, 49)]
    edited = [f"{paragraph.rsplit(' ', 1)[0]} changed" for paragraph in paragraphs]
    short_lines = [generator.text(4) for _ in range(30)]
    fillers = [generator.text(30) for _ in range(4)]
    texts = [
        "\n".join(paragraphs),
        "\n".join(edited),
        f"{fillers[0]}\nend\n{fillers[1]}",
        f"{fillers[2]}\nend\n{fillers[3]}\n{fillers[0]}",
        "\n".join(short_lines),
        "\n".join(
            generator.edited(line, 1) if n % 10 == 5 else line
            for n, line in enumerate(short_lines)
        ),
        f"{generator.text(60)} {' '.join(short_lines[:13])}",
        *("two words", "two others", "two words"),
    ]
    result = [
        row.text
        for row in sorted(
            remove_repeated_passages(create_df(spark, list(enumerate(texts)))).collect()
        )
    ]
    assert result[:5] == [
        texts[0],
        "",
        texts[2],
        f"{fillers[2]}\nend\n{fillers[3]}",
        texts[4],
    ]
    assert len(result[5].split("\n")) <= 9
    assert result[-3:] == ["two words", "two others", ""]
    assert [text.split() for text in result] == remove_repeated_substrings(
        texts, 50, find_duplicate_paragraph_positions(texts)
    )[0]


def test_corpus_without_duplicates_is_unchanged_for_any_line_length(spark):
    rng = RandomTextGenerator().random
    word_ids = itertools.count()
    texts = [
        "milk\neggs\nbread\nbutter",
        "A title\nby Jane Doe\nKind regards\nJohn Smith",
    ]
    for _ in range(300):
        sizes = rng.choices([0, 1, 1, 2, 3, 4, 5, 9, 10, 11, 60], k=rng.randint(1, 9))
        texts.append(
            "\n".join(
                " ".join(f"w{next(word_ids)}" for _ in range(size)) for size in sizes
            )
        )
    result = sorted(
        remove_repeated_passages(create_df(spark, list(enumerate(texts)))).collect()
    )
    assert [row.text for row in result] == texts and not any(
        row.longest_shared for row in result
    )


def test_metrics_distinguish_passage_length_and_dedup_method(spark):
    generator = RandomTextGenerator()
    footer = generator.text(12)
    passage = generator.text(55)
    texts = [f"{generator.text(30)}\n{footer}" for _ in range(2)] + [
        f"{generator.text(99)} {passage}" for _ in range(2)
    ]
    result_df = remove_repeated_passages(
        create_df(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    metrics = result_df.select(
        "has_repeats", "longest_shared", "paragraph_words", "pasted_words"
    ).collect()
    assert metrics == [
        (False, 12, 0, 0),
        (False, 12, 12, 0),
        (True, 55, 0, 0),
        (True, 55, 0, 55),
    ]


def test_removes_exact_duplicates_and_handles_edge_cases(spark):
    generator = RandomTextGenerator()
    passage, short, repeated, long, unique = (
        generator.text(count) for count in (50, 49, 80, 40_000, 120)
    )
    texts = {
        1: f"{generator.text(17)} {passage} {generator.text(90)}",
        2: f"{generator.text(70)} {passage.replace(' ', '\n', 2)} {generator.text(11)}",
        3: f"{generator.text(60)} {short}",
        4: f"{short} {generator.text(60)}",
        5: f"{repeated}\nbetween\n{repeated}",
        6: long,
        7: long,
        8: None,
        9: "",
        10: unique,
        11: "again " * 500,
        None: repeated,
    }
    rows = [*texts.items(), (10, unique)]
    docs_df = with_clashing_columns(create_df(spark, rows), "shared", "removed_chars")
    result = remove_repeated_passages(docs_df).collect()
    assert len(result) == len(rows)
    assert_clashing_columns_kept(result)
    for row in result:
        assert row.text == remove_spans(texts[row.doc_id], row.removed_spans)
        assert row.removed_chars == len(texts[row.doc_id] or "") - len(row.text or "")
    assert {row.doc_id for row in result if row.removed_chars} == {2, 5, 7, 11, None}
    assert {row.doc_id for row in result if row.has_repeats} == {
        1,
        2,
        5,
        6,
        7,
        11,
        None,
    }

    cleaned = {row.doc_id: row.text for row in result}
    assert (cleaned[5], cleaned[7], cleaned[None]) == (f"{repeated}\nbetween", "", "")
    assert cleaned[11].split() == ["again"] * 50
    remaining_words = cleaned[2].split()
    original_words = texts[2].split()
    assert remaining_words == original_words[:70] + original_words[-11:]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []


def test_job_trims_every_document_with_a_duplicate_50_gram(spark):
    folder = data_folder("sf0.01")
    seen = set()
    ids_with_repeats = set()
    for doc_id, text in sorted(read_table_rows(folder, "documents", "doc_id", "text")):
        words = text.split()
        ngram_hashes = {
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        }
        if ngram_hashes & seen:
            ids_with_repeats.add(doc_id)
        seen |= ngram_hashes
    trimmed_ids = {
        row.doc_id
        for row in texts_without_repeated_passages(spark, folder)
        .where("removed_chars > 0")
        .collect()
    }
    assert ids_with_repeats and ids_with_repeats <= trimmed_ids


def test_job_removes_near_duplicate_lines_and_preserves_unique_text(spark):
    folder = data_folder("sf0.01")
    texts = dict(sorted(read_table_rows(folder, "documents", "doc_id", "text")))
    spans = {
        row.doc_id: row.removed_spans
        for row in texts_without_repeated_passages(spark, folder).collect()
    }
    corpus = f" {' '.join(' '.join(texts.values()).lower().split())} "
    words = corpus.split()
    ngram_counts = Counter(zip(*(words[offset:] for offset in range(5))))
    for removed in (
        texts[doc_id][start:end].lower().split()
        for doc_id in texts
        for start, end in spans[doc_id]
    ):
        repeated = {
            n + k
            for n in range(len(removed) - 4)
            if ngram_counts[tuple(removed[n : n + 5])] > 1
            for k in range(5)
        }
        assert (
            len(repeated) >= 0.75 * len(removed) or corpus.count(" ".join(removed)) > 1
        )

    inverted_index = defaultdict(set)
    removal_flags = []
    for doc_id, text in texts.items():
        for start, line in (
            (match.start(), match[0]) for match in re.finditer(".+", text)
        ):
            current = frozenset(shingles(line) if len(line.split()) >= 10 else ())
            if any(
                4 * len(current & other) >= 3 * len(current | other)
                for other in set().union(*(inverted_index[s] for s in current))
            ):
                removal_flags.append(
                    any(
                        left <= start + len(line) // 2 < right
                        for left, right in spans[doc_id]
                    )
                )
            for shingle in current:
                inverted_index[shingle].add(current)
    assert len(removal_flags) > 500 and np.mean(removal_flags) >= 0.998
