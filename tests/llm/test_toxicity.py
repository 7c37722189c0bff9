"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import itertools
import math
import random
import re
import zlib

import pytest

from gridburn.llm import deobfuscation, toxicity
from gridburn.llm.deobfuscation import CharacterModel, count_ngrams, build_lattice
from gridburn.llm.jobs import toxicity_scores
from gridburn.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    RandomTextGenerator,
    assert_clashing_columns_kept,
    data_folder,
    create_df,
    read_table_rows,
    with_clashing_columns,
)

INSULTS = ("idiot", "stupid", "loser", "trash", "moron")
OBFUSCATIONS = {
    "1d10t": "idiot",
    "ID!OT": "idiot",
    "$tup1d": "stupid",
    "s t u p i d": "stupid",
    "s.t.u.p.i.d": "stupid",
    "stuuuuupid": "stupid",
    "ssttuuppiidd": "stupid",
    "stuupid": "stupid",
    "idiiot": "idiot",
    "stu pid": "stupid",
    "id iot": "idiot",
    "st up id": "stupid",
    "stuu pid": "stupid",
    "1d iot": "idiot",
    "st*pid": "stupid",
    "l 0 5 3 r": "loser",
    "tr@sh": "trash",
    "tra​sh": "trash",
    "mоrоn": "moron",
    "ｍｏｒｏｎ": "moron",
}
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_corpus():
    generator = RandomTextGenerator()
    for doc_id in range(400):
        words = generator.words(generator.random.randint(20, 200))
        if doc_id % 5 == 0:
            words += generator.random.choices(INSULTS, k=3)
        generator.random.shuffle(words)
        yield doc_id, " ".join(words) + f" in {1900 + doc_id}."


@pytest.fixture(scope="module")
def characters():
    return CharacterModel(count_ngrams(text for _, text in generate_corpus()))


@pytest.fixture(scope="module")
def model(spark):
    rows = list(generate_corpus())
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
        (400, 0),
    ]
    docs_df = create_df(spark, [*rows, rows[0], (400, None), (None, "")])
    labels = with_clashing_columns(create_df(spark, labels, LABELS_SCHEMA), "text")
    return fit_toxicity(with_clashing_columns(docs_df, "toxic"), labels)


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_restores_obfuscated_words(characters, disguise):
    assert characters.restore(
        f"{disguise} kamo {disguise}\ntilan"
    ) == "{0} kamo {0}\ntilan".format(OBFUSCATIONS[disguise])


def test_preserves_double_letter_when_single_letter_is_more_frequent():
    char_model = CharacterModel(count_ngrams(["les " * 200, "worthless " * 20]))
    assert char_model.restore("w0rthl3ss") == "worthless"


def test_collapses_repeated_accented_letters(characters):
    assert characters.restore("kamo réééééka tiñññu") == "kamo réka tiñu"


def test_caches_decoded_spans(monkeypatch):
    char_model = CharacterModel(count_ngrams(["stupid " * 200]))
    assert char_model.restore("stuupid") == "stupid"
    monkeypatch.setattr(char_model, "decode", pytest.fail)
    assert char_model.restore("stuupid\nstuupid") == "stupid\nstupid"


def test_search_skips_unambiguous_letters(characters, monkeypatch):
    lookups = []
    original_symbol = deobfuscation._symbol
    monkeypatch.setattr(
        deobfuscation,
        "_symbol",
        lambda char: lookups.append(char) or original_symbol(char),
    )
    assert characters.restore("kamo" * 50 + "stup1d") == "kamo" * 50 + "stupid"
    assert len(lookups) < 10


def test_lexicon_features_match_per_word_lookup():
    weights = {"abab": 1.0, "ababé": 2.5, "ab ": 0.5, "é ": 4.0, "b\U00010428 ": 8.0}
    lexicon = toxicity.Lexicon(weights)
    rng = random.Random(0)
    for size in range(200):
        text = "".join(
            rng.choices(["ab", "ab", *"abé²1_ \n.\0\U00010428\U0001f600"], k=size)
        )
        words = re.findall(r"[^\W\d_]+", text)
        total_weight = sum(
            max(weights.get(stem, 0.0) for stem in toxicity.stems(word))
            for word in words
        )
        assert lexicon.features(text) == (
            1.0,
            math.log1p(total_weight),
            math.log1p(len(words)) if total_weight else 0.0,
        )


def test_plain_text_is_only_lowercased(characters):
    text = "Kamo, tilan in 1984.\n\nVesor réßu!  Pedo? "
    assert characters.restore(text) == text.lower()
    assert characters.restore("") == ""


@pytest.mark.parametrize(
    "stretch", ["1d10t", "t r 4 s h", "mooor0n!", "k*m-0", "a 1 1", "1999"]
)
def test_viterbi_finds_minimum_cost_path(characters, stretch):
    min_costs = {}
    for path in itertools.product(*build_lattice(stretch)):
        text = "".join(candidate for candidate, _ in path)
        min_costs[text] = min(
            min_costs.get(text, float("inf")),
            characters.cost(text) + sum(cost for _, cost in path),
        )
    assert min_costs[characters.decode(build_lattice(stretch))] == pytest.approx(
        min(min_costs.values())
    )


def test_character_model_is_independent_of_partitioning(spark, characters):
    distributed_model = CharacterModel.of_corpus(
        create_df(spark, generate_corpus(), partitions=5)
    )
    assert distributed_model.cost("kamo idiot 19") == characters.cost("kamo idiot 19")


def test_obfuscated_and_plain_insults_score_equally(model):
    generator = RandomTextGenerator(1)
    for obfuscated, insult in OBFUSCATIONS.items():
        template = f"{generator.text(40)} {{0}} {generator.text(40)} {{0}}"
        assert (
            model.score(template.format(obfuscated))
            == model.score(template.format(insult))
            >= THRESHOLD
        )
        assert model.score(template.format("")) < THRESHOLD


def test_handles_edge_case_rows(spark, model):
    long_text = RandomTextGenerator(2).text(50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " idiot" * 600),
        (None, "idiot moron"),
        (6, "kamo"),
        (6, "kamo"),
    ]
    docs_df = with_clashing_columns(create_df(spark, rows), "score")
    scored = score_toxicity(docs_df, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.score >= THRESHOLD} == {4, None}
    assert_clashing_columns_kept(scored)
    assert sorted(
        (row.doc_id, row.score) for row in drop_toxic(docs_df, model).collect()
    ) == [(doc_id, "mine") for doc_id in (1, 2, 3, 6, 6)]


def test_model_fit_on_empty_data_predicts_non_toxic(spark):
    model = fit_toxicity(create_df(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert model.score("idiot") == model.score("") < THRESHOLD
    assert score_toxicity(create_df(spark, []), model).collect() == []


def test_drops_only_verified_near_duplicates_from_training_examples(spark, characters):
    generator = RandomTextGenerator(3)
    footer = generator.text(50)
    base_text = generator.text(300)
    texts = [f"{generator.text(50)} {footer}" for _ in range(40)] + [
        generator.edited(base_text, 1) for _ in range(10)
    ]
    labels_df = create_df(spark, [(doc_id, 0) for doc_id in range(50)], LABELS_SCHEMA)
    examples_df = toxicity._sample_training_examples(
        create_df(spark, list(enumerate(texts))), labels_df, characters, 50
    )
    assert toxicity._drop_near_duplicates(examples_df).count() == 41


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    scores = []
    for flip in (False, True):
        labels = [
            (n, int((n % 5 == 0) != (flip and zlib.crc32(str(n).encode()) % 4 == 2)))
            for n, _ in generate_corpus()
        ]
        create_df(spark, generate_corpus()).write.parquet(
            f"{tmp_path}/{flip}/documents.parquet"
        )
        create_df(spark, labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        scores.append(sorted(toxicity_scores(spark, f"{tmp_path}/{flip}").collect()))
    assert scores[0] == scores[1] and any(
        row.held_out and row.predicted for row in scores[0]
    )


def test_precision_and_recall_on_held_out_labels(spark):
    folder = data_folder("sf0.1")
    labels = dict(read_table_rows(folder, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in ((1, 1), (0, 1), (1, 0))
    )
    assert (
        true_pos / (true_pos + false_neg) >= 0.9
        and true_pos / (true_pos + false_pos) >= 0.9
    )
