import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridburn.llm import tokenizing
from gridburn.llm.jobs import packed_pieces
from gridburn.llm.packing import OpenWindows, Piece, pack_documents
from gridburn.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.support import (
    RandomTextGenerator,
    data_folder,
    create_df,
    get_executed_plan,
    read_table_rows,
    with_clashing_columns,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def reference_token_ids(texts, tokenizer_json=None):
    tokenizer = Tokenizer.from_str(tokenizer_json or read_tokenizer())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_whole_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_BLOCK_BYTES", 20_000)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace,
        *[" "] * 30,
        "\n",
        "\n",
        "a",
        "the",
        "It's",
        "'ll",
        "12",
        "é",
        "日本",
        "😀",
        "?!",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    tokenizer_json = read_tokenizer(Path(os.environ["TOKENIZER_DIR"], name))
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    assert [
        ids.tolist() for _, ids in Encoder(tokenizer_json).encode_all(enumerate(texts))
    ] == reference_token_ids(texts, tokenizer_json)


def test_each_placement_minimises_sum_of_squares():
    rng, windows, level_counts = random.Random(0), OpenWindows(20), Counter()

    def simulate_placement(level, size):
        updated_counts = level_counts + Counter([level + size]) - Counter([level])
        return Counter(
            {filled: count for filled, count in updated_counts.items() if filled < 20}
        )

    for size in rng.choices(range(1, 20), k=2000):
        candidate_levels = [level for level in (0, *level_counts) if level + size <= 20]
        best_level = min(
            candidate_levels,
            key=lambda level: (
                sum(count**2 for count in simulate_placement(level, size).values()),
                -level,
            ),
        )
        assert windows.best_level(size) == best_level
        assert len(list(windows.place(Piece(0, size, 0, np.zeros(size))))) == (
            best_level + size == 20
        )
        level_counts = simulate_placement(best_level, size)


def test_packed_sequences_round_trip_all_documents(spark):
    text_gen = RandomTextGenerator()
    rows = [(n, text_gen.text(text_gen.random.randint(1, 60))) for n in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (302, text_gen.text(20_000)),
        (None, "no id"),
        rows[0],
        (1, "another text"),
    ]
    docs = with_clashing_columns(create_df(spark, rows), "pieces", "sequence_id")
    sequences = pack_documents(docs, capacity=100, pad_id=7).collect()

    actual_tokens = Counter()
    for sequence in sequences:
        ids, filled = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == filled and piece.length > 0
            filled += piece.length
            tokens = enumerate(ids[piece.offset : filled], piece.start)
            actual_tokens.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in tokens
            )
        assert filled == sequence.n_tokens and ids[filled:] == [7] * (
            0 if filled.bit_count() == 1 else 100 - filled
        )
    tokenized_docs = zip(rows, reference_token_ids(text for _, text in rows))
    assert actual_tokens == Counter(
        (row[0], len(ids) + 1, *token)
        for row, ids in tokenized_docs
        for token in enumerate([*ids, 0])
    )
    assert (
        sum(sequence.n_tokens < 100 for sequence in sequences)
        <= docs.rdd.getNumPartitions()
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert pack_documents(docs, capacity=100, pad_id=7).collect() == sequences


def test_empty_input_returns_no_sequences_and_plan_has_no_shuffle(spark):
    packed = pack_documents(
        spark.range(0, numPartitions=2).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert packed.collect() == [] and "Exchange" not in get_executed_plan(packed)


def test_job_accounts_for_every_token(spark):
    data_dir = data_folder("sf0.01")
    doc_ids, texts = zip(*read_table_rows(data_dir, "documents", "doc_id", "text"))
    tokens = {
        doc_id: np.array([*ids, 0], "<u4")
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
    }
    pieces = packed_pieces(spark, data_dir).orderBy("start").collect()
    packed_counts = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.doc_id][piece.start : packed_counts[piece.doc_id]].tobytes()
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    assert sum(packed_counts.values()) >= 0.98 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )
