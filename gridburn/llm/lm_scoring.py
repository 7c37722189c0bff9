"""Score documents with a neural language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words plus an end-of-text token. All training tokens are
counted, and the counts remain in a DataFrame. The most frequent tokens get their own symbols in a
log-bilinear network (`log_bilinear`). The rest share one symbol and split its probability in proportion
to their smoothed counts, so the model is a distribution over the full vocabulary plus one unknown token.

The network trains for one epoch using iterative parameter mixing (McDonald, Hall and Mann, 2010):
in each round, every task trains a local copy on a shard of its texts, and the copies are averaged.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.llm.batches import iter_text_blocks
from gridburn.llm.corpus import text_or_empty
from gridburn.llm.log_bilinear import Architecture, LogBilinear
from gridburn.llm.words import tokenize_with_terminators
from gridburn.operators.joins import salted_join
from gridburn.runtime import materialize, scratch_scope, estimate_task_count

SMOOTHING = 0.1
MAX_SYMBOLS = 4096
TRAINING_ROUNDS = 4
BROADCAST_BYTES = 4 << 20

# DuckDB SQL that computes the token counts and `base_score` from `split_documents` (doc_id, text, held_out).
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM split_documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

_COUNT_BATCH_BYTES = 1 << 23
_MODEL_BATCH_BYTES = 1 << 20
_BYTES_PER_ENTRY = 12
_MERGE_FAN_IN = 16
_UPDATES_SCHEMA = "task bigint, tokens bigint, change binary"
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_common bigint, log_masses double, log_shares double, uncommon array<string>"


class Scorer:
    """Model state sent to executors: the common tokens, in descending frequency order, and the network."""

    def __init__(
        self,
        common_tokens: pa.Table,
        total_mass: float,
        symbols: int,
        architecture: Architecture,
    ):
        self.tokens = common_tokens["token"].combine_chunks()
        masses = common_tokens["count"].to_numpy() + SMOOTHING
        self.shared_symbol = min(symbols - 1, len(masses))
        dedicated_masses = masses[: self.shared_symbol]
        symbol_masses = np.append(
            dedicated_masses, max(total_mass - dedicated_masses.sum(), SMOOTHING)
        )
        self.network = LogBilinear(symbol_masses, architecture)
        self._log_symbol_masses = np.log10(symbol_masses)
        self._log_masses = np.append(np.log10(masses), 0)

    def train(
        self, batches: Iterator[pa.RecordBatch], round_index: int
    ) -> Iterator[pa.RecordBatch]:
        """Train a copy of the network on one partition and yield the weight delta."""
        partition_id = TaskContext.get().partitionId()
        local_network = copy.deepcopy(self.network)
        blocks = (
            block for batch in batches for *_, block in self._blocks(batch["text"])
        )
        n_tokens = local_network.train(
            blocks,
            np.random.default_rng(
                [local_network.architecture.seed, round_index, partition_id]
            ),
        )
        if n_tokens:
            yield _to_update_batch(
                partition_id, n_tokens, local_network.weights - self.network.weights
            )

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial scores for each text, with the `uncommon` tokens that still need a vocabulary lookup."""
        for batch in batches:
            for (
                row_slice,
                tokens,
                ranks,
                text_offsets,
                (symbols, contexts),
            ) in self._blocks(batch["text"]):
                is_common = ranks < len(self.tokens)
                log_probs = self.network.log_probabilities(
                    symbols, contexts
                ) / math.log(10)
                uncommon_offsets = np.cumulative_sum(
                    ~is_common, dtype=np.int32, include_initial=True
                )[text_offsets]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_tokens": np.diff(text_offsets),
                        "n_common": np.diff(text_offsets) - np.diff(uncommon_offsets),
                        "log_masses": np.add.reduceat(
                            self._log_masses[ranks], text_offsets[:-1]
                        ),
                        "log_shares": np.add.reduceat(
                            log_probs - self._log_symbol_masses[symbols],
                            text_offsets[:-1],
                        ),
                        "uncommon": pa.ListArray.from_arrays(
                            uncommon_offsets, tokens.filter(~is_common)
                        ),
                    }
                )

    def _blocks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield (row slice, tokens, frequency ranks, text offsets, network inputs) for each block of texts.

        Arrow rebuilds the hash table of common tokens on every lookup, so several blocks share one lookup.
        """
        for lookup_block in iter_text_blocks(texts, _COUNT_BATCH_BYTES):
            tokens, text_offsets = tokenize_with_terminators(
                pc.ascii_lower(texts[lookup_block])
            )
            ranks = (
                pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
            )
            for model_block in iter_text_blocks(
                texts[lookup_block], _MODEL_BATCH_BYTES
            ):
                row_slice = slice(
                    lookup_block.start + model_block.start,
                    lookup_block.start + model_block.stop,
                )
                token_slice = slice(
                    text_offsets[model_block.start], text_offsets[model_block.stop]
                )
                local_offsets = (
                    text_offsets[model_block.start : model_block.stop + 1]
                    - token_slice.start
                )
                symbols = np.minimum(ranks[token_slice], self.shared_symbol)
                examples = symbols, self.network.contexts(symbols, local_offsets)
                yield row_slice, tokens[token_slice], ranks[
                    token_slice
                ], local_offsets, examples


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the executor-side `scorer` and a vocabulary of every training `token` and its `count`."""

    scorer: Scorer
    vocabulary: DataFrame
    train_tokens: int
    total_mass: float


def fit_language_model(
    docs: DataFrame,
    symbols: int = MAX_SYMBOLS,
    rounds: int = TRAINING_ROUNDS,
    architecture: Architecture = Architecture(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> LanguageModel:
    """Build the vocabulary and train the network on every token in the `text` column.

    The most frequent tokens that fit in `broadcast_bytes` are sent to all tasks, and the top-ranked ones
    each get one of the network's `symbols`. Null text is treated as empty and yields only the end-of-text
    token. Duplicate rows are counted each time. With empty input, every token is unknown and has
    probability 1. Training is deterministic for a given partitioning; repartitioning changes it slightly.
    """
    if symbols < 1 or rounds < 1:
        raise ValueError("symbols and rounds must be at least 1")
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token string, count bigint")
    vocabulary = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    common_tokens, train_tokens, vocab_size = _select_common_tokens(
        vocabulary, broadcast_bytes
    )
    total_mass = train_tokens + SMOOTHING * (vocab_size + 1)
    scorer = Scorer(common_tokens, total_mass, symbols, architecture)
    for round_index in range(rounds):
        shard = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == round_index)
        scorer.network.weights += _compute_mean_update(shard, scorer, round_index)
    return LanguageModel(scorer, vocabulary, train_tokens, total_mass)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the log10 probability of its full `text`.

    `perplexity` is the inverse per-token probability. `base_score` is the score under the smoothed unigram
    model, and `n_known` is how many of the document's `n_tokens` were seen in training.

    Null or empty text is scored as a single end-of-text token. Duplicate rows get identical results, and
    null IDs are preserved. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    partial_scores = texts.mapInArrow(model.scorer.score, _SCORES_SCHEMA)
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    uncommon_tokens = partial_scores.select(
        "row", F.posexplode("uncommon").alias("place", "token")
    )
    uncommon_stats = (
        salted_join(uncommon_tokens, model.vocabulary, ["token"], ["row", "place"])
        .groupBy("row")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("count") + SMOOTHING)).alias("log_found"),
        )
    )
    n_known = F.col("n_common") + F.col("n_found")
    log_masses = (
        F.col("log_masses")
        + F.col("log_found")
        + (F.col("n_tokens") - n_known) * math.log10(SMOOTHING)
    )
    score = log_masses + F.col("log_shares")
    return (
        partial_scores.join(uncommon_stats, "row", "left")
        .fillna({"n_found": 0, "log_found": 0.0})
        .select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            (log_masses - F.col("n_tokens") * math.log10(model.total_mass)).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
        )
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_blocks(batch["text"], _COUNT_BATCH_BYTES):
            tokens, _ = tokenize_with_terminators(
                pc.ascii_lower(batch["text"][row_slice])
            )
            yield pa.record_batch(tokens.value_counts().flatten(), ["token", "count"])


def _select_common_tokens(
    vocabulary: DataFrame, max_bytes: int
) -> tuple[pa.Table, int, int]:
    """Return the most frequent tokens that fit in `max_bytes`, the total token count and the vocabulary size.

    Tokens are selected in whole log-scale frequency bands, of which there are at most 512.
    """
    banded_vocab = vocabulary.withColumn("band", F.floor(8 * F.log2("count")))
    size_expr = F.sum(F.octet_length("token") + _BYTES_PER_ENTRY)
    band_stats = sorted(
        banded_vocab.groupBy("band")
        .agg(size_expr, F.sum("count"), F.count("*"))
        .collect(),
        reverse=True,
    )
    bands, band_bytes, token_counts, distinct_counts = (
        np.array(band_stats, np.int64).reshape(-1, 4).T
    )
    max_excluded_band = bands[np.cumsum(band_bytes) > max_bytes].max(initial=-1)
    common_tokens = (
        banded_vocab.where(F.col("band") > int(max_excluded_band))
        .drop("band")
        .toArrow()
    )
    return (
        common_tokens.sort_by([("count", "descending"), ("token", "ascending")]),
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


def _compute_mean_update(
    texts: DataFrame, scorer: Scorer, round_index: int
) -> np.ndarray | int:
    """Average the per-partition weight deltas, weighted by token count, using tree aggregation."""
    updates = texts.mapInArrow(
        lambda batches: scorer.train(batches, round_index), _UPDATES_SCHEMA
    )
    n_groups = estimate_task_count(texts) + 1
    while n_groups > 1:
        n_groups = math.ceil(n_groups / _MERGE_FAN_IN)
        updates = (
            updates.withColumn("task", F.col("task") % n_groups)
            .groupBy("task")
            .applyInArrow(_merge_updates, _UPDATES_SCHEMA)
        )
    with scratch_scope(texts.sparkSession):
        merged = materialize(updates).first()
    return (
        np.frombuffer(merged.change, np.float32).reshape(scorer.network.weights.shape)
        if merged
        else 0
    )


def _merge_updates(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weighted_sum, total_tokens = 0, 0
    for batch in batches:
        for n_tokens, delta in zip(batch["tokens"].to_pylist(), batch["change"]):
            weighted_sum += np.frombuffer(delta.as_buffer(), np.float32) * np.float64(
                n_tokens
            )
            total_tokens += n_tokens
    yield _to_update_batch(key[0].as_py(), total_tokens, weighted_sum / total_tokens)


def _to_update_batch(task_id: int, n_tokens: int, delta: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "task": [task_id],
            "tokens": [n_tokens],
            "change": [delta.astype(np.float32).tobytes()],
        }
    )
