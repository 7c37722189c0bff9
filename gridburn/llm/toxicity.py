"""Toxicity scoring on deobfuscated text.

Texts are first deobfuscated with a character model of the whole corpus (see `deobfuscation`). A lexicon
is then learned from labelled examples: the word stems with a high, statistically significant lift in
toxic texts. A logistic regression maps a text's lexicon weight and length to a probability.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.llm.batches import map_partition_rows, map_values
from gridburn.llm.corpus import text_or_empty
from gridburn.llm.deobfuscation import CharacterModel, letter_code_points
from gridburn.llm.minhash import Banding
from gridburn.llm.shingles import shingle_set
from gridburn.runtime import materialize, scratch_scope, repartition_by_hash

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
MIN_LIFT = 8

_WORD = re.compile(r"[^\W\d_]+")
_SHORTEST_STEM, _LONGEST_PREFIX = 4, 16
_PREFIX_HASH_BUCKETS = 1 << 16
_NEAR_DUPLICATE_BANDING = Banding(bands=6, rows=2)
_NEAR_DUPLICATE_THRESHOLD = 0.75
_NEWTON_STEPS = 30
_STEMS_PER_BATCH = 200_000


class Lexicon:
    """Word stems, each weighted by the log of its lift in toxic texts."""

    def __init__(self, weights: Mapping[str, float]):
        self.weights = dict(weights)
        self._heads = {stem[:_SHORTEST_STEM].rstrip() for stem in weights}
        self._may_be_head = np.zeros(_PREFIX_HASH_BUCKETS, bool)
        self._may_be_head[_hash_word_prefixes(" ".join(self._heads))[1]] = True

    def features(self, deobfuscated: str) -> tuple[float, float, float]:
        """Return the intercept, the log-scaled sum of each word's top stem weight, and the log-scaled word count.

        The word count feature is zero if no word matches the lexicon.
        """
        starts, prefix_hashes = _hash_word_prefixes(deobfuscated)
        words = (
            _WORD.match(deobfuscated, start)[0]
            for start in starts[self._may_be_head[prefix_hashes]].tolist()
        )
        candidates = (word for word in words if word[:_SHORTEST_STEM] in self._heads)
        total_weight = sum(
            max(self.weights.get(stem, 0.0) for stem in stems(word))
            for word in candidates
        )
        return (
            1.0,
            math.log1p(total_weight),
            math.log1p(len(starts)) if total_weight else 0.0,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Its size depends on the number of examples, not on the corpus size."""

    characters: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray

    def score(self, text: str) -> float:
        """Return the probability that a text is toxic."""
        return float(
            _sigmoid(
                np.dot(
                    self.lexicon.features(self.characters.restore(text)),
                    self.coefficients,
                )
            )
        )


def stems(word: str) -> list[str]:
    """Return the prefixes of a word, plus the whole word followed by a space."""
    return [
        *(
            word[:length]
            for length in range(_SHORTEST_STEM, min(len(word), _LONGEST_PREFIX) + 1)
        ),
        f"{word} ",
    ]


def _hash_word_prefixes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and a hash of its first letters, without allocating substrings."""
    letters = letter_code_points(f" {text}{' ' * _SHORTEST_STEM}")
    is_letter = letters > 0
    starts = np.flatnonzero(is_letter[1:] & ~is_letter[:-1]) + 1
    hashes = letters[starts].astype(np.int64)
    in_word = True
    for offset in range(1, _SHORTEST_STEM):
        next_letters = letters[offset:][starts]
        in_word &= next_letters > 0
        hashes = hashes * 31 + next_letters * in_word
    return starts - 1, hashes & (_PREFIX_HASH_BUCKETS - 1)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the texts of all `docs` and up to `max_examples` of their `labels` (`doc_id`, `toxic`).

    Examples are sampled by a hash of their id, and near-duplicates among them count once. Labels with a
    null id or value are ignored, and a document with conflicting labels is treated as toxic. Unless there
    are both toxic and clean examples, the lexicon is empty and all texts get the same score; with no
    examples at all, that score is about 0.1.
    """
    character_model = CharacterModel.of_corpus(docs)
    with scratch_scope(docs.sparkSession):
        examples = _drop_near_duplicates(
            _sample_training_examples(docs, labels, character_model, max_examples)
        )
        lexicon = _learn_lexicon(examples)
        features = map_values(lexicon.features, "array<double>", F.col("restored"))
        rows = sorted(examples.select(features, "toxic").collect())
    inputs = np.array([row[0] for row in rows]).reshape(-1, 3)
    targets = np.array([row[1] for row in rows], float)
    return ToxicityModel(
        character_model, lexicon, _fit_logistic_regression(inputs, targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, computed from the full `text` and no other column.

    Every row, including duplicates, yields one output row, and equal texts get equal scores. A null or
    empty text scores the same as any text with no lexicon match. Other columns pass through, nulls
    included, and an existing `score` is replaced. Empty input gives empty output.
    """
    return docs.withColumn("score", map_values(model.score, "double", text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose toxicity score is below `threshold`.

    Null and empty texts are scored like any other, duplicate rows are all kept or all dropped, and all
    columns pass through unchanged. Empty input gives empty output.
    """
    return docs.where(map_values(model.score, "double", text_or_empty()) < threshold)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    character_model: CharacterModel,
    max_examples: int,
) -> DataFrame:
    """Sample labelled examples, each with its deobfuscated text (`restored`) and MinHash `keys`."""
    valid_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = F.broadcast(
        materialize(matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    sample = repartition_by_hash(
        texts.groupBy("doc_id", "toxic").agg(F.max("text")), "doc_id"
    )

    def deobfuscate_and_hash(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, toxic, text in rows:
            deobfuscated = character_model.restore(text)
            shingles = shingle_set(deobfuscated)
            yield doc_id, toxic, deobfuscated, (
                _NEAR_DUPLICATE_BANDING.keys(shingles).view(np.int64)
                if len(shingles)
                else []
            )

    return materialize(
        map_partition_rows(
            sample,
            deobfuscate_and_hash,
            "doc_id bigint, toxic boolean, restored string, keys array<bigint>",
        )
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples, so that a heavily duplicated toxic text does not make all its words look toxic."""
    band_keys = examples.select("doc_id", "toxic", F.explode("keys").alias("key"))
    first_ids = band_keys.groupBy("toxic", "key").agg(F.min("doc_id").alias("first"))
    pairs = (
        band_keys.join(first_ids, ["toxic", "key"])
        .where("doc_id != first")
        .select("doc_id", "first")
        .distinct()
    )
    pairs = materialize(pairs)
    texts = examples.select("doc_id", "restored")
    # Broadcast the pairs so that the copies of a heavily duplicated text are not all shuffled to one partition.
    originals = texts.toDF("first", "original").join(F.broadcast(pairs), "first")
    text_pairs = originals.join(
        texts.join(F.broadcast(pairs), "doc_id", "left_semi").hint("merge"), "doc_id"
    )
    similarity = map_values(
        _jaccard_similarity, "double", F.col("original"), F.col("restored")
    ).alias("similarity")
    scored = materialize(text_pairs.select("doc_id", similarity))
    duplicates = scored.where(F.col("similarity") >= _NEAR_DUPLICATE_THRESHOLD)
    return materialize(
        examples.join(F.broadcast(duplicates), "doc_id", "left_anti").select(
            "toxic", "restored"
        )
    )


def _jaccard_similarity(text: str, other: str) -> float:
    shingle_sets = shingle_set(text), shingle_set(other)
    intersection_size = len(np.intersect1d(*shingle_sets, assume_unique=True))
    return intersection_size / (sum(map(len, shingle_sets)) - intersection_size)


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    """Select the stems with a lift of at least `MIN_LIFT` whose likelihood ratio exceeds the number of stems tested."""
    partial_counts = map_partition_rows(
        examples,
        _count_stems_by_label,
        "toxic boolean, stem array<string>, count array<bigint>",
    )
    counts = materialize(
        partial_counts.select("toxic", F.inline(F.arrays_zip("stem", "count")))
        .groupBy("stem")
        .agg(
            F.expr("sum(if(toxic, count, 0)) AS in_toxic"),
            F.expr("sum(if(toxic, 0, count)) AS in_clean"),
        )
    )
    stem_count, toxic_total, clean_total = counts.selectExpr(
        "count(*)", "sum(in_toxic)", "sum(in_clean)"
    ).first()
    if not toxic_total or not clean_total:
        return Lexicon({})
    toxic_fraction = toxic_total / (toxic_total + clean_total)
    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    lift = (toxic_count / toxic_fraction + 1) / (clean_count / (1 - toxic_fraction) + 1)
    log_likelihood_ratio = sum(
        F.coalesce(
            count * F.log(count / (toxic_count + clean_count) / expected), F.lit(0.0)
        )
        for count, expected in (
            (toxic_count, toxic_fraction),
            (clean_count, 1 - toxic_fraction),
        )
    )
    significant_stems = counts.where(
        (lift >= MIN_LIFT) & (log_likelihood_ratio > math.log(stem_count))
    )
    return Lexicon(dict(significant_stems.select("stem", F.log(lift)).collect()))


def _count_stems_by_label(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Count the stems of each example's distinct words, by label."""
    counts_by_label = {False: Counter(), True: Counter()}
    for toxic, deobfuscated in rows:
        counts = counts_by_label[toxic]
        counts.update(
            stem for word in set(_WORD.findall(deobfuscated)) for stem in stems(word)
        )
        if len(counts) > _STEMS_PER_BATCH:
            yield toxic, list(counts), list(counts.values())
            counts.clear()
    yield from (
        (toxic, list(counts), list(counts.values()))
        for toxic, counts in counts_by_label.items()
    )


def _fit_logistic_regression(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit the coefficients by Newton's method, with a unit Gaussian prior centred on a low toxicity rate."""
    prior = np.array([-2.0, 0.0, 0.0])
    coefficients = np.zeros(3)
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(inputs @ coefficients)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + np.eye(3)
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (targets - predicted) - (coefficients - prior)
        )
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
