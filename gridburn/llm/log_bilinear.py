"""A log-bilinear language model over integer symbols, trained and evaluated on executors.

The predicted embedding is the sum of the context embeddings, each multiplied by a position-specific
matrix. A candidate's score is its dot product with that prediction (Mnih and Teh, "A fast and simple
algorithm for training neural probabilistic language models", 2012). The softmax is class-factored: it
predicts the class, then the symbol within the class (Baltescu and Blunsom, "Pragmatic neural language
modelling in machine translation", 2015). Noise-contrastive estimation (NCE) trains both factors without
normalising; scoring normalises each exactly, using one matrix product per class.
"""

import itertools
import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_SMALLEST_BATCH, _LARGEST_BATCH = 128, 4096
_SCORING_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class Architecture:
    """Model and training hyperparameters. `noise` is the number of negative samples per positive example."""

    context: int = 3
    dimensions: int = 8
    classes: int = 32
    noise: int = 2
    learning_rate: float = 0.4
    seed: int = 0


class LogBilinear:
    """A language model over symbols 0 to n - 1, with initial probabilities proportional to `masses`.

    All parameters are stored in a single `weights` matrix so that model replicas are easy to average. Its
    rows are the symbol and class output embeddings, the input embeddings, and the position matrices. The
    last column is the AdaGrad accumulator: each row's sum of squared gradients.
    """

    def __init__(self, masses: np.ndarray, architecture: Architecture):
        self.architecture = architecture
        self.size = len(masses)
        # Balancing classes by the sum of square-root masses minimises the expected cost of the two softmaxes.
        sqrt_mass_cdf = np.cumsum(np.sqrt(masses)) / np.sqrt(masses).sum()
        _, class_starts, self._class_of = np.unique(
            np.ceil(sqrt_mass_cdf * architecture.classes), True, True
        )
        self._class_edges = np.append(class_starts, self.size)
        class_masses = np.add.reduceat(masses, class_starts)
        priors = np.concatenate(
            [masses / class_masses[self._class_of], class_masses / masses.sum()]
        )
        self._log_priors = np.log(priors).astype(np.float32)

        # The extra input embedding is padding for positions before the start of a text.
        rng = np.random.default_rng(architecture.seed)
        embedding_dim = architecture.dimensions
        input_embeddings = rng.normal(0, 0.3, (self.size + 1, embedding_dim))
        position_weights = np.tile(
            np.eye(embedding_dim) / architecture.context**0.5, (architecture.context, 1)
        )
        params = np.concatenate(
            [np.zeros((len(priors), embedding_dim)), input_embeddings, position_weights]
        )
        self.weights = np.column_stack([params, np.ones(len(params))]).astype(
            np.float32
        )
        self._first_input = len(priors)
        self._first_position = len(priors) + len(input_embeddings)

    def contexts(self, symbols: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the input embedding indices of each symbol's left context, without crossing text boundaries."""
        positions = np.arange(len(symbols))[:, None] - np.arange(
            1, self.architecture.context + 1
        )
        in_bounds = (
            positions >= np.repeat(text_offsets[:-1], np.diff(text_offsets))[:, None]
        )
        return self._first_input + np.where(
            in_bounds, symbols.take(positions, mode="clip"), self.size
        )

    def log_probabilities(
        self, symbols: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's natural log probability given its context, normalised over all symbols."""
        order = np.argsort(self._class_of[symbols].astype(np.uint16), kind="stable")
        symbols = symbols[order]
        predictions = self._predict(contexts[order])[1]
        classes = self._class_of[symbols]
        log_probs = self._log_softmax(
            predictions, slice(self.size, self._first_input), classes
        )
        bounds = np.searchsorted(classes, np.arange(len(self._class_edges)))
        for (start, end), (low, high) in zip(
            itertools.pairwise(bounds), itertools.pairwise(self._class_edges)
        ):
            if high - low > 1:
                log_probs[start:end] += self._log_softmax(
                    predictions[start:end], slice(low, high), symbols[start:end] - low
                )
        unsorted_log_probs = np.empty_like(log_probs)
        unsorted_log_probs[order] = log_probs
        return unsorted_log_probs

    def train(
        self, blocks: Iterable[tuple[np.ndarray, np.ndarray]], rng: np.random.Generator
    ) -> int:
        """Train for one epoch with a growing minibatch size and return the number of examples seen."""
        n_seen = 0
        for symbols, contexts in blocks:
            remaining = rng.permutation(len(symbols))
            while len(remaining):
                batch, remaining = np.split(
                    remaining, [min(_SMALLEST_BATCH + n_seen // 32, _LARGEST_BATCH)]
                )
                self._learn(symbols[batch], contexts[batch], rng)
                n_seen += len(batch)
        return n_seen

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated input embeddings and the predictions, with component 0 fixed at 1 as a bias term."""
        position_weights = self.weights[self._first_position :, :-1]
        inputs = self.weights.take(contexts, axis=0)[..., :-1].reshape(
            -1, len(position_weights)
        )
        predictions = inputs @ position_weights
        predictions[:, 0] = 1
        return inputs, predictions

    def _log_softmax(
        self, predictions: np.ndarray, candidates: slice, targets: np.ndarray
    ) -> np.ndarray:
        outputs = self.weights[candidates, :-1].copy()
        outputs[:, 0] += self._log_priors[candidates]
        log_probs = np.empty(len(targets))
        batch_size = max(_SCORING_BATCH_SIZE // len(outputs), 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(targets), batch_size)
        ):
            logits = outputs @ predictions[batch].T
            logits -= logits.max(axis=0)
            log_probs[batch] = logits[targets[batch], np.arange(logits.shape[1])]
            log_probs[batch] -= np.log(np.exp(logits, out=logits).sum(axis=0))
        return log_probs

    def _learn(
        self, symbols: np.ndarray, contexts: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one NCE step, sampling negatives uniformly from all classes and from the target class's symbols."""
        n_negatives = self.architecture.noise
        classes = self._class_of[symbols]
        range_starts = np.column_stack(
            [np.full_like(classes, self.size), self._class_edges[classes]]
        )[..., None]
        range_sizes = np.column_stack(
            [np.full_like(classes, self._first_input), self._class_edges[classes + 1]]
        )[..., None]
        range_sizes -= range_starts
        candidates = range_starts + (
            rng.random((len(symbols), 2, 1 + n_negatives)) * range_sizes
        ).astype(np.int64)
        candidates[:, :, 0] = np.column_stack([self.size + classes, symbols])

        inputs, predictions = self._predict(contexts)
        outputs = self.weights.take(candidates, axis=0)[..., :-1]
        log_odds = (
            np.einsum("nscd,nd->nsc", outputs, predictions)
            + self._log_priors[candidates]
        )
        log_odds += np.log(range_sizes, dtype=np.float32) - math.log(n_negatives)
        errors = -0.5 - 0.5 * np.tanh(log_odds / 2)
        errors[:, :, 0] += 1

        prediction_grads = np.einsum("nsc,nscd->nd", errors, outputs)
        prediction_grads[:, 0] = 0
        position_rows = np.arange(self._first_position, len(self.weights))
        input_grads = (self.weights[position_rows, :-1] @ prediction_grads.T).reshape(
            self.architecture.context, -1, len(symbols)
        )
        errors = errors.T.copy()
        self._ascend(
            candidates.T, (errors * component for component in predictions.T.copy())
        )
        self._ascend(contexts.T, input_grads.swapaxes(0, 1))
        self._ascend(
            position_rows, prediction_grads.T @ inputs, 1 / self.architecture.dimensions
        )

    def _ascend(
        self, rows: np.ndarray, gradients: Iterable[np.ndarray], lr_scale: float = 1
    ) -> None:
        """Sum the gradients by row and apply one AdaGrad ascent step. `gradients` yields one array per dimension."""
        rows = rows.ravel()
        is_active = np.bincount(rows) > 0
        active_rows = np.flatnonzero(is_active)
        inverse_indices = (np.cumsum(is_active) - 1)[rows]
        grad_sums = np.array(
            [np.bincount(inverse_indices, gradient.ravel()) for gradient in gradients],
            np.float32,
        )
        weights = self.weights[active_rows]
        weights[:, -1] += np.square(grad_sums).mean(axis=0)
        weights[:, :-1] += (
            grad_sums
            * (lr_scale * self.architecture.learning_rate / np.sqrt(weights[:, -1]))
        ).T
        self.weights[active_rows] = weights
