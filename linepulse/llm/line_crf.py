"""A linear-chain conditional random field that labels lines as bad (0) or good (1) (Lafferty et al., ICML 2001)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from linepulse.llm import arrays
from linepulse.llm.line_features import NUM_WORD_BUCKETS, LineFeatures

_L2_PENALTY = 1.0
# The initial model trains on noisy labels, so it needs stronger regularisation to avoid memorising rare words.
_INITIAL_L2_PENALTY = 10.0
_CALIBRATION_PENALTY = 1e-3
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4
_LBFGS_HISTORY_SIZE = 6
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 5


class Marginals(NamedTuple):
    """The probability that each line is good, the expected transition counts, and the log partition function."""

    good: np.ndarray
    transitions: np.ndarray
    log_partition: float


@dataclass(frozen=True, eq=False)
class LineModel:
    """Line quality CRF. ``weights`` covers transitions, words, and the features of a line and its two neighbours.

    ``calibration`` is the slope and intercept that map a text's weighted mean marginal to the log odds that it is good.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray

    @classmethod
    def fit(cls, lines: LineFeatures, labels: np.ndarray) -> LineModel:
        """Fit the model from one label per text.

        Each line starts with its text's label. Since a bad text can contain good lines, an initial model scores lines
        independently, and those predicted good are relabelled unless that would leave their text with no bad lines.
        """
        features = (
            lines.features
            if len(lines.features)
            else np.zeros((1, lines.features.shape[1]))
        )
        weights = np.zeros(4 + NUM_WORD_BUCKETS + 3 * (features.shape[1] + 1))
        stddev = np.maximum(features.std(axis=0), _MIN_STDDEV)
        model = cls(features.mean(axis=0), stddev, weights, np.zeros(2))
        if not len(lines.features):
            return model
        text_indices = arrays.parent_indices(lines.offsets)
        single_lines = lines._replace(offsets=np.arange(len(text_indices) + 1))
        predicted_good = (
            model._trained(
                single_lines, labels[text_indices], _INITIAL_L2_PENALTY
            ).line_marginals(single_lines)
            > 0.5
        )
        has_bad_line = np.bincount(text_indices, ~predicted_good, len(labels)) > 0
        model = model._trained(
            lines,
            labels[text_indices] | (predicted_good & has_bad_line[text_indices]),
            _L2_PENALTY,
        )
        has_lines = np.diff(lines.offsets) > 0
        scores = _weighted_mean_marginals(lines, model.line_marginals(lines))
        return replace(
            model, calibration=_fit_platt_scaling(scores[has_lines], labels[has_lines])
        )

    def line_marginals(self, lines: LineFeatures) -> np.ndarray:
        return _ChainBatch(self, lines).infer(self.weights)[1].good

    def text_scores(self, lines: LineFeatures, marginals: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its line marginals. A text with no lines scores 0."""
        slope, intercept = self.calibration
        return _sigmoid(
            slope * _weighted_mean_marginals(lines, marginals) + intercept
        ) * (np.diff(lines.offsets) > 0)

    def _trained(
        self, lines: LineFeatures, labels: np.ndarray, penalty: float
    ) -> LineModel:
        """Return a copy of the model with weights that maximise the L2-regularised conditional likelihood."""
        chains, labels = _ChainBatch(self, lines), labels.astype(np.int64)
        transition_counts = np.bincount(
            (2 * np.roll(labels, 1) + labels)[chains.follows], minlength=4
        )

        def loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
            emissions, marginals = chains.infer(weights)
            neg_log_likelihood = (
                marginals.log_partition
                - _dot(emissions, labels)
                - _dot(weights[:4], transition_counts)
            )
            grads = [
                marginals.transitions.ravel() - transition_counts,
                *chains.emission_slopes(marginals.good - labels),
            ]
            return neg_log_likelihood, np.concatenate(grads)

        return replace(
            self, weights=_minimise_lbfgs(loss_and_grad, penalty, chains.step_sizes())
        )


class _ChainBatch:
    """Line sequences prepared for inference. Each line is scored on its own features and those of adjacent lines."""

    def __init__(self, model: LineModel, lines: LineFeatures) -> None:
        self.lines = lines
        self.follows = _has_previous_line(lines.offsets)
        z_scores = np.clip(
            (lines.features - model.centre) / model.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        self.features = np.column_stack([z_scores, np.ones(len(z_scores))])
        self.word_counts = np.diff(lines.word_offsets)
        self.word_values = self.word_counts**-0.25

    def infer(self, weights: np.ndarray) -> tuple[np.ndarray, Marginals]:
        transitions, word_weights, feature_weights = np.split(
            weights, [4, 4 + NUM_WORD_BUCKETS]
        )
        for_current, for_next, for_previous = (
            _dot(w, self.features.T) for w in np.split(feature_weights, 3)
        )
        emissions = (
            for_current
            + np.roll(for_next, 1) * self.follows
            + np.roll(for_previous * self.follows, -1)
        )
        emissions += (
            np.add.reduceat(
                word_weights.take(self.lines.word_slots), self.lines.word_offsets[:-1]
            )
            * self.word_values
        )
        return emissions, forward_backward(
            emissions, transitions.reshape(2, 2), self.lines.offsets
        )

    def emission_slopes(self, errors: np.ndarray) -> list[np.ndarray]:
        next_errors = np.roll(errors * self.follows, -1)
        previous_errors = np.roll(errors, 1) * self.follows
        feature_grads = (
            _dot(err, self.features) for err in (errors, next_errors, previous_errors)
        )
        return [self._per_word(errors * self.word_values), *feature_grads]

    def step_sizes(self) -> np.ndarray:
        """Return a diagonal preconditioner that gives smaller steps to weights with more supporting data."""
        word_sum_sq = self._per_word(self.word_values**2)
        feature_sum_sq = np.tile((self.features**2).sum(axis=0), 3)
        return 1 / (
            np.concatenate(
                [np.full(4, len(self.features)), word_sum_sq, feature_sum_sq]
            )
            + len(self.features) / 20
        )

    def _per_word(self, line_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.lines.word_slots,
            np.repeat(line_values, self.word_counts),
            NUM_WORD_BUCKETS,
        )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Marginals:
    """Compute exact marginals for a batch of chains. ``emissions`` holds the unary log odds of each line."""
    normaliser = np.logaddexp(0, emissions)
    emission_probs = np.exp(np.stack([-normaliser, emissions - normaliser]))
    # potentials[a, b, i] scores label b at line i after label a. The first line of a chain has no transition term.
    potentials = (
        np.where(_has_previous_line(offsets), np.exp(transitions)[:, :, None], 1.0)
        * emission_probs
    )
    max_length = np.diff(offsets).max(initial=0)
    forward = _prefix_products(potentials, max_length)
    backward = _prefix_products(
        np.roll(potentials, -1, axis=2)[:, :, ::-1].transpose(1, 0, 2), max_length
    )[:, ::-1]

    forward_pairwise = np.roll(forward, 1, axis=1)[:, None] * potentials
    pairwise = forward_pairwise * backward
    pairwise /= pairwise.sum(axis=(0, 1))
    log_partition = np.sum(normaliser + np.log(forward_pairwise.sum(axis=(0, 1))))
    return Marginals(
        pairwise[:, 1].sum(axis=0),
        (pairwise * _has_previous_line(offsets)).sum(axis=2),
        log_partition,
    )


def _prefix_products(matrices: np.ndarray, max_length: int) -> np.ndarray:
    """Return the state distribution after each matrix, using a prefix scan of log n vectorised steps for n lines."""
    products, stride = matrices.copy(), 1
    while stride < max_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products.sum(axis=0) / products.sum(axis=(0, 1))


def _has_previous_line(offsets: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every line except the first of each text."""
    return arrays.concat_ranges(0, np.diff(offsets)) > 0


def _weighted_mean_marginals(lines: LineFeatures, marginals: np.ndarray) -> np.ndarray:
    """Return the mean line marginal of each text, weighted by line length."""
    text_indices = arrays.parent_indices(lines.offsets)
    num_texts = len(lines.offsets) - 1
    return np.bincount(text_indices, marginals * lines.lengths, num_texts) / np.maximum(
        np.bincount(text_indices, lines.lengths, num_texts), 1
    )


def _fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling. Smoothed targets keep the slope finite when the scores perfectly separate the labels."""
    num_good, num_bad = labels.sum(), (~labels).sum()
    targets = np.where(labels, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    inputs = np.column_stack([scores, np.ones(len(scores))])

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = _dot(params, inputs.T)
        return np.sum(np.logaddexp(0, logits) - targets * logits), _dot(
            _sigmoid(logits) - targets, inputs
        )

    return _minimise_lbfgs(loss_and_grad, _CALIBRATION_PENALTY, np.ones(2))


def _dot(vector: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Compute ``vector @ other`` on a single thread, since BLAS threads would compete with Spark tasks for cores."""
    return np.einsum("i,i...", vector, other)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    penalty: float,
    scale: np.ndarray,
) -> np.ndarray:
    """Minimise an L2-regularised loss with L-BFGS, starting at zero. ``scale`` estimates the inverse Hessian diagonal."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad = loss_fn(params)
        return loss + penalty * _dot(params, params) / 2, grad + penalty * params

    params, history = np.zeros(len(scale)), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = objective(params)
    gamma = 1 / (np.abs(scale * grad).sum() + 1)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(_dot(param_delta, step) / _dot(param_delta, grad_delta))
            step -= alphas[-1] * grad_delta
        step *= gamma * scale
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - _dot(grad_delta, step) / _dot(param_delta, grad_delta)
            ) * param_delta
        if -_dot(grad, step) < _TOLERANCE * loss:
            break
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * _dot(
            grad, step
        ):
            step /= 2
        grad_delta = trial[1] - grad
        history.append((step, grad_delta))
        params, (loss, grad), gamma = (
            params + step,
            trial,
            _dot(step, grad_delta) / _dot(grad_delta, scale * grad_delta),
        )
    return params
