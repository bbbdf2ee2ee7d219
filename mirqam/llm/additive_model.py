"""Generalised additive model with pairwise interactions (GA2M) for binary classification.

The log-odds are a sum of table lookups: one table per feature and one per selected feature pair.
The tables are learned by cyclic gradient boosting of shallow trees (Lou, Caruana, Gehrke and
Hooker, "Accurate Intelligible Models with Pairwise Interactions", 2013).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np

_FEATURE_BINS = 256
_PAIR_BINS = 32
_LEARNING_RATE = 0.1
_RIDGE = 1.0
_VALIDATION_EVERY = 6
_EARLY_STOPPING_ROUNDS = 5
_MIN_IMPROVEMENT = 1e-4


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two binned features, with one axis per feature."""

    features: tuple[int, ...]
    borders: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of feature values."""
        bin_indices = [
            np.searchsorted(bin_edges, values[:, feature])
            for feature, bin_edges in zip(self.features, self.borders)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of terms."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of feature values."""
        total = np.full(len(values), self.intercept)
        for term in self.terms:
            total += term.table.take(term.cells(values))
        return total

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of feature values."""
        return _sigmoid(self.log_odds(values))


def fit_additive_model(
    values: np.ndarray, targets: np.ndarray, pairs: int, max_cycles: int
) -> AdditiveModel:
    """Fit the main effects, then the ``pairs`` interactions that best explain the residuals.

    ``targets`` must be between 0 and 1. Rows should be shuffled, since every sixth row is held out
    for early stopping. Empty input yields a model that always predicts 0.5.
    """
    model = AdditiveModel(math.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    if not len(targets):
        return model
    features = range(values.shape[1])
    fine_edges, coarse_edges = (
        [_compute_bin_edges(values[:, feature], num_bins) for feature in features]
        for num_bins in (_FEATURE_BINS, _PAIR_BINS)
    )
    main_effects = [_init_term((feature,), fine_edges) for feature in features]
    model = _boost(model, main_effects, values, targets, max_cycles, depth=2)

    log_odds = model.log_odds(values)

    def compute_gain(term: Term) -> float:
        return _find_best_split(
            *_build_histograms(term, term.cells(values), log_odds, targets)
        )[1]

    candidates = [_init_term(pair, coarse_edges) for pair in combinations(features, 2)]
    top_interactions = sorted(candidates, key=compute_gain, reverse=True)[:pairs]
    return _boost(model, top_interactions, values, targets, max_cycles, depth=1)


def _boost(
    model: AdditiveModel,
    terms: Sequence[Term],
    values: np.ndarray,
    targets: np.ndarray,
    max_cycles: int,
    depth: int,
) -> AdditiveModel:
    """Add the terms, boosting each by one tree per cycle with early stopping on validation loss."""
    is_validation = np.arange(1, len(targets) + 1) % _VALIDATION_EVERY == 0
    train_idx = np.flatnonzero(~is_validation)
    val_idx = np.flatnonzero(is_validation) if is_validation.any() else train_idx
    term_cells = [term.cells(values) for term in terms]
    logits = model.log_odds(values)
    terms, best_terms = list(terms), ()
    best_loss = _log_loss(logits[val_idx], targets[val_idx])
    best_cycle = 0
    for cycle in range(max_cycles):
        for index, (term, cells) in enumerate(zip(terms, term_cells)):
            hists = _build_histograms(
                term, cells[train_idx], logits[train_idx], targets[train_idx]
            )
            step = _LEARNING_RATE * _fit_tree(*hists, depth)
            terms[index] = replace(term, table=term.table + step)
            logits += step.take(cells)
        loss = _log_loss(logits[val_idx], targets[val_idx])
        if loss < best_loss - _MIN_IMPROVEMENT:
            best_terms = tuple(terms)
            best_loss = loss
            best_cycle = cycle
        elif cycle - best_cycle >= _EARLY_STOPPING_ROUNDS:
            break
    return AdditiveModel(model.intercept, model.terms + best_terms)


def _build_histograms(
    term: Term, cells: np.ndarray, log_odds: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Sum the negative gradient and the Hessian of the log loss for each cell of the term."""
    predicted = _sigmoid(log_odds)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (targets - predicted, predicted * (1 - predicted))
    ]


def _fit_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree and return its Newton steps as a table. Each level splits every axis once."""
    steps = np.full(gradient.shape, gradient.sum() / (hessian.sum() + _RIDGE))
    if depth and gradient.size > 1:
        splits, _ = _find_best_split(gradient, hessian)
        for region in product(
            *[(slice(None, split), slice(split, None)) for split in splits]
        ):
            steps[region] = _fit_tree(gradient[region], hessian[region], depth - 1)
    return steps


def _find_best_split(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[list[int], float]:
    """Return the split indices (one per axis) that maximise the gain, along with that gain."""
    gains = (_corner_sums(gradient) ** 2 / (_corner_sums(hessian) + _RIDGE)).sum(axis=0)
    best_bins = np.unravel_index(gains.argmax(), gains.shape)
    return [int(bin_index) + 1 for bin_index in best_bins], float(gains.max())


def _corner_sums(histogram: np.ndarray) -> np.ndarray:
    corners = [histogram]
    for axis in range(histogram.ndim):
        prefix_sums = [corner.cumsum(axis) for corner in corners]
        corners = prefix_sums + [sums.take([-1], axis) - sums for sums in prefix_sums]
    return np.stack(corners)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges: half quantile-based for dense regions, half equal-width for the tails."""
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _init_term(features: tuple[int, ...], bin_edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(bin_edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_loss(log_odds: np.ndarray, targets: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, log_odds) - targets * log_odds))
