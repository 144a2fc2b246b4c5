"""A factorization machine (Rendle, 2010) over sets of terms, trained with logistic loss.

The logit of a set is a bias, plus a weight for each term, plus the product of the factors of each pair of terms
divided by the set size. Factors alternate in sign (Blondel et al., 2016); otherwise terms that interact with the
same other terms would be forced to interact with each other.

Weights are non-negative and not normalized by set size, so padding a text cannot dilute or cancel a predictive
term. They are also kept sparse, so that thousands of benign terms do not add up to a high score.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tastegrid.functions.arrays import row_slices, run_positions
from tastegrid.llm.examples import sigmoid


@dataclass(frozen=True)
class FactorizationSettings:
    """Training hyperparameters. Each term has ``rank`` factors, which regularization may shrink to zero.

    A term gets a weight if it is ``significance`` standard errors more frequent under label 1. The penalties
    apply to the summed loss, so their effect decreases as the number of examples grows.
    """

    rank: int = 8
    significance: float = 3.0
    steps: int = 200
    batch: int = 256
    weight_penalty: float = 3.0
    factor_penalty: float = 1.0
    ridge: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class TermSets:
    """Term sets as parallel ``rows`` and ``terms`` arrays, sorted by row. ``sizes`` also counts unknown terms."""

    rows: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray

    def only(self, mask: np.ndarray) -> TermSets:
        """Filter the entries with a boolean mask."""
        return TermSets(self.rows[mask], self.terms[mask], self.sizes)

    def take(self, indices: np.ndarray) -> TermSets:
        """Return the sets at the given row indices."""
        starts, ends = np.searchsorted(
            self.rows, np.stack([indices, indices + 1]).astype(self.rows.dtype)
        )
        entries = np.repeat(starts, ends - starts) + run_positions(ends - starts)
        return TermSets(
            np.repeat(np.arange(len(indices)), ends - starts),
            self.terms[entries],
            self.sizes[indices],
        )

    def totals(self, term_values: np.ndarray) -> np.ndarray:
        """Sum ``term_values`` over the terms in each set."""
        return _sum_by_group(self.rows, term_values, self.terms, len(self.sizes))

    def credits(self, set_values: np.ndarray, n_terms: int) -> np.ndarray:
        """Sum ``set_values`` over the sets that contain each term."""
        return _sum_by_group(self.terms, set_values, self.rows, n_terms)


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, indices: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum ``values[indices]`` by group, in chunks to avoid temporary arrays as long as the sample."""
    partial_sums = (
        np.bincount(groups[chunk], values[indices[chunk]], n_groups)
        for chunk in row_slices(len(groups), 1)
    )
    return sum(partial_sums, np.zeros(n_groups))


@dataclass
class FactorizationMachine:
    """A model with one entry in ``weights`` and one column in ``factors`` per term."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @property
    def signs(self) -> np.ndarray:
        return (-1.0) ** np.arange(len(self.factors))

    def logits(self, sets: TermSets) -> np.ndarray:
        return (
            self.bias
            + sets.totals(self.weights)
            + self.interactions(self.paired(sets))[0]
        )

    def paired(self, sets: TermSets) -> TermSets:
        """Keep only the terms that have a non-zero factor."""
        return sets.only(self.factors.any(axis=0)[sets.terms])

    def interactions(self, sets: TermSets) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's pairwise interaction score and factor sums, computed in linear time."""
        sums = np.reshape(
            [sets.totals(factor) for factor in self.factors],
            (len(self.factors), len(sets.sizes)),
        )
        cross_terms = self.signs @ np.square(sums) - sets.totals(
            self.signs @ np.square(self.factors)
        )
        return cross_terms / (2 * np.maximum(sets.sizes, 1)), sums


def fit_factorization_machine(
    sets: TermSets,
    n_terms: int,
    labels: np.ndarray,
    bias: float,
    settings: FactorizationSettings,
) -> FactorizationMachine:
    """Fit a factorization machine to sets of term IDs.

    Fits the weights, fits the factors to the residuals, then refits the weights. If trained jointly from the
    start, the factors would overfit before the few predictive weights had grown.
    """
    model = FactorizationMachine(
        bias, np.zeros(n_terms), np.zeros((settings.rank, n_terms), np.float32)
    )
    if len(np.unique(labels)) == 2:
        _fit_weights(model, sets, labels, settings)
        _fit_factors(model, sets, labels, settings)
    if model.factors.any():
        _fit_weights(model, sets, labels, settings)
    return model


class _Adam:
    def __init__(self, rate: float, steps: int) -> None:
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._mean = 0.0
        self._square = 0.0

    def step(
        self, grad: np.ndarray, grad_sq: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the update and effective step size, which also scales penalties. The learning rate decays to zero."""
        self._taken += 1
        self._mean, self._square = (
            0.8 * self._mean + 0.2 * grad,
            0.95 * self._square + 0.05 * grad_sq,
        )
        rate = self._rate * (1 - (self._taken - 1) / self._steps)
        step_size = rate / (np.sqrt(self._square / (1 - 0.95**self._taken)) + 1e-3)
        return step_size * self._mean / (1 - 0.8**self._taken), step_size

    def keep(self, mask: np.ndarray) -> None:
        """Keep optimizer state only for the columns selected by ``mask``."""
        self._mean, self._square = self._mean[..., mask], self._square[..., mask]


def _significant_log_ratios(
    sets: TermSets, n_terms: int, labels: np.ndarray, significance: float
) -> np.ndarray:
    """Return each term's smoothed log ratio between the labels, or zero unless it significantly favours label 1."""
    positives = sets.credits(labels, n_terms)
    totals = sets.credits(np.ones(len(labels)), n_terms)
    prior = (positives.sum() + 1) / (totals.sum() + 2)
    log_ratio = np.log(
        (positives + prior) / (totals - positives + 1 - prior) * (1 - prior) / prior
    )
    return np.where(
        positives - prior * totals
        > significance * np.sqrt(totals * prior * (1 - prior)),
        log_ratio,
        0,
    )


def _fit_weights(
    model: FactorizationMachine,
    sets: TermSets,
    labels: np.ndarray,
    settings: FactorizationSettings,
) -> None:
    """Fit the weights with an adaptive elastic net, which penalizes terms with weaker evidence more heavily."""
    interaction_logits = model.interactions(model.paired(sets))[0]
    log_ratios = _significant_log_ratios(
        sets, len(model.weights), labels, settings.significance
    )
    significant_terms = np.flatnonzero(log_ratios)
    sets = sets.only((log_ratios > 0)[sets.terms])
    sets = TermSets(
        sets.rows.astype(np.int64),
        np.searchsorted(significant_terms, sets.terms),
        sets.sizes,
    )
    params = np.append(model.weights[significant_terms], model.bias)
    penalty = np.append(settings.weight_penalty / log_ratios[significant_terms] ** 2, 0)
    optimizer = _Adam(0.3, settings.steps)
    for _ in range(settings.steps):
        errors = labels - sigmoid(params[-1] + interaction_logits + sets.totals(params))
        grad = np.append(sets.credits(errors, len(significant_terms)), errors.sum())
        update, step_size = optimizer.step(grad, np.square(grad))
        params = (params + update - step_size * penalty) / (
            1 + step_size * penalty * settings.ridge
        )
        params[:-1] = np.maximum(params[:-1], 0)
    model.weights[significant_terms], model.bias = params[:-1], float(params[-1])


def _fit_factors(
    model: FactorizationMachine,
    sets: TermSets,
    labels: np.ndarray,
    settings: FactorizationSettings,
) -> None:
    """Fit the factors on mini-batches with a group lasso penalty, ramped up so that useful factors can grow first.

    Only terms in the batch get a gradient, and terms that the lasso shrinks to zero are pruned from later steps.
    """
    rng = np.random.default_rng(settings.seed)
    model.factors = 0.1 * rng.standard_normal(model.factors.shape, np.float32)
    linear_logits = sets.totals(model.weights)
    active = np.flatnonzero(model.factors.any(axis=0))
    optimizer = _Adam(0.2, settings.steps)
    bias_optimizer = _Adam(0.05, settings.steps)
    for step in range(settings.steps):
        if not len(active):
            return
        indices = rng.permutation(len(labels))[: settings.batch]
        batch = model.paired(sets.take(indices))
        factors = model.factors[:, active]
        pairwise, factor_sums = model.interactions(batch)
        errors = (
            (labels[indices] - sigmoid(model.bias + linear_logits[indices] + pairwise))
            * len(labels)
            / len(indices)
        )
        scaled_errors = errors / np.maximum(batch.sizes, 1)
        batch = replace(batch, terms=active.searchsorted(batch.terms))
        grad = -factors * batch.credits(scaled_errors, len(active)).astype(np.float32)
        for grad_row, factor_sum in zip(grad, factor_sums):
            grad_row += batch.credits(scaled_errors * factor_sum, len(active))
        update, step_size = optimizer.step(
            grad, np.square(grad).mean(axis=0) + settings.factor_penalty**2
        )
        factors += model.signs[:, None].astype(np.float32) * update
        shrinkage = (
            step_size * settings.factor_penalty * min(1, 2 * step / settings.steps)
        )
        factors *= np.maximum(
            1 - shrinkage / np.maximum(np.linalg.norm(factors, axis=0), 1e-12), 0
        )
        model.factors[:, active], is_nonzero = factors, factors.any(axis=0)
        active = active[is_nonzero]
        optimizer.keep(is_nonzero)
        model.bias += float(bias_optimizer.step(errors.sum(), errors.sum() ** 2)[0])
