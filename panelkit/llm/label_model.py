"""A generative label model for weak supervision with noisy labeling functions (Ratner et al., 2016).

Each labeling function (LF) fires or abstains depending on a latent binary class. An LF may also depend on one other
LF, so that correlated LFs are not double-counted. Expectation-maximisation estimates the firing rates and learns the
dependency forest from the mutual information between LFs conditional on the class (Chow and Liu, 1968).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

SMOOTHING = 0.1
TOLERANCE = 1e-5
MAX_STEPS = 100


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model, where `rates[class, parent vote, LF]` is the probability that an LF fires.

    An LF with parent -1 has no dependency. `accuracies` holds the probability of the positive class given that an LF
    fires, and `correlations` holds the within-class correlations between LFs.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        known_labels: np.ndarray,
        initial_probs: np.ndarray,
    ) -> Self:
        """Fit the model to distinct vote patterns and their counts. `known_labels` is NaN for unlabelled rows."""
        probs = np.where(np.isnan(known_labels), initial_probs, known_labels)
        for _ in range(MAX_STEPS):
            model = cls._estimate(
                votes.astype(float), counts * np.stack([1 - probs, probs])
            )
            prev_probs = probs
            probs = np.where(
                np.isnan(known_labels), model.posterior(votes), known_labels
            )
            if counts @ np.abs(probs - prev_probs) <= TOLERANCE * counts.sum():
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of Boolean votes."""
        rates = self.rates[
            :, votes[:, self.parents].astype(int), np.arange(len(self.parents))
        ]
        loglik_negative, loglik_positive = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(
            loglik_positive - loglik_negative + np.log(self.prior / (1 - self.prior))
        )

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> Self:
        """Run the M-step: estimate the maximum-likelihood model from each row's class weights."""
        indicators = (1 - votes, votes)
        # joint_counts[class, vote of i, vote of j, i, j] is the weighted count of rows with those votes from LFs i, j.
        joint_counts = (
            np.array(
                [
                    [[(a.T * weight) @ b for b in indicators] for a in indicators]
                    for weight in weights
                ]
            )
            + SMOOTHING
        )
        marginals_i = joint_counts.sum(axis=2, keepdims=True)
        marginals_j = joint_counts.sum(axis=1, keepdims=True)
        class_totals = marginals_i.sum(axis=1, keepdims=True)
        expected_counts = marginals_i * marginals_j / class_totals

        # A dependency adds two parameters, so its log-likelihood gain must exceed their BIC penalty.
        parents = _max_spanning_forest(
            (joint_counts * np.log(joint_counts / expected_counts)).sum(axis=(0, 1, 2)),
            np.log(weights.sum() + 2),
        )
        lf_indices = np.arange(len(parents))
        fire_counts = marginals_j[:, 0, 1, 0]
        conditional_rates = (joint_counts / marginals_i)[:, :, 1][
            :, :, parents, lf_indices
        ]
        rates = np.where(
            parents >= 0,
            conditional_rates,
            (fire_counts / class_totals[:, 0, 0, 0])[:, None],
        )

        covariances = (joint_counts - expected_counts)[:, 1, 1].sum(axis=0)
        std_devs = np.sqrt(np.maximum(np.diag(covariances), SMOOTHING))
        prior = (weights[1].sum() + SMOOTHING) / (weights.sum() + 2 * SMOOTHING)
        return cls(
            prior,
            parents,
            rates,
            fire_counts[1] / fire_counts.sum(axis=0),
            covariances / np.outer(std_devs, std_devs),
        )


def _max_spanning_forest(gains: np.ndarray, min_gain: float) -> np.ndarray:
    """Return each node's parent (-1 for a root) in the maximum spanning forest of the edges above `min_gain`."""
    parents = np.full(len(gains), -1)
    best_gains = np.full(len(gains), min_gain)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
