"""A generative label model that turns noisy labelling function votes into probabilistic labels.

As in data programming (Ratner et al., NeurIPS 2016), the true class is latent and each labelling
function (voter) fires at a class-conditional rate. Dependencies between voters that the class does
not explain are modelled with a Chow-Liu forest to avoid double-counting their evidence. The model
is fitted by expectation maximisation (EM) on the counts of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from parcelyard.llm.arrays import sigmoid

UNLABELLED = -1
# Two voters can be linked if one explains at least this fraction of the other's entropy, given the class.
MIN_DEPENDENCE = 0.02

# With this many rows labelled 0, they carry as much weight in class 0 as all unlabelled rows combined.
_SHRINKAGE_STRENGTH = 20
_ROUNDS, _STEPS = 10, 30
_PSEUDO_COUNT = 0.01


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. ``rates[c, v, p]`` is the probability that voter ``v`` fires in class ``c``.

    ``p`` indicates whether the parent voter ``parents[v]`` fired; it is 0 for a root (parent -1).
    ``accuracies`` holds the fraction of each voter's votes that are correct, and ``correlations``
    holds the pairwise voter correlations conditioned on the class.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        rates = self.rates[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        log_likelihoods = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + log_likelihoods[1]
            - log_likelihoods[0]
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns with frequencies ``counts`` and labels 0, 1 or ``UNLABELLED``.

    Labels are optional. However, votes alone cannot distinguish an isolated false positive from a
    weak true positive, so rows labelled 0 anchor each voter's firing rate in class 0. Their weight
    increases with their number.
    """
    is_labelled = labels != UNLABELLED
    anchor_weights = (
        counts * (labels == 0) / (counts[labels == 0].sum() + _SHRINKAGE_STRENGTH)
    )

    def compute_weights(posteriors: np.ndarray) -> np.ndarray:
        negative_weights = counts * (1 - posteriors)
        anchored = (
            1 - anchor_weights.sum()
        ) * negative_weights + anchor_weights * negative_weights.sum()
        return np.array([anchored, counts * posteriors])

    posteriors = np.where(is_labelled, labels, 1 - 0.5 ** votes.sum(axis=1))
    for _ in range(_ROUNDS):
        parents = _learn_dependency_tree(votes, compute_weights(posteriors))
        for _ in range(_STEPS):
            model = _m_step(votes, compute_weights(posteriors), parents)
            posteriors = np.where(is_labelled, labels, model.posteriors(votes))
    return model


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(int)


def _m_step(votes: np.ndarray, weights: np.ndarray, parents: np.ndarray) -> LabelModel:
    """Return the smoothed maximum-likelihood model given each row's weight in each class."""
    class_totals = weights.sum(axis=1) + 2 * _PSEUDO_COUNT
    fire_counts = weights @ votes + _PSEUDO_COUNT
    marginal_rates = fire_counts / class_totals[:, None]
    parent_masks = [_parent_votes(votes, parents) == state for state in (0, 1)]
    rates = [
        (weights @ (votes & mask) + marginal_rates) / (weights @ mask + 1)
        for mask in parent_masks
    ]

    deviations = [votes - mean for mean in marginal_rates]
    covariances = sum(
        (deviation.T * weight) @ deviation
        for deviation, weight in zip(deviations, weights)
    )
    std_devs = np.sqrt(np.diag(covariances) + _PSEUDO_COUNT)
    return LabelModel(
        prior=class_totals[1] / class_totals.sum(),
        parents=parents,
        rates=np.stack(rates, axis=2),
        accuracies=fire_counts[1] / fire_counts.sum(axis=0),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _learn_dependency_tree(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning forest of conditional mutual information."""
    one_hot = np.stack([~votes, votes], axis=2).reshape(len(votes), 2 * votes.shape[1])
    mutual_info = np.zeros((votes.shape[1],) * 2)
    for weight in weights:
        joint = (one_hot.T * weight) @ one_hot + 1e-12
        expected = np.outer(np.diag(joint), np.diag(joint)) / (weight.sum() + 1e-12)
        terms = joint * np.log(joint / expected)
        mutual_info += terms.reshape(len(mutual_info), 2, len(mutual_info), 2).sum(
            axis=(1, 3)
        )
    entropies = np.diag(mutual_info) + 1
    mutual_info[
        mutual_info < MIN_DEPENDENCE * np.minimum.outer(entropies, entropies)
    ] = 0

    parents = np.full(len(mutual_info), -1)
    best_scores = np.zeros(len(mutual_info))
    unvisited = np.ones(len(mutual_info), bool)
    while unvisited.any():
        voter = np.where(unvisited, best_scores, -1).argmax()
        unvisited[voter] = False
        improved = unvisited & (mutual_info[voter] > best_scores)
        parents[improved], best_scores[improved] = voter, mutual_info[voter, improved]
    return parents
