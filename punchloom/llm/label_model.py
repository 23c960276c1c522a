"""A generative label model that combines noisy labelling functions (LFs) into label probabilities.

Given the latent label, each LF's vote depends on at most one other LF. The dependency tree is
chosen to maximise conditional mutual information (Friedman et al., "Bayesian Network Classifiers",
1997), so correlated LFs are not double-counted. The tree and probabilities are fitted by
expectation-maximisation (EM). Known labels are used where available.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from punchloom.llm.training import sigmoid

_MAX_ITERATIONS = 300
# Stop once an iteration changes at most this fraction of the posterior mass of label 1.
_CONVERGENCE_TOLERANCE = 1e-3
# Pseudo-counts by label and vote. An LF never observed to fire is assumed to be mostly correct.
_PRIOR = np.array([[1.0, 0.001], [0.8, 0.2]])

# Maps each row of votes to the probability of label 1.
Posterior = Callable[[np.ndarray], np.ndarray]
# Maps a block's votes, counts and labels to a vector that can be summed across blocks.
Statistic = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LabelModel:
    """Tree-augmented naive Bayes model of LF votes.

    ``pair_counts[y, i, j, a, b]`` is the expected number of rows with label y where LF i votes a
    and LF j votes b.
    """

    pair_counts: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit on rows of 0/1 ``votes`` weighted by ``counts``. Unknown labels are NaN."""
        return cls.fit_blocks(lambda statistic: statistic(votes, counts, labels))

    @classmethod
    def fit_blocks(cls, aggregate: Callable[[Statistic], np.ndarray]) -> "LabelModel":
        """Fit on votes partitioned into blocks. ``aggregate`` sums a statistic over all blocks."""
        vote_histogram = aggregate(_positive_vote_histogram)
        num_lfs = len(vote_histogram) - 1
        belief = _initial_posterior(vote_histogram)
        expected_stats = aggregate(partial(_expectation_step, belief, belief))
        for _ in range(_MAX_ITERATIONS):
            pair_counts = expected_stats[2:].reshape(2, num_lfs, num_lfs, 2, 2)
            model = cls(
                pair_counts, _maximum_spanning_tree(_mutual_information(pair_counts))
            )
            previous_belief, belief = belief, model.posterior
            expected_stats = aggregate(
                partial(_expectation_step, belief, previous_belief)
            )
            total_change, positive_mass = expected_stats[:2]
            if total_change <= _CONVERGENCE_TOLERANCE * positive_mass:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of 0/1 ``votes``."""
        lf_indices = np.arange(len(self.parents))
        tables = self.pair_counts[:, self.parents, lf_indices]
        tables[:, 0] = self._vote_counts()[:, 0, None]
        tables = tables + _PRIOR[:, None, None]
        log_tables = np.log(tables / tables.sum(axis=-1, keepdims=True))
        log_likelihood = log_tables[:, lf_indices, votes[:, self.parents], votes].sum(
            axis=-1
        )
        negative_mass, positive_mass = self._vote_counts()[:, 0].sum(axis=-1) + (
            1.0,
            0.1,
        )
        return sigmoid(
            np.log(positive_mass / negative_mass)
            + log_likelihood[1]
            - log_likelihood[0]
        )

    def accuracies(self) -> np.ndarray:
        """Return the probability that each LF's vote equals the label."""
        counts = self._vote_counts() + _PRIOR[:, None]
        return (counts[0, :, 0] + counts[1, :, 1]) / counts.sum(axis=(0, 2))

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LF votes, controlling for the label."""
        row_counts = self.pair_counts.sum(axis=(3, 4)) + 1e-12
        positives = self._vote_counts()[..., 1]
        scatter = (
            self.pair_counts[..., 1, 1]
            - positives[:, :, None] * positives[:, None] / row_counts
        ).sum(0)
        scale = np.sqrt(np.maximum(np.diag(scatter), 1e-12))
        return scatter / np.outer(scale, scale)

    def _vote_counts(self) -> np.ndarray:
        return np.einsum("yiiaa->yia", self.pair_counts)


def _positive_vote_histogram(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Count rows by their number of positive votes."""
    return np.bincount(votes.sum(axis=1), counts, votes.shape[1] + 1)


def _expectation_step(
    belief: Posterior,
    before: Posterior,
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return one vector of the total posterior change, label 1 mass and expected pair counts."""
    new, old = (
        np.where(np.isnan(labels), posterior(votes), labels)
        for posterior in (belief, before)
    )
    one_hot = np.stack([1 - votes, votes], axis=-1).astype(float)
    mass = np.stack([1 - new, new]) * counts
    pair_counts = np.einsum("yn,nia,njb->yijab", mass, one_hot, one_hot, optimize=True)
    return np.append([counts @ np.abs(new - old), counts @ new], pair_counts)


def _initial_posterior(vote_histogram: np.ndarray) -> Posterior:
    """Initialise the posterior with the lowest vote threshold that at most half the rows reach.

    If that threshold is one vote, the LFs rarely fire and are initially trusted. Otherwise they are
    noisy and soft labels are used, since EM cannot move away from probabilities of 0 or 1.
    """
    threshold, max_votes = 1, np.flatnonzero(vote_histogram).max(initial=0)
    while (
        threshold < max_votes
        and 2 * vote_histogram[threshold:].sum() > vote_histogram.sum()
    ):
        threshold += 1
    high_prob, low_prob = (1.0, 0.0) if threshold == 1 else (0.9, 0.02)
    return lambda votes: np.where(votes.sum(axis=1) >= threshold, high_prob, low_prob)


def _mutual_information(pair_counts: np.ndarray) -> np.ndarray:
    """Compute the pairwise mutual information between LFs, conditional on the label."""
    joint = pair_counts + 1e-9
    marginal_product = joint.sum(axis=3, keepdims=True) * joint.sum(
        axis=4, keepdims=True
    )
    row_counts = joint.sum(axis=(3, 4), keepdims=True)
    return (joint * np.log(joint * row_counts / marginal_product)).sum(axis=(0, 3, 4))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree. The root, LF 0, is its own parent."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        frontier = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(frontier.argmax(), frontier.shape)
        parents[child], in_tree[child] = parent, True
    return parents
