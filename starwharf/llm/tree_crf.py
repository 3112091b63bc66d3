"""A tree-structured conditional random field, with exact inference by sum-product message passing.

Message passing is vectorized over a whole forest, one depth level at a time.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starwharf.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class Forest:
    """A batch of trees, stored as a parent index, depth and feature vector per node. Roots have depth 0."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @classmethod
    def of_trees(
        cls,
        sizes: np.ndarray,
        parents: np.ndarray,
        depths: np.ndarray,
        features: np.ndarray,
    ) -> "Forest":
        """Build a forest from concatenated trees, each with its own zero-based node indices."""
        return cls(
            parents + np.repeat(lengths_to_offsets(sizes)[:-1], sizes), depths, features
        )

    @cached_property
    def levels(self) -> list[np.ndarray]:
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )


@dataclass(frozen=True)
class TreeCrf:
    """A CRF with unary log-potentials `weights[feature, state]` and pairwise `couplings[parent_state, child_state]`."""

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state probabilities and the expected edge count for each state pair."""
        log_beliefs = forest.features @ self.weights
        potentials = np.exp(self.couplings)
        beliefs = np.empty_like(log_beliefs)
        messages = np.empty_like(log_beliefs)
        for depth, nodes in reversed(list(enumerate(forest.levels))):
            beliefs[nodes] = np.exp(
                log_beliefs[nodes] - log_beliefs[nodes].max(axis=1, keepdims=True)
            )
            if depth:
                messages[nodes] = beliefs[nodes] @ potentials.T
                np.add.at(log_beliefs, forest.parents[nodes], np.log(messages[nodes]))

        roots, *child_levels = forest.levels
        marginals = np.empty_like(log_beliefs)
        expected_edges = np.zeros_like(potentials)
        marginals[roots] = beliefs[roots] / beliefs[roots].sum(axis=1, keepdims=True)
        for nodes in child_levels:
            parent_messages = marginals[forest.parents[nodes]] / messages[nodes]
            marginals[nodes] = parent_messages @ potentials * beliefs[nodes]
            expected_edges += parent_messages.T @ beliefs[nodes] * potentials
        return marginals, expected_edges

    def fitted(
        self, forest: Forest, states: np.ndarray, steps: int = 40, pull: float = 0.5
    ) -> "TreeCrf":
        """Maximize the mean log-likelihood per tree with Adagrad, under a Gaussian prior centered on this model.

        `pull` is the prior's precision (L2 regularization strength). Weights of unseen features are unchanged.
        """
        observed = np.eye(len(self.couplings))[states]
        children = np.flatnonzero(forest.depths)
        n_trees = len(forest.levels[0])
        observed_edges = observed[forest.parents[children]].T @ observed[children]
        prior_mean = np.vstack([self.weights, self.couplings])
        params = prior_mean
        grad_sq_sum = 0.01
        model = self
        for _ in range(steps):
            marginals, expected_edges = model.marginals(forest)
            likelihood_grad = np.vstack(
                [
                    forest.features.T @ (observed - marginals),
                    observed_edges - expected_edges,
                ]
            )
            gradient = likelihood_grad / n_trees - pull * (params - prior_mean)
            grad_sq_sum = grad_sq_sum + gradient**2
            params = params + 0.3 * gradient / np.sqrt(grad_sq_sum)
            model = TreeCrf(*np.split(params, [len(self.weights)]))
        return model
