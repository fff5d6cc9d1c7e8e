"""A tree-structured conditional random field (CRF), with exact inference by sum-product message passing.

The score of a labelling is the sum of each node's feature weights for its state, plus a pairwise potential for
each parent-child edge. Trees are processed in batches, one level at a time.
"""

from dataclasses import dataclass

import numpy as np


class Forest:
    """A batch of trees, represented by each node's parent index and depth. Roots have depth 0."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        self.children = np.flatnonzero(depth > 0)
        self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )[1:]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of `values` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are flagged or have a flagged ancestor."""
        flags = flags.copy()
        for level in self.levels:
            flags[level] |= flags[self.parent[level]]
        return flags


@dataclass(frozen=True)
class TreeCrf:
    """A tree CRF with log-potentials `weights[feature, state]` and `transitions[parent_state, child_state]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state probabilities and the expected parent-child transition counts.

        `features` has one row of feature indices per node.
        """
        potentials = np.exp(self.transitions)
        # Upward pass: accumulate the evidence from each node's subtree and send a message to its parent.
        evidence = sum(self.weights[column] for column in features.T)
        messages = np.ones_like(evidence)
        for level in reversed(forest.levels):
            messages[level] = _softmax(evidence[level]) @ potentials.T
            np.add.at(evidence, forest.parent[level], np.log(messages[level]))
        inside = _softmax(evidence)

        # Downward pass: divide the child's own message out of the parent's belief to avoid double counting.
        beliefs = inside.copy()
        expected_pairs = np.zeros_like(potentials)
        for level in forest.levels:
            outside = beliefs[forest.parent[level]] / messages[level]
            beliefs[level] = (outside @ potentials) * inside[level]
            expected_pairs += potentials * (outside.T @ inside[level])
        return beliefs, expected_pairs


def fit(
    forest: Forest,
    features: np.ndarray,
    states: np.ndarray,
    shape: tuple[int, int],
    n_steps: int,
    l2_penalty: float = 0.3,
) -> TreeCrf:
    """Fit a CRF by maximising the L2-regularised log-likelihood of `states` with resilient backpropagation (Rprop).

    `shape` is `(n_features, n_states)`.
    """
    n_features, n_states = shape
    observed = np.eye(n_states)[states]
    observed_pairs = np.zeros((n_states, n_states))
    np.add.at(
        observed_pairs,
        (states[forest.parent[forest.children]], states[forest.children]),
        1,
    )

    parameters = np.zeros((n_features + n_states, n_states))
    step_sizes = np.full_like(parameters, 0.05)
    prev_direction = np.zeros_like(parameters)
    for _ in range(n_steps):
        beliefs, expected_pairs = TreeCrf(
            parameters[:n_features], parameters[n_features:]
        ).marginals(forest, features)
        errors = np.repeat(observed - beliefs, features.shape[1], axis=0)
        weight_gradient = np.column_stack(
            [np.bincount(features.ravel(), error, n_features) for error in errors.T]
        )
        direction = np.sign(
            np.vstack([weight_gradient, observed_pairs - expected_pairs])
            - l2_penalty * parameters
        )
        sign_product = direction * prev_direction
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            0.5,
        )
        prev_direction = np.where(sign_product < 0, 0, direction)
        parameters += step_sizes * prev_direction
    return TreeCrf(parameters[:n_features], parameters[n_features:])


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
