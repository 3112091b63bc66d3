"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one tanh layer and a two-level hierarchical softmax (Goodman, 2001), which predicts
one of `NUM_BRANCHES` classes and then one of `NUM_BRANCHES` leaves within that class.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import prod

import numpy as np

from starwharf.llm.arrays import lengths_to_offsets

CONTEXT_RADIUS = 2
INPUT_VOCAB_SIZE = 8192
NUM_BRANCHES = 32
NUM_LEAVES = NUM_BRANCHES * NUM_BRANCHES

_EMBEDDING, _HIDDEN = 12, 32
_LAYER_SHAPES = {
    "embeddings": (INPUT_VOCAB_SIZE, _EMBEDDING),
    "hidden": (2 * CONTEXT_RADIUS * _EMBEDDING, _HIDDEN),
    "hidden_bias": (_HIDDEN,),
    # One softmax head over each class's leaves, plus a final head over the classes.
    "heads": (NUM_BRANCHES + 1, NUM_BRANCHES, _HIDDEN),
    "head_biases": (NUM_BRANCHES + 1, NUM_BRANCHES, 1),
}
_LAYER_OFFSETS = lengths_to_offsets(
    [prod(shape) for shape in _LAYER_SHAPES.values()]
).tolist()


@dataclass
class WindowNetwork:
    """A masked token model. `state` has two rows: flattened weights and Adagrad's summed squared gradients."""

    state: np.ndarray

    @classmethod
    def untrained(cls, leaf_counts: np.ndarray, seed: int = 0) -> "WindowNetwork":
        """Initialize a network that predicts the unigram distribution of `leaf_counts`, regardless of context."""
        state = np.zeros((2, _LAYER_OFFSETS[-1]), np.float32)
        rng = np.random.default_rng(seed)
        layers = _unpack_layers(state[0])
        layers["embeddings"][:] = rng.normal(0, 0.3, _LAYER_SHAPES["embeddings"])
        layers["hidden"][:] = rng.normal(
            0, len(layers["hidden"]) ** -0.5, _LAYER_SHAPES["hidden"]
        )
        counts = leaf_counts.reshape(NUM_BRANCHES, NUM_BRANCHES) + 1e-9
        layers["head_biases"][:, :, 0] = np.log(np.vstack([counts, counts.sum(axis=1)]))
        state[1] = 1
        return cls(state)

    def log_probabilities(self, contexts: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the log-probability of each leaf, given the input ids in the matching row of `contexts`."""
        order = np.argsort(leaves, kind="stable")
        layers = _unpack_layers(self.state[0])
        _, hidden = _encode(layers, contexts[order])
        log_probs = np.zeros(len(leaves))
        for head, rows, targets in _softmax_targets(leaves[order]):
            logits = _compute_logits(layers, head, hidden[rows])
            log_probs[order[rows]] += logits[targets, np.arange(len(targets))] - np.log(
                np.exp(logits).sum(axis=0)
            )
        return log_probs

    def gradient(self, contexts: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Compute the gradient of the summed negative log-likelihood."""
        order = np.argsort(leaves, kind="stable")
        gradient = np.zeros_like(self.state[0])
        contexts = contexts[order]
        layers = _unpack_layers(self.state[0])
        layer_grads = _unpack_layers(gradient)
        embedded, hidden = _encode(layers, contexts)
        hidden_grad = np.zeros_like(hidden)
        for head, rows, targets in _softmax_targets(leaves[order]):
            logits_grad = np.exp(_compute_logits(layers, head, hidden[rows]))
            logits_grad /= logits_grad.sum(axis=0)
            logits_grad[targets, np.arange(len(targets))] -= 1
            layer_grads["heads"][head] = logits_grad @ hidden[rows]
            layer_grads["head_biases"][head] = logits_grad.sum(axis=1, keepdims=True)
            hidden_grad[rows] += logits_grad.T @ layers["heads"][head]
        hidden_grad *= 1 - hidden * hidden
        layer_grads["hidden"][:] = embedded.T @ hidden_grad
        layer_grads["hidden_bias"][:] = hidden_grad.sum(axis=0)
        input_grad = (layers["hidden"] @ hidden_grad.T).reshape(
            2 * CONTEXT_RADIUS, _EMBEDDING, -1
        )
        input_ids = contexts.T.ravel()
        for dim in range(_EMBEDDING):
            layer_grads["embeddings"][:, dim] = np.bincount(
                input_ids, input_grad[:, dim].ravel(), INPUT_VOCAB_SIZE
            )
        return gradient

    def learn(
        self, contexts: np.ndarray, leaves: np.ndarray, learning_rate: float
    ) -> None:
        gradient = self.gradient(contexts, leaves)
        self.state[1] += gradient * gradient
        self.state[0] -= learning_rate * gradient / np.sqrt(self.state[1])


def _unpack_layers(params: np.ndarray) -> dict[str, np.ndarray]:
    return {
        name: params[start:end].reshape(_LAYER_SHAPES[name])
        for name, (start, end) in zip(_LAYER_SHAPES, pairwise(_LAYER_OFFSETS))
    }


def _encode(
    layers: dict[str, np.ndarray], contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    embedded = layers["embeddings"].take(contexts, axis=0).reshape(len(contexts), -1)
    return embedded, np.tanh(embedded @ layers["hidden"] + layers["hidden_bias"])


def _compute_logits(
    layers: dict[str, np.ndarray], head: int, hidden: np.ndarray
) -> np.ndarray:
    """Return one column of logits per token, with its maximum subtracted for numerical stability."""
    logits = layers["heads"][head] @ hidden.T
    logits += layers["head_biases"][head]
    logits -= logits.max(axis=0)
    return logits


def _softmax_targets(sorted_leaves: np.ndarray) -> list[tuple[int, slice, np.ndarray]]:
    """Return (head index, row slice, target branches) for each softmax head used by the batch."""
    classes, leaf_targets = np.divmod(sorted_leaves, NUM_BRANCHES)
    class_ranges = enumerate(
        pairwise(np.searchsorted(classes, np.arange(NUM_BRANCHES + 1)).tolist())
    )
    targets_by_class = [
        (head, slice(start, end), leaf_targets[start:end])
        for head, (start, end) in class_ranges
        if start < end
    ]
    return [(NUM_BRANCHES, slice(None), classes), *targets_by_class]
