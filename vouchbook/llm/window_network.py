"""A feed-forward network that predicts a masked token from its left and right context.

The hidden layer feeds a softmax over the classes of a ``TokenTree`` and a low-dimensional projection (``cue``). Each
internal tree node has its own vector (``forks``), whose dot product with the projection determines the branch
probability, so every step on the path to the token is conditioned on the context.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from vouchbook.llm.optimizer import (
    Adam,
    Arrays,
    scatter_add_rows,
    initial_weights,
    sigmoid,
)
from vouchbook.llm.ragged import counts_to_group_ids
from vouchbook.llm.token_tree import TokenTree

# Number of context tokens on each side of the target.
CONTEXT_RADIUS = 2

_CONTEXT_OFFSETS = [
    shift for shift in range(2 * CONTEXT_RADIUS + 1) if shift != CONTEXT_RADIUS
]
_EMBEDDING, _UNITS, _CUE = 8, 32, 4
_NETWORK_LEARNING_RATE = 0.01
# Learning rate per lookup of an embedding or node row, and the cap on a row's effective lookups per step.
_ROW_RATE, _USES_PER_STEP = 0.15, 16


@dataclass(frozen=True)
class WindowNetwork:
    """Masked token model over rows of token ids. Predicts all but the ``CONTEXT_RADIUS`` ids at each end of a row.

    The id following the last token id is the separator between texts and is not predicted. A target is never part of
    its own context. ``fork_biases`` holds the prior log-odds of taking the right branch at each internal node.
    """

    tree: TokenTree
    fork_biases: np.ndarray
    parameters: Arrays

    @classmethod
    def untrained(cls, tree: TokenTree, seed: int) -> WindowNetwork:
        """Initialize a network that ignores the context and predicts the unigram distribution."""
        rng, (left_counts, right_counts) = (
            np.random.default_rng(seed),
            np.maximum(tree.turn_counts, 1).T,
        )
        parameters = {
            "embeddings": 0.1 * initial_weights(rng, len(tree.classes) + 1, _EMBEDDING),
            "hidden": initial_weights(rng, _UNITS, len(_CONTEXT_OFFSETS) * _EMBEDDING),
            "hidden_bias": np.full((_UNITS, 1), 0.1, np.float32),
            "output": np.zeros((len(tree.class_counts), _UNITS), np.float32),
            "output_bias": np.log(tree.class_counts / tree.class_counts.sum()).astype(
                np.float32
            )[:, None],
            "cue": initial_weights(rng, _CUE, _UNITS),
            "forks": np.zeros((len(left_counts), _CUE), np.float32),
        }
        return cls(
            tree, np.log(right_counts / left_counts).astype(np.float32), parameters
        )

    @property
    def gap(self) -> int:
        return len(self.tree.classes)

    def flat(self) -> np.ndarray:
        """Flatten all parameters into a single vector."""
        return np.concatenate([values.ravel() for values in self.parameters.values()])

    def with_flat(self, flat_params: np.ndarray) -> WindowNetwork:
        """Return a copy of the network with its parameters loaded from a flat vector."""
        chunks = np.split(
            flat_params,
            np.cumsum([values.size for values in self.parameters.values()])[:-1],
        )
        pairs = zip(self.parameters.items(), chunks, strict=True)
        return replace(
            self,
            parameters={
                name: new.reshape(old.shape).astype(old.dtype)
                for (name, old), new in pairs
            },
        )

    def log_probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target token, in order."""
        _, target_ids, _, _, logits, projections = self._forward(sequences)
        class_log_probs = logits[
            self.tree.classes.take(target_ids), np.arange(len(target_ids))
        ] - np.log(np.exp(logits).sum(axis=0))
        nodes, is_right, depths = self.tree.paths(target_ids)
        wrong_branch_logits = self._fork_logits(
            nodes, projections.repeat(depths, axis=0)
        )[0] * (1 - 2 * is_right)
        losses = np.maximum(wrong_branch_logits, 0) + np.log(
            1 + np.exp(-np.abs(wrong_branch_logits))
        )
        return class_log_probs - np.bincount(
            counts_to_group_ids(depths), losses, len(target_ids)
        )

    def gradients(
        self, sequences: np.ndarray
    ) -> tuple[Arrays, dict[str, tuple[np.ndarray, np.ndarray]]]:
        """Return the gradients of the summed cross-entropy: dense for the layers, and sparse for each row lookup."""
        context_ids, target_ids, contexts, hidden, logits, projections = self._forward(
            sequences
        )
        class_errors = np.exp(logits, out=logits)
        class_errors /= class_errors.sum(axis=0)
        class_errors[
            self.tree.classes.take(target_ids), np.arange(len(target_ids))
        ] -= 1

        nodes, is_right, depths = self.tree.paths(target_ids)
        node_grads = projections.repeat(depths, axis=0)
        node_logits, node_vectors = self._fork_logits(nodes, node_grads)
        node_errors = (sigmoid(node_logits) - is_right).repeat(_CUE).reshape(-1, _CUE)
        node_grads *= node_errors
        node_vectors *= node_errors
        projection_grads = np.zeros_like(projections)
        scatter_add_rows(projection_grads, counts_to_group_ids(depths), node_vectors)
        projection_grads *= 1 - projections**2

        hidden_grads = (
            self.parameters["output"].T @ class_errors
            + self.parameters["cue"].T @ projection_grads.T
        ) * (hidden > 0)
        dense_grads = {
            "output": class_errors @ hidden.T,
            "output_bias": class_errors.sum(axis=1, keepdims=True),
            "cue": (hidden @ projection_grads).T,
            "hidden": hidden_grads @ contexts,
            "hidden_bias": hidden_grads.sum(axis=1, keepdims=True),
        }
        embedding_grads = (hidden_grads.T @ self.parameters["hidden"]).reshape(
            -1, _EMBEDDING
        )
        return dense_grads, {
            "embeddings": (context_ids.ravel(), embedding_grads),
            "forks": (nodes, node_grads),
        }

    def _forward(self, sequences: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return context ids, target ids, context embeddings, hidden activations, class logits and projections."""
        is_target = sequences != self.gap
        is_target[:, :CONTEXT_RADIUS] = is_target[:, -CONTEXT_RADIUS:] = False
        positions, sequences = np.flatnonzero(is_target), sequences.ravel()
        context_ids = np.stack(
            [
                sequences.take(positions + shift - CONTEXT_RADIUS)
                for shift in _CONTEXT_OFFSETS
            ],
            axis=1,
        )
        contexts = (
            self.parameters["embeddings"]
            .take(context_ids, axis=0)
            .reshape(-1, len(_CONTEXT_OFFSETS) * _EMBEDDING)
        )
        hidden = self.parameters["hidden"] @ contexts.T
        np.maximum(hidden + self.parameters["hidden_bias"], 0, out=hidden)
        logits = self.parameters["output"] @ hidden
        logits += self.parameters["output_bias"]
        logits -= logits.max(axis=0)
        return (
            context_ids,
            sequences.take(positions),
            contexts,
            hidden,
            logits,
            np.tanh(hidden.T @ self.parameters["cue"].T),
        )

    def _fork_logits(
        self, nodes: np.ndarray, projections: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        node_vectors = self.parameters["forks"].take(nodes, axis=0)
        return (node_vectors * projections) @ np.ones(
            _CUE, projections.dtype
        ) + self.fork_biases.take(nodes), node_vectors


class Trainer:
    """Trains a network in place by gradient descent, with about ``tokens_per_step`` tokens in each step."""

    def __init__(
        self, network: WindowNetwork, counts: np.ndarray, tokens_per_step: int
    ):
        self._network = network
        self._optimizer = Adam(network.parameters)
        context_counts = 2 * CONTEXT_RADIUS * np.append(counts, counts.max())
        node_counts = network.tree.turn_counts.sum(axis=1)
        lookup_counts = {"embeddings": context_counts, "forks": node_counts}
        damping = {
            name: lookups * tokens_per_step / counts.sum() / _USES_PER_STEP
            for name, lookups in lookup_counts.items()
        }
        self._row_rates = {
            name: (_ROW_RATE / (1 + factor)).astype(np.float32)
            for name, factor in damping.items()
        }

    def learn(self, sequences: np.ndarray, pace: float) -> None:
        dense_grads, sparse_grads = self._network.gradients(sequences)
        self._optimizer.step(dense_grads, pace * _NETWORK_LEARNING_RATE)
        for name, (rows, grads) in sparse_grads.items():
            grads *= (
                (-pace * self._row_rates[name].take(rows))
                .repeat(grads.shape[1])
                .reshape(grads.shape)
            )
            scatter_add_rows(self._network.parameters[name], rows, grads)
