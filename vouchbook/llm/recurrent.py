"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (time, window, feature). Internally, windows are on the last axis so that each gate is contiguous.
"""

from __future__ import annotations

import math

import numpy as np

from vouchbook.llm.optimizer import Arrays, initial_weights, sigmoid

_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_network(rng: np.random.Generator, input_size: int, hidden_size: int) -> Arrays:
    """Initialize parameters for both directions. GRU rows are stacked as update gate, reset gate, candidate state."""
    return {
        "input": initial_weights(rng, 2, 3 * hidden_size, input_size),
        "state": initial_weights(rng, 2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": initial_weights(rng, 2 * hidden_size),
        "output": initial_weights(rng, 2 * hidden_size),
        "offset": np.zeros(1, np.float32),
    }


def window_logits(network: Arrays, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute the logit of each window. ``mask`` is true at the (time, window) positions that are not padding."""
    states = np.concatenate(
        [
            _run(network, direction, inputs[order])[order]
            for direction, order in enumerate(_DIRECTIONS)
        ],
        axis=1,
    )
    return _attention_pool(network, states, mask)[2] + network["offset"]


def gradients(
    network: Arrays, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, Arrays, np.ndarray]:
    """Return the window logits and the gradients of the mean logistic loss with respect to the parameters and inputs.

    If there are fewer labels than windows, windows are assigned round-robin to one bag per label (multiple-instance
    learning). The odds of a bag are the mean odds of its windows.
    """
    caches: tuple[list, list] = ([], [])
    outputs = [
        _run(network, direction, inputs[order], caches[direction])[order]
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = np.concatenate(outputs, axis=1)
    attention, step_logits, pooled = _attention_pool(network, states, mask)
    logits = (pooled + network["offset"]).reshape(-1, len(labels))
    bag_logsumexp = np.logaddexp.reduce(logits)
    d_bag_logits = (
        sigmoid(bag_logsumexp - math.log(len(logits))) - labels.astype(inputs.dtype)
    ) / len(labels)
    d_logits = (np.exp(logits - bag_logsumexp) * d_bag_logits).ravel()
    d_step_logits = attention * d_logits
    d_scores = d_step_logits * (step_logits - pooled)
    grads = {
        "output": np.einsum("tw,tuw->u", d_step_logits, states),
        "attention": np.einsum("tw,tuw->u", d_scores, states),
        "offset": d_logits.sum(keepdims=True),
        **{name: np.zeros_like(network[name]) for name in ("input", "state", "bias")},
    }
    d_states = (
        network["output"][:, None] * d_step_logits[:, None]
        + network["attention"][:, None] * d_scores[:, None]
    )
    d_inputs = sum(
        _backpropagate_through_time(
            network, direction, inputs[order], caches[direction], d_output[order], grads
        )[order]
        for direction, (order, d_output) in enumerate(
            zip(_DIRECTIONS, np.split(d_states, 2, axis=1), strict=True)
        )
    )
    return logits.ravel(), grads, d_inputs


def _run(
    network: Arrays, direction: int, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    hidden_size = network["state"].shape[-1]
    states = np.zeros((len(inputs) + 1, hidden_size, inputs.shape[1]), inputs.dtype)
    for t, x in enumerate(inputs):
        x_proj = network["input"][direction] @ x.T + network["bias"][direction]
        h_proj = network["state"][direction] @ states[t]
        update, reset = sigmoid(x_proj[:-hidden_size] + h_proj[:-hidden_size]).reshape(
            2, hidden_size, -1
        )
        candidate = np.tanh(x_proj[-hidden_size:] + reset * h_proj[-hidden_size:])
        states[t + 1] = candidate + update * (states[t] - candidate)
        if cache is not None:
            cache.append((states[t], update, reset, candidate, h_proj[-hidden_size:]))
    return states[1:]


def _backpropagate_through_time(
    network: Arrays,
    direction: int,
    inputs: np.ndarray,
    cache: list,
    d_states: np.ndarray,
    grads: Arrays,
) -> np.ndarray:
    """Accumulate one direction's parameter gradients into ``grads`` in place and return the input gradients."""
    d_inputs, d_recurrent = np.empty_like(inputs), 0
    for t, (prev_state, update, reset, candidate, candidate_h_proj) in reversed(
        list(enumerate(cache))
    ):
        d_state = d_states[t] + d_recurrent
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_reset = d_candidate * candidate_h_proj * reset * (1 - reset)
        d_x_proj = np.concatenate([d_update, d_reset, d_candidate])
        d_h_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
        grads["input"][direction] += d_x_proj @ inputs[t]
        grads["state"][direction] += d_h_proj @ prev_state.T
        grads["bias"][direction] += d_x_proj.sum(axis=1, keepdims=True)
        d_inputs[t] = d_x_proj.T @ network["input"][direction]
        d_recurrent = d_state * update + network["state"][direction].T @ d_h_proj
    return d_inputs


def _attention_pool(
    network: Arrays, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the attention weights, the per-step logits and their attention-weighted sum over time."""
    scores = np.where(mask, network["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = network["output"] @ states
    return attention, step_logits, (attention * step_logits).sum(axis=0)
