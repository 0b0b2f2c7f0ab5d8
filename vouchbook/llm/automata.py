"""Learn probabilistic automata from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

# The alphabet consists of all byte values plus this end-of-string symbol.
END_SYMBOL = 256

# Smoothing: an unseen symbol's probability is this pseudocount divided by the state's visit count.
_UNSEEN_PSEUDOCOUNT = 0.001
# Below this many strings, a vectorized step is slower than a scalar loop.
_VECTORIZATION_THRESHOLD = 32


@dataclass(frozen=True)
class Automaton:
    """Transition and log-probability tables, each indexed by (state, symbol). State 0 is the initial state."""

    targets: np.ndarray
    costs: np.ndarray

    def log_likelihoods(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Score a batch of byte slices, one byte position per step. Slices must be sorted by descending length."""
        transitions, log_probs = self._flat_tables
        state_offsets = np.zeros(len(starts), np.int64)
        scores = np.zeros(len(starts))
        vectorized_steps = (
            lengths[_VECTORIZATION_THRESHOLD]
            if len(lengths) > _VECTORIZATION_THRESHOLD
            else 0
        )
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(vectorized_steps))
        ):
            indices = state_offsets[:n_active] + data[position:].take(starts[:n_active])
            scores[:n_active] += log_probs.take(indices)
            state_offsets[:n_active] = transitions.take(indices)
        for i in np.flatnonzero(lengths[:_VECTORIZATION_THRESHOLD] > vectorized_steps):
            offset = state_offsets.item(i)
            score = scores.item(i)
            for byte in data[
                starts[i] + vectorized_steps : starts[i] + lengths[i]
            ].tobytes():
                offset, score = transitions.item(offset + byte), score + log_probs.item(
                    offset + byte
                )
            state_offsets[i], scores[i] = offset, score
        return scores + log_probs.take(state_offsets + END_SYMBOL)

    def log_likelihood(self, value: str) -> float:
        data = np.frombuffer(value.encode(), np.uint8)
        return self.log_likelihoods(data, np.array([0]), np.array([len(data)])).item()

    @cached_property
    def _flat_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Flatten both tables, encoding each target state as its row offset."""
        return self.targets.ravel() * (END_SYMBOL + 1), self.costs.ravel()


@dataclass(eq=False)
class _State:
    counts: Counter[int] = field(default_factory=Counter)
    children: dict[int, _State] = field(default_factory=dict)

    def log_probability(self, symbol: int) -> float:
        return math.log(
            (self.counts[symbol] or _UNSEEN_PSEUDOCOUNT) / max(self.counts.total(), 1)
        )


def infer_automaton(examples: Iterable[str], significance: float = 0.001) -> Automaton:
    """Build a prefix tree, then merge states whose suffix distributions a Hoeffding test cannot distinguish.

    States are processed from the root outwards, most frequent first. Each candidate is merged into the compatible red
    (accepted) state that maximizes the likelihood of its symbols, if any. Fixed prefixes remain chains, while random
    segments become loops. In the resulting automaton, an unseen byte incurs a penalty and leaves the state unchanged.
    """
    red_states = [_build_prefix_tree(examples)]
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    while frontier := _get_frontier(red_states):
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.children[symbol]
        if compatible_states := [
            target for target in red_states if _are_compatible(target, state, tolerance)
        ]:
            target = max(
                compatible_states,
                key=lambda red: sum(
                    n * red.log_probability(s) for s, n in state.counts.items()
                ),
            )
            parent.children[symbol] = target
            _merge_states(target, state)
        else:
            red_states.append(state)
    state_ids = {state: i for i, state in enumerate(red_states)}
    symbols = range(END_SYMBOL + 1)
    transitions = [
        [state_ids[state.children.get(symbol, state)] for symbol in symbols]
        for state in red_states
    ]
    return Automaton(
        np.array(transitions),
        np.array([list(map(state.log_probability, symbols)) for state in red_states]),
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example.encode():
            state.counts[symbol] += 1
            state = state.children.setdefault(symbol, _State())
        state.counts[END_SYMBOL] += 1
    return root


def _get_frontier(red_states: list[_State]) -> list[tuple[_State, int]]:
    red_set = set(red_states)
    return [
        (state, symbol)
        for state in red_states
        for symbol, child in state.children.items()
        if child not in red_set
    ]


def _are_compatible(target: _State, source: _State, tolerance: float) -> bool:
    stack = [(target, source)]
    while stack:
        target, source = stack.pop()
        n, m = target.counts.total(), source.counts.total()
        bound = tolerance * (n**-0.5 + m**-0.5)
        if any(
            abs(target.counts[symbol] / n - source.counts[symbol] / m) > bound
            for symbol in target.counts | source.counts
        ):
            return False
        # Skip descendants of low-count states, where the bound exceeds any possible frequency difference.
        if m > tolerance**2:
            stack += [
                (target.children[s], child)
                for s, child in source.children.items()
                if s in target.children
            ]
    return True


def _merge_states(target: _State, source: _State) -> None:
    stack = [(target, source)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))
