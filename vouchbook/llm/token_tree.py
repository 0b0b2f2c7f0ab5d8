"""Hierarchical softmax over token ids: select a frequency class, then follow a binary tree path to the token."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vouchbook.llm.ragged import (
    counts_to_offsets,
    counts_to_group_ids,
    positions_within_groups,
    concat_ranges,
)


@dataclass(frozen=True)
class TokenTree:
    """One balanced binary tree of token ids per frequency class.

    ``turns`` encodes each branch as twice the internal node's id, plus 1 for a right branch. ``turn_counts`` holds the
    number of corpus tokens that take the left and right branch at each internal node.
    """

    classes: np.ndarray
    class_counts: np.ndarray
    turn_counts: np.ndarray
    turns: np.ndarray
    turn_offsets: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, n_classes: int) -> TokenTree:
        """Build the tree. Classes split the remaining count equally, so the most frequent ids each get their own."""
        class_offsets = [0]
        while class_offsets[-1] < len(counts):
            cumulative_counts = np.cumsum(counts[class_offsets[-1] :])
            target_count = cumulative_counts[-1] // (n_classes + 1 - len(class_offsets))
            class_offsets.append(
                class_offsets[-1]
                + max(np.searchsorted(cumulative_counts, target_count, side="right"), 1)
            )
        class_sizes = np.diff(class_offsets)
        classes = counts_to_group_ids(class_sizes)
        # Within a class, nodes use heap indexing: 1 is the root, and the children of n are 2n and 2n + 1.
        leaves = class_sizes[classes] + positions_within_groups(class_sizes)
        depths = np.frexp(leaves)[1] - 1
        token_ids = counts_to_group_ids(depths)
        branches = 2 * np.take(class_offsets, classes[token_ids]) + (
            leaves[token_ids] >> positions_within_groups(depths)
        )
        branch_counts = np.bincount(
            branches, counts[token_ids], 2 * len(counts)
        ).reshape(-1, 2)
        return cls(
            classes,
            np.bincount(classes, counts),
            branch_counts,
            branches.astype(np.int32),
            counts_to_offsets(depths),
        )

    def paths(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated internal nodes on the paths to ``ids``, their right-branch flags and path lengths."""
        starts = self.turn_offsets.take(ids)
        depths = self.turn_offsets.take(ids + 1) - starts
        branches = self.turns.take(concat_ranges(starts, depths))
        return (
            (branches >> 1).astype(np.int64),
            (branches & 1).astype(np.float32),
            depths,
        )
