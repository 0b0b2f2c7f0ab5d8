"""Utilities for ragged arrays: variable-length groups, such as the words of each text, stored in flat arrays."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SHORT_GROUP_THRESHOLD = 64
_CACHE_BLOCK_ELEMENTS = 2**15


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the index of each element within its group, given the group sizes."""
    return concat_ranges(0, counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices of roughly equal total size. A slice may exceed ``limit`` by less than one item."""
    if not len(sizes):
        return
    ends = np.cumsum(sizes, dtype=np.int64)
    target_offsets = np.linspace(0, ends[-1], int(ends[-1] // limit) + 2)[1:-1]
    boundaries = np.unique(
        [0, *(np.searchsorted(ends, target_offsets) + 1), len(sizes)]
    )
    yield from itertools.starmap(slice, itertools.pairwise(boundaries.tolist()))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the ``n + 1`` offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and offsets, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sum_rows(
    matrix: np.ndarray, row_indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` for each group of row indices, equivalent to a sparse-dense matrix product.

    Long groups are summed one at a time. Short groups are vectorized in blocks that fit in the CPU cache, and sorted
    by descending size so that the groups with rows remaining are contiguous.
    """
    sums = np.empty((len(counts), matrix.shape[1]), matrix.dtype)
    offsets = counts_to_offsets(counts)
    long_groups, short_groups = np.split(
        np.argsort(-counts, kind="stable"),
        [np.count_nonzero(counts > _SHORT_GROUP_THRESHOLD)],
    )
    block_size = _CACHE_BLOCK_ELEMENTS // max(matrix.shape[1], 1)
    for group in long_groups:
        indices = row_indices[offsets[group] : offsets[group + 1]]
        sums[group] = sum(
            matrix.take(indices[k : k + block_size], axis=0).sum(axis=0)
            for k in range(0, len(indices), block_size)
        )
    for groups in np.split(
        short_groups, range(block_size, len(short_groups), block_size)
    ):
        starts = offsets[groups]
        sizes = counts[groups]
        block_sums = np.zeros((len(groups), matrix.shape[1]), matrix.dtype)
        for position, n_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
        ):
            block_sums[:n_active] += matrix.take(
                row_indices[starts[:n_active] + position], axis=0
            )
        sums[groups] = block_sums
    return sums
