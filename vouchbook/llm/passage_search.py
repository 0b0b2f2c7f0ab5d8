"""Find passages similar to queries, using cosine similarity in a latent space at several window sizes.

- A *query embedding* is the vector of a whole query. It is compared with windows of about the query's length, using a
  moderate similarity threshold to detect paraphrases.
- A *snippet* is the vector of a short word n-gram, taken at every position in a query. A quotation contains a window
  identical to a snippet, so the similarity must be close to 1. Because there are many snippets, they are clustered and
  each window is compared only with its nearest cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from vouchbook.llm.latent_space import LatentSpace, normalize_rows
from vouchbook.llm.ragged import counts_to_offsets, counts_to_group_ids, concat_ranges

# Match positions are reported in cells of this many words. A window ends in its starting cell or the next one.
CELL_WORDS = 20

# Query embedding windows overlap by half. Snippet windows are (width, stride) pairs.
_EMBEDDING_WIDTHS = (CELL_WORDS // 2, CELL_WORDS, 2 * CELL_WORDS)
_SNIPPET_WINDOWS = ((1, 1), (2, 1), (3, 1), (4, 2), (5, 5))
_SNIPPET_COSINE, _SNIPPET_DIMENSIONS = 0.9995, 32
_CLUSTERING_PASSES, _ROUNDING = 3, 1e-5
_COSINES_AT_ONCE = 2**18
_NUMBERS_IN_CACHE = 2**16
_PAIRS_AT_ONCE = 2**18

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


class PassageSearch:
    """Search index over queries of ``query_lengths`` terms that detects quotations of ``quote_lengths`` terms.

    ``embeddings`` holds one or more vectors per query, and ``query_ids`` maps each vector to its query.
    """

    def __init__(
        self,
        space: LatentSpace,
        terms: np.ndarray,
        query_lengths: np.ndarray,
        quote_lengths: np.ndarray,
        embeddings: np.ndarray,
        query_ids: np.ndarray,
        min_cosine: float,
    ):
        self._n_queries = len(query_lengths)
        self._min_cosine = min_cosine
        # The last row is padding between texts. Exact matching needs few dimensions, so snippet vectors are sum-pooled.
        self._wide = np.pad(space.term_vectors, ((0, 1), (0, 0)))
        padded = np.pad(
            self._wide, ((0, 0), (0, -self._wide.shape[1] % _SNIPPET_DIMENSIONS))
        )
        self._narrow = padded.reshape(len(padded), -1, _SNIPPET_DIMENSIONS).sum(axis=1)

        widths = np.take(
            _EMBEDDING_WIDTHS,
            np.searchsorted(_EMBEDDING_WIDTHS, query_lengths[query_ids] / math.sqrt(2)),
            mode="clip",
        )
        self._gists = {
            w: (normalize_rows(embeddings[widths == w]), query_ids[widths == w])
            for w in np.unique(widths)
        }

        self._snippets = []
        # Choose the coarsest width and stride for which a quotation is guaranteed to contain a full window.
        config_ids = (
            np.searchsorted(
                [width + stride - 1 for width, stride in _SNIPPET_WINDOWS],
                quote_lengths,
                "right",
            )
            - 1
        )
        for config_id in np.unique(config_ids):
            (width, stride), counts = _SNIPPET_WINDOWS[config_id], (
                config_ids == config_id
            ).astype(np.int64)
            counts *= query_lengths - width + 1
            vectors = _window_sums(
                self._narrow,
                terms,
                concat_ranges(counts_to_offsets(query_lengths)[:-1], counts),
                width,
            )
            self._snippets.append(
                (
                    width,
                    stride,
                    IvfIndex(normalize_rows(vectors), counts_to_group_ids(counts)),
                )
            )

    def candidates(
        self, terms: np.ndarray, text_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate matches as arrays of text indices, cell start offsets (in words) and query indices.

        ``text_lengths`` is the number of terms in each text. Each text is preceded by a padding cell, so its windows
        do not depend on adjacent texts.
        """
        cell_counts = -(-text_lengths // CELL_WORDS) + 1
        cell_offsets = counts_to_offsets(cell_counts) + 1
        cell_to_text = counts_to_group_ids(cell_counts)
        padded_terms = np.full(cell_offsets[-1] * CELL_WORDS, len(self._wide) - 1)
        padded_terms[concat_ranges(cell_offsets[:-1] * CELL_WORDS, text_lengths)] = (
            terms
        )
        matches = (
            pairs
            for search in (self._near_gists, self._near_snippets)
            for pairs in search(padded_terms)
        )
        for keys in _deduplicate_in_batches(
            start // CELL_WORDS * self._n_queries + query for start, query in matches
        ):
            cell, query = np.divmod(
                keys[keys < len(cell_to_text) * self._n_queries], self._n_queries
            )
            yield cell_to_text[cell], (
                cell - cell_offsets[cell_to_text[cell]]
            ) * CELL_WORDS, query

    def _near_gists(self, terms: np.ndarray) -> Pairs:
        """Match windows to query embeddings. Each window sums two halves and is reused as a half at the next width."""
        halves = None
        for width in (
            width
            for width in _EMBEDDING_WIDTHS
            if self._gists and min(self._gists) <= width <= max(self._gists)
        ):
            if halves is None:
                halves = _window_sums(
                    self._wide, terms, np.arange(0, len(terms), width // 2), width // 2
                )
            windows = halves[:-1] + halves[1:]
            halves = windows[::2]
            if width in self._gists:
                embeddings, query_ids = self._gists[width]
                for window_rows, embedding_rows in close_pairs(
                    windows, embeddings, self._min_cosine
                ):
                    yield window_rows * (width // 2), query_ids[embedding_rows]

    def _near_snippets(self, terms: np.ndarray) -> Pairs:
        for width, stride, snippet_index in self._snippets:
            windows = _window_sums(
                self._narrow, terms, np.arange(0, len(terms) - width + 1, stride), width
            )
            for window_rows, query_ids in snippet_index.close_pairs(
                windows, _SNIPPET_COSINE
            ):
                yield window_rows * stride, query_ids


class IvfIndex:
    """Inverted file index that groups n labelled unit vectors into about sqrt(n) clusters with spherical k-means.

    Each vector is assigned to every centroid tied for nearest within rounding error, so searching for an identical
    vector always finds it.
    """

    def __init__(self, vectors: np.ndarray, labels: np.ndarray):
        self._centres = np.unique(vectors[:: math.isqrt(len(vectors))].round(3), axis=0)
        for _ in range(_CLUSTERING_PASSES):
            sums = np.zeros_like(self._centres)
            np.add.at(sums, self._nearest(vectors), vectors)
            self._centres = np.unique(normalize_rows(sums), axis=0)
        assignments = [
            np.argwhere(cosines >= cosines.max(axis=1, keepdims=True) - _ROUNDING)
            + (offset, 0)
            for offset, cosines in _iter_dot_products(vectors, self._centres)
        ]
        rows, clusters = np.vstack(assignments).T
        self._clusters = {
            cluster: (vectors[rows[idx]], labels[rows[idx]])
            for cluster, idx in _iter_group_indices(clusters)
        }

    def close_pairs(self, windows: np.ndarray, min_cosine: float) -> Pairs:
        """Yield window indices and vector labels for matches above ``min_cosine`` in each window's nearest cluster."""
        for cluster, rows in _iter_group_indices(self._nearest(windows)):
            if cluster in self._clusters:
                vectors, labels = self._clusters[cluster]
                for window_rows, vector_rows in close_pairs(
                    windows.take(rows, axis=0), vectors, min_cosine
                ):
                    yield rows[window_rows], labels[vector_rows]

    def _nearest(self, vectors: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                products.argmax(axis=1)
                for _, products in _iter_dot_products(vectors, self._centres)
            ]
        )


def close_pairs(
    vectors: np.ndarray, unit_vectors: np.ndarray, min_cosine: float
) -> Pairs:
    """Yield the row indices of all pairs with cosine similarity above ``min_cosine``. Zero vectors never match."""
    thresholds = min_cosine * np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    for offset, products in _iter_dot_products(vectors, unit_vectors):
        if len(
            matches := np.flatnonzero(
                products > thresholds[offset : offset + len(products), None]
            )
        ):
            yield offset + matches // len(unit_vectors), matches % len(unit_vectors)


def _iter_dot_products(
    vectors: np.ndarray, others: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    batch_size = _COSINES_AT_ONCE // len(others) + 16
    transposed = others.T
    return (
        (offset, vectors[offset : offset + batch_size] @ transposed)
        for offset in range(0, len(vectors), batch_size)
    )


def _window_sums(
    term_vectors: np.ndarray, terms: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    sums = np.zeros((len(starts), term_vectors.shape[1]), np.float32)
    block_size = _NUMBERS_IN_CACHE // max(term_vectors.shape[1], 1)
    for offset in range(0, len(starts), block_size):
        block = sums[offset : offset + block_size]
        block_starts = starts[offset : offset + block_size]
        for rows in terms.take(block_starts + np.arange(width)[:, None]):
            block += term_vectors.take(rows, axis=0)
    return sums


def _iter_group_indices(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(groups.astype(np.uint16), kind="stable")
    offsets = counts_to_offsets(np.bincount(groups))
    return (
        (group, order[offsets[group] : offsets[group + 1]])
        for group in np.flatnonzero(np.diff(offsets)).tolist()
    )


def _deduplicate_in_batches(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Deduplicate values in batches of bounded size. Duplicates may remain across batches."""
    pending, size = [], 0
    for values in arrays:
        pending.append(values)
        size += len(values)
        if size >= _PAIRS_AT_ONCE:
            yield np.unique(np.concatenate(pending))
            pending, size = [], 0
    if pending:
        yield np.unique(np.concatenate(pending))
