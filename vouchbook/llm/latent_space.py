"""Latent semantic analysis of short passages, using a randomised SVD with a distributed Gram matrix product."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vouchbook.llm.columns import text_or_empty
from vouchbook.llm.ragged import (
    counts_to_offsets,
    counts_to_group_ids,
    positions_within_groups,
    sum_rows,
)
from vouchbook.llm.tasks import sum_over_partitions, slice_text_batches
from vouchbook.llm.words import Words, split_normalized_words

PASSAGE_WORDS = 32

# Number of hash buckets for words. This bounds the size of everything that is collected or broadcast.
_NUM_TERMS = 2**14
_OVERSAMPLING = 8
_SLICE_BYTES = 2 * 2**20
_EPSILON = 1e-6


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model. Stores each term's squared IDF over passages, its row of the right singular vectors scaled
    by that weight, and its surprisal (negative log relative frequency).
    """

    idf: np.ndarray
    term_vectors: np.ndarray
    surprise: np.ndarray

    def embed(self, word_hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the projected TF-IDF vectors of consecutive passages with the given word ``counts``."""
        return sum_rows(self.term_vectors, hashes_to_term_ids(word_hashes), counts)

    def surprise_of(self, words: Words) -> np.ndarray:
        """Return each text's surprisal in nats. Rare words share hash buckets, so each gets at least 1 per character."""
        char_offsets = counts_to_offsets(words.data & 0xC0 != 0x80)
        surprisals = np.maximum(
            self.surprise[hashes_to_term_ids(words.hashes())],
            char_offsets[words.ends] - char_offsets[words.starts],
        )
        return np.bincount(
            counts_to_group_ids(words.counts), surprisals, len(words.counts)
        )


def fit_latent_space(
    tables: Sequence[DataFrame], *, rank: int = 128, seed: int = 0
) -> LatentSpace:
    """Fit a truncated SVD to the L2-normalised TF-IDF vectors of all passages in the tables' ``text`` columns.

    Tables are weighted equally regardless of size, so a small benchmark is still represented next to a large corpus.
    The first pass counts terms. The second multiplies the passages' Gram matrix by a sparse random sign matrix with one
    entry per row. The singular vectors are recovered from that product alone (Nystrom method; Tropp et al., 2017).
    """
    texts = [table.select(text_or_empty().alias("text")) for table in tables]
    counts = [
        sum_over_partitions(table, _count_terms, (2, _NUM_TERMS + 1)) for table in texts
    ]
    (*passage_freqs, n_passages), (*term_freqs, n_words) = sum(counts)
    # Square the IDF; otherwise stop words make all passages in a language look similar in so few dimensions.
    idf = (
        np.log((n_passages + 2) / np.add(passage_freqs, 1)).astype(np.float32)[:, None]
        ** 2
    )
    rng = np.random.default_rng(seed)
    projection = np.zeros((_NUM_TERMS, rank + _OVERSAMPLING), np.float32)
    projection[
        np.arange(_NUM_TERMS), rng.permutation(_NUM_TERMS) % projection.shape[1]
    ] = rng.choice([-1, 1], _NUM_TERMS)
    sketch = idf * sum(
        _gram_product(t, idf * projection) / max(n[0, -1], 1)
        for t, n in zip(texts, counts, strict=True)
    )

    eigenvalues, eigenvectors = np.linalg.eigh(projection.T @ sketch)
    is_significant = eigenvalues > _EPSILON * eigenvalues[-1]
    components = np.linalg.svd(
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
        full_matrices=False,
    ).U[:, :rank]
    surprisals = np.log((n_words + _NUM_TERMS) / np.add(term_freqs, 1))
    return LatentSpace(
        idf.ravel(), np.ascontiguousarray(idf * components, np.float32), surprisals
    )


def hashes_to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its term id (hash bucket)."""
    return word_hashes.astype(np.uint16) & (_NUM_TERMS - 1)


def split_into_passages(
    counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split per-text word ``counts`` into passages of up to ``width`` words; return their sizes and text indices."""
    passage_counts = -(-counts // width)
    text_ids = counts_to_group_ids(passage_counts)
    return (
        np.minimum(
            counts[text_ids] - width * positions_within_groups(passage_counts), width
        ),
        text_ids,
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    return (
        vectors
        / np.sqrt(np.maximum(np.vecdot(vectors, vectors), np.finfo(np.float32).tiny))[
            :, None
        ]
    )


def _iter_postings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each slice's forward index (term ids, passage sizes) and inverted index (passage ids, term counts)."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words = split_normalized_words(batch["text"])
        terms, (sizes, _) = hashes_to_term_ids(words.hashes()), split_into_passages(
            words.counts, PASSAGE_WORDS
        )
        yield terms, sizes, counts_to_group_ids(sizes)[
            np.argsort(terms, kind="stable")
        ], np.bincount(terms, minlength=_NUM_TERMS)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield two-row arrays: passage frequencies followed by the passage count, and term frequencies by the word count."""
    for _, sizes, postings, term_freqs in _iter_postings(batches):
        terms = counts_to_group_ids(term_freqs)
        is_duplicate = (postings[1:] == postings[:-1]) & (terms[1:] == terms[:-1])
        passage_freqs = term_freqs - np.bincount(
            terms[1:][is_duplicate], minlength=_NUM_TERMS
        )
        yield np.vstack(
            [np.append(passage_freqs, len(sizes)), np.append(term_freqs, len(terms))]
        )


def _gram_product(texts: DataFrame, projection: np.ndarray) -> np.ndarray:
    width = projection.shape[1]
    columns = np.abs(projection).argmax(axis=1)
    values = projection.sum(axis=1)

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for terms, sizes, postings, term_freqs in _iter_postings(batches):
            passage_ids = counts_to_group_ids(sizes)
            signed_weights = values.take(terms)
            cells = np.bincount(
                passage_ids * width + columns.take(terms),
                signed_weights,
                len(sizes) * width,
            )
            projected = cells.astype(np.float32).reshape(-1, width)
            # Projection preserves the squared norm unless terms cancel, so floor it at the sum of squared weights.
            projected /= np.maximum(
                np.vecdot(projected, projected),
                np.bincount(passage_ids, signed_weights**2),
            )[:, None]
            yield sum_rows(projected, postings, term_freqs)

    return sum_over_partitions(
        texts, compute_partial_products, projection.shape, np.float32
    ).astype(np.float64)
