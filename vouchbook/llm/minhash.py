"""Circulant MinHash sketches and exact comparison of shingle sets within a single task."""

from __future__ import annotations

import hashlib
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vouchbook.llm.ragged import to_list_array, counts_to_offsets
from vouchbook.llm.tasks import Columns
from vouchbook.llm.words import mix64, shingle_hashes, split_on_whitespace

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, buckets array<bigint>"

# Odd multipliers from two 32-bit hashes with good mixing. Each pair, with an xorshift in between, forms a permutation.
_SIGMA = (0x85EBCA6B, 0xC2B2AE35)
_PI = (0x7FEB352D, 0x846CA68B)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Each text is a set of ``shingle_words``-word shingles after ASCII lowercasing; a shorter text is a single shingle.
    Texts match if their Jaccard similarity is at least ``min_percent`` percent. With the default bands, the probability
    that a pair shares no bucket is about 2e-6 at the threshold and 5e-9 at 80% similarity.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_rows: int = 5

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array, plus per-text offsets."""
        hashes, offsets = shingle_hashes(
            split_on_whitespace(pc.ascii_lower(texts)), self.shingle_words
        )
        for start, end in itertools.pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        distinct_indices = np.flatnonzero(is_new[:-1])
        return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the ``SKETCH_SCHEMA`` columns: each shingle set's size, 128-bit digest and LSH bucket per band."""
        hashes, offsets = self.shingles(texts)
        sizes = np.diff(offsets)
        fingerprints = [
            hashlib.sha256(hashes[a:b]).digest()[:16]
            for a, b in itertools.pairwise(offsets.tolist())
        ]
        signatures = circulant_signatures(
            hashes, offsets[:-1][sizes > 0], self.bands * self.band_rows
        )
        buckets = np.arange(self.bands, dtype=np.uint64)[:, None] << 32
        for band_row in signatures.reshape(
            self.band_rows, self.bands, signatures.shape[1]
        ):
            buckets = mix64(buckets + band_row)
        return (
            sizes,
            fingerprints,
            to_list_array(
                buckets.T.ravel().view(np.int64),
                counts_to_offsets(self.bands * (sizes > 0)),
            ),
        )

    def links(
        self, labelled_texts: Iterable[tuple[int, bytes]]
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest over labels with matching texts, comparing words rather than hashes."""
        shingle_ids: dict[tuple[bytes, ...], int] = defaultdict(
            itertools.count().__next__
        )
        unvisited = defaultdict(list)
        for label, text in labelled_texts:
            unvisited[label].append(self._bit_set(text, shingle_ids))
        frontier = []
        while unvisited:
            label, bitsets = frontier.pop() if frontier else unvisited.popitem()
            for other_label, other_bitsets in list(unvisited.items()):
                if any(
                    itertools.starmap(
                        self._are_linked, itertools.product(bitsets, other_bitsets)
                    )
                ):
                    frontier.append((other_label, unvisited.pop(other_label)))
                    yield label, other_label

    def _bit_set(
        self, text: bytes, shingle_ids: dict[tuple[bytes, ...], int]
    ) -> tuple[int, int]:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words)))),
            strict=False,
        )
        ids = np.fromiter(map(shingle_ids.__getitem__, shingles), np.int64)
        bits = int.from_bytes(
            np.packbits(np.bincount(ids) > 0, bitorder="little"), "little"
        )
        return bits.bit_count(), bits

    def _are_linked(self, left: tuple[int, int], right: tuple[int, int]) -> bool:
        intersection_size = (left[1] & right[1]).bit_count()
        return 100 * intersection_size >= self.min_percent * (
            left[0] + right[0] - intersection_size
        )


def circulant_signatures(
    hashes: np.ndarray, starts: np.ndarray, signature_length: int
) -> np.ndarray:
    """Compute C-MinHash signatures (Li and Li, 2021) for the sets beginning at ``starts``, one column per set.

    Coordinate k is the minimum of ``pi(sigma(x) - k)`` over the set. Both functions permute the 32-bit integers: sigma
    removes structure from the input, and pi is reused for every coordinate with a circular shift of k.
    """
    permuted = _permute(hashes.astype(np.uint32), _SIGMA)
    signatures = np.empty((signature_length, len(starts)), np.uint32)
    for coordinate in signatures:
        np.minimum.reduceat(_permute(permuted, _PI), starts, out=coordinate)
        permuted -= 1
    return signatures


def _permute(values: np.ndarray, multipliers: tuple[int, int]) -> np.ndarray:
    values = values * multipliers[0]
    values ^= values >> 15
    values *= multipliers[1]
    return values
