"""SentencePiece encoding as a best-path search over a lattice in the max-plus semiring.

Each edge is a piece that matches the text at some position. Its weight is the piece's score, or negative infinity if
the model would encode the concatenation of the previous piece and this one as anything other than that pair. This
constraint makes the search valid for BPE models: a piece sequence is the BPE encoding if and only if every adjacent
pair encodes to itself (Berglund and van der Merwe, 2023), so exactly one path has a finite weight.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from vouchbook.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    slices_by_size,
)

# Appended to a model file, this overrides its normaliser: no character map, no dummy prefix, no whitespace collapsing.
_WITHOUT_NORMALISATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])
_NO_CHARACTER = 0x110000
_NO_PIECE = -1
_TABLE_BITS = 20
_GOLDEN_RATIO = 0x9E3779B1
_CHARACTERS_PER_BATCH = 2**17


class PieceLattice:
    """Best-path encoding, transfer matrices and decoding for a SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        self._normaliser = SentencePieceProcessor(model_proto=model)
        self._bare = processor = SentencePieceProcessor(
            model_proto=model + _WITHOUT_NORMALISATION
        )
        self._unknown = processor.unk_id()
        ids = list(range(processor.get_piece_size()))
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if self._unknown in self._byte_ids:
            raise ValueError(
                "Only models with byte fallback can encode every text without loss."
            )
        predicates = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        is_special = np.any([predicate(ids) for predicate in predicates], axis=0)
        self._pieces = [
            "" if is_special[i] else piece
            for i, piece in enumerate(processor.id_to_piece(ids))
        ]
        self._scores = np.array(processor.get_score(ids))
        self._lengths = np.array([max(len(piece), 1) for piece in self._pieces])
        self.longest_piece = int(self._lengths.max())
        self._trie_moves, self._trie_pieces = _build_trie(self._pieces)
        self._joinable = np.zeros(2**_TABLE_BITS, bool)
        self._joinable[_hash_piece_bigrams(self._pieces)] = True
        surfaces = np.array(
            [piece.replace("▁", " ").encode() for piece in self._pieces], object
        )
        surfaces[self._unknown] = processor.decode([self._unknown]).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def normalise(self, texts: pa.Array) -> list[str]:
        """Apply the model's normalisation, which replaces spaces with its whitespace marker."""
        return [self._normaliser.normalize(text) for text in texts.to_pylist()]

    def best_paths(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode normalised texts, returning the flattened piece ids and each text's offsets into them.

        Every path has a boundary between two characters that no piece spans, so the lattice splits into short,
        independent segments. These are deduplicated before encoding.
        """
        codes, text_offsets = _to_code_points("".join(texts)), counts_to_offsets(
            list(map(len, texts))
        )
        is_cut = self._forced_cuts(codes)
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        segments = to_binary_array(codes, cuts).dictionary_encode()
        data, offsets = flatten_bytes(segments.dictionary)
        codes, starts, sizes = (
            data.view(np.uint32),
            offsets[:-1] // 4,
            np.diff(offsets) // 4,
        )
        paths = [
            self._solve(codes, starts[batch], sizes[batch])
            for batch in slices_by_size(sizes, _CHARACTERS_PER_BATCH)
        ]
        ids, offsets = flatten_bytes(
            pa.chunked_array(paths, pa.large_binary())
            .combine_chunks()
            .take(segments.indices)
        )
        return ids.view(np.int32), offsets[np.searchsorted(cuts, text_offsets)] // 4

    def transfer(
        self, text: str, begin: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the transfer matrix from ``begin`` to ``end``, and how far each exit state extends past ``end``.

        The matrix holds the best path weight from each entry state to each exit state. A boundary's states are the
        pieces that could cover the preceding character. The text must extend ``longest_piece`` characters beyond both
        boundaries, unless the document ends there. All paths agree between the first and last forced cut, so that span
        is skipped: it would add the same constant to every element.
        """
        codes = _to_code_points(text)
        entries = self._states(codes, begin)
        exits = self._states(codes, end)
        cuts = begin + np.flatnonzero(self._forced_cuts(codes)[begin:end])
        if len(cuts):
            head = self._between(codes, entries, self._cut_state(cuts[0]))
            matrix = max_plus(
                head, self._between(codes, self._cut_state(cuts[-1]), exits)
            )
        else:
            matrix = self._between(codes, entries, exits)
        return matrix, exits[1] - end

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence. Out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 as U+FFFD."""
        valid_ids = np.where((ids >= 0) & (ids < len(self._pieces)), ids, self._unknown)
        data, bounds = flatten_bytes(self._surfaces.take(valid_ids))
        prefix = " " if self._normaliser.normalize("a") == "▁a" else ""
        return [
            raw.decode(errors="replace").removeprefix(prefix)
            for raw in to_binary_array(data, bounds[offsets]).tolist()
        ]

    def _forced_cuts(self, codes: np.ndarray) -> np.ndarray:
        is_cut = np.ones(len(codes) + 1, bool)
        is_cut[1:-1] = ~self._joinable.take(_hash_bigrams(codes[:-1], codes[1:]))
        return is_cut

    def _cut_state(self, position: int) -> np.ndarray:
        return np.array([[position], [position], [self._unknown]])

    def _states(self, codes: np.ndarray, boundary: int) -> np.ndarray:
        """Return the states at a boundary as three rows: piece start, piece end and piece id."""
        if boundary in (0, len(codes)):
            return self._cut_state(boundary)
        window_start = boundary - self.longest_piece
        edges = self._edges(
            np.append(
                codes[window_start : boundary + self.longest_piece], _NO_CHARACTER
            )
        )
        start, depth = np.nonzero(edges != _NO_PIECE)
        states = np.array(
            [
                window_start + start,
                window_start + start + depth + 1,
                edges[start, depth],
            ]
        )
        return states[:, (states[0] < boundary) & (states[1] >= boundary)]

    def _between(
        self, codes: np.ndarray, entries: np.ndarray, exits: np.ndarray
    ) -> np.ndarray:
        rows, sizes = [], exits[0].max() - entries[1]
        for batch in slices_by_size(sizes, 8 * _CHARACTERS_PER_BATCH):
            _, offsets, best_weights, last_ids = self._forward(
                codes, entries[1, batch], sizes[batch], entries[2, batch]
            )
            exit_starts = ((offsets - entries[1, batch])[:, None] + exits[0]).ravel()
            rows.append(
                best_weights[exit_starts]
                + self._weights(last_ids[exit_starts], np.tile(exits[2], len(offsets)))
            )
        return np.concatenate(rows).reshape(entries.shape[1], -1)

    def _solve(
        self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> pa.Array:
        """Encode segments with a Viterbi forward pass and backtracking, using byte fallback for unknown characters."""
        packed, offsets, _, last_ids = self._forward(
            codes, starts, sizes, self._unknown
        )
        on_path = np.zeros(len(packed), bool)
        positions = offsets + sizes
        stops = offsets
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[last_ids[positions]]
            positions, stops = positions[positions > stops], stops[positions > stops]
        ends = np.flatnonzero(on_path)
        is_unknown = last_ids[ends] == self._unknown
        id_counts = np.ones(len(ends), np.int64)
        unknown_codes = packed[ends[is_unknown] - 1]
        id_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_codes, side="right"
        )
        ids = np.repeat(last_ids[ends], id_counts)
        ids[ids == self._unknown] = self._byte_ids[
            list(unknown_codes.tobytes().decode("utf-32-le").encode())
        ]
        return to_binary_array(
            ids,
            counts_to_offsets(id_counts)[
                np.searchsorted(ends, np.append(offsets, len(packed)))
            ],
        )

    def _forward(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        prev_ids: np.ndarray | int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Run a vectorised Viterbi forward pass over many segments, each preceded by its piece in ``prev_ids``.

        Returns the segments packed into one array with a sentinel after each, their start offsets in that array, and,
        for each position, the best path weight and the id of the last piece on that path.
        """
        offsets = counts_to_offsets(sizes + 1)[:-1]
        packed = np.full((sizes + 1).sum(), _NO_CHARACTER, np.uint32)
        packed[concat_ranges(offsets, sizes)] = codes[concat_ranges(starts, sizes)]
        edges = self._edges(packed)
        best_weights = np.full(len(packed), -np.inf)
        last_ids = np.full(len(packed), self._unknown, np.int32)
        best_weights[offsets], last_ids[offsets] = 0, prev_ids
        positions = offsets
        while len(positions := positions[packed[positions] != _NO_CHARACTER]):
            out_edges = edges.take(positions, axis=0).ravel()
            matches = np.flatnonzero(out_edges != _NO_PIECE)
            start = positions[matches // self.longest_piece]
            piece = out_edges[matches]
            end = start + self._lengths.take(piece)
            weight = best_weights[start] + self._weights(last_ids[start], piece)
            improved = np.flatnonzero(weight > best_weights[end])
            best_weights[end[improved]], last_ids[end[improved]] = (
                weight[improved],
                piece[improved],
            )
            positions = positions + 1
        return packed, offsets, best_weights, last_ids

    def _edges(self, codes: np.ndarray) -> np.ndarray:
        """Find the matching piece id for each start position and length, using a vectorised trie traversal."""
        edges = np.full((len(codes), self.longest_piece), _NO_PIECE, np.int32)
        start = np.arange(len(codes))
        state = np.full(len(codes), -1)
        for depth in range(self.longest_piece):
            state = self._trie_moves.get_indexer(
                _transition_key(state, codes[start + depth])
            )
            active = np.flatnonzero(state >= 0)
            if not len(active):
                break
            start, state = start[active], state[active]
            edges[start, depth] = self._trie_pieces[state]
        edges[edges[:, 0] == _NO_PIECE, 0] = self._unknown
        return edges

    def _weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the edge weight of each piece pair. Pair validity is cached until a hash collision evicts it."""
        pair_keys = prev_ids.astype(np.int64) * len(self._pieces) + piece_ids
        slots = _hash_bigrams(prev_ids, piece_ids)
        cached = self._verdicts.take(slots)
        if len(misses := np.flatnonzero(cached >> 1 != pair_keys)):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            pairs = [
                [p for p in divmod(key, len(self._pieces)) if p != self._unknown]
                for key in unique_keys.tolist()
            ]
            encodings = self._bare.encode(
                ["".join(self._pieces[p] for p in pair) for pair in pairs],
                num_threads=1,
            )
            is_valid = np.array(
                [
                    encoding == pair
                    for encoding, pair in zip(encodings, pairs, strict=True)
                ]
            )
            cached[misses] = self._verdicts[slots[misses]] = (
                2 * pair_keys[misses] + is_valid[inverse]
            )
        return np.where(cached & 1, self._scores.take(piece_ids), -np.inf)

    @cached_property
    def _verdicts(self) -> np.ndarray:
        return np.full(2**_TABLE_BITS, -1)


def max_plus(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the max-plus product of two transfer matrices: the best path weights through both. It is associative."""
    return (first[:, :, None] + second[None, :, :]).max(axis=1)


def boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at every chunk boundary, including the start and end of the document.

    Multiplies adjacent pairs of matrices, recurses on the products, then recovers the state within each pair.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(itertools.batched(matrices, 2))
    outer_states = boundary_states([reduce(max_plus, pair) for pair in pairs])
    states = [0]
    for pair, (entry_state, exit_state) in zip(
        pairs, itertools.pairwise(outer_states), strict=True
    ):
        if len(pair) == 2:
            states.append(int(np.argmax(pair[0][entry_state] + pair[1][:, exit_state])))
        states.append(exit_state)
    return states


def _build_trie(pieces: Sequence[str]) -> tuple[pd.Index, np.ndarray]:
    """Build a trie with one state per piece prefix. The root is state -1.

    Returns each state's incoming transition key and the id of the piece that ends there, if any.
    """
    prefixes = sorted(
        {piece[:length] for piece in pieces for length in range(1, len(piece) + 1)}
    )
    states, ids = (
        {text: index for index, text in enumerate(texts)}
        for texts in (prefixes, pieces)
    )
    transitions = [
        _transition_key(states.get(prefix[:-1], -1), ord(prefix[-1]))
        for prefix in prefixes
    ]
    return pd.Index(transitions), np.array(
        [ids.get(prefix, _NO_PIECE) for prefix in prefixes], np.int32
    )


def _transition_key(
    state: np.ndarray | int, code: np.ndarray | int
) -> np.ndarray | int:
    return state * (_NO_CHARACTER + 1) + code


def _hash_piece_bigrams(pieces: Sequence[str]) -> np.ndarray:
    codes = _to_code_points(
        "".join({a + b for piece in pieces for a, b in itertools.pairwise(piece)})
    )
    return _hash_bigrams(codes[::2], codes[1::2])


def _hash_bigrams(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    first, second = (values.astype(np.uint32, copy=False) for values in (first, second))
    return (first * _GOLDEN_RATIO + second) * _GOLDEN_RATIO >> (32 - _TABLE_BITS)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
