"""Align two tokenizations within a task. Both split before the space after a word, so alignments are cached by word."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vouchbook.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    counts_to_offsets,
    counts_to_group_ids,
    slices_by_size,
)
from vouchbook.llm.tasks import Columns
from vouchbook.llm.token_spans import Spans, SpanTokenizer

_SPACE = 0x20
_REMEMBERED_BYTES = 48 * 2**20
_UNCACHED_BYTES_PER_BATCH = 2**16
_BYTES_PER_CALL = 512


class TokenizerPair:
    """Tokenizers A and B, with a sorted index of all token ID pairs that can be linked.

    Linked tokens end at the same byte, so one is a suffix of the other. The number of pairs is therefore bounded by the
    vocabulary sizes, regardless of the corpus.
    """

    def __init__(self, a: SpanTokenizer, b: SpanTokenizer):
        self.a, self.b = a, b
        vocab_a = a.token_bytes.to_pylist()
        vocab_b = b.token_bytes.to_pylist()
        if any(_spans_multiple_words(tokenizer.token_bytes) for tokenizer in (a, b)):
            raise ValueError(
                "A tokenizer has tokens that reach over the end of a word into the next space."
            )
        pairs = np.vstack(
            [
                _find_suffix_pairs(vocab_a, vocab_b),
                _find_suffix_pairs(vocab_b, vocab_a)[:, ::-1],
            ]
        )
        self._codes = np.unique(self._code(*pairs.T))

    def __len__(self) -> int:
        return len(self._codes)

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B token IDs of each pair."""
        return np.divmod(self._codes, len(self.b.token_bytes))

    def numbers(self, a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        """Return the index of each pair of linked token IDs."""
        return np.searchsorted(self._codes, self._code(a_ids, b_ids)).astype(np.int32)

    def _code(self, a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        return a_ids.astype(np.int64) * len(self.b.token_bytes) + b_ids


class Aligner:
    """Computes the requested alignment columns for texts, keeping a size-bounded word cache between calls."""

    def __init__(self, pair: TokenizerPair, columns: Sequence[str]):
        self._pair, self._columns = pair, columns
        self._known: pa.RecordBatch | None = None

    def __call__(self, texts: pa.Array) -> Columns:
        """Return each text's A token, B token and group counts, followed by the requested columns."""
        raw, bounds = flatten_bytes(texts)
        is_nonempty = np.diff(bounds) > 0
        data, bounds = np.insert(
            raw, bounds[:-1][is_nonempty], _SPACE
        ), bounds + counts_to_offsets(is_nonempty)
        word_bounds = _find_word_boundaries(data, bounds)
        rows, text_ids = self._rows(
            to_binary_array(data, word_bounds)
        ), counts_to_group_ids(np.diff(np.searchsorted(word_bounds, bounds)))
        cache = self._known

        inexact_text_ids = text_ids[
            ~cache["is_exact"].to_numpy(zero_copy_only=False)[rows]
        ]
        is_valid = ~np.isin(text_ids, inexact_text_ids, kind="table")
        rows, text_ids, word_starts = (
            rows[is_valid],
            text_ids[is_valid],
            word_bounds[:-1][is_valid],
        )
        word_offsets = np.searchsorted(text_ids, np.arange(len(bounds)))

        def assemble_column(name: str) -> np.ndarray | pa.Array:
            values = cache[name].take(rows)
            if name.startswith("n_"):
                return np.diff(counts_to_offsets(values.to_numpy())[word_offsets])
            if name == "groups":
                return pc.binary_join(to_list_array(values, word_offsets), ";")
            offsets = values.offsets.to_numpy()
            items = values.values.to_numpy()
            if name.endswith("_ends"):
                items = items + np.repeat(
                    (word_starts - bounds[text_ids]).astype(np.int32), np.diff(offsets)
                )
            return to_list_array(items, offsets[word_offsets])

        return [
            assemble_column(name) for name in ("n_a", "n_b", "n_groups", *self._columns)
        ]

    def _rows(self, words: pa.Array) -> np.ndarray:
        """Align and cache any new words, then return each word's row index in the cache."""
        if self._known is None or self._known.nbytes > _REMEMBERED_BYTES:
            # Seed the cache with an arbitrary word to establish its schema.
            self._known = self._aligned(pa.array([b" a"], words.type))
        encoded = words.dictionary_encode()
        # Look up cached words in the current batch, which has fewer words and so builds a smaller hash table.
        positions = pc.index_in(self._known["word"], encoded.dictionary)
        rows = np.full(len(encoded.dictionary), -1, np.int32)
        rows[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        )
        if len(uncached := encoded.dictionary.filter(rows < 0)):
            rows[rows < 0] = len(self._known) + np.arange(len(uncached))
            chunks = slices_by_size(
                pc.binary_length(uncached).to_numpy(), _UNCACHED_BYTES_PER_BATCH
            )
            self._known = pa.concat_batches(
                [self._known, *(self._aligned(uncached[chunk]) for chunk in chunks)]
            )
        # Arrow would otherwise retain the memory of every replaced cache table.
        pa.default_memory_pool().release_unused()
        return rows[encoded.indices.to_numpy()]

    def _aligned(self, words: pa.Array) -> pa.RecordBatch:
        """Return one alignment row per word. Words share a tokenizer call only across guaranteed token boundaries."""
        data, bounds = flatten_bytes(words)
        is_chunk_end = np.diff(bounds // _BYTES_PER_CALL).astype(
            bool
        ) | ~_follows_non_whitespace(data, bounds[1:])
        chunks = to_binary_array(
            data, np.unique([0, *bounds[1:][is_chunk_end], len(data)])
        ).cast(pa.large_string())
        a = self._pair.a.spans(chunks)
        b = self._pair.b.spans(chunks)
        shared_ends, last_a, last_b = np.intersect1d(
            a.ends, b.ends, return_indices=True
        )
        group_offsets = np.searchsorted(shared_ends, bounds, "right")

        columns = {
            "word": words,
            "is_exact": _tokens_cover_words(a, bounds) & _tokens_cover_words(b, bounds),
            "n_groups": np.diff(group_offsets).astype(np.int32),
            "links": to_list_array(
                self._pair.numbers(a.ids[last_a], b.ids[last_b]), group_offsets
            ),
        }
        group_strings = []
        for side, spans, last in (("a", a, last_a), ("b", b, last_b)):
            token_offsets = np.searchsorted(spans.starts, bounds)
            word_ids = np.searchsorted(bounds, spans.starts, "right") - 1
            columns[f"n_{side}"] = np.diff(token_offsets).astype(np.int32)
            columns[f"{side}_ids"] = to_list_array(spans.ids, token_offsets)
            columns[f"{side}_ends"] = to_list_array(
                (spans.ends - bounds[word_ids]).astype(np.int32), token_offsets
            )
            group_strings.append(
                pc.binary_join(
                    to_list_array(
                        pa.array(spans.ids).cast(pa.string()), np.append(0, last + 1)
                    ),
                    ",",
                )
            )
        columns["groups"] = pc.binary_join(
            to_list_array(
                pc.binary_join_element_wise(*group_strings, "|"), group_offsets
            ),
            ";",
        )
        return pa.record_batch(columns).select(
            ["word", "is_exact", "n_a", "n_b", "n_groups", *self._columns]
        )


def _tokens_cover_words(spans: Spans, bounds: np.ndarray) -> np.ndarray:
    """Return whether each word is covered exactly by the tokens that start in it."""
    offsets = np.searchsorted(spans.starts, bounds)
    n_bytes, n_inexact = (
        np.diff(counts_to_offsets(values)[offsets])
        for values in (spans.ends - spans.starts, ~spans.is_exact)
    )
    return (
        (n_bytes == np.diff(bounds))
        & (n_inexact == 0)
        & (np.append(spans.starts, -1)[offsets[:-1]] == bounds[:-1])
    )


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces that follow a word, except a space that ends its text."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == _SPACE)
    is_boundary[spaces[_follows_non_whitespace(data, spaces)]] = True
    is_boundary[bounds - 1] = False
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _follows_non_whitespace(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return whether the character before each byte offset in ``places`` is guaranteed not to be whitespace.

    Non-ASCII whitespace falls within U+0080 to U+00BF, U+1680 to U+16BF, U+2000 to U+207F and U+3000 to U+303F. The
    range U+2580 to U+25BF contains the SentencePiece whitespace marker.
    """
    last, second_last, third_last = (
        data.take(places - lag, mode="clip") for lag in (1, 2, 3)
    )
    in_space_range = np.isin(
        third_last.astype(np.uint16) << 8 | second_last,
        [0xE19A, 0xE280, 0xE281, 0xE296, 0xE380],
    )
    return (last > _SPACE) & (second_last != 0xC2) & ~in_space_range


def _spans_multiple_words(token_bytes: pa.Array) -> bool:
    data, bounds = flatten_bytes(token_bytes)
    return _follows_non_whitespace(
        data, np.setdiff1d(np.flatnonzero(data == _SPACE), bounds)
    ).any()


def _find_suffix_pairs(
    tokens: Sequence[bytes], candidates: Sequence[bytes]
) -> np.ndarray:
    """Return all (token ID, candidate ID) pairs where the candidate is a suffix of the token."""
    ids_by_bytes = defaultdict(list)
    for token_id, candidate in enumerate(candidates):
        ids_by_bytes[candidate].append(token_id)
    suffixes = (
        (token_id, token[start:])
        for token_id, token in enumerate(tokens)
        for start in range(len(token))
    )
    return np.array(
        [
            (token_id, suffix_id)
            for token_id, suffix in suffixes
            for suffix_id in ids_by_bytes.get(suffix, ())
        ]
    ).reshape(-1, 2)
