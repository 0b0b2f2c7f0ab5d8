"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vouchbook.llm.ragged import (
    flatten_bytes,
    counts_to_offsets,
    positions_within_groups,
    concat_ranges,
)

_GAP, _LETTER, _MARK = 0, 1, 2


def _build_byte_class_table(punctuation: int) -> bytes:
    characters = (bytes([value]) for value in range(128))
    return bytes(
        _GAP if c.isspace() else _LETTER if c.isalnum() else punctuation
        for c in characters
    ).ljust(256, b"\1")


_BYTE_CLASS_TABLES = {
    punctuation: _build_byte_class_table(punctuation)
    for punctuation in (_GAP, _LETTER, _MARK)
}
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Start and end code points of scripts written without spaces: Thai to Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_BOUNDS = (
    0x0E00,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0x3100,
    0x3400,
    0xA000,
)
# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class Words:
    """Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has the words ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each full word, read in eight-byte blocks."""
        lengths = self.lengths
        hashes = self.read(self.starts, lengths) + lengths.astype(np.uint64) * _STEP
        long_word_ids = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_extra_blocks)
        offsets = 8 * (positions_within_groups(n_extra_blocks) + 1)
        block_hashes = mix64(
            self.read(self.starts[word_ids] + offsets, lengths[word_ids] - offsets)
            + offsets.astype(np.uint64) * _STEP
        )
        np.add.at(hashes, word_ids, block_hashes)
        return mix64(hashes)

    def are_unspaced(self) -> np.ndarray:
        """Return whether each word is in a script written without spaces."""
        return _is_unspaced_script(self.data, self.starts)

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    return _split_words(texts, punctuation=_LETTER)


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words. In scripts without spaces, each character is a word."""
    return _split_words(pc.utf8_lower(texts), punctuation=_GAP)


def split_words_and_punctuation(texts: pa.Array) -> Words:
    """Split texts into alphanumeric runs and punctuation runs, preserving case."""
    return _split_words(texts, punctuation=_MARK)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and per-text offsets. A shorter nonempty text is one shingle."""
    counts = words.counts
    padded = np.zeros(len(words.starts) + (len(counts) + 1) * width, np.uint64)
    text_starts = words.offsets[:-1] + np.arange(len(counts)) * width
    padded[concat_ranges(text_starts, counts)] = words.hashes()
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles *= _STEP
        shingles += padded[offset : offset - width]
    shingle_counts = np.maximum(counts - width + 1, counts > 0)
    return mix64(
        shingles[concat_ranges(text_starts, shingle_counts)]
    ), counts_to_offsets(shingle_counts)


def _split_words(texts: pa.Array, punctuation: int) -> Words:
    raw, bounds = flatten_bytes(texts)
    padded = bytearray(raw.data) + bytes(8)
    data = np.frombuffer(padded, np.uint8)
    byte_classes = np.frombuffer(
        padded.translate(_BYTE_CLASS_TABLES[punctuation]), np.uint8
    )[: len(raw)]
    if punctuation != _LETTER:
        byte_classes[_find_multibyte_punctuation(data)] = punctuation
    is_boundary = np.ones(len(raw) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[bounds] = True
    if punctuation == _GAP:
        multibyte_starts = np.flatnonzero(data >= 0xE0)
        unspaced_starts = multibyte_starts[_is_unspaced_script(data, multibyte_starts)]
        is_boundary[unspaced_starts] = is_boundary[unspaced_starts + 3] = True
    in_word = byte_classes != _GAP
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    return Words(
        data,
        starts,
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
        np.searchsorted(starts, bounds),
    )


def _is_unspaced_script(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    lead, second, third = (
        data[positions + offset].astype(np.int32) for offset in range(3)
    )
    code_points = (lead & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    return (lead >> 4 == 0xE) & (
        np.searchsorted(_UNSPACED_SCRIPT_BOUNDS, code_points, "right") % 2 == 1
    )


def _find_multibyte_punctuation(data: np.ndarray) -> np.ndarray:
    """Return the byte indices of spaces and punctuation: U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F."""
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data | 1) == 0xE3)
    three_byte = three_byte[data[three_byte + 1] == 0x80]
    return np.concatenate(
        [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
    )
