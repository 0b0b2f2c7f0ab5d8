"""Exact byte spans of tokens for byte-level BPE and SentencePiece tokenizers.

Both libraries report character offsets, which are too coarse when a token starts inside a multi-byte character, as with
byte-level vocabularies or SentencePiece byte fallback. Those boundaries are refined using the bytes of each token.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vouchbook.llm.ragged import flatten_bytes, counts_to_group_ids, concat_ranges

# A byte-level vocabulary maps these bytes to themselves, and the rest, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Spans:
    """Token ids and byte spans in concatenated texts. ``is_exact`` flags tokens whose bytes match their span."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_exact: np.ndarray


class SpanTokenizer(ABC):
    """Base class for tokenizers loaded from the contents of a model file. Input texts must start with a space."""

    def __init__(self, model: bytes):
        self._model = model
        self.token_bytes = pa.array(self._vocabulary(), pa.large_binary())

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_library"}

    def spans(self, texts: pa.Array) -> Spans:
        """Encode each text independently and return spans as byte offsets into the concatenated texts."""
        data, text_offsets = flatten_bytes(texts)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        encoded = [self._encode(text) for text in texts.to_pylist()]
        ids, start_chars = (
            np.concatenate(column) for column in zip(*encoded, strict=True)
        )
        text_ids = counts_to_group_ids([len(token_ids) for token_ids, _ in encoded])
        coarse_starts = char_offsets[
            np.searchsorted(char_offsets, text_offsets)[text_ids] + start_chars
        ]

        decoded, decoded_offsets = flatten_bytes(self.token_bytes.take(ids))
        lengths = np.diff(decoded_offsets)
        decoded_starts = decoded_offsets[:-1]
        # Locate a token that starts mid-character relative to the last token that starts on a character boundary.
        is_char_aligned = decoded.take(decoded_starts, mode="clip") & 0xC0 != 0x80
        anchor = np.maximum.accumulate(np.arange(len(ids)) * is_char_aligned)
        starts = coarse_starts[anchor] + decoded_starts - decoded_starts[anchor]
        ends = np.minimum(np.append(starts[1:], len(data)), text_offsets[text_ids + 1])

        is_exact = ends - starts == lengths
        mismatches = np.flatnonzero(
            data.take(concat_ranges(starts, lengths), mode="clip") != decoded
        )
        is_exact[np.searchsorted(decoded_offsets, mismatches, "right") - 1] = False
        return Spans(ids, starts, ends, is_exact)

    @abstractmethod
    def _vocabulary(self) -> Sequence[bytes]:
        """Return the bytes of each token, indexed by token id."""

    @abstractmethod
    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of a text and the index of the character in which each token starts."""


class ByteLevelTokenizer(SpanTokenizer):
    """Byte-level BPE tokenizer backed by ``tokenizers``. Special token strings are encoded as plain text."""

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._model)
        tokenizer.encode_special_tokens = True
        # Disable the post-processor, which would trim whitespace from the offsets.
        tokenizer.post_processor = None
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _vocabulary(self) -> Sequence[bytes]:
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        unicode_to_byte = dict(enumerate(non_printable, 0x100))
        tokens = map(self._library.id_to_token, range(self._library.get_vocab_size()))
        return [
            token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._library.encode(text, add_special_tokens=False)
        return _to_int32_array(encoding.ids), _to_int32_array(
            map(itemgetter(0), encoding.offsets)
        )


class SentencePieceTokenizer(SpanTokenizer):
    """SentencePiece tokenizer. The model adds the leading space itself as a dummy prefix."""

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def _vocabulary(self) -> Sequence[bytes]:
        ids = list(range(len(self._library)))
        pieces = zip(
            self._library.id_to_piece(ids), self._library.is_byte(ids), strict=True
        )
        return [
            (
                bytes.fromhex(p[3:-1])
                if is_byte
                else p.replace(_SPACE_MARKER, " ").encode()
            )
            for p, is_byte in pieces
        ]

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        # The offset mapping supersedes the immutable proto and reports the same spans, as character offsets.
        mapping = self._library.encode(text[1:], return_type="offset_mapping")
        ids = _to_int32_array(mapping["ids"])
        starts = _to_int32_array(map(itemgetter(0), mapping["offsets"]))
        # The offsets exclude the added leading space, which belongs to the first piece.
        starts[1:] += 1
        return ids, starts


def _to_int32_array(values: Iterable[int]) -> np.ndarray:
    return np.fromiter(values, np.int32)
