"""Encode batches of text within a task while minimizing calls to the tokenizers library."""

from __future__ import annotations

import json
import re
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vouchbook.llm.ragged import flatten_bytes

_REMEMBERED_WORDS = 1_500_000
_REMEMBERED_LENGTH = 32
# The Latin, Greek and Cyrillic alphabets.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# Normalizers that handle each letter independently, and the Replace normalizer that only collapses whitespace.
_PER_CHAR_NORMALIZERS = {
    "NFC",
    "NFD",
    "NFKC",
    "NFKD",
    "Lowercase",
    "StripAccents",
    "BertNormalizer",
}
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WHITESPACE_PROBE_TEXT = "It's  a\ttest,\n of the\r\nspacing: 12 34 . ΟΔΟΣ Señor?! x"


class TokenEncoder:
    """Encoder that produces the same ids as running the tokenizers library on full texts.

    Two fast paths are enabled when the tokenizer definition and probe inputs allow them. If the tokenizer discards
    whitespace, each distinct word is encoded once. If it also keeps runs of letters together, they are passed directly
    to the model, bypassing the much slower normalizer and pre-tokenizer.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end_id = end_id
        self._tokenize = tokenizer.model.tokenize
        self._format = (
            "H" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "I"
        )
        self.dtype = np.dtype(f"<{self._format}")
        self._known: dict[str, bytes] = {}
        drops_whitespace = self._encode_whole(_WHITESPACE_PROBE_TEXT) == b"".join(
            map(self._encode_whole, _WHITESPACE_PROBE_TEXT.split())
        )
        self._by_word = drops_whitespace and _is_per_char_normalizer(
            json.loads(definition)["normalizer"]
        )

        self._spellings = dict(self._letter_spellings())
        letters = "".join(map(chr, self._spellings))
        self._plain = (
            re.compile(f"([{letters}]+)([{re.escape(string.punctuation)}]*)")
            if letters
            else None
        )
        probes = [
            *_WHITESPACE_PROBE_TEXT.split(),
            *re.findall(".{1,9}", letters),
            *(f"ab{m}{m}" for m in string.punctuation),
        ]
        probes += [
            f"a{added.content}"
            for added in tokenizer.get_added_tokens_decoder().values()
        ]
        if any(self._encode_word(word) != self._encode_whole(word) for word in probes):
            self._plain, self._known = None, {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id appended to each text, and the token count per text."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.flatten().dictionary_encode()
            unique_words = dict_encoded.dictionary.to_numpy(
                zero_copy_only=False
            ).tolist()
            packed = [
                ids or self._encode_word(word)
                for word, ids in zip(unique_words, map(self._known.get, unique_words))
            ]
            data, offsets = flatten_bytes(
                pa.array(packed, pa.large_binary()).take(dict_encoded.indices)
            )
            offsets = offsets[words.offsets.to_numpy()]
        else:
            data, offsets = flatten_bytes(
                pa.array(map(self._encode_whole, texts.to_pylist()), pa.large_binary())
            )
        offsets //= self.dtype.itemsize
        return (
            np.insert(data.view(self.dtype), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )

    def _encode_word(self, word: str) -> bytes:
        if not (match := self._plain and self._plain.fullmatch(word)):
            packed = self._encode_whole(word)
        elif punctuation := match[2]:
            packed = self._known.get(match[1]) or self._encode_word(match[1])
            packed += self._known.get(punctuation) or self._encode_word(punctuation)
        else:
            packed = self._pack(
                [token.id for token in self._tokenize(word.translate(self._spellings))]
            )
        if len(self._known) < _REMEMBERED_WORDS and len(word) <= _REMEMBERED_LENGTH:
            self._known[word] = packed
        return packed

    def _encode_whole(self, text: str) -> bytes:
        return self._pack(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._format}", *ids)

    def _letter_spellings(self) -> Iterator[tuple[int, str]]:
        """Yield (code point, model input) for each letter that normalizes and pre-tokenizes to a single piece."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for letter in _LETTERS if pre_tokenizer is not None else ():
            pieces = pre_tokenizer.pre_tokenize_str(
                letter if normalizer is None else normalizer.normalize_str(letter)
            )
            if len(pieces) == 1:
                yield ord(letter), pieces[0][0]


def _is_per_char_normalizer(step: dict | None) -> bool:
    if step and step["type"] == "Sequence":
        return all(map(_is_per_char_normalizer, step["normalizers"]))
    return (
        not step
        or step["type"] in _PER_CHAR_NORMALIZERS
        or step == _COLLAPSE_WHITESPACE_NORMALIZER
    )
