"""Token boundary detection for a credential format, inferred from example values."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_ALPHANUMERIC = frozenset(byte for byte in range(128) if chr(byte).isalnum())
_NON_ASCII_BYTES = frozenset(range(128, 256))
_PREFIX_BODY_SUFFIX_PATTERN = re.compile(
    rb"([^0-9A-Za-z\x80-\xff]*)(.*[0-9A-Za-z\x80-\xff]|)(.*)", re.DOTALL
)


@dataclass(frozen=True)
class TokenPattern:
    """Matches runs of ``letters`` joined by ``inner`` punctuation, plus adjacent ``opening`` and ``closing`` bytes.

    Punctuation is matched only in the positions where it occurs in the examples. A dotted key is therefore one token
    that excludes a trailing period, and allowing ``=`` as padding does not merge a value with the name before it.
    """

    letters: frozenset[int]
    opening: frozenset[int]
    inner: frozenset[int]
    closing: frozenset[int]

    @classmethod
    def of(cls, examples: Iterable[str]) -> TokenPattern:
        parts = zip(
            *(
                _PREFIX_BODY_SUFFIX_PATTERN.fullmatch(example.encode()).groups()
                for example in examples
            ),
            strict=True,
        )
        prefix, body, suffix = (frozenset(b"".join(part)) for part in parts)
        letters = (
            _ALPHANUMERIC | _NON_ASCII_BYTES
            if body & _NON_ASCII_BYTES
            else _ALPHANUMERIC
        )
        return cls(letters, prefix, body - letters, suffix)

    @property
    def alphabet(self) -> frozenset[int]:
        return self.letters | self.opening | self.inner | self.closing

    def tokens(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of every token, of any length, in concatenated texts delimited by ``offsets``."""
        is_letter, is_opening, is_inner, is_closing = self._members
        in_token = np.frombuffer(
            data.tobytes().translate((is_letter | is_inner).tobytes()), bool
        )
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(in_token[1:], in_token[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_token)
        ends = np.flatnonzero(is_boundary[1:] & in_token) + 1
        if self.inner:
            starts, ends = _skip_punctuation(
                is_inner, data, starts, +1, ends
            ), _skip_punctuation(is_inner, data, ends, -1, starts)
            starts, ends = starts[starts < ends], ends[starts < ends]
        if self.opening:
            starts = _skip_punctuation(
                is_opening,
                data,
                starts,
                -1,
                offsets[np.searchsorted(offsets, starts, "right") - 1],
            )
        if self.closing:
            ends = _skip_punctuation(
                is_closing, data, ends, +1, offsets[np.searchsorted(offsets, ends)]
            )
        return starts, ends

    @cached_property
    def _members(self) -> list[np.ndarray]:
        return [
            np.isin(np.arange(256), list(byte_set))
            for byte_set in (self.letters, self.opening, self.inner, self.closing)
        ]


def _skip_punctuation(
    is_punct: np.ndarray,
    data: np.ndarray,
    positions: np.ndarray,
    direction: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Advance each position past adjacent punctuation in the given direction, stopping at its limit."""
    peek_offset = min(direction, 0)
    active = np.flatnonzero(
        is_punct.take(data.take(positions + peek_offset, mode="clip"))
        & (positions != limits)
    )
    punct_positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(is_punct.tobytes()), bool)
    )
    # Consecutive punctuation bytes follow the same number of non-punctuation bytes, so that count identifies the run.
    run_ids = punct_positions - np.arange(len(punct_positions))
    active_run_ids = run_ids[
        np.searchsorted(punct_positions, positions[active] + peek_offset)
    ]
    run_boundaries = active_run_ids + np.searchsorted(
        run_ids, active_run_ids, "left" if peek_offset else "right"
    )
    new_positions = positions.copy()
    new_positions[active] = (np.maximum if peek_offset else np.minimum)(
        run_boundaries, limits[active]
    )
    return new_positions
