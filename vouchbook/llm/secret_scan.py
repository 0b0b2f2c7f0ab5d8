"""Detect credentials in text using fixed regex patterns and formats inferred from known credentials."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.llm.automata import END_SYMBOL, Automaton, infer_automaton
from vouchbook.llm.columns import text_or_empty
from vouchbook.llm.ragged import flatten_bytes
from vouchbook.llm.tasks import (
    Columns,
    add_text_features,
    map_batches,
    sum_over_partitions,
    slice_text_batches,
)
from vouchbook.llm.token_shapes import TokenPattern
from vouchbook.operators.skew import lookup_join
from vouchbook.workspace import materialize

# Maps each kind to (regex, minimum credential length). The capture group is the credential itself.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
INFERRED_KIND = "inferred"

_SECRETS_SCHEMA = "secrets array<struct<kind string, start bigint, end bigint, format string, log_odds double>>"
# Small enough for a slice's tokens to stay in the CPU cache across all automaton steps.
_SLICE_BYTES = 2**18

_log = logging.getLogger(__name__)


class _Secret(NamedTuple):
    kind: str
    start: int
    end: int
    format: str | None
    log_odds: float | None


@dataclass(frozen=True)
class SecretFormats:
    """An automaton and a token pattern per credential kind, plus a background automaton for ordinary tokens."""

    automata: dict[str, Automaton]
    shapes: dict[str, TokenPattern]
    ordinary: Automaton

    def log_odds(
        self,
        kinds: Iterable[str],
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return each byte span's log-likelihood ratio against the background model, in nats, one row per kind."""
        lengths = ends - starts
        order = np.argsort(
            lengths.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
        )[::-1]
        spans = (data, starts[order], lengths[order])
        background = self.ordinary.log_likelihoods(*spans)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return np.array(
            [
                (self.automata[kind].log_likelihoods(*spans) - background)[
                    inverse_order
                ]
                for kind in kinds
            ]
        )


def extract_credentials(docs: DataFrame) -> DataFrame:
    """Extract the ``kind`` and ``value`` of each ``PATTERNS`` match in the corpus, for use as labelled credentials."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            matches = list(_iter_pattern_matches(batch["text"]))
            yield [kind for _, kind, _ in matches], [
                match[1] for _, _, match in matches
            ]

    return map_batches(
        docs.select(text_or_empty().alias("text")), extract, "kind string, value string"
    )


def learn_formats(
    credentials: DataFrame,
    docs: DataFrame,
    *,
    examples_per_kind: int = 1000,
    bytes_per_kind: int = 2**18,
) -> SecretFormats:
    """Infer a format per ``kind`` from the ``value`` column, and fit a background model on all documents.

    Each format is fitted on distinct, untruncated values, sampled in hash order up to ``examples_per_kind`` values or
    ``bytes_per_kind`` total bytes. A warning is logged for any kind with no value that fits. Null and empty values are
    ignored, and duplicates count once. Like any intermediate table, the distinct values are written to the shared
    folder, so that folder needs the same access controls as the corpus.
    """
    examples = _sample_examples(credentials, examples_per_kind, bytes_per_kind)
    token_patterns = {
        kind: TokenPattern.of(values) for kind, values in examples.items()
    }
    background = _fit_background_model(
        docs,
        frozenset().union(*(pattern.alphabet for pattern in token_patterns.values())),
    )
    return SecretFormats(
        {kind: infer_automaton(values) for kind, values in examples.items()},
        token_patterns,
        background,
    )


def find_secrets(
    docs: DataFrame, formats: SecretFormats, *, min_log_odds: float = 12.0
) -> DataFrame:
    """Add a ``secrets`` array with each secret's ``kind``, ``start``, ``end``, most likely ``format`` and ``log_odds``.

    Offsets are zero-based, end-exclusive and measured in code points. Secrets are sorted by start, then by kind in
    ``PATTERNS`` order. Every regex match is reported, leftmost first and non-overlapping within its kind. Each format
    also scores every token that matches its token pattern, regardless of length. A token scoring at least
    ``min_log_odds`` against the background model is reported with kind ``inferred``, unless regex matches or
    higher-scoring tokens fully cover it. Ties between formats go to the first by name.

    Texts are scanned in full; null and empty texts have no secrets. Duplicate rows are preserved, other columns pass
    through unless an added column has the same name, and empty input returns no rows. If there are no formats, only
    the regex patterns apply.
    """

    def scan_texts(texts: pa.Array) -> Columns:
        secrets: list[list[_Secret]] = [[] for _ in range(len(texts))]
        for row, secret in _find_pattern_secrets(texts, formats):
            secrets[row].append(secret)
        inferred_by_row = defaultdict(list)
        for row, secret in _find_inferred_secrets(texts, formats, min_log_odds):
            inferred_by_row[row].append(secret)
        for row, inferred in inferred_by_row.items():
            secrets[row] += list(_drop_covered_secrets(inferred, secrets[row]))
        return [
            [
                sorted(row_secrets, key=lambda secret: secret.start)
                for row_secrets in secrets
            ]
        ]

    return add_text_features(docs, scan_texts, _SECRETS_SCHEMA, _SLICE_BYTES)


def _iter_pattern_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    """Yield (row, kind, match), prefiltering with Arrow's linear-time regex so Python only scans matching texts."""
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            yield from (
                (row, kind, match) for match in matches if len(match[1]) >= min_length
            )


def _find_pattern_secrets(
    texts: pa.Array, formats: SecretFormats
) -> Iterator[tuple[int, _Secret]]:
    matches = list(_iter_pattern_matches(texts))
    names = list(formats.automata)
    data, offsets = flatten_bytes(
        pa.array([match[1] for *_, match in matches], pa.string())
    )
    log_odds = formats.log_odds(names, data, offsets[:-1], offsets[1:]).reshape(
        len(names), len(matches)
    )
    for (row, kind, match), scores in zip(matches, log_odds.T, strict=True):
        best_format = (names[scores.argmax()], scores.max()) if names else (None, None)
        yield row, _Secret(kind, *match.span(), *best_format)


def _find_inferred_secrets(
    texts: pa.Array, formats: SecretFormats, min_log_odds: float
) -> Iterator[tuple[int, _Secret]]:
    data, offsets = flatten_bytes(texts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    for pattern in set(formats.shapes.values()):
        names = [
            name
            for name, format_pattern in formats.shapes.items()
            if format_pattern == pattern
        ]
        starts, ends = pattern.tokens(data, offsets)
        log_odds = formats.log_odds(names, data, starts, ends)
        for name, token in np.argwhere(log_odds >= min_log_odds):
            row = np.searchsorted(offsets, starts[token], "right") - 1
            byte_offsets = np.array([offsets[row], starts[token], ends[token]])
            row_start, start, end = byte_offsets - np.searchsorted(
                continuation_offsets, byte_offsets
            )
            yield row, _Secret(
                INFERRED_KIND,
                start - row_start,
                end - row_start,
                names[name],
                log_odds[name, token],
            )


def _drop_covered_secrets(
    inferred: list[_Secret], known: list[_Secret]
) -> Iterator[_Secret]:
    covered = np.zeros(max(secret.end for secret in inferred), bool)
    for secret in known:
        covered[secret.start : secret.end] = True
    for secret in sorted(
        inferred, key=lambda secret: (-secret.log_odds, secret.format)
    ):
        if not covered[secret.start : secret.end].all():
            covered[secret.start : secret.end] = True
            yield secret


def _sample_examples(
    credentials: DataFrame, max_examples: int, max_bytes: int
) -> dict[str, list[str]]:
    """Sample values by a per-kind hash threshold that oversamples about 2x, so no task holds all values of a kind."""
    size = F.octet_length("value")
    normalized_hash = (F.xxhash64("value") / 2.0**64 + 0.5).alias("ticket")
    valid_credentials = credentials.where(F.col("kind").isNotNull() & (size > 0))
    values = materialize(
        valid_credentials.select(
            "kind", F.when(size <= max_bytes, F.col("value")).alias("value")
        ).distinct()
    )
    fraction = 2 * F.least(
        F.try_divide(F.lit(max_examples), F.count("value")), max_bytes / F.sum(size)
    )
    thresholds = values.groupBy("kind").agg(
        F.greatest(fraction, F.min(F.when(size > 0, normalized_hash))).alias("bar")
    )
    samples_by_kind = defaultdict(list)
    sampled = lookup_join(values, thresholds, "kind", "inner").where(
        size.isNull() | (normalized_hash <= F.col("bar"))
    )
    for kind, _, value in sorted(
        sampled.select("kind", normalized_hash, "value").collect(),
        key=lambda row: row[:2],
    ):
        samples_by_kind[kind] += [value] if value else []
    examples = {}
    for kind, samples in samples_by_kind.items():
        cumulative_bytes = accumulate(
            len(value.encode()) for value in samples[:max_examples]
        )
        if n_examples := sum(total <= max_bytes for total in cumulative_bytes):
            examples[kind] = samples[:n_examples]
        else:
            _log.warning(
                "No format is learnt for %r: each of its values has over %d bytes.",
                kind,
                max_bytes,
            )
    return examples


def _fit_background_model(docs: DataFrame, alphabet: frozenset[int]) -> Automaton:
    """Fit a byte bigram model as an automaton whose state is the previous byte. Bytes outside ``alphabet`` map to 0."""
    symbols = np.array(
        [byte * (byte in alphabet) for byte in range(END_SYMBOL)], np.uint16
    )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_text_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            codes = np.insert(symbols.take(data), offsets, 0)
            yield np.bincount(
                codes[:-1] * END_SYMBOL + codes[1:], minlength=END_SYMBOL**2
            ).reshape(END_SYMBOL, END_SYMBOL)

    counts = sum_over_partitions(
        docs.select(text_or_empty().alias("text")),
        count_bigrams,
        (END_SYMBOL, END_SYMBOL),
    )
    # Leave-one-out: a scored token is part of the corpus, so its own bigrams must not raise its background likelihood.
    counts = np.maximum(counts - 1, 0) + 0.1
    counts[0, 0] = 0.1
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return Automaton(
        np.tile(np.arange(END_SYMBOL + 1) % END_SYMBOL, (END_SYMBOL, 1)),
        np.hstack([log_probs, log_probs[:, :1]]),
    )
