"""Quality scoring from document statistics: kernel ridge regression on random Fourier features, then calibration."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.llm.columns import with_fields
from vouchbook.llm.labels import get_valid_labels
from vouchbook.llm.ragged import flatten_bytes, counts_to_group_ids
from vouchbook.llm.tasks import (
    Columns,
    add_text_features,
    arrow_struct,
    map_batches,
    sum_over_partitions,
)
from vouchbook.llm.words import Words, shingle_hashes, split_on_whitespace
from vouchbook.workspace import materialize

_CHARACTER_GROUPS = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&<>@^~=+_\\{}[]",
    "bars": "|",
    "line_breaks": "\n",
}
_GROUP_OF_BYTE = np.array(
    [
        sum(
            k
            for k, group in enumerate(_CHARACTER_GROUPS.values(), 1)
            if chr(byte) in group
        )
        for byte in range(256)
    ],
    np.uint8,
)
STATISTICS = (
    *_CHARACTER_GROUPS,
    "short_words",
    "echoed_words",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    "brevity",
    "log_words",
    "log_word_length",
)

_ROWS_PER_BATCH = 2048
# Ridge scores are binned at this width before calibration, to bound the number of rows collected to the driver.
_SCORE_BIN_WIDTH = 0.001
# Prevents a feature with near-zero variance in the labelled documents from dominating the distances.
_MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose dot products approximate ``exp(-|(x - y) / scales|^2 / 2)`` (Rahimi and Recht, 2007)."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, n_features: int, seed: int) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(scales), n_features)) / scales[:, None],
            rng.uniform(0, 2 * np.pi, n_features),
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_probabilities: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights,
            self.curve_scores,
            self.curve_probabilities,
        )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, the ``STATISTICS`` values computed over each full text. Null text is treated as empty."""

    def compute_batch(texts: pa.Array) -> Columns:
        return [
            pa.FixedSizeListArray.from_arrays(
                compute_text_statistics(texts).ravel(), len(STATISTICS)
            )
        ]

    return add_text_features(docs, compute_batch, "statistics array<double>")


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 512,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit on all rows from ``with_statistics`` whose ``doc_id`` has a ``label`` (1 is good), without sampling.

    ``bandwidth`` is the Gaussian kernel's width in standard deviations of the statistics. The normal equations are
    accumulated per partition, so the driver only solves one ``n_features`` by ``n_features`` system. The calibration
    curve is fitted to closed-form leave-one-out scores, so overfitting does not bias it.

    Null and conflicting labels are ignored, and duplicate rows count once per occurrence. If there is only one class,
    every document gets that label as its score. If there are no labels, every document scores 0.5.
    """
    examples = materialize(
        doc_stats.select("doc_id", "statistics").join(
            get_valid_labels(labels), "doc_id"
        )
    )
    stddevs = [F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS))]
    prior, *stddevs = examples.agg(
        F.avg("label"), *(F.greatest(s, F.lit(_MIN_FEATURE_SCALE)) for s in stddevs)
    ).first()
    feature_map = FourierFeatures.draw(bandwidth * np.array(stddevs), n_features, seed)
    if prior is None:
        return QualityModel(
            feature_map, np.zeros(n_features), np.zeros(1), np.array([0.5])
        )

    def featurise(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH)
                yield feature_map(_to_feature_matrix(rows["statistics"])), rows[
                    "label"
                ].to_numpy()

    def build_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        return (
            features.T @ np.column_stack([features, label - prior])
            for features, label in featurise(batches)
        )

    equations = sum_over_partitions(
        examples, build_normal_equations, (n_features, n_features + 1)
    )
    # Avoid LU decomposition: OpenBLAS can deadlock on it after the process forks, which happens when Spark starts.
    inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(n_features), hermitian=True
    )
    weights = inverse @ equations[:, -1]

    def score_leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for features, label in featurise(batches):
            leverage = np.einsum("ij,ij->i", features @ inverse, features)
            yield (features @ weights - leverage * (label - prior)) / (
                1 - leverage
            ), label

    score_bins = (
        map_batches(examples, score_leave_one_out, "score double, label int")
        .groupBy(
            F.width_bucket(
                "score", F.lit(-2), F.lit(2), F.lit(round(4 / _SCORE_BIN_WIDTH))
            ).alias("step")
        )
        .agg(F.count("*"), F.sum("score"), F.sum("label"))
    )
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic_curve(np.array(sorted(score_bins.collect()))[:, 1:]),
    )


def score_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality, to each row from ``with_statistics``.

    The score depends only on the text, so duplicates score the same. Null, empty and very long texts are scored like
    any other. Duplicate rows are preserved, and other columns pass through unless the output column has the same name.
    Empty input returns no rows.
    """

    def score_batch(statistics: pa.Array) -> Iterator[Columns]:
        for start in range(0, len(statistics), _ROWS_PER_BATCH):
            yield [
                model.probabilities(
                    _to_feature_matrix(statistics.slice(start, _ROWS_PER_BATCH))
                )
            ]

    return with_fields(
        doc_stats,
        arrow_struct(
            doc_stats.sparkSession, F.col("statistics"), score_batch, "score double"
        ),
    )


def fit_isotonic_curve(score_bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on (count, score sum, label sum) rows. Return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for totals in score_bins:
        while pools and pools[-1][2] * totals[0] >= totals[2] * pools[-1][0]:
            totals = totals + pools.pop()
        pools.append(totals)
    counts, score_sums, label_sums = np.transpose(pools)
    return score_sums / counts, label_sums / counts


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Fractions are square-root transformed to spread out small values."""
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    n_groups = len(_CHARACTER_GROUPS) + 1
    matches = np.flatnonzero(_GROUP_OF_BYTE[data])
    match_text_ids = counts_to_group_ids(np.diff(np.searchsorted(matches, offsets)))
    char_counts = np.bincount(
        match_text_ids * n_groups + _GROUP_OF_BYTE[data[matches]],
        minlength=len(texts) * n_groups,
    )
    words = split_on_whitespace(texts)
    hashes = words.hashes()
    word_text_ids = counts_to_group_ids(words.counts)
    n_words = np.maximum(words.counts, 1)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        word_text_ids[1:] == word_text_ids[:-1]
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_text_ids, values, len(texts)) / n_words

    fractions = [
        *(char_counts.reshape(-1, n_groups).T[1:] / np.maximum(sizes, 1)),
        average_over_words(words.lengths <= 3),
        average_over_words(repeats_previous),
        _duplicate_fraction(hashes, words.offsets),
        _duplicate_fraction(*shingle_hashes(words, 3)),
        _duplicate_fraction(*_hash_lines(texts)),
        1 / n_words,
    ]
    return np.column_stack(
        [
            *np.sqrt(fractions),
            np.log1p(words.counts),
            np.log1p(average_over_words(words.lengths)),
        ]
    )


def _hash_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    data, bounds = flatten_bytes(lines.flatten())
    non_empty = np.flatnonzero(np.diff(bounds))
    offsets = np.searchsorted(non_empty, lines.offsets.to_numpy())
    return (
        Words(
            np.pad(data, (0, 8)), bounds[non_empty], bounds[non_empty + 1], offsets
        ).hashes(),
        offsets,
    )


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text.

    The text index is packed into the high bits of the sort key, so a single sort handles all texts.
    """
    counts = np.diff(offsets)
    id_bits = len(counts).bit_length()
    keys = np.sort(
        (counts_to_group_ids(counts).astype(np.uint64) << (64 - id_bits))
        | (hashes >> id_bits)
    )
    duplicate_text_ids = keys[1:][keys[1:] == keys[:-1]] >> (64 - id_bits)
    return np.bincount(
        duplicate_text_ids.astype(np.int64), minlength=len(counts)
    ) / np.maximum(counts, 1)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
