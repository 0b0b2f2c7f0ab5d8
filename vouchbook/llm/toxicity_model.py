"""Feature extraction and scoring for the toxicity network, and training from document-level labels only."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.random import Generator

from vouchbook.llm.optimizer import (
    Adam,
    Arrays,
    SparseAdagrad,
    scatter_add_rows,
    sigmoid,
)
from vouchbook.llm.ragged import (
    counts_to_offsets,
    counts_to_group_ids,
    positions_within_groups,
    concat_ranges,
    sum_rows,
)
from vouchbook.llm.recurrent import gradients, init_network, window_logits
from vouchbook.llm.words import Words, mix64, split_normalized_words

WINDOW_WORDS, WINDOW_STRIDE = 32, 24

_NUM_HASH_BUCKETS = 2**18
# A word's n-grams are the four bytes starting at each position, plus two longer prefixes that approximate its stem.
_GRAM_BYTES, _STEM_BYTES = 4, (6, 7)
_EMBEDDING, _UNITS = 8, 12
_STEPS = 400
_TEXTS_PER_CLASS = 24
_WINDOWS_PER_TEXT = 4
# At these steps, rescore all windows and exclude this fraction of toxic texts as label noise until the next rescoring.
_REVIEW_STEPS, _DOUBTED_SHARE = (140, 280), 0.1
_NETWORK_RATE = 0.01
_EMBEDDING_RATE = 0.5
_SPARSITY = 3.0
_INERTIA = 1e-3
# Fraction of words represented only by their n-grams during training, to simulate out-of-vocabulary words.
_WORD_DROPOUT = 0.3
_WINDOWS_AT_ONCE, _WORDS_AT_ONCE = 512, 2**13


@dataclass(frozen=True)
class _WindowedTexts:
    """Texts as sliding windows of word ids, padded with -1, with hashed word and character n-gram features."""

    windows: np.ndarray
    window_counts: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _WindowedTexts:
        words = split_normalized_words(texts)
        word_ids, hashes = pd.factorize(words.hashes())
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[word_ids] = np.arange(len(word_ids))

        window_counts = (words.counts > 0) - (
            -np.maximum(words.counts - WINDOW_WORDS, 0) // WINDOW_STRIDE
        )
        text_ids = counts_to_group_ids(window_counts)
        positions = (
            words.offsets[text_ids]
            + WINDOW_STRIDE * positions_within_groups(window_counts)
        )[:, None] + np.arange(WINDOW_WORDS)
        windows = np.where(
            positions < words.offsets[text_ids + 1, None],
            word_ids.take(positions, mode="clip"),
            -1,
        )
        ngrams = [
            _hash_char_ngrams(words, batch)
            for batch in np.array_split(
                unique_indices, len(unique_indices) // _WORDS_AT_ONCE + 1
            )
        ]
        ngrams, ngram_counts = map(np.concatenate, zip(*ngrams, strict=True))
        return cls(
            windows.astype(np.int32),
            window_counts,
            _hash_to_bucket(hashes),
            ngrams,
            counts_to_offsets(ngram_counts),
        )

    def features(
        self, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedding indices of the given words and of their n-grams, and the n-gram count per word."""
        counts = self.gram_offsets[word_ids + 1] - self.gram_offsets[word_ids]
        return (
            self.words[word_ids],
            _NUM_HASH_BUCKETS
            + self.grams[concat_ranges(self.gram_offsets[word_ids], counts)],
            counts,
        )

    def strongest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that contains words."""
        bounds = itertools.pairwise(counts_to_offsets(self.window_counts).tolist())
        return np.array(
            [
                start + scores[start:end].argmax()
                for start, end in bounds
                if end > start
            ],
            np.int64,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights and the learned embeddings that are its only inputs: hashed word rows, then n-gram rows."""

    network: Arrays
    embeddings: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's maximum window probability, window count, and the top window's starting word index."""
        windowed = _WindowedTexts.of(texts)
        logits = self._logits(windowed)
        top_windows = windowed.strongest(logits)
        has_words = windowed.window_counts > 0
        scores = np.zeros(len(texts))
        start_positions = np.zeros(len(texts), np.int64)
        scores[has_words] = sigmoid(logits[top_windows].astype(np.float64))
        start_positions[has_words] = (
            WINDOW_STRIDE * positions_within_groups(windowed.window_counts)[top_windows]
        )
        return (
            scores,
            windowed.window_counts,
            pa.array(start_positions, mask=~has_words),
        )

    def word_input(self, word: str) -> np.ndarray:
        """Return a word's input vector: its embedding concatenated with the mean of its n-gram embeddings."""
        return self._inputs(
            *_WindowedTexts.of(pa.array([word])).features(np.arange(1))
        )[0]

    def _logits(self, windowed: _WindowedTexts) -> np.ndarray:
        inputs = self._inputs(*windowed.features(np.arange(len(windowed.words))))
        logits = np.empty(len(windowed.windows), np.float32)
        for start in range(0, len(logits), _WINDOWS_AT_ONCE):
            batch = slice(start, start + _WINDOWS_AT_ONCE)
            windows = np.ascontiguousarray(windowed.windows[batch].T)
            logits[batch] = window_logits(
                self.network, inputs.take(windows, axis=0), windows >= 0
            )
        return logits

    def _inputs(
        self, word_rows: np.ndarray, ngram_rows: np.ndarray, ngram_counts: np.ndarray
    ) -> np.ndarray:
        """Build the input matrix with one row per word and a final row of zeros for padding."""
        inputs = np.zeros((len(word_rows) + 1, 2 * _EMBEDDING), np.float32)
        inputs[:-1, :_EMBEDDING] = self.embeddings.take(word_rows, axis=0)
        inputs[:-1, _EMBEDDING:] = (
            sum_rows(self.embeddings, ngram_rows, ngram_counts) / ngram_counts[:, None]
        )
        return inputs


def train_model(texts: pa.Array, labels: np.ndarray, seed: int) -> ToxicityModel:
    """Jointly train the network and embeddings by backpropagation, using multiple-instance learning over windows.

    Most words in a toxic text are harmless, so the text's label applies to a bag of windows: the highest-scoring one so
    far plus a random sample. Max pooling over the bag focuses training on the abusive passages of toxic texts and on
    the hard negatives in clean texts.
    """
    rng = np.random.default_rng(seed)
    windowed = _WindowedTexts.of(texts)
    model = ToxicityModel(
        init_network(rng, 2 * _EMBEDDING, _UNITS),
        np.zeros((2 * _NUM_HASH_BUCKETS, _EMBEDDING), np.float32),
    )
    class_indices = [
        np.flatnonzero((labels == label) & (windowed.window_counts > 0))
        for label in (0, 1)
    ]
    if not all(map(len, class_indices)):
        model.network["output"][:] = 0
        model.network["offset"][:] = np.log(
            (labels.sum() + 0.5) / ((1 - labels).sum() + 1)
        )
        return model

    trainer = _Trainer(model, windowed, rng)
    window_offsets = counts_to_offsets(windowed.window_counts)
    top_windows, pools = window_offsets[:-1].copy(), class_indices
    for step in range(_STEPS):
        if step in _REVIEW_STEPS:
            top_windows[windowed.window_counts > 0] = windowed.strongest(
                logits := model._logits(windowed)
            )
            pools = _build_sampling_pools(
                *class_indices,
                sigmoid(logits.take(top_windows, mode="clip").astype(np.float64)),
                rng,
            )
        batch = np.concatenate([rng.choice(pool, _TEXTS_PER_CLASS) for pool in pools])
        bags = rng.integers(
            window_offsets[batch],
            window_offsets[batch + 1],
            (_WINDOWS_PER_TEXT, len(batch)),
        )
        bags[0] = top_windows[batch]
        logits = trainer.learn(bags.ravel(), labels[batch], pace=1 - step / _STEPS)
        top_windows[batch] = bags[
            logits.reshape(bags.shape).argmax(axis=0), np.arange(len(batch))
        ]
    return model


def _build_sampling_pools(
    clean_ids: np.ndarray, toxic_ids: np.ndarray, scores: np.ndarray, rng: Generator
) -> list[np.ndarray]:
    """Return a clean pool that is half hard negatives, and a toxic pool that excludes the lowest-scoring texts.

    Low-scoring toxic texts are often mislabelled, and fitting them would make the network treat harmless words as toxic.
    """
    weights = scores[clean_ids] + 1e-3
    hard_negatives = rng.choice(clean_ids, len(clean_ids), p=weights / weights.sum())
    return [
        np.append(clean_ids, hard_negatives),
        toxic_ids[scores[toxic_ids] >= np.quantile(scores[toxic_ids], _DOUBTED_SHARE)],
    ]


class _Trainer:
    def __init__(self, model: ToxicityModel, windowed: _WindowedTexts, rng: Generator):
        self._model = model
        self._reading = windowed
        self._random = rng
        self._network_optimizer = Adam(model.network)
        self._embedding_optimizer = SparseAdagrad(
            model.embeddings, _EMBEDDING_RATE, _SPARSITY, _INERTIA
        )

    def learn(
        self, window_ids: np.ndarray, labels: np.ndarray, pace: float
    ) -> np.ndarray:
        """Run one training step on the given windows and return their logits."""
        windows = self._reading.windows[window_ids].T
        input_rows = np.full(windows.shape, -1)
        input_rows[windows >= 0], word_ids = pd.factorize(windows[windows >= 0])
        word_rows, ngram_rows, ngram_counts = self._reading.features(word_ids)
        inputs = self._model._inputs(word_rows, ngram_rows, ngram_counts)
        input_rows = _random_crop(
            input_rows,
            np.vecdot(inputs, inputs)[input_rows].argmax(axis=0),
            self._random,
        )
        keep_mask = self._random.random(len(word_ids)) >= _WORD_DROPOUT
        inputs[:-1, :_EMBEDDING] *= keep_mask[:, None]

        logits, network_grads, position_grads = gradients(
            self._model.network,
            inputs.take(input_rows, axis=0),
            input_rows >= 0,
            labels,
        )
        self._network_optimizer.step(network_grads, pace * _NETWORK_RATE)
        input_grads = np.zeros_like(inputs)
        scatter_add_rows(input_grads, input_rows, position_grads)
        word_grads, ngram_mean_grads = np.hsplit(input_grads[:-1], 2)
        ngram_grads = np.repeat(
            ngram_mean_grads / ngram_counts[:, None].astype(np.float32),
            ngram_counts,
            axis=0,
        )
        self._embedding_optimizer.step(
            np.append(word_rows[keep_mask], ngram_rows),
            np.vstack([word_grads[keep_mask], ngram_grads]),
        )
        return logits


def _hash_char_ngrams(
    words: Words, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets of the words at ``indices`` and the n-gram count per word."""
    counts = words.lengths[indices] + len(_STEM_BYTES)
    word_indices = np.repeat(indices, counts)
    positions = positions_within_groups(counts)
    byte_offsets = np.maximum(positions - len(_STEM_BYTES), 0)
    starts = words.starts[word_indices] + byte_offsets
    widths = np.take([*_STEM_BYTES, _GRAM_BYTES], positions, mode="clip")
    hashes = mix64(
        2 * words.read(starts, np.minimum(words.ends[word_indices] - starts, widths))
        + (byte_offsets == 0)
    )
    return _hash_to_bucket(hashes), counts


def _random_crop(
    windows: np.ndarray, anchors: np.ndarray, rng: Generator
) -> np.ndarray:
    """Randomly crop each window (column) around its anchor, so training also sees words at either end of a text."""
    left_fraction, right_fraction = rng.choice(
        [0, 0.3, 1], size=(2, len(anchors)), p=[0.2, 0.2, 0.6]
    )
    first = anchors - (left_fraction * anchors).astype(int)
    last = anchors + (right_fraction * (WINDOW_WORDS - 1 - anchors)).astype(int)
    positions = first + np.arange(WINDOW_WORDS)[:, None]
    return np.where(
        positions <= last,
        np.take_along_axis(windows, np.minimum(positions, last), axis=0),
        -1,
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_NUM_HASH_BUCKETS - 1)).astype(np.int32)
