"""Score documents by masked pseudo-likelihood: how well each token is predicted from its left and right context.

The network predicts token ids. Corpus counts only split the probability among rare tokens that share an id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import unique_column_name
from vouchbook.llm.columns import digest, text_or_empty, with_fields
from vouchbook.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)
from vouchbook.llm.tasks import Columns, add_text_features, sum_over_partitions
from vouchbook.llm.token_tree import TokenTree
from vouchbook.llm.vocabulary import Vocabulary, build_vocabulary
from vouchbook.llm.window_network import CONTEXT_RADIUS, Trainer, WindowNetwork
from vouchbook.llm.words import split_words_and_punctuation
from vouchbook.operators.skew import lookup_join
from vouchbook.workspace import materialize, new_scratch_path

_RUN_TOKENS, _RUNS_AT_ONCE = 16, 256
_FIRST_SHARDS, _FIRST_SHARD_TOKENS = 3, 2**18
# Approximate minimum number of training steps per shard, subject to a minimum number of sequences per step.
_LEAST_STEPS, _LEAST_RUNS = 256, 8
_SHUFFLED_TOKENS = 2**20


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A network, its vocabulary of frequent tokens, and a ``token``/``count`` table for the long tail."""

    vocabulary: Vocabulary
    tail: DataFrame
    network: WindowNetwork


class _TrainingRound(NamedTuple):
    first_token: int
    n_tokens: int
    n_shards: int


def fit_language_model(
    docs: DataFrame,
    *,
    head_tokens: int = 2**18,
    n_classes: int = 32,
    epochs: int = 1,
    seed: int = 0,
) -> MaskedLanguageModel:
    """Build a vocabulary and train on the full corpus. Tokens are runs of letters and digits, or of punctuation.

    Each text is assigned to a training round and a shard by hashing it, along with its ``doc_id`` if present. In each
    round, one task per shard trains a replica of the network, and the replicas are averaged. The number and size of the
    shards double every round, so both the parallelism and the number of sequential steps scale with the corpus. The
    resulting model is independent of input partitioning and row order.

    At most ``head_tokens`` tokens are collected to the driver. Null texts are treated as empty, and duplicate rows
    count every time. Empty input produces a model that maps every token to a single unknown token.
    """
    vocabulary, tail = build_vocabulary(docs, head_tokens)
    network = WindowNetwork.untrained(
        TokenTree.of(vocabulary.id_counts, n_classes), seed
    )
    if epochs:
        rounds = list(_plan_training_rounds(int(vocabulary.id_counts.sum())))
        encoded = _write_partitioned_by_round(docs, vocabulary, rounds, seed)
        for round_id, training_round in list(enumerate(rounds)) * epochs:
            network = _train_round(
                encoded.where(F.col("lot") == round_id),
                training_round,
                vocabulary.id_counts,
                network,
                seed,
            )
    return MaskedLanguageModel(vocabulary, tail, network)


def score_fluency(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (the sum of the tokens' conditional log-probabilities) and ``perplexity``.

    Gibberish has unusually high perplexity, while repetitive text has unusually low perplexity.

    Unseen tokens get a count of 1. Long texts are not truncated. Texts without tokens, including nulls, have a
    log-likelihood of 0 and null perplexity. Identical texts get identical scores, and duplicate rows are preserved.
    Other columns pass through unless overwritten by an output column. Empty input returns no rows.
    """
    vocabulary = model.vocabulary
    network = model.network
    log_counts = np.log(np.append(vocabulary.counts, 1))
    log_id_counts = np.log(vocabulary.id_counts)

    def score_batch(texts: pa.Array) -> Columns:
        tokens = split_words_and_punctuation(texts)
        hashes = tokens.hashes().view(np.int64)
        ids, ranks = vocabulary.look_up(hashes)
        sequences = _split_into_sequences(
            _concat_with_padding(ids, tokens.counts, network.gap), network.gap
        )
        minibatches = np.array_split(sequences, len(sequences) // _RUNS_AT_ONCE + 1)
        log_probs = (
            np.concatenate(list(map(network.log_probabilities, minibatches)))
            + log_counts[ranks]
            - log_id_counts[ids]
        )
        rare_indices = np.flatnonzero(ranks < 0)
        totals = np.bincount(counts_to_group_ids(tokens.counts), log_probs, len(texts))
        return (
            tokens.counts,
            totals,
            to_list_array(
                hashes[rare_indices], np.searchsorted(rare_indices, tokens.offsets)
            ),
        )

    page_key = digest(text_or_empty())
    pages = docs.select(page_key.alias("page"), "text")
    # Base scores assume a count of 1 for every tail token. The join below corrects for the actual counts.
    base_scores = add_text_features(
        pages, score_batch, "n_tokens bigint, rough double, rare array<bigint>"
    ).drop("text")
    base_scores = materialize(base_scores.dropDuplicates(["page"]))
    rare_tokens = base_scores.select("page", F.explode("rare").alias("token"))
    repeated_tokens = lookup_join(
        rare_tokens, model.tail.where(F.col("count") > 1), "token", "inner"
    )
    corrections = repeated_tokens.groupBy("page").agg(
        F.sum(F.log("count")).alias("credit")
    )

    log_likelihood = F.col("rough") + F.coalesce("credit", F.lit(0))
    perplexity = F.exp(F.try_divide(-log_likelihood, F.col("n_tokens")))
    key_col = unique_column_name(docs, "page")
    fluency_col = unique_column_name(docs, "fluency")
    fluency = F.struct(
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        perplexity.alias("perplexity"),
    )
    scores = base_scores.join(corrections, "page", "left").select(
        F.col("page").alias(key_col), fluency.alias(fluency_col)
    )
    return with_fields(
        lookup_join(docs.withColumn(key_col, page_key), scores, key_col, "inner"),
        F.col(fluency_col),
    ).drop(key_col, fluency_col)


def _plan_training_rounds(n_tokens: int) -> Iterator[_TrainingRound]:
    """Yield rounds of growing size. The final round takes all remaining tokens once under twice its size is left."""
    offset = 0
    n_shards = _FIRST_SHARDS
    shard_tokens = _FIRST_SHARD_TOKENS
    while n_tokens - offset >= 2 * n_shards * shard_tokens:
        yield _TrainingRound(offset, n_shards * shard_tokens, n_shards)
        offset = offset + n_shards * shard_tokens
        n_shards = 2 * n_shards
        shard_tokens = 2 * shard_tokens
    yield _TrainingRound(
        offset,
        n_tokens - offset,
        min(n_shards, math.ceil((n_tokens - offset) / _FIRST_SHARD_TOKENS)),
    )


def _write_partitioned_by_round(
    docs: DataFrame, vocabulary: Vocabulary, rounds: list[_TrainingRound], seed: int
) -> DataFrame:
    """Write each text's hash (``ticket``) and left-padded token ``ids`` to Parquet and read them back.

    The output is partitioned by training round (``lot``) so that no round has to scan the full corpus.
    """

    def encode(texts: pa.Array) -> Columns:
        tokens = split_words_and_punctuation(texts)
        ids, _ = vocabulary.look_up(tokens.hashes().view(np.int64))
        stream = _concat_with_padding(ids, tokens.counts, len(vocabulary.id_counts))
        return [
            to_binary_array(stream, counts_to_offsets(tokens.counts + CONTEXT_RADIUS))
        ]

    doc_hash = F.xxhash64(
        F.lit(seed), *(name for name in ("text", "doc_id") if name in docs.columns)
    )
    position = (F.col("ticket") / 2.0**64 + 0.5) * sum(r.n_tokens for r in rounds)
    round_id = sum(
        ((position >= r.first_token).cast("int") for r in rounds[1:]), F.lit(0)
    )
    encoded = add_text_features(
        docs.select("text", doc_hash.alias("ticket")), encode, "ids binary"
    )
    encoded = encoded.select("ticket", "ids", round_id.alias("lot"))
    scratch_path = new_scratch_path(docs.sparkSession, "token-ids")
    encoded.write.partitionBy("lot").parquet(scratch_path)
    return docs.sparkSession.read.schema(encoded.schema).parquet(scratch_path)


def _train_round(
    encoded: DataFrame,
    training_round: _TrainingRound,
    id_counts: np.ndarray,
    start: WindowNetwork,
    seed: int,
) -> WindowNetwork:
    shard_tokens = training_round.n_tokens / training_round.n_shards
    minibatch_size = int(
        np.clip(shard_tokens / _RUN_TOKENS / _LEAST_STEPS, _LEAST_RUNS, _RUNS_AT_ONCE)
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        network = start.with_flat(start.flat())
        rng = np.random.default_rng(seed)
        progress = 0.0
        trainer = Trainer(network, id_counts, minibatch_size * _RUN_TOKENS)
        for sequences in _iter_sequence_blocks(batches, network.gap):
            for indices in np.array_split(
                rng.permutation(len(sequences)), -(-len(sequences) // minibatch_size)
            ):
                trainer.learn(sequences[indices], pace=max(1 - progress, 0.1))
                progress += len(indices) * _RUN_TOKENS / shard_tokens
        yield progress * np.append(network.flat(), np.float32(1))

    shard_id = F.pmod("ticket", F.lit(training_round.n_shards)).cast("int")
    shards = (
        encoded.repartitionById(training_round.n_shards, shard_id)
        .sortWithinPartitions("ticket")
        .select("ids")
    )
    weighted_sum = sum_over_partitions(
        shards, train_shard, len(start.flat()) + 1, np.float32
    )
    return (
        start.with_flat(weighted_sum[:-1] / weighted_sum[-1])
        if weighted_sum[-1]
        else start
    )


def _concat_with_padding(
    ids: np.ndarray, counts: np.ndarray, pad_id: int
) -> np.ndarray:
    """Concatenate the texts' token ids, left-padding each text so that context windows never span two texts."""
    stream = np.full(len(ids) + CONTEXT_RADIUS * len(counts), pad_id, np.uint16)
    stream[
        concat_ranges(
            counts_to_offsets(counts + CONTEXT_RADIUS)[:-1] + CONTEXT_RADIUS, counts
        )
    ] = ids
    return stream


def _split_into_sequences(stream: np.ndarray, pad_id: int) -> np.ndarray:
    """Split a stream into overlapping sequences whose targets cover all but its first ``CONTEXT_RADIUS`` positions."""
    padded = np.pad(
        stream,
        (0, -len(stream) % _RUN_TOKENS + 2 * CONTEXT_RADIUS),
        constant_values=pad_id,
    )
    return sliding_window_view(
        padded.astype(np.int64), _RUN_TOKENS + 2 * CONTEXT_RADIUS
    )[::_RUN_TOKENS]


def _iter_sequence_blocks(
    batches: Iterator[pa.RecordBatch], pad_id: int
) -> Iterator[np.ndarray]:
    """Yield a shard's sequences in fixed-size blocks, regardless of Spark's batch boundaries."""
    stream = np.empty(0, np.uint16)
    for batch in batches:
        stream = np.append(stream, flatten_bytes(batch["ids"])[0].view(np.uint16))
        while len(stream) >= _SHUFFLED_TOKENS + 2 * CONTEXT_RADIUS:
            yield _split_into_sequences(
                stream[: _SHUFFLED_TOKENS + 2 * CONTEXT_RADIUS], pad_id
            )[: _SHUFFLED_TOKENS // _RUN_TOKENS]
            stream = stream[_SHUFFLED_TOKENS:]
    if len(stream):
        yield _split_into_sequences(stream, pad_id)
