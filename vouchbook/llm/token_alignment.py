"""Align tokens across two tokenizers, for model distillation or transferring token labels.

A text is split into *groups* at the byte offsets where both tokenizers, A and B, end a token, so a group covers the
same bytes on both sides. The pair of tokens that ends a group is a *link*. Corpus-wide link counts for each id pair
determine which A token best matches each B token.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchbook.llm.columns import with_fields
from vouchbook.llm.model_files import read_model_file
from vouchbook.llm.ragged import counts_to_offsets
from vouchbook.llm.tasks import (
    Columns,
    add_text_features,
    arrow_struct,
    sum_over_partitions,
)
from vouchbook.llm.token_spans import ByteLevelTokenizer, SentencePieceTokenizer
from vouchbook.llm.word_alignment import Aligner, TokenizerPair

ALIGNMENT_COLUMNS = ("a_ids", "a_ends", "b_ids", "b_ends", "groups", "links")

_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class LinkCounts:
    """Link counts indexed by id pair, with a flag for the pairs that have the highest count for their B id."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    counts: np.ndarray
    is_best: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """Return observed pairs as a vocabulary mapping: ``link``, ``a_id``, ``b_id``, ``count`` and ``is_best``."""
        columns = [
            np.arange(len(self.counts)),
            self.a_ids,
            self.b_ids,
            self.counts,
            self.is_best,
        ]
        pairs = pa.table(columns, ["link", "a_id", "b_id", "count", "is_best"])
        return spark.createDataFrame(pairs).where(F.col("count") > 0)


def load_tokenizer_pair(
    spark: SparkSession, byte_level_path: str, sentencepiece_path: str
) -> TokenizerPair:
    """Load a byte-level BPE tokenizer as A and a SentencePiece model as B. Tokens must not span word boundaries."""
    a, b = (
        read_model_file(spark, path) for path in (byte_level_path, sentencepiece_path)
    )
    return TokenizerPair(ByteLevelTokenizer(a), SentencePieceTokenizer(b))


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    columns: Sequence[str] = ALIGNMENT_COLUMNS,
) -> DataFrame:
    """Encode each full, space-prefixed text with both tokenizers. Add ``n_a``, ``n_b``, ``n_groups`` and any of:

    - ``a_ids`` and ``b_ids``, without special tokens, and ``a_ends`` and ``b_ends``, each token's end byte offset;
    - ``groups``, the ids of each group in the form ``a1,a2|b1;a3|b2,b3``;
    - ``links``, the index of the id pair that ends each group; ``TokenizerPair.ids`` maps indices back to ids.

    Null and empty texts produce no tokens, nor do texts that fail to round-trip byte for byte through either
    tokenizer. Duplicate rows are preserved, other columns pass through unless an added column has the same name, and
    empty input returns no rows. No shuffle is required.
    """
    if unknown := set(columns) - set(ALIGNMENT_COLUMNS):
        raise ValueError(
            f"An alignment has the columns {ALIGNMENT_COLUMNS}, not {sorted(unknown)}."
        )
    selected_fields = (
        f"{name} {'string' if name == 'groups' else 'array<int>'}" for name in columns
    )
    schema = ", ".join(["n_a bigint, n_b bigint, n_groups bigint", *selected_fields])
    return add_text_features(docs, Aligner(tokenizers, columns), schema, _SLICE_BYTES)


def count_links(aligned: DataFrame, tokenizers: TokenizerPair) -> LinkCounts:
    """Count ``links`` across all rows, including duplicates. Each task emits one fixed-size array."""
    n_pairs = len(tokenizers)

    def count_batch_links(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.bincount(batch["links"].flatten().to_numpy(), minlength=n_pairs)
            for batch in batches
        )

    counts, (a_ids, b_ids) = (
        sum_over_partitions(
            aligned.select("links"), count_batch_links, n_pairs, np.int64
        ),
        tokenizers.ids(),
    )
    max_counts = np.zeros(len(tokenizers.b.token_bytes), np.int64)
    np.maximum.at(max_counts, b_ids, counts)
    return LinkCounts(
        a_ids, b_ids, counts, (counts == max_counts[b_ids]) & (counts > 0)
    )


def score_links(aligned: DataFrame, link_counts: LinkCounts) -> DataFrame:
    """Add ``count_sum``, the total corpus count of a row's links, and ``n_best``, how many are best for their B id.

    All pairs tied for the highest count are considered best. Rows without links get zeros.
    """
    metrics = (link_counts.is_best, link_counts.counts)

    def sum_metrics(links: pa.Array) -> Iterator[Columns]:
        link_ids = links.flatten().to_numpy()
        offsets = counts_to_offsets(pc.list_value_length(links).fill_null(0).to_numpy())
        yield [
            np.diff(counts_to_offsets(metric.take(link_ids))[offsets])
            for metric in metrics
        ]

    scores = arrow_struct(
        aligned.sparkSession,
        F.col("links"),
        sum_metrics,
        "n_best bigint, count_sum bigint",
    )
    return with_fields(aligned, scores)
