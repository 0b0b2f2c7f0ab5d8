"""Corpus-wide token counts and 16-bit token ids for a language model.

The vocabulary is never truncated. Its head is sent to the executors, while its unbounded tail remains a DataFrame.
The most frequent tokens have dedicated ids. All other tokens are assigned a shared id by hashing the full token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.llm.columns import text_or_empty
from vouchbook.llm.tasks import Columns, map_batches, slice_text_batches
from vouchbook.llm.words import split_words_and_punctuation
from vouchbook.workspace import materialize

NUM_SHARED_IDS = 4096
MAX_DEDICATED_IDS = 2**16 - 1 - NUM_SHARED_IDS

_MAX_IN_MEMORY_COUNTS = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """Hashes and counts of the most frequent tokens, plus counts per id. Shared id counts add 1 for unseen tokens."""

    tokens: pd.Index
    counts: np.ndarray
    n_own: int
    id_counts: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's id and its frequency rank, which is -1 for tokens outside the vocabulary head."""
        ranks = self.tokens.get_indexer(hashes)
        ids = ranks.copy()
        shared_indices = np.flatnonzero((ranks < 0) | (ranks >= self.n_own))
        ids[shared_indices] = self.n_own + hashes[shared_indices] % (
            len(self.id_counts) - self.n_own
        )
        return ids, ranks


def build_vocabulary(
    docs: DataFrame, max_head_tokens: int
) -> tuple[Vocabulary, DataFrame]:
    """Return a vocabulary with at most ``max_head_tokens`` head tokens, and the ``token`` and ``count`` of the rest."""
    partial_counts = map_batches(
        docs.select(text_or_empty().alias("text")),
        _count_tokens,
        "token bigint, count bigint",
    )
    token_counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    # The histogram is small enough to collect: counts that sum to N have fewer than sqrt(2N) distinct values.
    histogram = (
        token_counts.groupBy("count")
        .agg(F.count("*").alias("tokens"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies, bin_sizes = (column.to_numpy() for column in histogram.columns)
    is_rare = F.col("count") <= int(
        frequencies[np.cumsum(bin_sizes) > max_head_tokens].max(initial=0)
    )
    head = token_counts.where(~is_rare).toArrow()
    tail = token_counts.where(is_rare)
    hashes, head_counts = (
        column.to_numpy()
        for column in head.sort_by([("count", "descending"), ("token", "ascending")])
    )

    n_dedicated = min(len(hashes), MAX_DEDICATED_IDS)
    n_shared = min(1 + int(bin_sizes.sum() - n_dedicated) // 8, NUM_SHARED_IDS)
    shared_counts = 1 + np.bincount(
        hashes[n_dedicated:] % n_shared, head_counts[n_dedicated:], n_shared
    ).astype(np.int64)
    for bucket, count in (
        tail.groupBy(F.pmod("token", F.lit(n_shared))).agg(F.sum("count")).collect()
    ):
        shared_counts[bucket] += count
    return (
        Vocabulary(
            pd.Index(hashes),
            head_counts,
            n_dedicated,
            np.append(head_counts[:n_dedicated], shared_counts),
        ),
        tail,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial token counts, pre-aggregated within the task using a bounded buffer."""

    def merge_counts(partial_counts: list[pa.StructArray]) -> Columns:
        table = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        totals = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return totals["values"].combine_chunks(), totals["counts_sum"].combine_chunks()

    buffer = []
    for batch in slice_text_batches(batches):
        buffer.append(
            pa.array(
                split_words_and_punctuation(batch["text"]).hashes().view(np.int64)
            ).value_counts()
        )
        if sum(map(len, buffer)) >= _MAX_IN_MEMORY_COUNTS:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)
