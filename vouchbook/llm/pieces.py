"""SentencePiece encoding and decoding. Large documents are split across tasks without chunk boundary artefacts."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchbook.functions.columns import unique_column_name
from vouchbook.llm.columns import digest, text_or_empty, with_fields
from vouchbook.llm.model_files import read_model_file
from vouchbook.llm.piece_lattice import PieceLattice, boundary_states
from vouchbook.llm.ragged import to_list_array, counts_to_offsets
from vouchbook.llm.tasks import (
    Columns,
    add_text_features,
    arrow_struct,
    map_batches,
    slice_text_batches,
)
from vouchbook.operators.skew import lookup_join
from vouchbook.workspace import materialize

# A chunk covers the characters from ``begin`` to ``end`` of ``text``, which includes overlap on either side.
_CHUNK_SCHEMA = "page binary, chunk int, text string, begin int, end int"
_IDS = "piece_ids array<int>"
_DECODED = "decoded string"
_SLICE_BYTES = 3 * 2**20


def load_piece_model(spark: SparkSession, model_file: str) -> PieceLattice:
    """Read a SentencePiece model from a local path or a URI."""
    return PieceLattice(read_model_file(spark, model_file))


def encode_pieces(
    docs: DataFrame,
    model: PieceLattice,
    *,
    chunk_chars: int = 16_384,
    decode: bool = False,
) -> DataFrame:
    """Add ``piece_ids``, identical to the SentencePiece library's encoding of the whole text.

    Documents with two or more chunks are encoded with a parallel max-plus scan. Each chunk independently produces a
    transfer matrix of the best weights between the states at its two boundaries. Multiplying a document's matrices
    determines the state at every boundary, and each chunk then backtracks its own part of the path. A single-chunk
    document has only a 1x1 matrix, so it is encoded within its partition, without a shuffle.

    ``decode=True`` is equivalent to calling ``decode_pieces`` afterwards, but avoids a second Python worker per task.

    Null and empty texts produce no ids. Tied merges, as in a run of one character, resolve to the leftmost, matching
    the library. Duplicate rows are preserved, and duplicates of a large text are encoded once. Other columns pass
    through unless an output column has the same name. Empty input returns no rows.
    """
    if chunk_chars < 2 * model.longest_piece:
        raise ValueError(
            f"A chunk must have at least {2 * model.longest_piece} characters, not {chunk_chars}."
        )

    def encode_batch(texts: pa.Array) -> Columns:
        paths = model.best_paths(model.normalise(texts))
        return (
            [to_list_array(*paths), model.decode(*paths)]
            if decode
            else [to_list_array(*paths)]
        )

    docs = docs.drop("piece_ids")
    is_large = F.octet_length(text_or_empty()) >= 2 * chunk_chars
    join_key = unique_column_name(docs, "page")
    large_docs = docs.where(is_large).withColumn(join_key, digest(F.col("text")))
    chunks = materialize(
        _split_into_chunks(
            large_docs.select(F.col(join_key).alias("page"), "text"), model, chunk_chars
        )
    )
    encoded = _backtrack_chunks(
        chunks.join(_compute_boundary_offsets(chunks, model), ["page", "chunk"]), model
    ).toDF(join_key, "piece_ids")
    large_docs = lookup_join(large_docs, encoded, join_key, "inner").drop(join_key)
    small_docs = add_text_features(
        docs.where(~is_large),
        encode_batch,
        f"{_IDS}, {_DECODED}" if decode else _IDS,
        _SLICE_BYTES,
    )
    return small_docs.union(decode_pieces(large_docs, model) if decode else large_docs)


def decode_pieces(encoded: DataFrame, model: PieceLattice) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` column. Null and empty arrays decode to an empty string.

    For a model without normalisation, this restores the original text, except that U+2581, SentencePiece's whitespace
    marker, becomes a space. Null and out-of-vocabulary ids decode as the model's unknown piece.
    """

    def decode_batch(ids: pa.Array) -> Iterator[Columns]:
        counts = ids.value_lengths().fill_null(0).to_numpy()
        yield [
            model.decode(
                ids.flatten().fill_null(-1).to_numpy(), counts_to_offsets(counts)
            )
        ]

    return with_fields(
        encoded,
        arrow_struct(encoded.sparkSession, F.col("piece_ids"), decode_batch, _DECODED),
    )


def _split_into_chunks(
    large_docs: DataFrame, model: PieceLattice, chunk_chars: int
) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            rows = []
            for page, text in zip(
                batch["page"].to_pylist(), model.normalise(batch["text"]), strict=True
            ):
                n_chunks = max(len(text) // chunk_chars, 1)
                for chunk, (begin, end) in enumerate(
                    itertools.pairwise(len(text) * np.arange(n_chunks + 1) // n_chunks)
                ):
                    offset = max(begin - model.longest_piece, 0)
                    rows.append(
                        (
                            page,
                            chunk,
                            text[offset : end + model.longest_piece],
                            begin - offset,
                            end - offset,
                        )
                    )
            yield list(map(list, zip(*rows, strict=True)))

    return map_batches(large_docs, split_texts, _CHUNK_SCHEMA).dropDuplicates(
        ["page", "chunk"]
    )


def _compute_boundary_offsets(chunks: DataFrame, model: PieceLattice) -> DataFrame:
    """Compute how many characters the best path's pieces extend past each chunk's ``begin`` and ``end``.

    Only a document's transfer matrices are shuffled to a single task, which amounts to a few dozen values per chunk.
    """

    def compute_transfer_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            results = [
                model.transfer(row["text"], row["begin"], row["end"])
                for row in batch.to_pylist()
            ]
            yield batch["page"], batch["chunk"], [
                matrix.ravel() for matrix, _ in results
            ], [reach for _, reach in results]

    def resolve_boundaries(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        flat_matrices = table["matrix"].to_pylist()
        reaches = table["reach"].to_pylist()
        states = boundary_states(
            [
                np.reshape(m, (-1, len(reach)))
                for m, reach in zip(flat_matrices, reaches, strict=True)
            ]
        )
        offsets = pa.array(
            [
                0,
                *(
                    reach[state]
                    for reach, state in zip(reaches, states[1:], strict=True)
                ),
            ],
            pa.int32(),
        )
        return pa.table(
            [table["page"], table["chunk"], offsets[:-1], offsets[1:]],
            ["page", "chunk", "skip", "extend"],
        )

    matrices = map_batches(
        chunks,
        compute_transfer_matrices,
        "page binary, chunk int, matrix array<double>, reach array<bigint>",
    )
    return matrices.groupBy("page").applyInArrow(
        resolve_boundaries, "page binary, chunk int, skip int, extend int"
    )


def _backtrack_chunks(chunks: DataFrame, model: PieceLattice) -> DataFrame:
    def encode_batch(texts: pa.Array) -> Columns:
        return [to_list_array(*model.best_paths(texts.to_pylist()))]

    start = F.col("begin") + F.col("skip")
    chunk_text = F.substr("text", start + 1, F.col("end") + F.col("extend") - start)
    encoded = add_text_features(
        chunks.select("page", "chunk", chunk_text.alias("text")),
        encode_batch,
        "ids array<int>",
        _SLICE_BYTES,
    )
    return encoded.groupBy("page").agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("chunk", "ids")))["ids"])
    )
