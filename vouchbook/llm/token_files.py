"""Read and write token ids as flat binary files that a trainer can memory-map.

A token folder contains shards, each storing a contiguous range of documents in three little-endian files:

- ``NAME.bin``: the concatenated token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``NAME.idx``: uint64 offsets into those ids, marking the start of each document and the end of the last;
- ``NAME.ids``: the int64 ``doc_id`` of each document.

The Parquet table ``manifest`` lists the shards in order, each with its ``base``: the token count of all preceding
shards. It is written last and is the source of truth, so orphaned files from failed task attempts are ignored.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchbook.functions.columns import sum_or_zero
from vouchbook.llm.columns import text_or_empty
from vouchbook.llm.model_files import read_model_file
from vouchbook.llm.ragged import to_binary_array, counts_to_offsets, slices_by_size
from vouchbook.llm.tasks import Columns, map_batches, slice_text_batches
from vouchbook.llm.token_encoder import TokenEncoder
from vouchbook.sources.files import Location
from vouchbook.sources.task_files import resolve_file_system
from vouchbook.workspace import materialize

_MANIFEST_SCHEMA = (
    "shard int, name string, id_bytes int, n_documents bigint, n_tokens bigint"
)
_TEXT_BYTES_PER_BATCH = 5 * 2**20
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shard_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Encode each full text, append ``end_id``, write the ids in ``doc_id`` order and return the manifest.

    ``tokenizer_file`` is a JSON file for the tokenizers library; its special tokens are not added. Each shard holds
    about ``shard_bytes`` of text, or less if cores would be idle. Raises ``FileExistsError`` if a manifest exists.

    A null or empty text is written as just the end id. Rows with a duplicate ``doc_id`` are all written, sorted by
    text. Rows with a null ``doc_id`` cannot be ordered and are dropped. No other columns are read, and empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{target} already holds token files")
    definition = read_model_file(spark, tokenizer_file).decode()
    uri = str(target.make_folder())
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).where(F.col("doc_id").isNotNull())
    total_bytes = texts.agg(sum_or_zero(F.octet_length("text"))).first()[0]
    n_shards = max(
        math.ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = map_batches(
        sorted_texts,
        lambda batches: _write_shard(batches, uri, definition, end_id),
        _MANIFEST_SCHEMA,
    )
    # The unpartitioned window is safe because the prefix sum runs over only one row per shard.
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    with target.staging() as staging:
        manifest = materialize(
            shards.withColumn("base", base_offset), str(staging / "manifest")
        )
        (staging / "manifest").move_to(target / "manifest")
    return spark.read.schema(manifest.schema).parquet(f"{uri}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_bytes``.

    ``token_bytes`` holds the ids as little-endian uint32, regardless of their width on disk. Files on a mounted file
    system are memory-mapped; others use range reads.
    """
    uri = str(Location(spark, folder))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            yield from _read_shard(
                f"{uri}/{shard['name']}", shard["id_bytes"], shard["base"]
            )

    manifest = spark.read.parquet(f"{uri}/manifest")
    shards = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        shards,
        read_shards,
        "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary",
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, definition: str, end_id: int
) -> Iterator[Columns]:
    slices = slice_text_batches(batches, _TEXT_BYTES_PER_BATCH)
    if (first_batch := next(slices, None)) is None:
        return
    encoder = TokenEncoder(definition, end_id)
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
    file_system, path = resolve_file_system(f"{folder}/{name}")
    n_documents = n_tokens = 0
    with (
        file_system.open_output_stream(f"{path}.bin") as token_file,
        file_system.open_output_stream(f"{path}.idx") as index_file,
        file_system.open_output_stream(f"{path}.ids") as doc_id_file,
    ):
        index_file.write(np.zeros(1, "<u8"))
        for batch in itertools.chain([first_batch], slices):
            ids, counts = encoder.encode(batch["text"])
            token_file.write(ids)
            index_file.write((n_tokens + np.cumsum(counts)).astype("<u8"))
            doc_id_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(ids)
    yield [shard_id], [name], [encoder.dtype.itemsize], [n_documents], [n_tokens]


def _read_shard(uri: str, id_bytes: int, base_offset: int) -> Iterator[Columns]:
    file_system, path = resolve_file_system(uri)
    open_file = (
        pa.memory_map
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file
    )
    with (
        open_file(f"{path}.bin") as token_file,
        open_file(f"{path}.idx") as index_file,
        open_file(f"{path}.ids") as doc_id_file,
    ):
        offsets = np.frombuffer(index_file.read_buffer(), "<u8").astype(np.int64)
        doc_ids = np.frombuffer(doc_id_file.read_buffer(), "<i8")
        counts = np.diff(offsets)
        for row_slice in slices_by_size(counts, _TOKENS_PER_BATCH):
            ids = np.frombuffer(
                token_file.read_buffer(counts[row_slice].sum() * id_bytes),
                f"<u{id_bytes}",
            ).astype("<u4")
            yield doc_ids[row_slice], base_offset + offsets[row_slice], counts[
                row_slice
            ], to_binary_array(ids, counts_to_offsets(counts[row_slice]))
