"""Test token files against the tokenizers library, reading them with both Spark and NumPy memory maps."""

import itertools
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from vouchbook.llm import queries, token_files
from vouchbook.llm.token_encoder import TokenEncoder
from vouchbook.llm.token_files import read_token_files, write_token_files


def encode_with_reference_tokenizer(tokenizer_name, texts, end_id):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def read_memmap_documents(token_dir):
    """Yield each document's ID, start offset and token IDs, reading shards as a training job would."""
    for shard in pq.read_table(token_dir / "manifest").sort_by("shard").to_pylist():
        ids = np.memmap(
            token_dir / f"{shard['name']}.bin", f"<u{shard['id_bytes']}", "r"
        )
        offsets = np.memmap(token_dir / f"{shard['name']}.idx", "<u8", "r").tolist()
        doc_ids = np.memmap(token_dir / f"{shard['name']}.ids", "<i8", "r").tolist()
        for doc_id, (start, end) in zip(
            doc_ids, itertools.pairwise(offsets), strict=True
        ):
            yield doc_id, shard["base"] + start, ids[start:end].tolist()


def test_query_matches_reference_tokenizer(spark, corpus_dir, corpus_texts):
    encoded = encode_with_reference_tokenizer(
        queries.WORD_TOKENIZER, corpus_texts.values(), 2
    )
    starts = itertools.accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(corpus_texts, starts, encoded, strict=False)
    ]
    assert sorted(queries.token_file_index(spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize("variant", ["as given", "added word", "letter pairs"])
def test_encoder_fast_paths_preserve_token_ids(variant):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    if variant == "added word":
        tokenizer.add_tokens(["stst"])
    if variant == "letter pairs":
        tokenizer.normalizer = normalizers.Sequence(
            [tokenizer.normalizer, normalizers.Replace("ts", "z")]
        )
    rng = Random(0)
    alphabets = [
        "stST's.,!1 \n",
        "aé\u0301İΣßǅ-\xa0\x1f ",
        [*map(chr, range(0x600)), *" ." * 150],
    ]
    texts = ["".join(rng.choices(alphabet, k=300)) for alphabet in alphabets * 30]
    ids, counts = TokenEncoder(tokenizer.to_str(), 2).encode(pa.array(texts))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


@pytest.mark.parametrize(
    ("tokenizer", "end_id"),
    [(queries.WORD_TOKENIZER, 2), ("byte_bpe_50k.json", 70_000)],
)
def test_edge_case_rows_with_both_token_id_widths(
    odd_docs, tmp_path, tokenizer, end_id
):
    token_dir = tmp_path / "my tokens"
    write_token_files(
        odd_docs, str(token_dir), queries.tokenizer_path(tokenizer), end_id=end_id
    )
    doc_ids, texts = zip(
        *sorted((row[0], row[1] or "") for row in EDGE_CASE_ROWS if row[0] is not None),
        strict=True,
    )
    encoded = encode_with_reference_tokenizer(tokenizer, texts, end_id)
    starts = itertools.accumulate(map(len, encoded), initial=0)
    assert list(read_memmap_documents(token_dir)) == list(
        zip(doc_ids, starts, encoded, strict=False)
    )


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    write_shard = token_files._write_shard

    def fail_after_writing(*args):
        shard_metadata = list(write_shard(*args))
        if TaskContext.get().partitionId() == TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up failure")
        return shard_metadata

    monkeypatch.setattr(token_files, "_write_shard", fail_after_writing)
    docs = documents(spark, [generate_text(seed, 9) for seed in range(20)])
    tokenizer_path = queries.tokenizer_path("byte_bpe_50k.json")
    manifest = write_token_files(docs, str(tmp_path), tokenizer_path, end_id=0)
    assert len(list(tmp_path.glob("*.bin"))) == manifest.count() + 1
    assert sorted(
        row.doc_id for row in read_token_files(spark, str(tmp_path)).collect()
    ) == list(range(20))
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer_path, end_id=0)


def test_empty_input(spark, no_docs, tmp_path):
    assert write_token_files(
        no_docs, str(tmp_path), queries.tokenizer_path(queries.WORD_TOKENIZER), end_id=2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []
