"""Test token alignment against full-text encodings, with offsets derived only from decoded token bytes."""

from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, check_and_collect_by_text
from tests.support.compare import assert_same_rows
from vouchbook.llm import queries, word_alignment
from vouchbook.llm.token_alignment import (
    ALIGNMENT_COLUMNS,
    align_tokens,
    count_links,
    load_tokenizer_pair,
    score_links,
)

TOKENIZER_PATHS = [
    queries.tokenizer_path(name)
    for name in (queries.BYTE_TOKENIZER, queries.PIECE_MODEL)
]
# Synthetic fragments: whitespace of every width, characters split across tokens, special tokens and the SentencePiece space marker.
FRAGMENTS = [
    *"     \n\t\r\x00\x1c\x85\xa0.,'é»日本ก",
    *map(
        chr,
        [
            0x301,
            0x1680,
            0x180E,
            0x2003,
            0x2028,
            0x205F,
            0x3000,
            0xFEFF,
            0xFFFD,
            0x1F31F,
            0x20000,
        ],
    ),
    *["the", "ing", "'s", "12345", "<s>", "<0x41>", "<|endoftext|>", "<unk>", "Привет"],
]


@pytest.fixture(scope="module")
def pair(spark):
    return load_tokenizer_pair(spark, *TOKENIZER_PATHS)


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer_a.encode_special_tokens = True
    remapped_bytes = [
        byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173
    ]
    return (
        tokenizer_a,
        SentencePieceProcessor(model_file=TOKENIZER_PATHS[1]),
        remapped_bytes,
    )


def compute_reference_alignment(text):
    """Return each tokenizer's IDs and end offsets, the serialised groups and the linked ID pairs."""
    tokenizer_a, tokenizer_b, remapped_bytes = libraries()
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text or "")
    a_bytes = [
        bytes(
            ord(c) if ord(c) < 256 else remapped_bytes[ord(c) - 256]
            for c in tokenizer_a.id_to_token(n)
        )
        for n in a_ids
    ]
    pieces = [(tokenizer_b.is_byte(n), tokenizer_b.id_to_piece(n)) for n in b_ids]
    b_bytes = [
        bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode()
        for is_byte, p in pieces
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], [], [], [], "", []
    a_ends, b_ends = (
        list(accumulate(map(len, tokens))) for tokens in (a_bytes, b_bytes)
    )
    shared_ends = set(a_ends) & set(b_ends)
    grouped_ids = []
    for ids, ends in ((a_ids, a_ends), (b_ids, b_ends)):
        stops = [n + 1 for n, end in enumerate(ends) if end in shared_ends]
        grouped_ids.append([ids[start:stop] for start, stop in zip([0, *stops], stops)])
    groups = ";".join(
        "|".join(",".join(map(str, ids)) for ids in group)
        for group in zip(*grouped_ids)
    )
    return (
        a_ids,
        a_ends,
        b_ids,
        b_ends,
        groups,
        [(left[-1], right[-1]) for left, right in zip(*grouped_ids)],
    )


def assert_aligned(pair, actual):
    id_pairs = list(zip(*(ids.tolist() for ids in pair.ids())))
    for text, (*columns, links) in actual:
        expected = compute_reference_alignment(text)
        sizes = [len(expected[0]), len(expected[2]), len(expected[5])]
        assert [*columns, [id_pairs[link] for link in links]] == [
            *sizes,
            *expected,
        ], repr(text)


@pytest.mark.parametrize("remembered_bytes", [100, 2**20])
def test_edge_case_strings_match_full_text_alignment(
    pair, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(word_alignment, "_REMEMBERED_BYTES", remembered_bytes)
    rng = Random(remembered_bytes)
    aligner = word_alignment.Aligner(pair, ALIGNMENT_COLUMNS)
    for fragments in ([""], FRAGMENTS, [*FRAGMENTS, "▁"], [" ", "▁", "a"], ["▁"]):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2_000)
        ]
        columns = [pa.array(column).to_pylist() for column in aligner(pa.array(texts))]
        assert_aligned(pair, zip(texts, zip(*columns)))


def test_offsets_within_multibyte_character_are_exact(spark, pair):
    row = align_tokens(documents(spark, ["\U00020000"]), pair).first()
    assert (
        row.b_ends == [1, 2, 3, 4, 5]
        and row.a_ends[-1] == 5
        and row.n_groups == row.n_a > 2
    )


def test_query_matches_reference_counts(spark, corpus_dir, corpus_texts):
    alignments = {
        doc_id: compute_reference_alignment(text)
        for doc_id, text in corpus_texts.items()
    }
    counts = Counter(link for *_, links in alignments.values() for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    expected = [
        (
            *(doc_id, len(a_ids), len(b_ids), len(links), len(links)),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            groups and sha256(groups.encode()).hexdigest(),
        )
        for doc_id, (a_ids, _, b_ids, _, groups, links) in alignments.items()
    ]
    assert_same_rows(queries.tokenizer_alignment(spark, corpus_dir), expected)


def test_tied_pairs_are_both_marked_best(spark, pair):
    aligned_df = align_tokens(documents(spark, ["17", "27", "37 37", "47 47"]), pair)
    counts = count_links(aligned_df, pair)
    assert (
        sorted(counts.table(spark).select("count", "is_best").collect())
        == [(1, False)] * 2 + [(2, True)] * 2
    )
    assert_same_rows(
        score_links(aligned_df, counts).select("n_best", "count_sum"),
        [(0, 1), (2, 4)] * 2,
    )


def test_edge_case_rows(odd_docs, pair):
    actual = check_and_collect_by_text(
        align_tokens(odd_docs, pair), "n_a", "n_b", "n_groups", *ALIGNMENT_COLUMNS
    )
    assert set(EDGE_CASE_TEXTS) < set(actual)
    assert_aligned(pair, actual.items())


def test_empty_input(no_docs, pair):
    aligned_df = align_tokens(no_docs, pair)
    assert score_links(aligned_df, count_links(aligned_df, pair)).collect() == []
