"""Test piece encoding against the SentencePiece library."""

import itertools
from functools import reduce
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    check_and_collect_by_text,
)
from tests.support.sheets import make_dataframe
from vouchbook.llm import queries
from vouchbook.llm.piece_lattice import boundary_states, max_plus
from vouchbook.llm.pieces import decode_pieces, encode_pieces, load_piece_model


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def model(spark):
    return load_piece_model(spark, queries.tokenizer_path(queries.PIECE_MODEL))


def test_query_matches_sentencepiece_ids_and_round_trips(
    spark, corpus_dir, corpus_texts, library
):
    expected = [
        (doc_id, len(ids := library.encode(text)), ids, True)
        for doc_id, text in corpus_texts.items()
    ]
    assert sorted(queries.piece_encoding(spark, corpus_dir).collect()) == expected


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("theinra  -=\r\n▁é日本", max_size=80), max_size=5))
def test_best_paths_match_sentencepiece_encodings(model, library, texts):
    ids, offsets = model.best_paths(model.normalise(pa.array(texts, pa.string())))
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == list(map(library.encode, texts))
    assert model.decode(ids, offsets) == [text.replace("▁", " ") for text in texts]


def test_chunking_preserves_encoding_when_pieces_span_every_boundary(
    spark, model, library
):
    rng = Random(4)
    random_texts = [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in ("ab", "ethinrsao", "-=", " a", "日本語")
    ]
    runs = [prefix + character * 301 for character in "a -" for prefix in ("", "x")]
    texts = [
        *random_texts,
        *runs,
        *runs,
        generate_text(0, 200),
        EDGE_CASE_TEXTS[5] * 9,
        "internationalization" * 20,
    ]
    encoded_df = encode_pieces(documents(spark, texts), model, chunk_chars=33)
    assert collect_by_doc_id(encoded_df, "piece_ids") == library.encode(texts)


def test_scan_finds_optimal_states_and_max_plus_is_associative():
    rng = np.random.default_rng(0)
    sizes = [1, 3, 2, 4, 3, 2, 3, 1]
    matrices = [rng.integers(-999, 0, shape) for shape in itertools.pairwise(sizes)]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(
                matrices, itertools.pairwise(states), strict=True
            )
        )

    best_score = max(map(score_path, itertools.product(*map(range, sizes))))
    right_fold = reduce(lambda acc, matrix: max_plus(matrix, acc), reversed(matrices))
    assert (
        score_path(boundary_states(matrices))
        == reduce(max_plus, matrices).item()
        == right_fold.item()
        == best_score
    )


def test_decodes_special_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁word")
    unknown_text = library.decode([0])
    cases = [
        (None, ""),
        ([], ""),
        ([1, word_id, 2], "word"),
        ([word_id, None, 10**6, -5], "word" + 3 * unknown_text),
    ]
    cases.append(([library.piece_to_id("<0xFF>")], "\N{REPLACEMENT CHARACTER}"))
    decoded = decode_pieces(
        make_dataframe(spark, cases, "piece_ids array<int>, wanted string"), model
    ).collect()
    assert [row.decoded for row in decoded] == [row.wanted for row in decoded]


def test_edge_case_rows(odd_docs, no_docs, model, library):
    actual = check_and_collect_by_text(
        decode_pieces(encode_pieces(odd_docs, model), model), "piece_ids", "decoded"
    )
    assert actual == {text: (library.encode(text or ""), text or "") for text in actual}
    assert encode_pieces(no_docs, model).collect() == []
    with pytest.raises(ValueError, match="at least 32"):
        encode_pieces(no_docs, model, chunk_chars=31)
