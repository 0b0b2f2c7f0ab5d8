"""Test the array helpers against pure Python reference implementations."""

import itertools
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.llm.corpus import documents
from tests.support.compare import assert_same_rows, collect_sorted_column
from tests.support.sheets import make_dataframe
from vouchbook.llm import tasks
from vouchbook.llm.labels import get_valid_labels
from vouchbook.llm.ragged import slices_by_size, sum_rows
from vouchbook.llm.selection import BROADCAST_IDS_SETTING, filter_by_ids
from vouchbook.llm.words import (
    split_normalized_words,
    split_on_whitespace,
    split_words_and_punctuation,
)

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def extract_word_lists(words):
    flat_words = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    return [flat_words[start:end] for start, end in itertools.pairwise(words.offsets)]


@deterministic_settings
@given(
    st.lists(st.text("aaaaab\0é\N{GLOWING STAR}. \n\x0b\x1f", max_size=60), min_size=1)
)
def test_words_are_split_on_whitespace_and_hashed_in_full(texts):
    words = split_on_whitespace(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert extract_word_lists(words) == expected
    flat_words = list(itertools.chain(*expected))
    hashes = words.hashes().tolist()
    assert (
        len(set(flat_words))
        == len(set(hashes))
        == len(set(zip(flat_words, hashes, strict=True)))
    )


def test_punctuation_is_dropped_or_tokenized_separately():
    texts = pa.array(["¿ÑANDÚ’s 42—no?!", ""])
    assert extract_word_lists(split_normalized_words(texts)) == [
        ["ñandú", "s", "42", "no"],
        [],
    ]
    assert extract_word_lists(split_words_and_punctuation(texts)) == [
        ["¿", "ÑANDÚ", "’", "s", "42", "—", "no", "?!"],
        [],
    ]


@deterministic_settings
@given(st.lists(st.integers(0, 50)), st.integers(1, 40))
def test_slices_cover_all_items_within_the_limit(sizes, limit):
    chunks = [
        sizes[chunk_slice] for chunk_slice in slices_by_size(np.array(sizes), limit)
    ]
    assert list(itertools.chain(*chunks)) == sizes
    assert all(sum(chunk) - max(chunk) <= limit for chunk in chunks)


@deterministic_settings
@given(st.lists(st.sampled_from([0, 1, 2, 64, 65, 200])))
def test_rows_are_summed_by_group(counts):
    table = np.arange(21.0).reshape(7, 3)
    row_indices = np.random.default_rng(0).integers(7, size=sum(counts))
    expected = [
        table[group].sum(axis=0).tolist()
        for group in np.split(row_indices, np.cumsum(counts, dtype=int))[:-1]
    ]
    assert sum_rows(table, row_indices, np.array(counts, int)).tolist() == expected


def test_sums_over_partitions_count_a_retried_task_once(spark, monkeypatch):
    def iter_partial_sums(batches):
        yield from (
            np.arange(20_000) * batch["id"].to_numpy().sum() for batch in batches
        )
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise RuntimeError("made-up failure")

    monkeypatch.setattr(tasks, "_TASKS_PER_SUBTOTAL", 2)
    total = tasks.sum_over_partitions(
        spark.range(0, 100, numPartitions=5), iter_partial_sums, 20_000
    )
    assert total.tolist() == (np.arange(20_000) * 4_950).tolist()


def test_ids_are_broadcast_only_up_to_row_count_threshold(spark, configure, capsys):
    configure({BROADCAST_IDS_SETTING: 2, "spark.sql.autoBroadcastJoinThreshold": -1})
    for count in (2, 3):
        remaining_df = filter_by_ids(
            documents(spark, "abcde"), spark.range(count), "anti"
        )
        remaining_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == (count == 2)
        assert collect_sorted_column(remaining_df, "doc_id") == list(range(count, 5))


def test_drops_null_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
    ]
    assert_same_rows(
        get_valid_labels(make_dataframe(spark, rows, "doc_id bigint, label int")),
        [(1, 1), (2, 0)],
    )
