"""Finding documents that quote or paraphrase the items of a benchmark, which would inflate a model's test scores."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import sum_or_zero, unique_column_name
from vouchbook.llm.columns import digest, text_or_empty
from vouchbook.llm.latent_space import LatentSpace, fit_latent_space, hashes_to_term_ids
from vouchbook.llm.passage_search import CELL_WORDS, PassageSearch
from vouchbook.llm.ragged import (
    counts_to_offsets,
    counts_to_group_ids,
    positions_within_groups,
    concat_ranges,
)
from vouchbook.llm.selection import join_lookup
from vouchbook.llm.tasks import Columns, add_text_features
from vouchbook.llm.words import Words, split_normalized_words
from vouchbook.workspace import materialize_with_metrics, new_scratch_path

_LEAKS_TYPE = "array<struct<item_id bigint, overlap double, answer_found boolean, near_word bigint>>"
_LEAK_BYTES = 48
_MAX_PART_WORDS = 64
_SLICE_BYTES = 2**20
_SCREENED_AT_ONCE, _ALIGNED_AT_ONCE = 2048, 256
_SLOTS_PER_PART = 1024

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LeakRule:
    """When a passage gives an item away.

    A window is a candidate if its cosine with an item exceeds ``min_cosine``, or if it nearly coincides with a snippet
    of the item; see ``passage_search``. Its surroundings are then compared with the item word by word:

    - An excerpt of ``min_excerpt_words`` words in a row is a leak, and so is the whole of a shorter item. In a script
      without spaces, a character is half a word.
    - The *overlap* is the item's share in the longest common subsequence, where rare words count for more. An overlap
      of ``min_overlap`` is a leak. ``min_overlap_with_answer`` is enough if the answer stands there word for word; an
      item without an answer has its last ``closing_words`` as one.

    No item is too short to be searched for, but a match is put down to chance if its words have under ``min_surprise``
    nats by their frequency in the corpus; the default is one chance in 200 billion. A question that is commoner than
    that is taken together with its answer. Items that even then could never leak are named in a warning.
    """

    min_cosine: float = 0.6
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    closing_words: int = 5
    min_excerpt_words: int = 10
    min_surprise: float = 26.0


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    space: LatentSpace | None = None,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``: each leaked ``item_id`` with its best ``overlap``, and where that is.

    The benchmark has an integer ``item_id``, ``text`` and optionally ``answer``. All windows of every whole text are
    searched in a latent ``space``, by default one that is fitted to both tables; case and punctuation are ignored.
    Items of over 64 words are searched in overlapping parts, any of which can leak. The items travel to the documents
    in blocks of about ``block_bytes`` of text, one pass each, and between passes only the leaks are stored.

    Null and empty texts, on either side, match nothing. Repeated documents all stay, repeated items count once, and of
    equally good places the first is named. Other columns pass through unless an added one takes their name. An empty
    benchmark leaves every document clean, and an empty corpus gives no rows.
    """
    answer = (
        F.coalesce(F.col("answer").cast("string"), F.lit(""))
        if "answer" in benchmark.columns
        else F.lit("")
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty(), answer
    ).toDF("item_id", "text", "answer")
    size = sum_or_zero(F.octet_length("text") + F.octet_length("answer"))
    items, measured = materialize_with_metrics(items.distinct(), size=size)
    space = space or fit_latent_space([docs, items])
    n_blocks = max(math.ceil(measured["size"] / block_bytes), 1)
    latest = unique_column_name(docs, "leaks")
    earlier = unique_column_name(docs, "earlier")

    def searched(rows: DataFrame, number: int) -> DataFrame:
        block = _BenchmarkBlock(
            items.where(F.pmod(F.xxhash64("item_id"), n_blocks) == number).toArrow(),
            space,
            rule,
        )
        if block.too_common:
            _log.warning(
                "The words of these items are too common to be told from chance: %s",
                block.too_common,
            )
        return add_text_features(
            rows, block.search, f"{latest} {_LEAKS_TYPE}", _SLICE_BYTES
        )

    leaks = F.col(latest)
    if n_blocks > 1:
        folder = new_scratch_path(docs.sparkSession, "leaks")
        page = digest(text_or_empty())
        for number in range(1, n_blocks):
            found = searched(docs.select("text"), number).select(
                "text", F.explode(latest).alias("leak")
            )
            found.select(page.alias("page"), "leak").write.parquet(
                f"{folder}/block={number}"
            )
        by_page = (
            docs.sparkSession.read.parquet(folder)
            .groupBy("page")
            .agg(F.collect_set("leak").alias(earlier))
        )
        docs = join_lookup(docs, page, by_page, _LEAK_BYTES * F.size(earlier))
        leaks = F.coalesce(F.concat(latest, earlier), leaks)
    added = {"contaminated": F.size(leaks) > 0, "leaks": F.sort_array(leaks)}
    return searched(docs, 0).withColumns(added).drop(latest, earlier)


def common_subsequence_weights(
    queries: np.ndarray, weights: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """For each column, the weight of the heaviest subsequence of the query that the span has too."""
    best = np.zeros((len(spans) + 1, spans.shape[1]), weights.dtype)
    for word, weight in zip(queries, weights, strict=True):
        np.maximum(best[1:], best[:-1] + (spans == word) * weight, out=best[1:])
        np.maximum.accumulate(best, axis=0, out=best)
    return best[-1]


class _BenchmarkBlock:
    """Some of the benchmark, cut into parts and embedded, ready to be searched for inside a task."""

    def __init__(self, items: pa.Table, space: LatentSpace, rule: LeakRule):
        question, answer = (
            items[name].combine_chunks().cast(pa.string())
            for name in ("text", "answer")
        )
        is_common = (
            space.surprise_of(split_normalized_words(question)) < rule.min_surprise
        )
        words = split_normalized_words(
            pc.if_else(
                is_common, pc.binary_join_element_wise(question, answer, " "), question
            )
        )
        hashes = words.hashes()
        answers = split_normalized_words(answer)
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._item_sizes = words.counts
        self._surprise = space.surprise_of(words)
        can_leak = self._surprise >= rule.min_surprise
        self.too_common = [
            self._ids[item] for item in np.flatnonzero(~can_leak & (words.counts > 0))
        ]
        stated = np.split(answers.hashes(), answers.offsets[1:-1])
        whole = np.split(hashes, words.offsets[1:-1])
        self._answers = [
            a if len(a) else text[-rule.closing_words :]
            for a, text in zip(stated, whole, strict=True)
        ]

        self._items, places, self._sizes = _split_items_into_parts(
            words, can_leak, shared=2 * rule.min_excerpt_words - 1
        )
        self._words, self._starts = hashes[places], counts_to_offsets(self._sizes)[:-1]
        self._weights = space.idf[hashes_to_term_ids(self._words)]
        # Lengths of runs are counted in half words.
        self._halves = 2 - words.are_unspaced()[places].astype(np.int16)
        part_halves = np.diff(
            counts_to_offsets(self._halves)[counts_to_offsets(self._sizes)]
        )
        self._excerpt_halves = np.minimum(part_halves, 2 * rule.min_excerpt_words)
        self._idf, self._part_weights = space.idf, np.bincount(
            counts_to_group_ids(self._sizes), self._weights
        )
        self._may_have = np.zeros((len(self._sizes), _SLOTS_PER_PART), bool)
        self._may_have[
            counts_to_group_ids(self._sizes),
            hashes_to_term_ids(self._words) % _SLOTS_PER_PART,
        ] = True

        # A part of an item with an answer is asked for twice: alone, and together with that answer.
        gists = space.embed(self._words, self._sizes)
        answered = np.flatnonzero(answers.counts[self._items])
        with_answers = (
            gists[answered]
            + space.embed(answers.hashes(), answers.counts)[self._items[answered]]
        )
        self._search = PassageSearch(
            space,
            hashes_to_term_ids(self._words),
            self._sizes,
            np.minimum(self._sizes, rule.min_excerpt_words),
            np.vstack([gists, with_answers]),
            np.append(np.arange(len(gists)), answered),
            rule.min_cosine,
        )

    def search(self, texts: pa.Array) -> Columns:
        """The leaks in each text."""
        words = split_normalized_words(texts)
        hashes = words.hashes()
        leaks: list[dict] = [{} for _ in range(len(texts))]
        for text, place, part in self._search.candidates(
            terms := hashes_to_term_ids(hashes), words.counts
        ):
            first = words.offsets[text]
            reach = self._sizes[part]
            begin = np.maximum(first + place - reach, first)
            end = np.minimum(
                first + place + 2 * CELL_WORDS + reach, words.offsets[text + 1]
            )
            lots = _split_into_batches(np.argsort(reach), _SCREENED_AT_ONCE)
            hopeful = np.concatenate(
                [
                    some[self._may_leak(terms, begin[some], end[some], part[some])]
                    for some in lots
                ]
            )
            for some in filter(len, _split_into_batches(hopeful, _ALIGNED_AT_ONCE)):
                for row, item_id, merit in self._confirmed(
                    words, hashes, *(a[some] for a in (text, begin, end, part))
                ):
                    leaks[row][item_id] = max(merit, leaks[row].get(item_id, merit))
        return [
            [
                [(item, *merit[:2], -merit[2]) for item, merit in known.items()]
                for known in leaks
            ]
        ]

    def _may_leak(
        self, terms: np.ndarray, begin: np.ndarray, end: np.ndarray, part: np.ndarray
    ) -> np.ndarray:
        """Whether each span could have an excerpt or enough overlap in any order. This errs only towards yes."""
        span = counts_to_group_ids(end - begin)
        own = terms.take(concat_ranges(begin, end - begin))
        shared = np.flatnonzero(
            self._may_have.take(
                part.take(span) * _SLOTS_PER_PART + own % _SLOTS_PER_PART
            )
        )
        span = span.take(shared)
        shares = (
            np.bincount(span, self._idf.take(own.take(shared)), len(part))
            / self._part_weights[part]
        )
        may_leak = shares.round(4) >= min(
            self._rule.min_overlap, self._rule.min_overlap_with_answer
        )
        further = (
            np.minimum(self._sizes[part], self._rule.min_excerpt_words).take(span) - 1
        )
        may_leak[
            span[
                shared.take(np.arange(len(shared)) + further, mode="clip") - shared
                == further
            ]
        ] = True
        return may_leak

    def _confirmed(
        self,
        words: Words,
        hashes: np.ndarray,
        text: np.ndarray,
        begin: np.ndarray,
        end: np.ndarray,
        part: np.ndarray,
    ) -> Iterator[tuple[int, int, tuple]]:
        """The text and item of each candidate that is a leak, and its overlap, answer and place in order of merit."""
        rule = self._rule
        first = words.offsets[text]
        last = words.offsets[text + 1]
        overlaps, is_excerpt, run_ends = self._align(
            _columns(hashes, begin, end - begin), part
        )
        is_telling = overlaps * self._surprise[self._items[part]] >= rule.min_surprise
        is_leak = is_excerpt | is_telling & (overlaps >= rule.min_overlap)
        for k in np.flatnonzero(
            is_leak | is_telling & (overlaps >= rule.min_overlap_with_answer)
        ):
            item = self._items[part[k]]
            answer = self._answers[item]
            reach = min(end[k] + self._item_sizes[item] + len(answer), last[k])
            answered = answer.tobytes() in hashes[begin[k] : reach].tobytes()
            if answered or is_leak[k]:
                yield text[k], self._ids[item], (
                    float(overlaps[k]),
                    answered,
                    int(first[k] - begin[k] - run_ends[k]),
                )

    def _align(self, spans: np.ndarray, part: np.ndarray) -> Columns:
        """Each span's overlap with its part, whether it has an excerpt, and where their longest common run ends."""
        starts = self._starts[part]
        sizes = self._sizes[part]
        words, weights, halves = (
            _columns(own, starts, sizes)
            for own in (self._words, self._weights, self._halves)
        )
        overlaps = common_subsequence_weights(
            words, weights / weights.sum(axis=0, dtype=np.float64), spans
        )
        runs, longest = np.zeros((2, len(spans) + 1, len(part)), np.int16)
        for word, length in zip(words, halves, strict=True):
            runs[1:] = (runs[:-1] + length) * (spans == word)
            np.maximum(longest, runs, out=longest)
        return (
            overlaps.round(4),
            longest.max(axis=0) >= self._excerpt_halves[part],
            longest.argmax(axis=0) - 1,
        )


def _split_items_into_parts(
    words: Words, wanted: np.ndarray, shared: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The item of each part, the numbers of all parts' words, and how many each has.

    Neighbouring parts share so many words that every excerpt lies whole in one of them.
    """
    counts = -(-words.counts // _MAX_PART_WORDS) * wanted
    item = counts_to_group_ids(counts)
    part = positions_within_groups(counts)
    overlap = np.minimum(shared, words.counts[item])
    first = words.offsets[item]
    rest = words.counts[item] - overlap
    begin = first + rest * part // counts[item]
    end = first + rest * (part + 1) // counts[item] + overlap
    return item, concat_ranges(begin, end - begin), end - begin


def _split_into_batches(values: np.ndarray, size: int) -> list[np.ndarray]:
    return np.array_split(values, len(values) // size + 1)


def _columns(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of an array as the columns of a matrix, filled up with zeros."""
    place = np.arange(sizes.max())[:, None]
    return values.take(starts + place, mode="clip") * (place < sizes)
