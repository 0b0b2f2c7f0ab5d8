"""Quality filters that flag short documents, repetitive documents, and those that are mostly host boilerplate."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import prevent_inlining
from vouchbook.llm.columns import digest, let, text_or_empty, with_fields
from vouchbook.llm.lines import (
    WORD_PATTERN,
    explode_hashed_lines,
    remove_lines,
    site_key,
    exclude_representative_pages,
)
from vouchbook.operators.skew import lookup_join

MIN_WORDS, MIN_REMAINING_PERCENT = 20, 30

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_DOUBLINGS = 3
_WINDOW_WORDS = 2**_WINDOW_DOUBLINGS


def apply_quality_rules(
    docs: DataFrame,
    *,
    host: str = "source",
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = 30,
    max_line_documents: int = 4,
    max_line_share: float | None = None,
    min_remaining_percent: int = MIN_REMAINING_PERCENT,
    keep_one_copy: bool = False,
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and add quality flags. No Python runs on the executors.

    Adds the ``with_text_metrics`` columns (for the original text), ``n_lines_removed``, ``n_words_removed`` and:

    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in repeated n-grams.
    - ``depleted``: less than ``min_remaining_percent`` of the words remain. A line is removed if it appears in more
      than ``max_line_documents`` of its host's distinct documents, regardless of host size. If ``max_line_share`` is
      set, the line must also appear in more than that fraction of them, so unrelated documents can affect the result.
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    With ``keep_one_copy``, among documents consisting mostly of the same boilerplate lines, one representative retains
    those lines and is not flagged as ``depleted``; see ``exclude_representative_pages``.

    Documents are counted by distinct text, so duplicate rows and exact copies do not inflate line frequencies and all
    get the same flags. A count equal to a threshold passes. Null hosts are grouped as one host. Null and empty texts
    are left unchanged and fail the word count check; long texts are not truncated. Other columns pass through unless
    overwritten by an added column of the same name. Empty input returns an empty DataFrame.
    """
    page_key = digest(F.concat_ws(":", F.xxhash64(site_key(host)), text_or_empty()))
    lines = explode_hashed_lines(docs, page_key, host)
    frequent_lines = _find_frequent_lines(lines, max_line_documents, max_line_share)
    lines_to_remove = lookup_join(lines, frequent_lines, ["site", "line"], "inner")
    if keep_one_copy:
        lines_to_remove = exclude_representative_pages(
            lines, lines_to_remove, min_words, min_remaining_percent
        )
    cleaned_docs = remove_lines(with_text_metrics(docs), page_key, lines_to_remove)
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    depleted = (
        100 * (n_words - F.col("n_words_removed")) < min_remaining_percent * n_words
    )
    return cleaned_docs.withColumns(
        {
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add per-document text metrics. Words are delimited by ASCII whitespace; a null text has no words.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words covered by an 8-gram that occurs more than once).
    """
    text = text_or_empty()
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS,
                let(_hash_ngrams(words), _count_repeated_words),
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return with_fields(
        docs,
        prevent_inlining(
            let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_metrics)
        ),
    )


def _find_frequent_lines(
    lines: DataFrame, max_documents: int, max_share: float | None
) -> DataFrame:
    """Return the (site, line) pairs whose document frequency exceeds the thresholds.

    Spark counts distinct pages in two stages, the first keyed by page, so a very large host is spread across all tasks.
    """
    page_count = F.count_distinct("page")
    candidates = (
        lines.groupBy("site", "line")
        .agg(page_count.alias("documents"))
        .where(F.col("documents") > max_documents)
    )
    if max_share is None:
        return candidates.select("site", "line")
    host_counts = lines.groupBy("site").agg(page_count.alias("host_documents"))
    frequent_lines = lookup_join(candidates, host_counts, "site", "inner").where(
        F.col("documents") > max_share * F.col("host_documents")
    )
    return frequent_lines.select("site", "line")


def _hash_ngrams(words: Column) -> Column:
    """Compute a 64-bit hash of each n-gram by hashing pairs of words, then pairs of those hashes, and so on."""

    def hash_adjacent_pairs(width: int, ngrams: Column) -> Column:
        n_pairs = F.size(ngrams) - width
        return F.zip_with(
            F.slice(ngrams, 1, n_pairs),
            F.slice(ngrams, width + 1, n_pairs),
            lambda a, b: F.xxhash64(a, b),
        )

    for level in range(_WINDOW_DOUBLINGS):
        words = let(words, partial(hash_adjacent_pairs, 2**level))
    return words


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, given the n-gram hashes in ``windows``.

    Sorting makes equal hashes adjacent. Most texts have no duplicate n-grams and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    indexed_ngrams = F.transform(
        windows,
        lambda ngram_hash, start: F.struct(
            ngram_hash.alias("hash"), start.alias("start")
        ),
    )
    return F.when(
        _count_duplicates(windows) > 0,
        let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))
