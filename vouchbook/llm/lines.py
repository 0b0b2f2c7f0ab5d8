"""Find and remove lines duplicated across documents, using only native column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import (
    column_named,
    prevent_inlining,
    unique_column_name,
)
from vouchbook.llm.columns import let
from vouchbook.llm.selection import join_lookup
from vouchbook.operators.skew import lookup_join
from vouchbook.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def site_key(column: str) -> Column:
    """Return a non-null string key for a site column. Nulls map to a separate key that sorts last."""
    return F.coalesce(
        F.concat(F.lit("="), column_named(column).cast("string")), F.lit("unknown")
    )


def explode_hashed_lines(docs: DataFrame, page_key: Column, site: str) -> DataFrame:
    """Return one row per non-blank line, with its ``page``, ``site``, ``line_number``, ``line`` hash and ``n_words``.

    Lines are lowercased and their whitespace is collapsed before hashing. The result is a few percent of the corpus
    size, so all counting runs on it rather than on the texts.
    """
    normalised = F.lower(F.trim(F.regexp_replace("raw", r"\s(?:\s+|(?<!\x20))", " ")))
    n_spaces = F.octet_length("normalised") - F.octet_length(
        F.replace("normalised", F.lit(" "))
    )
    return materialize(
        docs.select(page_key.alias("page"), site_key(site).alias("site"), "text")
        .select(
            "page",
            "site",
            F.posexplode(F.split("text", "\n")).alias("line_number", "raw"),
        )
        .withColumn("normalised", prevent_inlining(normalised))
        .where(F.col("normalised") != "")
        .select(
            "page",
            "site",
            "line_number",
            F.xxhash64("normalised").alias("line"),
            (n_spaces + 1).alias("n_words"),
        )
    )


def exclude_representative_pages(
    lines: DataFrame,
    lines_to_remove: DataFrame,
    min_words: int,
    min_remaining_percent: int,
) -> DataFrame:
    """Filter ``lines_to_remove`` to exclude pages that must stay intact to preserve one copy of their content.

    Both inputs hold rows from ``explode_hashed_lines``. Near-duplicates make their own lines frequent, so stripping
    them would delete every copy of an article. A page is at risk if it would drop below ``min_words`` words or
    ``min_remaining_percent`` of its words. Each line removed from at-risk pages is assigned to the one losing the most
    distinct content, with ties broken by fewest total words, then smallest key. A page stays intact if its assigned
    lines total at least ``min_words`` words or half of its own, so a shared footer alone does not protect a page.
    """
    total_words = F.col("words")
    removed_words = F.col("lost")
    # Exact duplicates share a page key, so each of their lines appears once per copy.
    lines_to_remove = materialize(
        lines_to_remove.groupBy("page", "line_number", "line", "n_words").agg(
            F.count("*").alias("copies")
        )
    )
    distinct_line_words = F.aggregate(
        F.collect_set(F.struct("line", "n_words"))["n_words"],
        F.lit(0),
        lambda acc, x: acc + x,
    )
    removal_stats = lines_to_remove.groupBy("page").agg(
        F.sum("n_words").alias("lost"),
        distinct_line_words.alias("content"),
        F.max("copies").alias("copies"),
    )
    at_risk_pages = (
        removal_stats.join(
            lines.groupBy("page").agg(F.sum("n_words").alias("words")), "page"
        )
        .withColumn("words", total_words / F.col("copies"))
        .where(total_words >= min_words)
        .where(
            (total_words - removed_words < min_words)
            | (
                100 * (total_words - removed_words)
                < min_remaining_percent * total_words
            )
        )
    )
    representative_pages = (
        lookup_join(
            lines_to_remove,
            at_risk_pages.select("page", "content", "words"),
            "page",
            "inner",
        )
        .groupBy("line")
        .agg(
            F.min(F.struct(-F.col("content"), "words", "page", "n_words")).alias(
                "claim"
            )
        )
        .groupBy("claim.page", "claim.words")
        .agg(F.sum("claim.n_words").alias("claimed"))
        .where(F.col("claimed") >= F.least(F.lit(min_words), total_words / 2))
    )
    return lines_to_remove.join(representative_pages, "page", "left_anti")


def remove_lines(
    docs: DataFrame, page_key: Column, lines_to_remove: DataFrame
) -> DataFrame:
    """Remove the given ``explode_hashed_lines`` rows from the texts; add ``n_lines_removed`` and ``n_words_removed``.

    Each text is joined to an array of line numbers to remove instead of being exploded. The texts are shuffled only if
    those arrays are too large to broadcast.
    """
    removal_col = unique_column_name(docs, "loss")
    removals_by_page = (
        lines_to_remove.select("page", "line_number", "n_words")
        .distinct()
        .groupBy("page")
        .agg(
            F.struct(
                F.collect_list("line_number").alias("lines"),
                F.sum("n_words").alias("words"),
            ).alias(removal_col)
        )
    )
    line_numbers = F.col(removal_col)["lines"]

    def concat_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")

    output_columns = {
        "text": F.when(line_numbers.isNull(), F.col("text")).otherwise(
            let(F.split("text", "\n"), concat_remaining_lines)
        ),
        "n_lines_removed": F.coalesce(F.array_size(line_numbers), F.lit(0)).cast(
            "bigint"
        ),
        "n_words_removed": F.coalesce(F.col(removal_col)["words"], F.lit(0)),
    }
    return (
        join_lookup(docs, page_key, removals_by_page, 4 * F.size(line_numbers))
        .withColumns(output_columns)
        .drop(removal_col)
    )
