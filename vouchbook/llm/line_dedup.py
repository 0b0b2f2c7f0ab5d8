"""Remove boilerplate lines that appear across many sites, such as licences, banners and buttons."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.llm.columns import digest, text_or_empty
from vouchbook.llm.lines import (
    explode_hashed_lines,
    remove_lines,
    exclude_representative_pages,
)
from vouchbook.llm.quality_rules import MIN_REMAINING_PERCENT, MIN_WORDS
from vouchbook.operators.skew import lookup_join
from vouchbook.workspace import materialize

# Sketch estimates within this many standard errors of the threshold need an exact recount.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    *,
    site: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 10,
    copies_count_once: bool = True,
    keep_one_copy: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``; add ``n_lines_removed, n_words_removed``.

    Matching normalises case and whitespace. Remaining lines, including blank ones, keep their order and content. With
    ``copies_count_once``, a line must also appear in at least ``min_sites`` distinct texts: stripping a mirrored text
    from every site would lose its content, whereas document deduplication keeps one copy. ``keep_one_copy`` also
    protects near-duplicates by leaving one of them intact; see ``exclude_representative_pages``.

    Null and empty texts are unchanged, boilerplate-only texts become empty, and long texts are not truncated. Null
    sites count as one site. Duplicate rows are preserved and get the same result. Other columns pass through unless
    overwritten by an output column. Empty input returns no rows.
    """
    page_key = digest(text_or_empty())
    lines = explode_hashed_lines(docs, page_key, site)
    boilerplate = find_cross_site_lines(
        lines,
        min_sites,
        sketch_bits,
        ("site", "page") if copies_count_once else ("site",),
    )
    lines_to_remove = lookup_join(lines, boilerplate, "line", "inner")
    if keep_one_copy:
        lines_to_remove = exclude_representative_pages(
            lines, lines_to_remove, MIN_WORDS, MIN_REMAINING_PERCENT
        )
    return remove_lines(docs, page_key, lines_to_remove)


def find_cross_site_lines(
    occurrences: DataFrame,
    min_sites: int,
    sketch_bits: int = 10,
    distinct_cols: Sequence[str] = ("site",),
) -> DataFrame:
    """Return each ``line`` with at least ``min_sites`` distinct values in every column of ``distinct_cols``.

    Each task pre-aggregates a line's values into HyperLogLog sketches of at most ``2 ** sketch_bits`` registers, which
    are then merged, so even the most frequent line shuffles only one small row per task. Exact counts are computed only
    for lines whose lowest estimate is near the threshold.
    """
    margin = 1 + _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    estimate = F.array_min(
        F.array(
            *(
                F.hll_sketch_estimate(F.hll_sketch_agg(name, sketch_bits))
                for name in distinct_cols
            )
        )
    )
    estimates = occurrences.groupBy("line").agg(estimate.alias("spread"))
    candidates = materialize(
        estimates.where(F.col("spread") >= int(min_sites / margin))
    )
    is_above_margin = F.col("spread") > min_sites * margin
    confirmed = (
        lookup_join(occurrences, candidates.where(~is_above_margin), "line", "inner")
        .groupBy("line")
        .agg(
            F.array_min(F.array(*map(F.count_distinct, distinct_cols))).alias("spread")
        )
        .where(F.col("spread") >= min_sites)
    )
    return candidates.where(is_above_margin).unionByName(confirmed).select("line")
