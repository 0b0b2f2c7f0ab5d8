"""Predefined corpus queries over a data directory's ``documents``, ``pages``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchbook.llm.decontamination import find_leaks
from vouchbook.llm.labels import held_out
from vouchbook.llm.language_model import fit_language_model, score_fluency
from vouchbook.llm.line_dedup import remove_boilerplate
from vouchbook.llm.merkle_proofs import proof_digest, verify_rows
from vouchbook.llm.merkle_tree import build_manifest
from vouchbook.llm.near_duplicates import near_duplicate_groups
from vouchbook.llm.pieces import encode_pieces, load_piece_model
from vouchbook.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_statistics,
)
from vouchbook.llm.quality_rules import apply_quality_rules
from vouchbook.llm.secret_scan import (
    INFERRED_KIND,
    PATTERNS,
    find_secrets,
    learn_formats,
    extract_credentials,
)
from vouchbook.llm.token_alignment import (
    align_tokens,
    count_links,
    load_tokenizer_pair,
    score_links,
)
from vouchbook.llm.token_files import read_token_files, write_token_files
from vouchbook.llm.toxicity import fit_toxicity_model, score_toxicity
from vouchbook.llm.url_filter import filter_urls, create_rule_table
from vouchbook.operators.skew import ensure_parallelism
from vouchbook.sources.tables import read_table
from vouchbook.workspace import materialize, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality. Scores of 0.3 or higher are predicted positive."""
    doc_stats = materialize(
        with_statistics(_read_documents(spark, data_dir)).select("doc_id", "statistics")
    )
    model = fit_quality_model(
        doc_stats, _read_training_labels(spark, data_dir, "quality")
    )
    return score_quality(doc_stats, model).select(*_prediction_columns(0.3))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per pattern, a digest of the pattern-matched spans, and all secret spans."""
    docs = _read_documents(spark, data_dir)
    secrets = F.col("secrets")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter(secrets, lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(docs, learn_formats(extract_credentials(docs), docs)).select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        F.sha2(
            format_spans(
                F.filter(secrets, lambda secret: secret["kind"] != INFERRED_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        count_secrets(INFERRED_KIND),
        F.array_max(secrets["log_odds"]).alias("highest_log_odds"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it leaks."""
    leaks = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks.select("doc_id", "contaminated", "leaks")


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=2
    )
    checksum = F.crc32("token_bytes").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the position of its most toxic window."""
    labels = _read_training_labels(spark, data_dir, "toxic")
    model = fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)
    return score_toxicity(_read_documents(spark, data_dir), model).select(
        *_prediction_columns(0.5), "n_windows", "worst_word"
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = load_piece_model(spark, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = _read_documents(spark, data_dir).withColumn(
        "checksum", F.xxhash64(F.coalesce("text", F.lit("")))
    )
    return encode_pieces(docs, model, decode=True).select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_pieces"),
        "piece_ids",
        (F.xxhash64("decoded") == F.col("checksum")).alias("round_trip"),
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and perplexity under a masked language model of the whole corpus."""
    model = fit_language_model(read_table(spark, data_dir, "documents"))
    scored = score_fluency(_read_documents(spark, data_dir), model)
    return scored.select("doc_id", "n_tokens", "log_likelihood", "perplexity")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, returning each cleaned text and its removed line and word counts."""
    cleaned = remove_boilerplate(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines_removed", "n_words_removed")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_cols = (
        "base_failed",
        "kept",
        "depleted",
        "n_lines_removed",
        "n_words_removed",
    )
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", *metric_cols, *result_cols
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative to keep."""
    return near_duplicate_groups(_read_documents(spark, data_dir)).drop("n_rows")


def manifest_proofs(
    spark: SparkSession, data_dir: str, presented: DataFrame | None = None
) -> DataFrame:
    """Build the corpus's Merkle manifest and verify each document, or each row of ``presented``, against it."""
    docs = read_table(spark, data_dir, "documents")
    proofs = verify_rows(docs if presented is None else presented, build_manifest(docs))
    proof_sha256 = proof_digest("proof").alias("proof_sha256")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_sha256, "folded_root", "verified"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by the longest rule matching its URL, falling back to its aliases."""
    rules = create_rule_table(
        spark, block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"]
    )
    results = filter_urls(read_table(spark, data_dir, "pages"), rules)
    return results.select(
        "page_id", "host", "path", "rule", "verdict", "alias_group", "blocked_by"
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    tokenizers = load_tokenizer_pair(
        spark,
        *(
            tokenizer_path(name, tokenizer_dir)
            for name in (BYTE_TOKENIZER, PIECE_MODEL)
        ),
    )
    aligned = align_tokens(
        _read_documents(spark, data_dir), tokenizers, ["groups", "links"]
    )
    count_cols = ("n_a", "n_b", "n_groups")
    groups_sha256 = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    materialized = materialize(
        aligned.select("doc_id", *count_cols, "links", groups_sha256)
    )
    n_links = F.size("links").cast("bigint").alias("n_links")
    scored = score_links(
        materialized.select("*", n_links), count_links(materialized, tokenizers)
    )
    return scored.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


QUERIES = (
    quality_verdicts,
    quality_scores,
    toxicity_scores,
    fluency_scores,
    secret_spans,
    texts_without_boilerplate,
    duplicate_groups,
    benchmark_leaks,
    piece_encoding,
    token_file_index,
    tokenizer_alignment,
    url_verdicts,
    manifest_proofs,
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~held_out())
        .select("doc_id", F.col(column).alias("label"))
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
