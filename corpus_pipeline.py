"""Turn raw documents into token ids for training: filter, strip boilerplate, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the data directory. Every stage but the last preserves
its input columns. Each result is materialized as Parquet, so a failure costs at most one stage.

Every stage processes long texts without truncation, returns no rows for empty input, and passes extra columns through
regardless of name, except for the two that the last stage adds. A stage that modifies a text updates ``n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchbook.functions.columns import column_named
from vouchbook.llm.decontamination import find_leaks
from vouchbook.llm.line_dedup import remove_boilerplate
from vouchbook.llm.near_duplicates import drop_near_duplicates
from vouchbook.llm.pieces import encode_pieces, load_piece_model
from vouchbook.llm.quality_rules import MIN_WORDS, apply_quality_rules
from vouchbook.llm.queries import PIECE_MODEL, tokenizer_path
from vouchbook.operators.skew import ensure_parallelism
from vouchbook.sources.tables import read_table
from vouchbook.workspace import materialize, new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's template lines, and drop documents that are too short, repetitive or lose too much text.

    The minimum length also applies after line removal. Among near-duplicates, whose lines all look like a template, one
    is kept intact. Null and empty texts are dropped, null sources form one group, a count equal to a threshold passes,
    and duplicate rows get the same result.
    """
    evaluated_df = apply_quality_rules(_pack_columns(docs), keep_one_copy=True)
    return _unpack_columns(
        evaluated_df.where(
            F.col("kept") & (F.col("n_words") - F.col("n_words_removed") >= MIN_WORDS)
        )
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, and drop documents that become too short as a result.

    Among near-duplicates across many sources, one is kept intact. An unmodified text is kept even if it is null, empty
    or short. Null sources form one group, and duplicate rows get the same result.
    """
    is_long_enough = F.col("text").rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")
    cleaned_df = remove_boilerplate(_pack_columns(docs), keep_one_copy=True)
    return _unpack_columns(
        cleaned_df.where((F.col("n_lines_removed") == 0) | is_long_enough)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near-duplicates.

    If several rows share that id, one with the longest text is kept. Null and empty texts, and rows with a null id, are
    never treated as duplicates of another document.
    """
    return drop_near_duplicates(ensure_parallelism(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase an item in the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept, an overlap equal to the threshold is a leak, and duplicate rows get the same result.
    """
    flagged_df = find_leaks(
        _pack_columns(ensure_parallelism(docs)), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.where(~F.col("contaminated")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece ``piece_ids`` and their count ``n_pieces``, replacing those columns if present.

    Null and empty texts have no pieces. Merge ties are broken as in the SentencePiece library. Duplicate rows are kept.
    """
    encoded_df = encode_pieces(
        ensure_parallelism(docs), load_piece_model(spark, tokenizer_path(PIECE_MODEL))
    )
    return encoded_df.withColumn("n_pieces", F.size("piece_ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    The first stage drops null and empty texts, and the third drops duplicate rows. Long texts are not truncated, null
    sources form one group, and rows with a null id are never treated as duplicates. Extra columns pass through
    regardless of name, except for the two that the last stage adds. Empty input returns no rows.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns, and nest the rest in a ``row`` struct to avoid name collisions."""
    fields = (
        F.lit("").alias(name) if name == "text" else column_named(name)
        for name in docs.columns
    )
    return docs.select("text", "source", F.struct(*fields).alias("row"))


def _unpack_columns(docs: DataFrame) -> DataFrame:
    """Restore the original columns from the ``row`` struct, with the updated text and its length."""
    row_schema = docs.schema["row"].dataType
    columns = {field.name: F.col("row")[field.name] for field in row_schema} | {
        "text": F.col("text")
    }
    if "n_chars" in columns and "n_lines_removed" in docs.columns:
        columns["n_chars"] = F.when(
            F.col("n_lines_removed") > 0, F.length("text")
        ).otherwise(columns["n_chars"])
    return docs.select(
        *(
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in row_schema
        )
    )
