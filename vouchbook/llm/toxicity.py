"""Toxicity scoring with a recurrent network applied to the full text of each document."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.llm.columns import text_or_empty
from vouchbook.llm.labels import get_valid_labels
from vouchbook.llm.tasks import add_text_features
from vouchbook.llm.toxicity_model import ToxicityModel, train_model
from vouchbook.workspace import materialize


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    documents_per_class: int = 3000,
    bytes_per_class: int = 10 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a bounded sample of the documents whose ``doc_id`` has a ``label`` (1 is toxic).

    Whole documents are sampled in order of their hashed ids until a class reaches ``documents_per_class`` documents or
    ``bytes_per_class`` bytes of text. Sampling uses only document sizes to avoid shuffling the text.

    Null and conflicting labels are ignored, and duplicate rows count once. If either class has no examples, every
    text that contains words gets the same score: close to the only label seen, or 1/3 if there are no labels.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    doc_sizes = texts.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("size"))
    labelled = materialize(
        doc_sizes.where(F.col("size").between(1, bytes_per_class)).join(
            get_valid_labels(labels), "doc_id"
        )
    )
    label_by_doc_id = {}
    for label in (0, 1):
        ordered = labelled.where(F.col("label") == label).orderBy(
            F.xxhash64("doc_id", F.lit(seed)), "doc_id"
        )
        candidates = ordered.limit(documents_per_class).toArrow()
        n_within_budget = np.searchsorted(
            np.cumsum(candidates["size"]), bytes_per_class, side="right"
        )
        label_by_doc_id |= dict.fromkeys(
            candidates["doc_id"][:n_within_budget].to_pylist(), label
        )
    sampled_labels = docs.sparkSession.createDataFrame(
        list(label_by_doc_id.items()), "doc_id bigint, label int"
    )
    sample = texts.join(F.broadcast(sampled_labels), "doc_id").distinct().toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return train_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``n_windows`` and ``worst_word``, the word index at which the highest-scoring window starts.

    A bidirectional gated recurrent network with attention scores sliding windows of 32 words that overlap by 8. The
    document score is the maximum window score, so it does not depend on document length or where the abuse occurs.
    Ties go to the first window. Features include words and their character n-grams, to cover unseen inflections.

    Null texts and texts without words score 0 and have a null ``worst_word``. Duplicate rows are preserved, other
    columns pass through unless an added column has the same name, and an empty input returns no rows.
    """
    return add_text_features(
        docs, model.score, "score double, n_windows bigint, worst_word bigint"
    )
