import math
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    check_and_collect_by_text,
)
from tests.llm.slopes import assert_gradient
from vouchbook.llm import language_model, queries
from vouchbook.llm.language_model import fit_language_model, score_fluency
from vouchbook.llm.optimizer import scatter_add_rows
from vouchbook.llm.token_tree import TokenTree
from vouchbook.llm.window_network import WindowNetwork
from vouchbook.llm.words import split_words_and_punctuation


def generate_sentences(seed, count):
    """Generate sentences with one verb per subject, so subjects need right context to predict and verbs need left."""
    rng = Random(seed)
    return " ".join(
        f"subject{pair_id} verb{pair_id} ."
        for pair_id in rng.choices(range(6), k=count)
    )


def test_uses_bidirectional_context_on_held_out_text(spark):
    model = fit_language_model(
        documents(spark, [generate_sentences(seed, 2_000) for seed in range(150)])
    )
    held_out = generate_sentences(-1, 100)
    shuffled = " ".join(Random(0).sample(held_out.split(), 300))
    fluent_perplexity, shuffled_perplexity = collect_by_doc_id(
        score_fluency(documents(spark, [held_out, shuffled]), model), "perplexity"
    )
    best_unidirectional_perplexity = 6 ** (1 / 3)
    assert (
        fluent_perplexity < 0.7 * best_unidirectional_perplexity
        and shuffled_perplexity > 10
    )


def test_untrained_model_matches_unigram_frequencies_of_head_and_tail_tokens(spark):
    rng = Random(0)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(200))
        for _ in range(8)
    ]
    model = fit_language_model(
        documents(spark, texts), head_tokens=12, n_classes=5, epochs=0
    )
    counts = Counter(" ".join(texts).split())
    assert len(model.vocabulary.tokens) <= 12 and len(
        model.vocabulary.tokens
    ) + model.tail.count() == len(counts)
    texts.append("w1 unseen")
    total = 1_600 + len(model.vocabulary.id_counts) - model.vocabulary.n_own
    expected = [
        sum(math.log(max(counts[word], 1) / total) for word in text.split())
        for text in texts
    ]
    assert collect_by_doc_id(
        score_fluency(documents(spark, texts), model), "log_likelihood"
    ) == pytest.approx(expected)


def test_context_distinguishes_words_within_a_class(spark):
    model = fit_language_model(
        documents(spark, [generate_sentences(seed, 1_000) for seed in range(30)]),
        n_classes=1,
    )
    assert len(model.network.tree.class_counts) == 1
    texts = [
        f". subject{subject} verb{verb} ." for subject in range(6) for verb in range(6)
    ]
    scores = np.reshape(
        collect_by_doc_id(
            score_fluency(documents(spark, texts), model), "log_likelihood"
        ),
        (6, 6),
    )
    assert (
        scores.argmax(axis=0).tolist()
        == scores.argmax(axis=1).tolist()
        == list(range(6))
    )


def test_training_is_partition_invariant_and_beats_unigram_baseline(
    spark, test_data, monkeypatch
):
    monkeypatch.setattr(language_model, "_FIRST_SHARD_TOKENS", 2**16)
    docs = spark.read.parquet(str(test_data / "sf0.01/documents.parquet"))
    train_df = docs.where("doc_id % 10 > 0")
    held_out_df = docs.where("doc_id % 10 = 0")
    single_partition_model, multi_partition_model = (
        fit_language_model(train_df.repartition(n)) for n in (1, 64)
    )
    np.testing.assert_array_equal(
        single_partition_model.network.flat(), multi_partition_model.network.flat()
    )
    trained_perplexity, untrained_perplexity = (
        np.median(collect_by_doc_id(score_fluency(held_out_df, model), "perplexity"))
        for model in (multi_partition_model, fit_language_model(train_df, epochs=0))
    )
    assert trained_perplexity < 0.7 * untrained_perplexity


def test_trained_model_scores_match_per_token_reference(spark):
    rng = Random(1)
    texts = [
        f"{generate_sentences(n, 40)} w{int(rng.paretovariate(0.4))} {generate_sentences(-n, 2)}"
        for n in range(150)
    ]
    model = fit_language_model(documents(spark, texts), head_tokens=20, n_classes=4)
    weights = model.network.parameters
    vocabulary = model.vocabulary
    classes = model.network.tree.classes.tolist()
    counts = Counter(" ".join(texts).split())
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    assert (
        np.abs(weights["forks"]).max() > 0.5 and model.tail.where("count > 1").count()
    )

    def get_token_id(word):
        token_hash = int(
            split_words_and_punctuation(pa.array([word])).hashes().view(np.int64)[0]
        )
        return ranks.get(
            token_hash, len(ranks) + token_hash % (len(classes) - len(ranks))
        )

    def compute_log_probability(word, context_words):
        context = [
            weights["embeddings"][get_token_id(context_word) if context_word else -1]
            for context_word in context_words
        ]
        hidden = np.maximum(
            weights["hidden"] @ np.concatenate(context) + weights["hidden_bias"][:, 0],
            0,
        )
        exp_logits = np.exp(
            weights["output"] @ hidden + weights["output_bias"][:, 0].astype(float)
        )
        token_id = get_token_id(word)
        probability = exp_logits[classes[token_id]] / exp_logits.sum()
        class_start = classes.index(classes[token_id])
        node = classes.count(classes[token_id]) + token_id - class_start
        while node > 1:
            parent = class_start + node // 2
            right_logit = (
                weights["forks"][parent] @ np.tanh(weights["cue"] @ hidden)
                + model.network.fork_biases[parent]
            )
            probability = probability / (
                1 + math.exp(-right_logit if node % 2 else right_logit)
            )
            node = node // 2
        return math.log(
            probability * max(counts[word], 1) / vocabulary.id_counts[token_id]
        )

    def compute_log_likelihood(text):
        words = [None, None, *text.split(), None, None]
        return sum(
            compute_log_probability(w, words[n - 2 : n] + words[n + 1 : n + 3])
            for n, w in enumerate(words)
            if w
        )

    eval_texts = [*texts[:30], "verb1 unseen . subject2", "."]
    actual = collect_by_doc_id(
        score_fluency(documents(spark, eval_texts), model), "log_likelihood"
    )
    assert actual == pytest.approx(
        list(map(compute_log_likelihood, eval_texts)), rel=1e-4
    )


def test_training_blocks_contain_each_token_once_regardless_of_batch_boundaries(
    monkeypatch,
):
    monkeypatch.setattr(language_model, "_SHUFFLED_TOKENS", 64)
    stream = np.array([999, 999, *range(500)], np.uint16)
    batches = (
        pa.record_batch({"ids": [chunk.tobytes()]})
        for chunk in np.split(stream, [3, 70, 400])
    )
    sequences = np.vstack(list(language_model._iter_sequence_blocks(batches, 999)))
    np.testing.assert_array_equal(
        sequences, language_model._split_into_sequences(stream, 999)
    )
    assert [token for token in sequences[:, 2:-2].ravel() if token != 999] == list(
        range(500)
    )


@pytest.fixture
def network():
    untrained = WindowNetwork.untrained(
        TokenTree.of(np.array([9, 3, 2, 2, 1, 1, 1]), 3), seed=0
    )
    rng = np.random.default_rng(0)
    parameters = {
        name: 0.3 * rng.normal(size=values.shape)
        for name, values in untrained.parameters.items()
    }
    return WindowNetwork(untrained.tree, untrained.fork_biases, parameters)


def test_target_token_is_excluded_from_its_context(network):
    """The seven tokens' probabilities sum to one only if they are all conditioned on the same context."""
    sequences = np.array([[1, 2, target, 3, 4] for target in range(7)])
    assert np.exp(network.log_probabilities(sequences)).sum() == pytest.approx(
        1, abs=1e-12
    )


def test_gradients_match_finite_differences(network):
    sequences = np.random.default_rng(1).integers(8, size=(3, 9))
    gradients, sparse_gradients = network.gradients(sequences)
    for name, (row_indices, row_gradients) in sparse_gradients.items():
        scatter_add_rows(
            gradients.setdefault(name, np.zeros_like(network.parameters[name])),
            row_indices,
            row_gradients,
        )
    for name, values in network.parameters.items():
        assert_gradient(
            lambda: -network.log_probabilities(sequences).sum(), values, gradients[name]
        )


def test_query_scores_all_documents_and_gives_repetitive_text_low_perplexity(
    spark, corpus_dir, corpus_texts
):
    scores = queries.fluency_scores(spark, corpus_dir).toArrow().to_pandas()
    assert (
        sorted(scores.doc_id) == list(corpus_texts)
        and (scores.log_likelihood <= 0).all()
    )
    low_quality_median, high_quality_median = (
        scores.merge(pd.read_parquet(f"{corpus_dir}/labels.parquet"))
        .groupby("quality")
        .perplexity.median()
    )
    assert low_quality_median < high_quality_median / 4


def test_fluency_scoring_handles_edge_cases(spark, odd_docs, no_docs):
    model = fit_language_model(odd_docs)
    results = check_and_collect_by_text(
        score_fluency(odd_docs, model), "n_tokens", "log_likelihood", "perplexity"
    )
    assert results[None] == results[""] == results[EDGE_CASE_TEXTS[2]] == (0, 0, None)
    assert results[EDGE_CASE_TEXTS[-1]][0] == 25_000 and all(
        math.isfinite(log_likelihood) for _, log_likelihood, _ in results.values()
    )
    assert score_fluency(no_docs, model).collect() == []
    empty_corpus_model = fit_language_model(no_docs)
    assert collect_by_doc_id(
        score_fluency(documents(spark, ["any words"]), empty_corpus_model), "perplexity"
    ) == [1]
