"""Tests for the quality and toxicity classifiers. The insults are synthetic."""

import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    check_and_collect_by_text,
    write_tables,
)
from tests.llm.slopes import assert_gradient
from tests.support.sheets import make_dataframe
from vouchbook.llm import quality_classifier, queries, recurrent, toxicity
from vouchbook.llm.quality_classifier import (
    STATISTICS,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
    compute_text_statistics,
    with_statistics,
)
from vouchbook.llm.toxicity import fit_toxicity_model, score_toxicity

CLASSIFIERS = [
    (queries.quality_scores, "quality", 0.3),
    (queries.toxicity_scores, "toxic", 0.5),
]


def make_labels(spark, values):
    return make_dataframe(spark, enumerate(values), "doc_id bigint, label int")


def is_held_out(doc_ids):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0)


@pytest.fixture(scope="module")
def insult_model(spark):
    insults = [
        f"grobnax{suffix}" if seed % 3 == 0 else ""
        for seed, suffix in enumerate(["", "s", "ed", "ish"] * 60)
    ]
    texts = [
        f"{generate_text(seed, seed % 70)} {insult} {generate_text(1_000 + seed, 300)}"
        for seed, insult in enumerate(insults, 10)
    ]
    return fit_toxicity_model(
        documents(spark, texts),
        make_labels(spark, [int(bool(insult)) for insult in insults]),
    )


@pytest.mark.parametrize(("query", "label", "threshold"), CLASSIFIERS)
def test_per_class_accuracy_on_held_out_documents(
    spark, test_data, query, label, threshold
):
    scores = query(spark, str(test_data / "sf0.1")).toArrow().to_pandas()
    assert list(scores.columns[:4]) == ["doc_id", "held_out", "score", "predicted"]
    assert (
        scores.doc_id.is_unique
        and len(scores) == 10_000
        and scores.score.between(0, 1).all()
    )
    assert (scores.held_out == is_held_out(scores.doc_id)).all()
    assert (scores.predicted == (scores.score >= threshold)).all()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(test_data / "sf0.1/labels.parquet")
    )
    is_correct = held_out.predicted == held_out[label]
    assert is_correct.groupby(held_out[label]).mean().min() > 0.9
    # Low-quality text derived from a toxic text keeps the toxic label, even if none of the insults remain.
    has_reliable_label = (held_out.quality == 1) | (label == "quality")
    assert is_correct[has_reliable_label].groupby(held_out[label]).mean().min() > 0.93


@pytest.mark.parametrize(
    ("query", "label"), [classifier[:2] for classifier in CLASSIFIERS]
)
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, test_data, tmp_path, query, label
):
    original_dir = test_data / "sf0.001"
    labels = pd.read_parquet(original_dir / "labels.parquet")
    labels[label] ^= is_held_out(labels.doc_id).astype("int32")
    text_only_docs = pq.read_table(
        original_dir / "documents.parquet", columns=["doc_id", "text"]
    )
    modified_dir = write_tables(
        tmp_path, documents=text_only_docs, labels=pa.Table.from_pandas(labels)
    )
    assert collect_by_doc_id(query(spark, modified_dir), "score") == pytest.approx(
        collect_by_doc_id(query(spark, str(original_dir)), "score"), abs=1e-5
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points)
    kernel = np.exp(-0.5 * (((points[:, None] - points) / scales) ** 2).sum(axis=2))
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_summed_normal_equations_give_the_ridge_solution(spark):
    texts = [
        (
            generate_text(seed, 20 + seed).upper()
            if seed % 4 == 0
            else generate_text(seed, 20 + seed)
        )
        for seed in range(60)
    ]
    labels = np.array([seed % 4 > 0 for seed in range(60)], int)
    stats_df = with_statistics(documents(spark, texts).repartition(3))
    model = fit_quality_model(
        stats_df, make_labels(spark, labels.tolist()), n_features=32, ridge=0.25
    )
    design_matrix = np.vstack(
        [model.features(compute_text_statistics(pa.array(texts))), 0.5 * np.eye(32)]
    )
    expected = np.linalg.lstsq(
        design_matrix, np.append(labels - labels.mean(), np.zeros(32))
    )[0]
    np.testing.assert_allclose(model.weights, expected, atol=1e-8)


def test_calibrated_scores_match_leave_one_out_isotonic_reference(spark):
    texts = [
        generate_text(seed, 10 + 3 * seed) + " BUY" * (seed % 7) for seed in range(40)
    ]
    labels = np.array([(seed % 7 < 4) ^ (seed % 9 == 0) for seed in range(40)], int)
    stats_df = with_statistics(documents(spark, texts).repartition(3))
    model = fit_quality_model(
        stats_df, make_labels(spark, labels.tolist()), n_features=32
    )
    features = model.features(compute_text_statistics(pa.array(texts)))
    targets = labels - labels.mean()

    def fit_ridge(rows):
        return np.linalg.lstsq(
            np.vstack([features[rows], 0.1**0.5 * np.eye(32)]),
            np.pad(targets[rows], (0, 32)),
        )[0]

    loo_scores = np.array(
        [features[row] @ fit_ridge(np.arange(40) != row) for row in range(40)]
    )
    bins = np.floor((loo_scores + 2) / quality_classifier._SCORE_BIN_WIDTH)
    unique_bins = np.unique(bins)
    means = {
        (a, b): labels[(a <= bins) & (bins <= b)].mean()
        for a in unique_bins
        for b in unique_bins[unique_bins >= a]
    }
    levels = np.array(
        [
            max(
                min(means[a, b] for b in unique_bins[unique_bins >= bin_id])
                for a in unique_bins[unique_bins <= bin_id]
            )
            for bin_id in bins
        ]
    )
    curve = [(loo_scores[levels == level].mean(), level) for level in np.unique(levels)]
    expected = np.interp(features @ fit_ridge(slice(None)), *np.transpose(curve))
    assert len(curve) > 2 and collect_by_doc_id(
        score_quality(stats_df, model), "score"
    ) == pytest.approx(expected, abs=1e-6)


def test_calibration_pools_adjacent_violators():
    bins = np.array([[1, 0.0, 0], [1, 1.0, 1], [3, 6.0, 1], [4, 12.0, 0], [2, 8.0, 2]])
    assert [values.tolist() for values in fit_isotonic_curve(bins)] == [
        [0, 19 / 8, 4],
        [0, 0.25, 1],
    ]


def test_text_statistics_match_hand_computed_values():
    _, row, _ = compute_text_statistics(pa.array(["go", "go go\nNOW|then\ngo go", ""]))
    ratios = dict(zip(STATISTICS, row**2, strict=True))
    expected = {
        "upper_case": 3 / 20,
        "bars": 1 / 20,
        "echoed_words": 2 / 5,
        "repeated_words": 3 / 5,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)
    assert ratios["repeated_lines"] == pytest.approx(1 / 3)


@pytest.mark.parametrize(
    ("labels", "scores"),
    [([], {0.5}), ([1, None, 1], {1.0}), ([0] * 4 + [1] * 7, None)],
)
def test_quality_scoring_handles_edge_cases(spark, odd_docs, no_docs, labels, scores):
    stats_df = with_statistics(odd_docs)
    model = fit_quality_model(stats_df, make_labels(spark, labels), n_features=16)
    actual = {
        score
        for _, score in check_and_collect_by_text(
            score_quality(stats_df, model), "statistics", "score"
        ).values()
    }
    assert actual == scores if scores else 0 <= min(actual) < max(actual) <= 1
    assert score_quality(with_statistics(no_docs), model).collect() == []


@pytest.mark.parametrize("labels", [[0, 1, 1, 0], [0, 1]])
def test_recurrent_gradients_match_finite_differences(labels):
    rng = np.random.default_rng(0)
    network = {
        name: rng.normal(size=values.shape)
        for name, values in recurrent.init_network(rng, 3, 2).items()
    }
    inputs, labels = rng.normal(size=(5, 4, 3)), np.array(labels)
    mask = np.arange(5)[:, None] < np.array([5, 1, 3, 5])

    def compute_loss():
        logits = np.log(
            np.exp(recurrent.window_logits(network, inputs, mask))
            .reshape(-1, len(labels))
            .mean(axis=0)
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    _, network_gradients, input_gradients = recurrent.gradients(
        network, inputs, mask, labels
    )
    assert_gradient(compute_loss, inputs, input_gradients)
    for name, values in network.items():
        assert_gradient(compute_loss, values, network_gradients[name])


def test_toxicity_scores_match_per_window_gru_reference(spark, insult_model):
    network = insult_model.network
    hidden_size = insult_model.network["state"].shape[-1]

    def iter_hidden_states(direction, inputs):
        state = np.zeros(hidden_size)
        for vector in inputs:
            input_proj = np.split(
                network["input"][direction] @ vector + network["bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(network["state"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    def compute_logit(words):
        inputs = list(map(insult_model.word_input, words))
        inputs += [0 * inputs[0]] * (32 - len(words))
        states = np.hstack(
            [
                list(iter_hidden_states(0, inputs)),
                list(iter_hidden_states(1, inputs[::-1]))[::-1],
            ]
        )[: len(words)]
        return (
            np.average(
                states @ network["output"],
                weights=np.exp(states @ network["attention"]),
            )
            + network["offset"][0]
        )

    texts = [
        f"{generate_text(n, 9 * n)} {'Grobnax!' * (n % 2)} {generate_text(-n, 1 + 3 * n)}"
        for n in range(12)
    ]
    for text, row in zip(
        texts,
        sorted(score_toxicity(documents(spark, texts), insult_model).collect()),
        strict=True,
    ):
        words = re.findall(r"\w+", text.lower())
        logits = [
            compute_logit(words[start : start + 32])
            for start in range(0, max(len(words) - 8, 1), 24)
        ]
        assert np.log(row.score / (1 - row.score)) == pytest.approx(
            max(logits), abs=1e-3
        )
        assert row.n_windows == len(logits) and logits[
            row.worst_word // 24
        ] == pytest.approx(max(logits), abs=1e-3)


def test_detects_unseen_inflection_anywhere_in_long_text(spark, insult_model):
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        long_text,
        f"GROBNAXING! {long_text}",
        f"{long_text} grobnaxers",
        *(f"{generate_text(0, n)} grobnax" for n in range(1, 60)),
    ]
    clean, first, last, *shifted = sorted(
        score_toxicity(documents(spark, texts), insult_model).collect()
    )
    assert clean.score < 0.5 < min(row.score for row in [first, last, *shifted])
    assert (first.worst_word, last.worst_word, last.n_windows) == (0, 24_984, 1_042)


def test_toxicity_scoring_handles_edge_cases(odd_docs, no_docs, insult_model):
    results = check_and_collect_by_text(
        score_toxicity(odd_docs, insult_model), "score", "n_windows", "worst_word"
    )
    assert results[None] == results[""] == results[EDGE_CASE_TEXTS[2]] == (0, 0, None)
    assert all(0 <= score < 0.5 for score, *_ in results.values())
    assert score_toxicity(no_docs, insult_model).collect() == []


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.3, 0.4), ([0] * 11, 0, 0.1), ([1] * 11, 0.9, 1)]
)
def test_toxicity_without_both_classes_is_constant(spark, odd_docs, labels, low, high):
    scores, *_ = fit_toxicity_model(odd_docs, make_labels(spark, labels)).score(
        pa.array(["one", generate_text(0, 99)])
    )
    assert low < scores[0] == scores[1] < high


def test_toxicity_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "train_model",
        lambda texts, labels, seed: sorted(map(len, texts.to_pylist())),
    )
    docs = documents(spark, ["a", "b" * 40] * 10 + ["c" * 101])
    labels = make_labels(spark, [0, 1] * 10 + [1])
    assert fit_toxicity_model(
        docs, labels, documents_per_class=3, bytes_per_class=100
    ) == [1, 1, 1, 40, 40]
