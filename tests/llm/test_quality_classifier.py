"""Tests for the quality classifier. Low-quality texts are intentionally corrupted."""

import numpy as np
import pytest

from orderloom.llm.arrays import RaggedArray
from orderloom.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality,
    log_count_ratios,
)
from orderloom.llm.training import fit_logistic, predict_proba, sample_training_data
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import make_df, collect_sorted_rows


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    samples = rng.normal(size=(60, 3)).astype(np.float32)
    labels = samples @ [1, -2, 0] + rng.normal(size=60) > 0.5
    feature_indices = RaggedArray(np.tile(np.arange(3), 60), 3 * np.arange(61))
    fitted_weights = dual_coordinate_descent(
        feature_indices, samples.ravel(), labels, 0.5, 1e-4, 2000
    )[[0, 1, 2, -1]]

    def objective(weights):
        margins = np.where(labels, 1, -1) * (samples @ weights[:3] + weights[3])
        return weights @ weights / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    perturbed_weights = fitted_weights + rng.normal(scale=0.02, size=(500, 4))
    assert objective(fitted_weights) <= min(map(objective, perturbed_weights)) + 1e-3


def test_log_count_ratio_favors_class_with_higher_feature_frequency():
    negative_only, unseen, shared, positive_only = log_count_ratios(
        np.array([50, 0, 50, 0, 0, 0, 500, 500])
    )
    assert (
        negative_only < -3 and unseen == 0 and abs(shared) < 0.02 and positive_only > 3
    )


def test_calibration_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 1))
    labels = rng.random(20_000) < predict_proba(features, (-1, 2))
    assert fit_logistic(features, labels, prior=(0, 9)) == pytest.approx(
        (-1, 2), abs=0.1
    )


def text_of(number):
    tokens = words(number, 30 + number % 100)
    low_quality_texts = [
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(word for word in tokens[:15] for _ in range(6)),
        f"{generate_text(number, 20)} click here to win {generate_text(-number, 9)} free offer today",
    ]
    return low_quality_texts[number // 3 % 3] if number % 3 == 0 else " ".join(tokens)


@pytest.mark.parametrize("shard_bytes", [60_000, 10**9])
def test_classifies_held_out_texts(spark, shard_bytes):
    docs = documents(spark, map(text_of, range(600)), clashing=True)
    label_rows = [(n, int(n % 3 > 0)) for n in range(150, 600)]
    labels = make_df(spark, label_rows, doc_id="bigint", quality="int")
    model = fit_quality(docs, labels, shard_bytes=shard_bytes)
    scores = collect_sorted_rows(
        docs.filter("doc_id < 150").select("doc_id", model.score())
    )
    assert sum((score > 0.5) == (n % 3 > 0) for n, score in scores) >= 148


@pytest.mark.parametrize(
    "known", [[], [(1, 0), (2, 0), (None, 1), (3, None), (6, 1), (6, 0)]]
)
def test_edge_case_rows_and_labels_yield_valid_probabilities(spark, known):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    model = fit_quality(docs, make_df(spark, known, doc_id="bigint", quality="int"))
    scores = [score for (score,) in collect_sorted_rows(docs.select(model.score()))]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(0 < score < 1 for score in scores)
    assert known or set(scores) == {0.5}


def test_training_sample_respects_max_rows(spark):
    labels = make_df(
        spark, [(n, n % 2) for n in range(900)], doc_id="bigint", quality="int"
    )
    docs = documents(spark, [generate_text(n, 20) for n in range(90)])
    assert sample_training_data(docs, labels, "quality", max_rows=25).count() == 25
