"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import RaggedArray
from orderloom.llm.documents import filter_by_ids, get_deduplicated_texts
from orderloom.llm.minhash import LshBanding
from orderloom.llm.tasks import map_column
from orderloom.llm.words import tokenize_lowercase, shingles
from orderloom.sources.scratch import materialize

# Maximum number of labelled documents used to train a classifier.
MAX_TRAINING_ROWS = 200_000

_NEAR_DUPLICATE_BANDING = LshBanding(bands=4, rows=3)


def assign_fold(n_folds: int) -> Column:
    """Return the CRC-32 of the `doc_id` string modulo `n_folds`, a split any tool can reproduce."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Sample at most `max_rows` documents, returning `doc_id`, `text` and a boolean `label`.

    Sampling is by hash of `doc_id`. Null labels and unknown ids are ignored, and an id with
    multiple labels gets the maximum. Near-duplicates with the same label are deduplicated so that
    repeated text does not inflate word counts.
    """
    labelled_df = materialize(
        labels.select("doc_id", (F.col(label_col).cast("int") > 0).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Prefilter to keep the sort small: the lowest `max_rows` keys are almost certainly below this.
    threshold = (1.1 * max_rows + 1000) / max(labelled_df.count(), 1)
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_labels_df = (
        labelled_df.filter(sample_key <= threshold)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    sample_df = materialize(
        get_deduplicated_texts(docs)
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .withColumn("bands", map_column("text", _compute_band_keys, "array<bigint>"))
    )
    deduplicated_ids_df = (
        sample_df.select("doc_id", "label", F.explode("bands").alias("band"))
        .groupBy("label", "band")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") == _NEAR_DUPLICATE_BANDING.bands)
    )
    return filter_by_ids(sample_df.drop("bands"), materialize(deduplicated_ids_df))


def _compute_band_keys(texts: pa.Array) -> pa.Array:
    trigrams = shingles(tokenize_lowercase(texts).hashes(), 3)
    # Append a sentinel to every list so that empty texts count as duplicates of each other.
    padded = np.insert(trigrams.values, trigrams.bounds[1:], 1)
    return _NEAR_DUPLICATE_BANDING.keys(
        RaggedArray(padded, trigrams.bounds + np.arange(len(trigrams) + 1))
    ).to_arrow()


def predict_proba(features: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    """Return the positive-class probability for each feature row. `weights[0]` is the intercept."""
    return (1 + np.tanh((weights[0] + features @ np.asarray(weights[1:])) / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: Sequence[float],
    l2_penalty: float = 0.3,
) -> tuple[float, ...]:
    """Fit weights for `predict_proba` by Newton's method, with L2 regularization toward `prior`."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(
            0, np.where(labels, -1, 1) * (design_matrix @ weights)
        ).sum()
        return log_loss + l2_penalty * np.sum((weights - prior) ** 2) / 2

    weights = np.array(prior, float)
    for _ in range(100):
        probs = predict_proba(features, weights)
        gradient = design_matrix.T @ (probs - labels) + l2_penalty * (weights - prior)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.round(6).tolist())
