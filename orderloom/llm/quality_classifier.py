"""An NBSVM text classifier: a linear support vector machine over naive Bayes features.

Binary hashed n-gram features are scaled by their log-count ratio between the classes (Wang and
Manning, "Baselines and Bigrams", 2012). The hinge loss is minimized by dual coordinate descent
(Hsieh et al., 2008) on shards of the sample in parallel, and the per-shard weights are averaged.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import RaggedArray, sizes_to_offsets
from orderloom.llm.tasks import Columns, map_column, map_partitions
from orderloom.llm.training import (
    MAX_TRAINING_ROWS,
    fit_logistic,
    predict_proba,
    sample_training_data,
)
from orderloom.llm.words import TokenizedBatch, build_byte_classes, mix64
from orderloom.sources.scratch import scratch_block

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
# Approximate amount of training text per task.
SHARD_BYTES = 24 << 20
# One of these folds is held out to calibrate margins into probabilities.
CALIBRATION_FOLDS = 8
DEFAULT_CALIBRATION = (0.0, 4.0)

_BYTE_CLASSES = build_byte_classes(apart=string.punctuation)
# Maps each byte to its character class for token shape features. Punctuation maps to itself.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
for _members in (string.ascii_uppercase, string.ascii_lowercase, string.digits):
    _BYTE_SHAPES[list(_members.encode())] = ord(_members[0])
_BYTE_SHAPES[128:] = ord("a")
_SUM_BLOCKS = 32


@dataclass(frozen=True)
class QualityModel:
    """A classifier trained by `fit_quality`. Its size depends only on `FEATURES`."""

    ratios: np.ndarray
    weights: np.ndarray
    """One weight per feature, followed by the bias."""
    calibration: tuple[float, ...] = DEFAULT_CALIBRATION

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the signed margin of each text. Positive values favour label 1."""
        features = ngram_features(texts)
        products = (
            _scale_features(features, self.ratios) * self.weights[features.values]
        )
        return RaggedArray(products, features.bounds).sums() + self.weights[-1]

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of label 1 for each text."""
        return predict_proba(self.margins(texts)[:, None], self.calibration)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability for each row's full text. Null or empty text uses only the bias."""
        return _score_on_executors(self, QualityModel.chances, text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = 1.0,
    max_rows: int = MAX_TRAINING_ROWS,
    shard_bytes: int = SHARD_BYTES,
) -> QualityModel:
    """Train a model on at most `max_rows` labelled documents drawn by `sample_training_data`.

    Features come from the text only. `cost` is the SVM's C parameter, which trades off hinge loss
    against L2 regularization. With no labelled rows, every text scores 0.5.
    """
    with scratch_block(docs.sparkSession):
        sample = sample_training_data(docs, labels, label, max_rows)
        is_holdout = (
            F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATION_FOLDS)) == 0
        )
        train_df = sample.filter(~is_holdout)
        total_bytes = train_df.agg(F.sum(F.octet_length("text"))).first()[0]
        n_shards = ceil((total_bytes or 1) / shard_bytes)
        shard_id = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(n_shards)).cast("int")

        ratios = log_count_ratios(
            _sum_over_partitions(train_df, _count_features_by_class, 2 * FEATURES)
        )
        weights = _sum_over_partitions(
            train_df.repartitionById(n_shards, shard_id).sortWithinPartitions("doc_id"),
            lambda batches: _fit_shard(batches, ratios, cost),
            FEATURES + 1,
        )
        model = QualityModel(ratios, (weights / n_shards).astype(np.float32))
        margin = _score_on_executors(model, QualityModel.margins, "text").alias(
            "margin"
        )
        holdout = (
            sample.filter(is_holdout)
            .select("doc_id", "label", margin)
            .toArrow()
            .sort_by("doc_id")
        )
    margins = holdout["margin"].to_numpy()
    targets = holdout["label"].to_numpy()
    return replace(
        model, calibration=fit_logistic(margins[:, None], targets, DEFAULT_CALIBRATION)
    )


def ngram_features(texts: pa.Array) -> RaggedArray:
    """Return the distinct hashed unigrams, bigrams and token shape trigrams of each text.

    A token is a word or a run of punctuation. Its shape encodes the class of its first and last
    character, and whether it repeats the previous token. Shapes generalize to unseen words.
    """
    words = TokenizedBatch.of(texts, _BYTE_CLASSES)
    tokens = words.hashes().values
    text_starts = words.bounds[:-1][np.diff(words.bounds) > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    text_bytes = words.texts.values
    prev_tokens = lag(tokens)
    shapes = (
        _BYTE_SHAPES[text_bytes[words.starts]] << 9
        | _BYTE_SHAPES[text_bytes[words.ends - 1]] << 1
    )
    shapes |= tokens == prev_tokens
    shape_trigrams = lag(lag(shapes) << 17 | shapes) << 17 | shapes
    features = np.empty((len(tokens), 3), np.int32)
    for column, hashes in enumerate(
        (tokens, mix64(3 * prev_tokens + tokens), mix64(shape_trigrams))
    ):
        features[:, column] = hashes >> (64 - FEATURE_BITS)
    return RaggedArray(features.ravel(), 3 * words.bounds).as_sets()


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each feature's log-count ratio of label 1 to label 0. `counts` lists label 0 first.

    Smoothing is proportional to class size, so an unseen feature has a log ratio of 0.
    """
    by_class = counts.reshape(2, -1)
    totals = by_class.sum(axis=1, keepdims=True) + 1
    rates = by_class / totals + 2 / totals.mean()
    return np.log(rates[1] / rates[0]).astype(np.float32)


def dual_coordinate_descent(
    features: RaggedArray,
    values: np.ndarray,
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> np.ndarray:
    """Return the weights that minimize half their squared L2 norm plus `cost` times the hinge loss.

    Sparse row `i` has `values` at the columns `features[i]`, plus a constant 1 for the bias.
    Each step optimizes one row's dual variable, clipped to between 0 and `cost`.
    """
    rows = list(zip(features, RaggedArray(values, features.bounds)))
    squared_norms = (RaggedArray(values**2, features.bounds).sums() + 1).tolist()
    signs = np.where(labels, 1.0, -1.0).tolist()
    weights = np.zeros(FEATURES + 1, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(rows)).tolist():
            columns, entries = rows[row]
            row_weights = weights.take(columns)
            gradient = signs[row] * (float(row_weights @ entries) + bias) - 1
            dual = min(max(duals[row] - gradient / squared_norms[row], 0.0), cost)
            if dual != duals[row]:
                step = (dual - duals[row]) * signs[row]
                weights[columns] = row_weights + step * entries
                duals[row], bias, max_gradient = (
                    dual,
                    bias + step,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < tolerance:
            break
    weights[-1] = bias
    return weights


def _score_on_executors(
    model: QualityModel,
    score_fn: Callable[[QualityModel, pa.Array], np.ndarray],
    text: Column | str,
) -> Column:
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_column(
        text, lambda texts: pa.array(score_fn(broadcast_model.value, texts)), "double"
    )


def _scale_features(features: RaggedArray, ratios: np.ndarray) -> np.ndarray:
    """Return each feature's log-count ratio, L2-normalized per text."""
    values = ratios[features.values]
    norms = np.sqrt(RaggedArray(values**2, features.bounds).sums()).astype(np.float32)
    return values / np.repeat(np.where(norms > 0, norms, 1), features.sizes)


def _count_features_by_class(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(2 * FEATURES, np.int64)
    for batch in batches:
        features = ngram_features(batch["text"])
        offsets = np.repeat(FEATURES * batch["label"].to_numpy(False), features.sizes)
        counts += np.bincount(offsets + features.values, minlength=2 * FEATURES)
    return counts


def _fit_shard(
    batches: Iterable[pa.RecordBatch], ratios: np.ndarray, cost: float
) -> np.ndarray:
    chunks = []
    for batch in batches:
        features = ngram_features(batch["text"])
        labels = batch["label"].to_numpy(False)
        chunks.append(
            (features.values, features.sizes, _scale_features(features, ratios), labels)
        )
    columns, sizes, values, labels = map(np.concatenate, zip(*chunks))
    chunks.clear()
    return dual_coordinate_descent(
        RaggedArray(columns, sizes_to_offsets(sizes)), values, labels, cost
    )


def _sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Compute one vector per non-empty partition and sum the vectors block by block."""

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for first_batch in batches:
            vector = partition_fn(chain([first_batch], batches)).astype(np.float32)
            bounds = np.linspace(0, size, _SUM_BLOCKS + 1, dtype=np.int64)
            yield bounds[:-1], RaggedArray(vector, bounds).to_binary()

    def sum_blocks(blocks: pa.Table) -> pa.Table:
        values = RaggedArray.from_binary(
            blocks["numbers"].combine_chunks(), "f4"
        ).values
        block_sum = (
            values.reshape(len(blocks), -1)
            .sum(axis=0, dtype=np.float64)
            .astype(np.float32)
        )
        return pa.table(
            [blocks["start"][:1], [block_sum.tobytes()]], schema=blocks.schema
        )

    blocks_df = map_partitions(df, compute_blocks, "start bigint, numbers binary")
    total = np.zeros(size)
    for start, buffer in (
        blocks_df.groupBy("start").applyInArrow(sum_blocks, blocks_df.schema).collect()
    ):
        block = np.frombuffer(buffer, np.float32)
        total[start : start + len(block)] = block
    return total
