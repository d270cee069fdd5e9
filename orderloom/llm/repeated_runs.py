"""Detect long runs of words that occur in an earlier document, ignoring paragraph boundaries.

Each run is keyed by one MinHash value, its anchor. Adjacent runs usually share an anchor, so there
is about one per ten words. Only runs whose anchors collide are compared, with no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import RaggedArray
from orderloom.llm.documents import filter_by_ids
from orderloom.llm.passages import SPAN_TYPE, PassageConfig, spans
from orderloom.llm.tasks import Columns, map_batches
from orderloom.llm.words import tokenize_lowercase
from orderloom.operators.joins import skew_aware_join
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize


def find_repeated_runs(
    postings: DataFrame, texts: DataFrame, config: PassageConfig
) -> DataFrame:
    """Return `doc_id` and `words` for repeated runs, given each document's distinct `anchor` values.

    Most are found by comparing against the first document that contains their anchor. The few runs
    that share an anchor but differ from that document's, at passage boundaries, are joined by hash.
    """
    shared_anchors = materialize(_find_first_occurrences(postings, "anchor"))
    first_docs, later_docs = run_concurrently(
        texts.sparkSession,
        lambda: _group_anchors_by_document(
            shared_anchors.withColumnRenamed("first_holder", "doc_id")
        ),
        lambda: _group_anchors_by_document(
            postings.join(shared_anchors, "anchor").filter(_is_later_occurrence())
        ),
    )
    reference_runs = map_batches(
        filter_by_ids(texts, first_docs).join(first_docs, "doc_id"),
        lambda batch: _group_runs_by_anchor(batch, config),
        "anchor bigint, runs array<bigint>",
    )
    candidates = (
        later_docs.select("doc_id", F.explode("anchors").alias("anchor"))
        .join(reference_runs, "anchor")
        .groupBy("doc_id")
        .agg(F.collect_list("anchor"), F.flatten(F.collect_list("runs")))
        .toDF("doc_id", "anchors", "runs")
    )
    compared = materialize(
        map_batches(
            filter_by_ids(texts, later_docs).join(candidates, "doc_id"),
            lambda batch: _compare_runs(batch, config),
            f"doc_id bigint, words {SPAN_TYPE}, run bigint",
        )
    )
    unmatched = compared.dropna(subset="run")
    hash_matches = skew_aware_join(
        unmatched, _find_first_occurrences(unmatched, "run"), ["run"], "inner"
    ).filter(_is_later_occurrence())
    return (
        compared.filter(F.col("run").isNull())
        .drop("run")
        .union(hash_matches.select("doc_id", "words"))
    )


def _find_first_occurrences(df: DataFrame, key: str) -> DataFrame:
    """Return the lowest `doc_id`, as `first_holder`, for each key that occurs more than once."""
    key_counts = df.groupBy(key).agg(
        F.min("doc_id").alias("first_holder"), F.count("*").alias("n")
    )
    return key_counts.filter(F.col("n") > 1).drop("n")


def _is_later_occurrence() -> Column:
    return F.col("doc_id") > F.col("first_holder")


def _group_anchors_by_document(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    )


def _extract_anchored_runs(batch: pa.RecordBatch, config: PassageConfig) -> pa.Table:
    """Return each `run` that matches its `row`'s `anchors`, with `doc_id`, `anchor` and `start`."""
    hashes = tokenize_lowercase(batch["text"]).hashes()
    anchors = config.anchors(hashes)
    runs = config.runs(hashes)
    indices = np.flatnonzero(anchors.found_in(RaggedArray.from_arrow(batch["anchors"])))
    rows = anchors.owners[indices]
    locations = {
        "row": rows,
        "doc_id": batch["doc_id"].take(rows),
        "start": indices - runs.bounds[rows],
    }
    return pa.table(
        locations | {"run": runs.values[indices], "anchor": anchors.values[indices]}
    )


def _group_runs_by_anchor(batch: pa.RecordBatch, config: PassageConfig) -> Columns:
    runs = _extract_anchored_runs(batch, config).group_by("anchor", use_threads=False)
    grouped = runs.aggregate([("run", "distinct")])
    return [grouped[name].combine_chunks() for name in ("anchor", "run_distinct")]


def _compare_runs(batch: pa.RecordBatch, config: PassageConfig) -> Columns:
    """Merge consecutive runs found in a row's `runs` into one span with a null hash.

    Each unmatched run is returned as its own span, with its hash.
    """
    rows, doc_ids, starts, runs, _ = (
        column.to_numpy() for column in _extract_anchored_runs(batch, config)
    )
    runs_by_row = RaggedArray(runs, np.searchsorted(rows, np.arange(len(batch) + 1)))
    is_match = runs_by_row.found_in(RaggedArray.from_arrow(batch["runs"]))
    extends_span = np.zeros(len(runs) + 1, bool)
    extends_span[1:-1] = (
        is_match[1:] & is_match[:-1] & (np.diff(rows) == 0) & (np.diff(starts) == 1)
    )
    first = np.flatnonzero(~extends_span[:-1])
    last = np.flatnonzero(~extends_span[1:])
    word_spans = spans(starts[first], starts[last] + config.min_words)
    return doc_ids[first], word_spans, pa.array(runs[first], mask=is_match[first])
