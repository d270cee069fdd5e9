"""Detect paragraphs that are near duplicates of a paragraph in an earlier document.

Paragraphs whose MinHash bands collide are verified by exact Jaccard similarity and clustered into
connected components. Within each cluster, the document with the lowest id is canonical.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import RaggedArray
from orderloom.llm.documents import filter_by_ids
from orderloom.llm.passages import SPAN_TYPE, PassageConfig, spans
from orderloom.llm.similarity import SimilarityConfig
from orderloom.llm.tiles import (
    BlockSize,
    Tile,
    connect_members,
    count_pairwise_overlaps,
)
from orderloom.llm.words import TokenizedBatch, shingle_sets, shingles
from orderloom.operators.joins import skew_aware_join
from orderloom.sources.scratch import materialize

PARAGRAPH_TYPE = f"struct<line: int, words: {SPAN_TYPE}, item: bigint, n_shingles: bigint, bands: array<bigint>>"


def extract_long_paragraphs(
    words: TokenizedBatch, hashes: RaggedArray, config: PassageConfig
) -> pa.Array:
    """Return, for each text, one `PARAGRAPH_TYPE` struct per line of at least `min_words` words.

    Lines with identical shingle sets get the same `item` key.
    """
    line_bounds, first_lines = words.lines()
    lines = RaggedArray(hashes.values, line_bounds)
    line_indices = np.flatnonzero(lines.sizes >= config.min_words)
    long_lines = RaggedArray(line_indices, np.searchsorted(line_indices, first_lines))
    starts = line_bounds[line_indices] - words.bounds[long_lines.owners]
    sets = shingles(lines.take(line_indices), config.similarity.shingle_words).as_sets()
    paragraphs = {
        "line": line_indices - first_lines[long_lines.owners],
        "words": spans(starts, starts + lines.sizes[line_indices]),
        "item": np.add.reduceat(sets.values, sets.bounds[:-1]),
        "n_shingles": sets.sizes,
        "bands": config.banding.keys(sets).to_arrow(),
    }
    return RaggedArray(
        pa.record_batch(paragraphs).to_struct_array(), long_lines.bounds
    ).to_arrow()


def find_repeated_paragraphs(
    paragraphs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: BlockSize,
) -> DataFrame:
    """Return `doc_id` and `words` for each paragraph whose cluster occurs in an earlier document."""
    first_occurrence = F.min(F.struct("doc_id", "line", "n_shingles", "bands"))
    distinct_paragraphs = materialize(
        paragraphs.groupBy("item")
        .agg(first_occurrence.alias("first"), F.max("doc_id").alias("last_holder"))
        .select("item", "first.*", "last_holder")
    )
    candidates = materialize(_find_lsh_candidates(distinct_paragraphs))
    roots = connect_members(
        candidates.select("item", "n_shingles", F.explode("groups").alias("group")),
        _get_paragraph_texts(candidates, texts),
        block_size,
        lambda tile: _verify_similarity(tile, similarity),
    )
    clustered = (
        distinct_paragraphs.select("item", "doc_id", "last_holder")
        .join(roots, "item", "left")
        .withColumn("root", F.coalesce("root", "item"))
    )
    canonical_docs = clustered.groupBy("root").agg(F.min("doc_id").alias("keeper"))
    duplicates = skew_aware_join(clustered, canonical_docs, ["root"]).filter(
        F.col("last_holder") > F.col("keeper")
    )
    return (
        paragraphs.join(duplicates.select("item", "keeper"), "item")
        .filter(F.col("doc_id") > F.col("keeper"))
        .select("doc_id", "words")
    )


def _find_lsh_candidates(distinct_paragraphs: DataFrame) -> DataFrame:
    """Return the paragraphs that share an LSH bucket with another, with those buckets' `groups`.

    A bucket's group id is its lowest `item`, which merges buckets containing the same paragraphs.
    """
    banded = distinct_paragraphs.select("item", F.explode("bands").alias("band"))
    buckets = (
        banded.groupBy("band")
        .agg(F.min("item").alias("group"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return (
        skew_aware_join(banded, buckets, ["band"], "inner")
        .groupBy("item")
        .agg(F.collect_set("group").alias("groups"))
        .join(distinct_paragraphs.drop("bands"), "item")
    )


def _get_paragraph_texts(paragraphs: DataFrame, texts: DataFrame) -> DataFrame:
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line", "text")
    lines = filter_by_ids(texts, paragraphs).select("doc_id", numbered_lines)
    return lines.join(paragraphs, ["doc_id", "line"]).select("item", "text")


def _verify_similarity(tile: Tile, similarity: SimilarityConfig) -> np.ndarray:
    sets = shingle_sets(tile.rows["text"], similarity.shingle_words)
    return count_pairwise_overlaps(sets) >= similarity.required_overlaps(sets.sizes)
