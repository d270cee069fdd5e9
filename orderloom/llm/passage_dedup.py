"""Passage-level deduplication: remove long passages that appear in an earlier document.

`find_repeated_paragraphs` finds near-duplicate paragraphs with MinHash LSH. It misses passages that
are embedded in a different paragraph or span several short ones, so `find_repeated_runs` adds those
that are repeated verbatim.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import split_by_id, get_deduplicated_texts
from orderloom.llm.passages import SPAN_TYPE, PassageConfig
from orderloom.llm.repeated_paragraphs import (
    PARAGRAPH_TYPE,
    extract_long_paragraphs,
    find_repeated_paragraphs,
)
from orderloom.llm.repeated_runs import find_repeated_runs
from orderloom.llm.tasks import Columns, map_batches
from orderloom.llm.tiles import BlockSize
from orderloom.llm.words import WHITE_SPACE, tokenize_lowercase
from orderloom.sources.scratch import materialize, materialize_result

BLOCK_SIZE = BlockSize(texts=128, shingles=200_000)

_SPAN_ARRAY_TYPE = f"array<{SPAN_TYPE}>"


def remove_repeated_passages(
    docs: DataFrame,
    config: PassageConfig = PassageConfig(),
    block_size: BlockSize = BLOCK_SIZE,
) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text`, `removed_words` and `removed` spans.

    Spans are half-open code point ranges in the original text. Each line is a paragraph, and words
    are split on ASCII whitespace with A-Z lowercased. Repeats within the first document containing
    a passage are kept. Null text becomes an empty string. Null ids are dropped, rows are
    deduplicated by id, and other columns are ignored. Empty input gives an empty result.
    Paragraphs and runs are identified by 64-bit hashes.
    """
    texts = get_deduplicated_texts(docs)
    repeated_spans = materialize_result(
        docs.sparkSession, lambda: _find_repeated_spans(texts, config, block_size)
    )
    affected, unaffected = split_by_id(texts, repeated_spans)
    deduplicated = map_batches(
        affected.join(repeated_spans, "doc_id"),
        _remove_repeated_spans,
        f"doc_id bigint, text string, removed_words bigint, removed {_SPAN_ARRAY_TYPE}",
    )
    return deduplicated.union(
        unaffected.select("doc_id", "text", F.lit(0), F.array().cast(_SPAN_ARRAY_TYPE))
    )


def _find_repeated_spans(
    texts: DataFrame, config: PassageConfig, block_size: BlockSize
) -> DataFrame:
    """Return the `repeated` word spans, grouped by document. Spans may overlap."""
    fingerprints = materialize(
        map_batches(
            texts,
            lambda batch: _compute_fingerprints(batch, config),
            f"doc_id bigint, anchors array<bigint>, paragraphs array<{PARAGRAPH_TYPE}>",
        )
    )
    paragraphs = fingerprints.select("doc_id", F.inline("paragraphs"))
    postings = fingerprints.select("doc_id", F.explode("anchors").alias("anchor"))
    return (
        find_repeated_paragraphs(paragraphs, texts, config.similarity, block_size)
        .union(find_repeated_runs(postings, texts, config))
        .groupBy("doc_id")
        .agg(F.collect_list("words").alias("repeated"))
    )


def _compute_fingerprints(batch: pa.RecordBatch, config: PassageConfig) -> Columns:
    words = tokenize_lowercase(batch["text"])
    hashes = words.hashes()
    anchors = config.anchors(hashes).as_sets()
    return (
        batch["doc_id"],
        anchors.to_arrow(),
        extract_long_paragraphs(words, hashes, config),
    )


def _remove_repeated_spans(batch: pa.RecordBatch) -> Columns:
    """Merge each document's `repeated` word spans and remove them from its text."""
    words = tokenize_lowercase(batch["text"])
    texts, counts, spans = [], [], []
    for doc_idx, (text, repeated) in enumerate(
        zip(*batch.select(["text", "repeated"]).columns)
    ):
        doc_start, doc_end = words.bounds[doc_idx : doc_idx + 2]
        is_repeated = np.zeros(doc_end - doc_start + 1, bool)
        for span in repeated.as_py():
            is_repeated[span["start"] : span["end"]] = True
        starts, ends = (
            doc_start
            + np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )

        byte_spans = np.stack([words.starts[starts], words.ends[ends - 1]], axis=1)
        char_starts = np.flatnonzero(words.texts[doc_idx] & 0xC0 != 0x80)
        char_spans = np.searchsorted(
            char_starts, byte_spans - words.texts.bounds[doc_idx]
        ).tolist()
        texts.append(_remove_spans(text.as_py(), char_spans))
        counts.append((ends - starts).sum())
        spans.append([{"start": start, "end": end} for start, end in char_spans])
    return batch["doc_id"], texts, counts, spans


def _remove_spans(text: str, spans: list[list[int]]) -> str:
    """Remove `spans` from `text`, joining the remaining segments with a single newline or space."""
    if not spans:
        return text
    boundaries = [0, *chain.from_iterable(spans), len(text)]
    parts, prev_end = [], 0
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        if segment := text[start:end].strip(WHITE_SPACE):
            start = text.index(segment, start)
            parts += ["\n" if "\n" in text[prev_end:start] else " ", segment]
            prev_end = start + len(segment)
    return "".join(parts[1:])
