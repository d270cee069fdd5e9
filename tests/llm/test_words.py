"""Tests for the batch helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import documents as tables
from orderloom.llm.arrays import RaggedArray
from orderloom.llm.minhash import LshBanding, sliding_minimum
from orderloom.llm.words import tokenize_lowercase, shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    shingle_set,
    split,
)
from tests.support import collect_sorted_rows

TEXTS = st.lists(
    st.none() | st.text("aAbé\0🙂  \n\v", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = tokenize_lowercase(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert words.strings().to_pylist() == expected
    hashes = words.hashes()
    assert hashes.sizes.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes.values)))
        == len(set(expected))
        == len(set(hashes.values))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed_sets = [
        set(values) for values in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    reference_sets = [shingle_set(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(-9, 9), max_size=12), min_size=1), st.integers(1, 7)
)
def test_sliding_minimum_respects_row_boundaries(lists, width):
    actual = sliding_minimum(
        RaggedArray.from_arrow(pa.array(lists, pa.list_(pa.int64()))), width
    )
    expected = [
        [min(row[i : i + width]) for i in range(len(row) - width + 1)] for row in lists
    ]
    assert [row.tolist() for row in actual] == expected


def test_from_binary_respects_slice_offset():
    column = pa.array([str(number) for number in range(100)])[97:]
    assert [row.tobytes() for row in RaggedArray.from_binary(column)] == [
        b"97",
        b"98",
        b"99",
    ]


def test_tuned_lsh_banding_meets_target_recall():
    banding = LshBanding.tuned(threshold=0.8, recall=0.995)
    elements = np.random.default_rng(0).integers(-(2**63), 2**63, (4000, 100))
    left_keys, right_keys = (
        banding.keys(RaggedArray(subsets.ravel(), 90 * np.arange(4001))).values.reshape(
            4000, -1
        )
        for subsets in (elements[:, :90], elements[:, 10:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.99
    assert not (left_keys[1:] == right_keys[:-1]).any()


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_deduplication_keeps_one_row_per_id_and_preserves_schema(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", broadcast_ids)
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    assert tables.deduplicate_by_id(docs).dtypes == docs.dtypes
    assert collect_sorted_rows(tables.get_deduplicated_texts(docs)) == sorted(
        EDGE_CASE_TEXTS.items()
    )
