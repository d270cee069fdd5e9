from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import divide_skip, jaccard_join, queries, tiles
from orderloom.llm.arrays import RaggedArray
from orderloom.llm.jaccard_join import (
    BLOCK_SIZE,
    drop_near_duplicates,
    jaccard_components,
)
from orderloom.llm.signatures import signatures
from orderloom.llm.similarity import SimilarityConfig
from orderloom.llm.tiles import BlockSize
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
)
from tests.support import assert_matches_sql, collect_sorted_rows

SETS = st.sets(st.integers(-15, 15), min_size=1)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(SETS, st.integers(1, 9)), min_size=1),
    SETS,
    st.sampled_from([0, 0.3, 9]),
)
def test_index_search_returns_sets_meeting_min_overlap(entries, query, probe_cost):
    sets = RaggedArray.from_arrow(pa.array([sorted(members) for members, _ in entries]))
    min_overlaps = np.array([overlap for _, overlap in entries])
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(divide_skip, "PROBE_COST", probe_cost)
        monkeypatch.setattr(divide_skip, "PROBES_AT_ONCE", 4)
        actual = divide_skip.InvertedIndex(sets).search(
            np.array(sorted(query)), min_overlaps
        )
    expected = [
        i
        for i, (members, overlap) in enumerate(entries)
        if len(members & query) >= overlap
    ]
    assert actual.tolist() == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([30, 80, 90, 100]),
    st.integers(0),
)
def test_sets_at_threshold_meet_min_signature_overlap(
    n_shared, split_ratio, threshold_pct, seed
):
    n_differing = n_shared * (100 - threshold_pct) // threshold_pct
    elements = np.random.default_rng(seed).integers(
        -(2**63), 2**63, n_shared + n_differing
    )
    split_index = round(split_ratio * n_differing)
    pair = RaggedArray.from_arrow(
        pa.array([elements[: split_index + n_shared], elements[split_index:]])
    )
    pair_signatures, min_overlaps = signatures(
        pair, SimilarityConfig(threshold=threshold_pct / 100)
    )
    assert len(np.intersect1d(*pair_signatures)) >= min_overlaps.max()


def brute_force_clusters(texts, width, threshold_pct):
    sets = {doc_id: corpus.shingle_set(text, width) for doc_id, text in texts.items()}
    pairs = corpus.similar_pairs(sets, threshold_pct)
    degrees = Counter(sum(pairs, ()))
    roots = corpus.find_component_roots(sets, pairs)
    return sorted(
        (doc_id, len(sets[doc_id]), roots[doc_id], degrees[doc_id]) for doc_id in sets
    )


@pytest.mark.parametrize(
    "width, percent, block_size",
    [
        (3, 90, BlockSize(texts=7, shingles=3000)),
        (5, 80, BLOCK_SIZE),
        (1, 50, BLOCK_SIZE),
    ],
)
def test_degrees_and_components_match_brute_force(spark, width, percent, block_size):
    texts = [
        replace_words(generate_text(size, size), n, n % 7)
        for size in (12, 60, 150, 900)
        for n in range(30)
    ]
    chain_words = corpus.words("chain", 400)
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 8)]
    texts += [
        f"{generate_text('licence', 40)} {generate_text(n, n)}" for n in range(40)
    ]
    texts += ["One", "one", "one two", "ONE  TWO", "É", "é"]
    similarity = SimilarityConfig(width, percent / 100)
    components_df = jaccard_components(documents(spark, texts), similarity, block_size)
    expected = brute_force_clusters(dict(enumerate(texts)), width, percent)
    assert collect_sorted_rows(components_df) == expected
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts), similarity, block_size
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(
        {(row[2],) for row in expected}
    )


def test_similarity_threshold_is_inclusive(spark):
    numbers = [str(number) for number in range(102)]
    texts = [" ".join(numbers[:size]) for size in (102, 92, 82)]
    components_df = jaccard_components(
        documents(spark, texts), SimilarityConfig(3, 0.9)
    )
    assert collect_sorted_rows(components_df) == [
        (0, 100, 0, 1),
        (1, 90, 0, 1),
        (2, 80, 2, 0),
    ]


def test_exact_duplicates_boilerplate_and_common_shingles_yield_no_candidates(
    spark, monkeypatch
):
    member_counts = []

    def count_members(members_df, *args):
        member_counts.append(members_df.count())
        return connect_members(members_df, *args)

    connect_members = jaccard_join.connect_members
    monkeypatch.setattr(jaccard_join, "connect_members", count_members)
    texts = [
        f"{generate_text('menu', 20)}\n{generate_text(n, 80)}" for n in range(300)
    ] + [generate_text("copy", 80)] * 300
    # Most shingles in each of these texts also occur elsewhere in the corpus.
    texts += [" ".join(Random(n).choices("abcdefgh", k=900)) for n in range(60)]
    assert drop_near_duplicates(documents(spark, texts)).count() == 361
    assert member_counts == [0]


def test_deduplicating_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    tile_row_counts = []

    def count_tile_rows(df, search):
        tile_row_counts.append(df.count())
        return search_tiles(df, search)

    search_tiles = tiles._search_tiles
    monkeypatch.setattr(tiles, "_search_tiles", count_tile_rows)
    docs = documents(
        spark, [f"{generate_text('template', 60)} number {n}" for n in range(2000)]
    )
    assert drop_near_duplicates(docs, block_size=BlockSize(20, 10**6)).count() == 1
    assert sum(tile_row_counts) <= 3 * 2000


def test_handles_edge_case_rows(spark):
    near_duplicate = replace_words(corpus.LONG_TEXT, 0, 50)
    docs = documents(spark, [*EDGE_CASE_ROWS, (9, near_duplicate)], clashing=True)
    assert collect_sorted_rows(jaccard_components(docs)) == brute_force_clusters(
        EDGE_CASE_TEXTS | {9: near_duplicate}, 5, 80
    )


def test_query_matches_reference_sql(spark, sample_dir):
    query = queries.near_duplicate_components
    assert_matches_sql(query(spark, sample_dir), sample_dir, query)
