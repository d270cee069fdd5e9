from itertools import combinations
from random import Random

import pytest

from orderloom.llm import decontamination
from orderloom.llm.decontamination import (
    MatchTolerance,
    find_benchmark_overlaps,
    drop_contaminated,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import make_df, collect_sorted_rows

BENCHMARK_ITEM_WORDS = [f"item{i}" for i in range(40)]


def benchmark(spark, *rows):
    return make_df(spark, rows, item_id="bigint", text="string")


def test_window_match_tolerates_two_substitutions_but_not_three(spark):
    def make_edited_text(positions):
        passage = [
            "other" if i in positions else word
            for i, word in enumerate(BENCHMARK_ITEM_WORDS[10:23])
        ]
        return " ".join([*words(1, 9), *passage, *words(2, 9)])

    position_pairs = list(combinations(range(13), 2))
    texts = [
        make_edited_text(positions)
        for positions in [*position_pairs, (0, 1, 2), (2, 6, 10)]
    ]
    overlaps = find_benchmark_overlaps(
        documents(spark, texts), benchmark(spark, (5, " ".join(BENCHMARK_ITEM_WORDS)))
    )
    assert collect_sorted_rows(overlaps, "doc_id", "item_id", "matched_words") == [
        (n, 5, 11) for n in range(78)
    ]


@pytest.mark.parametrize("broadcast_words", [0, 10_000])
def test_overlaps_match_brute_force_search(spark, monkeypatch, broadcast_words):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WORDS", broadcast_words)
    rng = Random(0)
    texts, items = (
        [rng.choices("abc", k=n % 45) for n in range(count)] for count in (90, 30)
    )

    def get_windows(tokens):
        return [tokens[i : i + 13] for i in range(len(tokens) - 12)]

    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if any(
            sum(map(str.__ne__, a, b)) <= 2
            for a in get_windows(text)
            for b in get_windows(item)
        )
    ]
    overlaps = find_benchmark_overlaps(
        documents(spark, map(" ".join, texts)),
        benchmark(spark, *enumerate(map(" ".join, items))),
        MatchTolerance(item_share=2),
    )
    assert collect_sorted_rows(overlaps, "doc_id", "item_id") == expected != []


def test_detects_short_reformatted_items_and_items_with_insertions(spark):
    short_item = BENCHMARK_ITEM_WORDS[:9]
    split_item = BENCHMARK_ITEM_WORDS[20:36]
    texts = [
        f"{generate_text(0, 5)} «{', '.join(short_item).upper()}»",
        " ".join([*split_item[:8], "three", "inserted", "words", *split_item[8:]]),
        " ".join(split_item[:9]),
    ]
    items = benchmark(spark, (1, " ".join(short_item)), (2, " ".join(split_item)))
    overlaps = find_benchmark_overlaps(documents(spark, texts), items)
    assert collect_sorted_rows(overlaps) == [
        (0, 1, 9, 1.0, 5, 14),
        (1, 2, 16, 1.0, 0, 19),
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    null_id_item = (None, LONG_TEXT[-200:])
    items = benchmark(
        spark, (1, None), (2, ""), (3, "second version"), null_id_item, null_id_item
    )
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    assert collect_sorted_rows(
        find_benchmark_overlaps(docs, items), "doc_id", "item_id"
    ) == [(2**62, None)]
    clean_docs = drop_contaminated(docs, benchmark(spark))
    assert clean_docs.dtypes == docs.dtypes and clean_docs.count() == 6


def test_rejects_masks_that_could_miss_a_matching_window():
    with pytest.raises(ValueError, match="no mask survives"):
        MatchTolerance(masks=("111111",))
