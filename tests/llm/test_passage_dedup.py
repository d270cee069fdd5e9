import pytest

from orderloom.llm.passage_dedup import (
    BLOCK_SIZE,
    PassageConfig,
    remove_repeated_passages,
)
from orderloom.llm.tiles import BlockSize
from tests.llm import corpus
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    split,
)
from tests.support import collect_sorted_rows


def reference_passage_dedup(texts):
    """Deduplicate by comparing long paragraphs pairwise and 50-grams against earlier documents."""
    lines = {
        (doc_id, line_number): line
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate(text.split("\n"))
    }
    sets = {
        key: corpus.shingle_set(line, 5)
        for key, line in lines.items()
        if len(split(line)) >= 50
    }
    roots = corpus.find_component_roots(lines, corpus.similar_pairs(sets, 80))
    seen = set()
    for doc_id, text in enumerate(texts):
        tokens = split(text)
        duplicate_mask = [
            roots[key][0] < doc_id
            for key in lines
            if key[0] == doc_id
            for _ in split(lines[key])
        ]
        ngrams = [
            tuple(tokens[start : start + 50]) for start in range(len(tokens) - 49)
        ]
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                duplicate_mask[start : start + 50] = [True] * 50
        seen.update(ngrams)
        yield [
            word
            for word, is_duplicate in zip(tokens, duplicate_mask)
            if not is_duplicate
        ]


@pytest.mark.parametrize("block_size", [BLOCK_SIZE, BlockSize(texts=5, shingles=1000)])
def test_deduplicated_text_matches_brute_force(spark, block_size):
    texts = [
        "\n".join(
            [
                "A short line that every document has.",
                replace_words(generate_text(f"shared {n % 3}", 90), n, n % 4),
                f"{generate_text(n, n % 70)} {generate_text(f'pasted {n % 5}', 47 + n % 5)} {generate_text(-n - 0.5, 30)}",
                replace_words(generate_text("split up", 80), n, n % 2).replace(
                    " the ", "\n"
                ),
            ]
        )
        for n in range(60)
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, texts), PassageConfig(recall=0.99999), block_size
    )
    for text, expected, row in zip(
        texts,
        reference_passage_dedup(texts),
        collect_sorted_rows(deduplicated_df),
        strict=True,
    ):
        _, remaining_text, removed_words, spans = row
        assert split(remaining_text) == expected
        assert removed_words == len(split(text)) - len(expected)
        assert removed_words == sum(
            len(split(text[span["start"] : span["end"]])) for span in spans
        )


def test_removal_trims_whitespace_and_keeps_repeats_in_first_document(spark):
    passage = generate_text(0, 50)
    suffix = generate_text(1, 30)
    text_with_duplicates = f"🙂 {passage} {suffix}\n{passage}\nend"
    texts = [
        f"{passage}\n{passage}\n",
        text_with_duplicates,
        passage.replace("ba", "BA"),
    ]
    actual = collect_sorted_rows(remove_repeated_passages(documents(spark, texts)))
    assert [row[1] for row in actual] == [texts[0], f"🙂 {suffix}\nend", ""]
    assert actual[1][3][0] == {"start": 2, "end": 2 + len(passage)}


def test_handles_edge_case_rows(spark):
    suffix = " ".join(LONG_TEXT.split()[-60:])
    docs = documents(spark, [*EDGE_CASE_ROWS, (9, suffix)], clashing=True)
    expected = EDGE_CASE_TEXTS | {
        9: suffix,
        2**62: LONG_TEXT.removesuffix(f" {suffix}"),
    }
    assert collect_sorted_rows(
        remove_repeated_passages(docs), "doc_id", "text"
    ) == sorted(expected.items())
