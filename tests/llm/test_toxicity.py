"""Tests for toxicity filtering. Insults are made-up words, and misspellings are intentional."""

from functools import cache
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import toxicity
from orderloom.llm.lexicon import TermMatcher, Term
from orderloom.llm.toxicity import ToxicityModel, context_factor, drop_toxic
from orderloom.llm.toxicity_training import fit_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    words,
)
from tests.support import make_df, collect_sorted_rows

INSULTS = ["grozzle", "snarfwit", "dribblehog"]
MODEL = ToxicityModel(tuple(map(Term, INSULTS)), harmless=("grizzle",))


@cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    substitution_cost = distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(substitution_cost, distance(a[1:], b) + 1, distance(a, b[1:]) + 1)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(Term, st.text("aé🙂", min_size=2, max_size=11), is_stem=st.booleans())
    ),
    st.lists(st.text("aé🙂x", max_size=12)),
)
def test_automaton_matches_reference_edit_distance(terms, random_words):
    def find_closest_term(word):
        distances = [
            (
                int(not word.startswith(term.text))
                if term.is_stem
                else distance(word, term.text)
            )
            for term in terms
        ]
        matches = [
            (edits, i)
            for i, edits in enumerate(distances)
            if edits <= terms[i].max_edits
        ]
        return min(matches, default=(0, -1))[::-1]

    query_words = random_words + [
        term.text[1:] + suffix for term in terms for suffix in ("", "a", "xx")
    ]
    actual = TermMatcher(terms).match(pa.array(query_words, pa.string()))
    assert list(zip(*actual)) == [find_closest_term(word) for word in query_words]


@pytest.mark.parametrize(
    "text, factor",
    [
        ("what a _ that is", 1),
        ("you are a _", toxicity.AIMED_FACTOR),
        ('the post read "you are a _" and was removed', toxicity.QUOTED_FACTOR),
        ("« espèce de _ »", toxicity.QUOTED_FACTOR),
        ("they called you a _", toxicity.REPORTED_FACTOR),
        ('"fine" is what a _ would call "fine"', 1),
        ('an open " far above\n_ and a "quote"', 1),
    ],
)
def test_context_factor_distinguishes_quotation_from_abuse(text, factor):
    assert context_factor(*text.split("_")) == factor


def test_drops_misspelled_insults_but_keeps_quotations_and_allowlisted_words(spark):
    toxic_texts = [
        "You GROZZLE!",
        "a gr0zzl3, a sn*rfwit and a driblehogg",
        f"{LONG_TEXT} grozzle,snarfwit",
    ]
    clean_texts = [
        'The words "grozzle" and "snarfwit" are insults.',
        "grizzle " * 9,
        "one grozzle",
    ]
    filtered_df = drop_toxic(documents(spark, toxic_texts + clean_texts), MODEL)
    assert [
        text for _, text in collect_sorted_rows(filtered_df, "doc_id", "text")
    ] == clean_texts


def test_edge_case_rows_pass_through_unchanged(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    assert collect_sorted_rows(drop_toxic(docs, MODEL)) == collect_sorted_rows(docs)


def test_learns_words_and_stems_without_overfitting_to_near_duplicates(spark):
    def make_text(doc_id):
        rng, tokens = Random(doc_id), words(doc_id, 80)
        toxic_words = INSULTS + [
            "zurg" + "".join(rng.choices(ascii_lowercase, k=4)) for _ in range(2)
        ]
        tokens += (
            rng.sample(toxic_words, 3) if doc_id % 5 == 0 else ["grizzle", "snarl"]
        )
        return " ".join(rng.sample(tokens, len(tokens)))

    duplicated_text = f"{generate_text('copied', 400)} innocent grozzle snarfwit"
    texts = [make_text(n) for n in range(400)] + [
        replace_words(duplicated_text, n, 1) for n in range(40)
    ]
    label_rows = [(n, int(n % 5 == 0 or n >= 400)) for n in range(100, 440)]
    labels = make_df(
        spark,
        [*label_rows, (1, None), (None, 1), (999, 1)],
        doc_id="bigint",
        toxic="int",
    )
    docs = documents(spark, [*texts, None], clashing=True)

    model = fit_toxicity(docs, labels)
    assert {term.text for term in model.terms if not term.is_stem} == set(INSULTS)
    assert {term.text[:4] for term in model.terms if term.is_stem} == {"zurg"}
    assert "grizzle" in model.harmless
    held_out_df = drop_toxic(docs.filter("doc_id < 100"), model)
    assert collect_sorted_rows(held_out_df, "doc_id") == [
        (n,) for n in range(100) if n % 5
    ]


def test_fit_without_labels_uses_only_known_terms(spark):
    labels = make_df(spark, [], doc_id="bigint", toxic="int")
    model = fit_toxicity(
        documents(spark, EDGE_CASE_ROWS), labels, known_terms=MODEL.terms
    )
    assert model == ToxicityModel(MODEL.terms)
