"""Tests for main text extraction. Pages are synthetic, and some are intentionally malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import LONG_TEXT, generate_text
from tests.support import make_df, collect_sorted_rows

ONE, TWO, THREE = (
    f"{generate_text(n, 20)}, {generate_text(-n, 20)}." for n in (1, 2, 3)
)
UNRELATED_TEXT = f"{generate_text(4, 30)}, " * 5
LINKS = "<ul>" + f'<li><a href="/">{generate_text(5, 6)}, more</a>' * 30 + "</ul>"
REPLIES = f"<div><b>Reader</b><p>{generate_text(6, 15)}</div>" * 4
FRAGMENTS = (
    "<p> </p> <div> </div> <a\thref> </a> <b> </b> <li> <td> <tr> <article> <h1> <x-y> </x-y> "
    "<nav> <main> <svg/> <![ <![x[ <!-- < & &#x110000; &#xD800; word </ <?"
).split(" ")
BOILERPLATE_HTML = (
    f"<header><h1>Site</h1></header><nav>{LINKS}</nav><aside><p>{UNRELATED_TEXT}</aside>"
    f'<div class="cookie-notice">{UNRELATED_TEXT}</div><div id="userComments"><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}</div>'
    f"<form><p>{UNRELATED_TEXT}<button>Send</button></form><footer>{UNRELATED_TEXT}</footer>"
)


@pytest.mark.parametrize(
    "body",
    [
        f"<article><p>{ONE}<p>{TWO}<p>{THREE}</article>{BOILERPLATE_HTML}",
        f"{BOILERPLATE_HTML}<div><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p></div><div>Imprint</div>",
        f"<div>{LINKS}</div><div>{ONE}<br>{TWO}<hr>{THREE}</div>",
        f"<table><tr><td>{LINKS}<td><p>{ONE}<p><b>{TWO}<br><p>{THREE}<tr><td>Imprint</table>",
        f"<div><p>{ONE}<p>{TWO}</div><div>Buy now</div><div><p>{THREE}</div>",
        f"<div><div><p>{ONE}<p>{TWO}</div></div><p>{THREE}<p>Imprint",
        f"<article><section><p>{ONE}</section><ul><li>{TWO}<li>{THREE}</ul>{LINKS}</article>",
        f'<article><p>{ONE}<div class="ad">{UNRELATED_TEXT}</div><p>{TWO}<p hidden>x<p>{THREE}</article>',
        f'<form><div class="with-sidebar"><main><p>{ONE}<p>{TWO}<p>{THREE}</main></div></form>',
        f"<main><div><p>{ONE}<p>{TWO}<p>{THREE}</div><div>{REPLIES}</div></main>",
        f"<main><section><p>{ONE}<p>{TWO}</section><section>{THREE}</section></main>",
        f'<div class="c4ad9"><p>{ONE}<p>{TWO}</div><div class="c4ad9">{THREE}</div>',
        f"<div><p>{ONE}<p>{TWO}<p>{THREE}</div><div>{REPLIES.replace('div', 'article')}</div>",
        f"<main><article><p>{ONE}<p>{TWO}<p>{THREE}</article><div><p>{UNRELATED_TEXT}</div></main>",
    ],
    ids=lambda body: str(len(body)),
)
def test_extracts_article_across_layouts(body):
    head = '<head><title>Tab</title><style>p{}</style><script>x = "</p><p>";</script></head>'
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{body}") == f"{ONE} {TWO} {THREE}"
    )


@pytest.mark.parametrize(
    "box",
    [
        f"<div><small>Advertisement</small><p>{UNRELATED_TEXT}</div>",
        f"<div><p>Sponsored:</p><div>{UNRELATED_TEXT}</div></div>",
        f"<section><h2>12 Comments</h2>{REPLIES * 3}</section>",
        '<div>Save on all shoes today, <a href="/">see the offer</a></div>',
    ],
    ids=["advert", "sponsor", "comments", "teaser"],
)
def test_removes_boilerplate_without_class_or_id_hints(box):
    page = f"<article><p>{ONE}<p>{TWO}</p>{box}<p>{THREE}</article>"
    assert main_text(page) == f"{ONE} {TWO} {THREE}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div><h1>Comments</h1><p>{ONE}</div>",
        f"<article><h2>Comments</h2><p>{ONE}</article>",
        f"<article><table><tr><th>Comments<tr><td>{ONE}</table></article>",
        f'<article><div><a href="/">Comments {ONE[:99]}</a>{ONE[99:]}</div></article>',
    ],
    ids=["headline", "heading", "column", "link"],
)
def test_preserves_labels_and_links_in_article_content(page):
    assert main_text(page) == f"Comments {ONE}"


def test_preserves_text_across_entities_and_inline_tags():
    page = "<article><h1> A&amp;B </h1><p>un<i>break</i>able&#33;\n <a href=/>link</a><!--x--><p>3"
    assert main_text(page) == "A&B unbreakable! link 3"


@pytest.mark.parametrize(
    "headline", ["<h1>Title</h1>", "<title>Title</title><div>Title</div>"]
)
def test_prefers_short_article_with_headline_over_longer_text(headline):
    page = f"<div><div>{headline}<p>{ONE}</div></div><div>{REPLIES * 2}</div>"
    assert main_text(page) == f"Title {ONE}"


def test_boilerplate_only_page_returns_empty_text():
    assert main_text(BOILERPLATE_HTML) == ""


@pytest.mark.parametrize(
    "unfinished", ["<!--", "<a ", "<a b='", "<![x[", "<script>", "<?"]
)
def test_unterminated_markup_does_not_hang(unfinished):
    assert main_text(ONE + unfinished * 200_000) == ONE


def test_replaces_out_of_range_character_reference():
    assert main_text(f"a&#{'9' * 5000};b") == "a\ufffdb"


def test_handles_deep_nesting():
    assert main_text("<div><span>" * 20_000 + ONE + "</i>" * 20_000) == ONE


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_yields_valid_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.encode().decode().split())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, f"<p>{ONE}"),
        (2, f"<p>{ONE}"),
        (3, f"<p>{LONG_TEXT}"),
    ]
    pages = make_df(spark, rows, page_id="bigint", html="string", text="int")
    actual = collect_sorted_rows(extract_main_text(pages), "page_id", "text")
    assert actual == [(None, ""), (1, ""), (2, ONE), (2, ONE), (3, LONG_TEXT)]
