"""Main content extraction from web pages by scoring their block tree.

Each paragraph is scored by length and comma count, and its score is propagated to its ancestor
containers. A container's score is discounted by its link density. The highest-scoring container
is kept, along with any siblings that appear to continue its content.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.html_hints import (
    CONTENT_KEYWORDS,
    find_boilerplate,
    is_marked_as_content,
    get_class_id_tokens,
)
from orderloom.llm.html_tree import HEADINGS, Element, Page, parse_page
from orderloom.llm.tasks import map_column

# Blocks that are part of the text and are never treated as containers.
_TEXT_BLOCKS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure header hgroup li ol p pre summary ul".split()
)
# The fraction of a paragraph's score added to each ancestor container, nearest first.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score bonuses for being inside an element marked as content, and inside the headline's container.
_DECLARED_BONUS, _HEADLINE_BONUS = 50, 10
# Extra weight on a container's direct paragraphs per hint: a headline or a content-like class/id.
_HINT_FACTOR = 1.5
# To be kept, a sibling needs this fraction of the best score, or this many non-link characters
# if it is a paragraph.
_SIBLING_SHARE, _SIBLING_CHARS = 0.25, 80
# Blocks above this link density are treated as menus.
_MENU_LINK_DENSITY = 0.5
# Lower threshold for a <div> among plain paragraphs, where links suggest an ad or a teaser.
_INSET_LINK_DENSITY = 0.2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the `main_text` of each row's `html` as `text`, replacing any existing `text` column.

    Rows are processed independently, so duplicates are preserved and other columns pass through.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(map(main_text, htmls.to_pylist()), pa.string())

    return pages.withColumn("text", map_column("html", extract_batch, "string"))


def main_text(html: str | None) -> str:
    """Return a page's main content in document order, with whitespace collapsed to single spaces.

    Returns an empty string for a null or boilerplate-only page. If containers tie on score, the
    first is used.
    """
    tree = _ScoredTree(parse_page(html or ""))
    content_elements = tree.kept_elements()
    return " ".join(
        block.text for block in tree.blocks if block.element in content_elements
    )


@dataclass(frozen=True, slots=True)
class _Block:
    element: Element
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        return (
            1
            + self.text.count(",")
            + self.text.count("，")
            + min(len(self.text) / 100, 3)
        )


class _ScoredTree:
    def __init__(self, page: Page):
        self._elements = page.elements
        self.blocks = _extract_blocks(page, find_boilerplate(page))
        self._chars: Counter[Element] = Counter()
        self._link_chars: Counter[Element] = Counter()
        self._paragraph_chars: Counter[Element] = Counter()
        for block in self.blocks:
            self._chars[block.element] += len(block.text)
            self._link_chars[block.element] += block.link_chars
            if block.element.tag == "p":
                self._paragraph_chars[block.element.parent] += len(block.text)
        headlines = _headlines(page, self.blocks)
        self._headlines_inside = Counter(headlines)
        page.add_up(self._chars, self._link_chars, self._headlines_inside)

        # Map each element to its container block and to its outermost wrapper that adds no text.
        self._container: dict[Element, Element] = {}
        self._wrapper: dict[Element, Element] = {}
        for element in page.elements:
            self._place(element)
        self._headlines = {self._wrapper[element] for element in headlines}
        self._headed = {
            self._container.get(element.parent) for element in self._headlines
        }
        self._bonus = self._inherited_bonuses()

        self._points: Counter[Element] = Counter()
        # The score of each container's direct paragraphs, keyed by its wrapper.
        self._own_points: Counter[Element] = Counter()
        for block in self.blocks:
            self._pass_up(block)

    def kept_elements(self) -> set[Element]:
        """Return the best container, its related siblings, and their non-menu descendants."""
        if not self._points:
            return set()
        best = self._widened(max(self._points, key=self._score))
        selected = {best}
        for element in self._elements[1:]:
            is_related_sibling = element.parent is best.parent and self._continues(
                element, best
            )
            if (is_related_sibling or element.parent in selected) and not self._is_menu(
                element
            ):
                selected.add(element)
        return selected

    def _place(self, element: Element) -> None:
        parent = element.parent
        is_container = element.block is element and element.tag not in _TEXT_BLOCKS
        self._container[element] = element if is_container else self._container[parent]
        parent_is_wrapper = (
            parent is not None and self._chars[parent] == self._chars[element]
        )
        self._wrapper[element] = self._wrapper[parent] if parent_is_wrapper else element

    def _inherited_bonuses(self) -> Counter[Element]:
        bonus: Counter[Element] = Counter()
        num_articles = sum(element.tag == "article" for element in self._chars)
        for element in self._elements:
            # On a page with multiple articles, those without a headline are teasers or comments.
            has_other_articles = element.tag == "article" and num_articles > 1
            is_content = is_marked_as_content(element) and (
                element in self._headlines_inside or not has_other_articles
            )
            own_bonus = _DECLARED_BONUS * is_content + _HEADLINE_BONUS * (
                element in self._headed
            )
            bonus[element] = bonus[element.parent] + own_bonus
        return bonus

    def _pass_up(self, block: _Block) -> None:
        container = self._container[block.element]
        self._own_points[self._wrapper[container]] += block.points
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            self._points[container] += weight * block.points
            if container.parent is None:
                return
            container = self._container[container.parent]

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)

    def _is_menu(self, element: Element) -> bool:
        is_prose = element.tag in ("p", "li", "td", "th") or element.tag in HEADINGS
        among_paragraphs = (
            2 * self._paragraph_chars[element.parent] > self._chars[element.parent]
        )
        is_inset = element.tag == "div" and among_paragraphs
        threshold = _INSET_LINK_DENSITY if is_inset else _MENU_LINK_DENSITY
        return not is_prose and self._link_density(element) > threshold

    def _score(self, element: Element) -> float:
        direct_score = self._own_points[self._wrapper[element]]
        num_hints = (element in self._headed) + bool(
            get_class_id_tokens(element) & CONTENT_KEYWORDS
        )
        bonus = self._bonus[element] + num_hints * _HINT_FACTOR * direct_score
        return (self._points[element] + bonus) * (1 - self._link_density(element))

    def _widened(self, best: Element) -> Element:
        """Expand to the enclosing article, else the outermost wrapper unless marked as content."""
        ancestor = best
        while ancestor is not None and ancestor.tag != "article":
            ancestor = ancestor.parent
        return ancestor or (best if is_marked_as_content(best) else self._wrapper[best])

    def _continues(self, sibling: Element, best: Element) -> bool:
        """Return whether a sibling continues the content of the best container."""
        classes = sibling.attributes.get("class")
        same_tag_and_class = sibling.tag == best.tag and classes == best.attributes.get(
            "class"
        )
        if is_marked_as_content(best):
            return same_tag_and_class and not self._headlines_inside[best]
        is_heading = sibling.tag in HEADINGS or sibling in self._headlines
        if is_heading or (same_tag_and_class and (classes or sibling.tag == "section")):
            return True
        if sibling.tag in _TEXT_BLOCKS:
            non_link_chars = self._chars[sibling] - self._link_chars[sibling]
            return non_link_chars >= _SIBLING_CHARS or is_marked_as_content(best.parent)
        # A list of comments or teasers has no direct paragraphs, regardless of its length.
        score = self._own_points[sibling] * (1 - self._link_density(sibling))
        min_score = _SIBLING_SHARE * max(self._own_points[best], self._points[best])
        if not same_tag_and_class:
            min_score = 2 * min_score + _HEADLINE_BONUS * (
                best in self._headlines_inside
            )
        return score >= min_score


def _extract_blocks(page: Page, boilerplate: set[Element]) -> list[_Block]:
    blocks = []
    for paragraph in page.paragraphs:
        parts = [
            (text, element)
            for text, element in paragraph.parts
            if element not in boilerplate
        ]
        if text := " ".join("".join(text for text, _ in parts).split()):
            link_text = " ".join(
                "".join(text for text, element in parts if element.in_link).split()
            )
            blocks.append(_Block(paragraph.block, text, len(link_text)))
    return blocks


def _headlines(page: Page, blocks: list[_Block]) -> list[Element]:
    """Return the blocks that match at least half of the page title, falling back to <h1> blocks."""
    title_matches = [
        block.element
        for block in blocks
        if len(page.title) <= 2 * len(block.text) and block.text in page.title
    ]
    return title_matches or [
        block.element for block in blocks if block.element.tag == "h1"
    ]
