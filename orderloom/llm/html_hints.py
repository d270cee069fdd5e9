"""Markup heuristics for classifying HTML elements as content or boilerplate."""

from __future__ import annotations

import re
from collections import Counter

from orderloom.llm.html_tree import HEADINGS, Element, Page

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads adslot advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disclaimer foot footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice notices notification pager pagination popup promo promoted
    recommended related replies reply share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget
    """.split())
# Visible labels that introduce a boilerplate section.
_BOILERPLATE_LABEL = re.compile(
    r"""(?:advertisement|sponsored(?:\ content|\ links?)?|anzeige|werbung|publicité|publicidad
      | (?:\d+\ |reader\ )?(?:comments|kommentare|commentaires|comentarios)(?:\ \(\d+\))?
      | \d+\ (?:comment|replies|responses) | leave\ a\ (?:comment|reply)
      | related\ (?:articles|posts|stories) | most\ (?:read|popular) | share\ this):?""",
    re.IGNORECASE | re.VERBOSE,
)
# Class/id keywords that indicate main content.
CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
# A token may be followed by one digit. Letters mixed with more digits are treated as part of an
# auto-generated name and ignored.
_CLASS_ID_TOKEN = re.compile(
    r"(?:[A-Z][a-z]++|[A-Z]{2,}+|(?<![A-Za-z\d])[a-z]++)(?!\d[A-Za-z\d])"
)


def get_class_id_tokens(element: Element) -> set[str]:
    """Return the lowercased tokens in an element's class and id attributes."""
    class_and_id = " ".join(element.attributes.get(key, "") for key in ("class", "id"))
    return {token.lower() for token in _CLASS_ID_TOKEN.findall(class_and_id)}


def is_marked_as_content(element: Element) -> bool:
    """Return whether the markup explicitly identifies an element as content."""
    return (
        element.tag in ("article", "main")
        or element.attributes.get("role") == "main"
        or element.attributes.get("itemprop") == "articleBody"
    )


def find_boilerplate(page: Page) -> set[Element]:
    """Return boilerplate elements, such as menus and ads, and their descendants.

    Some pages wrap everything in a form or in a class such as "with-sidebar". An element is
    therefore kept if it contains `<main>`, or if it contains an `<h1>` and either holds most of
    the page's text or has a content keyword in its class or id.
    """
    char_counts = Counter()
    h1_counts = Counter()
    main_counts = Counter()
    for paragraph in page.paragraphs:
        char_counts[paragraph.block] += sum(len(text) for text, _ in paragraph.parts)
    h1_counts.update(element for element in page.elements if element.tag == "h1")
    main_counts.update(
        element.parent for element in page.elements if element.tag == "main"
    )
    page.add_up(char_counts, h1_counts, main_counts)

    boilerplate = (
        _find_labelled_boilerplate(page) - h1_counts.keys() - main_counts.keys()
    )
    content_elements = set()
    for element in page.elements[1:]:
        if element.parent in content_elements or is_marked_as_content(element):
            content_elements.add(element)
        wraps_content = element in main_counts or (
            element in h1_counts
            and element.tag not in ("header", "footer", "nav", "aside")
            and (
                2 * char_counts[element] > char_counts[page.elements[0]]
                or get_class_id_tokens(element) & CONTENT_KEYWORDS
            )
        )
        if element.parent in boilerplate or (
            not wraps_content and _is_boilerplate(element, element in content_elements)
        ):
            boilerplate.add(element)
    return boilerplate


def _find_labelled_boilerplate(page: Page) -> set[Element]:
    """Find containers whose first paragraph is just a label like "Advertisement" or "3 comments"."""
    containers, visited = set(), {page.elements[0]}
    for paragraph in page.paragraphs:
        element = paragraph.block
        container = (
            element.parent.block
            if element.tag in HEADINGS or element.tag == "p"
            else element
        )
        if container not in visited:
            leading_text = "".join(text for text, _ in paragraph.parts).strip()
            if _BOILERPLATE_LABEL.fullmatch(leading_text):
                containers.add(container)
        while element not in visited:
            visited.add(element)
            element = element.parent
    return {
        container
        for container in containers
        if container.tag in ("div", "section")
        and not (
            is_marked_as_content(container)
            or get_class_id_tokens(container) & CONTENT_KEYWORDS
        )
    }


def _is_boilerplate(element: Element, in_content: bool) -> bool:
    if element.tag in _BOILERPLATE_TAGS or (element.tag == "header" and not in_content):
        return True
    if not element.attributes:
        return False
    tokens = get_class_id_tokens(element)
    is_page_header = (
        "header" in tokens and not in_content and not tokens & CONTENT_KEYWORDS
    )
    role = element.attributes.get("role")
    return (
        is_page_header
        or role in _BOILERPLATE_ROLES
        or bool(tokens & _BOILERPLATE_KEYWORDS)
    )
