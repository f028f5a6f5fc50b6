"""Locate a page's boilerplate, headline and main content from its markup."""

from collections import Counter

from civistrata.llm.html_blocks import (
    AD_KEYWORDS,
    HEADING_TAGS,
    PROSE_TAGS,
    TextBlock,
    Element,
    Page,
)

MAX_LINK_DENSITY = 0.5
# Characters that separate the headline from the site name in a page title.
TITLE_SEPARATORS = tuple("|-–—·:»/(")

# Tags and class, id or role keywords that identify boilerplate around the article.
BOILERPLATE_TAGS = frozenset("header footer nav aside dialog menu".split())
HEADER_KEYWORDS = frozenset("header masthead banner topbar".split())
BOILERPLATE_KEYWORDS = HEADER_KEYWORDS.union(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search".split(),
    "footer foot contentinfo copyright side sidebar aside complementary widget related recommended teaser tags".split(),
    "notice alert cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login".split(),
    "share sharing social comment comments commentlist disqus reply replies respond responses discussion".split(),
    AD_KEYWORDS,
)
# Keywords that distinguish an article header from the site header.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())


def is_article(element: Element) -> bool:
    """Return whether the element is explicitly marked up as the page's content."""
    return element.tag in ("article", "main")


def _is_header(element: Element) -> bool:
    return element.tag == "header" or bool(element.names & HEADER_KEYWORDS)


def _has_boilerplate_marker(element: Element) -> bool:
    return (
        element.tag in BOILERPLATE_TAGS
        or element.tag == "form"
        or bool(element.names & BOILERPLATE_KEYWORDS)
    )


def _may_wrap_article(element: Element, descendant_tags: set[str]) -> bool:
    """Return whether an element flagged as boilerplate may just wrap the article, e.g. a form or an unclosed menu."""
    if element.tag in BOILERPLATE_TAGS:
        return not element.closed and "article" in descendant_tags
    return not _is_header(element) or "article" in descendant_tags


def _matches_title(heading: str, title: str) -> bool:
    """Return whether a heading matches the page title, which may be truncated or followed by the site name."""
    if title.startswith(heading):
        return 2 * len(heading) >= len(title) or title[
            len(heading) : len(heading) + 2
        ].lstrip().startswith(TITLE_SEPARATORS)
    return bool(title) and heading.startswith(title)


class PageLayout:
    """A page's boilerplate elements (``furniture``), ``headline`` and likely article elements (``expected``).

    ``declared`` is true if the markup explicitly identifies the article. ``holds`` maps each element to its
    descendants' tags.
    """

    def __init__(self, page: Page):
        self.holds = {element: set() for element in page.elements}
        for element in page.elements[:0:-1]:
            self.holds[element.parent].update(self.holds[element], [element.tag])
        flagged = {
            e
            for e in filter(_has_boilerplate_marker, page.elements)
            if e.tag != "main" and "main" not in self.holds[e]
        }
        possible_wrappers = {
            element
            for element in flagged
            if _may_wrap_article(element, self.holds[element])
        }
        self.headline = _find_headline(
            page, flagged - possible_wrappers, possible_wrappers
        )
        headline_ancestors, element = [], self.headline
        while element := element and element.parent:
            headline_ancestors.append(element)
        self.furniture = _with_descendants(
            page, flagged - possible_wrappers.intersection(headline_ancestors)
        )

        self._chars = Counter()
        self._link_chars = Counter()
        for block in page.blocks:
            if block.element not in self.furniture:
                self._chars[block.element] += len(block.text)
                self._link_chars[block.element] += block.link_chars
        for element in page.elements[:0:-1]:
            self._chars[element.parent] += self._chars[element]
            self._link_chars[element.parent] += self._link_chars[element]

        articles = [
            element
            for element in page.elements
            if is_article(element) and element not in self.furniture
        ]
        explicit_roots = list(filter(is_article, headline_ancestors))[:1] or [
            element for element in articles if element.tag == "main"
        ]
        headline_roots = [
            element
            for element in headline_ancestors
            if self._chars[element] > self._chars[self.headline]
        ][:1]
        self.declared = bool(explicit_roots)
        self.expected = _with_descendants(
            page,
            {*(explicit_roots or headline_roots or articles or self._fullest(page))},
        )

    def is_links(self, element: Element) -> bool:
        """Return whether the link density of the element's subtree exceeds ``MAX_LINK_DENSITY``."""
        return self._link_chars[element] > MAX_LINK_DENSITY * self._chars[element]

    def _fullest(self, page: Page) -> list[Element]:
        """Return the region with the most non-link text in its direct children, plus siblings with the same class.

        This is the fallback for pages without structural hints.
        """
        non_link_chars = Counter({page.elements[0]: 0})
        for element, text, link_chars in page.blocks:
            if element.parent and element not in self.furniture:
                non_link_chars[element.parent] += len(text) - link_chars
        [(region, _)] = non_link_chars.most_common(1)
        while region.tag == "section" or region.tag in PROSE_TAGS - {"td"}:
            region = region.parent
        siblings = (
            element for element in page.elements if element.parent is region.parent
        )
        return [
            region,
            *(
                element
                for element in siblings
                if element.style_class == region.style_class != ""
            ),
        ]


def _find_headline(
    page: Page, boilerplate: set[Element], possible_wrappers: set[Element]
) -> Element | None:
    """Return the best heading that is an ``h1`` or matches the page title, if any.

    Headings inside ``possible_wrappers`` rank lower. Those inside ``boilerplate`` elements, other than the article's
    own header, are excluded.
    """
    article_elements = _with_descendants(page, set(filter(is_article, page.elements)))
    article_headers = {
        e
        for e in filter(_is_header, boilerplate)
        if e.parent in article_elements or e.names & ARTICLE_KEYWORDS
    }
    excluded = _with_descendants(page, boilerplate - article_headers)
    penalised = _with_descendants(page, set(possible_wrappers))

    def score_heading(block: TextBlock) -> tuple:
        in_article = block.element in article_elements
        matches_title = _matches_title(block.text, page.title)
        return (
            in_article + matches_title - (block.element in penalised),
            in_article,
            block.element.tag == "h1",
        )

    def is_candidate(block: TextBlock) -> bool:
        is_h1_or_title = block.element.tag == "h1" or _matches_title(
            block.text, page.title
        )
        return (
            is_h1_or_title
            and block.element not in excluded
            and (block.element in article_elements or not block.link_chars)
        )

    headings = (block for block in page.blocks if block.element.tag in HEADING_TAGS)
    best = max(filter(is_candidate, headings), key=score_heading, default=None)
    return best and best.element


def _with_descendants(page: Page, selected: set[Element]) -> set[Element]:
    for element in page.elements:
        if element.parent in selected:
            selected.add(element)
    return selected
