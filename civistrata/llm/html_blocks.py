"""Parse an HTML page into text blocks, each linked to its enclosing element."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose tags mark up body text and region tags are layout containers. Both start a new block.
PROSE_TAGS = HEADING_TAGS.union(
    "p pre blockquote ul ol li dl dt dd figure figcaption details summary".split(),
    "table caption thead tbody tfoot tr th td".split(),
)
REGION_TAGS = frozenset(
    "div section article main center address fieldset header footer nav aside form dialog menu".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "title script style template noscript iframe object svg canvas audio video".split()
)
FORM_CONTROL_TAGS = frozenset("button select textarea label".split())
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)
# Class and id keywords that identify ads.
AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo".split()
)

# Matches a comment, tag or declaration. Each may end at EOF, which avoids backtracking and keeps parsing linear.
MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")
# End-tag patterns for raw text elements, whose content is not parsed as markup.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])", re.I)
    for tag in ("title", "script", "style", "textarea")
}
OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,}")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes such as "has-comments" or "tag-social" describe an element's state or topic, not its role.
QUALIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:tag|category|topic)[-_]\S*|(?<![^\s_-])(?:has|no|with|without)[-_]\S*"
)
KEYWORD_PATTERN = re.compile(
    r"(?<!\d)(?:[A-Z][a-z]+|(?<![A-Za-z])[a-z]+|(?<![A-Z])[A-Z]+(?![A-Z]))(?![a-z\d])"
)


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds the keywords from its class, id and role.

    ``closed`` is true if it has an explicit end tag. An unclosed element may contain more than its author intended.
    """

    parent: "Element | None" = field(repr=False)
    tag: str
    style_class: str = ""
    names: frozenset[str] = frozenset()
    closed: bool = False


class TextBlock(NamedTuple):
    """Contiguous text between two block boundaries."""

    element: Element
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    block: Element
    block_depth: int
    hidden: bool
    link: bool


def _unescape_html(text: str) -> str:
    """Decode character references. Those with too many digits for ``int`` become the replacement character."""
    return (
        unescape(OVERSIZED_CHAR_REF_PATTERN.sub("&#0", text)) if "&" in text else text
    )


def _extract_keywords(tag: str, attrs: dict[str, str]) -> frozenset[str]:
    labels = " ".join(
        [
            tag * ("-" in tag),
            *(attrs[name] for name in ("class", "id", "role") if name in attrs),
        ]
    )
    return frozenset(
        map(str.lower, KEYWORD_PATTERN.findall(QUALIFIER_PATTERN.sub("", labels)))
        if labels
        else ()
    )


class Page:
    """A parsed page: its ``title``, ``elements`` (parents first) and ``blocks``. Tolerates unclosed and unmatched tags.

    Parsing runs in linear time, which ``html.parser`` does not guarantee for unterminated tags.
    """

    def __init__(self, html: str):
        self.title = ""
        self.elements = [Element(None, "body")]
        self.blocks = []
        self._stack = [_OpenElement("body", self.elements[0], 0, False, False)]
        self._depths = defaultdict(list)
        self._pieces, self._link_chars = [], 0
        pos = 0
        while markup := MARKUP_PATTERN.search(html, pos):
            self._text(html[pos : markup.start()])
            pos, (slash, tag, raw_attrs) = markup.end(), markup.groups("")
            tag = tag.lower()
            if slash:
                self._end(tag)
            elif tag:
                self._start(tag, raw_attrs)
                if raw_attrs.endswith("/") and SELF_CLOSING_PATTERN.search(raw_attrs):
                    self._end(tag)
                elif tag in RAW_TEXT_END_PATTERNS:
                    end_match = RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                    pos = end_match.start() if end_match else len(html)
                    self._text(html[markup.end() : pos])
        self._text(html[pos:])
        self._end_block()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self._text(" ")
        elif tag == "hr":
            self._end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        # Treat a custom element as a region unless it appears inline in text.
        is_region = tag in REGION_TAGS or (
            "-" in tag
            and not self._pieces
            and self._stack[-1].block.tag not in PROSE_TAGS
        )
        is_block = is_region or tag in PROSE_TAGS
        if is_block:
            self._end_block()
            while (
                current := self._stack[-1]
            ).block.tag == "p" or current.block.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(current.block_depth)

        _, block, block_depth, hidden, in_link = self._stack[-1]
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        keywords = _extract_keywords(tag, attrs)
        role = attrs.get("role")
        hidden = (
            hidden
            or tag in NON_CONTENT_TAGS
            or tag in FORM_CONTROL_TAGS
            or "hidden" in attrs
        )
        hidden = (
            hidden
            or attrs.get("aria-hidden") == "true"
            or bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        )
        if is_block:
            effective_tag = (
                role
                if is_region and role in ("main", "article")
                else "div" if "-" in tag else tag
            )
            block = Element(block, effective_tag, attrs.get("class", ""), keywords)
            block_depth = len(self._stack)
            self.elements.append(block)
        else:
            hidden = hidden or bool(keywords & AD_KEYWORDS)
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag,
                block,
                block_depth,
                hidden,
                in_link or (tag == "a" and "href" in attrs),
            )
        )

    def _end(self, tag: str) -> None:
        if not self._depths.get(tag):
            return
        depth = self._depths[tag][-1]
        if self._stack[depth].block_depth == depth:
            self._end_block()
            self._stack[depth].block.closed = True
        elif tag not in NON_CONTENT_TAGS and depth < self._stack[-1].block_depth:
            # An inline end tag never closes the block it appears in.
            return
        self._close(depth)

    def _text(self, data: str) -> None:
        current = self._stack[-1]
        if current.tag == "title":
            self.title = self.title or " ".join(_unescape_html(data).split())
        elif data and not current.hidden and (self._pieces or not data.isspace()):
            self._pieces.append(_unescape_html(data))
            self._link_chars += (
                len(" ".join(self._pieces[-1].split())) if current.link else 0
            )

    def _close(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(TextBlock(self._stack[-1].block, text, self._link_chars))
        self._pieces, self._link_chars = [], 0
