"""Main text extraction from web pages using tag-path ratios (after Wu, Li, Hu and Wu, 2013).

The paragraphs of an article share a tag path, as do the entries of a menu. Text length and punctuation counts are
therefore aggregated per path and combined into one ratio. Ratios are smoothed over the path tree so that headings,
lists and quotations inherit scores from adjacent paragraphs, and blocks on paths scoring near the maximum are kept.
Ratios are also weighted by markup hints, since a user comment is prose too and differs only by its position.
"""

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from civistrata.llm.batches import with_computed_columns
from civistrata.llm.html_blocks import HEADING_TAGS, PROSE_TAGS, Element, Page
from civistrata.llm.html_layout import PageLayout, is_article
from civistrata.sources.datasets import read_dataset

DEFAULT_THRESHOLD = 0.5
# Score multipliers for crossing a region boundary, and for regions where no article is expected.
DECAY_FACTOR = 0.4
UNLIKELY_WEIGHT = 0.1
PUNCTUATION_PATTERN = re.compile("[.,;:!?、。，；：！？،؟।]")


@dataclass(eq=False)
class _Path:
    """A tag path from the root, with its ``first`` matching element and aggregate statistics over all matches."""

    parent: "_Path | None" = field(repr=False)
    first: Element
    elements: int = 0
    holders: set[Element] = field(default_factory=set)
    blocks: int = 0
    chars: int = 0
    marks: int = 0
    all_links: bool = True
    weight: float = 1.0
    score: float = 0.0

    @property
    def repeats(self) -> bool:
        """Whether this path matches more elements than its parent path, indicating repeated siblings."""
        return self.elements > self.parent.elements

    def ratio(self) -> float:
        """Return the geometric mean of non-link text length and punctuation count, each per block and per container."""
        if not self.blocks:
            return 0.0
        per_block, per_container = (
            self.chars / n * (1 + self.marks / n)
            for n in (self.blocks, len(self.holders))
        )
        return (per_block * per_container) ** 0.25


def _aggregate_tag_paths(page: Page, layout: PageLayout) -> dict[Element, _Path]:
    """Map each element to its aggregated tag path. Paths are keyed by parent, tag, class, names and layout role."""
    paths, paths_by_key = {}, {}
    for element in page.elements:
        parent = paths.get(element.parent)
        is_links = layout.is_links(element)
        role = (
            element in layout.expected,
            element in layout.furniture,
            is_links and bool(layout.holds[element]),
        )
        key = (parent, element.tag, element.style_class, element.names, role)
        paths[element] = path = paths_by_key[key] = paths_by_key.get(key) or _Path(
            parent, element
        )
        path.elements += 1
        path.all_links &= is_links
    for block in page.blocks:
        if block.element not in layout.furniture:
            path = paths[block.element]
            path.holders.add(block.element.parent)
            path.blocks += 1
            path.chars += max(len(block.text) - block.link_chars, 0)
            path.marks += len(PUNCTUATION_PATTERN.findall(block.text))
    return paths


def _find_comment_threads(
    page: Page, layout: PageLayout, paths: dict[Element, _Path]
) -> set[_Path]:
    """Return likely comment paths: repeated containers with no subheadings, unless the main text starts in one."""
    content = (
        block.element for block in page.blocks if block.element not in layout.furniture
    )
    prose = (
        element
        for element in content
        if element.tag not in HEADING_TAGS and not layout.is_links(element)
    )
    start_element = next(
        (element for element in prose if element in layout.expected), None
    )
    containers = (
        path
        for path in paths.values()
        if path.first.tag in ("div", "article") and layout.holds[path.first]
    )
    threads = {
        path
        for path in containers
        if path.repeats and layout.holds[path.first].isdisjoint(("h2", "h3"))
    }
    while start_element:
        threads.discard(paths[start_element])
        start_element = start_element.parent
    return threads


def _smooth_path_scores(
    paths: list[_Path], layout: PageLayout, threads: set[_Path]
) -> None:
    """Set each path's score to the maximum weighted ratio over all paths, decayed at each region boundary crossed."""
    paragraph_parents = {path.parent for path in paths if path.first.tag == "p"}

    def get_decay_factor(path: _Path) -> float:
        element = path.first
        inner_tags = layout.holds[path.first]
        in_content = (
            element.parent in layout.expected
            and element.parent.parent
            and path not in threads
        )
        if element.tag in ("td", "th"):
            return 1.0 if in_content or not inner_tags else DECAY_FACTOR
        is_section = (
            element.tag == "section"
            or path.repeats
            or (layout.declared and path.parent not in paragraph_parents)
        )
        is_wrapper = not path.blocks and (
            inner_tags == {"pre"} or (in_content and is_section)
        )
        is_paragraph = (
            in_content
            and layout.declared
            and not (inner_tags or element.style_class or element.names)
        )
        return (
            1.0
            if element.tag in PROSE_TAGS or is_wrapper or is_paragraph
            else DECAY_FACTOR
        )

    comment_paths = set(threads)
    for path in paths:
        if path.parent in comment_paths:
            comment_paths.add(path)
        if path.first not in layout.expected:
            path.weight = 0.0 if layout.declared else UNLIKELY_WEIGHT
        path.score = (
            path.ratio()
            * path.weight
            * (UNLIKELY_WEIGHT if path in comment_paths else 1.0)
        )
    for path in paths[:0:-1]:
        is_leaf = not layout.holds[path.first] and not is_article(path.first)
        path.parent.score = max(
            path.parent.score, path.score * (1.0 if is_leaf else get_decay_factor(path))
        )
    for path in paths[1:]:
        if path.weight and not path.all_links:
            path.score = max(path.score, path.parent.score * get_decay_factor(path))


def html_to_main_text(html: str | None, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Return the headline and the blocks on paths whose smoothed ratio is at least ``threshold`` times the maximum."""
    page = Page(html or "")
    layout = PageLayout(page)
    paths = _aggregate_tag_paths(page, layout)
    _smooth_path_scores(
        list(dict.fromkeys(paths.values())),
        layout,
        _find_comment_threads(page, layout, paths),
    )
    min_score = threshold * max(path.score for path in paths.values())
    selected = {
        element for element, path in paths.items() if path.score >= min_score > 0
    } - layout.furniture
    selected.add(layout.headline)
    return "\n\n".join(block.text for block in page.blocks if block.element in selected)


def extract_main_text(
    pages: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    html_col: str = "html",
    keep_html: bool = False,
) -> DataFrame:
    """Add each page's main ``text`` and drop the HTML column unless ``keep_html`` is set. Requires no shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order with
    a blank line. Null, empty and boilerplate-only pages yield an empty string. There is no limit on page length or
    nesting depth, malformed markup is parsed on a best-effort basis, and duplicate rows get identical results.
    """

    def extract(html_batch: pa.Array) -> list[list[str]]:
        return [[html_to_main_text(html, threshold) for html in html_batch.to_pylist()]]

    return with_computed_columns(
        pages, html_col, extract, "text string", keep_text=keep_html
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    pages = read_dataset(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))
