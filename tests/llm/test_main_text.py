"""Main-text extraction from pages whose article is known. All pages are made up for the tests."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civistrata.llm.main_text import (
    extract_main_text,
    html_to_main_text,
    extract_page_texts,
)
from civistrata.sources.datasets import read_dataset
from tests.llm.support import sort_rows

FIRST_PARAGRAPH = "The ferry, which had lain idle since March, sailed again on Monday. Forty people, and a goat, were aboard."
SECOND_PARAGRAPH = "Its captain blamed the delay on parts, paperwork and weather. Fares stay as they were, at least for now."
READER_COMMENT = "I took that ferry for years, and I never once, not even in summer, saw it leave on time. Good luck to them!"
PARAGRAPHS = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
BODY = f"<h1>Ferry sails</h1>{PARAGRAPHS}"
TITLE = "<title>Ferry sails | Harbour News Online</title>"
TITLED_BODY = f"<h2>Ferry sails</h2>{PARAGRAPHS}"
ARTICLE = ["Ferry sails", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH]
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(12))
    + "</ul>"
)

PAGES = {
    "landmarks": f"""<header><h1>Harbour News</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <section id="comments"><article><p>{READER_COMMENT * 9}</p></article></section></main><aside><p>{READER_COMMENT}</p></aside>
        <footer><p>{READER_COMMENT}</p></footer>""",
    "class names": f"""<div class="cookieNotice"><p>{READER_COMMENT}</p></div><div class="page with-sidebar">
        <div class="post">{BODY}</div><div class="sidebar"><p>{READER_COMMENT * 3}</p></div></div>""",
    "no telling names": f"""<div class="a1">{LINKS}</div><div class="a2">We use crumbs. Agree?</div><div class="a3">
        <div class="a4">{BODY}</div><div class="a5">{f'<div class="a6"><b>Kim</b><p>{READER_COMMENT}</p></div>' * 8}</div></div>
        <div class="a7">Harbour News, 1 Quay Road.</div>""",
    "layout table": f"<table><tr><td class=l>{LINKS}<td class=m>{BODY}<td class=r>Buy rope.<tr><td>Since 1901</table>",
    "furniture inside the article": f"""<article><header><h1>Ferry sails</h1><p>By Kim</p></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot"><p>{READER_COMMENT}</p></div><div class="x">Buy rope.</div><p>Yes.</p>
        <form><p>{READER_COMMENT}</p><button>Send</button></form><p>{SECOND_PARAGRAPH}</p><div><h3>More</h3>{LINKS}</div></article>""",
    "a form around everything": f"<form><div>{LINKS}</div><div class=c>{BODY}</div></form>",
    "scripts and hidden text": f"""<title>Ferry sails</title><style>p {{}}</style><script>"<p>{READER_COMMENT}</p>"</script>
        <article>{BODY}<!-- <p>{READER_COMMENT}</p> --><p hidden>{READER_COMMENT}<p style="display: none">{READER_COMMENT}</article>""",
    "unclosed tags": f"<article><h1>Ferry sails</h1><p><b>{FIRST_PARAGRAPH}<br><p>Yes.</i></span><p>{SECOND_PARAGRAPH}",
    "a plain div among the paragraphs": f"<article><h1>Ferry sails</h1><p>{FIRST_PARAGRAPH}<div>Yes.</div><p>{SECOND_PARAGRAPH}</article>",
    "parts in several wrappers": f"""<article><h1>Ferry sails</h1><div class=lead><p>{FIRST_PARAGRAPH}</p></div>
        <section><p>Yes.</p></section><div class=rest><div><p>{SECOND_PARAGRAPH}</p></div></div></article><div>{READER_COMMENT}</div>""",
    "classes that name topics": f'<article class="post category-social tag-search">{TITLED_BODY}</article>',
    "classes that name features": f'<h1>Ferry sails</h1><div class="entry has-comments no-sidebar">{PARAGRAPHS}</div>',
    "a wrapper named after the sidebar": f"""{TITLE}<div class="content-sidebar-wrap"><article>{TITLED_BODY}</article>
        <aside>{READER_COMMENT}</aside></div>""",
    "a form around a lesser headline": f"{TITLE}<form><div>{LINKS}</div><div class=c>{TITLED_BODY}</div></form>",
    "a sidebar heading that begins the title": f"""{TITLE}<div class=sidebar><h3>Ferry</h3><p>{READER_COMMENT}</p></div>
        <div class=c>{TITLED_BODY}</div>""",
    "a headline deep in the header": f"<article><header><div><h1>Ferry sails</h1></div>By Kim</header>{PARAGRAPHS}",
    "a header named after the post": f'<div><div class="entry-header"><h1>Ferry sails</h1></div>{PARAGRAPHS}</div>',
    "roles for tags": f"{TITLE}<div><h1>Harbour News</h1><p>{READER_COMMENT}</p></div><div role=main>{TITLED_BODY}</div>",
    "inline adverts": f"""<article><h1>Ferry sails</h1><p>{FIRST_PARAGRAPH}<span class="ad">Buy rope.</span></p><p>Yes.</p>
        <ins class="advert">Buy rope.</ins><p>{SECOND_PARAGRAPH}</p></article>""",
    "custom elements": f"""<article><h1>Ferry <word-mark>sails</word-mark></h1>{PARAGRAPHS}
        <comment-list><p>{READER_COMMENT}</p></comment-list></article>""",
    "comments with a headline": f"<div>{BODY}<section class=comments><h1>Talk</h1><p>{READER_COMMENT * 5}</p></section></div>",
    "comments in a list": f'<div>{BODY}<ol class="commentlist"><li><p>{READER_COMMENT}</p><li><p>{READER_COMMENT}</p></ol></div>',
    "an unclosed menu": f"<nav>{LINKS}<article>{BODY}</article>",
    "brackets in attributes and fields": f"""<svg/><ARTICLE data-x="a>b" title='<p>c'>{BODY}
        <textarea></article><p>{READER_COMMENT}</textarea></ARTICLE><a href=""",
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_without_boilerplate(name):
    assert html_to_main_text(PAGES[name]).split("\n\n") == ARTICLE


def unmarked_page(seed):
    """Return a page with a random layout and no semantic markup hints, along with its expected article blocks."""
    rng = random.Random(seed)
    has_classes = rng.random() < 0.7
    is_table = rng.random() < 0.2
    paragraph_tag = rng.choice(["p", "p", "p", "div"])

    def make_text(num_sentences):
        lengths = (rng.randint(2, 16) for _ in range(num_sentences))
        return " ".join(
            " ".join(f"w{rng.randrange(10**4)}" for _ in range(length)) + "."
            for length in lengths
        )

    def wrap(*contents, tag="div"):
        class_attr = f' class="c{rng.randrange(10**4)}"' if has_classes else ""
        return "".join(f"<{tag}{class_attr}>{content}</{tag}>" for content in contents)

    title = make_text(1)
    heading_tag = rng.choice(["h1", "h1", "h2", None])
    blocks = [make_text(rng.randint(1, 8)) for _ in range(rng.randint(2, 12))]
    elements = [f"<{paragraph_tag}>{block}</{paragraph_tag}>" for block in blocks]
    elements.insert(
        rng.randrange(1, len(elements)),
        wrap(f"<p>{make_text(1)}</p>") * (rng.random() < 0.3),
    )
    body = "".join(elements) if rng.random() < 0.6 else wrap("".join(elements))
    body = f"<{heading_tag}>{title}</{heading_tag}>{body}" if heading_tag else body
    comments = wrap(
        wrap(
            *(
                f"<div>Kim</div><p>{make_text(rng.randint(1, 6))}</p>"
                for _ in range(rng.randint(0, 12))
            )
        )
    )
    columns = [
        wrap(body) + comments if rng.random() < 0.7 else body + comments,
        f"<h3>More</h3><p>{make_text(2)}</p>{LINKS}",
    ]
    rng.shuffle(columns)
    layout = "".join(
        wrap(column, tag="td" if is_table else "div") for column in columns
    )
    layout = f"<table><tr>{layout}</tr></table>" if is_table else wrap(layout)
    page = f"<title>{title} | Site</title>{wrap(LINKS)}{wrap(make_text(2))}{layout}{wrap(f'<p>{make_text(2)}</p>')}"
    return page, [title] * bool(heading_tag) + blocks


def test_high_precision_and_recall_without_semantic_markup():
    correct_chars = extracted_chars = expected_chars = 0
    for page, article in map(unmarked_page, range(400)):
        blocks = html_to_main_text(page).split("\n\n")
        correct_chars += sum(len(block) for block in blocks if block in article)
        extracted_chars = extracted_chars + sum(map(len, blocks))
        expected_chars = expected_chars + sum(map(len, article))
    assert (
        correct_chars / expected_chars > 0.98 and correct_chars / extracted_chars > 0.97
    )


def test_keeps_short_blocks_alongside_article_paragraphs():
    short_blocks = "<h2>Fares</h2><ul><li>One<li>Two</ul><blockquote><p>Late</p></blockquote><table><tr><th>A<td>B</table>"
    text = html_to_main_text(
        f"<div>{LINKS}</div><div class=c>{BODY}{short_blocks}</div>"
    )
    assert text.split("\n\n") == [*ARTICLE, "Fares", "One", "Two", "Late", "A", "B"]


def test_repeated_sections_with_subheadings_are_not_treated_as_comments():
    sections = "".join(
        f"<div class=part><h2>Part {number}</h2><p>Short.</p></div>"
        for number in (1, 2)
    )
    text = html_to_main_text(f"<div>{LINKS}</div><div class=c>{BODY}{sections}</div>")
    assert text.split("\n\n") == [*ARTICLE, "Part 1", "Short.", "Part 2", "Short."]


def test_normalises_html_entities_whitespace_and_inline_markup():
    page = "<p> Fish &amp;amp;\n\tchips&nbsp;&#x41;<b>B</b>,<br>see <a href=x>this</a> &lt;p&gt;. </p>"
    assert html_to_main_text(page) == "Fish &amp; chips AB, see this <p>."


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <!-- & p a td h1 main header li svg title x. ' href".split()
            + [" "]
        )
    )
)
def test_malformed_html_yields_normalised_blocks(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<a b='>", "<!--", "<![", "</", "<i></b>", "<script>", "<x-y>", "&#", "<"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    assert (
        html_to_main_text(f"<article>{BODY}</article><b><div>{piece * 40_000}").split(
            "\n\n"
        )
        == ARTICLE
    )
    assert time.process_time() - start_time < 5


def test_query_extracts_every_article(spark, data_dir):
    expected = {}
    for page in read_dataset(spark, data_dir, "pages").collect():
        fragments = re.split(
            "<p>|</h1>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", fragment)).split())
            for fragment in fragments
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row.page_id: row[1:] for row in extract_page_texts(spark, data_dir).collect()
    } == expected


def test_handles_edge_case_pages_column_conflicts_and_empty_input(spark):
    cases = [
        *(
            (None, None, ""),
            (1, "", ""),
            (2, f"<nav>{LINKS}</nav>", ""),
            (3, "bare", "bare"),
            (3, "bare", "bare"),
        ),
        (4, f"<p>{FIRST_PARAGRAPH}" * 20_000, "\n\n".join([FIRST_PARAGRAPH] * 20_000)),
        (5, "<div>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (6, f"<p>&#{'9' * 5000};</p>", "\ufffd"),
    ]
    pages_df = spark.createDataFrame(
        [(*case[:2], 7) for case in cases], "page_id long, html string, text int"
    )
    assert sort_rows(extract_main_text(pages_df).collect()) == sort_rows(
        (page_id, text) for page_id, _, text in cases
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
