"""Tests for main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm import extract_text, queries
from edgeloom.llm.kernels.tag_ratios import (
    cluster_threshold,
    extract_article_text,
    smooth,
)
from tests.compare import as_dict, connect, rows
from tests.llm.plain import generate_text

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 50)
OTHER = generate_text(3, 25)
ARTICLE = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><h2>Part</h2><p>{SECOND}</p><ul><li>one<li>two</ul><p>End.</p>"
EXPECTED_TEXT = "\n".join(
    ["Title", FIRST, "Short.", "Part", SECOND, "one", "two", "End."]
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 4)}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f"<article><b>Reader {n}</b><p>{generate_text(n, 120)}</p></article>"
    for n in range(9)
)
BOXED_COMMENTS = COMMENTS.replace("article", "div")
BARE_COMMENTS = "".join(
    f"<div><p>{generate_text(n, 90)}</p></div>" for n in range(20, 28)
)
LISTED_COMMENTS = (
    "<ol>"
    + "".join(
        f"<li><b>Reader {n}</b><p>{generate_text(n, 90)}</p></li>"
        for n in range(20, 28)
    )
    + "</ol>"
)
BODY = ARTICLE.removeprefix("<h1>Title</h1>")

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1><p>{OTHER}</p></header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>
        <section id="comments">{COMMENTS}</section></main><aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>""",
    "named boxes": f"""<div id="top-header">{OTHER}</div><div class="cookieNotice"><p>{OTHER}</p></div>
        <div class="post">{ARTICLE}</div><div class="sidebar"><p>{OTHER}</p></div>""",
    "nameless boxes": f"""<div><span><b>Site</b></span></div><div>{LINKS}</div><div class="x1">{ARTICLE}</div>
        <div class="x2">{LINKS}<div><span>About us</span></div></div><div class="x3"><i>© Site</i></div>""",
    "nameless comments": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{BOXED_COMMENTS}</div>",
    "titled comments": f"<main>{ARTICLE}<div><h3>9 Comments</h3>{COMMENTS}</div></main><div><p>{OTHER}</div>",
    "boxes for paragraphs": f"<div>{LINKS}</div><div>{ARTICLE.replace('p>', 'div>')}</div><div>© Site</div>",
    "two headers": '<div class="main-header">{}</div><main>{}</main>'.format(
        OTHER,
        ARTICLE.replace(
            "<h1>Title</h1>",
            '<header><h1 id="related">Title</h1></header><ins class=ad>Buy</ins>',
        ),
    ),
    "sections": "<div><section>{}</section></div>".format(
        ARTICLE.replace("<h2>", "</section><section><h2>")
    ),
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td><small>© Site</small></table>",
    "furniture inside": "<article>{}</article>".format(
        ARTICLE.replace(
            "<h2>",
            f'<div class="ad">{OTHER}</div><form><p>Join us<input></form>{LINKS}<h2>',
        )
    ),
    "misleading wrapper": f'<form><div class="with-sidebar"><div>{ARTICLE}</div><nav>{LINKS}</nav></div></form>',
    "misleading class": f'<article class="has-comments">{ARTICLE}</article><div id="comments">{COMMENTS}</div>',
    "nothing else": ARTICLE,
    "comments without authors": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{BARE_COMMENTS}</div>",
    "listed comments": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{LISTED_COMMENTS}</div>",
    "listed comments in the main part": f"<main><div>{ARTICLE}</div><div>{LISTED_COMMENTS}</div></main>",
    "boxed comments in the main part": f"<main><div>{ARTICLE}</div><div>{BOXED_COMMENTS}</div></main>",
    "comments as inner articles": f"<article>{ARTICLE}<section>{COMMENTS}</section></article>",
    "comments without a box": f"<div>{ARTICLE}<h3>Comments</h3><p>{OTHER}</p><p>{generate_text(9, 160)}</p></div>",
    "article wrapped twice": f"<nav>{LINKS}</nav><article><article>{ARTICLE}</article></article>",
    "nameless sidebar": f"<div id=content><div class=a>{ARTICLE}</div><div class=b>{LINKS}<p>{OTHER}</div></div>",
    "nameless notice": f"<div><p>{generate_text(9, 160)}</p><button>OK</button></div><div>{ARTICLE}</div><div>© Site</div>",
    "site name as the headline": f"<div><h1>Site</h1>{LINKS}</div><div><h2>Title</h2>{BODY}</div><div>{OTHER}</div>",
    "buttons below the headline": f"<div><h1>Title</h1><div class=share>Share</div><div class=text>{BODY}</div></div>",
    "header of a nameless article": f"<div>{LINKS}</div><div><header><h1>Title</h1></header>{BODY}</div>",
    "lead apart from the body": "<main><div class=a>{}</div></main>".format(
        ARTICLE.replace("<p>Short.", "</div><div class=b><p>Short.")
    ),
    "lead apart from a wrapped body": "<main><div class=a>{}</div></div></main>".format(
        ARTICLE.replace("<p>Short.", "</div><div class=b><div class=c><p>Short.")
    ),
    "last line outside the box": f"<main><div>{ARTICLE.replace('<p>End.', '</div><p>End.')}</main>",
    "last box of a post": f"<div class=post><div>{ARTICLE.replace('<ul>', '</div><div><ul>')}</div></div>",
    "body in a box of its own": f"<main><div><h1>Title</h1><div>{BODY}</div></div>{LISTED_COMMENTS}</main>",
    "nameless sections": "<div><div>{}</div></div>".format(
        ARTICLE.replace("<h2>", f"</div><div class=ad>{OTHER}</div><div><h2>")
    ),
    "glued names": f"<div class=post>{ARTICLE}<div class=commentbox>{OTHER}</div><p id=sitefooter>{OTHER}</div>",
    "labels for screen readers": f"""<main>{ARTICLE}<section aria-label="Comments"><p>{OTHER}</p></section>
        <div aria-hidden="true">{OTHER}</div></main>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_each_layout(layout):
    head = "<head><title>Tab</title><style>p{margin:0}</style><script>var end = '</p>';</script></head>"
    assert (
        extract_article_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}", 1.0)
        == EXPECTED_TEXT
    )


def test_entities_are_decoded_once_and_inline_markup_adds_no_whitespace():
    page = "<article><p> a&amp;amp;b\n\t&eacute;&#x41;&nbsp; in<b>side</b> <a href=x>link</a>"
    assert (
        extract_article_text(f"{page}<!-- no --><br>next<p hidden>no", 1.0)
        == "a&amp;b éA inside link\nnext"
    )


def test_decodes_numeric_character_references_of_any_length():
    assert (
        extract_article_text(f"&#{'0' * 5000}65;&#{'9' * 5000};", 1.0)
        == "A\N{REPLACEMENT CHARACTER}"
    )


def test_smoothing_preserves_constant_input_and_clustering_separates_two_levels():
    assert smooth(np.full(3, 7.0), 2.0) == pytest.approx([7, 7, 7])
    assert 3 < cluster_threshold(np.array([0, 2, 3, 1, 90, 110.0])) < 90
    assert cluster_threshold(np.array([80, 100, 120.0])) < 80


HTML_FRAGMENTS = [
    *"<p> </p> <div> </div> <b> </b> <li> <td> <nav> <article> <h1> <button> </button> <![x <a".split(),
    " w ",
]
HTML_FRAGMENTS += [
    "<header>",
    "</header>",
    "</h1>",
    "<main>",
    "<h2>Comments</h2>",
    FIRST,
]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "<a href=x>", "</a>", "&#", "<script>"]),
        max_size=25,
    )
)
def test_malformed_html_yields_non_empty_normalized_lines(fragments):
    text = extract_article_text("".join(fragments), 1.0)
    assert all(line == " ".join(line.split()) and line for line in text.splitlines())


def test_handles_edge_case_rows(table):
    long_html = f"<p>{FIRST}" * 3000
    nested_html = "<div>" * 20_000 + "deep"
    pages = table(
        "html string, text int",
        (None, 1),
        ("", 1),
        ("<p>😀é", 1),
        ("<p>😀é", 1),
        (long_html, 1),
        (nested_html, 1),
    )
    long_text = "\n".join([FIRST] * 3000)
    expected = [
        ("", 0),
        ("", 0),
        ("deep", 4),
        (long_text, len(long_text)),
        ("😀é", 2),
        ("😀é", 2),
    ]
    assert rows(extract_text(pages).drop("html")) == expected
    assert rows(extract_text(pages.limit(0))) == []


def test_page_articles(spark, tables_dir):
    def extract_expected_text(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = connect(tables_dir).execute("SELECT page_id, html FROM pages").fetchall()
    actual = as_dict(queries.page_articles(spark, tables_dir).select("page_id", "text"))
    assert actual == {page_id: extract_expected_text(page) for page_id, page in pages}
