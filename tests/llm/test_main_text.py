"""Tests for main text extraction across HTML layouts. The pages and their comments are synthetic."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm import queries
from pricetrail.llm.main_text import LineBlockConfig, extract_main_text
from tests.llm.corpora import collect_by_id, documents, generate_text

main_text = LineBlockConfig().main_text

ARTICLE_BLOCKS = [
    "A title",
    generate_text(40, 1),
    "Short.",
    "Yes.",
    "No.",
    generate_text(60, 2),
    "The end.",
]
TITLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1>"
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(8))
ASIDE_HTML = f"<p>{generate_text(25, 3)}</p><p>{generate_text(20, 4)}</p>"
COMMENTS_HTML = f"<div><b>someone</b><p>{generate_text(70, 5)}</p></div>" * 6


def render_blocks(template="<p>{}</p>", blocks=ARTICLE_BLOCKS[1:]):
    return "".join(map(template.format, blocks))


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><main><article>
        <header>{TITLE_HTML}<p>By somebody</p></header>{render_blocks()}<footer>Filed under x</footer></article>
        <section id="comments">{COMMENTS_HTML}</section></main><aside>{ASIDE_HTML}</aside>""",
    "named": f"""<div id="cookieNotice">{ASIDE_HTML}</div><div class="page has-sidebar">
        <div class="story">{TITLE_HTML}
        {render_blocks(blocks=ARTICLE_BLOCKS[1:3])}<div class="ad-slot">{ASIDE_HTML}</div>{render_blocks(blocks=ARTICLE_BLOCKS[3:])}
        </div><div class="comment-list">{COMMENTS_HTML}</div></div><form>{ASIDE_HTML}<input></form>""",
    "nameless": f"""<div class=a><ul>{NAV_LINKS_HTML}</ul></div><div class=b>{generate_text(20, 6)}</div>
        <div class=c>{TITLE_HTML}{render_blocks()}</div><div class=d>{ASIDE_HTML}</div><div class=e>Imprint</div>""",
    "title outside": f"<div class=a>{TITLE_HTML}<div class=b>{render_blocks()}</div></div><div class=c>{ASIDE_HTML}",
    "table": f"""<table><tr><td colspan=3>Welcome<tr><td><ul>{NAV_LINKS_HTML}</ul><td>{TITLE_HTML}
        {render_blocks("{}<br> <br>")}<td>{ASIDE_HTML}</table>""",
    "wrapped": f"<div id=x>{TITLE_HTML}{render_blocks('<div><p>{}</div>')}</div><div id=y>{ASIDE_HTML}</div>",
    "sections": f"<div id=x>{TITLE_HTML}{render_blocks('<section class=s>{}</section>')}</div><div id=y>{ASIDE_HTML}",
    "parts": f"""<div class=a><div class=b>{TITLE_HTML}{render_blocks(blocks=ARTICLE_BLOCKS[1:5])}</div>
        <div class=c>Buy now</div><div class=d>{render_blocks(blocks=ARTICLE_BLOCKS[5:])}</div>
        <div class=e><p>someone<p>{generate_text(70, 5)}</div></div>""",
    "flat": f"<p>We use cookies.<ul>{NAV_LINKS_HTML}</ul>{TITLE_HTML}{render_blocks('<p>{}')}<ul>{NAV_LINKS_HTML}</ul><p>&copy; Us",
    "page-wide form": f"<form><p>Search<article>{TITLE_HTML}{render_blocks('<p><b>{}<br>')}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = """<!DOCTYPE html><HEAD><title>Site</title><style>p{}</style>
        <script>if (a < b) write("</p><article>no")</script></HEAD><!-- <p>no</p> -->"""
    assert main_text(head + LAYOUTS[layout]).split("\n\n") == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("just words", "just words"),
        (
            f"<nav>{NAV_LINKS_HTML}</nav><div class=x>Loading</div><footer>{ASIDE_HTML}</footer>",
            "",
        ),
        (
            "<article> a &amp;lt; b &#233;\n\t<i>c</i>d&nbsp;e 1 < 2",
            "a &lt; b é cd e 1 < 2",
        ),
        (
            '<article><p title="a>b">a<br>b<p hidden>no<p>a <a href=x>link</a>',
            "a b\n\na link",
        ),
        ("<article><p>cut off<a href='x", "cut off"),
        (f"<article>&#{'9' * 5_000};</article>", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(7),
)
def test_handles_html_edge_cases(page, text):
    assert main_text(page) == text


@given(
    st.lists(
        st.sampled_from([*"<>/='\" &;#!-p1", "div", "<td>", "</div>", "<br>", "script"])
    )
)
@settings(deadline=None, database=None)
def test_malformed_html_yields_whitespace_normalised_blocks(fragments):
    text = main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize(
    "piece", ["<div>x", "<a b='", "<!--", "<", "<b>x</i>", "<p>word</p>"]
)
def test_large_and_pathological_pages_parse_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 40_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, 0)
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>twice"),
        (None, "<p>twice"),
        (3, f"<p>{long_text}"),
    ]
    pages = documents(spark, rows, "page_id bigint, html string").selectExpr(
        "*", "1 AS text"
    )
    actual = extract_main_text(pages)
    assert actual.columns == pages.drop("html").columns
    assert sorted(row.text for row in actual.collect()) == [
        "",
        "",
        "twice",
        "twice",
        long_text,
    ]


def test_page_text_query_extracts_article_blocks(spark, medium_folder):
    actual = collect_by_id(queries.page_text(spark, medium_folder), "page_id")
    for page in pq.read_table(f"{medium_folder}/pages.parquet").to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        text = "\n\n".join(filter(None, blocks))
        assert actual[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
