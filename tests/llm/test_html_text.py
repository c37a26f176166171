"""Tests for article extraction from synthetic HTML pages with various layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.html_text import extract_articles, extract_main_text
from tillhouse.operators.frames import create_small_df

ONE, TWO, THREE, NOISE = (prose(seed, 60).replace("ka ", "ka, ") for seed in range(4))
LINKS = "<ul>" + "<li><a href='/x'>another page of this site</a>" * 30 + "</ul>"
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>Short.</p><p>{THREE}</p>"
TAG_SOUP_FRAGMENTS = "< > </ <p> </p> <li> <td> <tr> <b> </b> <div> </div> <article> <!-- &# = ' x".split()
LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{NOISE * 9}</aside>",
    "classes": f"<div class=site-header>{NOISE}</div><div class='post'>{BODY}</div><div id='sidebar'><p>{NOISE}</div>",
    "nameless": f"<div>{LINKS}</div><div>We use cookies.</div><div>{BODY}</div><div>{LINKS}<p>© Example</div>",
    "bare": f"<title>x</title><body>{BODY}<footer>{NOISE}</footer>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint</table>",
    "comments": f"<main><article>{BODY}</article><section id=comments>"
    + f"<article><p>{NOISE}</article>" * 30,
    "clutter inside": f"<article><header><h1>Title</h1></header><p>{ONE}<div class='ad'>{NOISE}</div><p>{TWO}"
    f"<form><p>{NOISE}<input></form><p>Short.<button>Share</button><p hidden>x<p style='display: none'>y<p>{THREE}",
    "siblings": f"<div><h1>Title</h1><div class=part><p>{ONE}<p>{TWO}</div><div>{LINKS}</div>"
    f"<div class=part><p>Short.</div><p>{THREE}</div>",
    "wrapped": f"<nav>{LINKS}</nav><div>"
    + re.sub(r"<(p|h1)>.*?</\1>", r"<div><div>\g<0></div></div>", BODY),
    "line breaks": f"<div>{LINKS}</div><div>Title<br>{ONE}<br><br>{TWO}<hr>Short.<br/>{THREE}</div>",
    "inside a form": f"<body class='has-sidebar'><form><nav>{LINKS}</nav><div>{BODY}</div></form>",
    "lists": f"<article><h2>Title</h2><blockquote><p>{ONE}</blockquote><ol><li>{TWO}<li>Short.</ol><pre>{THREE}</pre>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == [
        "Title",
        ONE,
        TWO,
        "Short.",
        THREE,
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<P>a &amp;lt; b&#33; &eacute;&#x1F600;\n\t c", "a &lt; b! é😀 c"),
        (
            "<p>un<b>bro<i>ken</b></i> <a href='a>b'>link</a> 1 < 2",
            "unbroken link 1 < 2",
        ),
        (
            '<script>"</p><p>x"</script><!-- <p>y --><style>p{}</style><p>z<script>never closed',
            "z",
        ),
        ("<p>a<svg><title>b</title><path/><text>c</text></svg></span></div>d", "ad"),
        (f"<p>&#{'9' * 5000};", "�"),
        ("no markup", "no markup"),
        (LINKS, ""),
    ],
    ids=[
        "references",
        "inline",
        "scripts",
        "stray tags",
        "huge reference",
        "plain",
        "only links",
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_main_text(page) == text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS)))
def test_malformed_html_produces_trimmed_non_empty_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_long_and_deeply_nested_pages():
    assert extract_main_text("<article>" + f"<p><b>{ONE}" * 20_000) == "\n".join(
        [ONE] * 20_000
    )
    assert extract_main_text("<div>" * 50_000 + ONE) == ONE
    assert extract_main_text("<blockquote>x" * 50_000) == "\n".join("x" * 50_000)
    assert extract_main_text(ONE + "<a b='" * 100_000) == ONE


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = {}
    for page_id, page_html in (
        spark.read.parquet(f"{sample}/pages.parquet")
        .select("page_id", "html")
        .collect()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page_id] = (text, len(text))
    assert {
        row.page_id: (row.text, row.n_chars)
        for row in queries.page_articles(spark, sample).collect()
    } == expected


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(None, None, "old"), (1, "", "old"), (2, "<p>a", "old"), (2, "<p>a", "old")]
    pages = with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, html string, text string")
    )
    assert extract_articles(pages).columns == pages.columns
    assert [
        row.text for row in extract_articles(pages).orderBy("page_id").collect()
    ] == ["", "", "a", "a"]
    assert extract_articles(pages.limit(0)).isEmpty()
