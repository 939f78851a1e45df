"""Tests for main text extraction on synthetic pages with known articles in several layouts."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanegauge.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpus import build, generate_text
from tests.support import rows

LAYOUTS = {
    "semantic": """<!DOCTYPE html><head><title>{aside}</title><script>a="</p>"</script></head>
        <header><h1>Site</h1><nav>{links}</nav></header><div class="cookie-bar">{aside}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad">{aside}</div>
        <footer>{aside}</footer></article>
        <section id="comments"><article><p>{long}</p><p>{long}</p></article></section></main>
        <aside><p>{long}</p></aside><form><label>{aside}</label></form><footer>{aside}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topNav">{links}</div><div class="content">
        <div class="post"><div class="post-header"><h1>{title}</h1></div>
        <div class="post-body">{body}</div></div>
        <div class="commentList"><div><p>{long}</p></div><div><p>{long}</p></div></div></div>
        <div id="sidebar"><p>{long}</p></div></div><div class="site-footer">{aside}</div>""",
    "nameless": """<div><div>{links}</div></div><div><div><h1>{title}</h1>{body}{links}</div>
        <div><div><a href="/u">Reader</a><p>Nice one.</p></div>{links}</div></div>
        <div>All rights reserved. <a href="/">Terms</a></div>""",
    "nameless with long comments": """<div><p>{aside}</p><div>{links}</div><div>{aside}</div>
        <div><h1>{title}</h1>{body}</div><div><h3>Have your say</h3>
        <div><a href="/u">One</a><p>{long}</p></div><div><a href="/v">Two</a><p>{long}</p></div>
        </div><p>{aside}</p></div>""",
    "title above the body": """<div class="a1">{links}</div><div class="a2"><p>{aside}</p>
        <h1>{title}</h1><div class="a3">{body}</div><div class="a4"><div><p>{aside}</p></div></div>
        </div><div class="a5"><p>{aside}</p></div>""",
    "comments within the article": """<article><header><h1>{title}</h1></header>{body}
        <section><article><p>{long}</p></article></section></article>""",
    "table": """<table><tr><td colspan=2>{links}<tr><td>{links}<td><h1>{title}</h1>{body}
        <tr><td>All rights reserved.</table>""",
    "wrapped in a form": """<form id="all"><div class="menu">{links}</div>
        <div><h1>{title}</h1>{body}</div><div class="footer">{aside}</div></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    rng = Random(1)
    links = (
        "<ul>"
        + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
        + "</ul>"
    )
    for _ in range(100):
        title = generate_text(rng, 1)
        paragraphs = [
            generate_text(rng, rng.choice([1, 3, 40])) for _ in range(rng.randint(0, 6))
        ]
        paragraphs.insert(rng.randint(0, len(paragraphs)), generate_text(rng, 5))
        body = "".join(
            f"<p>{paragraph}{rng.choice(['</p>', ''])}" for paragraph in paragraphs
        )
        body = body.replace(" be ", ' <a href="/more">be</a> ').replace(
            " an ", " an <b>", 1
        )
        boilerplate = {
            "aside": generate_text(rng, 1),
            "long": generate_text(rng, 12),
            "links": links,
        }
        page = LAYOUTS[layout].format(title=title, body=body, **boilerplate)
        assert extract_page_text(page) == "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        ("<nav><a href=/>Home</a></nav><footer>Bye</footer>", ""),
        ("<p>a &amp;amp; &#233;&#x1F600; &lt;b&gt;\n\t c&nbsp;", "a &amp; é😀 <b> c"),
        (
            "<p>un<b>bro</b>ken<br>line<br> <br>next<!-- <p>no -->",
            "unbroken line\nnext",
        ),
        ('<p title="a > b">1 < 2<span hidden>no</span><style>p{}</style>', "1 < 2"),
        (
            "<article><p>One<ul><li>a<li>b</ul>Two<table><tr><td>c<td>d",
            "One\na\nb\nTwo\nc\nd",
        ),
        (
            "<div class=x><p>First part.</div><div class=x><p>Second.</div>",
            "First part.\nSecond.",
        ),
        (
            "<div><h1>T</h1><section><p>One<p>Two</section><section><p>3</section>",
            "T\nOne\nTwo\n3",
        ),
        (
            "<nav><a href=/>Home</a><article><p>The menu never ends.",
            "The menu never ends.",
        ),
        ("<p>cut <a href='x", "cut"),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A�"),
    ],
    ids=lambda value: value[:20],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<li><ul>", "<i></u>", "<div class=ad></div>"]
)
def test_parses_deeply_nested_and_long_pages_in_linear_time(opening):
    assert extract_page_text(opening * 30_000 + "<p>The end.") == "The end."


@given(
    st.lists(
        st.sampled_from('< > </ <! <a href=x> p li h1 main svg form & " = - x'.split())
    )
)
def test_returns_trimmed_lines_for_arbitrary_markup(fragments):
    assert all(
        line == line.strip()
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_extracts_text_for_every_row(spark):
    schema = "page_id bigint, url string, html string"
    pages = [(1, "u", "<p>é😀"), (1, "u", "<p>é😀"), (None, None, None)]
    actual = rows(extract_main_text(build(spark, schema, pages)))
    assert actual == [(None, None, "", 0), (1, "u", "é😀", 2), (1, "u", "é😀", 2)]
    assert rows(extract_main_text(build(spark, schema, []))) == []
