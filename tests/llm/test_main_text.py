"""Tests for main text extraction. All HTML pages are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmill.llm.main_text import (
    extract_main_text,
    main_text,
    smooth,
    two_means_threshold,
)
from marketmill.operators.frames import create_literal_df
from tests.llm.corpus import assert_columns_unchanged, prose, with_conflicting_columns
from tests.support import rows


def line(seed: int, num_words: int) -> str:
    return " ".join(prose(seed, num_words).split())


LINES = ["Short start.", line(1, 70), "Of.", line(2, 40), line(3, 90), "End."]
ARTICLE = "\n".join(["The headline", *LINES])
HEADLINE = "<h1>The headline</h1>"
BODY = "".join(f"<p>{text}</p>" for text in LINES)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{seed}">{line(seed, 3)}</a>' for seed in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f'<div class="k7"><div><a href="/u">reader</a> <i>today</i></div><p>{line(seed, 80)}</p></div>'
    for seed in range(9, 15)
)
COOKIE_NOTICE = f"<p>{line(20, 35)} <button>Accept</button></p>"
HTML_FRAGMENTS = "<p> </p> <div> </div> <h1> <main> <header> <article> <td> <a href> <![ <!x &# &#x1 < > text".split()

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>{HEADLINE}</header>{BODY}
        <footer>{COOKIE_NOTICE}</footer><section id="comments">{COMMENTS}</section></article></main><aside>{COOKIE_NOTICE}</aside>""",
    "named divs": f"""<div class="page has-sidebar"><div id="topMenu">{LINKS}</div>
        <div class="cookie-bar">{COOKIE_NOTICE}</div>
        <div class="post">{HEADLINE}<div class="ad">{COOKIE_NOTICE}</div>{BODY}</div><div class="comments">{COMMENTS}</div>""",
    "nameless divs": f"""<div>{COOKIE_NOTICE}</div><div>{LINKS}</div><div><div>{HEADLINE}{BODY}</div>
        <div><h3>Replies</h3>{COMMENTS}</div></div><div>{LINKS}{COOKIE_NOTICE}</div>""",
    "rows of one class": f"""<div class="r">{COOKIE_NOTICE}{LINKS}</div><div class="r">{HEADLINE}{BODY}</div>
        <div class="r">{COMMENTS}</div><div class="r">{LINKS}<p>All rights</p></div>""",
    "headline apart": f"<div>{LINKS}</div><div><div>{HEADLINE}</div><div>{BODY}</div>{COMMENTS}</div>",
    "comments beside paragraphs": f"<div>{LINKS}</div><div>{HEADLINE}{BODY}<div>{COMMENTS}</div></div>",
    "all in main": f"<main><div>{HEADLINE}{BODY}</div><div>{COMMENTS}</div><div><h3>More</h3>{LINKS}</div></main>",
    "table": f"""<table><tr><td colspan=2>{LINKS}<tr><td>{LINKS}<td>{HEADLINE}{"<br><br>".join(LINES)}
        <tr><td>{COOKIE_NOTICE}</table>""",
    "sections": f"""{LINKS}<div>{HEADLINE}<section><p>{"<p>".join(LINES[:3])}</section><div>{LINKS}</div>
        <section><p>{"<p>".join(LINES[3:])}</section></div>""",
    "div paragraphs": f"{LINKS}<div>{HEADLINE}<div>{'</div><div>'.join(LINES)}</div>{LINKS}</div><div>{COOKIE_NOTICE}</div>",
    "inside a form": f"<form><nav>{LINKS}</nav><div>{HEADLINE}{BODY}</div></form><form>{COOKIE_NOTICE}</form>",
    "nameless advert": f"<div>{HEADLINE}<div class=z9>Buy {line(21, 6)}</div>{BODY}</div>",
    "no container": f"<div>{line(22, 9)}</div>{LINKS}{HEADLINE}{BODY}<div>All rights reserved</div>",
    "two halves": f"""<div>{LINKS}</div><div>{HEADLINE}<p>{"<p>".join(LINES[:4])}</div><div>{COOKIE_NOTICE}</div>
        <div><p>{"<p>".join(LINES[4:])}</div>""",
    "random classes": f"<div>{HEADLINE}{''.join(f'<div class=c{n}>{text}</div>' for n, text in enumerate(LINES))}",
    "unclosed button": f"<nav><button>Open</nav><div>{HEADLINE}{BODY}</div>",
    "teasers": f"<article>{COOKIE_NOTICE}</article><article>{HEADLINE}{BODY}</article><article>{COOKIE_NOTICE}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>Title</title><style>p{}</style><script>let a = "</p>";</script></head>'
    assert main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}") == ARTICLE


def test_handles_html_entities_whitespace_and_inline_markup():
    html = """<article><p> a &amp;amp;\n\t<b>b</b>c &#233;&#x1F600; &lt;p&gt; <a href=x>link</a><!-- no -->
        <p><b>open<br><ul><li>one<li>two</ul><span hidden>no</span><div style="display: none">no</div>
        <svg><text>no</text></svg>cut <i"""
    assert (
        main_text(html).removesuffix(" <i")
        == "a &amp; bc é😀 <p> link\nopen\none\ntwo\ncut"
    )


def test_extracts_single_word_article():
    assert (
        main_text(
            f"<nav>{LINKS}</nav><article><p>Word.</article><footer>{COOKIE_NOTICE}</footer>"
        )
        == "Word."
    )


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    smoothed = smooth(np.array([0, 0, 0, 0, 6, 1, 6, 0, 0, 0, 0, 1, 0, 0.0]))
    assert np.flatnonzero(smoothed >= two_means_threshold(smoothed)).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        text == text.strip() != ""
        for text in main_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_pages_and_conflicting_columns(spark):
    paragraphs = [line(5, 30)] * 20_000
    nested_html = "<div>" * 20_000 + "deep"
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav><footer>only</footer>",
        "plain",
        "plain",
        "<p>".join(paragraphs),
        nested_html,
    ]
    pages.append(f"&#{'9' * 5000};")
    pages_df = with_conflicting_columns(
        create_literal_df(spark, enumerate(pages), "page_id long, html string"), "Text"
    )
    extracted_df = extract_main_text(pages_df)
    expected = ["", "", "", "plain", "plain", "\n".join(paragraphs), "deep", "�"]
    assert rows(extracted_df.select("page_id", "text")) == list(enumerate(expected))
    assert_columns_unchanged(extracted_df)
    assert extract_main_text(pages_df.limit(0)).count() == 0
