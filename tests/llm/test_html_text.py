"""HTML text extraction tests. The pages are synthetic, and some are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnworks.llm.html_text import extract_main_blocks, extract_main_text
from tests.llm.texts import evaluate_column, make_prose

FIRST, SECOND, THIRD, OTHER = (
    make_prose(40, seed).replace(". ", ", ") for seed in range(4)
)
LINKS_HTML = "".join(f'<li><a href="/{n}">{make_prose(6, n)}</a>' for n in range(12))
ARTICLE_HTML = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_BLOCKS = [FIRST, "Short.", SECOND]

PAGES = {
    "semantic tags": (
        f"<header>{OTHER}</header><nav><ul>{LINKS_HTML}</ul></nav><main><article><h1>Title</h1>{ARTICLE_HTML}"
        f"</article><aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>",
        ["Title", *ARTICLE_BLOCKS],
    ),
    "names only": (
        f'<body class="has-sidebar"><div id="cookieNotice"><p>{OTHER}</p></div>'
        f'<div class="page with-sidebar"><div class="post">{ARTICLE_HTML}</div>'
        f'<div class="left_sidebar"><p>{OTHER}</p></div></div>',
        ARTICLE_BLOCKS,
    ),
    "frames with the names of furniture": (
        f'<header><h1>Site</h1><p>{OTHER}</p></header><form><div class="content-sidebar-wrap">'
        f'<div><h1>Title</h1>{ARTICLE_HTML}</div><div class="sidebar"><p>{OTHER}</p></div></div></form>',
        ["Title", *ARTICLE_BLOCKS],
    ),
    "the article's own header": (
        f'<article><header><h1>Title</h1><p class="byline">By us</p></header>{ARTICLE_HTML}</article>',
        ["Title", *ARTICLE_BLOCKS],
    ),
    "no hints": (
        f"<div><ul>{LINKS_HTML}</ul></div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>© Someone</div>",
        ARTICLE_BLOCKS,
    ),
    "longer comments": (
        f'<article>{ARTICLE_HTML}</article><section id="comments">'
        + f"<article><p>{OTHER}</p></article>" * 9,
        ARTICLE_BLOCKS,
    ),
    "furniture inside": (
        f'<article><p>{FIRST}</p><div class="ad">{OTHER}</div><form><label>Mail</label></form>'
        f'<p>Short.<script>let p = "</p>";</script></p><ul>{LINKS_HTML}</ul><p hidden>{OTHER}</p>'
        f'<p>{SECOND}<span style="display: none">{OTHER}</span><!-- {OTHER} --></p></article>',
        ARTICLE_BLOCKS,
    ),
    "siblings": (
        f"<div><h1>Title</h1><div>{ARTICLE_HTML}</div><div><ul>{LINKS_HTML}</ul></div><p>Between.</p>"
        f"<div><p>{THIRD}</p></div></div>",
        ["Title", *ARTICLE_BLOCKS, "Between.", THIRD],
    ),
    "sections": (
        f"<article><section>{ARTICLE_HTML}</section><section><h2>End</h2><p>Bye.</p></section></article>",
        [*ARTICLE_BLOCKS, "End", "Bye."],
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{FIRST}<br><br>{SECOND}<tr><td>© Someone</table>",
        [f"{FIRST} {SECOND}"],
    ),
    "unclosed tags": (
        f"<title>{OTHER}</title><article><p><b>{FIRST}<br><p>Short.</b></i></div><p>{SECOND}",
        ARTICLE_BLOCKS,
    ),
    "lists, quotes and links": (
        f"<article>{ARTICLE_HTML}<ul><li>One<li>Two</ul><blockquote>Said</blockquote>Loose"
        '<p>See <a href="/x">this long linked title</a>.</p></article>',
        [*ARTICLE_BLOCKS, "One", "Two", "Said", "Loose", "See this long linked title."],
    ),
    "references and white space": (
        "<p> a&amp;b\n\t&lt;c&gt; &#233;&#x1F600;&nbsp;un<i>broken</i> &amp;amp; </p>",
        ["a&b <c> é😀 unbroken &amp;"],
    ),
    "tiny article": (
        f'<div class="ad">{OTHER}</div><article><p>A.</p></article>',
        ["A."],
    ),
    "plain text": ("Just text", ["Just text"]),
    "only furniture": (
        f"<nav>{OTHER}</nav><ul>{LINKS_HTML}</ul><article></article>",
        [],
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_content_and_removes_boilerplate(name):
    html, expected = PAGES[name]
    assert extract_main_blocks(html) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <div> </div> <li> <td> <b> </b> <svg> </svg> <h1> <article> <main>"
            ' <script> <! <![ <!-- <? < > & &# &#x110000; " x , <br/> <p/> <form>'.split()
        ),
        max_size=25,
    )
)
def test_malformed_html_yields_non_empty_normalised_blocks(parts):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_main_blocks("".join(parts))
    )


def test_handles_empty_deeply_nested_and_long_pages(spark):
    pages = [
        None,
        "",
        "<div>" * 20_000 + "Deep.",
        f"<article>{ARTICLE_HTML * 3000}",
        ARTICLE_HTML,
        ARTICLE_HTML,
    ]
    article_text = " ".join(ARTICLE_BLOCKS)
    expected = [
        "",
        "",
        "Deep.",
        " ".join([article_text] * 3000),
        article_text,
        article_text,
    ]
    assert evaluate_column(spark, pages, extract_main_text("text", " ")) == expected
    assert evaluate_column(spark, [], extract_main_text("text")) == []
