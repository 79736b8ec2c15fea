"""Tests for main text extraction from synthetic HTML pages."""

import html
import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bedwave.llm.extraction import extract_main_text, extract_page_text
from tests.llm.support import make_prose, table
from tests.support import assert_rows

RNG = random.Random(9)
BLOCKS = [
    "A title",
    make_prose(RNG, 8),
    "Short.",
    "1 < 2 & 3",
    make_prose(RNG, 6),
    "The end.",
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{html.escape(text)}</p>\n" for text in BLOCKS[1:]
)
NESTED_BODY = "".join(
    f"<div><div><p>{html.escape(text)}</p></div></div>" for text in BLOCKS[1:]
)
LINKS = "<ul>" + "<li><a href='/next'>Another long story</a>" * 30 + "</ul>"
BOILERPLATE_TEXT = make_prose(RNG, 30)

LAYOUTS = {
    "semantic": (
        f"<head><title>T</title><style>p{{}}</style><script>x='</p><p>{BOILERPLATE_TEXT}'</script></head>"
        f"<header>{BOILERPLATE_TEXT}</header><nav>{LINKS}</nav><!-- <p>{BOILERPLATE_TEXT} --><article>{BODY}</article>"
        f"<aside>{BOILERPLATE_TEXT}</aside><form>{BOILERPLATE_TEXT}</form><div>{BOILERPLATE_TEXT}</div><footer>{BOILERPLATE_TEXT}"
    ),
    "anonymous": (
        f"<div><div>Our site</div>{LINKS}</div><div>We use cookies. Do you agree?</div>"
        f"<div><div>{BODY}</div></div><div><div>ann: Nice one!</div><div>bo: I disagree.</div>"
        "</div><div>© Someone</div>"
    ),
    "siblings": f"<div>Buy our shoes today</div><div>{BODY}</div><div>All rights reserved</div>",
    "named": (
        f"<body class='comments-open'><div class='page has-sidebar'><div id=sideBar class=widget>"
        f"{BOILERPLATE_TEXT}</div><DIV class='post-body'>{BODY}</DIV><div id='userComments'><p>{BOILERPLATE_TEXT}</div>"
    ),
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint</table>",
    "furniture inside": (
        f"<main><article>{BODY.replace('</p>', '</p><div class=ad><p>Buy!</div>')}"
        f"<section class='comments'><article>{BOILERPLATE_TEXT}</article></section></article>"
        "<article><p>A teaser.</p></article></main>"
    ),
    "adverts between": f"<div>{BODY.replace('</p>', '</p><div class=ad><div>Buy!</div></div>')}",
    "links between": f"<div>{BODY.replace('</p>', f'</p><div><div>{LINKS}</div></div>')}</div>",
    "long unnamed comments": (
        f"<div class=a1>{BODY}</div><div class=b2>{f'<div class=c3>{BOILERPLATE_TEXT}</div>' * 4}</div>"
    ),
    "two columns": "<div><div class=part>{}</div></div>".format(
        BODY.replace("<p>Short.", "</div></div><div><div class=part><p>Short.")
    ),
    "wrapped paragraphs": (
        f"<div>Our site</div><div><h1>{BLOCKS[0]}</h1>{NESTED_BODY}</div><div><div>Imprint</div></div>"
    ),
    "wrapped title": f"<div><div class=a><div class=b><h1>{BLOCKS[0]}</h1></div></div>{NESTED_BODY}",
    "teaser beside": f"<div>{BODY}</div><article><h2>Next</h2><p>A teaser.</p></article>",
    "teaser in main": f"<main><article><h1>Next</h1><p>A teaser.</article><div>{BODY}</div></main>",
    "one form": f"<form id='page'><nav>{LINKS}</nav><article>{BODY}</article></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("plain  text", "plain text"),
        ("<p>in<b>line</b> <i title='a>b'>tags</i>\n\t stay</p>", "inline tags stay"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;&copy", "<p> &amp; éé ©"),
        ("<p>a<br>b<br> <br>c<p><b>d<br><p>e", "a b\n\nc\n\nd\n\ne"),
        ("<p>a < b</span></div><p hidden>no<p>c", "a < b\n\nc"),
        ("<p>See <a href=x>this</a> for the details.", "See this for the details."),
        (
            "<article><header><h1><a href=x>Title</a></h1></header><p>Text",
            "Title\n\nText",
        ),
        (f"<p>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        ("<p>kept<script>never closed", "kept"),
        (f"<nav>menu</nav>{LINKS}", ""),
    ],
    ids=range(10),
)
def test_handles_markup_edge_cases(page, expected):
    assert extract_page_text(page) == expected


def test_prefers_untitled_article_over_teaser():
    assert (
        extract_page_text(
            f"<div><p>{BOILERPLATE_TEXT}</div><article><p>A teaser.</article>"
        )
        == BOILERPLATE_TEXT
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! -- = ' p a div article nav br x &# ;".split() + [" "]
        )
    )
)
def test_whitespace_is_normalised_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize(
    "unit", ["<div>", "<a b='", "<!--", "<b>x</i>", "<script>", "<p>word"]
)
def test_pathological_pages_parse_in_linear_time(unit):
    start = time.process_time()
    extract_page_text(unit * 50_000)
    assert time.process_time() - start < 5


def test_handles_edge_case_rows(spark):
    long_text = make_prose(RNG, 6000)
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>é🙂"),
        (3, "<p>é🙂"),
        (None, f"<p>{long_text}<p>End."),
    ]
    pages = table(spark, rows, "page_id bigint, html string").selectExpr(
        "*", "1 AS text", "2 AS x"
    )
    expected = [(1, "", 0), (2, "", 0), *[(3, "é🙂", 2)] * 2]
    expected.append((None, f"{long_text}\n\nEnd.", len(long_text) + 6))
    assert_rows(extract_main_text(pages), expected, "page_id", "text", "n_chars")
    assert extract_main_text(pages.limit(0)).count() == 0
