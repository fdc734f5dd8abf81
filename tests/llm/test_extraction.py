import re
from html import unescape
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm.extraction import BlockModel, extract_main_text
from cohortkit.llm.html_blocks import parse_text_blocks
from cohortkit.llm.min_cut import solve_min_cut
from cohortkit.llm.queries import main_texts
from tests.llm.corpora import (
    PAGE_SCHEMA,
    collect_by_id,
    make_text,
    with_conflicting_columns,
)

# All pages defined here are synthetic test data.
FIRST, SECOND, THIRD, OTHER = (make_text(seed, 30) + "." for seed in range(4))
LINKS_HTML = "".join(f'<li><a href="/{n}">{make_text(n, 2)}</a>' for n in range(6))
BODY_HTML = (
    f"<h1>A title</h1><p>{FIRST} <a href=/x>See this</a>.</p><p>No.</p><h2>Part two</h2>"
    f"<ul><li>one<li>two</ul><p>{SECOND}<blockquote><p>A quote</blockquote><p>{THIRD}</p><p>End</p>"
)
ARTICLE_LINES = [
    "A title",
    f"{FIRST} See this.",
    "No.",
    "Part two",
    "one",
    "two",
    SECOND,
    "A quote",
]
ARTICLE_LINES += [THIRD, "End"]
LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>{OTHER}</p></header><nav><ul>{LINKS_HTML}</ul></nav>
        <main><article>{BODY_HTML}<footer>{OTHER}</footer></article><section id=comments>
        <article><p>{OTHER * 9}</p></article></section></main><aside><p>{OTHER}</aside>""",
    "class names": f"""<div class=cookieNotice><p>{OTHER}</p><button>OK</button></div>
        <div class="page has-sidebar"><div class=post-content>{BODY_HTML}<div class=ad>{OTHER}</div></div>
        <div class=sidebar><p>{OTHER}</div></div><div class=comment-content>{OTHER}</div>""",
    "no hints": f"""<div><ul>{LINKS_HTML}</ul></div><div><div>{BODY_HTML}</div>
        <div><h3>More</h3><ul>{LINKS_HTML}</ul></div></div><div>&copy; 2020 Example. Contact us.</div>""",
    "a table": f"""<table><tr><td><ul>{LINKS_HTML}</ul><td>{BODY_HTML}<tr><td colspan=2>
        <a href=/a>About</a> | <a href=/b>Terms</a></table>""",
    "a form round all": f"<form><ul>{LINKS_HTML}</ul><div>{BODY_HTML}</div><label>Name</label></form>",
    "a form within": f"<article>{BODY_HTML}<form><p>{OTHER}</p><textarea><p>x</textarea></form></article>",
    "a misleading wrapper": f"<div class=sidebar-layout><div>{BODY_HTML}</div><aside>{OTHER}</aside></div>",
    "unmarked comments": f"<div>{BODY_HTML}<h3>2 Comments</h3><p>{OTHER}</p><div><p>{OTHER}</div></div>",
    "an unmarked notice": f"<div><p>We use cookies. {OTHER}</p></div><div>{BODY_HTML}</div>",
    "meaningless names": f"""<div class=a1>{OTHER}</div><div id=content><div class=b2>{BODY_HTML}</div>
        <div class=c3>{f"<div class=d4><b>Sam</b><p>{OTHER}</div>" * 9}</div></div><div>{OTHER}</div>""",
    "other articles": f"<main><article>{BODY_HTML}</article>{f'<article><p>{OTHER}</article>' * 3}</main>",
    "a title apart": "<div><h1>A title</h1></div><div class=entry>"
    + BODY_HTML.split("</h1>")[1]
    + "</div>",
    "an inner header": "<article><header>"
    + BODY_HTML.replace("</h1>", "</h1><p>By Sam</header>"),
    "sections": "<div><section>"
    + BODY_HTML.replace("<h2>", "</section><section><h2>")
    + f"</div>{OTHER}",
    "hidden text": f"<div>{BODY_HTML}<p hidden>{OTHER}</p><p style='display: none'>{OTHER}</p></div>",
}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_returns_optimal_labelling_with_fewest_positives(gains, edges):
    def objective(labels):
        cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(
            gain for gain, label in zip(gains, labels) if label
        ) - cut_weight, -sum(labels)

    assert tuple(solve_min_cut(gains, edges)) == max(
        product([False, True], repeat=7), key=objective
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        BlockModel().main_text(f"<html><body>{LAYOUTS[layout]}").split("\n")
        == ARTICLE_LINES
    )


def test_neighbour_smoothing_overrides_classifier_on_ambiguous_blocks():
    html = f"""<div><p>{FIRST}<p>See <a href=/x>it</a><p>{SECOND}
        <ul>{LINKS_HTML}<li>{make_text("slogan", 10)}.{LINKS_HTML}</ul></div>"""
    unsmoothed_text = BlockModel(adjacent=0, sibling=0).main_text(html)
    assert unsmoothed_text.split("\n") == [FIRST, SECOND, make_text("slogan", 10) + "."]
    assert BlockModel().main_text(html).split("\n") == [FIRST, "See it", SECOND]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<P title='a>b'>x &lt;y&gt; &#233;&eacute;&nbsp;\n z</p>", ["x <y> éé z"]),
        ("<p>un<b>bro</i>ken<br><p>next</b> 1 < 2", ["unbroken", "next 1 < 2"]),
        ('a<script>w("</p><p>")</SCRIPT >b<!-- <p>c --><style>p{}</style>', ["ab"]),
        ("<p>a<svg/>b<svg><text>c</text></svg></div></p>d<!-- open", ["ab", "d"]),
        pytest.param(
            f"&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A\ufffd"], id="long references"
        ),
        ("<title>t</title><p>kept<script>never closed", ["kept"]),
    ],
)
def test_parses_malformed_html(html, expected):
    assert [block.text for block in parse_text_blocks(html)] == expected


def test_query_returns_article_text_for_each_page(spark, data_dir, pages):
    actual = collect_by_id(main_texts(spark, data_dir))
    assert len(actual) == len(pages)
    for page_id, page in pages.iterrows():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page.html)[0]
        )
        expected_text = "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )
        assert actual[page_id][1:] == (page.url, expected_text, len(expected_text))


def test_handles_edge_case_rows(table):
    long_html = "<article>" + "".join(f"<p>Paragraph {n}." for n in range(30_000))
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS_HTML}</nav>"),
        (4, "u", long_html),
    ]
    rows += [
        (5, "u", "<div>" * 20_000 + FIRST + "<a " * 50_000),
        *[(None, "u", "<p>😀.")] * 2,
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(table(PAGE_SCHEMA, rows), "text n_chars")
    )
    actual = collect_by_id(extracted_df)
    assert extracted_df.count() == len(rows)
    assert [actual[n][2:] for n in (1, 2, 3, None)] == [("", 0)] * 3 + [("😀.", 2)]
    assert (actual[4].text.count("\n"), actual[5].text) == (29_999, FIRST)


def test_handles_empty_input(table):
    assert extract_main_text(table(PAGE_SCHEMA, [])).collect() == []
