"""Test main-text extraction on synthetic sites."""

import pytest

from lendlake.llm.page_outline import Outline
from lendlake.llm.style_tree import (
    PruningConfig,
    extract_main_text,
    build_site_style_trees,
)
from tests.builders import make_df
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import collect_sorted_rows

NON_SEMANTIC_LAYOUT = """<div class=x><div class=y>Example Gazette, issue {number}</div><div class=z>{fixed}</div></div>
<div class=w><div class=v><h1>{title}</h1>{body}<div class=u>Send this to a friend today</div></div>
<div class=t><p>{varying}</div></div><div class=s>{fixed} Visitors so far: {number}</div>"""
TABLE_LAYOUT = "<table><tr><td>{fixed}<td><h1>{title}</h1>{body}<tr><td><a href=/>{varying}</a></table>"
THREAD_LAYOUT = "<div><div class=a><h1>{title}</h1>{body}</div><div class=b><div class=c>{reply}</div></div></div>"
SEMANTIC_LAYOUT = """<head><title>{title}</title></head><header><h1>Gazette</h1></header><nav>{varying}</nav>
<div id=cookieNotice>{fixed}</div><main><article><header><h1><a href=#>{title}</a></h1></header>{body}
<div class="ad-slot">{varying}</div><form>Your name <input></form><footer>{varying}</footer></article>
<section id=comments><article>{long}</article></section></main><aside><article>{varying}</article></aside>"""
FORM_WRAPPED_LAYOUT = """<form><div class="page sidebar-left"><div class=title><h1>{title}</h1></div><div class=text>{body}</div>
<ul><li><a href=1>{varying}</a></ul><div class=comment-list>{varying}</div></div></form>"""


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def generate_site(layout, host, page_ids):
    """Yield (page, expected article) pairs. All articles end with the same line, which extraction must preserve."""
    for page_id in page_ids:
        blocks = [
            generate_text(page_id, 5),
            generate_text(page_id + 1000, 60),
            generate_text(page_id + 2000, 50),
            "Thanks for reading.",
        ]
        body = "".join(f"<p>{block}</p>" for block in blocks[1:])
        boilerplate = {
            "fixed": generate_text(0, 300),
            "varying": generate_text(page_id + 3000, 12),
            "long": generate_text(page_id + 4000, 400),
        }
        html = layout.format(
            number=page_id,
            title=blocks[0],
            body=body,
            reply=generate_text(page_id + 5000, 250),
            **boilerplate,
        )
        yield (page_id, f"https://{host}/{page_id}", html), (
            page_id,
            "\n\n".join(blocks),
        )


def test_extracts_article_using_only_cross_page_repetition(spark):
    sites = [
        (NON_SEMANTIC_LAYOUT, range(1, 9)),
        (TABLE_LAYOUT, range(9, 12)),
        (THREAD_LAYOUT, range(12, 15)),
    ]
    rows, articles = zip(
        *(
            page
            for site_id, (layout, page_ids) in enumerate(sites)
            for page in generate_site(layout, site_id, page_ids)
        )
    )
    assert collect_sorted_rows(
        extract_main_text(
            make_pages_df(spark, rows), PruningConfig(trust_markup=False)
        ),
        "page_id",
        "text",
    ) == list(articles)


def test_markup_hints_identify_article_even_without_repetition(spark):
    sites = [
        (SEMANTIC_LAYOUT, [1]),
        (FORM_WRAPPED_LAYOUT, [2]),
        (SEMANTIC_LAYOUT, range(3, 8)),
        (FORM_WRAPPED_LAYOUT, range(8, 12)),
        (NON_SEMANTIC_LAYOUT, range(12, 16)),
    ]
    rows, articles = zip(
        *(
            page
            for site_id, (layout, page_ids) in enumerate(sites)
            for page in generate_site(layout, site_id, page_ids)
        )
    )
    assert collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    ) == list(articles)


def test_node_importance_is_computed_from_entropy(spark):
    bodies = ["<p>aa</p>", "<p>aa</p>", "<h2>bb</h2>", "<h2>cc</h2>"]
    tree = build_site_style_trees(
        make_pages_df(
            spark,
            [
                (page_id, "http://a.example/", body)
                for page_id, body in enumerate(bodies)
            ],
        )
    )
    assert collect_sorted_rows(tree.drop("node")) == [(4, 0.5, 0.75, 0.725, 2.0)]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x1F600;\n c<br>d<p><b>e<i>f</b>g</i>",
            ["a &lt; b 😀 c d", "efg"],
        ),
        (
            '<SCRIPT>x = "</p><p>no"</Script >a<!-- <p>no --><style>p{}</style>b<script>no',
            ["ab"],
        ),
        ('<a title="1 > 0" href=x>1 < 2</a></span></div><hr>3', ["1 < 2", "3"]),
        (
            "<ul><li hidden>no<li>a<span style='display: none'>no</span><li>b</ul><select><option>no</select>c",
            ["a", "b", "c"],
        ),
        (f"&#{'9' * 5000};", ["\ufffd"]),
        ("a<br>b<br> <br/>c", ["a b", "c"]),
        ("<p class=x>a<div>b</div>c<svg/>d<p", ["a", "b", "cd"]),
    ],
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert [block.text for block in Outline(html).blocks] == blocks


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 700_000)
    duplicate_html = f"<nav>menu</nav><div><p>{generate_text(2)}</div>"
    rows = [
        (1, "http://a.example/1", None),
        (2, "http://a.example/2", ""),
        (None, None, "<p>no address"),
    ]
    rows += [
        (3, "b.example", "<div>" * 5000 + long_text),
        *[(page_id, "c.example", duplicate_html) for page_id in (4, 4, 5)],
        (6, "d.example", "<nav>x</nav>"),
    ]
    assert collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    ) == [
        *[(None, "no address"), (1, ""), (2, ""), (3, long_text)],
        *[(4, generate_text(2)), (4, generate_text(2)), (5, generate_text(2)), (6, "")],
    ]
    assert extract_main_text(make_pages_df(spark, [])).count() == 0
