"""Test main-text extraction on held-out pages, and CRF inference against brute-force enumeration."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatewind.llm import dom, extraction
from gatewind.llm.page_layouts import generate_labelled_layouts
from gatewind.llm.tree_crf import Forest, TreeCrf
from tests.llm.corpora import generate_text, read_shared_rows, with_clashing_columns
from tests.support import assert_same_rows, create_df, values

# All pages in this module are synthetic.
FIRST, SECOND, THIRD, OTHER = (
    generate_text(seed, num_words) for seed, num_words in enumerate((45, 30, 60, 35))
)
BODY = f"<p>{FIRST}</p><h2>Part</h2><p>{SECOND}</p><ul><li>One<li>Two</ul><p>Yes.</p><p>{THIRD}</p>"
MAIN_TEXT = "\n".join(["Title", FIRST, "Part", SECOND, "One", "Two", "Yes.", THIRD])
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/b'>Contact</a></ul>"

LAYOUTS = [
    f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header><h1>Title</h1></header>{BODY}
        <footer>Filed under news</footer></article><section id="comments"><h3>Comments</h3>
        {f"<article><p>{OTHER}</p></article>" * 9}</section></main><aside><p>{OTHER}</p></aside><footer>(c)</footer>""",
    f"""<div id="cookieBanner"><p>{OTHER}</p><button>OK</button></div><div class="top-menu">{LINKS}</div>
        <div class="wrap has-sidebar"><div class="post"><h1>Title</h1><div class="ad-slot">{OTHER}</div>{BODY}
        <div class="share"><a href="#">Share</a> this</div></div><div class="sidebar"><p>{OTHER}</p></div></div>""",
    f"""<div class="x1">{LINKS}</div><div class="x2"><div class="x3"><h1>Title</h1>{BODY}</div>
        <div class="x4"><h3>More</h3>{LINKS}</div></div><div class="x5"><p>Small print of the site.</p></div>""",
    f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<tr><td colspan=2>Small print</table>",
    f"<form id='page'><nav>{LINKS}</nav><div id='content'><h1>Title</h1>{BODY}</div><footer>{OTHER}</footer></form>",
    f"<nav>{LINKS}</nav><h1>Title</h1>{BODY}<form><p>{OTHER}</p><input></form><p hidden>{OTHER}</p>",
    f"<h1>Title</h1>{BODY}",
    f"""<div class="site-header"><div class="logo">Site</div><p>All the news</p></div><div id="container">
        <h1 class="headline">Title</h1><div class="article-body">{BODY}</div>
        <div class="newsletter"><p>{OTHER}</p></div>
        <ol class="comment-list">{f"<li><p>{OTHER}</p>" * 300}</ol></div><div id="footer"><p>{OTHER}</p></div>""",
    f"""<main><div class="breadcrumbs">{LINKS}</div><article><h1>Title</h1><section><p>{FIRST}</p></section>
        <aside>{OTHER}</aside><section>{BODY.partition("</p>")[2]}</section></article></main>""",
    f"<div>{LINKS}</div><div>"
    + "".join(f"<div>{line}</div>" for line in MAIN_TEXT.splitlines()),
    f"<div><p>{OTHER}</p></div><article><h1>Title</h1>{BODY}</article><div><h3>Readers say</h3><p>{OTHER}<p>{OTHER}",
    f"<div class='with-sidebar'><div class=content><h2>Title</h2>{BODY}</div><div class=sidebar>{OTHER}</div></div>",
]


def pages(spark, rows):
    return with_clashing_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def extract_texts(spark, html_pages, model=None):
    pages_df = pages(
        spark, [(page_id, None, page) for page_id, page in enumerate(html_pages)]
    )
    return [
        text
        for _, text in values(
            extraction.extract_main_text(pages_df, model), "page_id", "text"
        )
    ]


def article_of(page):
    blocks = re.split(
        r"</?(?:p|h1|br)>",
        re.search(r"<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_extracts_exact_article_text_from_shared_pages(spark):
    html_pages = [page for (page,) in read_shared_rows("pages", "html", scale="sf0.1")]
    assert extract_texts(spark, html_pages) == list(map(article_of, html_pages))


def test_extracts_same_article_across_layouts(spark):
    assert extract_texts(spark, LAYOUTS) == [MAIN_TEXT] * len(LAYOUTS)


def test_precision_and_recall_on_held_out_pages(spark):
    html_pages, main_texts = zip(*generate_labelled_layouts(150, seed=1))
    actual, expected = (
        {
            (page_id, line)
            for page_id, text in enumerate(texts)
            for line in text.splitlines()
        }
        for texts in (extract_texts(spark, html_pages), main_texts)
    )
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected))


def test_model_learns_main_content_from_labelled_pages(spark):
    def make_labelled_page(seed):
        return (
            f"<article><p>{generate_text(seed, 40)}</p></article><aside><p>{generate_text(-seed, 9)}</p></aside>",
            generate_text(-seed, 9),
        )

    labelled_df = create_df(
        spark,
        "html string, main_text string",
        [*map(make_labelled_page, range(1, 20)), (None, "x"), ("<p>x", None)],
    )
    assert extract_texts(
        spark, [make_labelled_page(99)[0]], extraction.train(labelled_df)
    ) == [make_labelled_page(99)[1]]
    with pytest.raises(ValueError, match="no labelled page"):
        extraction.train(labelled_df.limit(0))


def test_returns_result_for_every_edge_case_row(spark):
    long_text = generate_text(1, 250_000)
    cases = {
        None: "",
        "": "",
        "<html><head><title>Only a title": "",
        "<article><p> caf&eacute; &amp;amp;\n&#x1F600;&nbsp;end": "café &amp; \U0001f600 end",
        "<article><p>a<b>b</b> 1 < 2<br>next<a href='": "ab 1 < 2\nnext",
        f"<article><p>{long_text}": long_text,
        f"<nav>{LINKS}</nav><article>{'<p>Short line' * 5_000}": "\n".join(
            ["Short line"] * 5_000
        ),
        f"{'<div>' * 3_000}<article><p>{FIRST}": FIRST,
    }
    rows = [(None, None, None), *((1, "u", page) for page in cases), (1, "u", "")]
    result_df = extraction.extract_main_text(pages(spark, rows)).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_same_rows(
        result_df,
        [(page_id, url, cases[page], len(cases[page])) for page_id, url, page in rows],
    )
    assert extraction.extract_main_text(pages(spark, [])).collect() == []


def test_parse_excludes_scripts_comments_and_attributes_from_text():
    page = """<script>a="</p>"</SCRIPT>A<!-- <p>b --><p title="c>d" x='>'>B"""
    page += "<style>e{}</style><svg><text>f</text></svg>C<svg/>D"
    assert [node.text for node in dom.parse(page) if node.text] == ["A", "BCD"]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\"& x",
                "<p>",
                "</p>",
                "<li>",
                "</div>",
                "<div",
                "<a>",
                "<!--",
                "<select>",
                "&#" + "9" * 5000,
            ]
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    nodes = dom.parse("".join(fragments))
    assert all(
        node.parent < index and node.depth == nodes[node.parent].depth + 1
        for index, node in enumerate(nodes)
        if index
    )


def test_message_passing_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    forest = Forest(parent, np.array([0, 1, 2, 2, 1, 0, 1]))
    features = rng.integers(0, 4, (7, 2))
    model = TreeCrf(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    node_beliefs = np.zeros((7, 3))
    edge_beliefs = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edges = (states[parent[forest.children]], states[forest.children])
        weight = np.exp(
            model.weights[features, states[:, None]].sum()
            + model.transitions[edges].sum()
        )
        node_beliefs[np.arange(7), states] += weight
        np.add.at(edge_beliefs, edges, weight)
    for actual, expected in zip(
        model.marginals(forest, features), (node_beliefs, edge_beliefs)
    ):
        assert actual == pytest.approx(expected / node_beliefs[0].sum())
