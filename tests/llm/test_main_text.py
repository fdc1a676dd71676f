"""Tests for main-text extraction on pages outside the training set. The pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from contactlake.llm import queries
from contactlake.llm.boosting import fit_trees
from contactlake.llm.dom import parse_pages
from contactlake.llm.main_text import (
    select_main_nodes,
    extract_main_text,
    train_extractor,
)
from contactlake.sources.tables import create_inline_table
from tests.llm.support import assert_clashing_columns_intact, with_clashing_columns
from tests.support import rows

ARTICLE_TEXT = "The river rose overnight and the ferry stayed at its mooring until the harbour master had walked the quay."
COMMENT_TEXT = "I have taken that ferry for twenty years and can tell you that this was nothing like the flood of my youth."
NAV_LINKS = "".join(
    f"<li><a href='/{name}'>{name}</a>"
    for name in ("Home", "Weather", "Sport", "Contact")
)
SEMANTIC_HTML = f"""<header><h1><a href=/>Daily Tide</a></h1><nav><ul>{NAV_LINKS}</ul></nav></header>
    <div class="cookieBanner"><p>We use cookies to make this site work, and to count our visitors.</p></div>
    <main><article><header><h1>Ferry halted</h1></header><p>{ARTICLE_TEXT}<aside><p>{COMMENT_TEXT}</p></aside><h2>Later</h2>
    <div class="ad-slot">Boats at half the price</div><p>{ARTICLE_TEXT}</p><ul><li>One<li>Two</ul>
    <form><p>Get our letter every morning</p><input></form><footer>Filed under weather</footer></article>
    <section id="comments"><article><p>{COMMENT_TEXT}</p></article><article><p>{COMMENT_TEXT}</p></article></section></main>
    <footer><p>Published by the Daily Tide company, all rights reserved.</p></footer>"""
CLASS_BASED_HTML = f"""<div id="wrapper" class="with-sidebar"><div id="top-menu"><ul>{NAV_LINKS}</ul></div>
    <div class="post-body"><h1>Ferry halted</h1><p>{ARTICLE_TEXT}</p><h2>Later</h2><p>{ARTICLE_TEXT}</p><ul><li>One<li>Two</ul></div>
    <div class="comment-list"><div><p>{COMMENT_TEXT}</p></div></div><div id="sidebar"><p>{COMMENT_TEXT}</p></div></div>"""
PLAIN_HTML = f"""<div><ul>{NAV_LINKS}</ul></div>
    <div><h1>Ferry halted</h1><p>{ARTICLE_TEXT}</p><h2>Later</h2><p>{ARTICLE_TEXT}</p><ul><li>One<li>Two</ul></div>
    <div>Daily Tide 2025 <a href=/terms>Terms</a></div>"""

ARTICLE_HTML = (
    f"<h1>Ferry halted</h1><p>{ARTICLE_TEXT}</p><h2>Later</h2><p>{ARTICLE_TEXT}</p>"
)
TEMPLATES = {
    "page in a form": f"<form><nav><ul>{NAV_LINKS}</ul></nav><article>{ARTICLE_HTML}</article><footer>{COMMENT_TEXT}</footer></form>",
    "table layout": f"<table><tr><td><ul>{NAV_LINKS}</ul><td>{ARTICLE_HTML}<tr><td>2025 <a href=/terms>Terms</a></table>",
    "qualified names": f"<div class='entry has-comments tag-search'>{ARTICLE_HTML}</div><div class=comments>{COMMENT_TEXT}</div>",
    "compound names": f"<div class=post>{ARTICLE_HTML}</div><ol class=commentlist>{f'<li><p>{COMMENT_TEXT}' * 6}</ol>",
    "custom elements": f"<article>{ARTICLE_HTML}<amp-ad>Cheap boats</amp-ad></article><cookie-bar>{COMMENT_TEXT}</cookie-bar>",
    "inline clutter": f"<article>{ARTICLE_HTML}<ins class=adsbygoogle>Cheap boats</ins><a class=share>Share</a></article>",
    "masthead": f"<header><h1>Daily Tide</h1><p>News of the coast</p></header><main>{ARTICLE_HTML}</main>",
    "unnamed thread": f"<main><article>{ARTICLE_HTML}</article><section>{f'<div><p>{COMMENT_TEXT}</div>' * 4}</section></main>",
    "long thread": f"<article>{ARTICLE_HTML}<section class=comments>{f'<article>{COMMENT_TEXT}</article>' * 30}</section></article>",
}


def create_pages_df(spark, html_pages):
    return create_inline_table(
        spark, enumerate(html_pages), "page_id bigint, html string"
    ).repartition(2)


def extract_texts(spark, model, html_pages):
    return [
        text
        for _, text in rows(
            extract_main_text(create_pages_df(spark, html_pages), model),
            "page_id",
            "text",
        )
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_extractor(spark.read.parquet(f"{sample_dir('sf0.001')}/pages.parquet"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <B>b</B>c<br>d\n&amp;lt; &#233;&nbsp;&copy<p>e</p>f<hr>g",
            ["a bc d &lt; é ©", "e", "f", "g"],
        ),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<p>a<button>b</button><svg/><span hidden><span>c</span>d</span>e<div style='display: none'>f",
            ["ae"],
        ),
        (
            "<table><tr><td>a<td><p>b<tr><td>c</table></div>d<script>never closed",
            ["a", "b", "c", "d"],
        ),
        (f"&#{'9' * 5000};", ["�"]),
        (
            "<body hidden><p>a<em hidden>b</em><img class=ad>c<i class=comment>d</i><b class=x9ad>e",
            ["acde"],
        ),
        ("<p>a<span class=ad>never closed<p>b", ["a", "b"]),
    ],
    ids=[
        "inline",
        "raw_text",
        "unseen",
        "implied_ends",
        "huge_reference",
        "inline_names",
        "open_advert",
    ],
)
def test_parses_malformed_html_into_text_blocks(page, blocks):
    assert [text for text in parse_pages([page]).texts if text] == blocks


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' x&",
                *"<p> </p> <div> </div> <li> <a <!-- <svg> </svg> <hr>".split(),
            ]
        )
    )
)
def test_arbitrary_markup_parses_to_well_formed_tree(fragments):
    forest = parse_pages(["".join(fragments)] * 2)
    nodes = np.arange(len(forest.parent))
    assert len(forest.roots) == 2
    assert (
        (forest.parent <= nodes)
        & (nodes < forest.end)
        & (forest.end <= forest.end[forest.parent])
    ).all()


@pytest.mark.parametrize("seed", range(20))
def test_node_selection_matches_brute_force_optimum(seed):
    forest = parse_pages(["<div><p>a</p><ul><li>b</li></ul></div>c"])
    log_odds = np.random.default_rng(seed).normal(size=len(forest.parent))
    masks = np.array(list(product([False, True], repeat=len(log_odds))))
    valid_masks = masks[(masks <= masks[:, forest.parent]).all(axis=1)]
    assert (
        select_main_nodes(forest, log_odds)
        == valid_masks[(valid_masks @ log_odds).argmax()]
    ).all()


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (6, 4000)).astype(float)
    labels = (features[0] > 3) ^ (features[1] > 6)
    trees = fit_trees(features[:, :3000], labels[:3000], trees=40)
    assert ((trees.log_odds(features[:, 3000:]) > 0) == labels[3000:]).mean() > 0.99


def test_extracts_article_from_unseen_layouts(spark, model):
    expected = "\n".join(
        ["Ferry halted", ARTICLE_TEXT, "Later", ARTICLE_TEXT, "One", "Two"]
    )
    assert (
        extract_texts(spark, model, [SEMANTIC_HTML, CLASS_BASED_HTML, PLAIN_HTML])
        == [expected] * 3
    )


def test_extracts_article_from_edge_case_templates(spark, model):
    extracted = dict(
        zip(TEMPLATES, extract_texts(spark, model, TEMPLATES.values()), strict=True)
    )
    assert extracted == dict.fromkeys(
        TEMPLATES, "\n".join(["Ferry halted", ARTICLE_TEXT, "Later", ARTICLE_TEXT])
    )


def test_handles_empty_long_and_deeply_nested_pages(spark, model):
    long_page = f"<article>{f'<p>{ARTICLE_TEXT}' * 20_000}</article>"
    nested_page = f"{'<div>' * 20_000}<article><p>{ARTICLE_TEXT}"
    extracted = extract_texts(
        spark,
        model,
        [None, "", f"<nav><ul>{NAV_LINKS}</ul></nav>", long_page, nested_page],
    )
    assert extracted == ["", "", "", "\n".join([ARTICLE_TEXT] * 20_000), ARTICLE_TEXT]


def test_handles_empty_tables_and_column_name_collisions(spark):
    untrained_model = train_extractor(create_pages_df(spark, []))
    assert extract_texts(spark, untrained_model, []) == []
    extracted = extract_main_text(
        with_clashing_columns(
            create_pages_df(spark, [f"<article><p>{ARTICLE_TEXT}"] * 2)
        ),
        untrained_model,
    )
    assert rows(extracted, "text") == [(ARTICLE_TEXT,)] * 2
    assert_clashing_columns_intact(extracted)


def test_query_extracts_every_sample_article_exactly(spark, sample_dir):
    def extract_article_reference(page):
        blocks = re.split(
            "<p>|<h1>", page[page.index("<article>") : page.index("</article>")]
        )
        block_words = (
            html.unescape(re.sub("<.*?>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    pages = rows(spark.read.parquet(f"{sample_dir('sf0.1')}/pages.parquet"))
    expected = [
        (page_id, url, text, len(text))
        for page_id, url, page in pages
        for text in [extract_article_reference(page)]
    ]
    assert rows(queries.page_texts(spark, sample_dir("sf0.1"))) == expected
