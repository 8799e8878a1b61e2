"""Tests for tree CRF inference against brute force, and text extraction from synthetic pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from metricmill.llm.common.frames import read_corpus_table
from metricmill.llm.extraction.dom import Forest
from metricmill.llm.extraction.features import Nodes
from metricmill.llm.extraction.layouts import generate_labelled_pages
from metricmill.llm.extraction.main_text import (
    LAYOUT_PAGES,
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from metricmill.llm.extraction.tree_crf import (
    CONTENT,
    WRAPPER,
    Trees,
    log_potentials,
    sum_product,
)
from metricmill.llm.queries import main_texts
from metricmill.operators.reshape import create_literal_df
from tests.llm.corpus import make_pages, with_conflicting_columns

TITLE = "Rivers & lakes"
FIRST_PARAGRAPH = "The river rose by two metres overnight, and the lower town was cleared before dawn."
SECOND_PARAGRAPH = "Engineers expect the water to fall by Friday, though more rain is forecast in the hills."
ARTICLE_HTML = f"<h1>Rivers &amp; lakes</h1><p>{FIRST_PARAGRAPH}</p><h2>Outlook</h2><p>{SECOND_PARAGRAPH}</p><p>Stay dry.</p>"
ARTICLE_TEXT = "\n\n".join(
    [TITLE, FIRST_PARAGRAPH, "Outlook", SECOND_PARAGRAPH, "Stay dry."]
)
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sport</a></ul>"
COMMENT_HTML = "<p>I have lived here for thirty years and have never seen anything like it before.</p>"

LAYOUTS = {
    "elements": f"<header><p>The Daily Paper</p></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"<footer>Filed under weather.</footer></article><section id=comments><article>{COMMENT_HTML * 9}"
    f"</article></section></main><aside>{COMMENT_HTML}</aside><footer>&copy; The Paper</footer>",
    "names": f"<div class='cookieBanner'><p>We use cookies to improve this site.</p></div>"
    f"<div class='page has-sidebar'><div class=post>{ARTICLE_HTML}<div class=ad>Buy boots today.</div>"
    f"<div class=comment-list>{COMMENT_HTML * 3}</div></div><div id=sidebar>{NAV_LINKS_HTML}{COMMENT_HTML}</div></div>",
    "plain": f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2><div class=x3>{ARTICLE_HTML}</div>"
    f"<div class=x4><h3>More</h3>{NAV_LINKS_HTML}</div></div><div class=x5>&copy; 2020 The Paper.</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Imprint</a></table>",
    "form": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>"
    "<form><p>Sign up for our letter.</p><button>Send</button></form>",
    "bare": ARTICLE_HTML,
}

ARTICLE_START_HTML = f"<h1>Rivers &amp; lakes</h1><p>{FIRST_PARAGRAPH}</p>"
ARTICLE_END_HTML = f"<h2>Outlook</h2><p>{SECOND_PARAGRAPH}</p><p>Stay dry.</p>"
BOILERPLATE_BLOCKS = {
    "commentlist": f"<ol class=commentlist>{f'<li>{COMMENT_HTML}</li>' * 3}</ol>",
    "responses": f"<div class=responses>{COMMENT_HTML * 3}</div>",
    "advertising": "<div class=advertising><p>Buy boots today and save a third.</p></div>",
    "a flood of comments": f"<div class=comments>{COMMENT_HTML * 500}</div>",
}
MISLEADING_NAMES = {
    **{
        name: f"<article>{ARTICLE_START_HTML}<section id={name}>{ARTICLE_END_HTML}</section></article>"
        for name in ("discussion", "related-work", "binary-search")
    },
    "body": f"<article>{ARTICLE_HTML.replace('</h1>', '</h1><div class=entry-content>')}</div></article>",
    "loose list": f"<article>{ARTICLE_HTML.replace('</h2>', '</h2><ol><li>')}</ol></article>",
    "spacing": f"<article>{ARTICLE_HTML.replace('<p>', '<p class=margin-bottom>')}</article>",
    "tagged": ARTICLE_HTML.replace(
        "</h1>", "</h1><article class='post tag-social-media'>"
    )
    + "</article>",
    **{
        f"{name} inside": f"<article>{ARTICLE_HTML}{block}</article>"
        for name, block in BOILERPLATE_BLOCKS.items()
    },
    **{
        name: f"<main><article>{ARTICLE_HTML}</article>{block}</main>"
        for name, block in BOILERPLATE_BLOCKS.items()
    },
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(label_by_markup(make_pages(spark, [])))


def extract_texts(spark, model, bodies):
    pages = make_pages(spark, [(n, None, body) for n, body in enumerate(bodies)])
    return [row.text for row in sorted(extract_main_text(pages, model).collect())]


def test_sum_product_matches_brute_force():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5, -1])
    depths = np.array([0, 1, 2, 2, 1, 0, 1, 0])
    potentials = np.random.default_rng(1).normal(size=(8, 2, 2))
    expected = np.zeros_like(potentials)
    for states in map(np.array, product((0, 1), repeat=8)):
        indices = np.arange(8), np.where(parents < 0, 0, states[parents]), states
        expected[indices] += np.exp(potentials[indices].sum())
    marginals, log_partition = sum_product(Trees(parents, depths), potentials)
    assert log_partition == pytest.approx(np.log(expected[0].sum()))
    assert marginals == pytest.approx(expected / expected[0].sum())


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp;d<br>e<p>f<hr>g", ["a bc d e", "f", "g"]),
        ("<P>&lt;i&gt; &amp;amp; &#233;&#x41;</P> 1 < 2", ["<i> &amp; éA", "1 < 2"]),
        (
            "<title>t</title><script>a='</p>'</SCRIPT >b<style>p{}</style><!-- <p>c -->",
            ["b"],
        ),
        ("<a title='a>b' href=x>c</a><svg/>d<svg><text>e</text></svg>", ["cd"]),
        ("</div>a<button>b<script>c", ["ab"]),
        ("a<!-- b", ["a"]),
        ("&#" + "9" * 5000 + "; <a " * 50_000, ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(7),
)
def test_parses_blocks_from_malformed_and_unusual_markup(page, blocks):
    assert [text for text in Forest([page]).texts if text] == blocks


def test_extracts_article_from_handwritten_layouts(spark, model):
    actual = dict(zip(LAYOUTS, extract_texts(spark, model, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_extracts_article_despite_misleading_class_and_id_names(spark, model):
    bodies = map(
        f"<nav>{NAV_LINKS_HTML}</nav>{{}}<footer>Legal</footer>".format,
        MISLEADING_NAMES.values(),
    )
    actual = dict(zip(MISLEADING_NAMES, extract_texts(spark, model, bodies)))
    assert actual == dict.fromkeys(MISLEADING_NAMES, ARTICLE_TEXT)


def test_content_probabilities_match_brute_force(model):
    nodes = Nodes(
        [
            f"<div class=post>{FIRST_PARAGRAPH}<div class=box>Buy boots.</div></div>{COMMENT_HTML}"
        ]
    )
    potentials = log_potentials(
        nodes.trees, nodes.features(model.slot_of), model.weights
    )
    states = np.array(list(product(range(3), repeat=len(potentials))))
    parent_states = np.where(
        nodes.trees.parents < 0, WRAPPER, states[:, nodes.trees.parents]
    )
    weights = np.exp(
        potentials[np.arange(len(potentials)), parent_states, states].sum(axis=1)
    )
    assert model.content_chances(nodes) == pytest.approx(
        weights @ (states == CONTENT) / weights.sum()
    )


@pytest.mark.parametrize("scrambled", [False, True])
def test_generalizes_to_held_out_layouts(spark, model, scrambled):
    bodies, content_blocks = zip(
        *generate_labelled_pages(LAYOUT_PAGES + 300, scrambled)[LAYOUT_PAGES:]
    )
    actual = {
        block
        for text in extract_texts(spark, model, bodies)
        for block in text.split("\n\n")
    }
    expected = {block for blocks in content_blocks for block in blocks}
    assert len(actual & expected) / len(actual | expected) > 0.95


def test_model_learns_from_custom_labels(spark):
    rows = [
        (f"<article>{ARTICLE_HTML}</article><aside>Note {n}</aside>", f"Note {n}")
        for n in range(30)
    ]
    labelled = create_literal_df(
        spark, [*rows, (None, None)], "html string, main_text string"
    )
    assert extract_texts(
        spark, train_extractor(labelled, layout_pages=0), [rows[0][0]]
    ) == ["Note 0"]


def test_handles_edge_case_rows(spark, model):
    bodies = [
        None,
        "",
        "<nav></nav>",
        "<div>" * 3000 + ARTICLE_HTML,
        f"<p>{FIRST_PARAGRAPH}" * 20_000,
        ARTICLE_HTML,
        ARTICLE_HTML,
    ]
    pages = with_conflicting_columns(
        make_pages(spark, [(None, None, body) for body in bodies]), "Text"
    )
    actual = extract_main_text(pages, model).collect()
    expected = [""] * 3 + [ARTICLE_TEXT] * 3 + ["\n\n".join([FIRST_PARAGRAPH] * 20_000)]
    assert sorted(row.text for row in actual) == expected
    assert all(row.n_chars == len(row.text) and row["row"] == "mine" for row in actual)


def test_main_texts_extracts_article_from_every_sample_page(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    page_rows = read_corpus_table(spark, sample_dir, "pages").collect()
    actual = {row.page_id: row.text for row in main_texts(spark, sample_dir).collect()}
    assert actual == {row.page_id: extract_article(row.html) for row in page_rows}
