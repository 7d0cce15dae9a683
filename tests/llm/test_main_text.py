import time
from collections import Counter

import numpy as np
import pytest

from staylens.llm.decision_tree import predict, fit_tree
from staylens.llm.html_blocks import (
    FEATURES,
    compute_block_features,
    extract_text_blocks,
)
from staylens.llm.jobs import page_articles
from staylens.llm.labelled_pages import generate_labelled_pages
from staylens.llm.main_text import extract_main_text, main_text, train_block_classifier
from tests.llm.corpora import row_multiset, generate_text, table

# All pages in this module are synthetic.
FIRST, SECOND, NOISE = (" ".join(generate_text(seed, 60).split()) for seed in range(3))
MENU_HTML = "<ul>" + '<li><a href="/x">Some page</a></li>' * 5 + "</ul>"
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_classifier(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p> a &amp;\n b&nbsp;&#x41;&#66; &lt;i&gt; </p>", ["a & b AB <i>"]),
        ("<P>un<B>broken</B> word<p>next", ["unbroken word", "next"]),
        ("one<br>line<br> <br>two", ["one line", "two"]),
        (
            '<script>var t="</p><p>x";</SCRIPT >a<style>p{}</style><!-- <p>b -->c',
            ["ac"],
        ),
        ('<p title="a > b">1 < 2</p><title>no</title>', ["1 < 2"]),
        (
            '<div hidden><p>no</div><p style="display: none">no<p>yes<button>no</button>',
            ["yes"],
        ),
        ("text<!-- never closed <p>no", ["text"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_extract_text_blocks(html, expected):
    assert [block.text for block in extract_text_blocks(html)] == expected


def test_block_features_include_adjacent_blocks():
    blocks = extract_text_blocks(
        '<p><a href="/">ab cd</a><p>ef <a href="/">gh</a><p>i j k'
    )
    features = dict(zip(FEATURES, compute_block_features(blocks)[1]))
    assert [features[name] for name in FEATURES[:6]] == [2, 0.5, 2, 1.0, 3, 0.0]


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1>{MENU_HTML}</header><div class=ad>{NOISE}</div>"
        f"<article>{ARTICLE_HTML}</article><aside>{NOISE}</aside><footer>{NOISE}</footer>",
        f'<main><article>{ARTICLE_HTML}<div class="share-box">Share this</div></article>'
        f'<section id="comments"><h2>Replies</h2><article><p>{NOISE}</article></section></main>',
        f'<body class="sidebar"><div id="cookieBanner">{NOISE}</div><div class="has-sidebar">'
        f'<div class="entry-content">{ARTICLE_HTML}</div><div class="sidebar">{NOISE}</div></div>',
        f"<form>{MENU_HTML}<article>{ARTICLE_HTML}<form><p>{NOISE}</form></article></form>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}</table><div>All rights reserved</div>",
        f"<div>{NOISE}</div><article><header><h1>The title</h1></header><p>{FIRST}"
        f'<p class="advert">{NOISE}<p>Yes.<p>{SECOND}{MENU_HTML}</article><div>{NOISE}</div>',
    ],
    ids=["elements", "comments", "names", "inside a form", "bare table", "unclosed"],
)
def test_removes_boilerplate(tree, html):
    assert main_text(html, tree) == f"The title\n{FIRST}\nYes.\n{SECOND}"


def test_keeps_single_word_article(tree):
    html = f"<nav>{MENU_HTML}</nav><article><p>Yes.</article><footer>{NOISE}</footer>"
    assert main_text(html, tree) == "Yes."


def test_classifier_accuracy_on_held_out_blocks(spark, tree):
    is_correct = [
        predict(tree, features) == (block.text in page.main_text.split("\n"))
        for page in generate_labelled_pages(spark, count=90, seed=1).collect()
        for blocks in [extract_text_blocks(page.html)]
        for block, features in zip(blocks, compute_block_features(blocks))
    ]
    assert np.mean(is_correct) > 0.98


def test_classifier_fits_training_labels(spark):
    pages = [(f"<p>{FIRST}<p>page {n}", f"page {n}") for n in range(20)] + [
        (None, ""),
        ("x", None),
    ]
    short_block_tree = train_block_classifier(
        table(spark, pages, "html string, main_text string")
    )
    assert main_text(ARTICLE_HTML, short_block_tree) == "The title\nYes."
    assert fit_tree(np.zeros((0, 3)), np.zeros(0, bool), depth=3, min_leaf=1) is True


@pytest.mark.parametrize(
    "unit", ["<div>", "<a href=", '<p a="', "<!--", "<b></p>", "<", "&#1"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    extract_text_blocks(unit * 100_000)
    assert time.process_time() - start_time < 5


def test_returns_one_row_per_input_row(spark, tree):
    long_page = f"<article>{f'<p>{FIRST}' * 5000}</article>"
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<main>🙂 é")] * 2,
        (3, "u", long_page),
    ]
    texts = ["", "", "🙂 é", "🙂 é", "\n".join([FIRST] * 5000)]
    expected = Counter((*row[:2], text, len(text)) for row, text in zip(rows, texts))
    assert (
        row_multiset(extract_main_text(table(spark, rows, PAGES_SCHEMA), tree))
        == expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = page_articles(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["page_id", "url", "text", "n_chars"],
        0,
    )
