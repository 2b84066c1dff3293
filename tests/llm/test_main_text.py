import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logcellar.frames import create_local_df
from logcellar.llm import jobs
from logcellar.llm.decision_tree import predict_label, fit_tree
from logcellar.llm.html_blocks import extract_text_blocks
from logcellar.llm.main_text import (
    extract_block_features,
    load_bundled_pages,
    extract_main_text,
    extract_page_text,
    train_block_tree,
)
from tests.llm.building import generate_text, read_table_rows, with_conflicting_columns

TREE = train_block_tree(load_bundled_pages())

# A synthetic page with every kind of boilerplate.
BOILERPLATE_PAGE = f"""<!DOCTYPE html><title>Tab</title><style>p {{}}</style>
<body class="sidebar"><header><h1>Site</h1><nav><a href="/">Home</a></nav></header>
<div id="cookie-notice">{generate_text(1, 40)}</div><script>write("<p>no</p>")</script>
<div class="has-sidebar"><article class="post tag-social">
<header><h1>Fish &amp;\n chips</h1></header><p class="ad">Buy now
<p>Un<b>closed <a href="/x">link</a> and<br>caf&eacute; &#8364;<p>Yes.</p><p hidden>Unseen</p>
<ul><li><a href="/share">Share this</a></ul><form><label>Name</label></form>
<section id="comments"><article><p>{generate_text(2, 60)}</p></article></section>
<!-- remark --><footer>Filed today</footer></article><aside>{generate_text(3, 60)}</aside></div>
<div>{generate_text(4, 30)}</div><footer>&copy; Nobody</footer>"""


def extract_article_blocks(page):
    article = re.search(r"(?s)<article>(.*)</article>", page)[1]
    stripped = (
        re.sub("<[^>]*>", " ", part) for part in re.split("</?(?:p|h1)>", article)
    )
    return [" ".join(html.unescape(part).split()) for part in stripped if part.strip()]


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).integers(10, size=(600, 3))
    labels = (features[:, 0] > 6) | (features[:, 2] < 2)
    tree = fit_tree(features[:400], labels[:400], max_depth=4, min_leaf=2)
    assert [predict_label(tree, row) for row in features[400:]] == labels[400:].tolist()


def test_blocks_include_word_and_link_word_counts():
    blocks = extract_text_blocks("<li><a href=/>a b</a> c<li><a name=x>d</a><h2>e</h2>")
    assert [block[:4] for block in blocks] == [
        ("a b c", 3, 2, False),
        ("d", 1, 0, False),
        ("e", 1, 0, True),
    ]


def test_removes_boilerplate_and_keeps_article_text():
    assert (
        extract_page_text(BOILERPLATE_PAGE, TREE)
        == "Fish & chips\n\nUnclosed link and café €\n\nYes."
    )


@pytest.mark.parametrize(
    ("wrapper", "expected"),
    [
        ("<form>", "Text."),
        ('<div class="sidebar-left">', "Text."),
        ('<div class="sidebar"><div>', ""),
        ('<ol class="comment-list"><li>', ""),
    ],
)
def test_extracts_article_inside_page_wrapper_but_not_inside_boilerplate(
    wrapper, expected
):
    assert (
        extract_page_text(f"{wrapper}<p>Label</p><article><p>Text.</p></article>", TREE)
        == expected
    )


def test_block_classifier_leave_one_page_out_accuracy():
    pages, is_correct = load_bundled_pages(), []
    for held_out_page in pages:
        tree = train_block_tree(page for page in pages if page is not held_out_page)
        blocks, labels = zip(*held_out_page)
        is_correct += [
            predict_label(tree, row) == label
            for row, label in zip(extract_block_features(blocks), labels)
        ]
    assert np.mean(is_correct) > 0.97


def test_extracts_exact_article_text_from_sample_pages(spark, corpus):
    expected = [
        (page_id, url, text := "\n\n".join(extract_article_blocks(page)), len(text))
        for page_id, url, page in read_table_rows(
            corpus, "pages", "page_id", "url", "html"
        )
    ]
    assert sorted(jobs.html_main_text(spark, corpus).collect()) == sorted(expected)


def test_word_and_link_features_identify_articles_without_semantic_markup(corpus):
    n_matched = n_extracted = n_expected = 0
    for (page,) in read_table_rows(corpus, "pages", "html"):
        generic_html = re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        extracted = set(extract_page_text(generic_html, TREE).split("\n\n"))
        expected = set(extract_article_blocks(page))
        n_matched += len(extracted & expected)
        n_extracted = n_extracted + len(extracted)
        n_expected = n_expected + len(expected)
    assert n_matched / max(n_extracted, n_expected) > 0.95


FRAGMENTS = '< > </ <p> </p> <a href <![ ]]> <!-- --> <script> &# & ; " x <? <br/> <svg/>'.split()


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_malformed_html_does_not_raise(page):
    assert all(
        block.text == block.text.strip() != "" for block in extract_text_blocks(page)
    )


@pytest.mark.parametrize("tag", ["<div>", "<b>"])
def test_parses_deeply_nested_html(tag):
    page = tag * 50_000 + "deep" + "</i>" * 50_000
    assert [block.text for block in extract_text_blocks(page)] == ["deep"]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<main>😀"),
        (3, "u", f"<article>{long_text}"),
    ]
    pages_df = create_local_df(
        spark, [*rows, rows[2]], "page_id BIGINT, url STRING, html STRING"
    )
    assert extract_main_text(
        with_conflicting_columns(pages_df, "text", "n_chars")
    ).collect() == [
        (1, None, "", 0),
        (2, "u", "", 0),
        (None, "u", "😀", 1),
        (3, "u", long_text, len(long_text)),
        (None, "u", "😀", 1),
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0
