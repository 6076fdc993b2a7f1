"""Tests for main-text extraction. All pages and malformed markup are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlist_engine.llm.extraction.blocks import Page
from playlist_engine.llm.extraction.crf import LinearChainCRF, expected_counts
from playlist_engine.llm.extraction.layouts import generate_synthetic_pages
from playlist_engine.llm.extraction.main_text import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from playlist_engine.llm.jobs import page_texts
from tests.support import assert_rows, read_table_rows

FIRST_PARAGRAPH = (
    "The harbour froze in January, and the ferries stayed in port for three long weeks."
)
SECOND_PARAGRAPH = "Fishermen cut holes in the ice, while the children raced sledges out to the lighthouse."
ARTICLE_HTML = f"<h1>Ice</h1><p>{FIRST_PARAGRAPH}<h2>Later</h2><p>Yes.</p><ul><li>Cod</li></ul><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Ice\n{FIRST_PARAGRAPH}\nLater\nYes.\nCod\n{SECOND_PARAGRAPH}"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">World news</a></ul>'
COMMENT_HTML = (
    "<p>I remember that winter very well, and so does everybody else in my family.</p>"
)

SAMPLE_PAGES = [
    ARTICLE_HTML,
    f"<nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main><aside>{COMMENT_HTML * 5}</aside><footer>{COMMENT_HTML}</footer>",
    f"<header><h1>The Post</h1>{COMMENT_HTML}</header><article>{ARTICLE_HTML}<footer>Filed</footer></article>",
    f'<div id="cookieBar">{COMMENT_HTML}</div><div class="entry-content">{ARTICLE_HTML}</div><div>{MENU_HTML}</div>',
    f'<article>{ARTICLE_HTML}</article><ol id="comments">{f"<li><article>{COMMENT_HTML}</article>" * 30}</ol>',
    f'<article>{ARTICLE_HTML}<div class="comment">{COMMENT_HTML}</div><form>{COMMENT_HTML}</form></article>',
    "<article>"
    + ARTICLE_HTML.replace("<h2>", f'<div class="ad-slot">{COMMENT_HTML}</div><h2>')
    + "</article>",
    "<main>"
    + ARTICLE_HTML.replace(
        "<h2>", f"<aside>{COMMENT_HTML}</aside><p hidden>{FIRST_PARAGRAPH}x<h2>"
    )
    + "</main>",
    f'<body class="sidebar"><form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>© 2001 Post</div></form>',
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Copyright 2001. All rights reserved.</table>",
]


@pytest.fixture(scope="module")
def extract(spark):
    """Return an extraction function whose model is trained only on the built-in layouts."""
    model = train_extractor(label_by_markup(spark.createDataFrame([], "html string")))

    def extract_texts(pages: list[str | None]) -> list[str]:
        pages_df = spark.createDataFrame([(page,) for page in pages], "html string")
        colliding_df = pages_df.withColumn("text", F.lit(None))
        return [row.text for row in extract_main_text(colliding_df, model).collect()]

    return extract_texts


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p> a <b>b</b>c\n\t&amp;lt; &#233;&#xE9;&eacute; </p>d",
            ["a bc &lt; ééé", "d"],
        ),
        ("<P>a<br>b<BR/> <br>c<hr>d", ["a b", "c", "d"]),
        (
            '<script>x="</p>"</SCRIPT >a<!-- <p>no -->b<style>p{}</style><svg/>c',
            ["abc"],
        ),
        ("<a title='>' href=x>a</a> 1 < 2 <3</i></div>b", ["a 1 < 2 <3", "b"]),
        ("<!doctype html><title>t</title><?x?><li>a<li>b<div class=", ["a", "b"]),
        ("a<!-- never closed <p>b", ["a"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=range(7),
)
def test_parses_markup_into_decoded_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(2)
    transitions = rng.normal(size=(2, 2))
    chains = [rng.normal(size=n) for n in (7, 1, 4)]
    marginals = []
    transition_counts = np.zeros((2, 2))
    for scores in chains:
        labellings = np.array(list(product((0, 1), repeat=len(scores))))
        label_pairs = labellings[:, :-1], labellings[:, 1:]
        probabilities = np.exp(
            labellings @ scores + transitions[label_pairs].sum(axis=1)
        )
        probabilities /= probabilities.sum()
        marginals += list(probabilities @ labellings)
        np.add.at(transition_counts, label_pairs, probabilities[:, None])
        decoded = LinearChainCRF(np.ones(1), transitions).decode(scores[:, None])
        assert decoded == list(labellings[probabilities.argmax()])
    actual = expected_counts(np.concatenate(chains), np.array([7, 1, 4]), transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_extracts_only_article_text_from_handwritten_layouts(extract):
    assert dict(zip(SAMPLE_PAGES, extract(SAMPLE_PAGES))) == dict.fromkeys(
        SAMPLE_PAGES, ARTICLE_TEXT
    )


def test_generalizes_to_unseen_synthetic_layouts(extract):
    pages, ground_truth = zip(*generate_synthetic_pages(200, seed=99))
    actual, expected = (
        {
            (page_index, line)
            for page_index, text in enumerate(texts)
            for line in text.split("\n")
        }
        for texts in (extract(pages), ground_truth)
    )
    assert len(actual & expected) > 0.96 * max(len(actual), len(expected))


def test_handles_edge_case_pages(extract):
    nested_page = "<article>" + "<div><b>" * 30_000 + FIRST_PARAGRAPH + "</i>" * 30_000
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 30_000
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{MENU_HTML}</nav><footer>{COMMENT_HTML}",
        nested_page,
        long_page,
        long_page,
    ]
    assert extract(pages) == [
        "",
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        *["\n".join([FIRST_PARAGRAPH] * 30_000)] * 2,
    ]
    assert extract([]) == []


def test_job_extracts_articles_from_sample_data(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", "", part) for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(page_texts(spark, sample_dir), expected)
