"""Evaluate the block labeller on held-out pages. All test pages are synthetic."""

import html
import re
from random import Random

import numpy as np
import pytest

from tastemill.llm import jobs
from tastemill.llm.block_features import extract_block_features
from tastemill.llm.html_blocks import split_blocks
from tastemill.llm.lstm import BiLstm
from tastemill.llm.main_text import (
    extract_main_text,
    fit_block_labeller,
    predict_main_texts,
)
from tastemill.llm.page_layouts import generate_page
from tastemill.runtime import create_local_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows, collect_rows

PAGES_SCHEMA = "page_id long, html string"
ARTICLE = [
    "Otters return to the upper valley",
    "After forty years without a single sighting, otters have been filmed along the upper river & its side streams.",
    "Volunteers counted them twice.",
    "The water is cleaner than at any time since the mills closed, and the fish that otters live on have come back"
    " in numbers that surprised even the people who had worked for it.",
]
ARTICLE_HTML = f"<h1>{ARTICLE[0]}</h1>" + "".join(
    f"<p>{html.escape(paragraph)}</p>" for paragraph in ARTICLE[1:]
)
NAV_LINKS_HTML = "<ul><li><a href='/'>Start</a><li><a href='/nature'>Nature</a><li><a href='/sport'>Sport today</a></ul>"
COMMENT_HTML = "<p>I saw one of them last spring near the old weir, and nobody in the family would believe me.</p>"
LAYOUTS = {
    "semantic tags": f"""<header><h1>Valley Post</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>Readers write</h2><article>{COMMENT_HTML}</article><article>{COMMENT_HTML * 9}</article>
        </section></main><aside><h3>More</h3>{COMMENT_HTML}</aside><footer><p>Made in the valley since 1921.</p></footer>""",
    "class names": f"""<div class="page has-sidebar"><div id="cookieBanner"><p>This site stores cookies.</p></div>
        <div class="main-menu">{NAV_LINKS_HTML}</div><div class="post-body">{ARTICLE_HTML}</div><div class="comment">{COMMENT_HTML}</div>
        <div id="sidebar">{COMMENT_HTML}</div><div class="site_footer">Made in the valley.</div></div>""",
    "furniture inside the article": f"""<article><div class="share">{NAV_LINKS_HTML}</div>{ARTICLE_HTML}
        <div class="ad-slot">{COMMENT_HTML}</div><form><p>Get our letter every week.</p><input></form>
        <footer>Filed under nature.</footer></article>""",
    "title in a header": f"<nav>{NAV_LINKS_HTML}</nav><article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}</article>",
    "no marks": f"""<div class="a1">{NAV_LINKS_HTML}</div><div class="b2"><div class="c3">{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div>
        <div class="d4">© 2019 Valley Post. All rights reserved.</div>""",
    "a table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href='/imprint'>Imprint</a></table>",
    "nothing but the article": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark):
    """Return a block labeller trained only on synthetic pages."""
    return fit_block_labeller(create_local_dataframe(spark, [], PAGES_SCHEMA))


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<p> a\n\t<b>b</b>c<br>d&nbsp;&amp;amp; &#233;&#x1F3B5; &bogus; 1 < 2",
            ["a bc d &amp; é🎵 &bogus; 1 < 2"],
        ),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>c -->a<svg><text>s</text></svg>",
            ["a"],
        ),
        (
            "<p>a<p><b>b<div>c</b>d</div>e</p>f<ul><li>g<li>h</ul></span></div>",
            ["a", "b", "cd", "e", "f", "g", "h"],
        ),
        (
            "<p hidden>a<p style='Display: none'>b<p title='>'>c<![odd[ d ]]><p> &#32;",
            ["c"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<p>AT&T", ["AT&T"]),
        (
            f"&#{'9' * 5000};&#{'0' * 5000}65;<p>a<noscript><p>b</p></noscript>",
            ["\ufffdA", "a"],
        ),
        ("", []),
    ],
    ids=["text", "unseen", "unclosed", "hidden", "deep", "cut off", "hostile", "empty"],
)
def test_split_blocks_returns_expected_text(markup, texts):
    assert [block.text for block in split_blocks(markup)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = BiLstm(3, 2, rng)
    lengths = np.array([2, 0, 5, 1])
    network.weights = {
        name: rng.normal(size=weight.shape) for name, weight in network.weights.items()
    }
    inputs = rng.normal(size=(8, 3))
    labels = rng.integers(2, size=8)

    def compute_perturbed_loss(weight, index, delta):
        weight[index] += delta
        loss = -np.log(abs(1 - labels - network.predict(inputs, lengths))).mean()
        weight[index] -= delta
        return loss

    for name, gradient in network.gradients(inputs, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            loss_plus, loss_minus = (
                compute_perturbed_loss(network.weights[name], index, delta)
                for delta in (1e-6, -1e-6)
            )
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-7
            )


def test_predictions_are_bidirectional_and_isolated_per_sequence():
    rng = np.random.default_rng(2)
    network = BiLstm(3, 4, rng)
    inputs = rng.normal(size=(9, 3))
    lengths = np.array([2, 5, 2])

    def find_affected_rows(row):
        perturbed_inputs = inputs + (np.arange(9) == row)[:, None]
        return np.flatnonzero(
            network.predict(perturbed_inputs, lengths)
            != network.predict(inputs, lengths)
        ).tolist()

    assert find_affected_rows(2) == find_affected_rows(6) == [2, 3, 4, 5, 6]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert predict_main_texts(
        labeller, [f"<html><body>{LAYOUTS[layout]}".encode()]
    ) == ["\n".join(ARTICLE)]


def test_labeller_generalises_to_held_out_pages_in_another_language(labeller):
    rng = Random(99)
    words = corpus.prose(rng, 5000).split()
    pages, labels = zip(*(generate_page(words, rng) for _ in range(200)), strict=True)

    predictions = (
        labeller.predict(extract_block_features(pages), np.array(list(map(len, pages))))
        > 0.5
    )

    assert np.mean(predictions == np.concatenate(labels)) > 0.97


def test_handles_edge_cases_and_long_pages_and_preserves_columns(spark, labeller):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML * 2500}</article><footer>The end.</footer>"
    cases = [
        (None, ""),
        ("", ""),
        ("<script>only()</script>", ""),
        (long_page, "\n".join(ARTICLE * 2500)),
    ]
    cases += [(LAYOUTS["semantic tags"], "\n".join(ARTICLE))] * 2
    pages_df = corpus.with_conflicting_columns(
        create_local_dataframe(
            spark, [(None, markup) for markup, _ in cases], PAGES_SCHEMA
        )
    )

    extracted_df = extract_main_text(pages_df, labeller)

    assert_same_rows(collect_rows(extracted_df.select("html", "text")), cases)
    corpus.assert_columns_preserved(extracted_df)


def test_job_extracts_exact_articles_with_small_training_sample(spark, medium_dir):
    expected = []
    for page_id, url, markup in corpus.read(medium_dir, "pages"):
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))

    assert_same_rows(
        collect_rows(jobs.extract_page_texts(spark, medium_dir, sampled_pages=20)),
        expected,
    )
