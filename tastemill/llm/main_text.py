"""Extracts the main text of web pages by labelling each page's blocks with a bidirectional LSTM."""

from collections.abc import Iterator
from html import escape
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import SEED
from tastemill.llm.block_features import (
    N_FEATURES,
    extract_block_features,
    get_block_paths,
)
from tastemill.llm.columns import utf8
from tastemill.llm.html_blocks import Block, split_blocks
from tastemill.llm.lstm import BiLstm
from tastemill.llm.page_layouts import generate_page
from tastemill.llm.samples import sample_by_hash
from tastemill.llm.texts import slice_bounds

SAMPLED_PAGES = 200
SAMPLED_PAGE_BYTES = 256 << 10
COMPOSED_PAGES = 800
HIDDEN_UNITS = 16
TRAINING_STEPS = 250

# Bytes of HTML per inference batch. A block may be only a few bytes of HTML but takes over 1 KB once vectorised.
INFERENCE_BATCH_BYTES = 512 << 10


def fit_block_labeller(
    pages: DataFrame, sampled_pages: int = SAMPLED_PAGES, seed: int = SEED
) -> BiLstm:
    """Train the block labeller with weak supervision, without manual labels.

    Samples at most ``sampled_pages`` distinct pages of up to ``SAMPLED_PAGE_BYTES`` by hashing their ``html``.
    Pages with an ``<article>`` element are labelled from their markup. Their main text is also used to generate
    ``COMPOSED_PAGES`` synthetic pages, which are enough to train on even if the input is empty.
    """
    candidates_df = pages.select(utf8("html").alias("html")).filter(
        F.length("html").between(1, SAMPLED_PAGE_BYTES)
    )
    sample = [
        _split(row.html)
        for row in sample_by_hash(candidates_df, sampled_pages, "html").collect()
    ]
    examples = list(_label_by_markup(sample))
    content_words = [
        word
        for page in examples
        for block in compress(*page)
        for word in escape(block.text).split()
    ]
    layout_rng = Random(seed)
    examples += [
        generate_page(content_words if i % 4 else (), layout_rng)
        for i in range(COMPOSED_PAGES)
    ]

    rng = np.random.default_rng(seed)
    labeller = BiLstm(N_FEATURES, HIDDEN_UNITS, rng)
    labeller.fit(
        [
            (extract_block_features([blocks]), np.array(labels))
            for blocks, labels in examples
        ],
        TRAINING_STEPS,
        rng,
    )
    return labeller


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, result: str = "text"
) -> DataFrame:
    """Add a column ``result`` with the blocks of each row's full ``html`` that are classified as main text.

    Character references are decoded, whitespace within each block is collapsed, and blocks are joined with
    newlines in page order. Null or empty HTML, or a page with no main text, yields an empty string. Malformed
    HTML is parsed on a best-effort basis. Rows are processed independently without a shuffle, so ids may be
    null or duplicated. Other columns are preserved, but an existing ``result`` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(markup: pa.Array) -> pa.Array:
        batches = (
            markup[rows].to_pylist()
            for rows in slice_bounds(markup, INFERENCE_BATCH_BYTES)
        )
        return pa.array(
            [text for batch in batches for text in predict_main_texts(labeller, batch)],
            pa.string(),
        )

    return pages.withColumn(result, extract(utf8("html")))


def predict_main_texts(labeller: BiLstm, markup: list[bytes]) -> list[str]:
    """Return the main text of each page in a batch."""
    pages = list(map(_split, markup))
    is_main = iter(
        labeller.predict(extract_block_features(pages), np.array(list(map(len, pages))))
        > 0.5
    )
    return [
        "\n".join([block.text for block in blocks if next(is_main)]) for blocks in pages
    ]


def _split(markup: bytes) -> list[Block]:
    return split_blocks(markup.decode(errors="replace"))


def _label_by_markup(
    pages: list[list[Block]],
) -> Iterator[tuple[list[Block], list[bool]]]:
    for blocks in pages:
        labels = [
            path.in_article and not path.in_furniture
            for path in get_block_paths(blocks)
        ]
        if any(labels):
            yield blocks, labels
