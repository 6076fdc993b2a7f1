"""Train the block classifier on labelled pages and run inference on the executors.

Only the `html` column is required. Null or empty HTML, or a page with no main-content block, yields
empty text. Pages are never truncated, and malformed markup is parsed on a best-effort basis.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlist_engine.llm.batches import map_text_batches
from playlist_engine.llm.expressions import add_struct_fields, make_struct
from playlist_engine.llm.extraction.blocks import Page
from playlist_engine.llm.extraction.crf import Chain, LinearChainCRF
from playlist_engine.llm.extraction.features import FEATURES, extract_block_features
from playlist_engine.llm.extraction.layouts import generate_synthetic_pages
from playlist_engine.llm.sampling import bounded_sample
from playlist_engine.reporting import log_metrics

SAMPLE_PAGES = 200
SYNTHETIC_PAGES = 600

# Training pads all chains to the same length, so long pages are split into multiple chains.
_BLOCKS_PER_CHAIN = 48
_HOLDOUT_INTERVAL = 10


def label_by_markup(pages_df: DataFrame, sample_size: int = SAMPLE_PAGES) -> DataFrame:
    """Infer `main_text` from markup for up to `sample_size` unlabelled pages, dropping empty ones.

    The main text is the content of `article` or `main` elements, excluding nested boilerplate.
    """
    sample_df = bounded_sample(
        pages_df.select("html"), pages_df.count(), sample_size, "html"
    )
    inferred_text = map_text_batches(
        F.col("html"), partial(_extract_page_texts, _infer_markup_labels), "string"
    )
    return add_struct_fields(sample_df, make_struct(main_text=inferred_text)).filter(
        "main_text <> ''"
    )


def train_extractor(
    labelled_df: DataFrame, sample_size: int = SAMPLE_PAGES
) -> LinearChainCRF:
    """Fit the CRF on up to `sample_size` rows of `html` and `main_text`, plus synthetic pages.

    A block is main content if it matches a line of `main_text`. Rows with nulls are dropped. Every
    tenth page is held out, and block-level accuracy on the holdout set is logged.
    """
    valid_df = labelled_df.select("html", "main_text").dropna()
    sample_rows = bounded_sample(
        valid_df, valid_df.count(), sample_size, "html", "main_text"
    ).collect()
    pages = [
        _label_blocks(*page)
        for page in (*sample_rows, *generate_synthetic_pages(SYNTHETIC_PAGES))
    ]
    held_out = pages[::_HOLDOUT_INTERVAL]
    del pages[::_HOLDOUT_INTERVAL]
    model = LinearChainCRF.fit(
        [
            (
                features[start : start + _BLOCKS_PER_CHAIN],
                labels[start : start + _BLOCKS_PER_CHAIN],
            )
            for features, labels in pages
            for start in range(0, len(labels), _BLOCKS_PER_CHAIN)
        ]
    )
    is_correct = np.concatenate(
        [model.decode(features) == labels for features, labels in held_out]
    )
    log_metrics(
        "extractor",
        {"sampled_pages": len(sample_rows), "held_out_accuracy": is_correct.mean()},
    )
    return model


def extract_main_text(pages_df: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a `text` column of the predicted main-content blocks, one per line in document order."""
    text = map_text_batches(
        F.col("html"), partial(_extract_page_texts, model.decode), "string"
    )
    return add_struct_fields(pages_df, make_struct(text=text))


def _extract_page_texts(
    label: Callable[[np.ndarray], Sequence[bool]], htmls: pa.Array
) -> pa.Array:
    texts = []
    for html in htmls.to_pylist():
        page = Page(html)
        main_blocks = compress(page.blocks, label(extract_block_features(page)))
        texts.append("\n".join(block.text for block in main_blocks))
    return pa.array(texts, pa.string())


def _infer_markup_labels(features: np.ndarray) -> np.ndarray:
    feature_indices = [
        FEATURES.index(f"under {name}") for name in ("<article>", "<main>", "furniture")
    ]
    in_article, in_main, in_boilerplate = features[:, feature_indices].T
    return (in_article | in_main) > in_boilerplate


def _label_blocks(html: str, main_text: str) -> Chain:
    page = Page(html)
    main_lines = set(main_text.split("\n"))
    return extract_block_features(page), np.array(
        [block.text in main_lines for block in page.blocks], bool
    )
