"""Extract the main text of web pages with gradient-boosted trees over DOM nodes.

The model predicts the log odds that each node contains main text. Decoding then selects the most likely set of nodes
in which every selected node's parent is also selected. As a result, a paragraph in a rejected comment thread is always
dropped, and a low-scoring wrapper is retained if it contains a high-scoring article.
"""

from itertools import compress, pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, lit, pmod, xxhash64

from contactlake.llm.arrays import iter_text_slices, iter_utf8_texts
from contactlake.llm.boosting import BoostedTrees, fit_trees
from contactlake.llm.dom import (
    CLUTTER,
    MAIN,
    TEXT,
    DomForest,
    compute_node_features,
    parse_pages,
)
from contactlake.llm.frames import limit_arrow_batch_size
from contactlake.llm.layouts import MAIN_TEXT_MARKER, SyntheticLayout

_SLICE_BYTES = 1 << 20
_FILLER_TEXT = "filler " * 90


def train_extractor(
    pages: DataFrame,
    sample_size: int = 150,
    max_sample_chars: int = 200_000,
    n_layouts: int = 600,
) -> BoostedTrees:
    """Train the model without manual labels on a hash-based sample of `sample_size` pages of up to `max_sample_chars`.

    Sampled pages with an `article` or `main` element are weakly labeled from their markup: main text is the text
    inside that element and outside any boilerplate. The sample's prose is also inserted into `n_layouts` synthetic
    pages with known labels, so the model learns to use density and position when the markup is uninformative. If the
    input is empty, the model is trained on the synthetic pages alone.
    """
    sample = parse_pages(_sample_pages(pages, sample_size, max_sample_chars))
    in_main, in_boilerplate = (
        mask[sample.nearest(mask)]
        for mask in (sample.kind == MAIN, sample.plays(CLUTTER))
    )
    has_main_text = (
        sample.subtree_sums((sample.kind == TEXT) & in_main & ~in_boilerplate) > 0
    )
    is_labeled = has_main_text[sample.nearest(sample.depth == 0)]

    prose = [_FILLER_TEXT, *(text for text in sample.texts if text.count(" ") >= 10)]
    rng = Random(0)
    synthetic = parse_pages(
        SyntheticLayout(prose, rng).html() for _ in range(n_layouts)
    )
    has_marker = np.array(
        [text.startswith(MAIN_TEXT_MARKER) for text in synthetic.texts], bool
    )
    features = np.hstack(
        [compute_node_features(sample)[:, is_labeled], compute_node_features(synthetic)]
    )
    return fit_trees(
        features,
        np.concatenate(
            [has_main_text[is_labeled], synthetic.subtree_sums(has_marker) > 0]
        ),
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a `text` column with the main-text blocks of the full `html` in document order, one per line.

    Character references are decoded, and whitespace within a block, including `br` elements, is collapsed to a single
    space. Pages of any length or depth are processed independently without a shuffle, so identical pages produce
    identical text and empty input produces an empty result. Null `html`, or a page with no main text, yields an empty
    string. An existing `text` column is replaced, and all other columns pass through.
    """

    @arrow_udf("string")
    def extract_text(html_pages: pa.Array) -> pa.Array:
        extracted = []
        for chunk in iter_text_slices(html_pages, _SLICE_BYTES):
            forest = parse_pages(
                page.decode(errors="replace")
                for page in iter_utf8_texts(html_pages[chunk])
            )
            is_main_text = select_main_nodes(
                forest, model.log_odds(compute_node_features(forest))
            ) & (forest.kind == TEXT)
            for start, end in pairwise([*forest.roots, len(is_main_text)]):
                extracted.append(
                    "\n".join(
                        compress(
                            forest.texts[start:end], is_main_text[start:end].tolist()
                        )
                    )
                )
        return pa.array(extracted, pa.string())

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn("text", extract_text("html"))


def select_main_nodes(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log odds, subject to every selected node's parent being selected."""
    scores = log_odds.tolist()
    parents = forest.parent.tolist()
    for node in reversed(range(len(scores))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    rejected = np.array(scores) <= 0
    return ~rejected[forest.nearest(rejected)]


def _sample_pages(pages: DataFrame, sample_size: int, max_chars: int) -> list[str]:
    """Sample distinct pages by hash. Pre-filtering keeps each task from returning a full sample of its own."""
    hash_bucket = pmod(xxhash64("html"), lit(pages.count() + 1))
    candidates = (
        pages.select("html")
        .filter((hash_bucket < 2 * sample_size) & (length("html") <= max_chars))
        .distinct()
    )
    return [
        html for [html] in candidates.orderBy(hash_bucket, "html").take(sample_size)
    ]
