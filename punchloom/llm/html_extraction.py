"""Extract the main text of web pages using a minimum cut.

A logistic regression classifier scores each text block with its log-odds of being content (see
``html_features``), which sets the capacity of its edge to the source or sink. Edges also connect
blocks that are consecutive or close in the DOM. Max-flow then finds the minimum-cost labelling of
the whole page, which keeps short lines inside an article and drops isolated sentences among menus.
Ties are broken in favour of the labelling with the least content.

Pages are processed independently, with no shuffle or truncation. A page that is null, empty or has
no visible text yields an empty string. Duplicate rows are preserved, and empty input yields empty
output. Other columns are passed through; an existing column with the output name is overwritten.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchloom.llm.html_blocks import HEADING_TAGS, Block, Element, Page, parse_page
from punchloom.llm.html_features import BlockFeatures, block_features
from punchloom.llm.html_marks import BOUNDARY_MARKS
from punchloom.llm.min_cut import min_cut_labels
from punchloom.llm.training import hash_sample, sigmoid
from punchloom.sources.workspace import materialize

# Scale log-odds to integer capacities so that the max-flow computation is exact.
_CAPACITY_SCALE = 100
_NEXT_BLOCK = 25
_AFTER_HEADING = 75
_SAME_PARENT = 75
_SAME_GRANDPARENT = 40

_TRAINING_STEPS, _PRIOR_PULL = 3_000, 0.15

# Fitted with ``train_block_weights`` on pages in many common layouts, using an all-zero prior.
DEFAULT_WEIGHTS = BlockFeatures(
    constant=-5.65,
    length=1.48,
    link_share=0.20,
    ends_sentence=-0.26,
    paragraph=1.40,
    item=2.01,
    heading=3.84,
    notice=-6.52,
    interjection=-10.09,
    text_density=3.90,
    link_density=-4.01,
    group_link_density=-11.75,
    headline=1.79,
    title=2.54,
    in_appendix=-12.31,
    nearness=4.90,
    like_core=0.88,
    in_story=2.26,
    in_content=2.45,
    beside_content=-5.22,
    beside_article=-4.15,
    furniture=-13.60,
    suspect_class=-9.77,
    hint=0.51,
    form=-12.11,
    other_article=-1.80,
    inner_article=-11.89,
    page_header=-6.53,
    byline=-9.87,
    mark_nearness=-3.79,
)


def extract_main_text(
    pages_df: DataFrame,
    weights: BlockFeatures = DEFAULT_WEIGHTS,
    *,
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Return ``pages_df`` with each page's :func:`main_text` in ``output_col``."""

    @F.arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), weights) for html in html_batch], pa.string()
        )

    return pages_df.withColumn(output_col, main_text_udf(F.make_valid_utf8(html_col)))


def main_text(html: str | None, weights: BlockFeatures = DEFAULT_WEIGHTS) -> str:
    """Return the content blocks in document order, separated by blank lines.

    HTML entities are decoded and whitespace is normalized.
    """
    page = parse_page(html)
    return page.text(
        min_cut_labels(score_blocks(page, weights), block_edges(page.blocks))
    )


def score_blocks(page: Page, weights: BlockFeatures = DEFAULT_WEIGHTS) -> list[int]:
    """Return each block's classifier score as an integer capacity; positive means content."""
    return [
        round(_CAPACITY_SCALE * math.sumprod(weights, features))
        for features in block_features(page)
    ]


def block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges between neighbouring blocks.

    Each block connects to the previous block and to the most recent one under its parent or,
    failing that, its grandparent.
    """
    last_index_by_ancestor: dict[Element, int] = {}
    for index, block in enumerate(blocks):
        if index:
            follows_heading = blocks[index - 1].element.tag in HEADING_TAGS
            yield index - 1, index, _AFTER_HEADING if follows_heading else _NEXT_BLOCK
        parent = _grouping_element(block.element)
        grandparent = _grouping_element(parent)
        if parent in last_index_by_ancestor:
            yield last_index_by_ancestor[parent], index, _SAME_PARENT
        elif grandparent in last_index_by_ancestor:
            yield last_index_by_ancestor[grandparent], index, _SAME_GRANDPARENT
        last_index_by_ancestor[parent] = last_index_by_ancestor[grandparent] = index


def _grouping_element(element: Element) -> Element:
    """Return the parent, stopping at the root or a boundary mark, where labels likely change."""
    return element if element.marks & BOUNDARY_MARKS else element.parent or element


def train_block_weights(
    pages_df: DataFrame,
    *,
    html_col: str = "html",
    text_col: str = "text",
    prior: BlockFeatures = DEFAULT_WEIGHTS,
    max_blocks: int = 200_000,
) -> BlockFeatures:
    """Fit the classifier on pages labelled with their main text (blocks separated by blank lines).

    Trains on a sample of at most ``max_blocks`` blocks, regularizing the weights towards ``prior``.
    Pages with null text are skipped, and duplicate pages count once.
    """

    @F.udf(returnType="array<array<double>>", useArrow=True)
    def labelled_blocks_udf(html: str | None, text: str) -> list[list[float]]:
        return labelled_blocks(html, text)

    labelled_df = pages_df.filter(F.col(text_col).isNotNull())
    blocks_df = labelled_df.select(
        F.xxhash64(html_col), F.posexplode(labelled_blocks_udf(html_col, text_col))
    )
    blocks_df = blocks_df.toDF("page", "number", "block").selectExpr(
        "(page, number) AS place", "block"
    )
    sample = hash_sample(
        materialize(blocks_df.distinct()), "place", max_blocks
    ).toArrow()
    return fit_blocks(sample["block"].combine_chunks().flatten().to_numpy(), prior)


def labelled_blocks(html: str | None, text: str) -> list[list[float]]:
    """Return ``[label, *features]`` per block, labelled 1 if it is a paragraph of ``text``."""
    page = parse_page(html)
    content_paragraphs = set(text.split("\n\n"))
    labels = (block.text in content_paragraphs for block in page.blocks)
    return [
        list(map(float, (label, *row)))
        for label, row in zip(labels, block_features(page))
    ]


def fit_blocks(blocks: np.ndarray, prior: BlockFeatures) -> BlockFeatures:
    """Fit logistic regression on :func:`labelled_blocks` rows, L2-regularized towards ``prior``."""
    examples = blocks.reshape(-1, 1 + len(prior))
    labels = examples[:, 0]
    features = examples[:, 1:]
    weights = np.array(prior, float)
    # The curvature of the logistic loss is at most 1/4, so these steps never overshoot.
    preconditioner = np.linalg.inv(
        features.T @ features / 4 + _PRIOR_PULL * np.eye(len(prior))
    )
    prev_weights = weights
    for step in range(_TRAINING_STEPS):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        gradient = features.T @ (
            sigmoid(features @ lookahead) - labels
        ) + _PRIOR_PULL * (lookahead - prior)
        prev_weights = weights
        weights = lookahead - preconditioner @ gradient
    return BlockFeatures(*weights.tolist())
