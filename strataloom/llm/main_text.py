"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier scores each block from its text, its position in the page and the surrounding tags, roles and
names. No single feature is decisive. The resulting log odds of being content set the block's edge capacity to the
source or the sink. Adjacent blocks and sibling blocks are connected by edges whose weight grows with their proximity in
the DOM tree. The cut therefore keeps a link inside an article and drops a sentence among menus, which a per-block
threshold cannot do.

The classifier needs no hand-labelled pages: it is trained on pages whose markup identifies the article and generalizes
to pages without such markup.
"""

import dataclasses
import operator
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from strataloom.llm.batches import map_texts, sanitize_text
from strataloom.llm.block_features import (
    Features,
    block_features,
    lowest_common_ancestor,
)
from strataloom.llm.min_cut import min_cut_labels
from strataloom.llm.page_blocks import NEUTRAL, Block, Element, read_blocks

# Initial weights. Training is regularized towards them, so they change only where the data supports it.
PRIOR_WEIGHTS = Features(
    constant=-4.5,
    log_length=0.6,
    link_share=-3.5,
    full_stop=0.8,
    headline=14.0,
    region=4.5,
    article=5.0,
    container=2.0,
    elsewhere=-7.0,
    teaser=-9.0,
    furniture=-10.0,
    hinted=-3.0,
)

_NEIGHBOUR_TIE = 2.0
_SIBLING_TIE = 1.0
# Weight multiplier for edges that cross a boilerplate (``furniture``) boundary.
_BORDER_FACTOR = 0.1
_PRIOR_STRENGTH = 20.0
_NEWTON_ITERATIONS = 25


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Map each ``(page_id, url, html)`` row to ``(page_id, url, text)``, joining content blocks with single spaces.

    A page that is null, empty or all boilerplate yields an empty string. A block that costs as much to keep as to drop
    is dropped. There is no shuffle, so null ids and URLs, duplicate rows and empty input pass through.
    Long pages are not truncated, and other columns are ignored.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, weights) for html in htmls.to_pylist()], pa.string()
        )

    return pages.select(
        "page_id", "url", map_texts(extract, "string", "html").alias("text")
    )


def train_block_classifier(
    pages: DataFrame, max_pages: int = 2_000, max_blocks: int = 200_000
) -> tuple[float, ...]:
    """Fit the classifier on about ``max_pages`` pages sampled by hash, using at most ``max_blocks`` of their blocks.

    Labels come from the markup, on pages where it identifies the article. Each block is added a second time with those
    cues removed, so that the model also learns to classify without them. The fit is regularized towards
    ``PRIOR_WEIGHTS``, which is also the result if there are no such pages.
    """

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                example
                for html in batch["html"]
                for example in _build_training_examples(html.as_py())
            ]
            yield pa.record_batch(
                {"example": pa.array(examples, pa.list_(pa.float64()))}
            )

    is_sampled = (
        pmod(xxhash64("page_id", "url"), lit(max(1, pages.count()))) < max_pages
    )
    labelled = (
        pages.filter(is_sampled)
        .select(sanitize_text("html").alias("html"))
        .mapInArrow(label_blocks, "example array<double>")
    )
    sample = (
        labelled.orderBy(xxhash64("example"))
        .limit(max_blocks)
        .toArrow()["example"]
        .combine_chunks()
    )
    examples = sample.flatten().to_numpy().reshape(-1, len(PRIOR_WEIGHTS) + 1)

    # The Hessian of the logistic loss is bounded by X^T X / 4, so Newton steps using that bound cannot overshoot.
    features = examples[:, :-1]
    is_content = examples[:, -1]
    weights = np.array(PRIOR_WEIGHTS)
    hessian_bound = features.T @ features / 4 + _PRIOR_STRENGTH * np.eye(len(weights))
    for _ in range(_NEWTON_ITERATIONS):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - is_content
        weights -= np.linalg.solve(
            hessian_bound,
            features.T @ errors + _PRIOR_STRENGTH * (weights - PRIOR_WEIGHTS),
        )
    return tuple(weights.tolist())


def main_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Extract the main text of a single page."""
    blocks, elements = read_blocks(html)
    features = block_features(blocks, elements)
    log_odds = [sum(map(operator.mul, weights, vector)) for vector in features]
    labels = min_cut_labels(log_odds, _ties(blocks, elements, features))
    content_blocks = (
        indexed_block for indexed_block in enumerate(blocks) if labels[indexed_block[0]]
    )
    return "".join(
        " " * (not block.is_glued or not labels[i - 1]) + block.text
        for i, block in content_blocks
    ).lstrip(" ")


def _build_training_examples(html: str) -> list[tuple[float, ...]]:
    """Return ``(*features, label)`` examples for a page, skipping blocks whose markup is ambiguous."""
    blocks, elements = read_blocks(html)
    features = block_features(blocks, elements)
    if not any(vector.article > 0.75 for vector in features):
        return []
    masked_features = block_features(
        blocks, [dataclasses.replace(element, cue=NEUTRAL) for element in elements]
    )
    examples = []
    for vector, masked_vector in zip(features, masked_features, strict=True):
        is_content = vector.headline or (
            vector.article > 0.75 and not vector.hinted and not vector.teaser
        )
        if is_content or vector.furniture or vector.elsewhere > 0.75:
            examples += [
                (*vector, float(is_content)),
                (*masked_vector, float(is_content)),
            ]
    return examples


def _ties(
    blocks: list[Block], elements: list[Element], features: list[Features]
) -> list[tuple[int, int, float]]:
    """Build weighted edges between blocks that are adjacent in page order and between consecutive siblings.

    Edges that cross a boilerplate boundary are down-weighted. Each block is also connected to the previous block with
    the same ``furniture`` flag, so that an advert does not disconnect the paragraphs around it.
    """

    def edge_weight(left: int, right: int) -> float:
        nodes = blocks[left].element, blocks[right].element
        distance = (
            sum(elements[node].depth for node in nodes)
            - 2 * elements[lowest_common_ancestor(*nodes, elements)].depth
        )
        return _NEIGHBOUR_TIE / max(1, distance - 1) ** 2

    edges, last_by_flag, last_sibling = [], {}, {}
    for i, (block, vector) in enumerate(zip(blocks, features, strict=True)):
        if vector.furniture in last_by_flag:
            edges.append(
                (
                    last_by_flag[vector.furniture],
                    i,
                    edge_weight(last_by_flag[vector.furniture], i),
                )
            )
        if i and features[i - 1].furniture != vector.furniture:
            edges.append((i - 1, i, _BORDER_FACTOR * edge_weight(i - 1, i)))
        sibling_key = elements[block.element].parent, vector.furniture
        if sibling_key in last_sibling:
            edges.append((last_sibling[sibling_key], i, _SIBLING_TIE))
        last_by_flag[vector.furniture] = last_sibling[sibling_key] = i
    return edges
