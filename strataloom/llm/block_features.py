"""Numeric features for classifying a page's blocks, extracted from its text and markup."""

import math
from collections.abc import Callable
from typing import NamedTuple

from strataloom.llm.page_blocks import (
    ARTICLE,
    CONTAINER,
    FURNITURE,
    HINTED,
    MAYBE_WRAPPER,
    Block,
    Element,
)

_PARAGRAPH_TAGS = frozenset(
    "blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_TEASER_LENGTH = 100


class Features(NamedTuple):
    """A block's feature vector, or the corresponding weights. All features except ``log_length`` are in [0, 1].

    ``article`` and ``container`` are the largest fraction of the page's prose in an enclosing element with that cue.
    ``elsewhere`` is the margin by which another such element exceeds that fraction. ``region`` is high near the densest
    paragraphs and throughout the article. ``teaser`` indicates an ``<article>`` that is small relative to the main
    content. ``furniture`` means that a tag, role or name marks the block as boilerplate, and ``hinted`` that a name
    suggests it may be.
    """

    constant: float
    log_length: float
    link_share: float
    full_stop: float
    headline: float
    region: float
    article: float
    container: float
    elsewhere: float
    teaser: float
    furniture: float
    hinted: float


def block_features(blocks: list[Block], elements: list[Element]) -> list[Features]:
    """Compute the feature vector of every block on a page."""
    is_boilerplate = _flag_boilerplate(blocks, elements)
    prose_lengths = _prose_by_element(
        [block for block in blocks if not is_boilerplate[block.element]], elements
    )
    subtree_prose = _subtree_totals(prose_lengths, elements)
    paragraph_prose = _paragraph_prose_totals(prose_lengths, elements)
    max_prose = max(*paragraph_prose, 1.0)
    headline = _find_headline(
        blocks, elements, is_boilerplate, paragraph_prose.index(max(paragraph_prose))
    )
    has_headline = _subtree_totals(
        [index == headline for index in range(len(elements))], elements
    )

    def prose_share(index: int) -> float:
        """Return the element's share of prose, boosted if it has the headline, which signals even short main content."""
        return 1 - (1 - subtree_prose[index] / max(subtree_prose[0], 1.0)) * (
            0.2 if has_headline[index] else 1.0
        )

    def ancestor_max(score_fn: Callable[[int, Element], float]) -> list[float]:
        return _max_over_ancestors(
            [float(score_fn(*item)) for item in enumerate(elements)], elements
        )

    article, container = (
        ancestor_max(lambda i, e, cue=cue: e.cue == cue and prose_share(i))
        for cue in (ARTICLE, CONTAINER)
    )
    region = ancestor_max(
        lambda i, _: max(paragraph_prose[i] / max_prose, article[i], container[i] / 2)
    )
    teaser = ancestor_max(
        lambda i, e: e.tag == "article"
        and not has_headline[i]
        and max(0, 1 - 3 * subtree_prose[i] / max_prose)
    )
    hinted = ancestor_max(lambda _, e: e.cue == HINTED)
    best_article = max(article)
    best_container = max(container)

    def extract_features(block: Block) -> Features:
        index = block.element
        elsewhere = max(
            best_article - article[index],
            best_container - container[index] - article[index],
        )
        # Structural features apply to prose: zero them for boilerplate, and down-weight links and secondary content.
        weight = (
            0.0
            if is_boilerplate[index]
            else (1 - 0.7 * block.link_share) * (1 - max(teaser[index], elsewhere))
        )
        textual = (
            math.log(len(block.text)),
            block.link_share,
            float(block.text[-1] in ".!?。"),
            float(index == headline),
        )
        structural = (
            weight * region[index],
            weight * article[index],
            weight * container[index],
        )
        return Features(
            1.0,
            *textual,
            *structural,
            elsewhere,
            teaser[index],
            float(is_boilerplate[index]),
            hinted[index]
        )

    return [*map(extract_features, blocks)]


def lowest_common_ancestor(left: int, right: int, elements: list[Element]) -> int:
    """Return the index of the deepest element whose subtree contains both elements."""
    while left != right:
        left, right = elements[max(left, right)].parent, min(left, right)
    return left


def _flag_boilerplate(blocks: list[Block], elements: list[Element]) -> list[bool]:
    """Flag subtrees marked as boilerplate, except wrappers of the main content, such as a page-wide form.

    A wrapper contains either ``<main>``, or an article or heading and more prose than lies outside all marked elements.
    """
    is_marked = [element.cue in (FURNITURE, MAYBE_WRAPPER) for element in elements]
    is_unmarked = [not marked for marked in is_marked].__getitem__
    own_prose = _subtree_totals(
        _prose_by_element(blocks, elements), elements, is_unmarked
    )
    has_content = _subtree_totals(
        [element.cue >= CONTAINER for element in elements], elements
    )
    has_subtitle = _subtree_totals(
        [element.tag in ("h2", "h3") for element in elements], elements
    )
    has_title = _subtree_totals([element.tag == "h1" for element in elements], elements)
    has_article_title = _subtree_totals(
        [element.tag == "h1" and element.in_article for element in elements],
        elements,
        is_unmarked,
    )[0]
    has_article = _subtree_totals(
        [element.cue == ARTICLE for element in elements], elements, is_unmarked
    )[0]

    def is_wrapper_candidate(index: int) -> bool:
        element = elements[index]
        min_ratio = (
            1
            if element.cue == MAYBE_WRAPPER and has_content[index] + has_title[index]
            else 4
        )
        if (
            not is_marked[index]
            or has_article_title
            or own_prose[index] <= min_ratio * own_prose[0]
        ):
            return False
        if has_title[index]:
            return element.tag not in ("header", "nav")
        if has_article:
            return (
                element.cue == MAYBE_WRAPPER
                and has_content[index]
                and own_prose[0] <= _TEASER_LENGTH
            )
        return (
            element.cue == MAYBE_WRAPPER
            and has_content[index] + has_subtitle[index] > 0
        )

    content_root = max(
        filter(is_wrapper_candidate, range(len(elements))),
        key=own_prose.__getitem__,
        default=None,
    )
    is_wrapper = _subtree_totals(
        [
            index == content_root or element.tag == "main"
            for index, element in enumerate(elements)
        ],
        elements,
    )
    return _max_over_ancestors(
        [
            marked and not wrapper
            for marked, wrapper in zip(is_marked, is_wrapper, strict=True)
        ],
        elements,
    )


def _find_headline(
    blocks: list[Block],
    elements: list[Element],
    is_boilerplate: list[bool],
    densest_index: int,
) -> int | None:
    """Find the ``<h1>`` closest to the densest paragraphs or inside an article, which rules out the site name."""
    in_article = _max_over_ancestors(
        [element.cue == ARTICLE for element in elements], elements
    )

    def score_heading(heading: int) -> int:
        ancestor = elements[lowest_common_ancestor(heading, densest_index, elements)]
        return in_article[heading] + (
            0 if ancestor.tag in ("", "html", "body") else 2 * ancestor.depth
        )

    candidates = (
        block.element for block in blocks if not is_boilerplate[block.element]
    )
    return max(
        (i for i in candidates if elements[i].tag == "h1" and score_heading(i)),
        key=score_heading,
        default=None,
    )


def _prose_by_element(blocks: list[Block], elements: list[Element]) -> list[float]:
    prose_lengths = [0.0] * len(elements)
    for block in blocks:
        prose_lengths[block.element] += len(block.text) * (1 - block.link_share)
    return prose_lengths


def _subtree_totals(
    values: list,
    elements: list[Element],
    should_propagate: Callable[[int], bool] | None = None,
) -> list:
    """Sum values over each element's subtree. Elements that fail ``should_propagate`` add nothing to their parent."""
    totals = list(values)
    for index in filter(should_propagate, range(len(elements) - 1, 0, -1)):
        totals[elements[index].parent] += totals[index]
    return totals


def _paragraph_prose_totals(
    prose_lengths: list[float], elements: list[Element]
) -> list[float]:
    """Return the total prose length of each element's own paragraphs, lists and headings."""
    parents = {element.parent for element in elements}
    is_paragraph = [
        element.tag in _PARAGRAPH_TAGS or index not in parents
        for index, element in enumerate(elements)
    ]
    totals = _subtree_totals(prose_lengths, elements, is_paragraph.__getitem__)
    return [
        0.0 if paragraph else total
        for paragraph, total in zip(is_paragraph, totals, strict=True)
    ]


def _max_over_ancestors(values: list, elements: list[Element]) -> list:
    """Replace each element's value, in place, with the maximum over the element and its ancestors."""
    for index, element in enumerate(elements):
        if values[element.parent] > values[index]:
            values[index] = values[element.parent]
    return values
