"""Extract the main text of web pages by jointly labelling each page's blocks with a minimum cut.

A logistic classifier estimates each block's log odds of being content from its shape features and markup hints. The
log odds become the capacity of the block's edge to the source or sink. Smoothness edges between consecutive blocks and
between DOM siblings penalize differing labels. As a result, a short line or standalone link inside an article is kept,
while a sentence surrounded by menus is dropped as boilerplate.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adtrail.llm.frames import deterministic_uniform, sanitize_text
from adtrail.llm.html_blocks import (
    LIST_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    read_blocks,
)
from adtrail.llm.min_cut import source_side
from adtrail.llm.tasks import bounded_batches, map_arrow_batches

BATCH_BYTES = 4 * 2**20

# Log-odds contribution of each shape feature before training.
PRIOR_WEIGHTS = {
    "any block": -3.0,
    "inside the element with most of the prose": 4.5,
    "paragraph or heading": 1.0,
    "title": 2.5,
    "ends a sentence": 0.5,
    "under 30 characters": -0.5,
    "over 120 characters": 1.0,
    "a third linked": -2.0,
    "nearly all linked": -4.0,
}
PRIOR_STRENGTH = 0.1

# Log-odds contribution of markup hints. The shape score is capped so that it never outweighs boilerplate markup.
IN_ARTICLE = 3.0
OUTSIDE_ARTICLE = -2.0
IN_SURROUNDINGS = -12.0
MAX_SHAPE_LOG_ODDS = 4.0

# Cut penalties for adjacent blocks (decreasing with tree distance) and for non-adjacent siblings.
ADJACENCY, KINSHIP = 1.2, 0.6
_MAX_TREE_DISTANCE = 12
_DOMINANT_FRACTION = 0.8
_CAPACITY_SCALE = 100


def fit_block_classifier(pages_df: DataFrame, sample_size: int = 2000) -> list[float]:
    """Fit the shape feature weights on about ``sample_size`` rows of ``pages_df`` (``page_id``, ``html``).

    Training is weakly supervised: blocks marked up as article or boilerplate provide the labels for classifying blocks
    without markup hints. The weights are regularized towards ``PRIOR_WEIGHTS``, and equal them if no block is labelled.
    """
    sample_df = pages_df.filter(
        deterministic_uniform("page_id") < sample_size / max(pages_df.count(), 1)
    ).select(sanitize_text("html"))
    examples_df = map_arrow_batches(
        sample_df, _weakly_labelled_features, "shape array<boolean>, is_content boolean"
    )
    # The features are binary, so there are at most a thousand distinct examples to collect.
    example_counts = examples_df.groupBy("shape", "is_content").count().collect()
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    if not example_counts:
        return prior.tolist()
    features, labels, counts = (
        np.array(column, float) for column in zip(*sorted(example_counts))
    )
    sample_weights = counts / counts.sum()
    weights = prior.copy()
    for _ in range(500):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        weights -= 0.5 * (
            features.T @ (sample_weights * errors) + PRIOR_STRENGTH * (weights - prior)
        )
    return weights.tolist()


def extract_main_text(
    pages_df: DataFrame, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> DataFrame:
    """Return ``page_id``, ``url`` and the content ``blocks`` extracted from each page's ``html``, in document order.

    Character references are decoded and whitespace is collapsed. Pages are parsed in full regardless of length or
    depth, without a shuffle. Null, empty and boilerplate-only pages have no blocks, and a block is dropped if both
    labels have the same cost. Null IDs, null URLs and duplicate rows are passed through.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in bounded_batches(batches, "html", BATCH_BYTES):
            blocks = [
                extract_content_blocks(html, weights)
                for html in batch["html"].to_pylist()
            ]
            yield batch["page_id"], batch["url"], pa.array(
                blocks, pa.list_(pa.string())
            )

    schema = "page_id long, url string, blocks array<string>"
    return map_arrow_batches(
        pages_df.select("page_id", "url", sanitize_text("html")),
        extract_batches,
        schema,
    )


def extract_content_blocks(
    html: str, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> list[str]:
    """Return the text of each block in a page that the minimum cut labels as content."""
    blocks, elements = read_blocks(html)
    if not blocks:
        return []
    content = _find_main_content(blocks, elements)
    log_odds = np.minimum(
        np.array([_shape_features(block, content) for block in blocks])
        @ np.array(weights),
        MAX_SHAPE_LOG_ODDS,
    )
    log_odds += _markup_log_odds(blocks, elements, content)
    is_content = source_side(
        np.rint(log_odds * _CAPACITY_SCALE).astype(int).tolist(),
        _smoothness_edges(blocks),
    )
    return [block.text for block, keep in zip(blocks, is_content) if keep]


def _weakly_labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in bounded_batches(batches, "html", BATCH_BYTES):
        features, labels = [], []
        for blocks, elements in map(read_blocks, batch["html"].to_pylist()):
            content = _find_main_content(blocks, elements)
            for block in blocks:
                if block.element.in_article or block.element.in_surroundings:
                    features.append(_shape_features(block, content))
                    labels.append(block.element.in_article)
        yield features, labels


def _shape_features(block: Block, content: dict[Element, None]) -> list[bool]:
    """Return the block's feature vector, in ``PRIOR_WEIGHTS`` order."""
    return [
        True,
        block.element in content,
        block.element.tag in PARAGRAPH_TAGS,
        block.element.tag == "h1",
        block.text.rstrip("\"')”’»").endswith((".", "!", "?", "…", "。")),
        len(block.text) < 30,
        len(block.text) > 120,
        block.link_share > 1 / 3,
        block.link_share > _DOMINANT_FRACTION,
    ]


def _find_main_content(
    blocks: list[Block], elements: list[Element]
) -> dict[Element, None]:
    """Return the container with the best text score, siblings that continue it, their descendants, then its title."""
    blocks = [block for block in blocks if not block.element.in_surroundings]
    sibling_counts = Counter(map(_sibling_key, {block.element for block in blocks}))
    scores = Counter()
    link_containers = set()
    paths = [
        list(
            islice(
                _ancestor_containers(
                    block, sibling_counts[_sibling_key(block.element)] > 1
                ),
                3,
            )
        )
        for block in blocks
    ]
    titles = (
        (block.element, ancestors[0])
        for block, ancestors in zip(blocks, paths[1:])
        if block.element.tag == "h1"
    )
    title, container_after_title = next(titles, (None, None))
    for block, ancestors in zip(blocks, paths):
        # Boost text inside article markup and text in the container that follows the title.
        boost = 3 ** (
            block.element.in_article + (ancestors[0] is container_after_title)
        )
        for distance, container in enumerate(ancestors):
            scores[container] += (
                len(block.text) * (1 - block.link_share) * boost / 2**distance
            )
        link_containers.update(
            ancestors if block.link_share > _DOMINANT_FRACTION else ()
        )
    best = max(scores, key=scores.get, default=None)
    if best is None:
        return {}
    is_complete = best.holds_title or best.tag in ("article", "td")
    siblings = (
        []
        if is_complete
        else [
            other
            for other in scores.keys() - link_containers
            if _sibling_key(other) == _sibling_key(best)
        ]
    )
    content = _collect_subtrees(
        {
            best,
            *(sibling for sibling in siblings if 5 * scores[sibling] > scores[best]),
        },
        elements,
    )
    return content | {title: None} if best is container_after_title else content


def _sibling_key(element: Element) -> tuple:
    return element.parent, element.tag, element.classes


def _ancestor_containers(block: Block, has_similar_siblings: bool) -> Iterator[Element]:
    """Yield a block's containers, innermost first. The page itself is only yielded if there is no other container."""
    container = block.element
    # Treat repeated text-only sibling divs as paragraphs.
    if (
        has_similar_siblings
        and container.tag == "div"
        and container.chars == len(block.text)
    ):
        container = container.parent
    while container.tag in PARAGRAPH_TAGS:
        container = container.parent
    # Table cells with paragraphs or long text are layout containers. Other cells and list items belong to their parent.
    while container.tag in LIST_TAGS and not (
        container.tag == "td"
        and (container is not block.element or container.chars > 200)
    ):
        container = container.parent
    yield container
    while (container := container.parent) and container.tag not in ("body", "html", ""):
        yield container


def _collect_subtrees(
    roots: set[Element], elements: list[Element]
) -> dict[Element, None]:
    subtree_elements = {}
    for element in elements:
        if element in roots or element.parent in subtree_elements:
            subtree_elements[element] = None
    return subtree_elements


def _markup_log_odds(
    blocks: list[Block], elements: list[Element], content: dict[Element, None]
) -> list[float]:
    """Return each block's log-odds contribution from markup hints.

    Teasers and page wrappers also use article markup, so only the nearest marker enclosing the main content is used.
    """
    markers, element = [], next(iter(content), None)
    while element:
        markers += [element] * element.marks_article
        element = element.parent
    article_tags = [marker for marker in markers if marker.tag == "article"]
    article = _collect_subtrees(set((article_tags or markers)[:1]), elements)
    outside_score = OUTSIDE_ARTICLE if article_tags else 0.0
    return [
        (
            IN_SURROUNDINGS
            if block.element.in_surroundings
            else IN_ARTICLE if block.element in article else outside_score
        )
        for block in blocks
    ]


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    last_sibling = {}
    for index, block in enumerate(blocks):
        if index:
            distance = max(
                1, _tree_distance(blocks[index - 1].element, block.element) - 1
            )
            yield index - 1, index, round(ADJACENCY * _CAPACITY_SCALE / distance)
        group_key = block.element.parent, block.element.tag
        if last_sibling.get(group_key, index) < index - 1:
            yield last_sibling[group_key], index, round(KINSHIP * _CAPACITY_SCALE)
        last_sibling[group_key] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
