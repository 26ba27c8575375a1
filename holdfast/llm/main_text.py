"""Extract the main text of web pages using tag-path ratios.

Content is concentrated in long, punctuated blocks on a few root-to-leaf tag paths. For each path in a page, the
length and punctuation count of its non-link text are summed and averaged per block. These features are smoothed
over neighbouring paths, so that headings and lists stay with their paragraphs, and combined into one score. Paths
scoring close enough to the page's maximum are classified as content. Pages are independent, so no shuffle is needed.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.batches import slice_text_batches
from holdfast.llm.html_blocks import Block, Element, parse_page

# Layout containers that split a page into regions. All other tags structure the text within a region.
LAYOUT_TAGS = frozenset(("html", "main", "article", "div", "section", "form"))
PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
SMOOTHING = 0.75
# A headline that covers less than this fraction of the page's text is assumed to be the site name.
MIN_CONTENT_SHARE = 0.05
# Weights for paths outside the content region, depending on whether that region is an article or main element.
OUTSIDE_ARTICLE, OUTSIDE_DIVISION = 0.005, 0.2


class ElementContext(NamedTuple):
    """An element's layout container, and whether it is inside boilerplate, a content region or an article."""

    division: int
    furniture: bool
    at_home: bool
    in_article: bool


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _count_subtree_chars(elements: list[Element], blocks: Iterable[Block]) -> Counter:
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text) - block.linked
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
    return char_counts


def _find_elements_containing(elements: list[Element], *tags: str) -> set[Element]:
    """Return the elements that match any of `tags`, along with their ancestors."""
    matches = set()
    for element in reversed(elements):
        if element.tag in tags or element in matches:
            matches |= {element, element.parent or element}
    return matches


def _find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Find boilerplate elements and their descendants, exempting wrappers around an h1 or main and most of the text."""
    char_counts = _count_subtree_chars(elements, blocks)
    wrappers = _find_elements_containing(elements, "h1", "main")
    boilerplate = set()
    for element in elements:
        wraps_page = (
            element in wrappers
            and element.tag != "header"
            and 2 * char_counts[element] > char_counts[elements[0]]
        )
        if element.parent in boilerplate or (element.furniture and not wraps_page):
            boilerplate.add(element)
    return boilerplate


def _find_headline(blocks: list[Block]) -> Element | None:
    """Return the h1 heading followed by the most text, falling back to h2 if there is no h1."""
    heading_tag = "h1" if any(block.element.tag == "h1" for block in blocks) else "h2"
    chars_by_heading, heading = Counter(), None
    for block in blocks:
        heading = block.element if block.element.tag == heading_tag else heading
        chars_by_heading[heading] += len(block.text) - block.linked
    return max(filter(None, chars_by_heading), key=chars_by_heading.get, default=None)


def _find_largest_text_element(blocks: list[Block]) -> Iterator[Element]:
    """Yield the element with the most text in its own blocks. A container's text also counts half towards its parent."""
    char_counts = Counter()
    for element, text, link_chars in blocks:
        is_layout = element.tag in LAYOUT_TAGS
        char_counts[element] += (len(text) - link_chars) * is_layout
        char_counts[element.parent or element] += (len(text) - link_chars) / (
            1 + is_layout
        )
    return (element for element, _ in char_counts.most_common(1))


def _find_content_regions(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Find the likely content regions: the article, the headline's container, or the element with the most text."""
    char_counts = _count_subtree_chars(
        elements, (block for block in blocks if block.element.tag not in ("h1", "h2"))
    )
    headline_path = [*_iter_self_and_ancestors(_find_headline(blocks))][:-1]
    semantic_elements = (
        element
        for element in elements
        if element.tag in ("article", "main") and char_counts[element]
    )
    candidates = chain(
        (element for element in headline_path if element.tag == "article"),
        (
            element
            for element in headline_path
            if char_counts[element] > MIN_CONTENT_SHARE * char_counts[elements[0]]
        ),
        sorted(semantic_elements, key=char_counts.__getitem__, reverse=True),
        _find_largest_text_element(blocks),
    )
    main_region = next(candidates, elements[0])
    if main_region.tag == "article":
        return {main_region}
    # Content may be split across several elements with the same tag path.
    with_heading = _find_elements_containing(
        elements, *(headline.tag for headline in headline_path[:1])
    )
    same_path_regions = (
        region for region in elements if region.path == main_region.path
    )
    return {
        region
        for region in same_path_regions
        if region.tag == "section"
        or (region in with_heading) == (main_region in with_heading)
    }


def _places(
    elements: list[Element], blocks: list[Block]
) -> tuple[dict[Element, ElementContext], float]:
    """Return each element's context and the weight for paths outside the content regions."""
    boilerplate = _find_boilerplate(elements, blocks)
    content_regions = _find_content_regions(
        elements, [block for block in blocks if block.element not in boilerplate]
    )
    parents = {element.parent for element in elements}
    contexts = {None: ElementContext(0, False, False, False)}
    for element in elements:
        parent_context = contexts[element.parent]
        # A table cell with block-level children is a layout container. An article counts as a single container.
        is_layout = element.tag in LAYOUT_TAGS or (
            element.tag == "td" and element in parents
        )
        starts_container = is_layout and not parent_context.in_article
        in_content = parent_context.at_home or element in content_regions
        in_article = parent_context.in_article or element.tag == "article"
        contexts[element] = ElementContext(
            element.path if starts_container else parent_context.division,
            element in boilerplate,
            in_content,
            in_article,
        )
    return contexts, (
        OUTSIDE_ARTICLE
        if any(region.tag in ("article", "main") for region in content_regions)
        else OUTSIDE_DIVISION
    )


def _geometric_mean(features: np.ndarray) -> np.ndarray:
    return features.prod(axis=1) ** (1 / features.shape[1])


def _smooth_features(
    features: np.ndarray,
    container_ids: np.ndarray,
    path_ids: np.ndarray,
    is_headline: np.ndarray,
) -> np.ndarray:
    """Smooth each path's features towards the maximum values in its layout container.

    Paths entirely between the headline and the last high-scoring container use the top-scoring container instead.
    """
    max_features = np.zeros((container_ids.max() + 1, features.shape[1]))
    np.maximum.at(max_features, container_ids, features)
    targets = max_features[container_ids]
    container_scores = _geometric_mean(max_features)
    first, last = np.flatnonzero(
        (2 * container_scores[container_ids[path_ids]] >= container_scores.max())
        | is_headline
    )[[0, -1]]
    enclosed_paths = np.setdiff1d(
        path_ids[first : last + 1], np.append(path_ids[:first], path_ids[last + 1 :])
    )
    targets[enclosed_paths] = max_features[container_scores.argmax()]
    return (1 - SMOOTHING) * features + SMOOTHING * targets


def _numbered(keys: Iterable) -> np.ndarray:
    ids_by_key = {}
    return np.array([ids_by_key.setdefault(key, len(ids_by_key)) for key in keys])


def extract_page_text(page: str, threshold: float = 0.35) -> str:
    """Return the space-joined text of blocks whose path scores at least `threshold` times the page's best score."""
    elements, blocks = parse_page(page)
    contexts, outside_weight = _places(elements, blocks)
    blocks = [block for block in blocks if not contexts[block.element].furniture]
    if not blocks:
        return ""
    path_keys = [(block.element.path, contexts[block.element]) for block in blocks]
    path_ids = _numbered(path_keys)
    path_contexts = [context for _, context in dict.fromkeys(path_keys)]
    block_counts = np.bincount(path_ids)
    char_counts = np.bincount(path_ids, [len(block.text) for block in blocks])
    non_link_ratio = (
        1
        - np.bincount(
            path_ids, [block.linked * (block.element.tag != "h1") for block in blocks]
        )
        / char_counts
    )
    punct_counts = (
        np.bincount(
            path_ids, [len(PUNCTUATION.findall(block.text)) for block in blocks]
        )
        + 1
    )
    weights = non_link_ratio * [
        1 if context.at_home else outside_weight for context in path_contexts
    ]
    features = (
        np.stack(
            [
                char_counts,
                char_counts / block_counts,
                punct_counts,
                punct_counts / block_counts,
            ],
            axis=1,
        )
        * weights[:, None]
    )
    container_ids = _numbered(
        (context.division, context.at_home) for context in path_contexts
    )
    headline = _find_headline(blocks)
    is_headline = np.array(
        [block.element is headline and contexts[headline].at_home for block in blocks]
    )
    scores = (
        _geometric_mean(
            _smooth_features(features, container_ids, path_ids, is_headline)
        )
        * non_link_ratio
    )
    is_content = (scores > 0) & (scores >= threshold * scores.max())
    return " ".join(
        block.text for block, path_id in zip(blocks, path_ids) if is_content[path_id]
    )


def extract_main_text(pages: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Return `page_id`, `url`, the main `text` of `html` and `n_chars` for each row of `pages`, including duplicates.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles, and elements marked
    as a menu, header, footer, sidebar, notice, advert, form or comment are always excluded. A page that is null,
    empty, or contains only boilerplate and links yields empty text. The threshold is inclusive.
    Null IDs and URLs are passed through, and other columns are ignored.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            main_texts = pa.array(
                [
                    extract_page_text(page, threshold)
                    for page in batch["text"].to_pylist()
                ],
                pa.string(),
            )
            yield batch.drop_columns(["text"]).append_column("text", main_texts)

    html_df = pages.selectExpr(
        "page_id", "url", "make_valid_utf8(coalesce(CAST(html AS string), '')) AS text"
    )
    return html_df.mapInArrow(extract_batches, html_df.schema).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
