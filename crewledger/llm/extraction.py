"""Extract the main text of web pages by scoring their DOM elements."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.llm.columns import (
    hidden_name,
    sanitize_text,
    restore_input_columns,
    with_working_columns,
)
from crewledger.llm.page_tree import (
    COMPOUND_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_page,
)

# Fraction of a paragraph's score propagated to each ancestor, starting with its container.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CONTENT_BONUS = 25
_SIMILAR_SIBLING_THRESHOLD = 0.2
_OTHER_SIBLING_THRESHOLD = 0.75
_MAX_LINK_DENSITY = 0.5
_TEXT_STRUCTURE_TAGS = PARAGRAPH_TAGS | COMPOUND_TAGS | {"tbody", "tr"}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with the article ``text`` and its length, ``n_chars``.

    Boilerplate such as menus, notices, adverts and comments is removed first. Each remaining
    paragraph is scored by length and comma count. Scores are propagated to ancestors and discounted
    by link density. The top-scoring container is kept, along with siblings that continue the
    article. HTML entities are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line.

    Returns one row per input row, including duplicates, without a shuffle. Pages that are null,
    empty or have no article produce an empty string. There is no limit on page size or nesting
    depth. Ties go to the first container. Other columns are preserved unless an added column has
    the same name.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py()) for html in column), pa.string()
        )

    texts = with_working_columns(pages, text=extract(sanitize_text("html"))).drop(
        hidden_name("html")
    )
    return restore_input_columns(
        texts.withColumn("n_chars", F.length("text").cast("long")), "text", "n_chars"
    )


def extract_page_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_page(html)
    blocks = _remove_boilerplate(elements, blocks)
    char_counts = _subtree_sums(elements, blocks, [len(block.text) for block in blocks])
    link_char_counts = _subtree_sums(
        elements, blocks, [block.link_chars for block in blocks]
    )
    link_densities = [
        link_chars / max(total, 1)
        for link_chars, total in zip(link_char_counts, char_counts)
    ]
    block_scores = [_score_text(block.text) for block in blocks]
    element_scores = _score_elements(elements, blocks, block_scores)
    best_idx = max(
        range(len(elements)),
        key=lambda idx: element_scores[idx] * (1 - link_densities[idx]),
    )
    best_idx = _expand_to_container(elements, char_counts, best_idx)

    subtree_scores = _subtree_sums(elements, blocks, block_scores)
    net_scores = [
        score * (1 - density) for score, density in zip(subtree_scores, link_densities)
    ]
    prose_counts = _subtree_sums(elements, blocks, list(map(_is_prose, blocks)))
    keep_mask: list[bool] = []
    for idx, element in enumerate(elements):
        is_link_list = link_densities[idx] > _MAX_LINK_DENSITY and not prose_counts[idx]
        if element.parent == elements[best_idx].parent:
            is_selected = idx == best_idx or net_scores[idx] >= net_scores[
                best_idx
            ] * _get_sibling_threshold(element, elements[best_idx])
            keep_mask.append(is_selected and not is_link_list)
        else:
            is_parent_kept = idx > 0 and keep_mask[element.parent]
            keep_mask.append(
                is_parent_kept and (element.tag in PARAGRAPH_TAGS or not is_link_list)
            )
    return "\n\n".join(block.text for block in blocks if keep_mask[block.element])


def _is_prose(block: Block) -> bool:
    num_chars = len(block.text)
    return (
        num_chars >= _FULL_PARAGRAPH_CHARS
        and block.link_chars <= _MAX_LINK_DENSITY * num_chars
    )


def _score_text(text: str) -> float:
    num_commas = sum(map(text.count, ",،、，"))
    return (
        min(len(text) / _FULL_PARAGRAPH_CHARS, 1) + num_commas + min(len(text) / 100, 3)
    )


def _score_elements(
    elements: list[Element], blocks: list[Block], block_scores: list[float]
) -> list[float]:
    """Propagate each block's score to its ancestors and boost elements marked as content."""
    scores = [0.0] * len(elements)
    for block, block_score in zip(blocks, block_scores):
        block_element = elements[block.element]
        idx = (
            block_element.parent
            if block_element.tag in PARAGRAPH_TAGS
            else block.element
        )
        for weight in _ANCESTOR_WEIGHTS:
            if idx >= 0:
                scores[idx] += weight * block_score
                idx = elements[idx].parent
    for idx, element in enumerate(elements):
        if element.tag == "article" and scores[idx]:
            scores[idx] += _CONTENT_BONUS
        elif element.content:
            scores[idx] += min(_CONTENT_BONUS, 3 * scores[idx])
    return scores


def _subtree_sums(elements: list[Element], blocks: list[Block], values: list) -> list:
    """Sum per-block values over each element's subtree."""
    sums = [0] * len(elements)
    for block, value in zip(blocks, values):
        sums[block.element] += value
    for idx in range(len(elements) - 1, 0, -1):
        sums[elements[idx].parent] += sums[idx]
    return sums


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks inside boilerplate elements.

    A form or an element with a boilerplate class name may wrap the whole page. Such an element is
    kept if it contains the ``main`` element, or an ``h1`` and most of the plain text.
    """
    title_mask = [elements[block.element].tag == "h1" for block in blocks]
    plain_chars = [
        0 if is_title else len(b.text) - b.link_chars
        for b, is_title in zip(blocks, title_mask)
    ]
    title_counts = _subtree_sums(elements, blocks, title_mask)
    char_counts = _subtree_sums(elements, blocks, plain_chars)
    wrapper_mask = [
        num_titles > 0 and 2 * size > char_counts[0]
        for num_titles, size in zip(title_counts, char_counts)
    ]
    idx = next(
        (idx for idx, element in enumerate(elements) if element.tag == "main"), 0
    )
    while idx > 0:
        wrapper_mask[idx], idx = True, elements[idx].parent

    prune_mask = [False]
    for element, is_wrapper in zip(elements[1:], wrapper_mask[1:]):
        is_exempt = is_wrapper and element.tag != "header"
        prune_mask.append(
            prune_mask[element.parent] or (element.furniture and not is_exempt)
        )
    return [block for block in blocks if not prune_mask[block.element]]


def _expand_to_container(
    elements: list[Element], char_counts: list[int], best_idx: int
) -> int:
    """Expand the top candidate to its ``article``, or else through lists and otherwise empty wrappers."""
    idx = best_idx
    while idx > 0 and elements[idx].tag != "article":
        idx = elements[idx].parent
    if idx > 0:
        return idx
    while best_idx > 0 and elements[best_idx].tag != "main":
        parent_idx = elements[best_idx].parent
        if (
            char_counts[parent_idx] > char_counts[best_idx]
            and elements[best_idx].tag not in _TEXT_STRUCTURE_TAGS
        ):
            break
        best_idx = parent_idx
    return best_idx


def _get_sibling_threshold(sibling: Element, best: Element) -> float:
    """Return the fraction of the top candidate's score that a sibling needs to be included."""
    is_similar = (sibling.tag, sibling.name) == (best.tag, best.name)
    if best.tag in ("article", "main"):
        return _SIMILAR_SIBLING_THRESHOLD if is_similar else math.inf
    if sibling.tag in _TEXT_STRUCTURE_TAGS or (
        is_similar and (best.name or best.tag == "section")
    ):
        return 0
    return (
        _SIMILAR_SIBLING_THRESHOLD
        if is_similar or sibling.content
        else _OTHER_SIBLING_THRESHOLD
    )
