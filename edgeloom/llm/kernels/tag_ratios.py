"""Extract article text from HTML using text-to-tag ratios (Weninger, Hsu and Han, 2010)."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np

from edgeloom.llm.kernels.page_lines import (
    HEADING_TAGS,
    Element,
    Line,
    parse_html_lines,
)

_ROOT_TAGS = ("", "html", "body")
# Elements that can contain a whole article, unlike a paragraph, list or quotation within one.
_CONTAINER_TAGS = (
    *_ROOT_TAGS,
    "main",
    "article",
    "section",
    "div",
    "td",
    "form",
    "center",
)
_LANDMARK_TAGS = ("article", "main")
# Headings that identify comment sections and other boilerplate blocks.
_COMMENTS_PATTERN = (
    r"(\d+ |reader )?(comments?|replies|kommentare|commentaires|comentarios)"
)
_COMMENTS_TITLE_PATTERN = re.compile(rf"\W*{_COMMENTS_PATTERN}[\W\d]*", re.IGNORECASE)
_BOILERPLATE_TITLE_PATTERN = re.compile(
    rf"\W*({_COMMENTS_PATTERN}|leave a \w+|advertisement|sponsored|related (articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
# Score multiplier for the container with the page's headline, applied when selecting the article.
_HEADLINE_BONUS = 4
# Minimum length for text to count as an article body rather than a slogan or byline.
_MIN_BODY_CHARS = 200


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalising the kernel at the edges so that in-bounds weights sum to one."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(ratios, kernel) / np.convolve(np.ones(len(ratios)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the 2-means cluster boundary. The lower centroid is fixed at zero so that text-only pages are kept."""
    centroid = values.mean()
    while (new_centroid := values[values >= centroid / 2].mean()) > centroid:
        centroid = new_centroid
    return centroid / 2


def _build_line_mask(elements: Iterable[Element], num_lines: int) -> np.ndarray:
    """Return a boolean mask of the lines inside any of the elements."""
    depth_deltas = [0] * (num_lines + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.stop] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _get_self_and_ancestors(element: Element) -> list[Element]:
    """Return the element and its ancestors, innermost first."""
    chain = [element]
    while chain[-1].parent:
        chain.append(chain[-1].parent)
    return chain


def _find_enclosing_element(element: Element) -> Element | None:
    """Return the nearest ancestor that spans more lines than the element."""
    ancestor = element.parent
    while ancestor and (ancestor.first, ancestor.stop) == (element.first, element.stop):
        ancestor = ancestor.parent
    return ancestor


def _is_article_header(block: Element, lines: list[Line]) -> bool:
    """Return whether the block is an article header: it starts with an `h1` and is followed by a sibling paragraph."""
    if (
        block.tag != "header"
        or block.parent.tag in _ROOT_TAGS
        or not block.first < block.stop < len(lines)
    ):
        return False
    next_block = lines[block.stop].block
    return (
        lines[block.first].block.tag == "h1"
        and next_block.tag == "p"
        and next_block.parent is block.parent
    )


def _find_trailing_comments(
    lines: list[Line], title_indices: set[int], char_offsets: np.ndarray
) -> Iterator[Element]:
    """Yield unwrapped comment sections that follow body text, each from its heading to the end of the parent."""
    for index in title_indices:
        heading = lines[index].block
        is_title = heading.tag in HEADING_TAGS[
            1:
        ] and _COMMENTS_TITLE_PATTERN.fullmatch(lines[index].text)
        if (
            is_title
            and char_offsets[index] - char_offsets[heading.parent.first]
            >= _MIN_BODY_CHARS
        ):
            yield Element("section", "", heading.parent, index, heading.parent.stop)


def _flag_boilerplate_lines(
    lines: list[Line], blocks: list[Element], text_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines marked up as boilerplate. Article wrappers are exempt regardless of their names."""
    title_indices = {
        index
        for index, line in enumerate(lines)
        if _BOILERPLATE_TITLE_PATTERN.fullmatch(line.text)
    }
    flagged = [
        block
        for block in blocks
        if block.furniture or (block.first > 0 and block.first in title_indices)
    ]
    char_offsets = np.append(0, np.cumsum(text_chars))
    flagged = [block for block in flagged if not _is_article_header(block, lines)]
    flagged += _find_trailing_comments(lines, title_indices, char_offsets)
    is_boilerplate = _build_line_mask(flagged, len(text_chars))
    landmarks = [
        block
        for block in blocks
        if block.tag in _LANDMARK_TAGS and block.stop > block.first
    ]
    if any(not is_boilerplate[block.first : block.stop].all() for block in landmarks):
        return is_boilerplate
    headlines = [
        block for block in blocks if block.tag == "h1" and block.stop > block.first
    ]
    story_headlines = sorted(
        (block for block in headlines if block.in_story),
        key=lambda block: is_boilerplate[block.first],
    )
    anchors = story_headlines or landmarks or headlines
    # A wrapper must exceed this fraction of the page's text. A headline alone may be the site name in a real header.
    min_fraction = 0 if story_headlines else 0.5 if landmarks else 0.8
    ancestors = _get_self_and_ancestors(anchors[0]) if anchors else []
    wrappers = {
        block
        for block in ancestors
        if char_offsets[block.stop] - char_offsets[block.first]
        > min_fraction * char_offsets[-1]
    }
    return _build_line_mask(
        [block for block in flagged if block not in wrappers], len(text_chars)
    )


def _find_line_containers(lines: list[Line], blocks: list[Element]) -> list[Element]:
    """Return the innermost landmark or multi-line container of each line."""
    container_by_block = {blocks[0]: blocks[0]}
    for block in blocks[1:]:
        is_container = block.tag in _LANDMARK_TAGS or (
            block.tag in _CONTAINER_TAGS and block.stop - block.first > 1
        )
        container_by_block[block] = (
            block if is_container else container_by_block[block.parent]
        )
    return [container_by_block[line.block] for line in lines]


def _has_similar_sibling(region: Element, lines: list[Line], scores: Counter) -> bool:
    """Return whether the region is one of several sections: a sibling with the same tag and names also has content."""
    signature = (region.parent, region.tag, region.names)
    siblings = [
        node
        for node in +scores
        if node is not region and (node.parent, node.tag, node.names) == signature
    ]
    if region.names or region.tag == "section":
        return bool(siblings)
    # Unnamed containers all match, so the sibling must have body text and the later of the two a leading subheading.
    later_starts = (
        max(node.first, region.first)
        for node in siblings
        if scores[node] >= _MIN_BODY_CHARS
    )
    return any(lines[start].block.tag in HEADING_TAGS[1:] for start in later_starts)


def _is_standalone_story(
    story: Element, best_node: Element, scores: Counter, direct_chars: Counter
) -> bool:
    """Return whether a story has no sibling text, either unwrapped or in a container with at least half the best node's score."""
    enclosing = _find_enclosing_element(story)
    outside_nodes = (
        node for node in scores if not story.first <= node.first < story.stop
    )
    return not direct_chars[enclosing] and not any(
        2 * scores[node] >= scores[best_node]
        and _find_enclosing_element(node) is enclosing
        for node in outside_nodes
    )


def _region(
    lines: list[Line],
    blocks: list[Element],
    text_chars: np.ndarray,
    content_chars: np.ndarray,
) -> Element:
    """Select the element containing the article, given each line's non-link and content character counts.

    Each line adds to its container's score, so an article's paragraphs accumulate while individually
    wrapped reader comments do not. A story is a container with both a headline and body text. Next to
    a story, only text directly in a container or its children counts, not individually wrapped items.
    """
    containers = _find_line_containers(lines, blocks)
    char_offsets = np.append(0, np.cumsum(text_chars))
    headline_containers = {
        node for line, node in zip(lines, containers) if line.block.tag == "h1"
    }
    stories = {
        node
        for node in headline_containers
        if node.tag not in _ROOT_TAGS
        and char_offsets[node.stop] - char_offsets[node.first] >= _MIN_BODY_CHARS
    }
    direct_chars = Counter()
    scores = Counter()
    story_wrappers = set(map(_find_enclosing_element, stories))
    for line, node, num_chars, in_story in zip(
        lines,
        containers,
        content_chars.tolist(),
        _build_line_mask(stories, len(lines)).tolist(),
    ):
        is_direct = node in (line.block, line.block.parent)
        direct_chars[node] += num_chars * is_direct
        scores[node] += num_chars * (
            is_direct
            or in_story
            or (node.article and node not in story_wrappers)
            or not stories
        )
    best_node = max(
        scores,
        key=lambda node: scores[node]
        * (_HEADLINE_BONUS if node in headline_containers else 1),
    )

    ancestors = _get_self_and_ancestors(best_node)
    article_ancestors = [
        block for block in ancestors if block.tag in _LANDMARK_TAGS
    ] or [block for block in ancestors if block.article]
    region = article_ancestors[0] if article_ancestors else best_node
    # The main region of a page can contain more than the article.
    story = next(
        (block for block in ancestors[: ancestors.index(region)] if block in stories),
        None,
    )
    if (
        story
        and not region.story
        and _is_standalone_story(story, best_node, scores, direct_chars)
    ):
        region = story
    return region.parent if _has_similar_sibling(region, lines, scores) else region


def _find_article_range(
    lines: list[Line], region: Element, content_indices: np.ndarray
) -> tuple[int, int]:
    """Return the line range of an unmarked article: its content plus adjacent headings, paragraphs and similar blocks."""
    signatures = {
        (lines[index].block.tag, lines[index].block.names) for index in content_indices
    }

    def is_article_line(line: Line) -> bool:
        return (
            line.block.tag not in _CONTAINER_TAGS
            or (line.block.tag, line.block.names) in signatures
        )

    first = content_indices[0]
    stop = content_indices[-1] + 1
    while first > region.first and is_article_line(lines[first - 1]):
        first -= 1
    while stop < region.stop and is_article_line(lines[stop]):
        stop += 1
    return first, stop


def _extend_to_headline(
    lines: list[Line], is_boilerplate: np.ndarray, first: int
) -> int:
    """Return the article's start index, extended to a preceding headline if only boilerplate separates them."""
    prev_index = first - 1
    first_tag = lines[first].block.tag
    while (
        prev_index > 0 and is_boilerplate[prev_index] and first_tag not in HEADING_TAGS
    ):
        prev_index -= 1
    return (
        prev_index
        if prev_index >= 0 and lines[prev_index].block.tag == "h1" and first_tag != "h1"
        else first
    )


def _is_link_list(line: Line, region: Element) -> bool:
    """Return whether a line is navigation, by link density. Paragraphs and headings in a marked article are exempt."""
    if region.article and line.block.tag in ("p", *HEADING_TAGS):
        return False
    return line.linked > 0.7 * len(line.text)


def extract_article_text(html: str, sigma: float) -> str:
    """Extract the article text from an HTML page, one block per line."""
    lines, blocks = parse_html_lines(html)
    if not lines:
        return ""
    text_chars = np.array([max(len(line.text) - line.linked, 0) for line in lines])
    is_boilerplate = _flag_boilerplate_lines(lines, blocks, text_chars)
    text_chars[is_boilerplate] = 0
    for tag in _LANDMARK_TAGS:
        in_landmark = _build_line_mask(
            [block for block in blocks if block.tag == tag], len(lines)
        )
        has_headline = any(
            line.block.tag == "h1"
            for line in compress(lines, in_landmark & (text_chars > 0))
        )
        if has_headline or text_chars[in_landmark].sum() > text_chars.sum() / 4:
            text_chars[~in_landmark] = 0
            break
    if not text_chars.any():
        return ""

    ratios = smooth(
        text_chars / np.array([max(line.tags, 1) for line in lines]), sigma
    ) * (text_chars > 0)
    # Lines in the lower cluster are weighted by how close they are to the threshold.
    region = _region(
        lines,
        blocks,
        text_chars,
        text_chars * np.minimum(ratios / cluster_threshold(ratios), 1),
    )
    first, stop = region.first, region.stop
    if not region.article:
        is_content = ratios[first:stop] >= cluster_threshold(ratios[first:stop])
        first, stop = _find_article_range(
            lines, region, first + np.flatnonzero(is_content)
        )
    first = _extend_to_headline(lines, is_boilerplate, first)
    article_lines = (
        line
        for line, is_excluded in zip(lines[first:stop], is_boilerplate[first:stop])
        if not is_excluded
    )
    return "\n".join(
        line.text for line in article_lines if not _is_link_list(line, region)
    )
