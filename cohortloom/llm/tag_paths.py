"""Main content extraction from HTML using tag path ratios (based on Wu et al., 2013 and 2016).

The blocks of an article share a root-to-leaf tag path and tend to be long and rich in punctuation. The steps are:

1. Sum non-link text length and punctuation per path, and divide each by the path's block count.
2. Score each path as the geometric mean of the two sums and the two ratios, weighted by its markup: zero for
   boilerplate such as menus and forms, low for a thread of authored posts, and high inside an article. Body text in the
   headline's container is preferred to lower-scoring text elsewhere.
3. Smooth scores over the path tree, so headings, lists and quotes inherit the score of the surrounding paragraphs.
   Scores decay sharply across layout container boundaries.
4. Select the paths that reach a given fraction of the best score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from cohortloom.llm.html_blocks import HEADINGS, Element, Page
from cohortloom.llm.html_threads import find_posts

# Tags, roles and words in class names or ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo recommended related replies reply responses search share sharing
    side sidebar signup social sponsor sponsored subscribe teaser topbar widget""".split()
)
# Words that indicate main content.
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
# Words indicating that a class name describes the layout rather than the element itself, as in "has-sidebar".
LAYOUT_WORDS = frozenset("has layout no with without".split())
CONTAINER_TAGS = frozenset(
    "article aside center details div footer form header main nav section td".split()
)
GROUPING_TAGS = CONTAINER_TAGS | {"ol", "table", "ul"}

PUNCTUATION = ".,;:!?…。，、；：！？،؟।"
NAME_WORD = re.compile(r"[a-z]+")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

ARTICLE_WEIGHT = 100.0
MAIN_WEIGHT = 10.0
# Posts keep a small weight so they are still selected on pages with no other content, such as forums.
POST_WEIGHT = 0.02
# Minimum fraction of the best score for text next to a headline to count as the article body rather than a byline.
HEADLINE_SHARE = 0.25
# Fraction of a score that propagates across a container boundary, outside and inside the region marked as content.
OUTER_DECAY = 0.1
INNER_DECAY = 0.9
# Minimum fraction of the page text for a boilerplate element to be treated as a wrapper when no other content is found.
WRAPPER_SHARE = 0.9
WRAPPER_TAGS = ("article", "div", "form", "main", "section")


@dataclass(eq=False, slots=True)
class TagPath:
    """Aggregated block statistics for elements with the same sequence of tags and names from the root."""

    parent: TagPath | None = None
    weight: float = 1.0
    crossing: float = 0.0
    is_heading: bool = False
    is_title_area: bool = False
    in_post: bool = False
    elements: int = 0
    blocks: int = 0
    length: int = 0
    link_chars: int = 0
    punctuation: int = 0
    score: float = 0.0


def extract_main_text(markup: str, threshold: float) -> str:
    """Return the text blocks, one per line, on paths whose smoothed score is at least ``threshold`` times the best."""
    page = Page(markup)
    selected = _select_content_blocks(
        page, threshold, unwrap=False
    ) or _select_content_blocks(page, threshold, unwrap=True)
    return "\n".join(page.blocks[idx].text for idx in selected)


def _select_content_blocks(page: Page, threshold: float, unwrap: bool) -> list[int]:
    element_paths = _build_tag_paths(page, unwrap)
    for block in page.blocks:
        path = element_paths[block.element]
        path.blocks += 1
        path.length += len(block.text) - block.link_chars
        path.link_chars += block.link_chars
        path.punctuation += sum(map(block.text.count, PUNCTUATION))
    paths = list(dict.fromkeys(element_paths))
    for path in paths:
        path.score = (
            path.weight * (POST_WEIGHT if path.in_post else 1.0) * _score_path(path)
        )
    titles = _find_titles(page, element_paths)
    _boost_headline_container(
        paths, {element_paths[page.blocks[title].element] for title in titles}
    )
    _smooth_scores(paths)
    min_score = threshold * max(path.score for path in paths)
    content_paths = {
        path
        for path in paths
        if path.score >= min_score > 0 and _is_content_candidate(path)
    }
    selected = [
        idx
        for idx, block in enumerate(page.blocks)
        if element_paths[block.element] in content_paths
    ]
    return _find_headline(page, titles, selected) + selected


def _build_tag_paths(page: Page, unwrap: bool) -> list[TagPath]:
    """Return each element's tag path. A grouping element with several blocks and no class gets its own path."""
    subtree_blocks = [0] * len(page.elements)
    subtree_chars = [0] * len(page.elements)
    for block in page.blocks:
        subtree_blocks[block.element] += 1
        subtree_chars[block.element] += len(block.text)
    for idx in range(len(page.elements) - 1, 0, -1):
        subtree_blocks[page.elements[idx].parent] += subtree_blocks[idx]
        subtree_chars[page.elements[idx].parent] += subtree_chars[idx]

    element_paths = [TagPath()]
    paths_by_key = {}
    posts = find_posts(page, subtree_blocks)
    for idx, element in enumerate(page.elements[1:], 1):
        words = _name_words(element)
        classes = (
            element.attributes.get("class") if element.tag in GROUPING_TAGS else ""
        )
        needs_own_path = (
            element.tag == "article" or classes is None and subtree_blocks[idx] > 1
        )
        parent = element_paths[element.parent]
        is_post = idx in posts
        path_key = (
            parent,
            element.tag,
            words,
            is_post,
            idx if needs_own_path and not is_post else classes,
        )
        if path_key not in paths_by_key:
            has_most_text = (
                subtree_blocks[idx] > 2
                and subtree_chars[idx] >= WRAPPER_SHARE * subtree_chars[0]
            )
            is_wrapper = unwrap and has_most_text and element.tag in WRAPPER_TAGS
            paths_by_key[path_key] = _extend_path(
                parent, element.tag, words, is_wrapper, is_post
            )
        paths_by_key[path_key].elements += 1
        element_paths.append(paths_by_key[path_key])
    return element_paths


def _name_words(element: Element) -> frozenset[str]:
    """Return the words in an element's class, id, role and itemprop, plus "hidden" if it is not displayed."""
    attributes = element.attributes
    if not attributes:
        return frozenset()
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    tokenized_names = [
        words
        for words in map(NAME_WORD.findall, names)
        if LAYOUT_WORDS.isdisjoint(words)
    ]
    words = frozenset(word for words in tokenized_names for word in words) - {"hidden"}
    is_hidden = (
        "hidden" in attributes
        or "hidden" in names
        or HIDING_STYLE.search(attributes.get("style", ""))
    )
    return words | {"hidden"} if is_hidden else words


def _extend_path(
    parent: TagPath, tag: str, words: frozenset[str], is_wrapper: bool, is_post: bool
) -> TagPath:
    in_content = parent.weight > 1
    boilerplate_markers = (words & BOILERPLATE_WORDS) | (BOILERPLATE_TAGS & {tag})
    is_title_area = in_content and boilerplate_markers == {"header"}
    if (
        not parent.weight
        or "hidden" in words
        or boilerplate_markers
        and not (is_title_area or is_wrapper)
    ):
        return TagPath(parent, weight=0.0)
    weight = (
        ARTICLE_WEIGHT
        if tag == "article"
        else MAIN_WEIGHT if tag == "main" or words & CONTENT_WORDS else 1.0
    )
    if is_post or tag == "article":
        decay = OUTER_DECAY
    elif tag not in CONTAINER_TAGS:
        decay = 1.0
    elif tag == "section" and not words and parent.parent:
        decay = INNER_DECAY
    else:
        is_plain = not words or words & CONTENT_WORDS or is_title_area
        decay = (
            INNER_DECAY
            if parent.weight == ARTICLE_WEIGHT or in_content and is_plain
            else OUTER_DECAY
        )
    in_post = parent.in_post or is_post
    weight = parent.weight if in_post else max(parent.weight, weight)
    return TagPath(
        parent,
        weight,
        decay,
        tag in HEADINGS,
        parent.is_title_area or is_title_area,
        in_post,
    )


def _score_path(path: TagPath) -> float:
    """Return the geometric mean of a path's text length, punctuation count and their per-block averages."""
    if not path.blocks:
        return 0.0
    length = path.length
    punctuation = 1 + path.punctuation * path.length / (path.length + path.link_chars)
    return (
        length * punctuation * (length / path.blocks) * (punctuation / path.blocks)
    ) ** 0.25


def _find_titles(page: Page, element_paths: list[TagPath]) -> list[int]:
    """Return the indices of ``h1`` blocks, excluding boilerplate and links to other pages."""
    return [
        idx
        for idx, block in enumerate(page.blocks)
        if page.elements[block.element].tag == "h1"
        and element_paths[block.element].weight
        and not block.link_chars
    ]


def _boost_headline_container(paths: list[TagPath], title_paths: set[TagPath]) -> None:
    """Boost the smallest container with a headline and body text to the best score; penalize lower scores outside it."""
    subtree_max = {path: 0.0 if path.is_heading else path.score for path in paths}
    with_title = set(title_paths)
    for path in reversed(paths[1:]):
        subtree_max[path.parent] = max(subtree_max[path.parent], subtree_max[path])
        if path in with_title:
            with_title.add(path.parent)
    best_score = subtree_max[paths[0]]
    candidates = {
        path
        for path in with_title
        if subtree_max[path] >= HEADLINE_SHARE * best_score > 0
    }
    container_paths = candidates - {path.parent for path in candidates}
    container_score = max(map(subtree_max.get, container_paths), default=0.0)
    for path in paths:
        if path in container_paths or path.parent in container_paths:
            container_paths.add(path)
            path.score *= best_score / container_score
        elif path.score < container_score:
            path.score *= OUTER_DECAY


def _smooth_scores(paths: list[TagPath]) -> None:
    """Propagate decayed scores up and down the tree, keeping each path's maximum. Parents must precede children."""
    for path in reversed(paths[1:]):
        # Repeated sibling containers act as paragraphs of their parent, so their score does not decay.
        path.parent.score = max(
            path.parent.score,
            path.score * (1.0 if path.elements > 1 else path.crossing),
        )
    for path in paths[1:]:
        path.score = max(path.score, path.parent.score * path.crossing)


def _is_content_candidate(path: TagPath) -> bool:
    """Reject link lists and non-heading text in a title area, regardless of their proximity to content."""
    return path.is_heading or not path.is_title_area and path.length >= path.link_chars


def _find_headline(page: Page, titles: list[int], selected: list[int]) -> list[int]:
    """Return the last title before the selected blocks, unless they already include an ``h1``."""
    if not selected or any(
        page.elements[page.blocks[idx].element].tag == "h1" for idx in selected
    ):
        return []
    return [title for title in titles if title < selected[0]][-1:]
