"""Detect comment threads and teaser lists from their HTML structure when no class name identifies them."""

from __future__ import annotations

from collections import defaultdict

from cohortloom.llm.html_blocks import HEADINGS, Element, Page

POST_TAGS = frozenset("article div li section".split())
TITLE_TAGS = ("h1", "h2")
MAX_BYLINE_CHARS = 60
SENTENCE_ENDS = tuple(".!?…。！？؟।")
# Siblings without a class may be layout columns, so more of them are required to count as a thread.
MIN_NAMED_POSTS = 2
MIN_UNNAMED_POSTS = 3


def find_posts(page: Page, block_counts: list[int]) -> set[int]:
    """Return the element indices of posts: siblings with the same tag and class that all start with a byline.

    ``block_counts`` is the number of blocks in each element's subtree. An element containing a title is never a post.
    """
    first_block, title_ancestors = {}, set()
    for block_index, block in enumerate(page.blocks):
        index = block.element
        while index > 0 and index not in first_block:
            first_block[index] = block_index
            index = page.elements[index].parent
    for index in range(len(page.elements) - 1, 0, -1):
        if index in title_ancestors or page.elements[index].tag in TITLE_TAGS:
            title_ancestors.add(page.elements[index].parent)

    sibling_groups = defaultdict(list)
    for index in first_block:
        element = page.elements[index]
        if element.tag in POST_TAGS and block_counts[index] > 1:
            sibling_groups[element.parent, _element_signature(element)].append(index)
    posts = set()
    for (_, (_, classes)), siblings in sibling_groups.items():
        has_enough_siblings = len(siblings) >= (
            MIN_NAMED_POSTS if classes else MIN_UNNAMED_POSTS
        )
        if (
            has_enough_siblings
            and title_ancestors.isdisjoint(siblings)
            and all(_is_byline(page, first_block[index]) for index in siblings)
        ):
            posts.update(siblings)
    return posts


def _element_signature(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _is_byline(page: Page, block_index: int) -> bool:
    """Return whether the block looks like a byline.

    A byline is short, is not a heading or sentence, and either has a link or differs in tag or class from the next block.
    """
    block, next_block = page.blocks[block_index : block_index + 2]
    element = page.elements[block.element]
    if (
        element.tag in HEADINGS
        or len(block.text) > MAX_BYLINE_CHARS
        or block.text.endswith(SENTENCE_ENDS)
    ):
        return False
    return block.link_chars > 0 or _element_signature(element) != _element_signature(
        page.elements[next_block.element]
    )
