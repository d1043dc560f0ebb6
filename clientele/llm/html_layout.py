"""Structural heuristics for classifying a page's tag paths, independent of text density."""

import bisect
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from clientele.llm.html_blocks import HEADING_TAGS, Block, TagPath

PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、；：！？،؟।]")
# Shorter blocks are treated as labels, such as names or dates, rather than prose.
_MIN_PROSE_CHARS = 60
# A single paragraph followed by more than this multiple of its length is only an introduction.
_INTRODUCED_TIMES = 5
# Keywords in a heading or byline that indicate user comments.
_DISCUSSION_PATTERN = re.compile(
    r"\b(comments?|discussion|readers?|repl(y|ies)|responses?|says|wrote)\b",
    re.IGNORECASE,
)


class LayoutHints(NamedTuple):
    """Likely boilerplate paths, and the paths in the element containing the headline and body."""

    furniture: set[TagPath]
    around_headline: set[TagPath]


def detect_layout_hints(blocks: list[Block], paths: list[TagPath]) -> LayoutHints:
    """Run the layout detectors in order, each on the blocks that have not been flagged yet."""
    boilerplate: set[TagPath] = set()
    for detector in (
        _find_marked_boilerplate,
        partial(_find_comment_threads, every_block=blocks),
        _find_paths_outside_content,
    ):
        boilerplate |= detector(blocks, paths)
        blocks = [block for block in blocks if block.path not in boilerplate]
    return LayoutHints(
        boilerplate | _find_link_lists(blocks), _find_headline_paths(blocks, paths)
    )


def _find_marked_boilerplate(blocks: list[Block], paths: list[TagPath]) -> set[TagPath]:
    """Return the paths at or under elements marked as menus, ads, comments or similar.

    Pages are often wrapped in a form or in a layout named after its sidebar, so wrappers are
    excluded. An element is a wrapper if it contains the page's ``main``; or the headline and more
    text than lies outside all boilerplate; or nested boilerplate, on a page with no text outside.
    """
    unmarked_chars: Counter = Counter()
    for block in blocks:
        unmarked_chars[block.path] += len(block.text) - block.linked
    for path in reversed(paths[1:]):
        if not path.is_furniture:
            unmarked_chars[path.parent] += unmarked_chars[path]
    outside_chars = unmarked_chars[paths[0]]

    candidates = _with_ancestors(path for path in paths if path.tag == "h1")
    if not outside_chars:
        candidates |= _with_ancestors(
            path.parent for path in paths if path.is_furniture
        )
    wrappers = _with_ancestors(path for path in paths if path.tag == "main")
    wrappers |= {
        p
        for p in candidates
        if p.tag not in ("header", "footer") and unmarked_chars[p] > outside_chars
    }
    return _with_descendants(
        {path for path in paths if path.is_furniture} - wrappers, paths
    )


def _find_comment_threads(
    blocks: list[Block], paths: list[TagPath], every_block: list[Block]
) -> set[TagPath]:
    """Return the paths of unmarked comments or teasers: repeated records after the last paragraph.

    Records are kept if they are listed as siblings of the paragraphs or contain a headline. How-to
    steps, FAQs and live blog entries have the same structure, so records in the paragraphs' own
    container are also kept, unless their labels are links or contain discussion keywords.
    """
    first_index = {}
    last_index = {}
    char_counts = Counter()
    for index, block in enumerate(blocks):
        first_index.setdefault(block.path, index)
        last_index[block.path] = index
        char_counts[block.path] += len(block.text)
    for path in reversed(paths[1:]):
        if path in first_index:
            first_index[path.parent] = min(
                first_index[path], first_index.get(path.parent, len(blocks))
            )
            char_counts[path.parent] += char_counts[path]

    prose_indices = [index for index, block in enumerate(blocks) if _is_prose(block)]
    headline_index = max(
        (last_index[path] for path in last_index if path.tag == "h1"), default=-1
    )
    prose_indices = prose_indices[bisect.bisect(prose_indices, headline_index) :]
    threads, siblings = set(), set()
    for record in _records(blocks, paths):
        if not (
            num_paragraphs := bisect.bisect_left(prose_indices, first_index[record])
        ):
            continue
        paragraph_index = prose_indices[num_paragraphs - 1]
        paragraph = blocks[paragraph_index]
        container = record.parent.parent if record.tag == "li" else record.parent
        is_intro = num_paragraphs == 1 and char_counts[
            record
        ] > _INTRODUCED_TIMES * len(paragraph.text)
        if (
            is_intro
            or container is paragraph.path.parent
            or last_index[paragraph.path] > first_index[record]
        ):
            continue
        while first_index[record.parent] > paragraph_index:
            record = record.parent
        (siblings if record.parent is paragraph.path.parent else threads).add(record)
    sibling_subtrees = _with_descendants(siblings, paths)
    header_paths = _with_ancestors(
        b.path
        for b in every_block
        if b.path in sibling_subtrees and _is_thread_header(b)
    )
    return _with_descendants(threads | (siblings & header_paths), paths)


def _find_paths_outside_content(
    blocks: list[Block], paths: list[TagPath]
) -> set[TagPath]:
    """Return the paths outside the page's declared content element, however short its text is.

    The content element is an ``article`` with a headline, else ``main``, else the only ``article``
    if there is no headline or prose elsewhere. An outside headline and its lead paragraphs are kept.
    """
    text_paths = _with_ancestors(
        b.path for b in blocks if b.path.tag not in HEADING_TAGS
    )
    headlines = {block.path for block in blocks if block.path.tag == "h1"}
    articles = {path for path in text_paths if path.tag == "article"}
    content_roots = articles & _with_ancestors(headlines) or {
        p for p in text_paths if p.tag == "main"
    }
    if not content_roots and sum(path.elements for path in articles) == 1:
        other_content = (headlines | _find_prose_paths(blocks)) - _with_descendants(
            articles, paths
        )
        content_roots = set() if other_content else articles
    if not content_roots:
        return set()
    content_paths = _with_descendants(content_roots, paths)
    if headlines.isdisjoint(content_paths):
        headline_parents = {path.parent for path in headlines} - _with_ancestors(
            content_roots
        )
        content_paths |= headlines | {
            path
            for path in paths
            if path.tag == "p" and path.parent in headline_parents
        }
    return set(paths) - content_paths


def _find_headline_paths(blocks: list[Block], paths: list[TagPath]) -> set[TagPath]:
    """Return the paths in the innermost elements with a headline and body, or all paths if none."""
    body_paths = _with_ancestors(
        path.parent or path for path in _find_prose_paths(blocks)
    )
    text_paths = _with_ancestors(
        b.path for b in blocks if b.path.tag not in HEADING_TAGS
    )
    body_paths |= {path for path in text_paths if path.tag in ("article", "main")}
    candidates = body_paths & _with_ancestors(
        b.path for b in blocks if b.path.tag == "h1"
    )
    innermost = candidates - _with_ancestors(path.parent for path in candidates)
    return _with_descendants(innermost or {paths[0]}, paths)


def _find_link_lists(blocks: list[Block]) -> set[TagPath]:
    """Return the paths with high link density, such as unmarked menus and buttons.

    Single paragraphs are excluded, as are lists inside an article, which may be its references.
    """
    blocks = [
        block
        for block in blocks
        if not (block.path.tag == "li" and block.path.in_article)
    ]
    excess_link_chars: Counter = Counter()
    for block in blocks:
        excess_link_chars[block.path] += block.linked - 0.8 * len(block.text)
    block_counts = Counter(
        block.path for block in blocks if block.path.tag not in HEADING_TAGS
    )
    return {
        p
        for p in block_counts
        if excess_link_chars[p] > 0 and (block_counts[p] > 1 or p.tag == "div")
    }


def _records(blocks: list[Block], paths: list[TagPath]) -> list[TagPath]:
    """Find repeated articles, and repeated containers with one byline or link each plus other text."""
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    text_path_counts = Counter(blocks_by_path.keys())
    label_counts = defaultdict(set)
    for path, path_blocks in blocks_by_path.items():
        if all(map(_is_label, path_blocks)):
            label_counts[path].add(len(path_blocks))
    for path in reversed(paths[1:]):
        text_path_counts[path.parent] += text_path_counts[path]
        label_counts[path.parent] |= label_counts[path]

    def is_labelled(path: TagPath) -> bool:
        return (
            path.tag in ("div", "li")
            and text_path_counts[path] > 1
            and path.elements in label_counts[path]
        )

    repeated = (path for path in paths if path.elements > 1 and text_path_counts[path])
    return [path for path in repeated if path.tag == "article" or is_labelled(path)]


def _find_prose_paths(blocks: list[Block]) -> set[TagPath]:
    """Return the paths with more than one paragraph of prose."""
    paragraph_counts = Counter(block.path for block in blocks if _is_prose(block))
    return {path for path in paragraph_counts if paragraph_counts[path] > 1}


def _is_thread_header(block: Block) -> bool:
    is_short = len(block.text) < _MIN_PROSE_CHARS
    return block.linked == len(block.text) or (
        is_short and bool(_DISCUSSION_PATTERN.search(block.text))
    )


def _is_label(block: Block) -> bool:
    is_short = len(block.text) < _MIN_PROSE_CHARS and block.path.tag not in HEADING_TAGS
    return is_short or block.linked == len(block.text)


def _is_prose(block: Block) -> bool:
    is_long = len(block.text) - block.linked >= _MIN_PROSE_CHARS
    return (
        is_long
        and block.path.tag not in HEADING_TAGS
        and bool(PUNCTUATION_PATTERN.search(block.text))
    )


def _with_ancestors(start_paths: Iterable[TagPath | None]) -> set[TagPath]:
    result = set()
    for path in start_paths:
        while path and path not in result:
            result.add(path)
            path = path.parent
    return result


def _with_descendants(roots: set[TagPath], paths: list[TagPath]) -> set[TagPath]:
    result = set(roots)
    for path in paths:
        if path.parent in result:
            result.add(path)
    return result
