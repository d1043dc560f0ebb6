"""Extract the main text from HTML using tag-path ratios (based on Wu et al., 2013 and 2016).

An article's paragraphs share a tag path that contains long, punctuated text. Text length and
punctuation counts are aggregated per path and normalized by the page's highest-scoring path. Both
ratios are smoothed across neighboring paths, so an article's headline, lists and one-word
paragraphs inherit the score of its body. The ratios are then combined into one score, and a
threshold selects the content paths.

Tags, names and layout never exclude a block on their own. They are hints that down-weight a path's
text and limit the score it inherits from smoothing. Enough text can outweigh them, and a threshold
of 0 keeps every block.
"""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm import html_layout
from clientele.llm.documents import sanitize_text
from clientele.llm.html_blocks import HEADING_TAGS, Block, TagPath, parse_blocks

# Tags that structure content within an article rather than separate it from the rest of the page.
_ARTICLE_CONTENT_TAGS = set(
    "blockquote dd dl figure li ol table tbody thead ul".split()
)
_CONTAINER_TAGS = set("article body div main section td".split())

PathScores = dict[TagPath, float]


@dataclass(frozen=True)
class PathRatios:
    """Configuration for tag-path scoring.

    A path is content if its combined score is at least ``threshold``. A path's ratios propagate in
    full to all paths under its parent, and are multiplied by ``decay`` for each further enclosing
    container. The combined score weights punctuation by ``punctuation_weight`` and length by
    ``1 - punctuation_weight``.

    Text outside the element containing the headline and article body is weighted by
    ``outside_weight``. For likely boilerplate, both the text and the inherited ratio are weighted
    by ``furniture_weight``. An element with an ambiguous name, used for both content and
    boilerplate, keeps its full text weight, but its inherited ratio is scaled by
    ``doubtful_share``.
    """

    threshold: float = 0.5
    decay: float = 0.3
    punctuation_weight: float = 0.4
    outside_weight: float = 0.2
    furniture_weight: float = 0.0001
    doubtful_share: float = 0.35


def extract_main_text(pages: DataFrame, config: PathRatios = PathRatios()) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from ``html``.

    Null, empty and boilerplate-only pages produce an empty string. Very long or deeply nested pages
    are parsed in full. Rows are processed independently, so duplicate rows and all other columns,
    regardless of name, pass through unchanged. Empty input returns no rows.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(html.as_py(), config) for html in html_batch],
            pa.string(),
        )

    return pages.withColumn("text", extract(sanitize_text("html")))


def html_to_main_text(html: str, config: PathRatios = PathRatios()) -> str:
    """Return the content blocks in document order, one per line.

    Character references are decoded and whitespace is collapsed.
    """
    scored_blocks = score_blocks(html, config)
    return "\n".join(text for text, score in scored_blocks if score >= config.threshold)


def score_blocks(
    html: str, config: PathRatios = PathRatios()
) -> list[tuple[str, float]]:
    """Return the text and combined path score of every visible block, in document order."""
    blocks, paths = parse_blocks(html)
    hints = html_layout.detect_layout_hints(blocks, paths)
    weights, damping = dict.fromkeys(paths, 1.0), {}
    for path in paths:
        if path in hints.furniture:
            weights[path] = damping[path] = config.furniture_weight
        elif path.is_doubtful:
            damping[path] = config.doubtful_share
        if path not in hints.around_headline:
            weights[path] *= config.outside_weight

    length_ratios, punctuation_ratios = (
        _smooth_ratios(
            _compute_path_ratios(blocks, weights, metric), paths, damping, config.decay
        )
        for metric in (
            len,
            lambda text: len(html_layout.PUNCTUATION_PATTERN.findall(text)),
        )
    )
    weight = config.punctuation_weight
    path_scores = {
        path: (1 - weight) * length_ratios[path] + weight * punctuation_ratios[path]
        for path in paths
    }
    return _propagate_to_headings(blocks, path_scores, hints, config)


def _compute_path_ratios(
    blocks: list[Block], weights: PathScores, metric: Callable[[str], int]
) -> PathScores:
    """Compute a weighted metric of non-link text per path, normalized by the maximum (at least 1).

    Uses the geometric mean of each path's sum and mean, because the sum favors many small nodes
    and the mean favors a single large one.
    """
    totals: Counter = Counter()
    for block in blocks:
        non_link_fraction = 1 - block.linked / len(block.text)
        totals[block.path] += (
            metric(block.text) * non_link_fraction * weights[block.path]
        )
    block_counts = Counter(block.path for block in blocks)
    scores = {
        path: total / math.sqrt(block_counts[path])
        for path, total in totals.items()
        if total
    }
    max_score = max([1, *scores.values()])
    return {path: score / max_score for path, score in scores.items()}


def _smooth_ratios(
    ratios: PathScores, paths: list[TagPath], damping: PathScores, decay: float
) -> PathScores:
    """Assign each path the highest ratio propagated to it from any path.

    A path in ``damping`` inherits only that fraction of its parent's ratio, which is added to the
    ratio from its own text.
    """
    smoothed = dict.fromkeys(paths, 0.0)
    for path in reversed(paths[1:]):
        is_article_part = path.tag in _ARTICLE_CONTENT_TAGS or (
            path.parent.tag,
            path.tag,
        ) == ("main", "section")
        propagated = smoothed[path] * (
            1 if path.in_article or is_article_part else decay
        )
        is_paragraph = path.tag == "div" and path.elements > 1
        is_container = path.tag in _CONTAINER_TAGS and not is_paragraph
        own_ratio = ratios.get(path, 0.0) * (
            decay if is_container and not path.in_article else 1
        )
        smoothed[path.parent] = max(smoothed[path.parent], own_ratio, propagated)
    for path in paths:
        subtree_ratio = max(smoothed[path], ratios.get(path, 0.0))
        parent_ratio = smoothed.get(path.parent, 0.0)
        smoothed[path] = max(
            subtree_ratio,
            min(parent_ratio, subtree_ratio + damping.get(path, 1) * parent_ratio),
        )
    return smoothed


def _propagate_to_headings(
    blocks: list[Block],
    path_scores: PathScores,
    hints: html_layout.LayoutHints,
    config: PathRatios,
) -> list[tuple[str, float]]:
    """Smooth scores by document order, so each heading inherits the score of the text after it.

    A heading may be just outside that text's container. The headline and its lead paragraphs may be
    further out, unless the text has its own title.
    """
    headline_parents = {
        path.parent for path in hints.around_headline if path.tag == "h1"
    }
    scored_blocks = []
    next_score = 0.0
    has_title = False
    for block in reversed(blocks):
        path, score = block.path, path_scores[block.path]
        if path not in hints.furniture:
            is_lead = (
                path.tag in ("h1", "p")
                and path.parent in headline_parents
                and not has_title
            )
            if is_lead or (
                path.tag in HEADING_TAGS and score >= config.threshold * config.decay
            ):
                score = max(score, next_score)
            if score >= config.threshold or not path.within_doubtful:
                next_score = score
                has_title = path.tag in ("h1", "h2")
        scored_blocks.append((block.text, score))
    return scored_blocks[::-1]
